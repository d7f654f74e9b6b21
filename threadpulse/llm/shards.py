"""Shards of nearly equal bytes, cut by sampled splitters.

Documents are ordered by a hash of their text, so equal texts stand together.  A
sample, in which a document's chance grows with its size, gives the quantiles of
that order: the splitters of many small ranges with about equal bytes.  All
documents are then dealt by range and measured.  A range that turns out overfull is
subdivided, first between its texts, then, where a single text has very many
copies, between the copies.  At last the ranges fill the shards, largest first.

Equal texts share a shard unless their copies alone outweigh a fair share of the
corpus; only then are they spread.  Everything runs on narrow rows without texts,
and the driver sees one line per range, of which there is a fixed number.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.llm.frames import stored

# Ranges for each shard, and sampled documents for each range.
RANGES_PER_SHARD = 256
SAMPLES_PER_RANGE = 32


def hashed(*columns: Column | str) -> Column:
    """A non-negative 63-bit hash."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def measured_rows(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(doc_id, size, text_crc32, key, row, kept): what is needed of each document, stored."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        hashed(text).alias("key"), F.monotonically_increasing_id().alias("row"), F.struct(F.lit(0).alias("_"), *keep).alias("kept"))
    return stored(rows, "shard-rows")


def splitters(rows: DataFrame, ranges: int, total: int) -> list[int]:
    """Keys that cut the documents into ``ranges`` ranges of about equal bytes."""
    chance = F.col("size") * (ranges * SAMPLES_PER_RANGE / total)
    sample = rows.filter(hashed("doc_id", "key") / float(1 << 63) < chance)
    quantiles = ", ".join(f"{i / ranges}D" for i in range(1, ranges))
    found = sample.agg(F.expr(f"percentile_approx(key, array({quantiles}), {10 * ranges})")).first()[0]
    return sorted(set(found or []))


def range_number(key: Column, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` are at most ``key``, by binary search."""
    if not cuts:
        return F.lit(0)
    table = F.expr("array(" + ",".join(f"{c}L" for c in cuts) + ")")
    steps = F.array(*(F.lit(1 << b) for b in reversed(range(len(cuts).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get(table, at + step - 1) <= key, step).otherwise(0))


def subdivided(rows: DataFrame, within: list[str], name: str, by: Column, most_bytes: float, most_rows: float) -> DataFrame:
    """Add the column ``name``: 0, or one of several parts where a group of ``within`` is overfull."""
    sizes = rows.groupBy(*within).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    parts = F.ceil(F.greatest(F.col("bytes") / most_bytes, F.col("n") / most_rows)).cast("int")
    overfull = sizes.select(*within, parts.alias("parts")).filter("parts > 2")
    return rows.join(F.broadcast(overfull), within, "left").withColumn(
        name, F.coalesce(F.pmod(by, F.col("parts")), F.lit(0)).cast("int")).drop("parts")


def fill(pieces: list, shards: int, fair: float) -> list[tuple]:
    """(range, part, piece, shard, first slot) of every piece: the largest goes to the emptiest shard.

    Pieces of one part stay together while they weigh no more than a fair share.
    """
    parts: dict = {}
    for p in pieces:
        parts.setdefault((p["range"], p["part"]), []).append(p)
    units = []
    for own in parts.values():
        units += [own] if sum(p["bytes"] for p in own) <= fair else [[p] for p in own]
    units.sort(key=lambda u: (-sum(p["bytes"] for p in u), u[0]["range"], u[0]["part"], u[0]["piece"]))
    loads, slots, out = [(0, s) for s in range(shards)], [0] * shards, []
    for unit in units:
        load, shard = heapq.heappop(loads)
        for p in unit:
            out.append((p["range"], p["part"], p["piece"], shard, slots[shard]))
            slots[shard] += p["n"]
            load += p["bytes"]
        heapq.heappush(loads, (load, shard))
    return out


def assign_shards(docs: DataFrame, shards: int = 16, keep: Sequence[str] = ()) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot, then the columns named in ``keep``.

    ``size`` is the text's UTF-8 bytes plus 1 (null: 1), ``slot`` numbers a shard's
    documents from 0 without gaps.  Repeated rows, also with null ids, are documents
    of their own with a slot each.  An empty table gives no rows.  A shard stays empty
    only if there are fewer texts than shards.
    """
    rows = measured_rows(docs, keep)
    total, n = rows.agg(F.coalesce(F.sum("size"), F.lit(1)), F.count(F.lit(1))).first()
    ranges = shards * RANGES_PER_SHARD
    rows = rows.withColumn("range", range_number(F.col("key"), splitters(rows, ranges, total)))
    most = total / ranges, max(n / ranges, 1.0)
    rows = subdivided(rows, ["range"], "part", hashed("key"), *most)
    rows = subdivided(rows, ["range", "part"], "piece", hashed("row"), *most)
    place = ["range", "part", "piece"]
    pieces = rows.groupBy(*place).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()
    filled = docs.sparkSession.createDataFrame(fill(pieces, shards, total / shards), "range int, part int, piece int, shard int, first long")
    number = F.row_number().over(Window.partitionBy(*place).orderBy("doc_id", "row"))
    return rows.withColumn("number", number).join(F.broadcast(filled), place).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("number") - 1).alias("slot"), *(F.col(f"kept.{c}") for c in keep))


def write_shards(docs: DataFrame, path: str, shards: int = 16, files: int = 1) -> None:
    """Write the documents' texts to ``path``/shard=N, each shard in ``files`` files ordered by slot."""
    rows = assign_shards(docs, shards, keep=["text"])
    run = F.floor(F.col("slot") * files / (F.max("slot").over(Window.partitionBy("shard")) + 1)) if files > 1 else F.lit(0)
    rows.withColumn("_run", run).repartition(shards * files, "shard", "_run").sortWithinPartitions("shard", "slot").drop("_run").write.partitionBy(
        "shard").parquet(path)
