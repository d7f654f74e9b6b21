"""Exact near-duplicate classes under Jaccard distance, joined region by region around pivots.

Jaccard distance (1 - shared / all shingles) is a metric, so distances to a pivot
bound the distance between two documents: they cannot link when their distances
to the pivot differ by more than the linking distance.

Unrelated documents all lie at distance 1 from each other, where no pivot tells
them apart.  Regions are therefore formed around shared shingles: documents that
link must share one of the first few shingles of each in a global order from
rare to common (prefix filter).  Each such region then

1. takes a pivot and measures the members' distances to it; members close
   enough are linked, which settles a group of copies without comparing its
   members with each other;
2. is finished if all members belong to one class by then, else goes on with
   new pivots;
3. at last compares members of different classes, but only those whose
   distances to the first pivot lie in the same window.

A pair is compared only if what both have left from the region's shingle on is
enough for a link; otherwise they meet in the region of an earlier one, or never.
After the first pivot, a parity bitmap of each set also bounds how much two sets
differ (bitmap filter): every bit in which two bitmaps differ stands for at least
one shingle that only one of the sets holds.

Documents with equal shingle sets are one node throughout.  Steps 1 to 3 are joins
of narrow tables; texts are read again only for the documents to be measured.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.frames import stored
from threadpulse.llm.words import mix, shingle_sets
from threadpulse.operators.common import join_small, small_enough
from threadpulse.operators.similarity import component_labels

# Shingles gathered before a task writes out what it has counted.
CHUNK_SHINGLES = 1_000_000
# A shingle in more documents than this is common and goes last in the order.
COMMON_COUNT = 12
# The list of common shingles sent to every task; beyond it the count rises.
MAX_COMMON = 4_000_000
# Members of a region measured in one run against a copy of its pivot.
PIVOT_RUN = 2000
# Pivots that each unfinished region takes, round by round.
PIVOTS = (1, 12)
KEY_WEIGHT = 0x9E3779B97F4A7C15
# 64-bit words of a set's parity bitmap.
BITMAP_WORDS = 8


def set_key(shingles: np.ndarray) -> int:
    """A 63-bit key of a shingle set (0 only for the empty set).  Shingle values are hashes already, so sums of them are too."""
    if not len(shingles):
        return 0
    return (int(shingles.sum()) ^ int(np.bitwise_xor.reduce(shingles)) * KEY_WEIGHT + len(shingles)) % (1 << 63) or 1


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """BITMAP_WORDS 64-bit words; a bit is set when an odd number of shingles falls on it."""
    places = (shingles % np.uint64(64 * BITMAP_WORDS)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=64 * BITMAP_WORDS).astype(np.uint8) & 1).view(np.int64)


def prefix_length(n: int, percent: int) -> int:
    """How many first shingles of a set of ``n`` any set that links to it must meet."""
    return n - -(-n * percent // 100) + 1


def row_key() -> Column:
    """A 64-bit key of a document's id and text, also where ids are null or repeat."""
    return F.xxhash64("doc_id", "text")


def shingle_keys(docs: DataFrame, k: int) -> DataFrame:
    """(doc_id, row, n_shingles, node, bits) per document; ``bits`` is the set's parity bitmap."""
    names = ["n_shingles", "node", *(f"b{i}" for i in range(BITMAP_WORDS))]

    @F.pandas_udf(", ".join(f"{name} long" for name in names))
    def keys(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(len(s), set_key(s), *parity_bitmap(s)) for s in shingle_sets(texts.tolist(), k)], columns=names)

    return docs.select("doc_id", row_key().alias("row"), keys("text").alias("s")).select(
        "doc_id", "row", "s.n_shingles", "s.node", F.struct(*(f"s.{name}" for name in names[2:])).alias("bits"))


def _by_bucket(tokens: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Slices of sorted 64-bit values that fall in each of ``buckets`` equal ranges."""
    shift = np.uint64(64 - (buckets.bit_length() - 1))
    edges = np.searchsorted(tokens >> shift, np.arange(buckets + 1)) if buckets > 1 else np.array([0, len(tokens)])
    for b in np.flatnonzero(edges[1:] > edges[:-1]):
        yield int(b), slice(edges[b], edges[b + 1])


def common_shingles(docs: DataFrame, k: int, buckets: int) -> np.ndarray:
    """Upper 32 bits within the bucket range of shingles in over COMMON_COUNT documents, sorted.

    Counts cover every shingle of every document.  Tasks add up what they read
    and send sorted arrays of 32-bit values, one per range of shingles; each range
    is then counted by itself.
    """
    bits = buckets.bit_length() - 1

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in frames:
            for shingles in shingle_sets(frame["text"].tolist(), k):
                held.append(shingles)
                size += len(shingles)
                if size >= CHUNK_SHINGLES:
                    yield counted(held)
                    held, size = [], 0
        if size:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pd.DataFrame:
        tokens, n = np.unique(np.concatenate(held) >> np.uint64(32 - bits), return_counts=True)
        rows = []
        for b, part in _by_bucket(tokens << np.uint64(32 - bits), buckets):
            own, many = tokens[part].astype(np.uint32), n[part] > 1
            rows.append((b, own[~many].tobytes(), own[many].tobytes(), n[part][many].astype(np.uint32).tobytes()))
        return pd.DataFrame(rows, columns=["bucket", "once", "often", "counts"])

    def frequent(frame: pd.DataFrame) -> pd.DataFrame:
        once = np.concatenate([np.frombuffer(x, np.uint32) for x in frame["once"]])
        often = np.concatenate([np.frombuffer(x, np.uint32) for x in frame["often"]])
        counts = np.concatenate([np.ones(len(once), np.int64), *(np.frombuffer(x, np.uint32) for x in frame["counts"])])
        tokens = np.concatenate([once, often])
        order = np.argsort(tokens, kind="stable")
        tokens, counts = tokens[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
        total = np.add.reduceat(counts, first)
        keep = total > COMMON_COUNT
        return pd.DataFrame({"token": (np.int64(frame["bucket"].iloc[0]) << 32) + tokens[first][keep].astype(np.int64), "n": total[keep]})

    parts = docs.select("text").mapInPandas(count, "bucket int, once binary, often binary, counts binary")
    found = stored(parts.groupBy("bucket").applyInPandas(frequent, "token long, n long"), "common-shingles")
    least = COMMON_COUNT
    while found.filter(F.col("n") > least).count() > MAX_COMMON:
        least *= 2
    return np.sort(found.filter(F.col("n") > least).select("token").toPandas()["token"].to_numpy(np.int64))


def shared_prefixes(docs: DataFrame, k: int, percent: int, buckets: int) -> DataFrame:
    """(region, node, place): nodes that share a prefix shingle, and the shingle's place in each node's order.

    Shingles with equal member lists form one region, with the place of the first.
    """
    bits = buckets.bit_length() - 1
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, k, buckets))

    def prefixes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        known = common.value
        likely = np.zeros(1 << 24, bool)  # by their last bits, most shingles are known not to be common
        likely[known & (len(likely) - 1)] = True
        for frame in frames:
            for shingles in shingle_sets(frame["text"].tolist(), k):
                if not len(shingles):
                    continue
                need = prefix_length(len(shingles), percent)
                short = (shingles >> np.uint64(32 - bits)).astype(np.int64)
                often = likely[short & (len(likely) - 1)]
                sought = short[often]
                often[often] = known[np.minimum(np.searchsorted(known, sought), len(known) - 1)] == sought
                first = np.concatenate([shingles[~often], shingles[often]])[:need]
                held.append((first, np.full(len(first), set_key(shingles), dtype=np.int64), np.arange(len(first), dtype=np.uint32)))
                size += len(first)
                if size >= CHUNK_SHINGLES:
                    yield packed(held)
                    held, size = [], 0
        if size:
            yield packed(held)

    def packed(held: list[tuple]) -> pd.DataFrame:
        t, n, p = distinct_pairs(*map(np.concatenate, zip(*held)))
        return pd.DataFrame([(b, (t[part] >> np.uint64(32 - bits)).astype(np.uint32).tobytes(), n[part].tobytes(), p[part].tobytes())
                             for b, part in _by_bucket(t, buckets)], columns=["bucket", "tokens", "nodes", "places"])

    def regions(frame: pd.DataFrame) -> pd.DataFrame:
        t, n, p = distinct_pairs(*(np.concatenate([np.frombuffer(x, kind) for x in frame[c]])
                                   for c, kind in (("tokens", np.uint32), ("nodes", np.int64), ("places", np.uint32))))
        starts = np.flatnonzero(np.concatenate([[True], t[1:] != t[:-1]]))
        sizes = np.diff(np.append(starts, len(t)))
        region = np.add.reduceat(mix(n.astype(np.uint64)), starts)  # equal lists get equal keys
        # Of shingles with equal lists the first in order counts; it comes first in every member.
        order = np.lexsort((np.add.reduceat(p.astype(np.int64), starts), region))
        order = order[sizes[order] > 1]
        first = order[np.unique(region[order], return_index=True)[1]]
        keep = np.zeros(len(starts), bool)
        keep[first] = True
        rows = np.repeat(keep, sizes)
        return pd.DataFrame({"region": np.repeat(region.astype(np.int64), sizes)[rows], "node": n[rows], "place": p[rows].astype(np.int64)})

    parts = docs.select("text").mapInPandas(prefixes, "bucket int, tokens binary, nodes binary, places binary")
    return parts.groupBy("bucket").applyInPandas(regions, "region long, node long, place long").groupBy("region", "node").agg(
        F.min("place").alias("place"))


def distinct_pairs(tokens: np.ndarray, nodes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The arrays sorted by (token, node), without repeats."""
    order = np.lexsort((nodes, tokens))
    tokens, nodes, places = tokens[order], nodes[order], places[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (nodes[1:] != nodes[:-1])
    return tokens[new], nodes[new], places[new]


def measured(docs: DataFrame, keys: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """(pivot, node, shared, n_pivot, n_node) for distinct pairs of nodes.

    The texts to be measured are dealt by pivot and sorted so that each pivot
    comes first; tasks then hold one pivot's set at a time.  A pivot with very
    many members is dealt in several runs, each with its own copy of the pivot.
    """
    pairs = stored(pairs, "pairs")
    runs = pairs.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / F.lit(PIVOT_RUN)).alias("runs"))
    members = pairs.join(runs, "pivot").select(
        "pivot", F.pmod(F.xxhash64("node"), F.col("runs")).alias("run"), F.lit(1).alias("place"), "node")
    pivots = members.select("pivot", "run").distinct().select("pivot", "run", F.lit(0).alias("place"), F.col("pivot").alias("node"))
    wanted = members.unionByName(pivots)
    # One document stands for all with the same set.
    named = F.when(F.col("doc_id").isNotNull(), F.col("row"))
    holder = keys.filter("n_shingles > 0").groupBy("node").agg(F.coalesce(F.min(named), F.min("row")).alias("row"))
    places = stored(wanted.join(holder, "node"), "measured-pairs")
    texts = docs.select(row_key().alias("row"), "text")
    if small_enough(places):
        dealt = texts.join(F.broadcast(places), "row")
    else:  # only texts to be measured are sorted by row
        dealt = join_small(texts, places.select("row").distinct(), "row", "left_semi").join(places, "row")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pivot, own = None, None
        for frame in frames:
            rows = []
            for p, place, node, shingles in zip(frame["pivot"], frame["place"], frame["node"], shingle_sets(frame["text"].tolist(), k)):
                if set_key(shingles) != node:
                    continue  # another text with the same row key
                if place == 0:
                    pivot, own = p, shingles
                elif pivot == p:
                    at = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
                    rows.append((p, node, int(np.count_nonzero(own[at] == shingles)), len(own), len(shingles)))
            yield pd.DataFrame(rows, columns=["pivot", "node", "shared", "n_pivot", "n_node"])

    return dealt.select("pivot", "run", "place", "node", "text").repartition(tasks, "pivot", "run").sortWithinPartitions(
        "pivot", "run", "place").mapInPandas(measure, "pivot long, node long, shared long, n_pivot long, n_node long").distinct()


def open_regions(regions: DataFrame, classes: DataFrame | None) -> DataFrame:
    """(region, node, class) of the regions whose members are in several classes."""
    if classes is None:
        return regions.withColumn("class", F.col("node"))
    placed = stored(regions.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node")), "regions-by-class")
    several = placed.groupBy("region").agg(F.min("class").alias("a"), F.max("class").alias("b")).filter("a <> b").select("region")
    return placed.join(several, "region")


def classes_by_row(docs: DataFrame, percent: int, k: int) -> DataFrame:
    """(doc_id, row, n_shingles, class, first_row, component_id) per document; see ``similar_classes``.

    ``class`` differs between classes even where they share ids; it is 0 for
    documents without words.  ``first_row`` is the row key of the class's
    document with the smallest id, null without one.
    """
    docs = docs.select("doc_id", "text")
    keys = stored(shingle_keys(docs, k), "shingle-keys")
    if not keys.filter("doc_id is null").isEmpty():  # equal texts without an id share a row key; one is enough to read
        docs = docs.filter("doc_id is not null").unionByName(docs.filter("doc_id is null").dropDuplicates(["text"]))
    total = keys.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = 1 << min(20, max(6, (total // 2_000_000).bit_length()))
    sizes = keys.filter("n_shingles > 0").select("node", "n_shingles", "bits").distinct()
    regions = stored(shared_prefixes(docs, k, percent, buckets).join(sizes, "node").select(
        "region", "node", "n_shingles", "bits", (F.col("n_shingles") - F.col("place")).alias("rest")), "shared-prefixes")

    def possible(a: Column, b: Column) -> Column:
        """Whether two members can link when they share nothing before the region's shingle (positional filter)."""
        most = F.least(a["rest"], b["rest"])
        return (100 + percent) * most >= percent * (a["n_shingles"] + b["n_shingles"])

    def alike(a: Column, b: Column) -> Column:
        """Whether the bitmaps leave room for a link."""
        differ = sum(F.bit_count(a["bits"][f"b{i}"].bitwiseXOR(b["bits"][f"b{i}"])) for i in range(BITMAP_WORDS))
        return (100 + percent) * differ <= (100 - percent) * (a["n_shingles"] + b["n_shingles"])

    linked = F.col("shared") * 100 >= percent * (F.col("n_pivot") + F.col("n_node") - F.col("shared"))
    links, classes, near = None, None, None
    for seed, count in enumerate(PIVOTS):
        placed = open_regions(regions, classes)
        pivots = placed.groupBy("region").agg(F.array(*(F.min(F.struct(
            F.xxhash64("node", F.lit(f"{seed}.{i}")), "node", "class", "n_shingles", "rest", "bits")) for i in range(count))).alias("pivots"))
        pairs = placed.join(pivots, "region").select(F.struct("node", "class", "n_shingles", "rest", "bits").alias("m"), F.explode("pivots").alias("p"))
        near_enough = possible(F.col("p"), F.col("m")) & (alike(F.col("p"), F.col("m")) if near is not None else F.lit(True))
        pairs = pairs.filter((F.col("p.class") != F.col("m.class")) & near_enough).select(
            F.col("p.node").alias("pivot"), "m.node").distinct()
        found = stored(measured(docs, keys, pairs, k), "pivot-distances")
        if near is None:
            first, near = pivots.select("region", F.col("pivots")[0]["node"].alias("pivot")), found
        new = found.filter(linked).select(F.col("pivot").alias("src"), F.col("node").alias("dst"))
        links = new if links is None else links.unionByName(new)
        classes = component_labels(links).withColumnRenamed("component", "class")

    # What is left: regions with members of several classes.  Those outside the
    # largest class meet all others within reach.
    placed = open_regions(regions, classes)
    largest = placed.groupBy("region", "class").agg(F.count(F.lit(1)).alias("n")).groupBy("region").agg(
        F.max(F.struct("n", "class"))["class"].alias("main"))
    distance = near.select("pivot", "node", (1 - F.col("shared") / (F.col("n_pivot") + F.col("n_node") - F.col("shared"))).alias("distance"))
    placed = stored(placed.join(largest, "region").join(first, "region").join(distance, ["pivot", "node"], "left").select(
        "region", "main", F.struct("node", "class", "distance", "n_shingles", "rest", "bits").alias("m")), "open-regions")
    left = placed.filter("m.class <> main").select("region", F.col("m").alias("l"))
    window = F.lit(1 - percent / 100 + 1e-9)
    l, m = F.col("l"), F.col("m")
    both = left.join(placed, "region").filter(
        (m["class"] != l["class"]) & ((m["class"] == F.col("main")) | (l["node"] < m["node"])) & possible(l, m) & alike(l, m)
        & F.coalesce(F.abs(m["distance"] - l["distance"]) <= window, F.lit(True)))
    rest = both.select(F.least("l.node", "m.node").alias("pivot"), F.greatest("l.node", "m.node").alias("node")).distinct()
    more = measured(docs, keys, rest, k).filter(linked)
    links = stored(links.unionByName(more.select(F.col("pivot").alias("src"), F.col("node").alias("dst"))), "links")

    classes = component_labels(links).withColumnRenamed("component", "class")
    named = keys.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    smallest = named.filter("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("component_id"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "row")))["row"].alias("first_row"))
    return named.join(smallest, "class", "left").select(
        "doc_id", "row", "n_shingles", "class", "first_row", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_classes(docs: DataFrame, percent: int = 80, k: int = 5) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Two documents link when 100 x shared shingles >= ``percent`` x all shingles
    of both; ``component_id`` is the smallest doc_id that links lead to, the
    document's own included.  Documents without words (null, empty) link with
    nothing.  Repeated rows are one class; rows that share an id but not the text
    are judged by their texts.  Other columns are not read.
    """
    return classes_by_row(docs, percent, k).select("doc_id", "n_shingles", "component_id")


def with_classes(docs: DataFrame, percent: int = 80, k: int = 5) -> DataFrame:
    """The documents with a column ``near_class``, equal for near-duplicates; without words, for equal texts."""
    classes = classes_by_row(docs, percent, k).filter("n_shingles > 0").select(
        F.col("row").alias("_row_key"), F.col("class").alias("near_class")).distinct()
    return docs.withColumn("_row_key", row_key()).join(classes, "_row_key", "left").withColumn(
        "near_class", F.coalesce("near_class", F.xxhash64("text"))).drop("_row_key")


def first_of_each_class(docs: DataFrame, percent: int = 80, k: int = 5) -> DataFrame:
    """The documents without near-duplicates: of each class the one with the smallest id stays, columns unchanged.

    Documents without words all stay.  Rows with a null id stay as well, and a
    repeated row of a kept document stays once.  Rows that share an id but not the
    text are judged by their texts.
    """
    dropped = classes_by_row(docs, percent, k).filter("doc_id is not null and n_shingles > 0 and row <> first_row").select(
        F.col("row").alias("_row_key")).distinct()
    kept = join_small(docs.withColumn("_row_key", row_key()), dropped, "_row_key", "left_anti")
    named = kept.filter(F.col("doc_id").isNotNull()).dropDuplicates(["_row_key"])
    return kept.filter(F.col("doc_id").isNull()).unionByName(named).drop("_row_key")
