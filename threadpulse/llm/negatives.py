"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are exact inner products of integer vectors, found by table lookups (the method
of the Four Russians).  For every eight dimensions of an anchor, a table holds the sums
of all 256 subsets of its components.  The other vectors are cut into bit planes, and
eight dimensions of one plane are one byte: the place to look up.  Adding the lookups of
a plane and shifting from plane to plane gives the whole product without a
multiplication.  A table row holds the sums of many anchors side by side, so one lookup
serves them all.

Anchors and vectors are packed into blocks of bounded size, and every block of anchors
meets every block of vectors in one task.  They meet twice: once for the positives, where
only vectors of an anchor's own label are scored, and once for the negatives.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.llm.frames import stored

SCALE = 256  # a component x counts as floor(SCALE * x)
BLOCK_VECTORS = 8192
BLOCK_ANCHORS = 1024
# Vectors and anchors scored at once, so that tables and sums stay in the processor's cache.
TILE_VECTORS, TILE_ANCHORS = 256, 128


def whole_numbers(vectors: pd.Series) -> np.ndarray:
    """One row of 64-bit integers for each vector, filled up with zeros to a multiple of eight dimensions."""
    longest = max((len(v) for v in vectors), default=0)
    values = np.zeros((len(vectors), max(8, -(-longest // 8) * 8)))
    for i, v in enumerate(vectors):
        values[i, :len(v)] = v
    with np.errstate(over="ignore"):
        return np.clip(np.floor(SCALE * values), -(1 << 62), 1 << 62).astype(np.int64)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """(plane, eight dimensions, vector): the bytes of each bit of the two's complement, sign first."""
    size = max(int(values.max(initial=0)), -int(values.min(initial=0)) - 1).bit_length() + 1
    planes = [np.packbits(((values >> p) & 1).astype(np.uint8), axis=1, bitorder="little").T for p in reversed(range(size))]
    return np.ascontiguousarray(planes)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(eight dimensions, byte, anchor): for each byte the sum of the components whose bit is set."""
    parts = anchors.T.reshape(-1, 8, len(anchors))
    tables = np.zeros((len(parts), 256, len(anchors)), dtype=anchors.dtype)
    for j in range(8):
        tables[:, 1 << j:2 << j] = tables[:, :1 << j] + parts[:, j, None]
    return tables


def looked_up(planes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """(vector, anchor): inner products, added up plane by plane."""
    total = np.zeros((planes.shape[2], tables.shape[2]), dtype=tables.dtype)
    found = np.empty_like(total)
    for p, plane in enumerate(planes):
        total += total
        for places, table in zip(plane, tables):
            np.take(table, places, axis=0, out=found)
            if p:
                total += found
            else:
                total -= found  # the sign's plane counts down
    return total


def scores(planes: np.ndarray, anchors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(number of the first anchor, anchors x vectors): exact scores of a few anchors at a time.

    A score beyond 64 bits counts as the largest or smallest 64-bit number.
    """
    groups = min(planes.shape[1], anchors.shape[1] // 8)  # missing dimensions count as zeros
    planes, anchors = planes[:, :groups], anchors[:, :8 * groups]
    size = int(np.abs(anchors).astype(np.float64).sum(axis=1).max(initial=0)) << len(planes)
    for first in range(0, len(anchors), TILE_ANCHORS):
        own = anchors[first:first + TILE_ANCHORS]
        tables = subset_sums(own.astype(np.int32) if size < 1 << 31 else own)
        out = np.empty((len(own), planes.shape[2]), dtype=np.int64)
        for at in range(0, planes.shape[2], TILE_VECTORS):
            tile = planes[:, :, at:at + TILE_VECTORS]
            found = looked_up(tile, tables)
            if size >= 1 << 62:
                rough = looked_up(tile, subset_sums(own.astype(np.float64)))
                limits = np.iinfo(np.int64)
                found = np.where(rough >= 2.0 ** 63, limits.max, np.where(rough <= -(2.0 ** 63), limits.min, found))
            out[:, at:at + TILE_VECTORS] = found.T
        yield first, out


def positives_of(vectors: tuple, anchors: tuple, count: int) -> list[tuple]:
    """(anchor_id, positive_id, positive_score): each anchor's best vectors of its own label in this block."""
    ids, labels, planes = vectors
    rows = []
    for label in np.intersect1d(labels, anchors[1]):
        same, mine = np.flatnonzero(labels == label), np.flatnonzero(anchors[1] == label)
        for first, found in scores(planes[:, :, same], anchors[2][mine]):
            for a, own in zip(anchors[0][mine[first:first + len(found)]], found):
                best = np.argsort(-own, kind="stable")[:count + 1]
                rows += [(a, ids[same[i]], own[i]) for i in best if ids[same[i]] != a][:count]
    return rows


def negatives_of(vectors: tuple, anchors: tuple, count: int, low: int, high: int) -> list[tuple]:
    """(anchor_id, positive_id, positive_score, negative_id, negative_score): for each positive the best of this block."""
    ids, labels, planes = vectors
    rows = []
    for first, found in scores(planes, anchors[2]):
        for i, own in enumerate(found, first):
            windows = [(-(-low * int(s) // 100), high * int(s) // 100, p, s) for p, s in anchors[3][i]]
            near = np.flatnonzero((own >= min(w[0] for w in windows)) & (own <= max(w[1] for w in windows)) & (labels != anchors[1][i]))
            near = near[np.argsort(-own[near], kind="stable")]
            falling = -own[near]
            for least, most, p, s in windows:
                at = np.searchsorted(falling, -most)
                rows += [(anchors[0][i], p, s, ids[j], own[j]) for j in near[at:at + count] if own[j] >= least]
    return rows


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, embedding) of the rows that take part; of several rows with one id, the smallest."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound).groupBy("vec_id").agg(
        F.min(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.label", "v.embedding")


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and embedding; ``anchors`` is a condition on vec_id.
    An anchor's positives are the ``positives`` best other rows of its label; its
    negatives for one of them are the ``negatives`` best rows of other labels that score
    ``low`` to ``high`` percent of it.  Equal scores are ordered by vec_id.

    Rows with a null id, label, vector or component, or a component that is not finite,
    take no part.  Repeated rows count once.  Vectors of different lengths are filled up
    with zeros.  Fewer fitting rows than asked for give fewer rows, none give none.
    """
    rows = stored(usable_vectors(vectors), "labelled-vectors")
    n, m = rows.agg(F.count(F.lit(1)), F.count(F.when(anchors, 1))).first()
    blocks, groups = max(1, -(-n // BLOCK_VECTORS)), max(1, -(-m // BLOCK_ANCHORS))

    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("vec_id")
        pack = frame["vec_id"].to_numpy(), frame["label"].to_numpy(), bit_planes(whole_numbers(frame["embedding"]))
        return pd.DataFrame({"block": frame["block"].iloc[:1], "pack": [pickle.dumps(pack)]})

    def packed_anchors(frame: pd.DataFrame) -> pd.DataFrame:
        known = [[(p["positive_id"], p["positive_score"]) for p in own] for own in frame["positives"]]
        pack = frame["vec_id"].to_numpy(), frame["label"].to_numpy(), whole_numbers(frame["embedding"]), known
        return pd.DataFrame({"anchor_block": frame["anchor_block"].iloc[:1], "pack": [pickle.dumps(pack)]})

    def every(name: str, count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    left = stored(rows.select("*", block).groupBy("block").applyInPandas(packed, "block int, pack binary"), "vector-blocks").select(
        "block", "pack", every("anchor_block", groups))

    def meet(chosen: DataFrame, found, schema: str) -> DataFrame:
        """Rows that ``found`` makes of each block of vectors and each block of the chosen anchors."""
        def both(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
            made = found(pickle.loads(a["pack"].iloc[0]), pickle.loads(b["pack"].iloc[0])) if len(a) and len(b) else []
            return pd.DataFrame(made, columns=[c.split()[0] for c in schema.split(", ")])

        group = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int").alias("anchor_block")
        right = chosen.select("*", group).groupBy("anchor_block").applyInPandas(packed_anchors, "anchor_block int, pack binary").select(
            "anchor_block", "pack", every("block", blocks))
        return left.groupBy("block", "anchor_block").cogroup(right.groupBy("block", "anchor_block")).applyInPandas(both, schema)

    none = F.array().cast("array<struct<positive_id: long, positive_score: long>>")
    chosen = rows.filter(anchors)
    found = meet(chosen.withColumn("positives", none), lambda v, a: positives_of(v, a, positives),
                 "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    known = stored(found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")
    found = meet(chosen.join(known, chosen["vec_id"] == known["anchor_id"]).drop("anchor_id"),
                 lambda v, a: negatives_of(v, a, negatives, low, high),
                 "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
