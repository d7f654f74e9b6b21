"""Approximate nearest neighbours by counting collisions on single projections.

Every vector is projected on a number of random lines, and each line keeps its
vectors sorted (after Huang et al., 2015).  A query opens a window around its own
place on each line and counts in how many windows a vector falls.  Close vectors
fall in most of them.  Those that reach a threshold are verified by their true
distance; if that does not settle the answer, all windows widen by a fixed
factor and only what they gain is counted.

The index is dealt into shards of bounded size, and queries into blocks; each
block searches each shard, and the best of all shards are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.llm.frames import stored

SHARD_VECTORS = 16_384
QUERY_BLOCK = 2048
# Squares of numbers below this stay in range; a vector this many times larger than most is an outlier.
SQUARES_FIT = 1e150
OUTLIER = 1e4


@dataclass(frozen=True)
class SearchSettings:
    """``lines`` projections; windows of half-width ``width`` x radius; radii grow by ``factor``.

    A vector is verified once it lies in ``share`` of the windows.  A query ends
    when its k-th best verified vector lies within ``stop`` x radius, or all
    vectors have been verified.
    """

    lines: int = 128
    width: float = 1.36
    factor: float = 1.1
    share: float = 0.8
    stop: float = 1.0
    seed: int = 7


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision; very large numbers are scaled by a power of two, which is exact."""
    largest = np.maximum(np.abs(vectors).max(axis=1, initial=0.0), np.abs(query).max(initial=0.0))
    if largest.max(initial=0.0) < SQUARES_FIT:
        gap = vectors - query
        return np.sqrt(np.einsum("ij,ij->i", gap, gap))
    scale = np.where(largest < SQUARES_FIT, 0, np.frexp(largest)[1])
    gap = np.ldexp(vectors, -scale[:, None]) - np.ldexp(query, -scale[:, None])
    with np.errstate(over="ignore"):
        return np.ldexp(np.sqrt(np.einsum("ij,ij->i", gap, gap)), scale)


def nearest(distance: np.ndarray, seen: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
    """(indexes, distances) of the k nearest measured vectors but ``own``; ties go to the smaller index."""
    best = np.flatnonzero(seen)
    best = best[best != own]
    best = best[np.argsort(distance[best], kind="stable")[:k]]
    return best, distance[best]


class CollisionIndex:
    """Sorted projections of one shard.

    Vectors far larger than most are not indexed, as windows would take long to reach
    them; every query measures them.  ``measured`` counts the distances taken so far.
    """

    def __init__(self, vectors: np.ndarray, settings: SearchSettings = SearchSettings()):
        self.vectors, self.settings, self.measured = vectors, settings, 0
        self.lines = np.random.default_rng(settings.seed).normal(size=(vectors.shape[1], settings.lines))
        size = np.abs(vectors).max(axis=1)
        self.limit = min(OUTLIER * float(np.median(size)), SQUARES_FIT)
        self.outliers = np.flatnonzero(size > self.limit)
        places = np.where(size[:, None] > self.limit, 0.0, vectors) @ self.lines
        self.order = np.argsort(places, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(places.T, self.order, axis=1)
        # Start at a radius that covers few vectors: a fraction of the typical spread.
        self.first_radius = max(float(np.median(np.std(places, axis=0))) * 0.5, 1e-12)

    def search(self, query: np.ndarray, k: int, own: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """(indexes, distances) of the k nearest verified vectors; ``own`` is left out."""
        s, n = self.settings, len(self.vectors)
        hits = np.zeros(n, dtype=np.int16)
        distance = np.full(n, np.inf)
        seen = np.zeros(n, bool)
        first = self.outliers if np.abs(query).max() <= self.limit else np.arange(n)
        distance[first] = distances(self.vectors[first], query)
        seen[first] = True
        self.measured += len(first)
        if own >= 0:
            seen[own] = True
        if seen.all():
            return nearest(distance, seen, k, own)
        centre = query @ self.lines
        lo = hi = None
        radius, needed = self.first_radius, math.ceil(s.share * s.lines)
        while True:
            half = s.width * radius
            left = np.array([np.searchsorted(row, c - half, "left") for row, c in zip(self.sorted, centre)])
            right = np.array([np.searchsorted(row, c + half, "right") for row, c in zip(self.sorted, centre)])
            for line in range(s.lines):
                order = self.order[line]
                if lo is None:
                    hits[order[left[line]:right[line]]] += 1
                else:  # only what the window has gained
                    hits[order[left[line]:lo[line]]] += 1
                    hits[order[hi[line]:right[line]]] += 1
            lo, hi = left, right
            new = np.flatnonzero((hits >= needed) & ~seen)
            if len(new):
                distance[new] = distances(self.vectors[new], query)
                seen[new] = True
                self.measured += len(new)
            if own >= 0:
                distance[own] = np.inf
            if seen.all() or (n >= k and np.partition(distance, k - 1)[k - 1] <= s.stop * radius):
                return nearest(distance, seen, k, own)
            radius *= s.factor


def finite_vector(v) -> np.ndarray | None:
    """The vector in double precision, or None if it is null, empty, zero or not finite."""
    if v is None:
        return None
    v = np.asarray(v, dtype=np.float64)
    return v if len(v) and np.isfinite(v).all() and v.any() else None


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding",
                       settings: SearchSettings = SearchSettings(), shard: int = SHARD_VECTORS) -> DataFrame:
    """The k nearest vectors found for each query: query_id, rank (from 1), the key, score.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller key.  A query does not find rows with its own key.  Vectors that are
    null, empty, zero or hold null or non-finite numbers take no part, as queries
    or as neighbours, and vectors only meet others of their length.  Repeated
    query rows count once; repeated candidate rows are one candidate.  Other
    columns are not read.
    """
    kind = vectors.schema[key].dataType.simpleString()

    def usable(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            points = [finite_vector(v) for v in frame["vector"]]
            keep = [p is not None for p in points]
            yield pd.DataFrame({"key": frame["key"][keep], "point": [p.tobytes() for p in points if p is not None]})

    def prepared(frame: DataFrame, name: str) -> DataFrame:
        rows = frame.filter(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(vector).alias("vector"))
        return stored(rows.mapInPandas(usable, f"key {kind}, point binary").distinct(), name)

    index, asked = prepared(vectors, "search-vectors"), prepared(queries, "search-queries")
    shards, blocks = (max(1, math.ceil(f.count() / n)) for f, n in ((index, shard), (asked, QUERY_BLOCK)))
    spread = lambda n: F.pmod(F.xxhash64("key", "point"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = index.select("key", "point", F.length("point").alias("size"), spread(shards).alias("shard"), every(blocks).alias("block"))
    asked = asked.select("key", "point", F.length("point").alias("size"), every(shards).alias("shard"), spread(blocks).alias("block"))

    def search(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(index) and len(asked):
            index = index.sort_values("key", kind="stable")  # ties then go to the smaller key
            keys = index["key"].to_numpy()
            own = CollisionIndex(np.stack([np.frombuffer(p) for p in index["point"]]), settings)
            for q, point in zip(asked["key"], asked["point"]):
                same = np.flatnonzero(keys == q)
                found, distance = own.search(np.frombuffer(point), k + max(0, len(same) - 1), same[0] if len(same) else -1)
                rows += [(q, keys[i], d) for i, d in zip(found, distance) if keys[i] != q]
        return pd.DataFrame(rows, columns=["query_id", "found", "score"])

    found = index.groupBy("size", "shard", "block").cogroup(asked.groupBy("size", "shard", "block")).applyInPandas(
        search, f"query_id {kind}, found {kind}, score double")
    best = found.groupBy("query_id", "found").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "found"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("found").alias(key), "score")
