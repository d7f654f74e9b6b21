"""All pairs of nearly parallel vectors, found by walking two cover trees at once.

On unit vectors, a cosine threshold is a Euclidean distance.  A cover tree holds
its points in nested levels with halving radii: every point of a level lies
within the level's radius of its parent.  Two trees are walked together from
their roots.  A pair of nodes is dropped when its centres are further apart than
the threshold plus both covering radii, since then no points below can link;
only surviving pairs are opened at the next level, down to exact comparison.

Vectors are dealt into blocks of bounded size, and every two blocks meet once.
The blocks' trees are written once and read again for each meeting, so the space
they take grows with the vectors, not with the pairs of blocks.  Equal vectors
are one point with a weight, and blocks report link counts and a spanning
forest, not pairs, so a large group of copies stays small.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.frames import stored
from threadpulse.operators.similarity import components

BLOCK_POINTS = 4096
TILE = 1024  # rows of a distance matrix computed at once
SLACK = 1e-7  # bounds are widened by more than rounding can amount to


def unit_vectors(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """(usable, unit vectors of the usable rows) in double precision.

    A vector is usable when it is not null or empty, holds only finite numbers
    and is not zero.
    """
    usable = np.zeros(len(vectors), bool)
    rows = []
    for i, v in enumerate(vectors):
        v = np.zeros(0) if v is None else np.asarray(v, dtype=np.float64)
        size = np.abs(v).max(initial=0.0) if np.isfinite(v).all() else 0.0
        if size > 0:
            v = v / size  # keeps squares in range
            usable[i] = True
            rows.append(v / np.sqrt(v @ v))
    return usable, np.array(rows, dtype=object) if len({len(r) for r in rows}) > 1 else np.array(rows)


class CoverTree:
    """Nested levels over unit vectors: ``levels[d]`` lists (centres, covering radii, children by node)."""

    def __init__(self, points: np.ndarray, smallest: float = 0.25):
        self.points = points
        below, radius = np.arange(len(points)), smallest
        self.levels = [{"centres": below, "radii": np.zeros(len(points)), "children": None}]
        while len(below) > 1:
            centres, member = self._net(below, radius)
            # A level that hardly gathers anything is not worth a stop.
            if 2 * len(centres) <= len(below) or radius >= 2:
                self.levels.append(self._level(centres, member, below))
                below = centres
            radius *= 2
        self.levels.reverse()
        # Radii must cover all points below, not only the next level.
        for above, under in zip(self.levels[-2::-1], self.levels[:0:-1]):
            for i, children in enumerate(above["children"]):
                reach = self._distance(above["centres"][i:i + 1], under["centres"][children])[0] + under["radii"][children]
                above["radii"][i] = reach.max()

    @classmethod
    def restored(cls, points: np.ndarray, levels: list[dict]) -> CoverTree:
        """A tree from the parts of one grown elsewhere."""
        tree = cls.__new__(cls)
        tree.points, tree.levels = points, levels
        return tree

    def _distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * self.points[a] @ self.points[b].T))

    def _net(self, own: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Centres more than ``radius`` apart, and for each of ``own`` its centre's place."""
        least = 1 - radius * radius / 2  # cosine at that distance
        member = np.full(len(own), -1)
        centres: list[int] = []
        for lo in range(0, len(own), TILE):
            part = np.arange(lo, min(lo + TILE, len(own)))
            if centres:
                near = self.points[own[part]] @ self.points[own[centres]].T
                best = near.argmax(axis=1)
                inside = near[np.arange(len(part)), best] >= least
                member[part[inside]] = best[inside]
            open_points = part[member[part] < 0]
            near = self.points[own[open_points]] @ self.points[own[open_points]].T >= least
            taken = np.zeros(len(open_points), bool)
            for i in range(len(open_points)):
                if not taken[i]:
                    new = near[i] & ~taken
                    new[i] = True
                    member[open_points[new]] = len(centres)
                    taken |= new
                    centres.append(open_points[i])
        return own[centres], member

    def _level(self, centres: np.ndarray, member: np.ndarray, below: np.ndarray) -> dict:
        order = np.argsort(member, kind="stable")
        children = np.split(order, np.cumsum(np.bincount(member, minlength=len(centres)))[:-1])
        gap = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ij,ij->i", self.points[below], self.points[centres[member]])))
        radii = np.zeros(len(centres))
        np.maximum.at(radii, member, gap)
        return {"centres": centres, "radii": radii, "children": children}


def linked_points(a: CoverTree, b: CoverTree, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index arrays (in a, in b) of all points with at least this cosine, in pieces of bounded size."""
    reach = math.sqrt(max(0.0, 2 - 2 * cosine)) + SLACK
    depth_a, depth_b = len(a.levels), len(b.levels)

    def opened(level: dict, nodes: np.ndarray) -> np.ndarray:
        return np.concatenate([level["children"][x] for x in nodes])

    def walk(da: int, na: np.ndarray, db: int, nb: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Nodes ``na`` of level da, each against all of ``nb`` of level db."""
        la, lb = a.levels[da], b.levels[db]
        more_a, more_b = da + 1 < depth_a, db + 1 < depth_b
        for lo in range(0, len(na), TILE):
            own = na[lo:lo + TILE]
            dots = a.points[la["centres"][own]] @ b.points[lb["centres"][nb]].T
            if not more_a and not more_b:  # the deepest nodes are the points themselves
                i, j = np.nonzero(dots >= cosine)
                if len(i):
                    yield own[i], nb[j]
                continue
            most = reach + la["radii"][own][:, None] + lb["radii"][nb][None, :] + SLACK
            near = 2 - 2 * dots <= most * most  # distance <= most, without the square root
            # Each node goes on with its own surviving partners only, so a dropped pair never returns.
            if more_a:
                for i in np.flatnonzero(near.any(axis=1)):
                    partners = nb[near[i]]
                    yield from walk(da + 1, la["children"][own[i]], db + more_b, opened(lb, partners) if more_b else partners)
            else:
                for j in np.flatnonzero(near.any(axis=0)):
                    yield from walk(da, own[near[:, j]], db + 1, lb["children"][nb[j]])

    if len(a.points) and len(b.points):
        yield from walk(0, np.arange(len(a.levels[0]["centres"])), 0, np.arange(len(b.levels[0]["centres"])))


def spanning_links(a: np.ndarray, b: np.ndarray, label: dict[int, int]) -> None:
    """Merge the classes of linked points in ``label`` (point to smaller point)."""

    def root(x: int) -> int:
        while label.get(x, x) != x:
            label[x] = label.get(label[x], label[x])
            x = label[x]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        x, y = root(x), root(y)
        if x != y:
            label[max(x, y)] = min(x, y)


def block_pairs(trees: DataFrame) -> DataFrame:
    """(i, j, one, other): every two blocks of vectors of one length, i <= j, with their trees.

    The tasks read the stored trees side by side; nothing is shuffled.
    """
    a = trees.select("size", F.col("own").alias("i"), F.col("tree").alias("one"))
    b = trees.select(F.col("size").alias("other_size"), F.col("own").alias("j"), F.col("tree").alias("other"))
    same = (F.col("size") == F.col("other_size")) & (F.col("i") <= F.col("j"))
    return a.join(b.hint("shuffle_replicate_nl"), same).select("i", "j", "one", "other")


def link_vectors(vectors: DataFrame, cosine: float = 0.9, key: str = "vec_id", vector: str = "embedding",
                 block: int = BLOCK_POINTS) -> DataFrame:
    """One row per vector: key, n_links, component_id, kept.

    Two vectors link when their cosine, in double precision, is at least
    ``cosine``.  ``component_id`` is the smallest key that links lead to, the
    vector's own included; ``kept`` marks the vector that gives its component its
    name.  Vectors that are null, empty, zero or hold null or non-finite numbers,
    and vectors of another length, link with nothing.  Repeated rows link with
    each other.  Other columns are not read.
    """
    kind = vectors.schema[key].dataType.simpleString()

    def normalise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            usable, units = unit_vectors(frame["vector"])
            points: list = [None] * len(frame)
            for i, unit in zip(np.flatnonzero(usable), units):
                points[i] = np.asarray(unit, dtype=np.float64).tobytes()
            yield pd.DataFrame({"key": frame["key"], "unit": points})

    units = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")).mapInPandas(
        normalise, f"key {kind}, unit binary").withColumn("point", F.xxhash64("unit", F.length("unit")))
    units = stored(units, "unit-vectors")
    points = units.filter("unit is not null").groupBy("point").agg(F.first("unit").alias("unit"), F.count(F.lit(1)).alias("weight"))
    points = stored(points.withColumn("size", F.length("unit")), "distinct-vectors")
    blocks = max(1, math.ceil(points.count() / block))
    own = F.pmod(F.xxhash64("point", F.lit(1)), F.lit(blocks)).cast("int")

    def grow(frame: pd.DataFrame) -> pd.DataFrame:
        tree = CoverTree(np.stack([np.frombuffer(u) for u in frame["unit"]]))
        block = tree.points, tree.levels, frame["point"].to_numpy(np.int64), frame["weight"].to_numpy(np.int64)
        return pd.DataFrame({"size": frame["size"].iloc[:1], "own": frame["own"].iloc[:1], "tree": [pickle.dumps(block)]})

    trees = stored(points.withColumn("own", own).groupBy("size", "own").applyInPandas(grow, "size int, own int, tree binary"), "cover-trees")

    def meet(i: int, j: int, one: bytes, other: bytes) -> pd.DataFrame:
        (*a, ka, wa), (*b, kb, wb) = pickle.loads(one), pickle.loads(other)
        links, label = dict.fromkeys(np.concatenate([ka, kb]).tolist(), 0), {}
        count_a, count_b = np.zeros(len(ka), np.int64), np.zeros(len(kb), np.int64)
        for p, q in linked_points(CoverTree.restored(*a), CoverTree.restored(*b), cosine):
            if i == j:
                p, q = p[p != q], q[p != q]
            np.add.at(count_a, p, wb[q])
            if i != j:
                np.add.at(count_b, q, wa[p])
            spanning_links(ka[p], kb[q], label)
        for k, n in [*zip(ka.tolist(), count_a.tolist()), *(zip(kb.tolist(), count_b.tolist()) if i != j else ())]:
            links[k] += n
        rows = [(k, n, label.get(k, k)) for k, n in links.items() if n]
        return pd.DataFrame(rows, columns=["point", "links", "root"])

    def meet_all(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in frame.itertuples(index=False):
                yield meet(*pair)

    found = stored(block_pairs(trees).mapInPandas(meet_all, "point long, links long, root long"), "vector-links")
    counts = found.groupBy("point").agg(F.sum("links").alias("links"))
    classes = components(found.filter("point <> root").select(F.col("point").alias("src"), F.col("root").alias("dst")))
    placed = points.select("point", "weight").join(counts, "point", "left").join(
        classes.select(F.col("doc_id").alias("point"), F.col("component").alias("class")), "point", "left").select(
        "point", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("class", "point").alias("class"))
    named = units.select("key", F.when(F.col("unit").isNotNull(), F.col("point")).alias("point")).join(placed, "point", "left")
    smallest = named.filter("class is not null").groupBy("class").agg(F.min("key").alias("smallest"))
    return named.join(smallest, "class", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("smallest", "key").alias("component_id"),
        F.coalesce(F.col("key") == F.coalesce("smallest", "key"), F.lit(True)).alias("kept"))
