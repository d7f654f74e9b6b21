import numpy as np
import pytest

from threadpulse.llm.cover_tree import CoverTree, block_pairs, link_vectors, linked_points
from threadpulse.llm.neighbours import CollisionIndex, nearest_neighbours


def plain_links(keys, vectors, cosine):
    """All pairs; rows are (key, links, smallest key reached)."""
    good = [v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v) for v in vectors]
    unit = [np.array(v, float) / np.linalg.norm(np.array(v, float)) if g else None for v, g in zip(vectors, good)]
    label, links = list(range(len(keys))), [0] * len(keys)
    for i in range(len(keys)):
        for j in range(i):
            if good[i] and good[j] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= cosine:
                links[i] += 1
                links[j] += 1
                a, b = label[i], label[j]
                label = [b if x == a else x for x in label]
    smallest = {x: min(k for k, y in zip(keys, label) if y == x) for x in set(label)}
    return sorted((k, n, smallest[x], k == smallest[x]) for k, n, x in zip(keys, links, label))


def made_up(rng, n=240, dim=8):
    centres = rng.normal(size=(n // 6, dim))
    rows = [(centres[i % len(centres)] + rng.normal(size=dim) * rng.choice([0.01, 0.2, 0.5])).tolist() for i in range(n)]
    return rows + [rows[0]] * 12 + [[2 * x for x in rows[1]]] + [
        None, [], [0.0] * dim, [float("nan")] * dim, [None] * dim, [float("inf")] + [1.0] * (dim - 1), [1.0, 2.0], [1.0, 2.0]]


@pytest.mark.parametrize("block", [50, 4096])
def test_links_equal_all_pairs(spark, block):
    vectors = made_up(np.random.default_rng(1))
    keys = list(np.random.default_rng(2).permutation(len(vectors)).tolist())
    table = spark.createDataFrame([(k, v, 1) for k, v in zip(keys, vectors)], "vec_id long, embedding array<double>, links int")
    assert sorted(map(tuple, link_vectors(table, block=block).collect())) == plain_links(keys, vectors, 0.9)


def test_trees_find_every_pair():
    rng = np.random.default_rng(4)
    for spread in (0.05, 0.4, 2.0):
        points = np.repeat(rng.normal(size=(40, 6)), 30, axis=0) + spread * rng.normal(size=(1200, 6))
        points /= np.linalg.norm(points, axis=1)[:, None]
        a, b = points[::2], points[1::2]
        found = {p for i, j in linked_points(CoverTree(a), CoverTree(b), 0.8) for p in zip(i.tolist(), j.tolist())}
        assert found == set(zip(*(x.tolist() for x in np.nonzero(a @ b.T >= 0.8))))


def test_sample_and_odd_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        table = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet")
        rows = table.select("vec_id", "embedding").collect()
        expected = plain_links([r[0] for r in rows], [r[1] for r in rows], 0.9)
        assert sorted(map(tuple, link_vectors(table).collect())) == expected
    assert link_vectors(table.limit(0)).count() == 0


def nearest(table, key, vector, k):
    rows = [(np.linalg.norm(np.array(v, float) - np.array(vector, float)), i) for i, v in table if i != key]
    return sorted(rows)[:k]


def test_recall_and_scores(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    found = {}
    for r in nearest_neighbours(table, table.filter("vec_id % 100 = 0"), shard=2000).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["score"], r["vec_id"])
    hits = total = 0
    for key, vector in rows:
        if key % 100 == 0:
            expected = nearest(rows, key, vector, 10)
            own = [found[key][rank] for rank in range(1, 11)]
            assert own == sorted(own)
            hits += len({i for _, i in own} & {i for _, i in expected})
            total += 10
    assert hits / total >= 0.95, hits / total


def test_odd_vectors_take_no_part(spark):
    vectors = made_up(np.random.default_rng(3), n=30)
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, score int")
    out = nearest_neighbours(table, table, k=3).collect()
    asked = {r["query_id"] for r in out}
    assert asked == set(range(43)) | {49, 50}
    assert [(r["vec_id"], r["score"]) for r in out if r["query_id"] == 49] == [(50, 0.0)]
    copies = sorted((r["rank"], r["vec_id"], r["score"]) for r in out if r["query_id"] == 30)
    assert copies == [(1, 0, 0.0), (2, 31, 0.0), (3, 32, 0.0)]
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_a_full_shard_is_searched_without_measuring_most_of_it():
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(300, 64))[rng.integers(0, 300, 16_384)] + 0.9 * rng.normal(size=(16_384, 64))
    index, hits = CollisionIndex(vectors), 0
    for q in range(0, 16_384, 512):
        gaps = np.linalg.norm(vectors - vectors[q], axis=1)
        gaps[q] = np.inf
        hits += len(set(index.search(vectors[q], 10, q)[0]) & set(np.argsort(gaps)[:10]))
    assert hits >= 0.9 * 320 and index.measured < 0.3 * 32 * 16_384


def test_very_large_vectors_have_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(60, 4)).tolist() + [[x, 0.0, 0.0, 1.0] for x in (1e160, 1.2e160, 1.7e308, -1.7e308, 1e60)]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in nearest_neighbours(table, table, k=64).collect()}
    assert len(found) == 65 * 64
    assert found[60, 1][0] == 61 and abs(found[60, 1][1] / 0.2e160 - 1) < 1e-12
    assert found[62, 64] == (63, float("inf")) and found[63, 64] == (62, float("inf"))
    for q in range(60):
        assert [found[q, r][0] for r in range(1, 60)] == [i for _, i in nearest(list(enumerate(vectors[:60])), q, vectors[q], 59)]


def test_blocks_meet_once_without_a_shuffle(spark, scratch):
    rows = [(8, i, bytes([i])) for i in (0, 1, 3)] + [(16, i, bytes([9, i])) for i in (0, 1)]
    spark.createDataFrame(rows, "size int, own int, tree binary").write.parquet(f"{scratch}/trees")
    pairs = block_pairs(spark.read.parquet(f"{scratch}/trees"))
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()
    want = [(a[1], b[1], a[2], b[2]) for a in rows for b in rows if a[0] == b[0] and a[1] <= b[1]]
    assert sorted((r["i"], r["j"], bytes(r["one"]), bytes(r["other"])) for r in pairs.collect()) == sorted(want)
