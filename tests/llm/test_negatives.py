import math
import random

import numpy as np
from pyspark.sql import functions as F

from threadpulse.llm import negatives
from threadpulse.llm.negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id string"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, l, "other") for i, v, l in rows], SCHEMA).repartition(3)


def brute_force(rows, is_anchor, positives=5, negatives=3):
    """Plain Python over exact integers."""
    usable = {i: ([math.floor(256 * float(np.float32(x))) for x in v], l) for i, v, l in rows
              if i is not None and l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (own, label) in usable.items():
        if not is_anchor(a):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(own, v)), i, l) for i, (v, l) in usable.items() if i != a)
        for ps, p, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and 50 * -ps <= 100 * -r[0] <= 95 * -ps][:negatives]
            out += [(a, p, k, n, -ps, -ns) for k, (ns, n, _) in enumerate(fits, 1)]
    return sorted(out)


def test_equals_brute_force_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 20)
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0.05, 0.2) for _ in range(12)], rng.choice([1, 1, 2, 3])) for i in range(600)]
    rows += [(600 + i, rows[i][1], rows[i][2] % 3 + 1) for i in range(60)]  # ties
    got = sorted(tuple(r) for r in mine_hard_negatives(frame(spark, rows), F.col("vec_id") % 10 == 0).collect())
    assert got == brute_force(rows, lambda i: i % 10 == 0) and got


def test_odd_rows_take_no_part_and_sizes_may_differ(spark):
    rows = [(0, [1.0, 0.5], 1), (1, [1.0], 1), (2, [0.7, 0.1, 9.0], 2), (3, None, 2), (4, [float("nan"), 1.0], 2), (5, [None, 1.0], 2),
            (6, [float("inf"), 1.0], 1), (7, [0.6, 0.3], None), (None, [0.6, 0.3], 2), (8, [], 2), (9, [0.0, 0.0], 1), (10, [-1.0, 0.0], 1)]
    got = sorted(tuple(r) for r in mine_hard_negatives(frame(spark, rows + rows), F.col("vec_id") == 0).collect())
    assert got == brute_force(rows, lambda i: i == 0) and got
    assert mine_hard_negatives(frame(spark, []), F.col("vec_id") == 0).count() == 0
    assert mine_hard_negatives(frame(spark, rows), F.lit(False)).count() == 0


def test_scores_are_exact_for_large_components_and_end_at_64_bits():
    values = np.array([[3e9, -2.5, 0, 1], [-7e5, 1e6, 3, 0], [1e300, 0, 0, 0], [-1e300, 1, 1, 1]])
    whole = negatives.whole_numbers(values)
    (_, got), = negatives.scores(negatives.bit_planes(whole), whole)
    for i in range(4):
        for j in range(4):
            exact = sum(int(a) * int(b) for a, b in zip(whole[i], whole[j]))
            assert got[i, j] == min(max(exact, -2 ** 63), 2 ** 63 - 1)
