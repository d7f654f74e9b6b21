import zlib

import numpy as np

from threadpulse.llm.quality import STATISTICS, isotonic, keep_good, score_quality, text_statistics


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scores = {r["doc_id"]: r for r in score_quality(docs, labels).collect()}
    assert len(scores) == docs.count()
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r["score"] <= 1
               and r["predicted"] == (r["score"] >= 0.5) for i, r in scores.items())
    hidden = [(r["quality"], scores[r["doc_id"]]["predicted"]) for r in labels.collect()
              if scores[r["doc_id"]]["held_out"]]
    recall = {q: np.mean([p == q for y, p in hidden if y == q]) for q in (0, 1)}
    assert recall[1] >= 0.97 and recall[0] >= 0.8, recall
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r["predicted"] for r in scores.values())


def test_odd_rows_and_single_labels(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "word " * 100_000, 5), (3, "b", 5), (None, "c", 5)],
                                 "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, None), (None, 0)], "doc_id long, quality int")
    assert [r["score"] for r in score_quality(docs, labels).collect()] == [1.0] * 5
    assert score_quality(docs.limit(0), labels).count() == 0
    assert score_quality(docs, labels.limit(0)).filter("predicted = 1").count() == 5


def test_statistics():
    row = dict(zip(STATISTICS, text_statistics([None, "", "Ab ab 12!\n"])[2]))
    assert row["repeated_word_share"] == row["distinct_word_share"] - 1 / 3 == 1 / 3
    assert row["digit_share"] == 0.2 and row["sign_word_share"] == 1 / 3
    assert not text_statistics([None, ""]).any()


def test_isotonic_pools_violators():
    assert isotonic(np.array([0, 2, 0, 3.0]), np.array([2, 2, 2, 3.0])).tolist() == [0, 0.5, 0.5, 1]
