import random
from collections import defaultdict
from math import sqrt

from pyspark.sql import functions as F

from threadpulse.operators import series, text
from threadpulse.operators.common import amount_before
from threadpulse.operators.events import burst_events


def plain_events(docs, summary, threshold=0.6):
    """Compare every two terms of a week."""
    rows = []
    for week in {w for _, peaks in summary for w in peaks}:
        terms = sorted(t for t, peaks in summary if week in peaks)
        own = [d for d in docs if d[1] == week]
        threads = {t: {d[2] for d in own if t in d[3] and d[2] is not None} for t in terms}
        group = {t: {t} for t in terms}
        for a in terms:
            for b in terms:
                both = len(threads[a] & threads[b])
                if a < b and both and round(both / sqrt(len(threads[a]) * len(threads[b])), 9) > threshold:
                    merged = group[a] | group[b]
                    for t in merged:
                        group[t] = merged
        for members in {tuple(sorted(g)) for g in group.values()}:
            rows.append((week, members[0], list(members), len(set().union(*(threads[t] for t in members))),
                         sum(any(t in d[3] for t in members) for d in own)))
    return sorted(rows)


def test_events_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    terms = [f"t{i}" for i in range(40)]
    topics = [rng.sample(terms, 5) for _ in range(12)]
    docs = []
    for i in range(900):
        thread = rng.choice([None, "mega", *(f"th{j}" for j in range(25))])
        topic = topics[hash_of(thread) % 12]
        docs.append((i, rng.randint(1, 4), thread, rng.choices(topic, k=3) + rng.choices(terms, k=thread == "mega")))
    summary = [(t, sorted(rng.sample(range(1, 5), rng.randint(1, 3)))) for t in terms + ["never seen"]]
    got = burst_events(spark.createDataFrame(docs, "doc_id long, week long, thread_id string, terms array<string>"),
                       spark.createDataFrame(summary, "term_name string, peak_weeks array<int>"))
    want = plain_events(docs, summary)
    assert sorted(tuple(r) for r in got.collect()) == want and any(len(r[2]) > 1 for r in want)


def hash_of(thread):
    return sum(map(ord, thread or ""))


def test_tokens_of_a_week_are_numbered_across_tasks(spark):
    rng = random.Random(9)
    words = ["The", "oak", "elm's", "THE", "fir"]
    docs = [(rng.choice([1, 1, 1, 2]), rng.randint(0, 50), rng.choice(["comment", "submission"]), rng.choice([None, "a", "b"]),
             rng.choice([None, "", " ".join(rng.choices(words, k=rng.randint(1, 6)))])) for _ in range(700)]
    frame = spark.createDataFrame(docs, "week long, created long, kind string, source_id string, text string").repartition(7)
    want = defaultdict(list)
    for week, *key in sorted(docs, key=lambda d: [(v is not None, v) for v in d]):
        want[week] += [w.lower().replace("'", "") for w in (key[-1] or "").split()]
    stops = spark.createDataFrame([("The",), (None,), ("the",)], "word string")
    got = text.bucket_tokens(frame, stops).orderBy("week", "position").collect()
    assert [tuple(r) for r in got] == [(w, i, t, t != "the") for w in sorted(want) for i, t in enumerate(want[w], 1)]


def test_amounts_before_a_row_in_a_large_group(spark):
    rows = spark.range(20_000).select((F.col("id") % 3 == 0).alias("g"), "id", (F.col("id") % 5).alias("n"))
    got = amount_before(rows.repartition(9), "g", [F.col("id")], "n").orderBy("id").collect()
    sums = defaultdict(int)
    for r in got:
        assert r["before"] == sums[r["g"]]
        sums[r["g"]] += r["n"]


def test_wide_series_turn_back_into_rows(spark):
    summary = spark.createDataFrame([(0, "oak", [2])], "term_id int, term_name string, peak_weeks array<int>")
    long = spark.createDataFrame([("oak", w, w * w) for w in range(1, 13)], "term string, week int, y long")
    wide = series.series_wide(summary, long, 12)
    edited = wide.select(*reversed(wide.columns)).withColumn("week_3", F.lit(None).cast("long"))
    assert sorted(tuple(r) for r in series.series_long(wide).collect()) == sorted(tuple(r) for r in long.collect())
    assert {(r["week"], r["y"]) for r in series.series_long(edited).collect()} == {(w, None if w == 3 else w * w) for w in range(1, 13)}
