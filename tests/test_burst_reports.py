import random

from threadpulse.operators.attribution import burst_carriers
from threadpulse.operators.bursts import flagged_weeks, run_weeks


def test_carriers_equal_a_plain_count(spark):
    rng = random.Random(6)
    docs = []
    for i in range(600):
        terms = rng.choices(["oak", "elm", "fir", "oak elm"], k=rng.randint(0, 4))
        docs.append((rng.choice(["comment", "submission"]), f"p{rng.randrange(200)}", rng.choice([None, "t1", "t2", "t3"]), rng.randint(1, 3),
                     rng.choice([None, "[deleted]", "ann", "ben", "cat"]), terms, terms))
    peaks = [(t, w, 5, 1.5) for t in ("oak", "oak elm", "never") for w in (1, 3)] + [("elm", 9, 5, 1.5)]
    got = burst_carriers(spark.createDataFrame(docs, "kind string, source_id string, thread_id string, week long, author string, "
                                                     "tokens array<string>, terms array<string>"),
                         spark.createDataFrame(peaks, "term string, week int, y long, expected double")).collect()

    def most(own, at, unnamed):
        posts = {}
        for d in own:
            if d[at] not in unnamed:
                posts.setdefault(d[at], set()).add(d[:2])
        return len(posts), max(map(len, posts.values()), default=0)

    want = []
    for term, week, *rest in peaks:
        own = [d for d in docs if d[3] == week and term in d[5]]
        want.append((term, week, *rest, len({d[:2] for d in own}), *most(own, 4, (None, "[deleted]")), *most(own, 2, (None,)),
                     len({tuple(d[6]) for d in own})))
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_weeks_name_all_their_detectors(spark):
    series = spark.createDataFrame([(t, w, 10 * w) for t in "ab" for w in range(1, 8)], "term string, week int, y long")
    runs = spark.createDataFrame([("a", 2, 3), ("b", 7, 1)], "term string, start_week int, length int")
    peaks = spark.createDataFrame([("a", 3), ("a", 6)], "term string, week long")
    got = flagged_weeks(series, {"run": run_weeks(runs), "peak": peaks, "none": peaks.limit(0)})
    assert sorted(tuple(r) for r in got.collect()) == [
        ("a", 2, 20, ["run"]), ("a", 3, 30, ["peak", "run"]), ("a", 4, 40, ["run"]), ("a", 6, 60, ["peak"]), ("b", 7, 70, ["run"])]
