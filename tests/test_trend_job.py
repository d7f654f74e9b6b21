import calendar
import datetime as dt
import math
import re
from collections import Counter

from threadpulse.config import TrendConfig
from threadpulse.plans.trends import TrendJob

START = calendar.timegm(dt.date(2013, 1, 1).timetuple())
PUNCT = re.compile(r"[!-/:-@\[-`{-~]")


def _tokens(text):
    return PUNCT.sub("", (text or "").lower()).split()


def _make_inputs(spark):
    # Made-up forum rows: steady chatter every week with one mention of "strike", and a burst of it in week 40.
    comments, subs = [], []
    for week in range(1, 121):
        ts = START + week * 7 * 86400 - 3600
        subs.append((f"s{week}", ts, f"poster{week % 3}", f"Week {week} thread", "", 1))
        for j in range(3):
            body = "library exam study strike" if j == 0 else "library exam study"
            if week == 40:
                body = "Strike strike! strike today, strike library"
            comments.append((f"c{week}_{j}", f"t3_s{week}", ts + j, f"user{j}", body, j))
    comments.append(("dup", "t3_s40", START + 40 * 7 * 86400, "user9", "strike strike", 1))
    comments.append(("dup", "t3_s40", START + 40 * 7 * 86400, "user9", "strike strike", 1))
    comments.append(("old", "t3_s1", START - 86400 * 30, "user9", "strike", 1))
    c = spark.createDataFrame(comments, "id string, link_id string, created_utc long, author string, body string, "
                                        "score long")
    s = spark.createDataFrame(subs, "id string, created_utc long, author string, title string, selftext string, "
                                    "score long")
    stops = spark.createDataFrame([("today",), ("The",)], "word string")
    return c, s, stops, comments, subs


def test_trend_job_finds_planted_burst_and_attributes_it(spark):
    c, s, stops, comments, subs = _make_inputs(spark)
    cfg = TrendConfig(period=4, k=3.0, floor=5.0, min_total=20, min_df=10, num_weeks=120)
    job = TrendJob(c, s, stops, cfg)
    summary = job.summary.collect()
    assert [r["term_name"] for r in summary] == ["strike"]
    assert summary[0]["peak_weeks"] == [40]
    vocab = {r["term"]: r for r in job.vocabulary.collect()}
    # Recount totals in plain Python (documents since 2013, stop words removed, bigrams of filtered tokens).
    totals, weeks = Counter(), {}
    for _id, _link, ts, _a, body, _s in comments:
        if ts < START:
            continue
        week = math.ceil((ts // 86400 - START // 86400) / 7)
        toks = [t for t in _tokens(body) if t not in ("today", "the")]
        terms = toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]
        for t in terms:
            totals[t] += 1
            weeks.setdefault(t, set()).add(week)
    for _id, ts, _a, title, selftext, _s in subs:
        week = math.ceil((ts // 86400 - START // 86400) / 7)
        toks = [t for t in _tokens(" ".join([selftext, title])) if t not in ("today", "the")]
        for t in toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]:
            totals[t] += 1
            weeks.setdefault(t, set()).add(week)
    want = {t for t in totals if len(weeks[t]) >= 10}
    assert set(vocab) == want
    assert all(vocab[t]["total"] == totals[t] for t in want)
    ranked = sorted(want, key=lambda t: (-totals[t], t))
    assert [t for t, _ in sorted(((t, vocab[t]["term_id"]) for t in want), key=lambda x: x[1])] == ranked
    attr = job.attribution.collect()
    rows = [r for r in attr if r["agg_week"] == 40]
    assert len(rows) == 1
    r = rows[0]
    # Three comments with four mentions each, plus the repeated row counted twice with two each.
    assert (r["agg_link_id"], r["num_occurrences_agg"], r["term_count"]) == ("s40", 16, 5)
    assert (r["author"], r["title"], r["peak_time"]) == ("poster1", "Week 40 thread", 40)
    assert r["converted_week"] == dt.date(2013, 1, 1) + dt.timedelta(days=39 * 7)


def test_flagship_plan_is_jvm_only_with_pushed_time_filter(spark, sf0001):
    from threadpulse.plans.inputs import trend_job

    job = trend_job(spark, sf0001, TrendConfig(period=4, k=3.0, floor=5.0, min_total=20))
    plan = job.attribution._jdf.queryExecution().executedPlan().toString()
    for node in ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan
    docs_plan = job.docs._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(created_utc,1356998400)" in docs_plan


def test_command_line_run_publishes_run_and_manifest(spark, scratch):
    import os

    from threadpulse.plans.trends import main
    from threadpulse.sources.writers import read_manifest

    c, s, _stops, _comments, _subs = _make_inputs(spark)
    c.write.parquet(os.path.join(scratch, "comments", "part=1"))
    s.write.parquet(os.path.join(scratch, "submissions"))
    with open(os.path.join(scratch, "stop_words.txt"), "w") as fh:
        fh.write("today\nThe\n")
    out = os.path.join(scratch, "runs")
    args = ["--comments", os.path.join(scratch, "comments"), "--submissions", os.path.join(scratch, "submissions"),
            "--stop-words", os.path.join(scratch, "stop_words.txt"), "--output", out, "--period", "4", "--k", "3",
            "--floor", "5", "--min-total", "20", "--num-weeks", "120"]
    paths = main(args + ["--run-id", "first"], spark)
    assert [r["term_name"] for r in spark.read.parquet(paths["summary"]).collect()] == ["strike"]
    assert spark.read.parquet(paths["attribution"]).filter("agg_week = 40").count() == 1
    main(args + ["--run-id", "second"], spark)
    manifest = read_manifest(spark, out).collect()
    assert [(r["table_type"], r["run_time"]) for r in manifest] == [("emr-results", "second")]
    assert os.path.isdir(os.path.join(out, "first", "burst_summary"))
