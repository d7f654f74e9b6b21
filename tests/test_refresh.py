import datetime as dt

import pytest

from threadpulse.config import TrendConfig
from threadpulse.operators.profile import top_posts
from threadpulse.plans import trend_queries as queries
from threadpulse.plans.inputs import table, trend_job
from threadpulse.plans.refresh import StoredTrends, refresh_between

SMALL = TrendConfig(period=4, k=3.0, floor=5.0, min_total=20)


def rows(df):
    return sorted(tuple(map(str, (r["term_id"], r["term_name"], r["peak_weeks"], round(r["ratio_resid"], 9)))) for r in df.collect())


def inputs(spark, folder):
    return [table(spark, folder, name) for name in ("comments", "submissions", "stop_words")]


def test_several_refreshes_equal_one_and_none_equals_the_job(spark, sf0001, scratch):
    seconds = [int(dt.datetime(y, m, 1, tzinfo=dt.timezone.utc).timestamp()) for y, m in ((2020, 1), (2021, 7), (2022, 3))]
    once = rows(refresh_between(*inputs(spark, sf0001), SMALL, f"{scratch}/once", seconds[:1]).summary)
    often = rows(refresh_between(*inputs(spark, sf0001), SMALL, f"{scratch}/often", seconds).summary)
    assert once == often and once
    late = rows(queries.refresh_trends(spark, sf0001, dt.datetime(2100, 1, 1), SMALL, f"{scratch}/late"))
    assert late == rows(trend_job(spark, sf0001, SMALL).summary) and late != once


def test_a_refresh_reads_only_its_own_posts(spark, scratch):
    posts = "id string, link_id string, created_utc long, author string, score long, body string"
    day = 86400
    start = int(dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc).timestamp())

    def comments(first, n, word):
        return spark.createDataFrame([(f"{first + i}", "t3_a", start + (first + i) * 7 * day, "ann", 1, word) for i in range(n)], posts)

    none = spark.createDataFrame([], "id string, created_utc long, author string, score long, title string, selftext string")
    stops = spark.createDataFrame([("the",)], "word string")
    config = TrendConfig(min_df=2, min_total=1)
    StoredTrends(comments(0, 3, "the oak"), none, stops, config, scratch + "/store").create("first")
    later = StoredTrends(comments(2, 4, "oak elm"), none, stops, config, scratch + "/store")
    later.add("second")
    assert [(r["term_id"], r["term"], r["total"]) for r in later.vocabulary.collect()] == [(0, "oak", 7)]
    assert sorted(r["n"] for r in later.week_counts.collect()) == [1, 1, 1, 1, 1, 2]
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        later.add("second")


def test_short_series_are_allowed_where_nothing_is_decomposed(spark, sf0001):
    assert queries.dense_term_series(spark, sf0001, num_weeks=10).filter("week > 10").isEmpty()
    with pytest.raises(ValueError, match="num_weeks"):
        trend_job(spark, sf0001, TrendConfig(num_weeks=10)).parts


def test_posts_that_differ_only_in_author_are_two(spark):
    docs = spark.createDataFrame([(1, 1, "comment", "a", "ann", 5, "hi"), (2, 1, "comment", "a", "bob", 5, "hi"), (3, 1, "comment", "a", "bob", 5, "hi")],
                                 "doc_id long, week long, kind string, source_id string, author string, score long, text string")
    assert top_posts(docs).count() == 2
