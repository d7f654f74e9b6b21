import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadpulse.functions.text import tokenize_words
from threadpulse.functions.time import days_since_first
from threadpulse.operators import profile
from threadpulse.sources.dump import read_ndjson
from threadpulse.sources.writers import read_csv, write_as


def test_read_ndjson_counts_malformed(spark, scratch):
    path = os.path.join(scratch, "lines.json")
    # Made-up export lines, two of them broken on purpose.
    with open(path, "w") as fh:
        fh.write('{"id": "a", "score": 1}\n{"id": "b", "score": NaN}\n{"id": "c", "sco\n<html>oops</html>\n')
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("score", T.DoubleType())])
    good, bad = read_ndjson(spark, path, schema)
    assert sorted(r["id"] for r in good.collect()) == ["a", "b"]
    assert bad.count() == 2


def test_write_as_round_trip(spark, scratch):
    df = spark.createDataFrame([("a", 'foo, "bar"\nbaz', 1)], "id string, body string, n int")
    for fmt in ("parquet", "json", "csv"):
        path = write_as(df, os.path.join(scratch, fmt), fmt)
        if fmt == "parquet":
            back = spark.read.parquet(path)
        elif fmt == "json":
            back = spark.read.schema(df.schema).json(path)
        else:
            back = read_csv(spark, path, schema=df.schema)
        assert [tuple(r) for r in back.collect()] == [("a", 'foo, "bar"\nbaz', 1)]


def test_small_helpers(spark):
    df = spark.createDataFrame([(7, "oak", 12), (7, "elm", 5), (8, "oak", 9), (8, "oak", 31), (9, "fir", 2), (7, "oak", 1)],
                               "site int, tree string, height int")
    sums = {(r["site"], r["tree"]): r["s"] for r in profile.group_sum(df, ["site", "tree"], "height", "s").collect()}
    assert sums == {(7, "oak"): 13, (7, "elm"): 5, (8, "oak"): 40, (9, "fir"): 2}
    tallest = profile.dedupe(df, ["site"], [F.col("height").desc()]).orderBy("site").collect()
    assert [(r["site"], r["height"]) for r in tallest] == [(7, 12), (8, 31), (9, 2)]
    page = profile.ranked(df, [F.col("height").desc(), F.col("site")], 2, 1).collect()
    assert [r["height"] for r in page] == [12, 9]
    colours = spark.createDataFrame([(c,) for c in ["teal"] * 2 + ["amber"] * 9 + ["rust"] * 2 + ["plum"]], "colour string")
    top = profile.top_values(colours, "colour", 3).orderBy("rank").collect()
    assert [(r["colour"], r["posts"]) for r in top] == [("amber", 9), ("rust", 2), ("teal", 2)]
    t = spark.createDataFrame([(100,), (100 + 86399,), (100 + 86400 * 3,)], "created_utc long")
    assert [r["day"] for r in days_since_first(t).collect()] == [0, 0, 3]
    w = spark.createDataFrame([("Don't stop, ok?!",)], "t string").select(tokenize_words(F.col("t")).alias("w"))
    assert w.collect()[0]["w"] == ["don't", "stop", ",", "ok", "?!"]
