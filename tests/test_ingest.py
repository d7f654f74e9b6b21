import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from threadpulse.operators import posts
from threadpulse.sources import dump
from threadpulse.sources.schema import Field, load_fields
from threadpulse.sources.writers import export_csv, read_daily, write_daily
from threadpulse.streaming.landed import ingest_landed


@pytest.fixture()
def defaults(spark):
    rows = [("comments", 0, "id", "string", '""'), ("comments", 1, "score", "bigint", "0"),
            ("comments", 2, "edited", "boolean", "false"), ("comments", 3, "name", "string", None),
            ("comments", 1, "score", "bigint", "0"), ("submissions", 0, "id", "string", '""'),
            ("submissions", 1, "num_comments", "bigint", "0"), ("submissions", 2, "score", "bigint", "0")]
    return spark.createDataFrame(rows, "post_type string, position int, field string, spark_type string, "
                                       "default_json string")


def test_load_fields_and_conform(spark, defaults):
    fields = load_fields(defaults, "comments")
    assert [f.name for f in fields] == ["id", "score", "edited", "name"]
    df = spark.createDataFrame([("a", None, " X "), (None, 3, "y")], "id string, score bigint, extra string")
    full = posts.conform(df, fields).collect()
    assert [tuple(r) for r in full] == [("a", 0, False, None), ("", 3, False, None)]
    absent = posts.conform(df, fields, "absent").collect()
    assert [tuple(r) for r in absent] == [("a", None, False, None), (None, 3, False, None)]


def test_coerce_landed(spark):
    rows = [(1, "p", "comments", "x", "1609687212", "None", "b", " 12 ", None),
            (2, "p", "submissions", "y", "2021-01-03 15:20:12", "u", "None", "None", "7"),
            (3, "p", "comments", "z", "garbage", "", None, "1.5", "")]
    df = spark.createDataFrame(rows, "row_id long, file_path string, post_type string, id string, created_utc string, "
                                     "author string, body string, score string, num_comments string")
    got = {r["row_id"]: r for r in posts.coerce_landed(df).collect()}
    assert got[1]["created_utc"] == 1609687212 and got[1]["author"] is None and got[1]["score"] == 12
    assert got[1]["num_comments"] == 0
    assert got[2]["created_utc"] == 1609687212 and got[2]["body"] is None and got[2]["score"] == 0
    assert got[3]["created_utc"] is None and got[3]["score"] == 0 and got[3]["author"] == ""


def test_parse_lines_and_coverage(spark):
    # Made-up export lines for the test, including broken ones.
    lines = [(1, "dump/comments_2020-01.jsonl.zst", '{"id": "a", "score": "12", "created_utc": 5, "author": null}'),
             (2, "dump/comments_2020-01.jsonl.zst", '{"id": "b", "score": NaN, "downs": 1}'),
             (3, "dump/comments_2020-01.jsonl.zst", '{"id": "c", "sco'),
             (4, "dump/submissions_2020-01.jsonl.zst", "   "),
             (5, "dump/submissions_2020-01.jsonl.zst", "<html>error</html>"),
             (6, "dump/submissions_2020-01.jsonl.zst", '{"id": "d", "score": 1.5, "author": "x"}'),
             (7, "dump/comments_2020-01.jsonl.zst", '[1, 2]')]
    df = spark.createDataFrame(lines, "line_no long, file_name string, line string")
    got = {r["line_no"]: r for r in dump.parse_lines(df).collect()}
    assert [got[i]["status"] for i in range(1, 8)] == ["ok", "ok", "malformed", "blank", "malformed", "ok", "malformed"]
    assert got[1]["score"] == 12 and got[1]["created_utc"] == 5 and got[1]["author"] is None
    assert got[2]["score"] is None and got[6]["score"] is None and got[6]["kind"] == "submissions"
    assert got[3]["raw"] == '{"id": "c", "sco' and got[1]["raw"] is None
    cov = {(r["kind"], r["field"]): (r["records"], r["null_records"], r["share"]) for r in
           dump.field_coverage(df).collect()}
    assert cov[("comments", "id")] == (2, 0, 1.0)
    assert cov[("comments", "author")] == (1, 1, 0.5)
    assert cov[("comments", "downs")] == (1, 0, 0.5)
    fields = [Field("id", "string", ""), Field("score", "bigint", 0), Field("edited", "boolean", False)]
    conv = {r["line_no"]: r for r in dump.convert_lines(df, fields, "comments").collect()}
    assert set(conv) == {1, 2}
    assert tuple(conv[1])[1:] == ("a", 12, False) and tuple(conv[2])[1:] == ("b", 0, False)


def test_zstd_long_window_round_trip(spark, scratch):
    # Made-up archive content for the test.
    lines = [json.dumps({"id": str(i), "body": "word " * (i % 7)}) for i in range(5000)]
    raw = ("\n".join(lines) + "\n").encode()
    params = zstandard.ZstdCompressionParameters.from_level(3, window_log=31)
    path = os.path.join(scratch, "comments_2020-01.jsonl.zst")
    with open(path, "wb") as fh:
        fh.write(zstandard.ZstdCompressor(compression_params=params).compress(raw))
    got = dump.read_zstd_lines(spark, [path]).orderBy("line_no").collect()
    assert [r["line"] for r in got] == lines
    assert got[0]["line_no"] == 0 and got[-1]["line_no"] == 4999


def test_write_daily_rerun_replaces_only_that_day(spark, scratch):
    base = spark.createDataFrame([("a", 'x, "y"\nz', 2023, 5, 8), ("b", "q", 2023, 5, 9)],
                                 "id string, body string, year int, month int, day int")
    write_daily(base, scratch, "comments")
    assert os.path.isdir(os.path.join(scratch, "comments", "year=2023", "month=05", "day=08"))
    rerun = spark.createDataFrame([("c", "new", 2023, 5, 8)], "id string, body string, year int, month int, day int")
    write_daily(rerun, scratch, "comments")
    back = {r["id"]: r["body"] for r in read_daily(spark, scratch, "comments").collect()}
    assert back == {"c": "new", "b": "q"}
    first = spark.createDataFrame([("a", 'x, "y"\nz', 2023, 5, 7)], "id string, body string, year int, month int, day int")
    write_daily(first, scratch, "comments")
    assert read_daily(spark, scratch, "comments").filter("id = 'a'").collect()[0]["body"] == 'x, "y"\nz'


def test_export_csv_format(spark, scratch):
    df = spark.createDataFrame([("", None, dt.datetime(2021, 1, 2, 3, 4, 5), 'say "hi"')],
                               "a string, b string, t timestamp, c string")
    out = export_csv(df, os.path.join(scratch, "export"))
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    text = open(os.path.join(out, files[0])).read().splitlines()
    assert text[0] == '"a","b","t","c"'
    assert text[1] == '"None",,"2021-01-02T03:04:05","say ""hi"""'


def test_merge_batches_equals_merge_of_union(spark, scratch):
    rows = [("a", 1, 5, "x"), ("a", 2, 3, "y"), ("b", None, 1, "p"), ("b", None, 4, "q"), ("c", 3, 1, None),
            ("c", 3, 1, "m"), ("a", 2, 3, "z")]
    df = spark.createDataFrame(rows, "id string, retrieved_on long, score long, body string")
    whole = {tuple(r) for r in posts.merge_versions(df).collect()}
    assert whole == {("a", 2, 3, "z"), ("b", None, 4, "q"), ("c", 3, 1, "m")}
    table = os.path.join(scratch, "merged")
    first = df.limit(3)
    first_rows = df.collect()[:3]
    first = spark.createDataFrame(first_rows, df.schema)
    rest = spark.createDataFrame(df.collect()[3:], df.schema)
    posts.merge_into(None, first, table, buckets=4)
    merged = posts.merge_into(table, rest, table, buckets=4)
    assert {tuple(r[c] for c in df.columns) for r in merged.collect()} == whole


def test_stream_restart_keeps_every_row_once(spark, scratch, defaults):
    src = os.path.join(scratch, "landed")
    os.makedirs(src)
    schema = pa.schema([("row_id", pa.int64()), ("file_path", pa.string()), ("landed_at", pa.timestamp("us", "UTC")),
                        ("post_type", pa.string()), ("id", pa.string()), ("created_utc", pa.string()),
                        ("author", pa.string()), ("link_id", pa.string()), ("parent_id", pa.string()),
                        ("body", pa.string()), ("title", pa.string()), ("selftext", pa.string()),
                        ("score", pa.string()), ("num_comments", pa.string()), ("community", pa.string())])

    def batch(start, n):
        rows = {
            "row_id": list(range(start, start + n)),
            "file_path": ["landing/comments/year=2021/month=03/day=04/comments.csv"] * n,
            "landed_at": [dt.datetime(2021, 3, 5, tzinfo=dt.timezone.utc)] * n,
            "post_type": ["comments"] * n, "id": [f"c{i}" for i in range(start, start + n)],
            "created_utc": ["1614816000"] * n, "author": ["None"] * n, "link_id": ["t3_x"] * n,
            "parent_id": ["t3_x"] * n, "body": ["b"] * n, "title": [None] * n, "selftext": [None] * n,
            "score": ["None"] * n, "num_comments": [None] * n, "community": ["u"] * n,
        }
        return pa.table(rows, schema=schema)

    fields = {k: load_fields(defaults, k) for k in ("comments", "submissions")}
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    pq.write_table(batch(0, 5), os.path.join(src, "part-0.parquet"))
    pq.write_table(batch(5, 5), os.path.join(src, "part-1.parquet"))
    first = ingest_landed(spark, src, sink, ckpt, fields, max_files_per_trigger=1)
    assert first.count() == 10
    pq.write_table(batch(10, 3), os.path.join(src, "part-2.parquet"))
    again = ingest_landed(spark, src, sink, ckpt, fields)
    rows = again.collect()
    assert sorted(r["row_id"] for r in rows) == list(range(13))
    r0 = [r for r in rows if r["row_id"] == 0][0]
    assert r0["author"] is None and r0["score"] == 0 and r0["num_comments"] is None
    assert (r0["year"], r0["month"], r0["day"]) == (2021, 3, 4) and r0["created_utc"] == 1614816000


def test_only_lines_that_are_one_json_object_parse(spark):
    lines = ['{"id": "a"}', ' {"id": "a", "n": NaN} ', '{"id": "a"} more', '{"id": "a"} {"id": "b"}', '{"id": "a"}, {"id": "b"}',
             "{'id': 'a'}", '{"id": "a"}]', '["a"]', '{"id": ', "null", "7", "{}"]
    rows = spark.createDataFrame([(i, "dump/comments_2020-01.jsonl.zst", x) for i, x in enumerate(lines)],
                                 "line_no long, file_name string, line string")
    ok = {r["line_no"] for r in dump.parse_lines(rows).filter("status = 'ok'").collect()}
    assert ok == {0, 1, 11}


def test_landed_stream_reads_a_table_of_part_files(spark, tmp_path):
    from threadpulse.plans.ingest_queries import ingest_landed_stream

    source = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    spark.read.parquet(f"{source}/landed_rows.parquet").repartition(3).write.parquet(f"{tmp_path}/landed_rows.parquet")
    spark.read.parquet(f"{source}/field_defaults.parquet").write.parquet(f"{tmp_path}/field_defaults.parquet")
    parts, single = (ingest_landed_stream(spark, folder) for folder in (str(tmp_path), source))
    assert parts.count() == single.count() == spark.read.parquet(f"{source}/landed_rows.parquet").count()
