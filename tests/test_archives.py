import os

import zstandard

from threadpulse.plans import ingest_queries
from threadpulse.sources.archives import load_archives
from threadpulse.sources.schema import Field

FIELDS = {"comments": [Field("id", "string", None), Field("score", "bigint", 1)],
          "submissions": [Field("id", "string", None), Field("title", "string", "")]}


def write(folder, name, lines, window_log=20):
    os.makedirs(f"{folder}/dump", exist_ok=True)
    level = zstandard.ZstdCompressionParameters.from_level(3, window_log=window_log)
    path = f"{folder}/dump/{name}"
    with open(path, "wb") as fh, zstandard.ZstdCompressor(compression_params=level).stream_writer(fh) as out:
        out.write("".join(f"{line}\n" for line in lines).encode())
    return path


def test_archives_become_typed_tables_and_a_report(spark, scratch):
    # Made-up export lines, some broken on purpose; the first archive needs a window beyond Spark's own reader.
    paths = [write(scratch, "comments_2020-01.jsonl.zst", ['{"id": "a", "score": "7", "created_utc": 50}', "", '{"id": "b", "sc', '{"id": "b", "created_utc": "20"}',
                                                           '{"id": "b", "created_utc": "20"}'], window_log=31),
             write(scratch, "submissions_2020-01.jsonl.zst", ['{"id": "s", "title": "hé", "created_utc": 9}', "<html>"]),
             write(scratch, "submissions_2020-02.jsonl.zst", ["   "]), write(scratch, "submissions_2020-03.jsonl.zst", [])]
    report = {r["file_name"].split("/")[1].split(".")[0]: tuple(r)[1:] for r in load_archives(spark, paths, FIELDS, f"{scratch}/posts").collect()}
    assert report == {"comments_2020-01": ("comments", 5, 3, 2, 20, 50), "submissions_2020-01": ("submissions", 2, 1, 1, 9, 9),
                      "submissions_2020-02": ("submissions", 1, 0, 1, None, None), "submissions_2020-03": ("submissions", 0, 0, 0, None, None)}
    comments = spark.read.parquet(f"{scratch}/posts/comments").select("id", "score").collect()
    assert sorted(map(tuple, comments)) == [("a", 7), ("b", 1), ("b", 1)]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/posts/submissions").select("id", "title").collect()] == [("s", "hé")]


def test_dump_queries_write_rows_quarantine_and_counts(spark, sf0001, scratch):
    parsed = ingest_queries.parse_dump_lines(spark, sf0001, f"{scratch}/parsed")
    counts = {r["status"]: r["lines"] for r in spark.read.parquet(f"{scratch}/parsed/status_counts").collect()}
    assert sum(counts.values()) == parsed.count()
    assert spark.read.parquet(f"{scratch}/parsed/quarantine").count() == parsed.count() - counts["ok"]
    posts = ingest_queries.convert_dump(spark, sf0001, path=f"{scratch}/converted")
    counts = {r["status"]: r["lines"] for r in spark.read.parquet(f"{scratch}/converted/status_counts").collect()}
    assert posts.count() == counts["ok"] == spark.read.parquet(f"{scratch}/converted/posts").count()
