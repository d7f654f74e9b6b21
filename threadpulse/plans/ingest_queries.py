"""Ingestion queries over a folder: conformance, coercion, merging, dumps, daily extracts, the landed stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.operators import history, landings, posts
from threadpulse.plans.inputs import table
from threadpulse.session import scratch_path
from threadpulse.sources import dump
from threadpulse.sources.schema import load_fields
from threadpulse.sources.writers import write_day
from threadpulse.streaming.landed import ingest_landed, type_landed

MERGE_COLUMNS = ["id", "link_id", "created_utc", "retrieved_on", "author", "body", "score", "edited"]


def conform_to_defaults(spark: SparkSession, folder: str, post_type: str = "comments",
                        fill_on: str = "absent, null or NaN") -> DataFrame:
    """Typed posts projected onto the schema field order with defaults filled."""
    fields = load_fields(table(spark, folder, "field_defaults"), post_type)
    return posts.conform(table(spark, folder, post_type), fields, fill_on)


def coerce_landed_types(spark: SparkSession, folder: str) -> DataFrame:
    """Landed text rows cast to typed columns."""
    return posts.coerce_landed(table(spark, folder, "landed_rows"))


def merge_post_versions(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Current capture per comment id, kept as an upsertable table.

    The comments arrive in two batches (split by a hash of the whole row); the
    first creates the table and the second is merged into it by id, rewriting
    only the id buckets it touches.  By the merge rule the result equals merging
    all rows at once.
    """
    comments = table(spark, folder, "comments").select(*MERGE_COLUMNS)
    half = F.pmod(F.xxhash64(*[F.col(c) for c in MERGE_COLUMNS]), F.lit(2)) == 0
    path = out_path or scratch_path(spark, "merged-comments")
    posts.merge_into(None, comments.filter(half), path)
    return posts.merge_into(path, comments.filter(~half), path)


def extract_daily_posts(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2023, 5, 10),
                        days_back: int = 2, communities: list[str] | None = None,
                        post_type: str = "comments", out_root: str | None = None) -> DataFrame:
    """One UTC day of posts in schema order, written as that day's CSV partition (comments, then submissions)."""
    defaults = table(spark, folder, "field_defaults")
    root = out_root or scratch_path(spark, "landing")
    results = {}
    for kind in ("comments", "submissions"):
        src = table(spark, folder, kind)
        chosen = communities
        if chosen is None:
            chosen_df = src
        else:
            chosen_df = src.filter(F.col("community").isin(list(chosen)))
        fields = load_fields(defaults, kind)
        start, end, day = posts.day_bounds(as_of, days_back)
        kept = chosen_df.filter((F.col("created_utc") >= F.lit(start)) & (F.col("created_utc") < F.lit(end)))
        out = posts.conform(kept, fields, "absent or null").withColumn("year", F.lit(day.year)).withColumn(
            "month", F.lit(day.month)).withColumn("day", F.lit(day.day))
        write_day(out, root, kind, day)
        results[kind] = out
    return results[post_type]


def ingest_landed_stream(spark: SparkSession, folder: str, sink: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Landed rows streamed into a day-partitioned posts table (restartable, append-only)."""
    defaults = table(spark, folder, "field_defaults")
    fields = {k: load_fields(defaults, k) for k in ("comments", "submissions")}
    sink = sink or scratch_path(spark, "posts-table")
    checkpoint = checkpoint or scratch_path(spark, "posts-stream-checkpoint")
    # A pattern, as the stream takes a single file only by pattern; it fits a folder of part files too.
    return ingest_landed(spark, f"{folder.rstrip('/')}/[l]anded_rows.parquet", sink, checkpoint, fields)


def publish_landed_days(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The landed files' posts as Parquet tables of comments and submissions by day; of each file the latest landing."""
    defaults = table(spark, folder, "field_defaults")
    fields = {kind: load_fields(defaults, kind) for kind in landings.POST_TYPES}
    landed = table(spark, folder, "landed_rows")
    paths = landings.publish_landings(landed, root or scratch_path(spark, "published-posts"), fields)
    return landings.read_published(spark, paths, type_landed(landed, fields).schema)


def build_post_history(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Archives and landings as one history with every post once; a new folder ``path`` gets ``comments`` and ``submissions``."""
    path = path or scratch_path(spark, "post-history")
    lines, landed, defaults = (table(spark, folder, name) for name in ("dump_lines", "landed_rows", "field_defaults"))
    for kind in landings.POST_TYPES:
        fields = load_fields(defaults, kind)
        sources = [history.archived_posts(lines, fields, kind), history.landed_posts(landed, fields, kind)]
        history.current_posts(sources, kind).write.parquet(f"{path}/{kind}")
    return spark.read.parquet(*(f"{path}/{kind}" for kind in landings.POST_TYPES))


def landing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per post type and day: how often it landed, and what the latest landing holds, lost or has from other days."""
    return landings.audit_landings(table(spark, folder, "landed_rows"))


def parse_dump_lines(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Dump lines parsed with a status.

    A new folder ``path`` gets all rows, ``quarantine`` with the blank and malformed ones,
    and ``status_counts``.
    """
    path = path or scratch_path(spark, "parsed-lines")
    dump.parse_lines(table(spark, folder, "dump_lines")).write.parquet(f"{path}/lines")
    parsed = spark.read.parquet(f"{path}/lines")
    dump.quarantine(parsed, f"{path}/quarantine")
    dump.status_counts(parsed).write.parquet(f"{path}/status_counts")
    return parsed


def field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Records carrying each JSON key per post kind."""
    return dump.field_coverage(table(spark, folder, "dump_lines"))


def convert_dump(spark: SparkSession, folder: str, post_type: str = "comments", path: str | None = None) -> DataFrame:
    """Typed rows of one post kind's dump lines.

    A new folder ``path`` gets them as ``posts`` and, as ``status_counts``, how many lines
    parsed or failed.
    """
    path = path or scratch_path(spark, "converted-dump")
    fields = load_fields(table(spark, folder, "field_defaults"), post_type)
    lines = table(spark, folder, "dump_lines").filter(F.col("file_name").startswith(f"dump/{post_type}_"))
    dump.convert_lines(lines, fields, post_type).write.parquet(f"{path}/posts")
    dump.status_counts(dump.parse_lines(lines)).write.parquet(f"{path}/status_counts")
    return spark.read.parquet(f"{path}/posts")


# DuckDB statements of the typed-record queries.
COERCE_LANDED_TYPES_SQL = """
WITH typed AS (
  SELECT row_id, post_type, id,
         CASE WHEN regexp_full_match(trim(created_utc), '-?[0-9]{1,18}') THEN CAST(trim(created_utc) AS BIGINT)
              WHEN regexp_full_match(trim(created_utc), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN CAST(epoch(try_strptime(trim(created_utc), '%Y-%m-%d %H:%M:%S')) AS BIGINT) END AS created_utc,
         CASE WHEN author = 'None' THEN NULL ELSE author END AS author,
         CASE WHEN body = 'None' THEN NULL ELSE body END AS body,
         coalesce(CASE WHEN regexp_full_match(trim(score), '[+-]?[0-9]+') THEN TRY_CAST(trim(score) AS BIGINT) END, 0)
           AS score,
         coalesce(CASE WHEN regexp_full_match(trim(num_comments), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(num_comments) AS BIGINT) END, 0) AS num_comments
  FROM landed_rows
)
SELECT row_id, post_type, id, created_utc, make_timestamp(created_utc * 1000000) AS created, author, body, score,
       num_comments
FROM typed
"""

MERGE_POST_VERSIONS_SQL = """
SELECT id, link_id, created_utc, retrieved_on, author, body, score, edited FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST, score DESC NULLS LAST,
                               body DESC NULLS LAST, link_id DESC NULLS LAST, created_utc DESC NULLS LAST,
                               author DESC NULLS LAST, edited DESC NULLS LAST) AS rn
  FROM comments
) WHERE rn = 1
"""
