"""Monthly export archives loaded into typed post tables, with a report for each archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.operators.common import stored
from threadpulse.sources import dump
from threadpulse.sources.schema import Field


def archive_name(path):
    """The name from 'dump/' on, whatever folder the archives lie in."""
    return F.regexp_extract(path, r"(dump/[^/]+)$", 1)


def load_archives(spark: SparkSession, paths: list[str], fields: dict[str, list[Field]], root: str) -> DataFrame:
    """Write ``<root>/<post type>`` for every post type in ``fields`` and return the load report.

    Archives are zstd-compressed JSON lines, named dump/<post type>_<month>, decoded side by
    side and each only once.  The report has one row per archive: file_name, post_type,
    lines, posts, bad_lines (blank or malformed), first_created and last_created.  Bad lines
    stop nothing; an archive without lines has a row of zeros.  ``root`` must not hold
    tables of these post types yet.
    """
    lines = stored(dump.read_zstd_lines(spark, paths).withColumn("file_name", archive_name(F.col("file_name"))), "archive-lines")
    for post_type, own in fields.items():
        dump.convert_lines(lines, own, post_type).write.parquet(f"{root.rstrip('/')}/{post_type}")
    ok, created = F.col("status") == "ok", F.col("created_utc")
    counts = dump.parse_lines(lines, keep=("file_name",)).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(ok, 1)).alias("posts"), F.count(F.when(~ok, 1)).alias("bad_lines"),
        F.min(F.when(ok, created)).alias("first_created"), F.max(F.when(ok, created)).alias("last_created"))
    archives = spark.createDataFrame([(p,) for p in paths], "path string").select(archive_name(F.col("path")).alias("file_name"))
    return archives.join(counts, "file_name", "left").fillna(0, ["lines", "posts", "bad_lines"]).select(
        "file_name", dump.dump_kind(F.col("file_name")).alias("post_type"), "lines", "posts", "bad_lines", "first_created", "last_created")
