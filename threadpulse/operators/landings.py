"""Daily landings: which one counts, post tables made from them, and an audit of what landed.

An extractor lands one file per post type and day.  It may run again for a day and may
land days late, in any order.  Of a file's landings only the latest counts, as a whole.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.functions.time import SECONDS_PER_DAY, parse_utc_text
from threadpulse.operators.common import stored
from threadpulse.sources.schema import Field
from threadpulse.streaming.landed import type_landed

DAY = ["year", "month", "day"]
POST_TYPES = ("comments", "submissions")


def latest_landings(landed: DataFrame) -> DataFrame:
    """The rows with their file's greatest ``landed_at``."""
    newest = landed.groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))
    return landed.join(newest, ["file_path", "landed_at"], "left_semi")


def _existing(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _newer(rows: DataFrame, others: DataFrame, or_equal: bool) -> DataFrame:
    """The rows whose file has no later landing among ``others`` (nor an equally late one unless ``or_equal``)."""
    other = others.groupBy("file_path").agg(F.max("landed_at").alias("__other"))
    stays = F.col("landed_at") >= F.col("__other") if or_equal else F.col("landed_at") > F.col("__other")
    return rows.join(other, "file_path", "left").filter(F.col("__other").isNull() | stays).drop("__other")


def publish_landings(landed: DataFrame, root: str, defaults: dict[str, list[Field]]) -> dict[str, str]:
    """Bring landings into ``<root>/<post type>``, Parquet tables partitioned by day; returns their paths.

    Only days with new landings are written, each as a whole.  A landing that the table
    already has, or has a later one of, changes nothing, so landings may come repeatedly
    and in any order.  A landing must come whole.
    """
    spark, paths = landed.sparkSession, {}
    typed = type_landed(latest_landings(landed), defaults, keep=("file_path",))
    for post_type in defaults:
        path = paths[post_type] = f"{root.rstrip('/')}/{post_type}"
        days = stored(typed.filter(F.col("post_type") == post_type), f"landed-{post_type}")
        table = _existing(spark, path, days.schema)
        if table is not None:
            touched = days.select(*(F.col(c).alias(f"__{c}") for c in DAY)).distinct()
            same_day = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in DAY]
            held = table.join(touched, same_day, "left_semi")
            # Written out first: a partition can't be replaced while it is read.
            days = stored(_newer(held, days, True).unionByName(_newer(days, held, False)), f"merged-{post_type}")
        days.hint("rebalance", *DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*DAY).parquet(path)
    return paths


def read_published(spark: SparkSession, paths: dict[str, str], schema) -> DataFrame:
    """All published posts, in the column order of ``schema``."""
    tables = [spark.read.schema(schema).parquet(path).select(*schema.names) for path in paths.values()]
    out = tables[0]
    for other in tables[1:]:
        out = out.unionByName(other)
    return out


def _named_day(path: Column) -> Column:
    parts = [F.regexp_extract(path, rf"(?:^|/){name}=([0-9]+)(?:/|$)", 1) for name in DAY]
    return F.concat_ws("-", *parts).try_cast("date")


def audit_landings(landed: DataFrame) -> DataFrame:
    """(post_type, day, landings, last_landed, posts, lost_posts, outside_posts) for every day between the first and last.

    ``posts`` and ``outside_posts`` count the latest landing's rows, all of them and those
    created on another UTC day; ``lost_posts`` counts ids that only earlier landings hold.
    """
    path = F.col("file_path")
    rows = landed.select(F.regexp_extract(path, rf"(?:^|/)({'|'.join(POST_TYPES)})/", 1).alias("post_type"), _named_day(path).alias("day"),
                         "landed_at", "id", parse_utc_text(F.col("created_utc")).alias("created")).filter("post_type <> '' and day is not null")
    key = ["post_type", "day"]
    begin = F.unix_date("day").cast("long") * SECONDS_PER_DAY
    outside = (F.col("created") < begin) | (F.col("created") >= begin + SECONDS_PER_DAY)
    each = rows.groupBy(*key, "landed_at").agg(F.count(F.lit(1)).alias("posts"), F.count(F.when(outside, 1)).alias("outside"))
    latest = each.groupBy(*key).agg(F.count(F.lit(1)).alias("landings"), F.max(F.struct("landed_at", "posts", "outside")).alias("last"))
    last_seen = rows.groupBy(*key, "id").agg(F.max("landed_at").alias("seen"))
    lost = last_seen.join(latest.select(*key, "last.landed_at"), key).filter("seen < landed_at").groupBy(*key).agg(
        F.count(F.lit(1)).alias("lost"))
    calendar = rows.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        F.explode(F.array(*(F.lit(p) for p in POST_TYPES))).alias("post_type"), F.sequence("first", "last").alias("days")).select(
        "post_type", F.explode("days").alias("day"))

    def count(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("long")

    return calendar.join(latest, key, "left").join(lost, key, "left").select(
        *key, count("landings").alias("landings"), F.col("last.landed_at").alias("last_landed"), count("last.posts").alias("posts"),
        count("lost").alias("lost_posts"), count("last.outside").alias("outside_posts"))
