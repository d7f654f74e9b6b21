"""Restartable ingestion of landed daily rows into a day-partitioned posts table.

The landed rows are read as a file stream; each micro-batch is typed by the
schema defaults and appended to a Parquet table partitioned by post type and
day.  The checkpoint records which files were consumed and the file sink's
commit log records which batches were written, so a stop and restart neither
loses nor repeats rows.  ``availableNow`` processes everything present, in as
many batches as the source limits ask for, then stops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.functions.time import parse_utc_text
from threadpulse.operators.posts import none_to_null
from threadpulse.sources.schema import Field

LANDED_SCHEMA = (
    "row_id bigint, file_path string, landed_at timestamp, post_type string, id string, created_utc string, "
    "author string, link_id string, parent_id string, body string, title string, selftext string, score string, "
    "num_comments string, community string"
)
TEXT_FIELDS = ["author", "link_id", "parent_id", "body", "title", "selftext"]
COUNT_FIELDS = ["score", "num_comments"]


def _partition_key(path: Column, name: str) -> Column:
    return F.regexp_extract(path, rf"(?:^|/){name}=([0-9]+)(?:/|$)", 1).try_cast("int")


def type_landed(rows: DataFrame, defaults: dict[str, list[Field]], keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed landed rows: counts read as integers (else the field default), 'None' as null; ``keep`` names columns to copy."""
    def count_col(name: str) -> Column:
        v = F.col(name)
        t = F.trim(v)
        integral = F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))
        default = F.lit(None).cast("bigint")
        for post_type, fields in defaults.items():
            for f in fields:
                if f.name == name and f.default is not None:
                    default = F.when(F.col("post_type") == F.lit(post_type), f.default_col()).otherwise(default)
        return F.when(v.isNull(), F.lit(None).cast("bigint")).otherwise(F.coalesce(integral, default))

    return rows.select(
        "row_id", "post_type", "id", parse_utc_text(F.col("created_utc")).alias("created_utc"),
        *[none_to_null(F.col(c)).alias(c) for c in TEXT_FIELDS],
        *[count_col(c).alias(c) for c in COUNT_FIELDS],
        "community", "landed_at",
        _partition_key(F.col("file_path"), "year").alias("year"),
        _partition_key(F.col("file_path"), "month").alias("month"),
        _partition_key(F.col("file_path"), "day").alias("day"), *keep,
    )


def ingest_landed(spark: SparkSession, source: str, sink: str, checkpoint: str,
                  defaults: dict[str, list[Field]], max_files_per_trigger: int | None = None,
                  file_glob: str | None = None) -> DataFrame:
    """Run the stream over everything available in the ``source`` folder, then return the sink table.

    ``file_glob`` restricts the files read (for example one table's file in a
    folder of tables).
    """
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = type_landed(reader.parquet(source), defaults)
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint)
             .partitionBy("post_type", "year", "month", "day")
             .trigger(availableNow=True).start(sink))
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return read_sink(spark, sink)


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The committed rows of the sink (through its metadata log), in the table's column order."""
    df = spark.read.parquet(sink)
    return df.select("row_id", "post_type", "id", "created_utc", *TEXT_FIELDS, *COUNT_FIELDS, "community",
                     "landed_at", F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
