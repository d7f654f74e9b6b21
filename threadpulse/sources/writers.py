"""Sinks: run folders, the run manifest, partitioned daily CSV, quoted CSV export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_run(df: DataFrame, root: str, run_id: str, name: str) -> str:
    """Write ``df`` as Parquet under ``<root>/<run_id>/<name>``."""
    path = f"{root.rstrip('/')}/{run_id}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


# Table type written in the run manifest; readers of the manifest look for this value.
MANIFEST_TABLE_TYPE = "emr-results"


def write_manifest(spark: SparkSession, root: str, run_id: str, table_type: str = MANIFEST_TABLE_TYPE) -> str:
    """Overwrite the one-row headerless CSV manifest naming the latest run."""
    path = f"{root.rstrip('/')}/latest_run"
    schema = T.StructType([T.StructField("table_type", T.StringType()), T.StructField("run_time", T.StringType())])
    spark.createDataFrame([(table_type, run_id)], schema).coalesce(1).write.mode("overwrite").csv(path)
    return path


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    schema = "table_type string, run_time string"
    return spark.read.schema(schema).csv(f"{root.rstrip('/')}/latest_run")


def write_day(df: DataFrame, root: str, post_type: str, day: dt.date) -> str:
    """Header CSV of one day under ``<root>/<post_type>/year=YYYY/month=MM/day=DD``.

    The day's earlier rows are replaced, also when ``df`` is empty; other days stay.
    """
    path = f"{root.rstrip('/')}/{post_type}/{day:year=%Y/month=%m/day=%d}"
    df.drop("year", "month", "day").write.mode("overwrite").option("header", "true").option("escape", '"').csv(path)
    return path


def write_daily(df: DataFrame, root: str, post_type: str) -> str:
    """Header CSV under ``<root>/<post_type>/year=YYYY/month=MM/day=DD`` with zero-padded keys.

    Uses dynamic partition overwrite, so a rerun replaces only the days it
    writes and leaves every other day alone.
    """
    path = f"{root.rstrip('/')}/{post_type}"
    padded = (df.withColumn("year", F.lpad(F.col("year").cast("string"), 4, "0"))
              .withColumn("month", F.lpad(F.col("month").cast("string"), 2, "0"))
              .withColumn("day", F.lpad(F.col("day").cast("string"), 2, "0")))
    (padded.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month", "day")
     .option("header", "true").option("escape", '"').csv(path))
    return path


def read_daily(spark: SparkSession, root: str, post_type: str, schema: str | T.StructType | None = None) -> DataFrame:
    """Read a daily CSV tree back (multi-line quoted fields, doubled quotes)."""
    reader = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(f"{root.rstrip('/')}/{post_type}")


def _csv_field(col: str, dtype: T.DataType):
    c = F.col(col)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    else:
        text = c.cast("string")
    text = F.when(text == F.lit(""), F.lit("None")).otherwise(text)
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).otherwise(quoted)


def export_csv(df: DataFrame, path: str) -> str:
    """One header CSV file: every field quoted, quotes doubled, '' as None, null as an empty field.

    Spark's CSV writer quotes empty null fields under ``quoteAll``, so lines are
    formatted as text here.  The single file is written by one task, so this is
    meant for bounded reports.
    """
    header = ",".join('"' + c.replace('"', '""') + '"' for c in df.columns)
    body = df.select(F.concat_ws(",", *[_csv_field(f.name, f.dataType) for f in df.schema.fields]).alias("value"))
    head = df.sparkSession.createDataFrame([(header,)], "value string")
    head.unionByName(body).coalesce(1).write.mode("overwrite").text(path)
    return path


def read_csv(spark: SparkSession, path: str, schema=None, infer: bool = False, multiline: bool = True) -> DataFrame:
    """Header CSV with quoted newlines and doubled quotes; all-string unless a schema or inference is asked."""
    reader = (spark.read.option("header", "true").option("multiLine", str(multiline).lower())
              .option("escape", '"'))
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def write_as(df: DataFrame, path: str, fmt: str, mode: str = "overwrite") -> str:
    """Write rows as 'parquet', 'json' (NDJSON) or 'csv' (with header, doubled quotes)."""
    writer = df.write.mode(mode)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "json":
        writer.json(path)
    elif fmt == "csv":
        writer.option("header", "true").option("escape", '"').csv(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return path
