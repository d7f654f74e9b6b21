"""Reading tables: Parquet trees, a folder of named tables, word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_parquet_tree(spark: SparkSession, path: str) -> DataFrame:
    """Every Parquet file under ``path`` (a file, or a folder searched recursively).

    Recursive lookup ignores partition folders, so use :func:`read_partitioned`
    for ``key=value`` layouts whose keys should become columns.
    """
    return spark.read.option("recursiveFileLookup", "true").parquet(path)


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """A partitioned Parquet table with partition discovery (enables pruning)."""
    return spark.read.parquet(path)


def table_path(folder: str, name: str) -> str:
    """Path of the table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return read_parquet_tree(spark, table_path(folder, name))


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """A text file with one word per line, as a one-column ``word`` table."""
    return spark.read.text(path).select(F.col("value").alias("word"))


def from_rows(spark: SparkSession, rows, schema, view: str | None = None) -> DataFrame:
    """A literal (possibly empty) table, optionally registered as a SQL view."""
    df = spark.createDataFrame(rows, schema)
    if view:
        df.createOrReplaceTempView(view)
    return df
