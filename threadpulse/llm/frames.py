"""Small helpers shared by the operators: reading tables, storing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadpulse.session import ensure_worker_python, scratch_path
from threadpulse.sources.tables import read_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder, with Python workers ready to run this package."""
    ensure_worker_python(spark)
    return read_table(spark, folder, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage: later steps read finished files, which survive the
    loss of executors, instead of computing ``df`` again.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
