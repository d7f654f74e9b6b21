"""Loading the forum tables of a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadpulse.config import TrendConfig
from threadpulse.plans.trends import TrendJob
from threadpulse.session import ensure_worker_python
from threadpulse.sources.tables import read_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_worker_python(spark)
    return read_table(spark, folder, name)


def trend_job(spark: SparkSession, folder: str, config: TrendConfig | None = None) -> TrendJob:
    """The trend job over a folder's comments, submissions and stop words."""
    return TrendJob(table(spark, folder, "comments"), table(spark, folder, "submissions"),
                    table(spark, folder, "stop_words"), config or TrendConfig())
