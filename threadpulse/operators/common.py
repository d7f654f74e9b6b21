"""Shared building blocks: size-checked broadcast, distributed ranking."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.session import scratch_path

# A join side is broadcast only when it has at most this many rows.
BROADCAST_ROW_LIMIT = 2_000_000

# Series whose results a task holds before it hands them on.
SERIES_AT_ONCE = 100


def small_enough(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows (counts at most limit + 1)."""
    return df.limit(limit + 1).count() <= limit


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join, broadcasting ``small`` only when its row count is within ``limit``.

    Beyond the limit the join is left to the planner (a shuffle join).
    """
    if small_enough(small, limit):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage: later steps read finished files, which survive the
    loss of executors, instead of computing ``df`` again.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rank_in_order(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add a zero-based position column following a total order, without one-task windows.

    The frame is range-partitioned and sorted by ``order``; each partition's
    offset is the number of rows in earlier partitions (a table with one row per
    partition), and a row's position is its offset plus its index in the
    partition.  The order must be total (break ties) for the result to be unique.
    """
    from threadpulse.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("__pid", F.spark_partition_id()).withColumn(
        "__mid", F.monotonically_increasing_id()
    )
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__off"),
    ).fillna(0, subset=["__off"])
    first_mid = sorted_df.groupBy("__pid").agg(F.min("__mid").alias("__mid0"))
    meta = offsets.join(first_mid, "__pid")
    out = sorted_df.join(F.broadcast(meta), "__pid").withColumn(
        name, (F.col("__off") + F.col("__mid") - F.col("__mid0")).cast("bigint")
    )
    return out.drop("__pid", "__mid", "__off", "__mid0")


def amount_before(df: DataFrame, group: str, order: list[Column], amount: str, name: str = "before") -> DataFrame:
    """Add the sum of ``amount`` over a group's earlier rows, without one task per group.

    Rows are sorted over all tasks; a row's sum is that of its group in earlier
    partitions plus that of the rows before it in its own partition.
    """
    ordered = stored(df.orderBy(group, *order).withColumn("__pid", F.spark_partition_id()).withColumn(
        "__mid", F.monotonically_increasing_id()), "in-order")
    earlier = Window.partitionBy(group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(group, "__pid").agg(F.sum(amount).alias("__n")).withColumn("__off", F.sum("__n").over(earlier)).drop("__n")
    within = Window.partitionBy(group, "__pid").orderBy("__mid").rowsBetween(Window.unboundedPreceding, -1)
    summed = ordered.withColumn("__own", F.sum(amount).over(within)).join(parts, [group, "__pid"])
    total = F.coalesce("__own", F.lit(0)) + F.coalesce("__off", F.lit(0))
    return summed.withColumn(name, total.cast("long")).drop("__pid", "__mid", "__own", "__off")


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """The first k rows of each group by ``order``, ranked from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows overall by ``order``, ranked from 1 (a bounded report)."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def spread(df: DataFrame, key: str, min_partitions: int | None = None) -> DataFrame:
    """Spread a frame over at least the cluster's parallelism before CPU-heavy work.

    Scans of a few large files can yield fewer partitions than there are cores;
    then rows are hash-distributed on a unique, deterministic key (no sort is
    needed, unlike round robin).  Large inputs, which already arrive in many
    splits, pass through without a shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, F.col(key))


def by_key_for_kernels(df: DataFrame, key: str, least: int = 1) -> DataFrame:
    """Hash-partition on ``key`` into a fixed number of partitions, ``least`` or more, for per-key work.

    Per-key series are small in bytes but costly in CPU, so adaptive execution
    would coalesce their shuffle into very few tasks; an explicit partition
    count (the larger of the parallelism and the shuffle setting) is kept as
    given, and the grouping that follows reuses this partitioning.
    """
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")), least)
    return df.repartition(n, F.col(key))


def apply_per_series(series: DataFrame, kernel: Callable[[np.ndarray, np.ndarray], Sequence], schema: str, key: str = "term",
                     bucket: str = "week", value: str = "y") -> DataFrame:
    """Apply ``kernel(buckets, values)`` to each key's series in the order of its buckets.

    The kernel returns one list or array per column of ``schema`` after the key, all of one
    length; NaN becomes null.  A series travels as one row, not as a row per bucket.
    """
    names = [c.strip().split(" ")[0] for c in schema.split(",")]
    points = F.array_sort(F.collect_list(F.struct(F.col(bucket).alias("at"), F.col(value).cast("double").alias("value"))))
    packed = series.groupBy(key).agg(points.alias("__points")).select(
        F.col(key).alias("key"), F.col("__points.at").alias("at"), F.col("__points.value").alias("value"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lo in range(0, len(frame), SERIES_AT_ONCE):
                part = frame.iloc[lo:lo + SERIES_AT_ONCE]
                found = [kernel(at, np.array(y, dtype=float)) for at, y in zip(part["at"], part["value"])]
                keys = np.repeat(part["key"].to_numpy(dtype=object), [len(columns[0]) for columns in found])
                yield pd.DataFrame({names[0]: keys} | {
                    name: np.concatenate([np.array(columns[i], dtype=None if len(columns[i]) else object) for columns in found])
                    for i, name in enumerate(names[1:])})

    return by_key_for_kernels(packed, "key").mapInPandas(run, schema)
