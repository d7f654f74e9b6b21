"""Series operators over long (key, bucket, value) tables.

A term's series is at most ``num_weeks`` rows, so per-term work is bounded no
matter how large the corpus is.  Series are partitioned by term once, when they
are densified; the per-term windows and aggregates below then reuse that
partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.operators.common import by_key_for_kernels, join_small, rank_in_order

ROWS_PER_TASK = 1_000_000  # points of dense series that one task fills


def term_window(key: str = "term", bucket: str = "week") -> Window:
    return Window.partitionBy(key).orderBy(bucket)


def densify(counts: DataFrame, keys: DataFrame, first: int, last: int, key: str = "term",
            bucket: str = "week", value: str = "n", out: str = "y") -> DataFrame:
    """Zero-filled series over buckets first..last for every key of ``keys``.

    Only the counts and one row per key are shuffled, by key.  There each key
    expands into zeros for all its buckets, to which its counts are added, so the
    series are already partitioned by key for all that follows.  Keys with no
    count in range still get an all-zero series.  The result has exactly
    keys x buckets rows, the size of the output itself.
    """
    in_range = counts.filter((F.col(bucket) >= F.lit(first)) & (F.col(bucket) <= F.lit(last)))
    kept = join_small(in_range.select(key, F.col(bucket).cast("int").alias(bucket), value), keys.select(key), key,
                      "left_semi")
    rows = keys.select(key).distinct().withColumn(bucket, F.lit(None).cast("int")).withColumn(value, F.lit(0)).unionByName(kept)
    tasks = -(-keys.count() * (last - first + 1) // ROWS_PER_TASK)
    grid = F.when(F.col(bucket).isNull(), F.sequence(F.lit(first), F.lit(last))).otherwise(F.array(bucket))
    filled = by_key_for_kernels(rows, key, tasks).select(key, F.explode(grid).alias(bucket), value)
    return filled.groupBy(key, bucket).agg(F.sum(value).cast("bigint").alias(out))


def dense_term_series(week_counts: DataFrame, frequent: DataFrame, num_weeks: int = 574) -> DataFrame:
    """Weekly series of every frequent term over weeks 1..num_weeks, zeros filled."""
    return densify(week_counts, frequent, 1, num_weeks)


def term_moments(series: DataFrame, key: str = "term", value: str = "y") -> DataFrame:
    """Mean, population variance and std per term; var_rank by variance descending."""
    stats = series.groupBy(key).agg(
        F.avg(F.col(value).cast("double")).alias("mean"),
        F.var_pop(F.col(value).cast("double")).alias("var_pop"),
        F.stddev_pop(F.col(value).cast("double")).alias("std_pop"),
    )
    ranked = rank_in_order(stats, [F.col("var_pop").desc(), F.col(key).asc()], "__pos")
    return ranked.select(key, "mean", "var_pop", "std_pop", (F.col("__pos") + 1).cast("int").alias("var_rank"))


def peak_bucket(series: DataFrame, key: str = "term", bucket: str = "week", value: str = "y") -> DataFrame:
    """Largest value per key and the first bucket holding it."""
    best = F.min_by(F.struct(F.col(bucket), F.col(value)), F.struct((-F.col(value)), F.col(bucket)))
    return series.groupBy(key).agg(best.alias("__b")).select(
        key, F.col(f"__b.{bucket}").alias(f"peak_{bucket}"), F.col(f"__b.{value}").cast("bigint").alias(f"peak_{value}"))


def term_share(series: DataFrame, key: str = "term", value: str = "y") -> DataFrame:
    """Each bucket's value over the key's total (null when the total is 0)."""
    total = F.sum(F.col(value)).over(Window.partitionBy(key))
    return series.select(key, "week", F.try_divide(F.col(value).cast("double"), total.cast("double")).alias("share"))


def rescale(series: DataFrame, kind: str, value: str = "y", key: str = "term") -> DataFrame:
    """ln(y) (null for y <= 0), y^2, or 1/cbrt(y) (null for y = 0)."""
    y = F.col(value).cast("double")
    if kind == "log":
        v = F.when(y > 0, F.log(y))
    elif kind == "square":
        v = y * y
    elif kind == "inv_cbrt":
        v = F.when(y != 0, F.lit(1.0) / F.cbrt(y))
    else:
        raise ValueError(f"unknown rescale kind {kind!r}")
    return series.select(key, "week", v.alias("value"))


def expanding_stats(series: DataFrame, key: str = "term", bucket: str = "week", value: str = "y") -> DataFrame:
    """Running mean and population std from the first bucket."""
    w = term_window(key, bucket).rowsBetween(Window.unboundedPreceding, 0)
    y = F.col(value).cast("double")
    return series.select(key, bucket, F.avg(y).over(w).alias("run_mean"),
                         F.stddev_pop(y).over(w).alias("run_std"))


def rolling_stats(series: DataFrame, size: int = 52, key: str = "term", bucket: str = "week",
                  value: str = "y") -> DataFrame:
    """Trailing mean and population std over full windows of ``size`` buckets."""
    w = term_window(key, bucket).rowsBetween(-(size - 1), 0)
    y = F.col(value).cast("double")
    full = F.count(F.lit(1)).over(w) >= F.lit(size)
    return series.select(key, bucket, F.when(full, F.avg(y).over(w)).alias("roll_mean"),
                         F.when(full, F.stddev_pop(y).over(w)).alias("roll_std"))


def series_wide(summary: DataFrame, series: DataFrame, num_weeks: int, key: str = "term",
                summary_key: str = "term_name") -> DataFrame:
    """Summary rows with one ``week_i`` count column per week (explicit pivot values)."""
    weeks = list(range(1, num_weeks + 1))
    wide = series.groupBy(key).pivot("week", weeks).agg(F.first("y"))
    wide = wide.select(key, *[F.col(str(w)).alias(f"week_{w}") for w in weeks])
    return summary.join(wide, summary[summary_key] == wide[key], "inner").drop(key)


def series_long(wide: DataFrame, key: str = "term_name") -> DataFrame:
    """(term, week, y): the inverse of ``series_wide``; other columns are dropped, emptied cells stay null."""
    weeks = [c for c in wide.columns if c.startswith("week_")]
    cells = wide.unpivot(key, weeks, "__week", "y")
    return cells.select(F.col(key).alias("term"), F.substring_index("__week", "_", -1).cast("int").alias("week"), F.col("y").cast("long").alias("y"))
