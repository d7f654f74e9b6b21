"""Moving-average seasonal decomposition of every series as Spark windows.

For y[0..n-1] (bucket i + 1) and period P the trend is a moving average
(one-sided by default, or centred), phase j's seasonal value is the mean of the
detrended values at i mod P = j, centred on the plain mean of the P phases, and
the residual is what remains.  Multiplicative mode divides where additive mode
subtracts.  Everything runs per key on the key partitioning of the series, with
no exchange beyond the one that partitions the series by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _trend(y: Column, period: int, key: str, bucket: str, centered: bool) -> tuple[Column, Column, Column]:
    """Return (trend, index i, n) columns for the moving-average filter."""
    w = Window.partitionBy(key).orderBy(bucket)
    i = F.row_number().over(w) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    p = F.lit(float(period))
    if not centered:
        if period % 2 == 0:
            inner = F.sum(y).over(w.rowsBetween(-(period - 1), -1))
            t = (y / 2 + inner + F.lag(y, period).over(w) / 2) / p
            valid = i >= period
        else:
            t = F.avg(y).over(w.rowsBetween(-(period - 1), 0))
            valid = i >= period - 1
    else:
        h = period // 2
        if period % 2 == 0:
            inner = F.sum(y).over(w.rowsBetween(-(h - 1), h - 1))
            t = (F.lag(y, h).over(w) / 2 + inner + F.lead(y, h).over(w) / 2) / p
        else:
            t = F.avg(y).over(w.rowsBetween(-h, h))
        valid = (i >= h) & (i <= n - 1 - h)
    return F.when(valid, t), i, n


def decompose(series: DataFrame, period: int = 52, model: str = "additive", centered: bool = False,
              key: str = "term", bucket: str = "week", value: str = "y") -> DataFrame:
    """Trend, seasonal and residual per key and bucket.

    Series shorter than 2 * period are rejected by the callers that know the grid
    (``num_weeks``); here every key is decomposed over its own rows.  In
    multiplicative mode keys with any value <= 0 are left out.
    """
    if period < 2:
        raise ValueError("period must be at least 2")
    if model not in ("additive", "multiplicative"):
        raise ValueError(f"unknown model {model!r}")
    y = F.col(value).cast("double")
    base = series.select(key, F.col(bucket).cast("int").alias(bucket), y.alias("y"))
    if model == "multiplicative":
        base = base.withColumn("__min", F.min("y").over(Window.partitionBy(key))).filter(
            F.col("__min") > 0).drop("__min")
    trend, i, _n = _trend(F.col("y"), period, key, bucket, centered)
    staged = base.select(key, bucket, "y", trend.alias("trend"), (i % F.lit(period)).alias("__phase"))
    if model == "additive":
        detrended = F.col("y") - F.col("trend")
    else:
        detrended = F.try_divide(F.col("y"), F.col("trend"))
    by_phase = Window.partitionBy(key, "__phase")
    staged = staged.withColumn("__pm", F.avg(detrended).over(by_phase)).withColumn(
        "__pc", F.count(F.lit(1)).over(by_phase))
    # Plain mean of the P phase means: each row carries 1/count of its phase's mean.
    phase_mean = F.sum(F.col("__pm") / F.col("__pc")).over(Window.partitionBy(key)) / F.lit(float(period))
    if model == "additive":
        seasonal = F.col("__pm") - phase_mean
        out = staged.withColumn("seasonal", seasonal)
        out = out.withColumn("resid", F.col("y") - F.col("trend") - F.col("seasonal"))
    else:
        seasonal = F.try_divide(F.col("__pm"), phase_mean)
        out = staged.withColumn("seasonal", seasonal)
        out = out.withColumn("resid", F.try_divide(F.col("y"), F.col("trend") * F.col("seasonal")))
    return out.select(key, bucket, "y", "trend", "seasonal", "resid")


def variance_ratios(parts: DataFrame, key: str = "term") -> DataFrame:
    """Each component's population variance over the sum of the three variances."""
    stats = parts.groupBy(key).agg(
        F.var_pop("seasonal").alias("__vs"), F.var_pop("trend").alias("__vt"), F.var_pop("resid").alias("__vr"))
    total = F.col("__vs") + F.col("__vt") + F.col("__vr")
    def ratio(c: str) -> Column:
        return F.when(total != 0, F.col(c) / total)

    return stats.select(key, ratio("__vs").alias("ratio_season"), ratio("__vt").alias("ratio_trend"),
                        ratio("__vr").alias("ratio_resid"))
