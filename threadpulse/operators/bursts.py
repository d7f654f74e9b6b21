"""Burst detectors over decomposed or raw term series.

Per-key statistics are window aggregates on the key partitioning.  The damped
z-score detector is recursive (each step depends on the filtered values before
it), so it runs as a kernel over one key's series, which is at
most ``num_weeks`` long.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.operators.common import apply_per_series, rank_in_order
from threadpulse.operators.decompose import _trend


def residual_bursts(parts: DataFrame, k: float = 5.0, floor: float = 50.0, key: str = "term",
                    bucket: str = "week") -> DataFrame:
    """Buckets whose residual exceeds mean + k * std of the key's residuals and the floor.

    Both comparisons use values rounded to 9 decimals, so float noise at the
    threshold cannot flip a decision.
    """
    w = Window.partitionBy(key)
    staged = parts.withColumn("threshold", F.avg("resid").over(w) + F.lit(float(k)) * F.stddev_pop("resid").over(w))
    r = F.round(F.col("resid"), 9)
    hit = (r > F.round(F.col("threshold"), 9)) & (r > F.lit(float(floor)))
    return staged.filter(F.col("resid").isNotNull() & hit).select(key, bucket, "y", "resid", "threshold")


def burst_summary(bursts: DataFrame, ratios: DataFrame, frequent: DataFrame, key: str = "term") -> DataFrame:
    """One row per term with a peak: ascending peak weeks and the variance ratios."""
    peaks = bursts.groupBy(key).agg(F.sort_array(F.collect_list(F.col("week").cast("int"))).alias("peak_weeks"))
    out = peaks.join(ratios, key).join(frequent.select(key, "term_id"), key)
    return out.select(F.col("term_id").cast("int").alias("term_id"), F.col(key).alias("term_name"),
                      "peak_weeks", "ratio_season", "ratio_trend", "ratio_resid")


def quantile_distributed(values: DataFrame, col: str, q: float) -> float | None:
    """Exact q quantile by linear interpolation at position q * (T - 1), without one-task buffers.

    Values are ranked with a distributed sort; only the two rows around the
    position are fetched.
    """
    total = values.filter(F.col(col).isNotNull()).count()
    if total == 0:
        return None
    pos = q * (total - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    ranked = rank_in_order(values.filter(F.col(col).isNotNull()).select(col), [F.col(col)], "__r")
    rows = {r["__r"]: r[col] for r in ranked.filter(F.col("__r").isin(lo, hi)).collect()}
    return float(rows[lo] + (pos - lo) * (rows[hi] - rows[lo]))


def rank_by_component(ratios: DataFrame, q: float = 0.99, key: str = "term") -> DataFrame:
    """Per component, terms whose share is strictly above the q quantile, ranked by share."""
    clean = ratios.dropna(subset=["ratio_season", "ratio_trend", "ratio_resid"])
    long = clean.select(key, F.inline(F.array(
        F.struct(F.lit("season").alias("component"), F.col("ratio_season").alias("ratio")),
        F.struct(F.lit("trend").alias("component"), F.col("ratio_trend").alias("ratio")),
        F.struct(F.lit("resid").alias("component"), F.col("ratio_resid").alias("ratio")),
    )))
    long = long.persist()
    cuts = {c: quantile_distributed(long.filter(F.col("component") == c), "ratio", q)
            for c in ("season", "trend", "resid")}
    cond = F.lit(False)
    for c, cut in cuts.items():
        if cut is not None:
            cond = cond | ((F.col("component") == c) & (F.col("ratio") > F.lit(cut)))
    above = long.filter(cond)
    w = Window.partitionBy("component").orderBy(F.col("ratio").desc(), F.col(key).asc())
    return above.select("component", F.row_number().over(w).cast("int").alias("rank"), key, "ratio")


def trend_band(series: DataFrame, k: float = 5.0, period: int = 52, key: str = "term",
               bucket: str = "week", value: str = "y") -> DataFrame:
    """trend(y) +- k * sqrt(max(0, trend(y^2) - trend(y)^2)), flagging values outside."""
    y = F.col(value).cast("double")
    base = series.select(key, F.col(bucket).cast("int").alias(bucket), y.alias("y"))
    t1, _i, _n = _trend(F.col("y"), period, key, bucket, False)
    t2, _i2, _n2 = _trend(F.col("y") * F.col("y"), period, key, bucket, False)
    staged = base.select(key, bucket, "y", t1.alias("trend"), t2.alias("__t2"))
    sd = F.sqrt(F.greatest(F.lit(0.0), F.col("__t2") - F.col("trend") * F.col("trend")))
    staged = staged.withColumn("__sd", sd)
    lower = F.col("trend") - F.lit(float(k)) * F.col("__sd")
    upper = F.col("trend") + F.lit(float(k)) * F.col("__sd")
    staged = staged.withColumn("lower", lower).withColumn("upper", upper)
    outside = F.when(F.col("lower").isNotNull(), (F.col("y") > F.col("upper")) | (F.col("y") < F.col("lower")))
    return staged.select(key, bucket, "y", "trend", "lower", "upper", outside.alias("outside"))


def damped_scores(series: np.ndarray, lag: int, threshold: float, influence: float, floor: float,
                  truncate: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signal, mean and std per point; the last ``lag`` damped values form the baseline of the next point.

    Baselines are measured all at once.  A signal damps its own point, so only the
    baselines that hold that point are measured again.
    """
    n, damped = len(series), series.copy()
    signal, mean, std = np.zeros(n, dtype=int), np.full(n, np.nan), np.full(n, np.nan)

    def measure(first: int, end: int) -> None:
        held = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(damped[first - lag + 1:end], lag))
        mean[first:end], std[first:end] = held.mean(axis=1), held.std(axis=1)

    if n >= lag:
        measure(lag - 1, n)
    at = lag
    while at < n:
        distance = series[at:] - mean[at - 1:-1]
        far = np.flatnonzero((series[at:] > floor) & (np.abs(distance) > threshold * std[at - 1:-1]))
        if not len(far):
            break
        at += far[0]
        signal[at] = np.sign(distance[far[0]])
        value = influence * series[at] + (1 - influence) * damped[at - 1]
        damped[at] = int(value) if truncate else value
        measure(at, min(at + lag, n))
        at += 1
    return signal, mean, std


def zscore_signals(series: DataFrame, lag: int = 52, threshold: float = 10.0, influence: float = 0.5,
                   floor: float = 50.0, truncate: bool = False, key: str = "term", bucket: str = "week",
                   value: str = "y") -> DataFrame:
    """Damped z-score signals per key (one kernel call per key's bounded series)."""
    def kernel(weeks: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, ...]:
        return weeks, *damped_scores(y, lag, threshold, influence, floor, truncate)

    return apply_per_series(series, kernel, f"{key} string, {bucket} int, signal int, mean double, std double", key, bucket, value)


def sustained_runs(series: DataFrame, z: float = 1.96, min_len: int = 4, key: str = "term",
                   bucket: str = "week", value: str = "y") -> DataFrame:
    """Maximal runs of consecutive buckets with y > z * std (gaps and islands)."""
    s = F.stddev_pop(F.col(value).cast("double")).over(Window.partitionBy(key))
    above = series.withColumn("__s", s).filter(F.col(value) > F.lit(float(z)) * F.col("__s"))
    w = Window.partitionBy(key).orderBy(bucket)
    grouped = above.withColumn("__g", F.col(bucket) - F.row_number().over(w))
    runs = grouped.groupBy(key, "__g").agg(F.min(bucket).cast("int").alias("start_week"),
                                           F.count(F.lit(1)).cast("int").alias("length"),
                                           F.max(value).cast("bigint").alias("max_y"))
    return runs.filter(F.col("length") >= F.lit(min_len)).select(key, "start_week", "length", "max_y")


def flagged_weeks(series: DataFrame, flags: dict[str, DataFrame]) -> DataFrame:
    """(term, week, y, detectors): every week that a detector flags, with the names of those that do.

    ``flags`` maps a detector's name to the (term, week) rows that it flags.
    """
    named = [df.select("term", F.col("week").cast("int").alias("week"), F.lit(name).alias("name")) for name, df in flags.items()]
    weeks = reduce(DataFrame.unionByName, named).groupBy("term", "week").agg(F.array_sort(F.collect_set("name")).alias("detectors"))
    counts = series.select("term", F.col("week").cast("int").alias("week"), F.col("y").cast("long").alias("y"))
    return counts.join(weeks, ["term", "week"]).select("term", "week", "y", "detectors")


def run_weeks(runs: DataFrame) -> DataFrame:
    """The single (term, week) rows of runs given by start_week and length."""
    return runs.select("term", F.explode(F.sequence("start_week", F.col("start_week") + F.col("length") - 1)).alias("week"))


def burst_timeline(summary: DataFrame, series: DataFrame, week_profile: DataFrame, n_frequent: int,
                   batch: int = 5) -> DataFrame:
    """Burst terms ordered by first peak, in batches, with peak date, height and burst share.

    ``n_frequent`` is the number of frequent terms (the series that could burst).
    """
    s = summary.select(F.col("term_name").alias("term"), F.col("peak_weeks")[0].alias("first_peak"),
                       F.size("peak_weeks").cast("int").alias("peak_count"))
    ranked = rank_in_order(s, [F.col("first_peak").asc(), F.col("term").asc()], "__pos")
    n_burst = ranked.count()
    share = float(n_burst) / float(n_frequent) if n_frequent else None
    ys = series.select("term", F.col("week").alias("first_peak"), F.col("y").cast("bigint").alias("peak_y"))
    prof = week_profile.select(F.col("week").cast("int").alias("first_peak"), F.col("first_created").alias("peak_date"))
    out = ranked.join(ys, ["term", "first_peak"], "left").join(F.broadcast(prof), "first_peak", "left")
    return out.select((F.col("__pos") + 1).cast("int").alias("position"),
                      (F.floor(F.col("__pos") / F.lit(batch)) + 1).cast("int").alias("batch_no"),
                      "term", F.col("first_peak").cast("int").alias("first_peak"), "peak_date", "peak_y",
                      "peak_count", F.lit(share).cast("double").alias("burst_share"))
