"""Series, burst and attribution reports over the trend job's term series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.operators import attribution as attr
from threadpulse.operators import bursts, decompose, profile, series
from threadpulse.operators.common import stored
from threadpulse.plans import corpus_queries as cq
from threadpulse.plans import trend_queries as tq
from threadpulse.plans.inputs import table, trend_job
from threadpulse.session import scratch_path
from threadpulse.sources.writers import export_csv


def term_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, variance and std of each term's weekly series, ranked by variance."""
    return series.term_moments(trend_job(spark, folder).series)


def term_peak_week(spark: SparkSession, folder: str) -> DataFrame:
    """Week of each term's highest count."""
    return series.peak_bucket(trend_job(spark, folder).series)


def term_share(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly share of each term's total."""
    return series.term_share(trend_job(spark, folder).series)


def rescaled_series(spark: SparkSession, folder: str, kind: str = "log") -> DataFrame:
    """Log, square or reciprocal-cube-root of each weekly count."""
    return series.rescale(trend_job(spark, folder).series, kind)


def expanding_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Running mean and std of each series."""
    return series.expanding_stats(trend_job(spark, folder).series)


def rolling_stats(spark: SparkSession, folder: str, size: int = 52) -> DataFrame:
    """Trailing-window mean and std of each series."""
    return series.rolling_stats(trend_job(spark, folder).series, size)


def term_series_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Burst summary with one count column per week."""
    job = trend_job(spark, folder)
    return series.series_wide(job.summary, job.series, job.config.num_weeks)


def series_long(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table of burst terms turned back into one row per term and week."""
    return series.series_long(term_series_wide(spark, folder))


def trend_band(spark: SparkSession, folder: str, k: float = 5.0, period: int = 52) -> DataFrame:
    """Moving band of trend +- k moving std around each series."""
    return bursts.trend_band(trend_job(spark, folder).series, k, period)


def zscore_signals(spark: SparkSession, folder: str, lag: int = 52, threshold: float = 10.0,
                   influence: float = 0.5, floor: float = 50.0, truncate: bool = False) -> DataFrame:
    """Damped moving z-score signals per term and week."""
    return bursts.zscore_signals(trend_job(spark, folder).series, lag, threshold, influence, floor, truncate)


def sustained_runs(spark: SparkSession, folder: str, z: float = 1.96, min_len: int = 4) -> DataFrame:
    """Runs of consecutive weeks above z standard deviations."""
    return bursts.sustained_runs(trend_job(spark, folder).series, z, min_len)


def compare_detectors(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks in which a term rises by at least one burst detector, with the names of those that say so."""
    job = trend_job(spark, folder)
    c = job.config
    # All detectors read the same finished series.
    dense = stored(job.series, "term-series")
    return bursts.flagged_weeks(dense, {
        "residual": bursts.residual_bursts(decompose.decompose(dense, c.period, c.model), c.k, c.floor),
        "zscore": bursts.zscore_signals(dense).filter("signal = 1"),
        "band": bursts.trend_band(dense).filter("y > upper"),
        "run": bursts.run_weeks(bursts.sustained_runs(dense)),
    })


def burst_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many authors, threads and different texts carry each burst, and how much the busiest of them add."""
    job = trend_job(spark, folder)
    parts = stored(job.parts, "series-parts")
    peaks = bursts.residual_bursts(parts, job.config.k, job.config.floor).select("term", "week")
    height = parts.join(peaks, ["term", "week"]).select(
        "term", "week", F.col("y").cast("long").alias("y"), (F.col("trend") + F.col("seasonal")).alias("expected"))
    return attr.burst_carriers(job.terms_docs, stored(height, "burst-heights")).select(
        "term", "week", "y", "expected", "posts", "authors", "top_author_posts", "threads", "top_thread_posts", "texts")


def rank_by_component(spark: SparkSession, folder: str, q: float = 0.99) -> DataFrame:
    """Top tail of terms by seasonal, trend and residual share."""
    return bursts.rank_by_component(trend_job(spark, folder).ratios, q)


def burst_timeline(spark: SparkSession, folder: str, batch: int = 5) -> DataFrame:
    """Burst terms by first peak, in batches, with peak date and height."""
    job = trend_job(spark, folder)
    week_prof = profile.bucket_profile(job.docs)
    return bursts.burst_timeline(job.summary, job.series, week_prof, job.frequent.count(), batch)


def track_watchlist_terms(spark: SparkSession, folder: str, export_path: str | None = None) -> DataFrame:
    """Watchlist terms through threads and weeks, exported as one quoted CSV."""
    job = trend_job(spark, folder)
    from threadpulse.operators import vocab

    counts = vocab.doc_term_counts(job.terms_docs, job.vocabulary)
    watch = attr.normalise_terms(table(spark, folder, "watchlist"))
    out = attr.track_terms(counts, watch, job.threads)
    export_csv(out, export_path or scratch_path(spark, "watchlist-export"))
    return out


def top_threads_for_term(spark: SparkSession, folder: str, term: str = "exam", k: int = 25,
                         with_titles: bool = True) -> DataFrame:
    """Threads with most documents mentioning a term."""
    job = trend_job(spark, folder)
    return attr.top_threads(job.terms_docs, term, table(spark, folder, "submissions"), k, with_titles)


def peak_week_posts(spark: SparkSession, folder: str, only_with_term: bool = True,
                    term: str | None = None) -> DataFrame:
    """Posts of burst terms' peak weeks that mention the term."""
    job = trend_job(spark, folder)
    return attr.peak_documents(job.terms_docs, job.summary, only_with_term, term)


def term_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of the weekly series of watchlist terms, pair by pair."""
    from threadpulse.operators.diagnostics import series_correlation

    job = trend_job(spark, folder)
    watch = attr.normalise_terms(table(spark, folder, "watchlist"))
    return series_correlation(job.series, watch)




# DuckDB statements over the dense series of the trend job's defaults.
TERM_PEAK_WEEK_SQL = "WITH " + tq.TERMS_CTE + """
SELECT term, CAST(min(week) FILTER (WHERE y = peak) AS INTEGER) AS peak_week, CAST(max(peak) AS BIGINT) AS peak_y
FROM (SELECT *, max(y) OVER (PARTITION BY term) AS peak FROM series) GROUP BY term
"""

TERM_SHARE_SQL = "WITH " + tq.TERMS_CTE + """
SELECT term, week, CASE WHEN total <> 0 THEN CAST(y AS DOUBLE) / total END AS share
FROM (SELECT *, sum(y) OVER (PARTITION BY term) AS total FROM series)
"""

SUSTAINED_RUNS_SQL = "WITH " + tq.TERMS_CTE + """,
above AS (
  SELECT term, week, y FROM (SELECT *, stddev_pop(y) OVER (PARTITION BY term) AS s FROM series) WHERE y > 1.96 * s
),
grouped AS (SELECT *, week - row_number() OVER (PARTITION BY term ORDER BY week) AS g FROM above)
SELECT term, CAST(min(week) AS INTEGER) AS start_week, CAST(count(*) AS INTEGER) AS length,
       CAST(max(y) AS BIGINT) AS max_y
FROM grouped GROUP BY term, g HAVING count(*) >= 4
"""

TOP_THREADS_FOR_TERM_SQL = "WITH " + tq.TERMS_CTE + "," + cq.CURRENT_SUBMISSIONS_CTE + """,
hit AS (SELECT DISTINCT doc, thread_id FROM terms WHERE term = 'exam'),
counted AS (SELECT thread_id, count(*) AS docs FROM hit GROUP BY thread_id),
top AS (
  SELECT *, row_number() OVER (ORDER BY docs DESC, thread_id NULLS FIRST) AS rank FROM counted QUALIFY rank <= 25
)
SELECT CAST(top.rank AS INTEGER) AS rank, top.thread_id, CAST(top.docs AS BIGINT) AS docs, s.title
FROM top LEFT JOIN current_subs s ON s.id = top.thread_id
"""
