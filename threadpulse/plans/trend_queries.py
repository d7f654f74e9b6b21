"""Queries of the trend job's stages over a folder of forum tables.

Each function takes a session and a folder and returns the stage's table with
the column names and types users of the job see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.config import TrendConfig
from threadpulse.operators import attribution as attr
from threadpulse.operators import decompose, documents, events, text, vocab
from threadpulse.plans.inputs import table, trend_job
from threadpulse.plans.refresh import refresh_between
from threadpulse.session import scratch_path


def build_documents(spark: SparkSession, folder: str, start_year: int = 2013) -> DataFrame:
    """Comments and submissions as one document table with kind, thread, time and week."""
    return documents.build_documents(table(spark, folder, "comments"), table(spark, folder, "submissions"), start_year)


def thread_dimension(spark: SparkSession, folder: str, start_year: int = 2013) -> DataFrame:
    """Thread table (id, time, week, author, title, score) for attribution."""
    return documents.thread_dimension(table(spark, folder, "submissions"), start_year)


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Trend tokenizer output per document."""
    docs = build_documents(spark, folder)
    return text.tokenize_documents(docs).select("kind", "source_id", "thread_id", "week", "tokens")


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens without stop words (ignoring case), order and repeats kept."""
    docs = text.tokenize_documents(build_documents(spark, folder))
    out = text.remove_stop_words(docs, table(spark, folder, "stop_words"))
    return out.select("kind", "source_id", "week", "tokens", "filtered_tokens")


def document_bigrams(spark: SparkSession, folder: str, source: str = "filtered") -> DataFrame:
    """Neighbouring token pairs per document, from filtered or unfiltered tokens."""
    docs = text.tokenize_documents(build_documents(spark, folder))
    docs = text.remove_stop_words(docs, table(spark, folder, "stop_words"))
    col = "filtered_tokens" if source == "filtered" else "tokens"
    return text.document_bigrams(docs, col).select("kind", "source_id", "week", "bigrams")


def document_terms(spark: SparkSession, folder: str, bigrams_from: str = "filtered") -> DataFrame:
    """Filtered unigrams followed by bigrams per document."""
    job = trend_job(spark, folder, TrendConfig(bigrams_from=bigrams_from))
    return job.terms_docs.select("kind", "source_id", "thread_id", "week", "terms")


def bucket_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of each week in document order, with stop words marked."""
    return text.bucket_tokens(build_documents(spark, folder), table(spark, folder, "stop_words"))


def burst_events(spark: SparkSession, folder: str, threshold: float = 0.6, config: TrendConfig = TrendConfig()) -> DataFrame:
    """Burst terms gathered into events by the week and the threads they peak in."""
    job = trend_job(spark, folder, config)
    return events.burst_events(job.terms_docs, job.summary, threshold)


def week_pooled_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Bigrams over each week's pooled tokens, crossing document boundaries, with counts."""
    job = trend_job(spark, folder)
    return text.week_pooled_bigrams(job.terms_docs)


def week_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every term per week."""
    return trend_job(spark, folder).week_counts.select(F.col("week").cast("bigint"), "term", "n")


def week_vocabulary(spark: SparkSession, folder: str, min_df: int = 10, max_size: int = 2 ** 20, path: str | None = None) -> DataFrame:
    """Vocabulary of terms seen in at least min_df weeks, with ids by total count, stored in a new folder."""
    found = trend_job(spark, folder, TrendConfig(min_df=min_df, max_vocab=max_size)).vocabulary
    return vocab.persist_vocabulary(found, path or scratch_path(spark, "vocabulary"))


def refresh_trends(spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2023, 1, 1), config: TrendConfig = TrendConfig(),
                   store: str | None = None) -> DataFrame:
    """Burst summary after a refresh: counts up to ``cutoff`` (UTC) are stored first, then the later posts are added."""
    tables = (table(spark, folder, name) for name in ("comments", "submissions", "stop_words"))
    seconds = int(cutoff.replace(tzinfo=dt.timezone.utc).timestamp())
    return refresh_between(*tables, config, store or scratch_path(spark, "trend-store"), [seconds]).summary


def term_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total occurrences and containing documents per term."""
    return vocab.term_totals(trend_job(spark, folder).terms_docs)


def frequent_terms(spark: SparkSession, folder: str, min_total: int = 200) -> DataFrame:
    """Vocabulary terms with total at least min_total."""
    return trend_job(spark, folder, TrendConfig(min_total=min_total)).frequent


def doc_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count of each vocabulary term in each document."""
    job = trend_job(spark, folder)
    counts = vocab.doc_term_counts(job.terms_docs, job.vocabulary)
    return counts.select("kind", "source_id", "thread_id", F.col("week").cast("bigint"), "term_id", "term", "n")


def dense_term_series(spark: SparkSession, folder: str, num_weeks: int = 574) -> DataFrame:
    """Zero-filled weekly series of every frequent term."""
    return trend_job(spark, folder, TrendConfig(num_weeks=num_weeks)).series


def decompose_series(spark: SparkSession, folder: str, period: int = 52) -> DataFrame:
    """Additive one-sided decomposition of every frequent term's series."""
    job = trend_job(spark, folder, TrendConfig(period=period))
    return decompose.decompose(job.series, period, "additive")


def decompose_multiplicative(spark: SparkSession, folder: str, period: int = 52) -> DataFrame:
    """Multiplicative decomposition (terms with a non-positive week left out)."""
    job = trend_job(spark, folder, TrendConfig(period=period))
    return decompose.decompose(job.series, period, "multiplicative")


def decompose_centered(spark: SparkSession, folder: str, period: int = 52) -> DataFrame:
    """Additive decomposition with a centred moving-average trend."""
    job = trend_job(spark, folder, TrendConfig(period=period))
    return decompose.decompose(job.series, period, "additive", centered=True)


def variance_ratios(spark: SparkSession, folder: str, model: str = "additive") -> DataFrame:
    """Component variance shares per term."""
    job = trend_job(spark, folder, TrendConfig(model=model))
    return job.ratios


def residual_bursts(spark: SparkSession, folder: str, k: float = 5.0, floor: float = 50.0) -> DataFrame:
    """Weeks whose residual exceeds mean + k std and the floor."""
    job = trend_job(spark, folder, TrendConfig(k=k, floor=floor))
    return job.peaks


def detect_trends(spark: SparkSession, folder: str, config: TrendConfig | None = None,
                  output_root: str | None = None) -> DataFrame:
    """Burst summary of the trend job with its defaults, published as a run.

    The summary and the thread attribution are written under a folder named for
    the run, and the manifest naming the latest run is overwritten; the summary
    is returned as read back from the run folder.
    """
    from threadpulse.session import scratch_path

    job = trend_job(spark, folder, config)
    paths = job.run(output_root or scratch_path(spark, "trend-runs"))
    return spark.read.parquet(paths["summary"])


def burst_term_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Each burst term in each document with its count and first peak."""
    hits = trend_job(spark, folder).hits
    return hits.select("kind", "source_id", "thread_id", F.col("week").cast("bigint"), "term_id", "term",
                       "count", "peak_time")


def thread_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Burst-term occurrences and documents per thread and week, with thread author and title."""
    return trend_job(spark, folder).attribution


def weekly_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per week and burst term: totals and the threads behind them."""
    return attr.weekly_digest(trend_job(spark, folder).attribution)


# DuckDB statement of thread_dimension with the default start year (2013-01-01 is
# epoch second 1356998400 and day 15706 since 1970-01-01).
THREAD_DIMENSION_SQL = """
SELECT id AS title_link_id,
       make_timestamp(created_utc * 1000000) AS created,
       CAST(ceil((floor(created_utc / 86400) - 15706) / 7.0) AS BIGINT) AS week,
       author, title, score
FROM submissions
WHERE created_utc >= 1356998400
"""


# DuckDB building blocks for the statements below (default options: start year
# 2013, filtered bigrams).  DuckDB lower-cases U+0130 to a bare 'i' where full
# Unicode rules give 'i' plus U+0307, so that letter is expanded before lower().
DOCUMENTS_CTE = """
docs AS (
  SELECT row_number() OVER () AS doc, kind, source_id, thread_id, created_utc,
         CAST(ceil((floor(created_utc / 86400) - 15706) / 7.0) AS BIGINT) AS week, author, score, text
  FROM (
    SELECT 'comment' AS kind, id AS source_id, substr(link_id, 4) AS thread_id, created_utc, author, score,
           body AS text
    FROM comments WHERE created_utc >= 1356998400
    UNION ALL
    SELECT 'submission', id, id, created_utc, author, score, concat_ws(' ', selftext, title)
    FROM submissions WHERE created_utc >= 1356998400
  )
)"""

TERMS_CTE = DOCUMENTS_CTE + """,
tok AS (
  SELECT doc, kind, source_id, thread_id, week,
         regexp_extract_all(
           regexp_replace(lower(replace(coalesce(text, ''), 'İ', 'i' || chr(775))), '[!-/:-@\\[-`{-~]', '', 'g'),
           '[^\\t-\\r\\x1c-\\x20\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+')
           AS tokens
  FROM docs
),
stops AS (SELECT DISTINCT lower(word) AS w FROM stop_words WHERE word IS NOT NULL),
occ AS (
  SELECT doc, kind, source_id, thread_id, week, unnest(tokens) AS t, unnest(range(len(tokens))) AS pos FROM tok
),
filt AS (
  SELECT o.*, row_number() OVER (PARTITION BY doc ORDER BY pos) AS fpos
  FROM occ o WHERE NOT EXISTS (SELECT 1 FROM stops WHERE stops.w = lower(o.t))
),
terms AS (
  SELECT doc, kind, source_id, thread_id, week, t AS term FROM filt
  UNION ALL
  SELECT a.doc, a.kind, a.source_id, a.thread_id, a.week, a.t || ' ' || b.t
  FROM filt a JOIN filt b ON a.doc = b.doc AND b.fpos = a.fpos + 1
),
week_counts AS (SELECT week, term, count(*) AS n FROM terms GROUP BY ALL),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY total DESC, term) - 1 AS INTEGER) AS term_id, term, df, total
  FROM (SELECT term, count(*) AS df, sum(n) AS total FROM week_counts GROUP BY term HAVING count(*) >= 10)
),
frequent AS (SELECT term_id, term, total FROM vocab WHERE total >= 200 AND term_id < 1048576),
series AS (
  SELECT f.term, CAST(w.week AS INTEGER) AS week, CAST(coalesce(c.n, 0) AS BIGINT) AS y
  FROM frequent f CROSS JOIN (SELECT unnest(range(1, 575)) AS week) w
  LEFT JOIN week_counts c ON c.term = f.term AND c.week = w.week
)"""

WEEK_TERM_COUNTS_SQL = "WITH " + TERMS_CTE + """
SELECT CAST(week AS BIGINT) AS week, term, CAST(n AS BIGINT) AS n FROM week_counts
"""

TERM_TOTALS_SQL = "WITH " + TERMS_CTE + """
SELECT term, CAST(count(*) AS BIGINT) AS total, CAST(count(DISTINCT doc) AS BIGINT) AS docs FROM terms GROUP BY term
"""

WEEK_VOCABULARY_SQL = "WITH " + TERMS_CTE + """
SELECT term_id, term, CAST(df AS BIGINT) AS df, CAST(total AS BIGINT) AS total FROM vocab WHERE term_id < 1048576
"""

FREQUENT_TERMS_SQL = "WITH " + TERMS_CTE + """
SELECT term_id, term, CAST(total AS BIGINT) AS total FROM frequent
"""

DENSE_TERM_SERIES_SQL = "WITH " + TERMS_CTE + """
SELECT term, week, y FROM series
"""

DOC_TERM_COUNTS_SQL = "WITH " + TERMS_CTE + """
SELECT t.kind, t.source_id, t.thread_id, CAST(t.week AS BIGINT) AS week, v.term_id, t.term,
       CAST(count(*) AS BIGINT) AS n
FROM terms t JOIN vocab v ON v.term = t.term AND v.term_id < 1048576
GROUP BY t.doc, t.kind, t.source_id, t.thread_id, t.week, v.term_id, t.term
"""

# Burst peaks: one-sided 52-week trend, phase means, residuals, then k = 5 and a
# floor of 50 on values rounded to 9 decimals.
PEAKS_CTE = TERMS_CTE + """,
trended AS (
  SELECT term, week, CAST(y AS DOUBLE) AS y, row_number() OVER w - 1 AS i,
         CASE WHEN row_number() OVER w - 1 >= 52 THEN
           (y / 2.0 + sum(y) OVER (w ROWS BETWEEN 51 PRECEDING AND 1 PRECEDING) + lag(y, 52) OVER w / 2.0) / 52
         END AS trend
  FROM series WINDOW w AS (PARTITION BY term ORDER BY week)
),
phases AS (SELECT term, i % 52 AS phase, avg(y - trend) AS pm FROM trended GROUP BY ALL),
phase_mean AS (SELECT term, avg(pm) AS m FROM phases GROUP BY term),
parts AS (
  SELECT t.term, t.week, t.y, t.trend, p.pm - q.m AS seasonal, t.y - t.trend - (p.pm - q.m) AS resid
  FROM trended t JOIN phases p ON p.term = t.term AND p.phase = t.i % 52 JOIN phase_mean q ON q.term = t.term
),
thresholds AS (SELECT term, avg(resid) + 5 * stddev_pop(resid) AS threshold FROM parts GROUP BY term),
peaks AS (
  SELECT p.term, p.week FROM parts p JOIN thresholds h USING (term)
  WHERE p.resid IS NOT NULL AND round(p.resid, 9) > round(h.threshold, 9) AND round(p.resid, 9) > 50
),
bursts AS (
  SELECT f.term, f.term_id, CAST(min(p.week) AS INTEGER) AS peak_time
  FROM peaks p JOIN frequent f USING (term) GROUP BY f.term, f.term_id
)"""

THREAD_ATTRIBUTION_SQL = "WITH " + PEAKS_CTE + """,
hits AS (
  SELECT t.doc, t.thread_id, t.week, b.term, b.term_id, b.peak_time, count(*) AS n
  FROM terms t JOIN bursts b USING (term) GROUP BY ALL
),
agg AS (
  SELECT thread_id, week, term, term_id, peak_time, sum(n) AS occ, count(*) AS docs FROM hits GROUP BY ALL
),
threads AS (SELECT DISTINCT id, author, title FROM submissions WHERE created_utc >= 1356998400)
SELECT a.thread_id AS agg_link_id, CAST(a.occ AS BIGINT) AS num_occurrences_agg, th.author, th.title,
       CAST(a.week AS BIGINT) AS agg_week, a.term_id, a.term, CAST(a.docs AS BIGINT) AS term_count, a.peak_time,
       CAST(DATE '2013-01-01' + CAST((a.week - 1) * 7 AS INTEGER) AS DATE) AS converted_week
FROM agg a JOIN threads th ON th.id = a.thread_id
"""

BURST_TERM_HITS_SQL = "WITH " + PEAKS_CTE + """
SELECT t.kind, t.source_id, t.thread_id, CAST(t.week AS BIGINT) AS week, b.term_id, b.term,
       CAST(count(*) AS INTEGER) AS count, b.peak_time
FROM terms t JOIN bursts b USING (term)
GROUP BY t.doc, t.kind, t.source_id, t.thread_id, t.week, b.term_id, b.term, b.peak_time
"""

RESIDUAL_PEAK_WEEKS_SQL = "WITH " + PEAKS_CTE + """
SELECT term, week FROM peaks
"""
