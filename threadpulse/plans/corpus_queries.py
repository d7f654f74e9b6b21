"""Document lookups and activity profiles over a folder of forum tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.functions import time
from threadpulse.operators import documents, profile, replies, text
from threadpulse.plans.inputs import table
from threadpulse.plans import trend_queries as tq
from threadpulse.plans.trend_queries import build_documents


def usable_text_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose text is present and not a removed or deleted marker."""
    docs = documents.usable_text(build_documents(spark, folder))
    return docs.select("kind", "source_id", "thread_id", "created", "week", "author", "score", "text")


def search_text(spark: SparkSession, folder: str, needle: str = "final exam", ignore_case: bool = True) -> DataFrame:
    """Documents containing a phrase."""
    docs = documents.search_text(build_documents(spark, folder), needle, ignore_case)
    return docs.select("kind", "source_id", "thread_id", "created", "week", "text")


def search_token(spark: SparkSession, folder: str, token: str = "exam") -> DataFrame:
    """Documents whose tokens include a token."""
    docs = text.tokenize_documents(build_documents(spark, folder))
    return documents.search_token(docs, token).select("kind", "source_id", "week", "tokens")


def author_posts(spark: SparkSession, folder: str, author: str | None = "[deleted]",
                 thread: str | None = None) -> DataFrame:
    """Every post of one author (or one thread) in time order."""
    if thread is not None:
        author = None
    return documents.author_posts(build_documents(spark, folder), author=author, thread=thread)


def sample_by_thread(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Repeatable sample of whole threads."""
    docs = documents.sample_by_thread(build_documents(spark, folder), fraction, seed)
    return docs.select("kind", "source_id", "thread_id", "created", "week", "text")


def corpus_with_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Comments, submission bodies and titles as separate rows."""
    return documents.corpus_with_titles(table(spark, folder, "comments"), table(spark, folder, "submissions"))


def enrich_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Comments with their thread's title and permalink."""
    return documents.enrich_comments(table(spark, folder, "comments"), table(spark, folder, "submissions"))


def orphan_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Comments whose thread is missing."""
    return documents.orphan_comments(table(spark, folder, "comments"), table(spark, folder, "submissions"))


def reply_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Each comment's conversation: the comment that starts it, the steps from there, and the replies below."""
    return replies.reply_trees(table(spark, folder, "comments"))


def _activity(spark: SparkSession, folder: str, grain: str) -> DataFrame:
    parts = [profile.activity(table(spark, folder, kind), kind, grain) for kind in ("comments", "submissions")]
    return parts[0].unionByName(parts[1])


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct post times per UTC day and kind, zero-filled."""
    return _activity(spark, folder, "day")


def monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct post times per UTC month and kind, zero-filled."""
    return _activity(spark, folder, "month")


def monthly_max_subscribers(spark: SparkSession, folder: str, community: str | None = None) -> DataFrame:
    """Largest subscriber count per community and month."""
    subs = table(spark, folder, "submissions")
    if community is not None:
        subs = subs.filter(F.col("community") == F.lit(community))
    return profile.period_max(subs, "subscribers", "community")


def week_profile(spark: SparkSession, folder: str) -> DataFrame:
    """First post time and document count per week."""
    return profile.bucket_profile(build_documents(spark, folder)).select(
        F.col("week").cast("bigint"), "first_created", F.col("docs").cast("bigint"))


def top_authors(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    """Most active authors per post kind."""
    rows = table(spark, folder, "comments").select(F.lit("comments").alias("kind"), "author").unionByName(
        table(spark, folder, "submissions").select(F.lit("submissions").alias("kind"), "author"))
    out = profile.top_values(rows, "author", k, group="kind")
    return out.select("kind", "rank", "author", F.col("posts").cast("bigint"))


def days_since_first(spark: SparkSession, folder: str) -> DataFrame:
    """Every post with the number of whole days since the first one; posts without a time are left out."""
    posts = [table(spark, folder, kind).select(F.lit(kind).alias("kind"), "id", "created_utc") for kind in ("comments", "submissions")]
    timed = posts[0].unionByName(posts[1]).filter("created_utc is not null and created_utc <> 0")
    return time.days_since_first(timed, out="day_index")


def flair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions under each flair, those without one included."""
    return table(spark, folder, "submissions").groupBy("link_flair_text").agg(F.count(F.lit(1)).alias("posts"))


def top_posts_per_week(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Highest-scoring posts of each week."""
    return profile.top_posts(build_documents(spark, folder), k)


def corpus_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One-row size profile of the corpus."""
    docs = text.tokenize_documents(build_documents(spark, folder))
    docs = text.remove_stop_words(docs, table(spark, folder, "stop_words"))
    return profile.corpus_stats(docs)


def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct authors and exact documents per week."""
    return profile.approx_distinct_authors(build_documents(spark, folder))


# DuckDB statements of the lookups and profiles above (default parameters).
USABLE_TEXT_POSTS_SQL = """
WITH docs AS (
  SELECT 'comment' AS kind, id AS source_id, substr(link_id, 4) AS thread_id, created_utc, author, score,
         body AS text
  FROM comments WHERE created_utc >= 1356998400
  UNION ALL
  SELECT 'submission', id, id, created_utc, author, score, concat_ws(' ', selftext, title)
  FROM submissions WHERE created_utc >= 1356998400
)
SELECT kind, source_id, thread_id, make_timestamp(created_utc * 1000000) AS created,
       CAST(ceil((floor(created_utc / 86400) - 15706) / 7.0) AS BIGINT) AS week, author, score, text
FROM docs
WHERE text IS NOT NULL AND NOT contains(text, '[deleted]') AND NOT contains(text, '[removed]')
"""

ORPHAN_COMMENTS_SQL = """
SELECT c.id, regexp_extract(c.link_id, '[^_]*$') AS thread_id, c.created_utc, c.author, c.body, c.id AS title
FROM comments c
WHERE NOT EXISTS (SELECT 1 FROM submissions s WHERE s.id = regexp_extract(c.link_id, '[^_]*$'))
"""

DAILY_ACTIVITY_SQL = """
WITH v AS (
  SELECT 'comments' AS kind, created_utc FROM comments
  UNION ALL SELECT 'submissions', created_utc FROM submissions
), d AS (
  SELECT DISTINCT kind, created_utc FROM v WHERE created_utc IS NOT NULL AND created_utc <> 0
), c AS (
  SELECT kind, DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS day, count(*) AS n
  FROM d GROUP BY ALL
), cal AS (
  SELECT kind, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM c GROUP BY kind
)
SELECT cal.kind, cal.day, CAST(coalesce(c.n, 0) AS BIGINT) AS posts
FROM cal LEFT JOIN c USING (kind, day)
"""

MONTHLY_ACTIVITY_SQL = """
WITH v AS (
  SELECT 'comments' AS kind, created_utc FROM comments
  UNION ALL SELECT 'submissions', created_utc FROM submissions
), d AS (
  SELECT DISTINCT kind, created_utc FROM v WHERE created_utc IS NOT NULL AND created_utc <> 0
), c AS (
  SELECT kind, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER)) AS DATE)
         AS month, count(*) AS n
  FROM d GROUP BY ALL
), cal AS (
  SELECT kind, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM c GROUP BY kind
)
SELECT cal.kind, cal.month, CAST(coalesce(c.n, 0) AS BIGINT) AS posts
FROM cal LEFT JOIN c USING (kind, month)
"""

MONTHLY_MAX_SUBSCRIBERS_SQL = """
WITH m AS (
  SELECT community,
         CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER)) AS DATE) AS month,
         max(coalesce(subscribers, 0)) AS max_subscribers
  FROM submissions GROUP BY ALL
), cal AS (
  SELECT community, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM m GROUP BY community
)
SELECT cal.community, cal.month, CAST(m.max_subscribers AS BIGINT) AS max_subscribers
FROM cal LEFT JOIN m USING (community, month)
"""

WEEK_PROFILE_SQL = """
WITH docs AS (
  SELECT created_utc FROM comments WHERE created_utc >= 1356998400
  UNION ALL SELECT created_utc FROM submissions WHERE created_utc >= 1356998400
)
SELECT CAST(ceil((floor(created_utc / 86400) - 15706) / 7.0) AS BIGINT) AS week,
       make_timestamp(min(created_utc) * 1000000) AS first_created, CAST(count(*) AS BIGINT) AS docs
FROM docs GROUP BY 1
"""

TOP_AUTHORS_SQL = """
WITH v AS (
  SELECT 'comments' AS kind, author FROM comments
  UNION ALL SELECT 'submissions', author FROM submissions
), c AS (
  SELECT kind, author, count(*) AS posts FROM v WHERE author IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY kind ORDER BY posts DESC, author) AS rank FROM c
)
SELECT kind, CAST(rank AS INTEGER) AS rank, author, CAST(posts AS BIGINT) AS posts FROM r WHERE rank <= 25
"""

TOP_POSTS_PER_WEEK_SQL = "WITH " + tq.DOCUMENTS_CTE + """,
kept AS (SELECT DISTINCT * EXCLUDE (doc) FROM docs WHERE score IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY score DESC, kind, source_id, text NULLS FIRST) AS rank
  FROM kept
)
SELECT CAST(week AS BIGINT) AS week, CAST(rank AS INTEGER) AS rank, kind, source_id, score, text
FROM ranked WHERE rank <= 20
"""

CORPUS_STATS_SQL = "WITH " + tq.TERMS_CTE + """
SELECT CAST((SELECT count(*) FROM docs) AS BIGINT) AS docs,
       CAST((SELECT count(*) FROM docs WHERE kind = 'comment') AS BIGINT) AS comment_docs,
       CAST((SELECT count(*) FROM docs WHERE kind = 'submission') AS BIGINT) AS submission_docs,
       CAST((SELECT count(*) FROM docs WHERE text IS NULL) AS BIGINT) AS null_text,
       CAST((SELECT coalesce(sum(len(tokens)), 0) FROM tok) AS BIGINT) AS tokens,
       CAST((SELECT count(*) FROM filt) AS BIGINT) AS filtered_tokens,
       CAST((SELECT count(DISTINCT t) FROM occ) AS BIGINT) AS distinct_tokens,
       CAST((SELECT count(DISTINCT author) FROM docs) AS BIGINT) AS distinct_authors
"""

SEARCH_TEXT_SQL = "WITH " + tq.DOCUMENTS_CTE + """
SELECT kind, source_id, thread_id, make_timestamp(created_utc * 1000000) AS created, week, text
FROM docs
WHERE text IS NOT NULL AND contains(lower(replace(text, 'İ', 'i' || chr(775))), 'final exam')
"""

AUTHOR_POSTS_SQL = "WITH " + tq.DOCUMENTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY created_utc NULLS FIRST, kind NULLS FIRST, source_id NULLS FIRST,
                                      text NULLS FIRST, score NULLS FIRST, thread_id NULLS FIRST) AS INTEGER) AS rank,
       kind, source_id, thread_id, make_timestamp(created_utc * 1000000) AS created, author, score, text
FROM docs WHERE author = '[deleted]'
"""

CORPUS_WITH_TITLES_SQL = """
SELECT id AS source_id, regexp_extract(link_id, '[^_]*$') AS thread_id, make_timestamp(created_utc * 1000000) AS created,
       author, score, CAST(NULL AS VARCHAR) AS permalink, body AS text, false AS is_title
FROM comments
UNION ALL
SELECT id, id, make_timestamp(created_utc * 1000000), author, score, permalink, selftext, false FROM submissions
UNION ALL
SELECT id, id, make_timestamp(created_utc * 1000000), author, score, permalink, title, true FROM submissions
"""

# Current capture of each submission id: latest retrieval, then score, then title (nulls lowest).
CURRENT_SUBMISSIONS_CTE = """
current_subs AS (
  SELECT id, title, permalink FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST, score DESC NULLS LAST,
                                 title DESC NULLS LAST, permalink DESC NULLS LAST) AS rn
    FROM submissions
  ) WHERE rn = 1
)"""

ENRICH_COMMENTS_SQL = "WITH " + CURRENT_SUBMISSIONS_CTE + """
SELECT c.id, regexp_extract(c.link_id, '[^_]*$') AS thread_id, c.created_utc, c.author, c.body, c.score,
       s.title, s.permalink
FROM comments c LEFT JOIN current_subs s ON s.id = regexp_extract(c.link_id, '[^_]*$')
"""

FLAIR_COUNTS_SQL = "SELECT link_flair_text, count(*) AS posts FROM submissions GROUP BY ALL"

DAYS_SINCE_FIRST_SQL = """
WITH posts AS (
  SELECT 'comments' AS kind, id, created_utc FROM comments UNION ALL SELECT 'submissions', id, created_utc FROM submissions
)
SELECT kind, id, created_utc, CAST(floor((created_utc - min(created_utc) OVER ()) / 86400) AS BIGINT) AS day_index
FROM posts WHERE created_utc <> 0
"""
