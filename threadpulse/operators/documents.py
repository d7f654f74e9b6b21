"""Documents: the unified table of comments and submissions that trend counting reads.

A document row carries kind, source id, thread id, UTC time, week number,
author, score and text.  Repeated source rows stay repeated (they are counted
again downstream); ``doc_id`` is a surrogate key unique per output row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions.text import join_text, thread_id
from threadpulse.functions.time import to_time, week_index, year_start_epoch
from threadpulse.operators.common import spread

DOC_COLUMNS = ["doc_id", "kind", "source_id", "thread_id", "created", "week", "author", "score", "text"]


def _since(df: DataFrame, start_year: int) -> DataFrame:
    # A plain comparison on the raw epoch reaches the Parquet scan as a pushed filter.
    return df.filter(F.col("created_utc").isNotNull() & (F.col("created_utc") >= F.lit(year_start_epoch(start_year))))


def comment_docs(comments: DataFrame, start_year: int = 2013) -> DataFrame:
    """Comment rows as documents: text is the body, thread id drops the link prefix."""
    c = _since(comments, start_year)
    return c.select(
        F.lit("comment").alias("kind"),
        F.col("id").alias("source_id"),
        thread_id(F.col("link_id")).alias("thread_id"),
        F.col("created_utc"),
        F.col("author"),
        F.col("score").cast("bigint").alias("score"),
        F.col("body").alias("text"),
    )


def submission_docs(submissions: DataFrame, start_year: int = 2013) -> DataFrame:
    """Submission rows as documents: text is selftext then title, nulls skipped."""
    s = _since(submissions, start_year)
    return s.select(
        F.lit("submission").alias("kind"),
        F.col("id").alias("source_id"),
        F.col("id").alias("thread_id"),
        F.col("created_utc"),
        F.col("author"),
        F.col("score").cast("bigint").alias("score"),
        join_text(F.col("selftext"), F.col("title")).alias("text"),
    )


def build_documents(comments: DataFrame, submissions: DataFrame, start_year: int = 2013) -> DataFrame:
    """One document per comment or submission row created in start_year or later (UTC)."""
    docs = comment_docs(comments, start_year).unionByName(submission_docs(submissions, start_year))
    out = docs.select(
        F.monotonically_increasing_id().alias("doc_id"),
        "kind",
        "source_id",
        "thread_id",
        to_time(F.col("created_utc")).alias("created"),
        week_index(F.col("created_utc"), start_year).alias("week"),
        "author",
        "score",
        "text",
    )
    # Tokenizing is the heaviest per-row work downstream; keep every core busy.
    return spread(out, "doc_id")


def thread_dimension(submissions: DataFrame, start_year: int = 2013) -> DataFrame:
    """Thread table: one row per submission row created in start_year or later."""
    s = _since(submissions, start_year)
    return s.select(
        F.col("id").alias("title_link_id"),
        to_time(F.col("created_utc")).alias("created"),
        week_index(F.col("created_utc"), start_year).alias("week"),
        "author",
        "title",
        F.col("score").cast("bigint").alias("score"),
    )


def usable_text(docs: DataFrame, col: str = "text") -> DataFrame:
    """Drop rows whose text is null or contains '[deleted]' or '[removed]'."""
    t = F.col(col)
    return docs.filter(t.isNotNull() & ~t.contains("[deleted]") & ~t.contains("[removed]"))


def drop_missing(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``."""
    return df.dropna(subset=cols)


def search_text(docs: DataFrame, needle: str, ignore_case: bool = True, col: str = "text") -> DataFrame:
    """Rows whose text contains ``needle`` as a plain substring."""
    t = F.col(col)
    if ignore_case:
        cond = F.contains(F.lower(t), F.lower(F.lit(needle)))
    else:
        cond = F.contains(t, F.lit(needle))
    return docs.filter(t.isNotNull() & cond)


def search_token(tokenized: DataFrame, token: str, col: str = "tokens") -> DataFrame:
    """Rows whose token list holds an element equal to ``token``."""
    return tokenized.filter(F.array_contains(F.col(col), F.lit(token)))


def lookup(df: DataFrame, col: str, values) -> DataFrame:
    """Rows whose ``col`` equals a value (or lies in a list of values)."""
    if isinstance(values, (list, tuple, set)):
        return df.filter(F.col(col).isin(list(values)))
    return df.filter(F.col(col) == F.lit(values))


def author_posts(docs: DataFrame, author: str | None = None, thread: str | None = None) -> DataFrame:
    """Posts of one author or one thread, ranked from 1 by time, kind, source id, text.

    One author's or thread's posts form one window partition; a megathread can be
    large, but the sort is an external sort that spills, and the ranking needs
    the whole group in order, which is the point of the report.
    """
    if (author is None) == (thread is None):
        raise ValueError("give exactly one of author or thread")
    kept = docs.filter(F.col("author") == F.lit(author)) if author is not None else docs.filter(
        F.col("thread_id") == F.lit(thread)
    )
    # created, kind, source id, text; score and thread id only break ties between recaptures.
    order = [F.col("created").asc_nulls_first(), F.col("kind").asc_nulls_first(),
             F.col("source_id").asc_nulls_first(), F.col("text").asc_nulls_first(),
             F.col("score").asc_nulls_first(), F.col("thread_id").asc_nulls_first()]
    from threadpulse.operators.common import rank_in_order

    ranked = rank_in_order(kept, order, "pos")
    return ranked.select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        "kind", "source_id", "thread_id", "created", "author", "score", "text",
    )


def thread_sample_value(key: Column, seed: int) -> Column:
    """A repeatable uniform number in [0, 1) per key (null keys form one group)."""
    h = F.xxhash64(F.lit(int(seed)), F.coalesce(key.cast("string"), F.lit("\u0000null")))
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))


def sample_by_thread(docs: DataFrame, fraction: float = 0.1, seed: int = 0,
                     col: str = "thread_id") -> DataFrame:
    """Keep whole threads with probability ``fraction``, repeatably by thread id and seed."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return docs.filter(thread_sample_value(F.col(col), seed) < F.lit(float(fraction)))


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Bernoulli row sample."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def filter_years(df: DataFrame, start: int = 2013, end: int | None = None, col: str = "created_utc") -> DataFrame:
    """Rows created in [start, end) by UTC year, compared on the raw epoch."""
    cond = F.col(col) >= F.lit(year_start_epoch(start))
    if end is not None:
        cond = cond & (F.col(col) < F.lit(year_start_epoch(end)))
    return df.filter(cond)


def filter_time(df: DataFrame, lo, hi, col: str = "created_utc") -> DataFrame:
    """Rows strictly between lo and hi."""
    return df.filter((F.col(col) > F.lit(lo)) & (F.col(col) < F.lit(hi)))


def corpus_with_titles(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Comments, submission bodies and submission titles as separate rows, flagged by is_title."""
    c = comments.select(
        F.col("id").alias("source_id"),
        thread_id(F.col("link_id"), "last_underscore").alias("thread_id"),
        "created_utc", "author", F.col("score").cast("bigint").alias("score"),
        F.lit(None).cast("string").alias("permalink"),
        F.col("body").alias("text"), F.lit(False).alias("is_title"),
    )
    base = submissions.select(
        F.col("id").alias("source_id"), F.col("id").alias("thread_id"), "created_utc", "author",
        F.col("score").cast("bigint").alias("score"), "permalink", "selftext", "title",
    )
    # One pass over submissions emits both the body row and the title row.
    s = base.select(
        "source_id", "thread_id", "created_utc", "author", "score", "permalink",
        F.explode(F.array(
            F.struct(F.col("selftext").alias("text"), F.lit(False).alias("is_title")),
            F.struct(F.col("title").alias("text"), F.lit(True).alias("is_title")),
        )).alias("part"),
    ).select("source_id", "thread_id", "created_utc", "author", "score", "permalink",
             F.col("part.text").alias("text"), F.col("part.is_title").alias("is_title"))
    out = c.unionByName(s)
    return out.select("source_id", "thread_id", to_time(F.col("created_utc")).alias("created"),
                      "author", "score", "permalink", "text", "is_title")


def corpus(comment_documents: DataFrame, submission_documents: DataFrame) -> DataFrame:
    """Bag union of two document tables (no deduplication)."""
    return comment_documents.unionByName(submission_documents, allowMissingColumns=True)


def current_captures(posts: DataFrame, key: str = "id") -> DataFrame:
    """One row per id: the latest capture (retrieved_on, then score, then body; nulls lowest)."""
    cols = posts.columns
    text_col = "body" if "body" in cols else ("title" if "title" in cols else None)
    order = [F.col("retrieved_on").desc_nulls_last(), F.col("score").desc_nulls_last()]
    if text_col:
        order.append(F.col(text_col).desc_nulls_last())
    # Captures still tied differ only in other fields; prefer filled values so the choice is deterministic.
    order += [F.col(c).desc_nulls_last() for c in cols if c not in (key, "retrieved_on", "score", text_col)]
    w = Window.partitionBy(key).orderBy(*order)
    return posts.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def enrich_comments(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Each comment with its thread's title and permalink (null when the thread is unknown)."""
    threads = current_captures(submissions.select("id", "retrieved_on", "score", "title", "permalink"))
    threads = threads.select(F.col("id").alias("__tid"), "title", "permalink")
    c = comments.select("id", thread_id(F.col("link_id"), "last_underscore").alias("thread_id"),
                        "created_utc", "author", "body", F.col("score").cast("bigint").alias("score"))
    return c.join(threads, c["thread_id"] == threads["__tid"], "left").drop("__tid")


def orphan_comments(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Comments whose thread id matches no submission id; the comment id stands in as title."""
    ids = submissions.select(F.col("id").alias("__tid")).distinct()
    c = comments.select("id", thread_id(F.col("link_id"), "last_underscore").alias("thread_id"),
                        "created_utc", "author", "body")
    orphans = c.join(ids, c["thread_id"] == ids["__tid"], "left_anti")
    return orphans.withColumn("title", F.col("id"))
