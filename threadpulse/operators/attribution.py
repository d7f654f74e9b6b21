"""Tracing burst terms back to documents, threads and weeks.

The burst terms are a small, size-checked table joined to the exploded
document terms; everything else is grouping and one equi-join to the thread
dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions.text import tokenize
from threadpulse.functions.time import week_label
from threadpulse.operators.common import join_small, stored
from threadpulse.operators.documents import current_captures
from threadpulse.operators.vocab import explode_terms


def burst_terms(summary: DataFrame) -> DataFrame:
    """(term, term_id, peak_time) of every burst term; peak_time is the first peak."""
    return summary.select(F.col("term_name").alias("term"), F.col("term_id").cast("int").alias("term_id"),
                          F.array_min("peak_weeks").cast("int").alias("peak_time"))


# Burst or watched term lists up to this size are applied as an inline hash set.
INLINE_TERM_LIMIT = 50_000


def _inline_terms(terms: DataFrame, col: str = "term") -> list[str] | None:
    rows = terms.select(col).distinct().limit(INLINE_TERM_LIMIT + 1).collect()
    if len(rows) > INLINE_TERM_LIMIT:
        return None
    return sorted(r[col] for r in rows if r[col] is not None)


def term_hits(terms_docs: DataFrame, summary: DataFrame,
              keys: tuple[str, ...] = ("doc_id", "kind", "source_id", "thread_id", "week")) -> DataFrame:
    """Each burst term in each document, with its count there and its first peak.

    When the burst list is within the inline bound, each document's term list
    is filtered against it before exploding, so only burst-term occurrences
    become rows; otherwise every occurrence is joined to the burst table.
    """
    bursts = burst_terms(summary)
    chosen = _inline_terms(bursts)
    if chosen is not None:
        kept = terms_docs.withColumn("terms", F.filter("terms", lambda t: t.isin(chosen)) if chosen
                                     else F.array().cast("array<string>"))
        occ = explode_terms(kept, list(keys))
    else:
        occ = explode_terms(terms_docs, list(keys))
    hits = join_small(occ, bursts, "term")
    counted = hits.groupBy(*keys, "term", "term_id", "peak_time").agg(F.count(F.lit(1)).cast("int").alias("count"))
    return counted


def thread_titles(threads: DataFrame) -> DataFrame:
    """Distinct (thread id, author, title) of the thread dimension."""
    return threads.select(F.col("title_link_id").alias("__tid"), "author", "title").distinct()


def thread_attribution(hits: DataFrame, threads: DataFrame, start_year: int = 2013) -> DataFrame:
    """Occurrences and documents per thread, week and burst term, with the thread's author and title."""
    agg = hits.groupBy("thread_id", "week", "term", "term_id", "peak_time").agg(
        F.sum("count").cast("bigint").alias("num_occurrences_agg"),
        F.count(F.lit(1)).cast("bigint").alias("term_count"))
    titles = thread_titles(threads)
    joined = agg.join(titles, agg["thread_id"] == titles["__tid"], "inner")
    return joined.select(
        F.col("thread_id").alias("agg_link_id"), "num_occurrences_agg", "author", "title",
        F.col("week").cast("bigint").alias("agg_week"), "term_id", "term", "term_count", "peak_time",
        week_label(F.col("week"), start_year).alias("converted_week"))


def weekly_digest(attribution: DataFrame) -> DataFrame:
    """Per week and term: totals and the threads behind them, largest first.

    A (week, term) group holds at most one row per thread active that week, and
    the list is the dashboard payload itself.
    """
    entry = F.struct(
        (-F.col("num_occurrences_agg")).alias("__k"), F.col("agg_link_id"), F.col("title"),
        F.col("num_occurrences_agg"))
    grouped = attribution.groupBy("agg_week", "term").agg(
        F.first("converted_week").alias("converted_week"),
        F.sum("num_occurrences_agg").cast("bigint").alias("total"),
        F.sum("term_count").cast("bigint").alias("docs"),
        F.array_sort(F.collect_list(entry)).alias("__t"))
    threads = F.transform("__t", lambda e: F.struct(e["agg_link_id"].alias("agg_link_id"), e["title"].alias("title"),
                                                      e["num_occurrences_agg"].alias("num_occurrences_agg")))
    return grouped.select("agg_week", "term", "converted_week", "total", "docs", threads.alias("threads"))


def normalise_terms(watchlist: DataFrame, col: str = "term") -> DataFrame:
    """Hand-picked terms in tokenized form (tokens joined by one space), each once."""
    t = F.array_join(tokenize(F.col(col)), " ")
    return watchlist.select(t.alias("term")).filter(F.col("term") != "").distinct()


def track_terms(doc_counts: DataFrame, watch: DataFrame, threads: DataFrame) -> DataFrame:
    """Watchlist terms through threads and weeks (every week, no peak needed)."""
    hits = join_small(doc_counts, watch.select("term"), "term", "left_semi")
    agg = hits.groupBy("thread_id", "week", "term", "term_id").agg(
        F.sum("n").cast("bigint").alias("num_occurrences_agg"))
    titles = thread_titles(threads)
    joined = agg.join(titles, agg["thread_id"] == titles["__tid"], "inner")
    return joined.select(F.col("thread_id").alias("agg_link_id"), "num_occurrences_agg", "author", "title",
                         F.col("week").cast("bigint").alias("week"), F.col("term_id").cast("int").alias("term_id"),
                         "term")


def top_threads(terms_docs: DataFrame, term: str, submissions: DataFrame, k: int = 25,
                with_titles: bool = True) -> DataFrame:
    """The k threads with most document rows containing ``term``, with their titles."""
    docs = terms_docs if with_titles else terms_docs.filter(F.col("kind") == "comment")
    hit = docs.filter(F.array_contains("terms", F.lit(term)))
    counts = hit.groupBy("thread_id").agg(F.count(F.lit(1)).alias("docs"))
    w = Window.orderBy(F.col("docs").desc(), F.col("thread_id").asc_nulls_first())
    top = counts.orderBy(F.col("docs").desc(), F.col("thread_id").asc_nulls_first()).limit(k)
    top = top.withColumn("rank", F.row_number().over(w).cast("int"))
    titles = current_captures(submissions.select("id", "retrieved_on", "score", "title")).select(
        F.col("id").alias("__tid"), "title")
    out = top.join(titles, top["thread_id"] == titles["__tid"], "left")
    return out.select("rank", "thread_id", F.col("docs").cast("bigint").alias("docs"), "title")


def peak_documents(terms_docs: DataFrame, summary: DataFrame, only_with_term: bool = True,
                   term: str | None = None) -> DataFrame:
    """Documents written in a burst term's peak weeks (that mention the term, by default)."""
    peaks = summary.select(F.col("term_name").alias("term"), F.explode("peak_weeks").alias("week"))
    if term is not None:
        peaks = peaks.filter(F.col("term") == F.lit(term))
    peaks = peaks.select("term", F.col("week").cast("bigint").alias("week"))
    docs = terms_docs.select("week", "kind", "source_id", "thread_id", "score", "text", "terms")
    joined = join_small(docs, peaks, "week")
    if only_with_term:
        joined = joined.filter(F.array_contains("terms", F.col("term")))
    return joined.select("term", "week", "kind", "source_id", "thread_id", "score", "text")


def burst_carriers(terms_docs: DataFrame, peaks: DataFrame) -> DataFrame:
    """How widely each burst is carried: one row per (term, week) of ``peaks``, whose other columns are kept.

    Adds the posts that hold the term that week, their distinct authors, threads and token
    lists, and the most posts by one author and in one thread.  A post is a (kind, source_id),
    however often it was captured; null and '[deleted]' name no author, null names no thread.
    """
    burst = ["term", "week"]
    week = F.col("week").cast("int").alias("week")
    docs = terms_docs.select("kind", "source_id", week, "thread_id", F.when(F.col("author") != "[deleted]", F.col("author")).alias("author"),
                             F.sha2(F.to_json("tokens"), 256).alias("text"), "terms")
    chosen = _inline_terms(peaks)
    if chosen is not None:
        docs = docs.withColumn("terms", F.filter("terms", lambda t: t.isin(chosen)) if chosen else F.array().cast("array<string>"))
    occurrences = explode_terms(docs.withColumn("terms", F.array_distinct("terms")), ["kind", "source_id", "week", "thread_id", "author", "text"])
    hits = stored(join_small(occurrences, peaks.select(*burst), burst), "burst-posts")

    def distinct(column: str, name: str) -> DataFrame:
        return hits.select(*burst, column).distinct().groupBy(*burst).agg(F.count(column).alias(name))

    def most_posts(by: str, number: str, most: str) -> DataFrame:
        # Two steps, so that a burst of one busy author is counted by many tasks.
        each = hits.filter(F.col(by).isNotNull()).select(*burst, by, "kind", "source_id").distinct().groupBy(*burst, by).agg(
            F.count(F.lit(1)).alias("n"))
        return each.groupBy(*burst).agg(F.count(F.lit(1)).alias(number), F.max("n").alias(most))

    posts = hits.select(*burst, "kind", "source_id").distinct().groupBy(*burst).agg(F.count(F.lit(1)).alias("posts"))
    out = peaks
    for part in (posts, most_posts("author", "authors", "top_author_posts"), most_posts("thread_id", "threads", "top_thread_posts"),
                 distinct("text", "texts")):
        out = out.join(part, burst, "left")
    return out.fillna(0, ["posts", "authors", "top_author_posts", "threads", "top_thread_posts", "texts"])
