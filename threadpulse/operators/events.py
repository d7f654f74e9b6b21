"""Burst events: terms that peak in the same week and the same threads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.operators.common import join_small, stored
from threadpulse.operators.similarity import component_labels, similarity_links
from threadpulse.operators.vocab import explode_terms

# Cosines count as rounded to 9 decimals: the least value that rounds to more than the threshold.
ROUNDING = 5e-10


def burst_events(terms_docs: DataFrame, summary: DataFrame, threshold: float = 0.6) -> DataFrame:
    """(week, event, terms, threads, docs): the terms of each week's peaks, grouped by shared threads.

    ``terms_docs`` has doc_id, week, thread_id and terms; ``summary`` has term_name and
    peak_weeks.  Two terms that peak in a week are linked when the cosine of their sets of
    that week's threads exceeds ``threshold``; links carry on through others.  Terms without
    threads are events of their own.  Terms with equal sets are compared once, and others
    only if they share one of their less common threads, so a thread that holds every term
    does not pair them all.
    """
    peaks = summary.select(F.col("term_name").alias("term"), F.explode("peak_weeks").alias("week")).distinct()
    peaks = stored(peaks.withColumn("node", F.to_json(F.struct("week", "term"))), "peaks")
    weeks = join_small(terms_docs.select("doc_id", "week", "thread_id", "terms"), peaks.select("week").distinct(), "week", "left_semi")
    hits = stored(join_small(explode_terms(weeks, ["doc_id", "week", "thread_id"]), peaks, ["week", "term"]).select(
        "doc_id", "week", "thread_id", "node").distinct(), "peak-hits")

    held = hits.filter("thread_id is not null").select("node", F.to_json(F.struct("week", "thread_id")).alias("thread")).distinct()
    sizes = held.groupBy("node").agg(F.count(F.lit(1)).alias("size"))
    common = held.groupBy("thread").agg(F.count(F.lit(1)).alias("df"))
    weights = held.join(sizes, "node").join(common, "thread").select(
        F.col("node").alias("doc"), F.col("thread").alias("term"), "df", (1 / F.sqrt("size")).alias("w"))
    labels = component_labels(similarity_links(stored(weights, "peak-threads"), threshold + ROUNDING))

    events = peaks.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = events.groupBy("week", "component").agg(F.sort_array(F.collect_list("term")).alias("terms"))
    placed = hits.join(events.select("node", "component"), "node")
    # Distinct pairs first: a thread or document with several terms of an event counts once.
    threads = placed.filter("thread_id is not null").select("component", "thread_id").distinct().groupBy("component").agg(
        F.count(F.lit(1)).alias("threads"))
    docs = placed.select("component", "doc_id").distinct().groupBy("component").agg(F.count(F.lit(1)).alias("docs"))
    return named.join(threads, "component", "left").join(docs, "component", "left").select(
        F.col("week").cast("int").alias("week"), F.col("terms")[0].alias("event"), "terms",
        F.coalesce("threads", F.lit(0)).cast("long").alias("threads"), F.coalesce("docs", F.lit(0)).cast("long").alias("docs"))
