"""Activity profiles and corpus summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions.time import utc_date, utc_month
from threadpulse.operators.common import top_k_per_group


def _calendar(bounds: DataFrame, key: str, lo: str, hi: str, step: str, out: str) -> DataFrame:
    """One row per key and period from lo to hi (a generated sequence, not a join)."""
    return bounds.select(key, F.explode(F.sequence(F.col(lo), F.col(hi), F.expr(f"interval 1 {step}"))).alias(out))


def activity(posts: DataFrame, kind: str, grain: str = "day", col: str = "created_utc") -> DataFrame:
    """Distinct timestamps per UTC day or month, from the first to the last period; empty periods are 0."""
    valid = posts.filter(F.col(col).isNotNull() & (F.col(col) != 0)).select(col).distinct()
    period = utc_date(F.col(col)) if grain == "day" else utc_month(F.col(col))
    counts = valid.groupBy(period.alias("p")).agg(F.count(F.lit(1)).alias("posts"))
    bounds = counts.agg(F.min("p").alias("lo"), F.max("p").alias("hi")).withColumn("kind", F.lit(kind))
    cal = _calendar(bounds.filter(F.col("lo").isNotNull()), "kind", "lo", "hi", grain, "p")
    out = cal.join(counts, "p", "left").select(
        "kind", F.col("p").alias(grain), F.coalesce(F.col("posts"), F.lit(0)).cast("bigint").alias("posts"))
    return out


def period_max(posts: DataFrame, col: str = "subscribers", key: str = "community",
               time_col: str = "created_utc") -> DataFrame:
    """Monthly maximum of a column per key, over every month from the key's first to last post."""
    base = posts.select(key, utc_month(F.col(time_col)).alias("month"),
                        F.coalesce(F.col(col), F.lit(0)).alias("v")).filter(F.col("month").isNotNull())
    monthly = base.groupBy(key, "month").agg(F.max("v").cast("bigint").alias(f"max_{col}"))
    bounds = monthly.groupBy(key).agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    cal = _calendar(bounds, key, "lo", "hi", "month", "month")
    return cal.join(monthly, [key, "month"], "left").select(key, "month", f"max_{col}")


def bucket_profile(docs: DataFrame, bucket: str = "week", time_col: str = "created") -> DataFrame:
    """First timestamp and number of documents per bucket."""
    return docs.groupBy(bucket).agg(F.min(time_col).alias("first_created"), F.count(F.lit(1)).alias("docs"))


def top_values(df: DataFrame, col: str, k: int = 25, group: str | None = None, out: str = "posts") -> DataFrame:
    """The k most frequent non-null values (per group), ties by value ascending."""
    keys = [group] if group else []
    counts = df.filter(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.count(F.lit(1)).alias(out))
    order = [F.col(out).desc(), F.col(col).asc()]
    if keys:
        ranked = top_k_per_group(counts, keys, order, k)
    else:
        ranked = counts.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def top_posts(docs: DataFrame, k: int = 20, bucket: str = "week") -> DataFrame:
    """Per bucket, the k highest-scoring documents; rows that repeat in every column but doc_id count once."""
    rows = docs.filter(F.col("score").isNotNull()).drop("doc_id").distinct()
    order = [F.col("score").desc(), F.col("kind").asc(), F.col("source_id").asc(), F.col("text").asc_nulls_first()]
    ranked = top_k_per_group(rows, [bucket], order, k)
    return ranked.select(bucket, F.col("rank").cast("int"), "kind", "source_id", "score", "text")


def corpus_stats(filtered_docs: DataFrame) -> DataFrame:
    """One-row profile: documents by kind, null texts, token counts, distinct tokens and authors."""
    totals = filtered_docs.agg(
        F.count(F.lit(1)).alias("docs"),
        F.count(F.when(F.col("kind") == "comment", 1)).alias("comment_docs"),
        F.count(F.when(F.col("kind") == "submission", 1)).alias("submission_docs"),
        F.count(F.when(F.col("text").isNull(), 1)).alias("null_text"),
        F.coalesce(F.sum(F.size("tokens")), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.sum(F.size("filtered_tokens")), F.lit(0)).cast("bigint").alias("filtered_tokens"),
        F.countDistinct("author").alias("distinct_authors"),
    )
    # Distinct tokens: explode and deduplicate with a shuffle, rather than one huge set.
    distinct_tokens = filtered_docs.select(F.explode_outer("tokens").alias("t")).filter(F.col("t").isNotNull()).distinct().count()
    out = totals.withColumn("distinct_tokens", F.lit(distinct_tokens))
    return out.select(*[F.col(c).cast("bigint") for c in
                        ["docs", "comment_docs", "submission_docs", "null_text", "tokens", "filtered_tokens",
                         "distinct_tokens", "distinct_authors"]])


def approx_distinct_authors(docs: DataFrame, bucket: str = "week", rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per bucket (null and '[deleted]' excluded)."""
    a = F.when(F.col("author").isNotNull() & (F.col("author") != "[deleted]"), F.col("author"))
    return docs.groupBy(bucket).agg(F.approx_count_distinct(a, rsd).cast("bigint").alias("authors"),
                                    F.count(F.lit(1)).alias("docs"))


def field_counts(df: DataFrame) -> DataFrame:
    """Non-null count per column (one row, one column per input column)."""
    return df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns])


def dedupe(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep the first row per key by an explicit order (deterministic, unlike dropDuplicates)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def group_sum(df: DataFrame, keys: list[str], col: str, out: str | None = None) -> DataFrame:
    """Sum of a column per key combination."""
    return df.groupBy(*keys).agg(F.sum(col).alias(out or f"sum_{col}"))


def ranked(df: DataFrame, order: list, k: int, offset: int = 0) -> DataFrame:
    """Rows offset+1 .. offset+k of a total order (a page of a sorted report)."""
    return df.orderBy(*order).offset(offset).limit(k)
