"""Document frequencies, IDF, TF-IDF weights and keyword reports as long tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.operators.bursts import quantile_distributed
from threadpulse.operators.common import top_k_per_group

DOC_KEY = ["doc_id", "kind", "source_id"]


def token_counts(docs: DataFrame, tokens_col: str = "filtered_tokens", keys: list[str] | None = None) -> DataFrame:
    """(document, term, tf) rows: occurrences of each token in each document."""
    keys = keys or DOC_KEY
    # explode_outer keeps the optimizer from re-evaluating the token list in an inferred filter.
    occ = docs.select(*keys, F.explode_outer(F.col(tokens_col)).alias("term")).filter(F.col("term").isNotNull())
    return occ.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))


def idf(counts: DataFrame, n_docs: int, flavour: str = "spark", min_df: int = 0) -> DataFrame:
    """IDF per term: ln((N + 1) / (df + 1)), plus 1 for 'smooth'; 'spark' zeroes terms below min_df."""
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    base = F.log((F.lit(float(n_docs)) + 1) / (F.col("df").cast("double") + 1))
    if flavour == "spark":
        value = F.when(F.col("df") >= F.lit(min_df), base).otherwise(F.lit(0.0))
    elif flavour == "smooth":
        value = base + 1
    else:
        raise ValueError(f"unknown idf flavour {flavour!r}")
    return df.select("term", F.col("df").cast("bigint").alias("df"), value.alias("idf"))


def tfidf(counts: DataFrame, idf_table: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """tf * idf scaled to unit length per document.

    The IDF table has one row per distinct term and can be large, so it is a
    shuffle join; the per-document norm is a window over the document key.
    """
    keys = keys or DOC_KEY
    raw = counts.join(idf_table.select("term", "idf"), "term").withColumn("__raw", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("__raw") * F.col("__raw")).over(Window.partitionBy(*keys)))
    return raw.withColumn("weight", F.try_divide(F.col("__raw"), norm)).drop("__raw")


def trim_by_idf(idf_table: DataFrame, q: float = 0.025, two_sided: bool = True) -> DataFrame:
    """Terms with idf strictly between the q and 1 - q quantiles (or only above q)."""
    lo = quantile_distributed(idf_table, "idf", q)
    cond = F.col("idf") > F.lit(lo)
    if two_sided:
        hi = quantile_distributed(idf_table, "idf", 1 - q)
        cond = cond & (F.col("idf") < F.lit(hi))
    return idf_table.filter(cond).select("term", "idf")


def mean_tfidf(weights: DataFrame, n_docs: int, k: int = 20) -> DataFrame:
    """The k terms with the highest summed weight over N (zeros included), ranked from 1."""
    sums = weights.groupBy("term").agg((F.sum("weight") / F.lit(float(n_docs))).alias("mean_weight"))
    order = [F.col("mean_weight").desc(), F.col("term").asc()]
    top = sums.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "term", "mean_weight")


def doc_keywords(weights: DataFrame, k: int = 25, q: float = 0.0, keys: list[str] | None = None) -> DataFrame:
    """Per document, terms with idf above the document's q quantile, the k strongest by weight."""
    keys = keys or DOC_KEY
    w = Window.partitionBy(*keys)
    cut = F.percentile(F.col("idf"), F.lit(q)).over(w)
    kept = weights.withColumn("__cut", cut).filter(F.col("idf") > F.col("__cut"))
    ranked = top_k_per_group(kept, keys, [F.col("weight").desc(), F.col("term").asc()], k)
    return ranked.select(*keys, F.col("rank").cast("int"), "term", "idf", "weight",
                         (F.col("idf") * F.col("weight")).alias("product"))
