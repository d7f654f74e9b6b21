"""Vocabulary and term counts as long tables instead of sparse vectors.

Counting explodes term lists and aggregates with map-side partial
aggregation.  Trimming is a filter, lookup a join, and term ids come from a
distributed ranking rather than a driver-side list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.operators.common import join_small, rank_in_order

DOC_KEYS = ["doc_id", "kind", "source_id", "thread_id", "week"]


def explode_terms(docs: DataFrame, keys: list[str], terms_col: str = "terms") -> DataFrame:
    """One row per term occurrence, with the given document columns."""
    # explode_outer keeps the optimizer from re-evaluating the term list in an inferred filter.
    exploded = docs.select(*keys, F.explode_outer(F.col(terms_col)).alias("term"))
    return exploded.filter(F.col("term").isNotNull())


def week_term_counts(docs: DataFrame, terms_col: str = "terms", week_col: str = "week") -> DataFrame:
    """Occurrences of every term per week (no vocabulary cut)."""
    occ = explode_terms(docs, [week_col], terms_col)
    return occ.groupBy(week_col, "term").agg(F.count(F.lit(1)).alias("n"))


def term_totals(docs: DataFrame, terms_col: str = "terms") -> DataFrame:
    """Total occurrences and number of containing document rows per term."""
    per_doc = explode_terms(docs, ["doc_id"], terms_col).groupBy("doc_id", "term").agg(
        F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("term").agg(F.sum("n").cast("bigint").alias("total"),
                                       F.count(F.lit(1)).alias("docs"))


def vocabulary(unit_counts: DataFrame, min_df: int = 10, max_size: int = 2 ** 20, unit_col: str = "week",
               count_col: str = "n") -> DataFrame:
    """Terms seen in at least ``min_df`` distinct units, ranked by total count.

    ``unit_counts`` has one row per (unit, term).  Ids are zero-based positions
    in (total descending, term ascending) order; the first ``max_size`` are kept.
    """
    # One row per (unit, term), so counting rows counts distinct units without a distinct aggregate.
    stats = unit_counts.groupBy("term").agg(
        F.count(F.col(unit_col)).alias("df"), F.sum(count_col).cast("bigint").alias("total"))
    kept = stats.filter(F.col("df") >= F.lit(min_df))
    ranked = rank_in_order(kept, [F.col("total").desc(), F.col("term").asc()], "term_id")
    return ranked.filter(F.col("term_id") < F.lit(max_size)).select(
        F.col("term_id").cast("int").alias("term_id"), "term", F.col("df").cast("bigint").alias("df"), "total")


def frequent_terms(vocab: DataFrame, min_total: int = 200) -> DataFrame:
    """Vocabulary terms whose corpus total is at least ``min_total``."""
    return vocab.filter(F.col("total") >= F.lit(min_total)).select("term_id", "term", "total")


def counted_terms(terms: Column) -> Column:
    """The (term, n) entries of a term list: each distinct term with its number of occurrences; nulls are left out."""
    def runs(ordered: Column) -> Column:
        begins = F.filter(F.sequence(F.lit(0), F.size(ordered)), lambda i: (i == 0) | ~F.get(ordered, i).eqNullSafe(F.get(ordered, i - 1)))
        # The last run begins behind the list and only ends the one before.
        return F.transform(F.array(begins), lambda at: F.transform(F.slice(at, 1, F.size(at) - 1), lambda i, k: F.struct(
            F.get(ordered, i).alias("term"), (F.get(at, k + 1) - i).cast("long").alias("n"))))[0]

    # Inside a transform the sorted list is worked out once, however often it is read.
    return F.transform(F.array(F.array_sort(F.array_compact(terms))), runs)[0]


def doc_term_counts(docs: DataFrame, vocab: DataFrame, keys: list[str] | None = None,
                    terms_col: str = "terms") -> DataFrame:
    """Count of each vocabulary term in each document (bag of words).

    Each row of ``docs`` is a document, whose terms are counted where it is, so
    occurrences are never shuffled.  Terms outside the vocabulary are dropped by
    the join; the vocabulary side is broadcast only when its size is within the bound.
    """
    keys = keys or DOC_KEYS
    counted = docs.select(*keys, F.explode_outer(counted_terms(F.col(terms_col))).alias("__e")).select(
        *keys, F.col("__e.term").alias("term"), F.col("__e.n").alias("n")).filter(F.col("term").isNotNull())
    return join_small(counted, vocab.select("term", "term_id"), "term").select(*keys, "term_id", "term", "n")


def decode_terms(df: DataFrame, vocab: DataFrame, id_col: str = "term_id") -> DataFrame:
    """Attach the term string for a term id."""
    return join_small(df, vocab.select(F.col("term_id").alias(id_col), "term"), id_col)


def vector_entries(vec: Column) -> Column:
    """The (index, value) entries of a Spark ML vector column, unpacked in the JVM."""
    schema = "v struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
    parsed = F.from_json(F.to_json(F.struct(vec.alias("v"))), schema)["v"]
    dense_idx = F.sequence(F.lit(0), F.size(parsed["values"]) - 1)
    idx = F.when(parsed["type"] == 0, parsed["indices"]).otherwise(dense_idx)
    return F.arrays_zip(idx.alias("index"), parsed["values"].alias("value"))


def hashed_term_frequencies(df: DataFrame, num_features: int = 2 ** 18, tokens_col: str = "filtered_tokens",
                            keys: list[str] | None = None) -> DataFrame:
    """Hashed term frequencies per document via Spark ML's ``HashingTF``.

    A token's bucket is the standard 32-bit MurmurHash3 (x86, seed 42) of its
    UTF-8 bytes modulo the size.  (SQL ``hash()`` differs from the standard on
    byte lengths that are not multiples of 4, so it is not used.)  The sparse
    vectors are unpacked to rows without leaving the JVM.
    """
    from pyspark.ml.feature import HashingTF

    keys = keys or ["doc_id", "kind", "source_id"]
    hashed = HashingTF(inputCol=tokens_col, outputCol="__tf", numFeatures=num_features).transform(
        df.select(*keys, tokens_col))
    entries = hashed.select(*keys, F.inline(vector_entries(F.col("__tf"))))
    return entries.select(*keys, F.col("index").cast("int").alias("bucket"), F.col("value").alias("tf"))


def persist_vocabulary(vocab: DataFrame, path: str) -> DataFrame:
    """Write the vocabulary as Parquet to a new folder so later runs can reuse it, and read it back."""
    vocab.write.parquet(path)
    return vocab.sparkSession.read.parquet(path)
