"""Token filters, lemmas, hashed features, IDF and TF-IDF reports over a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.operators import text, vocab, weights
from threadpulse.plans.inputs import table
from threadpulse.plans.trend_queries import build_documents


def _filtered(spark: SparkSession, folder: str) -> DataFrame:
    docs = text.tokenize_documents(build_documents(spark, folder))
    return text.remove_stop_words(docs, table(spark, folder, "stop_words"))


def filter_tokens(spark: SparkSession, folder: str, min_len: int = 2, alpha_only: bool = False,
                  placeholder: str | None = "none") -> DataFrame:
    """Tokens long enough (optionally alphabetic), with a placeholder for emptied documents."""
    out = text.filter_tokens(_filtered(spark, folder), min_len, alpha_only, placeholder)
    return out.select("kind", "source_id", "week", "kept_tokens")


def lemmatize_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Alphabetic non-stop tokens reduced to lemmas."""
    docs = text.tokenize_documents(build_documents(spark, folder))
    out = text.lemmatize(docs, table(spark, folder, "stop_words"), table(spark, folder, "lemmas"))
    return out.select("kind", "source_id", "week", "lemmas_out")


def hashed_term_frequencies(spark: SparkSession, folder: str, num_features: int = 2 ** 18) -> DataFrame:
    """Hashed term frequencies per document."""
    out = vocab.hashed_term_frequencies(_filtered(spark, folder), num_features)
    return out.select("kind", "source_id", "bucket", "tf")


def _idf_parts(spark: SparkSession, folder: str, flavour: str, min_df: int = 0):
    docs = _filtered(spark, folder)
    n_docs = docs.count()
    counts = weights.token_counts(docs)
    return counts, weights.idf(counts, n_docs, flavour, min_df), n_docs


def term_idf(spark: SparkSession, folder: str, flavour: str = "spark", min_df: int = 0) -> DataFrame:
    """IDF of every token over all documents."""
    return _idf_parts(spark, folder, flavour, min_df)[1]


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-length TF-IDF weight of each token in each document."""
    counts, idf_table, _n = _idf_parts(spark, folder, "smooth")
    out = weights.tfidf(counts, idf_table)
    return out.select("kind", "source_id", "term", F.col("tf").cast("bigint"), "weight")


def trim_terms_by_idf(spark: SparkSession, folder: str, q: float = 0.025, two_sided: bool = True) -> DataFrame:
    """Terms strictly inside the IDF quantile band."""
    idf_table = _idf_parts(spark, folder, "smooth")[1].persist()
    return weights.trim_by_idf(idf_table, q, two_sided)


def top_mean_tfidf_terms(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Terms with the highest mean TF-IDF weight over all documents."""
    counts, idf_table, n_docs = _idf_parts(spark, folder, "smooth")
    return weights.mean_tfidf(weights.tfidf(counts, idf_table), n_docs, k)


def document_keywords(spark: SparkSession, folder: str, k: int = 25, q: float = 0.0) -> DataFrame:
    """Strongest TF-IDF terms of each document with their IDF and product."""
    counts, idf_table, _n = _idf_parts(spark, folder, "smooth")
    out = weights.doc_keywords(weights.tfidf(counts, idf_table), k, q)
    return out.select("kind", "source_id", "rank", "term", "idf", "weight", "product")
