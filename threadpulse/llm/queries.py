"""The operators of this subpackage applied to whole tables of a folder.

Each function takes a session and a folder of Parquet tables.  Operators return
texts, spans and arrays; where a consumer compares runs, the query adds digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.llm import cover_tree, jaccard, licences, neighbours, packing, personal_data, pieces, quality, shards, url_rules, wordpiece
from threadpulse.llm.frames import table


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document: how many, with digests of the ids and of the text they decode to."""
    encoded = pieces.encode_pieces(table(spark, folder, "documents"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"),
                          F.coalesce(F.array_max("ends"), F.lit(0)).cast("long").alias("n_bytes_covered"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to crawl: host, path, deciding rule and verdict of every URL."""
    return url_rules.judge_urls(table(spark, folder, "pages"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, and where each span lies."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    base = F.array_sort("base")
    count = {k: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long").alias(f"n_{k}")
             for i, k in enumerate(personal_data.BASE_KINDS)}
    return found.select("doc_id", *count.values(), F.sha2(personal_data.span_list(base), 256).alias("base_sha256"),
                        personal_data.span_list(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Which parts of which documents make up each training sequence; near-duplicates never share one."""
    docs = jaccard.with_classes(table(spark, folder, "documents").select("doc_id", "text", "source"))
    return packing.pack_documents(docs, group=F.col("near_class"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones outside the held-out third."""
    return quality.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy word-piece length of every document."""
    return wordpiece.count_pieces(table(spark, folder, "documents"))


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.scan_licences(table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document: five-word shingles, similarity of 0.8 or more."""
    return jaccard.similar_classes(table(spark, folder, "documents"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings: links and component of every vector at a cosine of 0.9."""
    return cover_tree.link_vectors(table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0")).select("query_id", "rank", "vec_id", "score")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which of 16 shards of nearly equal bytes each document belongs to, and its place there."""
    placed = shards.assign_shards(table(spark, folder, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
