"""Token-list operators: tokenize, stop words, token filters, lemmas, n-grams, terms.

Small lookup lists (stop words, lexicons) are checked for size: within the
bound they are inlined as a hash-set literal or broadcast; beyond it the work
falls back to an exploded shuffle join, so no list is ever shipped unchecked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.text import is_alphabetic, ngrams, tokenize
from threadpulse.operators.common import amount_before, join_small, rank_in_order

# Stop lists up to this size are inlined into the plan as a hash set.
INLINE_WORD_LIMIT = 50_000

# Spark ML's default English stop words stand in when no list is given.
def default_stop_words() -> list[str]:
    """Spark ML's built-in English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return list(StopWordsRemover.loadDefaultStopWords("english"))


def tokenize_documents(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add a ``tokens`` column from the trend tokenizer."""
    out = docs.withColumn("tokens", tokenize(F.col(text_col)))
    return out.select(*(keep + ["tokens"])) if keep else out


def stop_word_set(stop_words: DataFrame, col: str = "word", limit: int | None = None) -> list[str] | None:
    """Lower-cased distinct stop words, or None when there are more than ``limit`` (INLINE_WORD_LIMIT)."""
    limit = INLINE_WORD_LIMIT if limit is None else limit
    words = (stop_words.select(F.lower(F.col(col)).alias("w")).filter(F.col("w").isNotNull())
             .distinct().limit(limit + 1).collect())
    if len(words) > limit:
        return None
    return sorted(r["w"] for r in words)


def union_word_lists(*lists: DataFrame, col: str = "word") -> DataFrame:
    """Union of word lists, each word once."""
    out = lists[0].select(col)
    for other in lists[1:]:
        out = out.unionByName(other.select(col))
    return out.distinct()


def _drop_words(tokens: Column, words: list[str]) -> Column:
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~F.lower(t).isin(words))


def remove_stop_words(tokenized: DataFrame, stop_words: DataFrame, tokens_col: str = "tokens",
                      out_col: str = "filtered_tokens", key: str = "doc_id") -> DataFrame:
    """Drop tokens equal to a stop word ignoring case; other tokens keep order and repeats.

    Unlike ``array_except`` this keeps repeats.  Lists beyond the inline bound are
    applied by exploding tokens (with their position) against the word table.
    """
    words = stop_word_set(stop_words)
    if words is not None:
        return tokenized.withColumn(out_col, _drop_words(F.col(tokens_col), words))
    stops = stop_words.select(F.lower(F.col("word")).alias("__w")).distinct()
    return _filter_by_join(tokenized, tokens_col, out_col, stops)


def _filter_by_join(df: DataFrame, tokens_col: str, out_col: str, stops: DataFrame) -> DataFrame:
    """Tokens that are not in ``stops``; what stays depends on the tokens alone, so each distinct list is filtered once."""
    lists = df.select(F.col(tokens_col).alias("__list")).distinct()
    exploded = lists.select("__list", F.posexplode("__list").alias("__p", "__t"))
    kept = exploded.join(stops, F.lower(exploded["__t"]) == stops["__w"], "left_anti")
    regrouped = kept.groupBy("__list").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("__p", "__t"))), lambda s: s["__t"]).alias("__left"))
    out = df.join(regrouped, df[tokens_col] == regrouped["__list"], "left").drop("__list")
    return out.withColumn(out_col, F.coalesce("__left", F.array().cast("array<string>"))).drop("__left")


def filter_tokens(df: DataFrame, min_len: int = 2, alpha_only: bool = False, placeholder: str | None = "none",
                  tokens_col: str = "filtered_tokens", out_col: str = "kept_tokens") -> DataFrame:
    """Keep tokens of at least ``min_len`` code points (and letters only when asked).

    A document left without tokens gets ``[placeholder]`` (or [] when it is None).
    """
    def keep(t: Column) -> Column:
        cond = F.char_length(t) >= F.lit(min_len)
        if alpha_only:
            cond = cond & is_alphabetic(t)
        return cond

    kept = F.filter(F.col(tokens_col), keep)
    empty = F.array(F.lit(placeholder)) if placeholder is not None else F.array().cast("array<string>")
    return df.withColumn(out_col, F.when(F.size(kept) > 0, kept).otherwise(empty))


def lemmatize(df: DataFrame, stop_words: DataFrame, lemmas: DataFrame, tokens_col: str = "tokens",
              out_col: str = "lemmas_out", key: str = "doc_id") -> DataFrame:
    """Alphabetic non-stop tokens, each replaced by its lemma when the lexicon has the form.

    A form with several lemmas takes the smallest by code point.  A bounded
    lexicon is inlined as a map literal; a larger one is applied through an
    exploded join.
    """
    staged = remove_stop_words(df, stop_words, tokens_col, "__words", key)
    staged = staged.withColumn("__kept", F.filter("__words", is_alphabetic)).drop("__words")
    lexicon = lemmas.groupBy("form").agg(F.min("lemma").alias("lemma"))
    rows = lexicon.limit(INLINE_WORD_LIMIT + 1).collect()
    if len(rows) <= INLINE_WORD_LIMIT:
        if not rows:
            return staged.withColumnRenamed("__kept", out_col)
        mapping = F.create_map(*[F.lit(x) for r in rows for x in (r["form"], r["lemma"])])
        lemma = F.transform("__kept", lambda t: F.coalesce(F.try_element_at(mapping, t), t))
        return staged.withColumn(out_col, lemma).drop("__kept")
    exploded = staged.select(key, F.posexplode("__kept").alias("__p", "__t"))
    joined = exploded.join(lexicon, exploded["__t"] == lexicon["form"], "left")
    regrouped = joined.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("__p", F.coalesce("lemma", "__t").alias("v")))),
                    lambda s: s["v"]).alias(out_col))
    out = staged.drop("__kept").join(regrouped, key, "left")
    return out.withColumn(out_col, F.coalesce(F.col(out_col), F.array().cast("array<string>")))


def document_bigrams(df: DataFrame, tokens_col: str = "filtered_tokens", out_col: str = "bigrams") -> DataFrame:
    """Neighbouring token pairs of each document, joined by one space."""
    return df.withColumn(out_col, ngrams(F.col(tokens_col), 2))


def document_terms(df: DataFrame, bigrams_from: str = "filtered", out_col: str = "terms") -> DataFrame:
    """Filtered unigrams followed by the document's bigrams."""
    if bigrams_from == "filtered":
        source = F.col("filtered_tokens")
    elif bigrams_from == "unfiltered":
        source = F.col("tokens")
    else:
        raise ValueError(f"unknown bigrams_from {bigrams_from!r}")
    return df.withColumn(out_col, F.concat(F.col("filtered_tokens"), ngrams(source, 2)))


def terms_pipeline(docs: DataFrame, stop_words: DataFrame, bigrams_from: str = "filtered") -> DataFrame:
    """Documents with tokens, filtered tokens and terms (the trend job's text stages)."""
    tokenized = tokenize_documents(docs)
    filtered = remove_stop_words(tokenized, stop_words)
    return document_terms(filtered, bigrams_from)


def week_pooled_bigrams(filtered: DataFrame, week_col: str = "week", tokens_col: str = "filtered_tokens",
                        order_cols: tuple[str, ...] = ("created", "doc_id")) -> DataFrame:
    """Bigrams over every token of a week pooled in document order, crossing document boundaries.

    No week is ever gathered into one list or one task.  Each document
    contributes its own pairs, plus one boundary pair made of its last token and
    the first token of the next document of the same week.  "Next" comes from a
    distributed global position over (week, time, id) and an equi-join on
    position + 1.  One row per week and pooled bigram, with its count.
    """
    nonempty = filtered.filter(F.size(tokens_col) > 0)
    inner = nonempty.select(week_col, F.explode_outer(ngrams(F.col(tokens_col), 2)).alias("term")).filter(
        F.col("term").isNotNull())
    ends = nonempty.select(
        week_col, *order_cols,
        F.col(tokens_col)[0].alias("__first"),
        F.element_at(F.col(tokens_col), -1).alias("__last"),
    )
    ranked = rank_in_order(ends, [F.col(week_col)] + [F.col(c) for c in order_cols], "__pos")
    nxt = ranked.select((F.col("__pos") - 1).alias("__pos"), F.col(week_col).alias("__nweek"),
                        F.col("__first").alias("__nfirst"))
    pairs = ranked.join(nxt, "__pos").filter(F.col(week_col) == F.col("__nweek"))
    boundary = pairs.select(week_col, F.concat(F.col("__last"), F.lit(" "), F.col("__nfirst")).alias("term"))
    return inner.unionByName(boundary).groupBy(week_col, "term").agg(F.count(F.lit(1)).alias("n"))


def bucket_tokens(docs: DataFrame, stop_words: DataFrame, bucket: str = "week") -> DataFrame:
    """(bucket, position, token, kept): every token of each bucket's documents, in document order.

    Documents are ordered by created, kind, source_id and text, nulls first; positions count
    from 1.  ``kept`` is false for stop words, ignoring case.
    """
    order = [F.col(c).asc_nulls_first() for c in ("created", "kind", "source_id", "text")]
    sized = tokenize_documents(docs).select(bucket, "created", "kind", "source_id", "text", "tokens", F.size("tokens").alias("n"))
    placed = amount_before(sized.filter("n > 0"), bucket, order, "n")
    tokens = placed.select(bucket, "before", F.posexplode("tokens").alias("at", "token")).withColumn("__w", F.lower("token"))
    stops = stop_words.select(F.lower("word").alias("__w"), F.lit(True).alias("__stop")).filter("__w is not null").distinct()
    return join_small(tokens, stops, "__w", "left").select(
        F.col(bucket).cast("long").alias(bucket), (F.col("before") + F.col("at") + 1).alias("position"), "token",
        F.col("__stop").isNull().alias("kept"))
