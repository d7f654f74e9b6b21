import datetime as dt
import time
import unicodedata

from pyspark.sql import functions as F

from threadpulse.functions.text import ngrams, thread_id, tokenize, tokenize_whitespace
from threadpulse.functions.time import week_index, week_label, year_start_epoch
from threadpulse.operators import text


def test_tokenize_goldens(spark):
    rows = [(None,), ("Don't co-op",), ("don’t",), ("[removed]",), ("A　b c d\te\u0085f",),
            ("  two   spaces  ",), ("Café \U0001F600 42!",)]
    df = spark.createDataFrame(rows, "text string").select(tokenize(F.col("text")).alias("t"))
    got = [r["t"] for r in df.collect()]
    assert got == [[], ["dont", "coop"], ["don’t"], ["removed"], ["a", "b", "c", "d", "e", "f"],
                   ["two", "spaces"], ["café", "\U0001F600", "42"]]


def test_thread_id_modes(spark):
    df = spark.createDataFrame([("t3_abc",), ("ab",), (None,), ("x_y_z",)], "l string")
    got = df.select(thread_id(F.col("l")).alias("p"), thread_id(F.col("l"), "last_underscore").alias("u")).collect()
    assert [(r["p"], r["u"]) for r in got] == [("abc", "abc"), ("", "ab"), (None, None), ("_z", "z")]


def test_remove_stop_words_keeps_order_and_repeats(spark):
    stops = spark.createDataFrame([("The",), ("don't",), ("",), ("who ",), ("a",), ("a",)], "word string")
    docs = spark.createDataFrame([(0, ["the", "cat", "THE", "dont", "cat", "a", "who"]), (1, [])],
                                 "doc_id long, tokens array<string>")
    out = text.remove_stop_words(docs, stops).orderBy("doc_id").collect()
    assert out[0]["filtered_tokens"] == ["cat", "dont", "cat", "who"]
    assert out[1]["filtered_tokens"] == []


def test_remove_stop_words_join_path_matches_inline(spark, monkeypatch):
    stops = spark.createDataFrame([("the",), ("A",)], "word string")
    docs = spark.createDataFrame([(0, ["the", "x", "a", "x", "b"]), (1, ["a"]), (2, [])],
                                 "doc_id long, tokens array<string>")
    inline = {r["doc_id"]: r["filtered_tokens"] for r in text.remove_stop_words(docs, stops).collect()}
    monkeypatch.setattr(text, "INLINE_WORD_LIMIT", 1)
    joined = {r["doc_id"]: r["filtered_tokens"] for r in text.remove_stop_words(docs, stops).collect()}
    assert inline == joined == {0: ["x", "x", "b"], 1: [], 2: []}


def test_ngrams_short_lists(spark):
    df = spark.createDataFrame([([],), (["a"],), (["a", "b", "c"],)], "t array<string>")
    got = [r["g"] for r in df.select(ngrams(F.col("t"), 2).alias("g")).collect()]
    assert got == [[], [], ["a b", "b c"]]


def test_document_terms_bigram_source(spark):
    stops = spark.createDataFrame([("of",)], "word string")
    docs = spark.createDataFrame([(0, "rate of pay")], "doc_id long, text string")
    t = text.remove_stop_words(text.tokenize_documents(docs), stops)
    filt = text.document_terms(t, "filtered").collect()[0]["terms"]
    unf = text.document_terms(t, "unfiltered").collect()[0]["terms"]
    assert filt == ["rate", "pay", "rate pay"]
    assert unf == ["rate", "pay", "rate of", "of pay"]


def test_filter_tokens_and_lemmas(spark):
    stops = spark.createDataFrame([("the",)], "word string")
    lemmas = spark.createDataFrame([("exams", "exam"), ("ran", "run"), ("ran", "race"), ("exams", "exam")],
                                   "form string, lemma string")
    docs = spark.createDataFrame([(0, ["the", "exams", "ran", "cs101", "x", "été"]), (1, ["a"])],
                                 "doc_id long, tokens array<string>")
    lem = {r["doc_id"]: r["lemmas_out"] for r in text.lemmatize(docs, stops, lemmas).collect()}
    assert lem[0] == ["exam", "race", "x", "été"]
    f = docs.withColumnRenamed("tokens", "filtered_tokens")
    kept = {r["doc_id"]: r["kept_tokens"] for r in text.filter_tokens(f, 2, True, "none").collect()}
    assert kept == {0: ["the", "exams", "ran", "été"], 1: ["none"]}


def test_week_pooled_bigrams_cross_documents(spark):
    rows = [(0, 1, dt.datetime(2013, 1, 2), ["a", "b"]), (1, 1, dt.datetime(2013, 1, 3), ["c"]),
            (2, 1, dt.datetime(2013, 1, 4), []), (3, 1, dt.datetime(2013, 1, 5), ["d", "e"]),
            (4, 2, dt.datetime(2013, 1, 9), ["f"])]
    df = spark.createDataFrame(rows, "doc_id long, week long, created timestamp, filtered_tokens array<string>")
    got = {(r["week"], r["term"]): r["n"] for r in text.week_pooled_bigrams(df).collect()}
    assert got == {(1, "a b"): 1, (1, "b c"): 1, (1, "c d"): 1, (1, "d e"): 1}


def test_week_index_and_label(spark):
    base = year_start_epoch(2013)
    df = spark.createDataFrame([(base + d * 86400 + 5,) for d in (0, 1, 7, 8)], "e long")
    got = df.select(week_index(F.col("e"), 2013).alias("c"), week_index(F.col("e"), 2013, "floor").alias("f")).collect()
    assert [r["c"] for r in got] == [0, 1, 1, 2]
    assert [r["f"] for r in got] == [0, 0, 1, 1]
    w = spark.createDataFrame([(0,), (1,), (2,)], "w long").select(week_label(F.col("w"), 2013).alias("d"))
    assert [r["d"] for r in w.collect()] == [dt.date(2012, 12, 25), dt.date(2013, 1, 1), dt.date(2013, 1, 8)]


def test_every_kind_of_white_space_ends_a_token(spark):
    # Java may know letters that Python does not, and lower-case them.
    points = [c for c in range(1, 0x3100) if unicodedata.category(chr(c)) != "Cn" and not chr(c).isalpha() and not chr(c).isupper()]
    rows = spark.createDataFrame([(c, f" a{chr(c)}b ") for c in points], "c int, t string").select("c", tokenize_whitespace(F.col("t")).alias("tokens"))
    assert [hex(r["c"]) for r in rows.collect() if r["tokens"] != f"a{chr(r['c'])}b".split()] == []


def test_tokenizing_is_faster_than_extracting_matches(spark):
    texts = spark.range(60_000).select(F.concat_ws(" ", *[F.concat(F.lit("word"), F.col("id") + i) for i in range(40)]).alias("t")).persist()
    texts.count()
    matches = F.regexp_extract_all("t", F.lit(r"[^\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"), 0)

    def seconds(column):
        took = []
        for _ in range(3):
            start = time.monotonic()
            texts.select(column).write.format("noop").mode("overwrite").save()
            took.append(time.monotonic() - start)
        return min(took)

    assert seconds(tokenize(F.col("t"))) < 0.7 * seconds(matches)
    texts.unpersist()
