import itertools

from hypothesis import given, settings
from hypothesis import strategies as st

from threadpulse.llm.wordpiece import WORD, PieceCounter, count_pieces, counter_from_model


def greedy(word, first, later):
    """Longest match again and again; 1 for a word that cannot be cut."""
    count, at = 0, 0
    while at < len(word):
        pieces = later if at else first
        end = next((e for e in range(len(word), at, -1) if word[at:e] in pieces), None)
        if end is None:
            return 1
        count, at = count + 1, end
    return count


pieces = st.sets(st.text("abc", min_size=1, max_size=5), max_size=12)


@settings(max_examples=300, deadline=None)
@given(pieces, pieces)
def test_counts_equal_greedy_matching(first, later):
    counter = PieceCounter(first, later)
    for n in range(1, 7):
        for word in map("".join, itertools.product("abc", repeat=n)):
            assert counter.word(word) == greedy(word, first, later)


def test_documents(spark, sf001):
    import os

    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    vocabulary = [model.id_to_piece(i) for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    first, later = {p[1:] for p in vocabulary if p[0] == "\u2581"}, {p for p in vocabulary if p[0] != "\u2581"}
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").limit(200).union(
        spark.createDataFrame([(-1, None), (-2, ""), (-3, "word " * 50_000), (-4, "a" * 50_000)], "doc_id long, text string"))
    texts = dict(docs.collect())
    got = dict(count_pieces(docs).collect())
    assert got[-1] == got[-2] == 0
    assert {i: n for i, n in got.items() if i > -4} == {
        i: sum(greedy(w, first, later) for w in WORD.findall(t or "")) for i, t in texts.items() if i > -4}
    assert counter_from_model(path).text("a" * 50_000) == got[-4]
