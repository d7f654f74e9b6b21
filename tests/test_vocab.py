import random
from collections import Counter, defaultdict

from threadpulse.operators import vocab


def test_vocabulary_equals_a_plain_count(spark):
    rng = random.Random(11)
    docs = [[f"w{int(rng.expovariate(0.3))}" for _ in range(rng.randint(0, 30))] for _ in range(60)]
    rows = spark.createDataFrame([(i % 12, tokens) for i, tokens in enumerate(docs)], "week long, terms array<string>")
    totals, weeks = Counter(t for tokens in docs for t in tokens), defaultdict(set)
    for i, tokens in enumerate(docs):
        for t in tokens:
            weeks[t].add(i % 12)
    kept = sorted((t for t in totals if len(weeks[t]) >= 4), key=lambda t: (-totals[t], t))[:8]
    got = vocab.vocabulary(vocab.week_term_counts(rows), min_df=4, max_size=8).orderBy("term_id").collect()
    assert [tuple(r) for r in got] == [(i, t, len(weeks[t]), totals[t]) for i, t in enumerate(kept)]


def test_counts_agree_with_totals(spark):
    rows = [(0, 1, ["x", "y", "x"]), (1, 1, ["x"]), (2, 2, ["y", "z"]), (3, 2, ["y", "z"])]
    docs = spark.createDataFrame(rows, "doc_id long, week long, terms array<string>")
    weekly = {(r["week"], r["term"]): r["n"] for r in vocab.week_term_counts(docs).collect()}
    assert weekly == {(1, "x"): 3, (1, "y"): 1, (2, "y"): 2, (2, "z"): 2}
    totals = {r["term"]: (r["total"], r["docs"]) for r in vocab.term_totals(docs).collect()}
    assert totals == {"x": (3, 2), "y": (3, 3), "z": (2, 2)}


def test_hashed_tf_matches_standard_murmur3(spark):
    def murmur3_32(data: bytes, seed: int = 42) -> int:
        c1, c2 = 0xCC9E2D51, 0x1B873593
        h = seed
        n = len(data) // 4
        for i in range(n):
            k = int.from_bytes(data[4 * i:4 * i + 4], "little")
            k = (k * c1) & 0xFFFFFFFF
            k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
            k = (k * c2) & 0xFFFFFFFF
            h ^= k
            h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
            h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
        tail = data[4 * n:]
        k = 0
        for i, b in enumerate(tail):
            k |= b << (8 * i)
        if tail:
            k = (k * c1) & 0xFFFFFFFF
            k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
            k = (k * c2) & 0xFFFFFFFF
            h ^= k
        h ^= len(data)
        h ^= h >> 16
        h = (h * 0x85EBCA6B) & 0xFFFFFFFF
        h ^= h >> 13
        h = (h * 0xC2B2AE35) & 0xFFFFFFFF
        h ^= h >> 16
        return h - (1 << 32) if h >= 1 << 31 else h

    tokens = ["abc", "abcd", "a", "héllo", "abc", "exam"]
    df = spark.createDataFrame([(0, "c", "s", tokens)], "doc_id long, kind string, source_id string, "
                               "filtered_tokens array<string>")
    got = {r["bucket"]: r["tf"] for r in vocab.hashed_term_frequencies(df, 2 ** 18).collect()}
    want = {}
    for t in tokens:
        b = murmur3_32(t.encode("utf-8")) % (2 ** 18)
        want[b] = want.get(b, 0.0) + 1.0
    assert got == want


def test_documents_count_their_terms_without_a_shuffle(spark):
    lists = [["b", "a", "b", None, "c"], ["a"], [], None, ["a", "a"], [None]]
    docs = spark.createDataFrame(list(enumerate(lists)), "doc_id long, terms array<string>")
    known = spark.createDataFrame([("a", 0), ("b", 1)], "term string, term_id int")
    got = vocab.doc_term_counts(docs, known, ["doc_id"])
    assert "Exchange hashpartitioning" not in got._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, got.collect())) == [(0, 0, "a", 1), (0, 1, "b", 2), (1, 0, "a", 1), (4, 0, "a", 2)]
