import random
import re
from collections import Counter

from threadpulse.llm.jaccard import first_of_each_class, similar_classes
from threadpulse.llm.words import shingle_sets, words_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_set(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_classes(rows):
    """Compare all pairs of texts that share a shingle."""
    sets = [plain_set(t) for _, t in rows]
    label, holders = list(range(len(rows))), {}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, own in enumerate(sets):
        shared = Counter(j for s in own for j in holders.get(s, ()))
        for j, both in shared.items():
            if 100 * both >= 80 * (len(own) + len(sets[j]) - both):
                label[root(i)] = root(j)
        for s in own:
            holders.setdefault(s, []).append(i)
    smallest = {}
    for i, (doc, _) in enumerate(rows):
        smallest[root(i)] = min(doc, smallest.get(root(i), doc))
    return sorted((doc, len(sets[i]), smallest[root(i)]) for i, (doc, _) in enumerate(rows))


def compare(spark, rows):
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, node int")
    assert sorted(map(tuple, similar_classes(docs).collect())) == plain_classes(rows)


def test_made_up_copies_and_chains(spark):
    """Chains of small edits, groups of near copies around one text, a passage shared by unrelated texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    texts = [None, "", " \t\n", "one", "one", "One Two", "one two", "a b c d e", "a b c d e f", "x " * 30_000]
    passage = [word() for _ in range(60)]
    for _ in range(30):
        texts.append(" ".join([word() for _ in range(25)] + passage + [word() for _ in range(rng.randint(0, 12))]))
    for size in (40, 200):
        text = [word() for _ in range(size)]
        for _ in range(25):  # each differs from the one before
            text = list(text)
            text[rng.randrange(size)] = word()
            texts.append(" ".join(text))
        for _ in range(60):  # each differs from the same text
            copy = list(text)
            for _ in range(rng.randint(1, size // 40 + 1)):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    compare(spark, list(zip(ids, texts)))


def test_texts_without_an_id_link_like_others(spark):
    base = [f"word{i}" for i in range(60)]
    text, edited, third = " ".join(base), " ".join([*base, "more"]), " ".join([*base, "more", "still"])
    rows = [(None, text), (7, text), (8, edited), (None, third), (None, third), (None, "something else")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r["doc_id"], r["component_id"]) for r in similar_classes(docs).collect()), key=str)
    assert found == [(7, 7), (8, 7), (None, 7), (None, 7), (None, 7), (None, None)]


def test_unrelated_texts_under_one_id_stay(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text), (2, f"{text} more"), (2, "something else"), (2, "something else"), (2, "a third text"), (3, ""), (None, text)]
    kept = first_of_each_class(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, text), (2, "something else"), (2, "a third text"), (3, ""), (None, text)], key=str)


def test_sample_and_odd_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
        compare(spark, [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()])
    kept = first_of_each_class(docs)
    assert kept.columns == docs.columns
    classes = similar_classes(docs)
    assert kept.count() == classes.select("component_id").distinct().count()
    assert similar_classes(docs.limit(0)).count() == first_of_each_class(docs.limit(0)).count() == 0


def test_shingles_equal_plain_sets():
    texts = [None, "", "A b", "a B", "a b c d e f a b c d e", "É é x y z   w", "w" * 3_000_000 + " b c d e f"] * 2
    found = [set(s.tolist()) for s in shingle_sets(texts)]
    assert [len(s) for s in found] == [len(plain_set(t)) for t in texts]
    assert found[2] == found[3] and found[:7] == found[7:]
    assert len(words_of([])[0]) == 0 and not list(shingle_sets([]))
