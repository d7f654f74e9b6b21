import random
from collections import Counter

from threadpulse.llm.spelling import acceptor, one_edit_pairs, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 5 * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return sorted(rows)


def made_up_words(rng, n, letters="abé"):
    return {"".join(rng.choice(letters) for _ in range(rng.randint(6, 9))) for _ in range(n)}


def test_composition_finds_every_pair_once():
    rng = random.Random(3)
    for _ in range(200):
        words = sorted({"".join(rng.choice("ab") for _ in range(rng.randint(0, 4))) for _ in range(rng.randint(1, 12))})
        got = [tuple(sorted((words[i], words[j]))) for i, j in one_edit_pairs(words, True)]
        assert sorted(got) == sorted((a, b) for a in words for b in words if a < b and one_edit(a, b))


def test_minimised_acceptor_shares_endings():
    words = sorted(a + b for a in ("be", "ma", "li") for b in ("king", "kings"))
    states, start = acceptor(words)
    # The start, one state behind each first letter, and six for the shared ending.
    assert states[start][2] == len(words) and len(states) == 1 + 3 + 6


def test_equals_brute_force(spark):
    rng = random.Random(8)
    counts = {w: rng.choice([5, 6, 25, 30, 150, 750, 800]) for w in made_up_words(rng, 300)}
    rare = {w: 4 for w in made_up_words(rng, 50, "xyz")}
    pool = [w for w, n in (counts | rare).items() for _ in range(n)] + ["short"] * 90
    rng.shuffle(pool)
    texts = [(i, " ".join(pool[i::40]).replace("a", "A") + "; 12") for i in range(40)] + [(99, None), (None, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    got = sorted((tuple(r) for r in spelling_variants(docs).collect()), key=lambda r: r[0])
    assert got == brute_force(counts)


def test_letters_outside_a_to_z_keep_their_case_and_long_words_work(spark):
    long = "ab" * 20_000
    docs = spark.createDataFrame([("École écoles École " + long + " " + long + "x",)] * 5, "text string")
    got = {r["word"]: r for r in spelling_variants(docs, least_length=5).collect()}
    assert Counter(r["n"] for r in got.values()) == {5: 3, 10: 1} and got["École"]["n_near"] == 0
    assert got[long]["n_near"] == got[long + "x"]["n_near"] == 1


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string, word int")).count() == 0
