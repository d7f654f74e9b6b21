import random
from collections import defaultdict

from threadpulse.llm.packing import best_fit, pack_documents
from threadpulse.llm.queries import packed_sequences


def plain_best_fit(lengths, sources, groups, capacity):
    """Look at every open sequence for every document."""
    sequences = []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        fits = [(capacity - sum(lengths[m] for m in s) - lengths[i], n) for n, s in enumerate(sequences)
                if all((sources[m] is None or sources[m] != sources[i]) and (groups[m] is None or groups[m] != groups[i]) for m in s)]
        fits = [f for f in fits if f[0] >= 0]
        if fits:
            sequences[min(fits)[1]].append(i)
        else:
            sequences.append([i])
    return sequences


def test_equals_a_plain_search():
    rng = random.Random(5)
    for _ in range(60):
        n = rng.randint(0, 60)
        lengths = [rng.randint(1, 100) for _ in range(n)]
        sources = [rng.choice([None, "a", "a", "b", "c", "d"]) for _ in range(n)]
        groups = [rng.choice([None, *range(20)]) for _ in range(n)]
        assert best_fit(lengths, sources, groups, 100) == plain_best_fit(lengths, sources, groups, 100)


def test_every_byte_is_packed_once(spark):
    rng = random.Random(6)
    rows = [(i, "\u00e9" * rng.randint(0, 900), rng.choice([None, "a", "b", "c"]), 1) for i in range(500)]
    rows += [(1000, None, "a", 1), (1001, "", "a", 1)] + [(1002, "same", "a", 1)] * 40 + [(1003, "x" * 100_000, "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, length int")
    out = pack_documents(docs, capacity=1000, window=100).collect()
    parts = defaultdict(list)
    source, text = {r[0]: r[2] for r in rows}, {r[0]: r[1] for r in rows}
    for s in out:
        assert s["length"] == sum(e - b for b, e in zip(s["starts"], s["ends"])) <= 1000
        named = [source[i] for i in s["doc_ids"] if source[i]]
        assert len(set(named)) == len(named)
        for i, b, e in zip(s["doc_ids"], s["starts"], s["ends"]):
            parts[i].append((b, e))
    assert len({s["sequence"] for s in out}) == len(out)
    assert len(parts.pop(1002)) == 40
    for i, own in parts.items():
        assert [x for p in sorted(own) for x in p][1:-1:2] == [x for p in sorted(own) for x in p][2::2]
        assert min(own)[0] == 0 and max(own)[1] == len(text[i].encode())
    assert set(parts) == {i for i, t in text.items() if t and i != 1002}
    assert pack_documents(docs.limit(0)).count() == 0


def test_windows_do_not_depend_on_partition_settings(spark):
    rows = [(i, "x" * (60 if i % 2 else 40), f"site{i}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(8)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        assert pack_documents(docs, capacity=100, group=docs["doc_id"]).count() == 200
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_edited_copies_never_share_a_sequence(spark, scratch):
    text = " ".join(f"word{i}" for i in range(100))
    rows = [(i, f"{text} edit{i}", f"site{i}") for i in range(40)] + [(90, " \t", "site9"), (None, "other words", "site100"), (5, "again", "site110")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    out = [s["doc_ids"] for s in packed_sequences(spark, scratch).collect()]
    assert sorted(map(str, sum(out, []))) == sorted(str(r[0]) for r in rows)
    assert all(len({*s} & {*range(40)} - {5}) <= 1 for s in out)
