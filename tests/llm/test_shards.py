import zlib
from collections import defaultdict

from threadpulse.llm.shards import assign_shards, write_shards

SCHEMA = "doc_id long, text string, shard string, size int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in rows], SCHEMA).repartition(3)


def test_every_row_gets_a_gapless_slot_and_shards_are_nearly_equal(spark):
    texts = [(i, f"text {i} " * (1 + i * 7919 % 60)) for i in range(4000)] + [(9000 + i, "copied passage " * 20) for i in range(150)]
    got = assign_shards(frame(spark, texts)).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(i for i, _ in texts)
    by_id, slots, loads, homes = dict(texts), defaultdict(list), defaultdict(int), defaultdict(set)
    for r in got:
        data = by_id[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        slots[r["shard"]].append(r["slot"])
        loads[r["shard"]] += r["size"]
        homes[data].add(r["shard"])
    assert set(slots) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(loads.values()) < 1.03 * min(loads.values())
    assert all(len(h) == 1 for h in homes.values())


def test_a_text_with_a_third_of_all_rows_is_spread(spark):
    rows = [(i, "the same long passage " * 9 if i % 3 == 0 else f"other text {i} " * 14) for i in range(6000)]
    loads = defaultdict(int)
    for r in assign_shards(frame(spark, rows)).collect():
        loads[r["shard"]] += r["size"]
    assert len(loads) == 16 and max(loads.values()) < 1.05 * min(loads.values())


def test_nulls_repeated_rows_and_empty_tables(spark):
    rows = [(None, None), (None, None), (1, ""), (1, ""), (2, None), (3, "ü" * 50_000), (4, "a")]
    got = assign_shards(frame(spark, rows), shards=3).collect()
    assert len(got) == len(rows)
    assert sorted((r["size"], r["text_crc32"]) for r in got)[:5] == [(1, 0)] * 5
    assert max(r["size"] for r in got) == 100_001
    assert len({(r["shard"], r["slot"]) for r in got}) == len(rows)
    assert assign_shards(frame(spark, [])).count() == 0


def test_written_shards_hold_the_texts(spark, scratch):
    rows = [(i, f"text {i}") for i in range(200)]
    write_shards(frame(spark, rows), f"{scratch}/shards", shards=4, files=2)
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted((r["doc_id"], r["text"]) for r in back.collect()) == rows
    assert back.select("shard").distinct().count() == 4
