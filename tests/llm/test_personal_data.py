import random
import re
import time

from threadpulse.llm.personal_data import KINDS, base_spans, candidates, covered_before, find_personal_data, passes_luhn, redact
from threadpulse.llm.queries import personal_data_spans

PATTERNS = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(re.sub("[ -]", "", t)) <= 19 and plain_luhn(re.sub("[ -]", "", t))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(re.sub("[^0-9]", "", t)) <= 15),
]


def plain_luhn(digits):
    total = 0
    for i, c in enumerate(digits[::-1]):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_spans(text):
    return [(k, *m.span()) for k, (p, good) in enumerate(PATTERNS) for m in re.finditer(p, text) if good(m[0])]


# All addresses and numbers here are made up for the test.
TEXTS = [
    "", "a@b.c", "a@b.c_d@e.f.g x@y", "me@a-b.co.uk.", "a@b@c.d", "..@.a", "1.2.3.4.5.6.7.8", "999.1.1.1.1", "x1.2.3", "0001.02.3.255",
    "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+1 (555) 010-9999 4111111111111111", "+12 3", "+1+2 (03) 4567-890 ",
    "caf\u00e9 \U0001f600 a@b.cd 4111111111111111", 'token = "9f86d081884c7d659a2feaa0c55ad015"', "password=e3b0c44298fc1c149a",
    "see http://www.example.com/page1234567 now", "note: everything", "9" * 30_000, "a" * 30_000 + "@", "1." * 20_000,
]


def test_base_spans_match_the_plain_patterns(spark, sf001):
    sample = [r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    for text in [t for t in TEXTS if len(t) < 20_000] + sample:
        assert sorted(base_spans(text)[0]) == sorted(plain_spans(text)), text[:80]
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_long_runs_take_linear_time():
    for text in ("9" * 3_000_000, "a" * 3_000_000, "a." * 1_000_000 + "@", "1." * 1_000_000):
        base_spans(text)


def test_added_spans_and_redaction(spark):
    docs = spark.createDataFrame([(i % 20, t, i) for i, t in enumerate([*TEXTS, None] * 2)], "doc_id long, text string, base int")
    rows = find_personal_data(docs).collect()
    assert len(rows) == 2 * len(TEXTS) + 2
    for r in rows:
        assert {tuple(s) for s in r["base"]} <= {tuple(s) for s in r["spans"]}
    kinds = {KINDS[s["kind"]] for r in rows for s in r["spans"]}
    assert kinds == set(KINDS)
    clean = {r["text"] for r in redact(docs).collect()}
    assert {"<email>", "", None, 'token = "<secret>"', "password=<secret>", "<phone> <card>", "note: everything",
            "see http://www.example.com/page1234567 now"} <= clean


def test_long_secrets_are_found_whole(spark):
    # All credentials here are made up for the test.
    texts = []
    for n in (200, 201, 400, 5000):
        value = ("9f86d081884c7d65" * n)[:n]
        texts += [f"token={value} end", f'token = "{value}" end', f"password: '{value}' end"]
    signed = ".".join(["eyJhbGciOiJI" * 20, "eyJzdWIiOiIx" * 30, "c2lnbmVk_-9" * 20])
    texts += [f"token={signed} end", f"see https://www.example.com/{'page/' * 60}?token={'a1b2c3d4' * 40}&lang=en end",
              f"token={'a1b2c3d4' * 40}/1.2.3.4/{'a1b2c3d4' * 40} end"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, *TEXTS])], "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in redact(docs).collect()}
    for i, text in enumerate(texts):
        assert "<secret>" in clean[i] and clean[i].endswith(" end"), text[:60]
        assert not re.search("9f86|eyJ|c2ln|a1b2", clean[i]), text[:60]


def test_long_assignments_take_linear_time():
    for text in ("=aaaaaa" * 300_000, "='aaaaaa=\"" * 200_000, '="' + "a" * 3_000_000, "=" * 3_000_000, ":a1&" * 500_000):
        list(candidates(text, [], []))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, n_chars long")
    assert find_personal_data(empty).count() == redact(empty).count() == 0


def test_covered_characters_equal_a_plain_count():
    rng = random.Random(1)
    spans = [(0, s := rng.randrange(300), s + rng.randint(1, 20)) for _ in range(60)]
    before = covered_before(spans)
    for _ in range(300):
        start, end = sorted(rng.sample(range(330), 2))
        assert before(end) - before(start) == sum(max(0, min(e, end) - max(s, start)) for _, s, e in spans)


def test_many_spans_take_linear_time():
    """Made-up addresses and credentials side by side."""
    text = "mail a1@b.example token=abcdefgh12345 " * 8000
    found, failed = base_spans(text)
    began = time.process_time()
    assert len(list(candidates(text, found, failed))) >= 8000
    assert time.process_time() - began < 5


def test_counts_go_by_kind(spark, scratch):
    # Made-up addresses and numbers.
    texts = ["a@b.cd, e@f.gh and 10.0.0.1", "10.0.0.1 10.0.0.2 10.0.0.3", "call +44 20 7946 0958", "4111 1111 1111 1111", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = personal_data_spans(spark, scratch).orderBy("doc_id").select("n_email", "n_ip", "n_card", "n_phone").collect()
    assert list(map(tuple, found)) == [(2, 1, 0, 0), (0, 3, 0, 0), (0, 0, 0, 1), (0, 0, 1, 0), (0, 0, 0, 0)]
