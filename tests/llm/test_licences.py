import re
from itertools import takewhile

from threadpulse.llm.licences import MARKS, NOTICES, PHRASES, scan_licences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_scan(text):
    """Phrase places word by word; containment of every notice in every line and the words behind it."""
    own = words(text)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(own))
              if own[i:i + len(phrase.split())] == phrase.split()]
    share, labels = 0.0, {label for _, label in places}
    longest = max(len(notice.split()) for notice in NOTICES.values())
    lines = [words(line) for line in (text or "").split("\n")]
    for i, line in enumerate(lines):
        behind = [w for rest in takewhile(bool, lines[i + 1:]) for w in rest] if line else []
        for label, notice in NOTICES.items():
            held = len(set(notice.split()) & {*line, *behind[:longest - 1]}) / len(set(notice.split()))
            block = " ".join([*line, *behind[:longest - 1]])
            if held >= 0.8 - 1e-12 and all(re.search(mark, block) for mark in MARKS.get(label, ())):
                share, labels = max(share, held), labels | {label}
    starts = [i for i, _ in places]
    return (len(own), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})), ",".join(sorted(labels)), 1.0 if places else share)


def compare(docs):
    got = scan_licences(docs).collect()
    texts = {}
    for r in docs.select("doc_id", "text").collect():
        texts.setdefault(r["doc_id"], []).append(plain_scan(r["text"]))
    seen = {}
    for r in got:
        seen.setdefault(r["doc_id"], []).append(tuple(r)[1:])
    key = lambda rows: sorted(map(repr, rows))
    assert {k: key(v) for k, v in seen.items()} == {k: key(v) for k, v in texts.items()}
    return got


def test_scan_matches_a_plain_scan(spark):
    texts = [
        None, "", " \n ", "MIT License", "xmit license", "the mit license, mit license; MIT\nLICENSE", "cc by cc by-nc cc-by",
        "Licensed under CC BY-NC 4.0.", "Released under the MIT License.\nMore", "gnu general public license apache license",
        "released under mit the thing", "This work is licensed under GNU General Public, version 3", "\u00c9mit license",
        "subject to the terms of the Mozilla Public Licence", "subject to the terms of the mozilla public",
        "a b " * 40_000 + "apache license", "caf\u00e9 \u4e2d\u6587 mit\x00license \U0001f600 mit license",
        "Released under the\nMIT software License", "Released under\n\nthe MIT License", "Released under\r\n * the MIT\r\n * License\r\n",
        "\n".join(NOTICES["bsd"].split()), "a\n" * 1000 + "subject to the\nterms of the\nMozilla Public License",
    ]
    docs = spark.createDataFrame([(i % 16, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    compare(docs)


def test_wrapped_notice(spark):
    text = ("Redistribution and use in source and binary forms, with or without\n"
            "modification, are permitted provided that the following conditions are met:")
    row = scan_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["labels"], row["score"]) == ("bsd", 1.0)


def test_similar_notices_are_told_apart(spark):
    gnu = "This work is licensed under the GNU {} License, version {}."
    expected = {
        gnu.format("General Public", 3): "gpl,gpl-3", gnu.format("General Public", 2): "gpl,gpl-2",
        gnu.format("General Public", "2 or 3"): "gpl,gpl-2,gpl-3",
        "This work is licensed under the GNU General Public License (GPLv3)": "gpl,gpl-3",
        gnu.format("Lesser General Public", 3): "lgpl", gnu.format("Affero General Public", 3): "agpl",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc", "Licensed under CC BY-SA 4.0.": "cc-by,cc-by-sa",
        "Licensed under the Apache License, Version 2.0": "apache,apache-2", "Licensed under the Apache License, Version 1.0": "apache",
        "Licensed under the Eclipse Public License, Version 2.0": "", "Released under the BSD license": "",
        "subject to the terms of the Eclipse Public License": "", "Released under the MIT License": "mit",
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    assert {r["text"]: r["labels"] for r in scan_licences(docs).join(docs, "doc_id").collect()} == expected


def test_scan_of_sample_tables(spark, sf001):
    assert any(r["n_base"] for r in compare(spark.read.parquet(f"{sf001}/documents.parquet")))


def test_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
