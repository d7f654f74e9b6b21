"""Finding licence statements by an exact containment join of text blocks with notice templates.

A text block is a line with the words that follow it, as many as the longest
template has, up to the next blank line; so it also holds a notice that is
wrapped.  It matches a template when it holds at least a given share of the
template's distinct words, and those that tell it from similar ones.  Template words are ordered from rare to
common over the whole corpus.  A block that reaches the needed overlap must hold
one of the template's rarest words (prefix filter), must have enough words
(length filter), and its rarest shared word must leave enough of the block's
own ordered words behind it (positional filter).  Words of no template count for
none of this.  Only blocks that pass are compared in full.
All work is done by Spark's own functions in one scan; no rows are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII that is neither a digit nor a lower-case letter.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NOT_WORD_IN_LINE = r"[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence by themselves.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Customary short notices, by label.
NOTICES = {
    "gpl-3": "this work is licensed under the gnu general public license version 3",
    "gpl-2": "this work is licensed under the gnu general public license version 2",
    "lgpl": "licensed under the gnu lesser general public license",
    "agpl": "licensed under the gnu affero general public license",
    "apache-2": "licensed under the apache license version 2 0",
    "mit": "released under the mit license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "mpl": "subject to the terms of the mozilla public license",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "cc0": "released under the cc0 public domain dedication",
}


def version(number: int) -> str:
    """Pattern of a licence's version: version 3, versions 2 and 3, v3, GPLv3, license 3."""
    return rf"\b(?:versions?|license|apache|gpl|gplv|v)(?: [0-9] (?:or|and))? ?{number}\b"


# The GNU licence itself, not only its lesser or Affero relatives.
PLAIN_GPL = r"\bgnu general\b|^(?!.*\b(?:lesser|library|affero) general\b)"
# What tells a notice from those that share most of its words: patterns that a block must all hold.
MARKS = {
    "gpl-3": (PLAIN_GPL, version(3)),
    "gpl-2": (PLAIN_GPL, version(2)),
    "lgpl": (r"\blesser\b|\bgnu library\b",),
    "agpl": (r"\baffero\b",),
    "apache-2": (r"\bapache\b", version(2)),
    "mit": (r"\bmit\b",),
    "mpl": (r"\bmozilla\b",),
    "cc-by-nc": (r"\bnc\b",),
    "cc-by-sa": (r"\bsa\b",),
    "cc0": (r"\bcc0\b",),
}


def normal_words(text: Column, keep_lines: bool = False) -> Column:
    """The text's words in order, lower-cased, with one space before, between and after them."""
    lowered = F.translate(F.concat(F.lit("\n"), F.coalesce(text, F.lit("")), F.lit("\n")), UPPER, LOWER)
    return F.regexp_replace(lowered, NOT_WORD_IN_LINE if keep_lines else NOT_WORD, " ")


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def first_place(words: Column, phrase: str) -> Column:
    """Index of the phrase's first word where it first occurs, else null."""
    at = F.instr(words, f" {phrase} ")
    return F.when(at > 0, spaces(F.substring(words, F.lit(1), at)) - 1)


def last_place(words: Column, phrase: str) -> Column:
    """Index of the phrase's first word where it last occurs, else null."""
    behind = F.instr(F.reverse(words), f" {phrase} "[::-1])
    start = F.length(words) - behind - len(phrase)
    return F.when(behind > 0, spaces(F.substring(words, F.lit(1), start)) - 1)


def word_frequencies(docs: DataFrame, vocabulary: Sequence[str], text: str = "text") -> dict[str, int]:
    """In how many documents each template word occurs; no larger than ``vocabulary``."""
    if not vocabulary:
        return {}
    words = F.array_intersect(F.split(normal_words(F.col(text)), " "), F.array(*map(F.lit, vocabulary)))
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return {r["word"]: r["n"] for r in counts.collect()}


def rare_first(words: set[str], frequency: Mapping[str, int]) -> list[str]:
    return sorted(words, key=lambda w: (frequency.get(w, 0), w))


def ordered_templates(notices: Mapping[str, str], frequency: Mapping[str, int], threshold: float) -> list[tuple]:
    """(label, words from rare to common, needed overlap, prefix length) of each template."""
    out = []
    for label, notice in notices.items():
        words = rare_first(set(notice.split()), frequency)
        needed = math.ceil(threshold * len(words) - 1e-9)
        out.append((label, words, needed, len(words) - needed + 1))
    return out


def text_blocks(text: Column, n_words: int) -> Column:
    """Array of every line with up to ``n_words`` words behind it, not reaching over blank lines."""
    behind = rf"(?: *+\n? *+[^ \n]++){{0,{n_words}}}+"
    return F.regexp_extract_all(normal_words(text, keep_lines=True), F.lit(rf"\n(?=( *+[^ \n][^\n]*+{behind}))"), F.lit(1))


def block_scores(blocks: Column, templates: Sequence[tuple], marks: Mapping[str, Sequence[str]], frequency: Mapping[str, int]) -> Column:
    """Array of (label, containment) for each block and template that meet the threshold, if the block holds its marks."""

    # All templates' words in the one order that each template keeps.
    order = F.array(*map(F.lit, rare_first({w for _, words, _, _ in templates for w in words}, frequency)))

    def of_block(text: Column) -> Column:
        line = F.replace(text, F.lit("\n"), F.lit(" "))
        # The lists of one element make Spark work out the ordered words once, not once for each template.
        known = F.array(F.array_intersect(order, F.split(text, "[ \n]+")))
        found = F.transform(known, lambda own: F.array(*(matched(own, line, *t) for t in templates)))
        return F.filter(F.get(found, 0), lambda m: m["containment"] > 0)

    def matched(own: Column, line: Column, label: str, words: list[str], needed: int, prefix: int) -> Column:
        everything = F.array(*map(F.lit, words))
        first = F.get(F.array_intersect(F.array(*map(F.lit, words[:prefix])), own), 0)
        behind = F.size(own) - F.array_position(own, first)
        overlap = F.size(F.array_intersect(everything, own))
        enough = (F.size(own) >= needed) & (behind + 1 >= needed) & (overlap >= needed)
        share = F.when(reduce(and_, (line.rlike(mark) for mark in marks.get(label, ())), enough),
                       overlap / F.lit(float(len(words)))).otherwise(F.lit(0.0))
        return F.struct(F.lit(label).alias("label"), share.alias("containment"))

    return F.flatten(F.transform(blocks, of_block))


def scan_licences(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
                  threshold: float = 0.8, key: str = "doc_id", text: str = "text",
                  marks: Mapping[str, Sequence[str]] = MARKS) -> DataFrame:
    """One row per document with its licence statements.

    Columns: key, n_words, n_base (places where a phrase stands), first_word and
    last_word (word index of the first and last such place, null without one),
    base_labels, labels (also those of matching notices; both distinct, sorted,
    comma-joined, empty without any), score (1 with a phrase, else the highest
    containment of a notice, else 0).  A null or empty text has no words.
    ``marks`` are patterns that a block must hold besides, by notice label.
    Repeated rows give repeated results; other columns are not read.
    """
    vocabulary = sorted({w for notice in notices.values() for w in notice.split()})
    frequency = word_frequencies(docs, vocabulary, text)
    templates = ordered_templates(notices, frequency, threshold)
    rare = sorted({w for _, words, _, prefix in templates for w in words[:prefix]})

    words = docs.select(F.col(key), F.col(text).alias("text"), normal_words(F.col(text)).alias("words"))
    hit = {p: F.col("words").contains(f" {p} ") for p in phrases}
    counted = [F.when(hit[p], F.regexp_count(F.col("words"), F.lit(f" {p}(?= )"))).otherwise(0) for p in phrases]
    candidate = F.col("words").rlike(" (?:" + "|".join(rare) + ") ") if rare else F.lit(False)
    longest = max((len(notice.split()) for notice in notices.values()), default=1)
    blocks = F.filter(text_blocks(F.col("text"), longest - 1),
                      lambda block: block.rlike("(?<![^ \n])(?:" + "|".join(rare) + ")(?![^ \n])"))
    none = F.array().cast("array<struct<label:string,containment:double>>")
    nullif = lambda cols, pick: cols[0] if len(cols) == 1 else pick(*cols)
    found = words.select(
        key, (spaces(F.col("words")) - 1).cast("long").alias("n_words"),
        sum(counted[1:], counted[0]).cast("long").alias("n_base"),
        nullif([F.when(hit[p], first_place(F.col("words"), p)) for p in phrases], F.least).cast("long").alias("first_word"),
        nullif([F.when(hit[p], last_place(F.col("words"), p)) for p in phrases], F.greatest).cast("long").alias("last_word"),
        F.array_compact(F.array(*(F.when(hit[p], F.lit(label)) for p, label in phrases.items()))).alias("base"),
        F.when(candidate, block_scores(blocks, templates, marks, frequency) if templates else none).otherwise(none).alias("notices"))
    return found.select(
        key, "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat("base", F.col("notices.label")))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(
            F.coalesce(F.array_max(F.col("notices.containment")), F.lit(0.0))).alias("score"))
