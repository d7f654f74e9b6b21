"""Spelling variants: words that differ in one letter, grouped under their most frequent form.

The vocabulary is an acceptor, an automaton without loops that accepts its words.  The
pairs of words one edit apart are what the acceptor, a transducer that makes one edit, and
the acceptor again accept when they are composed.  A state of the composition is a pair of
the acceptor's states; until the edit both are the same, after it both must read equal
letters.  In the minimised acceptor, two states with equal endings are one, so that a pair
is settled as soon as its sides meet again.

The composition is partitioned by where it starts.  A word is cut into a few segments; an
edit lies in one of them, and the letters before and after it are equal.  Words that agree
there form one part, and only their letters in between are composed.  Parts so hold words
that differ in a single segment, and every pair is found in exactly one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.frames import stored

WORD = r"[a-zÀ-ÿ]+"
SEGMENTS = 3
# Different words counted in a task before it hands them on.
HELD_WORDS = 200_000


def word_counts(docs: DataFrame, least_length: int) -> DataFrame:
    """(word, n): how often each word of at least ``least_length`` letters occurs; A-Z count as a-z."""
    pattern = re.compile(WORD[:-1] + f"{{{least_length},}}")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for frame in frames:
            for text in frame["text"].dropna():
                held.update(pattern.findall(text.encode("utf-8", "replace").lower().decode()))
                if len(held) >= HELD_WORDS:
                    yield pd.DataFrame(held.items(), columns=["word", "n"])
                    held = Counter()
        yield pd.DataFrame(held.items(), columns=["word", "n"])

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def acceptor(words: list[str]) -> tuple[list[tuple[bool, dict, int]], int]:
    """The minimised acceptor of sorted distinct words: its states and the first one's number.

    A state is (whether a word ends here, {letter: (next state, words that come before)},
    number of words from here), so that the numbers along a path add up to the word's place.
    """
    states: list = []
    known: dict = {}
    path, last = [(False, [])], ""

    def close(keep: int) -> int:
        number = -1
        while len(path) > keep:
            ends, arcs = path.pop()
            key = ends, tuple(arcs)
            if key not in known:
                onward, before = {}, int(ends)
                for letter, to in arcs:
                    onward[letter] = to, before
                    before += states[to][2]
                known[key] = len(states)
                states.append((ends, onward, before))
            number = known[key]
            if path:
                path[-1][1].append((last[len(path) - 1], number))
        return number

    for word in words:
        same = len(commonprefix((last, word)))
        close(same + 1)
        path.extend((False, []) for _ in word[same:])
        path[-1] = (True, path[-1][1])
        last = word
    return states, close(0)


def one_edit_pairs(words: list[str], last: bool) -> Iterator[tuple[int, int]]:
    """Places (i, j) of sorted distinct words that differ by one replaced letter or one more letter in either.

    The edit is where the words first differ.  A letter added behind the end of the other
    word counts only if ``last``: else it belongs to the next segment.
    """
    states, start = acceptor(words)
    same, edited = [(start, 0)], []
    while same:
        state, at = same.pop()
        ends, arcs, _ = states[state]
        for x, (to, before) in arcs.items():
            same.append((to, at + before))
            longer, onward, _ = states[to]
            if ends and longer and last:
                yield at, at + before
            if len(arcs) > 1:
                edited += [(to, at + before, other, at + b) for y, (other, b) in arcs.items() if x < y]
                edited += [(arcs[y][0], at + arcs[y][1], other, at + before + b) for y, (other, b) in onward.items() if y != x and y in arcs]
        while edited:
            p, i, q, j = edited.pop()
            if p == q:
                yield from ((i + k, j + k) for k in range(states[p][2]))
                continue
            if states[p][0] and states[q][0]:
                yield i, j
            onward = states[q][1]
            edited += [(to, i + b, onward[x][0], j + onward[x][1]) for x, (to, b) in states[p][1].items() if x in onward]


def near_words(words: DataFrame, least_length: int) -> DataFrame:
    """(word, n, near, near_n) for every two words one edit apart, in both directions."""
    size, parts = F.length("word"), []
    for shorter in (size, size - 1):  # the length of the pair's shorter word
        for k in range(SEGMENTS):
            start, end = (F.floor(shorter * i / SEGMENTS).cast("int") for i in (k, k + 1))
            parts.append(F.struct(shorter.alias("shorter"), F.lit(k).alias("segment"), F.left(F.col("word"), start).alias("head"),
                                  F.right(F.col("word"), shorter - end).alias("tail")))
    key = ["shorter", "segment", "head", "tail"]
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = words.select("word", "n", F.explode(F.array(*parts)).alias("part")).select(*(f"part.{c}" for c in key), "word", "n").filter(
        F.col("shorter") >= least_length).repartition(tasks, *key).sortWithinPartitions(*key)

    def compose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, made = (row for frame in frames for row in zip(*(frame[c] for c in frame))), []
        for (shorter, segment, head, tail), part in groupby(rows, key=lambda row: row[:4]):
            first = next(part)
            second = next(part, None)
            if second is None:
                continue
            between = {w[len(head):len(w) - len(tail)]: (w, n) for *_, w, n in (first, second, *part)}
            order = sorted(between)
            for i, j in one_edit_pairs(order, segment == SEGMENTS - 1):
                a, b = between[order[i]], between[order[j]]
                if len(a[0]) == shorter or len(b[0]) == shorter:
                    made += [a + b, b + a]
            if len(made) >= 100_000:
                yield pd.DataFrame(made, columns=["word", "n", "near", "near_n"])
                made = []
        yield pd.DataFrame(made, columns=["word", "n", "near", "near_n"])

    return dealt.mapInPandas(compose, "word string, n long, near string, near_n long")


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row per word: word, form, root, n, n_near, form_n.

    Words are runs of letters a-z and U+00C0 to U+00FF with at least ``least_length``
    letters and ``least_count`` occurrences in all texts; only A-Z are lower-cased.  A
    word's ``form`` is the most frequent word one edit away (of equally frequent ones the
    first in code point order) if it is at least ``ratio`` times as frequent, else null.
    ``root`` is where following the forms ends.  Null and empty texts hold no words;
    repeated rows count again.  Only ``text`` is read.
    """
    words = stored(word_counts(docs, least_length).filter(F.col("n") >= least_count), "vocabulary")
    frequent = F.when(F.col("near_n") >= ratio * F.col("n"), F.struct((-F.col("near_n")).alias("falling"), "near"))
    near = near_words(words, least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(frequent).alias("best"))
    forms = stored(words.join(near, "word", "left").select(
        "word", F.col("best.near").alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        (-F.col("best.falling")).alias("form_n")), "forms")

    # Each round doubles the steps taken; a form is ``ratio`` times as frequent, so few rounds reach the end.
    steps = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if steps.filter("next is not null").isEmpty():
            break
        steps = steps.drop("next")
    return forms.join(steps.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
