"""Personal data in texts: fixed patterns, plus spans accepted by a weakly supervised classifier.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
They miss credentials, and numbers that stand so close together that one match
swallows both.  For such candidates several weak labelers vote: regular
expressions, word lists and the surrounding text.  Expectation maximisation
(Dawid and Skene, 1979) estimates from their agreements alone how reliable each
is, and the resulting soft labels train a logistic classifier on the
candidates' own features.  Votes and features take few values, so both steps
work on a small table of counts over the whole corpus.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.frames import stored

KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]

LOCAL_PART = r"[A-Za-z0-9._%+-]+"
DOMAIN = r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
# Possessive runs that start at a run's first character: linear time on any text.
EMAIL_AT_RUN = re.compile(rf"(?<![A-Za-z0-9._%+-]){LOCAL_PART}+@{DOMAIN}")
EMAIL_HERE = re.compile(rf"{LOCAL_PART}+@{DOMAIN}")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidates inside number runs that failed as a whole.
SINGLE_CARD = re.compile(r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])")
SINGLE_PHONE = re.compile(r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)[ .-]?)?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])")
# Values of any length.  Possessive runs keep this linear: runs behind quotes of one kind never overlap.
ASSIGNMENT = re.compile(r"[=:][ \t]{0,3}(?:\"([^\"\s]{6,}+)\"|'([^'\s]{6,}+)'|([^\s\"'<>]{6,}+))")
# Assignments inside such a value, as in the query of a URL.
PARAMETER = re.compile(r"[=:]([^\s\"'<>&;,?]{6,}+)")
NAME_BEFORE = re.compile(r"([A-Za-z][A-Za-z0-9_-]{1,30})[ \t]{0,3}\Z")

CREDENTIAL_NAMES = {"password", "passwd", "pwd", "passphrase", "token", "secret", "api_key", "apikey", "api-key",
                    "access_key", "secret_key", "private_key", "auth", "credential", "key"}
OTHER_NAMES = {"http", "https", "ftp", "file", "version", "page", "id", "url", "href", "src", "class", "style", "date",
               "time", "note", "title", "lang"}
CONTEXT_WORDS = re.compile(r"password|token|secret|login|credential|api|user|card|visa|phone|call|tel|contact|pay", re.I)
HEX_OR_MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9_+/=-]{12,}\Z")

VOTES = 3  # pattern, word list, context; each -1, 0 or 1


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else (2 * int(d)) % 9 or (9 if d == "9" else 0)
                for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def base_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """(accepted, failed) spans (kind index, start, end) of the fixed patterns."""
    found, failed = [], []
    if "@" in text:
        match = EMAIL_AT_RUN.search(text)
        while match:
            found.append((0, *match.span()))
            match = EMAIL_HERE.match(text, match.end()) or EMAIL_AT_RUN.search(text, match.end())
    for match in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in match[0].split(".")):
            found.append((1, *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() < 13:
            continue
        digits = match[0].replace(" ", "").replace("-", "")
        good = 13 <= len(digits) <= 19 and passes_luhn(digits)
        (found if good else failed).append((2, *match.span()))
    if "+" in text:
        for match in PHONE.finditer(text):
            good = 9 <= sum(c.isdigit() for c in match[0]) <= 15
            (found if good else failed).append((3, *match.span()))
    return found, failed


def _vote(yes: bool, no: bool = False) -> int:
    return 1 if yes else -1 if no else 0


def _name_before(text: str, at: int) -> str:
    name = NAME_BEFORE.search(text, max(0, at - 34), at)
    return name[1].lower() if name else ""


def _names_credential(name: str) -> bool:
    return name in CREDENTIAL_NAMES or name.rpartition("_")[2] in CREDENTIAL_NAMES


def _secret(text: str, start: int, end: int, name: str, quoted: bool) -> tuple[int, int, int, tuple[int, int], bool]:
    value = text[start:end]
    votes = (_vote(bool(HEX_OR_MIXED.match(value)), value.isalpha() or value.startswith("//")),
             _vote(_names_credential(name), name in OTHER_NAMES))
    return 4, start, end, votes, quoted


def covered_before(spans: list[tuple[int, int, int]]) -> Callable[[int], int]:
    """How many characters before a place the spans cover, those in several spans counted for each."""
    starts, ends = sorted(s for _, s, _ in spans), sorted(e for *_, e in spans)
    start_sums, end_sums = [0, *accumulate(starts)], [0, *accumulate(ends)]

    def before(place: int) -> int:
        begun, over = bisect_left(starts, place), bisect_left(ends, place)
        return begun * place - start_sums[begun] - over * place + end_sums[over]

    return before


def candidates(text: str, found: list, failed: list) -> Iterator[tuple[int, int, int, int, int]]:
    """(kind, start, end, votes, features) of spans that the fixed patterns leave open.

    ``votes`` packs the labelers' answers in base 3, ``features`` the span's kind,
    length class, digit share and quoting.
    """
    open_spans = []
    for kind, start, end in failed:
        pattern = SINGLE_CARD if kind == 2 else SINGLE_PHONE
        for match in pattern.finditer(text, start, end):
            digits = re.sub("[^0-9]", "", match[0])
            if kind == 2:
                votes = (_vote(passes_luhn(digits), True), _vote(digits[0] in "3456", True))
            else:
                votes = (_vote("(" in match[0] or "-" in match[0]), _vote(10 <= len(digits) <= 13, True))
            open_spans.append((kind, *match.span(), votes, False))
    if "=" in text or ":" in text:
        for match in ASSIGNMENT.finditer(text):
            group = match.lastindex
            name = _name_before(text, match.start())
            open_spans.append(_secret(text, *match.span(group), name, group < 3))
            if not _names_credential(name):
                open_spans += [_secret(text, *inner.span(1), _name_before(text, inner.start()), False)
                               for inner in PARAMETER.finditer(text, *match.span(group))]
    before = covered_before(found)
    for kind, start, end, votes, quoted in open_spans:
        known = before(end) - before(start)
        # A long secret may hold a few characters that look like an address or a number.
        if known and (kind != 4 or 2 * known >= end - start):
            continue
        around = text[max(0, start - 40):start] + " " + text[end:end + 20]
        votes = (*votes, _vote(quoted or bool(CONTEXT_WORDS.search(around))))
        digits = sum(c.isdigit() for c in text[start:end]) / (end - start)
        features = ((kind * 4 + min(3, (end - start) // 12)) * 4 + min(3, int(digits * 4))) * 2 + quoted
        yield kind, start, end, sum((v + 1) * 3**i for i, v in enumerate(votes)), features


def find_candidates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, base array<(kind, start, end)>, open array<(kind, start, end, votes, features)>."""

    @F.pandas_udf("base array<struct<kind:int,start:int,end:int>>, "
                  "open array<struct<kind:int,start:int,end:int,votes:int,features:int>>")
    def spans(texts: pd.Series) -> pd.DataFrame:
        base, rest = [], []
        for t in texts:
            found, failed = base_spans(t or "")
            base.append([dict(zip(("kind", "start", "end"), s)) for s in found])
            rest.append([dict(zip(("kind", "start", "end", "votes", "features"), s))
                         for s in candidates(t or "", found, failed)])
        return pd.DataFrame({"base": base, "open": rest})

    return docs.select(F.col(key), spans(F.col(text)).alias("s")).select(key, "s.*")


@dataclass(frozen=True)
class SpanClassifier:
    """Accepts a candidate by its votes and features."""

    accepted: frozenset[tuple[int, int]]

    def column(self, candidate: Column) -> Column:
        codes = [v * 10_000 + f for v, f in sorted(self.accepted)]
        return F.array_contains(F.array(*map(F.lit, codes)).cast("array<int>"),
                                candidate["votes"] * 10_000 + candidate["features"])


def labeler_posterior(votes: np.ndarray, count: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation maximisation.

    Starts from the majority.  A prior worth a few votes keeps every labeler
    better than chance, so the two classes cannot swap.
    """
    p = np.clip(0.5 + votes.sum(axis=1) / (2 * votes.shape[1]), 0.05, 0.95)
    for _ in range(rounds):
        w = np.stack([count * (1 - p), count * p])
        log_odds = np.full(len(p), np.log((w[1].sum() + 1) / (w[0].sum() + 1)))
        for labeler in votes.T:
            for answer in (-1, 0, 1):
                prior = np.array([3, 2, 1]) if answer == -1 else np.array([1, 2, 3]) if answer == 1 else np.array([2, 2, 2])
                given = labeler == answer
                share = [(w[c][given].sum() + prior[2 * c]) / (w[c].sum() + 6) for c in (0, 1)]
                log_odds[given] += np.log(share[1] / share[0])
        p = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return p


def train_spans(found: DataFrame) -> SpanClassifier:
    """Train on all candidates, through their counts by votes and features (at most a few thousand rows)."""
    counts = found.select(F.explode("open").alias("c")).groupBy("c.votes", "c.features").agg(
        F.count(F.lit(1)).alias("n")).collect()
    if not counts:
        return SpanClassifier(frozenset())
    counts.sort()
    packed = np.array([r["votes"] for r in counts])
    votes = np.stack([packed // 3**i % 3 - 1 for i in range(VOTES)], axis=1)
    n, features = np.array([r["n"] for r in counts], float), np.array([r["features"] for r in counts])
    target = labeler_posterior(votes, n)
    parts = [np.ones(len(n)), features % 2]
    parts += [features // 2 % 4 == i for i in range(4)] + [features // 8 % 4 == i for i in range(4)]
    parts += [features // 32 == i for i in range(len(KINDS))]
    x = np.column_stack([*parts, votes]).astype(float)
    beta, share = np.zeros(x.shape[1]), n / n.sum()
    for _ in range(30):  # Newton steps of a ridge-penalised logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (share * (target - p)) - 1e-3 * beta
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(beta))
        beta += np.linalg.solve(curve, slope)
    good = x @ beta > 0
    return SpanClassifier(frozenset((int(r["votes"]), int(r["features"])) for r, g in zip(counts, good) if g))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, base and spans, arrays of (kind, start, end) in order of kind and start.

    Offsets count code points, end exclusive; ``kind`` is an index into KINDS.
    ``spans`` holds the base spans and those the classifier accepts.  A null or
    empty text has none.  Repeated rows give repeated results; other columns are
    not read.
    """
    found = stored(find_candidates(docs, key, text), "personal-data")
    classifier = train_spans(found)
    accepted = F.transform(F.filter("open", classifier.column), lambda c: F.struct(
        c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return found.select(key, "base", F.array_sort(F.array_distinct(F.concat("base", accepted))).alias("spans"))


def span_list(spans: Column) -> Column:
    """Comma-joined kind:start:end."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace all personal data in the text by its kind in angle brackets; other columns stay.

    ``n_chars``, if there is one, is brought up to date.
    """
    found = stored(find_candidates(docs.select(F.lit(0).alias("doc_id"), F.col(text).alias("text"))), "personal-data")
    accepted = train_spans(found).accepted

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            if t:
                found, failed = base_spans(t)
                found += [c[:3] for c in candidates(t, found, failed) if c[3:] in accepted]
                done, parts = 0, []
                for kind, start, end in sorted(found, key=lambda s: s[1:]):
                    if start >= done:
                        parts += [t[done:start], f"<{KINDS[kind]}>"]
                    done = max(done, end)
                t = "".join([*parts, t[done:]])
            out.append(t)
        return pd.Series(out, dtype=object)

    out = docs.withColumn(text, cleaned(F.col(text)))
    return out.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
