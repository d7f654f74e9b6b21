"""Judging URLs by pattern rules that are looked up through their rarest literal word.

Running every rule's regular expression on every URL costs rules x URLs.  Here
each rule names words that any URL it fits must contain, and is filed under the
one that is rarest among the URLs at hand.  A URL fetches only the rules filed
under its own words, and only those run their expressions.  A rule without such
a word is tried on every URL, so nothing is missed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}
ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)")
WORD = re.compile(r"[a-z0-9]+")
# Rules travel to every task, so their number is bounded.
MAX_RULES = 1_000_000


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host + path; ``words`` must all occur in what it fits.

    ``place`` is set for rules about a host and path prefix.  They take
    precedence over free patterns, and among them the longest does.
    """

    verdict: str
    pattern: str
    words: tuple[str, ...]
    place: str | None = None


def place_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """A rule for a host, all its subdomains, and the paths that start with ``path``."""
    place = host.translate(ASCII_LOWER) + path
    # The last word is only certain to stand alone when the prefix ends behind it.
    words = WORD.findall(place.translate(ASCII_LOWER))
    if place[-1:].isalnum():
        words = words[:-1]
    return UrlRule(verdict, r"\A(?:[^/]*\.)?" + re.escape(place), tuple(words), place)


def word_rule(*words: str) -> UrlRule:
    """Block hosts and paths in which these words stand next to each other."""
    return UrlRule("block", r"(?<![a-z0-9])" + r"[._-]".join(words) + r"(?![a-z0-9])", words)


PLACE_RULES = (
    place_rule("allow", "com", "/"), place_rule("block", "example.com", "/en/"),
    place_rule("allow", "www.example.com", "/en/"), place_rule("block", "net", "/es/"), place_rule("block", "net", "/fr/"),
)
# Trades that web corpora commonly leave out.
SPAM_RULES = (
    word_rule("cheap", "pills"), word_rule("online", "pharmacy"), word_rule("spam", "farm"), word_rule("link", "farm"),
    word_rule("casino"), word_rule("online", "betting"), word_rule("payday", "loans"), word_rule("free", "followers"),
    word_rule("xxx"), word_rule("porn"), word_rule("escorts"), word_rule("replica", "watches"),
)


def word_counts(urls: DataFrame, words: Iterable[str], url: str = "url") -> dict[str, int]:
    """In how many rows each of the given words occurs; the result is no larger than ``words``."""
    wanted = sorted(set(words))
    if not wanted:
        return {}
    found = urls.select(F.explode(F.array_intersect(
        F.split(F.lower(F.col(url)), "[^a-z0-9]+"), F.array(*map(F.lit, wanted)))).alias("word"))
    return {r["word"]: r["n"] for r in found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}


class RuleIndex:
    """Rules filed under their rarest word."""

    def __init__(self, rules: Sequence[UrlRule], counts: dict[str, int]):
        if len(rules) > MAX_RULES:
            raise ValueError(f"at most {MAX_RULES} rules can be sent to every task")
        self.always: list[int] = []
        self.by_word: dict[str, list[int]] = defaultdict(list)
        self.rules = [(re.compile(r.pattern), r) for r in rules]
        for i, rule in enumerate(rules):
            if rule.words:
                self.by_word[min(rule.words, key=lambda w: (counts.get(w, 0), w))].append(i)
            else:
                self.always.append(i)

    def judge(self, host: str, path: str) -> tuple[str | None, str, str | None]:
        """(place of the deciding rule, verdict, pattern that decided without such a rule)."""
        address = host + path
        lowered = address.translate(ASCII_LOWER)
        tried = self.always + [i for w in set(WORD.findall(lowered)) for i in self.by_word.get(w, ())]
        best, pattern = None, None
        for i in sorted(tried):
            expression, rule = self.rules[i]
            if rule.place is None:
                if pattern is None and expression.search(lowered):
                    pattern = rule
            elif (best is None or len(rule.place) > len(best.place)) and expression.match(address):
                best = rule
        if best:
            return best.place, best.verdict, None
        return None, pattern.verdict if pattern else "allow", pattern.pattern if pattern else None


def split_address(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    found = ADDRESS.search(url or "")
    return (found[1].translate(ASCII_LOWER), found[2]) if found else ("", "")


def judged(url: Column, index: RuleIndex) -> Column:
    """Struct (host, path, rule, verdict, pattern) for a URL column."""

    @F.pandas_udf("host string, path string, rule string, verdict string, pattern string")
    def judge(urls: pd.Series) -> pd.DataFrame:
        places = [split_address(u) for u in urls]
        return pd.DataFrame([p + index.judge(*p) for p in places],
                            columns=["host", "path", "rule", "verdict", "pattern"], dtype=object)

    return judge(url)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = PLACE_RULES + SPAM_RULES, key: str = "page_id",
               url: str = "url") -> DataFrame:
    """One row per page: key, host, path, rule, verdict ("allow" or "block"), pattern.

    ``rule`` is the place rule that decided, or null; then free patterns decide,
    ``pattern`` names the one that fitted, and a page that fits none is allowed.
    Null URLs and URLs without ``://`` have an empty host and path and are
    allowed.  Repeated rows are judged alike; other columns are not read.
    """
    index = RuleIndex(rules, word_counts(pages, (w for r in rules for w in r.words), url))
    return pages.select(F.col(key), judged(F.col(url), index).alias("j")).select(key, "j.*")
