"""Text column functions: the trend tokenizer, thread ids, n-grams.

All of them are native Spark expressions, so they run inside whole-stage code
generation (or the JVM's interpreted higher-order functions) with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII punctuation, deleted (not replaced) before splitting:
# !"#$%&'()*+,-./ :;<=>?@ [\]^_` {|}~
ASCII_PUNCTUATION = r"\p{Punct}+"

# White space other than the ASCII space, which also ends a token: \t \n \v \f \r,
# \x1c-\x1f, \x85, \xa0, \u1680, \u2000-\u200a, \u2028, \u2029, \u202f, \u205f and \u3000.
# Printable ASCII is ruled out first, by a single comparison.
OTHER_SPACE = (
    r"[[^ -~]&&[\t-\r\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]]+"
)

# Tokens made of Unicode letters only.
ALPHABETIC = r"^\p{L}+$"


def split_on_space(text: Column) -> Column:
    """Maximal runs of characters that are not white space; null stays null.

    Splitting on a plain space takes a fifth of the time of extracting every match of a pattern.
    """
    return F.array_remove(F.split(F.regexp_replace(text, OTHER_SPACE, " "), " "), "")


def tokenize(text: Column) -> Column:
    """Lower-case, delete ASCII punctuation, split on white space; null gives []."""
    cleaned = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), ASCII_PUNCTUATION, "")
    return split_on_space(cleaned)


def tokenize_whitespace(text: Column) -> Column:
    """Lower-case and split on white space only (punctuation kept)."""
    return split_on_space(F.lower(F.coalesce(text, F.lit(""))))


# Words, or runs of punctuation, as separate tokens (an approximation of word tokenizers).
WORD_OR_PUNCT = r"[\p{L}\p{N}_]+(?:'[\p{L}]+)?|[^\p{L}\p{N}_\s]+"


def tokenize_words(text: Column) -> Column:
    """Lower-cased words and punctuation runs as separate tokens."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_OR_PUNCT), 0)


def thread_id(link_id: Column, mode: str = "prefix") -> Column:
    """Thread id of a link id: drop the 3-character prefix, or keep what follows the last '_'."""
    if mode == "prefix":
        return F.substring(link_id, 4, 1 << 30)
    if mode == "last_underscore":
        return F.substring_index(link_id, "_", -1)
    raise ValueError(f"unknown thread id mode {mode!r}")


def join_text(*cols: Column) -> Column:
    """Join columns with one space, skipping nulls."""
    return F.concat_ws(" ", *cols)


def ngrams(tokens: Column, n: int = 2) -> Column:
    """Space-joined runs of n neighbouring tokens, in order; [] when too short.

    The list is shifted with ``slice`` and the shifts are zipped, so the token
    expression is evaluated a fixed number of times, never once per element.
    """
    if n < 1:
        raise ValueError("n must be positive")
    if n == 1:
        return tokens
    size = F.size(tokens)
    count = size - F.lit(n - 1)
    shifted = [F.slice(tokens, j + 1, count) for j in range(n)]
    joined = shifted[0]
    for nxt in shifted[1:]:
        joined = F.zip_with(joined, nxt, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.when(size >= n, joined).otherwise(F.array().cast("array<string>"))


def is_alphabetic(token: Column) -> Column:
    """True when the token consists only of Unicode letters."""
    return token.rlike(ALPHABETIC)
