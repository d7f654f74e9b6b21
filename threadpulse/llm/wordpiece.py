"""Counting word pieces in linear time, without building them.

Greedy longest-match segmentation normally restarts behind every piece and can
read a character many times.  The automaton here (after Song et al., 2021) is a
trie of the vocabulary in which every node has a failure link: the node reached
when the pieces that are certain by then are cut off.  Each link knows how many
pieces it cuts off, so one walk over a word adds up the length of its
segmentation.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+|[^\s\w]|_")
CACHE_ENTRIES = 500_000


class PieceCounter:
    """Number of greedy longest-match pieces of a word.

    ``first`` are the pieces that may begin a word, ``later`` those that may
    continue it.  A word that cannot be cut into pieces counts as one unknown.
    """

    def __init__(self, first: Iterable[str], later: Iterable[str]):
        # Nodes 0 and 1 are the roots of the first and the continuing pieces.
        self.next: list[dict[str, int]] = [{}, {}]
        whole = [False, False]
        for root, pieces in ((0, first), (1, later)):
            for piece in pieces:
                node = root
                for char in piece:
                    if char not in self.next[node]:
                        self.next[node][char] = len(self.next)
                        self.next.append({})
                        whole.append(False)
                    node = self.next[node][char]
                if piece:
                    whole[node] = True
        self.fail: list[int | None] = [None] * len(self.next)
        self.popped = [0] * len(self.next)
        queue = deque([0, 1])
        while queue:
            node = queue.popleft()
            for char, child in self.next[node].items():
                if whole[child]:  # the whole path is one piece
                    self.fail[child], self.popped[child] = 1, 1
                else:
                    back, count = self.fail[node], self.popped[node]
                    while back is not None and char not in self.next[back]:
                        count, back = count + self.popped[back], self.fail[back]
                    if back is not None:
                        self.fail[child], self.popped[child] = self.next[back][char], count
                queue.append(child)
        self.cache: dict[str, int] = {}

    def word(self, word: str) -> int:
        follow, fail, popped = self.next, self.fail, self.popped
        node, count = 0, 0
        for char in word:
            while char not in follow[node]:
                count += popped[node]
                node = fail[node]
                if node is None:
                    return 1
            node = follow[node][char]
        while node != 1:  # cut off what is left
            count += popped[node]
            node = fail[node]
            if node is None:
                return 1
        return count

    def text(self, text: str | None) -> int:
        """Total over the text's words: runs of letters and digits, and single other signs."""
        cache, total = self.cache, 0
        for word in WORD.findall(text or ""):
            count = cache.get(word)
            if count is None:
                count = self.word(word)
                if len(cache) >= CACHE_ENTRIES:
                    cache.clear()
                if len(word) <= 64:
                    cache[word] = count
            total += count
        return total


def counter_from_model(path: str) -> PieceCounter:
    """Use a SentencePiece model's vocabulary: entries with a leading space mark begin words."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(len(model))
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return PieceCounter((p[1:] for p in pieces if p[0] == "▁"), (p for p in pieces if p[0] != "▁"))


_COUNTERS: dict[str, PieceCounter] = {}


def count_pieces(docs: DataFrame, model: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key and n_pieces.

    ``model`` is a SentencePiece model file that every worker can open (default:
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names); its vocabulary
    serves as the list of word pieces.  Null and empty texts have 0 pieces.
    Repeated rows give repeated results; other columns are not read.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if model not in _COUNTERS:
            _COUNTERS[model] = counter_from_model(model)
        return pd.Series([_COUNTERS[model].text(t) for t in texts], dtype="int64")

    return docs.select(F.col(key), count(F.col(text)).alias("n_pieces"))
