"""SentencePiece encoding that keeps every piece's place in the original text, and decoding.

A model first normalises text: its compiled character map replaces the longest
known prefix at each position, and spaces become a visible mark.  Here that step
also records which original byte every normalised byte came from.  The
normalised text is then cut into pieces, and each piece's byte range is
projected back through that record.

Pieces never reach across the start of a run of space marks when no vocabulary
entry does.  Then each stretch of text between such places can be segmented by
itself, and a worker segments every distinct stretch only once.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
MARK_BYTES = MARK.encode()
CACHE_ENTRIES = 400_000
CACHED_LENGTH = 64


class CharacterMap:
    """A normaliser's compiled character map: a double-array trie over UTF-8 bytes and its replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = struct.unpack_from(f"<{size // 4}I", compiled, 4) if size else ()
        self.texts = compiled[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """(length, replacement) of the longest entry that ``data`` holds at ``at``."""
        units, best = self.units, None
        if not units:
            return None
        node = (units[0] >> 10) << ((units[0] & 512) >> 6)
        for end in range(at, len(data)):
            node ^= data[end]
            if node >= len(units):
                break
            unit = units[node]
            if unit & 0x800000FF != data[end]:
                break
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit >> 8 & 1:
                best = end + 1 - at, units[node] & 0x7FFFFFFF
        if best is None:
            return None
        return best[0], self.texts[best[1]:self.texts.index(b"\0", best[1])]


class PieceCodec:
    """Encodes and decodes texts with one SentencePiece model file."""

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.decoder = sentencepiece.SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        spec = model.normalizer_spec
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.trim, self.escape = spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces
        self.suffix_mark = model.trainer_spec.treat_whitespace_as_suffix
        # The segmenter gets text that is already normalised.
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = b"", False, False
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        byte_piece, unknown = 6, 2
        self.piece_bytes = np.array([1 if p.type == byte_piece else len(p.piece.encode()) for p in model.pieces])
        self.unknown = next((i for i, p in enumerate(model.pieces) if p.type == unknown), -1)
        normal = [p.piece for p in model.pieces if p.type != byte_piece]
        crossing = any(MARK in p.lstrip(MARK) for p in normal) or not self.escape or self.suffix_mark
        # A line feed that no piece holds also ends a stretch.
        feed = "\n" if not any("\n" in p for p in normal) else ""
        self.stretch = re.compile(rf"{feed or '(?!)'}|{MARK}+[^{MARK}{feed}]*|[^{MARK}{feed}]+") if not crossing else None
        self.cache: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """Normalised text, and for each of its UTF-8 bytes (and its end) the original byte offset."""
        data = text.encode("utf-8", "replace")
        if not self.map.units and not self.trim and self.escape:
            return self._with_marks(text, data)
        out, origin, at = bytearray(), [], 0
        blank = True  # at the start, or behind a space
        while at < len(data):
            found = self.map.longest(data, at)
            if found:
                size, new = found
            else:
                size = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                new = data[at:at + size]
            for i in range(len(new)):
                if self.trim and new[i] == 32 and blank:
                    continue
                blank = new[i] == 32
                out.append(new[i])
                origin.append(at + i if new == data[at:at + size] else at)
            at += size
        end = len(data)
        if self.trim:
            while out.endswith((b" ", MARK_BYTES) if self.escape else b" "):
                size = 1 if out[-1] == 32 else len(MARK_BYTES)
                end = origin[-size]
                del out[-size:], origin[-size:]
        new, origin = bytes(out), np.array([*origin, end], dtype=np.int64)
        if self.prefix and new:
            new = new + b" " if self.suffix_mark else b" " + new
            origin = np.append(origin, end) if self.suffix_mark else np.insert(origin, 0, origin[0])
        if self.escape:
            widths = np.where(np.frombuffer(new + b"x", dtype=np.uint8) == 32, len(MARK_BYTES), 1)
            new, origin = new.replace(b" ", MARK_BYTES), np.repeat(origin, widths)
        return new.decode("utf-8", "replace"), origin

    def _with_marks(self, text: str, data: bytes) -> tuple[str, np.ndarray]:
        """The common case of an empty character map: only spaces change."""
        widths = np.ones(len(data) + 1, dtype=np.int64)
        widths[:-1][np.frombuffer(data, dtype=np.uint8) == 32] = len(MARK_BYTES)
        origin = np.repeat(np.arange(len(data) + 1), widths)
        text = text.replace(" ", MARK)
        if self.prefix and data:
            before = np.zeros(len(MARK_BYTES), dtype=np.int64)
            if self.suffix_mark:
                return text + MARK, np.concatenate([origin, before + len(data)])
            return MARK + text, np.concatenate([before, origin])
        return text, origin

    def pieces(self, normal: str) -> np.ndarray:
        """Piece ids of normalised text."""
        if self.stretch is None:
            return np.array(self.segmenter.encode(normal), dtype=np.int32)
        stretches, cache = self.stretch.findall(normal), self.cache
        new = list(set(stretches).difference(cache))
        if len(cache) + len(new) > CACHE_ENTRIES:
            cache.clear()
            new = list(set(stretches))
        if new:
            cache.update(zip(new, (array("i", ids).tobytes() for ids in self.segmenter.encode(new, num_threads=1))))
        ids = np.frombuffer(b"".join(map(cache.__getitem__, stretches)), dtype=np.int32)
        for s in new:
            if len(s) > CACHED_LENGTH:
                del cache[s]
        return ids

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, starts, ends): piece ids and their UTF-8 byte ranges in the original text."""
        normal, origin = self.normalise(text or "")
        ids = self.pieces(normal)
        sizes = self.piece_bytes[ids]
        unknown = np.flatnonzero(ids == self.unknown)
        if len(unknown):  # an unknown piece covers what its neighbours leave
            sizes[unknown] = self._unknown_sizes(normal)
        ends = np.cumsum(sizes)
        return ids, origin[ends - sizes].astype(np.int32), origin[ends].astype(np.int32)

    def _unknown_sizes(self, normal: str) -> list[int]:
        found = self.segmenter.encode(normal, out_type="immutable_proto").pieces
        return [len(p.surface.encode()) for p in found if p.id == self.unknown]

    def decode(self, ids: Sequence[int]) -> str:
        return self.decoder.decode([int(i) for i in ids] if not isinstance(ids, np.ndarray) else ids.tolist())


_CODECS: dict[str, PieceCodec] = {}


def codec(path: str) -> PieceCodec:
    """The codec of a model file, loaded once in each worker."""
    if path not in _CODECS:
        _CODECS[path] = PieceCodec(path)
    return _CODECS[path]


def encode_pieces(docs: DataFrame, model: str | None = None, key: str = "doc_id", text: str = "text",
                  rows: int = 256) -> DataFrame:
    """One row per document: key, ids, starts, ends, decoded.

    ``ids`` are those of the SentencePiece library without begin or end marks;
    ``starts`` and ``ends`` are the pieces' UTF-8 byte ranges in the original
    text; ``decoded`` is the library's text for the ids.  ``model`` is a model
    file that every worker can open (default: piece_bpe_32k.model in the folder
    that TOKENIZER_DIR names).  A null text counts as empty and has no pieces.
    Repeated rows give repeated results; other columns are not read.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(model)
        for frame in frames:
            for lo in range(0, len(frame), rows):
                part = frame.iloc[lo:lo + rows]
                found = [own.encode(t) for t in part["text"]]
                yield pd.DataFrame({
                    key: part["key"].to_numpy(), "ids": [f[0] for f in found], "starts": [f[1] for f in found],
                    "ends": [f[2] for f in found], "decoded": [own.decode(f[0]) for f in found]})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        encode, f"`{key}` {kind}, ids array<int>, starts array<int>, ends array<int>, decoded string")
