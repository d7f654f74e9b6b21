"""Best-fit packing of documents into training sequences, keeping related documents apart.

Documents go, longest first, into the open sequence with the least room that
still holds them.  Two documents of one source, or of one group of duplicates,
never share a sequence.  Sequences are kept in order of the room left, each with
a bitmap of its sources and one of its duplicate groups; when the tightest one
conflicts, the search goes on to the next until one is compatible.

Packing runs in windows of a fixed number of documents, dealt evenly to as many
tasks as there are windows, so memory does not depend on the input's size or skew.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.frames import stored

WINDOW_DOCUMENTS = 8192


def best_fit(lengths: Sequence[int], sources: Sequence, groups: Sequence, capacity: int) -> list[list[int]]:
    """Members of each sequence, as indexes.  No length may exceed ``capacity``.

    None as a source or group conflicts with nothing.
    """
    source_bit = {s: 1 << i for i, (s, n) in enumerate(Counter(sources).items()) if s is not None and n > 1}
    group_bit = {g: 1 << i for i, (g, n) in enumerate(
        (g, n) for g, n in Counter(groups).items() if g is not None and n > 1)}
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    room: list[tuple[int, int]] = []  # (room left, sequence), ascending
    members, held_sources, held_groups = [], [], []
    for i in order:
        source, group = source_bit.get(sources[i], 0), group_bit.get(groups[i], 0)
        at = bisect_left(room, (lengths[i], -1))
        while at < len(room) and (held_sources[room[at][1]] & source or held_groups[room[at][1]] & group):
            at += 1
        if at < len(room):
            left, sequence = room.pop(at)
        else:
            left, sequence = capacity, len(members)
            members.append([])
            held_sources.append(0)
            held_groups.append(0)
        members[sequence].append(i)
        held_sources[sequence] |= source
        held_groups[sequence] |= group
        if left > lengths[i]:
            insort(room, (left - lengths[i], sequence))
    return members


def pack_documents(docs: DataFrame, capacity: int = 8192, length: Column | None = None, group: Column | None = None,
                   key: str = "doc_id", source: str = "source", window: int = WINDOW_DOCUMENTS) -> DataFrame:
    """One row per sequence: sequence, length, doc_ids, starts, ends (arrays in packing order).

    ``length`` measures a document (default: UTF-8 bytes of ``text``, for models
    that read bytes; pass a column of token counts for others).  ``starts`` and
    ``ends`` say which part of each document the sequence holds: a document
    longer than ``capacity`` fills sequences of its own, and what is left over
    is packed like a short one.  ``group`` names a document's duplicates
    (default: equal texts).  Documents with a null source have no conflict by
    source.  Null and empty texts have nothing to pack and appear in no
    sequence.  Repeated rows count as documents of one group.
    """
    length = F.octet_length("text") if length is None else length
    group = F.xxhash64("text") if group is None else group
    kind = docs.schema[key].dataType.simpleString()

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for frame in frames:
            for lo in range(0, len(frame), window):
                part = frame.iloc[lo:lo + window]
                # Documents are dealt only about evenly; a few more do not open a window of their own.
                if size + len(part) > window + window // 4:
                    yield packed(pd.concat(waiting))
                    waiting, size = [], 0
                waiting.append(part)
                size += len(part)
        if waiting:
            yield packed(pd.concat(waiting))

    def packed(part: pd.DataFrame) -> pd.DataFrame:
        ids, sizes, sources, groups = (part[c].tolist() for c in ("key", "length", "source", "group"))
        rows = []
        for i, size in zip(ids, sizes):
            rows += [(capacity, [i], [at], [at + capacity]) for at in range(0, size - capacity + 1, capacity)]
        rest = [i for i, size in enumerate(sizes) if size % capacity]
        members = best_fit([sizes[i] % capacity for i in rest], [sources[i] for i in rest], [groups[i] for i in rest], capacity)
        for sequence in members:
            own = [rest[m] for m in sequence]
            rows.append((sum(sizes[i] % capacity for i in own), [ids[i] for i in own],
                         [sizes[i] - sizes[i] % capacity for i in own], [sizes[i] for i in own]))
        return pd.DataFrame(rows, columns=["length", "doc_ids", "starts", "ends"])

    measured = docs.select(F.col(key).alias("key"), length.cast("long").alias("length"), F.col(source).alias("source"),
                           group.alias("group")).filter("length > 0")
    measured = stored(measured, "document-lengths")
    tasks = max(1, -(-measured.count() // window))
    plan = measured.repartition(tasks).mapInPandas(
        pack, f"length long, doc_ids array<{kind}>, starts array<long>, ends array<long>")
    return plan.select(F.monotonically_increasing_id().alias("sequence"), "length", "doc_ids", "starts", "ends")
