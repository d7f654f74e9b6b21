"""Text quality scores from document statistics: kernel ridge regression with calibrated output.

Each text is reduced to a few statistics of its characters and words.  Random
Fourier features (Rahimi and Recht, 2007) map them to a space whose inner
products approximate a Gaussian kernel, so one linear model there acts like a
kernel machine.  Its normal equations are sums over rows: every partition adds
up its own, and only the sums travel.  An isotonic fit then turns raw scores
into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.frames import stored
from threadpulse.llm.words import joined_bytes, text_groups, word_bounds, word_values

# Character classes: white space, digits, upper case, lower case and non-ASCII
# letters, sentence marks, and every other sign (such as # | $ % & * !).
CLASSES = ("space", "digit", "upper", "lower", "mark", "sign")
STATISTICS = tuple(f"{c}_share" for c in CLASSES) + (
    "log_words", "mean_word_length", "repeated_word_share", "distinct_word_share", "sign_word_share", "line_feed_share")
SCORE_BINS = 1000


def _class_table() -> np.ndarray:
    table = np.full(256, 5, dtype=np.uint8)
    table[[9, 10, 11, 12, 13, 32]] = 0
    table[48:58], table[65:91], table[97:123], table[128:] = 1, 2, 3, 3
    table[[ord(c) for c in ".,;:?'\"()-"]] = 4
    return table


CLASS_OF_BYTE = _class_table()


def text_statistics(texts: Sequence[str | None]) -> np.ndarray:
    """One row of STATISTICS per text; all zero for null and empty texts."""
    return np.vstack([np.zeros((0, len(STATISTICS))), *map(_statistics, text_groups(texts))])


def _statistics(texts: Sequence[str | None]) -> np.ndarray:
    out = np.zeros((len(texts), len(STATISTICS)))
    data, begins = joined_bytes(texts)
    starts, ends = word_bounds(data)
    words, at = word_values(data, starts, ends), np.searchsorted(starts, begins)
    kinds = CLASS_OF_BYTE[data]
    ends_in_sign = kinds[ends - 1] == 5 if len(ends) else np.zeros(0, bool)
    for i in range(len(texts)):
        size, lo, hi = begins[i + 1] - begins[i] - 1, at[i], at[i + 1]
        if not size:
            continue
        out[i, :6] = np.bincount(kinds[begins[i]:begins[i + 1] - 1], minlength=6) / size
        out[i, 11] = np.count_nonzero(data[begins[i]:begins[i + 1] - 1] == 10) / size
        if hi > lo:
            own = words[lo:hi]
            out[i, 6:11] = (np.log1p(hi - lo), (ends[lo:hi] - starts[lo:hi]).mean(),
                            np.count_nonzero(own[1:] == own[:-1]) / len(own), len(np.unique(own)) / len(own),
                            ends_in_sign[lo:hi].mean())
    return out


def statistics_column(text: Column) -> Column:
    """The STATISTICS of a text column as an array."""

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series(list(text_statistics(texts.tolist())), dtype=object)

    return statistics(text)


@dataclass
class QualityModel:
    """Scales, feature directions, ridge weights, and the calibration's steps."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Constant, the scaled statistics themselves, and the random Fourier features."""
        z = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(z @ self.directions + self.phases)
        return np.hstack([np.ones((len(z), 1)), z, waves])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, 0, 1)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return self.steps[np.minimum((self.raw(statistics) * SCORE_BINS).astype(int), SCORE_BINS - 1)]


def _rows(frame: pd.DataFrame) -> np.ndarray:
    return np.stack(frame["statistics"].to_numpy()) if len(frame) else np.zeros((0, len(STATISTICS)))


def normal_equations(labelled: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Sums of f f' and f y over all labelled rows.

    Partitions add up their rows, then a few tasks add up the partitions' sums,
    so the driver receives a fixed number of small matrices at any input size.
    """
    n = 1 + len(STATISTICS) + len(model.phases)

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, seen = np.zeros((n, n + 1)), False
        for frame in frames:
            if len(frame):
                f = model.features(_rows(frame))
                total += f.T @ np.column_stack([f, frame["label"].to_numpy(float)])
                seen = True
        if seen:
            yield pd.DataFrame({"part": [int(np.abs(total).sum() * 1e3) % 1_000_003], "sums": [total.tobytes()]})

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n, n + 1))
        for frame in frames:
            for sums in frame["sums"]:
                total += np.frombuffer(sums).reshape(n, n + 1)
        yield pd.DataFrame({"part": [0], "sums": [total.tobytes()]})

    schema = "part long, sums binary"
    parts = labelled.select("statistics", "label").mapInPandas(partial, schema)
    total = sum(np.frombuffer(r["sums"]).reshape(n, n + 1)
                for r in parts.repartition(8, "part").mapInPandas(add, schema).collect())
    return total[:, :n], total[:, n]


def isotonic(good: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Non-decreasing shares of good rows per bin (pool adjacent violators); empty bins take a neighbour's."""
    blocks: list[list[float]] = []  # good, count, bins
    for g, c in zip(good, count):
        blocks.append([g, c, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.concatenate([np.full(int(b), g / c if c else 0.5) for g, c, b in blocks])


def fit_quality(labelled: DataFrame, n_features: int = 192, width: float = 3.0, ridge: float = 1e-2,
                seed: int = 11) -> QualityModel:
    """Fit on all rows of (statistics, label 0 or 1).

    ``width`` is the kernel's width in standard deviations of the statistics,
    ``ridge`` the penalty per row.
    Without rows of both labels every score is the share of good rows (1 without rows).
    """
    k = len(STATISTICS)
    moments = labelled.agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("good"),
        *(F.avg(F.col("statistics")[i]).alias(f"m{i}") for i in range(k)),
        *(F.stddev_pop(F.col("statistics")[i]).alias(f"s{i}") for i in range(k))).first()
    rng = np.random.default_rng(seed)
    known = moments["n"] > 0
    model = QualityModel(
        np.array([moments[f"m{i}"] if known else 0.0 for i in range(k)]),
        np.array([(moments[f"s{i}"] if known else 0.0) or 1.0 for i in range(k)]),
        rng.normal(size=(k, n_features)) / width, rng.uniform(0, 2 * np.pi, n_features), np.zeros(1 + k + n_features))
    if not known or moments["good"] in (0.0, 1.0):
        model.steps = np.full(SCORE_BINS, moments["good"] if known else 1.0)
        return model
    gram, target = normal_equations(labelled, model)
    model.weights = np.linalg.solve(gram + ridge * moments["n"] * np.eye(len(gram)), target)

    @F.pandas_udf("int")
    def score_bin(statistics: pd.Series) -> pd.Series:
        return pd.Series(np.minimum(model.raw(np.stack(statistics.to_numpy())) * SCORE_BINS, SCORE_BINS - 1).astype("int32"))

    good, count = np.zeros(SCORE_BINS), np.zeros(SCORE_BINS)
    binned = labelled.select(score_bin("statistics").alias("bin"), "label").groupBy("bin")
    for r in binned.agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("n")).collect():
        good[r["bin"]], count[r["bin"]] = r["good"], r["n"]
    model.steps = isotonic(good, count)
    return model


def score_column(statistics: Column, model: QualityModel) -> Column:
    """Probability of label 1, from a statistics column."""

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(values.to_numpy())) if len(values) else [], dtype=float)

    return score(statistics)


def held_out(key: Column) -> Column:
    """True for the third of the ids that no model may learn from."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def train_rows(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled statistics outside the held-out third; of several labels for an id the lowest counts."""
    known = labels.filter(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.min("quality").cast("double").alias("label"))
    return statistics.join(known, "doc_id").select("statistics", "label")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1), predicted (1 from 0.5).

    Learns from ``labels`` (doc_id, quality) outside the held-out third.  A null
    or empty text has all-zero statistics and is scored from them.  Repeated
    rows get equal scores; other columns are not read.
    """
    statistics = stored(docs.select("doc_id", statistics_column(F.col("text")).alias("statistics")), "text-statistics")
    model = fit_quality(train_rows(statistics, labels))
    scored = statistics.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                               score_column(F.col("statistics"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents whose score is at least ``least``, with their columns unchanged."""
    statistics = stored(docs.select("doc_id", statistics_column(F.col("text")).alias("statistics")), "text-statistics")
    model = fit_quality(train_rows(statistics, labels))
    return docs.filter(score_column(statistics_column(F.col("text")), model) >= least)
