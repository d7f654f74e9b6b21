"""Options of the batch trend job, with the production defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TrendConfig:
    """Parameters of the weekly trend job.

    start_year: documents before 1 January of this year (UTC) are ignored and
        weeks are counted from that day.
    min_df: a vocabulary term must occur in at least this many distinct weeks.
    max_vocab: the vocabulary keeps at most this many terms.
    min_total: only terms with at least this many occurrences get a series.
    num_weeks: series cover weeks 1..num_weeks.
    period: seasonal period of the decomposition, in weeks.
    k: a burst needs a residual above mean + k * std.
    floor: a burst needs a residual above this floor.
    model: 'additive' or 'multiplicative'.
    sample_fraction: fraction of threads kept (1.0 keeps everything).
    sample_seed: seed of the thread sample.
    bigrams_from: 'filtered' or 'unfiltered' tokens for bigrams.
    """

    start_year: int = 2013
    min_df: int = 10
    max_vocab: int = 2 ** 20
    min_total: int = 200
    num_weeks: int = 574
    period: int = 52
    k: float = 5.0
    floor: float = 50.0
    model: str = "additive"
    sample_fraction: float = 1.0
    sample_seed: int = 0
    bigrams_from: str = "filtered"

    def validate(self) -> "TrendConfig":
        if self.model not in ("additive", "multiplicative"):
            raise ValueError(f"unknown model {self.model!r}")
        if self.bigrams_from not in ("filtered", "unfiltered"):
            raise ValueError(f"unknown bigrams_from {self.bigrams_from!r}")
        if not 0.0 < self.sample_fraction <= 1.0:
            raise ValueError("sample_fraction must lie in (0, 1]")
        return self

    def check_decomposition(self) -> None:
        """Series shorter than two periods have no seasonal part."""
        if self.num_weeks < 2 * self.period:
            raise ValueError(f"num_weeks={self.num_weeks} must be at least 2 * period={2 * self.period}")
