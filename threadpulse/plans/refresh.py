"""Trends from stored counts: later runs read only the posts that arrived since.

A store holds the vocabulary of its first run, ids included, and the weekly counts of those
terms.  Every run adds its own counts as one batch; reading adds the batches up, so a week
that two runs share gets both.  Documents can be added in as many batches as one likes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.operators import vocab
from threadpulse.operators.common import join_small
from threadpulse.plans.trends import TrendJob


@dataclass
class StoredTrends(TrendJob):
    """The trend job on a store's vocabulary and counts; its posts serve attribution and ``add``."""

    store: str = ""

    def create(self, batch: str) -> None:
        """Found the store on this job's posts; fails if there is one already."""
        first = TrendJob(self.comments, self.submissions, self.stop_words, self.config)
        vocab.persist_vocabulary(first.vocabulary, f"{self.store}/vocabulary")
        self._write(first.week_counts, batch)

    def add(self, batch: str) -> None:
        """Count this job's posts into the store under a batch name of their own; fails if the name is taken."""
        self._write(vocab.week_term_counts(self.terms_docs), batch)

    def _write(self, week_counts: DataFrame, batch: str) -> None:
        join_small(week_counts, self.terms, "term", "left_semi").write.parquet(f"{self.store}/counts/batch={batch}")

    @property
    def terms(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.store}/vocabulary").select("term_id", "term")

    @cached_property
    def week_counts(self) -> DataFrame:
        batches = self.spark.read.parquet(f"{self.store}/counts")
        return batches.groupBy("week", "term").agg(F.sum("n").alias("n")).persist()

    @cached_property
    def vocabulary(self) -> DataFrame:
        """The stored terms and ids, with the totals of all batches."""
        stats = self.week_counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("n").alias("total"))
        return join_small(stats, self.terms, "term").select("term_id", "term", "df", "total")


def refresh_between(comments: DataFrame, submissions: DataFrame, stop_words: DataFrame, config, store: str,
                    cutoffs: list[int]) -> StoredTrends:
    """Found a store on the posts created before the first cutoff, then add those up to each next one, then the rest."""
    bounds = [None, *cutoffs, None]
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        created = F.col("created_utc")
        within = (created >= low if low is not None else F.lit(True)) & (created < high if high is not None else F.lit(True))
        job = StoredTrends(comments.filter(within), submissions.filter(within), stop_words, config, store)
        if i:
            job.add(f"{i:04d}")
        else:
            job.create(f"{i:04d}")
    return StoredTrends(comments, submissions, stop_words, config, store)
