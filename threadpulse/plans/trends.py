"""The batch trend job: documents -> weekly term counts -> decomposition -> bursts -> threads.

``TrendJob`` builds each stage lazily from the three inputs, so any stage can
be used on its own.  Week counts are persisted once because every later stage
reads them; the big per-document tables are not cached, since re-tokenizing is
cheaper than holding every token list of the corpus in executor memory.

``run`` publishes a run: the burst summary and the thread attribution as
Parquet under ``<output>/<run_id>/`` and a one-row manifest naming that run.
"""

from __future__ import annotations

import argparse
import datetime as dt
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from threadpulse.config import TrendConfig
from threadpulse.operators import attribution as attr
from threadpulse.operators import bursts, decompose, documents, series, text, vocab
from threadpulse.sources.tables import read_parquet_tree, read_word_list


@dataclass
class TrendJob:
    """Stages of the trend job over comments, submissions and a stop-word table."""

    comments: DataFrame
    submissions: DataFrame
    stop_words: DataFrame
    config: TrendConfig = field(default_factory=TrendConfig)

    def __post_init__(self) -> None:
        self.config.validate()

    @property
    def spark(self) -> SparkSession:
        return self.comments.sparkSession

    def _sampled(self, df: DataFrame, col: str) -> DataFrame:
        c = self.config
        if c.sample_fraction >= 1.0:
            return df
        return documents.sample_by_thread(df, c.sample_fraction, c.sample_seed, col)

    @cached_property
    def docs(self) -> DataFrame:
        d = documents.build_documents(self.comments, self.submissions, self.config.start_year)
        return self._sampled(d, "thread_id")

    @cached_property
    def threads(self) -> DataFrame:
        t = documents.thread_dimension(self.submissions, self.config.start_year)
        return self._sampled(t, "title_link_id")

    @cached_property
    def terms_docs(self) -> DataFrame:
        """Documents with tokens, filtered tokens and terms."""
        return text.terms_pipeline(self.docs, self.stop_words, self.config.bigrams_from)

    @cached_property
    def week_counts(self) -> DataFrame:
        return vocab.week_term_counts(self.terms_docs).persist()

    @cached_property
    def vocabulary(self) -> DataFrame:
        c = self.config
        return vocab.vocabulary(self.week_counts, c.min_df, c.max_vocab).persist()

    @cached_property
    def frequent(self) -> DataFrame:
        return vocab.frequent_terms(self.vocabulary, self.config.min_total)

    @cached_property
    def series(self) -> DataFrame:
        return series.dense_term_series(self.week_counts, self.frequent, self.config.num_weeks)

    @cached_property
    def parts(self) -> DataFrame:
        c = self.config
        c.check_decomposition()
        return decompose.decompose(self.series, c.period, c.model)

    @cached_property
    def ratios(self) -> DataFrame:
        return decompose.variance_ratios(self.parts)

    @cached_property
    def peaks(self) -> DataFrame:
        c = self.config
        return bursts.residual_bursts(self.parts, c.k, c.floor)

    @cached_property
    def summary(self) -> DataFrame:
        """Burst summary: one row per term with at least one peak week."""
        parts = self.parts.persist()
        peaks = bursts.residual_bursts(parts, self.config.k, self.config.floor)
        ratios = decompose.variance_ratios(parts)
        return bursts.burst_summary(peaks, ratios, self.frequent).persist()

    @cached_property
    def hits(self) -> DataFrame:
        return attr.term_hits(self.terms_docs, self.summary)

    @cached_property
    def attribution(self) -> DataFrame:
        return attr.thread_attribution(self.hits, self.threads, self.config.start_year)

    def run(self, output_root: str, run_id: str | None = None) -> dict[str, str]:
        """Write summary and attribution under a run folder, then overwrite the manifest."""
        from threadpulse.sources.writers import write_manifest, write_run

        run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d_%H-%M-%S")
        paths = {
            "summary": write_run(self.summary, output_root, run_id, "burst_summary"),
            "attribution": write_run(self.attribution, output_root, run_id, "thread_attribution"),
        }
        paths["manifest"] = write_manifest(self.spark, output_root, run_id)
        return paths


def detect_trends(comments: DataFrame, submissions: DataFrame, stop_words: DataFrame,
                  config: TrendConfig | None = None) -> DataFrame:
    """Burst summary of the trend job (term_id, term_name, peak_weeks, three ratios)."""
    return TrendJob(comments, submissions, stop_words, config or TrendConfig()).summary


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(description="Detect bursting terms in forum posts and attribute them to threads.")
    p.add_argument("--comments", required=True, help="folder of comment Parquet files")
    p.add_argument("--submissions", required=True, help="folder of submission Parquet files")
    p.add_argument("--stop-words", required=True, help="stop-word text file, one word per line")
    p.add_argument("--output", required=True, help="root folder of published runs")
    p.add_argument("--run-id", default=None)
    d = TrendConfig()
    p.add_argument("--start-year", type=int, default=d.start_year)
    p.add_argument("--min-df", type=int, default=d.min_df)
    p.add_argument("--max-vocab", type=int, default=d.max_vocab)
    p.add_argument("--min-total", type=int, default=d.min_total)
    p.add_argument("--num-weeks", type=int, default=d.num_weeks)
    p.add_argument("--period", type=int, default=d.period)
    p.add_argument("--k", type=float, default=d.k)
    p.add_argument("--floor", type=float, default=d.floor)
    p.add_argument("--model", default=d.model, choices=["additive", "multiplicative"])
    p.add_argument("--sample-fraction", type=float, default=d.sample_fraction)
    p.add_argument("--sample-seed", type=int, default=d.sample_seed)
    p.add_argument("--bigrams-from", default=d.bigrams_from, choices=["filtered", "unfiltered"])
    return p.parse_args(argv)


def config_from_args(args: argparse.Namespace) -> TrendConfig:
    return replace(TrendConfig(), start_year=args.start_year, min_df=args.min_df, max_vocab=args.max_vocab,
                   min_total=args.min_total, num_weeks=args.num_weeks, period=args.period, k=args.k,
                   floor=args.floor, model=args.model, sample_fraction=args.sample_fraction,
                   sample_seed=args.sample_seed, bigrams_from=args.bigrams_from)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict[str, str]:
    """Command-line entry: read the inputs, run the job, publish the run."""
    args = parse_args(argv)
    spark = spark or SparkSession.builder.appName("threadpulse-trends").getOrCreate()
    job = TrendJob(read_parquet_tree(spark, args.comments), read_parquet_tree(spark, args.submissions),
                   read_word_list(spark, args.stop_words), config_from_args(args))
    return job.run(args.output, args.run_id)


if __name__ == "__main__":
    main()
