"""Spark queries against their DuckDB statements over the same Parquet tables."""

import duckdb
import pandas as pd
import pytest

from threadpulse.plans import corpus_queries as cq
from threadpulse.plans import ingest_queries as iq
from threadpulse.plans import series_queries as sq
from threadpulse.plans import trend_queries as tq

CASES = [
    ("thread_dimension", tq.thread_dimension, tq.THREAD_DIMENSION_SQL),
    ("usable_text_posts", cq.usable_text_posts, cq.USABLE_TEXT_POSTS_SQL),
    ("orphan_comments", cq.orphan_comments, cq.ORPHAN_COMMENTS_SQL),
    ("daily_activity", cq.daily_activity, cq.DAILY_ACTIVITY_SQL),
    ("monthly_activity", cq.monthly_activity, cq.MONTHLY_ACTIVITY_SQL),
    ("monthly_max_subscribers", cq.monthly_max_subscribers, cq.MONTHLY_MAX_SUBSCRIBERS_SQL),
    ("week_profile", cq.week_profile, cq.WEEK_PROFILE_SQL),
    ("top_authors", cq.top_authors, cq.TOP_AUTHORS_SQL),
    ("flair_counts", cq.flair_counts, cq.FLAIR_COUNTS_SQL),
    ("days_since_first", cq.days_since_first, cq.DAYS_SINCE_FIRST_SQL),
    ("top_posts_per_week", cq.top_posts_per_week, cq.TOP_POSTS_PER_WEEK_SQL),
    ("corpus_stats", cq.corpus_stats, cq.CORPUS_STATS_SQL),
    ("search_text", cq.search_text, cq.SEARCH_TEXT_SQL),
    ("author_posts", cq.author_posts, cq.AUTHOR_POSTS_SQL),
    ("corpus_with_titles", cq.corpus_with_titles, cq.CORPUS_WITH_TITLES_SQL),
    ("enrich_comments", cq.enrich_comments, cq.ENRICH_COMMENTS_SQL),
    ("coerce_landed_types", iq.coerce_landed_types, iq.COERCE_LANDED_TYPES_SQL),
    ("merge_post_versions", iq.merge_post_versions, iq.MERGE_POST_VERSIONS_SQL),
    ("week_term_counts", tq.week_term_counts, tq.WEEK_TERM_COUNTS_SQL),
    ("term_totals", tq.term_totals, tq.TERM_TOTALS_SQL),
    ("week_vocabulary", tq.week_vocabulary, tq.WEEK_VOCABULARY_SQL),
    ("frequent_terms", tq.frequent_terms, tq.FREQUENT_TERMS_SQL),
    ("dense_term_series", tq.dense_term_series, tq.DENSE_TERM_SERIES_SQL),
    ("doc_term_counts", tq.doc_term_counts, tq.DOC_TERM_COUNTS_SQL),
    ("thread_attribution", tq.thread_attribution, tq.THREAD_ATTRIBUTION_SQL),
    ("burst_term_hits", tq.burst_term_hits, tq.BURST_TERM_HITS_SQL),
    ("term_peak_week", sq.term_peak_week, sq.TERM_PEAK_WEEK_SQL),
    ("term_share", sq.term_share, sq.TERM_SHARE_SQL),
    ("sustained_runs", sq.sustained_runs, sq.SUSTAINED_RUNS_SQL),
    ("top_threads_for_term", sq.top_threads_for_term, sq.TOP_THREADS_FOR_TERM_SQL),
]

TABLES = ("comments", "submissions", "stop_words", "landed_rows", "dump_lines", "field_defaults", "lemmas",
          "watchlist")


def _text(v):
    if v is None:
        return None
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            col = out[c]
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = col.astype("datetime64[us]").astype(str)
        else:
            out[c] = out[c].astype(object).where(out[c].notna(), None).map(_text)
    return out.sort_values(list(out.columns), na_position="first").reset_index(drop=True)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_duckdb(spark, data_root, folder_name, name, query, sql):
    folder = f"{data_root}/{folder_name}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.execute(sql).df()
    got = query(spark, folder).toPandas()
    assert list(got.columns) == list(want.columns)
    pd.testing.assert_frame_equal(_normal(got), _normal(want), check_dtype=False)
