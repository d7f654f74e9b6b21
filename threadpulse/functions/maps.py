"""Sparse-count helpers on Spark maps (term id to count)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def counts_to_map(keys: Column, values: Column) -> Column:
    """Parallel arrays of ids and counts as a map."""
    return F.map_from_arrays(keys, values)


def term_count(counts: Column, term: Column) -> Column:
    """One term's count in a map of counts, 0 when absent."""
    return F.coalesce(F.try_element_at(counts, term), F.lit(0))


def add_counts(a: Column, b: Column) -> Column:
    """Key-wise sum of two count maps; a key missing on one side counts 0."""
    return F.map_zip_with(a, b, lambda _k, x, y: F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0)))
