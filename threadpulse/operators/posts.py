"""Post records: schema conformance, type coercion, version merging, daily extraction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions.time import parse_utc_text, to_time, year_start_epoch
from threadpulse.sources.schema import Field

NULL_MARKER = "None"


def conform(df: DataFrame, fields: list[Field], fill_on: str = "absent, null or NaN") -> DataFrame:
    """Project onto the ordered field list, typed, filling defaults.

    fill_on 'absent, null or NaN' fills missing fields, nulls and NaNs;
    'absent' fills only fields missing from the input.  Other input columns are
    dropped; present values are not altered.
    """
    if fill_on not in ("absent, null or NaN", "absent or null", "absent"):
        raise ValueError(f"unknown fill_on {fill_on!r}")
    present = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for f in fields:
        if f.name.lower() in present:
            c = F.col(present[f.name.lower()]).cast(f.spark_type)
            if fill_on != "absent":
                if f.spark_type == "double" and fill_on == "absent, null or NaN":
                    c = F.when(~F.isnan(c), c)
                c = F.coalesce(c, f.default_col())
        else:
            c = f.default_col()
        cols.append(c.alias(f.name))
    return df.select(*cols)


def integer_or(text: Column, default: Column) -> Column:
    """Integer text (optional sign, spaces ignored) as bigint, else ``default``."""
    t = F.trim(text)
    return F.coalesce(F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint")), default)


def none_to_null(text: Column) -> Column:
    return F.when(text != F.lit(NULL_MARKER), text)


def coerce_landed(landed: DataFrame) -> DataFrame:
    """Typed landed rows: unreadable or missing counts become 0, 'None' text becomes null."""
    created_utc = parse_utc_text(F.col("created_utc"))
    return landed.select(
        "row_id", "post_type", "id", created_utc.alias("created_utc"), to_time(created_utc).alias("created"),
        none_to_null(F.col("author")).alias("author"), none_to_null(F.col("body")).alias("body"),
        integer_or(F.col("score"), F.lit(0)).alias("score"),
        integer_or(F.col("num_comments"), F.lit(0)).alias("num_comments"),
    )


def merge_versions(posts: DataFrame, columns: list[str] | None = None, key: str = "id") -> DataFrame:
    """One current row per id: largest retrieved_on, then score, then body (nulls lowest)."""
    text_col = "body" if "body" in posts.columns else "title"
    order = [F.col("retrieved_on").desc_nulls_last(), F.col("score").desc_nulls_last(),
             F.col(text_col).desc_nulls_last()]
    # Captures still tied differ only in other fields; prefer filled values so the choice is deterministic.
    order += [F.col(c).desc_nulls_last() for c in (columns or posts.columns)
              if c not in (key, "retrieved_on", "score", text_col)]
    w = Window.partitionBy(key).orderBy(*order)
    current = posts.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")
    return current.select(*(columns or posts.columns))


def id_bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def merge_into(stored_path: str | None, new_rows: DataFrame, out_path: str, buckets: int = 64,
               key: str = "id") -> DataFrame:
    """Upsert ``new_rows`` into a stored table partitioned by a hash bucket of the id.

    Only buckets that receive new ids are read, merged and rewritten (dynamic
    partition overwrite); the rest of the table is left untouched.  Merging is
    the same rule as :func:`merge_versions`, so merging batch by batch equals
    merging their union.  When ``stored_path`` is None the table is created.
    """
    spark = new_rows.sparkSession
    staged = new_rows.withColumn("id_bucket", id_bucket(F.col(key), buckets))
    if stored_path is not None:
        stored = spark.read.parquet(stored_path)
        touched = staged.select("id_bucket").distinct()
        old = stored.join(F.broadcast(touched), "id_bucket", "left_semi")
        cols = [c for c in staged.columns]
        merged = merge_versions(old.select(*cols).unionByName(staged), cols, key)
    else:
        merged = merge_versions(staged, staged.columns, key)
    # Materialise before writing, so reading and overwriting the same table is safe.
    merged = merged.checkpoint(eager=True)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        merged.write.mode("overwrite").partitionBy("id_bucket").parquet(out_path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return spark.read.parquet(out_path).drop("id_bucket")


def day_bounds(as_of: dt.date, days_back: int = 1) -> tuple[int, int, dt.date]:
    """Epoch bounds [start, end) of the UTC day ``days_back`` days before ``as_of``."""
    day = as_of - dt.timedelta(days=days_back)
    start = year_start_epoch(1970) + (day - dt.date(1970, 1, 1)).days * 86400
    return start, start + 86400, day


def extract_day(posts: DataFrame, fields: list[Field], communities: list[str], as_of: dt.date,
                days_back: int = 1) -> DataFrame:
    """One UTC day of posts of the given communities, in schema field order with defaults."""
    start, end, day = day_bounds(as_of, days_back)
    kept = posts.filter(F.col("community").isin(list(communities)) & (F.col("created_utc") >= F.lit(start))
                        & (F.col("created_utc") < F.lit(end)))
    out = conform(kept, fields, "absent or null")
    return out.withColumn("year", F.lit(day.year)).withColumn("month", F.lit(day.month)).withColumn(
        "day", F.lit(day.day))
