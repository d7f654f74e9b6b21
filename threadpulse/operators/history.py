"""One current post history from monthly archives and daily landings.

Both sources overlap in time and repeat posts.  Each post keeps the one row that was
captured last, whole, so sources may be loaded in any order and more than once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.operators.landings import latest_landings
from threadpulse.sources.dump import convert_lines
from threadpulse.sources.schema import Field
from threadpulse.streaming.landed import type_landed

CONTENT = {"created_utc": "bigint", "author": "string", "link_id": "string", "parent_id": "string", "body": "string", "title": "string",
           "selftext": "string", "score": "bigint", "num_comments": "bigint", "community": "string"}


def _content(fields: list[Field]) -> list[Column]:
    """The history's columns; null where the post type has no such field."""
    own = {f.name for f in fields}
    return [(F.col(name) if name in own else F.lit(None)).cast(kind).alias(name) for name, kind in CONTENT.items()]


def archived_posts(lines: DataFrame, fields: list[Field], post_type: str) -> DataFrame:
    """Posts of one type in archive lines; ``captured`` is the retrieval time that the line itself holds, not a default."""
    posts = convert_lines(lines, fields, post_type, {"captured": "retrieved_on"})
    return posts.select("id", "captured", F.lit("archive").alias("source"), F.col("line_no").alias("number"), *_content(fields))


def landed_posts(landed: DataFrame, fields: list[Field], post_type: str) -> DataFrame:
    """Posts of one type in the landings that count; ``captured`` is when they landed."""
    posts = type_landed(latest_landings(landed.filter(F.col("post_type") == post_type)), {post_type: fields})
    return posts.select("id", F.unix_seconds("landed_at").alias("captured"), F.lit("landing").alias("source"),
                        F.col("row_id").alias("number"), *_content(fields))


def current_posts(sources: list[DataFrame], post_type: str) -> DataFrame:
    """One row per post id: the one captured last, a landing before an archive line, then the one with the larger number.

    Rows without a capture time come last; rows with a null or empty id are left out.
    """
    rows = reduce(DataFrame.unionByName, sources).filter("id <> ''")
    # 'landing' is greater than 'archive'; null is the least of all.
    last = rows.groupBy("id").agg(F.max(F.struct("captured", "source", "number", *CONTENT)).alias("post"))
    return last.select(F.lit(post_type).alias("post_type"), "id", "post.source", "post.captured", *(f"post.{c}" for c in CONTENT))
