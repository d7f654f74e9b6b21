"""Conversations inside threads: reply trees of any depth and width.

A comment that answers a known comment hangs below it; any other comment starts a
conversation.  Roots, depths and subtree sizes come from pointer doubling: after k
rounds every comment knows its ancestor 2^k steps up, so a chain of a million replies
takes 20 rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.operators.common import stored

# The capture with the greatest values in this order is a comment's current one.
CURRENT = ["retrieved_on", "score", "body", "link_id", "created_utc", "author", "edited", "parent_id"]


def comment_parents(comments: DataFrame) -> DataFrame:
    """(id, thread_id, parent) of each comment's current capture; parent is null where no known comment is answered."""
    current = comments.filter("id is not null").groupBy("id").agg(F.max(F.struct(*CURRENT)).alias("c")).select(
        "id", F.substr("c.link_id", F.lit(4)).alias("thread_id"),
        F.when(F.startswith("c.parent_id", F.lit("t1_")), F.substr("c.parent_id", F.lit(4))).alias("parent"))
    current = stored(current, "current-comments")
    known = current.select(F.col("id").alias("parent"), F.lit(True).alias("known"))
    # Comments that answer none stay out of the join, where they would share one key.
    answers = current.filter("parent is not null").join(known, "parent", "left").select(
        "id", "thread_id", F.when(F.col("known"), F.col("parent")).alias("parent"))
    return answers.unionByName(current.filter("parent is null"))


def reply_trees(comments: DataFrame) -> DataFrame:
    """(id, thread_id, root, depth, replies), one row per comment id.

    ``root`` starts the comment's conversation, ``depth`` counts the replies from there
    down to it and ``replies`` the comments below it.  All three are null where parents
    lead into a circle.  Rows without an id are left out.
    """
    # up: the ancestor ``hops`` steps above; below: comments in fewer than ``span`` steps below, itself included.
    nodes = stored(comment_parents(comments).select(
        "id", "thread_id", F.coalesce("parent", "id").alias("up"), F.col("parent").isNotNull().cast("long").alias("hops"),
        F.lit(1).cast("long").alias("below")), "replies")
    span = 1
    while True:
        climbing = nodes.filter(F.col("hops") == span)
        above = nodes.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("hops").alias("more"))
        moved = stored(climbing.join(above, "up").select("id", "thread_id", "up", "next", "hops", "more", "below"), "climbing")
        # Some comment lies exactly ``span`` below a root, unless all that still climb are caught in circles.
        if moved.filter("more = 0").isEmpty():
            break
        gained = moved.groupBy(F.col("up").alias("id")).agg(F.sum("below").alias("gained"))
        placed = nodes.filter(F.col("hops") < span).unionByName(moved.select(
            "id", "thread_id", F.col("next").alias("up"), (F.col("hops") + F.col("more")).alias("hops"), "below"))
        nodes = stored(placed.join(gained, "id", "left").select(
            "id", "thread_id", "up", "hops", (F.col("below") + F.coalesce("gained", F.lit(0))).alias("below")), "replies")
        span *= 2
    ends = F.col("hops") < span
    return nodes.select("id", "thread_id", F.when(ends, F.col("up")).alias("root"), F.when(ends, F.col("hops").cast("int")).alias("depth"),
                        F.when(ends, F.col("below") - 1).alias("replies"))
