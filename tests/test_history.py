import datetime as dt
import json
import random

from threadpulse.operators import history
from threadpulse.sources.schema import Field
from threadpulse.streaming.landed import LANDED_SCHEMA

FIELDS = [Field("id", "string", None), Field("created_utc", "bigint", 0), Field("retrieved_on", "bigint", 99), Field("author", "string", None),
          Field("body", "string", None), Field("score", "bigint", 1)]


def test_every_post_keeps_the_row_captured_last(spark):
    # Made-up captures of few posts, so that sources and times collide.
    rng = random.Random(2)
    lines, landed, best = [], [], {}

    def offer(own, captured, source, number, body):
        rank = (captured is not None, captured or 0, source, number)
        if own and (own not in best or rank > best[own][0]):
            best[own] = rank, (source, captured, body)

    for n in range(300):
        own, captured = rng.choice(["", None, *"abcdefghijkl"]), rng.choice([None, 5, 7, 9])
        record = {"id": own, "body": f"archive {n}", "title": "no field of comments"} | ({"retrieved_on": str(captured)} if captured else {})
        lines.append((f"dump/comments_{n % 3}.jsonl.zst", n, json.dumps(record)))
        offer(own, captured, "archive", n, f"archive {n}")
    lines += [("dump/comments_1.jsonl.zst", 900, '{"id": "cut'), ("dump/submissions_1.jsonl.zst", 901, '{"id": "other"}')]
    for n, (file, second) in enumerate([(f, s) for f in "xyz" for s in (5, 9) for _ in range(5)]):
        own, body = rng.choice("abcmn"), f"landing {n}"
        at = dt.datetime.fromtimestamp(second, dt.timezone.utc)
        landed.append((n, file, at, "comments", own, "3", "ann", None, None, body, None, None, "2", None, None))
        if second == 9:  # earlier landings of a file are replaced as a whole
            offer(own, second, "landing", n, body)
    archive = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    sources = [history.archived_posts(archive, FIELDS, "comments"),
               history.landed_posts(spark.createDataFrame(landed, LANDED_SCHEMA), FIELDS, "comments")]
    want = {own: row for own, (_, row) in best.items()}
    for loaded in (sources, [*reversed(sources), sources[0]]):
        rows = history.current_posts(loaded, "comments").collect()
        assert len(rows) == len(want) and {r["id"]: (r["source"], r["captured"], r["body"]) for r in rows} == want
        assert all(r["title"] is None for r in rows)
