import datetime as dt
import itertools
import os

from threadpulse.operators import landings
from threadpulse.sources.writers import read_daily, write_day
from threadpulse.streaming.landed import LANDED_SCHEMA, type_landed

FIELDS = {"comments": [], "submissions": []}


def at(day, hour=1):
    return dt.datetime(2022, 3, day, hour, tzinfo=dt.timezone.utc)


def landing(spark, day, landed_at, ids, post_type="comments", created=None):
    """A made-up landing of a few posts."""
    path = f"landing/{post_type}/year=2022/month=03/day={day:02d}/{post_type}.csv"
    stamp = str(int((created or at(day)).timestamp()))
    rows = [(hash((path, landed_at, i)) % 10 ** 12, path, landed_at, post_type, i, stamp, "None", None, None, "text", None, None, "3", None, "uni")
            for i in ids]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def published(spark, root, landed):
    paths = {kind: f"{root}/{kind}" for kind in FIELDS}
    posts = landings.read_published(spark, paths, type_landed(landed, FIELDS).schema)
    return sorted((r["day"], r["id"], r["landed_at"], r["author"]) for r in posts.collect())


def test_order_and_repetition_of_landings_change_nothing(spark, scratch):
    first, rerun = landing(spark, 1, at(2), "abc"), landing(spark, 1, at(2, 9), "bcd")
    late, other = landing(spark, 2, at(8), "xx"), landing(spark, 1, at(2), "s", "submissions")
    results = []
    for i, order in enumerate(itertools.islice(itertools.permutations([first, rerun, late, other]), 0, 24, 5)):
        for batch in [*order, order[0]]:
            landings.publish_landings(batch, f"{scratch}/{i}", FIELDS)
        results.append(published(spark, f"{scratch}/{i}", first))
    landings.publish_landings(first.union(rerun).union(late).union(other), f"{scratch}/all", FIELDS)
    results.append(published(spark, f"{scratch}/all", first))
    assert all(r == results[0] for r in results)
    assert [r[:2] for r in results[0]] == [(1, "b"), (1, "c"), (1, "d"), (1, "s"), (2, "x"), (2, "x")]


def test_only_days_that_landed_again_are_written(spark, scratch):
    landings.publish_landings(landing(spark, 1, at(2), "ab").union(landing(spark, 2, at(3), "cd")), scratch, FIELDS)
    kept = f"{scratch}/comments/year=2022/month=3/day=2"
    before = sorted(os.listdir(kept))
    landings.publish_landings(landing(spark, 1, at(5), "a"), scratch, FIELDS)
    assert sorted(os.listdir(kept)) == before
    assert spark.read.parquet(f"{scratch}/comments").count() == 3


def test_audit_finds_missing_rerun_shrunken_and_misplaced_days(spark):
    landed = landing(spark, 1, at(2), "abc").union(landing(spark, 1, at(2, 9), "bcd")).union(landing(spark, 3, at(4), "ee", created=at(2, 23)))
    got = {(r["post_type"], r["day"].day): tuple(r)[2:] for r in landings.audit_landings(landed).collect()}
    stamp = lambda t: t.replace(tzinfo=None)
    assert got[("comments", 1)] == (2, stamp(at(2, 9)), 3, 1, 0)
    assert got[("comments", 2)] == got[("submissions", 3)] == (0, None, 0, 0, 0)
    assert got[("comments", 3)] == (1, stamp(at(4)), 2, 0, 2) and len(got) == 6
    assert landings.audit_landings(landed.limit(0)).count() == 0


def test_an_empty_rerun_empties_its_day_only(spark, scratch):
    posts = spark.createDataFrame([("a", 2022, 3, 1)], "id string, year int, month int, day int")
    write_day(posts, scratch, "comments", dt.date(2022, 3, 1))
    write_day(posts, scratch, "comments", dt.date(2022, 3, 2))
    write_day(posts.limit(0), scratch, "comments", dt.date(2022, 3, 1))
    assert [r["day"] for r in read_daily(spark, scratch, "comments").collect()] == [2]
