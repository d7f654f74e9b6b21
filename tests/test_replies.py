import random
from collections import defaultdict

from threadpulse.operators.replies import reply_trees

SCHEMA = ("id string, link_id string, parent_id string, created_utc long, retrieved_on long, author string, body string, "
          "score long, edited boolean")


def comment(own, parent, link="t3_th", retrieved_on=1):
    return (own, link, parent, 1, retrieved_on, "a", "text", 1, False)


def plain_trees(parents):
    """Follow every comment's parents one by one."""
    below, out = defaultdict(int), {}
    for own in parents:
        path, at = [own], own
        while parents.get(at) in parents and len(path) <= len(parents):
            at = parents[at]
            path.append(at)
        if len(path) > len(parents):
            out[own] = None
            continue
        out[own] = (at, len(path) - 1)
        for above in path[1:]:
            below[above] += 1
    return {k: (None, None, None) if v is None else (*v, below[k]) for k, v in out.items()}


def test_trees_equal_a_walk_from_every_comment(spark):
    rng = random.Random(3)
    parents = {f"c{i}": f"c{rng.randrange(i)}" if i and rng.random() < 0.9 else None for i in range(300)}
    parents |= {f"chain{i}": f"chain{i - 1}" if i else "gone" for i in range(70)}  # deeper than one doubling, unknown start
    parents |= {f"wide{i}": "c0" for i in range(500)}
    parents |= {"o1": "o2", "o2": "o3", "o3": "o1", "into": "o2", "self": "self"}
    rows = [comment(k, v and f"t1_{v}") for k, v in parents.items()]
    got = {r["id"]: (r["root"], r["depth"], r["replies"]) for r in reply_trees(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == plain_trees(parents)
    assert sum(n + 1 for _, depth, n in got.values() if depth == 0) == sum(root is not None for root, *_ in got.values())


def test_current_capture_names_parent_and_thread(spark):
    rows = [comment("a", "t3_th"), comment("b", "t1_a", retrieved_on=None), comment("b", "t3_other", "t3_other", 5),
            comment("c", None), comment("c", "t1_a"), comment("d", "t1_a", None), comment("d", "t1_a", None), comment(None, "t1_a")]
    got = {r["id"]: tuple(r)[1:] for r in reply_trees(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"a": ("th", "a", 0, 2), "b": ("other", "b", 0, 0), "c": ("th", "a", 1, 0), "d": (None, "a", 1, 0)}


def test_no_comments(spark):
    assert reply_trees(spark.createDataFrame([], SCHEMA)).count() == 0
