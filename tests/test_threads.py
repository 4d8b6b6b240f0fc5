"""Reply trees against a plain Python walk of the same parent links.

The replies are made up for the test: a deep chain, a cycle with a tail and
a subtree hanging off it, a self-loop, a missing parent, a parent on
another question, and a wide fan-out.
"""

from __future__ import annotations

import pytest

from agora.operators import threads as TH
from agora.schema import REPLIES


def made_up_replies() -> list[tuple]:
    rows = []
    # A chain 0 <- 1 <- ... <- 299 on question 1 (deeper than any doubling step count).
    rows.append((1000, 1, None, 1, "root"))
    for i in range(1, 300):
        rows.append((1000 + i, 1, 1000 + i - 1, i % 7, f"c{i}"))
    # Fan-out: 50 direct answers to 1000, on question 2 (parent on another question).
    rows += [(2000 + i, 2, 1000, 3, "fan") for i in range(50)]
    # A cycle 3000 -> 3001 -> 3002 -> 3000, a tail 3003 -> 3004 -> 3000, and 3005 -> 3003.
    rows += [(3000, 3, 3002, 1, "a"), (3001, 3, 3000, 1, "b"), (3002, 3, 3001, 1, "c")]
    rows += [(3004, 3, 3000, 2, "t1"), (3003, 3, 3004, 2, "t2"), (3005, 3, 3003, 2, "t3")]
    # A self-loop and a missing parent with a child.
    rows += [(4000, 4, 4000, 5, "self"), (5000, 5, 999999, 6, "lost"), (5001, 5, 5000, 6, "below lost")]
    # A small question tree with a parent on another question.
    rows += [(6000, 6, None, 1, "top"), (6002, 6, 6000, 2, "x"), (6001, 6, 6000, 3, "y"), (6003, 6, 6001, 4, "z"),
             (6004, 6, 1000, 5, "other question parent")]
    return rows


def walk(rows):
    parent = {r[0]: r[2] for r in rows}
    out = {}
    for rid in parent:
        seen, cur, dist, path = {rid}, rid, 0, []
        while True:
            p = parent[cur]
            if p is None:
                out[rid] = ("root", cur, dist, None, path)
                break
            if p not in parent:
                out[rid] = ("missing_parent", None, None, p, path)
                break
            if p in seen:
                out[rid] = ("cycle", None, None, None, path)
                break
            seen.add(p)
            dist += 1
            path.append((p, dist))
            cur = p
    return out


@pytest.fixture(scope="module")
def replies(spark):
    return spark.createDataFrame(made_up_replies(), REPLIES.struct())


def test_depth_and_broken(replies):
    truth = walk(made_up_replies())
    got = {r.id: (r.root_id, r.depth, r.broken) for r in TH.thread_depth(replies).collect()}
    want = {k: (v[1], v[2], v[0] != "root") for k, v in truth.items()}
    assert got == want
    broken = {r.id: (r.problem, r.missing_parent_id) for r in TH.broken_chains(replies).collect()}
    assert broken == {k: (v[0], v[3]) for k, v in truth.items() if v[0] != "root"}


def test_ancestors(replies):
    truth = walk(made_up_replies())
    want = sorted((k, a, d) for k, v in truth.items() for a, d in v[4])
    got = sorted(tuple(r) for r in TH.ancestors(replies).collect())
    assert got == want


def test_descendant_counts(replies):
    rows = made_up_replies()
    truth = walk(rows)
    desc = {r[0]: 0 for r in rows}
    for k, v in truth.items():
        for a, _ in v[4]:
            desc[a] += 1
    children = {r[0]: 0 for r in rows}
    for r in rows:
        if r[2] in children:
            children[r[2]] += 1
    got = {r.id: (r.num_children, r.num_descendants) for r in TH.descendant_counts(replies).collect()}
    assert got == {k: (children[k], desc[k]) for k in desc}


def test_thread_order_depth_first(replies):
    got = sorted((r.position, r.id, r.depth) for r in TH.thread_order(replies, 6).collect())
    # 6004's parent is on another question, so it is top-level here.
    assert got == [(1, 6000, 0), (2, 6001, 1), (3, 6003, 2), (4, 6002, 1), (5, 6004, 0)]


def test_thread_order_puts_cycles_last(replies):
    got = sorted((r.position, r.id, r.depth) for r in TH.thread_order(replies, 3).collect())
    assert got == [(1, 3000, None), (2, 3001, None), (3, 3002, None), (4, 3003, None), (5, 3004, None), (6, 3005, None)]


def test_thread_order_long_chain(replies):
    got = sorted((r.position, r.id, r.depth) for r in TH.thread_order(replies, 1).collect())
    assert got == [(i + 1, 1000 + i, i) for i in range(300)]


def test_members_of_a_long_cycle_count_all_others_and_what_hangs_below(spark):
    # Replies 1 to 60 in a ring, 61 to 63 in a chain below reply 7, and 70 its own parent.
    rows = [(i, i % 60 + 1) for i in range(1, 61)] + [(61, 7), (62, 61), (63, 62), (70, 70)]
    replies = spark.createDataFrame(rows, "id long, parent_id long")
    got = {r["id"]: r["num_descendants"] for r in TH.descendant_counts(replies).collect()}
    assert got == {i: 62 for i in range(1, 61)} | {61: 2, 62: 1, 63: 0, 70: 0}
