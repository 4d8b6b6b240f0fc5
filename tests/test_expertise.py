"""Expertise scores against solving the equations directly."""

import numpy as np

from agora.operators.expertise import expertise_scores
from agora.schema import QUESTIONS, REPLIES, USERS
from agora.sources.store import Forum


def _solved(users: list, questions: list, replies: list) -> dict[int, float]:
    place = {u[0]: i for i, u in enumerate(users)}
    n = len(users)
    asked, wrote = {q[0]: q[3] for q in questions}, {r[0]: r[3] for r in replies}
    answers = np.zeros((n, n))
    for _, question, parent, user, _ in replies:
        author = asked.get(question) if parent is None else wrote.get(parent)
        if author in place and user in place and author != user:
            answers[place[user], place[author]] += 1
    totals = answers.sum(0)
    passed = np.where(totals > 0, answers / np.maximum(totals, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    return {u: scores[i] for u, i in place.items()}


def _check(spark, users, questions, replies):
    frames = [spark.createDataFrame(rows, t.struct()) for rows, t in ((users, USERS), (questions, QUESTIONS), (replies, REPLIES))]
    got = dict(expertise_scores(*frames).collect())
    want = _solved(users, questions, replies)
    assert got.keys() == want.keys()
    assert all(abs(got[u] - s) <= 1e-3 * s for u, s in want.items())
    assert abs(sum(got.values()) - 1) < 1e-9
    return got


def test_equals_the_direct_solution(spark, small):
    f = Forum.load(spark, small)
    _check(spark, *([tuple(r) for r in t.collect()] for t in (f.users, f.questions, f.replies)))


def test_two_users_who_only_answer_each_other(spark):
    users = [(i, "a", "b") for i in range(1, 6)]
    questions = [(1, "", "", 1), (2, "", "", 2), (3, "", "", 9)]
    replies = [(1, 1, None, 2, ""), (2, 2, None, 1, ""), (3, 3, None, 4, ""), (4, 1, None, 1, ""), (5, 7, 99, 5, "")]
    scores = _check(spark, users, questions, replies)
    assert scores[3] == scores[4] == scores[5] < scores[1]
    assert expertise_scores(*(spark.createDataFrame([], t.struct()) for t in (USERS, QUESTIONS, REPLIES))).count() == 0
