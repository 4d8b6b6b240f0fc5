"""Estimates against exact answers and their stated error bounds."""

from __future__ import annotations

import bisect

from agora.plans import estimates
from tests.conftest import duck


def test_distinct_followers_within_bounds(spark, medium):
    got = {r.question_id: r.est_followers for r in estimates.approx_distinct_followers(spark, medium).collect()}
    exact = dict(
        duck(medium).execute(
            "SELECT question_id, count(DISTINCT user_id) FROM question_follows "
            "WHERE question_id IN (SELECT id FROM questions) GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    errors = [abs(got[q] - n) / n for q, n in exact.items() if n]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(got[q] == n for q, n in exact.items() if n <= 100)


def test_heavy_followed_questions_within_bounds(spark, medium):
    got = {r.question_id: r.est_follows for r in estimates.approx_heavy_followed_questions(spark, medium).collect()}
    con = duck(medium)
    total = con.execute("SELECT count(DISTINCT id) FROM question_follows").fetchall()[0][0]
    exact = dict(
        con.execute(
            "SELECT question_id, count(DISTINCT id) FROM question_follows GROUP BY 1"
        ).fetchall()
    )
    must = {q for q, n in exact.items() if n >= 0.01 * total}
    assert must <= set(got)
    assert all(exact[q] >= 0.009 * total for q in got)
    assert all(abs(got[q] - exact[q]) <= 0.001 * total for q in got)


def test_karma_quantiles_within_rank_bound(spark, medium):
    got = {r.quantile: r.value for r in estimates.approx_karma_quantiles(spark, medium).collect()}
    pop = sorted(
        v for (v,) in duck(medium).execute(
            """
            WITH l AS (SELECT DISTINCT id, question_id FROM question_likes WHERE like_status IS NOT NULL),
            lq AS (SELECT question_id, count(*) AS n FROM l GROUP BY 1),
            a AS (SELECT q.user_id, count(*) AS nq, coalesce(sum(lq.n), 0) AS nl
                  FROM questions q LEFT JOIN lq ON lq.question_id = q.id GROUP BY 1)
            SELECT a.nl::DOUBLE / a.nq FROM a WHERE a.user_id IN (SELECT id FROM users)
            """
        ).fetchall()
    )
    n = len(pop)
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        lo, hi = bisect.bisect_left(pop, v), bisect.bisect_right(pop, v)
        assert lo < hi, "value must be one of the population's values"
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_active_users_within_two_percent(spark, medium):
    got = estimates.approx_distinct_active_users(spark, medium).collect()[0].est_active_users
    exact = duck(medium).execute(
        """
        SELECT count(DISTINCT user_id) FROM (
          SELECT user_id FROM questions UNION ALL SELECT user_id FROM replies
          UNION ALL SELECT user_id FROM question_follows UNION ALL SELECT user_id FROM question_likes)
        """
    ).fetchall()[0][0]
    assert abs(got - exact) <= 0.02 * exact
