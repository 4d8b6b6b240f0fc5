"""Golden values on a small hand-made forum with the awkward cases: a shared
name, an apostrophe, an idle user, repeated and orphan edges, ranking ties,
all three like statuses and a three-level reply tree. The names and texts are
made up for the test."""

from __future__ import annotations

import pytest

from agora.operators import batches as B
from agora.operators import lookups as L
from agora.operators import metrics as M
from agora.operators import quality as Q
from agora.operators import rankings as R
from agora.operators import relations as J
from agora.plans import tables as TP
from agora.sources.store import Forum, SchemaMismatch, read_raw
from tests.conftest import write_tables

USERS = [(1, "Ada", "Lin"), (2, "Bo", "O'Neil"), (3, "Ada", "Lin"), (4, "Cy", "Park")]
QUESTIONS = [(1, "t1", "b1", 1), (2, "t2", "b2", 1), (3, "t3", "b3", 1), (4, "t4", "b4", 2), (5, "t5", "b5", 3)]
FOLLOWS = [(1, 1, 1), (2, 2, 1), (3, 2, 1), (4, 3, 2), (5, 1, 4), (6, 1, 99), (7, 2, 99), (7, 2, 99)]
REPLIES = [(1, 1, None, 2, "r1"), (2, 1, 1, 1, "r2"), (3, 1, 1, 3, "r3"), (4, 1, 2, 2, "r4"), (5, 4, None, 1, "r5")]
LIKES = [(1, 2, "TRUE", 1), (2, 3, " true", 1), (3, 1, "f", 1), (4, 2, None, 2), (5, 2, "1", 4), (6, 2, "T", 4), (6, 2, "T", 4)]
CHANGES = [
    (10, 1, None, "Dee", "Ray"),
    (11, 1, 2, "Bo", "O'Neill"),
    (12, 2, None, "Eve", "Stone"),
    (13, 3, 99, "No", "Body"),
    (14, 4, None, None, "Nameless"),
    (15, 5, 3, "X", "Y"),
    (16, 5, 3, "Z", "W"),
]
SUBMISSIONS = [
    (1, 1, "new", "text", "Ada", "Lin"),
    (2, 2, "other", "text", "ada", "Lin"),
    (3, 2, "third", "text", "Cy", "Park"),
]


@pytest.fixture(scope="module")
def forum_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("forum"))
    return write_tables(
        spark,
        folder,
        {
            "users": USERS, "questions": QUESTIONS, "question_follows": FOLLOWS, "replies": REPLIES,
            "question_likes": LIKES, "user_changes": CHANGES, "question_submissions": SUBMISSIONS,
        },
    )


@pytest.fixture(scope="module")
def forum(spark, forum_dir):
    return Forum.load(spark, forum_dir)


def ids(df, col="id"):
    return sorted(r[col] for r in df.collect())


def test_lookups(forum):
    assert ids(L.find_by_id(forum.users, 99)) == []
    assert ids(L.where_equals(forum.users, {"lname": "O'Neil"})) == [2]
    assert ids(L.users_by_name(forum.users, "Ada Lin")) == [1, 3]
    assert ids(L.users_by_name(forum.users, "ada Lin")) == []
    assert ids(L.replies_by_question(forum.replies, 1)) == [1, 2, 3, 4]


def test_edges_keep_repeats_and_drop_orphans(forum):
    assert ids(J.followers_for_question(forum.follows, forum.users, 1)) == [1, 2, 2]
    assert ids(J.followed_questions_for_user(forum.follows, forum.questions, 1)) == [1, 4]
    assert ids(J.likers_for_question(forum.likes, forum.users, 1)) == [1, 2, 3]
    assert ids(J.liked_questions_for_user(forum.likes, forum.questions, 2)) == [1, 2, 4, 4]


def test_reply_steps(forum):
    parent = sorted((r.source_id, r.id) for r in J.reply_parent(forum.replies).collect())
    children = sorted((r.source_id, r.id) for r in J.reply_children(forum.replies).collect())
    assert parent == [(2, 1), (3, 1), (4, 2)]
    assert children == [(1, 2), (1, 3), (2, 4)]


def test_counts_and_karma(forum):
    assert [r.num_likes for r in M.num_likes_for_question(forum.likes, 99).collect()] == [0]
    assert sorted(tuple(r) for r in M.question_num_likes(forum.questions, forum.likes).collect()) == [
        (1, 3), (2, 1), (3, 0), (4, 2), (5, 0)
    ]
    karma = sorted(tuple(r) for r in M.user_average_karma(forum.users, forum.questions, forum.likes).collect())
    assert karma == [(1, 1.0), (2, 2.0), (3, 0.0), (4, None)]
    groups = M.user_karma_groups(forum.users, forum.questions, forum.likes).collect()
    key = lambda r: (r[0], -1 if r[1] is None else r[1])
    assert sorted((tuple(r) for r in groups), key=key) == [
        (1, None, 0.0), (1, 1, 1.0), (1, 2, 0.0), (2, 4, 1.0), (3, None, 0.0)
    ]


def test_rankings(forum):
    t1 = [(r.id, r.num_follows) for r in R.most_followed_questions(forum.questions, forum.follows, 2).collect()]
    assert t1 == [(1, 3), (2, 1)]
    t2 = [(r.id, r.num_likes) for r in R.most_liked_questions(forum.questions, forum.likes, 10).collect()]
    assert t2 == [(1, 3), (4, 2), (2, 1)]
    t3 = [(r.id, r.liker_id, r.num_likes) for r in R.most_active_likers(forum.questions, forum.likes, 2).collect()]
    assert t3 == [(1, 2, 4), (1, 1, 1)]
    unlimited = R.most_followed_questions(forum.questions, forum.follows, -1).collect()
    assert [r.rank for r in unlimited] == [1, 2, 3]


def test_constraint_report(forum):
    tables = {n: forum.table(n) for n in ("users", "questions", "question_follows", "replies", "question_likes")}
    rows = Q.check_constraints(tables).collect()
    assert len(rows) == 27
    nonzero = sorted((r.table_name, r.rule, r.column_name, r.violations) for r in rows if r.violations)
    assert nonzero == [
        ("question_follows", "foreign_key", "question_id", 3),
        ("question_follows", "primary_key", "id", 2),
        ("question_likes", "primary_key", "id", 2),
    ]


def test_user_change_batches(forum):
    rejected = sorted(tuple(r) for r in B.change_rejections(forum.user_changes).collect())
    assert rejected == [(4, 1, True, False), (5, 2, False, True)]
    inserted = sorted(tuple(r) for r in B.inserted_users(forum.users, forum.user_changes).collect())
    assert inserted == [(10, 5, "Dee", "Ray"), (12, 6, "Eve", "Stone")]
    saved = sorted(tuple(r) for r in B.saved_users(forum.users, forum.user_changes).collect())
    assert saved == [
        (1, "Ada", "Lin"), (2, "Bo", "O'Neill"), (3, "Ada", "Lin"), (4, "Cy", "Park"),
        (5, "Dee", "Ray"), (6, "Eve", "Stone"),
    ]


def test_submissions(forum):
    new = [tuple(r) for r in B.inserted_questions(forum.questions, forum.users, forum.submissions).collect()]
    assert new == [(1, 6, "new", "text", 1)]
    rejected = sorted(tuple(r) for r in B.submission_rejections(forum.users, forum.submissions).collect())
    assert rejected == [(2, 2, False), (3, 2, True)]


def test_load_typed_reads_boolean_text(spark, forum_dir):
    rows = sorted(tuple(r) for r in TP.load_typed(spark, forum_dir).collect())
    assert [r[2] for r in rows] == [True, True, False, None, True, True]


def test_unreadable_boolean_fails(spark, scratch):
    # Made-up rows: one like_status that is not boolean text.
    write_tables(spark, scratch, {
        "users": USERS, "questions": QUESTIONS, "question_follows": FOLLOWS, "replies": REPLIES,
        "question_likes": [(1, 1, "yes", 1)],
    })
    with pytest.raises(Exception, match="not boolean text"):
        TP.load_typed(spark, scratch).collect()


def test_mistyped_column_fails(spark, scratch):
    spark.createDataFrame([(1, "a", 5)], "id bigint, fname string, lname int").write.parquet(f"{scratch}/users.parquet")
    with pytest.raises(SchemaMismatch):
        read_raw(spark, scratch, "users")


def test_create_tables_rerun_replaces(spark, forum_dir, scratch):
    first = sorted(tuple(r) for r in TP.create_tables(spark, forum_dir, scratch).collect())
    second = sorted(tuple(r) for r in TP.create_tables(spark, forum_dir, scratch).collect())
    assert first == second
    assert ("question_likes", "like_status", 3, "boolean", 6) in first
    assert ("question_follows", "id", 1, "bigint", 7) in first


def test_writer_refuses_its_own_input(spark, forum_dir):
    with pytest.raises(ValueError):
        TP.create_tables(spark, forum_dir, forum_dir + "/out")


def test_generic_save_on_questions(spark, forum):
    # Made-up changes: two new questions and an update of question 2.
    changes = spark.createDataFrame(
        [(None, "new a", "x", 4, 2), (None, "new b", "y", 1, 1), (2, "t2 edited", "b2", 1, 3), (77, "ghost", "z", 1, 4)],
        "id bigint, title string, body string, user_id bigint, seq bigint",
    )
    saved = B.save(forum.questions, changes, order=["seq"])
    got = sorted(tuple(r) for r in saved.collect())
    assert got == [
        (1, "t1", "b1", 1), (2, "t2 edited", "b2", 1), (3, "t3", "b3", 1), (4, "t4", "b4", 2), (5, "t5", "b5", 3),
        (6, "new b", "y", 1), (7, "new a", "x", 4),
    ]


def test_generic_update_refuses_repeated_ids(spark, forum):
    changes = spark.createDataFrame([(1, "a", "b", 1), (1, "c", "d", 1)], "id bigint, title string, body string, user_id bigint")
    with pytest.raises(B.DuplicateKey):
        B.replace_by_id(forum.questions, changes)


def test_ingest_quarantines_bad_rows(spark, scratch, tmp_path_factory):
    # Made-up raw export: id 5 carries two different rows, one row has no id,
    # one question has no title, and user 4's row arrives twice as an exact copy.
    raw = str(tmp_path_factory.mktemp("raw"))
    users = USERS + [(5, "Eve", "A"), (5, "Eve", "B"), (None, "No", "Id"), (4, "Cy", "Park")]
    questions = QUESTIONS + [(6, None, "b6", 1)]
    write_tables(spark, raw, {
        "users": users, "questions": questions, "question_follows": FOLLOWS, "replies": REPLIES,
        "question_likes": LIKES,
    })
    report = {r.table_name: tuple(r)[1:] for r in TP.ingest_forum_snapshot(spark, raw, scratch).collect()}
    assert report["users"] == (8, 4, 3, 0)
    assert report["questions"] == (6, 5, 1, 0)
    assert report["question_follows"] == (8, 7, 0, 2)
    from agora.sources import tables as S

    reasons = sorted(r.reason for r in S.read_latest(spark, f"{scratch}/quarantine/users").collect())
    assert reasons == ["conflicting_copies", "conflicting_copies", "null_id"]
