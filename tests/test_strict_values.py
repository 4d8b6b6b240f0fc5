"""Unreadable like statuses fail a job wherever they stand; large ids keep their rows."""

import pytest

from agora.operators import quality
from agora.operators.threads import thread_order
from agora.plans.lookups import where_equals
from agora.plans.reports import check_constraints
from agora.plans.tables import create_tables, ingest_forum_snapshot, load_typed
from agora.sources import tables as S
from agora.sources.store import SchemaMismatch
from agora.sources.tables import complete_runs
from tests.conftest import write_tables

TABLES = {
    "users": [(1, "a", "b")], "questions": [(5, "t", "b", 1)], "question_follows": [(1, 1, 5)],
    "replies": [(1, 5, None, 1, "x")], "question_likes": [(1, 1, "true", 5), (2, 9, "yes", 5)],
}


def test_load_fails_before_any_column_is_read(spark, scratch):
    with pytest.raises(Exception, match="yes|boolean|BOOLEAN"):
        load_typed(spark, write_tables(spark, scratch, TABLES)).select("id")


def test_self_likes_fail_on_a_status_of_another_user(spark, scratch):
    folder = write_tables(spark, scratch, TABLES)
    read = lambda t: spark.read.parquet(f"{folder}/{t}.parquet")
    with pytest.raises(Exception, match="yes|boolean|BOOLEAN"):
        quality.self_liked_questions(read("questions"), read("question_likes")).collect()


def test_thread_order_keeps_replies_with_ids_beyond_doubles(spark):
    big = 2**53
    rows = [(big + 1, 5, None, 1, "a"), (big + 2, 5, big + 1, 1, "b"), (big + 3, 5, big + 2, 1, "c"), (big + 5, 5, None, 1, "d")]
    replies = spark.createDataFrame(rows, "id long, question_id long, parent_id long, user_id long, body string")
    assert {r["id"] for r in thread_order(replies, 5).collect()} == {r[0] for r in rows}


def test_nothing_is_stored_if_a_status_is_unreadable(spark, scratch):
    with pytest.raises(Exception, match="yes|boolean|BOOLEAN"):
        ingest_forum_snapshot(spark, write_tables(spark, f"{scratch}/in", TABLES), f"{scratch}/out")
    assert complete_runs(spark, f"{scratch}/out/clean/users") == []


def test_likes_are_found_by_a_true_status(spark, scratch):
    likes = {"question_likes": [(1, 1, "true", 5), (2, 9, "F", 5), (3, 9, " T", 5)]}
    found = where_equals(spark, write_tables(spark, scratch, TABLES | likes), "question_likes", {"like_status": True})
    assert {r["id"] for r in found.collect()} == {1, 3}


@pytest.mark.parametrize("rows, schema", [([(2, "c")], "id long, fname string"), ([("2", "c", "d")], "id string, fname string, lname string")])
def test_load_fails_if_one_part_file_differs(spark, scratch, rows, schema):
    good = {"question_likes": [(1, 1, "true", 5)], "users": [(1, "a", None)]}
    folder = write_tables(spark, scratch, TABLES | good)
    assert load_typed(spark, folder).count() == 1
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/users.parquet")
    with pytest.raises(SchemaMismatch):
        load_typed(spark, folder)


def test_a_store_is_seen_only_when_complete(spark, scratch, monkeypatch):
    folder = write_tables(spark, f"{scratch}/in", TABLES | {"question_likes": [(1, 1, "true", 5)]})
    create_tables(spark, folder, f"{scratch}/out")
    more = write_tables(spark, f"{scratch}/more", TABLES | {"question_likes": [(1, 1, "true", 5)], "users": [(1, "a", "b"), (2, "c", "d")]})
    write = S.write_run

    def stop(df, table_dir, run_id=None):
        if table_dir.endswith("/replies"):
            raise RuntimeError("stopped")
        return write(df, table_dir, run_id)

    monkeypatch.setattr(S, "write_run", stop)
    with pytest.raises(RuntimeError):
        create_tables(spark, more, f"{scratch}/out")
    monkeypatch.undo()
    assert S.read_store(spark, f"{scratch}/out")["users"].count() == 1
    create_tables(spark, more, f"{scratch}/out")
    assert S.read_store(spark, f"{scratch}/out")["users"].count() == 2


def test_constraint_report_scans_each_table_a_few_times(spark, small):
    plan = check_constraints(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") <= 12
