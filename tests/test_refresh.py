"""Refreshing the store: the report, all tables at once, and stops between any two writes."""

from datetime import datetime

import pytest

from agora.plans import batches, refresh
from agora.sources import tables as S
from tests.conftest import rows_of, write_tables

AT = datetime(2024, 5, 1)
TABLES = {
    "users": [(1, "Ada", "Ng"), (2, "Bo", "Li")],
    "questions": [(5, "t", "b", 1)],
    "question_follows": [(3, 1, 5), (3, 1, 5), (4, 2, 5)],
    "replies": [(1, 5, None, 2, "r")],
    "question_likes": [(7, 1, "t", 5), (8, 2, None, 5)],
    # Batch 2 is rejected for its missing name; user 9 doesn't exist.
    "user_changes": [(1, 1, None, "Cy", "Oz"), (2, 1, 2, "Bob", "Li"), (3, 2, 1, None, "x"), (4, 2, None, "a", "b"), (5, 3, 9, "a", "b")],
    # The first author is a user added by this refresh; nobody has the second name.
    "question_submissions": [(1, 1, "new", "b", "Cy", "Oz"), (2, 2, "t", "b", "No", "Body")],
    "edge_changes": [
        (1, 1, "follow", None, 1, 5, None, AT), (2, 1, "like", 8, 2, 6, "1", AT), (3, 1, "like", 8, 1, 6, None, AT),
        (4, 2, "like", None, 2, 5, "f", AT), (5, 2, "like", 99, 2, 5, "f", AT), (6, 2, "Follow", None, 2, 5, None, AT),
    ],
}
REPORT = [
    ("question_follows", 2, 1, 0, 0, 3), ("question_likes", 2, 1, 1, 0, 3), ("questions", 1, 1, 0, 1, 2),
    ("replies", 1, 0, 0, 0, 1), ("users", 2, 1, 1, 2, 3),
]
AFTER = {
    "users": [(1, "Ada", "Ng"), (2, "Bob", "Li"), (3, "Cy", "Oz")],
    "questions": [(5, "t", "b", 1), (6, "new", "b", 3)],
    "question_follows": [(3, 1, 5), (4, 2, 5), (5, 1, 5)],
    "replies": [(1, 5, None, 2, "r")],
    "question_likes": [(7, 1, "t", 5), (8, 1, None, 6), (9, 2, "f", 5)],
}


def _store(spark, root):
    return {name: rows_of(table) for name, table in S.read_store(spark, root).items()}


def test_report_and_stops_between_all_writes(spark, scratch, monkeypatch):
    folder, root = write_tables(spark, f"{scratch}/in", TABLES), f"{scratch}/out"
    write, writes = S.write_run, []

    def stop_before(last):
        def stopping(df, table_dir, run_id=None):
            if len(writes) == last:
                raise RuntimeError("stopped")
            writes.append(table_dir)
            return write(df, table_dir, run_id)

        return stopping

    stop = 0
    while True:
        writes.clear()
        monkeypatch.setattr(S, "write_run", stop_before(stop))
        try:
            report = refresh.refresh_store(spark, folder, root)
            break
        except RuntimeError:
            with pytest.raises(FileNotFoundError):
                S.read_store(spark, root)
        stop += 1
    assert stop >= 10 and writes[-1].endswith("/published")
    assert rows_of(report) == REPORT
    assert _store(spark, root) == AFTER
    monkeypatch.undo()
    again = rows_of(refresh.refresh_store(spark, folder, root))
    assert again == [(name, after, 0, 0, rejected and 0, after) for name, _, _, _, rejected, after in REPORT]
    assert _store(spark, root) == AFTER


def test_same_tables_as_the_single_jobs(spark, small, scratch):
    refresh.refresh_store(spark, small, scratch)
    store = S.read_store(spark, scratch)
    assert rows_of(store["users"]) == rows_of(batches.save_users(spark, small))
    edges = refresh.save_edge_changes(spark, small)
    likes = edges.where("table_name = 'question_likes'").select("id", "user_id", "like_status", "question_id")
    assert rows_of(store["question_likes"]) == rows_of(likes)


def test_edges_saved_once(spark, scratch):
    folder = write_tables(spark, f"{scratch}/in", TABLES)
    first = rows_of(refresh.save_edge_changes(spark, folder, f"{scratch}/out"))
    assert len(first) == 6
    assert rows_of(refresh.save_edge_changes(spark, folder, f"{scratch}/out")) == first
