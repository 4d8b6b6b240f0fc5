"""Streams that correct earlier results: reply depths and daily trends."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from agora.operators.threads import thread_depth
from agora.plans import streams
from agora.schema import EDGE_CHANGES, REPLIES
from agora.sources.store import read_raw
from agora.streaming import epochs as E
from agora.streaming import jobs, threads, trends
from tests.conftest import rows_of
from tests.test_streaming import deliver, increments


def test_depths_do_not_depend_on_the_order_of_arrival(spark, small, scratch, monkeypatch):
    monkeypatch.setattr(E, "CHANGES_PER_WHOLE", 2)
    replies = read_raw(spark, small, REPLIES)
    chunks = increments(replies.orderBy(F.xxhash64("id")), parts=4, redeliver_fraction=0.3)
    source, out = f"{scratch}/in", f"{scratch}/out"
    deliver(chunks[:3], source)
    jobs.run_to_end(threads.thread_depth(spark, source, out, files_per_trigger=1))
    deliver(chunks[3:], source, first=3)
    jobs.run_to_end(threads.thread_depth(spark, source, out, files_per_trigger=1))
    assert rows_of(threads.current_depths(spark, out)) == rows_of(thread_depth(replies))


def test_a_late_parent_corrects_only_the_replies_below_it(spark, scratch):
    def arrive(number, rows):
        deliver([spark.createDataFrame([(i, 1, p, 1, "") for i, p in rows], REPLIES.struct())], f"{scratch}/in", number)
        jobs.run_to_end(threads.thread_depth(spark, f"{scratch}/in", f"{scratch}/out"))
        changes = E.read_changes(spark, f"{scratch}/out/thread_depth", threads._SCHEMA)
        return sorted(r.id for r in changes.where(F.col(E.EPOCH) == number).collect())

    assert arrive(0, [(1, None), (2, 1), (5, 4), (6, 5), (8, 9), (20, 21)]) == [1, 2, 5, 6, 8, 20]
    assert arrive(1, [(4, 3), (9, 8), (1, None)]) == [4, 5, 6, 8, 9]
    assert arrive(2, [(3, 2), (7, 6)]) == [3, 4, 5, 6, 7]
    assert rows_of(threads.current_depths(spark, f"{scratch}/out")) == [
        (1, 1, 0, False), (2, 1, 1, False), (3, 1, 2, False), (4, 1, 3, False), (5, 1, 4, False), (6, 1, 5, False),
        (7, 1, 6, False), (8, None, None, True), (9, None, None, True), (20, None, None, True),
    ]


def test_trends_do_not_depend_on_the_files(spark, small, scratch):
    changes = read_raw(spark, small, EDGE_CHANGES).orderBy("batch_id", "change_id").collect()
    cut = [0, len(changes) // 3 + 1, len(changes) // 2, len(changes)]
    chunks = [spark.createDataFrame(changes[a:b], EDGE_CHANGES.struct()) for a, b in zip(cut, cut[1:])]
    source, out = f"{scratch}/in", f"{scratch}/out"
    for number, chunk in enumerate(chunks):
        deliver([chunk], source, first=number)
        jobs.run_to_end(trends.daily_question_trends(spark, source, out))
    assert rows_of(trends.current_trends(spark, out)) == rows_of(streams.stream_daily_question_trends(spark, small))


def test_late_rows_go_to_their_own_table(spark, scratch):
    now = datetime(2024, 5, 10, 12)
    hours = [(1, 0), (1, -90), (2, -48), (2, -49), (2, 5), (3, -43), (3, -44)]
    rows = [(i, batch, "follow", None, 1, 7, None, now + timedelta(hours=h)) for i, (batch, h) in enumerate(hours)]
    deliver([spark.createDataFrame(rows, EDGE_CHANGES.struct())], f"{scratch}/in")
    jobs.run_to_end(trends.daily_question_trends(spark, f"{scratch}/in", f"{scratch}/out"))
    assert sorted(r.change_id for r in trends.late_changes(spark, f"{scratch}/out").collect()) == [3, 6]
    assert trends.current_trends(spark, f"{scratch}/out").agg(F.sum("num_follows")).first()[0] == 5
