"""Streaming jobs: increments, late re-delivered copies and restarts.

The tests split real table rows into several arriving files, re-deliver
some rows in a later file, stop after the first increments and restart on
the same checkpoint; the final published result must equal the batch
answer."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from agora.operators import batches as B
from agora.operators import rankings as R
from agora.schema import QUESTION_FOLLOWS, QUESTION_LIKES, QUESTION_SUBMISSIONS, REPLIES, USER_CHANGES
from agora.sources import tables as S
from agora.sources.store import Forum, once_per_id, read_raw
from agora.streaming import jobs
from tests.conftest import rows_of


def increments(df, parts: int, redeliver_fraction: float = 0.0) -> list:
    """Split `df` into `parts` arriving pieces; a slice of the first piece is
    delivered again in the last one."""
    chunks = df.randomSplit([1.0] * parts, seed=7)
    if redeliver_fraction:
        chunks[-1] = chunks[-1].unionByName(chunks[0].sample(fraction=redeliver_fraction, seed=3))
    return chunks


def deliver(chunks, folder: str, first: int = 0) -> str:
    """Write each piece as one Parquet file directly under `folder`."""
    os.makedirs(folder, exist_ok=True)
    for i, c in enumerate(chunks, start=first):
        pq.write_table(c.toArrow(), f"{folder}/{i:04d}.parquet")
    return folder


def test_like_counts_with_late_copies_and_restart(spark, small, scratch):
    likes = read_raw(spark, small, QUESTION_LIKES)
    chunks = increments(likes, parts=4, redeliver_fraction=0.3)
    source, out = f"{scratch}/in", f"{scratch}/out"
    # The query stops after the first two files have arrived ...
    deliver(chunks[:2], source)
    jobs.run_to_end(jobs.like_counts(spark, source, out))
    # ... and restarts on the same checkpoint when the rest, with late copies, arrives.
    deliver(chunks[2:], source, first=2)
    jobs.run_to_end(jobs.like_counts(spark, source, out))
    got = rows_of(jobs.current_counts(spark, out, "like_counts"))
    want = rows_of(once_per_id(likes.select("id", "question_id")).groupBy("question_id").agg(F.count("*").alias("num_likes")))
    assert got == want


def test_follow_dedup_keeps_each_id_once(spark, small, scratch):
    follows = read_raw(spark, small, QUESTION_FOLLOWS)
    chunks = increments(follows, parts=3, redeliver_fraction=0.5)
    source = deliver(chunks[:1], f"{scratch}/in")
    jobs.run_to_end(jobs.follow_dedup(spark, source, f"{scratch}/out"))
    deliver(chunks[1:], source, first=1)
    jobs.run_to_end(jobs.follow_dedup(spark, source, f"{scratch}/out"))
    got = rows_of(spark.read.parquet(f"{scratch}/out/follows"))
    assert got == rows_of(once_per_id(follows))


def test_most_followed_stream_equals_batch(spark, small, scratch):
    f = Forum.load(spark, small)
    source = deliver(increments(f.follows, parts=3, redeliver_fraction=0.2), f"{scratch}/in")
    jobs.run_to_end(jobs.follow_counts(spark, source, f"{scratch}/out"))
    got = rows_of(jobs.most_followed(spark, f"{scratch}/out", f.questions, n=10))
    assert got == rows_of(R.most_followed_questions(f.questions, f.follows, 10))


def test_reply_counts_stream(spark, small, scratch):
    replies = read_raw(spark, small, REPLIES)
    source = deliver(increments(replies, parts=3), f"{scratch}/in")
    jobs.run_to_end(jobs.reply_counts(spark, source, f"{scratch}/out"))
    got = rows_of(jobs.current_counts(spark, f"{scratch}/out", "reply_counts"))
    want = replies.groupBy("question_id").agg(
        F.count("*").alias("num_replies"),
        F.sum(F.when(F.col("parent_id").isNull(), 1).otherwise(0)).cast("long").alias("num_top_level"),
        F.max("id").alias("last_reply_id"),
    )
    assert got == rows_of(want)


def test_user_changes_stream_equals_batch_upsert(spark, small, scratch):
    f = Forum.load(spark, small)
    chunks = increments(read_raw(spark, small, USER_CHANGES), parts=3)
    source = deliver(chunks[:1], f"{scratch}/in")
    jobs.run_to_end(jobs.stage_rows(spark, source, USER_CHANGES, f"{scratch}/out"))
    deliver(chunks[1:], source, first=1)  # the stream restarts where it stopped
    jobs.run_to_end(jobs.stage_rows(spark, source, USER_CHANGES, f"{scratch}/out", files_per_trigger=1))
    jobs.publish_user_changes(spark, f.users, f"{scratch}/out")
    got = rows_of(jobs.users_after_changes(spark, f.users, f"{scratch}/out"))
    assert got == rows_of(B.saved_users(f.users, f.user_changes))


def test_submissions_in_several_files_equal_the_batch_insert(spark, small, scratch):
    f = Forum.load(spark, small)
    source = deliver(increments(f.submissions, parts=3, redeliver_fraction=0.3), f"{scratch}/in")
    jobs.run_to_end(jobs.stage_rows(spark, source, QUESTION_SUBMISSIONS, f"{scratch}/out", files_per_trigger=1))
    jobs.publish_submissions(spark, f.questions, f.users, f"{scratch}/out")
    got = rows_of(S.read_latest(spark, f"{scratch}/out/questions_appended"))
    assert got == rows_of(B.inserted_questions(f.questions, f.users, f.submissions))


def test_an_increment_writes_only_changed_counts(spark, scratch):
    schema = QUESTION_LIKES.struct()
    for number, likes in enumerate([[(1, 1, None, 5), (2, 1, None, 6)], [(3, 2, None, 6), (1, 1, None, 5)]]):
        deliver([spark.createDataFrame(likes, schema)], f"{scratch}/in", first=number)
        jobs.run_to_end(jobs.like_counts(spark, f"{scratch}/in", f"{scratch}/out"))
    newest = S.read_latest(spark, f"{scratch}/out/like_counts")
    assert [(r.question_id, r.num_likes) for r in newest.collect()] == [(6, 2)]
    assert rows_of(jobs.current_counts(spark, f"{scratch}/out", "like_counts")) == [(5, 1), (6, 2)]
