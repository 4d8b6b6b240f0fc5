"""Structured Streaming jobs over arriving forum rows.

Sources are Parquet files arriving in a folder (or one file). Progress is
recorded in a checkpoint location, so a restarted query resumes after the
last committed micro-batch and counts no row twice:

* re-delivered rows (same id, however late) are dropped with stateful
  `dropDuplicates(["id"])`; the state keeps every id seen, partitioned by id
  across the cluster;
* append-only results go to the Parquet file sink, whose own commit log
  makes each micro-batch's files visible exactly once;
* pending writes (user changes, submitted questions) are only staged; a
  separate step applies them when a run has read all that has arrived;
* tables that change (counts) get the rows that each micro-batch changed, so
  an increment costs what it touches; readers merge them (see `epochs`), and
  a micro-batch repeated after a stop replaces what it wrote.

Each job function starts the query and returns it; `run_to_end` drives a
query over everything available and waits for it to stop.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agora.operators import batches as B
from agora.operators.ordering import top_n
from agora.schema import QUESTION_FOLLOWS, QUESTION_LIKES, QUESTION_SUBMISSIONS, REPLIES, USER_CHANGES, TableSpec
from agora.sources import tables as S
from agora.streaming import epochs as E

_COUNTS = {
    "like_counts": "question_id long, num_likes long",
    "follow_counts": "question_id long, num_follows long",
    "reply_counts": "question_id long, num_replies long, num_top_level long, last_reply_id long",
}

# Files read in one micro-batch; each batch publishes a result, so few large ones cost less.
FILES_PER_TRIGGER = 1000


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A folder streams every file that lands in it; a single file is
    addressed through a one-file glob, which the file source accepts."""
    if path.endswith("/") or not _is_file(spark, path):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, p = S._fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def read_stream(spark: SparkSession, path: str, table: TableSpec, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Rows of `table` arriving as Parquet files under `path`, declared schema."""
    return (
        spark.readStream.schema(table.struct())
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(stream_source_path(spark, path))
        .select(*table.column_names)
    )


def _counts_writer(output: str, table: str, schema: str):
    """foreachBatch function adding the counts that a micro-batch changed."""

    def write(batch: DataFrame, epoch: int) -> None:
        E.write_changes(batch, f"{output}/{table}", epoch, schema, E.latest("question_id"))

    return write


def current_counts(spark: SparkSession, output: str, table: str) -> DataFrame:
    """The counts of `like_counts`, `follow_counts` or `reply_counts` so far, one row per question."""
    return E.latest("question_id")(E.read_changes(spark, f"{output}/{table}", _COUNTS[table]))


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()


def start_batches(df: DataFrame, output: str, name: str, mode: str, writer, trigger_once: bool) -> StreamingQuery:
    """Start a query that hands every micro-batch to `writer`."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", f"{output}/_checkpoints/{name}")
    w = w.trigger(availableNow=True) if trigger_once else w.trigger(processingTime="10 seconds")
    return w.foreachBatch(writer).start()


def like_counts(spark: SparkSession, source: str, output: str, available_now: bool = True, files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
    """Running like-record counts per question_id; re-delivered rows count once.
    Every batch adds the changed counts to `<output>/like_counts`, which `current_counts` reads."""
    likes = read_stream(spark, source, QUESTION_LIKES, files_per_trigger).dropDuplicates(["id"])
    counts = likes.groupBy("question_id").agg(F.count(F.lit(1)).alias("num_likes"))
    return start_batches(counts, output, "like_counts", "update",
                         _counts_writer(output, "like_counts", _COUNTS["like_counts"]), available_now)


def follow_counts(spark: SparkSession, source: str, output: str, available_now: bool = True, files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
    """Running follow counts per question_id, kept in `<output>/follow_counts` like `like_counts`."""
    follows = read_stream(spark, source, QUESTION_FOLLOWS, files_per_trigger).dropDuplicates(["id"])
    counts = follows.groupBy("question_id").agg(F.count(F.lit(1)).alias("num_follows"))
    return start_batches(counts, output, "follow_counts", "update",
                         _counts_writer(output, "follow_counts", _COUNTS["follow_counts"]), available_now)


def most_followed(spark: SparkSession, output: str, questions: DataFrame, n: int = 10) -> DataFrame:
    """(rank, id, title, body, user_id, num_follows): the ranking by the counts so far."""
    counts = current_counts(spark, output, "follow_counts")
    existing = counts.join(questions.select(F.col("id").alias("__q")), F.col("question_id") == F.col("__q"), "left_semi")
    ranked = top_n(existing, [F.desc("num_follows"), F.asc("question_id")], n)
    return questions.join(ranked, questions["id"] == ranked["question_id"]).select(
        "rank", "id", "title", "body", "user_id", "num_follows"
    )


def reply_counts(spark: SparkSession, source: str, output: str, available_now: bool = True, files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
    """Running (question_id, num_replies, num_top_level, last_reply_id) over
    arriving replies; adds to `<output>/reply_counts` like `like_counts`."""
    replies = read_stream(spark, source, REPLIES, files_per_trigger).dropDuplicates(["id"])
    counts = replies.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("num_replies"),
        F.sum(F.when(F.col("parent_id").isNull(), 1).otherwise(0)).cast("long").alias("num_top_level"),
        F.max("id").alias("last_reply_id"),
    )
    return start_batches(counts, output, "reply_counts", "update",
                         _counts_writer(output, "reply_counts", _COUNTS["reply_counts"]), available_now)


def follow_dedup(spark: SparkSession, source: str, output: str, available_now: bool = True, files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
    """Appends each follow id once to the Parquet table `<output>/follows`;
    later copies of an id, however late, are dropped by the id state."""
    follows = read_stream(spark, source, QUESTION_FOLLOWS, files_per_trigger).dropDuplicates(["id"])
    w = (
        follows.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", f"{output}/_checkpoints/follows")
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start(f"{output}/follows")


def stage_rows(
    spark: SparkSession, source: str, table: TableSpec, output: str, available_now: bool = True,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Stores arriving rows of a pending-write table under `<output>/staged`.

    Nothing is applied yet: a batch of writes may be spread over many files,
    and half of one must not be published. `publish_user_changes` and
    `publish_submissions` apply what is staged, once a run has read all that
    has arrived. A micro-batch repeated after a stop stages its rows again;
    the copies are dropped when they are applied.
    """
    def stage(batch: DataFrame, epoch: int) -> None:
        S.write_run(batch, f"{output}/staged", f"e{epoch:020d}-{uuid.uuid4().hex[:8]}")

    w = read_stream(spark, source, table, files_per_trigger).writeStream
    w = w.option("checkpointLocation", f"{output}/_checkpoints/staged")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.foreachBatch(stage).start()


def _staged(spark: SparkSession, output: str, table: TableSpec) -> DataFrame:
    """All staged rows, each once."""
    runs = S.complete_runs(spark, f"{output}/staged")
    rows = spark.read.parquet(*runs) if runs else spark.createDataFrame([], table.struct())
    return rows.dropDuplicates([table.column_names[0]])


def publish_user_changes(spark: SparkSession, users: DataFrame, output: str) -> None:
    """Applies all staged user changes to `users`, each batch whole or not at all.

    Publishes the rejected and applied batches, then the overlay of changed
    and new users, which is as small as the changes; `users_after_changes`
    lays it over the base table. It is computed from the base table, never
    from an earlier overlay, so running it again changes nothing.
    """
    staged = _staged(spark, output, USER_CHANGES)
    run_id = S.new_run_id()
    S.write_run(B.change_rejections(staged), f"{output}/rejected_batches", run_id)
    S.write_run(B.applied_batches(staged), f"{output}/applied_batches", run_id)
    S.write_run(B.user_overlay(users, staged), f"{output}/user_overlay", run_id)


def users_after_changes(spark: SparkSession, users: DataFrame, output: str) -> DataFrame:
    """The users table with the newest overlay of `publish_user_changes`."""
    return B.apply_overlay(users, S.read_latest(spark, f"{output}/user_overlay"))


def publish_submissions(spark: SparkSession, questions: DataFrame, users: DataFrame, output: str) -> None:
    """Publishes the staged questions of accepted batches with their ids and
    authors, and the rows of rejected batches as a quarantine."""
    staged = _staged(spark, output, QUESTION_SUBMISSIONS)
    run_id = S.new_run_id()
    S.write_run(B.submission_rejections(users, staged), f"{output}/quarantine", run_id)
    S.write_run(B.inserted_questions(questions, users, staged), f"{output}/questions_appended", run_id)
