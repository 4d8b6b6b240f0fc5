"""New follows and likes per question and day, counted while they arrive.

Rows arrive in batches, in ascending order of their number. A row is too
late if it happened longer before the latest row of all earlier batches than
is allowed. That bound comes from the batches, not from the micro-batches
that happen to hold them, so the result is the same however files are read.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agora.operators.prefix import prefix_max
from agora.operators.skew import join_to_one
from agora.schema import EDGE_CHANGES
from agora.session import cut_lineage
from agora.sources import tables as S
from agora.streaming import epochs as E
from agora.streaming.jobs import FILES_PER_TRIGGER, read_stream, start_batches

ALLOWED_LATENESS = timedelta(hours=48)

_KEYS = ["day", "question_id"]
_COUNTS = "day date, question_id long, num_follows long, num_likes long"
_LATEST = "batch_id long, latest timestamp_ntz"


def mark_late(changes: DataFrame, earlier: DataFrame, allowed: timedelta = ALLOWED_LATENESS) -> tuple[DataFrame, DataFrame]:
    """(`changes` with `late`, (batch_id, latest) of their batches).

    `earlier` has (batch_id, latest) of all rows that arrived before.
    """
    own = cut_lineage(changes.groupBy("batch_id").agg(F.max("changed_at").alias("latest")))
    first = own.agg(F.min("batch_id")).first()[0]
    # Of the batches before these, only the latest time matters; a batch may also go on here.
    before = earlier.where(F.col("batch_id") < first).agg(F.max("latest").alias("latest")).where("latest IS NOT NULL")
    before = before.select((F.lit(first) - 1).cast("long").alias("batch_id"), "latest")
    all_batches = before.unionByName(own).unionByName(earlier.where(F.col("batch_id") >= first))
    all_batches = all_batches.groupBy("batch_id").agg(F.max("latest").alias("latest"))
    bounds = prefix_max(all_batches, [F.asc("batch_id")], "latest", "__before").select(F.col("batch_id").alias("__batch"), "__before")
    marked = join_to_one(changes, bounds, "batch_id", "__batch", "left", salt_by=["change_id"])
    late = F.coalesce(F.col("changed_at") < F.col("__before") - F.lit(allowed), F.lit(False))
    return marked.withColumn("late", late).select(*changes.columns, "late"), own


def daily_counts(changes: DataFrame) -> DataFrame:
    """(day, question_id, num_follows, num_likes) of new follows and likes; replaced likes don't count."""
    follow, like = F.col("kind") == "follow", (F.col("kind") == "like") & F.col("like_id").isNull()
    return (
        changes.where(follow | like)
        .groupBy(F.to_date("changed_at").alias("day"), "question_id")
        .agg(F.count_if(follow).alias("num_follows"), F.count_if(like).alias("num_likes"))
    )


def daily_question_trends(
    spark: SparkSession, source: str, output: str, allowed: timedelta = ALLOWED_LATENESS, available_now: bool = True,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Counts arriving follows and likes; `current_trends` reads the counts.

    Rows that are too late go to `<output>/late_changes` instead.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        rows = cut_lineage(batch)
        if rows.isEmpty():
            return
        earlier = E.largest("batch_id")(E.read_changes(session, f"{output}/batches", _LATEST, epoch))
        marked, own = mark_late(rows, earlier, allowed)
        marked = cut_lineage(marked)
        E.write_changes(own, f"{output}/batches", epoch, _LATEST, E.largest("batch_id"))
        late = marked.where("late").drop("late")
        S.write_run(late, f"{output}/late_changes", f"{epoch:020d}-changes-{uuid.uuid4().hex[:8]}")
        E.write_changes(daily_counts(marked.where("NOT late")), f"{output}/daily_counts", epoch, _COUNTS, E.added(_KEYS))

    stream = read_stream(spark, source, EDGE_CHANGES, files_per_trigger)
    return start_batches(stream, output, "daily_counts", "append", write, available_now)


def current_trends(spark: SparkSession, output: str) -> DataFrame:
    """(day, question_id, num_follows, num_likes) of all rows that have arrived in time."""
    return E.added(_KEYS)(E.read_changes(spark, f"{output}/daily_counts", _COUNTS))


def late_changes(spark: SparkSession, output: str) -> DataFrame:
    """The rows that arrived too late, each once."""
    columns = ", ".join(f"{c} {t.simpleString()}" for c, t in EDGE_CHANGES.columns)
    return E.read_changes(spark, f"{output}/late_changes", columns).drop(E.EPOCH)
