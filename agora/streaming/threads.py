"""Depth and root of every reply, kept current while replies arrive.

For each reply the table holds where its chain of parents ends so far: at a
top-level reply, in a cycle, or at a parent that has not arrived. A
micro-batch follows the chains of its own replies, looks up the stored end
where a chain leaves it, and moves on the stored replies that were waiting
for one of its ids. No other reply is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agora.operators.skew import join_to_one
from agora.operators.threads import MISSING, ROOT, climb
from agora.schema import REPLIES
from agora.session import cut_lineage
from agora.streaming import epochs as E
from agora.streaming.jobs import FILES_PER_TRIGGER, read_stream, start_batches

_SCHEMA = "id long, status string, root_id long, depth long, missing_parent_id long"


def _changed(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows to write for new replies and for the stored ones they complete."""
    keys = arrived.select("id").union(arrived.select("parent_id")).where("id IS NOT NULL").distinct()
    seen = cut_lineage(E.latest("id")(stored.join(keys.withColumnRenamed("id", "__key"), F.col("id") == F.col("__key"), "left_semi")))
    new = cut_lineage(
        arrived.select("id", "parent_id").dropDuplicates(["id"]).join(seen.select(F.col("id").alias("__seen")), F.col("id") == F.col("__seen"), "left_anti")
    )
    n_new = new.count()
    parents = seen.select(
        F.col("id").alias("__p"), F.col("status").alias("__status"), F.col("root_id").alias("__root"),
        F.col("depth").alias("__depth"), F.col("missing_parent_id").alias("__missing"),
    )
    linked = join_to_one(new, parents, "parent_id", "__p", "left", salt_by=["id"], rows_hint=n_new)
    # The next id on the way up that may be among the new replies, and the links to it.
    waiting = F.col("__p").isNull() | (F.col("__status") == MISSING)
    linked = linked.select(
        "*",
        F.when(waiting, F.coalesce("__missing", "parent_id")).alias("up"),
        F.when(waiting, F.coalesce(F.col("__depth"), F.lit(0)) + 1).alias("links"),
    )
    here = new.select(F.col("id").alias("__here"))
    linked = join_to_one(linked, here, "up", "__here", "left", salt_by=["id"], rows_hint=n_new)
    top, climbing = F.col("parent_id").isNull(), F.col("__here").isNotNull()
    ends = cut_lineage(climb(linked.select(
        "id",
        F.when(top, F.lit(ROOT)).when(climbing, F.lit(None)).when(waiting, F.lit(MISSING)).otherwise(F.col("__status")).alias("status"),
        F.when(top, F.col("id")).when(~waiting, F.col("__root")).alias("root_id"),
        F.when(top, F.lit(0)).when(climbing, F.lit(None)).when(waiting, F.col("links")).otherwise(F.col("__depth") + 1).cast("long").alias("depth"),
        F.when(~top & waiting & ~climbing, F.col("up")).alias("missing_parent_id"),
        F.when(climbing, F.col("up")).alias("nxt"),
        F.when(climbing, F.col("links")).cast("long").alias("dist"),
    )))
    # A reply waits for an id only until it arrives, so no outdated row waits for a new one.
    late = ends.select(
        F.col("id").alias("__late"), F.col("status").alias("__s"), F.col("root_id").alias("__r"),
        F.col("depth").alias("__d"), F.col("missing_parent_id").alias("__m"),
    )
    held = stored.where(F.col("status") == MISSING).select("id", F.col("missing_parent_id").alias("__awaited"), F.col("depth").alias("__links"))
    freed = join_to_one(held, late, "__awaited", "__late", salt_by=["id"]).select(
        "id", F.col("__s").alias("status"), F.col("__r").alias("root_id"),
        (F.col("__links") + F.col("__d")).alias("depth"), F.col("__m").alias("missing_parent_id"),
    )
    return ends.unionByName(freed)


def thread_depth(
    spark: SparkSession, source: str, output: str, available_now: bool = True, files_per_trigger: int = FILES_PER_TRIGGER
) -> StreamingQuery:
    """Keeps `<output>/thread_depth` current over arriving replies; `current_depths` reads it.

    Replies may arrive in any order, also before the reply they answer, and
    more than once. The first row of an id counts.
    """
    table = f"{output}/thread_depth"

    def write(batch: DataFrame, epoch: int) -> None:
        stored = E.read_changes(batch.sparkSession, table, _SCHEMA, epoch)
        E.write_changes(_changed(batch, stored), table, epoch, _SCHEMA, E.latest("id"))

    return start_batches(read_stream(spark, source, REPLIES, files_per_trigger), output, "thread_depth", "append", write, available_now)


def current_depths(spark: SparkSession, output: str) -> DataFrame:
    """(id, root_id, depth, broken) for every reply that has arrived."""
    ends = E.latest("id")(E.read_changes(spark, f"{output}/thread_depth", _SCHEMA))
    whole = F.col("status") == ROOT
    return ends.select("id", "root_id", F.when(whole, F.col("depth")).alias("depth"), (~whole).alias("broken"))
