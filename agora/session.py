"""Session settings and the shared folder for checkpoints and job output."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job of this library expects; AQE re-plans joins and
# coalesces small shuffle partitions at run time, skew join splits hot
# partitions that the explicit salting in `operators.skew` did not catch.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming dedup keeps every id it has seen; RocksDB keeps that state on
    # executor disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "agora", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    Lineage cuts and job output go there, never to a machine-local folder.
    The context is pointed at it too, so `DataFrame.checkpoint()` writes there.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_output_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise `df` as a Parquet table in the shared folder and continue
    from its files.

    Used between the rounds of iterative jobs, so a lost executor recomputes
    one round, not the whole chain of rounds. Reading the files back gives
    the optimizer their true size; a checkpoint would carry the size estimate
    of the plan it replaced, which in self-joining rounds grows without bound.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/lineage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
