"""Session construction and the shared work folder.

Jobs that persist something (a model, a store, an exported file, a
checkpoint) write below the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh temporary folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# coalesces partitions at runtime, skew-join splitting guards against the
# hot artist / hot song keys, streaming state lives in RocksDB (so keyed
# state can exceed executor memory) and a UTC session keeps date functions
# stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "chartpulse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stores and models.

    Read from ``spark.checkpoint.dir``, or the context's checkpoint folder.
    A local session without one gets a new temporary folder; a cluster
    session without one is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs that persist data")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="chartpulse-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def spread(df):
    """Spread rows over all cores before CPU-heavy per-row work.

    A scan yields one task per file split; when that is fewer than the
    cores available (small or few files), a round-robin repartition lets
    regex and scoring work use every core.  With enough splits (the normal
    case on a cluster) the frame is returned unchanged, adding no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
