"""Session settings and the shared work folder.

Jobs that write (snapshot stores, audit trails, streaming checkpoints) put
their files under the folder the cluster names in ``spark.checkpoint.dir``,
so every executor sees them. Nothing is written to a machine-local temporary
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that keep plans distributed and skew-tolerant at large scale.
# Start shuffles wide and let adaptive execution merge them to the advisory
# size; split skewed join partitions (a blanket order, a busy stock bin);
# keep streaming state on disk. A streaming query's state is split into
# spark.sql.shuffle.partitions parts when it first starts and keeps that
# number for the life of its checkpoint, so set it for the stream's final
# size before the first start.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write need a folder "
                "shared by all executors"
            )
        # A single-machine session has one disk, so a fresh local folder is shared.
        root = tempfile.mkdtemp(prefix="stockrecon-")
        spark.sparkContext.setCheckpointDir(root)
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/stockrecon/{purpose}-{uuid.uuid4().hex[:12]}"


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to all shuffle partitions of the session, for keys without busy values.

    Adaptive execution merges partitions by compressed size, which can put millions of
    short rows into one task. It leaves partitions of a fixed number alone.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/DataFrame checkpoints at the shared folder if not yet done."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")
