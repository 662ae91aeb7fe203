"""Session helpers: building a local session for tools and tests, and locating the shared
work folder that jobs with side effects write into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit every job in this package. AQE re-plans joins and coalesces or splits
# shuffle partitions at run time, and its skew handling splits hot partitions of joins and
# rebalances, which matters because one course or client address can hold a large share of
# the log.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Let Spark remove the checkpoint files of intermediate results once they are unused.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Settings for large clusters and inputs (hundreds of terabytes): many initial shuffle
# partitions that adaptive execution coalesces to ~256 MB each, larger input splits, and a
# RocksDB state store so streaming state (running totals, hour windows, distinct login days)
# lives off-heap and is checkpointed incrementally.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tablewright",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings and the web UI off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.session.timeZone", "UTC"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write tables, stream checkpoints or keyed tables put them under this folder,
    so every executor sees the same files and a lost executor's work can be redone.
    """
    try:
        context = spark.sparkContext
    except Exception:  # Spark Connect sessions expose only the configuration
        context = None
    root = context.getCheckpointDir() if context else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root and context:
            context.setCheckpointDir(root)
            root = context.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/tablewright/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where one intermediate result feeds several branches of a plan: each branch then
    reads the copy instead of recomputing it, and a lost executor's blocks are re-read from
    the shared folder rather than recomputed from the start.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
