"""Session construction and the shared folder jobs write to."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def build_session(master: str = "local[8]", shuffle_partitions: int | None = None,
                  app: str = "setpiece") -> SparkSession:
    """A session tuned for these jobs: AQE on, UTC clock, RocksDB streaming state, no web UI.

    Without shuffle_partitions, Spark's default partition count stays and
    AQE coalesces small shuffle partitions at run time (toward the advisory
    size) and splits skewed ones, which suits both a laptop and a cluster.
    """
    builder = SparkSession.builder.master(master).appName(app)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming state (de-duplication, open possessions, alert state) lives in
        # RocksDB on local disk, checkpointed with the stream, not on the JVM heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, as named by spark.checkpoint.dir.

    On a local master with no setting, a fresh folder is made and registered;
    on a cluster the setting is required.
    """
    sc = spark.sparkContext
    path = sc.getConf().get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_SETTING} must name a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="setpiece-"))
    return sc.getCheckpointDir().rstrip("/")
