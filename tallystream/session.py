"""Session helpers: a local session for development and the shared checkpoint root."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every job here relies on.  ANSI mode stays on; time arithmetic is
# done in epoch milliseconds so the session time zone never changes a result.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Whether Spark deletes a query's shuffle files as soon as the query has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tallystream",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for tests and timing runs, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "16g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset (a
    local development session), a folder under the warehouse directory is
    used and registered as the context's checkpoint directory.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_tallystream_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path for it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any Hadoop file system."""
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def materialize(df):
    """Write a DataFrame to the shared checkpoint folder and continue from it.

    Used where a narrow projection of a large input feeds several branches
    of one plan (the blocks of a running aggregate): the input is read and
    parsed once, and the lineage after this point starts at the checkpoint,
    so a lost executor never forces a re-parse of the source.  What was shuffled
    for it is deleted at once, and no longer fills the disks while later steps run.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # the setting holds for frames made under it
    finally:
        spark.conf.set(_CLEANUP, before)


def broadcast_if_small(df, max_rows: int = 20_000):
    """Ask for a broadcast of a table counted to hold at most ``max_rows`` short rows.

    A longer table comes back as it is: the planner then joins by shuffle and
    splits keys that hold too many rows.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
