"""Reading the message log and its side tables.

A record log is a table in the envelope schema (the columns of a Kafka
consumer record with key and value decoded), optionally with the broker's
arrival time ``received_at``.  Repeated deliveries of one log position are
exact copies, so every record-level job first keeps one row per position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE_DDL = (
    "topic string, partition int, offset bigint, timestamp timestamp, "
    "key string, value string, headers array<struct<key:string,value:binary>>"
)
RECORD_DDL = (
    "topic string, partition int, offset bigint, timestamp timestamp, received_at timestamp, "
    "key string, value string, headers array<struct<key:string,value:binary>>"
)
# Arrival order of a log read by one consumer: broker time, then position.
ARRIVAL_ORDER = ("received_at", "partition", "offset")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, data_dir: str, topic_table: str = "records",
                 streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Scan a topic stored as Parquet in the record schema, as a table or a stream."""
    if not streaming:
        return read_table(spark, data_dir, topic_table)
    reader = spark.readStream.schema(RECORD_DDL).option("pathGlobFilter", f"{topic_table}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(data_dir)


def read_kafka(spark: SparkSession, bootstrap: str, topic: str, streaming: bool = True) -> DataFrame:
    """Scan a Kafka topic into the envelope schema (needs the Kafka connector on the classpath)."""
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap)
           .option("subscribe", topic).option("includeHeaders", "true").load())
    return raw.select(
        "topic", "partition", "offset", "timestamp",
        F.col("timestamp").alias("received_at"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "headers",
    )


def dedupe_deliveries(records: DataFrame, keys=("topic", "partition", "offset")) -> DataFrame:
    """One row per log position.  Copies of a position are identical, so any one stands for it.

    Producer retries (same key, value and send time at another offset) are
    different positions and are all kept.  The aggregation is partial on the
    map side, so a position delivered many times costs no more than once.
    """
    return records.dropDuplicates(list(keys))


def one_per_position(records: DataFrame) -> DataFrame:
    """Records equal in (partition, offset) counted once; the key of every record-level job."""
    return records.dropDuplicates(["partition", "offset"])


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a TIMESTAMP (independent of the session time zone)."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def ntz_epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a TIMESTAMP_NTZ read as UTC, truncated to the millisecond."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
    return F.floor(micros / F.lit(1000)).cast("bigint")


def start_offsets(records: DataFrame, commits: DataFrame, group_id: str,
                  topic: str = "ingest", reset: str = "latest") -> DataFrame:
    """Where a consumer group starts to read: ``partition, start_offset, log_end``, one row per partition.

    A partition's commit is its latest (by ``committed_at``, ties to the larger
    offset).  When the commit lies inside the partition's log range
    ``[first offset, last offset + 1]`` the group resumes there; with no commit,
    or one outside the range, the reset policy applies: ``latest`` reads
    nothing of that partition, ``earliest`` reads all of it.
    """
    latest = (
        commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
        .groupBy("partition")
        .agg(F.max_by("next_offset", F.struct("committed_at", "next_offset")).alias("next_offset"))
    )
    bounds = records.groupBy("partition").agg(
        F.min("offset").alias("log_start"), (F.max("offset") + 1).alias("log_end"))
    return bounds.join(latest, "partition", "left").select(
        "partition",
        F.when(F.col("next_offset").between(F.col("log_start"), F.col("log_end")), F.col("next_offset"))
        .otherwise(F.col("log_end") if reset == "latest" else F.col("log_start")).alias("start_offset"),
        "log_end")


def resume_from_offsets(records: DataFrame, commits: DataFrame, group_id: str,
                        topic: str = "ingest", reset: str = "latest") -> DataFrame:
    """Records a consumer group reads when it starts: at or after its :func:`start_offsets`."""
    start = start_offsets(records, commits, group_id, topic, reset).drop("log_end")
    # One row per partition: small, and AQE broadcasts it when it is.
    return records.join(start, "partition").where(F.col("offset") >= F.col("start_offset")).drop("start_offset")
