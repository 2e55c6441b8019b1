"""What is done with dead letters afterwards: sending them back, and opening tickets for their causes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators.errors import CAUSE_HEADER
from tallystream.operators.records import with_payload
from tallystream.session import fresh_dir
from tallystream.sources.log import epoch_ms, one_per_position, read_table
from tallystream.sources.sinks import write_records

NO_HEADERS = "array<struct<key:string,value:binary>>"


def dead_letter_replay(spark: SparkSession, data_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Send dead letters back to the input topic, except those that a newer record of their key overtook.

    The last write of a key wins, so an older one sent again would undo it.
    The rows are appended to ``topic_dir`` with each key's rows in offset order
    over the files in name order, and lose their failure headers.
    """
    newest = read_table(spark, data_dir, "records").where(F.col("key").isNotNull()).groupBy("key").agg(
        F.max("timestamp").alias("newest"))
    letters = one_per_position(read_table(spark, data_dir, "dead_letters"))
    headers = F.filter(F.coalesce("headers", F.array().cast(NO_HEADERS)), lambda h: ~h["key"].eqNullSafe(CAUSE_HEADER))
    replayed = letters.join(newest, "key", "left").where(
        F.col("newest").isNull() | (F.col("newest") <= F.col("timestamp"))).select(
        "partition", "offset", "key", "value", headers.alias("headers"))
    order = ["key", "partition", "offset"]
    path = topic_dir or fresh_dir(spark, "replayed-letters")
    write_records(replayed.repartitionByRange(*order).sortWithinPartitions(*order), path, partition_by=None, mode="append")
    return spark.read.parquet(path)


def dead_letter_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ticket per category and kind of failure: the records and keys it hit, and when.

    Messages that differ only in their numbers are one kind.
    """
    causes = F.filter(F.coalesce("headers", F.array().cast(NO_HEADERS)), lambda h: h["key"] == CAUSE_HEADER)
    kinds = F.array_distinct(F.transform(causes, lambda h: F.regexp_replace(
        F.coalesce(F.make_valid_utf8(h["value"].cast("string")), F.lit("")), "[0-9]+", "#")))
    letters = with_payload(read_table(spark, data_dir, "dead_letters")).select(
        "partition", "offset", "key", "category", kinds.alias("kinds"), epoch_ms("received_at").alias("at"))
    return one_per_position(letters).select("*", F.explode("kinds").alias("cause_kind")).groupBy("category", "cause_kind").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("key").alias("n_keys"),
        F.min("at").alias("first_ms"), F.max("at").alias("last_ms"))
