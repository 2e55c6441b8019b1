"""Stand-in records from configured producers.

Each producer sends one record per period from its start until it stops (or
an end time).  Keys and message numbers are signed 32-bit integers from a
seeded hash of (producer, sequence number), so the same seed gives the same
rows on any cluster, and every record is generated by whichever task owns its
chunk of the sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.sources.log import epoch_ms

CHUNK = 100_000


def generate_records(producers: DataFrame, until_ms: int, seed: int = 42) -> DataFrame:
    """One record per period per producer: producer_id, timestamp, key, value."""
    p = producers.where(F.col("period_ms") > 0).select(
        "producer_id", "category", F.col("period_ms").cast("bigint").alias("period"),
        epoch_ms("started_at").alias("start"),
        F.least(F.coalesce(epoch_ms("stopped_at"), F.lit(until_ms)), F.lit(until_ms)).alias("stop"))
    p = p.where(F.col("start") < F.col("stop"))
    # Number of periods i >= 0 with start + i * period < stop.
    p = p.withColumn("count", F.floor((F.col("stop") - F.col("start") - 1) / F.col("period")) + 1)
    chunks = p.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                F.floor((F.col("count") - 1) / F.lit(CHUNK)).cast("bigint"))).alias("chunk"))
    chunks = chunks.repartition("producer_id", "chunk")
    seq = chunks.select(
        "producer_id", "category", "period", "start",
        F.explode(F.sequence(F.col("chunk") * CHUNK,
                             F.least(F.col("count"), (F.col("chunk") + 1) * CHUNK) - 1)).alias("i"))
    key_int = F.hash(F.lit(seed), F.col("producer_id"), F.col("i"), F.lit("key"))
    msg_int = F.hash(F.lit(seed), F.col("producer_id"), F.col("i"), F.lit("message"))
    value = F.to_json(F.struct(F.col("category").alias("category"),
                               F.concat(F.lit("message_"), msg_int.cast("string")).alias("value")))
    return seq.select(
        F.col("producer_id").cast("int").alias("producer_id"),
        F.timestamp_millis(F.col("start") + F.col("i") * F.col("period")).alias("timestamp"),
        F.concat(F.lit("k"), key_int.cast("string")).alias("key"),
        value.alias("value"),
    )


def as_envelope(generated: DataFrame, topic: str, partitions: int) -> DataFrame:
    """Generated records in the envelope schema, partitioned by key hash like a default producer."""
    return generated.select(
        F.lit(topic).alias("topic"),
        F.pmod(F.hash("key"), F.lit(partitions)).alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        "timestamp", "key", "value",
        F.array().cast("array<struct<key:string,value:binary>>").alias("headers"))
