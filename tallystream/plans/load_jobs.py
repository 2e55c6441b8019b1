"""Loading the topic into a clean table, run by run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions import payload as P
from tallystream.operators.clusters import quarantined
from tallystream.operators.records import with_payload
from tallystream.plans.payload_jobs import records_once
from tallystream.session import broadcast_if_small, fresh_dir, materialize
from tallystream.streaming.storage import BatchLog

MESSAGES = "partition int, offset bigint, idx int, sent_at timestamp, key string, category string, message string"
_RETRY = ["partition", "mark1", "mark2"]


def message_table_load(spark: SparkSession, data_dir: str, out_dir: str | None = None, until: int | None = None) -> DataFrame:
    """One row per message of the topic: repeats and retries removed, batches unfolded, unusable records set aside.

    A run loads what earlier runs with the same ``out_dir`` have not loaded, up to the
    offset ``until`` if given.  A producer's retry has the key, value and send time of
    a record at a smaller offset of its partition; marks of all records are kept, so that
    an original from an earlier run counts too.  A run's tables only show once all are written.
    """
    log = BatchLog(spark, out_dir or fresh_dir(spark, "messages"))
    run = len(log.committed())
    ends = log.read("ends", "partition int, next_offset bigint").groupBy("partition").agg(F.max("next_offset").alias("next_offset"))
    new = records_once(spark, data_dir).join(broadcast_if_small(materialize(ends)), "partition", "left").where("next_offset IS NULL OR offset >= next_offset")
    new = (new if until is None else new.where(F.col("offset") < until)).drop("next_offset")
    sent = F.when(F.col("key").isNotNull() & F.col("value").isNotNull(), F.struct("key", "value", "timestamp"))
    new = new.withColumns({f"mark{seed}": F.when(sent.isNotNull(), F.xxhash64(F.lit(seed), "key", "value", "timestamp")) for seed in (1, 2)})
    marks = materialize(new.where("mark1 IS NOT NULL").groupBy(*_RETRY).agg(F.min("offset").alias("first")))
    earlier = log.read("marks", "partition int, mark1 bigint, mark2 bigint, first bigint").drop("batch_id")
    log.write("marks", run, marks)
    originals = marks.union(earlier.select(marks.columns)).groupBy(*_RETRY).agg(F.min("first").alias("first"))
    kept = new.join(originals, _RETRY, "left").where("first IS NULL OR first = offset")
    parsed = with_payload(kept).where("kind = 'object' AND category_type IN ('string', 'missing', 'null')")
    parts = F.coalesce(P.array_field("_parsed", "batch"), F.array("_parsed"))
    messages = parsed.select("partition", "offset", F.col("timestamp").alias("sent_at"), "key", "category", F.posexplode(parts).alias("idx", "part"))
    log.write("messages", run, messages.select("partition", "offset", "idx", "sent_at", "key", "category", P.string_field("part", "value").alias("message")))
    log.write("refused", run, quarantined(new))
    log.write("ends", run, new.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset")))
    log.commit(run)
    return log.read("messages", MESSAGES).drop("batch_id")
