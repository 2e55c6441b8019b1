"""Key-value store jobs: last write wins, store sizes, restores, drains, the cycling counter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators import state as S
from tallystream.operators.records import categorised
from tallystream.plans.payload_jobs import once_after, raw_records, records_once
from tallystream.session import exists, fresh_dir, materialize
from tallystream.sources import stored
from tallystream.sources.log import epoch_ms, read_table
from tallystream.sources.sinks import publish, write_lines, write_table


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live keys per partition after all records: last write wins, null deletes."""
    return S.latest_by_key(records_once(spark, data_dir)).select("partition", "key", "value")


def running_store_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of live keys in the partition's store after each record."""
    return S.running_store_size(records_once(spark, data_dir))


def _leftovers(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    return read_table(spark, data_dir, "store_snapshot").where(F.col("store") == store).select("partition", "key", "value")


def transform_store_restore(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The counter job's store after a restart: leftover entries upserted with later records.

    The leftovers are stored as a table first; the records then update it.  With
    the ``store_dir`` of an earlier run, that run's table is carried on.
    """
    path = store_dir or fresh_dir(spark, "transform-store")
    if not exists(spark, path):
        stored.create_store(_leftovers(spark, data_dir, "transform-store"), path)
    records = records_once(spark, data_dir).where("key IS NOT NULL").select("partition", "offset", "key", "value")
    stored.apply_records(spark, path, records, lambda old, news: S.apply_to_base(old, news, stored.PLACE))
    return stored.read_store(spark, path)


def drain_on_start(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every leftover store entry, marked drained iff its partition receives a record.

    Drained entries are deleted from the stored table of their store, below ``store_dir``,
    and written as log lines beside it.
    """
    root = store_dir or fresh_dir(spark, "drained-stores")
    snapshot = read_table(spark, data_dir, "store_snapshot")
    marked = S.drain_on_start(snapshot, read_table(spark, data_dir, "records")).select("store", "partition", "key", "value", "drained")
    for store in [r.store for r in snapshot.select("store").distinct().toLocalIterator()]:
        path = f"{root}/{store}"
        if not exists(spark, path):
            stored.create_store(_leftovers(spark, data_dir, store), path)
        gone = marked.where((F.col("store") == store) & F.col("drained"))
        held = stored.read_store(spark, path).join(gone, ["partition", "key"], "left_semi")
        touched = held.select("partition", stored.bucket_of("key").alias("bucket"), F.lit(None).cast("bigint").alias("upto")).distinct()
        stored.replace_buckets(spark, path, touched, lambda old, gone=gone: old.join(gone.select("partition", "key"), ["partition", "key"], "left_anti"))
    lines = marked.where("drained").select(F.format_string("drained %s of partition %d: %s=%s", "store", "partition", "key", "value").alias("line"))
    write_lines(lines, f"{root}/log")
    return marked


def ticket_store_totals(spark: SparkSession, data_dir: str, store_dir: str | None = None, until: int | None = None) -> DataFrame:
    """Add each category's new records to the totals that earlier runs left in the ticket store.

    Returns ``n_new`` and ``total`` per partition and category.  Stored values that
    aren't counts are written beside the store as refused, and count as 0.  A rerun
    with the same ``store_dir`` adds only records it hasn't counted; ``until`` leaves
    later offsets for the next run.
    """
    root = store_dir or fresh_dir(spark, "ticket-store")
    path = f"{root}/totals"
    if not exists(spark, path):
        left = _leftovers(spark, data_dir, "ticket-store").withColumn("counts", F.col("value").rlike(r"\A[0-9]{1,18}\z"))
        write_table(left.where("NOT counts").drop("counts"), f"{root}/refused")
        stored.create_store(left.withColumn("value", F.when(F.col("counts"), F.col("value")).otherwise("0")), path)
    records = once_after(categorised(raw_records(spark, data_dir))).select("partition", "offset", F.col("category").alias("key"))
    news = stored.apply_records(spark, path, records if until is None else records.where(F.col("offset") < until), _added)
    counted = news.groupBy("partition", "key").agg(F.count("*").alias("n_new"))
    return stored.read_store(spark, path).join(counted, ["partition", "key"], "left").select(
        "partition", F.col("key").alias("category"), F.coalesce("n_new", F.lit(0)).alias("n_new"), F.col("value").cast("bigint").alias("total"))


def _added(totals: DataFrame, news: DataFrame) -> DataFrame:
    more = news.groupBy(*stored.PLACE, "key").agg(F.count("*").alias("n"))
    every = totals.select(*stored.PLACE, "key", F.col("value").cast("bigint").alias("n")).unionByName(more)
    return every.groupBy(*stored.PLACE, "key").agg(F.sum("n").cast("string").alias("value"))


def cycling_counter(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The counter job's emissions: purge sentinels and tagged records, per partition store.

    Records that it would tag but whose value isn't a JSON object are set aside.
    """
    out = materialize(S.cycling_counter(records_once(spark, data_dir)))
    return publish(out.where(~F.col("quarantined")).select("partition", "offset", "out_key", "out_value", "counter"), "cycling-counter", out_dir,
                   refused=out.where("quarantined").select("partition", "offset", F.col("out_key").alias("key"), "n"))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys per partition (HyperLogLog++, about 0.5% standard error)."""
    r = records_once(spark, data_dir)
    return r.groupBy("partition").agg(F.approx_count_distinct("key", 0.005).cast("double").alias("keys_est"))


def compacted_table_upsert(spark: SparkSession, data_dir: str, batch_ms: int = 3_600_000,
                           table_dir: str | None = None) -> DataFrame:
    """A compacted table of the topic: one latest value per key, merged batch by batch.

    The input is split into arrival-time batches (one hour by default); each
    batch is merged into the stored table and the new version is written
    before the next merge, so lineage stays one batch long.  Tombstones stay
    in the stored table, which makes a rerun of any batch a no-op.
    """
    recs = records_once(spark, data_dir).withColumn("_batch", F.floor(epoch_ms("received_at") / batch_ms))
    batch_ids = [r["_batch"] for r in recs.select("_batch").distinct().orderBy("_batch").collect()]
    root = table_dir or fresh_dir(spark, "compacted")
    table = None
    for i, b in enumerate(batch_ids):
        merged = S.compact_merge(table, recs.where(F.col("_batch") == b))
        path = f"{root}/v{i:06d}"
        merged.write.mode("overwrite").parquet(path)
        table = spark.read.parquet(path)
    if table is None:
        return spark.createDataFrame([], "key string, value string, partition int, offset bigint")
    return S.live_rows(table).select("key", "value", "partition", "offset")


# Reference SQL (DuckDB, tables registered as views under their names) for tests.
LATEST_BY_KEY_SQL = """
WITH once AS (SELECT DISTINCT ON (partition, "offset") * FROM records WHERE key IS NOT NULL),
latest AS (SELECT partition, key, arg_max(value, "offset") AS value,
                  arg_max(value IS NULL, "offset") AS deleted FROM once GROUP BY partition, key)
SELECT partition, key, value FROM latest WHERE NOT deleted
"""

DRAIN_ON_START_SQL = """
SELECT s.store, s.partition, s.key, s.value,
       s.partition IN (SELECT DISTINCT partition FROM records) AS drained
FROM store_snapshot s
"""

# The categories are those of categorised records, registered as a view of their own.
TICKET_STORE_TOTALS_SQL = """
WITH left_over AS (SELECT partition, key AS category, CASE WHEN regexp_full_match(value, '[0-9]{1,18}') THEN CAST(value AS BIGINT) ELSE 0 END AS n
                   FROM store_snapshot WHERE store = 'ticket-store'),
news AS (SELECT partition, category, count(*) AS n FROM categorised GROUP BY ALL)
SELECT partition, category, coalesce(news.n, 0) AS n_new, coalesce(left_over.n, 0) + coalesce(news.n, 0) AS total
FROM left_over FULL JOIN news USING (partition, category)
"""
