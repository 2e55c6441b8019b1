"""Stored key-value tables that outlive a run, rewritten bucket by bucket.

A table has a folder per log partition and hash bucket of the key.  An update
replaces only the buckets it touches; all other files stay as they are.  Every
touched bucket keeps a marker, a row without a key, that says up to which offset
records were applied.  Entries and marker are replaced together, so a run that
is repeated, or that broke off after some buckets, applies no record twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.session import broadcast_if_small, materialize

BUCKETS = 4
PLACE = ["partition", "bucket"]
SCHEMA = "key string, value string, upto bigint, partition int, bucket int"


def bucket_of(key: Column | str, buckets: int = BUCKETS) -> Column:
    """The bucket of a key; a null key has one too."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _write(rows: DataFrame, path: str, mode: str) -> None:
    (rows.select("key", "value", "upto", *PLACE).repartition(*PLACE).write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PLACE).parquet(path))


def create_store(entries: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Store ``(partition, key, value)`` rows as a new table; fails if the folder exists."""
    _write(entries.withColumn("bucket", bucket_of("key", buckets)).withColumn("upto", F.lit(None).cast("bigint")), path, "errorifexists")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The live entries: ``partition, key, value``."""
    return _stored(spark, path).where("key IS NOT NULL").select("partition", "key", "value")


def unapplied(spark: SparkSession, path: str, records: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Records (``partition, offset, key, ...``) that no earlier update applied, with their ``bucket``."""
    applied = _stored(spark, path).where("key IS NULL").groupBy(*PLACE).agg(F.max("upto").alias("upto"))
    return (records.withColumn("bucket", bucket_of("key", buckets)).join(broadcast_if_small(applied), PLACE, "left")
            .where("upto IS NULL OR offset > upto").drop("upto"))


def replace_buckets(spark: SparkSession, path: str, touched: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Rewrite the ``touched`` buckets (``partition, bucket, upto``) with what ``merge`` makes of their entries.

    ``merge`` takes and returns rows with ``partition, bucket, key, value``.  Its result
    may leave a bucket empty; the marker still replaces the old files.
    """
    touched = materialize(touched)
    if touched.isEmpty():
        return
    held = _stored(spark, path).join(broadcast_if_small(touched.select(*PLACE)), PLACE, "left_semi")
    marks = held.where("key IS NULL").select(*PLACE, "upto").unionByName(touched.select(*PLACE, "upto")).groupBy(*PLACE).agg(F.max("upto").alias("upto"))
    entries = merge(held.where("key IS NOT NULL").select(*PLACE, "key", "value"))
    _write(entries.unionByName(marks, allowMissingColumns=True), path, "overwrite")


def apply_records(spark: SparkSession, path: str, records: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame],
                  buckets: int = BUCKETS) -> DataFrame:
    """Apply the records not applied yet to the stored entries, and return those records.

    ``merge(entries, news)`` gives the new entries of the buckets that have news.
    """
    news = materialize(unapplied(spark, path, records, buckets))
    replace_buckets(spark, path, news.groupBy(*PLACE).agg(F.max("offset").alias("upto")), lambda old: merge(old, news))
    return news
