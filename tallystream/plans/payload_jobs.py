"""Jobs over record values: validation, parsing, tagging, re-keying, printing, flattening.

Every job reads the ``records`` table of a data folder and counts repeated
deliveries of one log position once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators import records as R
from tallystream.operators.clusters import quarantined
from tallystream.operators.windows import assign_windows as _assign
from tallystream.sources.log import dedupe_deliveries as _dedupe
from tallystream.sources.log import one_per_position, read_table
from tallystream.sources.sinks import publish


def records_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records table with one row per (partition, offset)."""
    return one_per_position(read_table(spark, data_dir, "records"))


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records table as stored, repeated deliveries included."""
    return read_table(spark, data_dir, "records")


def once_after(df: DataFrame, *extra: str) -> DataFrame:
    """Count repeated deliveries once after projecting.

    Copies of a log position are identical, so they give identical output
    rows; deduplicating the narrow result instead of whole records keeps
    values out of the shuffle.
    """
    return df.dropDuplicates(["partition", "offset", *extra])


def dedupe_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per log position (topic, partition, offset), all columns kept."""
    return _dedupe(read_table(spark, data_dir, "records")).select(
        "topic", "partition", "offset", "timestamp", "received_at", "key", "value", "headers")


def refused_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that the window and clustering jobs refuse, with the reason.

    Few are, so repeated deliveries are dropped after the choice.
    """
    return once_after(quarantined(raw_records(spark, data_dir)))


def validate_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status per record: the first problem that would stop the keyed jobs, or ok.  Others than ok are set aside whole."""
    checked = R.validate(raw_records(spark, data_dir))
    return publish(once_after(checked.select("partition", "offset", "status")), "validated", out_dir, refused=once_after(checked.where("status != 'ok'")))


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field names, string category and category JSON type of each object value."""
    return once_after(R.parse_payloads(raw_records(spark, data_dir)))


def quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose value is not a JSON object, with the reason."""
    return R.quarantine_malformed(records_once(spark, data_dir))


def tag_original_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object values with the record key stored as field origKey."""
    return R.tag_original_key(records_once(spark, data_dir))


def rekey_by_category(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """New key from the category field, with a status for missing and non-string categories; the latter are set aside too."""
    refused = once_after(R.rekey_by_category(raw_records(spark, data_dir)).where("status = 'error'"))
    return publish(R.rekey_by_category(records_once(spark, data_dir)), "rekeyed", out_dir, refused)


def serialize_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object values printed back as compact JSON."""
    return R.serialize_payloads(records_once(spark, data_dir))


def flatten_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value per element of a record's batch list, or the value itself."""
    return R.flatten_batches(records_once(spark, data_dir))


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and distinct original keys per string category."""
    c = once_after(R.categorised(raw_records(spark, data_dir)))
    return c.groupBy("category").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("key").alias("n_keys"))


def assign_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 4 s tumbling window of each categorised record's send time."""
    c = once_after(R.categorised(raw_records(spark, data_dir)))
    return _assign(c, 4000).select("partition", "offset", "category", "window_start_ms", "window_end_ms")
