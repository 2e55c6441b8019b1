"""Record-level operators: parse, validate, tag, re-key, print and flatten values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions import payload as P
from tallystream.sources.log import epoch_ms


def with_payload(records: DataFrame) -> DataFrame:
    """Add the parsed value and its classification.

    Columns added: ``_parsed`` (VARIANT), ``kind`` (object, not_object,
    not_json, null_value), ``category_type`` (JSON type of the category field,
    'missing' when absent, NULL for non-objects) and ``category`` (the field
    when it is a JSON string, exact text).
    """
    parsed = P.with_parsed(records)
    kind = P.value_kind("value", "_parsed")
    return (
        parsed.withColumn("kind", kind)
        .withColumn("category_type", F.when(F.col("kind") == "object", P.field_type("_parsed", "category")))
        .withColumn("category", F.when(F.col("category_type") == "string", P.string_field("_parsed", "category")))
    )


def validate(records: DataFrame) -> DataFrame:
    """Status of each record: the first problem that stops the keyed jobs, or 'ok'."""
    p = with_payload(records)
    status = (
        F.when(F.col("kind") == "null_value", "null_value")
        .when(F.col("kind") == "not_json", "malformed")
        .when(F.col("kind") == "not_object", "not_object")
        .when(F.col("category_type").isin("missing", "null"), "no_category")
        .when(F.col("category_type") != "string", "bad_category")
        .when(F.col("key").isNull(), "null_key")
        .otherwise("ok")
    )
    return p.withColumn("status", status).drop("_parsed", "kind", "category_type", "category")


def quarantine_malformed(records: DataFrame) -> DataFrame:
    """Records whose value is not a JSON object, with the reason."""
    p = with_payload(records)
    return (
        p.where(F.col("kind") != "object")
        .select("partition", "offset", "key", "value", F.col("kind").alias("reason"))
    )


def parse_payloads(records: DataFrame) -> DataFrame:
    """Field names, string category and category type of each JSON-object value."""
    p = with_payload(records)
    return p.where(F.col("kind") == "object").select(
        "partition", "offset", P.field_names("value").alias("fields"), "category", "category_type")


def tag_original_key(records: DataFrame, name: str = "origKey") -> DataFrame:
    """Each object value with the record key set as a string field (JSON null for a null key)."""
    p = with_payload(records)
    return p.where(F.col("kind") == "object").select(
        "partition", "offset", P.put_field("_parsed", name, F.col("key")).alias("tagged"))


def rekey_by_category(records: DataFrame) -> DataFrame:
    """Replace the key by the string category: status ok, null (missing or JSON null) or error."""
    p = with_payload(records)
    status = (
        F.when(F.col("category_type") == "string", "ok")
        .when(F.col("category_type").isin("missing", "null"), "null")
        .otherwise("error")
    )
    return p.where(F.col("kind") == "object").select(
        "partition", "offset", F.col("category").alias("new_key"), status.alias("status"), "value")


def serialize_payloads(records: DataFrame) -> DataFrame:
    """Each object value printed back as compact JSON."""
    p = with_payload(records)
    return p.where(F.col("kind") == "object").select("partition", "offset", P.compact("_parsed").alias("compact"))


def flatten_batches(records: DataFrame, name: str = "batch") -> DataFrame:
    """Zero or more values per record: the elements of its batch list, or the whole value."""
    p = with_payload(records).where(F.col("kind") == "object")
    arr = P.array_field("_parsed", name)
    elements = F.when(arr.isNotNull(), F.transform(arr, lambda e: F.to_json(e))) \
        .otherwise(F.array(F.col("value")))
    return p.select("partition", "offset", "key", F.posexplode(elements).alias("idx", "element")) \
        .select("partition", "offset", F.col("idx").cast("int").alias("idx"), "key", "element")


def categorised(records: DataFrame) -> DataFrame:
    """Records whose value is a JSON object with a string category, with send and arrival ms.

    Only the columns the windowed jobs need are kept, so a shuffle after this
    moves a few numbers and the category instead of whole values.
    """
    p = with_payload(records).where(F.col("category_type") == "string")
    return p.select(
        "partition", "offset", "key", "category",
        epoch_ms("timestamp").alias("t_ms"), epoch_ms("received_at").alias("r_ms"))


def category_totals(records: DataFrame) -> DataFrame:
    """Records and distinct original keys per string category (null new keys dropped)."""
    c = categorised(records)
    return c.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("key").alias("n_keys"))
