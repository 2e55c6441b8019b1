"""Writing results: record topics, text lines, tables, and metrics taps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallystream.operators.scan import running_aggregate
from tallystream.session import exists, fresh_dir
from tallystream.sources.log import epoch_ms


def write_records(df: DataFrame, path: str, partition_by: str | None = "topic", mode: str = "overwrite") -> None:
    """Write records as Parquet, one folder per topic.  ``overwrite`` makes a rerun replace earlier output."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def append_records(records: DataFrame, path: str) -> None:
    """Append records in the envelope schema to a topic folder.

    They get their partition's next free offsets, in the order of their send times.
    """
    counted = running_aggregate(records.withColumn("_one", F.lit(1)), "_one", "sum", scope=["partition"],
                                levels=[("_minute", F.floor(epoch_ms("timestamp") / 60_000))],
                                order=["timestamp", "key", "value"], block_keys=["_minute"], exclusive="_before")
    offset = F.coalesce("_before", F.lit(0)).cast("bigint")
    if exists(records.sparkSession, path):
        held = records.sparkSession.read.parquet(path).groupBy("partition").agg((F.max("offset") + 1).alias("_next"))
        counted, offset = counted.join(held, "partition", "left"), offset + F.coalesce("_next", F.lit(0))
    counted.withColumn("offset", offset).select(records.columns).write.mode("append").parquet(path)


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row (a log of results)."""
    lines.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def publish(result: DataFrame, name: str, out_dir: str | None = None, refused: DataFrame | None = None, line: Column | None = None) -> DataFrame:
    """Write a job's ``rows``, the records it ``refused`` and its ``log``, and return the rows as stored.

    They go below ``out_dir``, or a new folder named after the job.  The log has one text ``line`` per row.
    """
    spark = result.sparkSession
    root = out_dir or fresh_dir(spark, name)
    if refused is not None:
        write_table(refused, f"{root}/refused")
    write_table(result, f"{root}/rows")
    rows = spark.read.schema(result.schema).parquet(f"{root}/rows")
    if line is not None:
        write_lines(rows.select(line.alias("line")), f"{root}/log")
    return rows


def format_lines(df: DataFrame, template: str, *cols: str | Column) -> DataFrame:
    """One text line per row from a printf-style template."""
    return df.select(F.format_string(template, *cols).alias("line"))


def tap(df: DataFrame, name: str, *metrics: Column) -> tuple[DataFrame, Observation]:
    """Observe named metrics while rows pass unchanged; read ``observation.get`` after an action."""
    obs = Observation(name)
    return df.observe(obs, *(metrics or (F.count(F.lit(1)).alias("rows"),))), obs
