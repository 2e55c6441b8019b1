"""Prepare a corpus: drop toxic, repeated and leaked documents, mix the sources, write token files.

Each stage takes ``(spark, docs, data_dir)``.  ``docs`` is what the stage before
kept, written and read again, with the columns of ``documents``; the last stage
returns what its token files hold.  Null texts count as empty.  Documents may have
further columns of any name, and ids may repeat or be missing.  An empty table passes through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm import decontaminate, hyperminhash, jobs, mixing, tokenfiles, toxicity
from tallystream.session import fresh_dir, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that score below the threshold for their language."""
    classifier = jobs.toxicity_classifier(spark, data_dir)
    scored = toxicity.score_texts(docs, classifier, score_col="toxicity score")
    return scored.where(F.col("toxicity score") < toxicity.threshold(classifier, F.col("lang"))).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of the smallest id of each group of near copies; of rows with the same id and text, one."""
    kept = materialize(hyperminhash.near_documents(docs).where("kept").groupBy(F.col("doc_id").alias("kept_id")).agg(F.count("*").alias("rows")))
    found = docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
    again = kept.where("rows > 1 OR kept_id IS NULL")
    if again.isEmpty():
        return found
    repeated = docs["doc_id"].eqNullSafe(again["kept_id"])
    return found.join(again, repeated, "left_anti").union(found.join(again, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no ten successive words of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaked = decontaminate.contamination(docs, benchmark).where("contaminated").select("doc_id").distinct()
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["doc_id"]), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the mix as token files and report each document's place in them."""
    path = fresh_dir(spark, "corpus-tokens")
    tokenfiles.write_token_files(docs, path, jobs.tokenizer_file("byte_bpe_50k.json"))
    return tokenfiles.read_token_files(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaked),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; every stage's result is stored before the next begins."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus-stage")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
