"""Named jobs over a folder of Parquet tables: ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm import decontaminate, embeddings, hyperminhash, mixing, paragraphs, quality, repeats, tokenfiles, toxicity, unigram, urls
from tallystream.session import fresh_dir

URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of almost equal vectors: which one to keep, and how many each resembles."""
    return embeddings.near_vectors(_table(spark, data_dir, "embeddings"))


def held_out() -> F.Column:
    """A quarter of the documents, by a checksum of their ids, is never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_classifier(spark: SparkSession, data_dir: str) -> toxicity.Classifier:
    """The toxicity model of a folder's labelled documents."""
    labels = _table(spark, data_dir, "labels").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Labels grow with the documents, so they are never broadcast.
    return toxicity.fit(_table(spark, data_dir, "documents").select("doc_id", "text", "lang").join(labels.hint("merge"), "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    classifier = toxicity_classifier(spark, data_dir)
    scored = toxicity.score_texts(_table(spark, data_dir, "documents").select("doc_id", "lang", "text"), classifier)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= classifier.cut).cast("int").alias("predicted"),
                         (F.col("score") >= toxicity.threshold(classifier, F.col("lang"))).alias("toxic_for_language"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document's text is, judged by labelled texts like it."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_texts(documents, quality.fit(documents, _table(spark, data_dir, "labels").where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document was copied from benchmark items."""
    return decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages' addresses may be crawled."""
    return urls.judge_urls(_table(spark, data_dir, "pages"), URL_RULES).drop("block_score")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report what the files hold."""
    path = fresh_dir(spark, "token-files")
    tokenfiles.write_token_files(_table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return tokenfiles.read_token_files(spark, path)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix of weighted sources."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return hyperminhash.near_documents(_table(spark, data_dir, "documents"), words=3, percent=85)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of each document."""
    return unigram.count_tokens(_table(spark, data_dir, "documents"), unigram.zipf_scores(unigram.model_pieces(tokenizer_file("piece_bpe_32k.model"))))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without strings of 100 bytes that occurred before."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents")).drop("kept")


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs that stand at an earlier place too."""
    return paragraphs.repeated_paragraphs(_table(spark, data_dir, "documents"))
