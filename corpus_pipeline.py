"""From raw documents to token ids: drop poor texts, near copies and test items, hide secrets, encode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.bpe import encode_documents
from lodgeflow.llm.decontaminate import find_leaks
from lodgeflow.llm.labelled import held_out
from lodgeflow.llm.near_duplicates import near_duplicates
from lodgeflow.llm.quality import keep_good, train_quality
from lodgeflow.llm.secrets import find_secrets, redact
from lodgeflow.llm.stored import Workspace


def _with_key(docs: DataFrame, key: Column) -> DataFrame:
    """The key, and all columns as one, so that none can clash with those of an operator."""
    return docs.select(key.alias("key"), F.struct(*docs.columns).alias("row"))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts; it learns from the labelled documents of the raw corpus.

    A null text is judged like an empty one, and repeated rows alike.  Without labels all documents stay.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = train_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels.where(~held_out(F.col("doc_id"), 5, 0)))
    return keep_good(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 per cent of its five-word shingles.

    Of repeated rows one stays.  Rows without id stay, and null and empty texts, which are like nothing else.  Rows with the
    same id and different texts are judged one by one.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text")))
    found = near_duplicates(docs.select(key.alias("doc_id"), "text"), width=5, percent=80)
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    rows = _with_key(docs, key).join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
    return rows.unionByName(docs.where("doc_id IS NULL"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that give away half of a benchmark item.

    Null and empty texts stay; repeated rows stay or go together, with or without an id.
    """
    key = F.xxhash64("doc_id", "text")
    leaks = find_leaks(docs.select(key.alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaking = leaks.select(F.col("doc_id").alias("key")).distinct()
    return _with_key(docs, key).join(leaking, "key", "left_anti").select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret; n_chars follows the new text.

    All rows stay, repeated ones too; null texts stay null and empty ones empty.
    """
    rows = docs.select("doc_id", "text", F.struct(*[name for name in docs.columns if name != "text"]).alias("row"))
    hidden = find_secrets(rows).withColumn("text", redact(F.col("text"), F.col("secrets")))
    length = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))
    changed = {"text": F.col("text"), "n_chars": length}
    return hidden.select(*[changed[name] if name in changed else F.col("row").getField(name) for name in docs.columns]).toDF(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; a null or empty text has none, and repeated rows are encoded alike."""
    return encode_documents(docs)


STAGES = [
    ("quality classifier", drop_poor),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("secret scans", hide_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    work = Workspace(docs, "corpus")
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, sf_dir))
    return docs
