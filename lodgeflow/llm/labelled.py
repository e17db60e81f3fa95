"""Choosing the labelled rows that a classifier learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id, written as text, modulo folds equals fold; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def sample_per_label(labels: DataFrame, per_label: int) -> DataFrame:
    """At most per_label rows (doc_id, label) of each label, chosen by a hash of the id.

    Rows without id or label are left out.  A document listed repeatedly counts once, with its largest label.
    """
    known = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    known = known.withColumn("_hash", F.xxhash64("doc_id")).withColumn("_slice", F.shiftright("_hash", 48))
    # counts of 65,536 slices of the hash range tell where a label's sample ends, so only slightly more rows are ranked
    before = Window.partitionBy("label").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = known.groupBy("label", "_slice").agg(F.count("*").alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    near = known.join(slices.where(F.col("_before") < per_label).select("label", "_slice"), ["label", "_slice"], "left_semi")
    order = Window.partitionBy("label").orderBy("_hash", "doc_id")
    return near.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_label).select("doc_id", "label")


def sample_texts(documents: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Rows (text, label) of the sample.

    The sample has per_label rows a label at most, so it is small enough to broadcast, and texts are not shuffled.
    """
    sample = sample_per_label(labels, per_label)
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
