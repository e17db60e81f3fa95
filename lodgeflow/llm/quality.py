"""Text quality: a support vector machine over n-gram indicators scaled by naive Bayes log-count ratios.

Low quality shows in how a text is built, not in what it says.  Each word therefore becomes a token for its shape (its
runs of capitals, small letters, digits and single symbols) or, if it repeats the word before it, a token for that.  The
indicators are runs of one to three tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.labelled import held_out, sample_texts
from lodgeflow.llm.linear_svm import fit_sigmoid, fit_svm
from lodgeflow.llm.words import chunks, hash_words, shingle_hashes, text_bytes
from lodgeflow.session import ship_package

BUCKETS = 1 << 18
REPEATED = np.uint64(77)

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("A") : ord("Z") + 1] = 1
_SHAPE[ord("a") : ord("z") + 1] = 2
_SHAPE[128:] = 2
_SHAPE[ord("0") : ord("9") + 1] = 3


def _shapes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash for the shape of each word: equal neighbouring classes of characters count once."""
    part, cuts = _SHAPE[data[offsets[0] : offsets[-1]]], offsets - offsets[0]
    keep = np.ones(len(part), bool)
    keep[1:] = part[1:] != part[:-1]
    keep[cuts[:-1][cuts[:-1] < len(part)]] = True
    return hash_words(part[keep], np.concatenate([[0], np.cumsum(keep)])[cuts])[0]


def indicators(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the distinct buckets of its runs of one to three tokens."""
    data, offsets = text_bytes(texts)
    for first, last in chunks(offsets):
        part = offsets[first : last + 1]
        words, cuts = hash_words(data, part)
        shapes = _shapes(data, part)
        for i in range(last - first):
            own, tokens = words[cuts[i] : cuts[i + 1]], shapes[cuts[i] : cuts[i + 1]].copy()
            tokens[1:][own[1:] == own[:-1]] = REPEATED
            grams = [shingle_hashes(tokens, n) for n in (1, 2, 3)[: max(1, len(tokens))]]
            yield np.unique(np.concatenate(grams) & np.uint64(BUCKETS - 1)).astype(np.int32)


@dataclass
class QualityModel:
    """Adds up a weight for each indicator; slope and offset turn the sum into a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, rows: Iterator[np.ndarray]) -> np.ndarray:
        margins = np.array([self.weights[row].sum() for row in rows], float)
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def fit_quality(rows: list[np.ndarray], good: np.ndarray, cost: float = 0.1) -> QualityModel:
    """Scale every indicator by the log ratio of its smoothed frequencies in both classes, then fit the hinge loss.

    With no row of one class, all texts score near the other class; with no rows at all they score 0.5.
    """
    if good.all() or not good.any():
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0, 0.0 if not len(good) else 3.0 if good.all() else -3.0)
    shares = []
    for of_class in (good, ~good):
        counts = 1.0 + np.bincount(np.concatenate([rows[i] for i in np.flatnonzero(of_class)]), minlength=BUCKETS)
        shares.append(counts / (of_class.sum() + 2))
    ratio = np.log(shares[0] / shares[1])
    weights, _ = fit_svm([(row, ratio[row]) for row in rows], np.where(good, 1, -1), BUCKETS, cost)
    weights = (weights * ratio).astype(np.float32)
    slope, offset = fit_sigmoid(np.array([weights[row].sum() for row in rows], float), good)
    return QualityModel(weights, slope, offset)


def train_quality(documents: DataFrame, labels: DataFrame, per_label: int = 4000) -> QualityModel:
    """Fit on at most per_label documents of each label.  labels has doc_id and label (1: good, 0: poor)."""
    ship_package(documents.sparkSession)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(list(indicators(batch.column(0))), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([rows, batch.column(1).cast(pa.int32())], ["features", "label"])

    sample = sample_texts(documents, labels, per_label).mapInArrow(features, "features array<int>, label int").toArrow()
    rows = [np.asarray(row.values) for row in sample.column("features")]
    return fit_quality(rows, sample.column("label").to_numpy() == 1)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """One row (doc_id, score) for each document; score is near 1 for good texts.  A null text scores as an empty one."""
    ship_package(documents.sparkSession)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(model.score(indicators(batch.column(1))), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "score"])

    ids = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scores, f"doc_id {ids}, score double")


def keep_good(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The documents, with all their columns, whose score reaches the threshold."""
    ship_package(documents.sparkSession)
    text = documents.columns.index("text")

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(indicators(batch.column(text))) >= threshold))

    return documents.mapInArrow(good, documents.schema)


def run_quality_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document; learn only from labelled documents outside the held-out fifth."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = train_quality(documents, labels.where(~held_out(F.col("doc_id"), 5, 0)))
    return score_quality(documents, model).select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
