"""Toxicity: a text is as toxic as its most toxic word.

The vectors of a word's letter sequences are averaged into a linear softmax with two classes, and vectors and softmax are
trained together.  Misspelt, inflected and compound forms share most sequences with the words seen in training, so they
score like them.  Labels are for whole texts: training starts with every word sharing its texts' labels, then takes from
each text only the word that the model holds most toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.labelled import held_out, sample_texts
from lodgeflow.llm.linear_svm import fit_sigmoid
from lodgeflow.llm.words import chunks, text_bytes
from lodgeflow.session import ship_package

ORDERS = (3, 4, 5)
BUCKETS = 1 << 18
WIDTH = 8
PRIOR = 1  # neutral sequences added to each word, so that very short words need more to stand out

_LETTER = np.zeros(256, np.uint8)
_LETTER[128:] = np.arange(128, 256)
_LETTER[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1]


def subwords(part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the runs of 3 to 5 bytes within words, the word of each, and where each word starts.

    part has letters in lower case and 0 elsewhere, at its ends too.  One 0 before and after a word belongs to its runs.
    """
    starts = np.flatnonzero((part[1:] != 0) & (part[:-1] == 0)) + 1
    word_at = np.cumsum((part != 0) & (np.concatenate([[0], part[:-1]]) == 0)) - 1
    wide, buckets, owners = part.astype(np.uint32), [], []
    code, inside = wide[:-1] * np.uint32(31) + wide[1:], np.ones(len(part) - 1, bool)
    for n in range(3, max(ORDERS) + 1):
        inside = inside[: len(part) - n + 1] & (part[n - 2 : len(part) - 1] != 0)
        code = code[: len(part) - n + 1] * np.uint32(0x01000193) + wide[n - 1 :]
        found = np.flatnonzero(inside)
        mixed = code[found] * np.uint32(0x9E3779B1)
        buckets.append((mixed ^ (mixed >> np.uint32(15))) & np.uint32(BUCKETS - 1))
        owners.append(word_at[found + 1])
    return np.concatenate(buckets), np.concatenate(owners), starts


def letters_only(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts one after another as subwords() takes them, and the n + 1 offsets of each text's part."""
    lengths = np.diff(offsets)
    part = np.zeros(int(lengths.sum()) + len(lengths) + 2, np.uint8)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    part[np.arange(len(owner)) + owner + 1] = _LETTER[data[offsets[0] : offsets[-1]]]
    return part, np.concatenate([[0], np.cumsum(lengths + 1)]) + 1


@dataclass
class ToxicityModel:
    """The softmax is linear in the average, so each bucket's vector is kept as its share of the log odds."""

    log_odds: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def of_words(self, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each word, and where the words start."""
        buckets, owners, starts = subwords(part)
        total = np.bincount(owners, self.log_odds[buckets], len(starts))
        return total / (np.bincount(owners, minlength=len(starts)) + PRIOR), starts

    def margins(self, texts: pa.Array, empty: float = -10.0) -> np.ndarray:
        """The highest log odds among each text's words."""
        data, offsets = text_bytes(texts)
        result = np.full(len(texts), empty)
        for first, last in chunks(offsets):
            part, cuts = letters_only(data, offsets[first : last + 1])
            odds, starts = self.of_words(part)
            at = np.searchsorted(starts, cuts)
            worded = np.flatnonzero(at[1:] > at[:-1])
            if len(worded):
                result[first + worded] = np.maximum.reduceat(odds, at[worded])
        return result

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.offset, -30, 30)))


def _train(vectors: np.ndarray, softmax: np.ndarray, squares: list[np.ndarray], words: list[np.ndarray], chosen: np.ndarray,
           toxic: np.ndarray, clean: np.ndarray, rate: float) -> None:
    """One step for a batch of words; toxic and clean weigh both classes' log loss.  Step sizes adapt to past gradients."""
    sizes = np.array([len(words[i]) for i in chosen])
    flat, first = np.concatenate([words[i] for i in chosen]), np.concatenate([[0], np.cumsum(sizes)[:-1]])
    average = np.add.reduceat(vectors[flat], first) / (sizes[:, None] + PRIOR)
    odds = average @ (softmax[1] - softmax[0])
    error = (toxic + clean) / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic
    to_softmax = np.stack([-(error @ average), error @ average])
    to_words = error[:, None] * (softmax[1] - softmax[0]) / (sizes[:, None] + PRIOR)
    index, place = np.unique(flat, return_inverse=True)
    own = np.repeat(np.arange(len(chosen)), sizes)
    to_vectors = np.stack([np.bincount(place, to_words[own, k], len(index)) for k in range(WIDTH)], 1)
    squares[0][index] += to_vectors**2
    vectors[index] -= rate * to_vectors / np.sqrt(squares[0][index] + 1e-8)
    squares[1] += to_softmax**2
    softmax -= rate * to_softmax / np.sqrt(squares[1] + 1e-8)


def fit_toxicity(bags: pa.ListArray, toxic: np.ndarray, epochs: int = 3, refinements: int = 8,
                 batch: int = 2048) -> ToxicityModel:
    """bags holds each text's distinct words, as distinct_words() gives them."""
    rng = np.random.default_rng(9)
    log_odds = np.zeros(BUCKETS, np.float32)
    if toxic.all() or not toxic.any():
        return ToxicityModel(log_odds, 0.0, 3.0 if len(toxic) and toxic.all() else -3.0)
    coded = bags.flatten().dictionary_encode()
    names, cuts = coded.dictionary.to_pylist(), np.asarray(bags.offsets) - bags.offsets[0].as_py()
    numbers = np.asarray(coded.indices)
    rows = [numbers[cuts[i] : cuts[i + 1]] for i in range(len(bags))]
    if not names:
        return ToxicityModel(log_odds, 0.0, -3.0)
    buckets, owners, _ = subwords(np.frombuffer(b"\0" + b"\0".join(names) + b"\0", np.uint8))
    order = np.argsort(owners, kind="stable")
    words = np.split(buckets[order], np.cumsum(np.bincount(owners, minlength=len(names)))[:-1])
    text_is_toxic = np.repeat(toxic, np.diff(cuts))
    weights = [np.bincount(numbers[text_is_toxic == of], minlength=len(names)) * len(toxic) / 2 / (toxic == of).sum()
               for of in (True, False)]
    vectors = rng.normal(0, 0.1, (BUCKETS, WIDTH))
    softmax = rng.normal(0, 0.1, (2, WIDTH))
    squares = [np.zeros_like(vectors), np.zeros_like(softmax)]
    for _ in range(epochs):
        for chosen in np.array_split(rng.permutation(len(names)), max(1, len(names) // batch)):
            _train(vectors, softmax, squares, words, chosen, weights[0][chosen], weights[1][chosen], 0.1)
    full = np.array([i for i, row in enumerate(rows) if len(row)])
    sizes = np.array([len(w) for w in words])
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    flat = np.concatenate(words)

    def most_toxic() -> tuple[np.ndarray, np.ndarray]:
        log_odds[:] = vectors @ (softmax[1] - softmax[0])
        odds = np.add.reduceat(log_odds[flat], first) / (sizes + PRIOR)
        top = np.array([rows[i][odds[rows[i]].argmax()] for i in full])
        return top, odds[top]

    share = {True: len(toxic) / 2 / toxic.sum(), False: len(toxic) / 2 / (~toxic).sum()}
    for _ in range(refinements):
        top, _ = most_toxic()
        for chosen in np.array_split(rng.permutation(len(full)), max(1, len(full) // 256)):
            y = toxic[full[chosen]]
            _train(vectors, softmax, squares, words, top[chosen], y * share[True], ~y * share[False], 0.05)
    slope, offset = fit_sigmoid(most_toxic()[1], toxic[full])
    return ToxicityModel(log_odds, slope, offset)


def distinct_words(texts: pa.Array) -> Iterator[list[bytes]]:
    """Each text's distinct words in lower case, in order."""
    data, offsets = text_bytes(texts)
    for i in range(len(texts)):
        yield sorted(set(_LETTER[data[offsets[i] : offsets[i + 1]]].tobytes().replace(b"\0", b" ").split()))


def train_toxicity(documents: DataFrame, labels: DataFrame, per_label: int = 5000) -> ToxicityModel:
    """Fit on at most per_label documents of each label.  labels has doc_id and label (1: toxic, 0: not)."""
    ship_package(documents.sparkSession)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = pa.array(list(distinct_words(batch.column(0))), pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([bags, batch.column(1).cast(pa.int32())], ["words", "label"])

    sample = sample_texts(documents, labels, per_label).mapInArrow(words, "words array<binary>, label int").toArrow()
    bags = pa.concat_arrays(sample.column("words").chunks) if sample.num_rows else pa.array([], pa.list_(pa.binary()))
    return fit_toxicity(bags, sample.column("label").to_numpy() == 1)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row (doc_id, score) for each document; texts that are null or have no word score near 0."""
    ship_package(documents.sparkSession)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(batch.column(1)), pa.float64())], ["doc_id", "score"])

    ids = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scores, f"doc_id {ids}, score double")


def run_toxicity_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Score every document; learn only from labelled documents outside the held-out fifth."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = train_toxicity(documents, labels.where(~held_out(F.col("doc_id"), 5, 0)))
    return score_toxicity(documents, model).select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
