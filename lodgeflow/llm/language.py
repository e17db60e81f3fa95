"""Language identification in two steps: first the family, then one-versus-one classifiers between its languages.

Closely related languages share most of their letter sequences.  A classifier that only has to separate two of them can
put all its weight on what differs, which one trained on every language at once can't.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.labelled import held_out, sample_texts
from lodgeflow.llm.linear_svm import fit_svm
from lodgeflow.llm.words import chunks, text_bytes
from lodgeflow.session import ship_package

#: Families of common languages by ISO 639-1 code; any other code is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "turkic": ("az", "kk", "tr", "uz"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
UNKNOWN = "und"
ORDERS = (2, 3, 4)
BUCKETS = 1 << 16
SCALE = 20.0  # brings shares of letter sequences to a size that suits the hinge loss

_LETTER = np.full(256, 32, np.uint8)
_LETTER[128:] = np.arange(128, 256)
_LETTER[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1]


def letter_sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of 2 to 4 bytes, one row an order, and which text each position belongs to.

    ASCII counts in lower case, and whatever isn't a letter in it as a space; each text has a space before and after.
    """
    lengths = np.diff(offsets)
    part = np.full(int(lengths.sum()) + 4 * len(lengths) + 4, 32, np.uint32)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    part[np.arange(len(owner)) + 4 * owner + 1] = _LETTER[data[offsets[0] : offsets[-1]]]
    n = len(part) - 3
    pair = part[: n] | part[1 : n + 1] << 8
    triple = pair | part[2 : n + 2] << 16
    codes = np.stack([pair, triple, triple | part[3 : n + 3] << 24])
    codes = (codes * np.uint32(0x9E3779B1) + np.arange(3, dtype=np.uint32)[:, None] * np.uint32(0x85EBCA6B)) >> np.uint32(16)
    return codes, np.repeat(np.arange(len(lengths)), lengths + 4)


def shares(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct buckets with their share of all its letter sequences."""
    data, offsets = text_bytes(texts)
    for i in range(len(texts)):
        codes, _ = letter_sequences(data, offsets[i : i + 2])
        found, counts = np.unique(codes, return_counts=True)
        yield found.astype(np.int32), counts / codes.size


@dataclass
class LanguageModel:
    """Linear classifiers between pairs of families and pairs of languages of one family: a weight column for each pair."""

    families: list[str]
    languages: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    biases: np.ndarray

    def _winners(self, margins: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Who wins most of the duels (then by the larger sum of margins), and how surely it wins its closest one."""
        votes, least = np.zeros((len(margins), len(names))), np.full((len(margins), len(names)), np.inf)
        for k, (a, b) in enumerate(self.pairs):
            if a in names and b in names:
                for name, margin in ((a, margins[:, k]), (b, -margins[:, k])):
                    column = names.index(name)
                    votes[:, column] += (margin > 0) + np.tanh(margin) / 1e3
                    least[:, column] = np.minimum(least[:, column], margin)
        best = votes.argmax(1)
        return best, 1 / (1 + np.exp(-np.clip(2 * least[np.arange(len(best)), best], -30, 30)))

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 to 1; texts without letters are of unknown language, score 0."""
        data, offsets = text_bytes(texts)
        margins = np.zeros((len(texts), len(self.pairs)))
        for first, last in chunks(offsets):
            codes, owner = letter_sequences(data, offsets[first : last + 1])
            count = np.bincount(owner, minlength=last - first) * len(ORDERS)
            for k in range(len(self.pairs)):
                each = self.weights[:, k][codes].sum(0)[: len(owner)]
                margins[first:last, k] = np.bincount(owner[: len(each)], each, last - first) / count
        margins = margins * SCALE + self.biases
        family, score = self._winners(margins, self.families)
        names = np.full(len(texts), UNKNOWN, object)
        for f, name in enumerate(self.families):
            chosen = np.flatnonzero(family == f)
            language, certain = self._winners(margins[chosen], self.languages[name])
            names[chosen] = np.array(self.languages[name], object)[language]
            score[chosen] *= certain
        wordless = ~np.asarray(pc.match_substring_regex(pc.fill_null(texts, ""), r"\p{L}"))
        names[wordless], score[wordless] = UNKNOWN, 0.0
        return list(names), score


def fit_languages(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[str], cost: float = 10.0) -> LanguageModel:
    """Fit a classifier for each pair of families, and for each pair of languages within a family."""
    known = np.array(labels, object)
    family = np.array([FAMILY_OF.get(x, x) for x in labels], object)
    languages = {f: sorted(set(known[family == f])) for f in sorted(set(family))}
    duels = [(family, pair) for pair in combinations(languages, 2)]
    duels += [(known, pair) for own in languages.values() for pair in combinations(own, 2)]
    weights, biases = np.zeros((BUCKETS, len(duels)), np.float32), np.zeros(len(duels))
    for k, (names, (a, b)) in enumerate(duels):
        chosen = np.flatnonzero((names == a) | (names == b))
        own = [(rows[i][0], rows[i][1] * SCALE) for i in chosen]
        weights[:, k], biases[k] = fit_svm(own, np.where(names[chosen] == a, 1, -1), BUCKETS, cost)
    return LanguageModel(list(languages), languages, [pair for _, pair in duels], weights, biases)


def train_languages(documents: DataFrame, per_language: int = 1500) -> LanguageModel:
    """Fit on at most per_language documents of each language; a null lang teaches nothing."""
    ship_package(documents.sparkSession)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(shares(batch.column(0)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.list_(pa.int32())), pa.array([r[1] for r in rows], pa.list_(pa.float64())), batch.column(1)],
                ["buckets", "shares", "lang"])

    labels = documents.select("doc_id", F.col("lang").alias("label"))
    sample = sample_texts(documents, labels, per_language).mapInArrow(
        features, "buckets array<int>, shares array<double>, lang string").toArrow()
    rows = [(np.asarray(a.values), np.asarray(b.values)) for a, b in zip(sample.column(0), sample.column(1))]
    return fit_languages(rows, sample.column("lang").to_pylist())


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """One row (doc_id, lang_pred, score) for each document; "und" and 0 for a text that is null or has no letter."""
    ship_package(documents.sparkSession)

    def predictions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score = model.predict(batch.column(1)) if batch.num_rows and model.families else ([UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(score, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    ids = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(predictions, f"doc_id {ids}, lang_pred string, score double")


def run_identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; learn only from documents outside the held-out quarter."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train_languages(documents.where(~held_out(F.col("doc_id"), 4, 2)))
    return identify_languages(documents, model).select(
        "doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score")
