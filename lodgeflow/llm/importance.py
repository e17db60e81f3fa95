"""Importance resampling: draw documents whose words and word pairs are distributed like those of a target text.

Each word and each pair of neighbouring words falls into one of 10,000 buckets.  A bucket's gain is the logarithm of how much
more often the target uses it than the corpus does, and a document's weight is the mean gain of its features.  Random noise
added to the weights (the Gumbel top-k trick) turns taking the highest scores into drawing without replacement.

The sums of counts times gains are worked out on bits.  Plane i of a document has a bit for each bucket whose count contains
2**i, and the gains are cut into planes in the same way, the last one standing for the sign.  Two planes share popcount(a & b)
buckets, each worth 2**(i + j), so whole numbers come out exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.llm.stored import Workspace
from lodgeflow.llm.terms import term_chunks
from lodgeflow.session import ship_package

BUCKETS = 10_000
ROWS = 128  # documents whose counts are spread over all buckets at once
LONG = 64  # bytes; the few longer words are hashed one by one
LEAST_WORDS = 20

_START = np.uint32(0xFFFFFFFF)
_TABLE = np.array([zlib.crc32(bytes([i ^ 255])) ^ 0xFF000000 for i in range(256)], np.uint32)  # how a byte changes a value of 0


def crc32(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, value: np.ndarray) -> np.ndarray:
    """zlib.crc32(data[start : start + length], value) for many strings at once."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    state = value[order] ^ _START
    n_long = int(np.searchsorted(-lengths, -LONG))
    for i in range(n_long):
        state[i] = zlib.crc32(data[starts[i] : starts[i] + lengths[i]].tobytes(), int(state[i] ^ _START)) ^ 0xFFFFFFFF
    live = np.searchsorted(-lengths, -np.arange(LONG), "left")  # how many strings have a byte at each place
    for place in range(int(lengths[n_long]) if n_long < len(lengths) else 0):
        part = slice(n_long, int(live[place]))
        state[part] = _TABLE[(state[part] ^ data[starts[part] + place]) & np.uint32(255)] ^ (state[part] >> np.uint32(8))
    out = np.empty_like(state)
    out[order] = state ^ _START
    return out


def features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks (first text, end, buckets, the text of each bucket, words of each text) of all words and pairs of words."""
    for first, last, data, offsets in term_chunks(texts):
        inside = np.concatenate([[False], data != 32, [False]])
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True  # a text's last word and the next one's first don't touch
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        owner = np.searchsorted(offsets, starts, "right") - 1
        single = crc32(data, starts, ends - starts, np.zeros(len(starts), np.uint32))
        joined = np.flatnonzero(owner[1:] == owner[:-1])
        spaced = crc32(np.array([32], np.uint8), np.zeros(len(joined), np.int64), np.ones(len(joined), np.int64), single[joined])
        double = crc32(data, starts[joined + 1], (ends - starts)[joined + 1], spaced)
        yield (first, last, np.concatenate([single, double]) % np.uint32(BUCKETS), np.concatenate([owner, owner[joined]]),
               np.bincount(owner, minlength=last - first))


def bucket_counts(documents: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, buckets, _, _ in features(batch.column(0)):
                total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["bucket", "n"])

    found = documents.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in the target over its share in the corpus, rounded down."""
    target, corpus = target.astype(float), corpus.astype(float)
    ratio = (target + 1) * (corpus.sum() + BUCKETS) / ((corpus + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def planes(numbers: np.ndarray, bits: int) -> np.ndarray:
    """The lowest bits of whole numbers, one plane a bit: its last axis packs 64 numbers into each word."""
    padded = np.zeros((*numbers.shape[:-1], -(-numbers.shape[-1] // 64) * 64), numbers.dtype)
    padded[..., : numbers.shape[-1]] = numbers
    return np.stack([np.packbits((padded >> i & 1).astype(bool), axis=-1).view(np.uint64) for i in range(bits)])


def sliced_sums(counts: np.ndarray, gain_planes: np.ndarray) -> np.ndarray:
    """For each row of counts the sum of counts times gains; the last gain plane counts as negative (two's complement)."""
    total = np.zeros(len(counts), np.int64)
    sign = len(gain_planes) - 1
    for i, own in enumerate(planes(counts, int(counts.max(initial=0)).bit_length()) if counts.any() else ()):
        for j, gains in enumerate(gain_planes):
            shared = np.bitwise_count(own & gains).sum(-1, dtype=np.int64) << (i + j)
            total += -shared if j == sign else shared
    return total


def importance_weights(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """Rows (doc_id, n_words, n_features, weight); a text without words has weight 0."""
    ship_package(documents.sparkSession)
    gain_planes = planes(gains, int(np.abs(gains).max(initial=0)).bit_length() + 1)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, total = np.zeros((3, batch.num_rows), np.int64)
            for first, last, buckets, owner, words in features(batch.column(1)):
                n_words[first:last] = words
                n_features[first:last] = np.bincount(owner, minlength=last - first)
                order = np.argsort(owner, kind="stable")
                buckets, owner = buckets[order].astype(np.int64), owner[order]
                for row in range(0, last - first, ROWS):
                    a, b = np.searchsorted(owner, [row, row + ROWS])
                    rows = min(ROWS, last - first - row)
                    counts = np.bincount((owner[a:b] - row) * BUCKETS + buckets[a:b], minlength=rows * BUCKETS).reshape(rows, BUCKETS)
                    total[first + row : first + row + rows] = sliced_sums(counts, gain_planes)
            weight = total // np.maximum(n_features, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (n_words, n_features, weight))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    ids = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(weigh, f"doc_id {ids}, n_words bigint, n_features bigint, weight bigint")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a standard Gumbel number, rounded down; it depends on seed and id alone."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """One row (doc_id, n_features, weight, score, rank) for each document: the drawn ones are ranked from 1, the others have no rank.

    Of the documents with at least LEAST_WORDS words the given percentage is drawn, those with the highest scores; equal
    scores go by doc_id.  Null and empty texts have no features and weight 0.  Repeated rows are drawn one by one.
    """
    work = Workspace(documents, "resample")
    gains = bucket_gains(bucket_counts(target), bucket_counts(documents))
    scored = work.keep(importance_weights(documents, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)))
    able = F.col("n_words") >= LEAST_WORDS
    # Scores are whole numbers from a fixed range and noise spreads them, so their counts are a small table and no score is hot
    counts = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    counts = work.keep(counts.withColumn("above", F.coalesce(F.sum("n").over(above), F.lit(0))))
    wanted = (counts.agg(F.sum("n")).first()[0] or 0) * percent // 100
    last = counts.where(F.col("above") < wanted).agg(F.min("score")).first()[0]
    chosen = able & (F.col("score") >= last) if last is not None else F.lit(False)
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = scored.where(chosen).join(F.broadcast(counts.select("score", "above")), "score").withColumn("rank", F.col("above") + place)
    columns = ["doc_id", "n_features", "weight", "score"]
    drawn = ranked.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
    return drawn.unionByName(scored.where(~chosen).select(*columns, F.lit(None).cast("long").alias("rank")))


def run_importance_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the documents so that they resemble the benchmark's texts."""
    return resample(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
