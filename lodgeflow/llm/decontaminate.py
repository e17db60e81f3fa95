"""Benchmark decontamination by greedy string tiling.

Documents and test items that share a run of words are compared word by word: the longest common run is marked, then the
next longest of what is unmarked, and so on.  The marked share of an item tells how much of it a document gives away,
whatever order its passages come in.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.llm.stored import Workspace
from lodgeflow.llm.words import shingle_hashes, word_lists
from lodgeflow.session import ship_package

RUN = 5  # words; shorter common runs happen by chance, so a shorter item counts only as a whole
BASE = 0x9E3779B97F4A7C15  # of the running hashes
FILTER_BITS = 22  # the filter that finds possible runs while documents are read has 2**22 places, however many items there are


class Runs:
    """Karp-Rabin hashes of all runs of a word sequence, of any length: each follows from sums that run over the words."""

    def __init__(self, words: np.ndarray, size: int):
        """Hashes of two sequences compare if both were given the same size, that of the longer one at least."""
        self.words, self.taken = words, words == 0
        with np.errstate(over="ignore"):
            self.powers = np.cumprod(np.full(size + 1, BASE, np.uint64))
            self.sums = np.concatenate([[np.uint64(0)], np.cumsum(words * self.powers[: len(words)])])

    def hashes(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the runs of n words that are all free, and the hash of each."""
        taken = np.concatenate([[0], np.cumsum(self.taken)])
        starts = np.flatnonzero(taken[n:] == taken[: len(taken) - n])
        return starts, (self.sums[starts + n] - self.sums[starts]) * self.powers[len(self.powers) - 1 - starts]

    def take(self, start: int, n: int) -> None:
        self.taken[start : start + n] = True


def _common(text: Runs, test: Runs, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Free runs of n words that both have: starts and hashes in the text, then in the test."""
    (i, own), (j, other) = text.hashes(n), test.hashes(n)
    here, there = np.isin(own, other), np.isin(other, own)
    return i[here], own[here], j[there], other[there]


def tile(text: np.ndarray, test: np.ndarray, least: int = RUN) -> list[tuple[int, int, int]]:
    """Tiles (place in text, place in test, words) of two sequences of word hashes: no word is in two tiles, longer ones go first.

    A word of 0 stands for a gap.  Where two runs have the same length, the one that comes first in the test is marked first.
    """
    size = max(len(text), len(test))
    text, test = Runs(text, size), Runs(test, size)
    tiles, longest = [], min(len(text.words), len(test.words))
    while longest >= least:
        low, high = least - 1, longest  # a common run holds all shorter ones, so the longest is found by halving
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(_common(text, test, middle)[0]) else (low, middle - 1)
        longest = low
        if longest < least:
            break
        places, before = defaultdict(deque), len(tiles)
        i, own, j, other = _common(text, test, longest)
        for start, key in zip(i.tolist(), own.tolist()):
            places[key].append(start)
        for start, key in zip(j.tolist(), other.tolist()):
            if test.taken[start : start + longest].any():
                continue
            queue = places[key]
            while queue and text.taken[queue[0] : queue[0] + longest].any():
                queue.popleft()
            if queue and (text.words[queue[0] : queue[0] + longest] == test.words[start : start + longest]).all():
                tiles.append((queue[0], start, longest))
                text.take(queue[0], longest)
                test.take(start, longest)
        if len(tiles) == before:  # only hashes agreed
            longest -= 1
    return tiles


def _item_words(benchmark: DataFrame) -> DataFrame:
    """Rows (item_id, words, runs, times) of items that have words, with how often each run occurs; fewer than RUN words are a single run."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = list(word_lists(batch.column(1)))
            runs, times = zip(*(np.unique(shingle_hashes(w, RUN), return_counts=True) for w in words)) if words else ((), ())
            columns = [pa.array([x.view(np.int64) for x in rows], pa.list_(pa.int64())) for rows in (words, runs, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["item_id", "words", "runs", "times"])

    ids = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").mapInArrow(scan, f"item_id {ids}, words array<bigint>, runs array<bigint>, times array<bigint>").where("size(runs) > 0")


def _possible_parts(documents: DataFrame, known: dict[int, np.ndarray]) -> DataFrame:
    """Rows (doc_id, words, runs) of documents with runs that pass the filter, and only the words in these runs.

    known has a filter for each length of run.  A 0 stands for the words between.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, words, runs = [], [], []
            for i, own in enumerate(word_lists(batch.column(1))):
                inside, found = np.zeros(len(own) + 1, bool), []
                for length, places in known.items():
                    hashes = shingle_hashes(own, length) if len(own) >= length else own[:0]
                    hits = np.flatnonzero(places[hashes & np.uint64(len(places) - 1)])
                    if len(hits):
                        found.append(hashes[hits])
                        for n in range(length):
                            inside[hits + n] = True
                if found:
                    edge = ~inside[1:] & inside[:-1]
                    rows.append(i)
                    words.append(np.where(inside[:-1], own, np.uint64(0))[inside[:-1] | np.concatenate([[False], edge[:-1]])].view(np.int64))
                    runs.append(np.unique(np.concatenate(found)).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(words, pa.list_(pa.int64())),
                                              pa.array(runs, pa.list_(pa.int64()))], ["doc_id", "words", "runs"])

    ids = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {ids}, words array<bigint>, runs array<bigint>")


def _seeds(items: DataFrame, parts: DataFrame, coverage: float) -> DataFrame:
    """Rows (run, item) of runs of which every document that covers enough of the item has at least one.

    Tiles that cover an item's words in part hold at least a fifth as many of its runs.  So the most frequent runs can be left
    out as long as they are fewer than that, and documents that share only common phrases with many items don't meet them.
    """
    seen = parts.select(F.explode("runs").alias("run")).groupBy("run").agg(F.count("*").alias("seen"))
    runs = items.select("item", F.size("words").alias("size"), F.explode(F.arrays_zip("runs", "times")).alias("x")).select(
        "item", "size", F.col("x.runs").alias("run"), F.col("x.times").alias("times")).join(seen, "run")
    common_first = Window.partitionBy("item").orderBy(F.desc("seen"), "run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    needed = F.ceil(F.col("size") * coverage / RUN)
    return runs.withColumn("upto", F.sum("times").over(common_first)).where(F.col("upto") >= needed).select("run", "item")


def find_leaks(documents: DataFrame, benchmark: DataFrame, coverage: float = 0.5) -> DataFrame:
    """Rows (doc_id, item_id, coverage, tiles): documents that hold at least the given share of a test item's words.

    An item of fewer than RUN words is found only as a whole.  Null or empty texts match nothing.  Repeated rows are reported repeatedly.
    """
    ship_package(documents.sparkSession)
    work = Workspace(documents, "leaks")
    items = work.keep(_item_words(benchmark).withColumn("item", F.monotonically_increasing_id()))
    item_runs = items.select(F.least(F.size("words"), F.lit(RUN)).alias("length"), F.explode("runs").alias("run"))
    places = item_runs.select("length", F.col("run").bitwiseAND(F.lit(2**FILTER_BITS - 1)).alias("place")).distinct().toArrow()
    lengths, known = places.column(0).to_numpy(), {}
    for length in np.unique(lengths).tolist():
        known[length] = np.zeros(2**FILTER_BITS, bool)
        known[length][places.column(1).to_numpy()[lengths == length]] = True
    parts = work.keep(_possible_parts(documents, known).withColumn("part", F.monotonically_increasing_id()))
    pairs = parts.select("part", F.explode("runs").alias("run")).join(_seeds(items, parts, coverage), "run").select("part", "item").distinct()
    pairs = pairs.join(parts.select("part", "doc_id", "words"), "part").join(items.select("item", "item_id", F.col("words").alias("test")), "item")

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, tests = ([row.values.to_numpy().view(np.uint64) for row in batch.column(k)] for k in (2, 3))
            tiles = [tile(text, test, min(RUN, len(test))) for text, test in zip(texts, tests)]
            shares = [sum(n for _, _, n in found) / len(tests[i]) for i, found in enumerate(tiles)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(shares, pa.float64()), pa.array(map(len, tiles), pa.int64())],
                                             ["doc_id", "item_id", "coverage", "tiles"])

    types = [frame.schema[name].dataType.simpleString() for frame, name in ((documents, "doc_id"), (benchmark, "item_id"))]
    found = pairs.select("doc_id", "item_id", "words", "test").mapInArrow(
        cover, f"doc_id {types[0]}, item_id {types[1]}, coverage double, tiles bigint")
    return found.where(F.col("coverage") >= coverage)


def run_find_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that gives away half of a benchmark item or more."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
