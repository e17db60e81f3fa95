"""Removal of long repeated strings, within and across documents, as longest-previous-factor arrays find them.

In a suffix array of all texts, the suffixes that share their first `least` bytes stand in one run.  A place has an earlier
match of that length, to its previous or next smaller neighbour, exactly if it isn't the smallest place in its run.  So the
suffixes need not be sorted: they are grouped by what they start with, which spreads over a cluster.

Most places are settled in bulk.  Every string of `least` bytes is assigned to the smallest hashed piece in it, so equal
strings are assigned alike.  Neighbouring strings with the same piece form a stretch.  A stretch that occurs twice repeats as
a whole, one whose piece occurs once doesn't repeat at all.  The others are cut into blocks of strings that start at about
the same distance before the piece.  Only in blocks whose common core repeats is each suffix looked at by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.stored import Workspace
from lodgeflow.llm.words import chunks, mix, text_bytes
from lodgeflow.session import ship_package

BLOCK = 16  # strings
_PLACE_BITS = np.uint64(30)
_PLACE = np.uint64(2**30 - 1)


def piece_size(least: int) -> int:
    """Bytes in a piece: a power of two, up to a quarter of a string but 16 at least.

    Short pieces, such as common phrases, also stand in strings that have nothing else in common.
    """
    return max(16, 1 << (least // 4).bit_length() - 1)


def stretches(part: np.ndarray, cuts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First place, number of strings, and place and hash of the piece of each stretch in the texts part[cuts[i]:cuts[i + 1]]."""
    none = np.zeros(0, np.int64)
    if len(part) < least:
        return none, none, none, none
    values = part.astype(np.uint64)
    width = 1
    while width < 8:  # eight bytes to a value
        values = values[:-width] | values[width:] << np.uint64(8 * width)
        width *= 2
    pieces, size = values, piece_size(least)
    while width < size:
        pieces = mix(mix(pieces[:-width]) + pieces[width:])
        width *= 2
    lowest = (pieces & ~_PLACE) | np.arange(len(pieces), dtype=np.uint64)
    reach, width = least - size + 1, 1
    while 2 * width <= reach:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if reach > width:
        lowest = np.minimum(lowest[: len(lowest) - reach + width], lowest[reach - width :])
    inside = np.zeros(len(part) + 1, np.int32)
    long = np.flatnonzero(np.diff(cuts) >= least)
    np.add.at(inside, cuts[long], 1)
    np.add.at(inside, cuts[long + 1] - least + 1, -1)
    places = np.flatnonzero(np.cumsum(inside))
    if not len(places):
        return none, none, none, none
    chosen = (lowest[places] & _PLACE).astype(np.int64)
    new = np.ones(len(places), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (places[1:] != places[:-1] + 1)
    first = np.flatnonzero(new)
    return places[first], np.diff(np.append(first, len(places))), chosen[first], pieces[chosen[first]].view(np.int64)


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def _all_stretches(documents: DataFrame, least: int) -> DataFrame:
    """Rows (row, at, strings, middle, piece, content): each stretch with place and hash of its piece and a hash of its bytes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, last in chunks(offsets):
                part, cuts = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                at, strings, middle, piece = stretches(part, cuts, least)
                view, ends = memoryview(np.ascontiguousarray(part)), at + strings + least - 1
                content = np.array([xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(at.tolist(), ends.tolist())], np.uint64)
                text = np.searchsorted(cuts, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + first)), pa.array(at - cuts[text]), pa.array(strings), pa.array(middle - cuts[text]), pa.array(piece),
                     pa.array(content.view(np.int64))], ["row", "at", "strings", "middle", "piece", "content"])

    return documents.select("row", "text").mapInArrow(scan, "row bigint, at bigint, strings bigint, middle bigint, piece bigint, content bigint")


def _blocks(texts: DataFrame, least: int) -> DataFrame:
    """Rows (piece, block, core, row, at, starts): the blocks of the stretches in parts.

    core is a hash of the bytes that any string of that block has, starts has one for each string in it.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                view, found = memoryview(batch.column(1)[i].as_py().encode()), []
                for part in batch.column(2)[i].as_py():
                    at, end, middle = part["at"], part["at"] + part["strings"], part["middle"]
                    while at < end:
                        block = (middle - at) // BLOCK
                        last = middle - block * BLOCK  # the latest start in this block
                        stop = min(end, last + 1)
                        core = _signed(xxhash.xxh3_64_intdigest(view[last : last - BLOCK + 1 + least]))
                        found.append((part["piece"], block, core, at, stop - at, _signed(xxhash.xxh3_64_intdigest(view[at : stop - 1 + least]))))
                        at = stop
                columns = [pa.array(column, pa.int64()) for column in zip(*found)]
                yield pa.RecordBatch.from_arrays([pa.array([batch.column(0)[i].as_py()] * len(found), pa.int64()), *columns],
                                                 ["row", "piece", "block", "core", "at", "strings", "content"])

    return texts.select("row", "text", "parts").mapInArrow(
        scan, "row bigint, piece bigint, block bigint, core bigint, at bigint, strings bigint, content bigint")


def _suffixes(texts: DataFrame, least: int) -> DataFrame:
    """Rows (row, core, at, starts): for each block in parts, hashes of the first `least` bytes of its suffixes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                view = memoryview(batch.column(1)[i].as_py().encode())
                parts = batch.column(2)[i].as_py()
                starts = [[_signed(xxhash.xxh3_64_intdigest(view[a : a + least])) for a in range(p["at"], p["at"] + p["strings"])] for p in parts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(0)[i].as_py()] * len(parts), pa.int64()), pa.array([p["core"] for p in parts], pa.int64()),
                     pa.array([p["at"] for p in parts], pa.int64()), pa.array(starts, pa.list_(pa.int64()))], ["row", "core", "at", "starts"])

    return texts.select("row", "text", "parts").mapInArrow(scan, "row bigint, core bigint, at bigint, starts array<bigint>")


def _settle(found: DataFrame, group: list[str], fields: list[str], keep_first: bool, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """Places of the rows of found that repeat as a whole, and the first copies of those that may repeat in part.

    Rows of one group may share strings; those with the same content share all.
    """
    kinds = work.keep(found.groupBy(*group, "content").agg(F.count("*").alias("copies"), F.min(F.struct("row", "at", *fields)).alias("first")))
    whole = found.join(kinds.where("copies > 1"), [*group, "content"])
    if keep_first:
        whole = whole.where("row != first.row OR at != first.at")
    mixed = kinds.groupBy(*group).agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest")).where(
        "kinds > 1" if keep_first else "kinds > 1 AND fewest = 1").select(*group)
    return whole.select("row", "at", "strings"), kinds.join(mixed, group).select(*group, "first.*")


def find_repeats(documents: DataFrame, least: int = 400, keep_first: bool = True) -> DataFrame:
    """Rows (row, places) for documents (row, text): where strings of least bytes start that occur elsewhere, too.

    places has ranges (at, strings).  With keep_first, the first copy of each string, by row and place, isn't listed.  Rows
    with equal numbers have to have equal texts; each still counts as a document.
    """
    ship_package(documents.sparkSession)
    work = Workspace(documents, "repeats")
    found = work.keep(_all_stretches(documents, least))
    whole, parts = _settle(found, ["piece"], ["strings", "middle"], keep_first, work)
    parts = parts.groupBy("row").agg(F.collect_list(F.struct("at", "strings", "middle", "piece")).alias("parts"))
    texts = work.keep(documents.join(parts, "row").dropDuplicates(["row"]))
    blocks, parts = _settle(work.keep(_blocks(texts, least)), ["piece", "block", "core"], ["strings"], keep_first, work)
    parts = parts.groupBy("row").agg(F.collect_list(F.struct("at", "strings", "core")).alias("parts"))
    suffixes = work.keep(_suffixes(texts.drop("parts").join(parts, "row"), least).select(
        "row", "core", "at", F.posexplode("starts").alias("n", "start")).select("row", "core", (F.col("at") + F.col("n")).alias("at"), "start"))
    runs = suffixes.groupBy("core", "start").agg(F.count("*").alias("copies"), F.min(F.struct("row", "at")).alias("smallest")).where("copies > 1")
    single = suffixes.join(runs, ["core", "start"])
    if keep_first:
        single = single.where("row != smallest.row OR at != smallest.at")
    every = whole.unionByName(blocks).unionByName(single.select("row", "at", F.lit(1).cast("bigint").alias("strings")))
    return every.groupBy("row").agg(F.collect_list(F.struct("at", "strings")).alias("places"))


def _cut(text: bytes, places: pa.Scalar, least: int) -> tuple[bytes, int]:
    """What is left of a text without the strings that start at places, and how many runs of bytes went."""
    if not places.is_valid:
        return text, 0
    at, strings = (np.asarray(places.values.field(i)) for i in (0, 1))
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + strings + least - 1, -1)
    covered = np.cumsum(change[:-1]) > 0
    runs = int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~covered].tobytes(), runs


def remove_repeats(documents: DataFrame, least: int = 400, keep_first: bool = True) -> DataFrame:
    """Rows (doc_id, n_bytes, n_removed, n_spans, kept): every document without its repeated strings of least bytes.

    Texts are compared as UTF-8 bytes, so kept is binary: a cut may fall inside a character.  All strings are judged on the
    texts as given, and overlaps go too.  A null text counts as empty.
    """
    numbered = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    marked = numbered.join(find_repeats(numbered.select("row", "text"), least, keep_first), "row", "left")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = [x.as_py().encode() for x in batch.column(1)]
                cut = [_cut(text, places, least) for text, places in zip(texts, batch.column(2))]
                sizes = [len(t) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()), pa.array([n - len(c[0]) for n, c in zip(sizes, cut)], pa.int64()),
                     pa.array([c[1] for c in cut], pa.int64()), pa.array([c[0] for c in cut], pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    ids = documents.schema["doc_id"].dataType.simpleString()
    return marked.select("doc_id", "text", "places").mapInArrow(
        scan, f"doc_id {ids}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def run_remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every 400-byte string that occurs more than once, all copies of it, and describe what is left."""
    left = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"), 400, keep_first=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
