"""Near duplicates by b-bit MinHash.

A text's set holds its distinct shingles of words.  Equal sets are one node from the start.  Nodes that agree in a band of
minima are candidates; of each minimum only one bit is kept to estimate how similar two candidates are, corrected for bits
that agree by chance.  What may reach the threshold is confirmed on the full sets.

A band's bucket may hold very many nodes, so they aren't compared pair by pair.  Each is compared with the bucket's centre,
the node with most neighbours in all bands.  A link between nodes that the centre doesn't connect is found by a rare shingle:
with the shingles of each set ordered from rare to common, two sets that reach the threshold share one near the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.llm.components import connected_components
from lodgeflow.llm.stored import Workspace
from lodgeflow.llm.words import mix, shingle_hashes, word_lists
from lodgeflow.session import ship_package

BANDS, ROWS = 32, 4  # a pair at the threshold shares no band with a probability of 5e-8
MINIMA = BANDS * ROWS
MARGIN = 0.26  # five standard deviations of the estimate at the threshold
SIZE_STEP = 0.05  # sets are joined by classes of size; each class reaches five per cent further than the one before

_rng = np.random.default_rng(8)
_FACTORS = _rng.integers(0, 2**32, MINIMA, dtype=np.uint32) | np.uint32(1)


def _key(shingles: np.ndarray) -> bytes:
    """128 bits that depend on which shingles a set has, not on their order."""
    return np.array([mix(shingles ^ np.uint64(c)).sum(dtype=np.uint64) for c in (0x5851F42D4C957F2D, 0x14057B7EF767814F)]).tobytes()


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of MINIMA hash functions."""
    values, lowest = (shingles >> np.uint64(32)).astype(np.uint32), np.full(MINIMA, 2**32 - 1, np.uint32)
    for start in range(0, len(values), 4096):
        lowest = np.minimum(lowest, (values[start : start + 4096, None] * _FACTORS).min(0))
    return lowest


def _prints(documents: DataFrame, width: int) -> DataFrame:
    """For each document its set's size and key, and for sets with members the buckets of its bands and packed bits."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.arange(1, BANDS + 1, dtype=np.uint64)
        function = np.arange(MINIMA, dtype=np.uint64) * np.uint64(2**33)
        for batch in batches:
            sizes, keys, buckets, bits = [], [], [], []
            for words in word_lists(batch.column(1)):
                shingles = np.unique(shingle_hashes(words, width))
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append(None), buckets.append(None), bits.append(None)
                    continue
                # odd factors keep a shingle's lowest bit, so a minimum's own bits would say the same under every function
                minima = mix(_minima(shingles).astype(np.uint64) + function)
                keys.append(_key(shingles))
                buckets.append(mix(minima.reshape(BANDS, ROWS).sum(1, dtype=np.uint64) + order).view(np.int64))
                bits.append(np.packbits((minima & np.uint64(1)).astype(np.uint8)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(buckets, pa.list_(pa.int64())),
                 pa.array(bits, pa.list_(pa.int64()))], ["doc_id", "size", "node", "buckets", "bits"])

    ids = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {ids}, size bigint, node binary, buckets array<bigint>, bits array<bigint>")


def _full_sets(documents: DataFrame, width: int) -> DataFrame:
    """Rows (node, shingles)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                sets = [np.unique(shingle_hashes(w, width)) for w in word_lists(whole.column(0).slice(start, 500))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(_key, sets), pa.binary()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "shingles"])

    return documents.select("text").mapInArrow(scan, "node binary, shingles array<bigint>")


def _similar(a: str, b: str, percent: int) -> Column:
    """Whether two candidates may reach the threshold, by their sizes and by the estimate from their bits."""
    differing = sum((F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(MINIMA // 64)), F.lit(0))
    by_size = F.least(f"{a}.size", f"{b}.size") * 100 >= F.greatest(f"{a}.size", f"{b}.size") * percent
    return by_size & (1 - 2 * differing / MINIMA >= percent / 100 - MARGIN)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs of nodes (a, b) whose full sets reach the threshold."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("_b"))
    common = F.size(F.array_intersect("_a", "_b"))
    return pairs.join(left, "a").join(right, "b").where(
        common * 100 >= (F.size("_a") + F.size("_b") - common) * percent).select("a", "b")


def _rare_shingles(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Rows (node, shingle, size, component, outside, most): what a node may share with a linked one, from rare to common.

    Sets of sizes m and n reach the threshold if they share percent / (100 + percent) of m + n.  So many of a set's shingles
    can't all lie behind a place with fewer left.  most is the largest size of a partner for which a shingle comes early
    enough to be the first one shared.
    """
    shingles = sets.join(nodes, "node", "left_semi").select("node", F.explode("shingles").alias("shingle"))
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    from_last = Window.partitionBy("node").orderBy(F.desc("texts"), F.desc("shingle"))
    placed = shingles.join(shared, "shingle").withColumn("left", F.row_number().over(from_last))
    return placed.join(nodes.select("node", "me.size", "component", "outside"), "node").withColumn(
        "most", F.expr(f"{100 + percent} * left div {percent} - size")).where(F.col("most") * 100 >= F.col("size") * percent).drop("texts", "left")


def _unresolved(members: DataFrame, labels: DataFrame, sets: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Candidates (a, b) that share a bucket but no component yet; one of them is outside a bucket's largest component."""
    placed = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    nodes = work.keep(placed.join(parts.select("bucket", F.col("main.component").alias("main")), "bucket").groupBy("node").agg(
        F.first("me").alias("me"), F.first("component").alias("component"), F.max(F.col("component") != F.col("main")).alias("outside"),
        F.collect_set("bucket").alias("buckets")))
    rare = work.keep(_rare_shingles(nodes, sets, percent))
    between = rare.groupBy("shingle").agg(F.min("component").alias("one"), F.max("component").alias("other")).where("one != other")
    rare = rare.join(between.select("shingle"), "shingle")
    size_class = lambda size: F.floor(F.ln(size) / SIZE_STEP)
    classes = F.sequence(size_class(F.expr(f"(size * {percent} + 99) div 100")), size_class("most"))
    outside = rare.where("outside").withColumn("class", F.explode(classes))
    pairs = outside.alias("x").join(rare.withColumn("class", size_class("size")).alias("y"), (
        F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.class") == F.col("y.class")) & (F.col("x.component") != F.col("y.component"))
        & (F.col("x.size") <= F.col("y.most")) & (F.col("y.size") <= F.col("x.most")))
    pairs = pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    side = lambda node, it: nodes.select(F.col("node").alias(node), F.struct("me.size", "me.bits", "buckets").alias(it))
    return pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").where(
        F.arrays_overlap("x.buckets", "y.buckets") & _similar("x", "y", percent)).select("a", "b")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row (doc_id, n_shingles, component_id) for each document.

    Documents are linked if their sets of width-word shingles share at least percent per cent of all their members (80 or
    more); component_id is the smallest doc_id that links lead to.  A text of fewer words is one shingle; one without
    words, or null, has none and is linked with nothing, and so is a row without doc_id.
    """
    if percent < 80:
        raise ValueError("the bands find pairs that share 80 per cent or more")
    ship_package(documents.sparkSession)
    work = Workspace(documents, "near-duplicates")
    prints = work.keep(_prints(documents, width))
    nodes = prints.where("node IS NOT NULL AND doc_id IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min(F.struct("size", "bits", "buckets")).alias("me"))
    nodes = nodes.select("node", F.struct("doc_id", "me.size", "me.bits").alias("me"), F.explode("me.buckets").alias("bucket"))
    sizes = prints.where("node IS NOT NULL AND doc_id IS NOT NULL").select("node", F.explode("buckets").alias("bucket")).distinct().groupBy(
        "bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = work.keep(nodes.join(sizes, "bucket"))
    ranked = members.join(members.groupBy("node").agg(F.sum("n").alias("neighbours")), "node")
    centres = ranked.groupBy("bucket").agg(F.max(F.struct("neighbours", "node", "me")).alias("centre"))
    stars = members.join(centres.select("bucket", F.col("centre.node").alias("centre"), F.col("centre.me").alias("it")), "bucket").where(
        (F.col("node") != F.col("centre")) & _similar("me", "it", percent)).select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    wanted = members.select(F.col("me.doc_id").alias("doc_id"), "node").distinct()
    sets = _full_sets(documents.select("doc_id", "text").join(wanted.select("doc_id").distinct(), "doc_id", "left_semi"), width)
    sets = work.keep(sets.join(wanted.select("node"), "node", "left_semi").dropDuplicates(["node"]))
    links = work.keep(_confirmed(stars, sets, percent))
    labels = connected_components(links, work)
    more = work.keep(_confirmed(_unresolved(members, labels, sets, percent, work), sets, percent))
    if not more.isEmpty():
        labels = connected_components(links.unionByName(more), work)
    names = prints.where("doc_id IS NOT NULL").join(labels, "node").groupBy("component").agg(F.min("doc_id").alias("first"))
    alike = prints.where("node IS NOT NULL AND doc_id IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("own"))
    found = alike.join(labels, "node", "left").join(names, "component", "left").select("node", F.coalesce("first", "own").alias("component_id"))
    return prints.join(found, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 per cent of their word pairs, and which document of each group stays."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), width=2)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
