"""Nearest neighbours through binary codes, searched exactly by incremental multi-index hashing.

A vector's code has a bit for the sign of each of its projections on random directions, and is cut into segments of 16 bits.
A query looks up its own segments first, then all values that differ from them in one bit, in two, and so on, one segment
after the other.  Codes with fewer than a certain number of differing bits must have turned up by then.  The search ends once
that number covers the distance of the last wanted code.  The vectors behind these codes are then ranked by their cosine.

Vectors are searched where they are read, in batches with an index each.  Queries go to the tasks in blocks of limited size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.session import ship_package

SEGMENT = 16
BITS = 512
BLOCK_QUERIES = 4096

MASKS = [np.array([sum(1 << b for b in chosen) for chosen in combinations(range(SEGMENT), radius)], np.uint16) for radius in range(SEGMENT + 1)]


def directions(dimension: int, bits: int = BITS) -> np.ndarray:
    """Random directions, the same in every run; they come in sets that are at right angles to each other."""
    rng = np.random.default_rng(dimension)
    sets = [np.linalg.qr(rng.normal(size=(dimension, dimension)))[0] for _ in range(-(-bits // dimension))]
    return np.concatenate(sets, 1)[:, :bits].astype(np.float32)


def encode(vectors: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Codes of vectors, a row of 16-bit segments each."""
    return np.packbits(vectors @ lines > 0, axis=1).view(np.uint16)


def to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Unit vectors of an Arrow list column; a missing number counts as 0."""
    numbers = np.nan_to_num(np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), np.float32)).reshape(-1, dimension)
    return numbers / np.maximum(np.linalg.norm(numbers, axis=1, keepdims=True), np.float32(1e-30))


class CodeIndex:
    """For each segment the rows in order of its value, and where each value starts."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = np.argsort(codes.T, axis=1, kind="stable")
        values = np.arange((1 << SEGMENT) + 1)
        self.starts = np.stack([np.searchsorted(column[rows], values) for column, rows in zip(codes.T, self.rows)])

    def search(self, code: np.ndarray, k: int, enough: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances with the k nearest codes among them, ties included; codes farther than enough may be missing."""
        n_segments = len(code)
        unseen = np.ones(len(self.codes), bool)
        found, distances, counts, left = [], [], np.zeros(n_segments * SEGMENT + 1, np.int64), len(self.codes)
        for radius, masks in enumerate(MASKS):
            for segment in range(n_segments):
                values = (masks ^ code[segment]).astype(np.int64)
                first = self.starts[segment][values]
                sizes = self.starts[segment][values + 1] - first
                at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                new = self.rows[segment][at]
                new = new[unseen[new]]
                unseen[new] = False
                away = np.bitwise_count(self.codes[new] ^ code).sum(1, dtype=np.int64)
                found.append(new)
                distances.append(away)
                counts += np.bincount(away, minlength=len(counts))
                left -= len(new)
                # a code that differs in no more bits has a segment that was looked up
                covered = n_segments * radius + segment
                if not left or covered >= enough or counts[: covered + 1].sum() >= k:
                    return np.concatenate(found), np.concatenate(distances)
        return np.concatenate(found), np.concatenate(distances)


def _search_block(vectors: DataFrame, queries: pa.Table, dimension: int, candidates: int) -> DataFrame:
    """Rows (query_id, vec_id, distance, similarity): for each query the candidates nearest by code among the vectors of every task."""
    lines = directions(dimension)
    asked = to_matrix(queries.column("embedding").combine_chunks(), dimension)
    codes, query_ids = encode(asked, lines), queries.column("vec_id").to_numpy()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))
        best = [none] * len(codes)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, own = batch.column(0).to_numpy(), to_matrix(batch.column(1), dimension)
            index = CodeIndex(encode(own, lines))
            for i, code in enumerate(codes):
                enough = int(best[i][1][-1]) if len(best[i][1]) == candidates else len(code) * SEGMENT
                rows, distances = index.search(code, candidates + 1, enough)
                chosen = (ids[rows] != query_ids[i]) & (distances <= enough)
                rows, distances = rows[chosen], distances[chosen]
                if len(rows) > candidates:  # only these are worth their cosines
                    near = distances <= np.partition(distances, candidates - 1)[candidates - 1]
                    rows, distances = rows[near], distances[near]
                merged = [np.concatenate(pair) for pair in zip(best[i], (ids[rows], distances, own[rows] @ asked[i]))]
                order = np.lexsort((merged[0], merged[1]))[:candidates]
                best[i] = tuple(part[order] for part in merged)
        for i, (ids, distances, similarities) in enumerate(best):
            if len(ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), query_ids[i])), pa.array(ids), pa.array(distances), pa.array(similarities.astype(float))],
                    ["query_id", "vec_id", "distance", "similarity"])

    return vectors.mapInArrow(search, "query_id bigint, vec_id bigint, distance bigint, similarity double")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, candidates: int = 200) -> DataFrame:
    """Rows (query_id, rank, vec_id, similarity, distance): the k vectors with the highest cosine among the candidates nearest by code.

    Both tables have whole-number vec_ids and an embedding of one length; rows without id or numbers, or of another length than
    the longest query, take no part.  Equal distances and equal cosines go by vec_id.  A query isn't its own neighbour.
    Repeated rows are neighbours one by one; a repeated query counts once.
    """
    ship_package(vectors.sparkSession)
    usable = lambda frame: frame.where("vec_id IS NOT NULL AND size(embedding) > 0").select(F.col("vec_id").cast("long"), "embedding")
    size = usable(queries).agg(F.max(F.size("embedding")).alias("dimension"), F.count("*").alias("n")).first()
    near = vectors.sparkSession.createDataFrame([], "query_id bigint, vec_id bigint, distance bigint, similarity double")
    slices = -(-size.n // BLOCK_QUERIES)
    fits = lambda frame: usable(frame).where(F.size("embedding") == size.dimension)
    for n in range(slices):
        block = fits(queries).where(F.pmod(F.xxhash64("vec_id"), F.lit(slices)) == n).dropDuplicates(["vec_id"]).toArrow()
        if block.num_rows:
            near = near.unionByName(_search_block(fits(vectors), block, size.dimension, candidates))
    by_code, by_cosine = (Window.partitionBy("query_id").orderBy(order, "vec_id") for order in (F.asc("distance"), F.desc("similarity")))
    near = near.withColumn("place", F.row_number().over(by_code)).where(F.col("place") <= candidates)
    near = near.withColumn("rank", F.row_number().over(by_cosine)).where(F.col("rank") <= k)
    return near.select("query_id", "rank", "vec_id", "similarity", "distance")


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest of all vectors for every hundredth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
