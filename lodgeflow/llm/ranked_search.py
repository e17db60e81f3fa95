"""Ranked lexical search with the best position algorithm.

For each term of a query the documents that hold it are listed by impact, the highest first.  All lists are read from the top,
and every new document is looked up in the other lists, which tells its score and marks its positions there as seen.  The first
position not yet seen bounds what an unseen document can get from a list.  Once these bounds together stay below the k-th
best score, no other document can enter the result.  Positions seen through lookups count too, so reading stops earlier than
it would by the last position read.

Documents are searched where they are read: each task lists only the documents of its batch and returns their k best for each
query.  Queries go to the tasks in blocks of limited size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.llm.terms import term_hashes
from lodgeflow.session import ship_package

BLOCK_TERMS = 1 << 20  # terms of the queries that are searched for at once; a longer query is a block of its own
FIRST_READ = 32  # positions of each list that are read first; every later read doubles the depth
MERGE_PARTS = 64


@dataclass
class Query:
    """Places of its distinct terms in the sorted terms of all queries of the block, and how often it has each."""

    item_id: object
    terms: np.ndarray
    repeats: np.ndarray


@dataclass
class ImpactLists:
    """For each term its documents twice: by impact for reading, and by number for lookups, with their positions by impact."""

    starts: np.ndarray
    ranked: np.ndarray
    impacts: np.ndarray
    documents: np.ndarray
    positions: np.ndarray

    def __init__(self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray, n_terms: int):
        """The three arrays are alike in length, ordered by term, then document."""
        order = np.lexsort((documents, -impacts, terms))
        self.starts = np.searchsorted(terms, np.arange(n_terms + 1))
        self.ranked, self.impacts, self.documents = documents[order], impacts[order], documents
        self.positions = np.empty(len(order), np.int64)
        self.positions[order] = np.arange(len(order)) - self.starts[terms]


def search(lists: ImpactLists, query: Query, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Documents and scores above 0, the k best of all among them; those that can't reach floor may be missing."""
    spans = [(int(lists.starts[t]), int(lists.starts[t + 1]), int(n)) for t, n in zip(query.terms, query.repeats)]
    spans = [span for span in spans if span[0] < span[1]]
    seen = [np.zeros(end - start + 1, bool) for start, end, _ in spans]  # the last place stays unseen
    found, scores, read, depth = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, FIRST_READ
    while spans:
        new = np.unique(np.concatenate([lists.ranked[start + read : min(start + depth, end)] for start, end, _ in spans]))
        new = new[~np.isin(new, found, assume_unique=True)]
        total, bound = np.zeros(len(new), np.int64), 0
        for (start, end, repeats), marks in zip(spans, seen):
            own = lists.documents[start:end]
            at = np.minimum(np.searchsorted(own, new), len(own) - 1)
            hit = own[at] == new
            positions = lists.positions[start + at[hit]]
            marks[positions] = True
            total[hit] += repeats * lists.impacts[start + positions]
            best = int(marks.argmin())
            bound += repeats * int(lists.impacts[start + best]) if start + best < end else 0
        found, scores = np.concatenate([found, new]), np.concatenate([scores, total])
        if len(scores) >= k:
            floor = max(floor, int(np.partition(scores, -k)[-k]))
        if bound < max(floor, 1):
            break
        read, depth = depth, 2 * depth
    return found[scores > 0], scores[scores > 0]


def _postings(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms (as places in known), documents and occurrences, ordered by term, then document; and the terms of each document."""
    hashes, cuts = term_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(cuts))
    at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
    hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
    keys, times = np.unique(at[hit] * len(texts) + owner[hit], return_counts=True)
    return keys // max(len(texts), 1), keys % max(len(texts), 1), times, np.diff(cuts)


def _corpus_counts(documents: DataFrame, known: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and for each known term the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known) + 2, np.int64)
        for batch in batches:
            terms, _, _, lengths = _postings(batch.column(0), known)
            total += np.concatenate([np.bincount(terms, minlength=len(known)), [(lengths > 0).sum(), lengths.sum()]])
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["term", "n"])

    found = documents.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(known) + 2, np.int64)
    total[found.column("term").to_numpy()] = found.column("n").to_numpy()
    return int(total[-2]), int(total[-1]), total[:-2]


def _search_block(documents: DataFrame, queries: pa.Table, k: int, id_type: str) -> DataFrame:
    """Rows (query, item_id, doc_id, score): the k best documents of every batch for each query of one block."""
    hashes, cuts = term_hashes(queries.column("text").combine_chunks())
    known, places = np.unique(hashes, return_inverse=True)
    numbers, asked = queries.column("query").to_pylist(), []
    for i, item_id in enumerate(queries.column("item_id").to_pylist()):
        asked.append(Query(item_id, *np.unique(places[cuts[i] : cuts[i + 1]], return_counts=True)))
    n_documents, n_terms, holders = _corpus_counts(documents, known)
    weights = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * holders + 1))).astype(np.int64)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors = np.zeros(len(asked), np.int64)
        for batch in batches:
            terms, owners, times, lengths = _postings(batch.column(1), known)
            norm = 75 + 25 * lengths * n_documents // max(n_terms, 1)
            lists = ImpactLists(terms, owners, weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * norm[owners])), len(known))
            ids = batch.column(0)
            by_id = np.empty(len(ids), np.int64)
            by_id[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
            rows = []
            for i, query in enumerate(asked):
                found, scores = search(lists, query, k, int(floors[i]))
                top = np.lexsort((by_id[found], -scores))[:k]
                top = top[scores[top] >= floors[i]]
                if len(top) == k:
                    floors[i] = scores[top[-1]]
                rows.append((np.full(len(top), i), found[top], scores[top]))
            number, found, scores = (np.concatenate(part) for part in zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(numbers, np.int64)[number]), pa.array([asked[i].item_id for i in number], item_type), ids.take(pa.array(found)), pa.array(scores)],
                ["query", "item_id", "doc_id", "score"])

    item_type = queries.schema.field("item_id").type
    doc_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(best, f"query bigint, item_id {id_type}, doc_id {doc_type}, score bigint")


def ranked_search(documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): the k documents with the highest scores above 0 for each query (item_id, text).

    A score sums, over the query's terms with repeats, the term's rarity times its saturated number of occurrences, less in
    longer documents.  Equal scores go by doc_id.  Null and empty texts match nothing.  A query row given repeatedly counts
    once; repeated documents are ranked one by one.
    """
    ship_package(documents.sparkSession)
    id_type = queries.schema["item_id"].dataType.simpleString()
    numbered = queries.where("text IS NOT NULL").select("item_id", "text").distinct()
    # a query has fewer terms than characters, so blocks by length are small enough to send to every task
    slices = max(1, -(-(numbered.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_TERMS))
    numbered = numbered.withColumn("query", F.xxhash64("item_id", "text"))
    blocks = []
    for n in range(slices):
        block = numbered.where(F.pmod("query", F.lit(slices)) == n).toArrow()
        if block.num_rows:
            blocks.append(_search_block(documents, block, k, id_type))
    if not blocks:
        return documents.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id {documents.schema['doc_id'].dataType.simpleString()}, score bigint")
    found = blocks[0]
    for block in blocks[1:]:
        found = found.unionByName(block)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    part = Window.partitionBy("query", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS))).orderBy(*order)
    found = found.withColumn("place", F.row_number().over(part)).where(F.col("place") <= k)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")


def run_ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark text best."""
    return ranked_search(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
