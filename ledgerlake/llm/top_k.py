"""Exact search for the k nearest vectors by inner product.

Queries go to the tasks in blocks of bounded size; each task multiplies tiles
of queries and vectors as matrices, keeps the best k of each tile, and merges
them into one list per query.  The tasks' lists then meet in two steps, first
within groups of tasks, so that no task reads the lists of all others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.arrow import ship_code

#: Bytes of query vectors that go to every task at once.
BLOCK_BYTES = 32_000_000
TILE_QUERIES, TILE_VECTORS = 512, 4096
#: Groups of tasks whose lists are merged before all are.
MERGE_GROUPS = 64
_EXACT = 2.0**53


def whole_vectors(ids: pa.Array, vectors: pa.Array, scale: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length: ids and components floor(scale * x) of the vectors that are
    not null and hold finite numbers only."""
    vectors = vectors.cast(pa.list_(pa.float64()))
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)  # a null component becomes NaN
    numbers = np.floor(scale * values)
    first = np.cumsum(lengths) - lengths
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(numbers))])
    usable = (lengths > 0) & (bad[first + lengths] == bad[first]) & ids.is_valid().to_numpy(zero_copy_only=False)
    ids = ids.fill_null(0).to_numpy(zero_copy_only=False)
    found = {}
    for length in np.unique(lengths[usable]):
        rows = np.flatnonzero(usable & (lengths == length))
        found[int(length)] = ids[rows], numbers[first[rows, None] + np.arange(length)]
    return found


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer inner products; those outside 64 bits become the nearest
    64-bit number."""
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if most < _EXACT:
        return (left @ right.T).astype(np.int64)
    exact = np.frompyfunc(int, 1, 1)
    products = exact(left).dot(exact(right).T)
    return np.clip(products, -(2**63), 2**63 - 1).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each row the k highest scores, ties to the smaller id, in order."""
    if scores.shape[1] > 4 * k:
        # Everything above the k-th score is in; of those equal to it, the
        # smallest ids.  Ties beyond the tile's width are rare, so sort those rows.
        cut = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k, None]
        width = int((scores >= cut).sum(axis=1).max())
        at = np.argpartition(scores, scores.shape[1] - width, axis=1)[:, -width:]
        scores, ids = np.take_along_axis(scores, at, 1), np.take_along_axis(ids, at, 1)
    order = np.lexsort((ids, ~scores), axis=1)[:, :k]  # ~x turns the order round without overflow
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _partial_lists(batches: Iterable[pa.RecordBatch], block, k: int, scale: int) -> Iterator[pa.RecordBatch]:
    queries: dict[int, tuple[np.ndarray, np.ndarray]] = block.value
    lists: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for length, (ids, vectors) in whole_vectors(batch.column(0), batch.column(1), scale).items():
            query_ids, query_vectors = queries.get(length, (np.zeros(0, np.int64), None))
            for v in range(0, len(ids), TILE_VECTORS):
                for q in range(0, len(query_ids), TILE_QUERIES):
                    scores = inner_products(query_vectors[q : q + TILE_QUERIES], vectors[v : v + TILE_VECTORS])
                    found = best(scores, np.broadcast_to(ids[v : v + TILE_VECTORS], scores.shape), k + 1)
                    if (length, q) in lists:
                        kept = lists[length, q]
                        found = best(np.hstack([kept[0], found[0]]), np.hstack([kept[1], found[1]]), k + 1)
                    lists[length, q] = found
    group = TaskContext.get().partitionId() % MERGE_GROUPS
    for (length, q), (scores, ids) in lists.items():
        owners = np.repeat(queries[length][0][q : q + TILE_QUERIES], scores.shape[1])
        other = ids.ravel() != owners  # a list held one more for the query itself
        columns = [owners[other], ids.ravel()[other], scores.ravel()[other], np.full(int(other.sum()), group)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score", "part"])


def exact_top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For each query vector the ``k`` vectors with the highest inner product.

    Components x count as floor(scale * x), so scores are exact integers.  Rows
    (query_id, rank from 1, vec_id, score); ties go to the smaller id; a vector
    with the query's own id is no match.  Vectors that are null or empty or hold
    a null or non-finite component take no part, and vectors of different
    lengths never match.  Fewer than ``k`` candidates give shorter lists.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    rows = lambda df: df.select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>"))
    asked = rows(queries)
    size = asked.agg(F.sum(8 * F.size(vector_col))).first()[0] or 0
    count = max(1, -(-size // BLOCK_BYTES))
    lists = None
    for block in range(count):
        part = asked if count == 1 else asked.where(F.pmod(F.xxhash64(id_col), F.lit(count)) == block)
        table = part.toArrow().combine_chunks()
        columns = [c.combine_chunks() for c in table.columns]
        sent = spark.sparkContext.broadcast(whole_vectors(*columns, scale))
        found = rows(vectors).mapInArrow(
            partial(_partial_lists, block=sent, k=k, scale=scale), "query_id long, vec_id long, score long, part long"
        )
        lists = found if lists is None else lists.unionByName(found)
    for keys in (["query_id", "part"], ["query_id"]):
        ranked = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return lists.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, among all."""
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return exact_top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)
