"""Approximate nearest neighbour search over embeddings, by Euclidean distance.

Vectors are sharded by id rather than by hash bucket, so clusters of similar vectors cannot cause
skew and vectors are not replicated per hash table. Each task handles one shard and one block of
queries: it indexes the shard with cross-polytope LSH and ranks the candidates by exact distance.
Spark then merges the per-shard top-k results.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
)

from forecourt.functions.measures import null_to_zero
from forecourt.llm.cross_polytope import ROTATION_DIM, PolytopeIndex, l2_norms
from forecourt.operators.ranking import get_top_n
from forecourt.sources.scratch import steps, written

NUM_HASH_TABLES = 32
TARGET_RECALL = 0.96

# Target number of vector components per shard or query block. Bounds the memory used by a task.
CELL_COMPONENTS = 2**21
MIN_SHARDS = 8

# Tolerated fraction of true neighbours that rank beyond the search depth of their shard.
OVERFLOW_PROBABILITY = 0.01

RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)

# Takes a shard's vectors and returns a search function like ``PolytopeIndex.candidates``.
Searcher = Callable[
    [np.ndarray], Callable[[np.ndarray, int, int], tuple[np.ndarray, np.ndarray]]
]


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = TARGET_RECALL,
    num_tables: int = NUM_HASH_TABLES,
    seed: int = 0,
    cell_components: int = CELL_COMPONENTS,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query, excluding its own id.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. The
    result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact distance in
    double precision. Ties go to the smaller id. A true neighbour is found with a probability of
    about ``recall`` or more. If there are at most ``k`` candidates, all are returned.

    Rows with a null id are dropped, as are vectors that are null, empty, zero or contain a null or
    non-finite component. Duplicate ids keep the vector that sorts first. Only vectors of the same
    dimension are compared.
    """
    if not 0 < recall < 1 or num_tables < 1:
        raise ValueError("recall lies between 0 and 1, and takes at least one table")

    def lsh_searcher(shard: np.ndarray):
        return PolytopeIndex(shard, num_tables, recall, seed).candidates

    return _search(vectors, queries, k, lsh_searcher, cell_components)


def measure_recall(
    neighbours: DataFrame, vectors: DataFrame, queries: DataFrame, k: int
) -> float:
    """Return the recall@k of ``neighbours`` against a brute-force search for ``queries``."""

    def brute_force_searcher(shard: np.ndarray):
        return lambda query, *_: (np.arange(len(shard)), l2_norms(shard - query))

    exact = _search(vectors, queries, k, brute_force_searcher, CELL_COMPONENTS)
    missed = exact.join(neighbours, ["query_id", "vec_id"], "left_anti")
    return 1 - missed.count() / max(exact.count(), 1)


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    searcher: Searcher,
    cell_components: int,
) -> DataFrame:
    if k < 1:
        raise ValueError("at least one neighbour must be asked for")
    with steps(vectors.sparkSession) as store:
        vectors, queries = store(_clean_vectors(vectors)), store(
            _clean_vectors(queries)
        )
        grid = {
            "shard": max(_pieces(vectors, cell_components), MIN_SHARDS),
            "block": _pieces(queries, cell_components),
        }
        depth = _top_k_per_shard(k, grid["shard"])
        cells = _partition_into_grid(vectors, "shard", "block", grid).cogroup(
            _partition_into_grid(queries, "block", "shard", grid)
        )
        candidates = cells.applyInArrow(
            lambda shard, block: _search_cell(searcher, k, depth, shard, block),
            "query_id bigint, vec_id bigint, score double",
        )
        top_k = get_top_n(
            candidates, [col("score"), col("vec_id")], k, per=["query_id"]
        )
        return written(
            top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")
        )


def _clean_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    # NaN sorts above infinity. With no match, array_contains returns null if the array has a null.
    max_abs = greatest(array_max(vector), -array_min(vector).cast("double"))
    has_no_nulls = array_contains(vector, lit(math.inf).cast("float")).isNotNull()
    return (
        df.filter(
            col("vec_id").isNotNull()
            & has_no_nulls
            & (max_abs > 0)
            & (max_abs < math.inf)
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("embedding"))
        .withColumn("length", size(vector))
    )


def _pieces(df: DataFrame, cell_components: int) -> int:
    num_components = df.agg(
        null_to_zero(F.sum(greatest("length", lit(ROTATION_DIM))))
    ).first()[0]
    return max(math.ceil(num_components / cell_components), 1)


def _partition_into_grid(
    df: DataFrame, hash_axis: str, replica_axis: str, grid: dict[str, int]
) -> GroupedData:
    """Hash-partition ``df`` along one axis of the grid and replicate it along the other."""
    df = df.withColumn(hash_axis, pmod(F.hash("vec_id"), lit(grid[hash_axis])))
    df = df.withColumn(
        replica_axis, explode(sequence(lit(0), lit(grid[replica_axis] - 1)))
    )
    return df.groupBy("length", *grid)


def _top_k_per_shard(k: int, num_shards: int) -> int:
    """Return the search depth per shard, assuming the ``k`` neighbours are sharded at random."""
    p = 1 / num_shards
    pmf = (1 - p) ** k
    cdf = 0.0
    expected_overflow = k * p
    for depth in range(1, k):
        cdf += pmf
        expected_overflow -= 1 - cdf
        if expected_overflow <= OVERFLOW_PROBABILITY * k * p:
            return depth
        pmf *= (k - depth + 1) / depth * p / (1 - p)
    return k


def _search_cell(
    searcher: Searcher, k: int, depth: int, shard: pa.Table, block: pa.Table
) -> pa.Table:
    if not (shard.num_rows and block.num_rows):
        return RESULT_SCHEMA.empty_table()
    ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    find_candidates = searcher(_to_embedding_matrix(shard))
    results = []
    for query_id, query, in_shard in zip(
        query_ids, _to_embedding_matrix(block), np.isin(query_ids, ids)
    ):
        indices, distances = find_candidates(query, k + in_shard, depth + in_shard)
        order = np.lexsort([ids[indices], distances])[: k + 1]
        top_k = order[ids[indices[order]] != query_id][:k]
        results.append(
            (np.full(len(top_k), query_id), ids[indices[top_k]], distances[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=RESULT_SCHEMA
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(table.num_rows, -1)
