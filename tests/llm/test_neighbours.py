import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from forecourt.llm import queries
from forecourt.llm.cross_polytope import PolytopeIndex, hadamard_transform
from forecourt.llm.neighbours import measure_recall, find_nearest_neighbours
from tests.llm.support import with_clashing_columns
from tests.support.rows import create_df

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def verify_and_compute_recall(neighbours_df, vectors, query_ids):
    """Assert that ranks and scores are exact, and return recall@10 against brute-force search."""
    rows, hits = sorted(neighbours_df.collect()), 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        distances[query_id] = math.inf
        _, ranks, ids, scores = zip(*(row for row in rows if row.query_id == query_id))
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx(distances[list(ids)], rel=1e-14)
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / (10 * len(query_ids))


def test_fast_transform_matches_hadamard_matrix():
    matrix = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)) * 4 == pytest.approx(np.array(matrix))


def test_index_returns_small_candidate_set_containing_near_neighbours():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 100)).repeat(12, axis=0) + rng.normal(
        0, 0.3, (3600, 100)
    )
    index = PolytopeIndex(vectors, tables=16, recall=0.96, seed=0)
    for cluster_start in range(0, 3600, 360):
        candidates, _ = index.candidates(vectors[cluster_start], least=10, sure=10)
        assert set(range(cluster_start, cluster_start + 12)) <= set(candidates)
        assert len(candidates) < len(vectors) / 20


def test_recall_holds_across_many_cells_with_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(2)
    vectors = np.float32(
        rng.normal(size=(900, 24)) * rng.lognormal(0, 1, (900, 1)) + 0.5
    )
    vectors[::3] = vectors[0]
    df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    neighbours_df = find_nearest_neighbours(
        df, df.filter("vec_id < 130"), cell_components=64 * 100
    )
    assert verify_and_compute_recall(neighbours_df, vectors, range(130)) >= 0.9


def test_invalid_vectors_are_ignored_and_ties_break_by_lowest_id(spark):
    valid = [
        (0, [1, 0]),
        (5, [0, 1]),
        (3, [0, -1]),
        (3, [0, -1]),
        (3, [9, 9]),
        (9, [-3, 0]),
    ]
    invalid = [(10, None), (11, []), (12, [0, 0]), (13, [1, None]), (14, [1, math.nan])]
    invalid += [(15, [math.inf, 0]), (None, [1, 0]), (16, [1] * 300)]
    invalid += [(17, [1, -math.inf]), (18, [-0.0, 0]), (19, [None, None])]
    df = with_clashing_columns(create_df(spark, VECTOR_SCHEMA, valid + invalid))
    neighbours_df = find_nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 10"))
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 3, 2**0.5),
        (0, 2, 5, 2**0.5),
        (0, 3, 9, 4.0),
    ]


def test_empty_inputs_return_no_neighbours(spark):
    empty_df = create_df(spark, VECTOR_SCHEMA, [])
    single_df = create_df(spark, VECTOR_SCHEMA, [(1, [1.0])])
    assert (
        find_nearest_neighbours(empty_df, single_df).count()
        == find_nearest_neighbours(single_df, empty_df).count()
        == 0
    )


def test_embedding_neighbours_query_meets_recall_target(spark, large_export):
    embeddings_df = queries.table(spark, large_export, "embeddings")
    vectors = np.float32(
        [row.embedding for row in embeddings_df.orderBy("vec_id").collect()]
    )
    neighbours_df = queries.embedding_neighbours(spark, large_export)
    recall = verify_and_compute_recall(
        neighbours_df, vectors, range(0, len(vectors), 100)
    )
    assert recall >= 0.9
    query_df = embeddings_df.filter(col("vec_id") % 100 == 0)
    assert measure_recall(neighbours_df, embeddings_df, query_df, 10) == pytest.approx(
        recall
    )
