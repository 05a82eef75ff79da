"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from forecourt.operators.joins import Dimension, lookup_join, star_join
from forecourt.operators.sizes import estimate_parallelism
from forecourt.sources.scratch import steps, written

# Stars and other compact subgraphs collapse within a few iterations under one node ordering.
# Reseeding the ordering then keeps long chains shrinking.
ITERATIONS_PER_SEED = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge ``(a, b)`` to another node.

    A component is identified by one of its nodes. Each iteration merges every node into its
    lowest-ranked neighbour in a pseudo-random ordering, until no edges remain. Each new ordering
    is expected to shrink the graph by a constant factor regardless of topology, so even a chain
    needs only O(log n) iterations. Task and file counts per iteration shrink with the graph.
    """
    with steps(edges.sparkSession) as store:
        mappings = []
        edges = store(_normalize_edges(edges).coalesce(estimate_parallelism(edges)))
        while not edges.isEmpty():
            num_partitions, seed = (
                estimate_parallelism(edges),
                len(mappings) // ITERATIONS_PER_SEED,
            )
            mapping = store(_find_min_neighbours(edges, seed).coalesce(num_partitions))
            mappings.append(mapping)
            relabelled = star_join(
                edges,
                Dimension(mapping.toDF("a", "merged_a"), ["a"]),
                Dimension(mapping.toDF("b", "merged_b"), ["b"]),
            )
            contracted = relabelled.select("merged_a", "merged_b").toDF("a", "b")
            edges = store(_normalize_edges(contracted).coalesce(num_partitions))

        components = mappings.pop() if mappings else edges.toDF("node", "component")
        for mapping in reversed(mappings):
            joined = lookup_join(
                mapping, components.toDF("component", "final"), ["component"], "left"
            )
            final_component = coalesce("final", "component").alias("component")
            components = joined.select("node", final_component)
            if mapping is not mappings[0]:
                components = store(components)
        return written(components)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order the endpoints so that ``a < b``, and deduplicate."""
    non_loops = edges.filter(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    rank_a, rank_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        when(rank_a < rank_b, col("a")).otherwise(col("b")).alias("first"),
        least(rank_a, rank_b).alias("rank"),
    )
    return endpoints.groupBy("node").agg(min_by("first", "rank").alias("component"))
