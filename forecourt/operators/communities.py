"""Community detection: find groups of nodes more strongly connected than expected by chance."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, log, struct, when

from forecourt.operators.joins import Dimension, lookup_join, star_join
from forecourt.operators.sizes import coalesce_if_small
from forecourt.sources.scratch import steps, written


def detect_communities(edges: DataFrame, min_lift: float) -> DataFrame:
    """Return each ``node`` with its ``strength``, ``community`` and community ``cohesion``.

    In ``edges``, ``weight`` is the co-occurrence count of nodes ``a`` and ``b``. Every node starts
    as a singleton community. In each iteration, a community adopts the label of its best candidate
    neighbour if that neighbour has greater strength, and the graph is contracted. A neighbour is a
    candidate if the edge weight significantly exceeds ``min_lift`` times the weight expected by
    chance. The test is deterministic and does not get stricter for a small community as the rest
    of the graph grows.

    A node's strength is its weighted degree. Cohesion is the fraction of a community's strength
    that comes from internal edges, so it is 0 for a singleton.
    """
    both_directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    with steps(edges.sparkSession) as store:
        edges = coalesce_if_small(
            store(_sum_edge_weights(edges.select(inline(both_directions), "weight")))
        )
        total_weight, num_edges = edges.agg(F.sum("weight"), count("*")).first()
        strengths = store(_compute_node_strengths(edges))
        members = strengths.select("node", "strength", col("node").alias("a"))
        while num_edges:
            merges = store(
                _find_community_merges(
                    edges, strengths, min_lift / total_weight, math.log(num_edges)
                )
            )
            if merges.isEmpty():
                break
            members = store(_relabel_communities(members, merges, "a"))
            edges = coalesce_if_small(
                store(_sum_edge_weights(_relabel_communities(edges, merges, "a", "b")))
            )
            strengths = store(_compute_node_strengths(edges))
        cohesions = strengths.select(col("node").alias("a"), "cohesion")
        return written(
            lookup_join(members, cohesions, ["a"]).withColumnRenamed("a", "community")
        )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a", "b").agg(F.sum("weight").cast("double").alias("weight"))


def _compute_node_strengths(edges: DataFrame) -> DataFrame:
    internal_weight = F.sum(when(col("a") == col("b"), col("weight")).otherwise(0))
    return edges.groupBy(col("a").alias("node")).agg(
        F.sum("weight").alias("strength"),
        (internal_weight / F.sum("weight")).alias("cohesion"),
    )


def _find_community_merges(
    edges: DataFrame, strengths: DataFrame, rate: float, min_llr: float
) -> DataFrame:
    """Find merges of community ``a`` into ``b``, scored by Poisson log-likelihood ratio (LLR)."""
    lookups = [
        Dimension(strengths.drop("cohesion").toDF(end, f"of_{end}"), [end])
        for end in "ab"
    ]
    weight = col("weight")
    threshold = rate * (col("of_a") * col("of_b"))
    llr = weight * log(weight / threshold) - (weight - threshold)
    candidates = star_join(edges.filter(col("a") != col("b")), *lookups).filter(
        (weight > threshold) & (llr > min_llr)
    )
    best_neighbour = F.max(struct(llr, "of_b", "b")).alias("closest")
    is_stronger = struct("closest.of_b", "closest.b") > struct("of_a", "a")
    return (
        candidates.groupBy("a", "of_a")
        .agg(best_neighbour)
        .filter(is_stronger)
        .select("a", "closest.b")
    )


def _relabel_communities(
    df: DataFrame, merges: DataFrame, *label_columns: str
) -> DataFrame:
    lookups = (
        Dimension(merges.toDF(name, f"new_{name}"), [name]) for name in label_columns
    )
    labels = {name: coalesce(f"new_{name}", name) for name in label_columns}
    return star_join(df, *lookups, how="left").withColumns(labels).select(*df.columns)
