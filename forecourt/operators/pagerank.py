"""PageRank over a weighted graph, for a fixed number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from forecourt.functions.measures import null_to_zero
from forecourt.operators.frames import union_by_name
from forecourt.operators.sizes import choose_join_strategy
from forecourt.operators.skew import HotKeys, estimate_partition_count
from forecourt.sources.scratch import cached, checkpointed


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute a ``score`` for each ``node``, starting from uniform scores. Scores sum to 1.

    ``edges`` has the columns ``source``, ``target`` and ``share``, the fraction of the source's
    score sent along the edge. Score not propagated along edges is redistributed uniformly.

    The edges are partitioned once and cached. If the scores of all iterations combined are small
    enough to broadcast, edges are partitioned by target and the iterations need no shuffle.
    Otherwise they are partitioned by source, and the driver receives only one total per iteration.
    """
    num_nodes = max(nodes.count(), 1)
    scores = nodes.select("node", lit(1 / num_nodes).alias("score"))
    strategy = choose_join_strategy(scores, times=iterations)
    is_broadcast = strategy == "broadcast"

    # Zero-weight self-loops keep nodes without incoming edges in each iteration's aggregation.
    self_loops = nodes.select("node", "node", lit(0.0)).toDF(
        "source", "target", "share"
    )
    edges = union_by_name([edges, self_loops])
    num_partitions = estimate_partition_count(edges)
    hot_keys = (
        HotKeys(["source"], {})
        if is_broadcast
        else HotKeys.find(edges, ["source"], num_partitions)
    )
    join_keys = ["source", *hot_keys.salt_columns]
    partition_keys = ["target"] if is_broadcast else join_keys
    with cached(
        hot_keys.spread(edges).repartition(num_partitions, *partition_keys)
    ) as cached_edges:
        for _ in range(iterations):
            source_scores = hot_keys.replicate(
                scores.withColumnRenamed("node", "source")
            )
            observation = Observation()
            contributions = checkpointed(
                cached_edges.join(source_scores.hint(strategy), join_keys)
                .groupBy(col("target").alias("node"))
                .agg(F.sum(col("score") * col("share") * damping).alias("score"))
                .observe(observation, null_to_zero(F.sum("score")).alias("total"))
            )
            teleport_score = (1 - observation.get["total"]) / num_nodes
            scores = contributions.withColumn("score", col("score") + teleport_score)
    return scores
