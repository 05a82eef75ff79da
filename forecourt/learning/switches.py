"""Rank car models by PageRank over customers' switches between consecutive purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from forecourt.functions.measures import null_to_zero
from forecourt.operators.joins import lookup_join
from forecourt.operators.pagerank import pagerank
from forecourt.operators.sequences import Sequences, previous_row
from forecourt.sources.scratch import written
from forecourt.sources.tables import PURCHASE

ITERATIONS = 20
DAMPING = 0.85


def count_purchase_transitions(transactions: DataFrame) -> DataFrame:
    """Count purchases of ``target`` directly after ``source`` (null for a first purchase)."""
    is_purchase = (col("transaction_type") == PURCHASE) & col("model_id").isNotNull()
    purchases = transactions.filter(is_purchase).select("id", "customer_id", "model_id")
    sequences = Sequences.by_id(purchases, "customer_id", "id")
    transitions = sequences.with_columns(previous=previous_row("id", "model_id")).rows
    return (
        transitions.groupBy("previous.model_id", "model_id")
        .count()
        .toDF("source", "target", "times")
    )


def compute_switch_pagerank(
    transactions: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return each purchased model's PageRank in the switch graph and its in/out switch counts."""
    transitions = written(count_purchase_transitions(transactions))
    is_switch = col("source") != col("target")
    switches = transitions.filter(is_switch)
    outgoing = switches.groupBy("source").agg(F.sum("times").alias("switches_out"))
    switches_in = null_to_zero(F.sum(when(is_switch, col("times")))).alias(
        "switches_in"
    )
    incoming = written(
        transitions.groupBy(col("target").alias("node")).agg(switches_in)
    )
    edge_weight = (col("times") / col("switches_out")).alias("share")
    edges = written(
        lookup_join(switches, outgoing, ["source"]).select(
            "source", "target", edge_weight
        )
    )
    return (
        pagerank(incoming, edges, iterations, damping)
        .join(incoming, "node")
        .join(outgoing.withColumnRenamed("source", "node"), "node", "left")
        .withColumn("switches_out", null_to_zero("switches_out"))
        .withColumnRenamed("node", "model_id")
    )
