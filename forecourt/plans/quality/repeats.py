"""Duplicate detection and entity resolution for source records with different ids."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    regexp_replace,
    struct,
    translate,
    trim,
    when,
)

from forecourt.operators.components import connected_components
from forecourt.operators.joins import Dimension, lookup_join, star_join
from forecourt.operators.sequences import Sequences, previous_row, running_max
from forecourt.operators.skew import with_group_aggregates
from forecourt.sources.scratch import written

# Shorter numbers are placeholders such as "0", or extensions, and cannot identify a customer.
MIN_PHONE_DIGITS = 7


def find_consecutive_duplicates(transactions: DataFrame) -> DataFrame:
    """Return transactions that match the customer's previous transaction in every field but id.

    ``original_id`` is the id of the first transaction in each run of duplicates.
    """
    value_struct = struct("model_id", "amount", "payment_method", "transaction_type")
    is_run_start = ~col("entry").eqNullSafe(col("previous.entry"))
    transaction_values = transactions.select(
        "id", "customer_id", value_struct.alias("entry")
    )
    runs = (
        Sequences.by_id(transaction_values, "customer_id", "id")
        .with_columns(previous=previous_row("id", "entry"))
        .with_columns(original_id=running_max(when(is_run_start, col("id"))))
    )
    duplicates = runs.rows.filter(col("original_id") < col("id"))
    return duplicates.select("id", "original_id", "customer_id", "entry.amount")


def normalize_email(email: Column) -> Column:
    """Trim an email address and lowercase its ASCII letters; return null if it has no ``@``."""
    normalized = translate(trim(email), string.ascii_uppercase, string.ascii_lowercase)
    return when(email.contains("@"), normalized)


def normalize_phone(phone_number: Column) -> Column:
    """Strip non-digits from a phone number; return null if too few digits remain."""
    digits = regexp_replace(phone_number, "[^0-9]+", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster records that share an email or phone number, directly or transitively.

    ``cluster_id`` is the minimum id in the cluster. Each email and phone is represented by the
    minimum id that uses it, and each record adds one edge between its two representatives. The
    edge count stays linear even for a hot key, such as a fleet email on a third of all records.
    """
    match_keys = ["email", "phone"]
    contacts = written(
        customers.select(
            col("id").alias("customer_id"),
            normalize_email(col("email")).alias("email"),
            normalize_phone(col("phone_number")).alias("phone"),
        )
    )

    def build_representative_lookup(key: str) -> Dimension:
        grouped = contacts.filter(col(key).isNotNull()).groupBy(key)
        key_stats = grouped.agg(
            F.min("customer_id").alias(f"by_{key}"), count("*").alias("users")
        )
        return Dimension(key_stats.filter(col("users") > 1).drop("users"), [key])

    records = written(
        star_join(
            contacts, *map(build_representative_lookup, match_keys), how="left"
        ).drop(*match_keys)
    )
    components = connected_components(
        records.select("by_email", "by_phone").toDF("a", "b")
    )
    nodes = records.withColumn("node", coalesce("by_email", "by_phone", "customer_id"))
    members = written(
        lookup_join(nodes, components, ["node"], "left").select(
            "customer_id", coalesce("component", "node").alias("component")
        )
    )
    aggregates = {"cluster_id": F.min("customer_id"), "cluster_size": count("*")}
    return with_group_aggregates(members, "component", **aggregates).drop("component")
