"""Validate source rows against range, allowed-value and foreign key constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, lit, size, struct, when

from forecourt.operators.joins import Dimension, star_join
from forecourt.sources.database import Database
from forecourt.sources.tables import (
    CAR_MODELS,
    CUSTOMERS,
    PURCHASE,
    REVIEWS,
    SERVICE,
    SERVICE_HISTORY,
    TRANSACTIONS,
    Table,
)


@dataclass(frozen=True)
class Between:
    """Require a numeric column to fall within inclusive bounds."""

    column: str
    low: int
    high: int
    problem = "out_of_range"

    def holds(self) -> Column:
        return col(self.column).between(self.low, self.high)


@dataclass(frozen=True)
class OneOf:
    """Require a string column to match one of ``values`` exactly."""

    column: str
    values: tuple[str, ...]
    problem = "unknown_value"

    def holds(self) -> Column:
        return col(self.column).isin(*self.values)


@dataclass(frozen=True)
class ForeignKey:
    """Require a column to reference an existing id in ``table``."""

    column: str
    table: Table
    problem = "unknown_key"

    def known_ids(self, database: Database) -> Dimension:
        match_flag = lit(True).alias(f"_found_{self.column}")
        ids = database.read(self.table).select(col("id").alias(self.column), match_flag)
        return Dimension(ids, [self.column])

    def holds(self) -> Column:
        return col(f"_found_{self.column}").isNotNull()


Rule = Between | OneOf | ForeignKey

# Expected values from the dealership's source systems. Every rule also implies a not-null check.
RULES: dict[Table, Sequence[Rule]] = {
    TRANSACTIONS: (
        ForeignKey("customer_id", CUSTOMERS),
        ForeignKey("model_id", CAR_MODELS),
        Between("amount", 100, 1000),
        OneOf("payment_method", ("Cash", "Credit Card", "Debit Card")),
        OneOf("transaction_type", (PURCHASE, SERVICE)),
    ),
    REVIEWS: (
        ForeignKey("customer_id", CUSTOMERS),
        ForeignKey("model_id", CAR_MODELS),
        Between("rating", 1, 5),
    ),
    SERVICE_HISTORY: (ForeignKey("model_id", CAR_MODELS), Between("cost", 50, 500)),
    CAR_MODELS: (Between("price", 10000, 100000),),
}


class ValidationResult(NamedTuple):
    """Stored validation output: accepted rows, and quarantined rows with their ``problems``."""

    accepted: DataFrame
    quarantined: DataFrame


def with_validation_errors(
    database: Database, table: Table, rules: Sequence[Rule]
) -> DataFrame:
    """Read ``table`` and add a ``problems`` array with one ``(column_name, problem)`` per failed rule."""
    foreign_keys = [rule for rule in rules if isinstance(rule, ForeignKey)]
    for required_table in (table, *(rule.table for rule in foreign_keys)):
        database.check(required_table)

    def build_error_array(rule: Rule) -> Column:
        is_missing = col(rule.column).isNull()
        error_code = when(is_missing, "missing").otherwise(rule.problem)
        error = struct(
            lit(rule.column).alias("column_name"), error_code.alias("problem")
        )
        return when(is_missing | ~rule.holds(), array(error)).otherwise(array())

    dimensions = (rule.known_ids(database) for rule in foreign_keys)
    joined = star_join(database.read(table), *dimensions, how="left")
    return joined.select(
        *table.schema.names, concat(*map(build_error_array, rules)).alias("problems")
    )


def validate(database: Database, table: Table, output_path: str) -> ValidationResult:
    """Write rows to ``verdict=accepted`` or ``verdict=quarantined`` under a new ``output_path``.

    Both partitions come from a single write, so every row lands in exactly one of them.
    """
    is_valid = size("problems") == 0
    validated_df = with_validation_errors(database, table, RULES[table]).withColumn(
        "verdict", when(is_valid, "accepted").otherwise("quarantined")
    )
    validated_df.write.partitionBy("verdict").parquet(output_path)
    stored_df = validated_df.sparkSession.read.schema(validated_df.schema).parquet(
        output_path
    )
    return ValidationResult(
        stored_df.filter(col("verdict") == "accepted").drop("verdict", "problems"),
        stored_df.filter(col("verdict") == "quarantined").drop("verdict"),
    )
