import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from forecourt.operators.sequences import (
    Sequences,
    position,
    previous_row,
    running_max,
    running_sum,
    sequence_sum,
)
from tests.support.plans import largest_partition_fraction, create_skewed_df
from tests.support.rows import to_multiset


@pytest.fixture
def rows(spark):
    value = when(col("id") % 7 != 0, F.hash("id") % 1000)
    return create_skewed_df(spark).withColumn("value", value)


@pytest.mark.usefixtures("either_plans")
def test_sequences_by_id_match_plain_window(rows):
    value = col("value")
    window = Window.partitionBy("key").orderBy("id")
    sequences = Sequences.by_id(rows, "key", "id").with_columns(
        place=position(),
        so_far=running_sum(value),
        record=running_max(value),
        previous=previous_row("id", "value"),
    )
    expected_df = rows.dropna(subset="key").select(
        "*",
        row_number().over(window).alias("place"),
        F.sum(coalesce(value, lit(0))).over(window).alias("so_far"),
        F.max(value).over(window).alias("record"),
        lag(struct("id", value)).over(window).alias("previous"),
    )
    assert to_multiset(sequences.rows.select(*expected_df.columns)) == to_multiset(
        expected_df
    )


@pytest.mark.usefixtures("large_plans")
def test_long_sequence_is_split_across_partitions(rows):
    numbered_df = Sequences.by_id(rows, "key", "id").with_columns(place=position()).rows
    assert largest_partition_fraction(numbered_df) < 1 / 4


@pytest.mark.usefixtures("either_plans")
def test_sequence_sum_matches_unbounded_window_sum(rows):
    sequences = Sequences.by_id(rows, "key", "id").with_columns(
        whole=sequence_sum(col("value"))
    )
    window_sum = F.sum("value").over(Window.partitionBy("key"))
    expected_df = rows.dropna(subset="key").select("id", window_sum)
    assert to_multiset(sequences.rows.select("id", "whole")) == to_multiset(expected_df)


@pytest.mark.parametrize("per", [[], ["key"]])
def test_sequences_by_value_rank_negative_equal_and_null_values(rows, per):
    sequences = Sequences.by_value(rows, col("value"), [col("id")], per)
    window = Window.partitionBy(*per).orderBy(asc_nulls_last("value"), "id")
    ranked_df = sequences.with_columns(place=position()).rows.select("id", "place")
    assert to_multiset(ranked_df) == to_multiset(
        rows.select("id", row_number().over(window))
    )
