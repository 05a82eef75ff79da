import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from forecourt.operators.joins import Dimension, lookup_join, star_join
from tests.support.plans import (
    largest_partition_fraction,
    get_query_plan,
    create_skewed_df,
)
from tests.support.rows import create_df, to_multiset


@pytest.fixture
def names(spark):
    return spark.range(0, 500, 2).select(
        col("id").alias("key"), F.hex("id").alias("name")
    )


@pytest.mark.usefixtures("either_plans")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, names, how):
    facts_df = create_skewed_df(spark)
    assert to_multiset(lookup_join(facts_df, names, ["key"], how)) == to_multiset(
        facts_df.join(names, "key", how)
    )


@pytest.mark.usefixtures("large_plans")
def test_many_to_many_join_is_exact_with_skew_on_either_side(spark, names):
    facts_df = create_skewed_df(spark, rows=900)
    duplicates_df = spark.range(0, 400, 1, 4).select(
        when(col("id") < 5, 0).otherwise(4), lit("x")
    )
    dimension_df = names.union(duplicates_df.toDF("key", "name"))
    joined_df = star_join(facts_df, Dimension(dimension_df, ["key"], repeats=True))
    assert to_multiset(joined_df) == to_multiset(facts_df.join(dimension_df, "key"))


@pytest.mark.usefixtures("large_plans")
def test_hot_key_is_spread_across_partitions(spark, names):
    facts_df = create_skewed_df(spark)
    assert largest_partition_fraction(facts_df.join(names, "key", "left")) > 1 / 3
    assert (
        largest_partition_fraction(lookup_join(facts_df, names, ["key"], "left"))
        < 1 / 4
    )


def test_small_dimension_is_broadcast(spark, names):
    assert "BroadcastHashJoin" in get_query_plan(
        lookup_join(create_skewed_df(spark), names, ["key"])
    )


def test_dimension_above_threshold_is_not_broadcast(spark):
    large_df = spark.range(10**10).toDF("key")
    assert "Broadcast" not in get_query_plan(
        lookup_join(create_skewed_df(spark), large_df, ["key"], "left")
    )


@pytest.mark.usefixtures("large_plans")
def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(
            create_skewed_df(spark), create_df(spark, "key int", [(0,)]), ["key"]
        )


def test_outer_join_rejects_non_unique_dimension(spark, names):
    with pytest.raises(ValueError, match="inner join"):
        star_join(
            create_skewed_df(spark), Dimension(names, ["key"], repeats=True), how="left"
        )
