import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, nullif, when

from forecourt.operators.sketches import frequent_values
from forecourt.operators.skew import HotKeys, with_group_aggregates
from forecourt.session import setting
from forecourt.sources.scratch import written
from tests.support.plans import largest_partition_fraction, create_skewed_df
from tests.support.rows import to_multiset, values


@pytest.mark.usefixtures("large_plans")
def test_only_skewed_key_is_detected_as_hot(spark):
    df = create_skewed_df(spark)
    assert set(values(df.filter(HotKeys.find(df, ["key"]).is_hot), "key")) == {0}


@pytest.mark.usefixtures("large_plans")
def test_salts_are_independent_of_row_order_within_partition(spark):
    df = create_skewed_df(spark)
    hot_keys = HotKeys.find(df, ["key"])
    assert to_multiset(hot_keys.spread(df)) == to_multiset(
        hot_keys.spread(df.sortWithinPartitions(desc("id")))
    )


@pytest.mark.usefixtures("large_plans")
def test_hot_key_is_salted_within_single_partition_and_across_exact_duplicates(spark):
    df = create_skewed_df(spark)
    hot_keys = HotKeys.find(df, ["key"])
    for skewed_df in (df.coalesce(1), df.select("key")):
        assert len(set(values(hot_keys.spread(skewed_df), hot_keys.salt))) >= 8


@pytest.mark.usefixtures("large_plans")
def test_exact_duplicates_in_single_file_are_salted_by_row_position(spark):
    duplicates_df = written(create_skewed_df(spark).select("key").coalesce(1))
    hot_keys = HotKeys.find(duplicates_df, ["key"])
    assert len(set(values(hot_keys.spread(duplicates_df), hot_keys.salt))) >= 16


@pytest.mark.usefixtures("large_plans")
def test_key_in_one_of_800_rows_is_salted_with_many_shuffle_partitions(spark):
    id_col = col("id")
    df = spark.range(0, 800_000, 1, 4).select(
        when(id_col % 800 > 0, id_col).alias("key")
    )
    with setting(spark, "spark.sql.shuffle.partitions", "8000"):
        assert list(HotKeys.find(df, ["key"]).pieces.values()) == [128]


def test_no_hot_keys_when_input_fits_one_partition(spark):
    assert not HotKeys.find(create_skewed_df(spark), ["key"])


@pytest.mark.usefixtures("either_plans")
def test_group_aggregates_match_plain_window(spark):
    df = create_skewed_df(spark).withColumn("key", nullif("key", lit(0)))
    expected_df = df.withColumn("least", F.min("id").over(Window.partitionBy("key")))
    assert to_multiset(
        with_group_aggregates(df, "key", least=F.min("id"))
    ) == to_multiset(expected_df)


@pytest.mark.usefixtures("large_plans")
def test_group_aggregates_spread_hot_key_across_partitions(spark):
    aggregated_df = with_group_aggregates(
        create_skewed_df(spark), "key", size=count("*")
    )
    assert largest_partition_fraction(aggregated_df) < 1 / 4


def test_frequent_values_stay_within_error_bounds_when_cardinality_exceeds_sketch_size(
    spark,
):
    total = 400_000
    min_fraction = 0.01
    id_col = col("id")
    value = when(id_col % 100 == 0, -1).when(id_col % 250 == 1, -2).otherwise(id_col)
    [heavy_hitter] = frequent_values(
        spark.range(0, total, 1, 4), value, min_fraction
    ).collect()
    assert (heavy_hitter.value, heavy_hitter.total) == (-1, total)
    assert abs(heavy_hitter.estimate - min_fraction * total) <= min_fraction * total / 4
