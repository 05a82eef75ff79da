from dataclasses import replace

import pytest

from forecourt.functions.days import DAY_COLUMNS
from forecourt.operators.day_tasks import DayPartitioner
from forecourt.session import setting
from tests.support.plans import get_query_plan
from tests.support.rows import to_multiset

SMALL_PARTITIONS_CONF = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")


def create_three_day_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id", "2024 AS year", "1 AS month", "int(id % 3) AS day"
    )


def test_partition_count_grows_with_input_until_shuffle_needs_buffering(spark):
    with setting(spark, *SMALL_PARTITIONS_CONF):
        small, medium, large = (
            DayPartitioner.to_hold(create_three_day_df(spark, n))
            for n in (2000, 20_000, 200_000)
        )
        assert 5 * small.count < medium.count < large.count <= 200
        with setting(spark, "spark.sql.shuffle.partitions", "400"):
            assert (
                DayPartitioner.to_hold(create_three_day_df(spark, 200_000)).count
                > 5 * medium.count
            )


@pytest.mark.parametrize(
    ("fit_memory", "join"), [(True, "ShuffledHash"), (False, "SortMerge")]
)
def test_uses_spillable_join_when_partitions_exceed_memory(spark, fit_memory, join):
    facts_df = create_three_day_df(spark, 300)
    join_keys = ["id", *DAY_COLUMNS]
    dimension_df = create_three_day_df(spark, 100).union(create_three_day_df(spark, 10))
    partitioner = replace(
        DayPartitioner.to_hold(facts_df, dimension_df), fit_memory=fit_memory
    )
    joined_df = partitioner.join(facts_df, dimension_df, join_keys).select(*join_keys)
    assert join in get_query_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(facts_df.join(dimension_df, join_keys))
