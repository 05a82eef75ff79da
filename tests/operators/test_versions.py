import pytest
from pyspark.sql.functions import lit, spark_partition_id

from forecourt.operators.versions import keep_earliest_loads
from forecourt.session import setting
from tests.support.rows import values


@pytest.mark.usefixtures("large_plans")
@pytest.mark.parametrize("copies", [0, 600_000], ids=["even ids", "one hot id"])
def test_keep_earliest_loads_scales_partition_count_with_input_size(spark, copies):
    ids_df = spark.range(0, 1_200_000, 1, 8)
    initial_load_df = ids_df.union(
        spark.range(0, copies, 1, 8).selectExpr("0L")
    ).withColumn("day", lit(1))
    reload_df = ids_df.filter("id < 1000").withColumn("day", lit(2))
    df = initial_load_df.union(reload_df).withColumns(
        {"year": lit(2024), "month": lit(1)}
    )
    with setting(spark, "spark.sql.shuffle.partitions", "2"):
        rows_per_partition = values(
            keep_earliest_loads(df).groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(rows_per_partition) == 1_200_000 + copies
    assert max(rows_per_partition) <= 400_000
