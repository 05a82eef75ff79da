"""Helpers for inspecting query plans and partition skew."""

import io
from contextlib import redirect_stdout

from pyspark.sql.functions import col, spark_partition_id, when

from forecourt.session import setting

# Makes every size check fail, so small test inputs use the query plans meant for large data.
DISABLE_BROADCAST_CONF = ("spark.sql.autoBroadcastJoinThreshold", "-1")


def get_query_plan(rows):
    with redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def create_skewed_df(spark, rows=6000):
    """Create an (id, key) DataFrame: a third of the keys are 0, some are null, the rest uniform."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 50 != 1, row_id % 997)
    return spark.range(0, rows, 1, 32).withColumn("key", key)


def largest_partition_fraction(rows):
    """Return the fraction of ``rows`` in the largest partition of the final stage."""
    with setting(
        rows.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        partition_ids = [
            row[0] for row in rows.select(spark_partition_id(), "*").collect()
        ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)
