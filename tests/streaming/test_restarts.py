"""Tests for restarting streams that fail before or after a micro-batch write."""

import pytest

from forecourt.functions.days import DAY_COLUMNS, Day
from forecourt.plans.maintenance.repairs import deduplicate
from forecourt.session import setting
from forecourt.sources.database import DatabaseExport
from forecourt.sources.files import Location, ManagedFolder
from forecourt.sources.keyed_table import VersionLog
from forecourt.sources.lake import LakeExport
from forecourt.sources.scratch import written
from forecourt.sources.tables import (
    CAR_MODELS,
    CUSTOMERS,
    REVIEWS,
    TRANSACTION_FACT,
    TRANSACTIONS,
)
from forecourt.streaming import live, sql
from forecourt.streaming.feeds import (
    stream_to_lake,
    stream_to_warehouse,
    find_ids_near_batch,
)
from forecourt.streaming.following import read_table_stream
from forecourt.streaming.inbox import Replay, run_replay
from forecourt.streaming.runs import STATE_SETTINGS, run_until_caught_up
from tests.support.exports import MONDAY, make_lake_row
from tests.support.plans import get_query_plan
from tests.support.rows import assert_matches_sql, create_df, values
from tests.support.storage import stopping_after, stopping_at


def replay_with_failure(spark, writer, replay, crash_context):
    """Replay three batches, injecting a crash in the second and then restarting the stream."""
    replay.deliver()
    run_until_caught_up(spark, writer)
    replay.deliver()
    with crash_context:
        run_until_caught_up(spark, writer)
    run_replay(spark, writer, replay)


@pytest.mark.parametrize("stopping", [stopping_at, stopping_after])
def test_upsert_sink_applies_each_batch_exactly_once(
    spark, awkward_export, tmp_path, stopping
):
    replay = Replay(LakeExport(spark, awkward_export).read(CUSTOMERS))
    customers = live.live_customers(replay.stream, str(tmp_path / "customers"))
    replay_with_failure(spark, customers.writer, replay, stopping(VersionLog, "commit"))
    assert_matches_sql(customers.table.read(), awkward_export, sql.CURRENT_CUSTOMERS)


@pytest.mark.parametrize("stopping", [stopping_at, stopping_after])
def test_aggregate_sink_applies_each_batch_exactly_once(
    spark, awkward_export, tmp_path, stopping
):
    database = DatabaseExport(spark, awkward_export)
    replay = Replay(database.read(REVIEWS))
    ratings = live.live_model_ratings(
        replay.stream, database.read(CAR_MODELS), str(tmp_path / "r")
    )
    replay_with_failure(spark, ratings.writer, replay, stopping(VersionLog, "commit"))
    assert_matches_sql(
        ratings.table.read().drop("rating_sum"), awkward_export, sql.MODEL_RATINGS
    )


@pytest.mark.parametrize(
    "point",
    [
        (Location, "write_json"),
        (Location, "move_contents_to"),
        (ManagedFolder, "remove"),
    ],
    ids=["unsealed", "sealed", "applied"],
)
def test_warehouse_sink_applies_each_batch_exactly_once(
    spark, awkward_export, warehouse, point
):
    lake = LakeExport(spark, awkward_export)
    replay = Replay(lake.read(TRANSACTIONS))
    writer = stream_to_warehouse(replay.stream, lake, warehouse, TRANSACTION_FACT)
    replay_with_failure(spark, writer, replay, stopping_at(*point))
    facts_df = warehouse.table(TRANSACTION_FACT).read()
    assert_matches_sql(facts_df, awkward_export, sql.STREAMED_TRANSACTION_FACTS)


def test_lake_sink_deduplicates_by_id(spark, lake):
    day = Day(2024, 2, 12)
    lake_table = lake.table(REVIEWS)
    versions = [{"id": i % 5, "rating": i} for i in range(40)]
    replay = Replay(create_df(spark, REVIEWS.schema, versions))
    run_replay(spark, stream_to_lake(replay.stream, lake_table, day), replay)
    assert values(lake_table.read(), "id") == [0, 1, 2, 3, 4]
    assert lake_table.read().select(*DAY_COLUMNS).distinct().collect() == [day]
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


@pytest.mark.usefixtures("large_plans")
def test_outlier_id_in_large_batch_does_not_trigger_full_lake_scan(spark):
    batch_df = spark.range(2_900_000, 3_100_000).union(spark.range(5, 6))
    candidates_df = find_ids_near_batch(written(spark.range(3_000_000)), batch_df)
    assert "LessThanOrEqual(id,5)" in get_query_plan(candidates_df)
    assert "hashpartitioning(id" not in get_query_plan(candidates_df)
    assert candidates_df.count() == 100_001


def test_stream_fails_instead_of_double_counting_rewritten_partition(
    spark, lake, tmp_path
):
    lake_table = lake.table(CUSTOMERS)
    target_path = str(tmp_path / "customers")
    lake_table.append_to_day(
        create_df(spark, CUSTOMERS.schema, [{"id": 1}] * 2), MONDAY
    )
    customers = live.live_customers(
        read_table_stream(lake_table, target_path), target_path
    )
    run_until_caught_up(spark, customers.writer)
    deduplicate(lake_table)
    with pytest.raises(Exception, match="were rewritten"):
        run_until_caught_up(spark, customers.writer)
    assert values(customers.table.read(), "rows_seen") == [2]


def test_small_replay_limits_state_partitions_and_preserves_session_config(
    spark, tmp_path
):
    with setting(spark, "spark.sql.shuffle.partitions", "2000"):
        replay = Replay(
            create_df(spark, CUSTOMERS.lake_schema, [make_lake_row(MONDAY, id=1)])
        )
        run_replay(
            spark, live.live_customers(replay.stream, str(tmp_path)).writer, replay
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
    state_stores = list(tmp_path.glob("_checkpoint/state/0/[0-9]*"))
    assert len(state_stores) == spark.sparkContext.defaultParallelism
