"""Tests that streaming ingestion avoids redundant scans and handles edge-case rows."""

import re
from unittest.mock import Mock

import pytest

from forecourt.sources.tables import TRANSACTIONS
from forecourt.streaming.feeds import stream_to_lake, find_ids_near_batch
from forecourt.streaming.inbox import Replay, run_replay
from forecourt.streaming.queries import stream_lake_ingest
from tests.support.exports import FRIDAY, MONDAY, make_lake_row, write_export
from tests.support.plans import get_query_plan
from tests.support.rows import create_df, to_multiset, values


def test_filtering_lake_does_not_rescan_batch(spark):
    candidates_df = find_ids_near_batch(spark.range(100), spark.range(90, 200, 3))
    assert len(re.findall(r"\) Range", get_query_plan(candidates_df))) == 1
    assert values(candidates_df, "id") == [90, 93, 96, 99]


@pytest.mark.parametrize(
    ("day", "needs_join"), [(FRIDAY, True), (MONDAY, False)], ids=str
)
def test_joins_with_export_only_when_partition_has_existing_rows(
    spark, tmp_path, day, needs_join
):
    sales = [{"id": 1}, {"id": 2}]
    export = write_export(
        tmp_path,
        src_transactions=sales,
        lake_transactions=[make_lake_row(FRIDAY, id=2)],
    )
    appended_df = stream_lake_ingest(spark, export, day)
    assert ("Join" in get_query_plan(appended_df)) == needs_join
    assert values(appended_df, "id") == [1]


def test_handles_null_duplicate_and_boundary_ids_in_one_batch(spark, lake):
    lake_table = lake.table(TRANSACTIONS)
    boundary_ids = [-(2**63), 2**63 - 1]
    lake_table.append_to_day(
        create_df(spark, TRANSACTIONS.schema, [{"id": -1}, {"id": 7}] * 2), FRIDAY
    )
    sales = [
        {"id": key, "model_id": model_id}
        for key in (None, -1, 7, *boundary_ids)
        for model_id in (None, 4)
    ]
    replay = Replay(create_df(spark, TRANSACTIONS.schema, sales * 2), deliveries=1)
    run_replay(spark, stream_to_lake(replay.stream, lake_table, MONDAY), replay)
    assert to_multiset(
        lake_table.read([MONDAY]).select("id", "model_id")
    ) == to_multiset((key, 4) for key in boundary_ids)


def test_batch_with_only_null_ids_appends_nothing(spark, lake, monkeypatch):
    lake_table = lake.table(TRANSACTIONS)
    monkeypatch.setattr(lake_table, "append_to_day", Mock())
    replay = Replay(create_df(spark, TRANSACTIONS.schema, [{"model_id": 4}]))
    run_replay(spark, stream_to_lake(replay.stream, lake_table, MONDAY), replay)
    lake_table.append_to_day.assert_not_called()
