import pyarrow.parquet as pq
import pytest

from forecourt.plans.maintenance import dimensions, repairs
from forecourt.plans.maintenance.purge import (
    LeftoverJournalError,
    purge_deleted_customers,
)
from forecourt.plans.maintenance.queries import lake_change_repair
from forecourt.sources.database import DatabaseExport
from forecourt.sources.day_table import DayPartitionedTable
from forecourt.sources.files import Location
from forecourt.sources.lake import LakeExport
from forecourt.sources.tables import CUSTOMERS, REVIEWS, TRANSACTIONS
from tests.support.exports import FRIDAY, MONDAY, TUESDAY, make_lake_row
from tests.support.rows import create_df, to_multiset, values
from tests.support.storage import list_data_files, stopping_at


def create_df_with_ids(spark, table, *ids):
    return create_df(spark, table.schema, [{"id": row_id} for row_id in ids])


def test_backfill_is_idempotent_and_leaves_new_rows_for_ingestion(spark, showroom):
    lake_table = showroom.table(REVIEWS)
    source_df = create_df_with_ids(spark, REVIEWS, 0, 2, 9)
    assert values(repairs.append_missed_rows(source_df, lake_table, TUESDAY), "id") == [
        0
    ]
    files = list_data_files(lake_table)
    assert repairs.append_missed_rows(source_df, lake_table, "2024-01-03").isEmpty()
    assert list_data_files(lake_table) == files


def test_apply_changes_is_idempotent_and_rewrites_only_affected_partitions(
    spark, showroom
):
    lake_table = showroom.table(REVIEWS)
    source_df = create_df(
        spark, REVIEWS.schema, [(2, 1, 1, 3, None), (3, 3, 1, 4, None), {"id": 4}]
    )
    assert repairs.apply_changes(source_df, lake_table) == [FRIDAY]
    assert to_multiset(lake_table.read()) == to_multiset(
        [(2, 1, 1, 3, None, *FRIDAY), (3, 3, 1, 4, None, *MONDAY)]
    )
    assert repairs.apply_changes(source_df, lake_table) == []


def test_apply_changes_updates_first_load_when_reload_is_already_current(spark, lake):
    lake_table = lake.table(REVIEWS)
    loads = [
        make_lake_row(FRIDAY, id=1, rating=1),
        make_lake_row(MONDAY, id=1, rating=5),
    ]
    lake_table.append(create_df(spark, REVIEWS.lake_schema, loads))
    source_df = create_df(spark, REVIEWS.schema, [{"id": 1, "rating": 5}])
    assert repairs.apply_changes(source_df, lake_table) == [FRIDAY]
    assert values(lake_table.read(), "rating") == [5, 5]


def test_repaired_lake_rows_match_source(spark, large_export):
    repaired_df = lake_change_repair(spark, large_export).select(*REVIEWS.schema.names)
    assert repaired_df.subtract(
        DatabaseExport(spark, large_export).read(REVIEWS)
    ).isEmpty()


def test_deduplication_rewrites_only_partitions_with_duplicates(showroom):
    lake_table = showroom.table(TRANSACTIONS)
    unaffected_files = list_data_files(lake_table) - list_data_files(
        lake_table, "*/*/day=2/*.parquet"
    )
    assert repairs.deduplicate(lake_table) == [TUESDAY]
    assert values(lake_table.read(), "id") == [1, 2, 3, 4]
    assert unaffected_files <= list_data_files(lake_table)
    assert repairs.deduplicate(lake_table) == []


def test_interrupted_deduplication_completes_on_rerun(showroom):
    lake_table = showroom.table(CUSTOMERS)
    with stopping_at(DayPartitionedTable, "_overwrite"):
        repairs.deduplicate(lake_table)
    assert values(lake_table.read(), "id") == [1, 2, 2]
    repairs.deduplicate(lake_table)
    assert values(lake_table.read(), "id") == [1, 2]


def test_compaction_merges_zero_padded_and_unpadded_partitions(
    spark, showroom, tmp_path
):
    lake_table = showroom.table(REVIEWS)
    create_df_with_ids(spark, REVIEWS, 3, 4).write.parquet(
        f"{lake_table.root.path}/year=2024/month=01/day=01"
    )
    compacted = repairs.compact_partitions(lake_table, str(tmp_path / "merged"))
    recompacted = repairs.compact_partitions(compacted, str(tmp_path / "again"))
    assert (
        to_multiset(recompacted.read())
        == to_multiset(compacted.read())
        == to_multiset(lake_table.read())
    )
    assert sorted(repairs.partition_inventory(compacted).collect()) == [
        ("year=2023/month=12/day=29", 2023, 12, 29, 2, 2, 1),
        ("year=2024/month=1/day=1", 2024, 1, 1, 3, 2, 1),
    ]


def test_compaction_rerun_fails_after_source_table_changes(spark, showroom, tmp_path):
    lake_table = showroom.table(REVIEWS)
    target_path = str(tmp_path / "merged")
    for _ in range(2):
        assert to_multiset(
            repairs.compact_partitions(lake_table, target_path).read()
        ) == to_multiset(lake_table.read())
    lake_table.append_to_day(create_df_with_ids(spark, REVIEWS, 4), TUESDAY)
    with pytest.raises(FileExistsError, match="no longer matches"):
        repairs.compact_partitions(lake_table, target_path)


@pytest.mark.parametrize(
    "target", [REVIEWS, CUSTOMERS], ids=["itself", "another table"]
)
def test_compaction_rejects_existing_table_as_target(spark, lake, target):
    lake.table(target).append_to_day(create_df_with_ids(spark, target, 1), MONDAY)
    with pytest.raises(FileExistsError):
        repairs.compact_partitions(
            lake.table(REVIEWS), f"file://{lake.table(target).root.path}/"
        )


@pytest.mark.parametrize(
    "stopped_in", [REVIEWS, CUSTOMERS], ids=lambda table: table.name
)
def test_interrupted_purge_completes_in_all_three_tables_on_rerun(
    spark, showroom, stopped_in
):
    remaining_df = create_df_with_ids(spark, CUSTOMERS, 2)
    with stopping_at(
        DayPartitionedTable,
        "_overwrite",
        lambda table, *_: table.schema == stopped_in.lake_schema,
    ):
        purge_deleted_customers(remaining_df, showroom)
    purge_deleted_customers(remaining_df, showroom)
    assert values(showroom.read(CUSTOMERS), "id") == [2, 2]
    assert values(showroom.read(TRANSACTIONS), "customer_id") == [None, 2]
    assert values(showroom.read(REVIEWS), "customer_id") == [2, 3]


def test_purge_removes_customer_from_all_files_and_preserves_other_partitions(
    spark, showroom
):
    lake_table = showroom.table(CUSTOMERS)
    unaffected_files = list_data_files(lake_table, "year=2024/**/*.parquet")
    purge_deleted_customers(create_df_with_ids(spark, CUSTOMERS, 2), showroom)
    files = list_data_files(lake_table, "**/*.parquet")
    arrow_tables = (
        pq.ParquetFile(f"{lake_table.root.path}/{file}").read() for file in files
    )
    assert {
        name for table in arrow_tables for name in table["customer_name"].to_pylist()
    } == {"Bo"}
    assert unaffected_files <= files


@pytest.mark.parametrize(
    "point", [(Location, "write_json"), (DayPartitionedTable, "_overwrite")]
)
def test_purge_fails_while_leftover_journal_contains_deleted_customer(
    spark, lake, point
):
    lake_table = lake.table(CUSTOMERS)
    lake_table.append_to_day(create_df_with_ids(spark, CUSTOMERS, 1, 2, 3), MONDAY)
    with stopping_at(*point):
        purge_deleted_customers(create_df_with_ids(spark, CUSTOMERS, 2, 3), lake)
    purge_deleted_customers(create_df_with_ids(spark, CUSTOMERS, 2, 3), lake)
    [leftover_path] = lake_table.leftovers()
    with pytest.raises(LeftoverJournalError, match=leftover_path.rpartition("/")[2]):
        purge_deleted_customers(create_df_with_ids(spark, CUSTOMERS, 3), lake)
    assert values(lake_table.read(), "id") == [2, 3]


def test_repeated_customer_merge_leaves_values_unchanged(
    spark, showroom_export, tmp_path
):
    dimension = dimensions.customer_dimension(spark, str(tmp_path / "customers"))
    dimensions.seed_customers(
        dimension, LakeExport(spark, showroom_export).read(CUSTOMERS)
    )
    for expected_actions in (
        ["deleted", "updated", "inserted"],
        ["deleted", "unchanged", "unchanged"],
    ):
        dimensions.merge_customers(
            dimension, create_df_with_ids(spark, CUSTOMERS, 2, 3)
        )
        merged_df = dimension.read().select("id", "customer_name", "merge_action")
        assert to_multiset(merged_df) == to_multiset(
            zip([1, 2, 3], ["Ada", None, None], expected_actions)
        )
