import pytest
from pyspark.sql.types import StructType

from forecourt.functions.days import Day
from forecourt.sources.day_table import DayPartitionedTable
from forecourt.sources.files import Location
from tests.support.rows import create_df, values
from tests.support.storage import (
    list_data_files,
    list_day_partitions,
    nth_call,
    stopping_at,
)

SCHEMA = "id bigint, year int, month int, day int"
EVE = Day(2023, 12, 31)
FIFTH = Day(2024, 1, 5)
FIFTEENTH = Day(2024, 1, 15)


@pytest.fixture
def rows(spark):
    return lambda day_by_id: create_df(
        spark, SCHEMA, [(row_id, *day) for row_id, day in day_by_id.items()]
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    day_table = DayPartitionedTable(
        spark, str(tmp_path / "a table"), StructType.fromDDL(SCHEMA)
    )
    day_table.append(rows({1: EVE, 2: FIFTH, 3: FIFTH}))
    return day_table


def test_unwritten_table_is_empty(spark, tmp_path):
    table = DayPartitionedTable(
        spark, str(tmp_path / "nothing"), StructType.fromDDL(SCHEMA)
    )
    assert (table.days(), table.newest_day(), table.read().count()) == ([], None, 0)


def test_layout_is_standard_partitioned_parquet(spark, table):
    assert list_day_partitions(table) == {
        "year=2023/month=12/day=31",
        "year=2024/month=1/day=5",
    }
    assert values(spark.read.parquet(table.root.path), "id") == [1, 2, 3]


def test_finds_latest_partition_across_year_boundary(table):
    assert table.newest_day() == FIFTH


def test_read_prunes_unrequested_partitions(table, rows):
    table.append(rows({4: FIFTEENTH}))
    assert all("/month=1/day=5/" in file for file in table.read([FIFTH]).inputFiles())
    assert values(table.read([FIFTH, Day(2030, 1, 1)]), "id") == [2, 3]


def test_appending_named_batch_is_idempotent(table, rows):
    for _ in range(2):
        table.append(rows({4: FIFTH}), batch="again")
    assert values(table.read(), "id") == [1, 2, 3, 4]


def test_partition_overwrite_preserves_files_in_other_partitions(table, rows):
    unaffected_files = list_data_files(table, "year=2023/**/*.parquet")
    table.replace_days(rows({9: FIFTH}), [FIFTH])
    assert values(table.read(), "id") == [1, 9]
    assert unaffected_files < list_data_files(table)


def test_overwrite_with_empty_dataframe_clears_partition(table, rows):
    table.replace_days(rows({}), [FIFTH])
    assert values(table.read(), "id") == [1]
    assert table.newest_day() == EVE


def test_reads_and_overwrites_zero_padded_partitions_with_narrower_id_type(
    spark, table, rows
):
    create_df(spark, "id int", [(7,)]).write.parquet(
        f"{table.root.path}/year=2024/month=01/day=05"
    )
    assert table.days() == [EVE, FIFTH]
    assert values(table.read([FIFTH]), "id") == [2, 3, 7]
    table.replace_days(rows({9: FIFTH}), [FIFTH])
    assert values(table.read(), "id") == [1, 9]


@pytest.mark.parametrize("step", [1, 2, 3, 4, 5])
def test_append_interrupted_at_any_move_is_atomic_after_recovery(table, rows, step):
    with stopping_at(Location, "move_to", nth_call(step)):
        table.append(rows({4: EVE, 5: FIFTH, 6: FIFTEENTH}))
    table.recover()
    is_committed = step > 1
    assert values(table.read(), "id") == (
        [1, 2, 3, 4, 5, 6] if is_committed else [1, 2, 3]
    )
    assert len(table.leftovers()) == 1


def test_rewrite_interrupted_after_clearing_partition_recovers_without_data_loss(
    table, rows
):
    with stopping_at(DayPartitionedTable, "_overwrite"):
        table.rewrite_days(table.read([FIFTH]).filter("id = 3"), [FIFTH])
    rows({}).write.mode("overwrite").parquet(
        f"{table.root.path}/year=2024/month=1/day=5"
    )
    table.recover()
    assert values(table.read(), "id") == [1, 3]


def test_completed_rewrite_is_not_reapplied_over_later_appends(table, rows):
    with stopping_at(DayPartitionedTable, "_overwrite"):
        table.rewrite_days(table.read([FIFTH]).filter("id = 3"), [FIFTH])
    table.append(rows({4: FIFTH}))
    table.recover()
    assert values(table.read(), "id") == [1, 3, 4]
