import pytest

from forecourt.sources.keyed_table import MAX_PARTS, KeyedTable, VersionLog
from tests.support.rows import create_df
from tests.support.storage import stopping_at

SCHEMA = "name string, total bigint"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: KeyedTable(spark, str(tmp_path / "totals"), SCHEMA, ["name"])


@pytest.fixture
def rows(spark):
    return lambda totals: create_df(spark, SCHEMA, totals.items())


def test_unwritten_table_is_empty(open_table):
    assert open_table().read().collect() == []


def test_upsert_supports_null_keys_and_values(open_table, rows):
    open_table().replace(rows({"a": 1, "b": 2, None: 3}))
    open_table().upsert(rows({"b": None, None: 4, "c": 5}), batch=7)
    assert dict(open_table().read().collect()) == {"a": 1, "b": None, None: 4, "c": 5}
    assert open_table().notes() == {"batch": 7}


def test_open_reader_sees_later_versions(open_table, rows):
    reader, writer = open_table(), open_table()
    assert not reader.exists()
    for total in range(2):
        writer.replace(rows({"a": total}))
    assert dict(reader.read().collect()) == {"a": 1}


def test_interrupted_write_preserves_previous_version(open_table, rows):
    open_table().replace(rows({"a": 1}))
    with stopping_at(VersionLog, "commit"):
        open_table().replace(rows({"b": 2}))
    assert dict(open_table().read().collect()) == {"a": 1}
    assert len(open_table().versions.leftovers()) == 1


def test_upserts_exceeding_max_parts_are_compacted_into_one_part(open_table, rows):
    table = open_table()
    for total in range(MAX_PARTS + 1):
        table.upsert(rows({f"name {total % 2}": total}))
    assert len(table.versions.current().parts) == 1
    assert sorted(row.total for row in table.read().collect()) == [
        MAX_PARTS - 1,
        MAX_PARTS,
    ]


def test_small_upserts_do_not_rewrite_a_large_table(open_table, rows):
    table = open_table()
    table.replace(rows({str(i): i for i in range(20_000)}))
    [base_part] = table.versions.current().parts
    for total in range(MAX_PARTS):
        table.upsert(rows({"7": -total}))
    assert table.versions.current().parts[:-1] == [base_part]
    assert table.read().filter("name = '7'").collect() == [("7", 1 - MAX_PARTS)]
