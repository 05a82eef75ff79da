"""Helpers for building test exports. All names, contact details and comments are synthetic."""

import datetime
import random
from contextlib import contextmanager, nullcontext
from decimal import Decimal

import pyarrow.parquet as pq

from forecourt.functions.days import Day
from forecourt.session import setting
from forecourt.sources.tables import ALL_TABLES, STAR_TABLES
from tests.support.plans import DISABLE_BROADCAST_CONF
from tests.support.rows import create_arrow_table

EXPORT_KINDS = ("sample", "awkward", "empty")

FILES_PER_TABLE = 3

FRIDAY = Day(2023, 12, 29)
MONDAY = Day(2024, 1, 1)
TUESDAY = Day(2024, 1, 2)

# Covers a year boundary, an invalid date and the date of the next ingestion run.
LOAD_DAYS = [
    (2023, 11, 31),
    (2023, 12, 31),
    (2024, 1, 5),
    (2024, 2, 4),
    (2024, 2, 10),
    (2024, 2, 11),
    (2024, 2, 12),
]

# To create skew, about a third of the rows are forced to the first value of each column.
COLUMN_VALUES = {
    "customer_id": [3, None, -1, 0, 1, 2, 4, 5, 6, 7, 9, 12, 999],
    "model_id": [2, None, -1, 0, 1, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 999],
    "customer_name": ["Ada", None, "", "ada", "Ada ", "Zo\u00eb", "Zoe\u0308"],
    "model_name": [
        "Orla A",
        None,
        "",
        "orla a",
        "Orla B",
        "Pim C",
        "Pim D ",
        "Ａ",
        "🚗",
    ],
    "email": [
        "fleet@example.com",
        None,
        "",
        "n/a",
        " A@example.com",
        "a@example.com",
        "É@x.test",
    ],
    "phone_number": [
        None,
        "",
        "0",
        "555-0100",
        "(555) 0100",
        "555 0101",
        "555 0102",
        "12-34",
    ],
    "amount": [
        Decimal("100.50"),
        None,
        *map(Decimal, ["0", "-250.50", "1000", "99999999.99"]),
    ],
    "price": [
        Decimal("10000"),
        None,
        *map(Decimal, ["0", "-1", "25000.01", "100000.01"]),
    ],
    "cost": [
        Decimal("50"),
        None,
        *map(Decimal, ["0", "-0.01", "49.99", "50.01", "500", "7000"]),
    ],
    "payment_method": ["Cash", None, "", "cash", "Cash ", "Credit Card", "Debit Card"],
    "transaction_type": ["purchase", None, "Purchase", "purchase", "service"],
    "rating": [5, None, -1, 0, 1, 2, 3, 4, 10],
    "comment": [
        "good",
        None,
        "",
        " a b  a ",
        "x\ty\x0bz\x0c\r\nX.",
        "a\u00a0b\u3000c",
        "Ａ 🚗",
    ],
    "service_date": [
        datetime.date(2024, 1, 8),
        None,
        datetime.date(1970, 1, 1),
        datetime.date(2024, 1, 31),
        datetime.date(2042, 2, 1),
    ],
    "hire_date": [None, datetime.date(2020, 2, 29)],
}
DEFAULT_TEXT_VALUES = [
    "1 High St,\n'Rear'",
    None,
    "",
    "sedan petrol 90 kW",
    "long " * 7000,
]


@contextmanager
def export_of_kind(request):
    """Yield the export named by ``request.param``; "awkward" forces the large-data query plans."""
    spark = request.getfixturevalue("spark")
    with (
        setting(spark, *DISABLE_BROADCAST_CONF)
        if request.param == "awkward"
        else nullcontext()
    ):
        yield request.getfixturevalue(f"{request.param}_export")


def write_export(folder, **tables):
    """Write tables passed as ``src_customers=[...]`` etc. to Parquet; omitted tables are empty."""
    schemas = {table.source_name: table.schema for table in ALL_TABLES}
    schemas |= {table.lake_name: table.lake_schema for table in STAR_TABLES}
    assert set(tables) <= set(schemas)
    for name, schema in schemas.items():
        rows = tables.get(name, [])
        path = folder / f"{name}.parquet"
        path.mkdir(parents=True)
        for part in range(FILES_PER_TABLE if rows else 1):
            arrow_table = create_arrow_table(schema, rows[part::FILES_PER_TABLE])
            pq.write_table(arrow_table, path / f"part-{part}.parquet")
    return str(folder)


def make_lake_row(day, **columns):
    """Build a lake row with its partition columns set to the given load day."""
    return {**columns, **dict(zip(("year", "month", "day"), day))}


def generate_edge_case_tables(seed=7):
    """Generate low-cardinality tables that combine nulls, ties, duplicates and hot keys."""
    rng = random.Random(seed)

    def sample_skewed(choices):
        return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)

    def generate_row(table, row_id):
        values = {
            name: sample_skewed(COLUMN_VALUES.get(name, DEFAULT_TEXT_VALUES))
            for name in table.value_columns
        }
        return {"id": row_id, **values}

    tables = {}
    for table in ALL_TABLES:
        is_dimension = "model_id" not in table.value_columns
        ids = (
            range(-1, 13)
            if is_dimension
            else [*range(-1, 200), *range(2**53, 2**53 + 100)]
        )
        rows = []
        for row_id in ids:
            is_duplicate = rows and rng.random() < 0.15
            rows.append(
                {**rows[-1], "id": row_id}
                if is_duplicate
                else generate_row(table, row_id)
            )
        tables[table.source_name] = [row for row in rows if rng.random() < 0.85]
        if table not in STAR_TABLES:
            continue
        candidate_rows = rows[4 : -len(rows) // 10] + rows[:4]
        lake_rows = []
        for _ in range(120 if is_dimension else 450):
            row = sample_skewed(candidate_rows)
            version = generate_row(table, row["id"]) if rng.random() < 0.2 else row
            lake_rows.append(make_lake_row(rng.choice(LOAD_DAYS), **version))
        tables[table.lake_name] = lake_rows
    return tables
