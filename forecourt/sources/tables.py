"""The declared schemas of the database tables, their lake copies and the warehouse facts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from forecourt.functions.days import DAY_COLUMNS

KEY = LongType()
TEXT = StringType()
INTEGER = IntegerType()
MONEY = DecimalType(10, 2)
DATE = DateType()


class SchemaMismatchError(ValueError):
    """Raised when data lacks a declared column or has an incompatible column type."""


def _schema(*fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


@dataclass(frozen=True)
class Table:
    """A source table whose database-generated ``id`` increases with insertion time."""

    name: str
    schema: StructType

    @property
    def database_name(self) -> str:
        """The table name in the database, also used for the lake folder, e.g. ``CarModels``."""
        return self.name.title().replace("_", "")

    @property
    def source_name(self) -> str:
        """The name of the source table in an export."""
        return f"src_{self.name}"

    @property
    def lake_name(self) -> str:
        """The name of the lake table in an export."""
        return f"lake_{self.name}"

    @property
    def lake_schema(self) -> StructType:
        return _schema(*self.schema, **dict.fromkeys(DAY_COLUMNS, INTEGER))

    @property
    def value_columns(self) -> list[str]:
        """All column names except ``id``."""
        return self.schema.names[1:]


CUSTOMERS = Table(
    "customers",
    _schema(id=KEY, customer_name=TEXT, address=TEXT, email=TEXT, phone_number=TEXT),
)
CAR_MODELS = Table(
    "car_models",
    _schema(
        id=KEY, model_name=TEXT, description=TEXT, price=MONEY, specifications=TEXT
    ),
)
TRANSACTIONS = Table(
    "transactions",
    _schema(
        id=KEY,
        customer_id=KEY,
        model_id=KEY,
        amount=MONEY,
        payment_method=TEXT,
        transaction_type=TEXT,
    ),
)
REVIEWS = Table(
    "reviews",
    _schema(id=KEY, customer_id=KEY, model_id=KEY, rating=INTEGER, comment=TEXT),
)
SERVICE_HISTORY = Table(
    "service_history",
    _schema(id=KEY, model_id=KEY, service_date=DATE, description=TEXT, cost=MONEY),
)
SUPPLIERS = Table(
    "suppliers",
    _schema(
        id=KEY, supplier_name=TEXT, address=TEXT, contact_person=TEXT, phone_number=TEXT
    ),
)
EMPLOYEES = Table(
    "employees",
    _schema(
        id=KEY,
        employee_name=TEXT,
        position=TEXT,
        hire_date=DATE,
        contact_number=TEXT,
        email=TEXT,
        address=TEXT,
    ),
)

# The tables that feed the warehouse.
STAR_TABLES = (CUSTOMERS, CAR_MODELS, TRANSACTIONS, REVIEWS)
ALL_TABLES = (*STAR_TABLES, SERVICE_HISTORY, SUPPLIERS, EMPLOYEES)

# The two values of transaction_type.
PURCHASE = "purchase"
SERVICE = "service"


def table_named(name: str) -> Table:
    """Look up a table by ``name``, in either ``car_models`` or ``CarModels`` form."""
    for table in ALL_TABLES:
        if name in (table.name, table.database_name):
            return table
    known_names = ", ".join(table.name for table in ALL_TABLES)
    raise ValueError(f"unknown table {name!r}; the tables are {known_names}")


@dataclass(frozen=True)
class Fact:
    """A warehouse fact table: ``source`` rows enriched with customer and model names."""

    kind: str
    folder: str
    source: Table
    measures: tuple[str, ...]

    @property
    def id_column(self) -> str:
        return f"{self.kind}_id"

    @property
    def day_columns(self) -> tuple[str, ...]:
        return tuple(f"{self.kind}_{part}" for part in DAY_COLUMNS)

    @property
    def schema(self) -> StructType:
        return _schema(
            *_schema(
                customer_id=KEY, customer_name=TEXT, model_id=KEY, model_name=TEXT
            ),
            StructField(self.id_column, KEY),
            *(self.source.schema[name] for name in self.measures),
            **dict.fromkeys(self.day_columns, INTEGER),
        )

    def shaped(self, joined_df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Rename, cast and reorder the joined lake columns to match the fact schema."""
        sources = {self.id_column: "id", **dict(zip(self.day_columns, DAY_COLUMNS))}
        types = {field.name: field.dataType.simpleString() for field in self.schema}
        casts = (
            f"CAST({sources.get(name, name)} AS {types[name]}) AS {name}"
            for name in types
        )
        return joined_df.selectExpr(*casts, *extra_exprs)


TRANSACTION_FACT = Fact(
    "transaction",
    "transaction_data_warehouse",
    TRANSACTIONS,
    ("amount", "payment_method"),
)
REVIEW_FACT = Fact("review", "reviews_data_warehouse", REVIEWS, ("rating", "comment"))
FACTS = (TRANSACTION_FACT, REVIEW_FACT)


def require_schema(schema: StructType, table: Table) -> None:
    """Raise :class:`SchemaMismatchError` unless ``schema`` can be read losslessly as ``table``."""
    types = {field.name.lower(): field.dataType for field in schema}
    errors = []
    for field in table.schema:
        if field.name not in types:
            errors.append(f"{field.name} is missing")
        elif not can_widen_to(types[field.name], field.dataType):
            actual = types[field.name].simpleString()
            declared = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {declared}")
    if errors:
        raise SchemaMismatchError(f"{table.name}: {'; '.join(errors)}")


def can_widen_to(source: DataType, target: DataType) -> bool:
    """Return whether Parquet values of type ``source`` can be read losslessly as ``target``."""
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        return 0 <= target.scale - source.scale <= target.precision - source.precision
    integral_types = [ByteType(), ShortType(), IntegerType(), LongType()]
    if source in integral_types and target in integral_types:
        return integral_types.index(source) <= integral_types.index(target)
    return source == target


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    nulls = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*nulls).limit(0)
