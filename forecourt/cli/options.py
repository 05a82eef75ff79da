"""Shared CLI options and the context that resolves them to data sources and targets."""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.days import Day
from forecourt.plans.inputs import Inputs, MissingInput, resolve_database
from forecourt.plans.warehouse.etl import JOIN_STRATEGIES, JoinStrategy
from forecourt.sources.database import Database, DatabaseExport, JdbcDatabase
from forecourt.sources.files import Location
from forecourt.sources.lake import Lake, LakeExport, LakeReader
from forecourt.sources.tables import table_named
from forecourt.sources.warehouse import Warehouse

# Read the password from the environment so that it never appears in the process list.
PASSWORD_ENV_VAR = "FORECOURT_JDBC_PASSWORD"


class Option(NamedTuple):
    """The arguments of one ``add_argument`` call."""

    flag: str
    settings: dict[str, Any]

    def optional(self) -> Option:
        return Option(self.flag, {**self.settings, "required": False})


def option(flag: str, help_text: str, **settings: Any) -> Option:
    return Option(flag, {"help": help_text, **settings})


def make_argument_type(parse: Callable[[str], Any]) -> Callable[[str], Any]:
    """Wrap ``parse`` as an argparse type that reports the original ``ValueError`` message."""

    def convert(text: str) -> Any:
        try:
            return parse(text)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return convert


EXPORT = option(
    "--export", "a folder of src_*.parquet and lake_*.parquet tables", required=True
)
DATABASE = (
    EXPORT.optional(),
    option(
        "--jdbc-url",
        f"the live database; the password is read from ${PASSWORD_ENV_VAR}",
    ),
    option("--jdbc-driver", "its JDBC class, such as com.mysql.cj.jdbc.Driver"),
    option("--jdbc-user", "the account to log in with"),
    option(
        "--fetch-size", "rows per request", type=int, default=JdbcDatabase.fetch_size
    ),
    option(
        "--connections",
        "connections per table",
        type=int,
        default=JdbcDatabase.connections,
    ),
)
LAKE = option("--lake", "the folder of the lake", required=True)
WAREHOUSE = option("--warehouse", "the folder of the warehouse", required=True)
TARGET = option("--target", "the folder of the table to write", required=True)
TABLE = option(
    "--table", "a database table", type=make_argument_type(table_named), required=True
)
DATE = option(
    "--execution-date",
    "a day as YYYY-MM-DD",
    type=make_argument_type(Day.parse),
    required=True,
)
MATCH = option(
    "--match", "how facts find their names", choices=JOIN_STRATEGIES, default="same-day"
)


@dataclass(frozen=True)
class Run:
    """The Spark session, parsed arguments and resolved data stores for one command invocation."""

    spark: SparkSession
    arguments: argparse.Namespace

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, self._existing(self.arguments.lake))

    @property
    def lake_to_fill(self) -> Lake:
        return Lake(self.spark, self.arguments.lake)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self._existing(self.arguments.warehouse))

    @property
    def warehouse_to_fill(self) -> Warehouse:
        return Warehouse(self.spark, self.arguments.warehouse)

    @property
    def database(self) -> Database:
        return resolve_database(self.spark, Inputs(database=self._database()))

    @property
    def day(self) -> Day | None:
        return self.arguments.execution_date

    @property
    def target(self) -> str:
        return self.arguments.target

    @property
    def matching(self) -> JoinStrategy:
        return JOIN_STRATEGIES[self.arguments.match]

    @property
    def inputs(self) -> Inputs:
        """The configured inputs; live systems take precedence over the export."""
        warehouse = self.warehouse if self.arguments.warehouse else None
        return Inputs(self._database(), self._lake(), warehouse)

    def _existing(self, path: str) -> str:
        """Require ``path`` to exist; a mistyped one would read as empty and wipe derived tables."""
        if not Location(self.spark, path).exists():
            raise MissingInput(f"{path} does not exist")
        return path

    def _lake(self) -> LakeReader | None:
        if self.arguments.lake:
            return self.lake
        return (
            LakeExport(self.spark, self.arguments.export)
            if self.arguments.export
            else None
        )

    def _database(self) -> Database | None:
        args = self.arguments
        if not args.jdbc_url:
            return DatabaseExport(self.spark, args.export) if args.export else None
        if not args.jdbc_driver:
            raise MissingInput("--jdbc-url needs --jdbc-driver")
        return JdbcDatabase(
            self.spark,
            args.jdbc_url,
            args.jdbc_driver,
            user=args.jdbc_user,
            password=os.environ.get(PASSWORD_ENV_VAR),
            fetch_size=args.fetch_size,
            connections=args.connections,
        )


Job = Callable[[Run], DataFrame | None]


class Command(NamedTuple):
    """A job and its options. The job's name and docstring become the command name and help text."""

    job: Job
    options: Sequence[Option]
    epilog: str | None


def command(*options: Option, epilog: str | None = None) -> Callable[[Job], Command]:
    return lambda job: Command(job, options, epilog)
