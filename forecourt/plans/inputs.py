"""Input sources for reports: live systems or a directory of exported tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.warehouse.facts import counted_facts
from forecourt.sources.database import Database, DatabaseExport
from forecourt.sources.lake import LakeExport, LakeReader
from forecourt.sources.tables import Fact
from forecourt.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Inputs:
    """The available data sources. A report requires only the ones it reads from."""

    database: Database | None = None
    lake: LakeReader | None = None
    warehouse: Warehouse | None = None


# A string is the path to an export, which provides both the database and the lake.
InputSource = Inputs | str


class MissingInput(ValueError):
    """Raised when a job requires a data source that was not provided or does not exist."""


def resolve_database(spark: SparkSession, data: InputSource) -> Database:
    if not isinstance(data, Inputs):
        return DatabaseExport(spark, data)
    if data.database is None:
        raise MissingInput("this job reads the database, but none was given")
    return data.database


def resolve_lake(spark: SparkSession, data: InputSource) -> LakeReader:
    if not isinstance(data, Inputs):
        return LakeExport(spark, data)
    if data.lake is None:
        raise MissingInput("this job reads the lake, but none was given")
    return data.lake


def load_facts(spark: SparkSession, data: InputSource, fact: Fact) -> DataFrame:
    """Load weighted facts for all days from the warehouse if provided, otherwise from the lake."""
    if isinstance(data, Inputs) and data.warehouse is not None:
        return data.warehouse.counted_facts(fact)
    return counted_facts(resolve_lake(spark, data), fact)
