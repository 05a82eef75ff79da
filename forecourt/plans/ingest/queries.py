"""Ingest jobs that read an export and write to a working copy of its lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.days import Day, DayLike
from forecourt.operators.frames import union_by_name
from forecourt.plans.inputs import InputSource, resolve_database, resolve_lake
from forecourt.sources.database import DatabaseExport
from forecourt.sources.lake import Lake, LakeExport
from forecourt.sources.scratch import new_scratch_path
from forecourt.sources.tables import (
    ALL_TABLES,
    SERVICE_HISTORY,
    STAR_TABLES,
    TRANSACTIONS,
)

EXECUTION_DATE = "2024-02-12"
NEXT_EXECUTION_DATE = "2024-02-13"
