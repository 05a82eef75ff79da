"""Streaming commands. Each processes the available data and stops, unless ``--every`` is set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from forecourt.cli.options import (
    DATABASE,
    DATE,
    LAKE,
    TABLE,
    TARGET,
    WAREHOUSE,
    Run,
    command,
    option,
)
from forecourt.sources.tables import CAR_MODELS, CUSTOMERS, FACTS, REVIEWS, TRANSACTIONS
from forecourt.streaming import live
from forecourt.streaming.feeds import stream_to_lake, stream_to_warehouse
from forecourt.streaming.following import read_table_stream
from forecourt.streaming.inbox import read_file_stream
from forecourt.streaming.runs import start

FACTS_BY_SOURCE = {fact.source.name: fact for fact in FACTS}

# Maps each live table to the job that maintains it and its source tables in the lake.
LIVE_TABLES = {
    "kpis": (live.live_kpis, [TRANSACTIONS]),
    "words": (live.live_word_counts, [REVIEWS]),
    "customers": (live.live_customers, [CUSTOMERS]),
    "same-day-reviews": (live.live_same_day_reviews, [TRANSACTIONS, REVIEWS]),
}

INBOX = option(
    "--inbox", "the folder in which Parquet files of rows arrive", required=True
)
TRIGGER_INTERVAL = option(
    "--every", "keep running with a batch at this interval, such as '1 minute'"
)
FACT = option("facts", "the fact table", choices=FACTS_BY_SOURCE)
LIVE_TABLE = option("name", "the live table", choices=LIVE_TABLES)


def _run_stream(run: Run, writer: DataStreamWriter) -> None:
    start(run.spark, writer, run.arguments.every).awaitTermination()


@command(INBOX, LAKE, TABLE, DATE.optional(), TRIGGER_INTERVAL)
def stream_ingest(run: Run) -> None:
    """Stream rows from a landing directory into the lake, deduplicating by id."""
    table = run.arguments.table
    stream_df = read_file_stream(run.spark, run.arguments.inbox, table.schema)
    _run_stream(run, stream_to_lake(stream_df, run.lake_to_fill.table(table), run.day))


@command(FACT, LAKE, WAREHOUSE, TRIGGER_INTERVAL)
def stream_etl(run: Run) -> None:
    """Stream new lake rows into a fact table, in place of the daily ETL."""
    fact = FACTS_BY_SOURCE[run.arguments.facts]
    warehouse = run.warehouse_to_fill
    stream_df = read_table_stream(
        run.lake.table(fact.source), warehouse.table(fact).root.path
    )
    _run_stream(run, stream_to_warehouse(stream_df, run.lake, warehouse, fact))


@command(LIVE_TABLE, LAKE, TARGET, TRIGGER_INTERVAL)
def stream_table(run: Run) -> DataFrame:
    """Incrementally update a live table from new lake rows."""
    job, tables = LIVE_TABLES[run.arguments.name]
    result = job(
        *(read_table_stream(run.lake.table(table), run.target) for table in tables),
        run.target,
    )
    _run_stream(run, result.writer)
    return result.table.read()


@command(INBOX, *DATABASE, TARGET, TRIGGER_INTERVAL)
def stream_ratings(run: Run) -> DataFrame:
    """Update the mean rating per model name from reviews arriving in a landing directory."""
    reviews = read_file_stream(run.spark, run.arguments.inbox, REVIEWS.schema)
    result = live.live_model_ratings(reviews, run.database.read(CAR_MODELS), run.target)
    _run_stream(run, result.writer)
    return result.table.read()


COMMANDS = (stream_ingest, stream_etl, stream_table, stream_ratings)
