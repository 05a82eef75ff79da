"""Commands for dashboards, previews, reports and ML models."""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame

from forecourt.cli.options import (
    DATABASE,
    DATE,
    LAKE,
    TABLE,
    TARGET,
    WAREHOUSE,
    Run,
    make_argument_type,
    command,
    option,
)
from forecourt.functions.days import Day
from forecourt.learning import queries as learning
from forecourt.learning.prices import train_price_model, with_estimated_price
from forecourt.learning.ratings import train_rating_model, with_predicted_rating
from forecourt.learning.recommendations import recommend as recommend_names
from forecourt.learning.segments import train_segment_model, with_segment
from forecourt.plans.dashboards import queries as dashboards
from forecourt.plans.dashboards.dashboards import DASHBOARDS, open_dashboard
from forecourt.plans.dashboards.previews import preview_latest_day
from forecourt.plans.ingest import queries as ingest
from forecourt.plans.inputs import Inputs, MissingInput
from forecourt.plans.maintenance import queries as maintenance
from forecourt.plans.quality import queries as quality
from forecourt.plans.reports import estimates
from forecourt.plans.reports import queries as reports
from forecourt.plans.reports.catalogue import purchases_with_model_name
from forecourt.plans.warehouse import queries as warehouse
from forecourt.sources.tables import CAR_MODELS, FACTS, REVIEWS, TRANSACTIONS

# Every query that takes ``data`` can run against the live systems; none modifies its inputs.
REPORTS = {
    name: query
    for module in (
        dashboards,
        reports,
        quality,
        learning,
        ingest,
        warehouse,
        maintenance,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
    if "data" in inspect.signature(query).parameters
}

# Maps each model type to its source table, training function and scoring function.
MODELS = {
    "ratings": (REVIEWS, train_rating_model, with_predicted_rating),
    "prices": (CAR_MODELS, train_price_model, with_estimated_price),
    "segments": (TRANSACTIONS, train_segment_model, with_segment),
}

DASHBOARD = option("name", "the dashboard", choices=DASHBOARDS)
FACT_ROWS = option(
    "--facts", "give the day's fact rows instead of the panels", action="store_true"
)
REPORT = option(
    "name", "one of the reports listed below", choices=REPORTS, metavar="NAME"
)
REPORT_LIST = "\n".join(
    f"{name}\n    {query.__doc__.splitlines()[0]}" for name, query in REPORTS.items()
)
MODEL = option("kind", "the kind of model", choices=MODELS)
MODEL_FOLDER = option("--model", "the folder of the saved model", required=True)
START = option(
    "--start",
    "the first day to forecast",
    type=make_argument_type(Day.parse),
    required=True,
)


@command(DASHBOARD, WAREHOUSE, FACT_ROWS)
def dashboard(run: Run) -> DataFrame | None:
    """Show the transaction or review dashboard for the warehouse's latest load day."""
    dashboard_view = open_dashboard(run.warehouse, run.arguments.name)
    if run.arguments.facts:
        return dashboard_view.facts
    if run.arguments.output:
        return dashboard_view.as_table()
    dashboard_view.show(run.arguments.show)
    return None


@command(TABLE, LAKE.optional(), WAREHOUSE.optional())
def preview(run: Run) -> DataFrame:
    """Show the first ten rows and the row count for a lake or warehouse table's latest load day."""
    if run.arguments.lake:
        return preview_latest_day(run.lake.table(run.arguments.table))
    fact = next((fact for fact in FACTS if fact.source == run.arguments.table), None)
    if not run.arguments.warehouse or fact is None:
        raise MissingInput(
            "give --lake, or --warehouse with the table transactions or reviews"
        )
    return preview_latest_day(run.warehouse.table(fact))


@command(REPORT, *DATABASE, LAKE.optional(), WAREHOUSE.optional(), epilog=REPORT_LIST)
def report(run: Run) -> DataFrame:
    """Run a report, data quality check or ML model by name."""
    return REPORTS[run.arguments.name](run.spark, run.inputs)


@command(LAKE, TARGET, DATE.optional())
def count_customers(run: Run) -> DataFrame:
    """Upsert customer sketches for one or all days, and estimate distinct customers per period."""
    sketches = estimates.sketch_table(run.spark, run.target)
    transactions = run.lake.read(TRANSACTIONS, [run.day] if run.day else None)
    sketches.upsert(estimates.daily_customer_sketches(transactions))
    return estimates.customer_estimates(sketches.read())


@command(*DATABASE)
def recommend(run: Run) -> DataFrame:
    """Recommend five model names each buyer has not purchased, based on all purchases."""
    return recommend_names(
        purchases_with_model_name(*map(run.database.read, (TRANSACTIONS, CAR_MODELS)))
    )


@command(*DATABASE, START)
def forecast(run: Run) -> DataFrame:
    """Forecast four weeks of daily workshop visits per model name."""
    return learning.service_demand_forecast(
        run.spark, Inputs(run.database), run.arguments.start
    )


@command(MODEL, *DATABASE, MODEL_FOLDER)
def train(run: Run) -> None:
    """Train a model on all usable database rows and save it to a new directory."""
    table, train_fn, _ = MODELS[run.arguments.kind]
    train_fn(run.database.read(table), run.arguments.model)


@command(MODEL, *DATABASE, MODEL_FOLDER)
def score(run: Run) -> DataFrame:
    """Score database rows with a saved model."""
    table, _, score_fn = MODELS[run.arguments.kind]
    return score_fn(run.database.read(table), run.arguments.model)


COMMANDS = (
    dashboard,
    preview,
    report,
    count_customers,
    recommend,
    forecast,
    train,
    score,
)
