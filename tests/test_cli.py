"""End-to-end tests of the CLI commands, invoked as a scheduler would invoke them."""

from pathlib import Path

import pytest

from forecourt.cli.main import main
from forecourt.plans.dashboards import sql as dashboards_sql
from forecourt.plans.maintenance import sql as maintenance_sql
from forecourt.plans.quality import sql as quality_sql
from forecourt.plans.reports import sql as reports_sql
from forecourt.plans.warehouse import sql as warehouse_sql
from forecourt.plans.warehouse.mart import sales_mart
from forecourt.sources.files import Location
from forecourt.sources.tables import (
    REVIEW_FACT,
    REVIEWS,
    TRANSACTION_FACT,
    TRANSACTIONS,
)
from forecourt.streaming import sql as streaming_sql
from forecourt.streaming.following import SourceRewrittenError
from tests.support.rows import assert_matches_sql, to_multiset, values
from tests.support.storage import stopping_at


@pytest.fixture
def run(spark, awkward_export, lake, warehouse, tmp_path, tmp_path_factory):
    """Return a CLI runner that fills in test paths for directory options given without a value."""
    path_options = {
        "--export": awkward_export,
        "--inbox": f"{awkward_export}/src_reviews.parquet",
        "--lake": lake.root,
        "--warehouse": warehouse.root,
        "--target": tmp_path / "target",
        "--model": tmp_path / "model",
    }

    def run_command(line):
        output_path = tmp_path_factory.mktemp("output") / "rows"
        args = [
            f"{arg}={path_options[arg]}" if arg in path_options else arg
            for arg in line.split()
        ]
        main([*args, f"--output={output_path}"])
        return spark.read.parquet(str(output_path)) if output_path.exists() else None

    return run_command


@pytest.fixture
def check(awkward_export):
    return lambda df, sql: assert_matches_sql(df, awkward_export, sql)


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("etl --lake --warehouse", "--execution-date"),
        ("etl --lake --warehouse --execution-date 2024-1-5", "YYYY-MM-DD"),
        (
            "ingest --export --lake --table invoices --execution-date 2024-01-05",
            "unknown table",
        ),
        ("ingest --lake --execution-date 2024-01-05", "reads the database"),
        (
            "ingest --jdbc-url jdbc:x --lake --execution-date 2024-01-05",
            "needs --jdbc-driver",
        ),
        ("backfill --lake --warehouse", "lake does not exist"),
        ("dashboard reviews --warehouse", "warehouse does not exist"),
        ("preview --table suppliers --warehouse", "transactions or reviews"),
    ],
)
def test_invalid_arguments_exit_before_any_write(
    run, capsys, tmp_path, line, complaint
):
    with pytest.raises(SystemExit, match="2"):
        run(line)
    assert complaint in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_prints_result_when_no_output_path_is_given(spark, awkward_export, capsys):
    main(["report", "latest_day_lookup", "--export", awkward_export])
    assert capsys.readouterr().out.count("separate_maxima") == 4


def test_nightly_run_is_idempotent(run, warehouse):
    nightly_command = "nightly --export --lake --warehouse --execution-date 2024-02-12"
    assert min(values(run(nightly_command), "rows_appended")) > 0
    facts = to_multiset(warehouse.table(TRANSACTION_FACT).read())
    assert values(run(nightly_command), "rows_appended") == [0] * 4
    assert (
        facts
        and to_multiset(run("dashboard transactions --warehouse --facts")) == facts
    )


def test_lake_to_reports_pipeline_matches_reference_sql(spark, run, check, tmp_path):
    run("restore --export --lake")
    run("backfill --lake --warehouse")
    run("mart --warehouse --target")
    check(run("dashboard reviews --warehouse"), dashboards_sql.REVIEW_DASHBOARD)
    check(
        run("preview --table Transactions --lake"),
        dashboards_sql.LATEST_TRANSACTIONS_PREVIEW,
    )
    check(run("report payment_mix_by_day --warehouse"), reports_sql.PAYMENT_MIX)
    check(
        sales_mart(spark, str(tmp_path / "target")).read(), warehouse_sql.SALES_SUMMARY
    )


def test_lake_maintenance_detects_changes_appends_missed_rows_and_deduplicates(
    run, check, lake
):
    run("restore --export --lake")
    check(
        run("changes --export --lake --table transactions"),
        quality_sql.TRANSACTION_CHANGES,
    )
    missed_df = run(
        "append-missed --export --lake --table reviews --execution-date 2024-02-12"
    )
    check(
        missed_df,
        f"SELECT * EXCLUDE (year, month, day) FROM ({maintenance_sql.MISSED_REVIEWS})",
    )
    run("deduplicate --lake --table transactions")
    check(lake.read(TRANSACTIONS), maintenance_sql.DEDUPLICATED_TRANSACTIONS)


def test_warehouse_loads_incrementally_and_refresh_propagates_purge(
    run, check, lake, warehouse
):
    run("restore --export --lake")
    run("etl --lake --warehouse --execution-date 2023-12-31")
    run("catch-up --lake --warehouse --execution-date 2024-01-01")
    fact_table = warehouse.table(REVIEW_FACT)
    check(fact_table.read(), f"{warehouse_sql.REVIEW_FACTS} WHERE month <> 11")

    check(run("purge --export --lake"), maintenance_sql.PURGE_COUNTS)
    run("refresh --lake --warehouse")
    customer_exists = "customer_id IN (SELECT id FROM src_customers)"
    check(fact_table.read(), f"{warehouse_sql.REVIEW_FACTS} WHERE {customer_exists}")


@pytest.mark.parametrize(
    "line", ["purge --lake", "apply-changes --lake --table reviews"]
)
def test_rejects_syncing_empty_database_to_lake(run, empty_export, capsys, line):
    with pytest.raises(SystemExit, match="2"):
        run(f"{line} --export={empty_export}")
    assert "would empty the lake" in capsys.readouterr().err


@pytest.mark.parametrize(
    "line",
    [
        "forecast --export --start 2024-02-01",
        "recommend --export",
        "stream-ratings --inbox --export --target",
        "validate --export --table reviews --target",
    ],
)
def test_database_only_commands_return_rows(run, line):
    assert not run(line).isEmpty()


def test_release_and_merge_folders_copy_lake_partitions(run, tmp_path):
    run("ingest --export --lake --execution-date 2024-02-12")
    run("release --lake --target --execution-date 2024-02-12")
    assert len(list(tmp_path.glob("target/*/released/*=2024"))) == 2
    partitions_df = run(
        f"merge-folders --lake --table suppliers --target={tmp_path}/merged"
    )
    assert values(partitions_df, "folder") == ["year=2024/month=2/day=12"]


def test_recomputing_daily_sketch_does_not_double_count(run):
    run("restore --export --lake")
    estimates = to_multiset(run("count-customers --lake --target"))
    assert (
        to_multiset(run("count-customers --lake --target --execution-date 2024-02-10"))
        == estimates
    )


def test_interrupted_runs_and_old_versions_are_listed_but_not_deleted(run, capsys):
    with stopping_at(Location, "write_json"):
        run("ingest --export --lake --table reviews --execution-date 2024-02-12")
    run("etl --lake --warehouse --execution-date 2024-02-12")
    for _ in range(2):
        run("merge-customers --export --target")
    run("leftovers --lake --warehouse --target")
    listed_paths = [
        Path(line.removeprefix("file:"))
        for line in capsys.readouterr().out.splitlines()
    ]
    assert [path.parent.name for path in listed_paths] == ["target", "_journal"]
    assert all(path.exists() for path in listed_paths)


def test_streaming_from_lake_succeeds_until_source_is_rewritten(run, check, warehouse):
    run("restore --export --lake")
    run("stream-etl reviews --lake --warehouse")
    check(warehouse.table(REVIEW_FACT).read(), warehouse_sql.REVIEW_FACTS)
    check(
        run("stream-table customers --lake --target"), streaming_sql.CURRENT_CUSTOMERS
    )

    run("deduplicate --lake --table reviews")
    with pytest.raises(SourceRewrittenError):
        run("stream-etl reviews --lake --warehouse")
    check(warehouse.table(REVIEW_FACT).read(), warehouse_sql.REVIEW_FACTS)


def test_archived_rows_are_not_reported_as_changes(run, check):
    run("restore --export --lake")
    run("archive --lake --table transactions --before 2024-02-05 --target")
    check(
        run("changes --export --lake --table transactions"),
        quality_sql.TRANSACTION_CHANGES,
    )


def test_stream_ingest_populates_new_lake(run, check, lake):
    run("stream-ingest --inbox --lake --table reviews --execution-date 2024-02-12")
    check(lake.read(REVIEWS).select(*REVIEWS.schema.names), "FROM src_reviews")


def test_score_uses_model_saved_by_train(run):
    run("train prices --export --model")
    assert min(values(run("score prices --export --model"), "estimated_price")) > 0
