"""End-to-end CLI tests that invoke commands as a scheduler would. The feed is synthetic."""

import json

import pytest

from rideflow.cli import main
from rideflow.datasets import table_path
from rideflow.plain_sql import statement
from rideflow.plans import gold, silver
from rideflow.plans.bronze import BRONZE
from rideflow.plans.file_ledger import current_ledger
from rideflow.queries import discover_queries
from rideflow.sources.dead_letters import INVALID_JSON, SCHEMA_ERRORS
from rideflow.streaming.corrections import RIDE_STATE
from tests.support import (
    assert_same_rows,
    timestamp_at,
    event,
    landed_rows,
    to_local_path,
    collect_rows,
    run_duckdb_sql,
    collect_sorted_values,
    write_parquet_file,
)


@pytest.fixture
def command(lake):
    lake_args = ["--root", lake.root, "--namespace-prefix", lake.namespace_prefix]
    return lambda *args: main([*map(str, args), *lake_args])


def get_daily_revenue(lake) -> list[float]:
    return collect_sorted_values(lake.read(gold.DAILY_RIDE_KPIS.spec), "total_revenue")


def test_feed_to_gold_pipeline_accounts_for_every_message(
    lake, command, tmp_path, capsys
):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    trip, correction = (
        event("trip_completed", "t", timestamp_at(hours=n), fare=10 * n) for n in (1, 2)
    )
    for file_no, lines in enumerate(
        [[json.dumps(trip), "{", "{}"], [json.dumps(correction)]]
    ):
        (feed_dir / f"{file_no}.txt").write_text("\n".join(lines))
        command("ingest", "--source", feed_dir, "--format", "text")
        command("run", "--incremental")
    assert get_daily_revenue(lake) == [20.0]
    output_dfs = [lake.read(BRONZE), INVALID_JSON.read(lake), SCHEMA_ERRORS.read(lake)]
    assert [df.count() for df in output_dfs] == [2, 1, 1]

    for (
        subcommand
    ) in "compact replay withdraw recover archive changes update leftovers status".split():
        command(subcommand)
    command("recall", "--as-of", "2999-01-01", "--output", tmp_path / "recalled")
    assert (
        lake.spark.read.parquet(str(tmp_path / "recalled")).first().total_revenue
        == 20.0
    )
    command("stream", "ride-state")
    command("sql", f"SELECT fare * 2 FROM {lake.namespace_prefix}silver.rides")
    assert (
        get_daily_revenue(lake)
        == collect_sorted_values(lake.read(RIDE_STATE), "fare")
        == [20.0]
    )
    stdout = capsys.readouterr().out
    assert "40.0" in stdout and "|processed|    2|" in stdout


def test_layers_can_run_individually(lake, command, tmp_path):
    input_path = tmp_path / "batch.parquet"
    write_parquet_file(
        input_path, "raw_payload string", landed_rows("", event("trip_completed"))
    )
    with pytest.raises(SystemExit):
        command("run", "--layer", "bronze")
    command("run", "--layer", "bronze", "--input", input_path, "--run-id", "manual")
    command("run", "--layer", "silver")
    command("run", "--layer", "gold")
    assert collect_sorted_values(lake.read(BRONZE), "source_file", "run_id") == [
        ("batch.parquet", "manual")
    ]
    assert get_daily_revenue(lake) == [10.0]


def test_bronze_stream_records_source_file_and_row_number(lake, command, tmp_path):
    rows = landed_rows("", "{", event("new_rider"))
    write_parquet_file(tmp_path / "in/batch.parquet", "raw_payload string", rows)
    command("stream", "bronze", "--source", tmp_path / "in")
    assert collect_sorted_values(lake.read(BRONZE), "source_file", "row_no") == [
        ("batch.parquet", 1)
    ]


def test_query_command_writes_result(spark, sample, tmp_path):
    main(["query", "fare_model", "--data", sample, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0


def test_reports_read_lakehouse_using_ledger_statuses(spark, lake, command):
    rows = landed_rows(
        "", event("trip_completed"), event("payment_completed", "p", amount=4), "{"
    )
    write_parquet_file(
        to_local_path(lake.pending) / "loaded.parquet", "raw_payload string", rows
    )
    command("run", "--run-id", "nightly")
    write_parquet_file(
        to_local_path(lake.pending) / "waiting.parquet", "raw_payload string", rows[:1]
    )

    def run_report(name: str, *columns: str) -> list:
        return collect_sorted_values(
            discover_queries()[name](spark, lake.root), *columns
        )

    assert run_report("ride_payment_reconciliation", "status") == ["underpaid"]
    assert run_report("load_run_history", "run_id", "rows_rejected") == [("nightly", 1)]
    assert run_report("current_fleet", "driver_id") == []
    assert run_report(
        "file_lineage_audit", "folders", "landed_rows", "bronze_rows", "finding"
    ) == [
        ("pending", 1, 0, "ok"),
        ("processed", 3, 2, "ok"),
    ]
    size = (to_local_path(lake.pending) / "waiting.parquet").stat().st_size
    assert run_report("pending_file_queue", "source_file", "size_bytes") == [
        ("waiting.parquet", size)
    ]


def test_merge_upserts_into_imported_tables(lake, command, awkward):
    for table in ("payments", "bronze_events"):
        command("adopt", table, "--parquet", table_path(awkward, table))
    with pytest.raises(FileExistsError):
        command("adopt", "payments", "--parquet", table_path(awkward, "payments"))
    command("merge", "payments", "--loaded-since", "2025-01-01")
    expected = run_duckdb_sql(awkward, statement("silver_payments_upsert"))
    assert_same_rows(
        lake.read(silver.PAYMENTS.spec), collect_rows(expected, "event_id", "amount")
    )


def test_queries_command_lists_every_query_with_description(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_uses_inventory_instead_of_listing_landing_store(lake, command, tmp_path):
    for name in ("listed", "unlisted"):
        rows = landed_rows("", event("new_rider", name))
        write_parquet_file(
            to_local_path(lake.pending) / f"{name}.parquet", "raw_payload string", rows
        )
    inventory_rows = [
        {"object_key": f"pending/{name}.parquet"} for name in ("listed", "gone")
    ]
    write_parquet_file(
        tmp_path / "inventory.parquet", "landing_objects", inventory_rows
    )
    command("run", "--inventory", tmp_path / "inventory.parquet", "--retry-delay", 0)
    assert collect_sorted_values(lake.read(BRONZE), "event_id") == ["listed"]
    ledger = collect_sorted_values(current_ledger(lake), "source_file", "status")
    assert ledger == [("gone.parquet", "failed"), ("listed.parquet", "processed")]
