"""Tests for retention, erasure, backfills, publishing and ride history. Rider data is synthetic."""

import json
from datetime import timedelta

import pytest

from rideflow import CatalogSettings, Lake
from rideflow.plans import (
    backfill,
    bronze,
    erasure,
    incremental,
    publishing,
    queries,
    retention,
    ride_history,
    silver,
)
from rideflow.plans.bronze import ARCHIVE, BRONZE
from rideflow.sources.dead_letters import SCHEMA_ERRORS
from tests.support import (
    assert_same_rows,
    timestamp_at,
    bronze_row,
    list_data_files,
    event,
    make_df,
    landed_rows,
    to_local_path,
    collect_rows,
    run_duckdb_sql,
    stopped_at,
    parse_strict_json,
    read_table_rows,
    collect_sorted_values,
)


def append(lake, *rows: dict) -> None:
    lake.table(BRONZE).append(make_df(lake.spark, "bronze_events", rows))


def load(lake, source_file: str, *payloads: dict | str) -> None:
    bronze.load(
        lake, make_df(lake.spark, "landing_rows", landed_rows(source_file, *payloads))
    )


def test_retention_archives_superseded_rows_once_after_interruption_and_new_load(lake):
    def make_row(
        event_id: str, event_day: int, ingest_day: int, source_file: str
    ) -> dict:
        payload = event("new_rider", event_id, timestamp_at(days=event_day))
        return bronze_row(
            payload, ingested_at=timestamp_at(days=ingest_day), source_file=source_file
        )

    duplicates = [make_row("a", 0, 0, "thrice")] * 3
    append(
        lake,
        *duplicates,
        make_row("b", 1, 1, "stale"),
        make_row("b", 2, 9, "new"),
        make_row("c", 3, 3, "only"),
    )
    unaffected_files = list_data_files(lake.table(BRONZE))[2:]
    with stopped_at("bronze/events_valid"):
        retention.archive_superseded_events(lake)
    append(lake, make_row("a", 4, 10, "correction"))
    for _ in range(2):
        retention.archive_superseded_events(lake)
        assert collect_sorted_values(lake.read(BRONZE), "source_file") == [
            "correction",
            "new",
            "only",
        ]
        assert collect_sorted_values(lake.read(ARCHIVE), "source_file") == [
            "stale",
            *["thrice"] * 3,
        ]
    assert list_data_files(lake.table(BRONZE))[:2] == unaffected_files
    load(lake, "stale", event("new_rider", "again"))
    assert lake.read(BRONZE).count() == 3


def test_retention_keeps_duplicates_ingested_exactly_at_cutoff(lake):
    append(
        lake,
        *(
            bronze_row(event("new_rider"), ingested_at=timestamp_at(hours=n))
            for n in (0, 1, 2)
        ),
    )
    retention.archive_superseded_events(lake, timedelta(hours=1))
    assert collect_sorted_values(lake.read(ARCHIVE), "ingested_at") == [timestamp_at()]


def test_incremental_load_updates_row_whose_source_event_was_archived(lake):
    append(lake, bronze_row(event("new_rider", name="old")))
    incremental.catch_up(lake)
    load(lake, "correction", event("new_rider", name="new"))
    retention.archive_superseded_events(lake)
    incremental.catch_up(lake)
    assert lake.has(ARCHIVE)
    assert collect_sorted_values(lake.read(silver.RIDERS.spec), "name") == ["new"]


def test_erasure_removes_pii_from_all_files_and_skips_unaffected_partitions(
    spark, lake
):
    home = {"latitude": 1, "longitude": 2, "address": "PRIVATE"}
    load(
        lake,
        "events_20250303T000000_a.parquet",
        event("new_rider", "signup", rider_id="r7", name="PRIVATE", tier=1.50),
        event("ride_requested", "request", rider_id="r7", pickup=home),
        event("trip_completed", "same ride", dropoff=home),
        event("new_rider", "invalid", rider_id="r7", name="PRIVATE", email=None),
        '{"name": "PRIVATE", "rider_id": "r7',
        event("new_rider", "other", timestamp_at(days=1), rider_id="R7"),
    )
    incremental.catch_up(lake)
    unaffected_file = list_data_files(lake.table(BRONZE))[1]
    requests_df = make_df(
        spark, "erasure_requests", [{"rider_id": r} for r in ("r7", " ", "", None)]
    )
    erasure.erase_riders(lake, requests_df)

    files = sorted(to_local_path(lake.root).rglob("part-*"))
    for file in files:
        assert "PRIVATE" not in str(run_duckdb_sql("", f"FROM '{file}'")), file
    assert unaffected_file in files
    assert collect_sorted_values(lake.read(silver.RIDERS.spec), "name") == [
        None,
        "name-1",
    ]
    assert collect_sorted_values(SCHEMA_ERRORS.read(lake), "raw_payload")[0] == ""
    assert lake.read(BRONZE).count() == 4
    erasure.erase_riders(lake, requests_df)
    assert sorted(to_local_path(lake.root).rglob("part-*")) == files


def test_erasure_matches_row_by_row_reference_implementation(spark, dataset):
    def get_fields(row: dict) -> dict:
        value = parse_strict_json(row["raw_payload"]) if "raw_payload" in row else row
        return value if isinstance(value, dict) else {}

    def get_id(row: dict, field: str) -> str | None:
        value = get_fields(row).get(field)
        text = value if value is None or isinstance(value, str) else json.dumps(value)
        return text if text and text.strip() else None

    def normalize_payload(payload: str | None, drop_keys=()) -> str | None:
        if not isinstance(value := parse_strict_json(payload), dict):
            return payload
        return json.dumps(
            {k: v for k, v in value.items() if k not in drop_keys}, sort_keys=True
        )

    table_names = ("bronze_events", "dead_letters", "riders", "rides")
    rows = [
        (name, row) for name in table_names for row in read_table_rows(dataset, name)
    ]
    rider_ids = {
        get_id(row, "rider_id") for row in read_table_rows(dataset, "erasure_requests")
    } - {None}
    ride_ids = {
        get_id(row, "ride_id")
        for _, row in rows
        if get_id(row, "rider_id") in rider_ids
    } - {None}
    assert ride_ids
    expected = []
    for name, row in rows:
        pii_fields = erasure.PII_KEYS if "raw_payload" in row else erasure.PII_COLUMNS
        should_erase = (
            get_id(row, "rider_id") in rider_ids or get_id(row, "ride_id") in ride_ids
        )
        payload = normalize_payload(
            row.get("raw_payload"), pii_fields if should_erase else ()
        )
        if (
            payload
            and not get_fields(row)
            and any(rider_id in payload for rider_id in rider_ids)
        ):
            payload = ""
        pii_count = (
            0
            if should_erase
            else sum(get_fields(row).get(key) is not None for key in pii_fields)
        )
        expected.append(
            {"table_name": name, "raw_payload": payload, "personal_fields": pii_count}
        )
    actual = collect_rows(queries.rider_erasure(spark, dataset))
    assert_same_rows(
        [r | {"raw_payload": normalize_payload(r["raw_payload"])} for r in actual],
        expected,
    )


def test_backfilled_columns_use_latest_event_version_and_persist_across_silver_jobs(
    lake,
):
    def get_tips() -> list:
        return collect_sorted_values(lake.read(silver.PAYMENTS.spec), "event_id", "tip")

    older, newer = (
        event("payment_completed", "a", timestamp_at(hours=n), tip=t)
        for n, t in enumerate("2x")
    )
    load(lake, "first", older, newer, event("payment_completed", "b", tip="1.5"))
    incremental.catch_up(lake)
    with stopped_at("silver/payments"):
        backfill.add_fields(lake, silver.PAYMENTS, {"tip": "double"})
    assert "tip" not in lake.read(silver.PAYMENTS.spec).columns
    for _ in range(2):
        backfill.add_fields(lake, silver.PAYMENTS, {"tip": "double"})
        assert get_tips() == [("a", None), ("b", 1.5)]

    load(lake, "second", event("payment_completed", "c", tip=3))
    for job in (incremental.catch_up, silver.rebuild):
        job(lake)
        assert get_tips() == [("a", None), ("b", 1.5), ("c", 3.0)]
    with pytest.raises(ValueError, match="plain name"):
        backfill.add_fields(lake, silver.PAYMENTS, {"a b": "double"})


def test_publish_preserves_rows_and_is_idempotent(spark):
    lake = Lake.temporary(spark, CatalogSettings(table_format="orc"))
    events_df = make_df(spark, "bronze_events", [bronze_row(event("new_rider"))] * 2)
    rides_df = make_df(spark, "rides", [{"ride_id": "é", "fare": float("nan")}])
    for _ in range(2):
        publishing.publish(
            lake, events_df, {"rides": rides_df, "riders": make_df(spark, "riders", [])}
        )
    report_df = publishing.catalog_report(lake).filter("table_format = 'orc'")
    assert collect_sorted_values(
        report_df, "table_name", "partition_column", "partition_count", "row_count"
    ) == [
        ("daily_ride_kpis", "business_date", 1, 1),
        ("events_valid", "event_date", 1, 2),
        ("rides", None, 0, 1),
    ]
    (silver_entry,) = collect_rows(report_df.filter("layer = 'silver'"))
    assert silver_entry["text_bytes"] == 2
    assert (
        spark.table(silver_entry["full_name"]).filter("isnan(fare)").columns
        == rides_df.columns
    )


def test_ride_history_tracks_point_in_time_state_until_correction_deletes_ride(spark):
    versions = [
        event("trip_completed", fare=10),
        event("trip_completed", fare=20),
        event("trip_completed", when=timestamp_at(hours=-1), fare=99),
        event("new_rider"),
    ]
    rows = [
        bronze_row(payload, ingested_at=timestamp_at(days=day))
        for day, payload in enumerate(versions)
    ]
    events_df = make_df(spark, "bronze_events", rows)
    changes_df = ride_history.build_ride_change_feed(events_df).selectExpr(
        "*", "day(load_date) AS day"
    )
    assert collect_sorted_values(changes_df, "day", "change_type", "fare") == [
        (3, "insert", 10),
        (4, "update_after", 20),
        (4, "update_before", 10),
        (6, "delete", 20),
    ]
    assert collect_sorted_values(
        ride_history.marts_by_load_date(events_df), "total_revenue"
    ) == [10, 20, 20]
    assert collect_sorted_values(
        ride_history.mart_as_of(events_df, timestamp_at()), "total_revenue"
    ) == [10]
