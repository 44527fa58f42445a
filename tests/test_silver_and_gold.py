"""Tests for full rebuilds, incremental loads and merges, including recovery from interruptions."""

import re

import pytest

from rideflow.datasets import read_table
from rideflow.plans import driver_history, gold, incremental, merges, repairs, silver
from rideflow.plans.bronze import BRONZE, next_ingestion_time
from rideflow.sources.tables import Table, TableNotFound
from tests.support import (
    assert_same_rows,
    timestamp_at,
    bronze_row,
    list_data_files,
    event,
    get_final_plan,
    make_df,
    collect_rows,
    stopped_at,
    collect_sorted_values,
)

ALL_TABLES = [*silver.TABLES, *(mart.spec for mart in gold.MARTS)]
KPIS = gold.DAILY_RIDE_KPIS


@pytest.fixture
def log(spark):
    return lambda *events: make_df(spark, "bronze_events", map(bronze_row, events))


def load(lake, events):
    """Simulate a bronze load by appending events with an ingestion time after all existing rows."""
    table = lake.table(BRONZE)
    table.append(events.withColumn("ingested_at", next_ingestion_time(table)))


def assert_equals_full_rebuild(lake):
    events = lake.read(BRONZE)
    expected = {table.spec: table.from_bronze(events) for table in silver.EVENT_LOGS}
    expected[silver.RIDES] = silver.rides_from_bronze(events)
    expected |= {mart.spec: mart.build(expected[mart.source]) for mart in gold.MARTS}
    for spec, expected_df in expected.items():
        assert_same_rows(
            lake.spark.table(lake.table(spec).name), expected_df.drop("updated_at")
        )


def list_partition_files(lake, spec, day: str) -> list[str]:
    files = [
        str(file)
        for file in list_data_files(lake.table(spec))
        if day in file.parent.name
    ]
    assert files
    return files


def test_rebuild_raises_when_upstream_layer_is_missing(lake):
    with pytest.raises(TableNotFound, match="bronze.events_valid"):
        silver.rebuild(lake)
    with pytest.raises(TableNotFound, match="silver.rides"):
        gold.rebuild(lake)


def test_rebuild_skips_empty_tables_and_marts_without_source(lake, log):
    lake.table(BRONZE).append(log(event("ride_requested")))
    silver.rebuild(lake)
    gold.rebuild(lake)
    written_tables = {spec.name for spec in ALL_TABLES if lake.has(spec)}
    assert written_tables == {"ride_events", "rides", "daily_ride_kpis"}
    assert collect_sorted_values(silver.control_totals(lake), "row_count") == [
        0
    ] * 6 + [1, 1]


def slip_in(lake, events):
    """Append events with their original ingestion times, which may precede the watermark."""
    lake.table(BRONZE).append(events)


@pytest.mark.parametrize("append", [load, slip_in])
def test_tables_match_full_rebuild_after_each_incremental_load(
    spark, lake, awkward, append
):
    events = read_table(spark, awkward, "bronze_events")
    for batch in events.randomSplit([1.0, 1.0, 1.0], seed=3):
        append(lake, batch)
        incremental.catch_up(lake)
        assert_equals_full_rebuild(lake)
    versions = [table.steps for table in lake.tables()]
    incremental.catch_up(lake)
    assert [table.steps for table in lake.tables()] == versions


def test_incremental_load_recovers_from_failure_before_each_write_as_new_rows_arrive(
    lake, log
):
    trip = event("trip_completed", "trip")
    payment = event("payment_completed", "payment")
    load(
        lake,
        log(
            trip,
            payment,
            event("ride_started", "other", timestamp_at(days=9), ride_id="other"),
        ),
    )
    incremental.catch_up(lake)
    files_before = list_partition_files(lake, silver.RIDE_EVENTS.spec, "2025-03-12")

    corrected_trip = event(
        "trip_completed", "trip", timestamp_at(days=1), ride_id="another"
    )
    load(
        lake,
        log(corrected_trip, event("fare_changed", "payment", timestamp_at(days=1))),
    )
    write_targets = [
        "progress/increments",
        "gold/daily_ride_kpis",
        "silver/rides",
        "silver/ride_events",
    ]
    for target in [*write_targets, "progress/increments"]:
        with stopped_at(target):
            incremental.catch_up(lake)
        load(lake, log(event("ride_started", target, ride_id="late")))
    incremental.catch_up(lake)
    assert_equals_full_rebuild(lake)
    assert (
        list_partition_files(lake, silver.RIDE_EVENTS.spec, "2025-03-12")
        == files_before
    )


def test_incremental_load_reads_only_partitions_with_new_or_superseded_rows(
    lake, log, monkeypatch
):
    load(
        lake,
        log(
            *(
                event("payment_completed", f"p{day}", timestamp_at(days=day))
                for day in range(4)
            )
        ),
    )
    incremental.catch_up(lake)
    watermark = lake.table(BRONZE).loaded_until()
    load(lake, log(event("payment_completed", "p1", timestamp_at(days=6))))
    new_events = lake.table(BRONZE).read_loaded(
        watermark, lake.table(BRONZE).loaded_until()
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*= 2025-03-09", get_final_plan(new_events)
    )

    calls = []
    original_days_holding = Table.days_holding

    def spy_days_holding(table, keys, among=None):
        calls.append((table.spec.name, among))
        return original_days_holding(table, keys, among)

    monkeypatch.setattr(Table, "days_holding", spy_days_holding)
    incremental.catch_up(lake)
    assert calls == [("payments", {"2025-03-04"})]


@pytest.mark.parametrize("mart", gold.MARTS, ids=lambda mart: mart.name)
def test_mart_refresh_prunes_unrelated_source_partitions(settings, lake, log, mart):
    def build_source_df(*events: dict):
        if mart.source == silver.RIDES:
            return silver.rides_from_bronze(log(*events))
        return silver.PAYMENTS.from_bronze(log(*events))

    def make_paid_trip(ride_id: str, day: int) -> list[dict]:
        event_types = ("trip_completed", "payment_completed")
        return [
            event(
                event_type,
                f"{ride_id} {event_type}",
                timestamp_at(days=day),
                ride_id=ride_id,
            )
            for event_type in event_types
        ]

    settings({"spark.sql.maxMetadataStringLength": 1000})
    overnight = event(
        "payment_completed", "overnight", event_ts="2025-03-04T23:00:00-05:00"
    )
    booking = event("ride_requested", "booking", timestamp_at(days=1), ride_id="booked")
    table = lake.table(mart.source)
    table.replace(
        build_source_df(
            overnight,
            booking,
            *make_paid_trip("booked", 2),
            *make_paid_trip("apart", 7),
        )
    )
    draft = table.draft(build_source_df(*make_paid_trip("new", 2)))
    refreshed = mart.build_days(draft, {"2025-03-05"})
    assert_same_rows(
        refreshed, mart.build(draft.read(), {"2025-03-05"}).drop("updated_at")
    )
    filters = "".join(
        re.findall(r"PartitionFilters: \[[^]]*", get_final_plan(refreshed))
    )
    assert set(re.findall(r"2025-03-(..)", filters)) == (
        {"05"} if mart is KPIS else {"04", "05"}
    )


def test_full_rebuild_between_incremental_loads_creates_no_duplicates(lake, log):
    load(lake, log(event("new_rider", "a")))
    incremental.catch_up(lake)
    load(lake, log(event("new_rider", "b")))
    silver.rebuild(lake)
    incremental.catch_up(lake)
    assert collect_sorted_values(lake.read(silver.RIDERS.spec), "event_id") == [
        "a",
        "b",
    ]


def test_withdrawing_correction_restores_previous_event_version(spark, lake):
    correction = bronze_row(
        event("trip_completed", "a", timestamp_at(days=1), fare=99), source_file="bad"
    )
    events = make_df(
        spark, "bronze_events", [bronze_row(event("trip_completed", "a")), correction]
    )
    lake.table(BRONZE).append(events)
    incremental.catch_up(lake)
    repairs.withdraw_files(lake, events.filter("source_file = 'bad'"))
    incremental.catch_up(lake)
    assert collect_sorted_values(lake.read(KPIS.spec), "total_revenue") == [10.0]


def test_late_request_moves_ride_and_refreshes_only_affected_partitions(lake, log):
    existing_events = [
        event("trip_completed", "a", timestamp_at(days=1)),
        event("ride_started", "b", timestamp_at(days=5), ride_id="x"),
    ]
    lake.table(silver.RIDES).replace(silver.rides_from_bronze(log(*existing_events)))
    gold.rebuild(lake)
    files_before = list_partition_files(lake, KPIS.spec, "2025-03-08")

    late_events = log(event("ride_requested", "c", timestamp_at(days=0)))
    for target in ("gold/daily_ride_kpis", "silver/rides"):
        with stopped_at(target):
            merges.merge_rides_and_refresh(lake, late_events)
    merges.merge_rides_and_refresh(lake, late_events)
    merged = collect_rows(lake.read(silver.RIDES))
    merges.merge_rides_and_refresh(lake, late_events)

    assert_same_rows(lake.read(silver.RIDES), merged)
    assert lake.table(KPIS.spec).days() == {"2025-03-03", "2025-03-08"}
    assert list_partition_files(lake, KPIS.spec, "2025-03-08") == files_before


def test_upsert_moves_corrected_payment_to_new_partition_and_ignores_stale_update(
    lake, log
):
    def make_payments(**day_by_id):
        return log(
            *(
                event("payment_completed", event_id, timestamp_at(days=d))
                for event_id, d in day_by_id.items()
            )
        )

    spec = silver.PAYMENTS.spec
    lake.table(spec).replace(
        silver.PAYMENTS.from_bronze(make_payments(corrected=0, stale=5))
    )
    mart = gold.PAYMENT_METHOD_DAILY
    lake.table(mart.spec).replace(mart.build(lake.read(spec)))
    files_before = list_partition_files(lake, spec, "2025-03-08")
    incoming = make_payments(corrected=1, stale=4, new=1)
    changes = collect_sorted_values(
        merges.upsert_payments(lake, incoming), "event_id", "change_kind"
    )
    assert changes == [("corrected", "updated"), ("new", "inserted")]
    assert merges.upsert_payments(lake, incoming).isEmpty()
    assert (
        lake.table(spec).days()
        == lake.table(mart.spec).days()
        == {"2025-03-04", "2025-03-08"}
    )
    assert list_partition_files(lake, spec, "2025-03-08") == files_before


def test_late_registration_turns_later_no_op_into_history_version(lake, log):
    first, late, repeat = (
        event("new_driver", f"e{day}", timestamp_at(days=day), name=name)
        for day, name in enumerate("ABA")
    )
    lake.table(silver.DRIVERS.spec).replace(
        silver.DRIVERS.from_bronze(log(first, repeat))
    )
    driver_history.rebuild(lake)
    assert lake.read(driver_history.HISTORY).count() == 1
    with stopped_at("silver/drivers"):
        driver_history.merge(lake, log(late))
    for _ in range(2):
        driver_history.merge(lake, log(late))
        versions = collect_sorted_values(
            lake.read(driver_history.HISTORY), "version_no", "name", "valid_to"
        )
        assert versions == [
            (1, "A", timestamp_at(days=1)),
            (2, "B", timestamp_at(days=2)),
            (3, "A", None),
        ]
