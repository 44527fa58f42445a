"""Tests for bronze loads, the file ledger and table maintenance. All files are synthetic."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rideflow.plans import (
    bronze,
    compaction,
    file_ledger,
    file_runs,
    gold,
    repairs,
    silver,
)
from rideflow.plans.bronze import BRONZE
from rideflow.plans.copies import FEED_DEDUP_ORDER, deduplicate_events
from rideflow.sources.dead_letters import SCHEMA_ERRORS
from rideflow.sources.journal import ConcurrentWriteError
from rideflow.sources.landed_files import read_landed_folder, read_landed_input
from rideflow.sources.landing import LandingFolder
from rideflow.sources.layouts import with_layout
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    timestamp_at,
    bronze_row,
    list_data_files,
    event,
    make_df,
    landed_rows,
    to_local_path,
    collect_rows,
    stopped_at,
    stopped_inside,
    collect_sorted_values,
    write_parquet_file,
)

MIXED, ALL_BAD, BROKEN = (f"events_2025032{day}T000000_f.parquet" for day in (4, 5, 6))
PAYLOADS_BY_FILE = {
    MIXED: [event("trip_completed", "a"), event("new_rider", "b"), "{"],
    ALL_BAD: ["[]", ""],
}


@pytest.fixture
def landed(spark):
    rows = [
        row
        for name, payloads in PAYLOADS_BY_FILE.items()
        for row in landed_rows(name, *payloads)
    ]
    return make_df(spark, "landing_rows", rows)


@pytest.fixture
def store(spark, lake):
    for name, payloads in PAYLOADS_BY_FILE.items():
        write_parquet_file(
            to_local_path(lake.pending) / name,
            "raw_payload string",
            landed_rows(name, *payloads),
        )
    (to_local_path(lake.pending) / BROKEN).write_text("an upload that was cut off")
    (to_local_path(lake.pending) / "notes.txt").write_text("not a batch file")
    return LandingFolder(spark, lake.landing)


def assert_loaded_once(lake):
    assert collect_sorted_values(lake.read(BRONZE), "event_id", "source_file") == [
        ("a", MIXED),
        ("b", MIXED),
    ]
    dead_letters = collect_sorted_values(
        SCHEMA_ERRORS.read(lake), "source_file", "row_no", "raw_payload"
    )
    assert dead_letters == [(MIXED, 2, "{"), (ALL_BAD, 0, "[]"), (ALL_BAD, 1, "")]


def get_ledger_statuses(lake) -> dict:
    return dict(
        collect_sorted_values(file_ledger.current_ledger(lake), "source_file", "status")
    )


def test_load_is_idempotent_even_for_file_without_valid_rows(lake, landed):
    bronze.load(lake, landed, "first")
    bronze.load(lake, landed, "second")
    assert_loaded_once(lake)
    assert set(collect_sorted_values(lake.read(BRONZE), "run_id")) == {"first"}


def test_load_can_be_retried_after_crash_between_quarantine_and_bronze(lake, landed):
    with stopped_at("bronze/events_valid"):
        bronze.load(lake, landed)
    bronze.load(lake, landed)
    assert_loaded_once(lake)


def test_new_rows_supersede_existing_rows_despite_clock_skew(spark, lake, landed):
    future_row = bronze_row(
        event("new_rider", "b", name="old"), ingested_at=timestamp_at(days=50_000)
    )
    lake.table(BRONZE).append(make_df(spark, "bronze_events", [future_row]))
    bronze.load(lake, landed)
    assert collect_sorted_values(
        silver.RIDERS.from_bronze(lake.read(BRONZE)), "name"
    ) == ["name-1"]


def test_dedup_prefers_message_id_over_ingestion_time_only_in_feed_order(spark):
    feed_row = bronze_row(event("new_rider"), run_id="numbered", message_id=7)
    later_row = bronze_row(
        event("new_rider"), run_id="later", ingested_at=timestamp_at(days=31)
    )
    bronze_df = make_df(spark, "bronze_events", [feed_row, later_row])
    assert collect_sorted_values(deduplicate_events(bronze_df), "run_id") == ["later"]
    assert collect_sorted_values(
        deduplicate_events(bronze_df, FEED_DEDUP_ORDER), "run_id"
    ) == ["numbered"]


def test_files_with_different_layouts_are_read_into_common_schema(spark, tmp_path):
    row = {"event_id": "", "fare": 1.5, "raw_payload": "{}", "extra": "x"}
    write_parquet_file(tmp_path / "a b.parquet", "fare double, event_id string", [row])
    write_parquet_file(
        tmp_path / "b.parquet", "raw_payload string, extra string", [row, row]
    )
    write_parquet_file(
        tmp_path / "c.parquet", "event_id string, raw_payload string", [row]
    )
    (tmp_path / "notes.txt").write_text("not a batch file")
    landed_df = with_layout(read_landed_folder(spark, str(tmp_path)))
    columns = ("source_file", "row_no", "layout", "event_id", "fare", "raw_payload")
    assert collect_sorted_values(landed_df, *columns) == [
        ("a b.parquet", 0, "columns", "", 1.5, None),
        ("b.parquet", 0, "payload", None, None, "{}"),
        ("b.parquet", 1, "payload", None, None, "{}"),
        ("c.parquet", 0, "full", "", None, "{}"),
    ]


def test_file_with_inferred_schema_is_loaded_from_payloads(spark, lake):
    row = {
        "phone": 555,
        "rating": None,
        "raw_payload": json.dumps(event("new_rider", phone=555)),
    }
    inferred_schema = "phone bigint, rating bigint, raw_payload string"
    write_parquet_file(to_local_path(lake.pending) / MIXED, inferred_schema, [row])
    (to_local_path(lake.pending) / BROKEN).touch()
    file_runs.PipelineRun(lake, LandingFolder(spark, lake.landing)).process_pending()
    assert get_ledger_statuses(lake) == {MIXED: "processed", BROKEN: "failed"}
    assert collect_sorted_values(lake.read(BRONZE), "event_id") == ["e1"]


def test_file_with_inferred_schema_and_no_payloads_is_loaded_from_columns(spark, lake):
    ride_request = event("ride_requested", rider_id=17, fare="12.5", model=None)
    to_local_path(lake.pending).mkdir(parents=True)
    pq.write_table(
        pa.Table.from_pylist([ride_request]), to_local_path(lake.pending) / MIXED
    )
    file_runs.PipelineRun(lake, LandingFolder(spark, lake.landing)).process_pending()
    rides_df = silver.rides_from_bronze(lake.read(BRONZE))
    actual = collect_sorted_values(
        rides_df, "rider_id", "fare", "pickup_latitude", "source_file"
    )
    assert actual == [("17", 12.5, 41.3, MIXED)]


def test_file_names_are_not_treated_as_globs_or_url_encoded(spark, lake):
    names = ["copy [1].parquet", "a+b%20c.parquet", "all*{}.parquet", "ünï.parquet"]
    for name in names:
        rows = landed_rows(name, event("new_rider", name))
        write_parquet_file(
            to_local_path(lake.pending) / name, "raw_payload string", rows
        )
    file_runs.PipelineRun(lake, LandingFolder(spark, lake.landing)).process_pending()
    assert collect_sorted_values(
        lake.read(BRONZE), "source_file", "event_id"
    ) == sorted((n, n) for n in names)


def test_partially_corrupt_file_loads_no_rows_and_does_not_block_other_files(
    spark, lake, store
):
    corrupt_path = to_local_path(lake.pending) / BROKEN
    rows = landed_rows(BROKEN, event("new_rider", "x"), event("new_rider", "y"))
    pq.write_table(
        make_arrow_table("raw_payload string", rows), corrupt_path, row_group_size=1
    )
    with corrupt_path.open("r+b") as stream:
        stream.seek(
            pq.read_metadata(corrupt_path).row_group(1).column(0).data_page_offset
        )
        stream.write(b"corrupted on purpose")
    file_runs.PipelineRun(lake, store).process_pending()
    assert get_ledger_statuses(lake) == {
        MIXED: "processed",
        ALL_BAD: "processed",
        BROKEN: "failed",
    }
    assert_loaded_once(lake)
    with pytest.raises(Exception, match=f"cannot be read: {BROKEN}"):
        bronze.load(lake, read_landed_input(spark, lake.landing))


@pytest.mark.parametrize("files_at_once", [10, 2])
def test_ledger_records_status_transitions_and_rerun_is_noop(
    spark, lake, store, files_at_once
):
    file_runs.PipelineRun(
        lake, LandingFolder(spark, store.root, files_at_once)
    ).process_pending()
    assert get_ledger_statuses(lake) == {
        MIXED: "processed",
        ALL_BAD: "processed",
        BROKEN: "failed",
    }
    ledger_df = lake.read(file_ledger.LEDGER).filter(f"source_file = '{MIXED}'")
    statuses = [
        status for _, status in collect_sorted_values(ledger_df, "entry_no", "status")
    ]
    assert statuses == ["pending", "processing", "processed"]

    versions = [table.steps for table in lake.tables()]
    file_runs.PipelineRun(lake, store).process_pending()
    assert [table.steps for table in lake.tables()] == versions
    assert_loaded_once(lake)


def test_processed_and_failed_files_are_moved_out_of_pending(lake, store):
    file_runs.PipelineRun(lake, store).process_pending()
    expected = [
        f"failed/{BROKEN}",
        "pending/notes.txt",
        *(f"processed/{n}" for n in PAYLOADS_BY_FILE),
    ]
    assert collect_sorted_values(store.objects(), "object_key") == expected


def test_multiple_file_batches_trigger_single_rebuild(spark, lake, store):
    rebuilds = []
    single_file_store = LandingFolder(spark, store.root, files_at_once=1)
    file_runs.PipelineRun(lake, single_file_store, [rebuilds.append]).process_pending()
    assert len(rebuilds) == 1
    assert_loaded_once(lake)


def test_run_without_pending_files_still_builds_gold_from_bronze(spark, lake):
    lake.table(BRONZE).append(
        make_df(spark, "bronze_events", [bronze_row(event("trip_completed"))])
    )
    run = file_runs.PipelineRun(
        lake, LandingFolder(spark, lake.landing), file_runs.FULL_REBUILD
    )
    run.process_pending()
    assert collect_sorted_values(
        lake.read(gold.DAILY_RIDE_KPIS.spec), "total_revenue"
    ) == [10.0]


@pytest.mark.parametrize(
    "stop", ["bronze/events_valid", "silver/rides", "gold/daily_ride_kpis"]
)
def test_rerun_completes_after_crash_in_any_stage(lake, store, stop):
    with stopped_at(stop):
        file_runs.PipelineRun(lake, store, file_runs.FULL_REBUILD).process_pending()
    assert set(get_ledger_statuses(lake).values()) == {"processing"}
    file_runs.PipelineRun(lake, store, file_runs.FULL_REBUILD).process_pending()
    assert_loaded_once(lake)
    assert get_ledger_statuses(lake)[MIXED] == "processed"
    assert collect_sorted_values(
        lake.read(gold.DAILY_RIDE_KPIS.spec), "total_revenue"
    ) == [10.0]


def test_files_fail_after_two_stage_attempts_and_can_be_recovered(lake, store):
    attempts = []

    def failing_stage(_):
        attempts.append(1)
        raise OSError("no space left")

    with pytest.raises(OSError, match="no space left"):
        file_runs.PipelineRun(lake, store, [failing_stage]).process_pending()
    assert len(attempts) == 2
    assert set(get_ledger_statuses(lake).values()) == {"failed"}

    report_df = file_runs.PipelineRun(lake, store).recover()
    assert collect_sorted_values(report_df, "source_file", "action", "bronze_rows") == [
        (MIXED, "skipped", 2),
        (ALL_BAD, "loaded", 0),
        (BROKEN, "unreadable", 0),
    ]
    assert collect_sorted_values(
        file_runs.PipelineRun(lake, store).recover(), "source_file"
    ) == [BROKEN]
    assert_loaded_once(lake)


def test_withdraw_failed_files_rewrites_only_affected_partitions_and_is_idempotent(
    spark, lake
):
    rows = [
        bronze_row(event("new_rider", "a", timestamp_at(days=0))),
        bronze_row(
            event("new_rider", "a", timestamp_at(days=1)), source_file="bad.parquet"
        ),
    ]
    lake.table(BRONZE).append(make_df(spark, "bronze_events", rows))
    unaffected_files = list_data_files(lake.table(BRONZE))[:1]
    objects_df = make_df(
        spark, "landing_objects", [{"object_key": "failed/bad.parquet"}]
    )
    assert collect_sorted_values(
        repairs.withdraw_failed_files(lake, objects_df), "effect"
    ) == ["reverted"]
    assert list_data_files(lake.table(BRONZE)) == unaffected_files
    assert repairs.withdraw_failed_files(lake, objects_df).isEmpty()


def test_replay_is_idempotent_and_deduplicates_unresolved_dead_letters(spark, lake):
    payloads = [event("new_rider"), event("new_rider"), "{", "{"]
    dead_letters = [
        row | {"failed_at": timestamp_at()} for row in landed_rows(MIXED, *payloads)
    ]
    for run_id in ("first", "second"):
        repairs.replay_dead_letters(
            lake, make_df(spark, "dead_letters", dead_letters), run_id
        )
    assert collect_sorted_values(lake.read(BRONZE), "source_file", "run_id") == [
        (MIXED, "first")
    ]
    unresolved_reasons = collect_sorted_values(
        lake.read(repairs.OPEN_DEAD_LETTERS), "error_reason"
    )
    assert unresolved_reasons == ["raw_payload is invalid JSON"]


@pytest.fixture
def fragmented(spark, lake):
    for _ in range(4):
        rows = [
            bronze_row(event("new_rider", "same", timestamp_at(days=day)))
            for day in (0, 1) * 30
        ]
        lake.table(BRONZE).append(make_df(spark, "bronze_events", rows))
    return collect_rows(lake.read(BRONZE))


def test_compaction_preserves_rows_and_respects_target_file_size(lake, fragmented):
    partition_bytes = max(
        collect_sorted_values(compaction.get_file_stats(lake.table(BRONZE)), "bytes")
    )
    report_df = compaction.compact_bronze(lake, partition_bytes // 2 + 1)
    assert collect_sorted_values(report_df, "files_before", "files_after") == [
        (4, 2),
        (4, 2),
    ]
    assert collect_sorted_values(compaction.compact_bronze(lake), "files_after") == [
        1,
        1,
    ]
    assert len(list_data_files(lake.table(BRONZE))) == 2
    assert_same_rows(lake.spark.table(lake.table(BRONZE).name), fragmented)


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(lake, fragmented):
    with stopped_at("bronze/events_valid"):
        compaction.compact_bronze(lake)
    assert_same_rows(lake.read(BRONZE), fragmented)
    with stopped_inside("events_valid", "overwrite", 5):
        compaction.compact_bronze(lake)
    assert_same_rows(lake.read(BRONZE), fragmented)
    assert_same_rows(lake.spark.table(lake.table(BRONZE).name), fragmented)


def test_compaction_preserves_concurrently_appended_rows(spark, lake, fragmented):
    stale_table = lake.table(BRONZE)
    lake.table(BRONZE).append(make_df(spark, "bronze_events", fragmented[:1]))
    with pytest.raises(ConcurrentWriteError):
        compaction.compact(stale_table)
    assert_same_rows(lake.read(BRONZE), [*fragmented, fragmented[0]])


def test_compaction_does_not_restore_concurrently_deleted_rows(
    lake, fragmented, monkeypatch
):
    table = lake.table(BRONZE)
    original_draft = table.draft

    def draft_with_concurrent_delete(*args, **kwargs):
        staged = original_draft(*args, **kwargs)
        repairs.withdraw_files(lake, lake.read(BRONZE))
        return staged

    monkeypatch.setattr(table, "draft", draft_with_concurrent_delete)
    with pytest.raises(ConcurrentWriteError):
        compaction.compact(table)
    assert lake.read(BRONZE).isEmpty()


def test_compaction_is_not_committed_on_row_count_mismatch(
    lake, fragmented, monkeypatch
):
    table = lake.table(BRONZE)
    original_draft = table.draft
    monkeypatch.setattr(
        table,
        "draft",
        lambda df, replaced, **kwargs: original_draft(df.limit(5), replaced, **kwargs),
    )
    with pytest.raises(compaction.RowCountMismatchError):
        compaction.compact(table)
    assert_same_rows(lake.read(BRONZE), fragmented)
