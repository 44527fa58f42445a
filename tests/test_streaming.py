"""Streaming results are independent of row order, micro-batch boundaries and restarts."""

import json
import os
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rideflow.datasets import stream_table
from rideflow.plain_sql import statement
from rideflow.plans import bronze, compaction
from rideflow.plans.bronze import BRONZE
from rideflow.plans.file_ledger import LEDGER
from rideflow.sources.dead_letters import SCHEMA_ERRORS
from rideflow.sources.file_streams import read_parquet_stream
from rideflow.sources.landed_files import watch_landed_folder
from rideflow.sources.schemas import SCHEMAS
from rideflow.streaming import alerts, corrections, loading, monitors, sessions
from rideflow.streaming.following import BackdatedRows, consume_bronze
from rideflow.streaming.runner import run_stream
from tests.support import (
    assert_same_rows,
    timestamp_at,
    bronze_row,
    event,
    get_final_plan,
    make_df,
    landed_rows,
    run_duckdb_sql,
    stopped_inside,
    inject_stream_failure,
    read_table_rows,
    collect_sorted_values,
    write_parquet_file,
)

LANDED = "landing_rows"
FEED = "feed_messages"
EVENTS = "bronze_events"
JOBS = {
    "stream_bronze_load": (loading.load_bronze, LANDED, BRONZE),
    "stream_rider_sessions": (sessions.keep_sessions, LANDED, sessions.SESSIONS),
    "stream_reject_rate": (monitors.count_rejects, FEED, monitors.FEED_HEALTH),
    "stream_demand_windows": (monitors.count_demand, EVENTS, monitors.DEMAND_WINDOWS),
    "stream_trip_payment_match": (
        monitors.match_payments,
        EVENTS,
        monitors.PAYMENT_MATCHES,
    ),
    "stream_stalled_rides": (alerts.watch_stalled_rides, EVENTS, alerts.STALLED_RIDES),
    "stream_latest_events": (
        corrections.keep_latest_events,
        EVENTS,
        corrections.LATEST_EVENTS,
    ),
    "stream_ride_state": (corrections.keep_ride_state, EVENTS, corrections.RIDE_STATE),
    "stream_payment_method_daily": (
        corrections.keep_payment_mart,
        EVENTS,
        corrections.PAYMENT_MART,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_with_shuffled_input_and_restart(
    spark, lake, awkward, tmp_path, name
):
    job, source, spec = JOBS[name]
    rows = read_table_rows(awkward, source)
    random.Random(name).shuffle(rows)
    batches = [rows[:-300], rows[-300:-20], rows[-20:]]

    write_parquet_file(tmp_path / "in/0.parquet", source, batches[0])
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "in"), SCHEMAS[source], files_per_batch=1
    )
    job(lake, stream_df)
    write_parquet_file(tmp_path / "in/1.parquet", source, batches[1])
    with inject_stream_failure(f"{spec.layer}/{spec.name}/"):
        job(lake, stream_df)
    write_parquet_file(tmp_path / "in/2.parquet", source, batches[2])
    job(lake, stream_df)

    assert_same_rows(lake.read(spec), run_duckdb_sql(awkward, statement(name)))
    if spec is BRONZE:
        assert lake.read(BRONZE).count() + SCHEMA_ERRORS.read(lake).count() == len(rows)


def test_stalled_ride_alert_fires_on_timeout_and_clears_on_late_start(
    spark, lake, tmp_path
):
    def ingest_and_get_alerts(payload: dict, minutes: float) -> list:
        row = bronze_row(payload, ingested_at=timestamp_at(minutes=minutes))
        write_parquet_file(tmp_path / f"in/{minutes}.parquet", EVENTS, [row])
        alerts.watch_stalled_rides(
            lake, read_parquet_stream(spark, f"{tmp_path}/in", SCHEMAS[EVENTS])
        )
        return collect_sorted_values(lake.read(alerts.STALLED_RIDES), "stage")

    assert ingest_and_get_alerts(event("ride_requested", "request"), 30) == []
    assert ingest_and_get_alerts(event("new_rider", "unrelated"), 31) == ["requested"]
    assert ingest_and_get_alerts(event("ride_started", "start"), 5) == []


def load(lake, source_file: str, *events: dict) -> None:
    bronze.load(lake, make_df(lake.spark, LANDED, landed_rows(source_file, *events)))


def get_event_copy_counts(lake) -> list:
    consume_bronze(lake, corrections.keep_latest_events)
    return collect_sorted_values(
        lake.read(corrections.LATEST_EVENTS), "event_id", "copies"
    )


def test_bronze_compaction_does_not_duplicate_or_drop_streamed_rows(lake):
    load(lake, "read before", event("new_rider"))
    assert get_event_copy_counts(lake) == [("e1", 1)]
    load(lake, "not read yet", event("new_rider"))
    compaction.compact(lake.table(BRONZE))
    with inject_stream_failure("live/latest_events/"):
        get_event_copy_counts(lake)
    assert get_event_copy_counts(lake) == [("e1", 2)]


def test_retried_append_is_streamed_exactly_once_after_commit(lake):
    load(lake, "first", event("new_rider", "written"))
    with stopped_inside("events_valid", "append", 1):
        load(lake, "second", event("new_rider", "under way"))
    assert get_event_copy_counts(lake) == [("written", 1)]
    load(lake, "second", event("new_rider", "under way"))
    assert get_event_copy_counts(lake) == [("under way", 1), ("written", 1)]


def test_stream_raises_on_backdated_rows(spark, lake):
    load(lake, "first", event("new_rider"))
    get_event_copy_counts(lake)
    lake.table(BRONZE).append(
        make_df(spark, EVENTS, [bronze_row(event("new_rider", "old"))])
    )
    with pytest.raises(BackdatedRows):
        get_event_copy_counts(lake)


def test_load_tolerates_schema_drift_and_isolates_corrupt_file(spark, lake, tmp_path):
    input_dir = tmp_path / "in"
    rider = event("new_rider", 17, phone=5550100, rating=None, tier="gold")
    input_dir.mkdir()
    (input_dir / "broken.parquet").write_text("corrupted on purpose")
    pq.write_table(pa.Table.from_pylist([rider]), input_dir / "inferred.parquet")
    for _ in range(2):
        loading.load_bronze(
            lake, watch_landed_folder(spark, str(input_dir), files_per_batch=1)
        )
    (payload,) = collect_sorted_values(lake.read(BRONZE), "raw_payload")
    assert json.loads(payload) | {"rating": None} == rider
    assert collect_sorted_values(lake.read(LEDGER), "source_file", "status") == [
        ("broken.parquet", "failed")
    ]
    assert not SCHEMA_ERRORS.exists(lake)


def test_stateful_stream_writes_batches_with_adaptive_execution(spark, lake, awkward):
    counts_df = stream_table(spark, awkward, EVENTS).groupBy("event_type").count()
    plans = []

    def capture_plan(batch_df, _):
        plans.append(get_final_plan(batch_df.groupBy("count").count()))

    run_stream(lake, "counts", counts_df, capture_plan, output_mode="update")
    assert plans[0].startswith("AdaptiveSparkPlan")


def test_stream_reads_new_file_with_old_modification_time(spark, lake, tmp_path):
    for name, age in (("recent", timedelta(0)), ("restored", timedelta(days=400))):
        file = tmp_path / f"in/{name}.parquet"
        write_parquet_file(file, EVENTS, [bronze_row(event("new_rider", name))])
        mtime = file.stat().st_mtime - age.total_seconds()
        os.utime(file, (mtime, mtime))
        stream_df = read_parquet_stream(spark, str(file.parent), SCHEMAS[EVENTS])
        corrections.keep_latest_events(lake, stream_df)
    assert collect_sorted_values(lake.read(corrections.LATEST_EVENTS), "event_id") == [
        "recent",
        "restored",
    ]
