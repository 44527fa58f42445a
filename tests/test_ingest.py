"""Tests for ingesting feed messages into landing files. Messages built here are synthetic."""

import json
import random
import threading
import time
import uuid
from datetime import timedelta
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from rideflow.plans import queries
from rideflow.plans.batch_cuts import compute_batch_boundaries
from rideflow.plans.ingest import flatten, ingest, normalize
from rideflow.sources.dead_letters import INVALID_JSON
from rideflow.sources.feed import read_feed_stream
from rideflow.sources.landed_files import read_landed_folder
from rideflow.streaming.runner import Continuously
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    to_local_path,
    collect_rows,
    inject_stream_failure,
    parse_strict_json,
    read_table_rows,
    collect_sorted_values,
    write_parquet_file,
)


def make_messages(raw_messages, first_id=0) -> list[dict]:
    return [
        {
            "message_id": message_id,
            "connection_id": 1,
            "received_at": timestamp_at(),
            "raw_message": text,
        }
        for message_id, text in enumerate(raw_messages, first_id)
    ]


def list_pending_files(lake) -> list:
    return sorted(to_local_path(lake.pending).glob("*.parquet"))


def sorted_members(pairs: list[tuple]) -> dict:
    assert [key for key, _ in pairs] == sorted(dict(pairs))
    return dict(pairs)


def test_landed_payload_matches_message_with_defaults_and_sorted_keys(spark, dataset):
    messages_by_id = {
        row["message_id"]: row for row in read_table_rows(dataset, "feed_messages")
    }
    landed_rows = collect_rows(queries.ingest_feed_to_landing(spark, dataset))
    for row in landed_rows:
        message = messages_by_id[row["message_id"]]
        received_at = message["received_at"].isoformat(timespec="microseconds")
        expected = {"event_id": row["event_id"], "event_ts": received_at}
        expected |= json.loads(message["raw_message"])
        assert (
            json.loads(row["raw_payload"], object_pairs_hook=sorted_members) == expected
        )
    generated_ids = [
        uuid.UUID(row["event_id"]) for row in landed_rows if row["id_defaulted"]
    ]
    assert len(set(generated_ids)) == len(generated_ids) > 0


def test_numeric_literals_are_preserved_verbatim(spark):
    message_template = '{"z": [1e400, -0.10], "event_id": 17.0, "event_ts": "a\\"1\\\\", "n": {"1": %s}}'
    expected_template = (
        '{"event_id":17.0,"event_ts":"a\\"1\\\\","n":{"1":%s},"z":[1e400,-0.10]}'
    )
    landed_df = flatten(
        normalize(
            make_df(
                spark, "feed_messages", make_messages([message_template % ("9" * 43)])
            )
        )
    )
    assert collect_sorted_values(landed_df, "event_id", "raw_payload") == [
        ("17.0", expected_template % ("9" * 43))
    ]


def test_files_are_flushed_by_size_and_never_empty(spark, lake, tmp_path):
    write_parquet_file(
        tmp_path / "feed/1.parquet",
        "feed_messages",
        make_messages(['{"fare": "x"}'] * 25),
    )
    ingest(lake, read_feed_stream(spark, str(tmp_path / "feed")), events_per_file=10)
    assert [pq.read_metadata(file).num_rows for file in list_pending_files(lake)] == [
        10,
        10,
        5,
    ]
    assert not INVALID_JSON.exists(lake)

    write_parquet_file(
        tmp_path / "feed/2.parquet", "feed_messages", make_messages(["{", None], 25)
    )
    ingest(lake, read_feed_stream(spark, str(tmp_path / "feed")), events_per_file=10)
    assert len(list_pending_files(lake)) == 3
    assert collect_sorted_values(INVALID_JSON.read(lake), "message_id") == [25, 26]
    assert (to_local_path(INVALID_JSON.path(lake)) / "failed_date=2025-03-03").is_dir()


@pytest.mark.parametrize(
    "stop",
    [
        ("_staging/pending",),
        ("pending/events_", "move"),
        ("invalid_json/1",),
        ("invalid_json/2",),
    ],
)
def test_restart_ingests_exactly_once_and_preserves_landed_ids(
    spark, lake, tmp_path, stop
):
    write_parquet_file(
        tmp_path / "feed/1.parquet", "feed_messages", make_messages(["{}", "{", "{}"])
    )
    feed_df = read_feed_stream(spark, str(tmp_path / "feed"))
    with inject_stream_failure(*stop):
        ingest(lake, feed_df)
    contents_before_restart = {
        file: file.read_bytes() for file in list_pending_files(lake)
    }
    ingest(lake, feed_df)
    assert collect_sorted_values(
        read_landed_folder(spark, lake.pending), "message_id"
    ) == [0, 2]
    assert collect_sorted_values(INVALID_JSON.read(lake), "message_id") == [1]
    assert all(
        file.read_bytes() == content
        for file, content in contents_before_restart.items()
    )


def test_graceful_shutdown_flushes_messages_received_since_last_trigger(
    spark, lake, tmp_path
):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed/1.txt").write_text('{"event_id": "first"}\n')
    schedule = Continuously(interval_seconds=10**7)
    feed_df = read_feed_stream(spark, str(tmp_path / "feed"), "text")
    thread = threading.Thread(
        target=ingest, args=(lake, feed_df), kwargs={"schedule": schedule}
    )
    thread.start()
    while thread.is_alive() and not list_pending_files(lake):
        time.sleep(0.1)
    (tmp_path / "feed/2.txt").write_text('{"event_id": "second"}\n')
    schedule.stop.set()
    thread.join()
    assert collect_sorted_values(
        read_landed_folder(spark, lake.pending), "event_id"
    ) == ["first", "second"]


def reference_batches(
    messages: list[dict], size: int, flush_seconds: int
) -> list[dict]:
    valid_messages = [
        row
        for row in messages
        if isinstance(parse_strict_json(row["raw_message"]), dict)
    ]
    valid_messages.sort(
        key=lambda row: (row["connection_id"], row["received_at"], row["message_id"])
    )
    batches = []
    for connection_id, rows in groupby(
        valid_messages, lambda row: row["connection_id"]
    ):
        queue, batch_no = list(rows), 0
        flushed_at = queue[0]["received_at"]
        while queue:
            deadline, batch_no = (
                flushed_at + timedelta(seconds=flush_seconds),
                batch_no + 1,
            )
            batch = [row for row in queue[:size] if row["received_at"] < deadline]
            flush_on_arrival = len(batch) in (0, size)
            batch = batch or queue[:1]
            flushed_at = batch[-1]["received_at"] if flush_on_arrival else deadline
            queue = queue[len(batch) :]
            batches.append(
                {
                    "connection_id": connection_id,
                    "batch_no": batch_no,
                    "event_count": len(batch),
                    "first_message_id": batch[0]["message_id"],
                    "last_message_id": batch[-1]["message_id"],
                    "flushed_at": flushed_at,
                    "reason": "size" if len(batch) == size else "time",
                }
            )
    return batches


def test_batch_boundaries_match_sequential_reference(spark, dataset):
    expected = reference_batches(read_table_rows(dataset, "feed_messages"), 100, 60)
    assert_same_rows(queries.feed_batch_cuts(spark, dataset), expected)


@pytest.mark.parametrize("size", [1, 2, 7])
def test_batch_boundaries_handle_bursts_idle_gaps_and_timestamp_ties(spark, size):
    rng, messages = random.Random(size), []
    for connection_id in range(6):
        elapsed = 0.0
        for _ in range(60):
            gaps = rng.choice([(0,), (0, 0.5), (0.5, 1, 2), (5, 10, 20, 25)])
            for _ in range(rng.randrange(25)):
                elapsed += rng.choice(gaps)
                overrides = {
                    "connection_id": connection_id,
                    "received_at": timestamp_at(seconds=elapsed),
                }
                messages.append(
                    make_messages(["{}"], rng.getrandbits(60))[0] | overrides
                )
    actual_df = compute_batch_boundaries(
        make_df(spark, "feed_messages", messages), size, 10
    )
    assert_same_rows(actual_df, reference_batches(messages, size, 10))
