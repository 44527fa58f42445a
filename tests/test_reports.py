"""Tests for reports, using small inputs whose expected results can be verified by hand."""

import numpy as np
import pytest

from rideflow.analytics import fares, fleet, revenue, riders, zones
from rideflow.analytics.rides import funnel
from rideflow.plain_sql import statement
from rideflow.quality import deliveries, figures, losses, payments
from tests.support import (
    BASE_TIME,
    timestamp_at,
    bronze_row,
    event,
    make_df,
    collect_rows,
    collect_sorted_values,
)


def make_trip(ride_id: str, start_minute: float, end_minute: float) -> dict:
    timestamps = {
        "started_at": timestamp_at(minutes=start_minute),
        "completed_at": timestamp_at(minutes=end_minute),
    }
    return {
        "ride_id": ride_id,
        "driver_id": "d",
        "service_id": "s",
        "fare": 10.0,
    } | timestamps


def test_outlier_fare_affects_only_its_own_window(spark):
    def make_ride(day: int, fare: float) -> dict:
        return make_trip("r", 0, 1) | {
            "requested_at": timestamp_at(days=day),
            "fare": fare,
        }

    rides = make_df(
        spark,
        "rides",
        [
            make_ride(-8, 1),
            make_ride(-7, 1e18),
            make_ride(0, 4),
            make_ride(6, 5),
            make_ride(7, 1),
        ],
    )
    changes = make_df(
        spark, "fare_changes", [{"service_id": "s", "event_ts": BASE_TIME}]
    )
    (result,) = collect_rows(fares.demand_around_changes(changes, rides))
    assert (result["requests_before"], result["average_fare_before"]) == (1, 1e18)
    assert (result["requests_after"], result["average_fare_after"]) == (2, 4.5)


def test_shift_spans_gap_of_exactly_one_hour_and_counts_overlaps_once(spark):
    trips = [
        make_trip("a", 0, 30),
        make_trip("b", 10, 20),
        make_trip("c", 90, 100),
        make_trip("d", 161, 170),
    ]
    result = fleet.sessionize_shifts(make_df(spark, "rides", trips))
    assert collect_sorted_values(
        result, "shift_start", "trips", "overlapping_trips", "busy_seconds"
    ) == [
        (BASE_TIME, 3, 1, 2400),
        (timestamp_at(minutes=161), 1, 0, 540),
    ]


def test_back_to_back_trips_are_not_concurrent(spark):
    trips = [make_trip("long", 30, 180), make_trip("a", 40, 50), make_trip("b", 50, 60)]
    result = fleet.peak_concurrency(make_df(spark, "rides", trips))
    assert collect_sorted_values(result, "peak_at", "active_trips", "peak_trips") == [
        (timestamp_at(minutes=40), 3, 2),
        (timestamp_at(hours=1), 1, 1),
        (timestamp_at(hours=2), 1, 1),
    ]


def test_identity_clusters_are_transitive_and_ignore_empty_contacts(spark):
    # These contact details are synthetic.
    accounts = [
        ("a", " Kim@x.test", "none"),
        ("b", "kim@x.test", "+1 555"),
        ("c", " ", "(1)555"),
        ("d", " ", "none"),
    ]
    rows = [
        dict(zip(("rider_id", "email", "phone"), row, strict=True)) for row in accounts
    ]
    result = riders.identity_clusters(make_df(spark, "riders", rows))
    assert collect_sorted_values(result, "cluster_id", "cluster_size") == [
        ("a", 3)
    ] * 3 + [("d", 1)]


def test_funnel_requires_prior_stages_and_excludes_negative_waits(spark):
    trips = [
        make_trip("paid", 1, 9),
        make_trip("owed", 3, 9),
        make_trip("early", -1, 9) | {"completed_at": None},
    ]
    rides = [
        ride | {"requested_at": BASE_TIME} for ride in [*trips, {"service_id": "s"}]
    ]
    payments_df = make_df(
        spark,
        "payments",
        [{"ride_id": ride_id} for ride_id in ("paid", "paid", "early")],
    )
    (result,) = funnel(make_df(spark, "rides", rides), payments_df).collect()
    assert tuple(result) == ("s", 0, 4, 3, 2, 1, 120, 168)


def test_rollup_counts_distinct_riders_and_separates_subtotals_from_null_service(spark):
    rides = [
        make_trip("a", 0, 1) | {"rider_id": "r", "service_id": service_id}
        for service_id in ("s", None)
    ]
    services = make_df(spark, "services", [{"service_id": "s", "service_type": "van"}])
    result = revenue.monthly_rollup(make_df(spark, "rides", rides), services)
    assert collect_sorted_values(
        result, "rollup_level", "service_type", "rider_count", "revenue"
    ) == [
        *((0, None, 1, 20), (1, None, 1, 20)),
        *((2, None, 1, 10), (2, "van", 1, 10), (3, None, 1, 10), (3, "van", 1, 10)),
    ]


def test_top_drivers_breaks_rounded_revenue_ties_by_trip_count_then_id(spark):
    driver_fares = [("b", 10.004), ("a", 9.996), ("c", 10), ("c", None), ("d", 10.005)]
    rides = [
        make_trip("r", 0, 1) | {"driver_id": driver, "fare": fare}
        for driver, fare in driver_fares
    ]
    result = revenue.top_drivers(make_df(spark, "rides", rides), count=3)
    assert collect_sorted_values(result, "driver_rank", "driver_id") == [
        (1, "d"),
        (2, "c"),
        (3, "a"),
    ]


def test_fare_periods_are_start_inclusive_and_flag_missing_changes(spark):
    changes = [
        {
            "service_id": "s",
            "event_ts": timestamp_at(hours=hour),
            "old_fare": old_fare,
            "new_fare": old_fare + 1,
        }
        for hour, old_fare in ((1, 1.0), (2, 2.0), (3, 4.0))
    ]
    rides = [
        make_trip("r", 0, 1) | {"requested_at": timestamp_at(hours=hour)}
        for hour in (0, 2, 2.5)
    ]
    result = fares.build_fare_periods(
        make_df(spark, "fare_changes", changes), make_df(spark, "rides", rides)
    )
    expected = [(2, False, 0), (3, False, 20), (5, True, 0)]
    assert (
        collect_sorted_values(result, "base_fare", "chain_broken", "revenue")
        == expected
    )


def test_duplicate_charge_is_classified_as_resent_only_if_payment_id_repeats(spark):
    charges = [
        {
            "event_id": f"e{n}",
            "payment_id": payment_id,
            "amount": amount,
            "event_ts": timestamp_at(seconds=n),
        }
        for n, (payment_id, amount) in enumerate(
            [("p", 5), ("q", 5), ("q", 5), ("r", 6)]
        )
    ]
    payments_df = make_df(
        spark, "payments", [{"ride_id": "a", "rider_id": "b"} | c for c in charges]
    )
    result = collect_sorted_values(
        payments.find_duplicate_charges(payments_df),
        "seconds_later",
        "original_event_id",
        "kind",
    )
    assert result == [(1, "e0", "charged_again"), (2, "e0", "resent")]


def test_redeliveries_are_classified_as_identical_corrected_or_conflicting(spark):
    overrides_by_id = {
        "same": {},
        "stale": {"when": timestamp_at(hours=-1)},
        "tied": {"name": "other"},
    }
    rows = [
        bronze_row(event("new_rider", event_id))
        for event_id in (*overrides_by_id, "single")
    ]
    for event_id, overrides in overrides_by_id.items():
        rows.append(
            bronze_row(
                event("new_rider", event_id, **overrides),
                ingested_at=timestamp_at(days=31),
            )
        )
    result = deliveries.classify_redeliveries(make_df(spark, "bronze_events", rows))
    expected = [
        ("same", "identical", 0),
        ("stale", "corrected", 1),
        ("tied", "conflicting", 0),
    ]
    assert collect_sorted_values(result, "event_id", "kind", "stale_copies") == expected


def test_late_arrival_profile_counts_reopened_dates_and_interpolates_lags(spark):
    event_times = [timestamp_at(seconds=n) for n in (10, -10, -30, -90_000)]
    rows = [
        bronze_row(event("new_rider", when=event_ts), ingested_at=BASE_TIME)
        for event_ts in event_times
    ]
    result = deliveries.profile_late_arrivals(make_df(spark, "bronze_events", rows))
    metric_columns = (
        "late_rows",
        "dates_reopened",
        "median_lag_seconds",
        "max_lag_seconds",
    )
    assert collect_sorted_values(result, *metric_columns) == [(3, 2, 20, 90_000)]


def test_hotspot_cells_connect_diagonally_but_not_through_sparse_cells(spark):
    cells = [(0, 0), (1, 1), (1, 3)] * 3 + [(1, 2)]
    coordinates = [((y + 0.5) / 500, (x + 0.5) / 500) for y, x in cells]
    rides = [{"pickup_latitude": y, "pickup_longitude": x} for y, x in coordinates]
    result = zones.hotspot_regions(make_df(spark, "rides", rides))
    assert collect_sorted_values(result, "cell_y", "cell_x", "cells", "pickups") == [
        (0, 0, 2, 6),
        (1, 3, 1, 3),
    ]


def test_outage_requires_message_gap_above_threshold(spark):
    messages = [
        {"connection_id": 1, "received_at": timestamp_at(minutes=n)}
        for n in (0, 15, 31)
    ]
    result = losses.detect_outages(make_df(spark, "feed_messages", messages))
    assert collect_sorted_values(
        result, "silent_seconds", "messages_before", "messages_after"
    ) == [(960, 2, 1)]


def test_reported_revenue_splits_into_charges_unfinished_quotes_and_excess_quotes(
    spark,
):
    events = [
        event("ride_requested", "e1", ride_id="cheaper", fare=12),
        event("trip_completed", "e2", ride_id="cheaper", fare=10),
        event("ride_requested", "e3", ride_id="cancelled", fare=7),
    ]
    result = figures.compute_revenue_overstatement(
        make_df(spark, "bronze_events", map(bronze_row, events))
    )
    component_columns = (
        "charged_revenue",
        "quoted_on_unfinished",
        "quoted_above_charge",
    )
    assert collect_sorted_values(result, "reported_revenue", *component_columns) == [
        (19, 10, 7, 2)
    ]


def test_unrecovered_connection_has_open_outage_until_end_of_feed(spark):
    arrivals = [(1, 0), (2, 10), (2, 20), (3, 5)]
    messages = [
        {"connection_id": c, "received_at": timestamp_at(minutes=n)}
        for c, n in arrivals
    ]
    result = losses.detect_outages(make_df(spark, "feed_messages", messages))
    assert collect_sorted_values(
        result, "connection_id", "silent_seconds", "is_open"
    ) == [(1, 1200, True)]


def test_dead_letter_duplicated_by_retry_counts_as_one_rejected_row(spark):
    record = {
        "run_id": "run-0",
        "source_file": "f",
        "raw_payload": "{",
        "failed_at": BASE_TIME,
    }
    dead_letters = make_df(
        spark, "dead_letters", [record, record | {"failed_at": timestamp_at(minutes=2)}]
    )
    events = make_df(spark, "bronze_events", [bronze_row(event("new_rider"))])
    result = losses.run_history(events, dead_letters)
    assert collect_sorted_values(
        result, "rows_rejected", "letters_repeated", "reject_share"
    ) == [(1, 1, 0.5)]


def test_dead_letter_uses_payload_id_and_falls_back_to_event_id_column(spark):
    dead_letters = [
        {"event_id": None, "raw_payload": '{"event_id": "e1"}'},
        {"event_id": "other", "raw_payload": '{"event_id": "e1"}'},
        {"event_id": "landed", "raw_payload": "{"},
        {"event_id": " ", "raw_payload": None},
    ]
    dead_letters = make_df(
        spark,
        "dead_letters",
        [record | {"failed_at": BASE_TIME} for record in dead_letters],
    )
    events = make_df(spark, "bronze_events", [bronze_row(event("new_rider"))])
    result = losses.classify_dead_letter_resolution(dead_letters, events)
    expected = [(None, 1, "no_id"), ("e1", 2, "resent"), ("landed", 1, "lost")]
    assert (
        collect_sorted_values(result, "event_id", "letters", "resolution") == expected
    )


def test_restatements_cover_only_reported_dates_and_include_new_rides(spark):
    late_events = [
        event("ride_requested", "e1", timestamp_at(days=-1), ride_id="moves"),
        event("trip_completed", "e2", timestamp_at(days=1), ride_id="new", fare=4),
        event("trip_completed", "e3", timestamp_at(days=9), ride_id="on a new day"),
    ]
    rides = make_df(
        spark, "rides", [make_trip("moves", 0, 10), make_trip("stays", 1500, 1510)]
    )
    result = figures.preview_restatements(
        rides, make_df(spark, "bronze_events", map(bronze_row, late_events))
    )
    assert collect_sorted_values(
        result, "business_date", "rides_change", "revenue_change"
    ) == [
        (BASE_TIME.date(), -1, -10),
        (timestamp_at(days=1).date(), 1, 4),
    ]
