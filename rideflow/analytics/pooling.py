"""Find ride requests that could have been pooled: close in time, pickup and dropoff location.

This is a spatiotemporal self-join on a grid of time, pickup and dropoff. Each request is a
*candidate* in its own cell and a *probe* in every cell within the match thresholds. Probes are
compared pairwise with candidates only in sparse cells. A *dense cell*, such as a stadium after an
event, is never expanded into pairs: if all of it is within range of a probe, matches are counted
with running sums over time, and if only part of it is, the cell is subdivided and the subcells are
processed in the next iteration. Counts are exact, and no match is missed.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from rideflow.functions.choices import all_of
from rideflow.functions.geo import (
    box_radius_km,
    unit_vector_columns,
    distance_km,
    is_within_distance,
)
from rideflow.functions.numbers import zero_if_null
from rideflow.functions.ride_terms import has_route
from rideflow.functions.times import micros_to_seconds, micros
from rideflow.operators.frames import union_all
from rideflow.operators.globe_grid import CELL_WIDTH, GlobeGrid
from rideflow.operators.joins import BROADCAST_BYTES, lookup_join
from rideflow.operators.running import (
    over_preceding,
    over_following,
    running_aggregates,
)
from rideflow.sources.scratch import checkpoint, checkpoint_and_aggregate

_COORDINATE_COLUMNS = (
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
)
_REQUEST_COLUMNS = ("ride_id", "time", *_COORDINATE_COLUMNS)
_BYTES_PER_DENSE_CELL = 200


@dataclass(frozen=True)
class MatchThresholds:
    """Maximum time gap and distances for two requests to count as pooling partners."""

    time: timedelta = timedelta(seconds=300)
    pickup_km: float = 0.5
    dropoff_km: float = 1.0

    @property
    def places(self) -> dict[str, float]:
        return {"pickup": self.pickup_km, "dropoff": self.dropoff_km}


DEFAULT_MATCH_THRESHOLDS = MatchThresholds()

# A cell with more candidates than this is considered dense.
DENSE_CELL_THRESHOLD = 256


def find_pooling_partners(
    rides: DataFrame,
    thresholds: MatchThresholds = DEFAULT_MATCH_THRESHOLDS,
    crowd_size: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return each poolable ride with its partner count and the partner nearest in time."""
    requests = rides.filter(isnotnull("requested_at") & has_route()).select(
        "ride_id", unix_micros("requested_at").alias("time"), *_COORDINATE_COLUMNS
    )
    candidates, probes = _assign_cells(requests, thresholds)
    matches = []
    while (dense_cells := _find_dense_cells(candidates, crowd_size)) is not None:
        sparse_candidates = lookup_join(candidates, dense_cells, ["cell"], "left_anti")
        dense_candidates = checkpoint(
            _with_subcell(lookup_join(candidates, dense_cells, ["cell"], "inner"))
        )
        nearby_probes = checkpoint(
            _probes_near_dense_cells(probes, dense_cells, thresholds)
        )
        matches.append(_match_pairwise(probes, sparse_candidates, thresholds))
        matches.append(
            _match_by_time_window(
                nearby_probes.filter("reaches_all"), dense_candidates, thresholds
            )
        )
        candidates, probes = _split_dense_cells(
            dense_candidates, nearby_probes.filter("NOT reaches_all")
        )
    matches.append(_match_pairwise(probes, candidates, thresholds))
    return (
        union_all(matches)
        .groupBy("ride_id")
        .agg(
            F.sum("partners").alias("partner_count"), F.min("nearest").alias("nearest")
        )
        .filter(col("partner_count") > 0)
        .select(
            "ride_id",
            "partner_count",
            col("nearest.ride_id").alias("best_partner"),
            micros_to_seconds("nearest.gap").alias("gap_seconds"),
        )
    )


def _assign_cells(
    requests: DataFrame, thresholds: MatchThresholds
) -> tuple[DataFrame, DataFrame]:
    """Return the requests as candidates and as probes, both keyed by grid ``cell``."""
    time = col("time")
    max_gap = micros(thresholds.time)

    def to_slot(timestamp: Column) -> Column:
        return floor(timestamp / max(CELL_WIDTH * max_gap, 1))

    candidates = requests.withColumn("slot", to_slot(time))
    slots = sequence(to_slot(time - max_gap), to_slot(time + max_gap))
    probes = requests.withColumn("slot", explode(slots))
    axes = ["slot"]
    for location, max_km in thresholds.places.items():
        grid = GlobeGrid(location, max_km)
        candidates = grid.with_own_cell(candidates)
        probes = grid.with_reachable_cells(probes)
        axes += grid.axes
    cell = xxhash64(*axes).alias("cell")
    return candidates.select(*_REQUEST_COLUMNS, cell), probes.select(
        *_REQUEST_COLUMNS, cell
    )


def _find_dense_cells(candidates: DataFrame, crowd_size: int) -> DataFrame | None:
    """Return each dense cell with the bounding box of its candidates, or None if there are none."""
    cell_bounds = candidates.groupBy("cell").agg(
        F.count("*").alias("size"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _COORDINATE_COLUMNS),
        *(F.max(axis).alias(f"high_{axis}") for axis in _COORDINATE_COLUMNS),
    )
    dense_cells, count = checkpoint_and_aggregate(
        cell_bounds.filter(col("size") > crowd_size), F.count("*")
    )
    if not count:
        return None
    return (
        broadcast(dense_cells)
        if count * _BYTES_PER_DENSE_CELL <= BROADCAST_BYTES
        else dense_cells
    )


def _with_subcell(candidates: DataFrame) -> DataFrame:
    """Assign each candidate a subcell (``part``) by bisecting the bounding box on every axis."""
    upper_half_flags = (
        col(axis) - col(f"low_{axis}") > col(f"high_{axis}") - col(axis)
        for axis in _COORDINATE_COLUMNS
    )
    return candidates.select(
        *_REQUEST_COLUMNS, "cell", xxhash64("cell", *upper_half_flags).alias("part")
    )


def _split_dense_cells(
    candidates: DataFrame, probes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Re-key candidates and probes by subcell, dropping dense cells that have no probes."""
    probed_candidates = lookup_join(
        candidates, probes.select("cell").distinct(), ["cell"], "left_semi"
    )
    subcell_probes = lookup_join(
        probes, candidates.select("cell", "part").distinct(), ["cell"], "inner"
    )
    cell = col("part").alias("cell")
    return probed_candidates.select(*_REQUEST_COLUMNS, cell), subcell_probes.select(
        *_REQUEST_COLUMNS, cell
    )


def _probes_near_dense_cells(
    probes: DataFrame, dense_cells: DataFrame, thresholds: MatchThresholds
) -> DataFrame:
    """Return probes in range of a dense cell's bounding box; ``reaches_all`` flags full coverage."""
    midpoints = {
        f"mid_{axis}": (col(f"low_{axis}") + col(f"high_{axis}")) / 2
        for axis in _COORDINATE_COLUMNS
    }
    # Per location: the slack (threshold minus distance to the box midpoint) and the box radius.
    margins = [
        (
            max_km - distance_km(location, f"mid_{location}"),
            box_radius_km(f"low_{location}", f"high_{location}"),
        )
        for location, max_km in thresholds.places.items()
    ]
    reaches_all = all_of(slack >= radius for slack, radius in margins)
    return (
        lookup_join(probes, dense_cells.withColumns(midpoints), ["cell"], "inner")
        .filter(all_of(slack >= -radius for slack, radius in margins))
        .select(*_REQUEST_COLUMNS, "cell", reaches_all.alias("reaches_all"))
    )


def _match_pairwise(
    probes: DataFrame, candidates: DataFrame, thresholds: MatchThresholds
) -> DataFrame:
    others = candidates.withColumnsRenamed(
        {column: f"other_{column}" for column in _REQUEST_COLUMNS}
    )
    for location in thresholds.places:
        probes = probes.withColumns(unit_vector_columns(location))
        others = others.withColumns(unit_vector_columns(f"other_{location}"))
    gap = F.abs(col("time") - col("other_time"))
    conditions = [
        gap <= micros(thresholds.time),
        col("ride_id") != col("other_ride_id"),
    ]
    conditions += [
        is_within_distance(location, f"other_{location}", km)
        for location, km in thresholds.places.items()
    ]
    # Spark's size estimate ignores that probes are replicated per cell, so it might broadcast them.
    return lookup_join(
        probes.hint("merge"), others, ["cell"], "inner", where=all_of(conditions)
    ).select(
        "ride_id",
        lit(1).alias("partners"),
        _candidate_struct(gap, "other_ride_id").alias("nearest"),
    )


def _match_by_time_window(
    probes: DataFrame, candidates: DataFrame, thresholds: MatchThresholds
) -> DataFrame:
    """Match on time alone, for probes within distance of every candidate in their cell.

    The partner count is the running candidate count at the end of the probe's time window, minus
    the count at its start, excluding self-matches. The nearest partner is adjacent in time order.
    """
    time = col("time")
    max_gap = micros(thresholds.time)
    is_candidate = col("members") > 0
    # Each probe emits events for its window start (edge -1), request time (0) and window end (1).
    # Timestamps are doubled so that window boundaries never tie with a candidate.
    edge = col("edge")
    probe_events = probes.withColumns(
        {"edge": explode(lit([-1, 0, 1])), "members": lit(0)}
    )
    candidate_events = candidates.withColumns({"edge": lit(0), "members": lit(1)})
    timeline = (
        probe_events.unionByName(candidate_events, allowMissingColumns=True)
        .groupBy("cell", "ride_id", "time", "edge")
        .agg(
            F.sum("members").alias("members"),
            bool_or(~is_candidate).alias("is_visitor"),
        )
        .withColumn("position", 2 * time + edge * (2 * max_gap + 1))
    )
    running_stats = running_aggregates(
        timeline,
        ["cell"],
        ["position", "ride_id"],
        ahead=over_preceding(F.sum, col("members")),
        previous=over_preceding(
            F.min, when(is_candidate, _candidate_struct(-time, "ride_id"))
        ),
        following=over_following(
            F.min, when(is_candidate, _candidate_struct(time, "ride_id"))
        ),
    )
    previous = col("previous").withField("gap", col("previous.gap") + time)
    following = col("following").withField("gap", col("following.gap") - time)
    return running_stats.filter("is_visitor").select(
        "ride_id",
        (edge * zero_if_null("ahead") - col("members")).alias("partners"),
        when(edge == 0, least(previous, following)).alias("nearest"),
    )


def _candidate_struct(gap: Column, ride_id_col: str) -> Column:
    """Build a struct that sorts by time gap, then ride id, so the minimum is the best partner."""
    return struct(gap.alias("gap"), col(ride_id_col).alias("ride_id"))
