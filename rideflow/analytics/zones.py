"""Zone-level ride analytics: origin-destination flows, travel times and pickup hotspots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from rideflow.functions.geo import grid_cell, has_valid_coordinates, zone
from rideflow.functions.numbers import total, integer_divide
from rideflow.functions.ride_terms import has_route, is_completed, is_valid_trip
from rideflow.functions.times import MICROS_PER_SECOND, micros_between
from rideflow.operators.graphs import connected_components, page_rank, shortest_paths
from rideflow.operators.joins import lookup_join
from rideflow.operators.quantiles import lower_median
from rideflow.sources.scratch import checkpoint, checkpoint_and_aggregate

HOTSPOT_CELLS_PER_DEGREE = 500

# Cell IDs are row-major. Rows are padded beyond 360 degrees so neighbour lookups never wrap around.
_ROW_DEGREES = 400


def flows(rides: DataFrame) -> DataFrame:
    """Aggregate completed rides by zone pair, with return trips and share of origin departures."""
    zone_pairs = _rides_between_zones(rides)
    trips = col("trips")
    origin = col("pickup_zone")
    destination = col("dropoff_zone")
    # Each window partition holds at most two rows: one for each direction.
    pair_window = Window.partitionBy(
        least(origin, destination), greatest(origin, destination)
    )
    return_trips = when(origin == destination, trips).otherwise(
        F.sum(trips).over(pair_window) - trips
    )
    departures = zone_pairs.groupBy(origin).agg(F.sum(trips).alias("departures"))
    return (
        lookup_join(
            zone_pairs.withColumn("return_trips", return_trips),
            departures,
            ["pickup_zone"],
        )
        .withColumn("origin_share", trips / col("departures"))
        .drop("departures")
    )


def flow_rank(rides: DataFrame) -> DataFrame:
    """Estimate each zone's long-run share of vehicles using PageRank weighted by trip count."""
    zone_pairs = _rides_between_zones(rides).select(
        "pickup_zone", "dropoff_zone", "trips"
    )
    edges = checkpoint(zone_pairs.toDF("source", "target", "weight"))

    def sum_trips_at(endpoint: str) -> Column:
        return total(when(col("end") == endpoint, col("weight")))

    traffic = (
        edges.unpivot("weight", ["source", "target"], "end", "node")
        .groupBy("node")
        .agg(
            sum_trips_at("source").alias("departures"),
            sum_trips_at("target").alias("arrivals"),
        )
    )
    scores = page_rank(edges)
    return traffic.join(scores, "node").withColumnRenamed("node", "zone_id")


def travel_times(rides: DataFrame) -> DataFrame:
    """Compute the shortest travel time from each service's busiest zone to every reachable zone.

    Edges are weighted by median trip duration. All services are searched in a single graph, with
    node IDs of the form 'service@zone'.
    """
    duration = micros_between("started_at", "completed_at")
    trips = rides.filter(
        is_valid_trip() & has_route() & isnotnull("service_id")
    ).select(
        "service_id",
        concat_ws("@", "service_id", zone("pickup")).alias("source"),
        concat_ws("@", "service_id", zone("dropoff")).alias("target"),
        integer_divide(duration, MICROS_PER_SECOND).alias("length"),
    )
    busiest_zone = min_by("source", struct(-col("count"), "source")).alias("hub")
    pickup_counts = trips.groupBy("service_id", "source").count()
    hubs = checkpoint(pickup_counts.groupBy("service_id").agg(busiest_zone))
    cross_zone_trips = trips.filter(col("source") != col("target"))
    edges = lower_median(cross_zone_trips, ["service_id", "source", "target"], "length")
    paths = shortest_paths(edges, hubs.select(col("hub").alias("node")))
    service_id = regexp_replace("node", r"@[^@]*\z", "")
    return lookup_join(
        paths.withColumn("service_id", service_id), hubs, ["service_id"]
    ).select(
        "service_id",
        substring_index("node", "@", -1).alias("zone_id"),
        substring_index("hub", "@", -1).alias("hub_zone"),
        col("length").alias("travel_seconds"),
        col("legs").cast("int"),
    )


def hotspot_regions(
    rides: DataFrame, cells_per_degree: int = HOTSPOT_CELLS_PER_DEGREE
) -> DataFrame:
    """Cluster adjacent grid cells with above-average pickup counts into regions."""
    node, y, x = col("node"), col("y"), col("x")
    hotspot_cells = _busy_cells(rides, cells_per_degree).withColumn(
        "node", y * (_ROW_DEGREES * cells_per_degree) + x
    )
    return (
        hotspot_cells.join(
            connected_components(_adjacent_cell_edges(hotspot_cells, cells_per_degree)),
            "node",
            "left",
        )
        .groupBy(coalesce("component", node).alias("region"))
        .agg(
            min_by("y", node).alias("cell_y"),
            min_by("x", node).alias("cell_x"),
            count("*").alias("cells"),
            F.sum("pickups").alias("pickups"),
            (F.sum("latitudes") / F.sum("pickups")).alias("centre_latitude"),
            (F.sum("longitudes") / F.sum("pickups")).alias("centre_longitude"),
        )
        .drop("region")
    )


def _adjacent_cell_edges(cells: DataFrame, cells_per_degree: int) -> DataFrame:
    """Build an edge from each cell to every adjacent cell with a higher ``node`` ID."""
    row_stride = _ROW_DEGREES * cells_per_degree
    neighbour_ids = array(
        *(
            col("source") + offset
            for offset in (1, row_stride - 1, row_stride, row_stride + 1)
        )
    )
    return (
        cells.withColumnRenamed("node", "source")
        .withColumn("target", explode(neighbour_ids))
        .join(cells.select(col("node").alias("target")), "target", "left_semi")
    )


def _rides_between_zones(rides: DataFrame) -> DataFrame:
    return (
        rides.filter(is_completed() & has_route())
        .groupBy(
            zone("pickup").alias("pickup_zone"), zone("dropoff").alias("dropoff_zone")
        )
        .agg(
            count("*").alias("trips"),
            total("fare").alias("revenue"),
            avg("distance_km").alias("average_distance_km"),
        )
    )


def _busy_cells(rides: DataFrame, cells_per_degree: int) -> DataFrame:
    """Return cells with above-average pickup counts, along with their pickup coordinate sums."""
    y, x = grid_cell("pickup", cells_per_degree)
    cells = (
        rides.filter(has_valid_coordinates("pickup"))
        .groupBy(y.alias("y"), x.alias("x"))
        .agg(
            count("*").alias("pickups"),
            F.sum("pickup_latitude").alias("latitudes"),
            F.sum("pickup_longitude").alias("longitudes"),
        )
    )
    cells, avg_pickups = checkpoint_and_aggregate(cells, avg("pickups"))
    return cells.filter(col("pickups") > lit(avg_pickups))
