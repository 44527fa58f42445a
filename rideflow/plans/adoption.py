"""Bootstrap a lakehouse from externally written tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import now, to_date

from rideflow.operators.frames import conform_to_schema, nullify_non_finite_doubles
from rideflow.plans.bronze import BRONZE
from rideflow.plans.ride_fold import with_ride_status
from rideflow.plans.silver import EVENT_LOGS, RIDES
from rideflow.sources.lake import Lake
from rideflow.sources.schemas import SCHEMAS
from rideflow.sources.tables import TableSpec

# External dead-letter records. Unlike quarantine records, they lack reasons and row numbers.
ADOPTED_DEAD_LETTERS = TableSpec(
    "ops", "dead_letters", "failed_date", partial(to_date, "failed_at")
)

# Maps each input table to its target warehouse table, where one exists.
STORED_TABLES = {
    "bronze_events": BRONZE,
    "dead_letters": ADOPTED_DEAD_LETTERS,
    "rides": RIDES,
    **{log.spec.name: log.spec for log in EVENT_LOGS if log.spec.name in SCHEMAS},
}


def adopt(lake: Lake, name: str, rows: DataFrame) -> None:
    """Create a table with ``rows`` as its initial load. The table must not already exist.

    A full rebuild overwrites silver using only bronze, so silver tables imported without their
    bronze records must be maintained with incremental merges instead.
    """
    spec = STORED_TABLES[name]
    rows = nullify_non_finite_doubles(conform_to_schema(rows, SCHEMAS[name]))
    if spec == RIDES:
        rows = with_ride_status(rows)
    elif spec.layer == RIDES.layer:
        rows = rows.withColumn("updated_at", now())
    lake.table(spec).create(rows)
