"""The two dead-letter queues (DLQs), stored as JSON Lines and partitioned by date."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rideflow.operators.frames import empty_dataframe
from rideflow.sources.catalog import CatalogSettings
from rideflow.sources.files import FileSystem
from rideflow.sources.journal import Batch
from rideflow.sources.lake import WRITES, Lake
from rideflow.sources.tables import Table, TableSpec

# Spark's default format would truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass(frozen=True)
class Quarantine:
    name: str
    day_column: str
    columns: dict[str, str]

    def path(self, lake: Lake) -> str:
        return f"{lake.dead_letters}/{self.name}"

    def exists(self, lake: Lake) -> bool:
        return FileSystem(lake.spark, lake.dead_letters).exists(self.path(lake))

    def table(self, lake: Lake) -> Table:
        """Return the DLQ as a table for writing, after recovering any interrupted write."""
        return self.view(lake).recovered()

    def view(self, lake: Lake) -> Table:
        spec = TableSpec("dlq", self.name, self.day_column)
        settings = CatalogSettings(
            table_format="json", options={"timestampFormat": _TIMESTAMP_FORMAT}
        )
        name = f"{settings.catalog}.{lake.namespace_prefix}{spec.layer}.{self.name}"
        progress_dir = f"{lake.dead_letters}/{WRITES}/{self.name}"
        return Table(lake.spark, spec, settings, name, self.path(lake), progress_dir)

    def append(self, lake: Lake, df: DataFrame, batch: Batch | None = None) -> None:
        """Append dead-letter records. Empty input does not create the directory."""
        typed_columns = (col(name).cast(dtype) for name, dtype in self.columns.items())
        self.table(lake).append(df.select(*typed_columns), batch)

    def read(self, lake: Lake) -> DataFrame:
        schema = ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())
        if not self.exists(lake):
            return empty_dataframe(lake.spark, schema)
        return lake.spark.read.json(
            self.path(lake), schema, timestampFormat=_TIMESTAMP_FORMAT
        )


INVALID_JSON = Quarantine(
    "invalid_json",
    "failed_date",
    {
        "message_id": "bigint",
        "raw_message": "string",
        "error": "string",
        "failed_at": "timestamp",
        "failed_date": "date",
    },
)

# Partitioned by the date in the source file name, so a file's dead letters share one partition.
SCHEMA_ERRORS = Quarantine(
    "schema_errors",
    "landed_date",
    {
        "source_file": "string",
        "row_no": "bigint",
        "event_id": "string",
        "event_type": "string",
        "event_ts": "string",
        "run_id": "string",
        "error_reason": "string",
        "raw_payload": "string",
        "failed_at": "timestamp",
        "message_id": "bigint",
        "landed_date": "date",
    },
)

QUARANTINES = (INVALID_JSON, SCHEMA_ERRORS)
