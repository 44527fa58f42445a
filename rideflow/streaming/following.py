"""Feed a streaming job from the bronze table, every row once.

A file stream on the table's own folder would take compacted files for new rows, and could see an
append before it is finished. So the rows of finished loads are handed over through an inbox
table, which notes the last load time that it took in the same step as the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from rideflow.plans.bronze import BRONZE
from rideflow.sources.catalog import CatalogSettings
from rideflow.sources.file_streams import read_parquet_stream
from rideflow.sources.journal import Batch
from rideflow.sources.lake import Lake
from rideflow.sources.schemas import SCHEMAS
from rideflow.sources.tables import TableSpec
from rideflow.streaming.runner import Continuously

INBOX_PREFIX = "inbox_"


class BackdatedRows(RuntimeError):
    """Bronze has gained rows with old load times, which cannot be told from those handed over."""


def consume_bronze(
    lake: Lake,
    job: Callable[[Lake, DataFrame], None],
    schedule: Continuously | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run the job on the bronze rows that it has not had yet, once or at every interval."""
    while schedule and not schedule.stop.is_set():
        _process_new_bronze_rows(lake, job, files_per_batch)
        schedule.stop.wait(schedule.interval_seconds)
    _process_new_bronze_rows(lake, job, files_per_batch)


def _process_new_bronze_rows(
    lake: Lake, job: Callable[[Lake, DataFrame], None], files_per_batch: int | None
) -> None:
    inbox = lake.table(
        TableSpec("ops", INBOX_PREFIX + job.__name__, None), CatalogSettings()
    )

    def drain() -> None:
        job(
            lake,
            read_parquet_stream(
                lake.spark, inbox.path, SCHEMAS["bronze_events"], files_per_batch
            ),
        )
        inbox.replace_days(inbox.read().limit(0), inbox.days())

    if inbox.progress.days:
        drain()
    bronze = lake.view(BRONZE).require()
    writer = f"bronze-{bronze.progress.backdated_appends}"
    if inbox.progress.batches.keys() - {writer}:
        raise BackdatedRows(
            f"{job.__name__} would miss rows of {bronze.name}; start it afresh"
        )
    taken = inbox.progress.batches.get(writer)
    latest = bronze.loaded_until()
    if latest != taken:
        inbox.draft(bronze.read_loaded(taken, latest)).publish(Batch(writer, latest))
        drain()
