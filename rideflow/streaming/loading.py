"""Load landing files into bronze as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rideflow.plans import bronze, file_ledger
from rideflow.session import run_concurrently
from rideflow.sources.dead_letters import SCHEMA_ERRORS
from rideflow.sources.journal import Batch
from rideflow.sources.lake import Lake
from rideflow.sources.landed_files import is_unreadable_file
from rideflow.sources.landing import FAILED
from rideflow.streaming.runner import Continuously, run_stream


def load_bronze(
    lake: Lake,
    landed: DataFrame,
    schedule: Continuously | None = None,
    run_id: str | None = None,
) -> None:
    """Write each row of the landing stream to bronze or the dead-letter queue exactly once.

    Unreadable files are marked as failed in the file ledger and do not block other files.
    """
    run_id = run_id or bronze.new_run_id()

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        table = lake.table(bronze.BRONZE)
        readable_df = batch_df.filter(~is_unreadable_file())
        unreadable_df = batch_df.filter(is_unreadable_file())
        valid_df = bronze.bronze_rows(
            readable_df, run_id, bronze.next_ingestion_time(table)
        )
        dead_letters_df = bronze.build_schema_error_dead_letters(readable_df, run_id)
        write_tasks = [
            lambda: table.append(valid_df, batch),
            lambda: SCHEMA_ERRORS.append(lake, dead_letters_df, batch),
            lambda: file_ledger.list_files_with_state(
                lake, unreadable_df, FAILED, run_id, batch
            ),
        ]
        run_concurrently(lake.spark, write_tasks)

    run_stream(
        lake, "bronze", bronze.validate_for_bronze(landed), write_batch, schedule
    )
