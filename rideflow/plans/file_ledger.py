"""Track the state of each landed file: pending, processing, then processed or failed.

States are stored as rows in a ledger table, so a single write can update any number of files.
If a file has no ledger entry yet, its state is inferred from its folder.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    lit,
    min_by,
    now,
    nullifzero,
    to_date,
)

from rideflow.operators.ranking import greatest_per_key
from rideflow.operators.running import over_preceding, running_aggregates
from rideflow.sources.journal import Batch
from rideflow.sources.lake import Lake
from rideflow.sources.landing import (
    PENDING,
    STATES,
    is_batch_file,
    with_folder_and_file_name,
)
from rideflow.sources.scratch import checkpoint_and_aggregate
from rideflow.sources.tables import TableSpec

LEDGER = TableSpec("ops", "file_ledger", "entry_date", partial(to_date, "updated_at"))

_SCHEMA = """
    source_file string, status string, skipped boolean, rows_valid bigint, rows_invalid bigint,
    run_id string, entry_no bigint, updated_at timestamp"""


def pending_queue(objects_df: DataFrame) -> DataFrame:
    """Return each pending file with its load queue position and the bytes queued ahead of it."""
    pending_df = with_folder_and_file_name(objects_df).filter(
        (col("folder") == PENDING) & is_batch_file()
    )
    queue_df = running_aggregates(
        pending_df.select("object_key", "source_file", "size_bytes"),
        keys=[],
        order=["object_key"],
        files_ahead=over_preceding(F.sum, lit(1)),
        bytes_ahead=over_preceding(F.sum, col("size_bytes")),
    )
    return queue_df.fillna(0, ["files_ahead", "bytes_ahead"]).select(
        "object_key",
        "source_file",
        (col("files_ahead") + 1).alias("queue_position"),
        "size_bytes",
        "bytes_ahead",
    )


def current_ledger(lake: Lake) -> DataFrame:
    """Return the latest ledger entry for each file."""
    return greatest_per_key(
        lake.read_or_empty(LEDGER, _SCHEMA), ["source_file"], ["entry_no"]
    )


def file_states(lake: Lake, objects_df: DataFrame) -> DataFrame:
    """Return one row per file name with state flags such as ``is_pending``.

    An interrupted move leaves two flags set.
    """
    folder, status = col("folder"), col("status")
    # Read the copy in the earliest state, since a later one may be only partially moved.
    state_rank = nullifzero(array_position(lit(list(STATES)), folder))
    files_df = (
        with_folder_and_file_name(objects_df)
        .groupBy("source_file")
        .agg(
            min_by("object_key", state_rank).alias("object_key"),
            *(
                bool_or(folder.eqNullSafe(state)).alias(f"in_{state}")
                for state in STATES
            ),
        )
    )
    file_name = col("source_file")
    files_df, (min_name, max_name) = checkpoint_and_aggregate(
        files_df, array(F.min(file_name), F.max(file_name))
    )
    # File names start with the landing time, so a range filter skips older ledger entries.
    entries_df = current_ledger(lake).filter(file_name.between(min_name, max_name))
    return files_df.join(entries_df, "source_file", "left").select(
        "source_file",
        "object_key",
        status.isNotNull().alias("is_recorded"),
        *(
            coalesce(status == state, f"in_{state}").alias(f"is_{state}")
            for state in STATES
        ),
    )


def objects_by_state(lake: Lake, objects_df: DataFrame) -> DataFrame:
    """Return batch files with their ``state`` and an ``object_key`` under that state's folder."""
    statuses_df = current_ledger(lake).select("source_file", "status")
    logical_key = concat("status", lit("/"), "source_file")
    return (
        with_folder_and_file_name(objects_df)
        .filter(is_batch_file())
        .join(statuses_df, "source_file", "left")
        .withColumn("object_key", coalesce(logical_key, "object_key"))
        .select(*objects_df.columns, coalesce("status", "folder").alias("state"))
    )


def list_files_with_state(
    lake: Lake,
    files_df: DataFrame,
    status: str,
    run_id: str,
    batch: Batch | None = None,
) -> None:
    """Append a ledger entry for each file with the given status and zero row counts."""
    zero_counts_df = files_df.selectExpr(
        "source_file", "false AS skipped", "0L AS rows_valid", "0L AS rows_invalid"
    )
    record_outcomes(
        lake, zero_counts_df.withColumn("status", lit(status)), run_id, batch
    )


def record_outcomes(
    lake: Lake, outcomes_df: DataFrame, run_id: str, batch: Batch | None = None
) -> None:
    """Append each file's ``status``, ``skipped`` flag and row counts to the ledger."""
    ledger = lake.table(LEDGER)
    entries_df = outcomes_df.select(
        "source_file", "status", "skipped", "rows_valid", "rows_invalid"
    )
    audit_columns = {
        "run_id": lit(run_id),
        "entry_no": lit(ledger.steps + 1).cast("bigint"),
        "updated_at": now(),
    }
    ledger.append(entries_df.withColumns(audit_columns), batch)
