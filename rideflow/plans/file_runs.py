"""Scheduled processing of pending files through the lakehouse layers, with crash recovery."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from rideflow.functions.numbers import integer_divide, zero_if_null
from rideflow.operators.frames import union_all
from rideflow.operators.running import over_preceding, running_aggregates
from rideflow.plans import bronze, file_ledger, gold, incremental, silver
from rideflow.sources.lake import Lake
from rideflow.sources.landing import (
    FAILED,
    PENDING,
    PROCESSED,
    PROCESSING,
    STATES,
    LandingStore,
    is_batch_file,
)
from rideflow.sources.scratch import checkpoint, checkpoint_and_aggregate

logger = logging.getLogger(__name__)

T = TypeVar("T")
Stage = Callable[[Lake], None]


def _rebuild_gold(lake: Lake) -> None:
    # A new lakehouse may have registrations for a while before it has its first ride.
    if lake.has(silver.RIDES):
        gold.rebuild(lake)


# Two bronze-to-gold refresh strategies that produce the same rows.
FULL_REBUILD: Sequence[Stage] = (silver.rebuild, _rebuild_gold)
INCREMENTAL: Sequence[Stage] = (incremental.catch_up,)


@dataclass(frozen=True)
class PipelineRun:
    """A pipeline run over a landing store. All stages and ledger entries share its run ID."""

    lake: Lake
    store: LandingStore
    after_bronze: Sequence[Stage] = ()
    run_id: str = field(default_factory=bronze.new_run_id)
    retries: int = 1
    retry_delay_seconds: float = 0

    def process_pending(self) -> None:
        """Load pending files and any that an interrupted run left in processing, oldest name first.

        Downstream stages then run once, even if no files were pending. An unreadable file does not
        affect other files. If a stage exhausts its retries, all files are marked as failed and the
        error is re-raised.
        """
        condition = "is_pending OR (is_recorded AND is_processing)"
        files_df, file_count = self._files(condition, [PENDING, PROCESSING])
        file_ledger.list_files_with_state(
            self.lake, files_df.filter("NOT is_recorded"), PENDING, self.run_id
        )
        self._process(files_df.withColumn("is_cleared", lit(False)), file_count)

    def recover(self) -> DataFrame:
        """Resume files left in processing, retry failed files and report the action taken for each.

        A file that is also marked as processed was only interrupted mid-move and is not reloaded.
        """
        files_df, file_count = self._files("is_processing OR is_failed", STATES)
        files_df = files_df.withColumn("is_cleared", col("is_processed"))
        self._process(files_df, file_count)
        return _recovery_report(self.lake, files_df)

    def _files(self, condition: str, folders: Sequence[str]) -> tuple[DataFrame, int]:
        self.lake.view(file_ledger.LEDGER).recovered()
        states_df = file_ledger.file_states(self.lake, self.store.objects(folders))
        matching_df = states_df.filter(is_batch_file()).filter(condition)
        files_df, file_count = checkpoint_and_aggregate(matching_df, count("*"))
        logger.info("run %s takes %d files", self.run_id, file_count)
        return files_df, file_count

    def _portions(self, files_df: DataFrame, file_count: int) -> list[DataFrame]:
        """Split the files, oldest name first, into chunks of at most ``store.files_at_once``."""
        chunk_size = self.store.files_at_once
        if chunk_size is None or file_count <= chunk_size:
            return [files_df] if file_count else []
        queue_df = running_aggregates(
            files_df, [], ["source_file"], ahead=over_preceding(F.sum, lit(1))
        )
        queue_df = checkpoint(
            queue_df.withColumn(
                "portion", integer_divide(zero_if_null("ahead"), chunk_size)
            )
        )
        return [
            queue_df.filter(col("portion") == start // chunk_size)
            for start in range(0, file_count, chunk_size)
        ]

    def _process(self, files_df: DataFrame, file_count: int) -> None:
        file_ledger.list_files_with_state(self.lake, files_df, PROCESSING, self.run_id)
        try:
            load_tasks = [
                partial(self._load, chunk_df)
                for chunk_df in self._portions(files_df, file_count)
            ]
            outcome_dfs = list(map(self._with_retries, load_tasks))
            # Bronze does not exist until a valid row is loaded, so skip downstream stages until then.
            if self.lake.has(bronze.BRONZE):
                for stage in self.after_bronze:
                    self._with_retries(partial(stage, self.lake))
        except Exception:
            file_ledger.list_files_with_state(self.lake, files_df, FAILED, self.run_id)
            raise
        if outcome_dfs:
            file_ledger.record_outcomes(self.lake, union_all(outcome_dfs), self.run_id)
        for outcome_df in outcome_dfs:
            self.store.put_away(outcome_df)
        logger.info("run %s has been through bronze and all later stages", self.run_id)

    def _load(self, files_df: DataFrame) -> DataFrame:
        """Load files into bronze and return their final ledger entries."""
        loaded_files = bronze.find_loaded_files(self.lake, files_df)
        is_skipped = col("is_loaded") | col("is_cleared")
        files_df = loaded_files.mark(files_df, "is_loaded").withColumn(
            "skipped", is_skipped
        )
        landed_df = self.store.rows(files_df.filter("NOT skipped"))
        counts_df = bronze.append_new_files(self.lake, landed_df, self.run_id)
        status = when(is_skipped | isnotnull("rows_valid"), PROCESSED).otherwise(FAILED)
        return (
            files_df.join(counts_df, "source_file", "left")
            .withColumn("status", status)
            .fillna(0, ["rows_valid", "rows_invalid"])
        )

    def _with_retries(self, stage: Callable[[], T]) -> T:
        for _ in range(self.retries):
            try:
                return stage()
            except Exception:
                logger.exception(
                    "a stage of run %s failed and will be tried again", self.run_id
                )
                time.sleep(self.retry_delay_seconds)
        return stage()


def _recovery_report(lake: Lake, files_df: DataFrame) -> DataFrame:
    table = lake.view(bronze.BRONZE)
    bronze_counts_df = (
        (table.read() if table.exists() else files_df.limit(0))
        .groupBy("source_file")
        .count()
    )
    action = (
        when(col("is_cleared"), "cleared")
        .when(col("skipped"), "skipped")
        .when(col("status") == FAILED, "unreadable")
        .otherwise("loaded")
    )
    return (
        files_df.join(file_ledger.current_ledger(lake), "source_file")
        .join(bronze_counts_df, "source_file", "left")
        .select(
            "source_file",
            when(col("is_processing"), PROCESSING).otherwise(FAILED).alias("found_in"),
            action.alias("action"),
            "status",
            col("rows_valid").alias("rows_appended"),
            col("rows_invalid").alias("rows_quarantined"),
            zero_if_null("count").alias("bronze_rows"),
        )
    )
