"""Standard catalog tables with recoverable writes, so a job can be rerun after failing at any point.

All writes use Spark's own writers, and any application can read a table by name or by path. Writes
to plain files are not transactional, so new rows are staged first, where they can be validated. The
job then records its intent in a write-ahead journal, applies the write, and records the commit; the
next writer recovers any interrupted write. An initial full load has no existing data to protect, so
it writes directly to the table's folder. Each table supports only one writer at a time.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    unix_micros,
)

from rideflow.functions.times import timestamp_literal
from rideflow.operators.days import Day, distinct_days
from rideflow.operators.joins import KeySet
from rideflow.sources.catalog import (
    CatalogSettings,
    CatalogTable,
    FileTable,
    catalog_table,
)
from rideflow.sources.files import FileSystem, ManagedFolder
from rideflow.sources.journal import Batch, Journal

logger = logging.getLogger(__name__)

# Distributes rows across write tasks, which determines the number of output files.
WriteLayout = Callable[[DataFrame], DataFrame]

_FIRST_WRITE_PREFIX = "first-write-"


class TableNotFound(LookupError):
    """Raised when a required table has not been written by an upstream job."""


@dataclass(frozen=True)
class TableSpec:
    layer: str
    name: str
    partition_by: str | None
    # Expression that derives the partition date when it is not already an input column.
    partition_value: Callable[[], Column] | None = None
    # Load time column that increases with each append, for log tables that are read incrementally.
    loaded_at: str | None = None
    # Secondary date used for lookups, such as a mart's reporting date.
    second_date: Callable[[], Column] | None = None


@dataclass(frozen=True)
class WriterProgress:
    """A table's writer state, persisted across runs."""

    # Metadata needed to re-register the table in a non-persistent catalog.
    schema: str = ""
    partition_by: str | None = None
    table_format: str = ""
    # Last committed batch number for each writer.
    batches: dict[str, int] = field(default_factory=dict)
    # Partitions that received rows in the last write, and the load time high-water mark (microseconds).
    days: list[Day] = field(default_factory=list)
    loaded_until: int | None = None
    # Counts of changes that an incremental read by load time would miss.
    rewrites: int = 0
    backdated_appends: int = 0
    # Secondary dates in each partition, where known. Null is stored as an empty string.
    second_dates: dict[str, list[str]] = field(default_factory=dict)

    def after(self, batch: Batch | None) -> WriterProgress:
        committed = {batch.writer: batch.number} if batch else {}
        return replace(self, batches=self.batches | committed)


@dataclass(frozen=True)
class Write:
    """Staged rows that overwrite the ``replaced`` partitions and are appended to any others."""

    staged: str
    schema: str
    days: list[Day]
    replaced: list[Day]


class DatePartitionedSource(ABC):
    """A readable view of a table, either in its current state or with a staged write applied."""

    entry: CatalogTable

    @abstractmethod
    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given date partitions."""

    def days_holding(
        self, keys: KeySet, candidate_days: Collection[Day] | None = None
    ) -> set[Day]:
        """Return the partitions that contain any of the keys. Only the key columns are scanned."""
        if candidate_days is not None and not candidate_days or keys.is_empty():
            return set()
        return distinct_days(keys.keep(self.read(candidate_days)), self.entry.day())

    def read_matching(self, keys: KeySet) -> DataFrame:
        """Read the rows that match the keys. Partitions with no match are not read in full."""
        return keys.keep(self.read(self.days_holding(keys)))


class Table(DatePartitionedSource):
    """A table and its writer progress as of this instance's creation or most recent write."""

    # Number of journal records reflected in the catalog entry, per session and table.
    _registered: dict[tuple[int, str], int] = {}

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        settings: CatalogSettings,
        name: str,
        path: str,
        progress_folder: str,
    ):
        self.spark = spark
        self.spec = spec
        self.name = name
        self.path = path
        self._folder = progress_folder
        self._journal = Journal(spark, progress_folder)
        self._files = FileSystem(spark, path)
        record = dict(self._journal.last or {})
        self._unfinished = record.pop("unfinished", None)
        self.progress = WriterProgress(**record)
        if self.progress.schema:
            settings = replace(settings, table_format=self.progress.table_format)
        partition_by = (
            self.progress.partition_by if self.progress.schema else spec.partition_by
        )
        self.entry = catalog_table(spark, settings, name, path, partition_by)

    @property
    def steps(self) -> int:
        """The number of journal records, which increases with every write."""
        return self._journal.length

    def exists(self) -> bool:
        return bool(self.progress.schema) or self.entry.exists()

    def require(self) -> Table:
        if not self.exists():
            raise TableNotFound(f"table {self.name} does not exist at {self.path}")
        return self

    def days(self) -> set[Day]:
        return self.register().days() if self.exists() else set()

    def holds(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed to the table."""
        return (
            batch is not None
            and self.progress.batches.get(batch.writer, -1) >= batch.number
        )

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        df = self.require().register().read()
        if self._unfinished and (write := Write(**self._unfinished["write"])).replaced:
            # A write interrupted between renames may have left any of its partitions missing.
            staged_df = self._staged(write).filter(self.entry.is_on(write.replaced))
            df = self._in_place_of(df, write.replaced, staged_df)
        return df if days is None else df.filter(self.entry.is_on(days))

    def loaded_until(self) -> int | None:
        """Return a log table's latest load time. Only externally written tables need a scan."""
        if self.steps or not self.exists():
            return self.progress.loaded_until
        return self.read().agg(unix_micros(F.max(self.spec.loaded_at))).first()[0]

    def read_loaded(self, after: int | None, up_to: int | None) -> DataFrame:
        """Read rows with a load time in ``(after, up_to]``, scanning only partitions with new rows."""
        load_time, days = col(self.spec.loaded_at), None
        if after is not None and self.steps:
            days = set()
            for record in self._journal.newest_first():
                if (record["loaded_until"] or after) <= after:
                    break
                days.update(record["days"])
        df = self.read(days).filter(load_time <= timestamp_literal(up_to))
        return df if after is None else df.filter(load_time > timestamp_literal(after))

    def create(self, df: DataFrame) -> None:
        """Create the table from the DataFrame, even if it is empty."""
        if self.steps or self.exists() and not self.read().isEmpty():
            raise FileExistsError(f"table {self.name} already exists at {self.path}")
        if self._is_vacant():
            self._write_first(df)
        else:
            self.draft(df).publish()

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows, creating the table if needed. Empty input is a no-op."""
        if not self.holds(batch):
            self.draft(df).publish(batch, unless_empty=True)

    def replace(
        self, df: DataFrame, batch: Batch | None = None, keep_if_empty: bool = True
    ) -> None:
        """Overwrite the entire table.

        By default, empty input is treated as an upstream failure and the table is left unchanged.
        An overwrite clears the record of previously committed batches.
        """
        if self._is_vacant():
            self._write_first(df, batch, unless_empty=keep_if_empty)
        elif not self.holds(batch):
            staged_write = self.draft(df, self.days())
            full_overwrite = replace(
                staged_write, outcome=replace(staged_write.outcome, batches={})
            )
            full_overwrite.publish(batch, unless_empty=keep_if_empty)

    def replace_days(
        self, df: DataFrame, days: Collection[Day], batch: Batch | None = None
    ) -> None:
        """Overwrite the given date partitions, dropping any that receive no rows."""
        if not self.holds(batch) and (days or not self.exists()):
            self.draft(df, days).publish(batch)

    def draft(
        self,
        df: DataFrame,
        overwrite_days: Collection[Day] = (),
        is_upkeep: bool = False,
    ) -> StagedWrite:
        """Stage a write that overwrites the ``overwrite_days`` partitions and appends to any others.

        New columns will be added to the table schema. Set ``is_upkeep`` for maintenance writes,
        such as compaction, that do not invalidate downstream tables.
        """
        if not self.steps and self._first_writes():
            # Files left by an interrupted initial write were never committed, so overwrite them.
            overwrite_days = {*overwrite_days, *self.entry.days_in_folder()}
        df = self._dated(df)
        if self.exists():
            # Cast to the table's types now so that incompatible values fail before the write begins.
            mismatched_dtypes = set(self.read().dtypes) - set(df.dtypes)
            casts = {
                name: col(name).cast(dtype)
                for name, dtype in mismatched_dtypes
                if name in df.columns
            }
            df = df.withColumns(casts) if casts else df
        df, observation = self._observed(df)
        with self._files.new_folder(self._folder, "staged-") as folder:
            folder.discard_at_exit()
            df.write.parquet(f"{folder.path}/rows")
        outcome = self._outcome(observation, overwrite_days, is_upkeep)
        write = Write(
            f"{folder.path}/rows", _schema_ddl(df), outcome.days, list(overwrite_days)
        )
        return StagedWrite(self, folder, write, outcome)

    def recovered(self) -> Table:
        """Recover any interrupted write and return the table. Only its sole writer may call this."""
        if self._unfinished:
            write = self._unfinished["write"]
            outcome = self._unfinished["outcome"]
            logger.warning("%s: finishing the write of %s", self.name, write["staged"])
            self._carry_out(Write(**write), WriterProgress(**outcome), is_repeat=True)
        return self

    def register(self) -> CatalogTable:
        """Sync the catalog entry, as needed in a new session or after another application's write."""
        cache_key = (id(self.spark), self.path)
        if self.steps and not (
            self._registered.get(cache_key) == self.steps and self.entry.exists()
        ):
            self.entry.check_writable()
            self._declare(self.progress.schema)
            self.entry.refresh()
            self._registered[cache_key] = self.steps
        return self.entry

    def leftovers(self) -> list[str]:
        """List orphaned staging folders. The library never deletes another run's staged data."""
        pending_path = self._unfinished and self._unfinished["write"]["staged"]
        staging_folders = self._files.find(f"{self._folder}/staged-*")
        return [
            folder for folder in staging_folders if f"{folder}/rows" != pending_path
        ]

    def _is_vacant(self) -> bool:
        """Return whether this is a date-partitioned file table that has never been written to."""
        if self.steps or not (
            isinstance(self.entry, FileTable) and self.entry.partition_by
        ):
            return False
        has_files = self._files.exists(self.path) and self._files.names(self.path)
        return not (has_files or self._first_writes() or self.exists())

    def _first_writes(self) -> list[str]:
        """List the marker folders of incomplete initial writes."""
        names = (
            self._files.names(self._folder) if self._files.exists(self._folder) else []
        )
        return [name for name in names if name.startswith(_FIRST_WRITE_PREFIX)]

    def _write_first(
        self, df: DataFrame, batch: Batch | None = None, unless_empty: bool = False
    ) -> None:
        """Write a new table without staging. The table exists only once the write is journaled."""
        self.entry.check_writable()
        df, observation = self._observed(self._by_day(self._dated(df)))
        marker = self._files.new_folder(self._folder, _FIRST_WRITE_PREFIX)
        self._files.make_folder(marker.path)
        self.entry.fill_folder(df)
        outcome = self._outcome(observation).after(batch)
        if outcome.days or not unless_empty:
            self._note(replace(outcome, schema=_schema_ddl(df)), None)
            self.register()
            logger.info("%s: created with %d days", self.name, len(outcome.days))
        marker.discard()

    def _dated(self, df: DataFrame) -> DataFrame:
        if self.spec.partition_value and (partition_col := self.entry.partition_by):
            return df.drop(partition_col).withColumn(
                partition_col, self.spec.partition_value()
            )
        return df

    def _observed(self, df: DataFrame) -> tuple[DataFrame, Observation]:
        """Attach an observation that collects dates and min/max load times during the write."""
        load_time = unix_micros(expr(self.spec.loaded_at or "NULL").cast("timestamp"))
        dates = (self.entry.day(), (self.spec.second_date or self.entry.day)())
        dates = array(*(coalesce(date.cast("string"), lit("")) for date in dates))
        observation = Observation()
        return (
            df.observe(
                observation, collect_set(dates), F.min(load_time), F.max(load_time)
            ),
            observation,
        )

    def _outcome(
        self,
        observation: Observation,
        overwrite_days: Collection[Day] = (),
        is_upkeep: bool = False,
    ) -> WriterProgress:
        """Compute the writer progress that results from committing the observed rows."""
        date_pairs, min_load_time, max_load_time = observation.get.values()
        watermark = self.progress.loaded_until
        is_backdated = (
            not overwrite_days
            and None not in (min_load_time, watermark)
            and min_load_time <= watermark
        )
        outcome = replace(
            self.progress,
            partition_by=self.entry.partition_by,
            table_format=self.entry.settings.table_format,
            days=[day or None for day in sorted({day for day, _ in date_pairs})],
            loaded_until=max(
                (time for time in (watermark, max_load_time) if time is not None),
                default=None,
            ),
            rewrites=self.progress.rewrites + (bool(overwrite_days) and not is_upkeep),
            backdated_appends=self.progress.backdated_appends + is_backdated,
        )
        if is_upkeep:
            return outcome
        return replace(
            outcome, second_dates=self._second_dates_after(date_pairs, overwrite_days)
        )

    def _second_dates_after(
        self, date_pairs: Collection[list[str]], overwrite_days: Collection[Day]
    ) -> dict[str, list[str]]:
        if not self.spec.second_date:
            return {}
        retained_days = {day or "" for day in self.days().difference(overwrite_days)}
        date_index = {
            day: dates
            for day, dates in self.progress.second_dates.items()
            if day in retained_days
        }
        for day, secondary_date in date_pairs:
            if day in date_index or day not in retained_days:
                date_index[day] = sorted({*date_index.get(day, ()), secondary_date})
        return date_index

    def _begin(self, write: Write, outcome: WriterProgress) -> None:
        if self.steps:
            self.register()
        else:
            self.entry.check_writable()
            self._declare(write.schema)
            self.progress = WriterProgress(
                write.schema, outcome.partition_by, outcome.table_format
            )
        self._note(self.progress, {"write": asdict(write), "outcome": asdict(outcome)})

    def _carry_out(
        self,
        write: Write,
        outcome: WriterProgress,
        arrange: WriteLayout | None = None,
        is_repeat: bool = False,
    ) -> None:
        entry = self.register() if is_repeat else self.entry
        self._declare(write.schema)
        arrange = arrange or self._by_day
        staged_df = self._staged(write)
        staged_days = set(write.days)
        overwrite_days = set(write.replaced)
        if overwrite_days:
            df = arrange(staged_df.filter(entry.is_on(overwrite_days)))
            entry.overwrite(
                df, overwrite_days & staged_days, overwrite_days - staged_days
            )
        if append_days := staged_days - overwrite_days:
            df = (
                staged_df.filter(entry.is_on(append_days))
                if overwrite_days
                else staged_df
            )
            if is_repeat:
                # Skip rows already appended. New rows differ from older ones by key or lineage.
                df = df.exceptAll(
                    entry.read().filter(entry.is_on(append_days)).select(*df.columns)
                )
            entry.append(arrange(df))
        self._note(replace(outcome, schema=_schema_ddl(entry.read())), None)
        self._registered[id(self.spark), self.path] = self.steps
        logger.info(
            "%s: %d days replaced, %d appended to",
            self.name,
            len(overwrite_days),
            len(append_days),
        )

    def _note(self, progress: WriterProgress, pending_write: dict | None) -> None:
        self._journal.append(asdict(progress) | {"unfinished": pending_write})
        self.progress, self._unfinished = progress, pending_write

    def _declare(self, schema: str) -> None:
        self._files.make_folder(self.path)
        self.entry.declare(schema)

    def _by_day(self, df: DataFrame) -> DataFrame:
        """Rebalance by date to avoid small files while splitting skewed partitions across tasks."""
        return df.hint("rebalance", *filter(None, [self.entry.partition_by]))

    def _staged(self, write: Write) -> DataFrame:
        return self.spark.read.schema(write.schema).parquet(write.staged)

    def _in_place_of(
        self, df: DataFrame, days: Collection[Day], staged_df: DataFrame
    ) -> DataFrame:
        retained_df = df.filter(~self.entry.is_on(days).eqNullSafe(True))
        return retained_df.unionByName(staged_df, allowMissingColumns=True)


@dataclass(frozen=True)
class StagedWrite(DatePartitionedSource):
    """A staged change to a table. Reading it returns the table as it will be once published."""

    table: Table
    folder: ManagedFolder
    write: Write
    outcome: WriterProgress

    @property
    def entry(self) -> CatalogTable:
        return self.table.entry

    def staged(self) -> DataFrame:
        return self.table._staged(self.write)

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        df = self.staged()
        if self.table.exists():
            df = self.table._in_place_of(self.table.read(), self.write.replaced, df)
        return df if days is None else df.filter(self.entry.is_on(days))

    def days_with_second_dates(self, dates: Collection[Day]) -> set[Day]:
        """Return the partitions that may contain any of these secondary dates, without a data scan."""
        target_dates = {date or "" for date in dates}
        date_index = self.outcome.second_dates
        days = self.table.days() - set(self.write.replaced) | set(self.write.days)
        return {
            day
            for day in days
            if target_dates.intersection(date_index.get(day or "", target_dates))
        }

    def publish(
        self,
        batch: Batch | None = None,
        unless_empty: bool = False,
        arrange: WriteLayout | None = None,
    ) -> None:
        """Apply the staged write and record the batch as part of the same commit."""
        table, write = self.table, self.write
        if write.days or not unless_empty:
            outcome = self.outcome.after(batch)
            self.folder.keep_at_exit()
            table._begin(write, outcome)
            table._carry_out(write, outcome, arrange)
        self.folder.discard()


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
