"""Upsert rows by key, using an anti-join and a union over only the affected date partitions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from rideflow.operators.days import Day
from rideflow.operators.joins import KeySet
from rideflow.sources.journal import Batch
from rideflow.sources.tables import StagedWrite, Table


class Upsert:
    """An upsert of the table rows that match a set of keys.

    Matches are found by scanning only the key columns. Pass ``days`` to prune the scan if the keys
    cannot occur elsewhere. Insert-only partitions are appended to, regardless of their size.
    """

    def __init__(self, table: Table, keys: KeySet, days: Collection[Day] | None = None):
        self._table, self._keys = table, keys
        self._days = table.days_holding(keys, days) if table.exists() else set()

    def stored(self) -> DataFrame:
        """Return the existing rows for the keys, valid until publishing. The table must exist."""
        existing_df = self._table.read(self._days)
        return self._keys.keep(existing_df) if self._days else existing_df

    def stored_and(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with any existing rows that match the keys, using the columns of ``df``."""
        return df.union(self.stored().selectExpr(*df.columns)) if self._days else df

    def draft(self, df: DataFrame) -> StagedWrite:
        """Stage ``df`` to replace the matching rows. Keys with no row in ``df`` are deleted."""
        if self._days:
            retained_df = self._keys.remove(self._table.read(self._days))
            df = retained_df.unionByName(df, allowMissingColumns=True)
        return self._table.draft(df, self._days)


def upsert(
    table: Table,
    df: DataFrame,
    keys: KeySet,
    batch: Batch | None = None,
    days: Collection[Day] | None = None,
) -> None:
    """Replace the rows that match the keys with ``df`` and publish the change."""
    if not table.holds(batch):
        Upsert(table, keys, days).draft(df).publish(batch)
