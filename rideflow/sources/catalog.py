"""Spark catalog tables, with writers for transactional and file-based formats."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from rideflow.operators.days import Day, distinct_days, is_on_days
from rideflow.sources.files import FileSystem

SESSION_CATALOG = "spark_catalog"

# Spark's built-in formats. Any other, such as Iceberg or Delta, is assumed to be transactional.
FILE_FORMATS = ("parquet", "orc", "json")

# The partition value Spark uses for rows with a null date.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class NamespaceNotFound(LookupError):
    """Raised when a namespace does not exist and namespace creation is disabled."""


@dataclass(frozen=True)
class CatalogSettings:
    catalog: str = SESSION_CATALOG
    table_format: str = "parquet"
    # Namespace overrides by layer. The default namespace is the layer name.
    namespaces: Mapping[str, str] = field(default_factory=dict)
    create_namespaces: bool = True
    # Options passed through to the table format.
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class CatalogTable:
    """A table in a transactional format, where each write is a single commit.

    An unpartitioned table is treated as a single partition with the date ``None``.
    """

    spark: SparkSession
    settings: CatalogSettings
    name: str
    path: str
    partition_by: str | None

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def day(self) -> Column:
        return col(self.partition_by) if self.partition_by else lit(None).cast("date")

    def days(self) -> set[Day]:
        return distinct_days(self.read(), self.day())

    def is_on(self, days: Collection[Day]) -> Column:
        return (
            is_on_days(self.partition_by, days)
            if self.partition_by
            else lit(None in days)
        )

    def create_namespace(self) -> None:
        namespace = self.name.rpartition(".")[0]
        location = self.path.rpartition("/")[0]
        if self.spark.catalog.databaseExists(namespace):
            return
        if not self.settings.create_namespaces:
            raise NamespaceNotFound(
                f"namespace {namespace} is absent and is not to be created"
            )
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_quote_sql_string(location)}"
        )

    def declare(self, schema: str) -> None:
        """Create the table and its namespace, or add missing columns to an existing table."""
        if not self.exists():
            self.create_namespace()
            partition_clause = (
                f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
            )
            self.spark.sql(f"""
                CREATE TABLE IF NOT EXISTS {self.name} ({schema}) USING {self.settings.table_format}
                {partition_clause} LOCATION {_quote_sql_string(self.path)} {self._options()}
                TBLPROPERTIES ('rideflow.path' = '{self._path_label()}')""")
            return
        existing_columns = self.read().columns
        if new_columns := [
            column
            for column in StructType.fromDDL(schema)
            if column.name not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(new_columns).toDDL()})"
            )

    def check_writable(self) -> None:
        """Fail fast on errors that would otherwise interrupt a write."""
        self.create_namespace()

    def refresh(self) -> None:
        """Refresh cached metadata to pick up writes from other applications."""
        self.spark.catalog.refreshTable(self.name)

    def append(self, df: DataFrame) -> None:
        self._conformed(df).writeTo(self.name).append()

    def overwrite(
        self, df: DataFrame, days_to_write: set[Day], days_to_drop: set[Day]
    ) -> None:
        """Overwrite the partitions in ``days_to_write`` and drop those in ``days_to_drop``."""
        self._conformed(df).writeTo(self.name).overwrite(
            self.is_on(days_to_write | days_to_drop)
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST({name if name in df.columns else 'NULL'} AS {dtype}) AS {name}"
                for name, dtype in self.read().dtypes
            )
        )

    def _options(self, **overrides: str) -> str:
        options = {**self.settings.options, **overrides}
        pairs = ", ".join(
            f"{_quote_sql_string(key)} = {_quote_sql_string(value)}"
            for key, value in options.items()
        )
        return f"OPTIONS ({pairs})" if options else ""

    def _path_label(self) -> str:
        """Hash the path, because the catalog redacts property values with words like 'token'."""
        return hashlib.sha256(self.path.encode()).hexdigest()


class FileTable(CatalogTable):
    """A file-based table in the session catalog that uses dynamic partition overwrite."""

    def days(self) -> set[Day]:
        if not self.partition_by:
            return {None}
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {_parse_partition_day(partition) for (partition,) in partitions}

    def days_in_folder(self) -> set[Day]:
        """Return the dates that have a partition directory, even if not in the catalog."""
        fs = FileSystem(self.spark, self.path)
        names = fs.names(self.path) if fs.exists(self.path) else []
        return {
            _parse_partition_day(name)
            for name in names
            if name.startswith(f"{self.partition_by}=")
        }

    def fill_folder(self, df: DataFrame) -> None:
        """Write partitions for a table not yet in the catalog. Empty input writes no files."""
        options = {**self.settings.options, _SUCCESS_MARKER: "false"}
        df.write.options(**options).save(
            self.path, self.settings.table_format, "append", self.partition_by
        )

    def check_writable(self) -> None:
        if not self.exists():
            self.create_namespace()
            return
        # Another application's table may lack dynamic overwrite mode and lose all its partitions.
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if properties.get("rideflow.path") != self._path_label():
            raise ValueError(
                f"the catalog already has a table {self.name} that is not the one at {self.path};"
                " choose another namespace"
            )

    def refresh(self) -> None:
        if self.partition_by:
            self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
        super().refresh()

    def append(self, df: DataFrame) -> None:
        self._conformed(df).write.insertInto(self.name)

    def overwrite(
        self, df: DataFrame, days_to_write: set[Day], days_to_drop: set[Day]
    ) -> None:
        df = self._conformed(df)
        if days_to_write or not self.partition_by:
            df.write.insertInto(self.name, overwrite=True)
        for day in days_to_drop if self.partition_by else ():
            partition_spec = f"PARTITION ({self.partition_by} = {_quote_sql_string(day) if day else 'NULL'})"
            empty_query = (
                f"SELECT {', '.join(['NULL'] * (len(df.columns) - 1))} LIMIT 0"
            )
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {partition_spec} {empty_query}"
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_spec}")

    def _options(self) -> str:
        return super()._options(partitionOverwriteMode="dynamic")


def catalog_table(
    spark: SparkSession,
    settings: CatalogSettings,
    name: str,
    path: str,
    partition_by: str | None,
) -> CatalogTable:
    is_file_table = (
        settings.catalog == SESSION_CATALOG
        and settings.table_format.lower() in FILE_FORMATS
    )
    return (FileTable if is_file_table else CatalogTable)(
        spark, settings, name, path, partition_by
    )


def _parse_partition_day(partition: str) -> Day:
    value = unquote(partition.rpartition("=")[2])
    return None if value == _NULL_PARTITION_VALUE else value


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
