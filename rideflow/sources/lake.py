"""Storage layout of a lakehouse: its landing zone, dead-letter queues and tables."""

from __future__ import annotations

import itertools
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rideflow.operators.frames import nullify_non_finite_doubles, empty_dataframe
from rideflow.session import configure
from rideflow.sources.catalog import CatalogSettings
from rideflow.sources.files import FileSystem
from rideflow.sources.scratch import create_scratch_folder
from rideflow.sources.tables import Table, TableSpec

WAREHOUSE = "warehouse"

# Directory alongside the tables that holds their staged data and writer progress.
WRITES = "_writes"

_TEMPORARY_PREFIX = f"temporary_{uuid.uuid4().hex[:12]}_"
_temporary_counter = itertools.count()


class Lake:
    """The directory layout of a lakehouse, under a single root by default.

    ::

        landing/<state>/          landed batch files: pending, processed or failed
        dlq/invalid_json/         messages that are not JSON objects
        dlq/schema_errors/        events that fail validation
        warehouse/<layer>/<table> tables, named <catalog>.<prefix><layer>.<table>
        progress/<job>            checkpoints for streaming and incremental jobs
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        catalog: CatalogSettings = CatalogSettings(),
        namespace_prefix: str = "",
        landing: str | None = None,
        dead_letters: str | None = None,
        warehouse: str | None = None,
    ):
        identifiers = (
            catalog.catalog,
            catalog.table_format,
            *catalog.namespaces.values(),
        )
        if not re.fullmatch(r"[A-Za-z0-9_]*", namespace_prefix + "".join(identifiers)):
            raise ValueError(
                "names in the catalog may only hold letters, digits and underscores"
            )
        self.spark = configure(spark)
        self.catalog = catalog
        self.namespace_prefix = namespace_prefix
        self.root = self._absolute(root)
        self.landing = self._absolute(landing) if landing else f"{self.root}/landing"
        self.dead_letters = (
            self._absolute(dead_letters) if dead_letters else f"{self.root}/dlq"
        )
        self.warehouse = (
            self._absolute(warehouse) if warehouse else f"{self.root}/{WAREHOUSE}"
        )
        self.pending = f"{self.landing}/pending"

    @classmethod
    def temporary(
        cls, spark: SparkSession, catalog: CatalogSettings = CatalogSettings()
    ) -> Lake:
        """Create an empty lakehouse with isolated namespaces, kept until the application exits."""
        prefix = f"{_TEMPORARY_PREFIX}{next(_temporary_counter)}_"
        return cls(
            spark,
            create_scratch_folder(spark).path,
            catalog=catalog,
            namespace_prefix=prefix,
        )

    def table(self, spec: TableSpec, catalog: CatalogSettings | None = None) -> Table:
        """Return a table for writing, after recovering any interrupted write."""
        return self.view(spec, catalog).recovered()

    def view(self, spec: TableSpec, catalog: CatalogSettings | None = None) -> Table:
        """Return a table for read-only use."""
        catalog = catalog or self.catalog
        namespace = catalog.namespaces.get(spec.layer, spec.layer)
        name = f"{catalog.catalog}.{self.namespace_prefix}{namespace}.{spec.name}"
        relative_path = f"{namespace}/{spec.name}"
        path = f"{self.warehouse}/{relative_path}"
        progress_dir = f"{self.warehouse}/{WRITES}/{relative_path}"
        return Table(self.spark, spec, catalog, name, path, progress_dir)

    def tables(self) -> list[Table]:
        """Return all tables written to the warehouse, for read-only use."""
        layer_by_namespace = {
            namespace: layer for layer, namespace in self.catalog.namespaces.items()
        }
        progress_dirs = FileSystem(self.spark, self.warehouse).find(
            f"{self.warehouse}/{WRITES}/*/*"
        )
        identifiers = (progress_dir.split("/")[-2:] for progress_dir in progress_dirs)
        specs = (
            TableSpec(layer_by_namespace.get(ns, ns), name, None)
            for ns, name in identifiers
        )
        return [table for table in map(self.view, specs) if table.steps]

    def register_tables(self) -> None:
        """Register all tables in the catalog, for sessions without a persistent metastore."""
        for table in self.tables():
            table.register()

    def has(self, spec: TableSpec) -> bool:
        return self.view(spec).exists()

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table by name, whichever application wrote it, or raise ``TableNotFound``."""
        return nullify_non_finite_doubles(self.view(spec).read())

    def read_or_empty(self, spec: TableSpec, schema: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it never had rows and was not created."""
        return (
            self.read(spec) if self.has(spec) else empty_dataframe(self.spark, schema)
        )

    def link(self, spec: TableSpec, path: str, schema: str) -> None:
        """Register the Parquet files at ``path`` as an external table that jobs read as ``spec``."""
        table = self.view(spec)
        table_schema = StructType.fromDDL(schema)
        table.entry.create_namespace()
        self.spark.catalog.createTable(
            table.name, self._absolute(path), "parquet", table_schema
        )

    def progress_folder(self, job: str) -> str:
        return f"{self.root}/progress/{job}"

    def _absolute(self, path: str) -> str:
        return FileSystem(self.spark, path).absolute(path)


def drop_temporary_namespaces(spark: SparkSession) -> None:
    """Drop this process's temporary lakehouse namespaces from a persistent metastore."""
    for namespace in spark.catalog.listDatabases(f"{_TEMPORARY_PREFIX}*"):
        spark.sql(f"DROP NAMESPACE {namespace.name} CASCADE")
