"""Table readers for the named queries.

A dataset is a directory with one Parquet file or directory per table, named ``<table>.parquet``.
Reports and models also accept a lakehouse root, in which case they read its current tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rideflow.operators.frames import conform_to_schema, nullify_non_finite_doubles
from rideflow.plans.adoption import STORED_TABLES
from rideflow.plans.file_ledger import objects_by_state
from rideflow.session import configure
from rideflow.sources.dead_letters import SCHEMA_ERRORS
from rideflow.sources.file_streams import read_parquet_stream
from rideflow.sources.files import FileSystem
from rideflow.sources.lake import WAREHOUSE, Lake
from rideflow.sources.landing import LandingFolder
from rideflow.sources.layouts import with_payload
from rideflow.sources.schemas import SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: str, predicate: str = "true"
) -> DataFrame:
    """Read a table with its declared schema, replacing NaN and infinities with null.

    The replacement blocks pushdown of later filters on double columns. Pass such a filter as
    ``predicate`` to push it down to the scan.
    """
    fs = FileSystem(configure(spark), data_dir)
    path = table_path(data_dir, table)
    if not fs.exists(path) and fs.exists(f"{data_dir}/{WAREHOUSE}"):
        return conform_to_schema(
            _read_lakehouse_table(Lake(spark, data_dir), table), SCHEMAS[table]
        ).filter(predicate)
    return nullify_non_finite_doubles(
        spark.read.schema(SCHEMAS[table]).parquet(path).filter(predicate)
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_landed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``landing_rows`` with a payload for each row."""
    return with_payload(read_table(spark, data_dir, "landing_rows"))


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, table), SCHEMAS[table])


def _read_lakehouse_table(lake: Lake, table: str) -> DataFrame:
    landing_store = LandingFolder(lake.spark, lake.landing)
    match table:
        case "feed_messages" | "erasure_requests":
            raise ValueError(
                f"a lakehouse does not keep {table}; name a dataset folder"
            )
        case "landing_rows":
            return landing_store.all_rows()
        case "landing_objects":
            return objects_by_state(lake, landing_store.described_objects())
        case "dead_letters":
            imported_df = lake.read_or_empty(STORED_TABLES[table], SCHEMAS[table])
            return SCHEMA_ERRORS.read(lake).unionByName(
                imported_df, allowMissingColumns=True
            )
    return lake.read_or_empty(STORED_TABLES[table], SCHEMAS[table])
