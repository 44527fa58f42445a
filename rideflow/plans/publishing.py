"""Publish existing tables, and the marts built from them, in a lakehouse's catalog and format."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    concat_ws,
    count,
    count_distinct,
    lit,
    octet_length,
    struct,
)

from rideflow.datasets import table_path
from rideflow.functions.numbers import total
from rideflow.operators.frames import empty_dataframe, union_all
from rideflow.plans import gold
from rideflow.plans.adoption import STORED_TABLES
from rideflow.plans.bronze import BRONZE, find_loaded_files
from rideflow.session import run_concurrently
from rideflow.sources.lake import Lake
from rideflow.sources.tables import Table, TableSpec

_REPORT_SCHEMA = """
    layer string, table_name string, full_name string, table_format string,
    partition_column string, partition_count bigint, row_count bigint, text_bytes bigint"""


def publish(
    lake: Lake, bronze: DataFrame, silver_tables: Mapping[str, DataFrame]
) -> None:
    """Append files not yet in bronze, overwrite silver tables by name, and rebuild the marts.

    Rows and columns are written unchanged, so a silver table is only partitioned if it has an
    ``event_date`` column. Empty tables are not written.
    """

    def append_bronze() -> None:
        new_rows = find_loaded_files(lake, bronze).remove(bronze)
        lake.table(BRONZE).append(new_rows)

    def replace_silver(name: str, df: DataFrame) -> None:
        partition_column = (
            BRONZE.partition_by if BRONZE.partition_by in df.columns else None
        )
        lake.table(TableSpec("silver", name, partition_column)).replace(df)

    writes = [
        append_bronze,
        *(partial(replace_silver, *entry) for entry in silver_tables.items()),
    ]
    run_concurrently(lake.spark, writes)
    gold.replace_marts(lake)


def publish_dataset(lake: Lake, data_dir: str) -> None:
    """Publish the bronze and silver tables of a dataset folder."""

    def read_source_table(name: str) -> DataFrame:
        return lake.spark.read.parquet(table_path(data_dir, name))

    silver_tables = {
        name: read_source_table(name)
        for name, spec in STORED_TABLES.items()
        if spec.layer == "silver"
    }
    publish(lake, read_source_table("bronze_events"), silver_tables)


def catalog_report(lake: Lake) -> DataFrame:
    """Return one row of metadata and statistics per table, as seen through the catalog."""
    return union_all(
        [
            empty_dataframe(lake.spark, _REPORT_SCHEMA),
            *map(_describe_table, lake.tables()),
        ]
    )


def _describe_table(table: Table) -> DataFrame:
    df, spark = table.read(), table.spark
    metadata = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {table.name}").collect()
    }
    partition_column = next(
        (c.name for c in spark.catalog.listColumns(table.name) if c.isPartition), None
    )
    concatenated_strings = concat_ws(
        "", *(name for name, dtype in df.dtypes if dtype == "string")
    )
    return df.select(
        lit(table.spec.layer).alias("layer"),
        lit(table.spec.name).alias("table_name"),
        lit(table.name).alias("full_name"),
        lit(metadata["Provider"].lower()).alias("table_format"),
        lit(partition_column).cast("string").alias("partition_column"),
        (
            count_distinct(struct(partition_column)) if partition_column else lit(0)
        ).alias("partition_count"),
        count("*").alias("row_count"),
        total(octet_length(concatenated_strings)).alias("text_bytes"),
    )
