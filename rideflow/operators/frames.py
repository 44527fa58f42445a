"""General-purpose DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from rideflow.functions.numbers import finite_or_null


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune without launching any tasks."""
    return spark.createDataFrame([], schema).limit(0)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match a flat schema, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in existing_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in map(str.split, schema.split(","))
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def nullify_non_finite_doubles(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in all double columns so they cannot corrupt sums."""
    double_columns = {
        name: _finite_column(name) for name, dtype in df.dtypes if dtype == "double"
    }
    return df.withColumns(double_columns) if double_columns else df


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column and prevent downstream filters from recomputing it.

    Catalyst inlines a projected expression into every predicate it pushes down. Exploding a
    single-element array preserves the row count and blocks this, because a predicate cannot be
    pushed below the generator that produces its column.
    """
    return df.withColumn(name, explode(array(expr)))


def differences(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the symmetric difference of two deduplicated inputs; ``is_new`` flags added rows."""
    flagged_old_df = old_df.selectExpr(*new_df.columns).withColumn("is_new", lit(False))
    return (
        flagged_old_df.union(new_df.withColumn("is_new", lit(True)))
        .groupBy(*new_df.columns)
        .agg(F.max("is_new").alias("is_new"), count("*").alias("_sides"))
        .filter("_sides = 1")
        .drop("_sides")
    )


@cache
def _finite_column(name: str) -> Column:
    return finite_or_null(col(name))
