"""Read landed Parquet files into a common schema, handling schema drift and corrupt files."""

from __future__ import annotations

import re
from collections.abc import Collection
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    collect_list,
    concat,
    isnull,
    lit,
    posexplode,
    replace,
    sort_array,
    substring_index,
    url_decode,
)

from rideflow.event_schema import ALL_FIELDS, FIELDS_BY_KIND, FieldKind
from rideflow.functions.json_values import as_number
from rideflow.operators.frames import nullify_non_finite_doubles, empty_dataframe
from rideflow.operators.joins import KeySet
from rideflow.sources.decoding import decode_parquet_rows
from rideflow.sources.file_streams import create_file_stream_reader
from rideflow.sources.files import FileSystem
from rideflow.sources.schemas import LANDED_FILE_SCHEMA

BATCH_SUFFIX = ".parquet"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_landed_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read valid Parquet files that match the declared types. Missing columns are read as null."""
    reader = spark.read.schema(LANDED_FILE_SCHEMA)
    df = reader.parquet(
        path, recursiveFileLookup=True, pathGlobFilter=f"*{BATCH_SUFFIX}"
    )
    # Spark encodes the name as a URL path, where "+" is literal and must not decode to a space.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return nullify_non_finite_doubles(
        _with_source_columns(df, file_name, col("_metadata.row_index"))
    )


def watch_landed_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files as they arrive in a folder, oldest first, regardless of their schema.

    An unreadable file produces a single row that matches ``is_unreadable_file``.
    """
    reader = (
        create_file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    decoded_df = _decode_files(reader.load(folder, pathGlobFilter=f"*{BATCH_SUFFIX}"))
    return _with_source_columns(decoded_df, col("file"), col("place")).drop(
        "file", "place"
    )


def is_unreadable_file() -> Column:
    return isnull("row_no")


def read_landed_input(spark: SparkSession, path: str) -> DataFrame:
    """Read one batch file, or all batch files under a path. An unreadable file fails the job."""
    files_df = list_batch_files(spark, path)
    if files_df.select("path").isEmpty():
        raise FileNotFoundError(f"no Parquet file at {path}")
    error_message = concat(lit("a landed file cannot be read: "), "source_file")
    return _decode_with_source_columns(files_df).filter(
        assert_true(~is_unreadable_file(), error_message).isNull()
    )


def read_batch_files(files_df: DataFrame) -> DataFrame:
    """Read batch files, skipping any that are unreadable."""
    return _decode_with_source_columns(files_df).filter(~is_unreadable_file())


def load_binary_files(spark: SparkSession, paths: Collection[str]) -> DataFrame:
    # Escape glob characters so that Spark treats each path literally.
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in sorted(paths)
    ]
    return (
        spark.read.format("binaryFile").load(escaped_paths)
        if paths
        else empty_dataframe(spark, _BINARY_FILE_SCHEMA)
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively using Spark, which parallelizes the listing for large trees."""
    if not FileSystem(spark, folder).exists(folder):
        return empty_dataframe(spark, _BINARY_FILE_SCHEMA)
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )


def list_file_keys(spark: SparkSession, folder: str) -> list[str]:
    """Return the relative paths of all files under a folder."""
    # Use inputFiles() because the listing's rows omit empty files, which must be reported as failed.
    uris = list_files(spark, folder).inputFiles()
    prefix = urlsplit(FileSystem(spark, folder).absolute(folder)).path + "/"
    return [unquote(urlsplit(uri).path).removeprefix(prefix) for uri in uris]


def list_batch_files(spark: SparkSession, folder: str) -> DataFrame:
    """List batch files, deduplicated by file name since an interrupted move can leave two copies."""
    files_df = list_files(spark, folder).filter(col("path").endswith(BATCH_SUFFIX))
    paths_df = files_df.groupBy(_file_name()).agg(
        sort_array(collect_list("path")).alias("paths")
    )
    duplicates_df = paths_df.select(posexplode("paths").alias("copy", "path")).filter(
        "copy > 0"
    )
    return KeySet(duplicates_df, "path").remove(files_df)


def _decode_files(files_df: DataFrame) -> DataFrame:
    raw_df = decode_parquet_rows(
        files_df.select(_file_name().alias("name"), "content"), ALL_FIELDS
    )
    return raw_df.withColumns(
        {name: as_number(col(name)) for name in FIELDS_BY_KIND[FieldKind.NUMBER]}
    )


def _decode_with_source_columns(files_df: DataFrame) -> DataFrame:
    decoded_df = _decode_files(files_df).drop("source_file", "row_no")
    return decoded_df.withColumnsRenamed({"file": "source_file", "place": "row_no"})


def _with_source_columns(
    df: DataFrame, file_name: Column, row_index: Column
) -> DataFrame:
    """Fill null ``source_file`` and ``row_no`` values with the file name and row index."""
    return df.withColumns(
        {
            "source_file": coalesce("source_file", file_name),
            "row_no": coalesce("row_no", row_index),
        }
    )


def _file_name() -> Column:
    return substring_index("path", "/", -1)
