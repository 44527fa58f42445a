"""Read the message feed from files captured by a gateway.

The jobs also accept any other stream with the same four columns, such as a Kafka topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rideflow.sources.file_streams import create_file_stream_reader, read_parquet_stream
from rideflow.sources.schemas import SCHEMAS

FORMATS = ("parquet", "text")


def read_feed_stream(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream messages from Parquet (with capture metadata) or text files (one message per line).

    Text messages have no message or connection ID, and ``received_at`` is the file's mtime.
    """
    if file_format == "parquet":
        return read_parquet_stream(
            spark, path, SCHEMAS["feed_messages"], files_per_batch
        )
    lines_df = create_file_stream_reader(spark, files_per_batch).text(path)
    return lines_df.selectExpr(
        "bigint(NULL) AS message_id",
        "bigint(NULL) AS connection_id",
        "_metadata.file_modification_time AS received_at",
        "value AS raw_message",
    )
