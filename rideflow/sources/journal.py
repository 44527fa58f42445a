"""Durable commit log that lets jobs resume after an interruption at any point."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from rideflow.sources.files import FileSystem


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits first. Nothing was changed; retry the job."""


@dataclass(frozen=True)
class Batch:
    """Idempotency key for a write. Tables and directories apply each batch at most once."""

    writer: str
    number: int


class Journal:
    """An append-only log of numbered JSON files, where ``last`` is the current state.

    As in the Structured Streaming commit log, records are written atomically and are immutable.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._files = FileSystem(spark, folder)
        self._folder = folder
        self.length = self._count_records()
        self.last = self._read(self.length) if self.length else None

    def newest_first(self) -> Iterator[dict]:
        return map(self._read, range(self.length, 0, -1))

    def append(self, record: dict) -> None:
        try:
            self._files.create_text(self._file(self.length + 1), json.dumps(record))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another job has written to {self._folder}"
            ) from error
        self.length, self.last = self.length + 1, record

    def _file(self, sequence_number: int) -> str:
        return f"{self._folder}/{sequence_number}.json"

    def _read(self, sequence_number: int) -> dict:
        return json.loads(self._files.read_text(self._file(sequence_number)))

    def _count_records(self) -> int:
        """Count records by exponential search, which relies on contiguous sequence numbers."""
        count, stride = 0, 1
        while stride:
            if self._files.exists(self._file(count + stride)):
                count, stride = count + stride, stride * 2
            else:
                stride //= 2
        return count
