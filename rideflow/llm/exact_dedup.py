"""Exact deduplication: assign each text an owner id by comparing its bytes in Patricia tries.

Each scan task pre-aggregates its duplicates into one record per text, called a claim, so even a
text that makes up a third of the corpus is shuffled only about once per task. Claims are
partitioned by length and content hash, then resolved in a second trie. The hash is used only for
partitioning, never for equality.

A trie that exceeds its memory budget spills whole subtrees. During the scan, they are emitted as
claims early. During resolution, they are written to a table in the shared directory, along with
all later claims under their prefixes, and repartitioned more finely for another round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    length,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rideflow.functions.numbers import total
from rideflow.llm.corpus import Batches, map_slices
from rideflow.llm.patricia import PatriciaTrie, Terminal, encode_key
from rideflow.operators.frames import union_all
from rideflow.sources.scratch import stored

# Three record kinds share one schema. A member maps a row's id to its claim. An open claim holds
# the text with its partial minimum id and count; a settled claim holds the corpus-wide values.
_MEMBER, _OPEN, _SETTLED = range(3)
_RECORD_SCHEMA = pa.schema(
    {
        "kind": pa.int8(),
        "claim": pa.int64(),
        "id": pa.int64(),
        "copies": pa.int64(),
        "digest": pa.binary(),
        "text": pa.binary(),
    }
)
_BATCH_BYTES = 2**22
_RECORD_BYTES = 200


def sha256(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()


def find_exact_duplicates(
    documents: DataFrame,
    *,
    fold_case: bool = False,
    keep_largest: bool = False,
    trie_bytes: int = 2**26,
    digest: Callable[[bytes], bytes] = sha256,
) -> DataFrame:
    """Return each row's ``doc_id`` with its text's ``owner_id``, ``group_size`` and ``digest``.

    The owner is the smallest id among identical texts, or the largest with ``keep_largest``.
    ``fold_case`` ignores ASCII case. Each task's trie is limited to about ``trie_bytes``, unless a
    single text is larger.

    Null text is treated as empty. Duplicate rows are each counted and returned. Rows with a null
    id are counted but never chosen as owner; a text with only such rows has a null owner.
    """

    def apply_id_order(column: Column) -> Column:
        return bitwise_not(column) if keep_largest else column

    rows = documents.select(
        apply_id_order(col("doc_id").cast("long")).alias("id"),
        coalesce(col("text"), lit("")).cast("binary").alias("text"),
    )
    # Sort so that a retried task emits the same claims.
    records = _map_partitions(
        rows.sortWithinPartitions("id", "text"),
        partial(_emit_claims, fold_case=fold_case, digest=digest, budget=trie_bytes),
    )
    resolve = partial(_resolve_claims, digest=digest, budget=trie_bytes)
    rounds = [stored(_map_partitions(records.repartition(_partition_key(0)), resolve))]
    while (
        spilled_bytes := _filter_by_kind(rounds[-1], _OPEN)
        .agg(total(length("text") + 1))
        .first()[0]
    ):
        num_partitions = 2 * spilled_bytes // trie_bytes + 1
        records = _filter_by_kind(rounds[-1], _OPEN).repartition(
            num_partitions, _partition_key(len(rounds))
        )
        rounds.append(stored(_map_partitions(records, resolve)))

    members = _filter_by_kind(rounds[0], _MEMBER).select(
        "claim", apply_id_order(col("id")).alias("doc_id")
    )
    return members.join(_filter_by_kind(union_all(rounds), _SETTLED), "claim").select(
        "doc_id",
        apply_id_order(col("id")).alias("owner_id"),
        col("copies").alias("group_size"),
        "digest",
    )


def _filter_by_kind(records: DataFrame, kind: int) -> DataFrame:
    return records.where(col("kind") == kind)


def _partition_key(salt: int) -> Column:
    """Return a key that co-locates claims for the same text and spreads pass-through members."""
    content_hash = xxhash64(lit(salt), length("text"), "digest")
    return when(col("kind") == _OPEN, content_hash).otherwise(xxhash64("claim", "id"))


def _emit_claims(
    rows: Iterable[dict],
    *,
    fold_case: bool,
    digest: Callable[[bytes], bytes],
    budget: int,
) -> Iterator[dict]:
    claim_ids = count(TaskContext.get().partitionId() << 33)

    def to_records(terminals: Iterable[Terminal]) -> Iterator[dict]:
        for terminal, claim in zip(terminals, claim_ids):
            yield _summarize_terminal(terminal, digest) | dict(
                kind=_OPEN, claim=claim, text=terminal.content
            )
            yield from (
                dict(kind=_MEMBER, claim=claim, id=member)
                for member in terminal.members
            )

    trie = PatriciaTrie()
    for row in rows:
        text = row["text"].lower() if fold_case else row["text"]
        trie.insert(encode_key(text), row["id"], 1, member=row["id"])
        for _, terminals in trie.spill(budget):
            yield from to_records(terminals)
    yield from to_records(trie.terminals())


def _resolve_claims(
    records: Iterable[dict], *, digest: Callable[[bytes], bytes], budget: int
) -> Iterator[dict]:
    trie, spilled_prefixes = PatriciaTrie(), ()
    for record in records:
        key = encode_key(record["text"]) if record["kind"] == _OPEN else None
        if key is None or key.startswith(spilled_prefixes):
            yield record
            continue
        trie.insert(
            key,
            record["id"],
            record["copies"],
            member=(record["claim"], record["copies"]),
        )
        for prefix, terminals in trie.spill(budget):
            spilled_prefixes += (prefix,)
            for terminal in terminals:
                spilled = _summarize_terminal(terminal, digest) | dict(
                    kind=_OPEN, text=terminal.content
                )
                yield from (
                    spilled | dict(claim=claim, copies=n)
                    for claim, n in terminal.members
                )
    for terminal in trie.terminals():
        resolved = _summarize_terminal(terminal, digest) | dict(kind=_SETTLED)
        yield from (resolved | dict(claim=claim) for claim, _ in terminal.members)


def _summarize_terminal(terminal: Terminal, digest: Callable[[bytes], bytes]) -> dict:
    return dict(
        id=terminal.smallest, copies=terminal.copies, digest=digest(terminal.content)
    )


def _map_partitions(
    rows: DataFrame, func: Callable[[Iterable[dict]], Iterator[dict]]
) -> DataFrame:
    """Apply ``func`` to each partition, buffering only a few megabytes of input and output."""

    def process_batches(batches: Batches) -> Batches:
        buffer, buffer_bytes = [], 0
        for record in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(record)
            buffer_bytes += _RECORD_BYTES + len(record.get("text") or b"")
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    return map_slices(rows, process_batches, from_arrow_schema(_RECORD_SCHEMA))
