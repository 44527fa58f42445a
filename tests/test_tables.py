"""Tests for publishing, idempotency and catalog registration of warehouse tables."""

from datetime import date
from unittest import mock

import pytest

from rideflow import CatalogSettings, Lake
from rideflow.operators.joins import KeySet
from rideflow.plans.compaction import compact
from rideflow.sources.catalog import NamespaceNotFound, catalog_table
from rideflow.sources.journal import Batch, ConcurrentWriteError
from rideflow.sources.tables import Table, TableNotFound, TableSpec
from rideflow.sources.upserts import upsert
from tests.support import (
    list_data_files,
    make_df,
    to_local_path,
    stopped_at,
    stopped_inside,
    collect_sorted_values,
)

SILVER_SPEC = TableSpec("silver", "things", "day")
BRONZE_SPEC = TableSpec("bronze", "things", "day")


@pytest.fixture
def things(spark):
    def build_df(**day_by_key: int | None):
        rows = [
            {"key": key, "day": day and date(2025, 3, day)}
            for key, day in day_by_key.items()
        ]
        return make_df(spark, "key string, day date", rows)

    return build_df


def content(lake, spec) -> dict:
    """Return the day of month per key, asserting that table, path and catalog reads match."""
    table = lake.table(spec)
    rows = collect_sorted_values(table.read(), "key", "day")
    path_df = lake.spark.read.load(
        table.path, lake.catalog.table_format, "key string, day date"
    )
    assert rows == collect_sorted_values(path_df, "key", "day")
    assert rows == collect_sorted_values(lake.spark.table(table.name), "key", "day")
    assert len(rows) == len(dict(rows))
    return {key: day and day.day for key, day in rows}


def test_reading_missing_table_raises_with_table_name(lake):
    with pytest.raises(TableNotFound, match="silver.things"):
        lake.read(SILVER_SPEC)


def test_empty_write_creates_no_table_or_files(lake, things):
    lake.table(BRONZE_SPEC).append(things())
    lake.table(SILVER_SPEC).replace(things())
    assert not lake.has(BRONZE_SPEC) and not lake.has(SILVER_SPEC)
    assert not [path for path in to_local_path(lake.root).rglob("*") if path.is_file()]


def test_replace_respects_keep_if_empty(lake, things):
    lake.table(SILVER_SPEC).replace(things(a=1, b=None))
    lake.table(SILVER_SPEC).replace(things())
    assert content(lake, SILVER_SPEC) == {"a": 1, "b": None}
    lake.table(SILVER_SPEC).replace(things(c=None, d=2))
    assert content(lake, SILVER_SPEC) == {"c": None, "d": 2}
    lake.table(SILVER_SPEC).replace(things(), keep_if_empty=False)
    assert content(lake, SILVER_SPEC) == {}


def test_failed_or_interrupted_write_leaves_table_unchanged(lake, things):
    lake.table(SILVER_SPEC).replace(things(a=1))
    failing_key_expr = "if(key = 'c', raise_error('no disk'), key) AS key"
    failing_df = things(b=1, c=2).selectExpr(failing_key_expr, "day")
    with pytest.raises(Exception, match="no disk"):
        lake.table(SILVER_SPEC).replace(failing_df)
    with stopped_at("silver/things"):
        lake.table(SILVER_SPEC).replace(things(b=1))
    assert content(lake, SILVER_SPEC) == {"a": 1}


def test_new_table_is_written_without_staging(lake, things):
    with mock.patch.object(Table, "draft") as mock_draft:
        lake.table(SILVER_SPEC).replace(things(a=1, b=None))
        lake.table(BRONZE_SPEC).create(things(c=2))
    mock_draft.assert_not_called()
    assert (content(lake, SILVER_SPEC), content(lake, BRONZE_SPEC)) == (
        {"a": 1, "b": None},
        {"c": 2},
    )


@pytest.mark.parametrize("write", [Table.append, Table.replace, Table.create])
def test_orphan_files_from_interrupted_first_write_are_discarded(lake, things, write):
    with stopped_at("silver/things"):
        lake.table(SILVER_SPEC).replace(things(a=1, b=2, c=None))
    assert not lake.has(SILVER_SPEC)
    write(lake.table(SILVER_SPEC), things(a=1, d=3))
    assert content(lake, SILVER_SPEC) == {"a": 1, "d": 3}


def test_first_append_preserves_externally_written_files(lake, things):
    things(theirs=1).write.partitionBy("day").parquet(lake.table(BRONZE_SPEC).path)
    lake.table(BRONZE_SPEC).append(things(ours=1))
    assert content(lake, BRONZE_SPEC) == {"theirs": 1, "ours": 1}


def test_invalid_cast_fails_before_write(lake, things):
    lake.table(BRONZE_SPEC).append(things(a=1))
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        lake.table(BRONZE_SPEC).append(
            things(b=1).selectExpr("key", "'no date' AS day")
        )
    assert content(lake, BRONZE_SPEC) == {"a": 1}


def test_append_is_idempotent_per_stream_and_batch_id(lake, things):
    for batch_id, key in [(0, "a"), (1, "b"), (1, "again"), (0, "stale")]:
        lake.table(BRONZE_SPEC).append(things(**{key: 1}), Batch("stream", batch_id))
    lake.table(BRONZE_SPEC).append(things(c=1), Batch("other stream", 0))
    assert content(lake, BRONZE_SPEC) == {"a": 1, "b": 1, "c": 1}


def test_upsert_rewrites_only_affected_partitions(lake, things):
    table = lake.table(BRONZE_SPEC)
    table.replace(things(stays=1, moves=2, leaves=3, neighbour=3, undated=None))
    unaffected_file = list_data_files(table)[0]
    upsert(
        table,
        things(moves=4, new=None),
        KeySet(things(moves=1, new=1, leaves=1), "key"),
    )
    expected = {"stays": 1, "moves": 4, "neighbour": 3, "undated": None, "new": None}
    assert content(lake, BRONZE_SPEC) == expected
    assert list(unaffected_file.parent.glob("part-*")) == [unaffected_file]
    assert "2025-03-02" not in table.days()


def test_upsert_matches_null_keys(lake, things):
    for day in (1, 2):
        updates_df = things(a=day).selectExpr("string(NULL) AS key", "day")
        upsert(lake.table(BRONZE_SPEC), updates_df, KeySet(updates_df, "key"))
    assert content(lake, BRONZE_SPEC) == {None: 2}


def test_replace_deletes_old_and_staged_files(lake, things):
    table = lake.table(SILVER_SPEC)
    table.replace(things(a=1, b=2))
    table.replace(things(c=1))
    assert list(to_local_path(lake.root).rglob("part-*")) == list_data_files(table)
    assert len(list_data_files(table)) == 1


@pytest.mark.parametrize("rows_written", [0, 1, 3])
def test_interrupted_append_recovers_without_duplicates(lake, things, rows_written):
    lake.table(BRONZE_SPEC).append(things(a=1))
    with stopped_inside("things", "append", rows_written):
        lake.table(BRONZE_SPEC).append(things(b=1, c=1, d=2), Batch("stream", 0))
    lake.table(BRONZE_SPEC).append(things(b=1, c=1, d=2), Batch("stream", 0))
    assert content(lake, BRONZE_SPEC) == {"a": 1, "b": 1, "c": 1, "d": 2}
    assert len(lake.table(BRONZE_SPEC).leftovers()) == 1


def test_interrupted_overwrite_recovers_without_data_loss(lake, things):
    lake.table(BRONZE_SPEC).replace(things(a=1, b=1, c=1, gone=2, apart=3))
    with stopped_inside("things", "overwrite", 1):
        upsert(lake.table(BRONZE_SPEC), things(), KeySet(things(c=1, gone=2), "key"))
    assert collect_sorted_values(lake.read(BRONZE_SPEC), "key") == ["a", "apart", "b"]
    assert content(lake, BRONZE_SPEC) == {"a": 1, "b": 1, "apart": 3}


def test_stale_writer_raises_concurrent_write_error(lake, things):
    stale_writer = lake.table(SILVER_SPEC)
    first_writer = lake.table(SILVER_SPEC)
    first_writer.replace(things(a=1))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.replace(things(b=1))
    assert content(lake, SILVER_SPEC) == {"a": 1}


def test_register_tables_restores_catalog_from_warehouse(lake, things):
    lake.table(SILVER_SPEC).replace(things(a=1))
    lake.table(BRONZE_SPEC).append(things(b=2))
    for table in lake.tables():
        lake.spark.sql(f"DROP TABLE {table.name}")
    lake.register_tables()
    assert (content(lake, SILVER_SPEC), content(lake, BRONZE_SPEC)) == (
        {"a": 1},
        {"b": 2},
    )


def test_same_named_table_from_another_lake_can_be_read_but_not_replaced(
    lake, things, tmp_path
):
    lake.table(SILVER_SPEC).replace(things(a=1))
    other_lake = Lake(
        lake.spark, str(tmp_path / "other"), namespace_prefix=lake.namespace_prefix
    )
    assert collect_sorted_values(other_lake.read(SILVER_SPEC), "key") == ["a"]
    with pytest.raises(ValueError, match="already has a table"):
        other_lake.table(SILVER_SPEC).replace(things(b=1))
    assert content(lake, SILVER_SPEC) == {"a": 1}


def test_root_path_supports_spaces_and_quotes(spark, things, tmp_path):
    lake = Lake(spark, str(tmp_path / "the team's lake"), namespace_prefix="spaced_")
    for day in (1, 1, 2):
        lake.table(SILVER_SPEC).replace(things(a=day))
    assert content(lake, SILVER_SPEC) == {"a": 2}


def test_compaction_includes_null_partition(lake, things):
    for key in "ab":
        lake.table(BRONZE_SPEC).append(things(**{key: None}))
    compact(lake.table(BRONZE_SPEC))
    assert len(lake.read(BRONZE_SPEC).inputFiles()) == 1
    assert content(lake, BRONZE_SPEC) == {"a": None, "b": None}


def test_insert_only_upsert_appends_without_rewriting_existing_files(lake, things):
    table = lake.table(BRONZE_SPEC)
    large_partition_df = things(**{f"key{n}": 1 for n in range(2000)})
    table.draft(large_partition_df).publish(arrange=lambda df: df.repartition(120))
    table.append(things(a=2))
    files_before = list_data_files(table)
    upsert(table, things(b=2), KeySet(things(b=2), "key"))
    assert len(files_before) > 100
    assert len(set(list_data_files(table)) ^ set(files_before)) == 1


def test_table_format_and_namespaces_are_configurable(spark, things, tmp_path):
    settings = CatalogSettings(table_format="orc", namespaces={"silver": "cleaned"})
    lake = Lake(spark, str(tmp_path), catalog=settings)
    lake.table(SILVER_SPEC).replace(things(a=1))
    (table,) = lake.tables()
    assert (table.name, table.spec.layer) == ("spark_catalog.cleaned.things", "silver")
    assert list(tmp_path.glob("warehouse/cleaned/things/day=2025-03-01/*.orc"))
    assert content(lake, SILVER_SPEC) == {"a": 1}


def test_missing_namespace_raises_when_creation_is_disabled(spark, things, tmp_path):
    settings = CatalogSettings(
        namespaces={"silver": "governed"}, create_namespaces=False
    )
    lake = Lake(spark, str(tmp_path), catalog=settings)
    with pytest.raises(NamespaceNotFound, match="spark_catalog.governed"):
        lake.table(SILVER_SPEC).replace(things(a=1))
    spark.sql("CREATE NAMESPACE governed")
    lake.table(SILVER_SPEC).replace(things(b=1))
    assert content(lake, SILVER_SPEC) == {"b": 1}


def test_transactional_format_writes_each_change_in_one_commit(spark, lake, things):
    lake.table(SILVER_SPEC).replace(things(a=1))
    table = lake.table(SILVER_SPEC)
    df = things(a=1, b=2, c=None)
    iceberg_table = catalog_table(
        spark, CatalogSettings("other", "iceberg"), table.name, table.path, "day"
    )
    with mock.patch.object(type(df), "writeTo") as mock_write_to:
        iceberg_table.append(df)
        iceberg_table.overwrite(df, {"2025-03-01"}, {None})
    mock_write_to.assert_called_with(table.name)
    mock_write_to().append.assert_called_once()
    (condition,) = mock_write_to().overwrite.call_args.args
    assert collect_sorted_values(df.filter(condition), "key") == ["a", "c"]


def test_unpartitioned_table_supports_schema_evolution(lake, things):
    spec = TableSpec("silver", "flat", None)
    lake.table(spec).replace(things(a=1))
    lake.table(spec).replace(things(b=2))
    lake.table(spec).append(things(c=3).selectExpr("*", "7 AS extra"))
    assert collect_sorted_values(lake.read(spec), "key", "extra") == [
        ("b", None),
        ("c", 7),
    ]
