"""The commands' arguments."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from rideflow.cli import commands
from rideflow.plans.adoption import STORED_TABLES
from rideflow.plans.compaction import TARGET_FILE_BYTES
from rideflow.plans.ingest import EVENTS_PER_FILE
from rideflow.plans.retention import RETENTION
from rideflow.queries import discover_queries
from rideflow.sources.catalog import SESSION_CATALOG
from rideflow.sources.feed import FORMATS


def parse_options(arguments: Sequence[str] | None) -> Namespace:
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command == "run" and options.layer == "bronze" and not options.input:
        parser.error("--input is required for the bronze layer")
    if (
        options.command == "stream"
        and options.job == "feed-health"
        and not options.source
    ):
        parser.error("--source is required for feed-health")
    return options


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rideflow")
    choices = parser.add_subparsers(dest="command", required=True)

    def command(
        action: Callable, *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        added = choices.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for add_group in groups:
            add_group(added)
        return added

    ingest = command(commands.ingest, _folders, _batches)
    ingest.add_argument(
        "--source", required=True, help="folder that feed files appear in"
    )
    ingest.add_argument("--events-per-file", type=int, default=EVENTS_PER_FILE)

    run = command(commands.run, _folders, _inventory, _stages)
    run.add_argument(
        "--layer", choices=("bronze", "silver", "gold", "all"), default="all"
    )
    run.add_argument(
        "--input", help="for the bronze layer: a landed file or a folder of them"
    )

    command(commands.recover, _folders, _inventory, _stages)

    update = command(commands.update, _folders)
    update.add_argument(
        "--steps", type=int, default=1, help="cut a long backlog into so many"
    )

    stream = command(commands.stream, _folders, _batches)
    stream.add_argument("job", choices=commands.STREAM_JOBS)
    stream.add_argument(
        "--source", help="default: the lakehouse's pending folder or bronze table"
    )

    adopt = command(commands.adopt, _folders)
    adopt.add_argument("table", choices=STORED_TABLES)
    origin = adopt.add_mutually_exclusive_group(required=True)
    origin.add_argument("--parquet", help="Parquet file or folder to copy")
    origin.add_argument(
        "--catalog-table", help="table to copy, in any format that Spark can read"
    )

    merge = command(commands.merge, _folders)
    merge.add_argument("table", choices=commands.MERGE_JOBS)
    merge.add_argument(
        "--loaded-since", type=date.fromisoformat, help="default: all of bronze"
    )

    compact = command(commands.compact, _folders)
    compact.add_argument(
        "--layer", choices=("bronze", "silver", "live", "ops"), default="bronze"
    )
    compact.add_argument("--target-mb", type=int, default=TARGET_FILE_BYTES // 2**20)

    archive = command(commands.archive, _folders)
    archive.add_argument(
        "--retention-hours", type=float, default=RETENTION / timedelta(hours=1)
    )

    erase = command(commands.erase, _folders)
    erase.add_argument(
        "--requests", required=True, help="Parquet with a rider_id column"
    )

    backfill = command(commands.backfill, _folders)
    backfill.add_argument("table", choices=commands.EVENT_LOGS_BY_NAME)
    backfill.add_argument("fields", nargs="+", type=_pair, metavar="FIELD=TYPE")

    publish = command(commands.publish, _folders)
    publish.add_argument("--data", required=True, help="dataset folder")

    recall = command(commands.recall, _folders, _output)
    recall.add_argument(
        "--as-of", required=True, type=_instant, help="ISO time; default zone: UTC"
    )

    command(commands.changes, _folders)
    command(commands.withdraw, _folders, _inventory)
    command(commands.replay, _folders)
    command(commands.status, _folders, _inventory)
    command(commands.leftovers, _folders)
    command(commands.sql, _folders).add_argument("statement")
    command(commands.queries)

    query = command(commands.query, _output)
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see: queries"
    )
    query.add_argument(
        "--data", required=True, help="dataset folder, or root of a lakehouse"
    )
    return parser


def _folders(parser: ArgumentParser) -> None:
    parser.add_argument("--root", required=True, help="folder of the lakehouse")
    parser.add_argument("--landing", help="landing store, if not ROOT/landing")
    parser.add_argument("--dead-letters", help="dead letters, if not ROOT/dlq")
    parser.add_argument("--warehouse", help="tables, if not ROOT/warehouse")
    parser.add_argument(
        "--namespace-prefix", default="", help="put before each layer's name"
    )
    parser.add_argument("--catalog", default=SESSION_CATALOG)
    parser.add_argument(
        "--table-format", default="parquet", help="such as orc, iceberg or delta"
    )
    parser.add_argument(
        "--namespace",
        type=_pair,
        action="append",
        default=[],
        metavar="LAYER=NAMESPACE",
    )
    parser.add_argument(
        "--no-create-namespaces", action="store_true", help="fail on absent ones"
    )


def _output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder for the result; default: show a few rows"
    )


def _inventory(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--inventory", help="Parquet listing of a landing store too large to list"
    )


def _batches(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="of feed files"
    )
    parser.add_argument("--files-per-batch", type=int, default=10_000)
    parser.add_argument(
        "--interval",
        type=float,
        help="run a batch every so many seconds; default: drain and end",
    )


def _stages(parser: ArgumentParser) -> None:
    parser.add_argument("--run-id", help="default: a new UUID")
    parser.add_argument(
        "--incremental", action="store_true", help="update instead of rebuilding"
    )
    parser.add_argument(
        "--retry-delay", type=float, default=120, help="seconds before a retry"
    )


def _pair(text: str) -> tuple[str, str]:
    name, value = text.split("=")
    return name, value


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)
