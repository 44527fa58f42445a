"""Command-line interface: ``python -m rideflow <command> --help``."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from rideflow.cli.options import parse_options


def main(argv: Sequence[str] | None = None) -> None:
    options = parse_options(argv)
    logging.basicConfig(level=logging.WARNING)
    logging.getLogger("rideflow").setLevel(logging.INFO)
    options.action(options)
