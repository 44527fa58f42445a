"""Add previously dropped payload fields to silver tables and backfill their historical values."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import replace

from rideflow.operators.joins import KeySet
from rideflow.plans import silver
from rideflow.plans.bronze import BRONZE
from rideflow.plans.copies import deduplicate_events
from rideflow.sources.lake import Lake

# Payload fields the feed sends in addition to the required ones.
OPTIONAL_FIELDS = {
    silver.PAYMENTS: {"transaction_id": "string", "paid_at": "timestamp"},
    silver.SERVICES: {"base_fare": "double", "per_km_rate": "double"},
    silver.FARE_CHANGES: {"effective_from": "timestamp"},
}


def add_fields(
    lake: Lake, event_log: silver.EventLog, fields: Mapping[str, str]
) -> None:
    """Add columns from a name-to-type mapping and backfill them from each event's latest record.

    The value is null if the field is missing or unparseable, or the event is no longer in bronze.
    Existing columns are left unchanged. The table is only updated once all new values are staged,
    and subsequent silver jobs preserve and populate the new columns.
    """
    for name, dtype in fields.items():
        if (
            not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII)
            or dtype not in silver.FIELD_PARSERS
        ):
            supported_types = ", ".join(silver.FIELD_PARSERS)
            raise ValueError(
                f"{name!r} needs a plain name and one of the types {supported_types}"
            )
    table = lake.table(event_log.spec)
    silver_df = table.read()
    extended_log = replace(
        event_log,
        added=tuple(f for f in fields.items() if f[0] not in silver_df.columns),
    )
    if extended_log.added:
        latest_events = deduplicate_events(
            KeySet(silver_df, "event_id").keep(lake.read(BRONZE))
        )
        values_df = silver.shred(latest_events, (), [extended_log]).withColumns(
            extended_log.added_values()
        )
        backfilled_df = silver_df.join(
            values_df.select("event_id", *dict(extended_log.added)), "event_id", "left"
        )
        table.draft(backfilled_df, table.days(), is_upkeep=True).publish()
