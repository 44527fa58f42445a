"""Reports on rejected events, field violations and schema drift."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    parse_json,
    struct,
    when,
    xxhash64,
)

from rideflow.event_schema import (
    ALL_FIELDS,
    COMMON_FIELDS,
    EVENT_TYPES,
    FieldKind,
    get_field_kind,
)
from rideflow.functions.choices import any_of
from rideflow.functions.json_values import is_json_object, json_kind
from rideflow.operators.frames import evaluate_once
from rideflow.operators.joins import lookup_join
from rideflow.operators.payloads import missing, parse_payload_fields, sent
from rideflow.operators.ranking import top_per_key
from rideflow.plans.validation import (
    NO_ERROR,
    is_malformed,
    is_out_of_range,
    validate_landed_rows,
)
from rideflow.sources.landing import landed_date
from rideflow.sources.layouts import with_payload
from rideflow.sources.scratch import checkpoint


def count_daily_reject_reasons(landed_df: DataFrame) -> DataFrame:
    """Return rejected rows, affected files and reject rate per landing date and error reason."""
    file_counts_df = (
        validate_landed_rows(landed_df).groupBy("source_file", "error_reason").count()
    )
    reason_counts_df = checkpoint(
        file_counts_df.groupBy(landed_date().alias("landed_date"), "error_reason").agg(
            F.sum("count").alias("rejected_rows"),
            count("*").alias("files_affected"),
            F.min("source_file").alias("first_file"),
        )
    )
    daily_totals_df = reason_counts_df.groupBy("landed_date").agg(
        F.sum("rejected_rows").alias("landed_rows")
    )
    rejects_df = reason_counts_df.filter(col("error_reason") != NO_ERROR)
    return lookup_join(
        rejects_df, daily_totals_df, ["landed_date"], match_nulls=True
    ).withColumn("reject_share", col("rejected_rows") / col("landed_rows"))


def sample_rejects(
    landed_df: DataFrame, rows_per_reason: int = 20, seed: int = 0
) -> DataFrame:
    """Return a random sample of rejected rows, stratified by error reason, with sampling weights.

    Rows are ranked by a hash of the seed and row key, so the sample is independent of input order.
    """
    key_columns = ("source_file", "row_no")
    invalid_df = validate_landed_rows(landed_df).filter("NOT is_valid")
    rejects_df = checkpoint(invalid_df.select(*key_columns, "error_reason"))
    row_hash = xxhash64(lit(seed), *key_columns)
    sample_df = top_per_key(
        rejects_df, ["error_reason"], [row_hash, *key_columns], rows_per_reason, "draw"
    )
    reason_counts_df = rejects_df.groupBy("error_reason").agg(
        count("*").alias("reason_rows")
    )
    weight = col("reason_rows") / least("reason_rows", lit(rows_per_reason))
    return sample_df.join(reason_counts_df, "error_reason").select(
        *key_columns, "error_reason", "reason_rows", weight.alias("weight")
    )


def count_field_violations(landed_df: DataFrame) -> DataFrame:
    """Count all rule violations per event type and field, not just each event's first failure."""
    violation_counts = array(
        *(_count_violations(field) for field in ALL_FIELDS if field != "event_type")
    )
    return (
        parse_payload_fields(with_payload(landed_df))
        .filter(
            sent("event_type").isin(*(event_type.name for event_type in EVENT_TYPES))
        )
        .groupBy(sent("event_type").alias("event_type"))
        .agg(violation_counts.alias("tallies"))
        .select("event_type", inline("tallies"))
        .filter(_is_in_schema())
    )


def detect_schema_drift(messages_df: DataFrame) -> DataFrame:
    """Profile top-level keys and JSON types per event type, flagging the keys in the schema."""
    raw_message = col("raw_message")
    json_fields = when(
        is_json_object(raw_message),
        parse_json(raw_message).cast("map<string, variant>"),
    )
    return (
        evaluate_once(messages_df, "members", json_fields)
        .withColumn("event_type", col("members")["event_type"].try_cast("string"))
        .select(
            "received_at", "event_type", explode("members").alias("field_name", "value")
        )
        .groupBy("event_type", "field_name", json_kind(col("value")).alias("json_kind"))
        .agg(
            count("*").alias("message_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("in_schema", _is_in_schema())
    )


@cache
def _count_violations(field: str) -> Column:
    """Build an aggregate expression that counts violations of each of the field's rules."""
    kind = get_field_kind(field)
    zero = lit(0).cast("bigint")
    malformed = (
        zero
        if kind is FieldKind.TEXT
        else count_if(~missing(field) & is_malformed(field))
    )
    out_of_range = (
        count_if(is_out_of_range(field)) if kind is FieldKind.NUMBER else zero
    )
    return struct(
        lit(field).alias("field_name"),
        count("*").alias("checked"),
        count_if(missing(field)).alias("missing"),
        malformed.alias("malformed"),
        out_of_range.alias("out_of_range"),
    )


@cache
def _is_in_schema() -> Column:
    """Check whether ``field_name`` is a common field or is required by ``event_type``."""
    field = col("field_name")
    event_type = col("event_type")
    required = (
        event_type.eqNullSafe(t.name) & field.isin(*t.required) for t in EVENT_TYPES
    )
    return any_of([field.isin(*COMMON_FIELDS), *required])
