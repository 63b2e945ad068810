"""Schema definitions and validation for the input tables."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

# A snapshot's headline counters, in publication order.
SNAPSHOT_COUNTERS = (
    "total",
    "trials",
    "campaign_trials",
    "revenue30_trials",
    "active_subscriptions",
    "past_due_subscriptions",
    "yearly_subscriptions",
    "cancelled_subscriptions",
    "cancel_after_trial",
    "cancel_during_trial",
    "ios_first_time_downloads",
    "ios_total_downloads",
    "google_play_active_installs",
)

# All timestamps and dates are in UTC. ``loaded_at`` is the row's ingestion time.
SCHEMAS = {
    "stats_daily": {
        "snapshot_day": "date",
        **dict.fromkeys(SNAPSHOT_COUNTERS, "bigint"),
    },
    "signup_churn": {
        "email": "string",
        "status": "string",
        "status_date": "date",
        "loaded_at": "timestamp_ntz",
    },
    "trial_signups": {
        "coupon_code": "string",
        "signup_date": "timestamp_ntz",
        "email": "string",
        "visitor_id": "bigint",
        "loaded_at": "timestamp_ntz",
    },
    "coupon_activity": {
        "coupon_code": "string",
        "email": "string",
        "used_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    "coupon_rates": {
        "coupon_code": "string",
        "total_trials": "bigint",
        "total_conversions": "bigint",
        "percent_converted": "decimal(5,2)",
    },
    "page_events": {
        "visitor_id": "bigint",
        "page_id": "string",
        "event_day": "date",
        "num_events": "bigint",
        "loaded_at": "timestamp_ntz",
    },
    "feature_events": {
        "visitor_id": "bigint",
        "feature_id": "string",
        "event_day": "date",
        "num_events": "bigint",
        "loaded_at": "timestamp_ntz",
    },
    "segment_members": {"segment_id": "string", "visitor_id": "bigint"},
    "dim_segment": {"segment": "string", "segment_id": "string", "segment_pos": "int"},
    "dim_target": {
        "label": "string",
        "kind": "string",
        "target_ids": "array<string>",
        "label_pos": "int",
    },
    "payloads": {
        "payload_id": "bigint",
        "sender_id": "bigint",
        "report_day": "date",
        "sent_at": "timestamp_ntz",
        "payload": "string",
    },
    "responses": {
        "request_id": "bigint",
        "run_id": "bigint",
        "kind": "string",
        "segment_id": "string",
        "target_id": "string",
        "start_date": "string",
        "last_ms": "string",
        "http_status": "int",
        "body": "string",
    },
}

WAREHOUSE_TABLES = (
    "stats_daily",
    "signup_churn",
    "coupon_activity",
    "coupon_rates",
    "trial_signups",
)
USAGE_TABLES = (
    "page_events",
    "feature_events",
    "segment_members",
    "dim_segment",
    "dim_target",
)

# For each declared type, a regex matching the compatible source types.
_INTEGRAL_TYPE_PATTERN = r"tinyint|smallint|int|bigint|decimal\(\d+,0\)"
_DATETIME_TYPE_PATTERN = r"date|timestamp|timestamp_ntz"
_COMPATIBLE_TYPE_PATTERNS = {
    "int": _INTEGRAL_TYPE_PATTERN,
    "bigint": _INTEGRAL_TYPE_PATTERN,
    "decimal(5,2)": rf"{_INTEGRAL_TYPE_PATTERN}|decimal\(\d+,\d+\)|float|double",
    "date": _DATETIME_TYPE_PATTERN,
    "timestamp_ntz": _DATETIME_TYPE_PATTERN,
    "string": r"string|(var)?char\(\d+\)",
    "array<string>": r"array<string>",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def get_ddl(table: str) -> str:
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())


def conform_to_schema(
    df: DataFrame, table: str, schema: Mapping[str, str] | None = None
) -> DataFrame:
    """Validate and cast a DataFrame to the table's declared schema, dropping extra columns.

    Args:
        schema: column names and types to use instead of the declared schema.

    Raises:
        SchemaError: if any columns are missing or incompatible. The message lists all of them.
    """
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    errors, cast_exprs = [], []
    for column, expected_type in (SCHEMAS[table] if schema is None else schema).items():
        actual_type = actual_types.get(column.lower())
        if actual_type is None:
            errors.append(f"{table}.{column} is missing")
        elif not is_compatible_type(actual_type, expected_type):
            errors.append(f"{table}.{column} is {actual_type}, not {expected_type}")
        quoted_col = "`" + column.replace("`", "``") + "`"
        cast_exprs.append(
            f"CAST({_to_utc_expr(quoted_col, actual_type)} AS {expected_type}) AS {quoted_col}"
        )
    if errors:
        raise SchemaError("; ".join(errors))
    return df.selectExpr(*cast_exprs)


def is_compatible_type(actual_type: str, expected_type: str) -> bool:
    return (
        re.fullmatch(_COMPATIBLE_TYPE_PATTERNS[expected_type], actual_type) is not None
    )


def _to_utc_expr(column: str, dtype: str) -> str:
    """Build SQL that converts a ``timestamp`` to a UTC ``timestamp_ntz`` in any session time zone.

    Columns of other types are returned unchanged.
    """
    if dtype != "timestamp":
        return column
    return (
        f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01')"
    )
