"""Parsing and aggregation of the usage service's request and response log.

A call that was logged twice appears as an exact duplicate row. Response bodies are reduced to an
outcome and a total before deduplication to avoid shuffling them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import json_values as json
from daybook.functions.epoch import epoch_ms_to_date, midnight_epoch_ms, parse_day
from daybook.functions.event_kinds import FEATURE, KINDS, PAGE, is_kind
from daybook.functions.expressions import (
    let,
    zero_if_null,
    all_not_null,
    make_struct,
    explode_structs,
    total,
)
from daybook.operators.joins import (
    cross_join_config,
    join_config,
    join_lookup,
    semi_join,
    union_by_name,
)
from daybook.operators.usage.config import with_labels
from daybook.scratch import materialize_with_stats

OK = "ok"
_SERIES_KEYS = ("kind", "segment_id", "target_id")


def _parse_response_body() -> Column:
    """Parse a response body into a struct with its ``total``, or the parse error in ``flaw``."""
    field = F.when(is_kind(PAGE), "views").when(is_kind(FEATURE), "clicks")

    def build_error(reason: str) -> Column:
        return make_struct(flaw=reason, total=F.lit(None).cast("long"))

    def parse_total(value: Column) -> Column:
        has_wrong_type = value.isNotNull() & json.as_long(value).isNull()
        parsed = make_struct(
            flaw=F.lit(None).cast("string"), total=zero_if_null(json.as_long(value))
        )
        return F.when(
            has_wrong_type, build_error("the total is not a whole number")
        ).otherwise(parsed)

    def parse_first_result(result: Column) -> Column:
        parsed = let(json.lookup(json.as_pairs(result), field), parse_total)
        return F.when(
            ~json.is_object(result), build_error("the result is no object")
        ).otherwise(parsed)

    def parse_results(results: Column) -> Column:
        parsed = let(json.first_element(results), parse_first_result)
        return F.when(
            ~json.is_array(results), build_error("results is no array")
        ).otherwise(parsed)

    def parse_body(body: Column) -> Column:
        parsed = let(json.lookup(body, "results"), parse_results)
        return F.when(body.isNotNull(), parsed).otherwise(
            build_error("the body is no JSON object")
        )

    parsed = parse_body(F.col("members"))
    return F.when(field.isNull(), build_error("the kind is unknown")).otherwise(parsed)


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add ``outcome``, ``total`` and ``cause``. The total is 0 for an empty result, null on failure."""
    status = F.col("http_status")
    http_error = F.when(status.isNull(), "the call timed out").when(
        status >= 400, F.concat(F.lit("HTTP status "), status.cast("string"))
    )
    outcome = (
        F.when(http_error.isNotNull(), "http_error")
        .when(F.isnotnull("flaw"), "malformed")
        .otherwise(OK)
    )
    parsed = json.with_json_members(responses, "body").select(
        "*", explode_structs(_parse_response_body())
    )
    return parsed.select(
        *responses.drop("body").columns,
        outcome.alias("outcome"),
        F.when(outcome == OK, F.col("total")).alias("total"),
        F.coalesce(http_error, "flaw").alias("cause"),
    )


def extract_response_totals(responses: DataFrame) -> DataFrame:
    """Return deduplicated ``(request_id, outcome, total, cause)`` rows for all requests."""
    return (
        with_outcome(responses)
        .select("request_id", "outcome", "total", "cause")
        .distinct()
    )


def aggregate_run_totals(
    responses: DataFrame, segments: DataFrame, targets: DataFrame
) -> DataFrame:
    """Aggregate totals by run, segment and target. A total is null if a call is missing or failed.

    A retry supersedes earlier attempts. A sum that overflows 64 bits is also null.
    ``run_complete`` indicates whether all of the run's totals are non-null.
    """
    last_attempts = (
        with_outcome(responses.filter(all_not_null("run_id")))
        .groupBy("run_id", *_SERIES_KEYS)
        .agg(F.max_by("total", "request_id").alias("total"))
    )
    labeled_totals = with_labels(
        join_config(last_attempts, segments, "segment_id"), targets
    )
    runs = responses.select("run_id").dropna().distinct()
    expected_calls = cross_join_config(
        cross_join_config(runs, segments.select("segment")),
        targets.select("kind", "label", F.size("target_ids").alias("calls_needed")),
    )
    all_calls_succeeded = F.count("total") == F.max("calls_needed")
    exact_sum = zero_if_null(F.sum(F.col("total").cast("decimal(28,0)")))
    return (
        union_by_name(labeled_totals, expected_calls)
        .groupBy("run_id", "segment", "kind", "label")
        .agg(F.when(all_calls_succeeded, exact_sum.try_cast("long")).alias("total"))
        .withColumn(
            "run_complete",
            F.every(F.isnotnull("total")).over(Window.partitionBy("run_id")),
        )
    )


def split_complete_runs(run_totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the complete runs from ``aggregate_run_totals`` into a views table and a clicks table."""

    def build_table(kind: str, label_column: str, metric_column: str) -> DataFrame:
        df = run_totals.filter(F.col("run_complete") & is_kind(kind)).drop(
            "kind", "run_complete"
        )
        return df.withColumnsRenamed({"label": label_column, "total": metric_column})

    return build_table(PAGE, "page", "views"), build_table(
        FEATURE, "feature_group", "clicks"
    )


def find_incomplete_runs(run_totals: DataFrame) -> DataFrame:
    """Return ``(run_id, cause)`` for the runs from ``aggregate_run_totals`` with a null total."""
    cause = F.format_string(
        "%d of its totals lack a successful call or overflow", F.count("*")
    )
    return (
        run_totals.filter(F.isnull("total")).groupBy("run_id").agg(cause.alias("cause"))
    )


def _with_date_range(responses: DataFrame) -> DataFrame:
    return responses.withColumns(
        {
            "first_day": parse_day(F.col("start_date")),
            "last_day": epoch_ms_to_date(F.col("last_ms")),
        }
    )


def parse_request_ranges(responses: DataFrame) -> DataFrame:
    """Return each request's start in epoch milliseconds, last day and day count; null if invalid."""
    days = F.datediff("last_day", "first_day") + 1
    return (
        _with_date_range(responses)
        .select(
            "request_id",
            midnight_epoch_ms(F.col("first_day")).alias("first_ms"),
            "last_day",
            F.when(days < 0, 0).otherwise(days).alias("range_days"),
        )
        .distinct()
    )


def compute_request_totals(
    responses: DataFrame, events: DataFrame, segment_members: DataFrame
) -> DataFrame:
    """Compute ``(request_id, total)`` from the event tables. Invalid requests get a null total.

    A range join would expand each request into one row per day. Instead, each total is computed
    as the difference between the running totals at the two boundaries of its date range.
    """
    query_keys = [*_SERIES_KEYS, "first_day", "last_day"]
    daily_keys = [*_SERIES_KEYS, "event_day"]
    requests = _with_date_range(responses).select("request_id", *query_keys)
    queries = materialize_with_stats(
        requests.select(*query_keys)
        .dropna()
        .filter(F.col("kind").isin(*KINDS))
        .distinct()
    )
    day_before_start = F.date_sub("first_day", 1)
    boundaries = queries.select(
        "*",
        explode_structs(
            make_struct(event_day=F.greatest("last_day", day_before_start), sign=1),
            make_struct(event_day=day_before_start, sign=-1),
        ),
    )

    requested_events = semi_join(events, queries.select("kind", "target_id").distinct())
    requested_members = semi_join(
        segment_members, queries.select("segment_id").distinct()
    )
    min_day = queries.agg(F.min("first_day")).scalar()
    max_day = queries.agg(F.max("last_day")).scalar()
    daily_counts = (
        requested_events.filter(F.col("event_day").between(min_day, max_day))
        .groupBy("visitor_id", "kind", "target_id", "event_day")
        .agg(F.sum("num_events").alias("events"))
        .join(requested_members.distinct(), "visitor_id")
    )
    cumulative_sum = F.sum("events").over(
        Window.partitionBy(*_SERIES_KEYS).orderBy("event_day")
    )
    running_totals = materialize_with_stats(
        union_by_name(daily_counts, boundaries)
        .groupBy(*daily_keys)
        .agg(total("events").alias("events"))
        .select(*daily_keys, cumulative_sum.alias("running_total"))
    )
    query_totals = materialize_with_stats(
        join_lookup(boundaries, running_totals, daily_keys)
        .groupBy(*query_keys)
        .agg(F.sum(F.col("sign") * F.col("running_total")).alias("total"))
    )
    return (
        join_lookup(requests, query_totals, query_keys, "left")
        .select("request_id", "total")
        .distinct()
    )
