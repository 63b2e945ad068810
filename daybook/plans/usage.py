"""Page view and feature click jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import session
from daybook.dates import DEFAULT_DATES, DayRange, ReportDates
from daybook.functions import sketches
from daybook.functions.event_kinds import FEATURE, PAGE, is_kind
from daybook.operators.usage import audience, config, estimates, totals, trends
from daybook.scratch import materialize
from daybook.sinks.output import Output
from daybook.sources.tables import Source, Tables

VIEWS = "views"
CLICKS = "clicks"


def load_usage_inputs(tables: Tables, kind: str | None = None) -> tuple[DataFrame, ...]:
    """Load events, memberships, segments and targets, optionally for a single event kind."""
    events = tables.events(kind) if kind else tables.events()
    targets = (
        tables["dim_target"].filter(is_kind(kind)) if kind else tables["dim_target"]
    )
    return events, tables["segment_members"], tables["dim_segment"], targets


def _load_segment_inputs(tables: Tables) -> tuple[DataFrame, ...]:
    return tables.events(), tables["segment_members"], tables["dim_segment"]


def _scan_events(tables: Tables, kind: str, days: DayRange) -> DataFrame:
    events = config.filter_configured_events(
        tables.events(kind), tables["dim_target"], days
    )
    return events.select(
        F.col("target_id").alias(f"{kind}_id"), "visitor_id", "event_day", "num_events"
    )


def page_event_scan(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return all visitors' events for the configured pages since the usage start date."""
    return _scan_events(Tables(spark, source), PAGE, dates.usage_days)


def feature_event_scan(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return all visitors' events for the configured features since the usage start date."""
    return _scan_events(Tables(spark, source), FEATURE, dates.usage_days)


def event_day_epoch_ms(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily views and clicks by epoch milliseconds, to compare with the usage service."""
    return totals.build_epoch_series(Tables(spark, source).events())


def segment_page_views(
    spark: SparkSession,
    source: Source,
    dates: ReportDates = DEFAULT_DATES,
    output: str | None = None,
) -> DataFrame:
    """Write the day's views table, with one row per segment and page in configured order.

    Views are counted from the usage start date through the run date. A visitor is counted in every
    segment they belong to, and combinations without events are zero-filled.
    """
    view_totals = totals.compute_target_totals(
        *load_usage_inputs(Tables(spark, source), PAGE), dates.usage_days
    )
    views_df = Output(spark, output).replace_day(
        VIEWS, totals.build_views_table(view_totals), dates.report_day
    )
    return views_df.orderBy("segment_pos", "segment", "page_pos", "page")


def feature_group_clicks(
    spark: SparkSession,
    source: Source,
    dates: ReportDates = DEFAULT_DATES,
    output: str | None = None,
) -> DataFrame:
    """Write the day's clicks table, with one row per segment and feature group in configured order.

    Clicks follow the same rules as views. A feature is counted once per occurrence in a group.
    """
    click_totals = totals.compute_target_totals(
        *load_usage_inputs(Tables(spark, source), FEATURE), dates.usage_days
    )
    clicks_df = Output(spark, output).replace_day(
        CLICKS, totals.build_clicks_table(click_totals), dates.report_day
    )
    return clicks_df.orderBy("segment_pos", "segment", "group_pos", "feature_group")


def segment_feature_clicks(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Count clicks per segment and configured feature.

    This shows which feature drives a change in its group's total.
    """
    inputs = load_usage_inputs(Tables(spark, source), FEATURE)
    click_totals = totals.compute_target_id_totals(*inputs, dates.usage_days)
    return click_totals.drop("kind").toDF("segment", "feature_id", "clicks")


def segment_events(
    spark: SparkSession,
    source: Source,
    dates: ReportDates = DEFAULT_DATES,
    output: str | None = None,
) -> DataFrame:
    """Export the events underlying the view and click totals, partitioned by segment.

    Duplicates are preserved so the export reconciles with published totals. Segment names are not
    always path-safe, so the partition value is a sanitized prefix plus a hash of the full name.
    """
    events = totals.explode_events_by_segment(
        *load_usage_inputs(Tables(spark, source)), dates.usage_days
    )
    sanitized_prefix = F.regexp_replace(F.substring("segment", 1, 40), r"\W", "_")
    export_df = events.withColumn(
        "folder", F.concat_ws("-", sanitized_prefix, F.hex(F.xxhash64("segment")))
    )
    return (
        Output(spark, output)
        .replace("segment_events", export_df, ["folder"])
        .drop("folder")
    )


def usage_totals_backfill(
    spark: SparkSession,
    source: Source,
    dates: ReportDates = DEFAULT_DATES,
    output: str | None = None,
) -> DataFrame:
    """Backfill daily and cumulative views and clicks per segment since the usage start date.

    The final cumulative total is the value published in the report.
    """
    history = totals.build_target_history(
        *load_usage_inputs(Tables(spark, source)), dates.usage_days
    )
    return Output(spark, output).replace_range(
        "usage_history", history, "event_day", dates.usage_days
    )


def tracking_coverage(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Find configured IDs without events, unconfigured IDs in use and usage outside all segments.

    A mistyped ID appears in the report as a plausible 0. Here it is a configured ID with no rows.
    """
    return totals.compute_tracking_coverage(
        *load_usage_inputs(Tables(spark, source)), dates.usage_days
    )


def active_visitors_rolling(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Count daily, weekly and monthly active visitors (DAU, WAU, MAU) per segment and day.

    Counts are exact and use trailing 1-, 7- and 30-day windows that include the day itself.
    Stickiness is DAU / MAU.
    """
    days = DayRange(dates.history_start, dates.as_of)
    return trends.count_rolling_active_visitors(
        *_load_segment_inputs(Tables(spark, source)), days
    )


def usage_weekly_movers(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Find each week's top five pages and top five features by week-over-week usage change.

    All IDs are ranked, configured or not, including those active in only one of the two weeks.
    """
    days = DayRange(dates.history_start, dates.as_of)
    return trends.find_top_weekly_changes(Tables(spark, source).events(), days)


def usage_retention_cohorts(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Compute weekly retention for visitor cohorts defined by first active week.

    Weeks start on Monday. Weeks in which a cohort has no active visitors are omitted.
    """
    return trends.compute_weekly_retention(Tables(spark, source).events(), dates.as_of)


def feature_adoption(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Compute the adoption rate and repeat usage per segment and feature group.

    Segment size includes members without events. Repeat usage means activity on at least two
    distinct days.
    """
    inputs = load_usage_inputs(Tables(spark, source), FEATURE)
    return audience.compute_feature_adoption(*inputs, dates.usage_days)


def platform_mix(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Break down each segment's visitors by the combination of configured pages they use.

    Each member is counted once, and those who use no configured page fall under the empty set, so
    a segment's shares sum to 1.
    """
    return audience.compute_platform_mix(
        *load_usage_inputs(Tables(spark, source), PAGE), dates.usage_days
    )


def top_segment_visitors(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return the top ten visitors by usage in each segment.

    A large share suggests that the total is dominated by one shared or automated ID.
    """
    return audience.get_top_visitors(
        *_load_segment_inputs(Tables(spark, source)), dates.usage_days
    )


def segment_overlap(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Compute pairwise segment overlap and the number of views counted in both segments.

    Views are not additive across overlapping segments. This quantifies the double counting that
    summing them would cause.
    """
    tables = Tables(spark, source)
    return audience.compute_segment_overlap(
        tables.events(PAGE), tables["segment_members"], dates.usage_days
    )


def feature_affinity(spark: SparkSession, source: Source) -> DataFrame:
    """Find features that are used together on the same day, to help define feature groups.

    A lift above 1 means that two features co-occur in more visits than expected by chance.
    """
    return audience.compute_feature_affinity(Tables(spark, source).events(FEATURE))


def visitor_reach_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct visitors per segment for each page and feature, by month and overall.

    The standard error is 0.8%, and low-cardinality counts are effectively exact.
    """
    monthly_sketches = estimates.build_monthly_reach_sketches(
        *_load_segment_inputs(Tables(spark, source))
    )
    with session.defaults(spark, sketches.BUILD_SETTINGS):
        return estimates.estimate_reach(materialize(monthly_sketches))


def usage_quantiles_approx(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Estimate the quartiles and upper quantiles of per-visitor usage in each segment.

    Totals cannot distinguish many light users from a few heavy ones. Each estimate is an actual
    member's total, with a rank error of at most 0.1%.
    """
    return estimates.estimate_usage_quantiles(
        *_load_segment_inputs(Tables(spark, source)), dates.usage_days
    )


def heavy_visitors_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Find shared or automated visitor IDs that produce at least 0.2% of an event table's rows.

    These heavy hitters skew every usage total. There are no false negatives, and counts are exact.
    """
    return estimates.find_heavy_hitters(Tables(spark, source).events())
