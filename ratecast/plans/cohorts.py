"""Jobs that compute experiment metrics from raw assignments and trips."""

from __future__ import annotations

import string
from dataclasses import asdict
from functools import partial
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ratecast.functions.counting import estimated_distinct
from ratecast.operators import audit, cohorts, rates, trips
from ratecast.plans.inputs import ExperimentData
from ratecast.settings import CohortSettings
from ratecast.sources.store import StoredTable
from ratecast.sources.tables import read_table

CONTROL_SERIES = "control_daily_rate"


def control_series(data: ExperimentData) -> DataFrame:
    """Return the control group's daily trips per user as a single-item time series, ordered by date."""
    members = data.control_members()
    daily_counts = rates.trips_per_day(data.trips_of(members))
    daily_rates = rates.rate_per_cohort(
        daily_counts, cohorts.cohort_sizes(members), data.cohort
    )
    return daily_rates.selectExpr(
        "ts", "1L AS item_id", "user_count", "trip_per_user"
    ).orderBy("ts")


def control_daily_rate(
    spark: SparkSession,
    source: str,
    *,
    cohort: CohortSettings = CohortSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Compute and write the control group's daily trips per user.

    Each day's distinct trip count for users in active control cohorts is divided by the size of each
    active cohort, so overlapping cohorts produce multiple rows per day. Days without trips are omitted.
    """
    series = control_series(ExperimentData(spark, source, cohort))
    return StoredTable(spark, output_dir, CONTROL_SERIES).replace(series)


def sql_extract(
    spark: SparkSession,
    source: str,
    *,
    cohort: CohortSettings = CohortSettings(),
    sql_file: str | None = None,
    table_name: str = "sql_extract",
    output_dir: str | None = None,
) -> DataFrame:
    """Run a Spark SQL file against the source tables and write the result. Defaults to the control rate query.

    The query references tables as ``{trips}`` and cohort settings as ``:first_day``. Settings are bound
    as query parameters, never interpolated into the SQL text.
    """
    sql_path = (
        Path(sql_file)
        if sql_file
        else resources.files(__package__) / "control_series.sql"
    )
    sql = sql_path.read_text(encoding="utf-8")
    input_tables = {name for _, name, _, _ in string.Formatter().parse(sql) if name}
    result = spark.sql(
        sql,
        args=asdict(cohort),
        **{name: read_table(spark, source, name) for name in input_tables},
    )
    return StoredTable(spark, output_dir, table_name).replace(result)


def approx_control_daily_rate(
    spark: SparkSession, source: str, *, cohort: CohortSettings = CohortSettings()
) -> DataFrame:
    """Estimate the control group's daily rate with distinct-count sketches to avoid shuffling trip IDs.

    Cohort sizes are exact because trip attribution already requires deduplicated members.
    """
    data = ExperimentData(spark, source, cohort)
    members = data.control_members()
    daily_counts = rates.trips_per_day(data.trips_of(members), count=estimated_distinct)
    daily_rates = rates.rate_per_cohort(
        daily_counts, cohorts.cohort_sizes(members), cohort
    )
    return daily_rates.withColumnsRenamed(
        {"user_count": "user_estimate", "trip_count": "trip_estimate"}
    )


def market_daily_rate(
    spark: SparkSession,
    source: str,
    *,
    cohort: CohortSettings = CohortSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Compute and write the control group's daily rate, grouped by the user's home market."""
    data = ExperimentData(spark, source, cohort)
    group_cols = ["market_id"]
    members = data.control_members(group_cols)
    daily_counts = rates.trips_per_group(
        data.trips_of(members), members, cohort, group_cols
    )
    market_rates = rates.rate_per_cohort(
        daily_counts, cohorts.cohort_sizes(members, group_cols), cohort, group_cols
    )
    return StoredTable(spark, output_dir, "market_daily_rate").replace(market_rates)


def arm_daily_rate(
    spark: SparkSession, source: str, *, cohort: CohortSettings = CohortSettings()
) -> DataFrame:
    """Compute daily trips per user in active cohorts, with one row per arm and day even if cohorts overlap."""
    data = ExperimentData(spark, source, cohort)
    members = data.arm_members()
    return rates.rate_per_day(data.trips_of(members), members, cohort, ["treatment"])


def cohort_sizes_by_arm(
    spark: SparkSession, source: str, *, cohort: CohortSettings = CohortSettings()
) -> DataFrame:
    """Count assigned users, eligible users and users with conflicting assignments per date and arm."""
    data = ExperimentData(spark, source, cohort)
    return cohorts.arm_sizes(
        data.table("assignments"), data.table("eligible_users"), cohort
    )


def cohort_day_coverage(
    spark: SparkSession, source: str, *, cohort: CohortSettings = CohortSettings()
) -> DataFrame:
    """Count active control cohorts per day to explain missing and duplicate dates in the daily rate."""
    return cohorts.calendar_coverage(
        ExperimentData(spark, source, cohort).control_members(), cohort
    )


def attributed_trips(
    spark: SparkSession, source: str, *, cohort: CohortSettings = CohortSettings()
) -> DataFrame:
    """List the control cohorts each trip is attributed to, for tracing a daily rate to individual trips."""
    data = ExperimentData(spark, source, cohort)
    return trips.trace_attribution(data.trips_of(data.control_members()))


def cohort_response_curve(
    spark: SparkSession, source: str, *, cohort: CohortSettings = CohortSettings()
) -> DataFrame:
    """Compute each control cohort's trip rate by days since assignment, counting only its own members' trips."""
    data = ExperimentData(spark, source, cohort)
    members = data.control_members()
    return rates.response_curve(data.trips_of(members), members, cohort)


def cohort_calendar_activity(
    spark: SparkSession, source: str, *, cohort: CohortSettings = CohortSettings()
) -> DataFrame:
    """Count daily trips and riders over the full date range for each control cohort and for non-members."""
    data = ExperimentData(spark, source, cohort)
    trips_in_range = data.table("trips").filter(cohort.in_range("trip_date"))
    return rates.calendar_activity(
        trips_in_range, data.table("test_trips"), data.control_members()
    )


def treatment_lift(
    spark: SparkSession, source: str, *, cohort: CohortSettings = CohortSettings()
) -> DataFrame:
    """Compute each treatment's lift in trips per user and rider share over the same day's control cohort."""
    data = ExperimentData(spark, source, cohort)
    members = data.arm_members()
    return rates.lift_over_control(
        rates.arm_outcomes(data.trips_of(members), members), cohort
    )


def daily_trip_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count daily trips and riders, and report how much duplicates and test trips inflate the row count."""
    return trips.daily_counts(
        read_table(spark, source, "trips"), read_table(spark, source, "test_trips")
    )


def hourly_market_series(
    spark: SparkSession, source: str, *, cohort: CohortSettings = CohortSettings()
) -> DataFrame:
    """Build a gap-filled hourly series of trips and riders per market, with the trip count lagged by one week."""
    return trips.hourly_counts(
        read_table(spark, source, "trips"),
        read_table(spark, source, "test_trips"),
        cohort,
    )


def approx_rolling_riders(
    spark: SparkSession,
    source: str,
    *,
    cohort: CohortSettings = CohortSettings(),
    spans: tuple[int, ...] = (7, 28),
    output_dir: str | None = None,
) -> DataFrame:
    """Write daily rider sketches per market and use them to estimate rolling distinct rider counts."""
    sketches = trips.rider_sketches(
        read_table(spark, source, "trips"),
        read_table(spark, source, "test_trips"),
        cohort,
    )
    return trips.estimate_rolling_riders(
        StoredTable(spark, output_dir, "rider_sketches").replace(sketches), spans
    )


def source_quality_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check the raw experiment tables for duplicates, null keys, conflicting records and orphaned IDs."""
    read_source = partial(read_table, spark, source)
    trip_checks = audit.audit_trips(read_source("trips"), read_source("test_trips"))
    assignment_checks = audit.audit_assignments(
        read_source("assignments"), read_source("eligible_users")
    )
    return trip_checks.unionByName(assignment_checks)
