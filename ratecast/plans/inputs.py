"""Input readers and defaults shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratecast.functions.calendar import DAY
from ratecast.operators import cohorts
from ratecast.operators.decomposition import holiday_calendar
from ratecast.operators.forecast_log import deduplicate_forecasts
from ratecast.operators.series import to_series
from ratecast.operators.trips import attribute_trips
from ratecast.settings import CohortSettings, SeriesSpec
from ratecast.sources.tables import read_table

EXPERIMENT_TABLES = ("trips", "assignments", "eligible_users", "test_trips")

# Covariate columns in the ``daily_series`` table.
KNOWN_COVARIATES = ("promo_depth", "fare_index")
PAST_COVARIATES = ("user_count",)
COVARIATES = KNOWN_COVARIATES + PAST_COVARIATES

HOLIDAY_REGION = "TW"

# Inclusive training cutoff for jobs that compare forecasts with actuals.
HISTORY_END = date(2026, 1, 25)


@dataclass(frozen=True)
class ExperimentData:
    """Reader that applies cohort settings to a source's raw experiment tables."""

    spark: SparkSession
    source: str
    cohort: CohortSettings

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source, name)

    def control_members(self, group_cols: Sequence[str] = ()) -> DataFrame:
        return cohorts.control_members(
            self.table("assignments"),
            self.table("eligible_users"),
            self.cohort,
            group_cols,
        )

    def arm_members(self) -> DataFrame:
        return cohorts.members(
            self.table("assignments"),
            self.table("eligible_users"),
            self.cohort,
            ["treatment"],
        )

    def trips_of(self, members_df: DataFrame) -> DataFrame:
        """Return the trips attributed to each distinct user and experiment date, regardless of arm or market."""
        user_dates_df = members_df.select("user_id", "experiment_date").distinct()
        return attribute_trips(
            self.table("trips"), self.table("test_trips"), user_dates_df, self.cohort
        )


def read_series(
    spark: SparkSession, source: str, spec: SeriesSpec = SeriesSpec()
) -> DataFrame:
    """Read the series from the table described by ``spec``."""
    return to_series(read_table(spark, source, spec.table), spec)


def read_holidays(
    spark: SparkSession, source: str, region: str, spec: SeriesSpec
) -> DataFrame:
    """Read a region's holiday calendar. ``spec`` must have a daily frequency."""
    if spec.grid != DAY:
        raise ValueError(
            f"Holidays apply to daily series, not to the frequency {spec.frequency!r}"
        )
    return holiday_calendar(read_table(spark, source, "holidays"), region)


def read_forecasts(spark: SparkSession, source: str) -> DataFrame:
    """Read and deduplicate the forecasts received from external models."""
    return deduplicate_forecasts(read_table(spark, source, "forecast_log"))


def on_or_before(cutoff_date: date) -> str:
    """Build a SQL predicate for rows whose ``ts`` is on or before ``cutoff_date``."""
    return f"CAST(ts AS DATE) <= DATE '{cutoff_date}'"
