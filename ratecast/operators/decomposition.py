"""Decompose daily series into a linear trend, weekly seasonality and holiday effects.

Trend and seasonality are fitted on non-holiday days only. A holiday's effect is its mean residual
across all occurrences. All steps are partitioned by item, so they share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.expressions import ALL_ROWS, named
from ratecast.operators.series import repartition_by_item

MIN_ORDINARY_DAYS = 14


def holiday_calendar(holidays: DataFrame, region: str) -> DataFrame:
    """Return one row per holiday date (``ts``) in the region, with its distinct ``holiday_names``."""
    return (
        holidays.filter(F.col("region_code") == region)
        .groupBy(*named(ts="holiday_date"))
        .agg(*named(holiday_names="collect_set(holiday_name)"))
    )


def with_baseline(series: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``holiday_names``, ``trend`` and ``weekly``, dropping items with too few non-holiday days."""
    non_holiday_value = "if(holiday_names IS NULL, value, NULL)"
    # Ordering by weekday lets the weekday means reuse this sort.
    over_item = f"OVER (PARTITION BY item_id ORDER BY weekday {ALL_ROWS})"
    centered_day = f"day - regr_avgx({non_holiday_value}, day) {over_item}"
    return (
        repartition_by_item(series.join(calendar, "ts", "left"))
        .selectExpr(
            "item_id",
            "ts",
            "value",
            "holiday_names",
            "unix_date(ts) AS day",
            "dayofweek(ts) AS weekday",
        )
        .select(
            "*",
            *named(
                n_ordinary=f"count({non_holiday_value}) {over_item}",
                trend=f"avg({non_holiday_value}) {over_item} + regr_slope({non_holiday_value}, day) {over_item} * ({centered_day})",
            ),
        )
        .filter(f"n_ordinary >= {MIN_ORDINARY_DAYS}")
        .selectExpr(
            "item_id",
            "ts",
            "value",
            "holiday_names",
            "trend",
            f"coalesce(avg({non_holiday_value} - trend) OVER (PARTITION BY item_id, weekday), 0) AS weekly",
        )
    )


def holiday_effects(series: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the day count, mean ``baseline`` and additive ``effect`` for each item and holiday."""
    return (
        with_baseline(series, calendar)
        .selectExpr("*", "explode(holiday_names) AS holiday_name")
        .groupBy("item_id", "holiday_name")
        .agg(
            *named(
                n_days="count(*)",
                baseline="avg(trend + weekly)",
                effect="avg(value - trend - weekly)",
            )
        )
    )


def decompose(series: DataFrame, calendar: DataFrame) -> DataFrame:
    """Decompose each value into additive ``trend``, ``weekly``, ``holiday`` and ``remainder`` components.

    A day with several holidays gets the mean of their effects.
    """
    return (
        with_baseline(series, calendar)
        .selectExpr("*", "posexplode_outer(holiday_names) AS (place, holiday_name)")
        .selectExpr(
            "*",
            "avg(value - trend - weekly) OVER (PARTITION BY item_id, holiday_name) AS effect",
        )
        .selectExpr(
            "*",
            "if(place IS NULL, 0, avg(effect) OVER (PARTITION BY item_id, ts)) AS holiday",
        )
        .filter("place IS NULL OR place = 0")
        .select("item_id", "ts", "value", "trend", "weekly", "holiday")
        .selectExpr("*", "value - trend - weekly - holiday AS remainder")
    )
