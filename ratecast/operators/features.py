"""Lag, rolling-window and day-of-week features for time series, plus feature standardization."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ratecast.functions.calendar import DAY
from ratecast.functions.expressions import double, named, quote_identifier
from ratecast.operators.series import (
    ITEM_TIME_WINDOW,
    repartition_by_item,
    forward_fill_periods,
    with_period,
)

WEEK = 7

SCALED_NAMES = {
    "lag_1": "scaled_lag_1",
    "lag_7": "scaled_lag_7",
    "rolling_mean_7": "scaled_rm_7",
    "rolling_std_7": "scaled_rs_7",
}

# The day-of-week encoding is defined with pi truncated to five decimal places.
_WEEKDAY_ANGLE = f"2 * {double(3.14159)} * day_of_week / {WEEK}"

_TRAILING_WEEK_WINDOW = (
    f"{ITEM_TIME_WINDOW} ROWS BETWEEN {WEEK} PRECEDING AND 1 PRECEDING"
)
_LAG_EXPRESSIONS = {
    "lag_1": f"lag(value, 1) OVER ({ITEM_TIME_WINDOW})",
    "lag_7": f"lag(value, {WEEK}) OVER ({ITEM_TIME_WINDOW})",
    "rolling_mean_7": f"avg(value) OVER ({_TRAILING_WEEK_WINDOW})",
    "rolling_std_7": f"stddev_samp(value) OVER ({_TRAILING_WEEK_WINDOW})",
}


def lag_features(series: DataFrame) -> DataFrame:
    """Compute day-of-week (Sunday is 1), lag and rolling features for rows with seven prior values.

    Lags are row-based, so they skip over gaps. Features exclude the current row's value.
    """
    features = repartition_by_item(series).select(
        "item_id",
        "ts",
        "value",
        *named(day_of_week="dayofweek(ts)", **_LAG_EXPRESSIONS),
    )
    return features.filter("lag_7 IS NOT NULL")


def lag_feature_query(table: str, target_col: str) -> str:
    """Build the SQL for a view that computes ``lag_features`` on a catalog table's ``target_col``."""
    features_sql = ", ".join(
        f"{sql} AS {name}" for name, sql in _LAG_EXPRESSIONS.items()
    )
    return f"""
        WITH series AS (SELECT item_id, ts, {quote_identifier(target_col)} AS value FROM {table}),
        lagged AS (SELECT item_id, ts, value AS {quote_identifier(target_col)}, dayofweek(ts) AS day_of_week, {features_sql} FROM series)
        SELECT * FROM lagged WHERE lag_7 IS NOT NULL"""


def calendar_lag_features(
    daily_series: DataFrame, lagged_inputs: dict[str, tuple[str, int]]
) -> DataFrame:
    """Compute lag features by calendar day, forward-filling gaps.

    ``daily_series`` has one row per item and day, with a nullable ``value``. ``n_filled`` counts the
    forward-filled days among the previous seven. ``lagged_inputs`` maps additional output names to a
    source column and its lag in days; those columns are not forward-filled.
    """
    max_lag = max([WEEK, *(lag for _, lag in lagged_inputs.values())])
    calendar = forward_fill_periods(
        with_period(repartition_by_item(daily_series), DAY), ["item_id"], max_lag
    ).select(
        "item_id",
        *named(ts=DAY.start("period"), observed="if(age = 0, value, NULL)"),
        *named(
            **{
                column: f"if(age = 0, {column}, NULL)"
                for column, _ in lagged_inputs.values()
            }
        ),
    )
    input_lag_exprs = {
        name: f"lag({column}, {lag}) OVER ({ITEM_TIME_WINDOW})"
        for name, (column, lag) in lagged_inputs.items()
    }
    return (
        calendar.selectExpr(
            "*", f"last(observed, true) OVER ({ITEM_TIME_WINDOW}) AS value"
        )
        .select(
            "item_id",
            "ts",
            "value",
            "observed",
            *named(
                **_LAG_EXPRESSIONS,
                n_filled=f"int({WEEK} - count(observed) OVER ({_TRAILING_WEEK_WINDOW}))",
                **input_lag_exprs,
            ),
        )
        .filter("observed IS NOT NULL AND lag_7 IS NOT NULL")
        .drop("observed")
    )


def next_day_features(
    changes: DataFrame, previous_state: DataFrame | None = None
) -> DataFrame:
    """Compute lag features for the day after the latest value of each item in ``changes``.

    Each change has ``item_id``, ``ts``, ``value`` and ``is_new`` (false for corrections). The result stores each
    item's last seven values in ``latest``, so it can be passed as ``previous_state`` instead of rereading history.
    """
    agg_exprs = named(
        n_days="count_if(is_new)", latest="collect_list(struct(ts, value))"
    )
    item_state = changes.groupBy("item_id").agg(*agg_exprs)
    if previous_state is not None:
        existing = previous_state.selectExpr(
            "item_id", "n_days AS held_days", "latest AS held"
        )
        unchanged_days = "filter(coalesce(held, array()), day -> NOT array_contains(latest.ts, day.ts))"
        merge_exprs = named(
            n_days="n_days + coalesce(held_days, 0)",
            latest=f"concat(latest, {unchanged_days})",
        )
        item_state = item_state.join(existing, "item_id", "left").select(
            "item_id", *merge_exprs
        )
    return (
        item_state.selectExpr(
            "item_id", "n_days", f"inline(slice(sort_array(latest, false), 1, {WEEK}))"
        )
        .groupBy("item_id", "n_days")
        .agg(
            *named(
                next_day="date_add(max(ts), 1)",
                lag_1="max_by(value, ts)",
                lag_7=f"if(count(*) = {WEEK}, min_by(value, ts), NULL)",
                rolling_mean_7="avg(value)",
                rolling_std_7="stddev_samp(value)",
                latest="collect_list(struct(ts, value))",
            )
        )
    )


@dataclass(frozen=True)
class FeatureScaler:
    """Standardizes each lag feature using its training-set mean and sample standard deviation."""

    means: dict[str, float | None]
    deviations: dict[str, float | None]

    @classmethod
    def fit(cls, train: DataFrame) -> FeatureScaler:
        stats = train.selectExpr(
            *(f"array(avg({name}), stddev_samp({name}))" for name in SCALED_NAMES)
        ).first()
        means, stddevs = zip(*stats)
        return cls(dict(zip(SCALED_NAMES, means)), dict(zip(SCALED_NAMES, stddevs)))

    def inputs(self) -> dict[str, str]:
        """Return SQL for the six model inputs: standardized lag features and a cyclical day-of-week encoding.

        A feature that was constant in training is set to 0.
        """
        scaled_exprs = {
            scaled_name: (
                f"({name} - {double(self.means[name])}) / {double(self.deviations[name])}"
                if self.deviations[name]
                else double(0)
            )
            for name, scaled_name in SCALED_NAMES.items()
        }
        return {
            **scaled_exprs,
            "sin_dow": f"sin({_WEEKDAY_ANGLE})",
            "cos_dow": f"cos({_WEEKDAY_ANGLE})",
        }
