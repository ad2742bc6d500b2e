"""Summarize a series as of a forecast origin and generate the forecast steps after it.

An *origin* is the last period of a history. Its summary has these columns:

- ``origin``, ``n_history``: the period index and the number of observations up to it.
- ``first_value``, ``last_value``, ``average``.
- ``spread``, ``change_spread``, ``season_spread``: sample standard deviations of the values, first
  differences and seasonal differences; 0 where undefined.
- ``season_values``, ``season_periods``: the latest value and its period for each seasonal phase.
- ``recent_mean``, ``recent_spread``: over the last season of observations. ``longer_mean``: over the last four.

Spark prunes any of these columns that the query plan does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratecast.functions.calendar import Frequency
from ratecast.functions.expressions import named
from ratecast.operators.series import repartition_by_item, with_period
from ratecast.settings import require_positive

_ITEM_TIME_WINDOW = "PARTITION BY item_id ORDER BY period"


def final_summary(series: DataFrame, frequency: Frequency) -> DataFrame:
    """Return one summary row per item, computed over its full history."""
    return (
        _with_lags(series, frequency)
        .groupBy("item_id")
        .agg(*named(**_summary_expressions(frequency, over="")))
    )


def running_summary(series: DataFrame, frequency: Frequency) -> DataFrame:
    """Add an expanding-window summary to each row, covering any number of origins in a single pass."""
    summary_exprs = _summary_expressions(
        frequency, over=f"OVER ({_ITEM_TIME_WINDOW} ROWS UNBOUNDED PRECEDING)"
    )
    keep_cols = [column for column in series.columns if column not in summary_exprs]
    return _with_lags(series, frequency).select(*keep_cols, *named(**summary_exprs))


def steps_ahead(origins: DataFrame, horizon: int, frequency: Frequency) -> DataFrame:
    """Explode each origin into ``step`` 1 to ``horizon``, adding each step's ``ts`` and seasonal ``phase``."""
    require_positive("horizon", horizon)
    return origins.selectExpr("*", f"explode(sequence(1, {horizon})) AS step").select(
        "*",
        *named(
            ts=frequency.start("origin + step"), phase=frequency.phase("origin + step")
        ),
    )


def _with_lags(series: DataFrame, frequency: Frequency) -> DataFrame:
    season = frequency.season
    seasonal_lag = f"max(value) OVER ({_ITEM_TIME_WINDOW} RANGE BETWEEN {season} PRECEDING AND {season} PRECEDING)"
    return with_period(repartition_by_item(series), frequency).select(
        "*",
        *named(
            change=f"value - lag(value) OVER ({_ITEM_TIME_WINDOW})",
            season_change=f"value - {seasonal_lag}",
            short_mean=f"avg(value) OVER ({_ITEM_TIME_WINDOW} ROWS {season - 1} PRECEDING)",
            short_spread=f"stddev_samp(value) OVER ({_ITEM_TIME_WINDOW} ROWS {season - 1} PRECEDING)",
            long_change=f"value - lag(value, {4 * season}, 0) OVER ({_ITEM_TIME_WINDOW})",
        ),
    )


def _summary_expressions(frequency: Frequency, over: str) -> dict[str, str]:
    phase_periods = [
        f"if({frequency.phase('period')} = {phase}, period, NULL)"
        for phase in range(frequency.season)
    ]
    return {
        "origin": f"max(period) {over}",
        "n_history": f"count(*) {over}",
        "first_value": f"min_by(value, period) {over}",
        "last_value": f"max_by(value, period) {over}",
        "average": f"avg(value) {over}",
        "spread": f"coalesce(stddev_samp(value) {over}, 0)",
        "change_spread": f"coalesce(stddev_samp(change) {over}, 0)",
        "season_spread": f"coalesce(stddev_samp(season_change) {over}, 0)",
        "season_values": f"array({', '.join(f'max_by(value, {period}) {over}' for period in phase_periods)})",
        "season_periods": f"array({', '.join(f'max({period}) {over}' for period in phase_periods)})",
        "recent_mean": f"max_by(short_mean, period) {over}",
        "recent_spread": f"coalesce(max_by(short_spread, period) {over}, 0)",
        # The four-season differences telescope to the sum of the last four seasons' values.
        "longer_mean": f"sum(long_change) {over} / least(count(*) {over}, {4 * frequency.season})",
    }
