"""Build the datasets for forecast-versus-actuals charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratecast.functions.calendar import DAY, Frequency
from ratecast.functions.expressions import ALL_ROWS, finite_or_null, is_finite, named
from ratecast.operators.series import with_actuals


def overlay_history(
    forecasts: DataFrame,
    series: DataFrame,
    chart_keys: Sequence[str],
    history_periods: int,
    frequency: Frequency = DAY,
) -> DataFrame:
    """Combine each chart's forecast with actuals, from ``history_periods`` before its start through its end.

    ``chart_keys`` identifies a chart and must include ``item_id``. The remaining forecast
    columns are null on actual-only rows. Each forecast row is exploded to cover any gap since
    the previous row, and the first row to cover the history, which avoids joining the
    forecasts back to a calendar.
    """
    value_cols = [
        column for column in forecasts.columns if column not in (*chart_keys, "ts")
    ]
    time_window = f"PARTITION BY {', '.join(chart_keys)} ORDER BY ts"
    unbounded_window = f"{time_window} {ALL_ROWS}"
    period = frequency.period("ts")
    timeline = (
        forecasts.select(
            "*",
            *named(
                forecast_start=f"min(ts) OVER ({unbounded_window})",
                forecast_end=f"max(ts) OVER ({unbounded_window})",
                reach=f"coalesce({period} - lag({period}) OVER ({time_window}) - 1, {history_periods})",
            ),
        )
        .selectExpr("*", "explode(sequence(0, reach)) AS back")
        .select(
            *chart_keys,
            "forecast_start",
            "forecast_end",
            *named(ts=frequency.start(f"{period} - back"), is_forecast="back = 0"),
            *named(
                **{column: f"if(back = 0, {column}, NULL)" for column in value_cols}
            ),
        )
    )
    return (
        with_actuals(timeline, series)
        .filter("is_forecast OR actual IS NOT NULL")
        .select(
            *chart_keys,
            "ts",
            "forecast_start",
            "forecast_end",
            "is_forecast",
            "actual",
            *value_cols,
        )
    )


def backtest_overlay(
    forecasts: DataFrame, series: DataFrame, history_periods: int
) -> DataFrame:
    """Apply ``overlay_history`` per model, item and window, with finite means and complete 80% prediction intervals."""
    chart_keys = ["model_name", "item_id", "window_no"]
    interval_exprs = {
        bound: f"if({is_finite('q10', 'q90')}, {bound}, NULL)"
        for bound in ("q10", "q90")
    }
    chart_forecasts = forecasts.select(
        *chart_keys, "ts", *named(mean=finite_or_null("mean"), **interval_exprs)
    )
    return overlay_history(chart_forecasts, series, chart_keys, history_periods)


def forecast_overlay(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Union the history of every series with the latest window's forecasts for each item and model."""
    latest_forecasts = (
        forecasts.selectExpr(
            "*",
            "max(window_no) OVER (PARTITION BY item_id, model_name) AS latest_window",
        )
        .filter("window_no = latest_window")
        .select(
            "item_id",
            "ts",
            *named(kind="'forecast'"),
            "model_name",
            *named(
                value=finite_or_null("mean"),
                q10=finite_or_null("q10"),
                q90=finite_or_null("q90"),
            ),
        )
    )
    history = series.selectExpr("item_id", "ts", "'history' AS kind", "value")
    return latest_forecasts.unionByName(history, allowMissingColumns=True)
