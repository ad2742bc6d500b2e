"""Baseline forecasts that require no training (Hyndman and Athanasopoulos, 2021, chapter 5)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratecast.functions.calendar import Frequency
from ratecast.functions.expressions import named
from ratecast.models.base import Forecaster
from ratecast.models.history import steps_ahead
from ratecast.operators.series import repartition_by_item, with_period

RECENT_SEASONS = 4


class Naive(Forecaster):
    """Forecasts the last observed value."""

    name = "naive"
    needs = ("last_value", "change_spread")

    def mean(self) -> str:
        return "last_value"

    def std_error(self) -> str:
        return "change_spread * sqrt(step)"


class SeasonalNaive(Forecaster):
    """Forecasts the latest value in the same seasonal phase (e.g. weekday), falling back to the last value."""

    name = "seasonal_naive"
    needs = ("last_value", "season_values", "season_spread")

    def mean(self) -> str:
        return "coalesce(season_values[phase], last_value)"

    def std_error(self) -> str:
        return f"season_spread * sqrt((step - 1) DIV {self.task.frequency.season} + 1)"

    def source_time(self) -> str:
        """Return the SQL expression for the timestamp of the observation used as the forecast."""
        return self.task.frequency.start("coalesce(season_periods[phase], origin)")


class Average(Forecaster):
    """Forecasts the historical mean."""

    name = "average"
    needs = ("average", "spread", "n_history")

    def mean(self) -> str:
        return "average"

    def std_error(self) -> str:
        return "spread * sqrt(1 + 1 / n_history)"


class Drift(Forecaster):
    """Extrapolates the line through the first and last observations."""

    name = "drift"
    needs = ("first_value", "last_value", "change_spread", "n_history")

    def mean(self) -> str:
        return "last_value + step * (last_value - first_value) / greatest(n_history - 1, 1)"

    def std_error(self) -> str:
        return "change_spread * sqrt(step * (1 + step / greatest(n_history - 1, 1)))"


def forecast_rows(
    steps: DataFrame, models: Sequence[Forecaster], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per model and step with ``model_name``, the ``keep_cols``, ``mean`` and ``std_error``."""
    stack_args = ", ".join(
        f"'{model.name}', {model.mean()}, {model.std_error()}" for model in models
    )
    return steps.selectExpr(
        *keep_cols,
        f"stack({len(models)}, {stack_args}) AS (model_name, mean, std_error)",
    ).select("model_name", *keep_cols, "mean", "std_error")


def summarize_recent_seasons(series: DataFrame, frequency: Frequency) -> DataFrame:
    """Return each item's ``origin`` and statistics over the most recent values of each phase (``by_phase``).

    ``overall`` covers the item's full history. Both use structs of ``n_basis``, ``mean`` and ``spread``.
    """

    def build_stats_expr(value: str) -> str:
        return f"struct(count({value}) AS n_basis, avg({value}) AS mean, stddev_samp({value}) AS spread)"

    phase = frequency.phase("period")
    recency_rank = (
        f"row_number() OVER (PARTITION BY item_id, {phase} ORDER BY period DESC)"
    )
    phase_stats = ", ".join(
        build_stats_expr(f"if(recent_phase = {i}, value, NULL)")
        for i in range(frequency.season)
    )
    return (
        with_period(repartition_by_item(series), frequency)
        .selectExpr(
            "*",
            f"if({recency_rank} <= {RECENT_SEASONS}, {phase}, NULL) AS recent_phase",
        )
        .groupBy("item_id")
        .agg(
            *named(
                origin="max(period)",
                by_phase=f"array({phase_stats})",
                overall=build_stats_expr("value"),
            )
        )
    )


def seasonal_window_forecast(
    series: DataFrame, horizon: int, frequency: Frequency
) -> DataFrame:
    """Forecast each period as the mean of recent values in the same phase, falling back to the series mean."""
    return (
        steps_ahead(summarize_recent_seasons(series, frequency), horizon, frequency)
        .selectExpr(
            "item_id",
            "ts",
            "step",
            "if(by_phase[phase].n_basis > 0, by_phase[phase], overall) AS basis",
        )
        .select("item_id", "ts", "step", "basis.*")
    )
