"""Per-series linear regression on time and on planned (known future) covariates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratecast.functions.calendar import Frequency
from ratecast.functions.expressions import is_finite, named, quote_identifier
from ratecast.models.history import steps_ahead
from ratecast.operators.least_squares import fit_by_item, linear_predictor
from ratecast.operators.series import input_column_names, with_period
from ratecast.sources.tables import require_columns

MIN_REGRESSION_PERIODS = 30


def fit_trends(series: DataFrame, frequency: Frequency) -> DataFrame:
    """Fit a least-squares linear trend per item, returning its ``slope`` and its ``level`` at the origin."""
    slope = "coalesce(regr_slope(value, period), 0)"
    level = f"avg(value) + {slope} * (max(period) - avg(period))"
    agg_exprs = named(
        origin="max(period)", n_train="count(*)", slope=slope, level=level
    )
    return with_period(series, frequency).groupBy("item_id").agg(*agg_exprs)


def forecast_trends(trends: DataFrame, horizon: int, frequency: Frequency) -> DataFrame:
    """Extrapolate the trends from ``fit_trends`` over the forecast horizon."""
    return steps_ahead(trends, horizon, frequency).selectExpr(
        "item_id", "ts", "step", "n_train", "slope", "level + slope * step AS mean"
    )


def get_latest_plan(plans: DataFrame, covariates: Sequence[str]) -> DataFrame:
    """Return the latest complete plan per item and day, using input column names. Larger values break ties."""
    require_columns(plans.columns, covariates, "The covariate plan")
    quoted_cols = [quote_identifier(name) for name in covariates]
    fields = ", ".join(
        f"{column} AS {alias}"
        for column, alias in zip(quoted_cols, input_column_names(covariates))
    )
    return (
        plans.filter(is_finite(*quoted_cols))
        .groupBy("item_id", "ts")
        .agg(*named(plan=f"max(struct(planned_at, {fields}))"))
        .select("item_id", "ts", "plan.*")
    )


def forecast_from_plan(
    series: DataFrame,
    plan: DataFrame,
    input_cols: Sequence[str],
    horizon: int,
    frequency: Frequency,
) -> DataFrame:
    """Regress each series with enough history on ``input_cols`` and predict from their planned values.

    ``mean`` is null on days without a plan.
    """
    fitted_df = fit_by_item(
        with_period(series, frequency),
        input_cols,
        origin="max(period)",
        n_periods="count(*)",
        **{f"{column}_mean": f"avg({column})" for column in ("value", *input_cols)},
    )
    return (
        steps_ahead(
            fitted_df.filter(f"n_periods >= {MIN_REGRESSION_PERIODS}"),
            horizon,
            frequency,
        )
        .join(plan, ["item_id", "ts"], "left")
        .select(
            "item_id",
            "ts",
            "step",
            *(f"{column}_coef" for column in input_cols),
            *named(
                has_plan="planned_at IS NOT NULL",
                mean=f"value_mean + {linear_predictor(input_cols, '{0} - {0}_mean')}",
            ),
        )
    )
