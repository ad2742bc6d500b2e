"""Jobs that build rolling-origin backtests and evaluate the baseline forecasters."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions.expressions import named
from ratecast.functions.quantiles import normal_quantiles
from ratecast.models.base import Forecaster, ForecastTask
from ratecast.models.baselines import (
    Average,
    Drift,
    Naive,
    SeasonalNaive,
    forecast_rows,
)
from ratecast.models.history import final_summary, running_summary, steps_ahead
from ratecast.operators import scoring
from ratecast.operators.backtest import describe_windows, future_rows, lay_out
from ratecast.operators.series import (
    input_column_names,
    aggregate_period_means,
    restore_column_names,
    with_actuals,
)
from ratecast.operators.splits import split_series
from ratecast.plans.inputs import KNOWN_COVARIATES, read_series
from ratecast.session import materialize
from ratecast.settings import BacktestSettings, SeriesSpec
from ratecast.sources.tables import read_table

log = logging.getLogger(__name__)

_POINT = ["window_no", "item_id", "ts", "step"]

COMPARED_SETTINGS = {
    "default": BacktestSettings(test_size=0.2, horizon=7),
    "shipped": BacktestSettings(test_size=0.1, horizon=10),
}

# Estimating a baseline's error requires two differences, and therefore three observations.
_MIN_HISTORY = 3


def backtest_windows(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    backtest: BacktestSettings = BacktestSettings(),
) -> DataFrame:
    """Describe the expanding training history and subsequent test period of each backtest window per series."""
    layout = lay_out(read_series(spark, source, spec), backtest)
    return restore_column_names(describe_windows(layout, backtest, spec.grid), spec)


def backtest_future_covariates(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(known_covariates=KNOWN_COVARIATES),
    backtest: BacktestSettings = BacktestSettings(),
) -> DataFrame:
    """Return the known covariates over each backtest window's forecast horizon, excluding the target.

    The result is empty if no known covariates are configured.
    """
    known_covariates = spec.known_covariates
    series = aggregate_period_means(
        read_table(spark, source, spec.table), spec, known_covariates
    ).filter("value IS NOT NULL")
    future_df = future_rows(lay_out(series, backtest), backtest).filter(
        F.lit(bool(known_covariates))
    )
    return restore_column_names(
        future_df.select(
            "window_no", "item_id", "ts", "step", *input_column_names(known_covariates)
        ),
        spec,
        known_covariates,
    )


def baseline_backtest(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    backtest: BacktestSettings = BacktestSettings(),
) -> DataFrame:
    """Backtest four baselines, log their per-window and average RMSE, and return all forecasts."""
    model_classes = [Naive, SeasonalNaive, Average, Drift]
    forecasts = _unpivot_models(
        materialize(
            _run_backtest(
                read_series(spark, source, spec), spec, backtest, model_classes
            )
        )
    )
    errors_by_model = scoring.window_errors(forecasts).groupBy("model_name")
    report = errors_by_model.agg(
        *named(
            average="avg(rmse)",
            windows="sort_array(collect_list(struct(window_no, rmse)))",
        )
    )
    for row in report.collect():
        log.info(
            "%s: average RMSE %.6g, by window %s",
            row.model_name,
            row.average,
            dict(row.windows),
        )
    return restore_column_names(forecasts, spec)


def backtest_settings_comparison(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    settings: Mapping[str, BacktestSettings] = COMPARED_SETTINGS,
) -> DataFrame:
    """Backtest three baselines under each named configuration and compare their errors."""
    series = read_series(spark, source, spec)
    runs = (
        _unpivot_models(
            _run_backtest(series, spec, backtest, [Naive, SeasonalNaive, Average])
        ).withColumn("setting", F.lit(name))
        for name, backtest in settings.items()
    )
    return scoring.average_errors(
        scoring.window_errors(reduce(DataFrame.unionByName, runs), ["setting"]),
        ["setting"],
    )


def baseline_leaderboard(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    backtest: BacktestSettings = BacktestSettings(),
) -> DataFrame:
    """Rank three baselines by weighted quantile loss, validating on the tail of each series' training split.

    Steps count observations, so calendar gaps are ignored. Test values are not used.
    """
    train_df = (
        split_series(read_series(spark, source, spec), backtest.test_size)
        .filter(f"is_train AND n_train >= {backtest.horizon + _MIN_HISTORY}")
        .selectExpr(
            "item_id",
            "ts",
            "value",
            f"int(n_history - n_train + {backtest.horizon}) AS step",
        )
    )
    validation_df = train_df.filter("step > 0").selectExpr(
        "item_id", "step", "value AS actual"
    )
    forecast_steps = validation_df.join(
        final_summary(train_df.filter("step <= 0"), spec.grid), "item_id"
    )
    task = ForecastTask(spec.grid, backtest.horizon)
    forecasts = forecast_rows(
        forecast_steps, [Naive(task), Average(task), Drift(task)], ["item_id", "actual"]
    )
    leaderboard = scoring.leaderboard(
        forecasts.select("*", *named(**normal_quantiles()))
    )
    return leaderboard.select("model_name", "n_points", "score_val", "model_rank")


def _run_backtest(
    series: DataFrame,
    spec: SeriesSpec,
    backtest: BacktestSettings,
    model_classes: Sequence[type[Forecaster]],
) -> DataFrame:
    origins = running_summary(lay_out(series, backtest), spec.grid).drop("ts")
    forecast_steps = steps_ahead(
        origins.selectExpr("*", "explode(windows) AS window_no"),
        backtest.horizon,
        spec.grid,
    )
    mean_exprs = {
        model_cls.name: model_cls(ForecastTask(spec.grid, backtest.horizon)).mean()
        for model_cls in model_classes
    }
    return with_actuals(forecast_steps.select(*_POINT, *named(**mean_exprs)), series)


def _unpivot_models(wide_df: DataFrame) -> DataFrame:
    """Unpivot the model columns from ``_run_backtest`` into one row per model and forecast point."""
    long_df = wide_df.unpivot([*_POINT, "actual"], None, "model_name", "mean")
    return long_df.select("model_name", *_POINT, "mean", "actual")
