"""Jobs that forecast each series with a statistical model."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions.calendar import DAY
from ratecast.functions.expressions import named
from ratecast.functions.quantiles import normal_interval, normal_quantiles
from ratecast.models import baselines, regression
from ratecast.models.base import ForecastTask
from ratecast.models.fitting import fit_and_forecast
from ratecast.models.history import final_summary, steps_ahead
from ratecast.models.smoothing import ExpSmoothing, SeasonalSmoothing, Theta
from ratecast.operators.rates import rate_per_day
from ratecast.operators.series import (
    input_column_names,
    regularize,
    restore_column_names,
    to_series,
    with_actuals,
)
from ratecast.plans.inputs import (
    HISTORY_END,
    KNOWN_COVARIATES,
    ExperimentData,
    read_series,
    on_or_before,
)
from ratecast.session import resolve_output_dir
from ratecast.settings import CohortSettings, SeriesSpec
from ratecast.sources.store import StoredTable
from ratecast.sources.tables import read_table

WEEKLY_SHIPMENTS = SeriesSpec(
    "lineitem",
    item="l_suppkey",
    time="l_shipdate",
    target="l_quantity",
    frequency="week",
)

_STEP = ("item_id", "ts", "step")


def zero_shot_forecast(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    horizon: int = 10,
) -> DataFrame:
    """Forecast each series without training, using the mean of its last four values on the same weekday."""
    return restore_column_names(
        baselines.seasonal_window_forecast(
            read_series(spark, source, spec), horizon, spec.grid
        ),
        spec,
    )


def baseline_quantile_forecast(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    horizon: int = 10,
) -> DataFrame:
    """Forecast each series with the naive, average and drift models, with nine quantiles per model."""
    models = [
        model_cls(ForecastTask(spec.grid, horizon))
        for model_cls in (baselines.Naive, baselines.Average, baselines.Drift)
    ]
    steps_df = steps_ahead(
        final_summary(read_series(spark, source, spec), spec.grid), horizon, spec.grid
    )
    return restore_column_names(
        baselines.forecast_rows(steps_df, models, _STEP).select(
            "*", *named(**normal_quantiles())
        ),
        spec,
    )


def seasonal_naive_forecast(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    horizon: int = 10,
) -> DataFrame:
    """Forecast each series from its latest value on the same weekday, with nine quantiles."""
    model = baselines.SeasonalNaive(ForecastTask(spec.grid, horizon))
    steps_df = steps_ahead(
        final_summary(read_series(spark, source, spec), spec.grid), horizon, spec.grid
    )
    forecast_cols = named(
        source_day=model.source_time(), mean=model.mean(), std_error=model.std_error()
    )
    return restore_column_names(
        steps_df.select(*_STEP, *forecast_cols).select(
            "*", *named(**normal_quantiles())
        ),
        spec,
    )


def configured_columns_forecast(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = WEEKLY_SHIPMENTS,
    horizon: int = 7,
) -> DataFrame:
    """Forecast any table described by ``spec``, using each item's mean with an 80% prediction interval.

    Missing periods are forward-filled. The result keeps the source table's column names.
    """
    model = baselines.Average(ForecastTask(spec.grid, horizon))
    series_df = regularize(read_series(spark, source, spec), spec.grid)
    forecast_df = steps_ahead(
        final_summary(series_df, spec.grid), horizon, spec.grid
    ).select(
        *named(item_id="CAST(item_id AS STRING)"),
        "ts",
        "step",
        F.col("n_history").alias(f"n_{spec.grid.name}s"),
        *named(mean=model.mean(), **normal_interval(model.mean(), model.std_error())),
    )
    return restore_column_names(forecast_df, spec)


def market_rate_forecast(
    spark: SparkSession,
    source: str,
    *,
    cohort: CohortSettings = CohortSettings(),
    horizon: int = 10,
) -> DataFrame:
    """Forecast the control group's trip rate per market from raw trips, for the days after the cohort's date range.

    Each forecast is the mean of the market's last four rates on the same weekday, or null if there are none.
    """
    experiment = ExperimentData(spark, source, cohort)
    members_df = experiment.control_members(["market_id"])
    rates_df = rate_per_day(
        experiment.trips_of(members_df), members_df, cohort, ["market_id"]
    )
    seasonal_stats_df = baselines.summarize_recent_seasons(
        rates_df.selectExpr("market_id AS item_id", "ts", "trip_per_user AS value"), DAY
    )
    return steps_ahead(
        seasonal_stats_df.withColumn("origin", F.unix_date(F.lit(cohort.last_day))),
        horizon,
        DAY,
    ).selectExpr(
        "item_id AS market_id",
        "ts",
        "by_phase[phase].n_basis AS n_basis",
        "by_phase[phase].mean AS mean",
    )


def stored_model_forecast(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    horizon: int = 10,
    model_name: str = "trend_model",
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a linear trend to each series, save the model as ``model_name``, and forecast from the saved model."""
    base_dir = resolve_output_dir(spark, output_dir)
    trends_df = regression.fit_trends(read_series(spark, source, spec), spec.grid)
    StoredTable(spark, base_dir, model_name).replace(
        trends_df, notes={"spec": asdict(spec), "horizon": horizon}
    )
    return forecast_saved_trends(spark, base_dir, model_name)


def forecast_saved_trends(
    spark: SparkSession, output_dir: str, model_name: str
) -> DataFrame:
    """Forecast from the trends and settings saved by ``stored_model_forecast``, without reading any series."""
    model_table = StoredTable(spark, output_dir, model_name)
    trends_df = model_table.read()
    settings = model_table.notes()
    spec = SeriesSpec(**settings["spec"])
    return restore_column_names(
        regression.forecast_trends(trends_df, settings["horizon"], spec.grid), spec
    )


def covariate_regression_forecast(
    spark: SparkSession, source: str, *, horizon: int = 10
) -> DataFrame:
    """Regress each series on its historical discounts and fares, then forecast from their planned values."""
    spec = SeriesSpec()
    series_df = to_series(read_table(spark, source, spec.table), spec, KNOWN_COVARIATES)
    plan_df = regression.get_latest_plan(
        read_table(spark, source, "covariate_plan"), KNOWN_COVARIATES
    )
    promo_col, fare_col = input_column_names(KNOWN_COVARIATES)
    forecast_df = regression.forecast_from_plan(
        series_df, plan_df, [promo_col, fare_col], horizon, spec.grid
    )
    return forecast_df.withColumnsRenamed(
        {f"{promo_col}_coef": "promo_coef", f"{fare_col}_coef": "fare_coef"}
    )


def exp_smoothing_forecast(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    horizon: int = 10,
) -> DataFrame:
    """Forecast with simple exponential smoothing, selecting the best alpha for each series."""
    forecast_df = fit_and_forecast(
        read_series(spark, source, spec), ExpSmoothing(ForecastTask(spec.grid, horizon))
    )
    return restore_column_names(
        forecast_df.select(*_STEP, "state.alpha", "state.sse", "mean", "std_error"),
        spec,
    )


def theta_forecast(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    horizon: int = 10,
) -> DataFrame:
    """Forecast each series with the Theta method: smoothing plus half the trend, adjusted for weekly seasonality."""
    forecast_df = fit_and_forecast(
        read_series(spark, source, spec), Theta(ForecastTask(spec.grid, horizon))
    )
    return restore_column_names(
        forecast_df.select(*_STEP, "state.alpha", "state.slope", "mean"), spec
    )


def seasonal_smoothing_forecast(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    horizon: int = 10,
    history_end: date = HISTORY_END,
) -> DataFrame:
    """Return seasonal smoothing forecasts after ``history_end``, with actuals and an 80% prediction interval.

    Short or constant series fall back to their last value and get the status 'fallback'.
    """
    series_df = read_series(spark, source, spec)
    fitted_df = fit_and_forecast(
        series_df.filter(on_or_before(history_end)),
        SeasonalSmoothing(ForecastTask(spec.grid, horizon)),
    )
    status_expr = "if(state.is_fitted, 'fitted', 'fallback')"
    forecast_df = with_actuals(
        fitted_df.select(
            *_STEP, "mean", *named(status=status_expr, **normal_interval())
        ),
        series_df,
    )
    return restore_column_names(
        forecast_df.select(*_STEP, "status", "actual", "mean", "q10", "q90"), spec
    )
