"""Jobs that fit, store and query an auto-ARIMA model for each daily series."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from ratecast.models import arima
from ratecast.models.arma import MAX_TERMS
from ratecast.operators.scoring import interval_scores
from ratecast.operators.series import restore_column_names, with_actuals
from ratecast.operators.splits import earliest_periods
from ratecast.plans.inputs import HOLIDAY_REGION, read_holidays, read_series
from ratecast.session import cached
from ratecast.settings import SeriesSpec
from ratecast.sources.store import StoredTable, require_same_settings


@dataclass(frozen=True)
class ArimaSettings:
    """Settings for the stored model name, holiday region and training fraction of each series.

    The order search covers p, q <= 5 with p + q <= ``max_terms``; a value of 10 searches the full grid.
    """

    model_name: str = "arima_model"
    holiday_region: str = HOLIDAY_REGION
    train_rank: float = 0.8
    max_terms: int = MAX_TERMS


def arima_forecast(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    model: ArimaSettings = ArimaSettings(),
    horizon: int = 30,
    confidence: float = 0.9,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a model on each series' training split, store it, and forecast with prediction intervals.

    Short or constant series repeat their last value and have the status 'fallback'.
    """
    models = _fit_and_store_models(
        spark, source, spec, model, StoredTable(spark, output_dir, model.model_name)
    )
    forecast = arima.forecast(
        models,
        read_holidays(spark, source, model.holiday_region, spec),
        horizon,
        confidence,
    )
    output_cols = [
        "item_id",
        "ts",
        "step",
        "status",
        "mean",
        "std_error",
        "lower",
        "upper",
    ]
    return restore_column_names(forecast.select(output_cols), spec)


def arima_diagnostics(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    model: ArimaSettings = ArimaSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Report each model's orders, drift, likelihood, AIC and variance, fitting the models if none are stored."""
    return restore_column_names(
        arima.diagnostics(
            _get_model_table(spark, source, spec, model, output_dir).read()
        ),
        spec,
    )


def arima_explain(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    model: ArimaSettings = ArimaSettings(),
    horizon: int = 30,
    confidence: float = 0.9,
    output_dir: str | None = None,
) -> DataFrame:
    """Decompose each model's history and forecast into components, fitting the models if none are stored."""
    model_table = _get_model_table(spark, source, spec, model, output_dir)
    holidays = read_holidays(spark, source, model_table.notes()["holiday_region"], spec)
    return restore_column_names(
        arima.explain(model_table.read(), holidays, horizon, confidence), spec
    )


def arima_holdout_scores(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    model: ArimaSettings = ArimaSettings(),
    horizon: int = 30,
    confidence: float = 0.9,
    output_dir: str | None = None,
) -> DataFrame:
    """Evaluate each model's forecast on the holdout set, fitting the models if none are stored."""
    model_table = _get_model_table(spark, source, spec, model, output_dir)
    holidays = read_holidays(spark, source, model_table.notes()["holiday_region"], spec)
    forecast = arima.forecast(model_table.read(), holidays, horizon, confidence)
    return restore_column_names(
        interval_scores(with_actuals(forecast, read_series(spark, source, spec))), spec
    )


def _fit_and_store_models(
    spark: SparkSession,
    source: str,
    spec: SeriesSpec,
    model: ArimaSettings,
    table: StoredTable,
) -> DataFrame:
    holidays = read_holidays(spark, source, model.holiday_region, spec)
    with cached(
        earliest_periods(
            read_series(spark, source, spec).drop("n_rows"), model.train_rank
        )
    ) as train_df:
        return table.replace(
            arima.fit_models(train_df, holidays, model.max_terms),
            notes=asdict(model) | asdict(spec),
        )


def _get_model_table(
    spark: SparkSession,
    source: str,
    spec: SeriesSpec,
    model: ArimaSettings,
    output_dir: str | None,
) -> StoredTable:
    table = StoredTable(spark, output_dir, model.model_name)
    if not table.exists():
        _fit_and_store_models(spark, source, spec, model, table)
    require_same_settings(table, asdict(model) | asdict(spec))
    return table
