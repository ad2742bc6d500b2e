"""Jobs that train a global random forest across all series."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratecast.functions.expressions import named, quote_identifier
from ratecast.models.base import ForecastTask
from ratecast.models.forest import Forest, TrainedForest, train_next_day_forest
from ratecast.models.history import final_summary, steps_ahead
from ratecast.operators.features import SCALED_NAMES
from ratecast.operators.series import restore_column_names, with_actuals
from ratecast.operators.splits import split_by_train_flag, split_at_global_cutoff
from ratecast.plans.features import lag_feature_view
from ratecast.plans.inputs import HISTORY_END, read_series, on_or_before
from ratecast.session import materialize, resolve_output_dir
from ratecast.settings import SeriesSpec
from ratecast.sources.store import VersionLog

log = logging.getLogger(__name__)


def forest_train_evaluate(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    holdout: float = 0.2,
    seed: int = 42,
    model_name: str = "forest_model",
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a random forest on the feature view, then score the latest dates with the saved model.

    Holdout rows use actual lag values, so the logged RMSE measures one-day-ahead forecast error.
    """
    base_cols = named(
        item_id=quote_identifier(spec.item),
        ts=quote_identifier(spec.time),
        value=quote_identifier(spec.target),
    )
    features_df = lag_feature_view(spark, source, spec=spec).select(
        *base_cols, "day_of_week", *SCALED_NAMES
    )
    train_df, test_df = split_by_train_flag(
        split_at_global_cutoff(materialize(features_df), holdout)
    )

    base_dir = resolve_output_dir(spark, output_dir)
    version_log = VersionLog(spark, base_dir, model_name)
    model_subdir = version_log.new_folder()
    metadata = train_next_day_forest(train_df, seed).save(
        f"{version_log.path}/{model_subdir}"
    )
    version_log.publish({"attachments": [model_subdir], "notes": metadata})

    predictions_df = (
        load_forest(spark, base_dir, model_name)
        .predict(test_df)
        .withColumnRenamed("value", "actual")
    )
    result_df = materialize(
        predictions_df.select(
            "item_id", "ts", "actual", "lag_1", "rolling_mean_7", "prediction"
        )
    )
    rmse = result_df.selectExpr("sqrt(avg(pow(prediction - actual, 2)))").first()[0]
    log.info("Holdout RMSE of %s: %s", model_name, rmse)
    return restore_column_names(result_df, spec)


def load_forest(spark: SparkSession, output_dir: str, model_name: str) -> TrainedForest:
    """Load the latest model saved by ``forest_train_evaluate``. The model expects unscaled lag features."""
    version_log = VersionLog(spark, output_dir, model_name)
    manifest = version_log.require_latest()
    return TrainedForest.load(
        f"{version_log.path}/{manifest['attachments'][0]}", manifest["notes"]
    )


def forest_multi_step_forecast(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    horizon: int = 10,
    history_end: date = HISTORY_END,
    seed: int = 42,
) -> DataFrame:
    """Forecast the days after ``history_end`` with a global random forest.

    To prevent leakage, later values are excluded from both training and lag features. Series with
    less than a week of history fall back to their last value and get the status 'fallback'.
    """
    series_df = materialize(read_series(spark, source, spec).drop("n_rows"))
    history_df = series_df.filter(on_or_before(history_end))
    forest = Forest(ForecastTask(spec.grid, horizon, seed=seed))
    forest.train(history_df)
    forecast_df = forest.prepare(
        steps_ahead(final_summary(history_df, spec.grid), horizon, spec.grid)
    ).select(
        "item_id",
        "ts",
        "step",
        *named(
            status=f"if({forest.is_fitted()}, 'fitted', 'fallback')", mean=forest.mean()
        ),
    )
    output_cols = ["item_id", "ts", "step", "status", "actual", "mean"]
    return restore_column_names(
        with_actuals(forecast_df, series_df).select(output_cols), spec
    )
