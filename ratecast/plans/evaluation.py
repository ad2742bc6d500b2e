"""Jobs that validate, score, ensemble and chart forecasts from external models."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.operators import (
    bands,
    ensemble,
    forecast_log,
    overlays,
    scoring,
    tracking,
)
from ratecast.operators.series import with_actuals
from ratecast.plans.inputs import read_forecasts, read_series
from ratecast.session import create_local_df, materialize, resolve_output_dir
from ratecast.sources.charts import store_charts
from ratecast.sources.runs import RunLog
from ratecast.sources.store import StoredTable
from ratecast.sources.tables import read_table

_UNUSABLE = "status IN ('no_mean', 'incomplete')"


def forecast_log_validation(
    spark: SparkSession, source: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write usable forecasts with quantile crossing repaired, and quarantine the rest.

    Returns all deduplicated forecasts with their validation status.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    # Validate before deduplicating so that each write shuffles only its own rows.
    validated = forecast_log.validate_forecasts(
        read_table(spark, source, "forecast_log")
    )
    valid, invalid = (
        forecast_log.deduplicate_forecasts(validated.filter(cond))
        for cond in (f"NOT {_UNUSABLE}", _UNUSABLE)
    )
    usable = StoredTable(spark, base_dir, "usable_forecasts").replace(
        forecast_log.repair_forecasts(valid)
    )
    quarantined = StoredTable(spark, base_dir, "forecasts_quarantine").replace(
        invalid.withColumnRenamed("status", "reason")
    )
    unusable = forecast_log.repair_forecasts(
        quarantined.withColumnRenamed("reason", "status")
    )
    return usable.unionByName(unusable).drop("origin_date")


def window_rmse(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's RMSE per backtest window and the unweighted mean across its windows."""
    model_window = "OVER (PARTITION BY model_name)"
    return scoring.window_errors(
        _read_forecasts_with_actuals(spark, source)
    ).selectExpr(
        "*",
        f"count(*) {model_window} AS n_windows",
        f"avg(rmse) {model_window} AS avg_rmse",
    )


def quantile_loss_leaderboard(
    spark: SparkSession, source: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rank the models by weighted quantile loss and publish the ranking as JSON.

    Raises ``ValueError`` if no model can be scored, leaving the existing leaderboard unchanged.
    """
    leaderboard = materialize(
        scoring.leaderboard(_read_forecasts_with_actuals(spark, source))
    )
    if leaderboard.isEmpty():
        raise ValueError(
            "The leaderboard is empty: no forecast has nine quantiles and a non-zero actual"
        )
    return StoredTable(spark, output_dir, "leaderboard").replace(
        leaderboard.orderBy("model_rank"), file_format="json"
    )


def run_metrics_log(
    spark: SparkSession,
    source: str,
    *,
    experiment: str = "received_forecasts",
    run_id: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Log per-model error metrics and the best score as a run, tagged with the best model's name."""
    joined = _read_forecasts_with_actuals(spark, source)
    metrics = materialize(
        tracking.metric_rows(scoring.window_errors(joined), scoring.leaderboard(joined))
    )
    best_row = metrics.filter(f"metric_key = '{tracking.BEST_SCORE_KEY}'").first()
    run_id = run_id or uuid.uuid4().hex
    run_log = RunLog(spark, output_dir)
    run_log.log(
        experiment,
        run_id,
        metrics,
        {tracking.BEST_MODEL_TAG: best_row and best_row.model_name},
    )
    return run_log.metrics_of(experiment, run_id)


def best_model_per_item(spark: SparkSession, source: str) -> DataFrame:
    """Return the best model and the runner-up for each series, with their losses."""
    return scoring.best_model_by_item(_read_forecasts_with_actuals(spark, source))


def quantile_calibration(spark: SparkSession, source: str) -> DataFrame:
    """Compare the empirical coverage of each model's quantiles with their nominal levels."""
    return scoring.calibration(_read_forecasts_with_actuals(spark, source))


def error_by_horizon(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's error, bias and prediction interval coverage by forecast horizon in days."""
    return scoring.errors_by_step(_read_forecasts_with_actuals(spark, source))


def scaled_error_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute scale-free error metrics per model and series, so series of different magnitudes are comparable."""
    series = read_series(spark, source)
    scales = scoring.seasonal_scale(series, read_table(spark, source, "forecast_log"))
    return scoring.scale_free_errors(
        with_actuals(read_forecasts(spark, source), series), scales
    )


def residual_quantile_bands(spark: SparkSession, source: str) -> DataFrame:
    """Add 80% prediction intervals to the latest window's forecasts, using each model's earlier residuals."""
    latest_window = F.lit(
        read_table(spark, source, "forecast_log").agg(F.max("window_no")).first()[0]
    )
    deciles = bands.error_deciles(
        _read_forecasts_with_actuals(spark, source).filter(
            F.col("window_no") < latest_window
        )
    )
    return bands.with_error_band(
        read_forecasts(spark, source).filter(F.col("window_no") == latest_window),
        deciles,
    )


def ensemble_weight_search(
    spark: SparkSession, source: str, *, picks: int = ensemble.PICKS
) -> DataFrame:
    """Learn ensemble weights for the models by greedy forward selection on weighted quantile loss."""
    points, models = ensemble.side_by_side(
        read_table(spark, source, "forecast_log"), read_series(spark, source)
    )
    fit = ensemble.select_greedily(points, models, ensemble.METRICS["WQL"], picks)
    rows = [
        (model, fit.weights[model], fit.own_losses[model], fit.loss, fit.n_points)
        for model in models
        if fit
    ]
    schema = "model_name string, weight double, own_loss double, ensemble_loss double, n_points bigint"
    return create_local_df(spark, rows, schema)


def ensemble_forecast(
    spark: SparkSession, source: str, *, first_window: int = 2
) -> DataFrame:
    """Combine the models' forecasts, weighted by their inverse MSE in window 0.

    Starts at ``first_window`` because earlier windows overlap the dates used to fit the weights.
    """
    weights = ensemble.inverse_error_weights(
        _read_forecasts_with_actuals(spark, source).filter("window_no = 0")
    )
    return ensemble.combine(
        read_forecasts(spark, source).filter(F.col("window_no") >= first_window),
        weights,
    )


def backtest_overlay(
    spark: SparkSession,
    source: str,
    *,
    history: int = 30,
    output_dir: str | None = None,
) -> DataFrame:
    """Write backtest chart data: ``history`` days of actuals, then each forecast and its prediction interval."""
    overlay = overlays.backtest_overlay(
        read_forecasts(spark, source), read_series(spark, source), history
    )
    return store_charts(StoredTable(spark, output_dir, "backtest_charts"), overlay)


def forecast_overlay(spark: SparkSession, source: str) -> DataFrame:
    """Return forecast chart data: each series' history, then the best model's latest forecast."""
    forecasts = read_forecasts(spark, source)
    series = read_series(spark, source)
    best_model = (
        scoring.leaderboard(with_actuals(forecasts, series))
        .filter("is_best")
        .select("model_name")
    )
    overlay = overlays.forecast_overlay(
        forecasts.filter(F.col("model_name") == best_model.scalar()), series
    )
    return overlay.withColumnRenamed("value", "trip_per_user")


def _read_forecasts_with_actuals(spark: SparkSession, source: str) -> DataFrame:
    return with_actuals(
        read_forecasts(spark, source), read_series(spark, source), "inner"
    )
