"""Streaming jobs that update features and forecast scores as series values and corrections arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions.expressions import named
from ratecast.operators import feed, scoring
from ratecast.operators.features import next_day_features
from ratecast.operators.series import with_actuals
from ratecast.plans.inputs import read_forecasts
from ratecast.session import materialize, resolve_output_dir
from ratecast.sources.store import StoredTable
from ratecast.sources.tables import stream_table
from ratecast.streaming.runner import run_streaming_updates


def stream_latest_features(
    spark: SparkSession,
    source: str,
    *,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update each series' features for its next prediction, and quarantine invalid deliveries.

    Each batch reads stored values only for its own dates, and takes each series' latest seven values
    from the features table.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    features_table = StoredTable(spark, base_dir, "latest_features")
    values_table = StoredTable(spark, base_dir, "latest_features_values")
    quarantine_table = StoredTable(spark, base_dir, "latest_features_quarantine")

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        quarantine_table.upsert(
            feed.get_rejected_deliveries(batch_df), ["delivery_id"], batch=batch
        )
        updates_df = materialize(feed.get_latest_deliveries(batch_df))
        existing_df = _read_existing_values(values_table, updates_df).join(
            updates_df, feed.DAY_KEY, "left_semi"
        )
        merged_df = _latest(existing_df, updates_df).join(
            existing_df.select(*feed.DAY_KEY, *named(is_new="false")),
            feed.DAY_KEY,
            "left",
        )
        features_df = next_day_features(
            merged_df.fillna({"is_new": True}),
            features_table.read() if features_table.exists() else None,
        )
        # Write the features first: once the values are stored, new days are indistinguishable from existing ones.
        features_table.upsert(features_df, ["item_id"], batch=batch)
        _append_values(values_table, updates_df, batch)

    deliveries_df = feed.validate_deliveries(stream_table(spark, source, "series_feed"))
    return run_streaming_updates(
        features_table, deliveries_df, process_batch, interval
    ).drop("latest")


def stream_forecast_monitor(
    spark: SparkSession,
    source: str,
    *,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the RMSE and prediction interval misses per model and window as actuals arrive.

    Each batch rescores the affected dates from scratch, so a correction fully replaces the old value.
    Forecasts and values for other dates are not read.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    scores_table = StoredTable(spark, base_dir, "forecast_monitor")
    values_table = StoredTable(spark, base_dir, "forecast_monitor_values")
    daily_sums_table = StoredTable(spark, base_dir, "forecast_monitor_days")
    forecasts_df = read_forecasts(spark, source)

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        updates_df = materialize(feed.get_latest_deliveries(batch_df))
        _append_values(values_table, updates_df, batch)
        is_affected = _date_partition_filter(updates_df)
        matched_df = with_actuals(
            forecasts_df.filter(is_affected),
            values_table.read().filter(is_affected),
            "inner",
        )
        daily_sums_table.upsert(
            scoring.daily_error_sums(matched_df),
            ["model_name", "window_no", "ts"],
            batch=batch,
        )
        scores_table.replace(scoring.totals_by_window(daily_sums_table.read()))

    return run_streaming_updates(
        scores_table,
        feed.validate_deliveries(stream_table(spark, source, "series_feed")),
        process_batch,
        interval,
    )


def _date_partition_filter(updates_df: DataFrame) -> Column:
    """Build a filter on the dates in ``updates_df``, using literals so that Spark can prune partitions."""
    days = updates_df.selectExpr("collect_set(string(ts))").first()[0]
    return F.expr(f"ts IN ({', '.join(f"DATE '{day}'" for day in days) or 'NULL'})")


def _read_existing_values(values: StoredTable, updates_df: DataFrame) -> DataFrame:
    return (
        values.read().filter(_date_partition_filter(updates_df))
        if values.exists()
        else updates_df.limit(0)
    )


def _latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    return existing_df.sparkSession.sql(
        feed.LATEST_DELIVERIES_SQL, rows=existing_df.unionByName(updates_df)
    )


def _append_values(values: StoredTable, updates_df: DataFrame, batch: int) -> None:
    values.append(
        updates_df.hint("rebalance", "ts"),
        batch=batch,
        partition_by=["ts"],
        fold=feed.LATEST_DELIVERIES_SQL,
    )
