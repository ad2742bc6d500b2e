"""Jobs that load, validate and transform stored series."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ratecast.functions.calendar import frequency_named
from ratecast.functions.expressions import named, quote_identifier
from ratecast.operators import (
    anomalies,
    decomposition,
    diagnostics,
    feed,
    gaps,
    profiles,
)
from ratecast.operators.series import (
    to_canonical_columns,
    input_column_names,
    regularize,
    resample,
    restore_column_names,
)
from ratecast.plans.inputs import COVARIATES, HOLIDAY_REGION, read_holidays, read_series
from ratecast.session import materialize, resolve_output_dir
from ratecast.settings import SeriesSpec
from ratecast.sources.store import StoredTable
from ratecast.sources.tables import read_table, require_columns

log = logging.getLogger(__name__)


def missing_dates_check(
    spark: SparkSession, source: str, *, spec: SeriesSpec = SeriesSpec()
) -> DataFrame:
    """List the periods within a table's date range that have no rows.

    Only the time column is read, so one item's rows can mask another item's gap. The summary is
    logged even if no periods are missing.
    """
    counts_df = materialize(_count_rows_per_period(spark, source, spec))
    summary = gaps.calendar_summary(counts_df, spec.grid).first().asDict()
    log.info(
        "Calendar of %s: %s",
        spec.table,
        ", ".join(f"{name}={value}" for name, value in summary.items()),
    )
    return gaps.missing_periods(counts_df, spec.grid)


def calendar_summary(
    spark: SparkSession, source: str, *, spec: SeriesSpec = SeriesSpec()
) -> DataFrame:
    """Summarize a table's date coverage in exactly one row, to support alerting on ``n_missing``."""
    return gaps.calendar_summary(_count_rows_per_period(spark, source, spec), spec.grid)


def series_coverage_profile(
    spark: SparkSession, source: str, *, spec: SeriesSpec = SeriesSpec()
) -> DataFrame:
    """Profile each series' date range and its expected, present, missing, duplicated and usable days."""
    canonical_df = to_canonical_columns(read_table(spark, source, spec.table), spec)
    return restore_column_names(gaps.coverage_by_item(canonical_df, spec.grid), spec)


def series_gap_runs(
    spark: SparkSession, source: str, *, spec: SeriesSpec = SeriesSpec()
) -> DataFrame:
    """Find runs of consecutive missing days in each series and distinguish them from table-wide outages."""
    canonical_df = to_canonical_columns(read_table(spark, source, spec.table), spec)
    return restore_column_names(gaps.find_gaps(canonical_df, spec.grid), spec)


def regularize_daily(
    spark: SparkSession, source: str, *, spec: SeriesSpec = SeriesSpec()
) -> DataFrame:
    """Return one row per series and day. Duplicates are averaged; gaps are forward-filled and flagged."""
    regularized_df = regularize(read_series(spark, source, spec), spec.grid)
    return restore_column_names(
        regularized_df.withColumnRenamed("age", "days_stale"), spec
    )


def resample_week_month(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    frequencies: tuple[str, ...] = ("week", "month"),
) -> DataFrame:
    """Resample each series to weekly and monthly means, forward-filling missing periods."""
    series_df = read_series(spark, source, spec)
    resampled_dfs = (
        resample(series_df, frequency).selectExpr(
            "item_id",
            f"'{frequency.name}' AS freq",
            "ts AS period_start",
            "n_rows AS n_days",
            "value",
            "is_filled",
        )
        for frequency in map(frequency_named, frequencies)
    )
    return restore_column_names(reduce(DataFrame.unionByName, resampled_dfs), spec)


def series_feed_load(
    spark: SparkSession, source: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write valid deliveries to a typed table, quarantine the rest, and return each delivery's status."""
    base_dir = resolve_output_dir(spark, output_dir)
    validation_df = feed.validate_deliveries(read_table(spark, source, "series_feed"))
    valid_df = (
        feed.to_typed_deliveries(validation_df.filter("status = 'ok'"))
        .drop("status")
        .distinct()
    )
    accepted_df = StoredTable(spark, base_dir, "deliveries").replace(valid_df)
    rejected_df = StoredTable(spark, base_dir, "deliveries_quarantine").replace(
        feed.get_rejected_deliveries(validation_df)
    )
    typed_rejected_df = feed.to_typed_deliveries(feed.validate_deliveries(rejected_df))
    return accepted_df.selectExpr("*", "'ok' AS status").unionByName(typed_rejected_df)


def series_upsert(
    spark: SparkSession, source: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's latest valid delivery for each item and day into the stored series.

    The target table is initialized from ``daily_series`` on the first run. Only changed days are
    written, so the merge is idempotent.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    target_table = StoredTable(spark, base_dir, "merged_series")
    if not target_table.exists():
        target_table.upsert(
            feed.as_merge_target(read_series(spark, source)), feed.DAY_KEY
        )
    validation_df = feed.validate_deliveries(read_table(spark, source, "series_feed"))
    StoredTable(spark, base_dir, "merged_series_quarantine").upsert(
        feed.get_rejected_deliveries(validation_df), ["delivery_id"]
    )
    target_table.upsert(
        feed.merge_changes(
            target_table.read(), feed.get_latest_deliveries(validation_df)
        ),
        feed.DAY_KEY,
    )
    return target_table.read().selectExpr(
        "item_id", "ts", "value AS trip_per_user", "delivery_id", "outcome"
    )


def series_autocorrelation(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    max_lag: int = 14,
) -> DataFrame:
    """Compute each series' autocorrelation to help choose lag features, seasonality and ARIMA orders."""
    return restore_column_names(
        diagnostics.autocorrelation(
            read_series(spark, source, spec), max_lag, spec.grid
        ),
        spec,
    )


def stationarity_check(
    spark: SparkSession, source: str, *, spec: SeriesSpec = SeriesSpec()
) -> DataFrame:
    """Test each series for level stationarity and recommend a differencing order."""
    return restore_column_names(
        diagnostics.stationarity(read_series(spark, source, spec)), spec
    )


def holiday_effects(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    holiday_region: str = HOLIDAY_REGION,
) -> DataFrame:
    """Estimate each holiday's effect on each daily series after removing trend and weekly seasonality."""
    holidays_df = read_holidays(spark, source, holiday_region, spec)
    return restore_column_names(
        decomposition.holiday_effects(read_series(spark, source, spec), holidays_df),
        spec,
    )


def trend_weekly_decomposition(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    holiday_region: str = HOLIDAY_REGION,
) -> DataFrame:
    """Decompose each daily series into a linear trend, weekly seasonality, holiday effects and a remainder."""
    holidays_df = read_holidays(spark, source, holiday_region, spec)
    return restore_column_names(
        decomposition.decompose(read_series(spark, source, spec), holidays_df), spec
    )


def spike_dip_cleaning(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    holiday_region: str = HOLIDAY_REGION,
    scales: float = 5.0,
) -> DataFrame:
    """Detect one-day spikes and dips in daily series and add cleaned training values, leaving holidays unchanged."""
    holidays_df = read_holidays(spark, source, holiday_region, spec)
    return restore_column_names(
        anomalies.clean_spikes(read_series(spark, source, spec), holidays_df, scales),
        spec,
    )


def level_shift_detection(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    holiday_region: str = HOLIDAY_REGION,
    min_side: int = 28,
) -> DataFrame:
    """Detect the strongest level shift in each daily series. Training on pre-shift history would bias a model."""
    holidays_df = read_holidays(spark, source, holiday_region, spec)
    return restore_column_names(
        anomalies.detect_level_shifts(
            read_series(spark, source, spec), holidays_df, min_side
        ),
        spec,
    )


def training_input_profile(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    inputs: tuple[str, ...] = COVARIATES,
    train_rank: float = 0.8,
) -> DataFrame:
    """Profile the target and input columns over each series' training period, including missing value counts."""
    canonical_df = to_canonical_columns(
        read_table(spark, source, spec.table), spec, inputs
    )
    profile_df = profiles.profile_by_item(
        profiles.training_rows(canonical_df, train_rank),
        _input_name_mapping(spec, inputs),
    )
    return restore_column_names(profile_df, spec)


def approx_input_quantiles(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    inputs: tuple[str, ...] = COVARIATES,
    percents: tuple[int, ...] = (1, 10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute approximate quantiles of the target and input columns across all series."""
    canonical_df = to_canonical_columns(
        read_table(spark, source, spec.table), spec, inputs
    )
    return profiles.estimate_quantiles(
        canonical_df, _input_name_mapping(spec, inputs), percents
    )


def _count_rows_per_period(
    spark: SparkSession, source: str, spec: SeriesSpec
) -> DataFrame:
    source_df = read_table(spark, source, spec.table)
    require_columns(source_df.columns, [spec.time], spec.table)
    return gaps.rows_per_period(
        source_df.select(*named(ts=spec.grid.floor(quote_identifier(spec.time))))
    )


def _input_name_mapping(spec: SeriesSpec, inputs: tuple[str, ...]) -> dict[str, str]:
    return {"value": spec.target, **dict(zip(input_column_names(inputs), inputs))}
