"""Jobs for time-based train/test splits and feature engineering."""

from __future__ import annotations

import logging
from dataclasses import asdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from ratecast.functions.expressions import named, quote_identifier
from ratecast.operators import features, feed, splits
from ratecast.operators.series import (
    KEYS_NOT_NULL,
    to_canonical_columns,
    input_column_names,
    aggregate_period_means,
    restore_column_names,
)
from ratecast.plans.inputs import (
    HOLIDAY_REGION,
    PAST_COVARIATES,
    read_holidays,
    read_series,
)
from ratecast.session import materialize, resolve_output_dir
from ratecast.settings import SeriesSpec
from ratecast.sources.catalog import publish_table, publish_view
from ratecast.sources.store import StoredTable, VersionLog
from ratecast.sources.tables import read_table

log = logging.getLogger(__name__)


def temporal_split(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    test_size: float = 0.1,
    output_dir: str | None = None,
) -> DataFrame:
    """Flag each item's earliest rows for training and the rest for testing, and log the split sizes.

    Rows with a null item or timestamp are excluded. Both splits are written with all source columns,
    as ``train`` and ``test``.
    """
    source_df = read_table(spark, source, spec.table)
    flagged, split_sizes = _split_by_item(_bind_all_columns(source_df, spec), test_size)
    log.info("%d training rows, %d test rows, %d set aside", *split_sizes)
    _write_splits(splits.split_by_train_flag(flagged)._asdict(), source_df, output_dir)
    return restore_column_names(
        flagged.select("item_id", "row_position", "ts", "value", "n_rows", "is_train"),
        spec,
    )


def train_test_export(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    test_size: float = 0.1,
    table_prefix: str = "series",
    output_dir: str | None = None,
) -> DataFrame:
    """Export the training, test and null-key rows, with all columns, as plain Parquet for external tools.

    Each split is written to ``<side>.parquet`` in the output directory. The first two are also registered
    in the catalog as ``<table_prefix>_train`` and ``<table_prefix>_test``. An existing export is replaced
    only after all three splits are written. NaN is converted to null.
    """
    source_df = read_table(spark, source, spec.table)
    canonical_df = _bind_all_columns(source_df, spec)
    flagged, split_sizes = _split_by_item(canonical_df, test_size)
    split_dfs = {
        **splits.split_by_train_flag(flagged)._asdict(),
        "set_aside": canonical_df.filter(f"NOT ({KEYS_NOT_NULL})"),
    }
    paths = _write_splits(split_dfs, source_df, output_dir)
    for split in splits.TrainTestSplit._fields:
        publish_table(spark, f"{table_prefix}_{split}", paths[split])
    for (split, path), n_rows in zip(paths.items(), split_sizes):
        log.info("%s: %d rows at %s", split, n_rows, path)
    exported = (
        spark.read.parquet(path).select(F.lit(split).alias("side"), "*")
        for split, path in paths.items()
    )
    return reduce(DataFrame.union, exported)


def percent_rank_split(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    train_rank: float = 0.8,
) -> DataFrame:
    """Select each item's earliest rows by timestamp percent rank, keeping rows with the same date together."""
    canonical_df = to_canonical_columns(
        read_table(spark, source, spec.table), spec, spec.covariates
    )
    return restore_column_names(
        splits.earliest_rows(canonical_df, train_rank), spec, spec.covariates
    )


def sequential_holdout(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    holdout: float = 0.2,
    output_dir: str | None = None,
) -> DataFrame:
    """Hold out the latest rows at a global cutoff date, and return each date's row count and train flag.

    Both splits are written with all source columns, as ``train`` and ``test``.
    """
    source_df = read_table(spark, source, spec.table)
    canonical_df = _bind_all_columns(source_df, spec)
    _write_splits(
        splits.split_by_train_flag(
            splits.split_at_global_cutoff(canonical_df, holdout)
        )._asdict(),
        source_df,
        output_dir,
    )
    return restore_column_names(splits.holdout_calendar(canonical_df, holdout), spec)


def lag_feature_view(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    view_name: str = "lag_features",
) -> DataFrame:
    """Register and return a temporary view of day-of-week, lag and rolling features for every series."""
    restore_column_names(
        features.lag_features(read_series(spark, source, spec)), spec
    ).createOrReplaceTempView(view_name)
    return spark.table(view_name)


def durable_feature_view(
    spark: SparkSession,
    source: str,
    *,
    table_name: str = "current_series",
    view_name: str = "current_features",
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the series as a catalog table with a persistent lag feature view, then upsert the feed.

    The view is not materialized, so it reflects inserts and updates immediately. Later processes can read
    both by name through the ``catalog:`` source. Returns the view as read from a new session.
    """
    spec = SeriesSpec()
    stored_table = StoredTable(spark, output_dir, table_name)
    series = stored_table.replace(
        restore_column_names(read_series(spark, source).drop("n_rows"), spec)
    )
    publish_table(spark, table_name, stored_table.plain_path())
    publish_view(
        spark,
        view_name,
        features.lag_feature_query(table_name, spec.target),
        [table_name],
    )

    latest_deliveries = feed.get_latest_deliveries(
        feed.validate_deliveries(read_table(spark, source, "series_feed"))
    )
    updates = restore_column_names(latest_deliveries, spec).select(series.columns)
    stored_table.replace(
        series.join(updates, feed.DAY_KEY, "left_anti").unionByName(updates)
    )
    spark.catalog.refreshTable(table_name)
    new_session = spark.newSession()
    new_session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return new_session.table(view_name)


def scaled_features(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(),
    holdout: float = 0.2,
    output_dir: str | None = None,
) -> DataFrame:
    """Standardize the lag features with a scaler fit on the training split, and save the scaler for inference."""
    features_df = splits.split_at_global_cutoff(
        materialize(features.lag_features(read_series(spark, source, spec))), holdout
    )
    scaler = features.FeatureScaler.fit(features_df.filter("is_train"))
    VersionLog(spark, output_dir, "feature_scaler").publish({"notes": asdict(scaler)})
    return restore_column_names(
        features_df.select(
            "item_id", "ts", "is_train", *named(**scaler.inputs()), "value"
        ),
        spec,
    )


def load_scaler(spark: SparkSession, output_dir: str) -> features.FeatureScaler:
    """Load the latest scaler that ``scaled_features`` saved to ``output_dir``."""
    return features.FeatureScaler(
        **VersionLog(spark, output_dir, "feature_scaler").require_latest()["notes"]
    )


def calendar_lag_features(
    spark: SparkSession,
    source: str,
    *,
    spec: SeriesSpec = SeriesSpec(past_covariates=PAST_COVARIATES),
    horizon: int = 10,
    holiday_region: str = HOLIDAY_REGION,
) -> DataFrame:
    """Build calendar-day lag features, a holiday flag and lagged past covariates.

    Past covariates are lagged by the horizon, so that they are known for every day of a forecast.
    """
    holidays = read_holidays(spark, source, holiday_region, spec)
    covariates = spec.past_covariates
    daily_means = aggregate_period_means(
        read_table(spark, source, spec.table), spec, covariates
    )
    lag_specs = {
        f"{name}_lag_{horizon}": (alias, horizon)
        for name, alias in zip(covariates, input_column_names(covariates))
    }
    features_df = features.calendar_lag_features(daily_means, lag_specs)
    flagged = features_df.join(holidays, "ts", "left").select(
        *features_df.columns, *named(is_holiday="holiday_names IS NOT NULL")
    )
    return restore_column_names(flagged, spec)


def _bind_all_columns(table: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Apply ``to_canonical_columns``, passing all source columns through under positional aliases with NaN as null."""

    def nan_to_null(name: str, dtype: str) -> Column:
        column = F.col(quote_identifier(name))
        return (
            F.when(~F.isnan(column), column) if dtype in ("float", "double") else column
        )

    passthrough_cols = [
        nan_to_null(*field).alias(alias)
        for field, alias in zip(table.dtypes, input_column_names(table.columns))
    ]
    return to_canonical_columns(table, spec, carried=passthrough_cols)


def _split_by_item(rows: DataFrame, test_size: float) -> tuple[DataFrame, list[int]]:
    """Return rows flagged with ``is_train``, plus train, test and null-key row counts. Other columns break ties."""
    *split_sizes, max_item_rows = splits.split_sizes(rows, test_size).first()
    atomic_fields = (
        field
        for field in rows.drop("item_id", "ts", "value").schema
        if isinstance(field.dataType, AtomicType)
    )
    tiebreak_cols = [
        field.name for field in atomic_fields if field.dataType != VariantType()
    ]
    return (
        materialize(
            splits.split_rows_by_item(rows, test_size, tiebreak_cols, max_item_rows)
        ),
        split_sizes,
    )


def _write_splits(
    split_dfs: dict[str, DataFrame], table: DataFrame, output_dir: str | None
) -> dict[str, str]:
    """Stage all splits with the source table's columns before committing any, and return their paths."""
    base_dir = resolve_output_dir(table.sparkSession, output_dir)
    aliases = input_column_names(table.columns)
    targets = {
        split: StoredTable(table.sparkSession, base_dir, split) for split in split_dfs
    }
    staged = {
        split: targets[split].stage(df.select(aliases).toDF(*table.columns))
        for split, df in split_dfs.items()
    }
    for split, record in staged.items():
        targets[split].commit(record)
    return {split: targets[split].plain_path() for split in split_dfs}
