"""Convert tables to time series and resample them to a regular frequency.

Throughout the library, a *series* table has the columns ``item_id``, ``ts`` and ``value``, with one
finite value per item and period. Series length is bounded by the number of calendar periods,
regardless of the raw row count, so it is safe to sort or fit a series within a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ratecast.functions.calendar import DAY, Frequency
from ratecast.functions.expressions import (
    ALL_ROWS,
    finite_or_null,
    is_finite,
    named,
    not_null,
    quote_identifier,
    stable_mean,
)
from ratecast.session import get_parallelism
from ratecast.settings import SeriesSpec
from ratecast.sources.tables import require_columns

KEYS_NOT_NULL = not_null("item_id", "ts")

# Per-series window specs. The full-frame window is also ordered so that both share one sort.
ITEM_TIME_WINDOW = "PARTITION BY item_id ORDER BY ts"
FULL_ITEM_WINDOW = f"{ITEM_TIME_WINDOW} {ALL_ROWS}"


def to_canonical_columns(
    df: DataFrame,
    spec: SeriesSpec,
    input_cols: Sequence[str] = (),
    carried: Sequence[Column] = (),
) -> DataFrame:
    """Project to ``item_id``, ``ts`` and ``value``, plus ``input_cols`` as doubles ``x0``, ``x1``, ...

    Positional aliases prevent collisions between user and library column names. ``carried``
    columns are passed through unchanged.
    """
    require_columns(df.columns, dict.fromkeys([*spec.columns, *input_cols]))
    numeric_cols = {
        "value": spec.target,
        **dict(zip(input_column_names(input_cols), input_cols)),
    }
    return df.select(
        *named(
            item_id=quote_identifier(spec.item),
            ts=spec.grid.floor(quote_identifier(spec.time)),
        ),
        *named(
            **{
                alias: f"CAST({quote_identifier(name)} AS DOUBLE)"
                for alias, name in numeric_cols.items()
            }
        ),
        *carried,
    )


def input_column_names(input_cols: Sequence[str]) -> list[str]:
    """Return the aliases that ``to_canonical_columns`` assigns to the input columns."""
    return [f"x{index}" for index in range(len(input_cols))]


def restore_column_names(
    df: DataFrame, spec: SeriesSpec, input_cols: Sequence[str] = ()
) -> DataFrame:
    """Restore the source names of columns renamed by ``to_canonical_columns``."""
    source_names = {
        "item_id": spec.item,
        "ts": spec.time,
        "value": spec.target,
        **dict(zip(input_column_names(input_cols), input_cols)),
    }
    return df.toDF(*(source_names.get(column, column) for column in df.columns))


def add_numeric_covariates(df: DataFrame, spec: SeriesSpec) -> SeriesSpec:
    """Return a copy of the spec with all unassigned numeric columns added as past covariates."""
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    unassigned_cols = tuple(name for name in numeric_cols if name not in spec.columns)
    return replace(spec, past_covariates=(*spec.past_covariates, *unassigned_cols))


def cast_item_ids_to_string(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Cast the item ID column to string."""
    require_columns(df.columns, spec.columns)
    return df.withColumn(
        spec.item, F.expr(f"CAST({quote_identifier(spec.item)} AS STRING)")
    )


def to_series(
    df: DataFrame, spec: SeriesSpec, input_cols: Sequence[str] = ()
) -> DataFrame:
    """Average the finite target values per item and period, with their row count as ``n_rows``.

    Any ``input_cols`` are also averaged, and a row is included only if all of them are finite.
    """
    numeric_cols = ["value", *input_column_names(input_cols)]
    return (
        to_canonical_columns(df, spec, input_cols)
        .filter(f"{KEYS_NOT_NULL} AND {is_finite(*numeric_cols)}")
        .groupBy("item_id", "ts")
        .agg(
            *named(
                **{column: stable_mean(column) for column in numeric_cols},
                n_rows="count(*)",
            )
        )
    )


def aggregate_period_means(
    df: DataFrame, spec: SeriesSpec, input_cols: Sequence[str]
) -> DataFrame:
    """Like ``to_series``, but average each column independently, returning null if it has no finite values."""
    mean_exprs = {
        column: stable_mean(finite_or_null(column))
        for column in ["value", *input_column_names(input_cols)]
    }
    return (
        to_canonical_columns(df, spec, input_cols)
        .filter(KEYS_NOT_NULL)
        .groupBy("item_id", "ts")
        .agg(*named(**mean_exprs))
    )


def build_model_panel(df: DataFrame, spec: SeriesSpec, horizon: int) -> DataFrame:
    """Build the model input: period means of the target and all covariates, with past covariates lagged."""
    return lag_past_covariates(
        aggregate_period_means(df, spec, spec.covariates), spec, horizon
    )


def lag_past_covariates(panel: DataFrame, spec: SeriesSpec, horizon: int) -> DataFrame:
    """Lag past covariates by ``horizon`` periods so that they are available at every forecast step.

    The lag is applied per series, so downstream per-series operations can reuse its single shuffle by item.
    """
    past_cols = input_column_names(spec.covariates)[len(spec.known_covariates) :]
    if not past_cols:
        return panel
    shifted_ts = spec.grid.start(f"{spec.grid.period('ts')} + {horizon}")
    unlagged_cols = panel.drop("item_id", "ts", *past_cols).columns
    unlagged_exprs = {
        column: f"first(if(is_moved, NULL, {column}), true)" for column in unlagged_cols
    }
    lagged_exprs = {
        column: f"first(if(is_moved, {column}, NULL), true)" for column in past_cols
    }
    return (
        repartition_by_item(panel)
        .selectExpr("*", "explode(array(false, true)) AS is_moved")
        .groupBy("item_id", *named(ts=f"if(is_moved, {shifted_ts}, ts)"))
        .agg(*named(**unlagged_exprs, **lagged_exprs))
    )


def repartition_by_item(series: DataFrame) -> DataFrame:
    """Repartition by ``item_id`` so that per-series operations use all cores.

    This replaces the shuffle a window would trigger, which adaptive query execution sizes by
    bytes alone. Spark skips it if the data is already partitioned this way.
    """
    return series.repartition(get_parallelism(series.sparkSession), "item_id")


def with_period(series: DataFrame, frequency: Frequency) -> DataFrame:
    """Add a ``period`` column containing the period index of ``ts``."""
    return series.selectExpr("*", f"{frequency.period('ts')} AS period")


def forward_fill_periods(
    df: DataFrame, keys: Sequence[str], max_lag: int | None = None
) -> DataFrame:
    """Forward-fill missing periods between consecutive rows of each group, incrementing ``period``.

    ``age`` is 0 on original rows and increments through a gap. ``max_lag`` caps the rows filled per
    gap, since longer gaps are indistinguishable to lags of up to that length.
    """
    gap_expr = f"coalesce(lead(period) OVER (PARTITION BY {', '.join(keys)} ORDER BY period) - period - 1, 0)"
    return (
        df.select(
            "*", *named(gap=f"least({gap_expr}, {max_lag})" if max_lag else gap_expr)
        )
        .selectExpr("*", "explode(sequence(0, gap)) AS age")
        .withColumn("period", F.expr("period + age"))
        .drop("gap")
    )


def regularize(series: DataFrame, frequency: Frequency = DAY) -> DataFrame:
    """Return one row per period from each item's first observation to its last, forward-filling gaps."""
    return forward_fill_periods(
        with_period(repartition_by_item(series), frequency), ["item_id"]
    ).select(
        "item_id",
        *named(
            ts=frequency.start("period"),
            value="value",
            n_rows="if(age = 0, n_rows, 0)",
            is_filled="age > 0",
        ),
        "age",
    )


def fill_with_zeros(
    counts: DataFrame, frequency: Frequency, end_time_expr: str
) -> DataFrame:
    """Zero-fill missing counts from each item's first period through the period of ``end_time_expr``."""
    end_rows = counts.select(
        "item_id", *named(value="0D", period=frequency.period(end_time_expr))
    ).distinct()
    period_groups = (
        with_period(counts, frequency)
        .select(end_rows.columns)
        .union(end_rows)
        .groupBy("item_id", "period")
    )
    filled_df = forward_fill_periods(
        repartition_by_item(period_groups.agg(*named(value="sum(value)"))), ["item_id"]
    )
    return filled_df.select(
        "item_id", *named(ts=frequency.start("period"), value="if(age = 0, value, 0)")
    )


def resample(series: DataFrame, frequency: Frequency) -> DataFrame:
    """Downsample a series by averaging, then forward-fill gaps. ``n_rows`` counts the values per period."""
    period_groups = repartition_by_item(series).groupBy(
        "item_id", *named(ts=frequency.floor("ts"))
    )
    return regularize(
        period_groups.agg(*named(value="avg(value)", n_rows="count(*)")), frequency
    )


def with_actuals(
    forecasts: DataFrame, series: DataFrame, how: str = "left"
) -> DataFrame:
    """Join observed values to forecasts on ``item_id`` and ``ts``, as ``actual``."""
    return forecasts.join(
        series.selectExpr("item_id", "ts", "value AS actual"), ["item_id", "ts"], how
    )
