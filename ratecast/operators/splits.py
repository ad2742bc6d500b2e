"""Three time-based train/test split strategies. Cutoffs differ slightly, and each model family uses its own."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.expressions import double, named
from ratecast.operators.gaps import rows_per_period
from ratecast.operators.joins import lookup_join
from ratecast.operators.ranking import with_row_position
from ratecast.operators.series import (
    KEYS_NOT_NULL,
    ITEM_TIME_WINDOW,
    FULL_ITEM_WINDOW,
    repartition_by_item,
)
from ratecast.settings import require_fraction


class TrainTestSplit(NamedTuple):
    """The train and test DataFrames produced by a split."""

    train: DataFrame
    test: DataFrame


def split_by_train_flag(df: DataFrame) -> TrainTestSplit:
    """Split rows into train and test sets by their ``is_train`` flag."""
    return TrainTestSplit(
        df.filter("is_train").drop("is_train"),
        df.filter("NOT is_train").drop("is_train"),
    )


def train_size(row_count_expr: str, test_size: float) -> str:
    """Build a SQL expression for the training row count, computed in double precision and rounded down."""
    require_fraction("test_size", test_size)
    return f"floor({row_count_expr} * {double(1.0 - test_size)})"


def split_rows_by_item(
    rows: DataFrame,
    test_size: float,
    tie_breakers: Sequence[str] = (),
    max_item_rows: int | None = None,
) -> DataFrame:
    """Flag each item's earliest raw rows as ``is_train``, ordering by period, value and then ``tie_breakers``.

    Pass the ``largest`` value from ``split_sizes`` as ``max_item_rows`` to avoid recounting rows per item.
    """
    ranked_df = with_row_position(
        _clean_keyed_rows(rows),
        ["item_id"],
        ["ts", "value", *tie_breakers],
        largest=max_item_rows,
    )
    return ranked_df.selectExpr(
        "*", f"row_position < {train_size('n_rows', test_size)} AS is_train"
    )


def split_sizes(rows: DataFrame, test_size: float) -> DataFrame:
    """Count the train, test and excluded rows of ``split_rows_by_item``, and the maximum valid rows per item."""
    n_train = train_size("n_kept", test_size)
    count_exprs = {
        "n_train": n_train,
        "n_test": f"n_kept - {n_train}",
        "n_set_aside": "n_rows - n_kept",
    }
    total_exprs = {
        name: f"coalesce(sum({expr}), 0)" for name, expr in count_exprs.items()
    }
    return (
        rows.groupBy("item_id")
        .agg(*named(n_rows="count(*)", n_kept=f"count_if({KEYS_NOT_NULL})"))
        .agg(*named(**total_exprs, largest="coalesce(max(n_kept), 0)"))
    )


def with_series_counts(series: DataFrame) -> DataFrame:
    """Add each item's running row count ``n_history`` (including the current row) and total count ``n_total``."""
    count_cols = named(
        n_history=f"row_number() OVER ({ITEM_TIME_WINDOW})",
        n_total=f"count(*) OVER ({FULL_ITEM_WINDOW})",
    )
    return repartition_by_item(series).select("*", *count_cols)


def split_series(series: DataFrame, test_size: float) -> DataFrame:
    """Apply ``with_series_counts``, then add each item's training size ``n_train`` and the ``is_train`` flag."""
    n_train = train_size("n_total", test_size)
    return with_series_counts(series).select(
        "*", *named(n_train=n_train, is_train=f"n_history <= {n_train}")
    )


def earliest_rows(rows: DataFrame, max_rank: float) -> DataFrame:
    """Return raw rows whose per-item percent rank by time, ``time_rank``, is at most ``max_rank``.

    Rows in the same period share a rank, so ranks are derived from per-period row counts to avoid
    sorting the raw rows.
    """
    valid_df = _clean_keyed_rows(rows)
    rank_expr = f"(sum(n) OVER ({ITEM_TIME_WINDOW}) - n) / greatest(sum(n) OVER ({FULL_ITEM_WINDOW}) - 1, 1)"
    period_ranks = (
        valid_df.groupBy("item_id", "ts")
        .agg(*named(n="count(*)"))
        .selectExpr("item_id", "ts", f"{rank_expr} AS time_rank")
        .filter(f"time_rank <= {double(max_rank)}")
    )
    return lookup_join(valid_df, period_ranks, ["item_id", "ts"])


def earliest_periods(series: DataFrame, max_rank: float) -> DataFrame:
    """Return the periods of each series whose percent rank by time is at most ``max_rank``."""
    ranked_df = repartition_by_item(series).selectExpr(
        "*", f"percent_rank() OVER ({ITEM_TIME_WINDOW}) AS time_rank"
    )
    return ranked_df.filter(f"time_rank <= {double(max_rank)}").drop("time_rank")


def holdout_calendar(rows: DataFrame, test_size: float) -> DataFrame:
    """Compute each period's row count, cumulative row count and ``is_train`` flag for a global cutoff.

    A period is in the training set if its cumulative count does not exceed the training fraction of all
    rows. The window runs over one row per period, so its size is bounded by the number of periods.
    """
    return rows_per_period(rows.filter("ts IS NOT NULL")).select(
        "*",
        *named(
            running_rows="sum(n_rows) OVER (ORDER BY ts)",
            is_train=f"sum(n_rows) OVER (ORDER BY ts) <= {train_size('sum(n_rows) OVER ()', test_size)}",
        ),
    )


def split_at_global_cutoff(rows: DataFrame, test_size: float) -> DataFrame:
    """Drop rows with a null ``ts`` and set ``is_train`` using the cutoff from ``holdout_calendar``."""
    # Collect the cutoff as a string so that the driver's time zone cannot shift it.
    cutoff = (
        holdout_calendar(rows, test_size)
        .filter("is_train")
        .selectExpr("CAST(max(ts) AS STRING)")
        .first()[0]
    )
    is_train = (
        F.lit(False)
        if cutoff is None
        else F.col("ts") <= F.lit(cutoff).cast(rows.schema["ts"].dataType)
    )
    return rows.filter("ts IS NOT NULL").withColumn("is_train", is_train)


def _clean_keyed_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(KEYS_NOT_NULL).withColumn(
        "value", F.expr("if(isnan(value), NULL, value)")
    )
