"""Forecast evaluation metrics and model ranking.

``eval_df`` contains forecasts joined to their ``actual`` values. Rows with a null actual, or without
the values that a metric requires, are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratecast.functions.expressions import ALL_ROWS, finite_or_null, is_finite, named
from ratecast.functions.quantiles import LEVELS, QUANTILES, pinball_loss, quantile_loss

HAS_POINT_ERROR = f"actual IS NOT NULL AND {is_finite('mean')}"
HAS_QUANTILE_ERRORS = f"actual IS NOT NULL AND {is_finite(*QUANTILES)}"

_SQUARED_ERROR = "(mean - actual) * (mean - actual)"
_HAS_INTERVAL = is_finite("q10", "q90")
# Round so that floating-point differences caused by summation order do not break ties.
_ORDER_BY_WQL = "ORDER BY round(wql, 13), model_name"


def window_errors(eval_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_scored`` and ``rmse`` per model and window, pooled across items."""
    return (
        eval_df.filter(HAS_POINT_ERROR)
        .groupBy(*group_cols, "model_name", "window_no")
        .agg(*named(n_scored="count(*)", rmse=f"sqrt(avg({_SQUARED_ERROR}))"))
    )


def average_errors(
    window_errors_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``window_errors`` per model, weighting windows equally regardless of size."""
    return window_errors_df.groupBy(*group_cols, "model_name").agg(
        *named(
            n_windows="count(*)",
            n_scored="sum(n_scored)",
            avg_rmse="avg(rmse)",
            worst_rmse="max(rmse)",
        )
    )


def weighted_quantile_loss(
    eval_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``wql`` per model: total quantile loss divided by the sum of absolute actuals.

    Groups whose actuals are all 0 are excluded.
    """
    return (
        eval_df.filter(HAS_QUANTILE_ERRORS)
        .groupBy(*group_cols, "model_name")
        .agg(
            *named(
                n_points="count(*)",
                n_items="count(DISTINCT item_id)",
                wql=f"try_divide(sum({quantile_loss()}), sum(abs(actual)))",
            )
        )
        .filter("wql IS NOT NULL")
    )


def leaderboard(eval_df: DataFrame) -> DataFrame:
    """Rank models by ``score_val``, the negated weighted quantile loss, breaking ties by name."""
    return (
        weighted_quantile_loss(eval_df)
        .select(
            "*",
            *named(score_val="-wql", model_rank=f"row_number() OVER ({_ORDER_BY_WQL})"),
        )
        .selectExpr("*", "model_rank = 1 AS is_best")
    )


def best_model_by_item(eval_df: DataFrame) -> DataFrame:
    """Return each item's best model and runner-up by weighted quantile loss."""
    rank_window = f"PARTITION BY item_id {_ORDER_BY_WQL}"
    return (
        weighted_quantile_loss(eval_df, ["item_id"])
        .select(
            "item_id",
            *named(n_models=f"count(*) OVER ({rank_window} {ALL_ROWS})"),
            "model_name",
            "wql",
            "n_points",
            *named(
                runner_up=f"lead(model_name) OVER ({rank_window})",
                runner_up_wql=f"lead(wql) OVER ({rank_window})",
                place=f"row_number() OVER ({rank_window})",
            ),
        )
        .filter("place = 1")
        .drop("place")
    )


def calibration(eval_df: DataFrame) -> DataFrame:
    """Compute the fraction of actuals at or below each quantile, and its pinball loss, per model."""
    level_structs = ", ".join(
        f"""struct({round(level * 100)} AS level_pct, count({name}) AS n_points, count_if(actual <= {name}) AS n_below,
            avg({pinball_loss(f"actual - {name}", level)}) AS pinball_loss)"""
        for name, level in LEVELS.items()
    )
    return (
        eval_df.filter("actual IS NOT NULL")
        .select(
            "model_name",
            "actual",
            *named(**{name: finite_or_null(name) for name in QUANTILES}),
        )
        .groupBy("model_name")
        .agg(*named(levels=f"array({level_structs})"))
        .selectExpr("model_name", "inline(levels)")
        .filter("n_points > 0")
        .selectExpr("*", "n_below / n_points AS observed_share")
        .select(
            "model_name",
            "level_pct",
            "n_points",
            "n_below",
            "observed_share",
            "pinball_loss",
        )
    )


def errors_by_step(eval_df: DataFrame) -> DataFrame:
    """Compute bias, MAE, RMSE and 80% interval coverage and width per model and lead time in days."""
    return (
        eval_df.filter(HAS_POINT_ERROR)
        .groupBy("model_name", *named(step="datediff(ts, origin_date)"))
        .agg(
            *named(
                n_scored="count(*)",
                bias="avg(mean - actual)",
                mae="avg(abs(mean - actual))",
                rmse=f"sqrt(avg({_SQUARED_ERROR}))",
                band_coverage=f"avg(if({_HAS_INTERVAL}, int(actual BETWEEN q10 AND q90), NULL))",
                band_width=f"avg(if({_HAS_INTERVAL}, q90 - q10, NULL))",
            )
        )
    )


def interval_scores(eval_df: DataFrame) -> DataFrame:
    """Compute MAE, RMSE and the fraction of actuals between ``lower`` and ``upper`` per item."""
    return (
        eval_df.filter(HAS_POINT_ERROR)
        .groupBy("item_id")
        .agg(
            *named(
                n_scored="count(*)",
                mae="avg(abs(mean - actual))",
                rmse=f"sqrt(avg({_SQUARED_ERROR}))",
                coverage="avg(int(actual BETWEEN lower AND upper))",
            )
        )
    )


def seasonal_scale(series: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute ``scale``, each item's mean absolute week-over-week change up to its first forecast origin."""
    week_ago_expr = "max(value) OVER (PARTITION BY item_id ORDER BY ts RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING)"
    first_origins = forecasts.groupBy("item_id").agg(
        *named(first_origin="min(origin_date)")
    )
    return (
        series.selectExpr("item_id", "ts", f"abs(value - {week_ago_expr}) AS change")
        .join(first_origins, "item_id")
        .filter("ts <= first_origin")
        .groupBy("item_id")
        .agg(*named(scale="avg(change)"))
    )


def scale_free_errors(eval_df: DataFrame, scales: DataFrame) -> DataFrame:
    """Compute MAE, WAPE, sMAPE and MASE per model and item."""
    errors = (
        eval_df.filter(HAS_POINT_ERROR)
        .groupBy("model_name", "item_id")
        .agg(
            *named(
                n_scored="count(*)",
                mae="avg(abs(mean - actual))",
                wape="try_divide(sum(abs(mean - actual)), sum(abs(actual)))",
                smape="avg(coalesce(try_divide(2 * abs(mean - actual), abs(mean) + abs(actual)), 0))",
            )
        )
    )
    return errors.join(scales, "item_id", "left").selectExpr(
        *errors.columns, "try_divide(mae, scale) AS mase"
    )


def daily_error_sums(eval_df: DataFrame) -> DataFrame:
    """Compute partial aggregates for ``totals_by_window`` per model, window and day.

    The daily grain allows a single day to be recomputed.
    """
    return (
        eval_df.filter(HAS_POINT_ERROR)
        .groupBy("model_name", "window_no", "ts")
        .agg(
            *named(
                n_scored="count(*)",
                squared_error=f"sum({_SQUARED_ERROR})",
                n_outside=f"count_if({_HAS_INTERVAL} AND (actual < q10 OR actual > q90))",
            )
        )
    )


def totals_by_window(daily_sums: DataFrame) -> DataFrame:
    """Compute RMSE and the number of actuals outside the 80% interval per model and window."""
    return daily_sums.groupBy("model_name", "window_no").agg(
        *named(
            n_scored="sum(n_scored)",
            rmse="sqrt(sum(squared_error) / sum(n_scored))",
            n_outside="sum(n_outside)",
        )
    )
