"""Empirical prediction intervals from past forecast errors, for models with missing or unreliable intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratecast.functions.expressions import is_finite, named
from ratecast.operators.joins import lookup_join, with_size_stats
from ratecast.operators.ranking import with_row_position
from ratecast.operators.scoring import HAS_POINT_ERROR
from ratecast.session import materialize

_GROUP_COLUMNS = ["model_name", "step"]
_STEP = "datediff(ts, origin_date) AS step"


def error_deciles(matched: DataFrame) -> DataFrame:
    """Compute the exact first and ninth deciles of ``actual - mean`` per model and forecast step (days ahead)."""
    errors_df = materialize(
        matched.filter(HAS_POINT_ERROR).selectExpr(
            "model_name", _STEP, "actual - mean AS error"
        )
    )

    def build_decile_expr(decile: int) -> str:
        return f"max(if(row_position = ({decile} * n_rows - 1) DIV 10, error, NULL))"

    return (
        with_row_position(errors_df, _GROUP_COLUMNS, ["error"])
        .groupBy(_GROUP_COLUMNS)
        .agg(
            *named(
                n_errors="count(*)",
                low_error=build_decile_expr(1),
                high_error=build_decile_expr(9),
            )
        )
    )


def with_error_band(forecasts: DataFrame, deciles: DataFrame) -> DataFrame:
    """Add an 80% prediction interval from ``error_deciles`` to each finite forecast; null without past errors."""
    finite_df = forecasts.filter(is_finite("mean")).selectExpr(
        "model_name", "item_id", "ts", _STEP, "mean"
    )
    band_cols = named(
        n_errors="coalesce(n_errors, 0)",
        lower="mean + low_error",
        upper="mean + high_error",
    )
    return lookup_join(
        finite_df, with_size_stats(deciles), _GROUP_COLUMNS, "left"
    ).select(*finite_df.columns, *band_cols)
