"""Deduplication, validation and quantile repair for forecasts from external models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratecast.functions.expressions import finite_or_null, is_finite, named
from ratecast.functions.quantiles import QUANTILES

FORECAST_KEY = ["item_id", "model_name", "window_no", "ts"]

_STATUS = f"""CASE
    WHEN NOT {is_finite("mean")} THEN 'no_mean'
    WHEN coalesce({", ".join(QUANTILES)}) IS NULL THEN 'point_only'
    WHEN NOT {is_finite(*QUANTILES)} THEN 'incomplete'
    WHEN {" OR ".join(f"{higher} < {lower}" for lower, higher in zip(QUANTILES, QUANTILES[1:]))} THEN 'crossed'
    ELSE 'ok'
END"""


def deduplicate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Deduplicate on ``FORECAST_KEY``. Rows with the same key are copies, so any one can be kept."""
    return forecasts.dropDuplicates(FORECAST_KEY)


def validate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Add a ``status``: 'no_mean', 'point_only', 'incomplete', 'crossed' or 'ok'."""
    return forecasts.select("*", *named(status=_STATUS))


def repair_forecasts(validated: DataFrame) -> DataFrame:
    """Null out non-finite means. Sort the quantiles of 'ok' and 'crossed' forecasts and null out the rest."""
    repaired = sort_quantiles(validated, keep="status IN ('ok', 'crossed')")
    return repaired.select(
        *FORECAST_KEY,
        "origin_date",
        "status",
        *named(mean=finite_or_null("mean")),
        *QUANTILES,
    )


def sort_quantiles(forecasts: DataFrame, keep: str = "true") -> DataFrame:
    """Sort each row's quantiles in ascending order, or null them out if the row fails the ``keep`` predicate."""
    other_cols = [column for column in forecasts.columns if column not in QUANTILES]
    with_sorted = forecasts.selectExpr(
        "*", f"if({keep}, sort_array(array({', '.join(QUANTILES)})), NULL) AS ordered"
    )
    return with_sorted.select(
        *other_cols,
        *named(**{name: f"ordered[{index}]" for index, name in enumerate(QUANTILES)}),
    )
