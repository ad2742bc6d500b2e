"""Permutation feature importance: the increase in test loss when a covariate is permuted within its series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.calendar import DAY, Frequency
from ratecast.functions.expressions import named
from ratecast.operators.least_squares import fit_by_item, linear_predictor
from ratecast.operators.series import input_column_names
from ratecast.operators.splits import split_series

MIN_PERIODS = 40


def permutation_importance(
    series: DataFrame,
    features: Sequence[str],
    test_size: float,
    frequency: Frequency = DAY,
) -> DataFrame:
    """Rank features by permutation importance. ``series`` must store them under their ``input_column_names``.

    Fits one regression per item, with an intercept per seasonal phase (e.g. day of week).
    The loss is WAPE: total absolute error divided by total absolute value over all items' test rows.
    ``importance`` is the exact expected loss increase over all permutations, so no random sampling is needed.
    """
    if not features:
        raise ValueError("Feature importance needs at least one covariate")
    input_cols = input_column_names(features)
    test_errors = _test_errors(series, input_cols, test_size, frequency)

    # With row j's feature value, row i's error is (error_i + effect_i) - effect_j. Sorting both kinds of term
    # together allows the sum of absolute differences over all i and j to be computed from running counts.
    stack_args = ", ".join(
        f"{index}, true, error + {column}_coef * {column}, {index}, false, {column}_coef * {column}"
        for index, column in enumerate(input_cols)
    )
    cumulative_window = (
        "OVER (PARTITION BY item_id, place ORDER BY term ROWS UNBOUNDED PRECEDING)"
    )
    n_opposite_preceding = f"if(is_receiver, count_if(NOT is_receiver) {cumulative_window}, count_if(is_receiver) {cumulative_window})"
    total_abs_value = "sum(if(is_receiver, abs(value), 0))"
    baseline_error = "sum(if(is_receiver, abs(error), 0))"
    # Round so that features with no effect tie at exactly 0.
    importance = f"round(try_divide(sum(shuffled_error) - {baseline_error}, {total_abs_value}), 12)"
    return (
        test_errors.selectExpr(
            "*",
            f"stack({2 * len(input_cols)}, {stack_args}) AS (place, is_receiver, term)",
        )
        .selectExpr(
            "*",
            f"term * (2 * {n_opposite_preceding} - n_test) / n_test AS shuffled_error",
        )
        .groupBy("place")
        .agg(
            *named(
                base_loss=f"try_divide({baseline_error}, {total_abs_value})",
                importance=importance,
            )
        )
        .filter("base_loss IS NOT NULL")
        .select(
            F.get(F.lit(list(features)), "place").alias("feature"),
            "base_loss",
            "importance",
        )
        .selectExpr(
            "*", "row_number() OVER (ORDER BY importance DESC, feature) AS feature_rank"
        )
    )


def _test_errors(
    series: DataFrame, input_cols: list[str], test_size: float, frequency: Frequency
) -> DataFrame:
    """Return the test rows of items that can be fitted, with their coefficients and residual ``error``."""
    split_rows = (
        split_series(series, test_size)
        .filter(f"n_total >= {MIN_PERIODS}")
        .selectExpr(
            "*",
            f"{frequency.phase(frequency.period('ts'))} AS phase",
            "n_total - n_train AS n_test",
        )
    )
    n_phases = "bit_count(bit_or(shiftleft(1L, phase)))"
    coefficients = fit_by_item(
        split_rows.filter("is_train"),
        input_cols,
        intercept_by="phase",
        n_phases=n_phases,
    )
    partial_residual = f"value - {linear_predictor(input_cols)}"
    intercept = f"avg(if(is_train, {partial_residual}, NULL)) OVER (PARTITION BY item_id, phase)"
    return (
        split_rows.join(
            coefficients.filter(f"n_phases = {frequency.season}"), "item_id"
        )
        .selectExpr("*", f"{partial_residual} - {intercept} AS error")
        .filter("NOT is_train")
    )
