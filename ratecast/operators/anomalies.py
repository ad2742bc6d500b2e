"""Anomaly detection for daily series: single-day spikes and dips, and persistent level shifts.

Both detectors exclude holidays from their estimates. All windows are per item, so each detector needs one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratecast.functions.expressions import ALL_ROWS, double, named
from ratecast.operators.series import repartition_by_item

# Converts a median absolute deviation (MAD) to a standard deviation, assuming normal errors.
_MAD_TO_STDDEV = 1.4826
_NEIGHBOUR_WEEKS = 4
_MIN_NEIGHBOURS = 3
_EPSILON = double(1e-12)
_TIE_TOLERANCE = double(1e-9)

_WEEKDAY_WINDOW = "PARTITION BY item_id, dayofweek(ts) ORDER BY ts DESC"
_LATEST_FIRST_WINDOW = "PARTITION BY item_id ORDER BY ts DESC"


def clean_spikes(
    series: DataFrame, calendar: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Add each day's ``expected`` value, its ``kind`` ('spike', 'dip' or 'normal') and its ``cleaned`` value.

    ``expected`` is the median of the same weekday within four weeks on either side, given at least three
    neighbours. It replaces values that are more than ``threshold`` robust standard deviations away.
    """
    over_weekday = (
        "OVER (PARTITION BY item_id, dayofweek(ts), holiday_names IS NULL ORDER BY ts)"
    )
    offsets = range(1, _NEIGHBOUR_WEEKS + 1)
    neighbours = ", ".join(
        f"{func}(struct(ts, value), {n}) {over_weekday}"
        for func in ("lag", "lead")
        for n in offsets
    )
    neighbour_values = f"sort_array(filter(others, other -> abs(datediff(other.ts, ts)) <= {7 * _NEIGHBOUR_WEEKS}).value)"
    median = "(near[int((size(near) - 1) DIV 2)] + near[int(size(near) DIV 2)]) / 2"
    anomaly_type = f"""CASE
        WHEN scale < {_EPSILON} THEN 'normal'
        WHEN value - expected > {double(threshold)} * scale THEN 'spike'
        WHEN expected - value > {double(threshold)} * scale THEN 'dip'
        ELSE 'normal'
    END"""
    return (
        repartition_by_item(series.join(calendar, "ts", "left"))
        .select("*", *named(others=f"array({neighbours})"))
        .select("*", *named(near=neighbour_values))
        .select(
            "*",
            *named(
                expected=f"if(holiday_names IS NULL AND size(near) >= {_MIN_NEIGHBOURS}, {median}, NULL)"
            ),
        )
        .select(
            "*",
            *named(typical="median(abs(value - expected)) OVER (PARTITION BY item_id)"),
        )
        .select("*", *named(scale=f"{double(_MAD_TO_STDDEV)} * typical"))
        .select("item_id", "ts", "value", "expected", *named(kind=anomaly_type))
        .select("*", *named(cleaned="if(kind = 'normal', value, expected)"))
    )


def detect_level_shifts(
    series: DataFrame, calendar: DataFrame, min_segment_days: int = 28
) -> DataFrame:
    """Find the level shift (``shift_day``, ``shift_size``) that most improves each item's trend-and-weekday fit.

    ``gain`` is the relative reduction in the residual sum of squares. Each side of the shift has at least
    ``min_segment_days`` days. No refitting is needed: by the Frisch-Waugh theorem, each candidate's fit
    follows from reverse cumulative sums of the base fit's residuals, so all are scored in a single pass.
    """
    over_weekday, over_item = (
        f"OVER ({window} {ALL_ROWS})"
        for window in (_WEEKDAY_WINDOW, _LATEST_FIRST_WINDOW)
    )
    over_suffix = f"OVER ({_LATEST_FIRST_WINDOW} ROWS UNBOUNDED PRECEDING)"
    centered_cols = named(
        time=f"unix_date(ts) - avg(unix_date(ts)) {over_weekday}",
        level=f"value - avg(value) {over_weekday}",
        # The suffix sum of this is the part of the step's sum of squares explained by the weekday intercepts.
        absorbed=f"(2 * row_number() OVER ({_WEEKDAY_WINDOW}) - 1) / count(*) {over_weekday}",
    )
    base_fit_cols = named(
        n_days=f"count(*) {over_item}",
        time_squares=f"sum(time * time) {over_item}",
        error=f"level - time * try_divide(sum(time * level) {over_item}, sum(time * time) {over_item})",
    )
    sum_cols = named(
        n_after=f"count(*) {over_suffix}",
        base_squares=f"sum(error * error) {over_item}",
        value_squares=f"sum(value * value) {over_item}",
        later_error=f"sum(error) {over_suffix}",
        step_squares=f"sum(1 - absorbed) {over_suffix} - try_divide(pow(sum(time) {over_suffix}, 2), time_squares)",
    )
    is_candidate = f"""n_after BETWEEN {min_segment_days} AND n_days - {min_segment_days}
        AND step_squares > {_TIE_TOLERANCE} AND base_squares > {_EPSILON} * value_squares"""
    return (
        repartition_by_item(series.join(calendar, "ts", "left_anti"))
        .select("item_id", "ts", "value", *centered_cols)
        .select("*", *base_fit_cols)
        .filter(f"n_days >= {2 * min_segment_days}")
        .select("*", *sum_cols)
        .select(
            "*",
            *named(shift_size=f"if({is_candidate}, later_error / step_squares, NULL)"),
        )
        .select("*", *named(gain="try_divide(shift_size * later_error, base_squares)"))
        .select(
            "*", *named(is_best=f"gain >= max(gain) {over_item} - {_TIE_TOLERANCE}")
        )
        .groupBy("item_id", "n_days")
        .agg(
            *named(
                shift="min(if(is_best, struct(ts AS shift_day, shift_size, gain), NULL))"
            )
        )
        .select("item_id", "n_days", "shift.*")
    )
