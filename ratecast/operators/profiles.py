"""Profile the distributions of numeric model inputs. ``inputs`` maps column names to display names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.expressions import double, finite_or_null, is_finite, named
from ratecast.operators.joins import lookup_join
from ratecast.operators.ranking import with_row_position
from ratecast.operators.series import KEYS_NOT_NULL
from ratecast.operators.splits import earliest_periods
from ratecast.session import get_parallelism

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 4000


def training_rows(df: DataFrame, max_rank: float) -> DataFrame:
    """Return each item's raw rows up to its training cutoff, the last period selected by ``earliest_periods``."""
    valid_periods = (
        df.filter(f"{KEYS_NOT_NULL} AND {is_finite('value')}")
        .select("item_id", "ts")
        .distinct()
    )
    cutoffs = (
        earliest_periods(valid_periods, max_rank)
        .groupBy("item_id")
        .agg(*named(training_end="max(ts)"))
    )
    return lookup_join(
        df.filter(KEYS_NOT_NULL),
        cutoffs,
        ["item_id"],
        "left_semi",
        condition="ts <= training_end",
    )


def profile_by_item(df: DataFrame, inputs: Mapping[str, str]) -> DataFrame:
    """Compute counts, min, max, mean, exact median and standard deviation of finite values per item and input."""
    key_cols = ["item_id", "input_name"]
    stack_args = [
        arg
        for column, name in inputs.items()
        for arg in (F.lit(name), F.expr(finite_or_null(column)))
    ]
    unpivoted = df.select(
        "item_id",
        F.stack(F.lit(len(inputs)), *stack_args).alias("input_name", "number"),
    )
    # Rank nulls in a separate group so the ``n_rows`` used for the median counts only finite values.
    flagged = unpivoted.selectExpr("*", "number IS NULL AS is_missing")
    is_median_row = "row_position IN ((n_rows - 1) DIV 2, n_rows DIV 2)"
    return (
        with_row_position(flagged, [*key_cols, "is_missing"], ["number"])
        .groupBy(key_cols)
        .agg(
            *named(
                n_values="count(number)",
                null_count="count_if(is_missing)",
                min_value="min(number)",
                max_value="max(number)",
                mean_value="avg(number)",
                median_value=f"avg(if({is_median_row}, number, NULL))",
                std_value="stddev_samp(number)",
            )
        )
    )


def estimate_quantiles(
    df: DataFrame, inputs: Mapping[str, str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate each input's quantiles over all rows, in one pass that shuffles only partial aggregates."""
    levels = ", ".join(double(percentile / 100) for percentile in percentiles)
    summaries = (
        F.struct(
            F.lit(name).alias("input_name"),
            *named(
                n_values=f"count_if({is_finite(column)})",
                null_count=f"count_if(NOT {is_finite(column)})",
                estimates=f"percentile_approx({finite_or_null(column)}, array({levels}), {_QUANTILE_ACCURACY})",
            ),
        )
        for column, name in inputs.items()
    )
    # Cap the partition count, since each partition sends a partial aggregate to the final merge.
    return (
        df.coalesce(get_parallelism(df.sparkSession))
        .agg(F.array(*summaries).alias("summaries"))
        .selectExpr("inline(summaries)")
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("place", "level_pct"))
        .selectExpr(
            "input_name",
            "level_pct",
            "n_values",
            "null_count",
            "estimates[place] AS estimate",
        )
    )
