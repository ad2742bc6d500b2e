"""Exact row numbering within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecast.functions.expressions import named
from ratecast.session import materialize

# Maximum group size to sort in a single task.
GROUP_ROWS_PER_TASK = 50_000


def with_row_position(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    group_rows_per_task: int = GROUP_ROWS_PER_TASK,
    largest: int | None = None,
) -> DataFrame:
    """Add each row's zero-based ``row_position`` within its group, and the group size ``n_rows``.

    Rows are sorted by ``order_cols`` ascending, nulls last; ``key_cols`` must not be null. Group sizes are
    computed first unless ``largest`` gives the maximum. If all groups are small, a window function is used;
    otherwise the rows are range-partitioned so that large groups are split across tasks.
    """
    sort_exprs = [F.asc_nulls_last(column) for column in order_cols]
    if largest is None:
        largest = df.groupBy(*key_cols).count().agg(F.max("count")).first()[0] or 0
    if largest > group_rows_per_task:
        return _number_by_range_partition(df, list(key_cols), sort_exprs)
    group_window = Window.partitionBy(*key_cols).orderBy(*sort_exprs)
    return df.withColumns(
        {
            "row_position": F.row_number().over(group_window).cast("bigint") - 1,
            "n_rows": F.count("*").over(
                group_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )


def _number_by_range_partition(
    df: DataFrame, key_cols: list[str], sort_exprs: list
) -> DataFrame:
    """Range-partition the rows, number them per partition, and offset by the group's rows in earlier partitions."""
    # Break ties by source partition ID so that even identical rows are spread across range partitions.
    sorted_rows = df.withColumn("_source", F.spark_partition_id()).orderBy(
        *key_cols, *sort_exprs, "_source"
    )
    id_exprs = named(
        _slice="spark_partition_id()", _serial="monotonically_increasing_id()"
    )
    indexed = materialize(sorted_rows.select("*", *id_exprs))
    group_window = f"PARTITION BY {', '.join(key_cols)}"
    offsets = (
        indexed.groupBy(*key_cols, "_slice")
        .agg(*named(_first="min(_serial)", _size="count(*)"))
        .select(
            *key_cols,
            "_slice",
            *named(
                _shift=f"sum(_size) OVER ({group_window} ORDER BY _slice) - _size - _first",
                n_rows=f"sum(_size) OVER ({group_window})",
            ),
        )
    )
    with_offsets = indexed.join(offsets, [*key_cols, "_slice"])
    return with_offsets.selectExpr(
        *df.columns, "_serial + _shift AS row_position", "n_rows"
    )
