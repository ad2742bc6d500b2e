"""High-cardinality aggregations (about as many groups as rows) with bounded memory per task."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ratecast.operators.joins import HotKeys
from ratecast.session import get_parallelism

ROWS_PER_TASK = 400_000


def repartition_by_key(
    df: DataFrame, key_cols: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition ``n_rows`` rows by ``key_cols`` so each task gets at most about ``ROWS_PER_TASK``.

    Spark sizes tasks by compressed bytes, but narrow rows use many times more memory in a hash table or sort.
    """
    return df.repartition(
        max(get_parallelism(df.sparkSession), math.ceil(n_rows / ROWS_PER_TASK)),
        *key_cols,
    )


def summarize_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    profile: DataFrame | None = None,
) -> DataFrame:
    """Compute ``aggregate(df)`` with skew handling. Every grouping in ``aggregate`` must include ``key_cols``.

    Rows are repartitioned by key first, so all groupings share one shuffle and no scan task buffers its whole split.
    Hot keys would produce skewed partitions, so their rows skip the repartition and use map-side aggregation.
    If given, ``profile`` (a cheaper table with at least the same keys) is used to count rows and detect hot keys.
    """
    profile = df if profile is None else profile
    is_hot = HotKeys(profile, key_cols).condition(key_cols)
    non_hot_rows = repartition_by_key(
        df.filter(f"NOT ({is_hot})"), key_cols, profile.count()
    )
    return aggregate(non_hot_rows).unionByName(aggregate(df.filter(is_hot)))
