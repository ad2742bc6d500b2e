"""Skew-aware joins between a large fact table and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.session import get_parallelism

# Keys with at least this fraction of the rows are salted; there can be at most 500 of them. Milder
# skew is left to adaptive query execution (AQE).
HOT_KEY_THRESHOLD = 0.002

_SUMMARY_ROWS = 5000


class HotKeys:
    """Lazily detects hot values for one or more keys of a table, in a single pass without a shuffle."""

    def __init__(self, table: DataFrame, *keys: Sequence[str]):
        self._table, self._digests = table, [
            self._digest(key_cols) for key_cols in keys
        ]

    def condition(self, key_cols: Sequence[str]) -> str:
        """Return a SQL predicate matching every hot value of ``key_cols``, one of the configured keys."""
        hot_hashes = self._hot_digests[self._digest(key_cols)]
        return (
            f"{self._digest(key_cols)} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
            if hot_hashes
            else "false"
        )

    @cached_property
    def _hot_digests(self) -> dict[str, list[int]]:
        key_hashes = self._table.selectExpr(
            *(f"{sql} AS key_{index}" for index, sql in enumerate(self._digests))
        )
        # Cap the partition count, since each partition sends its candidates to the final merge.
        hot_hashes = (
            key_hashes.coalesce(get_parallelism(key_hashes.sparkSession))
            .freqItems(key_hashes.columns, HOT_KEY_THRESHOLD)
            .first()
        )
        return dict(zip(self._digests, hot_hashes))

    @staticmethod
    def _digest(key_cols: Sequence[str]) -> str:
        return (
            f"xxhash64({', '.join(f'CAST({column} AS STRING)' for column in key_cols)})"
        )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    condition: str = "true",
    profile: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` with few distinct rows per key, avoiding skew from hot keys.

    A lookup within the session's broadcast threshold is broadcast, so the facts are not shuffled.
    Otherwise, fact rows with hot keys are salted by source partition ID, and only those keys'
    lookup rows are replicated across all salts. Both strategies return the same result.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``; ``condition`` is an additional join
    predicate. If given, ``profile`` is used for hot key detection: either a table with the same keys (when
    ``facts`` is streaming or expensive to recompute) or a ``HotKeys`` instance shared by several joins.
    """
    join_keys = list(on)
    if fits_broadcast(lookup):
        lookup = F.broadcast(lookup)
    else:
        profile = facts if profile is None else profile
        is_hot = (
            profile if isinstance(profile, HotKeys) else HotKeys(profile, join_keys)
        ).condition(join_keys)
        n_salts = get_parallelism(lookup.sparkSession)
        if how in ("left_semi", "left_anti"):
            lookup = lookup.distinct()
        facts = facts.selectExpr(
            "*", f"if({is_hot}, spark_partition_id() % {n_salts}, 0) AS _salt"
        )
        lookup = lookup.selectExpr(
            "*", f"explode(sequence(0, if({is_hot}, {n_salts - 1}, 0))) AS _salt"
        )
        join_keys.append("_salt")
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = " AND ".join(
        [*(f"{key} = {alias}" for key, alias in key_aliases.items()), f"({condition})"]
    )
    return facts.join(
        lookup.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop("_salt", *key_aliases.values())


def with_size_stats(summary: DataFrame) -> DataFrame:
    """Collect and recreate a small aggregate so the planner has accurate size statistics.

    Spark estimates an aggregate to be about as large as its input, and would needlessly shuffle the other
    side of a join. Aggregates with more than ``_SUMMARY_ROWS`` rows are returned unchanged.
    """
    first_rows = summary.limit(_SUMMARY_ROWS + 1).toArrow()
    if len(first_rows) > _SUMMARY_ROWS:
        return summary
    return summary.sparkSession.createDataFrame(first_rows, summary.schema)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the planner's file-based size estimate is within the session's broadcast threshold."""
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(size_bytes)) <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
