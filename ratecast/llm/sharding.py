"""Partition documents into shards of nearly equal byte size using histogram sort.

Documents are ordered by a hash key. Exact histograms iteratively refine the splitter keys at which the
cumulative size reaches each shard's target, then the rows are shuffled once. Uses only DataFrame functions.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from itertools import accumulate
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.llm.frames import doc_id, text_hash, text_or_empty, unique_column_names
from ratecast.session import materialize, get_parallelism

# Bytes per record in addition to the text: an id and a length.
RECORD_OVERHEAD = 16

# Each round probes 256 keys per unresolved range, or 16 if the total would exceed this limit.
_PROBES_PER_ROUND = 2**16


class _Bin(NamedTuple):
    """A histogram bin summarizing the rows between two adjacent probes."""

    first_key: str
    last_key: str
    n_rows: int
    n_bytes: int


class _Splitter(NamedTuple):
    """A partition's inclusive upper bound. ``tied`` is set if duplicate keys make it miss its target."""

    key: str
    rows_below: int
    tied: bool


def assign_shards(
    docs: DataFrame, n_shards: int = 40, tolerance: float = 0.01
) -> DataFrame:
    """Add each document's ``size`` in bytes, zero-based ``shard`` and zero-based ``slot`` within the shard.

    Shard sizes are within ``tolerance`` of the mean, or as close as document boundaries allow; small
    inputs may leave some shards empty. The order is pseudo-random and independent of input partitioning.
    Identical texts are adjacent and are split across shards only when needed for balance. Null ids and
    duplicate rows get slots like any other row. Existing columns with these three names are overwritten.

    If parallelism exceeds the shard count, each shard is split into partitions that are sorted in parallel.
    """
    if n_shards < 1 or tolerance < 0:
        raise ValueError("n_shards must be positive and tolerance must not be negative")
    key_col, partition_col = unique_column_names(docs, "key", "piece")
    partitions_per_shard = math.ceil(get_parallelism(docs.sparkSession) / n_shards)
    n_partitions = n_shards * partitions_per_shard
    splitter_tolerance = tolerance / 2 / n_shards

    size = F.octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD
    keyed_docs = docs.withColumns(
        {
            "size": size,
            key_col: F.concat(
                _to_padded_hex(text_hash()), _to_padded_hex(F.xxhash64(doc_id()))
            ),
        }
    )
    splitters = _find_splitters(
        materialize(keyed_docs.select(F.col(key_col).alias("key"), "size")),
        n_partitions,
        splitter_tolerance,
    )
    if any(splitter.tied for splitter in splitters):
        # Row position is the only tiebreaker for duplicate rows, and it is stable only after materialization.
        keyed_docs = materialize(
            keyed_docs.withColumn(
                key_col,
                F.concat(
                    key_col, _to_padded_hex(F.xxhash64(F.monotonically_increasing_id()))
                ),
            )
        )
        splitters = _find_splitters(
            keyed_docs.select(F.col(key_col).alias("key"), "size"),
            n_partitions,
            splitter_tolerance,
        )

    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[i - i % partitions_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    rank = F.row_number().over(Window.partitionBy(partition_col).orderBy(key_col))
    return (
        keyed_docs.withColumn(
            partition_col,
            _count_below([splitter.key for splitter in splitters], F.col(key_col)),
        )
        .repartitionById(n_partitions, partition_col)
        .withColumn(
            "shard", F.floor(F.col(partition_col) / partitions_per_shard).cast("int")
        )
        .withColumn(
            "slot",
            _array_literal(slot_offsets).cast("array<bigint>")[F.col(partition_col)]
            + rank
            - 1,
        )
        .drop(key_col, partition_col)
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int = 40, tolerance: float = 0.01
) -> None:
    """Write the result of ``assign_shards`` as Parquet to a new directory, partitioned by shard."""
    sorted_docs = assign_shards(docs, n_shards, tolerance).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.parquet(path, partitionBy="shard")


def _find_splitters(
    keys: DataFrame, n_partitions: int, tolerance: float
) -> list[_Splitter]:
    """Refine ``n_partitions - 1`` splitters to within ``tolerance`` (a fraction of total bytes) of their targets."""
    bins = _build_histogram(keys, 3)
    if not bins:
        return [_Splitter("", 0, False)] * (n_partitions - 1)
    total_bytes = sum(bin_.n_bytes for bin_ in bins)
    targets = [total_bytes * i / n_partitions for i in range(1, n_partitions)]
    while True:
        cumulative_bytes = list(accumulate((bin_.n_bytes for bin_ in bins), initial=0))
        cumulative_rows = list(accumulate((bin_.n_rows for bin_ in bins), initial=0))
        splitters, unresolved = [], set()
        for target in targets:
            bin_index = bisect_right(cumulative_bytes, target) - 1
            probe = min(
                bin_index,
                bin_index + 1,
                key=lambda i: abs(cumulative_bytes[i] - target),
            )
            exceeds_tolerance = (
                abs(cumulative_bytes[probe] - target) > tolerance * total_bytes
            )
            if (
                exceeds_tolerance
                and bins[bin_index].first_key != bins[bin_index].last_key
            ):
                unresolved.add(bins[bin_index])
            key = bins[probe - 1].last_key if probe else ""
            splitters.append(
                _Splitter(
                    key,
                    cumulative_rows[probe],
                    exceeds_tolerance and bins[bin_index].n_rows > 1,
                )
            )
        if not unresolved:
            return splitters
        prefix_length = min(
            len(commonprefix([bin_.first_key, bin_.last_key])) for bin_ in unresolved
        )
        extra_digits = 2 if 256 * len(unresolved) <= _PROBES_PER_ROUND else 1
        is_unresolved = F.substring("key", 1, prefix_length).isin(
            [bin_.first_key[:prefix_length] for bin_ in unresolved]
        )
        bins = sorted(
            [
                *(set(bins) - unresolved),
                *_build_histogram(
                    keys.filter(is_unresolved), prefix_length + extra_digits
                ),
            ]
        )


def _build_histogram(keys: DataFrame, prefix_length: int) -> list[_Bin]:
    """Return exact row and byte counts for each key prefix of the given length."""
    counts = keys.groupBy(F.substring("key", 1, prefix_length)).agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("size")
    )
    return sorted(_Bin(*row[1:]) for row in counts.collect())


def _count_below(sorted_values: list[str], key: Column) -> Column:
    """Count the values less than ``key`` using binary search."""
    if not sorted_values:
        return F.lit(0)
    values = _array_literal(sorted_values)

    def advance(count: Column, step: Column) -> Column:
        return F.when(F.get(values, count + step - 1) < key, count + step).otherwise(
            count
        )

    steps = [2**power for power in reversed(range(len(sorted_values).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _array_literal(values: list) -> Column:
    """Build a string array column that is sent to the JVM as a single literal, regardless of length."""
    return F.split(F.lit(",".join(map(str, values))), ",")


def _to_padded_hex(number: Column) -> Column:
    return F.lpad(F.hex(number), 16, "0")
