"""Exact substring deduplication using a suffix array built only over candidate duplicates.

A suffix array of the full corpus is eight times the corpus size. Instead, suffixes are bucketed by an
anchor q-gram (see ``suffixes``), and a first pass computes only the bucket sizes. Most windows fall in
singleton buckets and cannot be duplicates. The rest are shuffled by bucket as short text segments,
and bucket-pointer refinement sorts their suffixes to the full window depth. Hashes are used only for
partitioning; window equality is determined by comparing bytes.

Buckets too large for one task are recursively split on longer substrings of their windows, so even a
passage that appears in a third of all documents is neither dropped nor sent to a single task.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratecast.functions.expressions import named
from ratecast.llm.arrays import (
    flatten_binary_array,
    is_run_start,
    slices_by_weight,
    rebatch_by_text_size,
    rebatch_by_group,
)
from ratecast.llm.frames import (
    doc_id,
    join_to_documents,
    let,
    materialize_and_clean_shuffle,
    text_hash,
    text_or_empty,
)
from ratecast.llm.suffixes import (
    ANCHOR_BYTES,
    MAX_SORTED_BYTES,
    segment_by_anchor,
    find_repeated_windows,
)
from ratecast.session import map_batches

# Small buckets are sorted together in batches that fit in the CPU cache.
_SORT_BATCH_SIZE = 2**16

# ``lead`` is the anchor's offset in the segment; ``repeated`` flags segments already known to be duplicates.
_SEGMENT_SCHEMA = """
    bucket bigint, crowded boolean, segment binary, lead int, repeated boolean,
    place struct<doc_id: bigint, text_hash: bigint, starts: array<int>>
"""


def remove_repeated_spans(
    docs: DataFrame, window: int = 200, *, bucket_limit: int = 4096
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first and any in the same text. Matches never span texts.
    Each row yields ``doc_id``, ``n_bytes``, ``spans`` (the ``start`` and ``end`` of each maximal removed
    range) and ``kept`` (the remaining bytes). ``kept`` is binary because a span may split a character.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Duplicate rows count
    as repeats, and ids may be null or non-unique. Buckets with more than ``bucket_limit`` segments are split.
    """
    if not ANCHOR_BYTES <= window <= 2**16:
        raise ValueError(f"The window must be {ANCHOR_BYTES} to {2**16} bytes long")
    bucket_limit = min(
        bucket_limit, (MAX_SORTED_BYTES - _SORT_BATCH_SIZE) // (2 * window)
    )
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    shared_buckets = materialize_and_clean_shuffle(
        _find_shared_buckets(texts, window, bucket_limit)
    )
    segments = materialize_and_clean_shuffle(
        _extract_segments(join_to_documents(texts, shared_buckets, "inner"), window)
    )
    spans = materialize_and_clean_shuffle(
        _merge_spans(
            _find_repeated_ranges(
                segments, window, window - ANCHOR_BYTES + 1, bucket_limit
            )
        )
    )

    texts_with_spans = join_to_documents(texts, spans, "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    remaining_bytes = let(
        F.col("text").cast("binary"), lambda data: _remove_spans(data, F.col("spans"))
    )
    return texts_with_spans.select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        "spans",
        remaining_bytes.alias("kept"),
    )


def _find_shared_buckets(texts: DataFrame, window: int, bucket_limit: int) -> DataFrame:
    """Return each text's ``buckets`` that contain multiple segments, and the oversized subset as ``crowded``."""

    def count_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            segments = segment_by_anchor(*flatten_binary_array(batch["text"]), window)
            order = np.lexsort((segments.bucket, segments.text))
            text_indices = segments.text[order]
            buckets = segments.bucket[order]
            run_starts = np.flatnonzero(is_run_start(text_indices, buckets))
            rows = (
                batch.drop_columns("text")
                .take(text_indices[run_starts])
                .append_column("bucket", pa.array(buckets[run_starts]))
            )
            yield rows.append_column(
                "n_segments", pa.array(np.diff(run_starts, append=len(order)))
            )

    schema = "doc_id bigint, text_hash bigint, bucket bigint, n_segments bigint"
    counts = materialize_and_clean_shuffle(
        map_batches(texts.select("*", text_hash()), count_segments, schema)
    )
    shared_buckets = (
        counts.groupBy("bucket")
        .agg(F.sum("n_segments").alias("size"))
        .where("size > 1")
    )
    return (
        counts.join(shared_buckets.hint("shuffle_hash"), "bucket")
        .groupBy("doc_id", "text_hash")
        .agg(
            *named(
                buckets="collect_set(bucket)",
                crowded=f"collect_set(if(size > {bucket_limit}, bucket, NULL))",
            )
        )
    )


def _extract_segments(texts: DataFrame, window: int) -> DataFrame:
    """Extract each text's distinct segments in shared buckets, along with their start offsets in the text."""
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))

    def extract_from_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            data, offsets = flatten_binary_array(batch["text"])
            segments = segment_by_anchor(data, offsets, window)
            is_shared = np.isin(segments.bucket, batch["buckets"].flatten().to_numpy())
            raw_bytes, text_offsets, starts_by_segment = (
                data.tobytes(),
                offsets.tolist(),
                defaultdict(list),
            )
            for text_index, start, end, anchor, bucket in zip(
                *(column[is_shared].tolist() for column in segments)
            ):
                starts = starts_by_segment[
                    text_index, bucket, raw_bytes[start:end], anchor - start
                ]
                starts.append(start - text_offsets[text_index])
                # In periodic text, an occurrence is redundant if the ones on either side touch or overlap.
                if len(starts) > 2 and starts[-1] - starts[-3] <= end - start:
                    del starts[-2]

            oversized_buckets = set(batch["crowded"].flatten().to_pylist())
            doc_keys = list(
                zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist())
            )
            rows = [
                (
                    bucket,
                    bucket in oversized_buckets,
                    segment,
                    anchor_offset,
                    len(starts) > 1,
                    (*doc_keys[text_index], starts),
                )
                for (
                    text_index,
                    bucket,
                    segment,
                    anchor_offset,
                ), starts in starts_by_segment.items()
            ]
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return map_batches(
        texts.select("*", text_hash()), extract_from_batches, _SEGMENT_SCHEMA
    )


def _find_repeated_ranges(
    segments: DataFrame, window: int, max_windows: int, bucket_limit: int
) -> DataFrame:
    """Return the ``place`` of each segment with repeated windows, and their byte range from ``first`` to ``end``.

    A segment has at most ``max_windows`` windows. They all overlap, so they cover one contiguous range.
    """
    ranges = _sort_buckets(segments.where("NOT crowded"), window)
    skewed_segments = segments.where("crowded")
    if skewed_segments.isEmpty():
        return ranges

    distinct_segments = skewed_segments.groupBy("segment", "lead").agg(
        F.expr("count(*) > 1 OR bool_or(repeated) AS repeated")
    )
    digest = F.unhex(F.sha2("segment", 256)).alias("digest")
    if max_windows == 1:
        ranges_by_digest = distinct_segments.where("repeated").select(
            digest, F.lit(0).alias("first"), F.lit(window).alias("end")
        )
    else:
        max_windows = math.ceil(max_windows / 4)
        subsegments = materialize_and_clean_shuffle(
            _split_segments(distinct_segments.select("*", digest), window, max_windows)
        )
        skew_flags = subsegments.groupBy("bucket").agg(
            (F.count("*") > bucket_limit).alias("crowded")
        )
        ranges_by_digest = (
            _find_repeated_ranges(
                materialize_and_clean_shuffle(subsegments.join(skew_flags, "bucket")),
                window,
                max_windows,
                bucket_limit,
            )
            .groupBy("place.digest")
            .agg(*named(first="min(place.shift + first)", end="max(place.shift + end)"))
        )
    return ranges.unionByName(
        skewed_segments.select("place", digest)
        .join(materialize_and_clean_shuffle(ranges_by_digest), "digest")
        .drop("digest")
    )


def _split_segments(segments: DataFrame, window: int, max_windows: int) -> DataFrame:
    """Split segments into subsegments of at most ``max_windows`` windows and assign them finer-grained buckets.

    Windows are grouped into classes by anchor offset. All windows in a class contain the same substring
    around the anchor, only ``max_windows - 1`` bytes shorter than a window, which determines the bucket key.
    """
    min_anchor_offset = f"lead - length(segment) + {window}"
    classes_expr = f"explode(sequence(int(({min_anchor_offset}) div {max_windows} * {max_windows}), lead, {max_windows})) AS class_lead"
    subsegments = segments.selectExpr("*", classes_expr).select(
        "*",
        *named(
            most=f"least(lead, class_lead + {max_windows - 1})",
            fewest=f"greatest({min_anchor_offset}, class_lead)",
        ),
    )
    return subsegments.select(
        "repeated",
        *named(
            bucket=f"xxhash64(class_lead, substring(segment, lead - class_lead + 1, {window - max_windows + 1}))",
            segment=f"substring(segment, lead - most + 1, {window} + most - fewest)",
            lead="most",
            place="struct(digest, lead - most AS shift)",
        ),
    )


def _sort_buckets(segments: DataFrame, window: int) -> DataFrame:
    def sort_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row_offsets in rebatch_by_group(batches, ["bucket"]):
            byte_offsets = flatten_binary_array(batch["segment"])[1][row_offsets]
            slices = slices_by_weight(byte_offsets, _SORT_BATCH_SIZE)
            ranges = [
                _find_covered_ranges(
                    batch[
                        row_offsets[bucket_slice.start] : row_offsets[bucket_slice.stop]
                    ],
                    window,
                )
                for bucket_slice in slices
            ]
            start, end = np.concatenate(ranges, axis=1).astype(np.int32)
            yield pa.record_batch(
                {"place": batch["place"], "first": start, "end": end}
            ).filter(start < end)

    partitioned = segments.select("bucket", "segment", "repeated", "place").repartition(
        "bucket"
    )
    schema = (
        StructType([segments.schema["place"]])
        .add("first", "integer")
        .add("end", "integer")
    )
    return map_batches(
        partitioned.sortWithinPartitions("bucket"), sort_partition, schema
    )


def _find_covered_ranges(segments: pa.RecordBatch, window: int) -> np.ndarray:
    """Return the byte range covered by repeated windows in each segment. The batch must hold complete buckets."""
    encoded = segments["segment"].dictionary_encode()
    codes, (data, offsets) = encoded.indices.to_numpy(), flatten_binary_array(
        encoded.dictionary
    )
    is_repeated = (
        np.bincount(codes, 1 + segments["repeated"].to_numpy(zero_copy_only=False)) > 1
    )
    boundary_starts = [offsets[:-1][is_repeated], offsets[1:][is_repeated] - window]
    starts = np.sort(
        np.concatenate([find_repeated_windows(data, offsets, window), *boundary_starts])
    )

    cumulative_counts = np.searchsorted(starts, offsets)
    (matched,) = np.diff(cumulative_counts).nonzero()
    ranges = np.zeros((2, len(offsets) - 1), np.int64)
    ranges[:, matched] = [
        starts[cumulative_counts[matched]],
        starts[cumulative_counts[matched + 1] - 1] + window,
    ] - offsets[matched]
    return ranges[:, codes]


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent ranges. Ranges sorted by start are also sorted by end."""
    # Flatten the struct first; otherwise every exploded row would carry a copy of the starts array.
    occurrences = (
        ranges.select("place.*", "first", "end")
        .withColumn("at", F.explode("starts"))
        .drop("starts")
    )
    packed = occurrences.groupBy("doc_id", "text_hash").agg(
        F.expr(
            "sort_array(collect_set(shiftleft(bigint(at + first), 32) + at + end)) AS packed"
        )
    )
    unpacked = packed.withColumns(
        {
            "starts": F.expr("transform(packed, each -> shiftright(each, 32))"),
            "ends": F.expr(f"transform(packed, each -> each & {2**32 - 1})"),
        }
    )
    boundary_columns = named(
        start="filter(starts, (start, i) -> i = 0 OR start > ends[i - 1])",
        end="filter(ends, (stop, i) -> i = size(ends) - 1 OR stop < starts[i + 1])",
    )
    merged = unpacked.select("doc_id", "text_hash", *boundary_columns)
    return merged.select(
        "doc_id", "text_hash", F.arrays_zip("start", "end").alias("spans")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    def extract_gap_before(span_index: Column) -> Column:
        start = F.coalesce(F.get(spans, span_index - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(spans, span_index)["start"], F.length(data))
        return F.substring(
            data, (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string")

    return F.array_join(
        F.transform(F.sequence(F.lit(0), F.size(spans)), extract_gap_before), ""
    ).cast("binary")
