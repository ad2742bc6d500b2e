"""Detect documents that contain an exact or approximate match of a benchmark item.

See ``edit_search`` for the algorithm. The benchmark is indexed and broadcast to the executors, so
documents are searched without a shuffle. A benchmark larger than ``block_bytes`` is indexed and
searched one block at a time to limit the amount of data collected and broadcast.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.arrays import text_slices
from ratecast.llm.edit_search import EditTolerance, ItemIndex
from ratecast.llm.frames import (
    make_arrow_udf,
    valid_utf8_text,
    doc_id,
    materialize_and_clean_shuffle,
    unique_column_names,
)

BLOCK_BYTES = 4 * 2**20

_MATCHES_TYPE = "array<struct<n_edits: int, item_id: bigint>>"


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches`` (``n_edits``, ``item_id``), sorted by ascending edit distance.

    ``benchmark`` has an integer ``item_id`` and a ``text`` column. Null or empty text on either side never
    matches, and benchmark items are deduplicated. Document and item IDs may be null or non-unique. Each
    document is searched independently and in full.
    """
    annotated_docs, matches_col = _with_matches(
        docs.select(doc_id(), "text"), benchmark, tolerance, block_bytes
    )
    return annotated_docs.select("doc_id", F.sort_array(matches_col).alias("matches"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop documents with a benchmark match (see ``find_benchmark_items``), preserving all columns."""
    annotated_docs, matches_col = _with_matches(docs, benchmark, tolerance, block_bytes)
    return annotated_docs.filter(F.size(matches_col) == 0).drop(matches_col)


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, tolerance: EditTolerance, block_bytes: int
) -> tuple[DataFrame, str]:
    """Add a column of benchmark matches and return the DataFrame and the new column's name."""
    (matches_col,) = unique_column_names(docs, "matches")
    items = benchmark.select(
        F.col("item_id").cast("bigint"), valid_utf8_text().alias("text")
    ).distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0) / block_bytes
    )
    docs = docs.withColumn(matches_col, F.array().cast(_MATCHES_TYPE))
    for block_id in range(n_blocks):
        block_matches = _search_block(
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
            ),
            tolerance,
        )
        docs = (materialize_and_clean_shuffle(docs) if block_id else docs).withColumn(
            matches_col, F.concat(matches_col, block_matches)
        )
    return docs, matches_col


def _search_block(block: DataFrame, tolerance: EditTolerance) -> Column:
    items = block.toArrow()
    index = ItemIndex(items["text"].combine_chunks(), tolerance)
    item_ids = items["item_id"].to_pylist()

    def search_batch(texts: pa.Array) -> pa.Array:
        results = (
            result
            for row_slice in text_slices(texts, 2**21)
            for result in index.search(texts[row_slice])
        )
        matches = [
            [(n_edits, item_ids[item_index]) for item_index, n_edits in result.items()]
            for result in results
        ]
        return pa.array(
            matches, pa.list_(pa.struct({"n_edits": pa.int32(), "item_id": pa.int64()}))
        )

    return make_arrow_udf(search_batch, _MATCHES_TYPE)(valid_utf8_text())
