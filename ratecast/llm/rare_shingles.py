"""Split an oversized group of similar shingle sets without separating any near-duplicate pair.

Pages that share a long passage have similar signatures, even when the rest of their text differs too
much for them to be near duplicates. With shingles ordered by ascending frequency, the overlap of two sets
is bounded by each set's suffix length from their first shared shingle (the positional filter of Xiao
et al., 2008). The passage therefore creates no edge for a set whose suffix at that point is too short.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.llm.arrays import flatten_binary_array
from ratecast.llm.components import connected_components, with_roots
from ratecast.llm.frames import materialize_and_clean_shuffle
from ratecast.session import map_batches, get_parallelism


def split_by_rare_shingles(
    shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Group sets so that any pair with Jaccard similarity of at least ``threshold_percent`` stays together.

    ``shingle_sets`` has one row per ``node``, with its distinct 64-bit ``shingles`` as bytes. The result
    has ``group``, ``node`` and ``n_shingles``, and omits sets with no edges. Each group is identified by
    the node of its smallest set, which is the most likely to match all the others. The work is linear in
    the number of shingles, since each occurrence links only to the smallest set containing that shingle.
    """
    postings = map_batches(
        shingle_sets.select("node", "shingles"),
        _explode_shingles,
        "node bigint, n_shingles bigint, shingle bigint",
    )
    postings = postings.withColumn(
        "salt",
        F.pmod(F.xxhash64("node"), F.lit(get_parallelism(shingle_sets.sparkSession))),
    )
    prefix_postings = materialize_and_clean_shuffle(
        _with_shingle_aggregate(postings, "n_holders", F.sum, F.lit(1))
        .filter("n_holders > 1")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY node ORDER BY n_holders DESC, shingle) AS n_left",
        )
        .filter(f"100L * n_left >= {threshold_percent} * n_shingles")
    )
    edges = (
        _with_shingle_aggregate(
            prefix_postings, "smallest", F.min, F.struct("n_shingles", "node")
        )
        .filter(
            f"node != smallest.node AND {100 + threshold_percent}L * n_left >= {threshold_percent} * (n_shingles + smallest.n_shingles)"
        )
        .select("node", "smallest.node")
    )
    set_sizes = shingle_sets.selectExpr("node", "length(shingles) div 8 AS n_shingles")
    components = materialize_and_clean_shuffle(
        with_roots(connected_components(edges)).join(set_sizes, "node")
    )
    group_ids = components.groupBy("root").agg(
        F.expr("min(struct(n_shingles, node)).node AS group")
    )
    return materialize_and_clean_shuffle(
        components.join(group_ids, "root").select("group", "node", "n_shingles")
    )


def _explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_binary_array(batch["shingles"])
        nodes = batch["node"].to_numpy()
        sizes = np.diff(offsets).astype(np.int64) // 8
        columns = {
            "node": np.repeat(nodes, sizes),
            "n_shingles": np.repeat(sizes, sizes),
        }
        yield from pa.table({**columns, "shingle": data.view(np.int64)}).to_batches(
            max_chunksize=2**18
        )


def _with_shingle_aggregate(
    postings: DataFrame,
    output_col: str,
    agg_func: Callable[[Column | str], Column],
    value: Column,
) -> DataFrame:
    """Add a per-shingle aggregate column. Salting spreads frequent shingles across all tasks to avoid skew."""
    partial_aggs = postings.groupBy("shingle", "salt").agg(
        agg_func(value).alias(output_col)
    )
    totals = partial_aggs.withColumn(
        output_col, agg_func(output_col).over(Window.partitionBy("shingle"))
    )
    return postings.join(totals, ["shingle", "salt"])
