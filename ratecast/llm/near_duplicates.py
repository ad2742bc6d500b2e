"""Near-duplicate detection using a multi-index Hamming join of MinHash signatures.

1. Compute a signature for each text, and collapse texts with identical shingle sets into one node.
2. Bucket nodes by index key. Nodes within the maximum Hamming distance form candidate components.
3. Load full shingle sets for candidate nodes only, and verify their edges by exact Jaccard similarity.

An oversized bucket of similar but non-duplicate texts, such as pages sharing one long passage, becomes a
single candidate component. ``rare_shingles`` then splits it without pairwise comparisons or lost edges.

See ``minhash.MinHashConfig`` for the thresholds and the recall guarantee of the index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.expressions import named
from ratecast.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    concat_ranges,
    rebatch_by_text_size,
)
from ratecast.llm.components import BLOCK_WEIGHT, connect_within_groups, with_roots
from ratecast.llm.frames import (
    doc_id,
    join_to_documents,
    materialize_and_clean_shuffle,
    text_hash,
    text_or_empty,
    unique_column_names,
)
from ratecast.llm.minhash import MinHashConfig
from ratecast.llm.rare_shingles import split_by_rare_shingles
from ratecast.session import map_batches, get_parallelism

# Approximate nodes per block, or fewer if their shingle sets are large. A task compares at most two blocks at a time.
BLOCK_NODES = 512

# First-pass filter: buckets in the lowest eighth of the key range already connect most near duplicates.
_SCOUTED = f"group < {-3 * 2**61}"


def near_duplicate_groups(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    *,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is kept.
    Null texts and texts with no words match nothing. Each row is matched on its own text, even if ids
    are duplicated. Null ids sort last, so ``component_id`` is null only if the component has no other id.
    """
    return _assign_representatives(docs, config, block_nodes).selectExpr(
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row per component, with all its columns. Rows with no words are always kept.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    representatives = materialize_and_clean_shuffle(
        _assign_representatives(docs, config, BLOCK_NODES)
        .filter("doc_id <=> leader.doc_id AND text_hash = leader.text_hash")
        .groupBy("doc_id", "text_hash")
        .agg(F.expr("count_if(n_shingles > 0) > 1 AS is_repeated"))
    )
    unique_keys, duplicate_keys = (
        representatives.filter(F.col("is_repeated") == flag).drop("is_repeated")
        for flag in (False, True)
    )
    unique_docs = join_to_documents(docs, unique_keys, "left_semi")
    if duplicate_keys.isEmpty():
        return unique_docs
    (hash_col,) = unique_column_names(docs, "text_hash")
    duplicate_docs = join_to_documents(docs, duplicate_keys, "left_semi").withColumn(
        hash_col, text_hash()
    )
    return unique_docs.union(
        duplicate_docs.dropDuplicates(["doc_id", hash_col]).drop(hash_col)
    )


def _assign_representatives(
    docs: DataFrame, config: MinHashConfig, block_nodes: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``n_shingles`` and ``leader``, the first row of its component."""
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    signatures = materialize_and_clean_shuffle(_compute_signatures(texts, config))
    row_key_sql = "struct(doc_id IS NULL AS lacks_id, doc_id, text_hash)"
    nodes = materialize_and_clean_shuffle(
        signatures.filter("n_shingles > 0")
        .groupBy("set_digest", "n_shingles", "signature")
        .agg(F.expr(f"min({row_key_sql}) AS first_row"))
        .repartition(get_parallelism(docs.sparkSession), "set_digest")
        .withColumn("node", F.monotonically_increasing_id())
    )
    candidate_nodes = with_roots(
        _find_candidate_components(nodes, config, block_nodes)
    ).join(nodes, "node")
    verified_nodes = with_roots(
        _verify_candidates(candidate_nodes, texts, config, block_nodes)
    ).join(nodes, "node")
    verified_nodes = materialize_and_clean_shuffle(
        verified_nodes.select("root", "set_digest", "first_row")
    )
    representatives = verified_nodes.join(
        verified_nodes.groupBy("root").agg(F.min("first_row").alias("leader")), "root"
    )
    representative_lookup = nodes.join(
        representatives.select("set_digest", "leader"), "set_digest", "left"
    )
    representative_lookup = materialize_and_clean_shuffle(
        representative_lookup.select("set_digest", "leader", "first_row")
    )
    return signatures.join(representative_lookup, "set_digest", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.expr(f"coalesce(leader, first_row, {row_key_sql}) AS leader"),
    )


def _compute_signatures(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    def compute_batch_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles, offsets = config.shingle_sets(batch["text"])
            signatures = config.signatures(shingles, offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": np.diff(offsets),
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles[start:end])
                        for start, end in pairwise(offsets)
                    ],
                    "signature": [signature.tobytes() for signature in signatures],
                }
            )

    schema = "doc_id bigint, text_hash bigint, n_shingles bigint, set_digest binary, signature binary"
    return map_batches(texts.select("*", text_hash()), compute_batch_signatures, schema)


def _find_candidate_components(
    nodes: DataFrame, config: MinHashConfig, block_nodes: int
) -> DataFrame:
    """Return components that cover every pair of signatures within the maximum Hamming distance."""

    def explode_index_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = config.index_keys(_decode_signatures(batch))
            yield pa.record_batch(
                {
                    "group": keys.ravel(),
                    "node": np.repeat(batch["node"].to_numpy(), keys.shape[1]),
                }
            )

    def match_by_signature(tile: pa.RecordBatch):
        return (
            config.within_distance(_decode_signatures(tile)),
            lambda node_idx, candidates: candidates,
        )

    def merge_oversized_groups(oversized_groups: DataFrame) -> DataFrame:
        return oversized_groups.filter("root != main_root").select("root", "main_root")

    signatures = nodes.select("node", "signature")
    index_entries = map_batches(
        signatures, explode_index_keys, "group bigint, node bigint"
    )
    # Near duplicates share dozens of keys, so deduplicate buckets that have the same members.
    buckets = (
        index_entries.groupBy("group")
        .agg(*named(n_members="count(*)", members="bit_xor(xxhash64(node))"))
        .filter("n_members > 1")
        .groupBy("n_members", "members")
        .agg(F.min("group").alias("group"))
    )
    members = materialize_and_clean_shuffle(
        index_entries.join(
            materialize_and_clean_shuffle(buckets.select("group")).hint("shuffle_hash"),
            "group",
            "left_semi",
        )
    )
    members = members.withColumn("weight", F.lit(BLOCK_WEIGHT // block_nodes))
    return connect_within_groups(
        members,
        signatures,
        match_by_signature,
        _SCOUTED,
        link_crowds=merge_oversized_groups,
    )


def _verify_candidates(
    candidate_nodes: DataFrame,
    texts: DataFrame,
    config: MinHashConfig,
    block_nodes: int,
) -> DataFrame:
    """Return the connected components of pairs that meet both the Hamming distance and exact Jaccard thresholds."""

    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles, offsets = config.shingle_sets(batch["text"])
            yield batch.drop_columns("text").append_column(
                "shingles", binary_array(shingles, 8 * offsets)
            )

    def match_by_jaccard(tile: pa.RecordBatch):
        data, offsets = flatten_binary_array(tile["shingles"])
        unique_shingles, shingle_ids, frequencies = np.unique(
            data.view(np.uint64), return_inverse=True, return_counts=True
        )
        starts = offsets[:-1] // 8
        sizes = np.diff(offsets) // 8

        def verify_matches(node_idx: int, candidates: np.ndarray) -> np.ndarray:
            in_node_set = np.zeros(len(unique_shingles), bool)
            in_node_set[shingle_ids[starts[node_idx] :][: sizes[node_idx]]] = True
            is_shared = in_node_set[
                shingle_ids[concat_ranges(starts[candidates], sizes[candidates])]
            ]
            n_shared = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1]
            )
            return candidates[
                config.is_enough(n_shared, sizes[node_idx], sizes[candidates])
            ]

        # Shingles unique to one node cannot be shared. This bounds the overlap and prunes most false positives.
        max_overlap = np.add.reduceat(frequencies[shingle_ids] > 1, starts)
        can_match = config.is_enough(
            np.minimum.outer(max_overlap, max_overlap), sizes[:, None], sizes
        )
        return (
            can_match & config.within_distance(_decode_signatures(tile)),
            verify_matches,
        )

    def split_and_connect(oversized_groups: DataFrame) -> DataFrame:
        groups = split_by_rare_shingles(
            shingle_sets.join(oversized_groups, "node", "left_semi"), config.percent
        )
        return connect_within_groups(
            groups.select("group", "node", weight.alias("weight")),
            shingle_sets,
            match_by_jaccard,
        )

    candidate_nodes = materialize_and_clean_shuffle(
        candidate_nodes.select("root", "node", "n_shingles", "signature", "first_row.*")
    )
    candidate_keys = candidate_nodes.select("doc_id", "text_hash", "node", "signature")
    candidate_texts = join_to_documents(texts, candidate_keys, "inner").select(
        "node", "signature", "text"
    )
    shingle_sets = materialize_and_clean_shuffle(
        map_batches(
            candidate_texts,
            compute_shingles,
            "node bigint, signature binary, shingles binary",
        ).distinct()
    )
    weight = F.greatest(
        F.lit(BLOCK_WEIGHT // block_nodes), F.least("n_shingles", F.lit(BLOCK_WEIGHT))
    )
    members = candidate_nodes.select(
        F.col("root").alias("group"), "node", weight.alias("weight")
    )
    return connect_within_groups(
        members, shingle_sets, match_by_jaccard, link_crowds=split_and_connect
    )


def _decode_signatures(rows: pa.RecordBatch) -> np.ndarray:
    return (
        flatten_binary_array(rows["signature"])[0]
        .view(np.uint16)
        .reshape(len(rows), -1)
    )
