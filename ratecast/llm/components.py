"""Connected components from an edge list or from edges discovered within candidate groups."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.expressions import named
from ratecast.llm.arrays import rebatch_by_group
from ratecast.llm.frames import materialize_and_clean_shuffle
from ratecast.session import map_batches

# Takes one tile of members and returns a square matrix of candidate pairs, plus a function that
# takes a member and a subset of its candidates and returns its verified neighbors.
EdgePredicate = Callable[
    [pa.RecordBatch], tuple[np.ndarray, Callable[[int, np.ndarray], np.ndarray]]
]

BLOCK_WEIGHT = 2**20

_EDGE_SCHEMA = "node bigint, root bigint"

# Expected number of members replicated to every block of a large group to connect its blocks.
_N_ANCHORS = 12

# A group is considered fragmented if it has more than this many blocks outside its main component.
_LARGE_GROUP_BLOCKS = 4


def connected_components(edges: DataFrame, links_per_task: int = 2**20) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two integer columns. Each iteration contracts every partition's edges into star graphs
    and then applies pointer jumping, converging in a logarithmic number of iterations. Each task
    receives at most about ``links_per_task`` edges.
    """
    edges = materialize_and_clean_shuffle(
        edges.toDF("a", "b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    n_edges = edges.count()
    while n_edges > links_per_task:
        star_edges = materialize_and_clean_shuffle(
            map_batches(
                edges.repartition(math.ceil(n_edges / links_per_task), "node"),
                _contract_partition,
                _EDGE_SCHEMA,
            )
        )
        parents = star_edges.groupBy("node").agg(F.min("root")).toDF("root", "parent")
        compressed = materialize_and_clean_shuffle(
            star_edges.join(parents, "root", "left")
            .groupBy("node", F.coalesce("parent", "root").alias("root"))
            .agg(F.count("parent").alias("n_moved"))
        )
        edges = compressed.drop("n_moved")
        n_edges, n_nodes, n_moved = compressed.selectExpr(
            "count(*)", "count(DISTINCT node)", "sum(n_moved)"
        ).first()
        if n_edges == n_nodes and not n_moved:
            return edges
    return materialize_and_clean_shuffle(
        map_batches(edges.coalesce(1), _contract_partition, _EDGE_SCHEMA)
    )


def with_roots(components: DataFrame) -> DataFrame:
    """Add a row mapping each root to itself to the output of ``connected_components``."""
    return components.union(
        components.select(F.col("root").alias("node"), "root").distinct()
    )


def connect_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    edge_predicate: EdgePredicate,
    first_pass_filter: str = "true",
    link_crowds: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute ``connected_components`` over the edges that ``edge_predicate`` finds within each group.

    ``members`` has ``group``, ``node`` and an integer ``weight``. The target weight per block is ``BLOCK_WEIGHT``.
    ``payloads`` has ``node`` and the columns the predicate reads. Tasks emit spanning trees instead of all pairs.

    The first pass splits groups into blocks and processes each block independently. A few anchor nodes,
    including any whose ID equals the group ID, are replicated to every block of the group. This connects
    most duplicates at linear cost. The second pass compares only the members outside a group's main
    component against every other block, so no edge between components is missed.

    This is quadratic for fragmented groups, where many members remain outside the main component. The
    optional ``link_crowds`` callback handles those groups instead: it receives each member's ``node``,
    ``root`` and ``main_root``, and returns edges.

    When groups overlap, the SQL condition ``first_pass_filter`` selects a subset for the first pass. The
    remaining groups then add only edges between existing components, which avoids redundant edges.
    """
    first_pass_members = members.filter(first_pass_filter)
    group_sizes = first_pass_members.groupBy("group").agg(
        *named(n_members="count(*)", n_blocks=_block_count("sum(weight)"))
    )
    is_anchor = f"node = group OR pmod(xxhash64(node, group), n_members) < {_N_ANCHORS}"
    block_ids = f"if({is_anchor}, sequence(0L, n_blocks - 1), array(pmod(xxhash64(node), n_blocks)))"
    tiles = first_pass_members.join(group_sizes, "group").selectExpr(
        "group", "node", "node AS root", f"explode({block_ids}) AS tile"
    )
    roots = connected_components(_build_spanning_trees(tiles, payloads, edge_predicate))

    members = members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    pending_groups = materialize_and_clean_shuffle(
        _compute_group_layouts(members).filter(
            f"if(n_blocks = 1, NOT ({first_pass_filter}), stray_blocks > 0)"
        )
    )
    is_fragmented = (
        F.col("stray_blocks") > _LARGE_GROUP_BLOCKS if link_crowds else F.lit(False)
    )
    n_pending, n_fragmented = pending_groups.agg(
        F.count("*"), F.count_if(is_fragmented)
    ).first()
    edges = roots
    if n_pending > n_fragmented:
        tiles = _build_remaining_tiles(
            members.join(pending_groups.filter(~is_fragmented), "group")
        )
        edges = edges.union(_build_spanning_trees(tiles, payloads, edge_predicate))
    if n_fragmented:
        edges = edges.union(
            link_crowds(members.join(pending_groups.filter(is_fragmented), "group"))
        )
    return connected_components(edges) if n_pending else roots


def _block_count(weight: str) -> str:
    return f"ceil(({weight}) / {BLOCK_WEIGHT})"


def _compute_group_layouts(members: DataFrame) -> DataFrame:
    """Find each group's main component by weight, and count blocks for it, the other members and the whole group."""
    aggregations = named(
        main_root="max_by(root, struct(weight, root))",
        main_blocks=_block_count("max(weight)"),
        stray_blocks=_block_count("sum(weight) - max(weight)"),
        n_blocks=_block_count("sum(weight)"),
    )
    return (
        members.groupBy("group", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(*aggregations)
    )


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles for the second pass.

    A single-block group is one tile. Otherwise, each block outside the main component is paired with every block.
    """
    block_id = """CASE
        WHEN n_blocks = 1 THEN 0
        WHEN root = main_root THEN stray_blocks + pmod(xxhash64(node), main_blocks)
        ELSE pmod(xxhash64(node), stray_blocks)
    END"""
    n_paired_blocks = (
        "if(n_blocks = 1, 1, stray_blocks + if(root = main_root, 0, main_blocks))"
    )
    paired = members.select(
        "*",
        *named(block=block_id, partner=f"explode(sequence(0L, {n_paired_blocks} - 1))"),
    )
    tile_id = "shiftleft(least(block, partner), 32) + greatest(block, partner)"
    return paired.select("group", "node", "root", *named(tile=tile_id))


def _build_spanning_trees(
    tiles: DataFrame, payloads: DataFrame, edge_predicate: EdgePredicate
) -> DataFrame:
    """Return edges between the ``root`` values of members that are connected within a tile."""

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, ["group", "tile"]):
            labels = [
                start + _label_components(*edge_predicate(batch[start:end]))
                for start, end in pairwise(offsets.tolist())
            ]
            roots = batch["root"].to_numpy()
            yield _to_star_edges(roots, roots[np.concatenate(labels)])

    tile_payloads = (
        tiles.join(payloads, "node")
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile")
    )
    return map_batches(tile_payloads, find_edges, _EDGE_SCHEMA)


def _label_components(
    candidates: np.ndarray, verify_edges: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each member with the lowest index in its component. Already connected pairs are not verified."""
    labels = np.empty(len(candidates), np.int64)
    unvisited = np.ones(len(candidates), bool)
    for start in range(len(candidates)):
        frontier = [start] if unvisited[start] else []
        unvisited[start] = False
        while frontier:
            member = frontier.pop()
            labels[member] = start
            (candidate_indices,) = (candidates[member] & unvisited).nonzero()
            if len(candidate_indices):
                neighbors = verify_edges(member, candidate_indices)
                unvisited[neighbors] = False
                frontier += neighbors.tolist()
    return labels


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        yield _to_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())


def _to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Contract edges into star graphs, linking each non-root node directly to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        endpoints = parents[endpoints]
    is_child = parents != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[parents[is_child]]})
