"""Tests that near-duplicate grouping matches an all-pairs comparison, including for large groups."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ratecast.llm import jobs, jobs_sql, near_duplicates
from ratecast.llm.components import connected_components
from ratecast.llm.minhash import MinHashConfig
from ratecast.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from ratecast.llm.rare_shingles import split_by_rare_shingles
from ratecast.session import create_local_df
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm import brute_force
from tests.llm.made_up import (
    documents,
    generate_text,
    perturb_words,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "similarity",
    [MinHashConfig(), MinHashConfig(chunks=16, chunk_length=7, chunk_errors=2)],
)
def test_signatures_at_max_distance_share_index_key_regardless_of_mismatch_positions(
    similarity,
):
    rng = np.random.default_rng(1)
    for _ in range(200):
        original = rng.integers(
            2**16, size=(similarity.chunks, similarity.chunk_length), dtype=np.uint16
        )
        n_errors = np.full(similarity.chunks, similarity.chunk_errors + 1)
        n_errors[rng.integers(similarity.chunks)] -= 1
        perturbed = original + (
            rng.random(original.shape).argsort(axis=1) < n_errors[:, None]
        )
        signatures = np.stack([original.ravel(), perturbed.ravel()])
        assert (signatures[0] != signatures[1]).sum() == similarity.max_distance
        assert similarity.within_distance(signatures).all()
        assert len(np.intersect1d(*similarity.index_keys(signatures))) == 1


def test_pairs_at_similarity_threshold_are_within_max_signature_distance():
    similarity = MinHashConfig()
    word_lists = [generate_text(seed, 74).split() for seed in range(2000)]
    texts = pa.array(
        [
            " ".join(prefix)
            for words in word_lists
            for prefix in (words[:64], words[:49])
        ]
    )
    signatures = similarity.signatures(*similarity.shingle_sets(texts))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert (distances.mean(), distances.std()) == pytest.approx((30, 4.74), abs=0.4)
    assert (distances > similarity.max_distance).sum() <= 2


def test_rejects_index_config_too_strict_for_threshold():
    with pytest.raises(ValueError, match="would miss pairs"):
        MinHashConfig(percent=50)


def test_finds_connected_components_across_multiple_tasks(spark):
    rng = random.Random(2)
    chain = rng.sample(range(1000), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1950, 2050)),
        (3000, 3000),
        (3002, 3001),
    ]
    roots = brute_force.find_component_roots(
        [node for edge in edges for node in edge], edges
    )
    components_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint"), links_per_task=60
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_groups_exceeding_block_size_match_brute_force(spark):
    rng = random.Random(3)
    base = generate_text("base", 150)
    footer = generate_text("footer", 60)
    variants = [perturb_words(base, rng.randint(1, 9), rng) for _ in range(120)]
    chain = [generate_text("chain", 150)]
    for _ in range(30):
        chain.append(perturb_words(chain[-1], 3, rng))
    texts = [
        *variants,
        *[perturb_words(variant, 2, rng) for variant in variants[:30]],
        *chain,
        *[base] * 100,
    ]
    texts += [f"{generate_text(i, 14)} {footer}" for i in range(40)]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(documents(spark, enumerate(texts)), block_nodes=8)
    assert collect_sorted_rows(groups_df) == brute_force.near_duplicate_groups(
        dict(enumerate(texts))
    )


def test_skewed_group_sharing_a_passage_is_split_without_losing_edges(
    spark, monkeypatch
):
    rng = random.Random(4)
    passage = generate_text("passage", 100)
    group_sizes = []
    texts = [f"{passage} {generate_text(i, rng.randint(20, 60))}" for i in range(300)]
    texts += [perturb_words(text, rng.randint(1, 5), rng) for text in texts[:60]]

    def split_spy(shingles_df, percent):
        split_df = split_by_rare_shingles(shingles_df, percent)
        group_sizes.extend(
            collect_sorted_rows(split_df.groupBy("group").count(), "count")
        )
        return split_df

    monkeypatch.setattr(near_duplicates, "split_by_rare_shingles", split_spy)
    groups_df = near_duplicate_groups(documents(spark, enumerate(texts)), block_nodes=8)
    assert collect_sorted_rows(groups_df) == brute_force.near_duplicate_groups(
        dict(enumerate(texts))
    )
    assert set(group_sizes) == {(2,)}


def test_split_by_rare_shingles_keeps_similar_sets_in_same_group(spark):
    rng = random.Random(5)
    # Each pool has eight unique shingles and three shared ones, so many pairs have exactly 75% Jaccard similarity.
    pools = [
        [*range(8 * pool_id, 8 * pool_id + 8), -1, -2, -3] for pool_id in range(200)
    ]
    shingle_sets = [
        set(rng.sample(pool, rng.randint(1, 11))) for pool in pools for _ in range(6)
    ]
    rows = [
        (node, np.array(list(shingles), np.int64).tobytes())
        for node, shingles in enumerate(shingle_sets)
    ]
    split_df = split_by_rare_shingles(
        create_local_df(spark, rows, "node bigint, shingles binary"), 75
    )
    group_by_node = dict(collect_sorted_rows(split_df, "node", "group"))
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if 4 * len(x & y) >= 3 * len(x | y)
    ]
    assert len(edges) > 200
    assert all(group_by_node[a] == group_by_node[b] for a, b in edges)
    assert all(
        len(shingle_sets[group]) <= len(shingle_sets[node])
        for node, group in group_by_node.items()
    )


def test_assigns_edge_case_rows_to_expected_groups(spark):
    long_text = generate_text("long", 200_000)
    cases = [
        ((1, "a b c d e f g h"), (4, 1)),
        ((2, "A  b\tc\nd e f G"), (3, 1)),
        ((3, "b c d e f g h i"), (4, 3)),
        ((4, "É two"), (1, 4)),
        ((5, "é two"), (1, 5)),
        ((6, " é TWO "), (1, 5)),
        ((7, None), (0, 7)),
        ((8, ""), (0, 8)),
        ((9, " \n"), (0, 9)),
        ((10, long_text), (len(brute_force.shingle_set(long_text)), 10)),
        ((11, f"{long_text} more"), (len(brute_force.shingle_set(long_text)) + 1, 10)),
        ((12, "x x x x x x x"), (1, 12)),
        ((12, "x x x x x x x"), (1, 12)),
        ((12, "é two"), (1, 5)),
        ((None, "É two"), (1, 4)),
        ((None, "alone"), (1, None)),
    ]
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, (row for row, _ in cases)))
    )
    expected = [
        (row[0], n_shingles, root, row[0] == root) for row, (n_shingles, root) in cases
    ]
    assert sorted(collect_sorted_rows(groups_df), key=str) == sorted(expected, key=str)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 80)
    rows = [
        (2, text, "a"),
        (2, text, "a"),
        (3, f"{text} more", "b"),
        (4, None, None),
        (None, "alone", "c"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "source", "kept") == [
        (None, "c", "theirs"),
        (2, "a", "theirs"),
        (4, None, "theirs"),
    ]


def test_report_matches_reference_sql_on_sample_documents(spark, sample_tables):
    report_df = jobs.near_duplicate_report(spark, sample_tables)
    assert_same_rows(report_df, run_sql(jobs_sql.NEAR_DUPLICATE_REPORT, sample_tables))
