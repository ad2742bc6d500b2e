"""Tests for exact and fuzzy matching of benchmark items without false positives. All items are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratecast.llm import jobs
from ratecast.llm.decontamination import drop_contaminated, find_benchmark_items
from ratecast.llm.edit_search import EditTolerance, ItemIndex, min_edit_distance
from ratecast.session import create_local_df
from tests.comparison import collect_sorted_rows, run_sql
from tests.llm import brute_force
from tests.llm.made_up import (
    documents,
    generate_text,
    perturb_words,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    generate_text(f"item {i}", n_words)
    for i, n_words in enumerate([5, 9, 14, 15, 16, 23, 30, 33, 45, 60, 130])
]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[position : position + n_deleted] = [
            f"other{rng.randrange(10**9)}"
        ] * n_inserted
    return " ".join(words)


@pytest.fixture(scope="module")
def index():
    return ItemIndex(pa.array(BENCHMARK_ITEMS), EditTolerance())


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [
        *enumerate(BENCHMARK_ITEMS[:8]),
        (7, BENCHMARK_ITEMS[7]),
        (None, BENCHMARK_ITEMS[8]),
        (20, None),
        (21, ""),
        (22, "the"),
    ]
    return with_conflicting_columns(
        create_local_df(spark, rows, "item_id bigint, text string")
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_bit_vector_edit_distance_matches_brute_force(pattern, text):
    assert min_edit_distance(pattern, text) == brute_force.least_edits(pattern, text)


def test_finds_exact_matches_at_any_position(index):
    for item_id, item in enumerate(BENCHMARK_ITEMS):
        texts = [
            item,
            f"{item} {generate_text(1, 50)}",
            f"{generate_text(2, 50)} {item}",
            f"{generate_text(3, 7)} {item} {generate_text(4, 7)}",
        ]
        assert index.search(pa.array(texts)) == [{item_id: 0}] * 4


def test_search_at_max_edits_meets_target_recall_with_exact_distances(index):
    rng = random.Random(1)
    item_ids = [i % len(BENCHMARK_ITEMS) for i in range(1100)]
    max_edits = [
        EditTolerance().edits_for(len(item.split())) for item in BENCHMARK_ITEMS
    ]
    passages = [
        apply_random_edits(BENCHMARK_ITEMS[item_id], max_edits[item_id], rng)
        for item_id in item_ids
    ]
    texts = [
        f"{generate_text(i, 9)} {passage} {generate_text(-i, 9)}"
        for i, passage in enumerate(passages)
    ]
    results = index.search(pa.array(texts))
    assert sum(map(len, results)) >= 0.99 * len(texts)
    for item_id, text, matches in zip(item_ids[:200], texts, results):
        assert matches in (
            {},
            {
                item_id: brute_force.least_edits(
                    BENCHMARK_ITEMS[item_id].split(), text.split()
                )
            },
        )


def test_no_match_for_excess_edits_or_partial_or_split_items(index):
    words = BENCHMARK_ITEMS[6].split()
    halves = [" ".join(words[:15]), " ".join(words[15:])]
    texts = [
        perturb_words(BENCHMARK_ITEMS[6], 7, random.Random(2)),
        *halves,
        generate_text(5, 5000),
        "",
        "...",
    ]
    assert index.search(pa.array(texts)) == [{}] * 6
    assert index.search(pa.array(["", " "])) == [{}, {}]


@pytest.mark.parametrize("block_bytes", [2**20, 500])
def test_handles_edge_case_rows_in_documents_and_benchmark(
    spark, benchmark, block_bytes
):
    reformatted_item = BENCHMARK_ITEMS[5].upper().replace(" ", ",\n ")
    rows = [
        (1, None),
        (2, ""),
        (3, reformatted_item),
        (3, reformatted_item),
        (3, generate_text(6, 99)),
        (None, f"{BENCHMARK_ITEMS[7]} {BENCHMARK_ITEMS[8]}"),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*rows, (4, f"{generate_text(7, 700_000)} {BENCHMARK_ITEMS[2]}")]
        )
    )
    matches_df = find_benchmark_items(docs_df, benchmark, block_bytes=block_bytes)
    expected = [
        (None, [None, 7]),
        (1, []),
        (2, []),
        (3, []),
        (3, [5]),
        (3, [5]),
        (4, [2]),
    ]
    assert collect_sorted_rows(matches_df, "doc_id", "matches.item_id") == expected
    decontaminated_df = drop_contaminated(docs_df, benchmark, block_bytes=block_bytes)
    assert (
        decontaminated_df.dtypes,
        collect_sorted_rows(decontaminated_df, "doc_id"),
    ) == (docs_df.dtypes, [(1,), (2,), (3,)])


def test_empty_benchmark_drops_no_documents(spark, benchmark):
    for items_df in (benchmark.limit(0), benchmark.filter("item_id >= 20")):
        assert (
            drop_contaminated(
                documents(spark, [(1, BENCHMARK_ITEMS[3])]), items_df
            ).count()
            == 1
        )


def test_report_flags_only_sample_documents_containing_benchmark_items(
    spark, sample_tables
):
    contaminated_ids_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text) ORDER BY doc_id"
    expected = [
        (doc_id,)
        for doc_id in run_sql(contaminated_ids_sql, sample_tables)["doc_id"].to_pylist()
    ]
    assert (
        collect_sorted_rows(
            jobs.contamination_report(spark, sample_tables).filter("contaminated"),
            "doc_id",
        )
        == expected
        != []
    )
