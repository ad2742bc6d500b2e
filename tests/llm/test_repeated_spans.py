"""Tests that substring deduplication removes exactly the same bytes as a brute-force sliding-window count."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratecast.llm import jobs
from ratecast.llm.arrays import lengths_to_offsets
from ratecast.llm.repeated_spans import remove_repeated_spans
from ratecast.llm.suffixes import segment_by_anchor, find_repeated_windows
from tests.comparison import collect_sorted_rows, run_sql
from tests.llm import brute_force
from tests.llm.made_up import documents, generate_text, with_conflicting_columns


def concat_with_bounds(chunks):
    return np.frombuffer(b"".join(chunks), np.uint8), lengths_to_offsets(
        np.array([len(chunk) for chunk in chunks])
    )


def assert_matches_brute_force(docs_df, rows, window=200, **options):
    result_rows = remove_repeated_spans(docs_df, window, **options).collect()
    reference_results = brute_force.strip_repeated_spans(
        [text for _, text in rows], window
    )
    expected = [
        (doc_id, len((text or "").encode()), *result)
        for (doc_id, text), result in zip(rows, reference_results)
    ]
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("a\0", min_size=1, max_size=60).map(str.encode), min_size=1),
    st.integers(6, 23),
)
def test_finds_repeated_windows_in_lexicographic_order(segments, window):
    data, bounds = concat_with_bounds(segments)
    window_offsets = [
        offset
        for start, end in zip(bounds, bounds[1:])
        for offset in range(start, end - window + 1)
    ]
    windows = {
        offset: data[offset : offset + window].tobytes() for offset in window_offsets
    }
    repeated_offsets = [
        offset
        for offset in window_offsets
        if list(windows.values()).count(windows[offset]) > 1
    ]
    assert find_repeated_windows(data, bounds, window).tolist() == sorted(
        repeated_offsets, key=windows.get
    )


def test_segments_cover_each_window_once_and_equal_windows_share_a_bucket():
    texts = [
        generate_text(1, 9000),
        "short",
        "ab" * 400,
        generate_text(2, 30) + generate_text(1, 9000),
        "",
    ]
    data, bounds = concat_with_bounds([text.encode() for text in texts])
    segments = segment_by_anchor(data, bounds, 200)
    bucket_by_window = {}
    window_offsets = []
    for start, end, bucket in zip(segments.start, segments.end, segments.bucket):
        for offset in range(start, end - 199):
            window_offsets.append(offset)
            assert (
                bucket_by_window.setdefault(
                    data[offset : offset + 200].tobytes(), bucket
                )
                == bucket
            )
    assert window_offsets == [
        offset
        for text_start, end in zip(bounds, bounds[1:])
        for offset in range(text_start, end - 199)
    ]


def test_handles_edge_case_rows_and_boundary_lengths(spark):
    letters = "".join(random.Random(1).choices("abcdefghij", k=2000))
    rows = [
        *[(1, f"<{letters[:199]}>"), (2, f"({letters[:199]})")],
        *[(3, f"<{letters[300:500]}>"), (4, f"({letters[300:500]})")],
        *[(5, letters[600:750]), (6, letters[750:900]), (7, letters[600:900])],
        *[(8, f"é{letters[1000:1200]}è"), (9, f"ũ{letters[1000:1200]}ê")],
        *[(10, "x" * 200), (11, "y" * 201), (12, "ab" * 5000), (13, None), (14, "")],
        *[
            (15, generate_text(1, 50)),
            (15, generate_text(1, 50)),
            (15, generate_text(2, 50)),
            (None, generate_text(3, 50)),
            (None, generate_text(3, 60)),
        ],
        (
            16,
            f"{generate_text(4, 60)} {generate_text(5, 200_000)} {generate_text(4, 60)}",
        ),
        (17, letters[300:500] + letters[1000:1200]),
    ]
    assert_matches_brute_force(with_conflicting_columns(documents(spark, rows)), rows)


def test_windows_differing_by_one_byte_are_not_duplicates(spark):
    rng, texts = random.Random(2), []
    for _ in range(5):
        letters = "".join(rng.choices("abcdefghij", k=260))
        texts += [
            f"{letters[:offset]}{rng.choice('XYZ')}{letters[offset + 1 :]}"
            for offset in rng.choices(range(260), k=6)
        ]
    rows = list(enumerate(texts))
    assert_matches_brute_force(documents(spark, rows), rows)


def test_splitting_skewed_buckets_does_not_change_result(spark):
    passage = generate_text("passage", 20)
    line = generate_text("line", 7)
    texts = [
        f"{generate_text(i % 50, 4)} {passage} {generate_text(i, 6)} {line} {generate_text(-i, 8)}"
        for i in range(60)
    ]
    rows = list(enumerate(texts + [generate_text(99, 30)] * 30))
    assert_matches_brute_force(documents(spark, rows), rows, window=64, bucket_limit=5)


def test_handles_long_single_character_run_in_linear_time(spark):
    result_df = remove_repeated_spans(documents(spark, [(1, f"<{'a' * 1_000_000}>")]))
    assert collect_sorted_rows(result_df, "spans", "kept") == [
        ([(1, 1_000_001)], b"<>")
    ]


def test_rejects_window_shorter_than_anchor(spark):
    with pytest.raises(ValueError, match="window"):
        remove_repeated_spans(documents(spark, []), 8)


def test_report_matches_brute_force_on_sample_documents(spark, sample_tables):
    docs = run_sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id", sample_tables
    ).to_pydict()
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, text, (spans, remaining_bytes) in zip(
            *docs.values(), brute_force.strip_repeated_spans(docs["text"], 200)
        )
    ]
    assert (
        collect_sorted_rows(jobs.repeated_span_report(spark, sample_tables)) == expected
    )
