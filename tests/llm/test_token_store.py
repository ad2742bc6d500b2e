"""Tests that token IDs round-trip through the token store, for both sequential reads and key lookups."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratecast.llm import jobs
from ratecast.llm.perfect_hash import compute_buckets, build_pilots, compute_slots
from ratecast.llm.token_store import TokenStore
from ratecast.llm.tokenizing import TextEncoder
from tests.comparison import collect_sorted_rows, run_sql
from tests.llm.made_up import (
    documents,
    generate_text,
    tokenizer_file,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"ab1.,' \n\n  \t\r\x1c\x85\u00a0\u2003\u3000é字\U0001fa81",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 7, 100, 50_000])
def test_hash_is_minimal_and_perfect(n_keys):
    for keys in (
        np.arange(n_keys),
        np.unique(np.random.default_rng(n_keys).integers(-(2**63), 2**63 - 1, n_keys)),
    ):
        pilots = build_pilots(keys)
        assert sorted(
            compute_slots(keys, pilots[compute_buckets(keys, len(pilots))], n_keys)
        ) == list(range(n_keys))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = TextEncoder(tokenizer)

    @settings(database=None, deadline=None, max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    def assert_matches_tokenizer(texts):
        token_ids, bounds = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            sequence.tolist() for sequence in np.split(token_ids, bounds[1:-1])
        ] == expected

    assert_matches_tokenizer()


def test_edge_case_rows_round_trip_across_multiple_shards(spark, tmp_path, ids_of):
    rows = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(-20, 60, 2)]
    rows += [(7, "twice"), (7, "twice"), (7, "other"), (9, None), (11, "")]
    rows += [
        (None, "no id"),
        (None, "no id"),
        (2**63 - 1, generate_text("long", 100_000)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    TokenStore.write(docs_df, tmp_path.as_uri(), tokenizer_file(), shard_tokens=100_000)
    store = TokenStore.open(spark, str(tmp_path))
    assert len(store.shards) > 3

    stored_rows = store.read(spark).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    assert sorted(row.ids for row in stored_rows) == sorted(
        ids_of(text) for _, text in rows
    )
    payload = b"".join(
        Path(tmp_path, f"{shard.name}.tokens").read_bytes() for shard in store.shards
    )
    assert np.frombuffer(payload, "<u2").tolist() == [
        token for row in stored_rows for token in row.ids
    ]
    for lookup_key in range(-25, 65):
        expected = sorted(ids_of(text) for doc_id, text in rows if doc_id == lookup_key)
        assert (
            sorted(token_ids.tolist() for token_ids in store.find(lookup_key))
            == expected
        )


def test_skewed_key_is_split_across_shards_and_lookup_returns_all_rows(spark, tmp_path):
    docs_df = documents(spark, [(1, f"text {i}") for i in range(2000)])
    store = TokenStore.write(
        docs_df, str(tmp_path), tokenizer_file(), shard_tokens=4000
    )
    assert max(shard.n_docs for shard in store.shards) < 1000
    assert len(store.find(1)) == 2000
    with pytest.raises(FileExistsError):
        TokenStore.write(docs_df, str(tmp_path), tokenizer_file())


def test_sample_document_checksums_match_tokenizer_output(spark, sample_tables, ids_of):
    docs = run_sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id", sample_tables
    ).to_pydict()
    token_ids = [np.array(ids_of(text), "<u4") for text in docs["text"]]
    expected = zip(
        docs["doc_id"],
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert collect_sorted_rows(jobs.token_files(spark, sample_tables)) == list(expected)
