"""Read and write token shards. Each shard consists of two files, and all numbers are little-endian.

``NAME.tokens`` contains only token ids, so a trainer can memory-map it. ``NAME.index`` contains:

- a header: a magic string, the bytes per token id, and the counts of documents, distinct keys and buckets;
- the pilots of a minimal perfect hash over the keys;
- one slot per distinct key: its fingerprint, first document index and document count;
- the offset of each document's first token, followed by the total token count;
- the document keys in order. Documents with a null key come last and have no entry.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs

from ratecast.llm.perfect_hash import (
    compute_buckets,
    build_pilots,
    compute_fingerprints,
    compute_slots,
)

_MAGIC = b"TOKMPH01"
_HEADER = "<8s5Q"
_SLOT_DTYPE = np.dtype([("fingerprint", "<u4"), ("first", "<u4"), ("count", "<u4")])


def write_shard(
    path_prefix: str, keys: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
) -> None:
    """Write the documents delimited by ``offsets``. ``keys`` must be ascending and belong to the leading documents."""
    unique_keys, first_indices, counts = np.unique(
        keys, return_index=True, return_counts=True
    )
    pilots = build_pilots(unique_keys)
    slots = np.zeros(len(unique_keys), _SLOT_DTYPE)
    slot_indices = compute_slots(
        unique_keys, pilots[compute_buckets(unique_keys, len(pilots))], len(unique_keys)
    )
    slots["fingerprint"][slot_indices] = compute_fingerprints(unique_keys)
    slots["first"][slot_indices], slots["count"][slot_indices] = first_indices, counts

    with _atomic_write(f"{path_prefix}.tokens") as tokens_file:
        tokens_file.write(token_ids)
    with _atomic_write(f"{path_prefix}.index") as index_file:
        index_file.write(
            struct.pack(
                _HEADER,
                _MAGIC,
                token_ids.itemsize,
                len(offsets) - 1,
                len(keys),
                len(slots),
                len(pilots),
            )
        )
        for section in (
            pilots.astype("<i4"),
            slots,
            offsets.astype("<i8"),
            keys.astype("<i8"),
        ):
            index_file.write(section.tobytes())


class ShardReader:
    """Context manager for reading a token shard. Only the header is read up front."""

    def __init__(self, path_prefix: str):
        filesystem, path = _resolve_filesystem(path_prefix)
        self._index = filesystem.open_input_file(f"{path}.index")
        self._payload = filesystem.open_input_file(f"{path}.tokens")
        self._pilots_at = struct.calcsize(_HEADER)
        header = struct.unpack(_HEADER, self._index.read_at(self._pilots_at, 0))
        (
            magic,
            bytes_per_id,
            self._n_docs,
            self._n_keyed,
            self._n_slots,
            self._n_buckets,
        ) = header
        if magic != _MAGIC:
            raise ValueError(f"{path_prefix}.index is not a token index")
        self._id_type = np.dtype(f"<u{bytes_per_id}")
        self._slots_at = self._pilots_at + 4 * self._n_buckets
        self._offsets_at = self._slots_at + _SLOT_DTYPE.itemsize * self._n_slots
        self._keys_at = self._offsets_at + 8 * (self._n_docs + 1)

    def __enter__(self) -> ShardReader:
        return self

    def __exit__(self, *error: object) -> None:
        self._index.close()
        self._payload.close()

    def find(self, key: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the offset and token ids of each document with this key, using three small index reads."""
        if not self._n_slots:
            return
        keys = np.array([key], np.int64)
        pilot = _read_array(
            self._index,
            "<i4",
            self._pilots_at,
            compute_buckets(keys, self._n_buckets)[0],
            1,
        )
        slot = _read_array(
            self._index,
            _SLOT_DTYPE,
            self._slots_at,
            compute_slots(keys, pilot, self._n_slots)[0],
            1,
        )[0]
        if slot["fingerprint"] == compute_fingerprints(keys)[0]:
            yield from self._documents(int(slot["first"]), int(slot["count"]))

    def scan(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield each document's key, offset and token ids in order, looking up keys by hash to validate the index."""
        keys = np.unique(
            _read_array(self._index, "<i8", self._keys_at, 0, self._n_keyed)
        )
        pilots = _read_array(self._index, "<i4", self._pilots_at, 0, self._n_buckets)[
            compute_buckets(keys, self._n_buckets)
        ]
        slots = _read_array(self._index, _SLOT_DTYPE, self._slots_at, 0, self._n_slots)[
            compute_slots(keys, pilots, self._n_slots)
        ]
        if (slots["fingerprint"] != compute_fingerprints(keys)).any():
            raise ValueError(
                "The token index is damaged: a key does not lead to its own slot"
            )
        doc_ranges = zip(
            keys.tolist(), slots["first"].tolist(), slots["count"].tolist()
        )
        for key, start_index, count in [
            *doc_ranges,
            (None, self._n_keyed, self._n_docs - self._n_keyed),
        ]:
            for offset, token_ids in self._documents(start_index, count):
                yield key, offset, token_ids

    def _documents(
        self, start_index: int, count: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        for start, end in pairwise(
            _read_array(
                self._index, "<i8", self._offsets_at, start_index, count + 1
            ).tolist()
        ):
            yield start, _read_array(
                self._payload, self._id_type, 0, start, end - start
            )


def _read_array(
    file: pa.NativeFile,
    dtype: np.dtype | str,
    section_offset: int,
    start_index: int,
    count: int,
) -> np.ndarray:
    itemsize = np.dtype(dtype).itemsize
    return np.frombuffer(
        file.read_at(itemsize * count, section_offset + itemsize * int(start_index)),
        dtype,
        count,
    )


@contextmanager
def _atomic_write(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so task failures and duplicate attempts are safe."""
    filesystem, path = _resolve_filesystem(location)
    directory, _, filename = path.rpartition("/")
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}"
    filesystem.create_dir(directory)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a scheme-qualified Hadoop URI to a PyArrow filesystem and path."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location))
