"""Sharded binary storage for a tokenized corpus, with lookup by key. See ``token_shards`` for the file format."""

from __future__ import annotations

import json
import math
import os
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from ratecast.llm.arrays import lengths_to_offsets, rebatch_by_text_size
from ratecast.llm.frames import valid_utf8_text, doc_id
from ratecast.llm.token_shards import ShardReader, write_shard
from ratecast.llm.tokenizing import TextEncoder
from ratecast.session import create_local_df, map_batches
from ratecast.sources.files import StoragePath

_MANIFEST = "manifest.json"
_IDS_PER_BATCH = 2**21


@dataclass(frozen=True)
class Shard:
    """Manifest entry for one shard. The key bounds are null if all of its documents have a null key."""

    name: str
    first_key: int | None
    last_key: int | None
    n_docs: int
    n_tokens: int


@dataclass(frozen=True)
class TokenStore:
    """A directory of shards sorted by ascending ``doc_id``, plus a manifest that lists them."""

    folder: str
    shards: tuple[Shard, ...]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_file: str,
        *,
        end_id: int = 0,
        shard_tokens: int = 2**25,
    ) -> TokenStore:
        """Tokenize each text, append ``end_id``, and write shards of up to roughly ``shard_tokens`` tokens.

        ``folder`` must not already contain a store and must be accessible to all executors via PyArrow.
        The manifest is written last as the commit marker. Null or empty texts are stored as just
        ``end_id``. Rows with duplicate ids are all kept, ordered by text hash. Rows with a null id
        sort last and can be scanned but not looked up. Other columns are ignored.
        """
        spark = docs.sparkSession
        folder = StoragePath(spark, folder).absolute()
        if StoragePath(spark, folder).has(_MANIFEST):
            raise FileExistsError(f"{folder} already holds a token store")
        # Use a unique subfolder to isolate this write from files left by an incomplete one.
        subfolder = f"shards-{uuid.uuid4().hex}"
        # Broadcast the tokenizer so each worker loads it once. Loading it per task would leak its cache.
        tokenizer = spark.sparkContext.broadcast(Tokenizer.from_file(tokenizer_file))

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_index, (keys, ids, offsets) in enumerate(
                _encode_shards(batches, tokenizer.value, end_id, shard_tokens)
            ):
                name = f"{subfolder}/{TaskContext.get().partitionId():07d}-{shard_index:05d}"
                write_shard(f"{folder}/{name}", keys, ids, offsets)
                first_key, last_key = (
                    (int(keys[0]), int(keys[-1])) if len(keys) else (None, None)
                )
                shard = Shard(name, first_key, last_key, len(offsets) - 1, len(ids))
                yield pa.record_batch({"shard": [json.dumps(asdict(shard))]})

        shard_rows = map_batches(
            _range_partition_by_id(docs, shard_tokens), write_partition, "shard string"
        ).collect()
        entries = sorted(
            (json.loads(row.shard) for row in shard_rows),
            key=lambda entry: entry["name"],
        )
        StoragePath(spark, folder).create_text(
            _MANIFEST, json.dumps({"end_id": end_id, "shards": entries}, indent=1)
        )
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenStore:
        store_path = StoragePath(spark, folder)
        manifest = json.loads(store_path.read_text(_MANIFEST))
        return cls(
            store_path.absolute(), tuple(Shard(**entry) for entry in manifest["shards"])
        )

    def find(self, key: int) -> list[np.ndarray]:
        """Return the token ids of each document with this ``doc_id``, or an empty list. Does not run a Spark job."""
        start = bisect_left(self._keyed_shards, key, key=lambda shard: shard.last_key)
        end = bisect_right(self._keyed_shards, key, key=lambda shard: shard.first_key)
        matches = []
        for shard in self._keyed_shards[start:end]:
            with ShardReader(f"{self.folder}/{shard.name}") as reader:
                matches += [ids for _, ids in reader.find(key)]
        return matches

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
        return self._scan(
            spark,
            pa.field("ids", pa.list_(pa.int32())),
            lambda ids: ids.astype(np.int32),
        )

    def checksums(self, spark: SparkSession) -> DataFrame:
        """Like ``read``, but replace ``ids`` with ``ids_crc32``, the CRC32 of the token ids as uint32."""
        return self._scan(
            spark,
            pa.field("ids_crc32", pa.int64()),
            lambda ids: zlib.crc32(ids.astype("<u4")),
        )

    @cached_property
    def _keyed_shards(self) -> list[Shard]:
        return [shard for shard in self.shards if shard.first_key is not None]

    def _scan(
        self,
        spark: SparkSession,
        field: pa.Field,
        convert: Callable[[np.ndarray], object],
    ) -> DataFrame:
        schema = pa.schema(
            [
                *(
                    pa.field(name, pa.int64())
                    for name in ("doc_id", "start", "n_tokens")
                ),
                field,
            ]
        )

        def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (row for batch in batches for row in batch.to_pylist()):
                rows, batch_start = [], 0
                with ShardReader(shard["stem"]) as reader:
                    for key, offset, ids in reader.scan():
                        if offset - batch_start > _IDS_PER_BATCH:
                            yield pa.record_batch(list(zip(*rows)), schema=schema)
                            rows, batch_start = [], offset
                        rows.append(
                            (key, shard["start"] + offset, len(ids), convert(ids))
                        )
                yield pa.record_batch(list(zip(*rows)), schema=schema)

        start_offsets = accumulate((shard.n_tokens for shard in self.shards), initial=0)
        shard_rows = [
            (f"{self.folder}/{shard.name}", start)
            for shard, start in zip(self.shards, start_offsets)
        ]
        shards_df = create_local_df(
            spark, shard_rows, "stem string, start bigint"
        ).repartition(max(len(shard_rows), 1))
        return map_batches(shards_df, read_shards, from_arrow_schema(schema))


def _range_partition_by_id(docs: DataFrame, shard_tokens: int) -> DataFrame:
    """Range-partition by id into about ``shard_tokens`` bytes each. A skewed id can span multiple partitions."""
    df = docs.select(
        doc_id(),
        valid_utf8_text().alias("text"),
        F.spark_partition_id().alias("origin"),
    )
    n_bytes = df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    n_partitions = max(
        math.ceil(n_bytes / shard_tokens),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    return (
        df.repartitionByRange(n_partitions, *sort_keys, "origin")
        .drop("origin")
        .sortWithinPartitions(*sort_keys)
    )


def _encode_shards(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Tokenizer,
    end_id: int,
    shard_tokens: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tokenize the batches and yield ``(keys, ids, offsets)`` for each shard."""
    # Disable tokenizer threads by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder, chunks = TextEncoder(tokenizer), []

    def flush_shard() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, ids, lengths = map(np.concatenate, zip(*chunks))
        chunks.clear()
        return keys, ids, lengths_to_offsets(lengths)

    for batch in rebatch_by_text_size(batches, min(shard_tokens, 2**21)):
        ids, offsets = encoder.encode(batch["text"])
        chunks.append(
            (
                batch["doc_id"].drop_null().to_numpy(),
                np.insert(ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
            )
        )
        if sum(len(chunk[1]) for chunk in chunks) >= shard_tokens:
            yield flush_shard()
    if chunks:
        yield flush_shard()
