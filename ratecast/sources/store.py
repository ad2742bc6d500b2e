"""Versioned result tables with atomic commits.

A fully overwritten table is stored at ``<name>.parquet`` or ``<name>.json`` as plain files that any
tool can read. Everything else is stored under ``_store/<name>``: each write goes to a new directory
there (a part), and is committed when a numbered manifest lists that directory. A job that fails
mid-write therefore leaves the previous version readable, and a job can read the table that it is
overwriting.

An overwritten table is moved back into ``_store`` as a previous version. Nothing is ever deleted;
``VersionLog.live_folders`` tells a retention job what to keep. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratecast.session import resolve_output_dir
from ratecast.sources.files import StoragePath

# Above this number of parts, the smaller ones are compacted to keep reads cheap.
_MAX_PARTS = 8

# Marker file that maps the plain files to their directory in the store. Without it, the store does not own them.
_ORIGIN = "_stored_as"


class VersionLog:
    """An append-only log of numbered manifests, one per version of a named object."""

    def __init__(self, spark: SparkSession, output_dir: str | None, name: str):
        self.path = f"{resolve_output_dir(spark, output_dir)}/_store/{name}"
        self._records = StoragePath(spark, f"{self.path}/versions")

    def new_folder(self) -> str:
        """Return a unique data directory path, relative to ``path``."""
        return f"data/{uuid.uuid4().hex}"

    def latest(self) -> dict | None:
        """Return the latest manifest, or ``None`` if the log is empty."""
        version = self._count()
        return (
            {
                **json.loads(self._records.read_text(f"{version}.json")),
                "follows": version,
            }
            if version
            else None
        )

    def require_latest(self) -> dict:
        manifest = self.latest()
        if manifest is None:
            raise FileNotFoundError(f"Nothing is stored at {self.path}")
        return manifest

    def live_folders(self) -> list[str]:
        """List the store directories referenced by the latest manifest.

        Data currently at the plain path is moved back to its listed directory later.
        """
        manifest = self.require_latest()
        return [
            f"{self.path}/{subdir}"
            for subdir in manifest.get("parts", []) + manifest.get("attachments", [])
        ]

    def publish(self, manifest: dict) -> None:
        """Commit a manifest as the next version. One derived from ``latest`` fails on a concurrent commit."""
        base_version = manifest["follows"] if "follows" in manifest else self._count()
        self._records.create_text(
            f"{base_version + 1}.json", json.dumps(manifest, default=str)
        )

    def _count(self) -> int:
        """Count the versions. Their numbers are contiguous, so a binary search avoids listing a long log."""
        low, high = 0, 1
        while self._records.has(f"{high}.json"):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._records.has(f"{mid}.json") else (low, mid)
        return low


class StoredTable:
    """A versioned table that supports overwrite, append and upsert.

    Writes with a ``batch`` ID are idempotent: an ID at or below the last committed one is skipped,
    so a load or micro-batch can be retried after a failure.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, name: str):
        self._spark = spark
        self._folder = resolve_output_dir(spark, output_dir)
        self._name = name
        self.versions = VersionLog(spark, self._folder, name)

    def plain_path(self, file_format: str = "parquet") -> str:
        """Return the path for external readers, which holds only the rows written by ``replace``."""
        return f"{self._folder}/{self._name}.{file_format}"

    def exists(self) -> bool:
        return self.versions.latest() is not None

    def notes(self) -> dict:
        """Return the metadata saved by the writer, or an empty dict if the table does not exist."""
        return (self.versions.latest() or {}).get("notes", {})

    def has_batch(self, batch: int) -> bool:
        return batch <= (self.versions.latest() or {}).get("batch", -1)

    def read(self) -> DataFrame:
        manifest = self.versions.require_latest()
        return self._combine(manifest, manifest["parts"])

    def replace(self, rows: DataFrame, **options) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back. ``options`` are passed to ``stage``."""
        return self.commit(self.stage(rows, **options))

    def stage(
        self,
        rows: DataFrame,
        *,
        notes: dict | None = None,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        attachments: Sequence[str] = (),
    ) -> dict:
        """Stage an overwrite, which is invisible to readers until the returned manifest is passed to ``commit``.

        ``attachments`` are directories from ``VersionLog.new_folder`` that hold sidecar files for this version.
        """
        plain_dir = StoragePath(self._spark, self.plain_path(file_format))
        if plain_dir.exists() and (plain_dir.is_file() or not plain_dir.has(_ORIGIN)):
            raise FileExistsError(
                f"{self.plain_path(file_format)} is not a stored result, so it is not replaced"
            )
        part = self._write(rows, file_format, partition_by)
        StoragePath(self._spark, self._path(part)).create_text(_ORIGIN, part)
        manifest = {
            "schema": rows.schema.jsonValue(),
            "format": file_format,
            "parts": [part],
        }
        return {**manifest, "notes": notes or {}, "attachments": list(attachments)}

    def commit(self, manifest: dict) -> DataFrame:
        """Commit a staged overwrite and return its rows. If interrupted, ``read`` returns the previous version."""
        (part,) = manifest["parts"]
        self._withdraw_plain_files(manifest["format"])
        StoragePath(self._spark, self._path(part)).move_to(
            StoragePath(self._spark, self.plain_path(manifest["format"]))
        )
        self.versions.publish(manifest)
        return self._scan(manifest, part)

    def append(self, rows: DataFrame, **options) -> None:
        self.upsert(rows, key=(), **options)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        *,
        batch: int | None = None,
        notes: dict | None = None,
        partition_by: Sequence[str] = (),
        fold: str | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with the same key.

        Changes are merged on read, so existing rows are not read or rewritten except during compaction.

        ``fold`` is a SQL query over ``{rows}`` that is used instead of the key to merge old and new rows
        on read. It must give the same result whether it is applied all at once or incrementally.
        """
        if batch is not None and self.has_batch(batch):
            return
        # Write the data before reading the manifest, so that commits made by other jobs meanwhile are not lost.
        part = self._write(rows, "parquet", partition_by)
        empty_manifest = {
            "schema": rows.schema.jsonValue(),
            "format": "parquet",
            "parts": [],
            "follows": 0,
        }
        manifest = self.versions.latest() or empty_manifest
        if manifest.setdefault("key", list(key)) != list(key):
            raise ValueError(
                f"{self.versions.path} is keyed by {manifest['key']}, not by {list(key)}"
            )
        stored_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(manifest["schema"])
        }
        if (manifest["format"], stored_types) != ("parquet", dict(rows.dtypes)):
            raise ValueError(
                f"{self.versions.path} holds {manifest['format']} of {stored_types}, not of {dict(rows.dtypes)}"
            )
        manifest["parts"].append(part)
        options = {
            "batch": batch,
            "notes": notes,
            "partition_by": list(partition_by),
            "fold": fold,
        }
        manifest |= {
            name: value for name, value in options.items() if value is not None
        }
        self._withdraw_plain_files("parquet")
        if len(manifest["parts"]) > _MAX_PARTS:
            manifest["parts"] = self._merge_small_parts(manifest)
        self.versions.publish(manifest)

    def _withdraw_plain_files(self, file_format: str) -> None:
        """Archive the files at the plain path back into the store before they become stale."""
        plain_dir = StoragePath(self._spark, self.plain_path(file_format))
        if plain_dir.has(_ORIGIN):
            plain_dir.move_to(
                StoragePath(self._spark, self._path(plain_dir.read_text(_ORIGIN)))
            )

    def _merge_small_parts(self, manifest: dict) -> list[str]:
        """Compact the newest parts. An older part is rewritten only once the newer ones add up to its size."""
        parts = manifest["parts"]
        sizes = [StoragePath(self._spark, self._path(part)).size() for part in parts]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(parts) - 2,
        )
        compacted = self._write(
            self._combine(manifest, parts[start:]),
            manifest["format"],
            manifest["partition_by"],
        )
        return [*parts[:start], compacted]

    def _combine(self, manifest: dict, parts: list[str]) -> DataFrame:
        base_df, *delta_dfs = (self._scan(manifest, part) for part in parts)
        key = manifest.get("key")
        if "fold" in manifest and delta_dfs:
            return self._spark.sql(
                manifest["fold"], rows=reduce(DataFrame.unionByName, delta_dfs, base_df)
            )
        if not key or not delta_dfs:
            return reduce(DataFrame.unionByName, delta_dfs, base_df)
        updates_df = (
            delta_dfs[0] if len(delta_dfs) == 1 else _latest_per_key(delta_dfs, key)
        )
        return (
            base_df.join(updates_df, key, "left_anti")
            .unionByName(updates_df)
            .select(base_df.columns)
        )

    def _scan(self, manifest: dict, part: str) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        is_in_store = StoragePath(self._spark, self._path(part)).exists()
        path = self._path(part) if is_in_store else self.plain_path(manifest["format"])
        df = self._spark.read.load(path, format=manifest["format"], schema=schema)
        return df if df.columns == schema.names else df.select(schema.names)

    def _write(
        self, rows: DataFrame, file_format: str, partition_by: Sequence[str] = ()
    ) -> str:
        part = self.versions.new_folder()
        rows.write.save(
            self._path(part), format=file_format, partitionBy=list(partition_by) or None
        )
        return part

    def _path(self, part: str) -> str:
        return f"{self.versions.path}/{part}"


def settings_to_metadata(settings: dict) -> dict:
    """Round-trip settings through JSON so that they match their form in table metadata."""
    return json.loads(json.dumps(settings, default=str))


def require_same_settings(table: StoredTable, settings: dict) -> None:
    """Raise ``ValueError`` listing any settings that differ from the table's metadata."""
    metadata = table.notes()
    mismatches = {
        name: metadata.get(name)
        for name, value in settings_to_metadata(settings).items()
        if metadata.get(name) != value
    }
    if mismatches:
        raise ValueError(
            f"{table.versions.path} was made with other settings, {mismatches}; use another output folder"
        )


def _latest_per_key(part_dfs: list[DataFrame], key: list[str]) -> DataFrame:
    indexed_dfs = (
        df.withColumn("_part", F.lit(index)) for index, df in enumerate(part_dfs)
    )
    return (
        reduce(DataFrame.unionByName, indexed_dfs)
        .withColumn("_latest", F.max("_part").over(Window.partitionBy(*key)))
        .filter("_part = _latest")
        .drop("_part", "_latest")
    )
