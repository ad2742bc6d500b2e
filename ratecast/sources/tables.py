"""Schemas and batch and streaming readers for the input tables.

A ``source`` is either a directory that holds each table as ``<name>.parquet`` (a file or a directory of
files), or ``catalog:<database>`` for tables registered in the session's catalog.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from ratecast.functions.expressions import named
from ratecast.functions.quantiles import QUANTILES
from ratecast.sources.catalog import read_catalog_table
from ratecast.sources.files import StoragePath
from ratecast.sources.store import StoredTable

_CATALOG_PREFIX = "catalog:"

# Caps the micro-batch size when a stream starts with a backlog.
_BYTES_PER_BATCH = 64 * 2**30

SCHEMAS = {
    "trips": {
        "trip_id": "bigint",
        "user_id": "bigint",
        "trip_date": "date",
        "market_id": "bigint",
        "started_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
        "rider_note": "string",
    },
    "assignments": {
        "user_id": "bigint",
        "experiment_date": "date",
        "treatment": "string",
        "market_id": "bigint",
    },
    "eligible_users": {"user_id": "bigint", "experiment_date": "date"},
    "test_trips": {"trip_id": "bigint"},
    "series_feed": {
        "delivery_id": "bigint",
        "item_id": "bigint",
        "ts_text": "string",
        "user_count": "bigint",
        "trip_per_user": "double",
        "received_at": "timestamp_ntz",
    },
    "covariate_plan": {
        "item_id": "bigint",
        "ts": "date",
        "promo_depth": "double",
        "fare_index": "double",
        "planned_at": "timestamp_ntz",
    },
    "forecast_log": {
        "item_id": "bigint",
        "model_name": "string",
        "window_no": "int",
        "origin_date": "date",
        "ts": "date",
        "mean": "double",
        **dict.fromkeys(QUANTILES, "double"),
    },
    "holidays": {
        "region_code": "string",
        "holiday_date": "date",
        "holiday_name": "string",
    },
}

# Not required for the daily rate, so a missing column only fails the jobs that use it.
_OPTIONAL_COLUMNS = {"market_id", "started_at", "loaded_at", "rider_note"}


def require_columns(
    columns: Iterable[str], required: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise ``ValueError`` listing any missing required columns."""
    columns = set(columns)
    missing = [column for column in required if column not in columns]
    if missing:
        raise ValueError(f"{table_name} lacks the required columns {missing}")


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table by name.

    Tables in ``SCHEMAS`` must have all required columns and are cast to the declared types, except that
    IDs stored as strings remain strings. Any other table, including one that a job has written to the
    source directory, is returned unchanged.
    """
    if source.startswith(_CATALOG_PREFIX):
        return _conform_to_schema(
            read_catalog_table(spark, _catalog_name(source, name)), name
        )
    path = _parquet_path(source, name)
    location = StoragePath(spark, path)
    if not location.exists():
        stored_table = StoredTable(spark, source, name)
        if not stored_table.exists():
            raise FileNotFoundError(
                f"{source} has neither {name}.parquet nor a stored table {name}"
            )
        return _conform_to_schema(stored_table.read(), name)
    modified_at = location.modified_at()
    if not modified_at:
        return _conform_to_schema(spark.read.parquet(path), name)
    df = _read_parquet_cached(spark, path, modified_at)
    # A directory's modification time misses files added to subdirectories, so reuse only the cached schema.
    return _conform_to_schema(
        df if location.is_file() else spark.read.schema(df.schema).parquet(path), name
    )


def stream_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table as a stream that picks up new files."""
    reader = spark.readStream.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
    if source.startswith(_CATALOG_PREFIX):
        return _conform_to_schema(reader.table(_catalog_name(source, name)), name)
    path = _parquet_path(source, name)
    if StoragePath(spark, path).is_file():
        # The file source accepts a directory or a glob, but not the path of a single file.
        path = f"{source.rstrip('/')}/{{{name}.parquet}}"
    schema = ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items())
    return reader.schema(schema).parquet(path)


def fingerprint(*dfs: DataFrame) -> str | None:
    """Hash the input files' paths, sizes and modification times. Return ``None`` if any DataFrame has no files."""
    input_files = [df.inputFiles() for df in dfs]
    if not all(input_files):
        return None
    files_df = (
        dfs[0]
        .sparkSession.read.format("binaryFile")
        .load([unquote(uri) for uris in input_files for uri in uris])
    )
    digest_expr = (
        "concat(count(*), '-', hex(bit_xor(xxhash64(path, length, modificationTime))))"
    )
    return files_df.selectExpr(digest_expr).first()[0]


def _catalog_name(source: str, name: str) -> str:
    return f"{source.removeprefix(_CATALOG_PREFIX)}.{name}".lstrip(".")


def _parquet_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


@lru_cache(maxsize=64)
def _read_parquet_cached(spark: SparkSession, path: str, modified_at: int) -> DataFrame:
    """Read a Parquet table once per modification time, because reading the footer triggers a Spark job."""
    return spark.read.parquet(path)


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    if name not in SCHEMAS:
        return df
    actual_types = dict(df.dtypes)
    missing_optional = _OPTIONAL_COLUMNS - actual_types.keys()
    expected_types = {
        column: dtype
        for column, dtype in SCHEMAS[name].items()
        if column not in missing_optional
    }
    require_columns(actual_types, expected_types, name)
    if actual_types == expected_types:
        return df
    string_ids = {
        column: "string"
        for column in expected_types
        if column.endswith("_id") and actual_types[column] == "string"
    }
    casts = {
        column: f"CAST({column} AS {dtype})"
        for column, dtype in (expected_types | string_ids).items()
    }
    return df.select(*named(**casts))
