"""Shared Spark helpers for the corpus operators: document columns, row keys and Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.session import materialize, register_pickle_by_value

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Like ``text_or_empty``, but also replace invalid UTF-8 bytes so that Python can decode the text."""
    return F.make_valid_utf8(text_or_empty(column))


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_hash() -> Column:
    """Hash the text. Combined with ``doc_id``, this distinguishes rows even when ids are null or duplicated."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def unique_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    prefix = "_"
    while any(prefix + name in existing_names for name in names):
        prefix += "_"
    return [prefix + name for name in names]


def join_to_documents(docs: DataFrame, metadata: DataFrame, how: str) -> DataFrame:
    """Join documents to a narrow ``metadata`` DataFrame with at most one row per ``doc_id`` and ``text_hash``.

    Uses a shuffle hash join with ``metadata`` as the build side, so the documents are streamed without sorting.
    """
    id_col, hash_col = unique_column_names(docs, "doc_id", "text_hash")
    metadata = metadata.withColumnsRenamed(
        {"doc_id": id_col, "text_hash": hash_col}
    ).hint("shuffle_hash")
    join_condition = doc_id().eqNullSafe(F.col(id_col)) & (
        text_hash() == F.col(hash_col)
    )
    return docs.join(metadata, join_condition, how).drop(id_col, hash_col)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that ships the library code it depends on to the executors."""
    register_pickle_by_value()
    return F.arrow_udf(lambda *arrays: func(*arrays), return_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be recomputed per element."""
    return F.transform(F.array(value), body)[0]


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and clean up its shuffle files without waiting for garbage collection."""
    df_copy = df.select("*")
    materialized = materialize(df_copy)
    df_copy._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return materialized
