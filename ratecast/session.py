"""Spark session utilities for configuration, shared storage, parallelism and Python workers."""

from __future__ import annotations

import logging
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_OUTPUT_DIR_KEY = "spark.ratecast.outputDir"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Tuning settings for the jobs. They do not affect results.
SESSION_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs and micro-batches repeat many stages; these two settings let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(app_name: str = "ratecast") -> SparkSession:
    """Get or create a session for running jobs. The master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible to all executors and survive executor loss.

    It may be left unset only in local mode, where a temporary directory is created instead.
    """
    shared_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that the whole cluster shares"
        )
    shared_dir = tempfile.mkdtemp(prefix="ratecast-")
    spark.conf.set(_CHECKPOINT_DIR_KEY, shared_dir)
    return shared_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` or the session's output directory. If neither is set, generate and log a new path."""
    resolved_dir = output_dir or spark.conf.get(_OUTPUT_DIR_KEY, None)
    if not resolved_dir:
        resolved_dir = (
            f"{get_shared_dir(spark).rstrip('/')}/ratecast-{uuid.uuid4().hex}"
        )
        log.info(
            "Results go to %s; name that as the output folder to resume or replace them",
            resolved_dir,
        )
    return resolved_dir.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, to avoid recomputation or keep its row order stable."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed.

    Unlike ``materialize``, this preserves partitioning, but all dependent actions should run inside the block.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for expensive stages: the greater of shuffle partitions and total cores.

    A cluster may gain executors at any time, so the count is never lower than that of Spark's own shuffles.
    The core count alone is used only in local mode when shuffle partitions are not configured.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        return num_cores
    aqe_initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
        int(aqe_initial_partitions or 0),
        num_cores,
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the master is ``local`` or ``local[...]``, where tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame that preserves row order, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` with this package pickled by value, so executors do not need it installed."""
    register_pickle_by_value()
    return rows.mapInArrow(func, schema)


def register_pickle_by_value() -> None:
    """Register this package for pickling by value, so functions sent to executors include the code they use."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
