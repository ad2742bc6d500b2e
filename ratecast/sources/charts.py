"""Chart data, partitioned so that the chart for one model and item can be read without a full scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.session import get_parallelism
from ratecast.sources.store import StoredTable


def store_charts(table: StoredTable, overlay_df: DataFrame) -> DataFrame:
    """Overwrite the table with the overlay, partitioned by model and item bucket and sorted by item.

    Buckets match Spark's hash partitioning, so each task writes one file per model.
    """
    n_buckets = get_parallelism(overlay_df.sparkSession)
    partition_cols = _partition_columns(
        F.col("model_name"), F.col("item_id"), n_buckets
    )
    partitioned_df = overlay_df.repartition(n_buckets, "item_id").withColumns(
        partition_cols
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        *partition_cols, "item_id", "window_no", "ts"
    )
    return table.replace(
        sorted_df, partition_by=list(partition_cols), notes={"n_buckets": n_buckets}
    ).drop(*partition_cols)


def fetch_chart(table: StoredTable, model_name: str, item_id: object) -> DataFrame:
    """Read the chart data for one model and item, scanning only its partition."""
    df = table.read()
    model = F.lit(model_name)
    item = F.lit(item_id).cast(df.schema["item_id"].dataType)
    partition_cols = _partition_columns(model, item, table.notes()["n_buckets"])
    for column, value in {
        **partition_cols,
        "model_name": model,
        "item_id": item,
    }.items():
        df = df.filter(F.col(column) == value)
    return df.drop(*partition_cols)


def _partition_columns(
    model: Column, item: Column, n_buckets: int
) -> dict[str, Column]:
    """Build the partition columns. Model names are hashed because they may not be path-safe."""
    return {
        "model_key": F.xxhash64(model),
        "item_bucket": F.pmod(F.hash(item), F.lit(n_buckets)),
    }
