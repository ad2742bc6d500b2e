"""Validate raw series deliveries and select the records to upsert into a stored series."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratecast.functions.expressions import finite_or_null, named
from ratecast.functions.text import parse_time
from ratecast.sources.tables import require_columns

DAY_KEY = ["item_id", "ts"]

# Select the latest delivery per item and day. Also combines the results of multiple batches.
LATEST_DELIVERIES_SQL = """
    SELECT item_id, ts, winner.value, winner.received_at, winner.delivery_id
    FROM (
        SELECT item_id, ts, max(struct(received_at, delivery_id, value)) AS winner FROM {rows} GROUP BY item_id, ts
    )"""

_STATUS = """CASE
    WHEN item_id IS NULL THEN 'null_item'
    WHEN ts IS NULL THEN 'bad_time'
    WHEN value IS NULL THEN 'bad_value'
    ELSE 'ok'
END"""


def validate_deliveries(feed: DataFrame) -> DataFrame:
    """Add the parsed timestamp ``ts``, a finite-or-null ``value`` and a validation ``status`` to the raw feed."""
    require_columns(feed.columns, ["item_id", "ts_text", "trip_per_user"], "The feed")
    parsed = feed.select(
        "*", *named(ts=parse_time("ts_text"), value=finite_or_null("trip_per_user"))
    )
    return parsed.select("*", *named(status=_STATUS))


def to_typed_deliveries(validated: DataFrame) -> DataFrame:
    """Cast ``item_id`` to string and replace the raw values with their parsed equivalents."""
    return validated.selectExpr(
        "delivery_id",
        "CAST(item_id AS STRING) AS item_id",
        "ts",
        "user_count",
        "value AS trip_per_user",
        "status",
    )


def get_rejected_deliveries(validated: DataFrame) -> DataFrame:
    """Return the distinct invalid deliveries with their raw values and rejection ``reason``."""
    return (
        validated.filter("status <> 'ok'")
        .drop("ts", "value")
        .withColumnRenamed("status", "reason")
        .distinct()
    )


def get_latest_deliveries(validated: DataFrame) -> DataFrame:
    """Return the most recently received valid delivery per item and day, breaking ties by highest ID."""
    valid = validated.filter("status = 'ok'").withColumn(
        "ts", validated["ts"].cast("date")
    )
    return validated.sparkSession.sql(LATEST_DELIVERIES_SQL, rows=valid)


def as_merge_target(series: DataFrame) -> DataFrame:
    """Convert a series to the target schema of ``merge_changes``, with null delivery metadata."""
    return series.select(
        *DAY_KEY,
        "value",
        *named(
            received_at="CAST(NULL AS TIMESTAMP_NTZ)",
            delivery_id="CAST(NULL AS BIGINT)",
            outcome="'kept'",
        ),
    )


def merge_changes(target: DataFrame, latest_deliveries: DataFrame) -> DataFrame:
    """Return the deliveries to upsert into ``target``, each with an ``outcome`` of 'inserted' or 'updated'.

    Target rows track their delivery and are only replaced by newer ones, so the merge is idempotent and
    independent of batching and order. A row inserted by a delivery stays 'inserted' when corrected.
    """
    existing = target.selectExpr(
        *DAY_KEY, "struct(received_at, delivery_id) AS held", "outcome AS held_outcome"
    )
    return (
        latest_deliveries.join(existing, DAY_KEY, "left")
        .filter("held.delivery_id IS NULL OR struct(received_at, delivery_id) > held")
        .selectExpr(
            *latest_deliveries.columns,
            "if(held_outcome IN ('kept', 'updated'), 'updated', 'inserted') AS outcome",
        )
    )
