"""Catalog tables and views that persist across Spark sessions.

They are created in the session's catalog. Because Spark's default catalog is in-memory, each
definition is also logged in the warehouse directory so that ``read_catalog_table`` can restore it.
Sessions with a persistent metastore do not need the restore step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratecast.sources.files import StoragePath
from ratecast.sources.store import VersionLog

_PUBLISHED_COMMENT = "Published by ratecast"


def publish_table(spark: SparkSession, name: str, path: str) -> None:
    """Register a Parquet directory as a table, replacing any previously published table of that name.

    The table is external, so replacing it leaves the data files intact. Raises ``FileExistsError`` if
    the existing table was not published by ratecast.
    """
    if spark.catalog.tableExists(name):
        existing_table = spark.catalog.getTable(name)
        if (existing_table.tableType, existing_table.description) != (
            "EXTERNAL",
            _PUBLISHED_COMMENT,
        ):
            raise FileExistsError(
                f"The catalog has a table {name} that is not a published result; choose another name"
            )
        spark.sql(f"DROP TABLE {name}")
    location = (
        StoragePath(spark, path).absolute().replace("\\", "\\\\").replace("'", "\\'")
    )
    _register_definition(
        spark,
        name,
        f"CREATE TABLE {name} USING parquet COMMENT '{_PUBLISHED_COMMENT}' LOCATION '{location}'",
    )


def publish_view(
    spark: SparkSession, name: str, query: str, source_tables: Sequence[str]
) -> None:
    """Create or replace a view whose query depends on ``source_tables``."""
    _register_definition(
        spark, name, f"CREATE OR REPLACE VIEW {name} AS {query}", source_tables
    )


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table or view, first restoring it from the definition log if it is missing."""
    if not spark.catalog.tableExists(name) and (
        definition := _get_definition_log(spark, name).latest()
    ):
        for table in definition["tables"]:
            read_catalog_table(spark, table)
        spark.sql(definition["statement"])
    return spark.table(name)


def _register_definition(
    spark: SparkSession, name: str, statement: str, source_tables: Sequence[str] = ()
) -> None:
    spark.sql(statement)
    _get_definition_log(spark, name).publish(
        {"statement": statement, "tables": list(source_tables)}
    )


def _get_definition_log(spark: SparkSession, name: str) -> VersionLog:
    qualified_name = (
        name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"
    )
    return VersionLog(
        spark, spark.conf.get("spark.sql.warehouse.dir"), qualified_name.lower()
    )
