"""Test helpers for running SQL in DuckDB and comparing tables regardless of row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ratecast.plans.series_sql import SERIES_CTE


def run_sql(sql: str, source: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in ``source`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, within a floating-point tolerance."""
    actual, expected = (_sort_rows(table) for table in (actual, expected))
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {field.name}"


def _sort_rows(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_sorted_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert the DataFrame to pandas, sorted by its first two columns."""
    return df.toArrow().to_pandas().sort_values(df.columns[:2], ignore_index=True)


def read_reference_series(source: str) -> pd.DataFrame:
    """Compute the reference daily series in DuckDB, with value ``y``, position ``pos`` and series length ``n``."""
    return run_sql(
        f"WITH {SERIES_CTE} FROM series ORDER BY item_id, ts", source
    ).to_pandas()


def rms(errors: pd.Series) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))
