"""General helpers for composing SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, aliasing each expression with its keyword."""
    return [
        F.expr(f"{sql} AS {quote_identifier(name)}")
        for name, sql in expressions.items()
    ]


def double(number: float) -> str:
    """Format a DOUBLE literal. SQL parses a bare ``0.1`` as DECIMAL, which can change results."""
    return f"{float(number)!r}D"


def not_null(*columns: str) -> str:
    """Build a predicate that checks all columns are non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def is_finite(*values: str) -> str:
    """Build a predicate that checks no value is null, NaN or infinite. It never evaluates to null."""
    conditions = (
        f"{value} IS NOT NULL AND abs({value}) < double('inf')" for value in values
    )
    return f"({' AND '.join(conditions)})"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def stable_mean(value: str) -> str:
    """Return the mean clamped to the input range, so rounding error cannot alter a constant series."""
    return f"greatest(min({value}), least(avg({value}), max({value})))"
