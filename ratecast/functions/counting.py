"""Distinct counts, exact or estimated from mergeable HyperLogLog sketches."""

from __future__ import annotations

# 2**14 registers give a maximum sketch size of 16 KB and a standard error of 0.8%.
_SKETCH_LG_CONFIG_K = 14


def exact_distinct(value: str) -> str:
    """Return the exact count of distinct non-null values."""
    return f"count(DISTINCT {value})"


def distinct_sketch(value: str) -> str:
    """Aggregate non-null values into a bounded-size HyperLogLog sketch."""
    return f"hll_sketch_agg({value}, {_SKETCH_LG_CONFIG_K})"


def estimated_distinct(value: str) -> str:
    """Return the approximate count of distinct non-null values. Only sketches are shuffled."""
    return f"hll_sketch_estimate({distinct_sketch(value)})"
