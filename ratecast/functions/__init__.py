"""Scalar and aggregate expression builders.

These functions take and return Spark SQL strings, which keeps formulas readable and composable
and lets them run in the JVM.
"""
