"""Cohort metrics and probabilistic forecasting of many time series on Apache Spark."""

from ratecast.settings import (
    BacktestSettings,
    CohortSettings,
    RunSettings,
    SeriesSpec,
    TrainingSettings,
)

__all__ = [
    "BacktestSettings",
    "CohortSettings",
    "RunSettings",
    "SeriesSpec",
    "TrainingSettings",
]
