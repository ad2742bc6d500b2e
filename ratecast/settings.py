"""Settings shared by operators and jobs. Each class validates its values on construction."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from datetime import date

from ratecast.functions.calendar import Frequency, frequency_named


def require_fraction(name: str, value: float) -> None:
    """Fail unless the value lies strictly between 0 and 1."""
    if not 0 < value < 1:
        raise ValueError(f"{name} must lie between 0 and 1, not {value}")


def require_positive(name: str, value: float) -> None:
    """Raise ``ValueError`` unless the value is greater than 0."""
    if not value > 0:
        raise ValueError(f"{name} must be positive, not {value}")


@dataclass(frozen=True)
class CohortSettings:
    """Settings that select the cohorts and trips to measure.

    The date range is inclusive. A cohort spans ``cohort_days`` days, starting on its experiment date.
    The default control arm label means "not sent".
    """

    first_day: date = date(2025, 8, 18)
    last_day: date = date(2026, 2, 15)
    control_arm: str = "不發"
    cohort_days: int = 7

    def __post_init__(self) -> None:
        require_positive("cohort_days", self.cohort_days)
        if self.first_day > self.last_day:
            raise ValueError(
                f"first_day {self.first_day} is after last_day {self.last_day}"
            )

    def in_range(self, date_expr: str) -> str:
        """Return a SQL predicate that checks whether ``date_expr`` is within the date range."""
        return f"{date_expr} BETWEEN DATE '{self.first_day}' AND DATE '{self.last_day}'"


@dataclass(frozen=True)
class SeriesSpec:
    """The name, column roles and frequency of a time series table.

    Known covariates are available over the forecast horizon; past covariates only for observed periods.
    """

    table: str = "daily_series"
    item: str = "item_id"
    time: str = "ts"
    target: str = "trip_per_user"
    frequency: str = "day"
    known_covariates: tuple[str, ...] = ()
    past_covariates: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        frequency_named(self.frequency)
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(f"A column can have only one role: {self.columns}")

    @property
    def grid(self) -> Frequency:
        return frequency_named(self.frequency)

    @property
    def covariates(self) -> list[str]:
        return [*self.known_covariates, *self.past_covariates]

    @property
    def columns(self) -> list[str]:
        return [self.item, self.time, self.target, *self.covariates]


@dataclass(frozen=True)
class BacktestSettings:
    """The holdout fraction of each series, and the horizon and stride of its sliding windows."""

    test_size: float = 0.1
    horizon: int = 10
    stride: int = 5

    def __post_init__(self) -> None:
        require_fraction("test_size", self.test_size)
        require_positive("horizon", self.horizon)
        require_positive("stride", self.stride)


@dataclass(frozen=True)
class TrainingSettings:
    """The model preset, ranking metric and training time limit in seconds."""

    preset: str = "medium_quality"
    metric: str = "WQL"
    time_limit: float | None = None
    seed: int = 42

    def __post_init__(self) -> None:
        if self.time_limit is not None:
            require_positive("time_limit", self.time_limit)


@dataclass(frozen=True)
class RunSettings:
    """A run's tracking identifiers, and the number of periods of actuals shown in its charts.

    If ``run_id`` is not set, a new one is generated for each run.
    """

    experiment: str = "baseline"
    run_id: str | None = None
    chart_history: int = 30

    def __post_init__(self) -> None:
        require_positive("chart_history", self.chart_history)

    def with_id(self) -> RunSettings:
        return replace(self, run_id=self.run_id or uuid.uuid4().hex)
