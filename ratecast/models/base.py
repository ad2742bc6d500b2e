"""Task definition and base class shared by all forecasting models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

from ratecast.functions.calendar import DAY, Frequency
from ratecast.operators.series import input_column_names


@dataclass(frozen=True)
class ForecastTask:
    """Forecast configuration: frequency, horizon, covariates and random seed."""

    frequency: Frequency = DAY
    horizon: int = 10
    covariates: tuple[str, ...] = ()
    seed: int = 42

    @property
    def inputs(self) -> list[str]:
        """Names of the covariate columns in a series table."""
        return input_column_names(self.covariates)


class Forecaster(ABC):
    """Base class for models whose forecast is a SQL expression over a row of ``history.steps_ahead``.

    Expressions may reference ``step``, ``phase`` and the summary columns listed in ``needs``.
    Using plain expressions lets any number of models be evaluated in a single pass over the same rows.
    Under a time limit, models with the same ``effort`` are trained together.
    """

    name: ClassVar[str]
    needs: ClassVar[tuple[str, ...]] = ()
    effort: ClassVar[int] = 0
    takes_covariates: ClassVar[bool] = False

    def __init__(self, task: ForecastTask):
        self.task = task

    @abstractmethod
    def mean(self) -> str:
        """Return the SQL expression for the point forecast."""

    @abstractmethod
    def std_error(self) -> str:
        """Return the SQL expression for the standard deviation of the forecast error."""

    def train(self, series: DataFrame) -> None:
        """Fit global parameters shared across all series. A no-op for most models."""

    def prepare(self, steps: DataFrame) -> DataFrame:
        """Add any model-specific columns that the expressions require."""
        return steps

    def save(self, path: str) -> dict:
        """Write the trained state under an unused path and return the metadata that ``load`` needs."""
        return {}

    def load(self, path: str, metadata: dict) -> None:
        """Restore the trained state written by ``save``."""
