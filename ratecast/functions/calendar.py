"""Calendar frequencies for converting between times and period indices, independent of time zone."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Frequency:
    """A regular calendar frequency whose periods are indexed by consecutive integers."""

    name: str
    season: int
    period_template: str = field(repr=False)
    start_template: str = field(repr=False)

    def period(self, time: str) -> str:
        """Return the period index of a date, a timestamp or a string representing either."""
        return f"({self.period_template.format(time)})"

    def start(self, period: str) -> str:
        """Return the start of a period as a timestamp for hourly data, or as a date otherwise."""
        return self.start_template.format(f"({period})")

    def floor(self, time: str) -> str:
        """Truncate a time to the start of its period."""
        # A plain cast keeps daily filters eligible for predicate pushdown.
        return (
            f"CAST({time} AS DATE)"
            if self.name == "day"
            else self.start(self.period(time))
        )

    def phase(self, period: str) -> str:
        """Return a period's zero-based position in the seasonal cycle, such as the weekday for daily data."""
        return f"pmod({period}, {self.season})"


HOUR = Frequency(
    name="hour",
    season=24,
    period_template="unix_date(CAST({0} AS DATE)) * 24 + hour(CAST({0} AS TIMESTAMP_NTZ))",
    start_template="timestampadd(HOUR, {0}, TIMESTAMP_NTZ '1970-01-01 00:00:00')",
)
DAY = Frequency(
    name="day",
    season=7,
    period_template="unix_date(CAST({0} AS DATE))",
    start_template="date_from_unix_date({0})",
)
# Weeks start on Monday. The Unix epoch was a Thursday, hence the three-day offset.
WEEK = Frequency(
    name="week",
    season=52,
    period_template="CAST(floor((unix_date(CAST({0} AS DATE)) + 3) / 7) AS INT)",
    start_template="date_from_unix_date({0} * 7 - 3)",
)
MONTH = Frequency(
    name="month",
    season=12,
    period_template="year({0}) * 12 + month({0}) - 1",
    start_template="make_date(CAST({0} DIV 12 AS INT), {0} % 12 + 1, 1)",
)

_BY_NAME = {
    "hour": HOUR,
    "day": DAY,
    "week": WEEK,
    "month": MONTH,
    "H": HOUR,
    "D": DAY,
    "W": WEEK,
    "MS": MONTH,
}


def frequency_named(name: str) -> Frequency:
    """Look up a frequency by name or standard alias."""
    if name not in _BY_NAME:
        raise ValueError(
            f"Unsupported frequency {name!r}; choose one of {list(_BY_NAME)}"
        )
    return _BY_NAME[name]
