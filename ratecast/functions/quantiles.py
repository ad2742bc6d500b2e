"""The nine forecast quantile levels and the quantile loss used to evaluate them."""

from __future__ import annotations

from statistics import NormalDist

from ratecast.functions.expressions import double

LEVELS = {f"q{percent}": percent / 100 for percent in range(10, 100, 10)}
QUANTILES = list(LEVELS)


def normal_quantile(mean: str, std_error: str, level: float) -> str:
    """Return the quantile of a normal distribution at the given level."""
    return f"({mean} + {double(NormalDist().inv_cdf(level))} * {std_error})"


def normal_quantiles(
    mean: str = "mean", std_error: str = "std_error"
) -> dict[str, str]:
    """Return quantiles ``q10`` through ``q90`` of a normal distribution."""
    return {
        name: normal_quantile(mean, std_error, level) for name, level in LEVELS.items()
    }


def normal_interval(mean: str = "mean", std_error: str = "std_error") -> dict[str, str]:
    """Return ``q10`` and ``q90``, the bounds of a normal distribution's central 80% interval."""
    return {
        name: normal_quantile(mean, std_error, LEVELS[name]) for name in ("q10", "q90")
    }


def pinball_loss(error: str, level: float) -> str:
    """Return the pinball loss, where ``error`` is the actual value minus the forecast quantile."""
    return f"greatest({double(level)} * ({error}), {double(level - 1)} * ({error}))"


def quantile_loss(actual: str = "actual") -> str:
    """Return a row's contribution to the weighted quantile loss: twice its mean pinball loss over the nine levels."""
    losses = " + ".join(
        pinball_loss(f"{actual} - {name}", level) for name, level in LEVELS.items()
    )
    return f"2 * ({losses}) / {len(LEVELS)}"
