"""Tests for the running and final summary statistics of a series."""

import numpy as np
import pytest

from ratecast.functions.calendar import DAY
from ratecast.models.history import final_summary, running_summary
from tests.made_up import make_series_df, day


def spread(values) -> float:
    return np.std(values, ddof=1) if len(values) > 1 else 0


def test_summaries_match_numpy_reference(spark):
    rng = np.random.default_rng(1)
    value_by_offset = {
        int(offset): float(rng.normal())
        for offset in sorted(rng.choice(60, 45, replace=False))
    }
    series_df = make_series_df(
        spark, [(1, day(offset), value) for offset, value in value_by_offset.items()]
    )
    summaries = (
        running_summary(series_df, DAY).collect()
        + final_summary(series_df, DAY).collect()
    )
    assert sorted(row.n_history for row in summaries) == [*range(1, 46), 45]
    for row in summaries:
        offsets = list(value_by_offset)[: row.n_history]
        values = [value_by_offset[offset] for offset in offsets]
        expected = {
            "first_value": values[0],
            "last_value": values[-1],
            "average": np.mean(values),
            "spread": spread(values),
            "change_spread": spread(np.diff(values)),
            "season_spread": spread(
                [
                    value_by_offset[offset] - value_by_offset[offset - 7]
                    for offset in offsets
                    if offset - 7 in value_by_offset
                ]
            ),
            "recent_mean": np.mean(values[-7:]),
            "recent_spread": spread(values[-7:]),
            "longer_mean": np.mean(values[-28:]),
        }
        assert {name: row[name] for name in expected} == pytest.approx(expected)
        latest_by_phase = {
            (row.origin - offsets[-1] + offset) % 7: value_by_offset[offset]
            for offset in offsets
        }
        assert row.season_values == [latest_by_phase.get(phase) for phase in range(7)]
