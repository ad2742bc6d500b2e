"""Tests for loss metrics, leaderboards, the forecast log, charts and the ensemble weight search."""

import json
from pathlib import Path

import numpy as np
import pytest

from ratecast.functions.quantiles import LEVELS, QUANTILES, pinball_loss
from ratecast.plans import evaluation
from ratecast.plans.evaluation_sql import ALL_QUANTILES_FINITE, SCORING_CTES
from ratecast.session import create_local_df
from ratecast.sources.charts import fetch_chart
from ratecast.sources.store import StoredTable
from tests.comparison import (
    assert_same_rows,
    to_sorted_pandas,
    collect_sorted_rows,
    run_sql,
)
from tests.made_up import day, series_rows, write_tables


def write_flat_forecasts(base_dir, actual, **means):
    """Write one day's actual value and one forecast per model, with all nine quantiles equal to the mean."""
    forecast_rows = [
        (1, model, 0, day(-1), day(0), *[mean] * 10) for model, mean in means.items()
    ]
    return write_tables(
        base_dir, daily_series=series_rows(1, [actual]), forecast_log=forecast_rows
    )


def test_pinball_loss_weights_errors_by_sign_and_quantile_level(spark):
    df = create_local_df(
        spark,
        [(10, 8, 11, 14), (20, 15, 18, 19)],
        "actual int, q10 int, q50 int, q90 int",
    )
    losses_df = df.selectExpr(
        *(
            f"sum({pinball_loss(f'actual - {name}', LEVELS[name])})"
            for name in ("q10", "q50", "q90")
        )
    )
    assert tuple(losses_df.first()) == pytest.approx((0.7, 1.5, 1.3))


def test_leaderboard_json_is_sorted_by_rank_and_not_overwritten_by_empty_result(
    spark, tmp_path
):
    output_dir = str(tmp_path / "output")
    evaluation.quantile_loss_leaderboard(
        spark,
        write_flat_forecasts(tmp_path / "a", 4, z=4, b=5, B=5),
        output_dir=output_dir,
    )
    with pytest.raises(ValueError, match="empty"):
        evaluation.quantile_loss_leaderboard(
            spark, write_flat_forecasts(tmp_path / "b", 0, z=4), output_dir=output_dir
        )
    (json_path,) = Path(output_dir, "leaderboard.json").glob("*.json")
    assert [
        json.loads(line)["model_name"] for line in json_path.read_text().splitlines()
    ] == ["z", "B", "b"]


def test_validation_stores_every_forecast_in_exactly_one_table(
    spark, odd_tables, tmp_path
):
    validated_df = evaluation.forecast_log_validation(
        spark, odd_tables, output_dir=str(tmp_path)
    )
    usable_df = StoredTable(spark, str(tmp_path), "usable_forecasts").read()
    quarantine_df = StoredTable(spark, str(tmp_path), "forecasts_quarantine").read()
    assert usable_df.count() + quarantine_df.count() == validated_df.count()
    assert collect_sorted_rows(quarantine_df.select("reason").distinct()) == [
        ("incomplete",),
        ("no_mean",),
    ]
    assert not quarantine_df.where("isnan(mean)").isEmpty()


def test_fetch_chart_reads_single_chart_with_partition_pruning(
    spark, odd_tables, tmp_path, capsys
):
    overlay_df = evaluation.backtest_overlay(
        spark, odd_tables, output_dir=str(tmp_path)
    )
    chart_df = fetch_chart(
        StoredTable(spark, str(tmp_path), "backtest_charts"), "模型/v:3", 2
    )
    assert not chart_df.isEmpty()
    assert_same_rows(
        chart_df, overlay_df.where("model_name = '模型/v:3' AND item_id = 2")
    )
    chart_df.explain()
    assert "PartitionFilters: [isnotnull(model_key" in capsys.readouterr().out


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_weight_search_matches_greedy_selection_reference(spark, request, tables):
    source = request.getfixturevalue(tables)
    scored = run_sql(
        f"WITH {SCORING_CTES} FROM matched WHERE {ALL_QUANTILES_FINITE}", source
    ).to_pandas()
    pivoted = scored.pivot(
        index=["item_id", "window_no", "ts", "y"],
        columns="model_name",
        values=QUANTILES,
    ).dropna()
    model_names = sorted(scored.model_name.unique())
    forecasts = {
        name: pivoted.xs(name, axis=1, level=1)[QUANTILES].to_numpy()
        for name in model_names
    }
    actual = pivoted.index.get_level_values("y").to_numpy()[:, None]
    levels = np.array(list(LEVELS.values()))

    def compute_loss(ensemble):
        errors = actual - np.mean([forecasts[name] for name in ensemble], axis=0)
        return np.mean(
            2
            * np.maximum(levels * errors, (levels - 1) * errors).sum(axis=0)
            / np.abs(actual).sum()
        )

    ensembles = [[]]
    for _ in range(20):
        ensembles.append(
            min(([*ensembles[-1], name] for name in model_names), key=compute_loss)
        )
    best_ensemble = min(ensembles[1:], key=compute_loss)

    result = to_sorted_pandas(evaluation.ensemble_weight_search(spark, source))
    assert list(result.model_name) == model_names
    assert list(result.weight) == pytest.approx(
        [best_ensemble.count(name) / len(best_ensemble) for name in model_names]
    )
    assert list(result.own_loss) == pytest.approx(
        [compute_loss([name]) for name in model_names], rel=1e-10
    )
    assert list(result.ensemble_loss) == pytest.approx(
        [compute_loss(best_ensemble)] * len(model_names), rel=1e-10
    )
    assert set(result.n_points) == {len(pivoted)}


def test_weight_search_breaks_ties_by_name_and_is_empty_for_zero_actuals(
    spark, tmp_path
):
    weights_df = evaluation.ensemble_weight_search(
        spark, write_flat_forecasts(tmp_path / "a", 0.7, b=0.1, a=0.1)
    )
    assert collect_sorted_rows(weights_df, "model_name", "weight") == [
        ("a", 1),
        ("b", 0),
    ]
    assert evaluation.ensemble_weight_search(
        spark, write_flat_forecasts(tmp_path / "b", 0, a=1)
    ).isEmpty()
