"""Tests for the CLI and its configuration files."""

from pathlib import Path

import pytest

from ratecast import cli
from ratecast.sources.store import StoredTable
from tests.comparison import collect_sorted_rows
from tests.made_up import day, series_rows, write_tables

ROOT = Path(__file__).parents[1]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_every_job_is_listed_in_help_and_readme(capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["--help"])
    assert exc_info.value.code == 0
    help_text = capsys.readouterr().out
    readme = (ROOT / "README.md").read_text()
    assert [
        name
        for name in cli.discover_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_missing_dates_check_reads_extract_from_output_dir(
    odd_tables, tmp_path, capsys
):
    date_args = ["--first-day", str(day(0)), "--last-day", str(day(27))]
    cli.main(
        ["control_daily_rate", odd_tables, *date_args, "--output-dir", str(tmp_path)]
    )
    assert "trip_per_user" in capsys.readouterr().out
    cli.main(["missing_dates_check", str(tmp_path), "--table", "control_daily_rate"])
    assert f"{day(14)}|{day(0)}|{day(27)}" in capsys.readouterr().out


def test_cli_arguments_override_config_file(spark, tmp_path):
    source = write_tables(tmp_path, daily_series=series_rows(1, [1, 1], [4, 6]))
    config_path = tmp_path / "job.toml"
    config_path.write_text('horizon = 5\n[series]\ntarget = "promo_depth"\n')
    cli.main(
        [
            "zero_shot_forecast",
            source,
            "--config",
            str(config_path),
            "--horizon",
            "1",
            "--result-dir",
            source,
        ]
    )
    assert collect_sorted_rows(
        StoredTable(spark, source, "zero_shot_forecast").read(), "ts", "mean"
    ) == [(day(2), 5)]


def test_result_table_option_saves_to_catalog(spark, tmp_path):
    source = write_tables(tmp_path, daily_series=series_rows(1, [4, 6]))
    cli.main(
        ["zero_shot_forecast", source, "--horizon", "1", "--result-table", "tomorrow"]
    )
    assert collect_sorted_rows(spark.table("tomorrow"), "ts", "mean") == [(day(2), 5)]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("horizont = 3", "horizont"),
        ("horizon = 2.5", "2.5"),
        ('frequency = "Q"', "frequency 'Q'"),
    ],
)
def test_invalid_settings_fail_fast(tmp_path, capsys, text, complaint):
    config_path = tmp_path / "job.toml"
    config_path.write_text(text)
    with pytest.raises(SystemExit):
        cli.main(["zero_shot_forecast", "nowhere", "--config", str(config_path)])
    assert complaint in capsys.readouterr().err
