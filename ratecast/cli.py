"""Command-line interface: ``python -m ratecast JOB SOURCE [options]``.

Options are generated from each job's keyword-only arguments, with settings dataclasses flattened into their fields.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import tomllib
import typing
from collections.abc import Callable, Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame

from ratecast.plans import (
    arima,
    backtests,
    cohorts,
    evaluation,
    experiments,
    features,
    forecasts,
    forests,
    series,
)
from ratecast.session import build_session
from ratecast.sources.catalog import publish_table
from ratecast.sources.store import StoredTable
from ratecast.streaming import cohorts as cohort_streams
from ratecast.streaming import series as series_streams

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    cohorts,
    series,
    features,
    forecasts,
    arima,
    forests,
    backtests,
    experiments,
    evaluation,
    cohort_streams,
    series_streams,
)


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' public functions whose first two parameters are ``spark`` and ``source``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the requested job and print the first rows of its result. ``jobs`` defaults to ``discover_jobs()``."""
    jobs = jobs or discover_jobs()
    parser = _build_parser(jobs)
    args = vars(parser.parse_args(argv))
    job = jobs[args.pop("job")]
    source, config_path, n_preview_rows = (
        args.pop(name) for name in ("source", "config", "show")
    )
    result_dir = args.pop("result_dir")
    result_table = args.pop("result_table")
    try:
        kwargs = build_job_kwargs(job, {**read_config(config_path), **args})
    except (OSError, ValueError) as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"ratecast {job.__name__}")
    result = job(spark, source, **kwargs)
    if result_dir or result_table:
        output_table = StoredTable(spark, result_dir, job.__name__)
        result = output_table.replace(result)
        if result_table:
            publish_table(spark, result_table, output_table.plain_path())
    result.show(n_preview_rows, truncate=40)


def build_job_kwargs(job: Job, options: dict[str, object]) -> dict[str, object]:
    """Build a job's keyword arguments from flat options, using its defaults for any that are omitted."""
    option_types = {name: kind for name, kind, _ in _iter_job_options(job)}
    unknown = options.keys() - option_types
    if unknown:
        raise ValueError(f"{job.__name__} has no settings {sorted(unknown)}")
    values = {
        name: _convert_option(value, option_types[name])
        for name, value in options.items()
    }
    kwargs = {}
    for name, default in (job.__kwdefaults__ or {}).items():
        if dataclasses.is_dataclass(default):
            overrides = {
                field: values[field] for field in vars(default) if field in values
            }
            kwargs[name] = dataclasses.replace(default, **overrides)
        else:
            kwargs[name] = values.get(name, default)
    return kwargs


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratecast", description="Cohort metrics and forecasting on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        command.add_argument(
            "source", help="a folder of NAME.parquet tables, or catalog:DATABASE"
        )
        command.add_argument(
            "--config", help="a TOML file of options; those on the command line win"
        )
        command.add_argument(
            "--show", type=int, default=20, help="how many rows of the result to print"
        )
        command.add_argument(
            "--result-dir",
            help="store the whole result in this folder, under the job's name",
        )
        command.add_argument(
            "--result-table",
            help="store the whole result, and give it this name in the catalog",
        )
        for option, kind, default in _iter_job_options(job):
            is_list = typing.get_origin(kind) is tuple
            command.add_argument(
                f"--{option.replace('_', '-')}",
                nargs="*" if is_list else None,
                default=argparse.SUPPRESS,
                help=f"default: {(' '.join(map(str, default)) or None) if is_list else default}",
            )
    return parser


def _convert_option(value: object, kind: type) -> object:
    """Convert a command-line or config file value to the type declared by the job."""
    scalar_type = (typing.get_args(kind) or [kind])[0]
    parse = date.fromisoformat if scalar_type is date else scalar_type
    if typing.get_origin(kind) is tuple:
        return tuple(
            parse(str(entry))
            for entry in (value if isinstance(value, list) else [value])
        )
    return parse(str(value))


def _iter_job_options(job: Job) -> Iterator[tuple[str, type, object]]:
    """Yield the name, type and default of each job setting that can be parsed from a string."""
    type_hints = typing.get_type_hints(job)
    for name, default in (job.__kwdefaults__ or {}).items():
        if dataclasses.is_dataclass(default):
            field_types = typing.get_type_hints(type(default))
            yield from (
                (field, field_types[field], value)
                for field, value in vars(default).items()
            )
        elif not isinstance(default, dict):
            yield name, type_hints[name], default


def read_config(path: str | None) -> dict[str, object]:
    """Read options from a TOML file. Sections exist only for readability and are flattened."""
    if path is None:
        return {}
    with open(path, "rb") as file:
        config = tomllib.load(file)
    options = {}
    for name, value in config.items():
        options |= value if isinstance(value, dict) else {name: value}
    return options
