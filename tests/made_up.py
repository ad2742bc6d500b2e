"""Small synthetic tables for tests. They contain no real data, and the corrupt rows are deliberate."""

from __future__ import annotations

import math
import random
import uuid
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ratecast.session import create_local_df
from ratecast.sources.tables import SCHEMAS

CONTROL = "不發"
MONDAY = date(2025, 8, 18)
WEEKLY_PATTERN = np.array([-2.0, -3.0, -1.0, 0.0, 3.0, 4.0, -1.0])

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_COLUMNS = {
    **SCHEMAS,
    "daily_series": {
        "item_id": "bigint",
        "ts": "date",
        "trip_per_user": "double",
        "promo_depth": "double",
        "fare_index": "double",
        "user_count": "bigint",
    },
    "lineitem": {
        "l_suppkey": "bigint",
        "l_shipdate": "timestamp_ntz",
        "l_quantity": "double",
    },
}
_NOT_FINITE = (None, math.nan, math.inf, -math.inf)


def day(number: int) -> date:
    """Return the date ``number`` days after ``MONDAY``, the start of the default date range."""
    return MONDAY + timedelta(days=int(number))


def make_timestamp(day_offset: int, hour: float = 0) -> datetime:
    return datetime.combine(day(day_offset), time()) + timedelta(hours=hour)


def series_rows(
    item_id: object,
    values: Iterable[float],
    *covariates: Iterable[float],
    start: int = 0,
) -> list[tuple]:
    """Build rows for one item on consecutive days."""
    return [
        (item_id, day(start + n), *map(float, row))
        for n, row in enumerate(zip(values, *covariates))
    ]


def make_series_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a series DataFrame from ``series_rows`` output, with any covariates named x0, x1, etc."""
    covariate_ddl = "".join(
        f", x{i} double" for i in range(len(rows[0]) - 3 if rows else 0)
    )
    return create_local_df(
        spark, rows, f"item_id bigint, ts date, value double{covariate_ddl}"
    )


def weekly_values(
    rng: np.random.Generator, length: int, noise: float = 0.3, slope: float = 0.0
) -> np.ndarray:
    """Generate values with a base level of 50, a linear trend, weekly seasonality starting on Monday, and noise."""
    return (
        50
        + slope * np.arange(length)
        + np.resize(WEEKLY_PATTERN, length)
        + rng.normal(0, noise, length)
    )


def write_tables(base_dir: Path, **tables: Sequence[tuple]) -> str:
    """Append one Parquet file to each named table. Omitted trailing columns are filled with nulls."""
    for name, rows in tables.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in _COLUMNS[name].items()]
        )
        table_dir = base_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(base_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all input tables with many nulls, duplicates, ties, skewed keys and degenerate series."""
    rng = random.Random(seed)
    tables = {
        **_generate_experiment_tables(rng),
        **_generate_series_tables(rng),
        **_generate_feed_table(rng),
        **_generate_forecast_table(rng),
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        rng.shuffle(rows)
    return tables


def _maybe_corrupt(
    rng: random.Random, value: object, *invalid_values: object, share: float = 0.04
) -> object:
    return rng.choice(invalid_values or [None]) if rng.random() < share else value


def _generate_experiment_tables(rng: random.Random) -> dict[str, list[tuple]]:
    treatments = [CONTROL] * 5 + ["coupon", "coupon", "points", "", f"{CONTROL} ", None]
    start_offsets = [-3, 0, 2, 3, 7, 21, 100, 104, 165, 179, 181, 183]
    assignments = [(1, day(start), CONTROL, 1) for start in start_offsets[1:]] + [
        (
            _maybe_corrupt(rng, rng.randint(1, 30)),
            _maybe_corrupt(rng, day(rng.choice(start_offsets))),
            rng.choice(treatments),
            market_id,
        )
        for market_id in rng.choices([1, 1, 2, 3, None], k=400)
    ]
    assignments.append((31, day(181), CONTROL, 4))
    eligible_users = [
        row[:2] for row in assignments if row[0] in (1, 31) or rng.random() < 0.7
    ] + [(99, day(0))]
    trips = [
        (1, 1, day(3), 1, make_timestamp(3, 9), make_timestamp(3, 10), None),
        (2, 1, date.min, 1, None, make_timestamp(3), "long" * 9000),
    ]
    for _ in range(1500):
        offset = rng.choice(start_offsets) + rng.randint(-1, 8)
        # IDs cluster by day so that many trip IDs appear with multiple riders or dates.
        trip_id = (offset + 10) * 8 + rng.randint(0, 15)
        trips.append(
            (
                _maybe_corrupt(rng, trip_id),
                _maybe_corrupt(
                    rng,
                    rng.choice([1, rng.randint(1, 40), rng.randint(1, 40)]),
                    share=0.1,
                ),
                _maybe_corrupt(rng, day(offset)),
                _maybe_corrupt(rng, rng.randint(1, 2)),
                _maybe_corrupt(rng, make_timestamp(offset, rng.uniform(0, 24))),
                make_timestamp(offset + rng.choice([0, 0, 1, 70])),
                rng.choice([None, None, "", "a", "～", "\U0001fa81"]),
            )
        )
    test_trips = [(row[0],) for row in rng.sample(trips[1:], 40) if row[0]] + [(-5,)]
    return {
        "assignments": assignments,
        "eligible_users": eligible_users,
        "trips": trips,
        "test_trips": test_trips,
    }


def _generate_series_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def sample_target(offset: int) -> float:
        return (
            0.01
            + 0.001 * WEEKLY_PATTERN[offset % 7]
            + 1e-5 * offset
            + rng.gauss(0, 0.0005)
        )

    def make_row(item_id: int | None, offset: int) -> tuple:
        clean_values = (
            sample_target(offset),
            rng.choice([0, 0.125, 0.25]),
            rng.uniform(0.9, 1.1),
        )
        dirty_values = (
            _maybe_corrupt(rng, value, *_NOT_FINITE, share=0.02)
            for value in clean_values
        )
        return (
            item_id,
            _maybe_corrupt(rng, day(offset), share=0.01),
            *dirty_values,
            _maybe_corrupt(rng, rng.randint(900, 1100)),
        )

    day_offsets = [offset for offset in range(182) if offset not in (50, 51, 120)]
    offsets_by_item = {
        1: day_offsets,
        2: [
            offset
            for offset in day_offsets
            if not 60 < offset < 90 and rng.random() < 0.85
        ],
        3: day_offsets[:150] + day_offsets[:150:9],
        4: day_offsets[:50:7] + [56, 63, 70, 77, 84, 91, 98, 105],
        5: day_offsets[-35:],
        6: day_offsets[:9],
        7: day_offsets[:16],
        None: day_offsets[:5] + [50],
    }
    rows = [
        make_row(item_id, offset)
        for item_id, offsets in offsets_by_item.items()
        for offset in offsets
    ]
    rows += [
        (8, day(4), 0.02),
        (9, day(4), 0.02),
        (9, day(30), 0.01),
        (10, None, 0.01),
        (11, day(1), math.nan),
    ]
    rows += [(12, day(offset), 0.015625, 0.0, 1.0, 10) for offset in day_offsets]
    rows += [
        (13, day(offset), 0.0, 0.0, rng.random(), 10) for offset in day_offsets[100:]
    ]
    rows += [
        (14, day(offset), sample_target(offset), offset % 3 / 8, 1 + offset % 3 / 4, 10)
        for offset in day_offsets
    ]
    covariate_plan = [
        (
            _maybe_corrupt(rng, item_id),
            day(offset),
            _maybe_corrupt(rng, promo, *_NOT_FINITE),
            rng.random(),
            make_timestamp(rng.randint(0, 1)),
        )
        for item_id in (1, 2, 12, 13, 99)
        for offset in range(180, 190)
        for promo in rng.choices([0, 0.125], k=rng.randint(0, 3))
    ]
    tw_holidays = [
        (10, "a"),
        (10, "b"),
        (11, "a"),
        (50, "b"),
        (140, "b"),
        (150, "a"),
        (155, "unseen"),
    ]
    holidays = [("TW", day(offset), name) for offset, name in tw_holidays] + [
        ("XA", day(20), "a")
    ]
    shipments = [(9, make_timestamp(-20400), 1.0)] + [
        (
            _maybe_corrupt(rng, rng.randint(1, 3)),
            _maybe_corrupt(rng, make_timestamp(rng.randint(0, 300), 23.5)),
            _maybe_corrupt(rng, float(rng.randint(1, 50)), *_NOT_FINITE),
        )
        for _ in range(100)
    ]
    return {
        "daily_series": rows,
        "covariate_plan": covariate_plan,
        "holidays": holidays,
        "lineitem": shipments,
    }


def _generate_feed_table(rng: random.Random) -> dict[str, list[tuple]]:
    valid_formats = ["{}", " {} ", "{} 23:30:00", "{}T00:00:00"]
    invalid_formats = [
        "",
        "{}x",
        "{}\n",
        "\t{}",
        "{}t01:00:00",
        "{} 24:00:00",
        "{} 01:00",
        "{}T01:00:00Z",
        "2026-02-30",
    ]
    rows = [
        (
            delivery_id,
            _maybe_corrupt(rng, rng.choice([1, 1, 2, 5, 40, 40 + delivery_id % 20])),
            _maybe_corrupt(
                rng,
                _maybe_corrupt(
                    rng, rng.choice(valid_formats), *invalid_formats, share=0.2
                ).format(day(rng.randint(175, 190))),
            ),
            _maybe_corrupt(rng, 1000),
            _maybe_corrupt(rng, rng.uniform(0, 0.02), *_NOT_FINITE, share=0.1),
            make_timestamp(rng.randint(190, 192)),
        )
        for delivery_id in range(300)
    ]
    return {"series_feed": rows}


def _generate_forecast_table(rng: random.Random) -> dict[str, list[tuple]]:
    rows = []
    for bias, model in enumerate(
        ["plain", "wide[2] \U0001fa81", "模型/v:3", "point only"]
    ):
        for item_id in (1, 2, 5, 13, 99)[bias % 2 :]:
            for window, step in (
                (window, step)
                for window in range(4)
                for step in range(1, 11)
                if rng.random() < 0.9
            ):
                mean = rng.gauss(0.009 + 0.002 * bias, 0.001)
                quantiles = [
                    _maybe_corrupt(
                        rng,
                        mean + 0.001 * (level - 5) + rng.gauss(0, 0.0004),
                        *_NOT_FINITE,
                        share=0.01,
                    )
                    for level in range(1, 10 if model != "point only" else 0)
                ]
                origin = 160 + 5 * window
                forecast = (
                    day(origin),
                    day(origin + step),
                    _maybe_corrupt(rng, mean, *_NOT_FINITE),
                    *quantiles,
                )
                rows.append((item_id, model, window, *forecast))
    return {"forecast_log": rows}
