"""Tests for train/test splits and feature engineering."""

import logging
import math
import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import ratecast
from ratecast import SeriesSpec
from ratecast.functions.expressions import named
from ratecast.operators import splits
from ratecast.operators.features import FeatureScaler, lag_features
from ratecast.plans import features
from ratecast.sources.tables import read_table
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.made_up import make_series_df, day, make_timestamp, series_rows, write_tables


@pytest.mark.parametrize(
    ("n_rows", "test_size", "n_train"),
    [(182, 0.1, 163), (11, 0.2, 8), (1, 0.1, 0), (90, 0.3, 62), (10, 0.9, 0)],
)
def test_train_size_is_truncated_from_double(spark, n_rows, test_size, n_train):
    flagged_df = splits.split_rows_by_item(
        make_series_df(spark, series_rows(1, range(n_rows))), test_size
    )
    assert collect_sorted_rows(flagged_df, "ts", "is_train") == [
        (day(n), n < n_train) for n in range(n_rows)
    ]


def test_percent_rank_split_threshold_is_inclusive(spark):
    df = make_series_df(
        spark,
        [row for n_rows in (1, 11, 182) for row in series_rows(n_rows, range(n_rows))],
    )
    for split in (splits.earliest_rows, splits.earliest_periods):
        assert collect_sorted_rows(split(df, 0.8).groupBy("item_id").count()) == [
            (1, 1),
            (11, 9),
            (182, 145),
        ]


def test_train_set_is_empty_when_all_rows_have_same_date(spark):
    df = make_series_df(spark, [(item, day(0), 1.0) for item in range(5)])
    train_df, test_df = splits.split_by_train_flag(
        splits.split_at_global_cutoff(df, 0.2)
    )
    assert (train_df.count(), test_df.count()) == (0, 5)


@pytest.mark.parametrize("fraction", [0, 1, -0.1])
def test_rejects_out_of_range_split_fraction(fraction):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.train_size("n", fraction)


def test_temporal_split_writes_train_and_test_sets_and_logs_row_counts(
    spark, tmp_path, caplog
):
    source = write_tables(
        tmp_path,
        daily_series=series_rows(1, range(4)) + [(None, day(0), 1.0), (1, None, 1.0)],
    )
    with caplog.at_level(logging.INFO, "ratecast"):
        features.temporal_split(spark, source, test_size=0.25, output_dir=source)
    assert "3 training rows, 1 test rows, 2 set aside" in caplog.text
    assert collect_sorted_rows(
        read_table(spark, source, "train"), "item_id", "ts", "trip_per_user"
    ) == series_rows(1, range(3))
    assert collect_sorted_rows(read_table(spark, source, "test"), "trip_per_user") == [
        (3,)
    ]


def test_sequential_holdout_writes_train_and_test_sets(spark, tmp_path):
    source = write_tables(
        tmp_path, daily_series=series_rows(1, range(4)) + series_rows(2, range(2))
    )
    features.sequential_holdout(spark, source, holdout=0.5, output_dir=source)
    assert collect_sorted_rows(read_table(spark, source, "train"), "item_id", "ts") == [
        (1, day(0)),
        (2, day(0)),
    ]
    assert read_table(spark, source, "test").count() == 4


@pytest.mark.parametrize(
    ("job", "n_train"), [(features.temporal_split, 9), (features.sequential_holdout, 8)]
)
def test_split_without_output_dir_writes_both_sets_with_all_columns(
    spark, tmp_path, caplog, job, n_train
):
    rows = [(1, day(n), n / 2, 0.25, 1.5, 100 + n) for n in range(10)]
    with caplog.at_level(logging.INFO, "ratecast"):
        job(spark, write_tables(tmp_path, daily_series=rows))
    (output_dir,) = (
        record.args[0] for record in caplog.records if record.name == "ratecast.session"
    )
    train_df, test_df = (
        spark.read.parquet(f"{output_dir}/{split_name}.parquet")
        for split_name in ("train", "test")
    )
    assert train_df.columns == [
        "item_id",
        "ts",
        "trip_per_user",
        "promo_depth",
        "fare_index",
        "user_count",
    ]
    assert (collect_sorted_rows(train_df), collect_sorted_rows(test_df)) == (
        rows[:n_train],
        rows[n_train:],
    )


def test_export_overwrites_previous_export_and_preserves_unrelated_files(
    spark, tmp_path
):
    output_dir = tmp_path / "output"
    output_dir.mkdir()
    (output_dir / "notes.txt").write_text("keep me")
    for n_rows, invalid_rows in ((20, [(None, day(0), math.nan)]), (10, [])):
        source = write_tables(
            tmp_path / str(n_rows),
            daily_series=series_rows(n_rows, range(n_rows)) + invalid_rows,
        )
        features.train_test_export(
            spark, source, table_prefix="twice", output_dir=str(output_dir)
        )
    for split_name, expected_ids in {
        "train": [10] * 9,
        "test": [10],
        "set_aside": [],
    }.items():
        assert (
            pq.read_table(output_dir / f"{split_name}.parquet")["item_id"].to_pylist()
            == expected_ids
        )
    assert collect_sorted_rows(spark.table("twice_test"), "item_id", "ts") == [
        (10, day(9))
    ]
    assert (output_dir / "notes.txt").read_text() == "keep me"


def test_export_preserves_source_schema(spark, tmp_path):
    columns = [
        "'a' AS `sku.id`",
        "timestamp_seconds(id * 86400) AS at",
        "int(id) AS x0",
        "map(1, id) AS value",
    ]
    spark.range(10).selectExpr(*columns, "id AS ts").write.parquet(
        str(tmp_path / "sales.parquet")
    )
    spec = SeriesSpec("sales", item="sku.id", time="at", target="x0")
    exported_df = features.train_test_export(
        spark, str(tmp_path), spec=spec, table_prefix="sales"
    )
    assert exported_df.dtypes[1:] == read_table(spark, str(tmp_path), "sales").dtypes
    assert exported_df.filter("side = 'test'").select(
        "x0", "value", "ts"
    ).collect() == [(9, {1: 9}, 9)]
    with pytest.raises(ValueError, match="trip_per_user"):
        features.train_test_export(spark, str(tmp_path), spec=SeriesSpec("sales"))


def test_export_does_not_drop_table_it_did_not_create(spark, odd_tables):
    spark.range(3).write.saveAsTable("theirs_train")
    with pytest.raises(FileExistsError, match="theirs_train"):
        features.train_test_export(spark, odd_tables, table_prefix="theirs")
    assert spark.table("theirs_train").count() == 3


def test_durable_view_exposes_corrections_to_new_process(spark, tmp_path):
    deliveries = [
        (n, 1, str(day(n)), None, 50.0 + n, make_timestamp(9)) for n in (0, 7)
    ]
    source = write_tables(
        tmp_path, daily_series=series_rows(1, range(7)), series_feed=deliveries
    )
    view_df = features.durable_feature_view(
        spark, source, table_name="kept_series", view_name="kept_features"
    )
    assert collect_sorted_rows(view_df, "trip_per_user", "lag_1", "lag_7") == [
        (57, 6, 50)
    ]
    reader_script = f"""
from pyspark.sql import SparkSession
from ratecast.sources.tables import read_table

settings = {{"spark.ui.enabled": "false", "spark.sql.warehouse.dir": {spark.conf.get("spark.sql.warehouse.dir")!r}}}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
assert read_table(spark, "catalog:", "kept_features").first().lag_7 == 50
"""
    env = {**os.environ, "PYTHONPATH": str(Path(ratecast.__file__).parents[1])}
    subprocess.run(
        [sys.executable, "-c", reader_script],
        cwd=tmp_path,
        env=env,
        check=True,
        timeout=300,
    )


def test_feature_view_drops_warm_up_rows(spark, tmp_path):
    source = write_tables(
        tmp_path, daily_series=series_rows(1, range(1, 11)) + series_rows(2, range(7))
    )
    features.lag_feature_view(spark, source, view_name="ten_days")
    rolling_std = pytest.approx(2.160247)
    expected = [
        (1, day(n - 1), n, n - 6, n - 1, n - 7, n - 4, rolling_std) for n in (8, 9, 10)
    ]
    assert collect_sorted_rows(spark.table("ten_days")) == expected


def test_saved_scaler_reproduces_transform(spark, odd_tables, tmp_path):
    scaled_df = features.scaled_features(spark, odd_tables, output_dir=str(tmp_path))
    feature_exprs = features.load_scaler(spark, str(tmp_path)).inputs()
    reproduced_df = features.lag_feature_view(spark, odd_tables).select(
        "item_id", "ts", *named(**feature_exprs)
    )
    assert_same_rows(reproduced_df, scaled_df.select(reproduced_df.columns))


def test_constant_features_scale_to_zero_and_weekday_encoding_uses_approximate_pi(
    spark,
):
    features_df = lag_features(make_series_df(spark, series_rows(1, [2] * 13)))
    saturday_row = (
        features_df.filter("day_of_week = 7")
        .select(*named(**FeatureScaler.fit(features_df).inputs()))
        .first()
    )
    assert tuple(saturday_row)[:4] == (0, 0, 0, 0)
    assert saturday_row.sin_dow == pytest.approx(math.sin(2 * 3.14159), rel=1e-9)
