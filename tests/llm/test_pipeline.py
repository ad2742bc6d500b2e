"""Tests that each pipeline stage outputs the expected documents and that every job handles empty tables."""

import random

import pytest

import corpus_pipeline
from ratecast.llm import jobs
from ratecast.session import create_local_df
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import (
    documents,
    generate_text,
    perturb_words,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text("a made-up benchmark item", 30)


@pytest.fixture(scope="module")
def empty_tables(spark, sample_tables, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "benchmark", "labels", "pages", "conversations"):
        spark.read.parquet(f"{sample_tables}/{name}.parquet").limit(0).write.parquet(
            str(tables_dir / f"{name}.parquet")
        )
    return str(tables_dir)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    clean_rows = [
        (1, generate_text(1, 200), "a"),
        (2, generate_text(2, 200), "a"),
        (None, generate_text(3, 200), None),
        (4, generate_text(4, 200), None),
    ]
    low_quality_rows = [(10, None, "a"), (11, "", "a"), (12, "spam " * 99, None)]
    duplicate_rows = [
        clean_rows[0],
        (20, clean_rows[0][1], "b"),
        (21, perturb_words(clean_rows[1][1], 2, random.Random(1)), "b"),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *clean_rows,
                *low_quality_rows,
                *duplicate_rows,
                (30, f"{generate_text(5, 99)} {BENCHMARK_ITEM}", "a"),
            ],
        )
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))

    session = spark.newSession()
    session.conf.set("spark.ratecast.outputDir", str(tmp_path / "output"))
    tokens_df = corpus_pipeline.run(session, str(tmp_path))
    (run_dir,) = (tmp_path / "output").glob("corpus-*")
    stage_dfs = [
        spark.read.parquet(str(run_dir / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        [doc_id for (doc_id,) in collect_sorted_rows(stage_df, "doc_id")]
        for stage_df in stage_dfs
    )
    assert (filtered_ids, deduplicated_ids, decontaminated_ids) == (
        [None, 1, 1, 2, 4, 20, 21, 30],
        [None, 1, 2, 4, 30],
        [None, 1, 2, 4],
    )
    # Of the 1,200 words, source a is upsampled to its cap of 800 and the null source contributes its original 400.
    assert mixed_ids == [None, 1, 1, 2, 2, 4]
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(tokens_df, "doc_id")
    ] == mixed_ids


@pytest.mark.parametrize(
    "job", [*jobs.JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_job_returns_no_rows_for_empty_tables(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []
