"""Tests that the quality rules compute the expected metrics and run as a single projection."""

import pytest

from ratecast.llm import jobs, jobs_sql
from ratecast.llm.quality_rules import Rule, apply_rules, filter_passing_documents
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.made_up import documents, generate_text, with_conflicting_columns

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_computes_expected_base_counts(spark):
    counts_by_text = {
        None: (0, 0, 0, 0, 0),
        "": (0, 0, 0, 0, 0),
        " \n \n\t": (0, 0, 0, 0, 0),
        "a\u00a0b\x0b\U0001fa81 <c|#>": (3, 9, 4, 0, 0),
        "x\nx\nx \n\nX\nx": (5, 5, 0, 2, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a b\nc y A b c": (11, 11, 0, 0, 6),
    }
    report_df = apply_rules(
        with_conflicting_columns(documents(spark, enumerate(counts_by_text)))
    )
    assert collect_sorted_rows(report_df, "doc_id", *BASE_COUNTS) == [
        (doc_id, *counts) for doc_id, counts in enumerate(counts_by_text.values())
    ]


def test_each_rule_rejects_violations_with_inclusive_bounds(spark):
    # The low-quality text is synthetic test data.
    phrase = generate_text(0, 25)
    failures_by_text = {
        generate_text(1, 50): [],
        generate_text(1, 49): ["too_short"],
        generate_text(2, 100_000): [],
        f"{phrase} {generate_text(3, 50)} {phrase}": [],
        f"{phrase} {generate_text(3, 49)} {phrase}": ["repeated_phrases"],
        generate_text(4, 60).replace(" ", "-" * 30, 30)
        + f" {generate_text(5, 30)}": ["word_length"],
        generate_text(6, 60) + "#" * 6: [],
        generate_text(6, 60) + "#" * 7: ["symbols"],
        " ".join(f"item{i}" for i in range(60)): ["few_stop_words"],
        generate_text(7, 90) + "\nmenu" * 5: ["repeated_lines"],
        "\n".join(f"- {generate_text(i, 9)}" for i in range(9)): ["bullet_lines"],
        "\n".join(f"{generate_text(i, 9)}..." for i in range(9)): ["cut_off_lines"],
    }
    report_df = apply_rules(documents(spark, enumerate(failures_by_text)))
    expected = [
        (doc_id, failed_rules, not failed_rules)
        for doc_id, failed_rules in enumerate(failures_by_text.values())
    ]
    assert collect_sorted_rows(report_df, "doc_id", "failed_rules", "kept") == expected


@pytest.mark.parametrize(
    ("rules", "n_kept"), [([], 3), ([Rule("long", "n_words", high=60)], 2)]
)
def test_filtering_with_custom_rules_preserves_schema_duplicates_and_null_ids(
    spark, rules, n_kept
):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [(None, generate_text(1, 60))] * 2 + [(1, generate_text(2, 70)), (2, None)],
        )
    )
    filtered_df = filter_passing_documents(docs_df, rules)
    assert (filtered_df.dtypes, filtered_df.count()) == (docs_df.dtypes, n_kept)


def test_report_matches_reference_sql_and_runs_in_one_native_stage(
    spark, sample_tables, capsys
):
    report_df = jobs.quality_rule_report(spark, sample_tables)
    assert_same_rows(report_df, run_sql(jobs_sql.QUALITY_RULE_REPORT, sample_tables))
    report_df.explain()
    plan = capsys.readouterr().out
    assert not [
        node for node in ("Exchange", "Generate", "Python", "Arrow") if node in plan
    ]
