"""Tests for template compilation, sandboxing and conversation round trips. All turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratecast.llm import jobs
from ratecast.llm.chat import INSTRUCTION_FORMAT, audit_formatted, format_conversations
from ratecast.llm.template_compiler import compile_template, fold_constants
from ratecast.llm.template_syntax import Node, TemplateError, parse
from ratecast.session import create_local_df
from tests.comparison import collect_sorted_rows, run_sql
from tests.llm.made_up import with_conflicting_columns

FRAGMENTS = [*INSTRUCTION_FORMAT.control_strings, *"\\\\[<\n é", "INST]", "/s>"]
TRICKY_TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def expected_audit(turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    return len(turns), digests[0], len(assistant_text), digests[1]


def make_turns_df(spark, rows):
    return create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)


@pytest.mark.parametrize(
    ("template", "expected"),
    [
        ("{{ 1 + 7 % 4 - -1 }}|{{ 'a' ~ 1 ~ none }}|{{ '}}' }}", "5|a1|}}"),
        ("{{ ' a' + ' b ' | trim | upper }}", " aB"),
        (
            "{{ 'yes' if not xs[0] == 2 and 3 in xs else 'no' }}{{ 'never' if 4 in xs }}",
            "yes",
        ),
        (
            "{{ xs[1:] | join('-') }} {{ xs[:-2] | length }} {{ xs[9] | default('none') }}",
            "2-3 1 none",
        ),
        (
            "{{ m.role }} {{ m['role'] not in ['a', 'b'] }} {{ m.missing or 'else' }}",
            "user True else",
        ),
        (
            "{% for x in xs %}{{ loop.index }}:{{ x }}{% if not loop.last %},{% endif %}{% endfor %}",
            "1:1,2:2,3:3",
        ),
        (
            "{% for x in xs %}{% if x == 1 %}a{% elif x == 2 %}b{% else %}c{% endif %}{% endfor %}",
            "abc",
        ),
        (
            "{% set y = 1 %}{% for x in xs %}{% set y = y + x %}{{ y }}{% endfor %}{{ y }}",
            "2341",
        ),
        ("a \n{#- unseen -#}  {{- 'b' -}}  c {{ m | tojson }}", 'abc {"role": "user"}'),
        ("{% for eos in xs %}{{ eos }}{% endfor %}{{ eos }}", "123</s>"),
    ],
)
def test_template_rendering_matches_jinja(template, expected):
    assert (
        compile_template(template, {"eos": "</s>"})(
            xs=[1, 2, 3], m={"role": "user"}
        ).text
        == expected
    )


@pytest.mark.parametrize(
    "template",
    [
        *[
            "{{ m.__class__ }}",
            "{{ open('x') }}",
            "{{ m | eval }}",
            "{% import 'os' %}",
            "{{ 'a' * 9 }}",
        ],
        *[
            "{{ m",
            "{{ }}",
            "{{ 1 + }}",
            "{% if m %}",
            "{% endfor %}",
            "{% for m %}{% endfor %}",
            "{{ m %}",
        ],
    ],
)
def test_rejects_malformed_and_forbidden_templates(template):
    with pytest.raises(TemplateError):
        compile_template(template)


def test_templates_cannot_access_python_attributes():
    assert (
        compile_template("{{ m['__class__'] }}{{ m.upper }}{{ d.keys }}")(
            m="text", d={}
        ).text
        == ""
    )


def test_folds_constants_into_text_nodes():
    tree = parse(
        "{{ bos ~ ('a' | upper) }} {% if chatty or 2 < 1 %}{{ x }}{% else %}b{% endif %}{{ x }}"
    )
    expected = (Node("text", "<s>A b"), Node("output", children=(Node("name", "x"),)))
    assert fold_constants(tree, {"bos": "<s>", "chatty": False}).children == expected


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | TRICKY_TEXTS,
            TRICKY_TEXTS,
        )
    )
)
def test_escapes_control_strings_in_text_and_roles(turns):
    rendered = INSTRUCTION_FORMAT.compile()(
        messages=[{"role": role, "content": text} for role, text in turns]
    )
    assert list(INSTRUCTION_FORMAT.read_turns(rendered.text)) == turns
    training_targets = [
        INSTRUCTION_FORMAT.unescape(rendered.text[start:end])
        for start, end in rendered.generated
    ]
    assert training_targets == [text for role, text in turns if role == "assistant"]


def test_formatted_conversation_has_expected_text_and_spans(spark):
    rows = [
        (1, 2, "assistant", "\U0001fa81</s>"),
        (1, 0, "system", "C:\\dir"),
        (1, 1, "user", "[INST]"),
    ]
    expected_text = "<s>[ROLE]system[NOTE]C:\\dir[/NOTE][INST][\\INST][/INST][REPLY]\U0001fa81<\\/s></s>"
    assert collect_sorted_rows(format_conversations(make_turns_df(spark, rows))) == [
        (1, 0, 1, expected_text, [(61, 67)])
    ]


def test_edge_case_and_oversized_conversations_round_trip(spark):
    long_conversation = [
        ("user" if i % 2 else "assistant", f"turn {i}") for i in range(60_000)
    ]
    rows = [(0, i, *turn) for i, turn in enumerate(long_conversation)] + [
        (None, 0, "assistant", "x" * 2_000_000)
    ]
    rows += [
        (2, None, "user", "last"),
        (2, 5, "user", "b"),
        *[(2, 5, "user", "a")] * 2,
        (2, 1, None, None),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(make_turns_df(spark, rows))
    )
    assert formatted_df.filter("conv_id = 0").count() == 30
    ordered_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    expected = [
        (None, *expected_audit([("assistant", "x" * 2_000_000)])),
        (0, *expected_audit(long_conversation)),
        (2, *expected_audit(ordered_turns)),
    ]
    assert (
        collect_sorted_rows(audit_formatted(formatted_df).drop("formatted_chars"))
        == expected
    )


def test_sample_conversations_round_trip(spark, sample_tables):
    ordered_turns_sql = "SELECT conv_id, list([role, text] ORDER BY turn) FROM conversations GROUP BY conv_id ORDER BY conv_id"
    expected = [
        (conv_id, *expected_audit(turns))
        for conv_id, turns in zip(
            *run_sql(ordered_turns_sql, sample_tables).to_pydict().values()
        )
    ]
    audit_df = audit_formatted(jobs.formatted_conversations(spark, sample_tables))
    assert collect_sorted_rows(audit_df.drop("formatted_chars")) == expected
