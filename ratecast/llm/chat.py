"""Render conversations as training text with a loss mask, using a compiled chat template."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratecast.functions.expressions import named
from ratecast.llm.frames import make_arrow_udf, valid_utf8_text
from ratecast.llm.template_compiler import Rendering, compile_template
from ratecast.operators.ranking import with_row_position
from ratecast.session import map_batches

_RENDERED_SCHEMA = "text string, loss_spans array<struct<start: bigint, end: bigint>>"
_AUDIT_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint
"""


@dataclass(frozen=True)
class ChatFormat:
    """A chat template for ``messages``, each with a ``role`` and ``content``. See ``template_syntax``.

    The ``escape`` filter escapes ``control_strings`` so that message text cannot inject turn markers.
    ``turn_pattern`` parses one rendered turn, capturing the escaped values in its ``role`` and ``content``
    groups. If ``role`` is not captured, the name of the other matched group is used as the role.
    """

    template: str
    control_strings: tuple[str, ...]
    turn_pattern: str
    constants: Mapping[str, object] = field(default_factory=dict)

    def compile(self) -> Callable[..., Rendering]:
        return compile_template(self.template, self.constants, {"escape": self.escape})

    def escape(self, text: str) -> str:
        """Insert a backslash after the first character of each control string, even if it is already escaped."""
        return self._control.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._control.sub(lambda match: match[0].removesuffix("\\"), text)

    def read_turns(self, text: str) -> Iterator[tuple[str, str]]:
        """Parse a rendered conversation, yielding the role and unescaped text of each turn."""
        for turn in re.finditer(self.turn_pattern, text, re.DOTALL):
            groups = {
                name: value
                for name, value in turn.groupdict().items()
                if value is not None
            }
            content = groups.pop("content")
            yield (
                self.unescape(groups["role"])
                if "role" in groups
                else next(iter(groups))
            ), self.unescape(content)

    @cached_property
    def _control(self) -> re.Pattern:
        patterns = (
            rf"{re.escape(control[0])}\\*(?={re.escape(control[1:])})"
            for control in self.control_strings
        )
        return re.compile("|".join(patterns) or "(?!)")


INSTRUCTION_FORMAT = ChatFormat(
    template="""
        {{- bos_token -}}
        {%- for message in messages -%}
            {%- set content = message.content | escape -%}
            {%- if message.role == 'user' -%}
                [INST]{{ content }}[/INST]
            {%- elif message.role == 'assistant' -%}
                [REPLY]{% generation %}{{ content }}{% endgeneration %}{{ eos_token }}
            {%- else -%}
                [ROLE]{{ message.role | escape }}[NOTE]{{ content }}[/NOTE]
            {%- endif -%}
        {%- endfor -%}
        {%- if add_generation_prompt %}[REPLY]{% endif -%}
    """,
    control_strings=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[NOTE]",
        "[/NOTE]",
    ),
    turn_pattern=(
        r"(?:(?P<user>\[INST\])|(?P<assistant>\[REPLY\])|\[ROLE\](?P<role>.*?)\[NOTE\])"
        r"(?P<content>.*?)(?:\[/INST\]|</s>|\[/NOTE\])"
    ),
    constants={"bos_token": "<s>", "eos_token": "</s>", "add_generation_prompt": False},
)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCTION_FORMAT,
    *,
    turns_per_part: int = 2048,
) -> DataFrame:
    """Render conversations from ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Returns ``conv_id``, ``part``, ``n_parts``, ``text`` and ``loss_spans`` (code point offsets).
    Conversations with more than ``turns_per_part`` turns are split into consecutive, zero-indexed parts.
    Each part is rendered as a separate sequence, so no task has to hold the whole conversation in memory.

    Turns are sorted by ``turn`` (ascending, nulls last), then by role and text. Duplicate rows are kept.
    Null roles and texts are treated as empty, and all rows with a null ``conv_id`` form one conversation.
    """
    render = chat_format.compile()
    result_type = pa.struct(to_arrow_schema(StructType.fromDDL(_RENDERED_SCHEMA)))

    def render_batch(conversations: pa.Array) -> pa.Array:
        renderings = (render(messages=messages.as_py()) for messages in conversations)
        return pa.array(
            [(rendering.text, rendering.generated) for rendering in renderings],
            result_type,
        )

    keys = named(has_id="conv_id IS NOT NULL", id="coalesce(bigint(conv_id), 0)")
    keyed_turns = turns.select(
        *keys,
        "turn",
        valid_utf8_text("role").alias("role"),
        valid_utf8_text().alias("content"),
    )
    sorted_messages = "sort_array(collect_list(struct(row_position, struct(role, content) AS message))).message"
    parts = (
        with_row_position(keyed_turns, ["has_id", "id"], ["turn", "role", "content"])
        .groupBy(
            "has_id",
            "id",
            *named(
                part=f"row_position div {turns_per_part}",
                n_parts=f"(n_rows - 1) div {turns_per_part} + 1",
            ),
        )
        .agg(*named(messages=sorted_messages))
    )
    rendered = parts.withColumn(
        "rendered", make_arrow_udf(render_batch, _RENDERED_SCHEMA)("messages")
    )
    return rendered.selectExpr(
        "if(has_id, id, NULL) AS conv_id", "part", "n_parts", "rendered.*"
    )


def audit_formatted(
    formatted: DataFrame, chat_format: ChatFormat = INSTRUCTION_FORMAT
) -> DataFrame:
    """Parse the output of ``format_conversations`` into counts and checksums for round-trip validation.

    For each conversation, returns the turn count, a digest of the newline-terminated roles and texts,
    the length and digest of the unescaped loss span text, and the total length. Lengths are in code points.
    """
    schema = to_arrow_schema(StructType.fromDDL(_AUDIT_SCHEMA))

    def audit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        audit_rows = (
            (key, *_digest(parts, chat_format))
            for key, parts in groupby(rows, itemgetter("conv_id"))
        )
        for chunk in batched(audit_rows, 10_000):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    # Digests are order-dependent, so all parts of a conversation must stream through one task in order.
    multipart = (
        formatted.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_batches(formatted.where("n_parts = 1"), audit, _AUDIT_SCHEMA).union(
        map_batches(multipart, audit, _AUDIT_SCHEMA)
    )


def _digest(
    parts: Iterable[dict], chat_format: ChatFormat
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in chat_format.read_turns(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = chat_format.unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
