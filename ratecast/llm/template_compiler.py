"""Compile a chat template by constant-folding its syntax tree and converting each node to a closure.

Templates are sandboxed to the allowlist of operations below. They can index lists and dictionaries and apply
those operations, but cannot access attributes, call other functions, or loop other than over their input.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from ratecast.llm.template_syntax import Node, TemplateError, parse


@dataclass
class Rendering:
    """Rendered text and the code point spans emitted by ``generation`` blocks."""

    variables: dict[str, object]
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.pieces)


Operations = Mapping[str, Callable[..., object]]
_Closure = Callable[[Rendering], object]


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    """Return an item from a dictionary, list or string, or ``None`` if it does not exist."""
    if isinstance(container, dict):
        return container.get(key)
    is_sequence_index = isinstance(container, (list, str)) and isinstance(key, int)
    return (
        container[key]
        if is_sequence_index and -len(container) <= key < len(container)
        else None
    )


_OPERATIONS: Operations = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda a, b: operator.index(a) % b,
    "~": lambda a, b: _to_text(a) + _to_text(b),
    "in": lambda a, b: a in b,
    "not in": lambda a, b: a not in b,
    "not": operator.not_,
    "[]": _get_item,
    "[:]": lambda values, start, end: values[start:end],
    "[,]": lambda *values: list(values),
    "|default": lambda value, fallback: fallback if value is None else value,
    "|join": lambda values, separator="": _to_text(separator).join(
        map(_to_text, values)
    ),
    "|length": len,
    "|lower": lambda value: _to_text(value).lower(),
    "|replace": lambda value, old, new: _to_text(value).replace(old, new),
    "|title": lambda value: _to_text(value).title(),
    "|tojson": lambda value: json.dumps(value, ensure_ascii=False),
    "|trim": lambda value: _to_text(value).strip(),
    "|upper": lambda value: _to_text(value).upper(),
}


def compile_template(
    source: str,
    constants: Mapping[str, object] | None = None,
    filters: Operations | None = None,
) -> Callable[..., Rendering]:
    """Compile a template into a render function that takes template variables as keyword arguments.

    ``constants`` are variables known at compile time; expressions that depend only on them are evaluated
    once. ``filters`` extends the built-in filters. Undefined variables evaluate to ``None``.
    """
    constants = dict(constants or {})
    operations = {
        **_OPERATIONS,
        **{f"|{name}": function for name, function in (filters or {}).items()},
    }
    evaluate = _compile_node(
        fold_constants(parse(source), constants, operations), operations
    )

    def render(**variables: object) -> Rendering:
        evaluate(rendering := Rendering(variables | constants))
        return rendering

    return render


def fold_constants(
    tree: Node, constants: Mapping[str, object], operations: Operations = _OPERATIONS
) -> Node:
    """Evaluate constant expressions, eliminate dead branches, and merge adjacent literal text."""
    assigned_names = _assigned_names(tree)

    def fold(node: Node) -> Node:
        children = tuple(map(fold, node.children))
        is_constant = [child.kind == "constant" for child in children]
        match node.kind:
            case "name" if node.value in constants and node.value not in assigned_names:
                return Node("constant", constants[node.value])
            case "apply" if node.value not in operations:
                raise TemplateError(f"Unknown filter {node.value}")
            case "apply" if all(is_constant):
                return Node(
                    "constant",
                    operations[node.value](*(child.value for child in children)),
                )
            case "and" | "or" if is_constant[0]:
                return children[bool(children[0].value) == (node.kind == "and")]
            case "if" if is_constant[0]:
                return children[1 if children[0].value else 2]
            case "output" if is_constant[0]:
                return Node("text", _to_text(children[0].value))
            case "body":
                return Node("body", children=_merge_text(children))
        return node._replace(children=children)

    return fold(tree)


def _assigned_names(node: Node) -> set[object]:
    names = {node.value, "loop"} if node.kind in ("for", "set") else set()
    return names.union(*map(_assigned_names, node.children))


def _merge_text(statements: tuple[Node, ...]) -> tuple[Node, ...]:
    merged: list[Node] = []
    for node in (
        child
        for statement in statements
        for child in (statement.children if statement.kind == "body" else [statement])
    ):
        if node.kind == "text" and merged and merged[-1].kind == "text":
            merged[-1] = Node("text", merged[-1].value + node.value)
        elif node != Node("text", ""):
            merged.append(node)
    return tuple(merged)


def _compile_node(node: Node, operations: Operations) -> _Closure:
    value = node.value
    compiled_children = [_compile_node(child, operations) for child in node.children]
    match node.kind, compiled_children:
        case "constant", []:
            return lambda state: value
        case "name", []:
            return lambda state: state.variables.get(value)
        case "apply", _:
            function = operations[value]
            return lambda state: function(
                *[operand(state) for operand in compiled_children]
            )
        case "and", [left, right]:
            return lambda state: left(state) and right(state)
        case "or", [left, right]:
            return lambda state: left(state) or right(state)
        case "if", [condition, then_branch, else_branch]:
            return lambda state: (
                then_branch(state) if condition(state) else else_branch(state)
            )
        case "text", []:
            return lambda state: _write(state, value)
        case "output", [expression]:
            return lambda state: _write(state, _to_text(expression(state)))
        case "set", [expression]:
            return lambda state: state.variables.update({value: expression(state)})
        case "for", [items, body]:
            return lambda state: _run_loop(state, value, items(state) or [], body)
        case "generation", [body]:
            return lambda state: _mark_generated(state, body)
    return lambda state: [statement(state) for statement in compiled_children]


def _write(state: Rendering, text: str) -> None:
    state.pieces.append(text)
    state.length += len(text)


def _run_loop(state: Rendering, name: str, items: list, body: _Closure) -> None:
    """Run the loop body for each item. As in Jinja, assignments are scoped to a single iteration."""
    outer_scope, length = state.variables, len(items)
    for index, item in enumerate(items):
        loop = {
            "index0": index,
            "index": index + 1,
            "first": not index,
            "last": index == length - 1,
            "length": length,
        }
        state.variables = {**outer_scope, name: item, "loop": loop}
        body(state)
    state.variables = outer_scope


def _mark_generated(state: Rendering, body: _Closure) -> None:
    start = state.length
    n_existing_spans = len(state.generated)
    body(state)
    state.generated[n_existing_spans:] = [(start, state.length)]
