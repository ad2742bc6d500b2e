"""Parser for chat templates, which use a small subset of Jinja.

Statements are ``{{ value }}``, ``{% if %}`` with ``elif`` and ``else``, ``{% for name in values %}``,
``{% set name = value %}`` and ``{% generation %}``, which marks the text that a model is trained to generate.
``{# ... #}`` is a comment, and a ``-`` inside a delimiter trims adjacent whitespace.

Expressions support literals, lists, names, ``a.b``, ``a[b]``, ``a[b:c]``, ``a | filter(arguments)``,
arithmetic, ``~`` for concatenation, comparisons, ``in``, ``and``, ``or``, ``not`` and ``a if b else c``.
"""

from __future__ import annotations

import ast
import re
from typing import NamedTuple

_STRING = r"""(?:"(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*')"""
_TOKEN = re.compile(rf"{_STRING}|not in\b|\w+|[=!<>]=|\S", re.DOTALL)
_TAG = re.compile(
    r"\{(?:(?P<comment>#)|(?P<output>\{)|%)(?P<trim_before>-?)"
    rf"""(?P<inside>(?(comment).*?|(?:{_STRING}|[^'"])*?))"""
    r"(?P<trim_after>-?)(?(comment)#|(?(output)\}|%))\}",
    re.DOTALL,
)
_KEYWORD_VALUES = {"true": True, "false": False, "none": None}

# Binary operators, from lowest to highest precedence. ``not`` ranks just below comparisons.
_PRECEDENCE = (
    ["or"],
    ["and"],
    ["==", "!=", "<", "<=", ">", ">=", "in", "not in"],
    ["+", "-"],
    ["~"],
    ["%"],
)
_COMPARISON_LEVEL = 2


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature that the sandbox does not allow."""


class Node(NamedTuple):
    """A syntax tree node. ``value`` holds its constant, name or operator, depending on ``kind``."""

    kind: str
    value: object = None
    children: tuple[Node, ...] = ()


def parse(source: str) -> Node:
    """Parse a template into a syntax tree."""
    body, end_tag = _parse_body(_split_template(source)[::-1])
    if end_tag:
        raise TemplateError(f"Unexpected {{% {end_tag.take()} %}}")
    return body


def _split_template(source: str) -> list[str | _Tag]:
    fragments: list[str | _Tag] = []
    position, trim_next = 0, False
    for tag in [*_TAG.finditer(source), None]:
        text = source[position : tag and tag.start()]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in {text!r}")
        text = text.lstrip() if trim_next else text
        fragments.append(text.rstrip() if tag and tag["trim_before"] else text)
        if tag:
            position = tag.end()
            trim_next = bool(tag["trim_after"])
            fragments += (
                []
                if tag["comment"]
                else [_Tag(tag["inside"], is_output=bool(tag["output"]))]
            )
    return fragments


def _parse_body(stack: list[str | _Tag]) -> tuple[Node, _Tag | None]:
    """Parse statements from the stack until a tag ends the block. Return the body and that tag, if any."""
    statements = []
    while stack:
        fragment = stack.pop()
        if isinstance(fragment, str):
            statements.append(Node("output", children=(Node("constant", fragment),)))
        elif fragment.is_output:
            statements.append(Node("output", children=(fragment.last_expression(),)))
        elif keyword := fragment.accept("if", "for", "set", "generation"):
            statements.append(_parse_statement(keyword, fragment, stack))
        else:
            return Node("body", children=tuple(statements)), fragment
    return Node("body", children=tuple(statements)), None


def _parse_statement(keyword: str, tag: _Tag, stack: list[str | _Tag]) -> Node:
    def parse_until(*end_keywords: str) -> tuple[Node, str, _Tag]:
        body, end_tag = _parse_body(stack)
        if not (end_keyword := end_tag and end_tag.accept(*end_keywords)):
            raise TemplateError(
                f"{{% {keyword} %}} lacks its {{% {end_keywords[-1]} %}}"
            )
        if end_keyword != "elif":
            end_tag.expect_end()
        return body, end_keyword, end_tag

    if keyword == "generation":
        tag.expect_end()
        return Node("generation", children=(parse_until("endgeneration")[0],))
    if keyword == "if":
        condition = tag.last_expression()
        body, end_keyword, end_tag = parse_until("elif", "else", "endif")
        if end_keyword == "elif":
            return Node(
                "if", children=(condition, body, _parse_statement("if", end_tag, stack))
            )
        return Node(
            "if",
            children=(
                condition,
                body,
                parse_until("endif")[0] if end_keyword == "else" else Node("body"),
            ),
        )
    name = tag.name()
    tag.expect("in" if keyword == "for" else "=")
    value = tag.last_expression()
    return (
        Node("for", name, (value, parse_until("endfor")[0]))
        if keyword == "for"
        else Node("set", name, (value,))
    )


class _Tag:
    """A token stream and recursive-descent expression parser for a single template tag."""

    def __init__(self, source: str, is_output: bool):
        self.is_output = is_output
        self._source = source.strip()
        self._tokens = _TOKEN.findall(source)[::-1]

    def take(self) -> str:
        if not self._tokens:
            raise TemplateError(f"{self._source!r} ends too early")
        return self._tokens.pop()

    def accept(self, *choices: str) -> str | None:
        return self.take() if self._next_is(*choices) else None

    def expect(self, token: str) -> None:
        if self.take() != token:
            raise TemplateError(f"Expected {token!r} in {self._source!r}")

    def expect_end(self) -> None:
        if self._tokens:
            raise TemplateError(f"Unexpected {self.take()!r} in {self._source!r}")

    def name(self) -> str:
        if not (token := self.take()).isidentifier() or token.startswith("_"):
            raise TemplateError(
                f"{token!r} is not a permitted name in {self._source!r}"
            )
        return token

    def last_expression(self) -> Node:
        expression = self._expression()
        self.expect_end()
        return expression

    def _next_is(self, *choices: str) -> bool:
        return bool(self._tokens) and self._tokens[-1] in choices

    def _expression(self) -> Node:
        value = self._operation(0)
        if not self.accept("if"):
            return value
        condition = self._operation(0)
        return Node(
            "if",
            children=(
                condition,
                value,
                self._expression() if self.accept("else") else Node("constant"),
            ),
        )

    def _operation(self, level: int) -> Node:
        if level == len(_PRECEDENCE):
            return self._postfix()
        if level == _COMPARISON_LEVEL and self.accept("not"):
            return Node("apply", "not", (self._operation(level),))
        left = self._operation(level + 1)
        while operator := self.accept(*_PRECEDENCE[level]):
            kind = operator if operator in ("and", "or") else "apply"
            left = Node(kind, operator, (left, self._operation(level + 1)))
        return left

    def _postfix(self) -> Node:
        value = self._atom()
        while operator := self.accept(".", "[", "|"):
            if operator == ".":
                value = Node("apply", "[]", (value, Node("constant", self.name())))
            elif operator == "|":
                value = Node(
                    "apply",
                    f"|{self.name()}",
                    (value, *(self._list(")") if self.accept("(") else ())),
                )
            else:
                indices = (
                    [self._bound(), self._bound()]
                    if self._is_slice()
                    else [self._expression()]
                )
                value = Node(
                    "apply", "[:]" if len(indices) == 2 else "[]", (value, *indices)
                )
                self.expect("]")
        return value

    def _is_slice(self) -> bool:
        depth = 0
        for token in reversed(self._tokens):
            depth += (token == "[") - (token == "]")
            if depth < 0 or (token == ":" and not depth):
                return token == ":"
        return False

    def _bound(self) -> Node:
        bound = Node("constant") if self._next_is(":", "]") else self._expression()
        self.accept(":")
        return bound

    def _atom(self) -> Node:
        if self.accept("("):
            value = self._expression()
            self.expect(")")
            return value
        if self.accept("["):
            return Node("apply", "[,]", self._list("]"))
        if self.accept("-"):
            return Node("apply", "-", (Node("constant", 0), self._atom()))
        token = self.take()
        if token.isdecimal():
            return Node("constant", int(token))
        if token[0] in "'\"":
            return Node("constant", ast.literal_eval(token.replace("\n", "\\n")))
        if token.lower() in _KEYWORD_VALUES:
            return Node("constant", _KEYWORD_VALUES[token.lower()])
        self._tokens.append(token)
        return Node("name", self.name())

    def _list(self, end_token: str) -> tuple[Node, ...]:
        items = []
        while not self.accept(end_token):
            if items:
                self.expect(",")
            items.append(self._expression())
        return tuple(items)
