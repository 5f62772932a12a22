"""A small sandboxed template language for chats, compiled to Python closures.

    {% for message in messages %}...{% endfor %}
    {% if message.role == "user" and not loop.first %}...{% else %}...{% endif %}
    {{ message.text | escape }}
    {% generation %}...{% endgeneration %}

Expressions know strings, names, fields, ``==``, ``!=``, ``+``, ``not``,
``and``, ``or``, parentheses and the filters they are compiled with. They reach
nothing but the values passed in. Text inside ``generation`` is what a model
learns to produce. The compiler parses the source into a syntax tree, folds
what is constant and turns each node into a closure.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any

_TAG = re.compile(r"\{%\s*(.*?)\s*%\}|\{\{\s*(.*?)\s*\}\}", re.DOTALL)
_WORD = re.compile(r"\s*(?:(\"[^\"]*\"|'[^']*')|([A-Za-z_]\w*)|(==|!=|[+|.()]))")

#: Takes the names in scope, and whether the text is generated, and appends (text, generated) pairs.
Render = Callable[[dict, bool, list], None]


class TemplateError(ValueError):
    """The template's source is malformed or uses something that is not allowed."""


class _Expression:
    """Parses one expression to ("const", value) or ("code", function of the names in scope)."""

    def __init__(self, source: str, filters: dict[str, Callable[[str], str]]):
        self.words, self.filters, at = [], filters, 0
        while at < len(source.rstrip()):
            found = _WORD.match(source, at)
            if not found:
                raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
            self.words.append(found)
            at = found.end()
        self.words.reverse()

    def parse(self):
        tree = self.either()
        if self.words:
            raise TemplateError(f"unexpected {self.words[-1][0].strip()!r}")
        return tree

    def take(self, *texts: str) -> str | None:
        if self.words and self.words[-1][1] is None and self.words[-1][0].strip() in texts:
            return self.words.pop()[0].strip()
        return None

    def joined(self, part: Callable, *operators: str):
        tree = part()
        while operator := self.take(*operators):
            tree = _apply(_OPERATORS[operator], tree, part())
        return tree

    def either(self):
        return self.joined(self.both, "or")

    def both(self):
        return self.joined(self.negated, "and")

    def negated(self):
        return _apply(lambda x: not x, self.negated()) if self.take("not") else self.joined(self.sum, "==", "!=")

    def sum(self):
        return self.joined(self.filtered, "+")

    def filtered(self):
        tree = self.atom()
        while self.take("|"):
            name = self.words.pop()[2] if self.words else None
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            tree = _apply(self.filters[name], tree)
        return tree

    def atom(self):
        if self.take("("):
            tree = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
            return tree
        word = self.words.pop() if self.words else None
        if word is None or word[3]:
            raise TemplateError("an expression ends too early")
        if word[1]:
            return "const", word[1][1:-1]
        path = [word[2]]
        while self.take("."):
            path.append(self.words.pop()[2] if self.words else None)
        if None in path or any(p.startswith("_") for p in path):
            raise TemplateError(f"not a field: {path}")

        def look_up(scope: dict) -> Any:
            for name in path:
                scope = scope[name]
            return scope

        return "code", look_up


_OPERATORS = {
    "or": lambda a, b: a or b,
    "and": lambda a, b: a and b,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: a + b,
}


def _apply(function: Callable, *parts):
    """A function of subtrees; folded when all of them are constant."""
    if all(kind == "const" for kind, _ in parts):
        return "const", function(*(value for _, value in parts))
    values = [(lambda scope, value=value: value) if kind == "const" else value for kind, value in parts]
    return "code", lambda scope: function(*(value(scope) for value in values))


def _parse(source: str, filters: dict) -> list[tuple]:
    """The syntax tree: ("text", expression), ("if", condition, yes, no), ("for", name, items, body), ("generation", body)."""
    stack: list[tuple[tuple, list]] = [(("top",), [])]
    at = 0
    for tag in _TAG.finditer(source):
        nodes = stack[-1][1]
        if tag.start() > at:
            nodes.append(("text", ("const", source[at : tag.start()])))
        at = tag.end()
        if tag[2] is not None:
            nodes.append(("text", _Expression(tag[2], filters).parse()))
            continue
        word, _, rest = tag[1].partition(" ")
        head = stack[-1][0]
        if word == "if":
            stack.append((("if", _Expression(rest, filters).parse()), []))
        elif word == "for" and (loop := re.fullmatch(r"([A-Za-z]\w*)\s+in\s+(.+)", rest)):
            stack.append((("for", loop[1], _Expression(loop[2], filters).parse()), []))
        elif word == "generation":
            stack.append((("generation",), []))
        elif word == "else" and head[0] == "if":
            stack[-1] = (("else", head[1], nodes), [])
        elif word in ("endif", "endfor", "endgeneration") and (word == "end" + head[0] or (word == "endif" and head[0] == "else")):
            stack.pop()
            if head[0] == "if":
                head = ("if", head[1], nodes, [])
            elif head[0] == "else":
                head = ("if", head[1], head[2], nodes)
            else:
                head = (*head, nodes)
            stack[-1][1].append(head)
        else:
            raise TemplateError(f"unexpected tag {tag[1]!r}")
    if len(stack) > 1:
        raise TemplateError(f"{stack[-1][0][0]} is not closed")
    if at < len(source):
        stack[0][1].append(("text", ("const", source[at:])))
    return stack[0][1]


def _fold(nodes: list[tuple]) -> list[tuple]:
    """Drop branches that are never taken and merge neighbouring constant texts."""
    folded: list[tuple] = []
    for node in nodes:
        if node[0] == "if" and node[1][0] == "const":
            more = _fold(node[2] if node[1][1] else node[3])
        elif node[0] == "if":
            more = [("if", node[1], _fold(node[2]), _fold(node[3]))]
        elif node[0] in ("for", "generation"):
            more = [(*node[:-1], _fold(node[-1]))]
        else:
            more = [node]
        for own in more:
            if folded and own[0] == folded[-1][0] == "text" and own[1][0] == folded[-1][1][0] == "const":
                folded[-1] = ("text", ("const", folded[-1][1][1] + own[1][1]))
            else:
                folded.append(own)
    return folded


def _generate(nodes: list[tuple]) -> Render:
    parts = [_closure(node) for node in nodes]

    def render(scope: dict, generated: bool, out: list) -> None:
        for part in parts:
            part(scope, generated, out)

    return render


def _closure(node: tuple) -> Render:
    if node[0] == "text":
        kind, value = node[1]
        if kind == "const":
            return lambda scope, generated, out: out.append((value, generated))
        return lambda scope, generated, out: out.append((value(scope), generated))
    if node[0] == "generation":
        body = _generate(node[1])
        return lambda scope, generated, out: body(scope, True, out)
    if node[0] == "if":
        test, yes, no = node[1][1], _generate(node[2]), _generate(node[3])
        return lambda scope, generated, out: (yes if test(scope) else no)(scope, generated, out)
    name, (_, items), body = node[1], node[2], _generate(node[3])

    def loop(scope: dict, generated: bool, out: list) -> None:
        values = items(scope)
        for k, value in enumerate(values):
            body(scope | {name: value, "loop": {"first": k == 0, "last": k == len(values) - 1}}, generated, out)

    return loop


def compile_template(source: str, filters: dict[str, Callable[[str], str]] | None = None) -> Callable[..., tuple[str, list[list[int]]]]:
    """A function of the template's variables that returns the text and its generated spans (code points)."""
    body = _generate(_fold(_parse(source, filters or {})))

    def render(**scope: Any) -> tuple[str, list[list[int]]]:
        out: list[tuple[str, bool]] = []
        body(scope, False, out)
        spans, at = [], 0
        for text, generated in out:
            if generated and text:
                spans.append([at, at + len(text)])
            at += len(text)
        return "".join(text for text, _ in out), spans

    return render
