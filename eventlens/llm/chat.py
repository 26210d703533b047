"""Format conversations with a chat template, and tell which characters a model should learn to write.

Templates are written in a small sandboxed language: ``{{ value }}`` prints, ``{% if %}``, ``{% elif %}``,
``{% else %}``, ``{% endif %}`` and ``{% for x in xs %}``, ``{% endfor %}`` steer, and what stands between
``{% generation %}`` and ``{% endgeneration %}`` is marked as written by the model. Values are names, strings, fields
(``turn.role``), ``==``, ``!=``, ``and``, ``or``, ``not``, ``+`` and the filters ``trim`` and ``escape``; there are no calls
and no access to Python objects. A template is parsed into a syntax tree, its constant parts are folded, and the
rest becomes Python closures.

A conversation's turns are read in order and formatted one after the other, so a task holds one turn and one part
of the output, however long the conversation.

Defined results: a null text or role is read as empty; turns with equal numbers are ordered by role and text, and
rows that are repeated stay repeated; rows without a conversation form one; an empty table gives an empty result.
Further columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import ship_package

#: Marks each turn with its role; assistants' texts are what the model writes.
TEMPLATE = (
    "{% for turn in turns %}<|{{ turn.role | escape }}|>\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|end|>\n{% endfor %}"
)
#: What the template prints around a turn, to read it back.
TURN = re.compile(r"<\|([^<>]*)\|>\n([^<>]*)<\|end\|>\n")
#: Characters that control strings begin or end with, and what stands for them in texts.
ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "[": "&lsqb;"}
#: Characters of output after which a conversation goes on in a new part.
PART_CHARS = 1_000_000

SIGNS = re.compile(r"\s*(?:(?P<string>'[^']*'|\"[^\"]*\")|(?P<name>\w+)|(?P<sign>==|!=|[.|+()]))")
Piece = tuple[str, bool]


def escape(text: str) -> str:
    for sign, name in ESCAPES.items():
        text = text.replace(sign, name)
    return text


def unescape(text: str) -> str:
    for sign, name in reversed(ESCAPES.items()):
        text = text.replace(name, sign)
    return text


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip}
OPERATIONS: dict[str, Callable] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: a + b,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b, "not": lambda a: not a,
    "field": lambda a, key: a[key], **FILTERS,
}


class Expression:
    """Parses one expression into ("value", v), ("name", n) or (operation, operand, ...)."""

    def __init__(self, source: str):
        self.signs, at = [], 0
        source = source.strip()
        while at < len(source):
            found = SIGNS.match(source, at)
            if not found:
                raise ValueError(f"unexpected {source[at:]!r} in a template")
            self.signs.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self.tree = self.binary("or", lambda: self.binary("and", self.negation))
        if self.signs:
            raise ValueError(f"unexpected {self.signs[0][1]!r} in a template")

    def take(self, *wanted: str) -> str | None:
        if self.signs and self.signs[0][0] != "string" and self.signs[0][1] in wanted:
            return self.signs.pop(0)[1]
        return None

    def binary(self, sign: str, part: Callable) -> tuple:
        tree = part()
        while self.take(sign):
            tree = (sign, tree, part())
        return tree

    def negation(self) -> tuple:
        return ("not", self.negation()) if self.take("not") else self.comparison()

    def comparison(self) -> tuple:
        left = self.binary("+", self.filtered)
        sign = self.take("==", "!=")
        return (sign, left, self.binary("+", self.filtered)) if sign else left

    def filtered(self) -> tuple:
        tree = self.simple()
        while sign := self.take(".", "|"):
            kind, name = self.signs.pop(0) if self.signs else ("", "")
            if kind != "name" or sign == "|" and name not in FILTERS:
                raise ValueError(f"unknown field or filter {name!r} in a template")
            tree = ("field", tree, ("value", name)) if sign == "." else (name, tree)
        return tree

    def simple(self) -> tuple:
        if self.take("("):
            tree = self.binary("or", lambda: self.binary("and", self.negation))
            if not self.take(")"):
                raise ValueError("a bracket isn't closed in a template")
            return tree
        kind, text = self.signs.pop(0) if self.signs else ("", "")
        if kind == "string":
            return ("value", text[1:-1])
        if kind != "name":
            raise ValueError(f"unexpected {text!r} in a template")
        return ("name", text)


def parse(source: str) -> list[tuple]:
    """The syntax tree: ("print", expression), ("if", [(condition, body), ...]), ("for", name, expression, body), ("generation", body)."""
    parts = re.split(r"({%.*?%}|{{.*?}})", source, flags=re.DOTALL)

    def body(*ends: str) -> tuple[list[tuple], str]:
        nodes = []
        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                nodes.append(("print", Expression(part[2:-2]).tree))
            elif not part.startswith("{%"):
                nodes.append(("print", ("value", part)))
            else:
                word, _, rest = part[2:-2].strip().partition(" ")
                if word in ends:
                    return nodes, f"{word} {rest}"
                nodes.append(statement(word, rest))
        if ends:
            raise ValueError(f"a template lacks {ends[-1]}")
        return nodes, ""

    def statement(word: str, rest: str) -> tuple:
        if word == "generation":
            return ("generation", body("endgeneration")[0])
        if word == "for" and " in " in rest:
            name, _, of = rest.partition(" in ")
            return ("for", name.strip(), Expression(of).tree, body("endfor")[0])
        if word != "if":
            raise ValueError(f"unknown statement {word!r} in a template")
        branches, condition = [], Expression(rest).tree
        while True:
            inner, end = body("elif", "else", "endif")
            branches.append((condition, inner))
            if end.startswith("endif"):
                return ("if", branches)
            condition = Expression(end[5:]).tree if end.startswith("elif") else ("value", True)

    return body()[0]


def fold(tree: tuple) -> tuple:
    """Work out an expression's constant parts."""
    if tree[0] in ("value", "name"):
        return tree
    operands = [fold(part) for part in tree[1:]]
    if all(part[0] == "value" for part in operands):
        return ("value", OPERATIONS[tree[0]](*(part[1] for part in operands)))
    return (tree[0], *operands)


def fold_body(nodes: list[tuple]) -> list[tuple]:
    """Fold expressions, drop branches that can't be taken, and join neighbouring constant texts."""
    out: list[tuple] = []
    for node in nodes:
        if node[0] == "print":
            new = [("print", fold(node[1]))]
        elif node[0] == "if":
            branches = []
            for condition, inner in node[1]:
                condition = fold(condition)
                if condition[0] != "value" or condition[1]:
                    branches.append((condition, fold_body(inner)))
                if condition[0] == "value" and condition[1]:
                    break
            new = branches[0][1] if branches and branches[0][0][0] == "value" else [("if", branches)] if branches else []
        elif node[0] == "for":
            new = [("for", node[1], fold(node[2]), fold_body(node[3]))]
        else:
            new = [("generation", fold_body(node[1]))]
        for item in new:
            if item == ("print", ("value", "")):
                continue
            if out and item[0] == out[-1][0] == "print" and item[1][0] == out[-1][1][0] == "value":
                out[-1] = ("print", ("value", out[-1][1][1] + item[1][1]))
            else:
                out.append(item)
    return out


def value_of(tree: tuple) -> Callable[[dict], object]:
    if tree[0] == "value":
        return lambda scope: tree[1]
    if tree[0] == "name":
        return lambda scope: scope[tree[1]]
    operation, parts = OPERATIONS[tree[0]], [value_of(part) for part in tree[1:]]
    if len(parts) == 1:
        return lambda scope: operation(parts[0](scope))
    return lambda scope: operation(parts[0](scope), parts[1](scope))


def body_of(nodes: list[tuple]) -> Callable[[dict, bool], Iterator[Piece]]:
    steps = [step_of(node) for node in nodes]

    def run(scope: dict, generated: bool) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope, generated)

    return run


def step_of(node: tuple) -> Callable[[dict, bool], Iterable[Piece]]:
    if node[0] == "print":
        value = value_of(node[1])
        return lambda scope, generated: ((str(value(scope)), generated),)
    if node[0] == "generation":
        inner = body_of(node[1])
        return lambda scope, generated: inner(scope, True)
    if node[0] == "if":
        branches = [(value_of(condition), body_of(inner)) for condition, inner in node[1]]
        return lambda scope, generated: next((inner(scope, generated) for condition, inner in branches if condition(scope)), ())
    name, values, inner = node[1], value_of(node[2]), body_of(node[3])
    return lambda scope, generated: (piece for value in values(scope) for piece in inner({**scope, name: value}, generated))


@lru_cache(maxsize=16)
def compile_template(source: str) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """A function that formats turns, in pieces of text with whether the model writes them."""
    run = body_of(fold_body(parse(source)))
    return lambda turns: run({"turns": turns}, False)


def cut_between_turns(render: Callable, turns: Iterable[dict]) -> Iterator[tuple[str, list[int], list[int]]]:
    """Format turns into parts: the text, and where what the model writes begins and ends."""
    over = []

    def watched() -> Iterator[dict]:
        for turn in turns:
            yield turn
            over.append(turn)  # the template asks for the next turn, so this one is printed

    pieces, begins, ends, size = [], [], [], 0
    for text, generated in render(watched()):
        if over and size >= PART_CHARS:
            yield "".join(pieces), begins, ends
            pieces, begins, ends, size = [], [], [], 0
        over.clear()
        if generated:
            begins.append(size)
            ends.append(size + len(text))
        pieces.append(text)
        size += len(text)
    yield "".join(pieces), begins, ends


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Returns parts in order, one for most conversations: the text, and where the stretches that the model writes
    begin and end in it. Parts end between turns.
    """
    ship_package(turns.sparkSession)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render, waiting, size = compile_template(template), [], 0
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, turns_of_one in groupby(rows, key=itemgetter("conv_id")):
            for number, part in enumerate(cut_between_turns(render, turns_of_one)):
                waiting.append((conv_id, number, *part))
                size += len(part[0])
                if size >= PART_CHARS:
                    yield _batch(waiting, names)
                    waiting, size = [], 0
        if waiting:
            yield _batch(waiting, names)

    text = {c: F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")}
    ordered = turns.select("conv_id", "turn", *text.values()).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "part", "formatted", "begins", "ends"]
    return ordered.mapInArrow(parts, f"conv_id {id_type}, part long, formatted string, begins array<long>, ends array<long>")


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [None, pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
    return pa.RecordBatch.from_arrays([columns[0].cast(pa.int64()) if pa.types.is_null(columns[0].type) else columns[0], *columns[1:]], names)


def read_back(formatted: DataFrame) -> DataFrame:
    """Recover the turns from formatted conversations and digest them, and what the model is to write."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None

        def result() -> pa.RecordBatch:
            conv_id, turns, told, written, loss, size = state
            values = [conv_id, turns, told.hexdigest(), written, loss.hexdigest(), size]
            return pa.RecordBatch.from_pylist([dict(zip(names, values))], schema=pa.schema(list(zip(names, types))))

        for batch in batches:
            types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            for row in batch.to_pylist():
                if row["part"] == 0:
                    if state:
                        yield result()
                    state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = row["formatted"]
                for role, said in TURN.findall(text):
                    state[1] += 1
                    state[2].update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                for begin, end in zip(row["begins"], row["ends"]):
                    written = unescape(text[begin:end])
                    state[3] += len(written)
                    state[4].update(written.encode())
                state[5] += len(text)
        if state:
            yield result()

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    id_type = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(digests, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
