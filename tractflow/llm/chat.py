"""Chat formatting: a small template language, compiled to closures that render conversations and their loss mask.

A template has text, ``{{ expression }}``, ``{% for x in list %}``, ``{% if %}``, ``{% elif %}``, ``{% else %}`` and
``{% generation %}``, whose output is what a model learns to write. Expressions are names, strings, numbers, ``x.key``,
comparisons, ``and``, ``or``, ``not``, ``+`` and calls of the functions given. They reach nothing else: ``x.key`` looks a
key up in a mapping and never reads an object's attribute.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}

#: One turn as ``<|turn|>role<|says|>text<|end|>``; assistants' texts are learned.
TURNS = (
    "{% for m in messages %}<|turn|>{{ escape(m.role) }}<|says|>"
    "{% if m.role == 'assistant' %}{% generation %}{{ escape(m.text) }}{% endgeneration %}{% else %}{{ escape(m.text) }}{% endif %}"
    "<|end|>{% endfor %}"
)
_TURN = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more where there are some, so that no text holds a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class Constant:
    """A compiled expression whose value is known."""

    def __init__(self, value: object):
        self.value = value

    def __call__(self, names: dict) -> object:
        return self.value


class Text:
    """A compiled piece of constant text."""

    def __init__(self, text: str):
        self.text = text

    def __call__(self, names: dict, out: list) -> None:
        out.append(self.text)


def _generation(inner: Callable) -> Callable:
    def render(names: dict, out: list) -> None:
        out.append(True)
        inner(names, out)
        out.append(False)

    return render


def _applied(function: Callable, *parts: Callable) -> Callable:
    """A closure that applies a function to compiled parts, or its result if all are constant."""
    if all(isinstance(x, Constant) for x in parts):
        return Constant(function(*(x.value for x in parts)))
    if len(parts) == 1:
        return lambda names, part=parts[0]: function(part(names))
    return lambda names: function(*(part(names) for part in parts))


def compile_expression(source: str, functions: dict[str, Callable]) -> Callable[[dict], object]:
    def build(node: ast.expr) -> Callable:
        match node:
            case ast.Constant(value=str() | int() | float() | None):
                return Constant(node.value)
            case ast.Name():
                return lambda names, key=node.id: names[key]
            case ast.Attribute():
                return _applied(lambda value, key=node.attr: _item(value, key), build(node.value))
            case ast.Compare(ops=[sign]) if type(sign) in _COMPARE:
                return _applied(_COMPARE[type(sign)], build(node.left), build(node.comparators[0]))
            case ast.BinOp(op=ast.Add()):
                return _applied(operator.add, build(node.left), build(node.right))
            case ast.UnaryOp(op=ast.Not()):
                return _applied(operator.not_, build(node.operand))
            case ast.BoolOp():
                parts, stop = [build(x) for x in node.values], isinstance(node.op, ast.Or)
                return lambda names: next((x for part in parts if bool(x := part(names)) == stop), not stop)
            case ast.Call(func=ast.Name(id=name), keywords=[]) if name in functions:
                return _applied(functions[name], *map(build, node.args))
        raise ValueError(f"not allowed in a template: {ast.unparse(node)}")

    return build(ast.parse(source.strip(), mode="eval").body)


def _item(value: object, key: str) -> object:
    if not isinstance(value, dict):
        raise ValueError(f"{key} is looked up in something other than a mapping")
    return value[key]


class Template:
    """A compiled template. Calling it with named values gives the text and the spans to learn, in characters."""

    def __init__(self, source: str, functions: dict[str, Callable] | None = None):
        self.functions = functions if functions is not None else {"escape": escape}
        parts, last = [], 0
        for tag in _TAG.finditer(source):
            parts += [("text", source[last : tag.start()]), ("value", tag[1]) if tag[1] is not None else ("tag", tag[2].strip())]
            last = tag.end()
        self._parts = iter([*parts, ("text", source[last:])])
        self._render, end = self._block()
        if end:
            raise ValueError(f"{end} closes nothing")

    def _block(self, *ends: str) -> tuple[Callable, str]:
        """Compile parts up to one of the closing tags; neighbouring constants become one."""
        steps: list[Callable] = []

        def constant(text: str) -> None:
            if steps and isinstance(steps[-1], Text):
                text = steps.pop().text + text
            if text:
                steps.append(Text(text))

        for kind, source in self._parts:
            if kind == "text":
                constant(source)
            elif kind == "value":
                value = compile_expression(source, self.functions)
                if isinstance(value, Constant):
                    constant(str(value.value))
                else:
                    steps.append(lambda names, out, value=value: out.append(str(value(names))))
            elif source.split(maxsplit=1)[:1] and source.split()[0] in ends:
                return self._sequence(steps), source
            elif source.startswith("for "):
                steps.append(self._loop(source))
            elif source.startswith("if "):
                steps.append(self._choice(source[3:]))
            elif source == "generation":
                inner, _ = self._block("endgeneration")
                steps.append(_generation(inner))
            else:
                raise ValueError(f"unknown tag {source}")
        if ends:
            raise ValueError(f"{ends[-1]} is missing")
        return self._sequence(steps), ""

    @staticmethod
    def _sequence(steps: list[Callable]) -> Callable:
        def render(names: dict, out: list) -> None:
            for step in steps:
                step(names, out)

        return steps[0] if len(steps) == 1 else render

    def _loop(self, source: str) -> Callable:
        name, items = re.fullmatch(r"for (\w+) in (.+)", source, re.DOTALL).groups()
        values = compile_expression(items, self.functions)
        inner, _ = self._block("endfor")

        def render(names: dict, out: list) -> None:
            for value in values(names):
                inner({**names, name: value}, out)

        return render

    def _choice(self, source: str) -> Callable:
        test = compile_expression(source, self.functions)
        then, end = self._block("elif", "else", "endif")
        other = self._choice(end[5:]) if end.startswith("elif ") else self._block("endif")[0] if end == "else" else self._sequence([])
        if isinstance(test, Constant):
            return then if test.value else other
        return lambda names, out: (then if test(names) else other)(names, out)

    def __call__(self, **names: object) -> tuple[str, list[tuple[int, int]]]:
        out: list[str | bool] = []
        self._render(names, out)
        texts, spans, place, start = [], [], 0, 0
        for piece in out:
            if piece is True:
                start = place
            elif piece is False:
                spans.append((start, place))
            else:
                texts.append(piece)
                place += len(piece)
        return "".join(texts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a conversation that ``TURNS`` has formatted."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def formatted(conversations: DataFrame, template: str = TURNS) -> DataFrame:
    """(conv_id, formatted, loss) of each conversation: its text, and the spans to learn as (start, end) in characters.

    The template gets ``messages``, with ``role`` and ``text``, in the order of ``turn``; equal turns go by role and text. A
    null role or text is empty, repeated rows are repeated turns, and rows without a conv_id form one conversation.
    Partitions are sorted by conversation and read as a stream, so a task holds one conversation at a time.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = Template(template)
        turns = (row for batch in batches for row in batch.to_pylist())
        for conversation, messages in groupby(turns, key=lambda row: row["conv_id"]):
            text, spans = render(messages=list(messages))
            loss = pa.array([[{"start": a, "end": b} for a, b in spans]], span_type)
            yield pa.record_batch([pa.array([conversation], id_type), pa.array([text], pa.string()), loss], ["conv_id", "formatted", "loss"])

    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    id_type = to_arrow_type(conversations.schema["conv_id"].dataType)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(rendered, f"conv_id {kind}, formatted string, loss array<struct<start: long, end: long>>")


def digests(chats: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: turns, learned text and their SHA-256, one row each."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, loss in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist()):
                turns = read_turns(text)
                learned = "".join(unescape(text[x["start"] : x["end"]]) for x in loss)
                every = "".join(f"{role}\n{said}\n" for role, said in turns)
                found.append((len(turns), sha256(every.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest(), len(text)))
            columns = [pa.array(x, t) for x, t in zip(zip(*found), (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))] if found else []
            if columns:
                yield pa.record_batch([batch.column("conv_id"), *columns], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = chats.schema["conv_id"].dataType.simpleString()
    return chats.mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
