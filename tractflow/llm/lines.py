"""Line-first cleaning: judge every line of a text, take out the lines that fail, then reject texts that lost too much.

A line fails as

- *punctuation*, if no sentence ends in it, or if signs make up too much of it;
- *navigation*, if separators cut it into short labels, as in menus and tables;
- *boilerplate*, if it is short and says what pages say everywhere: licences, cookies, logins.

Lines without a word neither fail nor count. Texts that are too short, or that repeat themselves too much, are
rejected whatever their lines say.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tractflow.llm.frames import each_batch, with_column

SPACES = b" \t\n\v\f\r"
#: Bytes that do not start a character in UTF-8.
_LATER = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_SENTENCE_END = re.compile(r"[.!?…。！？؟।][\"'”’»)\]]*(?:\s|$)")
_SIGN = re.compile(r"[^\w\s]|_")
_SEPARATOR = re.compile(r"\s[|•·»›→/>-]\s|\s*[|•]\s*")
_BOILERPLATE = re.compile(
    r"all rights reserved|licen[sc]ed? under|under the [\w .-]*licen[sc]e|copyright (?:©|\(c\)|\d{4})|©|"
    r"(?:accept|uses?|enable) cookies|cookie policy|enable javascript|terms (?:of|and) (?:use|service|conditions)|privacy policy|"
    r"sign (?:in|up)|log ?in|subscribe to|click here|read more|share this|back to top",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class Limits:
    """Where the rules draw their lines."""

    #: Texts of fewer words are rejected.
    words: int = 10
    #: The most of a text's words, in percent, that may lie in windows of ``window`` words found twice or more.
    repeated: int = 20
    window: int = 5
    #: The largest share of signs among a line's characters other than white space. Four signs are always allowed.
    signs: float = 0.15
    #: Menus have at least this many labels, of at most ``label`` words on average.
    labels: int = 4
    label: float = 3.0
    #: Boilerplate is only looked for in lines of at most so many words.
    notice: int = 25
    #: The largest share of its characters that a text may lose.
    lost: float = 0.3


@dataclass
class Verdict:
    """What was counted in a text, the text without failed lines, and whether to keep it."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    lost: float
    kept: bool
    text: str | None


def characters(text: bytes) -> int:
    """The number of characters in words."""
    return len(text.translate(None, _LATER + SPACES))


def repeated_words(words: list[bytes], width: int) -> int:
    """How many words lie in windows of ``width`` words that occur twice or more. Windows are numbered word by word."""
    if len(words) <= width:
        return 0
    numbers: dict[bytes, int] = {}
    single = np.fromiter((numbers.setdefault(x, len(numbers)) for x in words), np.int64, len(words))
    window = single
    for place in range(1, width):
        window = np.unique(window[:-1] * len(numbers) + single[place:], return_inverse=True)[1]
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.bincount(window)[window] > 1)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int(np.count_nonzero(edges.cumsum()))


def fault(line: str, limits: Limits = Limits()) -> str | None:
    """The rule that a line with words fails: navigation, boilerplate or punctuation; None if it passes."""
    labels = [x for x in _SEPARATOR.split(line) if x.strip()]
    if len(labels) >= limits.labels and len(line.split()) <= limits.label * len(labels) + len(labels) - 1:
        return "navigation"
    if len(line) <= 40 * limits.notice and len(line.split()) <= limits.notice and _BOILERPLATE.search(line):
        return "boilerplate"
    if not _SENTENCE_END.search(line) or len(_SIGN.findall(line)) > max(4, limits.signs * len("".join(line.split()))):
        return "punctuation"
    return None


def judge(text: str | None, limits: Limits = Limits()) -> Verdict:
    """Clean one text. Null has no words and stays null."""
    raw = (text or "").encode()
    words, size = raw.split(), characters(raw)
    repeated = repeated_words(words, limits.window)
    lines = (text or "").split("\n")
    spoken = [x for x in raw.split(b"\n") if x.strip(SPACES)]
    failed = len(words) < limits.words or 100 * repeated > limits.repeated * len(words)
    passed = [x for x in lines if not x.strip(SPACES.decode()) or fault(x, limits) is None]
    clean = text if len(passed) == len(lines) else "\n".join(passed)
    lost = 1 - characters((clean or "").encode()) / size if size else 0.0
    return Verdict(
        n_words=len(words),
        word_chars=size,
        n_symbols=len(raw) - len(raw.translate(None, _SYMBOLS)),
        n_dup_lines=len(spoken) - len(set(spoken)),
        n_repeat_words=repeated,
        base_failed=failed,
        lost=lost,
        kept=not failed and lost <= limits.lost,
        text=clean,
    )


_COUNTS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "lost": pa.float64(), "kept": pa.bool_(),
}


def verdicts(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, lost, kept) of every row.

    ``lost`` is the share of characters in failed lines. Repeated rows and rows without a doc_id are judged like others.
    """

    def judged(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [judge(x, limits) for x in batch.column("text").to_pylist()]
        columns = [pa.array([getattr(x, name) for x in found], kind) for name, kind in _COUNTS.items()]
        return pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", *_COUNTS])

    rows = docs.select("doc_id", "text")
    counts = ", ".join(f"{name} {'boolean' if kind == pa.bool_() else 'double' if kind == pa.float64() else 'long'}" for name, kind in _COUNTS.items())
    return each_batch(rows, judged, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {counts}")


def cleaned(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` that are kept, without their failed lines. The columns stay as they are."""

    def passed(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [judge(x, limits) for x in batch.column("text").to_pylist()]
        return with_column(batch, "text", pa.array([x.text for x in found], pa.string())).filter(pa.array([x.kept for x in found], pa.bool_()))

    return each_batch(docs, passed, docs.schema)
