"""Secret scan: a random forest tells keys and passwords from harmless look-alikes.

Candidates are long tokens anywhere, dotted ones included; values that a credential's name introduces; passwords in
addresses; and whole blocks of private keys.

The forest sees a candidate's length, how usual its letter transitions are on the whole and where they are least so,
how much of it dictionary words cover, and what the words before it and in its path say. It learns from labelled
findings, which also teach what those words say.
"""

from __future__ import annotations

import base64
import math
import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractflow.llm.frames import each_batch, shared, stored, with_column, word_counts

#: Words that name a credential: what follows them and a sign is worth judging.
CREDENTIAL = re.compile(r"token|secret|passw|pwd|api.?key|access.?key|private.?key|auth|credential|bearer", re.IGNORECASE)
#: Between a name and its value, and a name of a credential right before that, with a closing quote or bracket perhaps.
SIGN = re.compile(r"=>|[:=]+|(?<=\s)(?:is|was)(?=\s)")
NAME = re.compile(rf"(?:{CREDENTIAL.pattern})[\w.-]*\\?[\"'`]?\]?[ \t]*$", re.IGNORECASE)
#: A private key with its first and last line, and the password in ``scheme://user:password@host``.
KEY_BLOCK = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY[A-Z ]*)-----.*?-----END \1-----", re.DOTALL)
ADDRESS = re.compile(r"://[^\s/:@\"'<>]*:(?P<password>[^\s/@\"'<>]+)@")


class Candidates:
    """Where a text may hold secrets: tokens of ``token`` characters or more, and values of ``value`` or more."""

    def __init__(self, token: int = 16, value: int = 8):
        own = rf"[0-9A-Za-z_+/-]{{{token},}}={{0,2}}"
        dotted = rf"[0-9A-Za-z_-]{{{value},}}(?:\.[0-9A-Za-z_-]{{{value},}})+"
        self.tokens = re.compile(rf"(?<![0-9A-Za-z_+/.-])(?:{dotted}|{own})(?![0-9A-Za-z_+/=-])|(?<=\.){own}(?![0-9A-Za-z_+/=-])", re.ASCII)
        self.least = value
        # A value up to its closing quote; without one up to white space, a quote, a tag or the next parameter, less the
        # punctuation that closes a sentence or list. Not a value is another credential's name with its own value.
        self.value = re.compile(
            rf"""[ \t]*(?![\w.-]{{0,40}}(?:{CREDENTIAL.pattern})[\w.-]{{0,40}}[:=]+[^\s:=])"""
            rf"""(?:(?P<quote>\\?["'`])(?P<quoted>(?:(?!(?P=quote))(?:\\.|[^\\\n])){{{value},}}+)(?P=quote)"""
            rf"""|(?:\\?["'`]){{0,3}}(?P<bare>(?:(?![&;,][\w.-]+[:=]|</?[a-z])[^\s"'`]){{{value},}})(?<![,;.)\]}}]))""",
            re.IGNORECASE,
        )

    def values(self, text: str) -> Iterator[tuple[int, int]]:
        """Where the values lie that a credential's name and a sign introduce."""
        small, end = text.lower(), 0
        if not any(part in small for part in ("token", "secret", "passw", "pwd", "key", "auth", "credential", "bearer")):
            return  # no name of a credential, as in nearly all texts
        for sign in SIGN.finditer(text):
            if sign.start() >= end and NAME.search(text, max(0, sign.start() - BEFORE), sign.start()) and (found := self.value.match(text, sign.end())):
                start, end = found.span(found.lastgroup)
                yield start, end

    def __call__(self, text: str) -> list[tuple[int, int]]:
        """All candidates by their start, the longest first."""
        found = {*self.values(text), *(x.span() for x in self.tokens.finditer(text)), *(x.span() for x in KEY_BLOCK.finditer(text))}
        found |= {x.span("password") for x in ADDRESS.finditer(text) if len(x["password"]) >= self.least}
        return sorted(found, key=lambda x: (x[0], -x[1]))


#: Stands in for a key in instructions.
PLACEHOLDER = re.compile(r"your[_-]|change.?me|placeholder|example|dummy|(.)\1{7}", re.IGNORECASE)
#: Says where a value is to be found: a gap to fill in, a variable, a call, an address or an attribute.
REFERENCE = re.compile(r"\$?[{(<%]+ ?[\w. -]+ ?[)}>%]*$|\$[A-Z_]+$|[A-Za-z_.]+[(\[][\w.,]*$|[a-z]+://[^@]*$|[A-Za-z_]+(\.[A-Za-z_]+)+$")
KINDS = [re.compile(x) for x in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]")]
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
BEFORE = 40
#: Letter transitions in the least usual stretch of a candidate, which shows a key within a long path.
STRETCH = 16
MASK = "[secret]"


@dataclass
class Finding:
    """A labelled finding: the text before a candidate, the candidate, the path and whether it is a secret."""

    before: str
    candidate: str
    path: str
    secret: bool


def evidence(findings: Iterable[tuple[str, bool]], least: int = 20) -> dict[str, float]:
    """What the words of a text say about the secrecy of what follows: the logarithm of their odds against the average.

    Words in fewer than ``least`` findings say nothing, so that no finding vouches for itself.
    """
    secret, harmless = Counter(), Counter()
    for text, is_secret in findings:
        (secret if is_secret else harmless).update({x.lower() for x in _WORD.findall(text)} | {""})
    usual = math.log((secret[""] + 1) / (harmless[""] + 1))
    words = {w for w in (secret | harmless) if w and secret[w] + harmless[w] >= least}
    return {w: math.log((secret[w] + 1) / (harmless[w] + 1)) - usual for w in words}


def counted(texts: Iterable[str] | Mapping[str, int]) -> Mapping[str, int]:
    """How often each word occurs in ``texts``, unless they are such counts already."""
    return texts if isinstance(texts, Mapping) else Counter(w for text in texts for w in re.findall(r"[^\W\d_]+", text.lower()))


class Features:
    """Turns findings into numbers, with letter transitions and a dictionary learned from ordinary texts or their words' counts."""

    def __init__(self, texts: Iterable[str] | Mapping[str, int], findings: list[Finding]):
        self.before = evidence((x.before[-BEFORE:], x.secret) for x in findings)
        self.path = evidence((x.path or "", x.secret) for x in findings)
        words = counted(texts)
        self.dictionary = {w for w, n in words.items() if n > 1 and len(w) > 2}
        pairs, firsts = Counter(), Counter()
        for word, n in words.items():
            for pair in zip(word, word[1:]):
                pairs[pair] += min(n, 50)
        for (a, _), n in pairs.items():
            firsts[a] += n
        self.transitions = {p: math.log((n + 1) / (firsts[p[0]] + 26)) for p, n in pairs.items()}

    def covered(self, candidate: str) -> float:
        """The share of characters that dictionary words cover, taken greedily from the left, the longest first."""
        text, place, found = candidate.lower(), 0, 0
        while place < len(text):
            length = next((n for n in range(min(12, len(text) - place), 2, -1) if text[place : place + n] in self.dictionary), 0)
            found += length
            place += length or 1
        return found / len(text)

    def __call__(self, before: str, candidate: str, path: str | None) -> list[float]:
        text = candidate.lower()
        usual = [self.transitions.get(p, -8.0) for p in zip(text, text[1:])]
        sums = [0.0, *accumulate(usual)]
        width = min(STRETCH, len(usual))
        said = [self.before.get(x.lower(), 0.0) for x in _WORD.findall(before)]
        return [
            float(len(candidate)),
            sums[-1] / len(usual),
            min(map(sub, sums[width:], sums)) / width,
            self.covered(text),
            sum(map(str.isdigit, text)) / len(text),
            len(set(candidate)) / min(len(candidate), 64),
            max(said, default=0.0),
            min(said, default=0.0),
            float(before.rstrip("\"' ").endswith(("=", ":"))),
            float(bool(PLACEHOLDER.search(candidate))),
            float(bool(REFERENCE.match(candidate))),
            float(sum(bool(x.search(candidate)) for x in KINDS)),
            sum(self.path.get(x.lower(), 0.0) for x in _WORD.findall(path or "")),
        ]


class Forest:
    """A random forest for two classes: each tree has its own draw of rows, each split its own draw of features."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, trees: int = 25, depth: int = 8, seed: int = 42):
        rng = np.random.default_rng(seed)
        self.trees = [self._grow(rows[drawn], labels[drawn], depth, rng) for drawn in (rng.integers(0, len(rows), len(rows)) for _ in range(trees))]

    def _grow(self, rows: np.ndarray, labels: np.ndarray, depth: int, rng: np.random.Generator) -> tuple | float:
        share = float(labels.mean())
        if not depth or share in (0.0, 1.0) or len(rows) < 4:
            return share
        best = (share * (1 - share) * len(rows) - 1e-9, 0, 0.0)
        for column in rng.choice(rows.shape[1], math.isqrt(rows.shape[1]) + 1, replace=False):
            order = np.argsort(rows[:, column], kind="stable")
            values, left = rows[order, column], np.arange(1, len(rows))
            ones = np.cumsum(labels[order])[:-1]
            rest, right = labels.sum() - ones, len(rows) - left
            impurity = np.where(values[1:] > values[:-1], ones * (1 - ones / left) + rest * (1 - rest / right), np.inf)
            place = int(impurity.argmin())
            if impurity[place] < best[0]:
                best = (float(impurity[place]), int(column), float((values[place] + values[place + 1]) / 2))
        below = rows[:, best[1]] <= best[2]
        if below.all() or not below.any():
            return share
        return best[1], best[2], self._grow(rows[below], labels[below], depth - 1, rng), self._grow(rows[~below], labels[~below], depth - 1, rng)

    def __call__(self, row: list[float]) -> float:
        """The mean share of secrets in the leaves that a row reaches."""
        total = 0.0
        for node in self.trees:
            while isinstance(node, tuple):
                node = node[2] if row[node[0]] <= node[1] else node[3]
            total += node
        return total / len(self.trees)


def example_findings(texts: Iterable[str] | Mapping[str, int], count: int = 8000, seed: int = 42) -> list[Finding]:
    """Labelled findings with made-up keys and look-alikes, among words as frequent as in ordinary texts.

    Secrets are random hexadecimal, base64 and alphanumeric strings, some in parts joined by dots or at the end of a path,
    passwords that a credential's name or an address introduces, and blocks of private keys. Harmless are checksums and ids
    under their own names, placeholders, long words, paths and names made of words, and where secrets are to be expected
    words, sentences, variables, calls and addresses.
    """
    rng = random.Random(seed)
    known = counted(texts) or {"text": 1}
    words, places = list(known), list(accumulate(known.values()))
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    signs = "!@#$%^&*+-_.?"

    def word() -> str:
        drawn = rng.choices(words, cum_weights=places)[0]
        return drawn.capitalize() if rng.random() < 0.1 else drawn

    def key() -> str:
        raw = rng.randbytes(rng.choice((16, 20, 24, 32)))
        dotted = ".".join("".join(rng.choices(alphabet + "-_", k=rng.randint(16, 120))) for _ in range(3))
        return rng.choice((raw.hex(), base64.b64encode(raw).decode(), "".join(rng.choices(alphabet, k=rng.randint(20, 48))), dotted))

    def password() -> str:
        name = joined("", 5)[:10]
        changed = "".join(rng.choice((x, x, x.upper(), {"a": "4", "e": "3", "i": "1", "o": "0", "s": "$"}.get(x, x))) for x in name)
        ending = "".join(rng.choices("0123456789", k=rng.randint(1, 4))) + rng.choice(signs)
        drawn = "".join(rng.choices(alphabet + rng.choice(("", signs)), k=rng.randint(8, 20)))
        return rng.choice((drawn, (changed + rng.choice(signs) + ending).ljust(8, "7"), (name + ending).ljust(8, "7")))

    def harmless() -> str:
        name = joined("_", 8)
        return rng.choice((joined("", 8), joined("", 8), joined(" ", 12), joined("-", 8), name, "${" + name.upper(), "$" + name.upper(), joined(".", 8), name + "(", "https://" + joined("/"), joined("/", rng.randint(16, 1000))))

    def joined(sign: str, least: int = 16) -> str:
        text = ""
        while len(text) < least:
            text += (sign if text else "") + word()
        return text

    def block(body: str) -> str:
        kind = rng.choice(("RSA PRIVATE KEY", "PRIVATE KEY", "EC PRIVATE KEY", "OPENSSH PRIVATE KEY"))
        return f"-----BEGIN {kind}-----\n{body}\n-----END {kind}-----"

    names = (
        "token", "secret", "password", "passwd", "pwd", "api_key", "apikey", "access_key", "auth_token", "client_secret", "private_key",
        "credential", "Authorization: Bearer", "authorization",
    )
    others = (
        "commit", "sha256", "md5", "checksum", "digest", "etag", "revision", "uuid", "hash", "example", "sample", "placeholder", "dummy",
    )
    found = []
    for i in range(count):
        context = " ".join(word() for _ in range(4)) + " "
        path = rng.choice(("src", "app/config", "web", "tests/data", "docs/example"))
        given = rng.choice((" = ", ": ", "=", ' = "', ': "', " is ", " "))
        kind = i % 16
        if kind < 4:
            start = joined("/", rng.randint(16, 1000)) + "/" if rng.random() < 0.1 else ""
            finding = Finding(context + rng.choice(names) + given, start + key(), path, True)
        elif kind < 6:
            finding = Finding(context + rng.choice(others) + rng.choice((given, " ")), rng.randbytes(rng.choice((16, 20, 32))).hex(), path, False)
        elif kind == 6:
            filler = rng.choice(("x" * rng.randint(16, 40), "your_" + joined("_"), joined("-"), "0" * rng.randint(16, 40)))
            finding = Finding(context + rng.choice(names) + given, filler, path, False)
        elif kind < 11:
            secret = kind < 9
            finding = Finding(context + rng.choice(names) + given, password() if secret else harmless(), path, secret)
        elif kind < 13:
            before = f"{context}{rng.choice(('postgres', 'mysql', 'https', 'amqp', 'redis'))}://{rng.choice((word(), 'admin', 'user', ''))}:"
            gap = rng.choice((joined("", 8), joined("-", 8), "password", "${" + joined("_", 8).upper() + "}"))
            finding = Finding(before, gap if kind == 11 else password().replace("@", "!"), path, kind == 12)
        elif kind == 13:
            secret = rng.random() < 0.7
            lines = [base64.b64encode(rng.randbytes(48)).decode() for _ in range(rng.randint(1, 30))]
            finding = Finding(context, block("\n".join(lines) if secret else rng.choice(("...", joined(" "), joined("_")))), path, secret)
        else:
            finding = Finding(context + rng.choice(("", given)), joined(rng.choice(("", "", "_", "/", "-", "."))), path, False)
        found.append(finding)
    return found


class Scanner:
    """Finds candidates in a text and gives each its probability of being a secret.

    A candidate within another is one of its own only if it is likelier than the whole.
    """

    def __init__(self, texts: Iterable[str] | Mapping[str, int], findings: list[Finding] | None = None, token: int = 16, value: int = 8):
        texts = counted(texts)
        findings = findings or example_findings(texts)
        self.candidates = Candidates(token, value)
        self.features = Features(texts, findings)
        rows = np.array([self.features(x.before[-BEFORE:], x.candidate, x.path) for x in findings])
        self.forest = Forest(rows, np.array([x.secret for x in findings], float))

    def __call__(self, text: str | None, path: str | None = None) -> Iterator[tuple[int, int, float]]:
        text, last, whole = text or "", 0, 0.0
        for start, end in self.candidates(text):
            score = self.forest(self.features(text[max(0, start - BEFORE) : start], text[start:end], path))
            if start >= last or score > whole:
                yield start, end, score
            if end > last:
                last, whole = end, score


def scanner(docs: DataFrame, findings: list[Finding] | None = None, rare: int = 1_000_000, token: int = 16, value: int = 8) -> Scanner:
    """A scanner that knows how often words occur in all texts together.

    Words that make up less than one in ``rare`` of them are no part of the language: among these are the letters of keys.
    Without labelled ``findings`` it learns from made-up ones. Tokens shorter than ``token`` and values shorter than
    ``value`` characters are never candidates.
    """
    counts = stored(word_counts(docs), "text_words")
    total = counts.agg(F.sum("n")).first()[0] or 0
    known = counts.where(F.col("n") >= total / rare).orderBy(F.desc("n"), "word").collect()
    return Scanner({x.word: x.n for x in known}, findings, token, value)


def findings(docs: DataFrame, scan: Scanner, least: float = 0.5) -> DataFrame:
    """(doc_id, start, end, score, secret) of every candidate: its place in characters and the forest's verdict.

    A null text has none. Repeated rows repeat their findings.
    """
    scanned = shared(docs.sparkSession, scan)

    def found(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [(i, *x) for i, (text, path) in enumerate(zip(batch.column("text").to_pylist(), batch.column("source").to_pylist())) for x in scanned()(text, path)]
        place, start, end, score = zip(*rows) if rows else ((), (), (), ())
        columns = [batch.column("doc_id").take(pa.array(place, pa.int64())), pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(score, pa.float64()), pa.array([x >= least for x in score], pa.bool_())]
        return pa.record_batch(columns, ["doc_id", "start", "end", "score", "secret"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return each_batch(docs.select("doc_id", "text", "source"), found, f"doc_id {kind}, start long, end long, score double, secret boolean")


def redact(docs: DataFrame, scan: Scanner, least: float = 0.5) -> DataFrame:
    """``docs`` with ``[secret]`` in place of every secret; all rows and columns stay."""
    scanned = shared(docs.sparkSession, scan)

    def cleaned(text: str | None, path: str | None) -> str | None:
        parts, last = [], 0
        for start, end, score in scanned()(text, path):
            if score >= least and start >= last:
                parts += [text[last:start], MASK]
                last = end
        return "".join([*parts, text[last:]]) if parts else text

    def redacted(batch: pa.RecordBatch) -> pa.RecordBatch:
        return with_column(batch, "text", pa.array(map(cleaned, batch.column("text").to_pylist(), batch.column("source").to_pylist()), pa.string()))

    return each_batch(docs, redacted, docs.schema)
