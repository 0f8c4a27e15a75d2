"""Language-model scoring with a weighted backoff automaton of word trigrams.

The states are the root, every word, and every pair of neighbours seen in training. From the state of the last two
words, an arc leads to each word that followed them in training. All other words are reached over the state's failure
arc to the state of the last word alone, and from there over its failure arc to the root, which has an arc for every
word. One walk from left to right carries the state and adds up the arcs' log-probabilities.

With c for counts in training, N tokens, V distinct ones and prior weights m and k, the root gives a word
``p(w) = (c(w) + 1) / (N + V + 1)``, the state of h gives ``p(w|h) = (c(hw) + m p(w)) / (c(h) + m)``, and the state of
gh gives ``(c(ghw) + k p(w|h)) / (c(gh) + k)``: each order is smoothed with the next lower one as its prior. The failure
arcs therefore weigh ``m / (c(h) + m)`` and ``k / (c(gh) + k)``.

The model grows with the corpus, so no task holds all of it. Documents are packed; each pack asks for the counts of
the words, pairs and triples that it contains, the counts are summed by hash range, and each pack builds the part of the
automaton that its documents can reach. Triples travel with the pair that ends them, told apart by 32 bits of the hash of
their first word; a pair's count is the sum of its triples.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractflow.llm.frames import small_batches, stored_large_rows, texts

#: Stands for the end of a text and, as a state, for its start. No word can contain a space.
END = b" "
PACK_BYTES = 4 << 20
RANGE_BYTES = 12 << 20


def pack_bytes(numbers: np.ndarray) -> bytes:
    """A compressed array of integers: the first bytes of all numbers, then the second ones, and so on."""
    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T), 1)


def unpack_bytes(raw: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(raw), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack(docs: DataFrame, learned: Column) -> DataFrame:
    """Packs of whole documents: their tokens as numbers into a list of hashed words, END first.

    ``learned`` tells which rows the model learns from.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[bytes, int] = {END: 0}
        held: list[tuple[pa.Array, pa.Array, list[np.ndarray]]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
            tokens = [t for x in held for t in x[2]]
            columns = {
                "pack": pa.array([uuid.uuid4().hex]),
                "doc_ids": pa.array([pa.concat_arrays([x[0] for x in held]).to_pylist()], pa.list_(held[0][0].type)),
                "learned": pa.array([pa.concat_arrays([x[1] for x in held]).to_pylist()], pa.list_(pa.bool_())),
                "lengths": pa.array([[len(t) for t in tokens]], pa.list_(pa.int32())),
                "tokens": pa.array([pack_bytes(np.concatenate(tokens))], pa.binary()),
                "words": pa.array([hashes.tobytes()], pa.binary()),
            }
            held.clear()
            numbers.clear()
            numbers[END] = 0
            return pa.record_batch(columns)

        for batch in small_batches(batches, "text", PACK_BYTES // 4):
            if not len(batch):
                continue
            raw = texts(batch, "text")
            tokens = [np.array([numbers.setdefault(w, len(numbers)) for w in x.lower().split()] + [0], np.int32) for x in raw]
            # Copies, since a slice of a column would keep the whole batch with its texts.
            held.append((*(pa.array(batch.column(c).to_pylist(), batch.column(c).type) for c in ("doc_id", "learned")), tokens))
            size += sum(map(len, raw))
            if size >= PACK_BYTES:
                yield flush()
                size = 0
        if held:
            yield flush()

    rows = docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    return rows.mapInArrow(packed, f"pack string, doc_ids array<{kind}>, learned array<boolean>, lengths array<int>, tokens binary, words binary")


class Grams:
    """A pack's tokens, and its distinct words, pairs and triples of neighbours.

    ``pair_of`` and ``triple_of`` tell for each token which pair and triple end with it. At the start of a text, END
    stands for the words before.
    """

    def __init__(self, tokens: bytes, words: bytes):
        self.words = np.frombuffer(words, np.uint64)
        self.tokens = unpack_bytes(tokens, np.int32).astype(np.int64)
        before = np.concatenate([[0], self.tokens[:-1]])  # the END of one text starts the next
        pairs, pair_of = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        first, second = np.divmod(pairs, len(self.words))
        mixed = (self.words[first] ^ np.uint64(0x5851F42D4C957F2D)) * np.uint64(0x9E3779B97F4A7C15) + self.words[second]
        hashes = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        order = np.argsort(hashes)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.pair_hashes, self.first, self.second, self.pair_of = hashes[order], first[order], second[order], place[pair_of]
        two_before = np.where(before == 0, 0, np.concatenate([[0], before[:-1]]))
        marks = (self.words >> np.uint64(32)).astype(np.int64)
        triples, self.triple_of = np.unique(self.pair_of << 32 | marks[two_before], return_inverse=True)
        self.marks, self.last_pair = (triples & 0xFFFFFFFF).astype(np.uint32), triples >> 32
        self.word_order = np.argsort(self.words)


def _ask(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """For each pack and range of hashes, a row for its words and one for its pairs with their triples.

    ``hashes`` are differences of sorted hashes. Pairs have ``sizes``, their numbers of triples, and ``marks``, which tell
    those apart. ``counts`` are of words or triples.
    """
    width = np.uint64(min((1 << 64) - 1, (1 << 64) // ranges + 1))
    names = ["pack", "kind", "part", "hashes", "sizes", "marks", "counts"]
    types = pa.string(), pa.int32(), pa.int64(), *[pa.binary()] * 4

    def parts(hashes: np.ndarray) -> Iterator[tuple[int, int, int, bytes]]:
        found, starts = np.unique(hashes // width, return_index=True)
        for part, start, end in zip(found.tolist(), starts.tolist(), [*starts[1:].tolist(), len(hashes)]):
            yield part, start, end, pack_bytes(np.diff(hashes[start:end], prepend=np.uint64(0)))

    for batch in batches:
        for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
            grams = Grams(row["tokens"], row["words"])
            learned = np.repeat(row["learned"], row["lengths"])
            counts = np.bincount(grams.tokens[learned], minlength=len(grams.words))[grams.word_order].astype(np.uint32)
            found = [(row["pack"], 0, part, steps, None, None, pack_bytes(counts[a:b])) for part, a, b, steps in parts(grams.words[grams.word_order])]
            counts = np.bincount(grams.triple_of[learned], minlength=len(grams.marks)).astype(np.uint32)
            sizes = np.bincount(grams.last_pair).astype(np.uint32)
            ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
            for part, a, b, steps in parts(grams.pair_hashes):
                own = slice(ends[a], ends[b])
                found.append((row["pack"], 1, part, steps, pack_bytes(sizes[a:b]), grams.marks[own].tobytes(), pack_bytes(counts[own])))
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*found), types)], names)


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """The counts of all packs together for each pack's grams of one range; the first row also has the range's totals."""
    hashes = [np.cumsum(unpack_bytes(x, np.uint64), dtype=np.uint64) for x in rows["hashes"]]
    counts = [unpack_bytes(x, np.uint32) for x in rows["counts"]]
    distinct, places = np.unique(np.concatenate(hashes), return_inverse=True)
    owners, triples = places, [None] * len(rows)
    if rows["kind"].iloc[0]:
        owners = np.repeat(places, np.concatenate([unpack_bytes(x, np.uint32) for x in rows["sizes"]]))
        keys = owners << 32 | np.frombuffer(b"".join(rows["marks"]), np.uint32)
        found, triple_of = np.unique(keys, return_inverse=True)
        sums = np.bincount(triple_of, np.concatenate(counts), len(found)).astype(np.int64)
        triples = [pack_bytes(sums[x]) for x in np.split(triple_of, np.cumsum([len(x) for x in counts])[:-1])]
    totals = np.bincount(owners, np.concatenate(counts), len(distinct)).astype(np.int64)
    answers = [pack_bytes(totals[x]) for x in np.split(places, np.cumsum([len(x) for x in hashes])[:-1])]
    once = np.arange(len(rows)) == 0
    return rows[["pack", "kind", "part"]].assign(counts=answers, triples=triples, n_tokens=once * totals.sum(), n_types=once * np.count_nonzero(totals))


class Automaton:
    """Log10 weights of arcs and failure arcs. An arc that the training texts lack is None."""

    def __init__(self, grams: Grams, words: np.ndarray, pairs: np.ndarray, triples: np.ndarray, n: int, v: int, priors: tuple[float, float]):
        """``words``, ``pairs`` and ``triples`` are the counts in training of those of ``grams``."""
        m, k = priors
        chance = (words + 1) / (n + v + 1)
        self.root = np.log10(chance).tolist()
        self.word_failures = np.log10(m / (words + m)).tolist()
        after_word = (pairs + m * chance[grams.second]) / (words[grams.first] + m)
        self.word_arcs = self._arcs(after_word, pairs > 0)
        self.pair_failures = [*np.log10(k / (pairs + k)).tolist(), 0.0]  # the last one is for the start of a text
        # The pair that a triple starts with ends one token before the triple does.
        start = np.empty(len(triples), np.int64)
        start[grams.triple_of] = np.concatenate([[0], grams.pair_of[:-1]])
        after_pair = (triples + k * after_word[grams.last_pair]) / (pairs[start] + k)
        self.pair_arcs = self._arcs(after_pair, (triples > 0) & (grams.first[grams.last_pair] != 0))

    @staticmethod
    def _arcs(chances: np.ndarray, seen: np.ndarray) -> list[float | None]:
        weights = np.log10(chances).astype(object)
        weights[~seen] = None
        return weights.tolist()

    def walk(self, tokens: list[int], pairs: list[int], triples: list[int]) -> float:
        """The log10 probability of one text, given the word, pair and triple that end at each of its tokens."""
        last_pair, last_word, total = -1, 0, 0.0
        for word, pair, triple in zip(tokens, pairs, triples):
            weight = self.pair_arcs[triple]
            if weight is None:
                total += self.pair_failures[last_pair]
                weight = self.word_arcs[pair]
                if weight is None:
                    total += self.word_failures[last_word]
                    weight = self.root[word]
            total += weight
            last_pair, last_word = pair, word
        return total


def _score(packs: pd.DataFrame, answers: pd.DataFrame, n: int, v: int, priors: tuple[float, float]) -> pd.DataFrame:
    found = []
    answers = answers.sort_values("part")
    for row in packs.itertuples():
        lengths = np.asarray(row.lengths)
        grams = Grams(row.tokens, row.words)
        own = answers[answers["kind"] == 1]
        pairs, triples = (np.concatenate([unpack_bytes(x, np.int64) for x in own[c]]) for c in ("counts", "triples"))
        words = np.empty(len(grams.words), np.int64)
        words[grams.word_order] = np.concatenate([unpack_bytes(x, np.int64) for x in answers.loc[answers["kind"] == 0, "counts"]])
        automaton = Automaton(grams, words, pairs, triples, n, v, priors)
        ends = np.cumsum(lengths)
        starts = ends - lengths
        scores = [automaton.walk(*(x[a:b].tolist() for x in (grams.tokens, grams.pair_of, grams.triple_of))) for a, b in zip(starts, ends)]
        known = np.add.reduceat((words > 0)[grams.tokens].astype(np.int64), starts)
        base = np.add.reduceat(np.asarray(automaton.root)[grams.tokens], starts)
        found.append(pd.DataFrame({"doc_id": list(row.doc_ids), "learned": list(row.learned), "n_tokens": lengths.astype(np.int64), "n_known": known, "train_tokens": n, "base_score": base, "score": scores}))
    return pd.concat(found) if found else pd.DataFrame(columns=["doc_id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def scores(docs: DataFrame, learned: Column, priors: tuple[float, float] = (300.0, 10.0)) -> DataFrame:
    """(doc_id, learned, n_tokens, n_known, train_tokens, base_score, score) of every row.

    ``learned`` tells which rows of ``docs`` the model learns from. Tokens are the words between ASCII white space,
    A-Z in lower case, and one end of text; ``n_known`` of them occur in training. ``base_score`` is the text's log10
    probability at the root alone, ``score`` that of the automaton. A null text is empty: it has just its end. ``priors``
    are the weights m and k: how many tokens the next lower order counts for, after one word and after two.
    """
    packs = stored_large_rows(pack(docs, learned), "ngram_packs")
    size = packs.agg(F.sum(F.expr("aggregate(lengths, 0L, (a, x) -> a + x)")), F.count("*")).first()
    ranges = max(1, -(-(size[0] or 0) * 8 // RANGE_BYTES))
    asked = packs.mapInArrow(lambda x: _ask(x, ranges), "pack string, kind int, part long, hashes binary, sizes binary, marks binary, counts binary")
    schema = "pack string, kind int, part long, counts binary, triples binary, n_tokens long, n_types long"
    answers = stored_large_rows(asked.groupBy("kind", "part").applyInPandas(_answer, schema), "ngram_counts")
    n, v = answers.where("kind = 0").agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_types"), F.lit(0))).first()
    kind = docs.schema["doc_id"].dataType.simpleString()
    both = packs.groupBy("pack").cogroup(answers.select("pack", "kind", "part", "counts", "triples").groupBy("pack"))
    return both.applyInPandas(lambda a, b: _score(a, b, n, v, priors), f"doc_id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
