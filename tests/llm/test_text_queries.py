"""Every text query and the corpus pipeline on small tables, each column against a plain version. All rows are made up."""

import collections
import hashlib
import itertools
import math
import random
import re
from zlib import crc32

import pytest
import xxhash

import corpus_pipeline
from tractflow.llm import chat, queries

LANGUAGES = {"aa": ["ka", "to", "ri", "mo", "lu"], "bb": ["sch", "en", "ung", "er", "ich"]}
HIDDEN = "9f2c4e7ab81d3f605c9e7a1b2d4f6088aa31c5e7"


def speech(rng, lang, words):
    return " ".join("".join(rng.choices(LANGUAGES[lang], k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


def lower(text):
    return re.sub("[A-Z]", lambda x: x[0].lower(), text or "")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with the tables, and the documents as {doc_id: (text, lang, source)}."""
    rng = random.Random(7)
    docs = {i: (speech(rng, "ab"[i % 2] * 2, rng.randint(30, 90)), "ab"[i % 2] * 2, f"src{i % 4}") for i in range(120)}
    items = [(i, speech(rng, "aa", n)) for i, n in enumerate((25, 14, 6))] + [(10, None), (11, "?!")]
    base = docs[4][0]
    docs |= {
        200: (base, "aa", "src1"), 201: (base.upper(), "aa", "src2"), 202: (f"{docs[6][0]} {items[0][1].upper()} {docs[8][0]}", "aa", "src0"),
        203: (f'{docs[10][0]} token = "{HIDDEN}" {docs[12][0]}', "aa", None), 204: (None, "aa", "src3"), 205: ("", None, "src3"), 206: ("½ 12 !?", "bb", "src3"),
        207: ("$$$ " * 60, "bb", "src3"),
    }
    folder = str(tmp_path_factory.mktemp("corpus"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    write("documents", [(i, *x, len(x[0] or "")) for i, x in docs.items()], "doc_id long, text string, lang string, source string, n_chars long")
    write("benchmark", items, "item_id long, text string")
    write("labels", [(i, int(i != 207), 0) for i in docs], "doc_id long, quality int, toxic int")
    write("embeddings", [(i, [rng.gauss(0, 1) for _ in range(12)]) for i in range(60)], "vec_id long, embedding array<double>")
    write("pages", [(i, u, "") for i, u in enumerate(["http://a.ORG/x", "https://www.example.org/es/1?q", "http://b.com/de/", "http://b.com/it/", None])], "page_id long, url string, html string")
    return folder, docs, items


def fold(i, folds, part):
    return crc32(str(i).encode()) % folds == part


def test_languages(spark, corpus):
    folder, docs, _ = corpus
    found = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert set(found) == set(docs)
    for i, r in found.items():
        assert r.held_out == fold(i, 4, 2) and 0 <= r.score <= 1
        assert r.lang_pred == ("und" if i in (204, 205, 206, 207) else docs[i][1])


def test_benchmark_hits(spark, corpus):
    folder, docs, items = corpus
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    for r in queries.benchmark_hits(spark, folder).collect():
        words, hit, held = split(docs[r.doc_id][0]), set(), set()
        for item, text in items:
            p = split(text)
            n = min(10, len(p))
            for i, j in itertools.product(range(len(p) - n + 1 if p else 0), range(len(words) - n + 1)):
                if words[j : j + n] == p[i : i + n]:
                    hit |= set(range(j, j + n))
                    held.add(str(item))
        digest = hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
        assert tuple(r) == (r.doc_id, len(words), len(hit), len(held), digest, bool(hit))
        assert r.contaminated == (r.doc_id == 202)


def test_language_model_scores(spark, corpus):
    folder, docs, _ = corpus
    tokens = {i: [x for x in re.split(r"[\x20\x09-\x0D]+", lower(t)) if x] + [None] for i, (t, _, _) in docs.items()}
    counts = collections.Counter(w for i, x in tokens.items() if not fold(i, 7, 2) for w in x)
    n, v = sum(counts.values()), len(counts)
    rows = queries.language_model_scores(spark, folder).collect()
    assert len(rows) == len(docs)
    for r in rows:
        x = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(r.doc_id, 7, 2), len(x), sum(counts[w] > 0 for w in x), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in x)) and r.score < 0
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_quality_scores(spark, corpus):
    folder, docs, _ = corpus
    rows = queries.quality_scores(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(docs)
    assert all(r.held_out == fold(r.doc_id, 3, 1) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert all(r.predicted for r in rows if r.doc_id < 200)


def test_url_verdicts(spark, corpus):
    found = [tuple(r)[1:5] for r in queries.url_verdicts(spark, corpus[0]).orderBy("page_id").collect()]
    assert found == [("a.org", "/x", "org/", "allow"), ("www.example.org", "/es/1", "example.org/es/", "block"),
                     ("b.com", "/de/", "com/de/", "block"), ("b.com", "/it/", None, "allow"), ("", "", None, "allow")]


def test_near_duplicates(spark, corpus):
    folder, docs, _ = corpus
    codes = {}
    for i, (text, _, _) in docs.items():
        words = [x for x in re.split(r"[\x20\x09-\x0D]+", lower(text)) if x]
        hashes = [xxhash.xxh64_intdigest(" ".join(words[j : j + 3]), 42) for j in range(max(1, len(words) - 2))] if words else []
        codes[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    least = {i: i for i in codes}
    for _ in codes:
        for i, j in itertools.combinations(codes, 2):
            if (codes[i] ^ codes[j]).bit_count() <= 2:
                least[i] = least[j] = min(least[i], least[j])
        if all(least[least[i]] == least[i] for i in codes):
            break
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert found == {i: (f"{codes[i]:016x}", least[i]) for i in docs}
    assert found[201][1] == found[200][1] == 4


def test_nearest_vectors(spark, corpus):
    folder = corpus[0]
    signs = {r.vec_id: [x > 0 for x in r.embedding] for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    apart = lambda a, b: sum(x != y for x, y in zip(signs[a], signs[b]))
    want = {(q, i, d, rank) for q in (0, 20, 40) for rank, (d, i) in enumerate(sorted((apart(q, i), i) for i in signs if i != q)[:10], 1)}
    assert {tuple(r) for r in queries.nearest_vectors(spark, folder).collect()} == want


def test_secret_findings_and_mixture(spark, corpus):
    folder, docs, _ = corpus
    found = [r for r in queries.secret_findings(spark, folder).collect() if r.secret]
    assert [(r.doc_id, docs[r.doc_id][0][r.start : r.end]) for r in found] == [(203, HIDDEN)]
    mixture = queries.source_mixture(spark, folder).collect()
    assert {r.text for r in mixture} <= {x[0] for x in docs.values()} and all(docs[r.doc_id][0] == r.text for r in mixture)


def test_chat_digests(spark):
    said = [(5, 0, "system", "<|end|>"), (5, 1, "user", None), (5, 2, "assistant", "é <|turn|>"), (5, 3, "assistant", "\\|"), (6, 0, "user", "hi")]
    chats = chat.formatted(spark.createDataFrame(said, "conv_id long, turn int, role string, text string"))
    found = {r.conv_id: tuple(r)[1:] for r in chat.digests(chats).collect()}
    for conversation, sizes in {r.conv_id: len(r.formatted) for r in chats.collect()}.items():
        turns = [(role, text or "") for i, _, role, text in said if i == conversation]
        learned = "".join(text for role, text in turns if role == "assistant")
        every = "".join(f"{role}\n{text}\n" for role, text in turns)
        sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
        assert found[conversation] == (len(turns), sha(every), len(learned), sha(learned), sizes)


def test_pipeline_stages_one_after_the_other(spark, corpus):
    folder, docs, _ = corpus
    table = spark.read.parquet(f"{folder}/documents.parquet")
    left, ids = table, {}
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, left, folder)
        left = spark.createDataFrame(left.collect(), left.schema)
        assert left.columns == table.columns
        ids[name] = {r.doc_id for r in left.collect()}
    clean = set(range(120))
    assert ids["language"] == clean | {200, 201, 202, 203}
    assert ids["near_duplicates"] == clean | {202, 203}
    assert ids["benchmark"] == ids["secrets"] == clean | {203}
    assert ids["mixture"] <= ids["secrets"]
    result = corpus_pipeline.run(spark, folder)
    texts = {r.doc_id: r.text for r in result.collect()}
    assert result.columns == table.columns and set(texts) == ids["mixture"] and not any(HIDDEN in x for x in texts.values())
