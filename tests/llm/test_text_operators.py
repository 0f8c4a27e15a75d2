"""The text operators against brute force, exact round trips and held-out rows. All texts are made up for the tests."""

import base64
import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractflow.llm import chat, contamination, hamming, language, mixing, ngrams, quality, secrets, urls

ODD = [None, "", " \n\t", "!!! 123", "É", "x" * 50_000]
#: Extra columns that clash with names used inside the operators.
SCHEMA = "doc_id long, text string, lang string, source string, hit int, copy string, key long"


def docs(spark, texts, lang="en", source="a"):
    rows = [(i, t, lang, source, 1, "c", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None, None, None)], SCHEMA)


def speech(rng, syllables, words):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    kinds = {"aa": ["ka", "to", "ri", "mo"], "bb": ["sch", "en", "ung", "er"], "cc": ["eau", "ou", "ez", "qui"]}
    known = [(i, speech(rng, kinds[x], 80), x) for i, x in enumerate(sorted(kinds) * 20)]
    content = language.dictionaries(spark.createDataFrame([*known, (None, "x y", "zz"), (99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string"))
    assert set(content) == set(kinds)
    held = [speech(rng, kinds[x], n) for x in sorted(kinds) for n in (8, 60, 5000)]
    table = docs(spark, held + ODD)
    found = {r.doc_id: r for r in language.languages(table, content).collect()}
    assert [found[i].lang_pred for i in range(9)] == ["aa"] * 3 + ["bb"] * 3 + ["cc"] * 3
    assert [found[i].lang_pred for i in range(9, 13)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in found.values())
    kept = language.identified_only(table, content)
    assert kept.columns == table.columns
    assert set(range(9)) <= {r.doc_id for r in kept.collect()} and not {9, 10, 11, 12} & {r.doc_id for r in kept.collect()}
    assert language.languages(table.limit(0), content).count() == 0
    assert language.dictionaries(table.limit(0)) == {}


def brute_hits(text, items, width):
    split = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    words, hit, found = split(text), set(), set()
    for item, passage in items:
        p = split(passage)
        n = min(width, len(p))
        for i in range(len(p) - n + 1 if p else 0):
            for j in range(len(words) - n + 1):
                if words[j : j + n] == p[i : i + n]:
                    hit |= set(range(j, j + n))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [32 << 20, 60])
def test_contamination_equals_brute_force(spark, block_bytes):
    rng = random.Random(2)
    vocabulary = ["a", "b", "Été", "d7", "E"]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate((6, 9, 2, 4, 12))] + [(7, None), (8, "--"), (9, "a b")]
    texts = [", ".join(rng.choices(vocabulary, k=rng.randint(0, 40))) for _ in range(30)] + ODD + [items[4][1].upper() + "; tail"]
    table = docs(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row in contamination.contamination(table, benchmark, width=4, block_bytes=block_bytes).where("doc_id is not null").collect():
        assert (row.n_words, sum(row.hit), row["items"]) == brute_hits(texts[row.doc_id], items, 4)


def test_decontamination_removes_documents_or_passages(spark):
    passage = "one two three four five"
    table = docs(spark, ["Clean text.", f"Before, {passage.upper()}! After.", passage, *ODD])
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = contamination.decontaminate(table, benchmark, width=3)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [0, 0, *range(3, 9)]
    cut = {r.doc_id: r.text for r in contamination.decontaminate(table, benchmark, width=3, remove="spans").collect()}
    assert cut[1] == "Before, ! After." and cut[0] == "Clean text." and 2 not in cut and cut[3] is None


def test_passages_of_a_benchmark_in_many_blocks_are_removed(spark):
    items = [(i, f"a{i} b{i} c{i} a{i + 1} b{i + 1}") for i in range(12)]  # each shares words with the next
    table = docs(spark, ["Start. a1 b1 c1 a2 b2 c2 a3, end.", items[3][1] + " " + items[7][1], "a1 b1 stay", *ODD])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole, parts = (contamination.decontaminate(table, benchmark, width=3, remove="spans", block_bytes=n) for n in (32 << 20, 40))
    assert parts.columns == table.columns
    rows = parts.collect()
    assert collections.Counter(rows) == collections.Counter(whole.collect())
    cut = {r.doc_id: r.text for r in rows}
    assert cut[0] == "Start. , end." and 1 not in cut and cut[2] == "a1 b1 stay"


def test_automaton_scores_equal_the_formula(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["a", "B", "c", "é", "longer"], k=rng.randint(0, 60))) for _ in range(25)] + ODD + ["unseen words"]
    table = docs(spark, texts)
    rows = [(r.doc_id, r.text) for r in table.collect()]
    split = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.split(r"[\x20\x09-\x0D]+", t or "") if w] + [None]
    one, two, three = collections.Counter(), collections.Counter(), collections.Counter()
    for i, t in rows:
        if i is not None and i % 2 == 0:
            one.update(split(t))
            two.update(zip([None, *split(t)], split(t)))
            three.update(zip([None, *split(t)], split(t), split(t)[1:]))
    n, v, m, k = sum(one.values()), len(one), 30.0, 4.0
    root = lambda w: (one[w] + 1) / (n + v + 1)
    after_word = lambda a, w: (two[a, w] + m * root(w)) / (one[a] + m)
    after_pair = lambda a, b, w: (three[a, b, w] + k * after_word(b, w)) / (two[a, b] + k)
    found = ngrams.scores(table, F.col("doc_id") % 2 == 0, (m, k)).collect()
    assert len(found) == len(rows)
    for row in found:
        words = split(texts[row.doc_id] if row.doc_id is not None else "no id")
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(one[w] > 0 for w in words), n)
        assert row.base_score == pytest.approx(sum(math.log10(root(w)) for w in words))
        chances = [after_word(None, words[0]), *map(after_pair, [None, *words], words, words[1:])]
        assert row.score == pytest.approx(sum(map(math.log10, chances)))
    assert ngrams.scores(table.limit(0), F.lit(True)).count() == 0


def test_quality_on_held_out_texts(spark):
    rng = random.Random(4)
    good = [speech(rng, ["ka", "to", "ri"], 40) for _ in range(150)]
    bad = [t.replace(" ", "$$$ ") if i % 2 else " ".join([t.split()[0]] * 40) for i, t in enumerate(good)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad + ODD)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 3] + [(None, 1), (1, 1), (2, None)], "doc_id long, label int")
    weights = quality.fit(table, labels)
    found = {r.doc_id: r.score for r in quality.scores(table, weights).collect()}
    assert len(found) == 306 and all(0 <= x <= 1 for x in found.values())
    assert np.mean([(found[i] >= 0.5) == (i < 150) for i in range(0, 300, 3)]) > 0.95
    assert np.array_equal(weights, quality.fit(table.repartition(5), labels))


def test_secrets_are_found_and_look_alikes_left(spark):
    rng = random.Random(5)
    texts = [speech(rng, ["ka", "to", "ri"], 200) for _ in range(50)]
    key = rng.randbytes(20).hex()
    said = [f'Then token = "{key}" follows.', f"In commit {key} too.", "api_key: your_key_goes_here_please", "katorikatorikatorikatori", None, ""]
    table = docs(spark, said)
    scan = secrets.scanner(docs(spark, texts))
    assert {r.doc_id for r in secrets.findings(table, scan).where("secret").collect()} == {0}
    clean = secrets.redact(table, scan)
    assert clean.columns == table.columns and clean.count() == table.count()
    assert {r.doc_id: r.text for r in clean.collect() if r.doc_id is not None} == {**dict(enumerate(said)), 0: 'Then token = "[secret]" follows.'}
    fresh = secrets.example_findings(texts, seed=9)
    right = [(scan.forest(scan.features(x.before[-secrets.BEFORE :], x.candidate, x.path)) >= 0.5) == x.secret for x in fresh]
    assert np.mean(right) > 0.97


def test_secrets_right_after_an_equals_sign(spark):
    rng = random.Random(8)
    scan = secrets.scanner(docs(spark, [speech(rng, ["ka", "to", "ri"], 200) for _ in range(50)]))
    key = base64.b64encode(rng.randbytes(30)).decode()  # made up for the test, like the texts around it
    forms = ["Set api_key={} here.", "AWS_SECRET_ACCESS_KEY={}", "export TOKEN='{}'", "See https://host.test/a?token={}&page=2 now."]
    table = docs(spark, [x.format(key) for x in forms])
    found = {(r.doc_id, r.start, r.end) for r in secrets.findings(table, scan).where("secret").collect()}
    assert found == {(i, x.index("{"), x.index("{") + len(key)) for i, x in enumerate(forms)}
    clean = {r.doc_id: r.text for r in secrets.redact(table, scan).collect() if r.doc_id is not None}
    assert clean == {i: x.format("[secret]") for i, x in enumerate(forms)}


def test_short_and_broken_passwords_are_secrets_and_words_are_not(spark):
    rng = random.Random(9)
    scan = secrets.scanner(docs(spark, [speech(rng, ["ka", "to", "ri"], 200) for _ in range(50)]))
    # Made-up passwords.
    said = ['Then password = "{Tr0ub4dor&3}" follows.', "DB_PASSWORD={p@ss!w0rd#9}", '("passwd": "{xK9$mQ2v}", "n": 1)', "config: pwd={hT7!kPq2};Server=db", "?secret={aB3dE6gH}&page=2"]
    plain = ["author: katorito", "password: katorika toka", "password = getpass(kato)", "token=short", "hash = xK9$mQ2v"]
    table = docs(spark, [re.sub("[{}]", "", x) for x in said] + plain)
    clean = {r.doc_id: r.text for r in secrets.redact(table, scan).collect() if r.doc_id is not None}
    assert clean == dict(enumerate([re.sub("{.*?}", "[secret]", x) for x in said] + plain))
    assert {r.doc_id for r in secrets.findings(table, scan).where("secret").collect()} == set(range(len(said)))


def test_a_key_at_the_end_of_a_long_path_is_a_secret():
    rng = random.Random(10)
    texts = [speech(rng, ["ka", "to", "ri"], 200) for _ in range(50)]
    scan = secrets.Scanner(texts)
    start, key = "/".join(texts[0].lower().strip(".").split()[:150]), rng.randbytes(20).hex()  # made up for the test
    assert len(start) > 500
    assert [score >= 0.5 for _, _, score in scan(f'token = "{start}/{key}"')] == [True]
    assert [score >= 0.5 for _, _, score in scan(f'token = "{start}"')] == [False]


def test_mixture_reaches_its_shares(spark):
    rows = [(i, "x" * 100, "en", "a" if i < 3000 else "b" if i < 3100 else None, 1, "c", 0) for i in range(6000)]
    table = spark.createDataFrame([*rows, (7, None, "en", "a", 1, "c", 0)], SCHEMA)
    mixture = mixing.mix(table, {"a": 0.2, "b": 0.5, "absent": 0.0})
    assert mixture.columns == table.columns
    sizes = {r.source: r.n for r in mixture.groupBy("source").agg(F.sum(F.length("text")).alias("n")).collect()}
    shares = {k: n / sum(sizes.values()) for k, n in sizes.items()}
    assert shares == pytest.approx({"a": 0.2, "b": 0.5, None: 0.3}, abs=0.03)
    key = F.xxhash64(*table.columns)
    assert mixture.agg(F.sum(key.cast("decimal(38,0)"))).first() == mixing.mix(table.repartition(3), {"a": 0.2, "b": 0.5, "absent": 0.0}).agg(F.sum(key.cast("decimal(38,0)"))).first()
    assert mixing.mix(table.limit(0), {"a": 1.0}).count() == 0
    steps = mixing.poisson_steps(3.0)
    assert steps[2] == pytest.approx(math.exp(-3) * (1 + 3 + 4.5)) and steps[-1] == pytest.approx(1)


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(300, 24)).round(3)
    vectors[50:90] = vectors[3]  # copies
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(None, [1.0]), (900, None)]
    codes = hamming.sign_codes(spark.createDataFrame(rows, "name long, vector array<double>"), "name", "vector")
    asked = list(range(0, 300, 20)) + [60, 3]
    found = hamming.nearest(codes, codes.where(F.col("id").isin(asked)), k=5).collect()
    bits = vectors > 0
    want = {(q, i, int(d), rank + 1) for q in asked for rank, (d, i) in enumerate(sorted((int((bits[q] != bits[i]).sum()), i) for i in range(300) if i != q)[:5])}
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert hamming.nearest(codes.limit(0), codes.limit(0)).count() == 0
    assert hamming.nearest(codes.where("id < 3"), codes.where("id < 1"), k=5).count() == 2


def test_no_segment_of_a_code_is_short(spark):
    rng = np.random.default_rng(7)
    codes = hamming.sign_codes(spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(rng.normal(size=(600, 64)))], "id long, v array<double>"), "id", "v")
    for values in zip(*(r.code for r in codes.collect())):  # a value that many codes share would meet them all in every probe
        assert max(collections.Counter(values).values()) < 30


def test_a_larger_table_takes_no_more_probes_a_query(spark):
    probes = []
    for size in (10_000, 50_000):
        vectors = spark.range(size).select("id", F.transform(F.sequence(F.lit(1), F.lit(64)), lambda i: F.hash("id", i).cast("double")).alias("v"))
        segments = len(hamming.sign_codes(vectors, "id", "v").first()["code"])
        probes.append(sum(math.comb(64 // segments, r) for r in range(19) for i in range(segments) if segments * r + i <= 18))
    assert probes[1] <= probes[0]


def test_urls_follow_the_longest_rule(spark):
    rules = [urls.Rule("org", "/", "allow"), urls.Rule("x.org", "/es/", "block"), urls.Rule("x.org", "/en/1", "block"), urls.Rule("com", "/de/", "block")]
    given = [None, "", "x.org/es/", "http://X.ORG/es/1?a=b", "https://www.x.org/en/123#t", "https://www.x.org/en/2", "http://x.org", "ftp://a.com/de/", "http://a.com/DE/", "http://xorg/es/", "http://x.org?u=http://a.com/de/"]
    given += [f"http://h{i}.net/es/{i}" for i in range(300)]
    table = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(given)], "page_id long, url string, host string")

    def want(url):
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fits = [r for r in rules if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        return host, path, best and best.host + best.path, best.verdict if best else "allow"

    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(table, rules).collect()}
    assert found == {i: want(u) for i, u in enumerate(given)}
    assert urls.judge(table.limit(0), rules).count() == 0
    assert {r.verdict for r in urls.judge(table, []).collect()} == {"allow"}


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"))
    member = urls.cascade(keys.where("crc32(key) % 40 = 0"), keys)
    assert keys.where(member(F.col("key")) != (F.expr("crc32(key) % 40 = 0"))).count() == 0


def test_templates(spark):
    render = chat.Template("{% for m in all %}{% if m.a == 'x' and not m.b %}[{{ 'k' + 'v' }}]{% elif m.b %}{% generation %}{{ m.a }}{% endgeneration %}{% else %}-{% endif %}{% endfor %}.", {})
    assert render(all=[{"a": "x", "b": ""}, {"a": "yy", "b": "1"}, {"a": "z", "b": ""}]) == ("[kv]yy-.", [(4, 6)])
    for wrong in ("{{ ().__class__ }}", "{{ open('x') }}", "{{ [x for x in y] }}", "{% if a %}", "{% endfor %}", "{% %}", "{{ a[0] }}"):
        with pytest.raises(ValueError):
            chat.Template(wrong)(a="")


def test_chats_read_back_as_written(spark):
    tricky = ["<|end|>", "<\\|end|>", "<\\\\|", "<", "|>", "a<|turn|>user<|says|>b", "</s>[INST]", None, "", "\n", "é😀"]
    rows = [(i % 3, i, role, text, "extra") for i, (role, text) in enumerate((r, t) for t in tricky for r in ("user", "assistant", None, "<|says|>"))]
    rows += [rows[1], (None, 0, "user", "x", "extra")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string")
    chats = chat.formatted(table).collect()
    assert len(chats) == 4
    for row in chats:
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == row.conv_id), key=lambda r: r[1])]
        assert chat.read_turns(row.formatted) == turns
        assert [chat.unescape(row.formatted[x.start : x.end]) for x in row.loss] == [t for r, t in turns if r == "assistant"]
    assert chat.digests(chat.formatted(table.limit(0))).count() == 0


def test_scanner_draws_the_smallest_hashes_of_a_large_table(spark):
    # Not only these: the words of every text are counted.
    word = "translate(string(id + 10000), '0123456789', 'abcdefghij')"
    docs = spark.range(4000).selectExpr("id AS doc_id", f"concat_ws(' ', {word}, {word}) AS text")
    every = {x.text.split()[0] for x in docs.collect()}
    assert len(every) == 4000 and secrets.scanner(docs).features.dictionary == every


def test_secrets_in_addresses_key_blocks_and_sentences(spark):
    rng = random.Random(11)
    long_texts = [speech(rng, ["ka", "to", "ri", "mo"], 9000) for _ in range(40)]
    scan = secrets.scanner(docs(spark, long_texts))  # only long texts, of which pieces are read
    assert len(scan.features.dictionary) > 100
    # Made-up keys and passwords; braces mark what must be masked.
    lines = "\n".join(base64.b64encode(rng.randbytes(48)).decode() for _ in range(4))
    parts = ".".join(base64.urlsafe_b64encode(rng.randbytes(n)).decode().rstrip("=") for n in (27, 90, 32))
    said = [
        "postgres://admin:{hT7!kPq2x}@db.test/main",
        f"Keep {{-----BEGIN RSA PRIVATE KEY-----\n{lines}\n-----END RSA PRIVATE KEY-----}} safe.",
        f"Authorization: Bearer {{{parts}}}",
        "By the way, the password is {xK9$mQ2v77} for now.",
    ]
    plain = ["the password is katorimo today", "postgres://admin:password@db.test/main", "the token was katorikatorimo", "Use katorimo.torikamo.rikatomo.mokatori here."]
    table = docs(spark, [re.sub("[{}]", "", x) for x in said] + plain)
    clean = {r.doc_id: r.text for r in secrets.redact(table, scan).collect() if r.doc_id is not None}
    assert clean == dict(enumerate([re.sub("(?s){.*}", "[secret]", x) for x in said] + plain))


def test_neighbouring_words_are_learned_from_findings():
    said = [("our zorblax ", True)] * 30 + [("our build ", False)] * 30 + [("rare ", True)]
    found = secrets.evidence(said)
    assert found["zorblax"] > 2 > -2 > found["build"] and abs(found["our"]) < 0.1 and "rare" not in found


def test_numbers_are_no_letters_and_marks_belong_to_words():
    assert [language.letters(x) for x in (None, "½ ² Ⅷ 12 _-", "\u0301")] == [b"", b"", b""]
    assert language.letters("हिन्दी, Cafe\u0301 3²!") == "हिन्दी cafe\u0301".encode()


def test_a_common_language_is_sampled_like_a_rare_one(spark):
    # Both learn from all of their texts.
    word = "translate(string(id + 10000), '0123456789', 'abcdefghij')"
    table = spark.range(3000).selectExpr("id AS doc_id", f"{word} AS text", "if(id < 2900, 'aa', 'bb') AS lang")
    every = {x.text for x in table.where("lang = 'aa'").collect()}
    found = language.dictionaries(table, size=1 << 16)
    assert len(every) == 2900 and set(found["aa"].decode().split()) == every and len(found["bb"].split()) == 100
