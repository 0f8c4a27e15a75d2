import itertools
import random

import numpy as np
import xxhash

from tractflow.llm import simhash
from tractflow.llm.components import components


def brute_fingerprint(text, width=3):
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_components(ids, codes, distance):
    root = list(range(len(codes)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(codes)), 2):
        if (codes[i] ^ codes[j]).bit_count() <= distance:
            root[find(i)] = find(j)
    least = {}
    for i, name in enumerate(ids):
        least[find(i)] = min(least.get(find(i), name), name)
    return {name: least[find(i)] for i, name in enumerate(ids)}


def test_fingerprints_match_the_definition(spark):
    texts = ["", " \n", "One", "one two", "A b C d", "Été là.   x y z", "a b c " * 500, None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.fingerprint % 2**64 for r in simhash.fingerprints(rows).collect()}
    assert got == {i: brute_fingerprint(t or "") for i, t in enumerate(texts)}


def test_links_find_every_pair_whatever_the_group_size(spark):
    rng = random.Random(5)
    codes = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(25):
            codes.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))))
    codes |= {5 << 50 | x for x in range(40)}  # shares its high blocks, so that blocks are divided again
    codes = sorted(codes)
    rows = spark.createDataFrame([(int(np.uint64(c).view(np.int64)),) for c in codes], "fingerprint long")
    for distance in (1, 2, 3):
        want = {frozenset(p) for p in itertools.combinations(codes, 2) if (p[0] ^ p[1]).bit_count() <= distance}
        got = {frozenset((r.a % 2**64, r.b % 2**64)) for r in simhash.links(rows, distance, trie_size=8).collect()}
        assert got == want


def test_components_of_a_long_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(100, x) for x in range(101, 140)] + [(7, 7)]
    random.Random(1).shuffle(pairs)
    got = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 140)}}


def test_near_duplicates_and_the_documents_kept(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(4000)]
    base = " ".join(rng.choices(words, k=400))
    texts = [base, base.upper(), base + " tail", " ".join(rng.choices(words, k=300)), "", None, "one", "one"]
    rows = [(10 + i, t, f"s{i}", i) for i, t in enumerate(texts)]
    rows += [rows[3], (None, "one", None, None)]  # a repeated row and one without an id
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, rows int")
    found = simhash.near_duplicates(docs).collect()
    ids, codes = zip(*[(r[0], brute_fingerprint(r[1] or "")) for r in rows if r[0] is not None])
    want = brute_components(ids, codes, 2)
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == want
    assert [r.component_id for r in found if r.doc_id is None] == [16]
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == sorted({*want.values()})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert simhash.keep_one(docs.limit(0)).count() == 0


def test_every_group_leaves_one_row_whatever_the_ids(spark):
    rng = random.Random(4)
    a, b, c, d = (" ".join(rng.choices([f"w{i}" for i in range(4000)], k=300)) for _ in range(4))
    rows = [(1, a), (2, a.upper()), (2, b), (3, b), (3, b), (None, c), (None, c.upper()), (None, a), (4, d), (4, c + " "), (5, None), (None, "")]
    rows += [(None, "alone here"), (None, "alone here")]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r.doc_id or 0, (r.text or "").lower().strip()) for r in kept)
    assert found == sorted([(1, a), (2, b), (4, c), (4, d), (5, ""), (0, "alone here")])
