"""Line cleaning, conversation repair and the filter audit against plain versions. All texts are made up for the tests."""

import collections
import itertools
import random
import re

import pytest

from tractflow.llm import interactions, lines, queries, turns

ODD = [None, "", " \n\t", "\n\n", "É", "x" * 50_000, "a b c d e " * 2000, "a b c d e"]


def test_lines_are_judged_one_by_one():
    good = "The quick brown fox jumps over the lazy dog, and it sleeps."
    assert lines.fault(good) is None and lines.fault('He said "Stop!"') is None
    assert lines.fault("Home | News | Sport | About us | Contact") == "navigation"
    assert lines.fault("© 2020 Example Ltd. All rights reserved.") == "boilerplate"
    assert lines.fault("Please accept cookies to go on.") == "boilerplate"
    assert lines.fault("no end of a sentence here") == lines.fault("S$$$ o&&& m*** a### n%%% y***.") == "punctuation"
    other = "Every other sentence here says something else, at some length."
    found = lines.judge("\n".join([good, "Home | News | Sport | About us | Contact", "", other]))
    assert found.kept and found.text == "\n".join([good, "", other]) and 0 < found.lost < 0.3
    assert not lines.judge(good + "\n" + "words without an end " * 10).kept
    assert lines.judge(None).text is None and not lines.judge(None).kept


def test_counts_of_texts_equal_their_definitions(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(["a", "b", "É", "#", " ", " ", "\n", "\n", "\t", "\x1c", "<"], k=rng.randint(0, 80))) for _ in range(200)] + ODD
    rows = [(i, x, "clash") for i, x in enumerate(texts)] + [(0, texts[0], None), (None, "some text", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    found = lines.verdicts(table).collect()
    assert len(found) == len(rows)
    for row in found:
        text = (texts[row.doc_id] if row.doc_id is not None else "some text") or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places, repeated = collections.defaultdict(list), set()
        for i in range(len(words) - 4):
            places[tuple(words[i : i + 5])].append(i)
        for starts in places.values():
            repeated |= {i + j for i in starts for j in range(5)} if len(starts) > 1 else set()
        spoken = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(spoken) - len(set(spoken)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)
    clean = lines.cleaned(table)
    assert clean.columns == table.columns and clean.count() == sum(x.kept for x in found)
    assert lines.verdicts(table.limit(0)).count() == 0


def plain_repair(said):
    """The least (cost, audit) over all strings of the grammar, each with a full table."""
    seen, fault = set(), []
    for turn in said:
        ends = re.findall(r"[^\x20\x09-\x0D]", turn[1])
        fault.append("gone" if not ends or turn in seen else "cut" if ends[-1] not in ".!?" else "")
        seen.add(turn)
    best = (10**9, "")
    for wanted in [s + "ua" * n for n in range(len(said) + 2) for s in ("", "s") if n or not s]:
        table = {(len(said), len(wanted)): (0, "")}
        for i, j in itertools.product(range(len(said), -1, -1), range(len(wanted), -1, -1)):
            ways = [table[i, j]] if (i, j) in table else []
            if i < len(said):
                ways.append((table[i + 1, j][0] + 2, "D" + table[i + 1, j][1]))
            if j < len(wanted) and wanted[j] != "s":
                ways.append((table[i, j + 1][0] + 5, "I" + table[i, j + 1][1]))
            if i < len(said) and j < len(wanted) and fault[i] != "gone":
                cost, edits = table[i + 1, j + 1]
                cost += 5 * (fault[i] == "cut")
                if said[i][0][:1] == wanted[j]:
                    ways.append((cost, "K" + edits))
                elif wanted[j] != "s":
                    ways.append((cost + 1, "R" + edits))
            table[i, j] = min(ways, default=(10**9, "~"))
        best = min(best, table[0, 0])
    return best


def test_repairs_are_the_cheapest_and_least(spark):
    rng = random.Random(2)
    roles = ["user", "assistant", "user", "assistant", "system", "", "tool"]
    for _ in range(1500):
        said = [(rng.choice(roles), rng.choice(["a.", "b!", "c?\n", "d", "e ", "", " \t", "f.", "g."])) for _ in range(rng.randint(0, 7))]
        found = turns.repair(said)
        assert (found.cost, found.audit) == plain_repair(said), said
        assert re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in found.turns))


def test_conversations_are_repaired_in_order(spark):
    rows = [(1, 3, "assistant", "Yes."), (1, 0, "system", "Be kind."), (1, 1, "user", "Is it?"), (1, None, "user", ""), (1, 3, "assistant", "Yes.")]
    rows += [(None, 1, None, None), (2, None, "assistant", "Hello there.")]
    table = spark.createDataFrame([(*x, "clash") for x in rows], "conv_id long, turn int, role string, text string, cost string")
    ids = spark.createDataFrame([(1,), (3,), (3,)], "conv_id long")
    found = {r.conv_id: r for r in turns.repaired(table, ids).collect()}
    assert set(found) == {1, 2, 3, None}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (1, 1, 1, 0, 2, 4, "DKKKD")
    assert [tuple(x) for x in one.turns] == [("system", "Be kind."), ("user", "Is it?"), ("assistant", "Yes.")]
    assert (found[2].gaps, found[2].cost, found[2].audit) == (0, 2, "D") and found[None].blank == 1
    assert (found[3].gaps, found[3].cost, found[3].audit, found[3].turns) == (0, 0, "", [])
    digests = {r.conv_id: r.repaired_sha256 for r in queries.repaired_conversations(table, ids).collect()}
    assert digests[3] == digests[2] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert turns.repaired(table.limit(0)).count() == 0


def test_filters_in_all_orders(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["a", "b", "C", "d#", "É"] + [f"w{i}" for i in range(rng.choice((3, 400)))], k=rng.choice((3, 150, 260)))) for _ in range(60)]
    rows = [(i, rng.choice(texts[:40]) if i % 3 else texts[i % 60], rng.choice(["en", "de", None, ""])) for i in range(150)]
    rows += [(200 + i, x, "en") for i, x in enumerate(ODD)]
    known = {i: (rng.choice((0, 1, None)), rng.choice((0, 1, None))) for i in range(0, 150, 2)}
    table = spark.createDataFrame([(*x, "clash") for x in rows], "doc_id long, text string, lang string, failed string")
    labels = spark.createDataFrame([(i, *x) for i, x in known.items()], "doc_id long, quality int, toxic int")
    found = interactions.interactions(interactions.failures(table, labels)).collect()
    least = {}
    for i, text, _ in rows:
        least[text or ""] = min(i, least.get(text or "", i))

    def failing(i, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search(r"[#$%&*|]", text), i > least[text])
        return {name for name, failed in zip("ABCDE", tests) if failed}

    parts = collections.defaultdict(list)
    for i, text, lang in rows:
        parts[lang or ""].append((i, failing(i, text or "")))
    want, shares = {}, collections.Counter()
    for part, group in parts.items():
        for order in itertools.permutations("ABCDE"):
            left = group
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[1]]
                left = [x for x in left if name not in x[1]]
                late = sum(name in x[1] for x in group) - len(gone)
                alone = sum(x[1] == {name} for x in group)
                lost = [sum(known.get(i, (0, 0))[k] == 1 for i, _ in gone) for k in (0, 1)]
                want[part, "".join(order), step] = (len(left), len(gone), late, alone, *lost)
                shares[part, name] += len(gone)
    assert len(found) == len(want) == 600 * len(parts)
    for row in found:
        assert tuple(row)[3:9] == want[tuple(row)[:3]] and row.shapley == shares[row.part, row.filter_order[row.step - 1]]
    assert interactions.interactions(interactions.failures(table.limit(0), labels)).count() == 0


@pytest.mark.parametrize("failed", range(32))
def test_intervals_cover_each_order_once(failed):
    ranks = [rank for _, start, end in interactions.intervals(failed, list(range(5))) for rank in range(start, end)]
    assert sorted(ranks) == list(range(120)) * bool(failed)
