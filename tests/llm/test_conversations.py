"""Conversation repair against all edit sequences in plain Python; all turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from cabcast.llm.conversations import Edits, repair_report, repaired_turns

SAID = {"user": "user", "assistant": "assistant"}


def faults(turns):
    seen, out = [], []
    for _, role, text in turns:
        kind = "blank" if not text.strip(" \t\n\r\x0b\x0c") else "duplicate" if (role, text) in seen else None
        out.append(kind or ("truncated" if text.rstrip()[-1] not in ".!?" else None))
        seen.append((role, text))
    return out


def cheapest(turns):
    """Every way to edit, turn by turn, with up to two insertions between turns."""
    wrong, found = faults(turns), []
    ends = {("", "", ()): 0}
    for i in range(len(turns) + 1):
        more = dict(ends)
        for (audit, roles, lines), cost in ends.items():
            for names in itertools.chain(itertools.product(SAID, repeat=1), itertools.product(SAID, repeat=2)):
                key = (audit + "I" * len(names), roles + "".join(n[0] for n in names), lines + tuple(f"{n}:" for n in names))
                more[key] = cost + 3 * len(names)
        more = {k: c for k, c in more.items() if re.fullmatch("(s?(ua)*u?)?", k[1])}
        if i == len(turns):
            found = [(c, k[0], k[2]) for k, c in more.items() if re.fullmatch("(s?(ua)+)?", k[1])]
            break
        _, role, text = turns[i]
        ends = {}
        for (audit, roles, lines), cost in more.items():
            ends[audit + "D", roles, lines] = cost + 4
            if wrong[i] in ("blank", "duplicate"):
                continue
            extra = 3 * (wrong[i] == "truncated")
            ends[audit + "K", roles + (role[:1] or "?"), (*lines, f"{role}:{text}")] = cost + extra
            for name in SAID:
                ends[audit + "R", roles + name[0], (*lines, f"{name}:{text}")] = cost + extra + 3
    cost, audit, lines = min(found)
    return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(), list(lines)


@pytest.fixture(scope="module")
def talks():
    draw = random.Random(5)
    texts = ["Yes.", "No!", "cut", "", " ", "Why?\n", "é."]
    talks = {i: [(t, draw.choice(["user", "assistant", "system", "tool", ""]), draw.choice(texts) + draw.choice(["", "", "x."]))
                 for t in sorted(draw.choices(range(7), k=draw.randint(1, 4)))] for i in range(90)}
    talks[900] = [(None, "user", "a."), (None, "user", "b."), (3, "assistant", "c.")]
    return {k: sorted(v, key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode())) for k, v in talks.items()}


@pytest.fixture(scope="module")
def turns(spark, talks):
    rows = [(k, t, r, x, "clash") for k, v in talks.items() for t, r, x in v]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, conv string").repartition(5)


def test_repairs_equal_brute_force(turns, talks):
    got = {r["conv_id"]: r for r in repair_report(turns).collect()}
    assert set(got) == set(talks)
    for k, rows in talks.items():
        row, wrong = got[k], faults(rows)
        assert (row["cost"], row["audit"], row["repaired_sha256"]) == cheapest(rows)[:3], rows
        assert [row[x] for x in ("blank", "duplicate", "truncated")] == [wrong.count(x) for x in ("blank", "duplicate", "truncated")]
        numbers = {t for t, _, _ in rows if t is not None}
        assert row["gaps"] == max(numbers) - min(numbers) + 1 - len(numbers)
        roles = [r[:1] for _, r, _ in rows]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(roles))


def test_repaired_turns_are_what_the_report_describes(turns, talks):
    lines = {k: [] for k in talks}
    for r in repaired_turns(turns, repair_report(turns)).orderBy("conv_id", "turn").collect():
        assert r["turn"] == len(lines[r["conv_id"]])
        lines[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    assert lines == {k: cheapest(v)[3] for k, v in talks.items()}


def test_long_conversation_and_odd_rows(spark):
    """One conversation of 20,000 turns; a null key, role and text; an empty table."""
    long = spark.range(20000).selectExpr("7 AS conv_id", "id AS turn", "IF(id % 2 = 0 OR id % 1000 = 1, 'user', 'assistant') AS role", "concat(id, '.') AS text")
    row = repair_report(long).first()
    assert (row["cost"], len(row["audit"]), row["illegal"]) == (60, 20000, 40) and row["audit"].count("R") == 20
    odd = spark.createDataFrame([(None, None, None, None), (None, 1, "user", "Hi."), (1, None, None, "x.")], "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: (r["gaps"], r["blank"], r["audit"]) for r in repair_report(odd).collect()}
    assert got == {None: (0, 1, "DKI"), 1: (0, 0, "D")}
    assert repair_report(long.limit(0)).count() == 0


def test_sequences_sort_as_their_text():
    """Sequences built apart, one of them with a forged hash, still compare by their letters."""
    def of(text, root=Edits()):
        for c in text:
            root = Edits(root, c)
        return root

    texts = ["".join(x) for n in range(5) for x in itertools.product("DK", repeat=n)]
    for a, b in itertools.product(texts, repeat=2):
        assert of(a).sorts_before(of(b)) == (a < b)
    forged = of("DDK")
    forged.hash = of("DKK").hash
    assert forged.sorts_before(of("DKK"))
