"""Conversation repair against a search over all edits, on conversations made up for these tests."""

import hashlib
import heapq
import random
import re

import pytest

from wardlens.llm import conversation_repair as repair

ROLES = ["user", "assistant", "system", "tool", "", None, "u"]
LINES = ["Yes.", "No!", "Why? ", "cut off", "", " \n", None, "Well."]
SOUND = re.compile(r"(s?(ua)+)?")


def plain_repair(rows):
    """Least cost, least string of edits and repaired turns for rows (role, text, must go, breaks off)."""
    follows = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, turns = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, edits, turns
        if (i, last) in done:
            continue
        done.add((i, last))
        options = [(5, "I", i, new, "") for new in ("user", "assistant")]
        if i < len(rows):
            role, text, must_go, broken = rows[i]
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, last, turns))
            if not must_go:
                options.append((5 * broken, "K", i + 1, role, text))
                options += [(1 + 5 * broken, "R", i + 1, new, text) for new in ("user", "assistant")]
        for more, edit, at, role, text in options:
            if role[:1] in follows[last]:
                heapq.heappush(heap, (cost + more, edits + edit, at, role[0], (*turns, (role, text))))


def expected(rows):
    """What a conversation of rows (turn, role, text) in their order should give."""
    seen, faults, marked = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, []
    for _, role, text in rows:
        role, text = role or "", text or ""
        if not text.strip():
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = "truncated" if text.rstrip()[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        marked.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(marked, marked[1:])]
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, edits, turns = plain_repair(tuple(marked))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()
    return (gaps, *faults.values(), sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, digest), turns


@pytest.fixture(scope="module")
def conversations():
    """Rows (turn, role, text) of each conversation; turn numbers repeat only for equal rows."""
    rng = random.Random(5)
    out = {None: [(0, "user", "Hello."), (1, "assistant", "Hi.")]}
    for i in range(400):
        turns = sorted(rng.sample(range(20), rng.randrange(1, 11)))
        rows = [(t, rng.choice(ROLES[: rng.choice([2, 7])]), rng.choice(LINES)) for t in turns]
        if i % 3 == 0:
            rows.insert(0, (None, *rows[0][1:]))
            rows += [rows[-1]] * 2
        out[i] = rows
    return out


@pytest.fixture(scope="module")
def turns(spark, conversations):
    rows = [(i, *row, "clash") for i, own in conversations.items() for row in own]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(6)


def test_cheapest_edits(turns, conversations):
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_digests(turns).collect()}
    assert got.keys() == conversations.keys()
    for i, rows in conversations.items():
        assert got[i] == expected(rows)[0], rows


def test_repaired_turns_are_sound(turns, conversations):
    kept = {}
    for r in repair.repaired_turns(turns, repair.find_repairs(turns)).orderBy("conv_id", "turn").collect():
        assert r.turn == len(kept.setdefault(r.conv_id, []))
        kept[r.conv_id].append((r.role, r.text))
    for i, rows in conversations.items():
        own = kept.get(i, [])
        assert tuple(own) == expected(rows)[1] and SOUND.fullmatch("".join(role[0] for role, _ in own))


def test_long_conversation_and_none(spark, turns):
    long = spark.range(30_001).selectExpr(
        "7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text"
    )
    found = repair.find_repairs(long).first()
    assert (found.cost, found.audit) == (2, "K" * 30_000 + "D")
    assert repair.repair_digests(turns.where("false")).count() == 0
