"""Conversation repair against a search through all edits. All turns here are made up for the test."""

import hashlib
import itertools
import random
import re

from pollengrid.llm.conversation_repair import repair_conversations, repair_report

SOUND = re.compile(r"(s?(ua)+)?")
ROLES = {"u": "user", "a": "assistant"}
TURNS = "conv_id long, turn long, role string, text string"


def faults_of(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        said = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def cheapest(turns):
    """(cost, audit, repaired lines) by trying every edit of every turn with up to two inserted turns before each."""
    inserted = [[(3, "I", r, "") for r in roles] for n in range(3) for roles in itertools.product("ua", repeat=n)]
    slots = []
    for (_, role, text), fault in zip(turns, faults_of(turns)):
        extra = 3 * (fault == "truncated")
        edits = [(4, "D", None, text)]
        if fault not in ("blank", "duplicate"):
            edits += [(extra, "K", role, text), (3 + extra, "R", "u", text), (3 + extra, "R", "a", text)]
        slots.append([[*before, edit] for before in inserted for edit in edits])
    best = None
    for choice in itertools.product(*slots, inserted):
        edits = [e for part in choice for e in part]
        kept = [e for e in edits if e[2] is not None]
        if SOUND.fullmatch("".join(e[2][:1] or "?" for e in kept)):
            found = (sum(e[0] for e in edits), "".join(e[1] for e in edits), [f"{ROLES.get(e[2], e[2])}:{e[3]}" for e in kept])
            best = found if best is None else min(best, found)
    return best


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(3)
    talks = {0: [(None, "user", "Hi."), (None, "user", "Hi."), (4, "", "Who?")], 1: [(5, "system", "Be kind."), (9, "assistant", "")]}
    for k in range(2, 60):
        said = [(rng.randint(0, 4), rng.choice(["user", "user", "assistant", "assistant", "system", "tool"]), rng.choice(["Yes.", "No!", "And", "So?\n", " \t", "A. b"])) for _ in range(rng.randint(1, 3))]
        talks[k] = sorted(said)
    rows = [(k, *t) for k, turns in talks.items() for t in turns]
    rng.shuffle(rows)
    rows += [(None, 1, "user", "Nobody's.")]
    got = {r["conv_id"]: r for r in repair_report(spark.createDataFrame(rows, TURNS)).collect()}
    assert got.keys() == talks.keys()
    for k, turns in talks.items():
        cost, audit, lines = cheapest(turns)
        assert (got[k]["cost"], got[k]["audit"]) == (cost, audit), turns
        assert got[k]["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        faults, numbers = faults_of(turns), {t for t, _, _ in turns if t is not None}
        assert [got[k][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got[k]["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert got[k]["illegal"] == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))


def test_long_conversations_keep_their_texts(spark):
    turns = [(7, n, "user" if n % 2 == 0 else "assistant", f"Turn {n}.") for n in range(5000) if n != 3000]
    edits = repair_conversations(spark.createDataFrame(turns, TURNS)).orderBy("place").collect()
    assert sum(e["cost"] for e in edits) == 3
    repaired = [(e["new_role"], e["text"]) for e in edits if e["new_role"]]
    assert [r for r, _ in repaired] == ["user", "assistant"] * 2500
    assert [t for _, t in repaired if t] == [t[3] for t in turns]


def test_odd_columns_and_empty_tables(spark):
    rows = [(1, 0, None, None, "x"), (1, 1, "user", "Long. " * 50_000, "y"), (1, 2, "assistant", "Fine.", "z")]
    report = repair_report(spark.createDataFrame(rows, TURNS + ", place string")).collect()
    assert [(r["blank"], r["cost"], r["audit"]) for r in report] == [(1, 4, "DKK")]
    assert repair_report(spark.createDataFrame([], TURNS)).collect() == []
