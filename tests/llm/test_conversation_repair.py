"""Conversation repair against a search over all edits. The conversations are made up for the tests."""

import hashlib
import random
from functools import cache

import pytest

from shopsense.llm.conversation_repair import conversation_report, repair_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place string, part int"
ROLES = {"s": "system", "u": "user", "a": "assistant"}


def cheapest(turns):
    """Least (cost, letters, turns left) for turns of (role, text, fault), by trying every edit."""

    @cache
    def rest(i, last, spare=2):
        new = "a" if last == "u" else "u"
        choices = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        if i < len(turns):
            role, text, fault = turns[i]
            cut = 3 * (fault == "truncated")
            choices.append(added(4, "D", (), rest(i + 1, last)))
            if fault not in ("blank", "duplicate"):
                if role[:1] == new or (role[:1] == "s" and last == ""):
                    choices.append(added(cut, "K", ((role, text),), rest(i + 1, role[:1])))
                choices.append(added(3 + cut, "R", ((ROLES[new], text),), rest(i + 1, new)))
        if spare:
            choices.append(added(3, "I", ((ROLES[new], ""),), rest(i, new, spare - 1)))
        return min(choices, default=(10**9, "", ()))

    def added(cost, letter, left, then):
        return cost + then[0], letter + then[1], left + then[2]

    return rest(0, "")


def by_force(made):
    white = " \t\n\v\f\r"
    for conv in {c for c, *_ in made}:
        rows = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x in made if c == conv]
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0))
        seen, turns = set(), []
        for _, role, text in rows:
            end = text.rstrip(white)
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None
            seen.add((role, text))
            turns.append((role, text, fault))
        numbers = [t for t, *_ in rows if t is not None]
        cost, audit, left = cheapest(turns)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        faults = [sum(f == name for *_, f in turns) for name in ("blank", "duplicate", "truncated")]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        text = "\n".join(f"{r}:{x}" for r, x in left)
        yield conv, gaps, *faults, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


def conversations(n, longest):
    rng = random.Random(n)
    made = []
    for conv in range(n):
        kind = rng.random()
        for turn in range(rng.randint(1, longest)):
            role = "user" if turn % 2 == 0 else "assistant"
            if rng.random() < 0.3:
                role = rng.choice(["system", "user", "assistant", "tool", None, "", "User"])
            if kind < 0.2:
                role = "system"
            text = rng.choice(["Yes.", "No!", f"Turn {turn}?", f"Say {turn}.", f"cut {turn}", f"Open {turn},\n", "", " \v", None, "hi.\n\n"])
            if rng.random() < 0.9:
                made.append((None if conv == 3 else conv, turn + 5 if rng.random() < 0.97 or turn else None, role, text))
    return made


@pytest.mark.parametrize(("n", "longest", "turns_a_part"), [(150, 9, 50_000), (60, 14, 8), (6, 60, 5)])
def test_repair_equals_brute_force(spark, n, longest, turns_a_part):
    made = conversations(n, longest)
    rows = spark.createDataFrame([(*r, "x", 1) for r in made], SCHEMA)
    repaired = repair_conversations(rows, turns_a_part)
    found = {r[0]: tuple(r) for r in conversation_report(repaired).collect()}
    expected = {r[0]: r for r in by_force(made)}
    assert found == expected
    if n == 150:
        left = {}
        for r in repaired_turns(repaired).orderBy("place", "part").collect():
            left.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
        assert {c: hashlib.sha256("\n".join(left.get(c, [])).encode()).hexdigest() for c in expected} == {c: r[-1] for c, r in expected.items()}


def test_a_long_conversation_of_one_role_spans_many_parts(spark):
    made = [(1, i, "system", f"Rule {i}.") for i in range(301)]
    repaired = repair_conversations(spark.createDataFrame([(*r, "x", 1) for r in made], SCHEMA), turns_a_part=10)
    (row,) = conversation_report(repaired).collect()
    assert (row.cost, row.audit) == (900, "K" + "R" * 300)


def test_empty_table(spark):
    none = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert none.collect() == [] and conversation_report(none).collect() == [] and repaired_turns(none).collect() == []
