"""Conversation repair against a search of all edits; the dialogues are made up."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

from cartwise.llm.conversation_repair import Trails, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, conversation string, part int, place int, fault string"
COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def table(spark, rows):
    """Turns with further columns whose names clash with the operator's own."""
    return spark.createDataFrame([(*r, "x", None, 1, "y") for r in rows], SCHEMA)


def expected(turns):
    """Report of one conversation, by trying every edit of every turn and every insertion."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t))
    faults, seen = [], set()
    for _, role, text in turns:
        words = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    best = (0, "", []) if not turns else None
    inserts = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    choices = [["D"] if f in ("blank", "duplicate") else ["D", "K", "user", "assistant"] for f in faults]
    for edits in product(*choices):
        for added in product(inserts, repeat=len(turns) + 1):
            audit, cost, out = "I" * len(added[0]), 3 * len(added[0]), [(r, "") for r in added[0]]
            for (_, role, text), fault, edit, more in zip(turns, faults, edits, added[1:]):
                audit += (edit if edit in "DK" else "R") + "I" * len(more)
                cost += 3 * len(more) + (4 if edit == "D" else (edit != "K") * 3 + (fault == "truncated") * 3)
                if edit != "D":
                    out.append((role if edit == "K" else edit, text))
                out += [(r, "") for r in more]
            if (best is None or (cost, audit) < best[:2]) and all(r for r, _ in out) and re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in out)):
                best = cost, audit, out
    numbers = {t for t, _, _ in turns if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs), *best[:2],
        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in best[2]).encode()).hexdigest(),
    )


def drawn(seed, count, most):
    random.seed(seed)
    return [
        (c, random.choice([None, 0, 1, 2, 3, 5, 9]), random.choice(["system", "user", "user", "assistant", "assistant", None, "", "tool"]),
         random.choice([None, " \t", "Yes.", "No!\n", "Why", "So?", "é."]))
        for c in range(count) for _ in range(random.randint(1, most))
    ]


def test_cheapest_repair(spark):
    rows = drawn(3, 60, 3) + [(100, t, r, x) for t, r, x in [(1, "user", "Hi."), (2, "user", "Hi"), (4, "assistant", "Ho."), (4, "assistant", "Ho.")]]
    conversations = defaultdict(list)
    for conversation, *turn in rows:
        conversations[conversation].append(tuple(turn))
    edits = repair_conversations(table(spark, rows))
    got = {r.conv_id: tuple(r[c] for c in COLUMNS) for r in repair_report(edits).collect()}
    assert got == {c: expected(turns) for c, turns in conversations.items()}


def test_long_conversations_are_repaired_in_parts(spark):
    """Parts of two turns give the same edits as whole conversations."""
    random.seed(8)
    rows = drawn(5, 30, 40) + [(50, i // 3, random.choice(["user", "assistant"]), f"{i % 400}{random.choice('.!?x')}") for i in range(3000)]
    whole = {r.conv_id: tuple(r[c] for c in COLUMNS) for r in repair_report(repair_conversations(table(spark, rows))).collect()}
    cut = {r.conv_id: tuple(r[c] for c in COLUMNS) for r in repair_report(repair_conversations(table(spark, rows), part_bits=1)).collect()}
    assert len(whole) == 31 and cut == whole


def test_trails_compare_like_strings():
    random.seed(2)
    trails, made = Trails(), {0: ""}
    for _ in range(400):
        parent, edit = random.choice(list(made)), random.choice("DK")
        made[trails.add(parent, edit)] = made[parent] + edit
    assert len(set(made.values())) == len(made)
    assert all(trails.letters(n) == text for n, text in made.items())
    for a, b in zip(random.choices(list(made), k=3000), random.choices(list(made), k=3000)):
        assert trails.less(a, b) == (made[a] < made[b])


def test_odd_conversations(spark):
    assert repair_report(repair_conversations(table(spark, []))).count() == 0
    rows = [(None, 1, "user", "Hi."), (1, None, None, None), (2, 1, "user", "word " * 200_000 + "."), (2, 2, "assistant", "Ok.")]
    got = {r.conv_id: r.audit for r in repair_report(repair_conversations(table(spark, rows))).collect()}
    assert got == {1: "D", 2: "KK"}
