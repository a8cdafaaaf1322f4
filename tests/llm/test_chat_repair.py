"""Conversation repair against a plain search over all edits. All chats are made up for the test."""

import hashlib
import random
import re

import pytest

from aerobook.llm import chat_repair

SOUND = {"": "su", "s": "u", "u": "a", "a": "u"}


def least_edits(turns):
    """Cheapest edits by dynamic programming from the last turn back: (cost, edits)."""
    after = {s: {"": (0, ""), "a": (0, ""), "s": (10, "II"), "u": (5, "I")}[s] for s in SOUND}
    for turn in reversed(turns):
        extra = 5 if turn.isupper() else 0
        use = {}
        for s in SOUND:
            ways = [(after[s][0] + 2, "D" + after[s][1])]
            if turn != "-":
                for to in SOUND[s]:
                    if to == turn.lower():
                        ways.append((after[to][0] + extra, "K" + after[to][1]))
                    elif to != "s":
                        ways.append((after[to][0] + extra + 1, "R" + after[to][1]))
            use[s] = ways
        before = {s: min(ways) for s, ways in use.items()}
        for _ in range(2):
            before = {s: min([before[s]] + [(before[to][0] + 5, "I" + before[to][1]) for to in SOUND[s] if to != "s"]) for s in SOUND}
        after = before
    return after[""]


def test_search_finds_the_least_of_the_cheapest_edits():
    rng = random.Random(1)
    for i in range(1500):
        turns = "".join(rng.choice("ssuuuuaaaaxSUAX--") for _ in range(i % 60))
        if i % 3 == 0:
            turns = "".join(c if rng.random() < 0.2 else "ua"[k % 2] for k, c in enumerate(turns))
        assert chat_repair.repair(turns) == least_edits(turns)[1], turns
    assert chat_repair.repair("ua" * 50_000) == "K" * 100_000


def report(rows):
    """Figures of one conversation from its rows (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    faults, letters, seen = [], "", set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        letters += "-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    cost, audit = least_edits(letters)
    lines, at, state = [], 0, ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else rows[at][1:]
        at += edit != "I"
        if edit != "D":
            state = role[0] if edit == "K" else SOUND[state][-1]
            lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[state]}:{text}")
            assert edit != "K" or re.match("[sua]", role)
    numbers = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(f) for f in chat_repair.FAULTS],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def chats():
    rng = random.Random(4)
    texts = ["Yes.", "No!", "Why?", "So", "", None, " \t", "é ", "Hm. \n", " ", "a\nb."]
    found = {c: [(rng.choice([None, *range(12)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None, "User"]),
                  rng.choice(texts)) for _ in range(rng.randint(1, 9))] for c in range(300)}
    found[300] = [(i // 2, "user" if i % 2 else "assistant", f"{i} {'long ' * (i == 7) * 400_000}.") for i in range(3000)]
    found[301] = [(5, "user", "Yes.")] * 40
    return found


def test_reports_equal_plain_search(spark, chats):
    rows = [(c, *row, "x", 1) for c, own in chats.items() for row in own]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string, place int")
    got = chat_repair.repair_reports(chat_repair.edit_turns(chat_repair.find_faults(messages))).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {c: report(own) for c, own in chats.items()} and len(got) == len(chats)


def test_empty_table(spark):
    messages = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_repair.repair_reports(chat_repair.edit_turns(chat_repair.find_faults(messages))).collect() == []
