"""Repairs against a search over all edits; all turns here are made up for the test."""
import hashlib
import heapq
import random
import re
from collections import defaultdict

import numpy as np

from tablewright.llm import repair

ROWS = "conv_id long, turn long, role string, text string, cost string"
FULL = re.compile("(s?(ua)+)?")


def faults(turns):
    """First fault of each turn ``(role, text)``."""
    out, seen = [], set()
    for role, text in turns:
        last = text.rstrip("\x20\x09\x0a\x0b\x0c\x0d")[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """``(cost, edits, repaired)`` by trying out all edits, cheapest and then least first."""
    found = faults(turns)
    queue, seen = [(0, "", 0, ())], set()
    while queue:
        cost, edits, at, new = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in new)
        if at == len(turns) and FULL.fullmatch(initials):
            return cost, edits, list(new)
        if (at, initials[-1:], len(initials) == 1) in seen or not any(FULL.fullmatch(initials + end) for end in ("", "a", "ua")):
            continue
        seen.add((at, initials[-1:], len(initials) == 1))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, edits + "I", at, (*new, (role, ""))))
        if at < len(turns):
            (role, text), fault = turns[at], found[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, new))
            if fault not in ("blank", "duplicate"):
                heapq.heappush(queue, (cost + (fault == "truncated"), edits + "K", at + 1, (*new, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 2 + (fault == "truncated"), edits + "R", at + 1, (*new, (other, text))))


def plain(rows, ids):
    """The digests of each conversation from rows ``(conv_id, turn, role, text)``."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    out = []
    for conv in ids:
        own = sorted(turns[conv])
        said = [(role, text) for *_, role, text in own]
        known, found = [t for there, t, *_ in own if there], faults(said)
        cost, edits, new = cheapest(said)
        illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(said, said[1:]))
        out.append((conv, max(known) - min(known) + 1 - len(set(known)) if known else 0, *(found.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits,
                    hashlib.sha256("\n".join(f"{r}:{t}" for r, t in new).encode()).hexdigest()))
    return sorted(out, key=str)


def made(seed, conversations, turns):
    r = random.Random(seed)
    rows = []
    for conv in range(conversations):
        for turn in range(r.randrange(turns)):
            role = r.choice(["user", "assistant"] * 5 + ["system", "tool", "", None])
            rows.append((conv, r.choice([turn] * 8 + [turn + 1, None]), role, r.choice(["Yes.", "No!", "é ü?\n", "cut", "", " \t", None] + [f"Text {turn}."] * 9)))
            rows += rows[-1:] * r.choice([0] * 9 + [1, 3])
    return rows


def test_short_conversations(spark):
    rows = made(1, 300, 9) + [(None, 0, "user", "Hello."), (None, 1, "user", "Hello.")]
    ids = [*range(301), None]
    got = repair.repair_digests(spark.createDataFrame([(*r, "own") for r in rows], ROWS), spark.createDataFrame([(i,) for i in ids + [3]], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=str) == plain(rows, ids)
    assert repair.repair_digests(spark.createDataFrame([], ROWS), spark.createDataFrame([], "conv_id long")).count() == 0


def test_long_conversations_in_chunks(spark, monkeypatch):
    """Chunks of one to three turns, so that guesses are often wrong and fix-ups pass on to the chunks before."""
    rows = made(2, 25, 40)
    df, ids = spark.createDataFrame([(*r, "own") for r in rows], ROWS), spark.createDataFrame([(i,) for i in range(25)], "conv_id long")
    whole = repair.repair_conversations
    for size in (1, 3):
        monkeypatch.setattr(repair, "repair_conversations", lambda rows: whole(rows, size))
        assert sorted(map(tuple, repair.repair_digests(df, ids).collect()), key=str) == plain(rows, range(25))


def test_costs_of_another_guess_are_reused():
    r = random.Random(3)
    roles, found = [r.choice(["user", "assistant", "tool"]) for _ in range(500)], [r.choice([0, 0, 0, repair.BLANK, repair.BROKEN]) for _ in range(500)]
    guess = repair.backward(roles, found, [1] * 500, repair.END)
    for behind in ([9, 0, 4, 1], [0, 0, 0, 0], [3, 7, 5, 3]):
        assert (repair.backward(roles, found, [1] * 500, behind, guess) == repair.backward(roles, found, [1] * 500, behind)).all()
    assert np.ptp(repair.backward(roles, found, [1] * 500, [9, 0, 4, 1])[0] - guess[0]) == 0
