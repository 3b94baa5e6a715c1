"""Repairs of small conversations.  All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from itertools import groupby

from flowlake.llm import conversations
from flowlake.llm.conversations import repair_plans, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, name string, conv string"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain(turns):
    """Faults and the cheapest, alphabetically first edits, by a search over all plans in order of cost."""
    turns = sorted(((t is not None, t or 0), r or "", x or "") for t, r, x in turns)
    faults, seen = [], set()
    for _, role, text in turns:
        words = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            break
        if (at, last) in done:
            continue
        done.add((at, last))
        other = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[other]
        heapq.heappush(heap, (cost + 5, audit + "I", at, other, (*out, name + ":")))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, last, out))
            if faults[at] in ("", "truncated"):
                more = 5 if faults[at] else 0
                heapq.heappush(heap, (cost + 1 + more, audit + "R", at + 1, other, (*out, f"{name}:{text}")))
                if (last, role[:1]) in NEXT:
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, role[:1], (*out, f"{role}:{text}")))
    numbers = {t for (known, t), _, _ in turns if known}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            illegal, cost, audit), out


def made_up(conversations_count, longest, seed=3):
    pick = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None, "u2"]
    texts = ["Yes.", "No!", "Why?", "Because", "", " \n", None, "So.  ", "Über.", "a b"]
    return [(c, pick.choice([t, t, t, t + 2, None]), pick.choice(roles), pick.choice(texts), "x", "y")
            for c in range(conversations_count) for t in range(pick.randint(1, longest))]


def test_repairs_equal_a_search_over_all_plans(spark):
    rows = made_up(300, 9)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(7)
    rows.sort(key=lambda r: r[0])
    expected = {c: plain([r[1:4] for r in own]) for c, own in groupby(rows, key=lambda r: r[0])}
    every = turns.select("conv_id").union(spark.createDataFrame([(-1,)], "conv_id long"))
    got = {r[0]: tuple(r)[1:] for r in repair_report(turns, every).collect()}
    digest = hashlib.sha256
    assert got.pop(-1) == (0, 0, 0, 0, 0, 0, "", digest(b"").hexdigest())
    # Turns of one number are told apart by a digest of their text, so only conversations without such ties are compared.
    clear = {c for c, own in groupby(rows, key=lambda r: r[0])
             if len({(r[1], r[2] or "") for r in own}) == sum(r[0] == c for r in rows)}
    assert len(clear) > 150 and got.keys() == expected.keys()
    for c in clear:
        assert got[c] == (*expected[c][0], digest("\n".join(expected[c][1]).encode()).hexdigest())
    turn_rows = sorted(repaired_turns(turns).collect())
    texts = {c: tuple(f"{r['role']}:{r['text']}" for r in own) for c, own in groupby(turn_rows, key=lambda r: r["conv_id"])}
    assert all(texts.get(c, ()) == expected[c][1] for c in clear)


def test_a_long_conversation_is_carried_over_batches(spark):
    rows = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.", "x", "y") for t in range(30_001)]
    rows += [(2, 5, "user", "Hello there.", "x", "y"), (None, 1, "assistant", "No id.", "x", "y")]
    got = {r["conv_id"]: r["audit"] for r in repair_plans(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: "K" * 30_000 + "D", 2: "D", None: "D"}


def test_the_way_back_is_read_from_the_scratch_file_in_blocks(monkeypatch):
    def audit():
        plan = conversations._Plan()
        for t in reversed(range(5_000)):
            plan.add(t, "suau"[t % 4], ".", t % 7 == 3)
        return plan.row()

    at_once = audit()
    monkeypatch.setattr(conversations, "HELD_BYTES", 300)
    assert audit() == at_once


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, 0, "user", "Hi.", "x", "y")] * 3 + [(1, 1, "assistant", "Hi.", "x", "y")]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in repair_plans(turns).collect()] == [(1, 0, 0, 2, 0, 2, 4, "KDDK")]
    assert repair_plans(turns.limit(0)).collect() == [] and repaired_turns(turns.limit(0)).collect() == []
