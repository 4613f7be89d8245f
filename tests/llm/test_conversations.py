"""Repaired conversations against a search over all edits.  All turns are made up, faults on purpose."""

import hashlib
import heapq
import random

from plancast.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, id string, audit int"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """Faults, cost, edits and result of one conversation, cheapest and then least edits first."""
    seen, faults = set(), []
    for row in rows:
        text = row[1].strip(conversations.SPACE)
        faults.append("blank" if not text else "duplicate" if row in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(row)
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, turns = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return [faults.count(f) for f in ("blank", "duplicate", "truncated")], cost, edits, turns
        if (at, last) in done:
            continue
        done.add((at, last))
        for role in ("user", "assistant"):
            if role[0] in FOLLOWS[last]:
                heapq.heappush(heap, (cost + 3, edits + "I", at, role[0], (*turns, (role, ""))))
        if at < len(rows):
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last, turns))
            if faults[at] not in ("blank", "duplicate"):
                more, (own, text) = cost + 3 * (faults[at] == "truncated"), rows[at]
                if own[:1] and own[:1] in FOLLOWS[last]:
                    heapq.heappush(heap, (more, edits + "K", at + 1, own[0], (*turns, (own, text))))
                for role in ("user", "assistant"):
                    if role[0] in FOLLOWS[last]:
                        heapq.heappush(heap, (more + 3, edits + "R", at + 1, role[0], (*turns, (role, text))))


def test_repairs_are_the_cheapest(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BATCH_ROWS", 50)
    pick = random.Random(4)
    roles = ["user", "assistant"] * 5 + ["system", "tool", "", None]
    texts = ["Yes.", "Why?", "no end", "", " \t", None, "Go on!\n", "More. ", "né"]
    rows, by_id = [], {}
    for conv in range(150):
        for turn in sorted(pick.sample(range(40), pick.choice([1, 2, 3, 5, 9, 30]))):
            row = (pick.choice(roles), pick.choice(texts) if pick.random() < 0.4 else f"Turn {turn}.")
            rows.append((conv, turn, *row, "x", 1))
            by_id.setdefault(conv, []).append((turn, *(" " if c is None else c for c in row)))
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: r for r in conversations.repair_report(table).collect()}
    assert found.keys() == by_id.keys()
    turns = {}
    for r in conversations.repaired_turns(table, conversations.audits(table)).collect():
        turns.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
    for conv, held in by_id.items():
        counts, cost, edits, repaired = cheapest([x[1:] for x in held])
        got = found[conv]
        assert (counts, cost, edits) == ([got.blank, got.duplicate, got.truncated], got.cost, got.audit)
        assert got.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
        assert [x[1:] for x in sorted(turns.get(conv, []))] == list(repaired)
        numbers = [x[0] for x in held]
        assert got.gaps == max(numbers) - min(numbers) + 1 - len(set(numbers))
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(held, held[1:])]
        assert got.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_missing_turns_and_ids(spark):
    rows = [(None, None, "user", "One."), (None, 5, "assistant", "Two."), (None, 8, "user", "Three."), (1, None, None, None)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = {r.conv_id: (r.gaps, r.cost, r.audit) for r in conversations.repair_report(table).collect()}
    assert found == {None: (2, 3, "KKKI"), 1: (0, 4, "D")}


def test_a_long_conversation_and_an_empty_table(spark):
    rows = [(1, k, "ua"[k % 2], f"{k}.", "x", 1) for k in range(30_000)]
    found = conversations.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.cost, r.audit) for r in found] == [(0, "K" * 30_000)]
    assert conversations.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
