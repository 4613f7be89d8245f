"""Repairs conversations whose turns are out of order, empty, repeated or of the wrong role.

A sound conversation has an optional system turn and then user and assistant turns in
alternation.  The cheapest edits that lead there are found by dynamic programming over
(row, place in the pattern); among equally cheap ones the alphabetically least sequence
counts.  Every node of the optimal edits is ranked by its next 1, 2, 4, ... edits, and the
pointers doubled on the way spell the path.

The first pass shuffles a few bytes per row, the second the texts, which are read as a
stream in turn order: no task holds the texts of a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.llm.tables import saved

#: White space in the sense of this module.
SPACE = " \t\n\x0b\x0c\r"
#: Costs of an edit, and of leaving a turn that ends without a full stop.
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
#: Conversations are solved together until they have so many rows.
BATCH_ROWS = 1 << 16

# Places in the pattern: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
_NEXT = (2, 2, 3, 2)  # where a new user or assistant turn leads
_KEEP = {0: (1, 2, None), 1: (None, 2, None), 2: (None, None, 3), 3: (None, 2, None)}  # by initial s, u, a
_AT_END = (0, 2 * INSERT, INSERT, 0)
_EDITS = " DIKR"
_MUST, _OPEN = 4, 8  # flags of a row beside its initial

_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class _Costs:
    """Least costs from each place to the end, as states that rows lead from one to another."""

    def __init__(self):
        self.costs, self.numbers = [_AT_END], {_AT_END: 0}
        self.steps: dict[int, int] = {}
        # Per step: costs of all places together, and the least optimal edit of each with where it leads.
        self.added = [0]
        self.edit = [[0, 2, 2, 0]]
        self.leads = [[0, 2, 3, 3]]  # the same layer; from 4 on the next one
        self.state = [0]

    def step(self, state: int, row: int) -> int:
        after, open_ = self.costs[state], UNFINISHED if row & _OPEN else 0
        ways: list[list[tuple[int, int, int]]] = []
        for place in range(4):
            found = [(DELETE + after[place], 1, 4 + place)]
            if not row & _MUST:
                kept = _KEEP[place][row & 3] if row & 3 < 3 else None
                if kept is not None:
                    found.append((open_ + after[kept], 3, 4 + kept))
                found.append((REROLE + open_ + after[_NEXT[place]], 4, 4 + _NEXT[place]))
            ways.append(found)
        least = [min(found)[0] for found in ways]
        for place in range(4):
            ways[place].append((INSERT + least[_NEXT[place]], 2, _NEXT[place]))
        # An insertion can follow one: from the start or a system turn to user, then assistant.
        for place in (0, 1):
            ways[place].append((2 * INSERT + least[3], 2, 2))
        best = [min(found) for found in ways]
        low = min(x[0] for x in best)
        target = tuple(x[0] - low for x in best)
        if target not in self.numbers:
            self.numbers[target] = len(self.costs)
            self.costs.append(target)
        self.state.append(self.numbers[target])
        self.added.append(low)
        self.edit.append([x[1] for x in best])
        self.leads.append([x[2] for x in best])
        self.steps[state << 4 | row] = len(self.state) - 1
        return len(self.state) - 1


def least_audits(rows: np.ndarray, first: np.ndarray, known: _Costs | None = None) -> tuple[np.ndarray, list[str]]:
    """Cost and edits of each conversation.

    ``rows`` holds a code per row (initial 0 system, 1 user, 2 assistant, 3 other; plus flags),
    ``first`` where each conversation starts, and the end of the last.
    """
    known = known or _Costs()
    codes, steps, state_of = rows.tolist(), known.steps, known.state
    bounds = first.tolist()
    layers = np.zeros(len(codes) + len(bounds) - 1, np.int64)
    at = len(layers) - 1
    for low, high in zip(reversed(bounds[:-1]), reversed(bounds[1:])):
        state, at = 0, at - 1  # a layer behind the last row, with step 0
        for code in reversed(codes[low:high]):
            found = steps.get(state << 4 | code)
            if found is None:
                found = known.step(state, code)
            layers[at] = found
            state, at = state_of[found], at - 1
    start = first[:-1] + np.arange(len(first) - 1)
    cost = np.add.reduceat(np.array(known.added)[layers], start) if len(start) else start
    cost = cost + np.array([known.costs[known.state[x]][0] for x in layers[start].tolist()], np.int64)

    # Nodes are four places in each layer; each points along its least optimal edit.
    edit = np.array(known.edit, np.int8)[layers].ravel()
    target = np.array(known.leads, np.int64)[layers].ravel() + np.repeat(4 * np.arange(len(layers)), 4)
    rank, pointers = edit.astype(np.int64), [target]
    while (edit[target] > 0).any():
        # Ranks by twice as many edits: those so far, then those from where they lead.
        _, rank = np.unique(rank * (rank.max() + 1) + rank[target], return_inverse=True)
        target = target[target]
        pointers.append(target)
    # Equal ranks are equal edits: each sequence is spelled once.
    _, shown, which = np.unique(rank[4 * start], return_index=True, return_inverse=True)
    node, path, place = 4 * start[shown], np.arange(len(shown)), np.zeros(len(shown), np.int64)
    live = edit[node] > 0
    node, path, place = node[live], path[live], place[live]
    for power in reversed(range(len(pointers))):
        further = pointers[power][node]
        live = edit[further] > 0
        node = np.concatenate([node, further[live]])
        path, place = np.concatenate([path, path[live]]), np.concatenate([place, place[live] + (1 << power)])
    order = np.lexsort([place, path])
    letters = np.frombuffer(_EDITS.encode(), np.uint8)[edit[node[order]]].tobytes().decode()
    ends = np.searchsorted(path[order], np.arange(len(shown) + 1)).tolist()
    spelled = [letters[a:b] for a, b in zip(ends, ends[1:])]
    return cost, [spelled[k] for k in which.tolist()]


def _numbers(column: pa.Array, null: int = 0) -> np.ndarray:
    return column.fill_null(null).to_numpy(zero_copy_only=False)


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations' rows in order to one row each, solved a batch of conversations at a time."""
    known = _Costs()

    def solve(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        first = np.append(starts, len(table))
        group = np.repeat(np.arange(len(starts)), np.diff(first))
        initial, blank, open_ = (_numbers(table[c].combine_chunks()) for c in ("initial", "blank", "open"))
        blank, open_ = blank.astype(bool), open_.astype(bool)
        # Of rows with equal role and text, all but the first repeat it.
        h, g = _numbers(table["h"].combine_chunks()), _numbers(table["g"].combine_chunks())
        order = np.lexsort([np.arange(len(h)), g, h, group])
        same = np.zeros(len(h), bool)
        a, b = order[1:], order[:-1]
        same[a] = (h[a] == h[b]) & (g[a] == g[b]) & (group[a] == group[b])
        duplicate = same & ~blank
        truncated = open_ & ~blank & ~duplicate
        cost, audit = least_audits(initial + _MUST * (blank | duplicate) + _OPEN * truncated, first, known)
        follows = np.array([[0, 1, 0, 0], [0, 0, 1, 0], [0, 1, 0, 0], [0, 0, 0, 0]], bool)
        illegal = np.zeros(len(h), np.int64)
        illegal[1:] = ~follows[initial[:-1], initial[1:]] & (group[1:] == group[:-1])
        count = lambda x: np.add.reduceat(x.astype(np.int64), starts)
        # Turns are sorted, nulls first, so distinct ones and the span show at the borders.
        turn, told = _numbers(table["turn"].combine_chunks()), table["turn"].combine_chunks().is_valid().to_numpy(False)
        new = told.copy()
        new[1:] &= (turn[1:] != turn[:-1]) | ~told[:-1] | (group[1:] != group[:-1])
        lowest = turn[np.minimum(first[:-1] + count(~told), first[1:] - 1)]
        gaps = np.where(count(told) > 0, turn[first[1:] - 1] - lowest + 1 - count(new), 0)
        columns = [gaps, count(blank), count(duplicate), count(truncated), count(illegal), cost, audit]
        ids = table["id"].combine_chunks().take(pa.array(starts))
        names = ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        return pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names)

    waiting: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        waiting.append(batch)
        rows += len(batch)
        if rows >= BATCH_ROWS:
            table = pa.Table.from_batches(waiting)
            starts = _starts(table)
            if len(starts) > 1:  # the last conversation can go on
                yield solve(table.slice(0, starts[-1]), starts[:-1])
                waiting = table.slice(starts[-1]).combine_chunks().to_batches()
                rows = len(table) - starts[-1]
    if rows:
        table = pa.Table.from_batches(waiting)
        yield solve(table, _starts(table))


def _starts(table: pa.Table) -> np.ndarray:
    new = _numbers(table["new"].combine_chunks()).astype(bool)
    new[0] = True
    return np.flatnonzero(new)


def _rows(conversations: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(" "))
    role = F.coalesce(F.col(role_column), F.lit(" "))
    rows = conversations.select(
        F.col(id_column).alias("id"), F.col(turn_column).cast("long").alias("turn"), role.alias("role"), text.alias("text")
    )
    return rows.withColumns({"h": F.xxhash64("role", "text"), "g": F.xxhash64("text", "role")})


def audits(
    conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Faults and cheapest edits of every conversation.

    Returns ``<id>, gaps, blank, duplicate, truncated, illegal, cost, audit``.  ``gaps`` are
    missing turn numbers, ``illegal`` neighbours whose roles may not follow each other; of the
    others each row's first fault counts.  ``audit`` has a letter per edit: K keeps a row, R
    gives it another role, D deletes it, I inserts an empty turn.

    Null roles and texts read as one space, null turns come first, and rows of one turn stand
    in a fixed order by role and hash.  Rows without an id are one conversation.  An empty
    table gives an empty result.
    """
    rows = _rows(conversations, id_column, turn_column, role_column, text_column)
    ends = F.rtrim("text", F.lit(SPACE))
    initial = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.substring("role", 1, 1)), F.lit(0))
    codes = rows.select(
        "id", "turn", "h", "g", "role",
        F.when(initial > 0, initial - 1).otherwise(3).cast("long").alias("initial"),
        (ends == "").cast("byte").alias("blank"),
        (~F.substring(ends, -1, 1).isin(".", "!", "?")).cast("byte").alias("open"),
    )
    codes = _in_order(codes).drop("role")
    found = codes.mapInArrow(_marked(_audited), f"id {dict(rows.dtypes)['id']}, {_REPORT}")
    return found.withColumnRenamed("id", id_column)


def _in_order(rows: DataFrame) -> DataFrame:
    first = [F.col(c).asc_nulls_first() for c in ("id", "turn", "role", "h", "g")]
    return rows.repartition("id").sortWithinPartitions(*first)


def _marked(run):
    """Tell ``run`` where another id starts (``new``), across the borders of batches."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each():
            before = None
            for batch in batches:
                if not len(batch):
                    continue
                ids = batch.column("id")
                numbers = pa.concat_arrays([ids.slice(0, 1) if before is None else before, ids]).dictionary_encode("encode").indices
                numbers = numbers.to_numpy(zero_copy_only=False)
                new = numbers[1:] != numbers[:-1]
                new[0] |= before is None
                before = ids.slice(len(ids) - 1)
                yield batch.append_column("new", pa.array(new.astype(np.int8)))

        return run(each())

    return marked


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits, which come ahead of its rows, to the rows."""
    edits, at, place, last = "", 0, 0, ""
    for batch in batches:
        out: tuple[list, ...] = ([], [], [], [])

        def add(row: int, role: str, text: str) -> None:
            nonlocal place, last
            for column, value in zip(out, (row, place, role, text)):
                column.append(value)
            place, last = place + 1, role[:1]

        other = lambda: "assistant" if last == "u" else "user"
        columns = (batch.column(c).to_pylist() for c in ("new", "audit", "role", "text"))
        for row, (new, audit, role, text) in enumerate(zip(*columns)):
            if new:
                edits, at, place, last = audit, 0, 0, ""
            else:
                edit, at = edits[at], at + 1
                if edit != "D":
                    add(row, role if edit == "K" else other(), text)
            while edits[at : at + 1] == "I":
                add(row, other(), "")
                at += 1
        ids = batch.column("id").take(pa.array(out[0], pa.int64()))
        rest = [pa.array(out[1], pa.int64()), pa.array(out[2], pa.string()), pa.array(out[3], pa.string())]
        yield pa.RecordBatch.from_arrays([ids, *rest], ["id", "place", "role", "text"])


def _digests(turns: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines, read turn by turn."""
    held = digest = None
    done: list[tuple[pa.Array, str]] = []

    def rows() -> pa.RecordBatch:
        ids = pa.concat_arrays([i for i, _ in done])
        return pa.RecordBatch.from_arrays([ids, pa.array([d for _, d in done])], ["id", "repaired_sha256"])

    for batch in turns:
        ids = batch.column("id")
        columns = (batch.column(c).to_pylist() for c in ("place", "role", "text"))
        for row, (place, role, text) in enumerate(zip(*columns)):
            if place == 0:
                if digest is not None:
                    done.append((held, digest.hexdigest()))
                held, digest = ids.slice(row, 1), hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        if done:
            yield rows()
            done = []
    if digest is not None:
        done.append((held, digest.hexdigest()))
        yield rows()


def _apply(conversations: DataFrame, found: DataFrame, columns: tuple[str, str, str, str], run, schema: str) -> DataFrame:
    rows = _rows(conversations, *columns).withColumn("audit", F.lit(None).cast("string"))
    ahead = found.select(F.col(columns[0]).alias("id"), "audit")
    both = _in_order(rows.unionByName(ahead, allowMissingColumns=True).withColumn("turn", F.struct(F.col("audit").isNull(), "turn")))
    both = both.select("id", "audit", "role", "text")
    kind = dict(both.dtypes)["id"]
    return both.mapInArrow(_marked(run), f"id {kind}, {schema}").withColumnRenamed("id", columns[0])


def repaired_turns(
    conversations: DataFrame, found: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
    role_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """The turns of every conversation after its edits: ``<id>, place, role, text``.

    ``found`` is the result of ``audits`` on the same rows.  Places count from 0; a
    conversation of which nothing stays has no rows.
    """
    columns = (id_column, turn_column, role_column, text_column)
    return _apply(conversations, found, columns, _turns, "place long, role string, text string")


def repair_report(
    conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """``audits`` with ``repaired_sha256``, the digest of the repaired ``role:text`` lines."""
    columns = (id_column, turn_column, role_column, text_column)
    found = saved(audits(conversations, *columns), "audits")
    digests = _apply(conversations, found, columns, lambda batches: _digests(_turns(batches)), "repaired_sha256 string")
    digests = digests.withColumnRenamed(id_column, "repaired_id")
    joined = found.join(digests, F.col(id_column).eqNullSafe(F.col("repaired_id")), "left").drop("repaired_id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
