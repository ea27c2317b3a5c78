"""Conversations brought into a regular order of turns by the cheapest edits, however long one is.

A regular conversation has an optional system turn, then pairs of a user's and an assistant's turn. The edits of
least cost are a shortest path over turns and four states (nothing yet, after system, after user, after
assistant). All turns are sorted into parts of limited size, and a conversation may span several. Each part
works out backwards what the rest costs from each state. Where a conversation goes on in the next part, it first
assumes that it ends there. A part for which that was wrong by more than a constant runs again, from
every state at once; then one walk over the parts' edges settles them all. The edits are read off forwards.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopsense.llm.components import stored

TURNS_A_PART = 50_000
DELETE, KEEP, REROLE, INSERT = "D", "K", "R", "I"
COSTS = {DELETE: 4, KEEP: 0, REROLE: 3, INSERT: 3}
TRUNCATED_COST = 3  # more for a turn that is cut off and stays
_SYSTEM, _USER, _ASSISTANT = 1, 2, 3
_ADDED = (_USER, _USER, _ASSISTANT, _USER)  # the state after the turn that each state lacks
_NEVER = 10**9

Costs = tuple[int, ...]


def _inserting(costs: Costs) -> Costs:
    """Least costs if missing turns may be inserted first."""
    for _ in range(3):
        costs = tuple(min(c, COSTS[INSERT] + costs[_ADDED[s]]) for s, c in enumerate(costs))
    return costs


#: What the end of a conversation costs from each state: nothing, or the turns that must be added.
END = _inserting((0, _NEVER, _NEVER, 0))
#: One vector for each state that a conversation may have at the edge of a part.
EVERY_STATE = [_inserting(tuple(0 if s == at else _NEVER for s in range(4))) for at in range(4)]


def _edits(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in a state: letter, cost and next state.

    ``turn`` is "x" if it must go, else the first letter of its role and "~" if its text is cut off.
    """
    yield DELETE, COSTS[DELETE], state
    if turn != "x":
        cut = TRUNCATED_COST * turn.endswith("~")
        role = turn.rstrip("~")
        if role == " ua"[_ADDED[state] - 1]:
            yield KEEP, cut, _ADDED[state]
        if role == "s" and state == 0:
            yield KEEP, cut, _SYSTEM
        yield REROLE, COSTS[REROLE] + cut, _ADDED[state]


@cache
def _before(turn: str, after: Costs) -> Costs:
    return _inserting(tuple(min(cost + after[to] for _, cost, to in _edits(turn, state)) for state in range(4)))


def level(costs: Costs) -> tuple[Costs, int]:
    """Costs less the least of them, and that. Vectors that differ only by a constant become equal."""
    least = min(costs)
    return tuple(c - least if c - least < _NEVER // 2 else _NEVER for c in costs), least


def backwards(turns: list[str], after: Costs) -> tuple[list[Costs], int]:
    """Levelled costs after each turn, before the first one in front, and what was taken off in all."""
    now, off = level(after)
    found = [now]
    for turn in reversed(turns):
        now, more = level(_before(turn, now))
        off += more
        found.append(now)
    return found[::-1], off


@cache
def _least(turn: str, after: Costs, state: int) -> tuple[str, int]:
    """The cheapest edits up to a turn's own, the first in ASCII order, and the state they lead to."""
    here, letters = _before(turn, after), ""
    while not letters or letters[-1] == INSERT:
        choices = [(letter, to) for letter, cost, to in _edits(turn, state) if cost + after[to] == here[state]]
        if COSTS[INSERT] + here[_ADDED[state]] == here[state]:
            choices.append((INSERT, _ADDED[state]))
        letter, state = min(choices)
        letters += letter
    return letters, state


def forwards(turns: list[str], costs: list[Costs], state: int) -> tuple[list[str], list[int]]:
    """Edits of each turn and the state before it; one state more than turns."""
    letters, states = [], [state]
    for turn, after in zip(turns, costs[1:], strict=True):
        edits, state = _least(turn, after, state)
        letters.append(edits)
        states.append(state)
    return letters, states


def _pieces(table: pa.Table) -> Iterator[tuple[int, int]]:
    """Where the turns of each conversation begin and end in a sorted part."""
    number = table["number"].to_pylist()
    starts = [i for i in range(len(number)) if i == 0 or number[i] != number[i - 1]]
    yield from zip(starts, [*starts[1:], len(number)], strict=True)


def _settled(turns: DataFrame, edges: list) -> tuple[dict[int, Costs], dict[int, int]]:
    """Costs at the end of each part and the state at its start, where a conversation crosses the edge.

    ``edges`` has one row per part in order, with its first and last conversation. Only turns of
    conversations that cross an edge are read, and only a few numbers per part come back.
    """
    crossing = {a.part for a, b in zip(edges, edges[1:], strict=False) if a.last == b.first}
    spans = {e.part for e in edges if e.first == e.last}
    order = [e.part for e in edges]
    ids = {e.last for e in edges if e.part in crossing}
    if not ids:
        return {}, {}
    near = stored(turns.where(F.col("number").isin(ids)), "edges")

    def started(all_states: bool):
        def run(table: pa.Table) -> pa.Table:
            table = table.sort_by("place")
            first, last = next(_pieces(table))
            kinds = table["kind"].to_pylist()[first:last]
            found = [backwards(kinds, after) for after in (EVERY_STATE if all_states else [END])]
            values = [[c + off for c in costs[0]] for costs, off in found]
            return pa.table({"part": table["part"][:1], "costs": pa.array([values], pa.list_(pa.list_(pa.int64())))})
        return run

    def starts(parts: set[int], all_states: bool) -> dict[int, list[Costs]]:
        rows = near.where(F.col("part").isin(parts)).groupBy("part").applyInArrow(started(all_states), "part int, costs array<array<long>>").collect()
        return {r.part: [tuple(c) for c in r.costs] for r in rows}

    entered = {b for a, b in zip(order, order[1:], strict=False) if a in crossing}
    assumed, exact = starts(entered, False), {}
    while True:
        ends, wrong, after = {}, set(), END
        for part in reversed(order):
            ends[part] = after if part in crossing else END
            if part not in entered:
                continue
            if part not in spans or level(ends[part])[0] == level(END)[0]:
                after = level(assumed[part][0])[0]
            elif part in exact:
                after = level(tuple(min(e + x[s] for e, x in zip(ends[part], exact[part], strict=True)) for s in range(4)))[0]
            else:
                wrong.add(part)
                after = level(assumed[part][0])[0]
        if not wrong:
            break
        # One wrong part may upset all before it, so every part inside a long conversation runs again at once.
        exact = starts(spans & entered, True)

    def left(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        part = table["part"][0].as_py()
        first, last = list(_pieces(table))[-1]
        kinds = table["kind"].to_pylist()[first:last]
        costs, _ = backwards(kinds, ends[part])
        inside = part in spans and part in entered
        exits = [forwards(kinds, costs, state)[1][-1] for state in (range(4) if inside else [0])]
        return pa.table({"part": table["part"][:1], "exits": pa.array([exits], pa.list_(pa.int32()))})

    exits = {r.part: r.exits for r in near.where(F.col("part").isin(crossing)).groupBy("part").applyInArrow(left, "part int, exits array<int>").collect()}
    states, state = {}, 0
    for part in order:
        states[part] = state
        state = 0 if part not in crossing else exits[part][state if len(exits[part]) > 1 else 0]
    return ends, states


def _edited(turns: DataFrame, edges: list) -> DataFrame:
    """``(place, edits, state)`` of each turn; the last turn also has what is added after it."""
    ends, states = _settled(turns, edges)
    goes_on = {a.part for a, b in zip(edges, edges[1:], strict=False) if a.last == b.first}

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        part, kinds = table["part"][0].as_py(), table["kind"].to_pylist()
        edits, before = [], []
        for first, last in _pieces(table):
            open_ = last == len(kinds) and part in goes_on
            costs, _ = backwards(kinds[first:last], ends[part] if open_ else END)
            letters, passed = forwards(kinds[first:last], costs, states.get(part, 0) if first == 0 else 0)
            if not open_:
                letters[-1] += INSERT * (END[passed[-1]] // COSTS[INSERT])
            edits += letters
            before += passed[:-1]
        return pa.table({"place": table["place"], "edits": pa.array(edits, pa.string()), "state": pa.array(before, pa.int32())})

    return turns.groupBy("part").applyInArrow(run, "place long, edits string, state int")


def text_fault(text: str) -> Column:
    """Blank, truncated or null: a text without a letter, or one whose last letter ends no sentence."""
    last = F.substring(F.rtrim(text, F.lit(" \t\n\v\f\r")), -1, 1)
    return F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")


def repair_conversations(turns: DataFrame, turns_a_part: int = TURNS_A_PART) -> DataFrame:
    """Each turn with its fault and with the edits that make its conversation regular at least cost.

    ``turns(conv_id, turn, role, text)`` are taken by ``turn`` inside a conversation, null first, then by role and
    text. Returned are these columns and ``place`` (rises in that order), ``fault`` (blank; duplicate, if an earlier
    turn has this role and text; truncated; or null), ``edits`` and ``state``. Edits are letters: I adds an
    empty turn, then D deletes, K keeps or R gives another role to the turn itself; a last turn may be followed by more
    I. ``state`` is what was there before: 0 nothing, 1 system, 2 user, 3 assistant. Blank and duplicate turns are
    always deleted.

    A null role or text counts as one space, a null ``conv_id`` as a conversation of its own. Repeated rows are
    duplicates. Other columns are ignored, and an empty table gives no rows.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    rows = rows.withColumns({"_text": F.xxhash64("text"), "_any": F.monotonically_increasing_id()})
    keys = ["conv_id", F.col("turn").asc_nulls_first(), "role", "_text", "_any"]
    parts = max(8, -(-turns.count() // turns_a_part))
    placed = stored(rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).select(
        F.monotonically_increasing_id().alias("place"), "conv_id", "turn", "role", "text", "_text", text_fault("text").alias("_fault")), "turns")
    first = placed.groupBy("conv_id", "role", "_text").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("_first"))
    fault = F.when(F.col("_fault") == "blank", "blank").when(F.col("_first").isNull(), "duplicate").otherwise(F.col("_fault"))
    initial = F.when(F.col("role").isin("s", "u", "a"), F.col("role")).otherwise("-")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "x").otherwise(F.concat(initial, F.when(F.col("fault") == "truncated", "~").otherwise("")))
    part = F.shiftright("place", 33).cast("int")
    # A number stands for the conversation, so that null is one like others.
    number = F.xxhash64(F.isnull("conv_id"), "conv_id")
    short = (placed.select("place", part.alias("part"), number.alias("number"), "_fault", F.substring("role", 1, 1).alias("role"))
             .join(first, "place", "left").withColumn("fault", fault).select("place", "part", "number", "fault", kind.alias("kind")))
    short = stored(short, "kinds")
    edges = short.groupBy("part").agg(F.min_by("number", "place").alias("first"), F.max_by("number", "place").alias("last")).orderBy("part").collect()
    found = _edited(short, edges).join(short.select("place", "fault"), "place")
    return placed.drop("_text", "_fault").join(found, "place").select("conv_id", "place", "turn", "role", "text", "fault", "edits", "state")


def applied(edits: str, state: int, role: str, text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn that the edits of one turn leave."""
    for letter in edits:
        if letter == DELETE:
            continue
        state = _SYSTEM if letter == KEEP and role.startswith("s") else _ADDED[state]
        new = (None, None, "user", "assistant")[state]
        yield (role if letter == KEEP else new), ("" if letter == INSERT else text)


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """The regular conversations: ``(conv_id, place, part, role, text)``, in order of place and part."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, n, *turn) for i, row in enumerate(batch.select(["edits", "state", "role", "text"]).to_pylist()) for n, turn in enumerate(applied(**row))]
            at, part, role, text = zip(*rows, strict=True) if rows else ([],) * 4
            kept = batch.select(["conv_id", "place"]).take(pa.array(at, pa.int64()))
            yield pa.record_batch([*kept.columns, pa.array(part, pa.int32()), pa.array(role, pa.string()), pa.array(text, pa.string())],
                                  names=["conv_id", "place", "part", "role", "text"])

    schema = StructType([repaired.schema["conv_id"], *StructType.fromDDL("place long, part int, role string, text string")])
    return repaired.mapInArrow(run, schema)


class _Report:
    """Running figures of one conversation."""

    def __init__(self, conv_id: object):
        self.conv_id, self.audit, self.sha, self.begun = conv_id, [], hashlib.sha256(), False
        self.faults, self.illegal, self.cost, self.role = Counter(), 0, 0, None
        self.first = self.turn = None
        self.turns = 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None, edits: str, state: int) -> None:
        self.faults[fault] += 1
        self.illegal += self.role is not None and self.role + role[:1] not in ("su", "ua", "au")
        self.role = role[:1]
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.turns = turn, self.turns + 1
        self.audit.append(edits)
        self.cost += sum(COSTS[letter] for letter in edits) + TRUNCATED_COST * (fault == "truncated" and DELETE not in edits)
        for new, left in applied(edits, state, role, text):
            self.sha.update(("\n" * self.begun + f"{new}:{left}").encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *(self.faults[f] for f in ("blank", "duplicate", "truncated")), self.illegal, self.cost, "".join(self.audit), self.sha.hexdigest())


def conversation_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its edits, and the SHA-256 of what they leave.

    ``gaps`` counts missing turn numbers between the first and the last, ``illegal`` neighbours whose roles do not
    follow each other. Turns pass one by one, so no conversation is held as a whole; but a hash has to
    be taken in order, in one task for each conversation.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    types = ["long"] * 6 + ["string"] * 2
    schema = StructType([repaired.schema["conv_id"], *StructType.fromDDL(", ".join(map(" ".join, zip(names, types, strict=True))))])
    fields = ["turn", "role", "text", "fault", "edits", "state"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = kinds = None

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["conv_id", *names])

        for batch in batches:
            kinds = [batch.schema.field("conv_id").type, *[pa.int64()] * 6, *[pa.string()] * 2]
            done = []
            for conv_id, *turn in zip(*(batch[c].to_pylist() for c in ["conv_id", *fields]), strict=True):
                if now is None or now.conv_id != conv_id:
                    done += [now.row()] if now else []
                    now = _Report(conv_id)
                now.add(*turn)
            yield table(done)
        if now:
            yield table([now.row()])

    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", *fields).mapInArrow(run, schema)
