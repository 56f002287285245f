"""Cheapest repair of the turn structure of conversations, by the auction algorithm for shortest paths.

A conversation is in order if it is empty, or if user and assistant take turns, the user first and the assistant
last, after one system turn at most. Turns can be kept, given another role, deleted, or inserted.

The ways to repair n turns form a lattice: a node for each place between turns and each state that the
repaired part can be in, an arc with an integer cost for each edit. Nodes have prices. A path grows
from a node along an arc whose cost is the difference of its ends' prices, and where there is none it
raises the price of its last node to the cheapest way on and draws back by one step. When it reaches
the end, its first node's price is the cost of the cheapest repair from there. Prices are settled window by
window from the end, so paths stay short. Arcs whose cost equals their price difference are then
tight, and following them by the first letter in the alphabet gives one repair of all the cheapest.

Turns are sorted once, over all tasks. A conversation that spans tasks is solved in parts: first what each part costs
from every state to every other, then, with the costs behind it known, the part itself. So no
task holds more than its share, however long a conversation is. A byte a turn is all that the search needs.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.llm.batches import runs
from filmfold.session import fresh_dir

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
#: States of the repaired part: empty, or by its last role.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEVER = 1 << 60
#: What it costs to end in each state.
END = (0, NEVER, NEVER, 0)
#: States that a role leads to from each state.
_NEXT = {EMPTY: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES, FAULTS = "sua?", ("", "blank", "duplicate", "truncated")
#: Turns whose prices are settled at once.
WINDOW = 4


class Arc(NamedTuple):
    """An edit: its letter, cost, whether it uses up a turn, the state after it, and the role that it writes."""

    letter: str
    cost: int
    used: int
    state: int
    role: str


def _arcs(role: str | None, fault: str, state: int) -> list[Arc]:
    """List what can be done with a turn in a state, by letter; without a turn, only inserts."""
    arcs = [Arc("I", INSERT, 0, after, r) for r, after in _NEXT[state].items() if r != "s"]
    if role:
        arcs.append(Arc("D", DELETE, 1, state, ""))
        if fault not in ("blank", "duplicate"):
            more = TRUNCATED if fault else 0
            arcs += [Arc("K", more, 1, after, r) for r, after in _NEXT[state].items() if r == role]
            arcs += [Arc("R", REROLE + more, 1, after, r) for r, after in _NEXT[state].items() if r != "s"]
    return sorted(arcs)


#: A turn's code is its role's place in ROLES plus four times its fault's in FAULTS.
_TURN_ARCS = [[_arcs(ROLES[c % 4], FAULTS[c // 4], q) for q in range(4)] for c in range(16)]
_END_ARCS = [_arcs(None, "", q) for q in range(4)]


class Lattice:
    """All repairs of some turns. ``goal`` is what it costs to go on from each state behind them."""

    def __init__(self, turns: bytes, goal: Sequence[int] = END):
        self.turns, self.goal = turns, goal
        self.price = array("q", [min(goal)]) * (4 * len(turns) + 4)
        self._settled = len(turns) + 1
        for at in [*range(len(turns), 0, -WINDOW), 0]:
            least = min(self.price[4 * self._settled:4 * self._settled + 4], default=min(goal))
            self.price[4 * at:4 * self._settled] = array("q", [least]) * (4 * (self._settled - at))
            for state in range(4):
                self._settle(at, state)
            self._settled = at

    def arcs(self, at: int, state: int) -> list[Arc]:
        return _TURN_ARCS[self.turns[at]][state] if at < len(self.turns) else _END_ARCS[state]

    def _settle(self, at: int, state: int) -> None:
        """Let a path grow from a node until its price is the cost of the cheapest way to the end."""
        price, path = self.price, [(at, state)]
        while True:
            at, state = path[-1]
            best, then = (self.goal[state], None) if at == len(self.turns) else (NEVER, None)
            for arc in self.arcs(at, state):
                if (cost := arc.cost + price[4 * (at + arc.used) + arc.state]) < best:
                    best, then = cost, (at + arc.used, arc.state)
            if price[4 * at + state] < best:
                price[4 * at + state] = best
                if len(path) > 1:
                    path.pop()
            elif then is None or then[0] >= self._settled:
                return
            else:
                path.append(then)

    def trace(self, state: int) -> tuple[list[Arc], int]:
        """Return the cheapest edits from a state, those of the least letters, and the state that they end in."""
        at, edits = 0, []
        while at < len(self.turns) or self.price[4 * at + state] != self.goal[state]:
            for arc in self.arcs(at, state):
                node = 4 * (at + arc.used) + arc.state
                if self.price[4 * at + state] == arc.cost + self.price[node]:
                    # Within a window, a price that no path has started from may be too low.
                    left = len(self.turns) - at - arc.used
                    if left % WINDOW:
                        self._settled = len(self.turns) - left // WINDOW * WINDOW
                        self._settle(at + arc.used, arc.state)
                    if self.price[4 * at + state] == arc.cost + self.price[node]:
                        break
            edits.append(arc)
            at, state = at + arc.used, arc.state
        return edits, state


def crossing_costs(turns: bytes) -> list[list[int]]:
    """Return what it costs to get through some turns, from each state (first index) to each other."""
    to_user, to_assistant = (Lattice(turns, [0 if q == end else NEVER for q in range(4)]).price for end in (USER, ASSISTANT))
    nothing = DELETE * len(turns)
    opened = min((nothing - DELETE + arc.cost for c in set(turns) for arc in _TURN_ARCS[c][EMPTY] if arc.state == SYSTEM), default=NEVER)
    return [[nothing if q == EMPTY else NEVER, {EMPTY: opened, SYSTEM: nothing}.get(q, NEVER), to_user[q], to_assistant[q]] for q in range(4)]


#: Stands for a missing conversation id while rows are sorted and grouped.
_NO_ID = -(1 << 63)
_SPACE = " \t\n\x0b\f\r"


def _in_order(turns: DataFrame, folder: str) -> DataFrame:
    """Store the turns in order. ``at`` rises with conversation and turn; its upper bits are the part of the table."""
    order = [F.col("conversation"), F.col("turn").asc_nulls_first(), "role", "text"]
    (turns.repartitionByRange("conversation", F.col("turn").asc_nulls_first(), "role", F.xxhash64("text"), F.rand(0))
     .sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()).write.parquet(folder))
    return turns.sparkSession.read.parquet(folder).withColumn("part", F.shiftright("at", 33))


def _codes(ordered: DataFrame) -> DataFrame:
    """Return ``part, at, conversation, code`` for each turn: its role and its first fault.

    Blank turns hold white space only, duplicates repeat role and text of an earlier turn, and truncated ones
    do not end in a full stop, an exclamation mark or a question mark.
    """
    first = (ordered.groupBy("conversation", "role", F.sha2("text", 256)).agg(F.min("at").alias("at"))
             .select("at", F.lit(True).alias("first")))
    last = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    fault = F.when(last == "", 1).when(F.col("first").isNull(), 2).when(last.isin(*".!?"), 0).otherwise(3)
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return ordered.join(first, "at", "left").select(
        "part", "at", "conversation", (role + 4 * fault).cast("int").alias("code"))


def _each_part(codes: DataFrame, solve: Callable[[int, int, bytes, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """Call ``solve(part, conversation, turns, at)`` for the turns that each conversation has in each part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["part", "conversation"]):
            code, at = (np.concatenate([b.column(c).to_numpy() for b in rows]) for c in ("code", "at"))
            yield solve(rows[0].column("part")[0].as_py(), rows[0].column("conversation")[0].as_py(), code.astype(np.uint8).tobytes(), at)

    return codes.repartition("part").sortWithinPartitions("part", "at").mapInArrow(run, schema)


class _Entry(NamedTuple):
    """How a part of a spanning conversation begins and goes on: state, costs behind it, role of the turn before it."""

    state: int = EMPTY
    goal: Sequence[int] = END
    before: int | None = None


def _spanning(ordered: DataFrame, codes: DataFrame) -> dict[tuple[int, int], _Entry]:
    """Solve the parts of conversations that span parts of the table, of which each part of the table has two at most."""
    parts: dict[int, list[int]] = {}
    for part, *ends in ordered.groupBy("part").agg(F.min("conversation"), F.max("conversation")).collect():
        for c in {*ends}:
            parts.setdefault(c, []).append(part)
    parts = {c: sorted(p) for c, p in parts.items() if len(p) > 1}
    if not parts:
        return {}
    cut = F.broadcast(ordered.sparkSession.createDataFrame([(c, p) for c in parts for p in parts[c]], "conversation bigint, part bigint"))
    cut_codes = codes.join(cut, ["conversation", "part"], "left_semi")

    def crossing(part: int, conversation: int, turns: bytes, at: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"conversation": conversation, "part": part, "costs": sum(crossing_costs(turns), []), "last": turns[-1] % 4}],
                                          pa.schema([("conversation", pa.int64()), ("part", pa.int64()), ("costs", pa.list_(pa.int64())), ("last", pa.int32())]))

    costs = {(c, p): (x, last) for c, p, x, last in _each_part(cut_codes, crossing, "conversation bigint, part bigint, costs array<bigint>, last int").collect()}
    found: dict[tuple[int, int], _Entry] = {}
    for c, own in parts.items():
        goal = END
        for before, part in reversed([*pairwise([None, *own])]):
            found[c, part] = _Entry(goal=goal, before=costs[c, before][1] if before is not None else None)
            x = costs[c, part][0]
            goal = [min(NEVER, *(x[4 * q + end] + goal[end] for end in range(4))) for q in range(4)]

    def leaving(part: int, conversation: int, turns: bytes, at: np.ndarray) -> pa.RecordBatch:
        lattice = Lattice(turns, found[conversation, part].goal)
        states = [lattice.trace(q)[1] if lattice.price[q] < NEVER else q for q in range(4)]
        return pa.RecordBatch.from_pylist([{"conversation": conversation, "part": part, "states": states}],
                                          pa.schema([("conversation", pa.int64()), ("part", pa.int64()), ("states", pa.list_(pa.int32()))]))

    states = {(c, p): x for c, p, x in _each_part(cut_codes, leaving, "conversation bigint, part bigint, states array<int>").collect()}
    for c, own in parts.items():
        state = EMPTY
        for part in own:
            found[c, part] = found[c, part]._replace(state=state)
            state = states[c, part][state]
    return found


class Repair(NamedTuple):
    """``turns``: the repaired conversations, in the order of ``part`` and ``step``. ``report``: one row for each conversation."""

    turns: DataFrame
    report: DataFrame


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> Repair:
    """Repair the turns of each conversation at the least cost.

    Keeping a turn costs 0, another role 1, deleting 2, inserting an empty turn 5, and a truncated turn that
    stays 5 more. Blank and repeated turns have to go. Turns come in the order of ``turn``, nulls first; equal ones in that of
    role and text. Null roles and texts count as empty. Rows without a conversation id are one conversation.

    The report has ``gaps`` (turn numbers missing between the first and the last), the numbers of ``blank``, ``duplicate``
    and ``truncated`` turns and of ``illegal`` neighbours, the ``cost`` and an ``audit``: the edits' letters in order (Keep,
    Rerole, Delete, Insert). Repaired turns have ``part, step, role, text, edit``.
    """
    work = fresh_dir(turns.sparkSession, "repair")
    ordered = _in_order(turns.select(F.coalesce(F.col(conversation).cast("bigint"), F.lit(_NO_ID)).alias("conversation"), F.col(turn).cast("bigint").alias("turn"),
                                     F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")), f"{work}/turns")
    _codes(ordered).write.parquet(f"{work}/codes")
    codes = turns.sparkSession.read.parquet(f"{work}/codes")
    entries = _spanning(ordered, codes)
    schema = pa.schema([("conversation", pa.int64()), ("part", pa.int64()), ("step", pa.int64()), ("at", pa.int64()), ("edit", pa.string()), ("new_role", pa.string()),
                        *((c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])

    def solve(part: int, conversation: int, codes: bytes, at: np.ndarray) -> pa.RecordBatch:
        """Return a row that sums up the part, then one for each edit."""
        entry = entries.get((conversation, part), _Entry())
        edits, _ = Lattice(codes, entry.goal).trace(entry.state)
        n = len(edits)
        used = np.array([e.used for e in edits], bool)
        row = np.zeros(n, np.int64)
        row[used] = at
        faults, roles = np.frombuffer(codes, np.uint8) // 4, "".join(ROLES[c % 4] for c in codes)
        before = "" if entry.before is None else ROLES[entry.before]
        sums = [*((faults == k).sum() for k in (1, 2, 3)), sum(a + b not in ("su", "ua", "au") for a, b in pairwise(before + roles)), sum(e.cost for e in edits)]
        new = {"u": "user", "a": "assistant"}
        return pa.RecordBatch.from_arrays([
            pa.array([conversation] * (n + 1), pa.int64()), pa.array([part] * (n + 1), pa.int64()), pa.array([None, *range(n)], pa.int64()),
            pa.concat_arrays([pa.nulls(1, pa.int64()), pa.array(row, mask=~used)]), pa.array([None, *(e.letter for e in edits)], pa.string()),
            pa.array([None, *(new[e.role] if e.letter in "IR" else None for e in edits)], pa.string()),
            *(pa.array([x, *[None] * n], pa.int64()) for x in sums), pa.array(["".join(e.letter for e in edits), *[None] * n], pa.string())], schema=schema)

    _each_part(codes, solve, "conversation bigint, part bigint, step bigint, at bigint, edit string, new_role string, blank bigint, duplicate bigint, "
                             "truncated bigint, illegal bigint, cost bigint, audit string").write.parquet(f"{work}/edits")
    solved = turns.sparkSession.read.parquet(f"{work}/edits")
    own_id = F.nullif("conversation", F.lit(_NO_ID)).alias(conversation)
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    report = solved.filter("step IS NULL").groupBy("conversation").agg(
        *(F.sum(c).alias(c) for c in counts),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "audit"))), lambda x: x.audit), "").alias("audit"))
    gaps = ordered.select("conversation", "turn").distinct().groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    stay = solved.filter("step IS NOT NULL AND edit <> 'D'")
    repaired = stay.join(ordered.select("at", "role", "text"), "at", "left").select(
        own_id, "part", "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")
    return Repair(repaired, report.join(gaps, "conversation").select(own_id, "gaps", *counts, "audit"))


def turn_digests(turns: DataFrame, conversation: str) -> DataFrame:
    """Return the SHA-256 digest of each conversation's ``role:text`` lines. They stream by in order, so none has to fit in memory."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for c, line in zip(batch.column("conversation").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if c == own:
                    digest.update(b"\n")
                else:
                    done += [] if own is None else [(own, digest.hexdigest())]
                    own, digest = c, hashlib.sha256()
                digest.update(line.encode())
            yield rows(done)
        yield rows([] if own is None else [(own, digest.hexdigest())])

    def rows(done: list[tuple[int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["conversation", "repaired_sha256"])

    lines = turns.select(F.coalesce(conversation, F.lit(_NO_ID)).alias("conversation"), "part", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    found = lines.repartition("conversation").sortWithinPartitions("conversation", "part", "step").mapInArrow(run, "conversation bigint, repaired_sha256 string")
    return found.select(F.nullif("conversation", F.lit(_NO_ID)).alias(conversation), "repaired_sha256")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repair turns and report on every id of ``conversations`` (one column), also on those without any turn left."""
    name, = conversations.columns
    repaired, report = repair_conversations(turns, name)
    found = conversations.distinct()
    for part in (report, turn_digests(repaired, name)):
        found = found.join(part.withColumnRenamed(name, "own"), F.col(name).eqNullSafe(F.col("own")), "left").drop("own")
    zeros = [c for c, kind in found.dtypes if kind == "bigint" and c != name]
    return found.fillna(0, zeros).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
