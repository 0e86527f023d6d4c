"""Repair of conversations whose roles are out of order, and their rendering.

A legal conversation has at most one system turn, at the start, and then user
and assistant turns by turns, beginning with the user.  Each turn that breaks
this can be merged with the one before, be given another role, or get an empty
turn before it.  Dynamic programming over the states of that automaton finds the
repair with the lowest total cost.

Conversations of any length are repaired in slices.  A slice is summed up by the
lowest cost from each state before it to each state after it; joining these
sums gives the states between slices, and then every slice is repaired alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import pinned

ROLES = ("start", "system", "user", "assistant")
NEXT = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, INSERT, RELABEL, NAME = 1.0, 2.0, 3.0, 1.0
#: How a turn opens and closes in the rendered text, and what parts merged turns.
OPEN, CLOSE, PART = "<|im_start|>{}\n", "<|im_end|>\n", "\n\n"
NEVER = float("inf")
#: Turns that are repaired at a time, at most 2 ** 19.
SLICE = 5000


def choices(role: str | None) -> list[tuple[int, int, float, str, str]]:
    """``(state before, state after, cost, action, role of an inserted turn)`` for a turn with this role.

    Giving a role to a turn whose own is unknown costs ``NAME``.
    """
    out = []
    for after in ROLES[1:]:
        label = 0.0 if after == role else RELABEL if role in ROLES[1:] else NAME
        changed = "relabel" if label else "keep"
        for before in ROLES:
            if after in NEXT[before]:
                out.append((before, after, label, changed, ""))
            elif before == after:
                out.append((before, after, label + MERGE, "merge", ""))
            else:
                out += [(before, after, label + INSERT, changed, empty) for empty in NEXT[before] if after in NEXT[empty]][:1]
    return [(ROLES.index(a), ROLES.index(b), *rest) for a, b, *rest in out]


KNOWN = {role: choices(role) for role in (None, *ROLES[1:])}


def cheapest(roles: list[str | None], enter: int, leave: int | None = None) -> tuple[list[float], list[tuple]]:
    """Lowest cost to each state after ``roles`` when ``enter`` is the state before, and the choices that lead to ``leave`` (else to the cheapest)."""
    cost, steps = [NEVER] * 4, []
    cost[enter] = 0.0
    for role in roles:
        new, step = [NEVER] * 4, [None] * 4
        for choice in KNOWN.get(role, KNOWN[None]):
            if (c := cost[choice[0]] + choice[2]) < new[choice[1]]:
                new[choice[1]], step[choice[1]] = c, choice
        cost = new
        steps.append(step)
    state, path = cost.index(min(cost)) if leave is None else leave, []
    for step in reversed(steps):
        path.append(step[state])
        state = step[state][0]
    return cost, path[::-1]


def between(slices: list[list[float]]) -> list[int]:
    """The state before each slice and after the last, from the slices' costs (16 each, by state before and after)."""
    cost, steps = [0.0, NEVER, NEVER, NEVER], []
    for one in slices:
        options = [min((cost[a] + one[4 * a + b], a) for a in range(4)) for b in range(4)]
        cost = [c for c, _ in options]
        steps.append([a for _, a in options])
    states = [cost.index(min(cost))]
    for step in reversed(steps):
        states.append(step[states[-1]])
    return states[::-1]


def _number(slice_turns: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts a partition into slices of ``slice_turns`` and numbers the turns of each."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 22
        for batch in batches:
            for begin in range(0, batch.num_rows, slice_turns):
                some = batch.slice(begin, slice_turns)
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array([part] * len(some), pa.int64()), pa.array(range(len(some)), pa.int64())], [*batch.schema.names, "part", "at"])
                part += 1

    return numbered


def _runs(table: pa.Table) -> Iterator[tuple[object, list[dict]]]:
    """The rows of each conversation in one slice, in order."""
    for conversation, rows in groupby(table.sort_by("at").to_pylist(), key=lambda r: r["conversation"]):
        yield conversation, list(rows)


def repair(conversations: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", slice_turns: int = SLICE) -> DataFrame:
    """The repaired conversations, one row per turn as delivered or inserted.

    Returns ``(conversation, place, turn, role, action, text, rendered)``.
    ``place`` gives the order; ``action`` is keep, relabel, merge or insert.
    The ``rendered`` pieces of a conversation, put together in that order, are
    its text with role markers.  Repeated rows count once; turns with one number
    are ordered by role and text; null numbers come first; null texts are empty.
    Long conversations are repaired in slices of at most ``slice_turns``.
    """
    columns = {"conversation": conversation, "turn": turn, "role": role, "text": text}
    turns = conversations.select(*[F.col(c).alias(k) for k, c in columns.items()]).distinct()
    order = ["conversation", "turn", "role", "text"]
    kinds = dict(turns.dtypes)
    names = f"conversation {kinds['conversation']}, turn {kinds['turn']}"
    numbered = turns.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_number(slice_turns), f"{names}, role string, text string, part long, at long")
    numbered = pinned(numbered, "turns")

    def sum_up(table: pa.Table) -> pa.Table:
        found = list(_runs(table))
        # Only the first and the last conversation of a slice can reach beyond it.
        ends = [found[0], found[-1]][: len(found)]
        rows = [{"conversation": c, "part": r[0]["part"], "costs": [x for enter in range(4) for x in cheapest([y["role"] for y in r], enter)[0]]} for c, r in ends]
        return pa.Table.from_pylist(rows, schema=pa.schema([("conversation", table.schema.field("conversation").type), ("part", pa.int64()), ("costs", pa.list_(pa.float64()))]))

    def join_up(table: pa.Table) -> pa.Table:
        parts = table.sort_by("part").to_pylist()
        states = between([p["costs"] for p in parts])
        rows = [{"conversation": p["conversation"], "part": p["part"], "enter": a, "leave": b, "last": p is parts[-1]} for p, a, b in zip(parts, states, states[1:])]
        return pa.Table.from_pylist(rows, schema=pa.schema([table.schema.field("conversation"), ("part", pa.int64()), ("enter", pa.int64()), ("leave", pa.int64()), ("last", pa.bool_())]))

    costs = numbered.select("conversation", "role", "part", "at").groupBy("part").applyInArrow(sum_up, f"conversation {kinds['conversation']}, part long, costs array<double>").distinct()
    states = costs.groupBy("conversation").applyInArrow(join_up, f"conversation {kinds['conversation']}, part long, enter long, leave long, last boolean")
    known = numbered.alias("n").join(states.alias("s"), F.col("n.conversation").eqNullSafe(F.col("s.conversation")) & (F.col("n.part") == F.col("s.part")), "left")
    known = known.select("n.*", "enter", "leave", "last")

    def mend(table: pa.Table) -> pa.Table:
        rows = []
        for name, turns in _runs(table):
            first = turns[0]
            _, path = cheapest([t["role"] for t in turns], first["enter"] or 0, first["leave"])
            for one, (before, after, _, action, empty) in zip(turns, path):
                place, shown = (one["part"] << 20) + 2 * one["at"], CLOSE if before else ""
                if empty:
                    rows.append({"conversation": name, "place": place, "turn": None, "role": empty, "action": "insert", "text": "", "rendered": shown + OPEN.format(empty)})
                    shown = CLOSE
                shown = PART if action == "merge" else shown + OPEN.format(ROLES[after])
                end = CLOSE if one is turns[-1] and first["last"] is not False else ""
                text = one["text"] or ""
                rows.append({"conversation": name, "place": place + 1, "turn": one["turn"], "role": ROLES[after], "action": action, "text": text, "rendered": shown + text + end})
        kind = table.schema.field
        strings = [(k, pa.string()) for k in ("role", "action", "text", "rendered")]
        return pa.Table.from_pylist(rows, schema=pa.schema([("conversation", kind("conversation").type), ("place", pa.int64()), ("turn", kind("turn").type), *strings]))

    return known.groupBy("part").applyInArrow(mend, f"conversation {kinds['conversation']}, place long, turn {kinds['turn']}, role string, action string, text string, rendered string")
