"""Repair the turn order of conversations by the cheapest edits that make them parse.

A conversation should be empty, or an optional system turn followed by pairs of a user and an
assistant turn. Its roles are read by a generalised LR parser: besides keeping a turn it may delete
it, change its role, or insert an empty turn before it, each at a cost. All ways are followed at
once. Ways whose stacks have the same top go on as one, the one of least cost, and of equal costs
the one whose edits come first in the alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordersight.llm.tables import BATCH_BYTES, BATCH_ROWS, small_batches

BLANK = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
KEEP, INSERT, RELABEL, DELETE, CUT_OFF = 0, 3, 3, 4, 3
#: a way that costs this much more than another can't win: deleting a system turn and inserting a pair
#: at most lets the other take the same turns from here on
BEHIND = DELETE + 2 * INSERT
#: turns that wait for a decision before the parser looks for what all ways have in common
PENDING = 1000

# The grammar, with s, u and a for turns of system, user and assistant:
#   conversation -> nothing | pairs | s pairs        pairs -> u a | pairs u a
# States of its LR(0) automaton: the next state by turn or by what was just reduced,
# what to reduce on reaching a state (states to drop, then "pairs"), and where it may end.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 5, (3, "u"): 6, (4, "u"): 6, (6, "a"): 7, (0, "pairs"): 3, (1, "pairs"): 4}
REDUCE = {5: 2, 7: 3}
ENDS = {0, 3, 4}

Stack = tuple[int, ...]


class Way(NamedTuple):
    """The best way to a stack: its cost, its place among all ways by their edits, the stack before, and the edits since."""

    cost: int
    place: int
    before: Stack
    edits: tuple[tuple[str, str], ...]


def shift(stack: Stack, turn: str) -> Stack | None:
    """The stack after a turn, or None if the turn can't follow."""
    state = NEXT.get((stack[-1], turn))
    if state is None:
        return None
    stack = (*stack, state)
    if state in REDUCE:
        stack = stack[: -REDUCE[state]]
        stack = (*stack, NEXT[stack[-1], "pairs"])
    return stack


@cache
def inserts(stack: Stack) -> list[tuple[Stack, int, tuple[tuple[str, str], ...]]]:
    """Stacks within reach by inserted turns, none included, with cost and edits."""
    found, tops = [(stack, 0, ())], {stack[-1]}
    for at, cost, edits in found:
        for turn in ROLES:
            new = shift(at, turn)
            if new and new[-1] not in tops:
                tops.add(new[-1])
                found.append((new, cost + INSERT, (*edits, ("I", turn))))
    return found


@cache
def moves(stack: Stack, turn: str, fault: str | None) -> list[tuple[Stack, int, tuple[tuple[str, str], ...]]]:
    """All ways to deal with the next turn: the stack after it, with cost and edits."""
    found = []
    for at, cost, edits in inserts(stack):
        found.append((at, cost + DELETE, (*edits, ("D", turn))))
        if fault not in ("blank", "duplicate"):
            cost += CUT_OFF if fault == "truncated" else 0
            options = [("K", turn, KEEP), *(("R", role, RELABEL) for role in ROLES)]
            found += [(new, cost + price, (*edits, (edit, role))) for edit, role, price in options if (new := shift(at, role))]
    return found


def best(ways: dict[Stack, Way], options) -> dict[Stack, Way]:
    """The best way to each stack top, given what can follow each stack.

    Ways end with a turn that was dealt with, so none is the start of another and their places decide.
    """
    by_top: dict[int, tuple] = {}
    for before, way in ways.items():
        for stack, cost, edits in options(before):
            new = (way.cost + cost, way.place, [edit for edit, _ in edits], stack, before, edits)
            if stack[-1] not in by_top or new[:3] < by_top[stack[-1]][:3]:
                by_top[stack[-1]] = new
    least = min(way[0] for way in by_top.values())
    ranked = sorted((way for way in by_top.values() if way[0] <= least + BEHIND), key=itemgetter(1, 2))
    return {stack: Way(cost, place, before, edits) for place, (cost, _, _, stack, before, edits) in enumerate(ranked)}


def parse(turns: Iterable[tuple[str, str | None]]) -> Iterator[tuple[tuple[str, str], ...]]:
    """The cheapest edits, given the first letter of each role and the fault of each turn.

    Yields the edits of each turn, inserts before it first, and at last the inserts at the end.
    Edits are given out as soon as all ways agree on them, so memory doesn't grow with the turns.
    """
    start: Stack = (0,)
    ways, steps = {start: Way(0, 0, start, ())}, []

    def decided(end: Stack, steps: list[dict[Stack, Way]]) -> Iterator[tuple[tuple[str, str], ...]]:
        edits = []
        for step in reversed(steps):
            edits.append(step[end].edits)
            end = step[end].before
        return reversed(edits)

    for turn, fault in turns:
        ways = best(ways, lambda stack: moves(stack, turn, fault))
        steps.append(ways)
        if len(steps) % PENDING == 0:
            common, n = set(ways), len(steps)
            while n and len(common) > 1:
                n -= 1
                common = {steps[n][stack].before for stack in common}
            if n:
                yield from decided(common.pop(), steps[:n])
                steps = steps[n:]
    last = best(ways, lambda stack: [x for x in inserts(stack) if x[0][-1] in ENDS])
    end, way = min(last.items(), key=lambda x: (x[1].cost, x[1].place))
    yield from decided(way.before, steps)
    yield way.edits


def find_faults(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and fault: the first that applies of blank, duplicate (role and text occur
    earlier in the conversation) and truncated (the text doesn't end with a full stop, ! or ?)."""
    turns = conversations.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    bare = F.rtrim("text", F.lit(BLANK))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    return turns.withColumn("again", again).select(
        "conv_id", "turn", "role", "text",
        F.when(bare == "", "blank").when(F.col("again"), "duplicate").when(~F.right(bare, F.lit(1)).isin(*".!?"), "truncated").alias("fault"))


def edited_turns(conv_id: Any, turns: Iterable[tuple]) -> Iterator[tuple]:
    """Rows of repair_conversations for one conversation; ``turns`` has conv_id, turn, role, text and fault."""
    waiting: list[tuple] = []

    def read() -> Iterator[tuple[str, str | None]]:
        for row in turns:
            waiting.append(row)
            yield row[2][:1] or " ", row[4]

    step, done, before = 0, 0, None
    for edits in parse(read()):
        for edit, role in edits:
            step += 1
            if edit == "I":
                yield conv_id, step, None, edit, ROLES[role], "", None, None, INSERT
                continue
            _, turn, old, text, fault = waiting[done]
            illegal, before = before is not None and before + old[:1] not in ("su", "ua", "au"), old[:1]
            cost = DELETE if edit == "D" else (RELABEL if edit == "R" else KEEP) + (CUT_OFF if fault == "truncated" else 0)
            yield conv_id, step, turn, edit, ROLES[role] if edit == "R" else old, text, fault, illegal, cost
        done += 1
        if done == PENDING:
            del waiting[:done]
            done = 0


def map_conversations(rows: DataFrame, result: Callable[[Any, Iterable[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Apply ``result`` to the rows of each conversation as they stream by; its rows must stand together, conv_id first."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        out, size = [], 0
        for conv_id, own in groupby(rows, itemgetter(0)):
            for row in result(conv_id, own):
                out.append(row)
                size += sum(len(v) for v in row if isinstance(v, str))
                if len(out) == BATCH_ROWS or size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)
                    out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)

    return rows.mapInArrow(run, schema)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every turn of every conversation with the edit that repairs it, and the turns to insert.

    ``conversations`` has conv_id, turn, role and text. Turns are taken in order of turn (nulls first),
    then role and text. Null roles and texts count as empty, and rows without conv_id as one conversation.
    Roles are told apart by their first letter; a turn whose role starts with none of s, u and a can't be
    kept as it is. Blank and repeated turns are always deleted, and a truncated one costs more if it stays.

    Returns conv_id, step (from 1 within the conversation), turn, edit (K keep, R other role, I insert, D delete),
    role and text after the edit, fault, illegal (whether the role can't follow that of the turn before, as they
    came) and cost. The repaired conversation is the rows other than D, by step. The turns of a conversation stream
    through one task in order, which holds few of them at a time.
    """
    small_batches(conversations.sparkSession)
    turns = find_faults(conversations).repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    kinds = {f.name: f.dataType.simpleString() for f in turns.schema}
    return map_conversations(turns, edited_turns, f"conv_id {kinds['conv_id']}, step long, turn {kinds['turn']}, edit string, role string, "
                                                  "text string, fault string, illegal boolean, cost int")


def _report(conv_id: Any, steps: Iterable[tuple]) -> Iterator[tuple]:
    digest, audit, first = hashlib.sha256(), [], True
    faults, illegal, cost, turns, lowest, last = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, 0, 0, None, None
    for _, _, turn, edit, role, text, fault, clash, price in steps:
        audit.append(edit)
        cost += price
        illegal += bool(clash)
        if fault:
            faults[fault] += 1
        if turn is not None and turn != last:
            turns, lowest, last = turns + 1, turn if lowest is None else lowest, turn
        if edit != "D":
            digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
            first = False
    yield conv_id, last - lowest + 1 - turns if turns else 0, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def report_conversations(repaired: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what its repair costs, from the result of ``repair_conversations`` as it comes.

    Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated and illegal (turns), cost,
    audit (the edits in order) and repaired_sha256, over the lines ``role:text`` of the repaired conversation.
    """
    return map_conversations(repaired, _report, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, gaps long, blank long, duplicate long, "
                                                "truncated long, illegal long, cost long, audit string, repaired_sha256 string")
