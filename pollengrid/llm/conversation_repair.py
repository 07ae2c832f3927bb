"""Repairs conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn. A generalised LR parser over that grammar reads each conversation once and keeps every way to
go on: keep a turn, give it another role, delete it, or insert an empty one, each at a cost.
Its stacks are chains that share their lower parts; where two ways lead to the same stack, the one
with the smaller (cost, edits so far) stays. The grammar has eight stacks, so the parser needs the same few
bytes for any conversation, and it gives out turns as soon as all ways that are left agree on them.

A conversation's turns pass through one task in order and are never gathered in its memory, so a
very long one takes time but no more memory than the others.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_OFF_COST = 3  # for a cut-off turn that stays
_ROLES = {"u": "user", "a": "assistant"}
_AGREE_AFTER = 64  # edits that are open before the parser looks for those that all ways share

# LR states: 0 start, 1 after s, 2 after u, 3 after "u a", 4 after pairs, 5 after "pairs u", 6 after "pairs u a",
# 7 after "s pairs".
_SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (4, "u"): 5, (7, "u"): 5, (5, "a"): 6}
_REDUCE = {3: 2, 6: 3}  # how many symbols a finished pair takes off the stack
_PAIRS = {0: 4, 1: 7}
_ACCEPTS = {0, 4, 7}
_START = (0, None)  # a stack: (state, the stack below)

_EDITS = "conv_id long, place long, edit string, cost int, fault string, turn long, role string, text string, new_role string"
_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, one row each in order: conv_id, place (from
    0), edit (K keep, R another role, D delete, I insert), cost, fault (blank, duplicate, truncated or
    null), the turn, role and text it is about, and new_role (null if deleted). The repaired
    conversation is the new_role and text of the rows with a new_role.

    `turns` has conv_id, turn, role and text. Turns are read in order of turn (nulls first),
    then role and text. Only the first letter of a role counts. A null role or text is an empty one; rows without a conv_id
    belong to no conversation and are left out. Blank and duplicate turns are always deleted. Of equally cheap
    repairs the one whose edits come first in ASCII order is taken."""
    return _ordered(turns).mapInArrow(_edit_rows, _EDITS)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation of `turns` (see `repair_conversations`): gaps in its turn numbers, its blank,
    duplicate and truncated turns, neighbours whose roles don't follow each other (illegal), the repair's cost and
    edits (audit), and the SHA-256 of the repaired lines `role:text`."""
    return repair_conversations(turns).mapInArrow(_report_rows, _REPORT)


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with their faults, each conversation in one piece and in order. Both sorts use the one exchange."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    equal = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    said = F.rtrim("text", F.lit(SPACE))
    fault = (
        F.when(said == "", "blank")
        .when(F.col("nth") > 1, "duplicate")
        .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated")
    )
    rows = rows.repartition("conv_id").withColumn("nth", F.row_number().over(equal)).withColumn("fault", fault)
    return rows.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "nth").drop("nth")


@cache
def _after(stack: tuple, symbol: str) -> tuple | None:
    """The stack after shifting a role and finishing the pair it may complete; null if it can't follow."""
    state = _SHIFT.get((stack[0], symbol))
    if state is None:
        return None
    if state in _REDUCE:
        for _ in range(_REDUCE[state] - 1):
            stack = stack[1]
        return (_PAIRS[stack[0]], stack)
    return (state, stack)


@cache
def _inserts(stack: tuple) -> dict[tuple, int]:
    """Every stack that inserted turns lead to, and the least number of them."""
    found, new = {stack: 0}, [stack]
    for below in new:
        for role in _ROLES:
            above = _after(below, role)
            if above and above not in found:
                found[above] = found[below] + 1
                new.append(above)
    return found


@cache
def _moves(stack: tuple, initial: str, fault: str | None) -> list[tuple[tuple, int, str]]:
    """What can become of a turn on top of `stack`: (stack after it, cost, edits), the best for each stack."""
    best = {}

    def offer(above: tuple | None, inserted: int, edit: str) -> None:
        if above:
            extra = CUT_OFF_COST if fault == "truncated" and edit != DELETE else 0
            way = (inserted * COST[INSERT] + COST[edit] + extra, INSERT * inserted + edit)
            best[above] = min(best.get(above, way), way)

    for below, inserted in _inserts(stack).items():
        offer(below, inserted, DELETE)
        if fault not in ("blank", "duplicate"):
            offer(_after(below, initial), inserted, KEEP)
            for role in _ROLES:
                offer(_after(below, role), inserted, REROLE)
    return [(above, *way) for above, way in best.items()]


def repair(turns: Iterator[dict]) -> Iterator[tuple[str, dict | None, str | None]]:
    """The edits of one conversation: (edit, its turn if any, new role if any). `turns` have role and fault."""
    heads, waiting, last = {_START: (0, "")}, deque(), ""

    def settled(edits: str) -> Iterator[tuple[str, dict | None, str | None]]:
        nonlocal last
        for edit in edits:
            turn = None if edit == INSERT else waiting.popleft()
            role = None
            if edit != DELETE:
                role = turn["role"] if edit == KEEP else _ROLES["a" if last == "u" else "u"]
                last = role[0]
            yield edit, turn, role

    for turn in turns:
        waiting.append(turn)
        merged, initial = {}, turn["role"][:1] if turn["role"][:1] in "sua" else ""
        for stack, (cost, edits) in heads.items():
            for above, more, edit in _moves(stack, initial, turn["fault"]):
                way = (cost + more, edits + edit)
                if above not in merged or way < merged[above]:
                    merged[above] = way
        heads = merged
        if len(waiting) % _AGREE_AFTER == 0:
            shared = commonprefix([edits for _, edits in heads.values()])
            yield from settled(shared)
            heads = {stack: (cost, edits[len(shared) :]) for stack, (cost, edits) in heads.items()}
    ends = [(cost + n * COST[INSERT], edits + INSERT * n) for stack, (cost, edits) in heads.items() for above, n in _inserts(stack).items() if above[0] in _ACCEPTS]
    yield from settled(min(ends)[1])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _batches(rows: Iterator[tuple], schema: str, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about `size` characters of text."""
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = pa.schema([(name, types[kind]) for name, kind in (field.split() for field in schema.split(", "))])
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += 64 + sum(len(x) for x in row if isinstance(x, str))
        if weight >= size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), fields)], schema=fields)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), fields)], schema=fields)


def _edit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for conversation, turns in groupby(_rows(batches), itemgetter("conv_id")):
            for place, (edit, turn, role) in enumerate(repair(turns)):
                turn = turn or {"fault": None, "turn": None, "role": None, "text": ""}
                cost = COST[edit] + (CUT_OFF_COST if turn["fault"] == "truncated" and role else 0)
                yield conversation, place, edit, cost, turn["fault"], turn["turn"], turn["role"], turn["text"], role

    return _batches(rows(), _EDITS)


def _report_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums up edits that come in order, conversation by conversation."""

    def rows() -> Iterator[tuple]:
        for conversation, edits in groupby(_rows(batches), itemgetter("conv_id")):
            faults, illegal, cost, audit, digest = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, 0, bytearray(), hashlib.sha256()
            first = turn = before = None
            distinct, started = 0, False
            for row in edits:
                cost += row["cost"]
                audit += row["edit"].encode()
                if row["edit"] != INSERT:
                    initial = row["role"][:1]
                    illegal += before is not None and before + initial not in ("su", "ua", "au")
                    before = initial
                    if row["fault"]:
                        faults[row["fault"]] += 1
                    if row["turn"] is not None and row["turn"] != turn:
                        turn = row["turn"]
                        first = turn if first is None else first
                        distinct += 1
                if row["new_role"] is not None:
                    digest.update(("\n" * started + f"{row['new_role']}:{row['text']}").encode())
                    started = True
            gaps = 0 if first is None else turn - first + 1 - distinct
            yield conversation, gaps, *faults.values(), illegal, cost, audit.decode(), digest.hexdigest()

    return _batches(rows(), _REPORT)
