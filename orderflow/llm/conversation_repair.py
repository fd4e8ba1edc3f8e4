"""Least-cost repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation may start with a system turn, and then user and assistant turns take turns, the assistant last. Its
edits are found by following, turn by turn, the cheapest way into each of the states that this order knows. The ways share
their beginnings, which are kept as a tree: what all of them share is final and is handed on, and the rest stays in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT = "KRDI"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: The state that a role's initial leads to, by the state before it: start, after the system, a user, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ROLES = {"u": "user", "a": "assistant"}
COMPLETE = (START, ASSISTANT)

EDITS = "conv_id long, edit string, fault string, turn long, old_role string, role string, text string, cost int"


class Step:
    """One edit and the way before it; `uses` counts the steps and states that go on from it."""

    __slots__ = ("before", "edit", "row", "role", "cost", "length", "uses")

    def __init__(self, before: Step | None, edit: str, row: tuple | None, role: str | None, cost: int):
        self.before, self.edit, self.row, self.role, self.cost = before, edit, row, role, cost
        self.length, self.uses = (before.length + 1 if before else 0), 0
        if before:
            before.uses += 1


def release(step: Step) -> None:
    """Give up a state's hold on a way, and the steps that no other way shares."""
    step.uses -= 1
    while not step.uses and step.before:
        step = step.before
        step.uses -= 1


def precedes(one: tuple[Step, str], other: tuple[Step, str]) -> bool:
    """Whether a way with one more edit comes before another in ASCII order. Both are followed back to where they part."""
    (a, first), (b, second) = one, other
    ours, theirs = [first], [second]
    while a is not b:
        if a.length >= b.length:
            ours.append(a.edit)
            a = a.before
        else:
            theirs.append(b.edit)
            b = b.before
    return ours[::-1] < theirs[::-1]


def cheapest(offers: Iterator[tuple]) -> dict[int, tuple]:
    """Of offers (state, total cost, way, edit, row, role, cost) the best for each state."""
    best: dict[int, tuple] = {}
    for offer in offers:
        known = best.get(offer[0])
        if not known or offer[1] < known[1] or offer[1] == known[1] and precedes(offer[2:4], known[2:4]):
            best[offer[0]] = offer
    return best


def advance(ways: dict[int, tuple[int, Step]], best: dict[int, tuple]) -> dict[int, tuple[int, Step]]:
    """The ways with their best next edits, in place of those that they came from."""
    made = {state: (total, Step(way, edit, row, role, cost)) for state, total, way, edit, row, role, cost in best.values()}
    for _, step in made.values():
        step.uses += 1
    for _, step in ways.values():
        release(step)
    return made


def inserted(ways: dict[int, tuple[int, Step]]) -> dict[int, tuple[int, Step]]:
    """The ways, with those that one or more inserted turns make cheaper."""
    for _ in range(2):  # two inserted turns lead back to the state before them
        offers = ((state, total + 2, way, INSERT, None, ROLES[x], 2) for old, (total, way) in ways.items() for x, state in NEXT[old].items() if x in ROLES)
        better = {}
        for state, offer in cheapest(offers).items():
            known = ways.get(state)
            if not known or offer[1] < known[0] or offer[1] == known[0] and precedes(offer[2:4], (known[1].before, known[1].edit)):
                better[state] = offer
        replaced = {state: ways[state] for state in better if state in ways}
        ways = ways | advance(replaced, better)
    return ways


def hopeful(ways: dict[int, tuple[int, Step]]) -> dict[int, tuple[int, Step]]:
    """The ways that may still turn out cheapest. What can follow the start or a system turn can also follow an assistant
    turn, at the cost of deleting a later system turn at most."""
    most = ways[ASSISTANT][0]
    lost = [s for s, margin in ((START, 3), (SYSTEM, 0)) if s in ways and ways[s][0] > most + margin]
    for state in lost:
        release(ways[state][1])
    return {s: way for s, way in ways.items() if s not in lost}


def row_offers(ways: dict[int, tuple[int, Step]], row: tuple) -> Iterator[tuple]:
    """What may be done with a row (turn, role, text, fault) after each way."""
    _, role, _, fault = row
    extra = int(fault == TRUNCATED)
    for old, (total, way) in ways.items():
        yield old, total + 3, way, DELETE, row, None, 3
        if fault not in (BLANK, DUPLICATE):
            for initial, state in NEXT[old].items():
                if role[:1] == initial:
                    yield state, total + extra, way, KEEP, row, role, extra
                elif initial in ROLES:
                    yield state, total + 2 + extra, way, REROLE, row, ROLES[initial], 2 + extra


def shared_steps(root: Step, ways: dict[int, tuple[int, Step]]) -> tuple[Step, list[Step]]:
    """The last step that all ways share, and the steps up to it from `root`."""
    if root.uses != 1:
        return root, []
    path, step = [], next(iter(ways.values()))[1]
    while step is not root:
        path.append(step)
        step = step.before
    done = []
    while path and root.uses == 1:
        root = path.pop()
        done.append(root)
    root.before = None
    return root, done


def repair(rows: Iterator[tuple]) -> Iterator[Step]:
    """The cheapest edits of one conversation's rows (turn, role, text, fault), the first in ASCII order if some cost the
    same; each is returned as soon as all cheapest ways have it in common."""
    root = Step(None, "", None, None, 0)
    root.uses = 1
    ways = hopeful(inserted({START: (0, root)}))
    for row in rows:
        ways = hopeful(inserted(advance(ways, cheapest(row_offers(ways, row)))))
        root, done = shared_steps(root, ways)
        yield from done
    ends = {s: ways[s] for s in COMPLETE if s in ways}
    _, last = min(ends.items(), key=lambda way: way[1][0])
    for total, step in ends.values():
        if step is not last[1] and total == last[0] and precedes((step.before, step.edit), (last[1].before, last[1].edit)):
            last = (total, step)
    path, step = [], last[1]
    while step is not root:
        path.append(step)
        step = step.before
    yield from reversed(path)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, 256).columns))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order within tasks that hold whole conversations.

    `turns` has conv_id, turn, role and text. Rows are taken by turn, null first, and equal turns by role and text. A row
    is blank if its text has nothing but white space, a duplicate if an earlier row of its conversation has its role and
    text, and truncated if its text ends with anything but `.`, `!` or `?`; the first of these counts. Keeping a row costs
    0, giving it the other role 2, deleting it 3, and inserting an empty turn 2; rows kept though truncated cost 1 more.
    Blank and duplicate rows are deleted. Null roles and texts count as empty, and a role with another initial than those
    of system, user and assistant fits nowhere. Rows without a conv_id are left out.

    Returns conv_id, edit (K, R, D or I), fault, turn, old_role, role (null if deleted), text and cost. The rows of one
    conversation pass through one task, which holds what is not yet decided of them.
    """
    schema = to_arrow_schema(T.StructType.fromDDL(EDITS))
    filled = turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["turn", "role", "text"]
    # Copies are told apart by number; both windows and the sort below keep to the one shuffle by conversation.
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "same").orderBy(*order))
    numbered = filled.repartition("conv_id").withColumn("same", F.sha2("text", 256)).withColumn("copy", copy)
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
    )
    marked = numbered.select("conv_id", *order, fault.alias("fault")).sortWithinPartitions("conv_id", *order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, size = [], 0
        for conv, rows in groupby(_rows(batches), itemgetter(0)):
            for step in repair(row[1:] for row in rows):
                turn, old, text, fault = step.row or (None, None, "", None)
                made.append((conv, step.edit, fault, turn, old, step.role, text, step.cost))
                size += 200 + len(text)
                if size > 4_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*made), schema)], schema=schema)
                    made, size = [], 0
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*made), schema)], schema=schema)

    return marked.mapInArrow(run, EDITS)


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def report_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation that `repair_conversations` returned edits of, which must come straight from it.

    Columns: gaps (turn numbers missing between the first and the last), blank, duplicate and truncated rows, illegal
    (neighbouring rows whose roles may not follow each other), cost, audit (the edits' letters) and repaired_sha256 (of
    the lines `role:text` of the repaired conversation).
    """
    schema = to_arrow_schema(T.StructType.fromDDL(REPORT))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = []
        for conv, edits in groupby(_rows(batches), itemgetter(0)):
            faults, illegal, cost, audit, digest = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}, 0, 0, [], hashlib.sha256()
            first, last, distinct, before, between = None, None, 0, None, b""
            for _, edit, fault, turn, old, role, text, own in edits:
                cost += own
                audit.append(edit)
                if role is not None:
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
                if edit == INSERT:
                    continue
                if fault:
                    faults[fault] += 1
                illegal += before is not None and before + old[:1] not in ("su", "ua", "au")
                before = old[:1]
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
            gaps = last - first + 1 - distinct if distinct else 0
            made.append((conv, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()))
            if len(made) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*made), schema)], schema=schema)
                made = []
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*made), schema)], schema=schema)

    return edits.mapInArrow(run, REPORT)
