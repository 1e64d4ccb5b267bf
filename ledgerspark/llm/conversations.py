"""Repair of the structure of conversations by the cheapest edits.

A sound conversation may open with a system turn, and then alternates between
user and assistant, the assistant last. Every way to get there is a derivation:
an item is a number of turns read and the role written last, and an edit leads
from one item to the next. An agenda pops the lightest item first, by cost and
then by the letters of its edits, so the goal is final when it is popped.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: Cost of an edit, and of a truncated turn that stays.
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

#: Role initials that may follow each one; the empty one begins a conversation.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}

#: Role initials after which a conversation may end.
LAST = ("", "a")

ROLES = {"u": "user", "a": "assistant"}

#: Turns of one conversation that the agenda sees at once, so that long ones need little memory.
TURNS_AT_ONCE = 200

#: Rows of a result that are sent on together.
ROWS_AT_ONCE = 1000

WHITE_SPACE = " \t\n\v\f\r"

Derivations = dict[str, tuple[int, str]]


def lightest_derivations(entries: Derivations, turns: list[tuple[str, str | None]], *, end: bool) -> Derivations:
    """The cheapest edits of ``turns``, (role initial, fault) each, for every role initial written last.

    ``entries`` has the cost and edits so far by the initial written before these
    turns. At the ``end`` of a conversation only the cheapest goal is returned.
    """
    agenda = [(cost, edits, 0, role) for role, (cost, edits) in entries.items()]
    heapq.heapify(agenda)
    final, found = set(), {}
    while agenda:
        cost, edits, read, role = heapq.heappop(agenda)
        if (read, role) in final:
            continue
        final.add((read, role))
        if read == len(turns):
            found[role] = cost, edits
            if end and role in LAST:
                return {role: (cost, edits)}
        steps = [(INSERT, 0, read, new) for new in FOLLOWING[role] if new in ROLES]
        if read < len(turns):
            initial, fault = turns[read]
            steps.append((DELETE, 0, read + 1, role))
            if fault not in (BLANK, DUPLICATE):
                more = TRUNCATED_COST if fault == TRUNCATED else 0
                steps += [(REROLE, more, read + 1, new) for new in FOLLOWING[role] if new in ROLES]
                if initial and initial in FOLLOWING[role]:
                    steps.append((KEEP, more, read + 1, initial))
        for edit, more, then, new in steps:
            if (then, new) not in final:
                heapq.heappush(agenda, (cost + COSTS[edit] + more, edits + edit, then, new))
    return found


def _judged(turns: Iterable[tuple]) -> Iterator[tuple]:
    """(number, role, text, fault) of each turn (number, role, text) of a conversation."""
    seen = set()
    for number, role, text in turns:
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        last = text.rstrip(WHITE_SPACE)[-1:]
        fault = BLANK if not last else DUPLICATE if digest in seen else TRUNCATED if last not in ".!?" else None
        seen.add(digest)
        yield number, role, text, fault


def repaired_turns(turns: Iterable[tuple]) -> Iterator[tuple]:
    """One row for each edit of a conversation's turns (number, role, text), in order.

    A row is (edit, fault, number, role before, role after, text, cost). Turns
    are sent on as soon as all cheapest derivations agree on their edits.
    """
    best, waiting, block, role = {"": (0, "")}, [], [], ""

    def settled(edits: str) -> Iterator[tuple]:
        nonlocal role
        for edit in edits:
            if edit == INSERT:
                number, was, text, fault = None, None, "", None
            else:
                number, was, text, fault = waiting.pop(0)
            cost = COSTS[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
            after = None
            if edit != DELETE:
                role = was[0] if edit == KEEP else next(r for r in FOLLOWING[role] if r in ROLES)
                after = was if edit == KEEP else ROLES[role]
            yield edit, fault, number, was, after, text, cost

    for turn in _judged(turns):
        waiting.append(turn)
        block.append((turn[1][:1], turn[3]))
        if len(block) == TURNS_AT_ONCE:
            best, block = lightest_derivations(best, block, end=False), []
            agreed = commonprefix([edits for _, edits in best.values()])
            yield from settled(agreed)
            best = {r: (cost, edits[len(agreed) :]) for r, (cost, edits) in best.items()}
    [(_, edits)] = lightest_derivations(best, block, end=True).values()
    yield from settled(edits)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            yield from zip(*(c.to_pylist() for c in part.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    chunk = []
    for row in rows:
        chunk.append(row)
        if len(chunk) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in chunk], schema)
            chunk = []
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in chunk], schema)


def repair_conversations(
    turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each edit: ``conversation``, ``edit``, ``fault``, ``turn``, ``was``, ``role``, ``text``, ``cost``.

    Turns count in order of their number, nulls first, and then of role and
    text. A null role or text counts as empty. ``was`` is null for an inserted
    turn, ``role`` for a deleted one. The first fault of a turn counts: blank
    (no visible character), duplicate (an earlier turn has its role and text)
    or truncated (ends without '.', '!' or '?'). Blank and duplicate turns go.

    The rows of a conversation follow one another in their partition. A task
    reads them in order and holds few at a time, however long it is, besides a
    short digest of each different turn.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    rows = rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")
    key = rows.schema["conversation"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        names = ["edit", "fault", "turn", "was", "role", "text", "cost"]
        types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
        schema = pa.schema([first.schema.field("conversation"), *map(pa.field, names, types)])
        grouped = groupby(_rows(_with(first, batches)), itemgetter(0))
        yield from _batches(((k, *edit) for k, own in grouped for edit in repaired_turns(r[1:] for r in own)), schema)

    texts = [T.StructField(n, T.StringType()) for n in ("was", "role", "text")]
    schema = [T.StructField("conversation", key), T.StructField("edit", T.StringType()), T.StructField("fault", T.StringType())]
    return rows.mapInArrow(run, T.StructType([*schema, T.StructField("turn", T.LongType()), *texts, T.StructField("cost", T.LongType())]))


def _with(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def _summary(edits: Iterable[tuple]) -> tuple:
    """Figures of one conversation from its edits, as ``summarize_repairs`` lists them."""
    counts = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
    low = high = before = None
    numbers = illegal = cost = 0
    audit, digest = [], hashlib.sha256()
    kept = False
    for edit, fault, number, was, role, text, own in edits:
        audit.append(edit)
        cost += own
        if fault:
            counts[fault] += 1
        if edit != INSERT:
            illegal += before is not None and before + was[:1] not in ("su", "ua", "au")
            before = was[:1]
        if number is not None and number != high:
            low, high, numbers = number if low is None else low, number, numbers + 1
        if role is not None:
            digest.update(("\n" * kept + f"{role}:{text}").encode())
            kept = True
    gaps = high - low + 1 - numbers if numbers else 0
    return gaps, *counts.values(), illegal, cost, "".join(audit), digest.hexdigest()


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation, from the rows of ``repair_conversations`` as they come.

    ``gaps`` counts the turn numbers missing between the lowest and the highest;
    ``blank``, ``duplicate`` and ``truncated`` the faults; ``illegal`` the
    neighbouring turns whose roles can't follow one another. ``cost`` and
    ``audit`` are those of the edits, and ``repaired_sha256`` is a hash of the
    repaired conversation, a line 'role:text' for each turn.
    """
    numbers = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
    names = [*numbers, "audit", "repaired_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        types = [pa.int64()] * len(numbers) + [pa.string()] * 2
        schema = pa.schema([first.schema.field("conversation"), *map(pa.field, names, types)])
        grouped = groupby(_rows(_with(first, batches)), itemgetter(0))
        yield from _batches(((k, *_summary(r[1:] for r in own)) for k, own in grouped), schema)

    fields = [T.StructField(n, T.LongType() if n in numbers else T.StringType()) for n in names]
    return repaired.mapInArrow(run, T.StructType([repaired.schema["conversation"], *fields]))
