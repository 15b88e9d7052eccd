"""Repair of the turn structure of conversations.

A sound conversation may open with a system turn and then alternates user and
assistant turns, ending with the assistant.  Logged ones lack turns, repeat
them, or name the wrong speaker.  The repair is the cheapest list of edits that
makes a conversation sound: keep a turn (``K``), give it the role that fits
(``R``), delete it (``D``) or insert an empty turn (``I``).

A conversation becomes a sequence of symbols, one per turn, for its role and
fault.  The sequences of a task are compressed with Re-Pair: the most frequent
pair of neighbours becomes a new symbol, again and again.  Every symbol has one
min-plus transfer matrix from the last role before it to the last role after
it, with the edits as a rope.  A pair's matrix is the product of its halves, so
what many conversations share is solved once.

A task reads its conversations twice in one pass: first a symbol per turn for
all of them, then the turns with their texts.  It holds one byte per turn, never
the texts.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1

#: State: role initial of the last turn, or nothing before the first turn.
_STATES = ("", "s", "u", "a")
_MAY_FOLLOW = ("su", "u", "a", "u")
#: The user or assistant turn that fits after each state.
_NEXT = (2, 2, 3, 2)
_ROLE = {2: "user", 3: "assistant"}
_SOUND_ENDS = (0, 3)
_FAULTS = ("", "blank", "duplicate", "truncated")
#: White space of a text's ends, as in the pattern [\x20\x09-\x0D].
_SPACES = "\t\n\x0b\x0c\r "

#: A row of a transfer matrix: state after it -> (cost, place among the row's edits, rope of edits).
Row = dict[int, tuple[int, int, object]]

REPORT = (
    "struct<gaps: long, blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string>"
)


def _insertions(start: int) -> dict[int, int]:
    """States that inserted turns lead to, with the number of turns."""
    found, state = {}, start
    for count in range(3):
        found.setdefault(state, count)
        state = _NEXT[state]
    return found


def _symbol(initial: str, fault: str) -> int:
    """Symbol of a turn, from 1; roles with other initials share one."""
    role = "sua".find(initial) if initial else -1
    return 1 + (role + 1) * len(_FAULTS) + _FAULTS.index(fault)


def _turn_matrix(symbol: int) -> list[Row]:
    role, fault = divmod(symbol - 1, len(_FAULTS))
    extra = TRUNCATED if _FAULTS[fault] == "truncated" else 0
    rows = []
    for start in range(len(_STATES)):
        best: dict[int, tuple[int, str]] = {}
        for state, inserted in _insertions(start).items():
            options = [(DELETE, "D", state)]
            if _FAULTS[fault] in ("", "truncated"):
                options.append((REROLE + extra, "R", _NEXT[state]))
                if role and _STATES[role] in _MAY_FOLLOW[state]:
                    options.append((extra, "K", role))
            for cost, edit, after in options:
                option = (INSERT * inserted + cost, "I" * inserted + edit)
                best[after] = min(best.get(after, option), option)
        order = sorted(best, key=lambda state: best[state][1])
        rows.append({after: (best[after][0], place, best[after][1]) for place, after in enumerate(order)})
    return rows


def _product(left: list[Row], right: list[Row]) -> list[Row]:
    """Min-plus product; of equal costs the ASCII-least edits win.

    Edits of a row end with the same turn, so none is the start of another and
    their order never changes when more edits follow.  Places in that order are
    compared instead of the ropes.
    """
    rows = []
    for row in left:
        best: dict[int, tuple] = {}
        for state, (cost, place, rope) in row.items():
            for after, (more, place_after, tail) in right[state].items():
                held = best.get(after)
                if held is None or (cost + more, place) < held[:2]:
                    best[after] = (cost + more, place, place_after, rope, tail)
        order = sorted(best, key=lambda after: best[after][1:3])
        rows.append({after: (best[after][0], place, best[after][3:]) for place, after in enumerate(order)})
    return rows


def _flat(rope: object) -> str:
    parts, open_ropes = [], [rope]
    while open_ropes:
        piece = open_ropes.pop()
        if isinstance(piece, str):
            parts.append(piece)
        else:
            open_ropes.extend(reversed(piece))
    return "".join(parts)


def compress(symbols: np.ndarray, first_new: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Re-Pair over sequences that zeros keep apart.

    Returns the shorter sequences and the pair behind each new symbol, numbered
    from ``first_new``.  It ends when the most frequent pair would save less
    than 1/512 of the symbols, so there are at most 512 rules.
    """
    least = max(2, len(symbols) // 512)
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1:
        size = first_new + len(rules)
        inside = (symbols[:-1] > 0) & (symbols[1:] > 0)
        pairs = np.where(inside, symbols[:-1] * size + symbols[1:], 0)
        counts = np.bincount(pairs)
        counts[0] = 0
        pair = int(counts.argmax())
        at = np.flatnonzero(pairs == pair)
        if pair and pair // size == pair % size:
            # In a run of one symbol every other pair is taken.
            starts = np.append(True, np.diff(at) > 1)
            at = at[(np.arange(len(at)) - np.flatnonzero(starts)[np.cumsum(starts) - 1]) % 2 == 0]
        if not pair or len(at) < least:
            break
        rules.append((pair // size, pair % size))
        symbols = symbols.copy()
        symbols[at] = size
        symbols = np.delete(symbols, at + 1)
    return symbols, rules


def cheapest_edits(sequences: list[bytes]) -> list[tuple[int, str]]:
    """Cost and edits that make each sequence of turn symbols sound."""
    terminals = 1 + (len(_STATES)) * len(_FAULTS)
    joined = np.frombuffer(b"".join(s + b"\0" for s in sequences), dtype=np.uint8).astype(np.int64)
    symbols, rules = compress(joined, terminals)
    matrices: list[list[Row] | None] = [None, *(_turn_matrix(symbol) for symbol in range(1, terminals))]
    for left, right in rules:
        matrices.append(_product(matrices[left], matrices[right]))
    results = []
    start: list[Row] = [{0: (0, 0, "")}]
    reached = start
    for symbol in symbols.tolist():
        if symbol:
            reached = _product(reached, matrices[symbol])
            continue
        ends = [
            (cost + INSERT * inserted, place, rope, inserted)
            for state, (cost, place, rope) in reached[0].items()
            for end, inserted in _insertions(state).items()
            if end in _SOUND_ENDS
        ]
        cost, _, rope, inserted = min(ends, key=lambda end: end[:2])
        results.append((cost, _flat(rope) + "I" * inserted))
        reached = start
    return results


class _Plans:
    """Repairs of the conversations of one task, in order."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.of_conversation = array("q")
        self.gaps = array("q")
        self.turns = bytearray()
        self.seen: tuple | None = None
        self.edits: list[tuple[int, str]] | None = None

    def add(self, conversation: object, turn: int | None, initial: str, fault: str) -> None:
        if self.seen is None or self.seen[0] != conversation:
            self._close()
            self.seen = (conversation, None, None, 0)
        _, first, last, distinct = self.seen
        if turn is not None and turn != last:
            self.seen = (conversation, turn if first is None else first, turn, distinct + 1)
        self.turns.append(_symbol(initial, fault))

    def _close(self) -> None:
        if self.seen is None:
            return
        _, first, last, distinct = self.seen
        self.gaps.append(0 if first is None else last - first + 1 - distinct)
        self.of_conversation.append(self.numbers.setdefault(bytes(self.turns), len(self.numbers)))
        self.turns.clear()

    def solve(self) -> None:
        self._close()
        self.seen = None
        self.sequences = list(self.numbers)
        self.edits = cheapest_edits(self.sequences)

    def report(self, place: int) -> dict:
        number = self.of_conversation[place]
        turns = np.frombuffer(self.sequences[number], dtype=np.uint8) - 1
        roles, faults = turns // len(_FAULTS), turns % len(_FAULTS)
        legal = [(1, 2), (2, 3), (3, 2)]
        sound = sum(int(((roles[:-1] == a) & (roles[1:] == b)).sum()) for a, b in legal)
        cost, audit = self.edits[number]
        counts = {name: int((faults == k).sum()) for k, name in enumerate(_FAULTS) if name}
        return {"gaps": self.gaps[place], **counts, "illegal": len(turns) - 1 - sound, "cost": cost, "audit": audit}


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of the result: per conversation its report, then its repaired turns."""
    plans = _Plans()
    conversation, number, place, state, audit, at = None, -1, 0, 0, "", 0

    def inserted() -> Iterator[tuple]:
        nonlocal place, state, at
        while at < len(audit) and audit[at] == "I":
            at, state, place = at + 1, _NEXT[state], place + 1
            yield conversation[0], place, _ROLE[state], "", "I", None

    for batch in batches:
        columns = (batch.column(name).to_pylist() for name in ("conv_id", "with_text", "turn", "role", "text", "fault"))
        for conv_id, with_text, turn, role, text, fault in zip(*columns):
            if not with_text:
                plans.add((conv_id,), turn, role[:1], fault)
                continue
            if plans.edits is None:
                plans.solve()
            if conversation != (conv_id,):
                yield from inserted()
                number += 1
                report = plans.report(number)
                conversation, place, state, audit, at = (conv_id,), 0, 0, report["audit"], 0
                yield conv_id, 0, None, None, None, report
            yield from inserted()
            edit, at = audit[at], at + 1
            if edit == "D":
                continue
            state = _NEXT[state] if edit == "R" else _STATES.index(role[:1])
            place += 1
            yield conv_id, place, _ROLE[state] if edit == "R" else role, text, edit, None
    yield from inserted()


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, texts_at: int | None = None) -> Iterator[pa.RecordBatch]:
    """Record batches of a few megabytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + (len(row[texts_at] or "") if texts_at is not None else 0)
        if size > 1 << 22:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repair_turns(conversations: DataFrame) -> DataFrame:
    """Every conversation with the cheapest edits that make its turns sound.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns
    are taken by number, those without one first, equal numbers by role and
    text.  A turn's first fault counts: *blank* (no character but white space),
    *duplicate* (role and text occurred earlier in the conversation) or
    *truncated* (the last character but white space isn't ``.``, ``!`` or
    ``?``).  Blank and duplicate turns are always deleted, and a truncated turn
    that stays adds 1 to the cost.

    Per conversation there is a row at ``place`` 0 that holds its ``report``,
    then one row per repaired turn: ``place`` from 1, ``role``, ``text`` and
    ``edit``.  Rows of a conversation are adjacent and in order.  The report
    counts missing turn numbers (``gaps``), faults and neighbours whose roles
    may not follow each other (``illegal``), and gives the edits (``audit``)
    and their ``cost``.  Of equally cheap edits the ASCII-least are taken.

    A null role or text is empty, and rows without a ``conv_id`` form one
    conversation.  An empty table gives an empty result; other columns are
    ignored.
    """
    turns = conversations.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    of_equals = Window.partitionBy("conv_id", "role", "text").orderBy("spot")
    last = F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1))
    fault = (
        F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(last.isin(*".!?"), "").otherwise("truncated")
    )
    marked = (
        turns.repartition("conv_id")
        .withColumn("spot", F.row_number().over(in_order))
        .withColumn("copy", F.row_number().over(of_equals))
        .withColumn("fault", fault)
    )
    twice = marked.withColumn("with_text", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        "conv_id", "with_text", "spot", "turn", "role", F.when(F.col("with_text"), F.col("text")).alias("text"), "fault"
    )
    ordered = twice.sortWithinPartitions("with_text", "conv_id", "spot")
    kind = conversations.schema["conv_id"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(iter(batches), None)
        if first is None:
            return
        count = pa.int64()
        report = pa.struct(
            [*((name, count) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())]
        )
        schema = pa.schema(
            [("conv_id", first.schema.field("conv_id").type), ("place", count), ("role", pa.string()),
             ("text", pa.string()), ("edit", pa.string()), ("report", report)]
        )

        def all_batches() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        yield from _in_batches(_repaired(all_batches()), schema, texts_at=3)

    return ordered.mapInArrow(
        repair, f"conv_id {kind}, place long, role string, text string, edit string, report {REPORT}"
    )


def repair_digests(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_turns``: its report and a digest of the repaired turns.

    ``repaired_sha256`` is the SHA-256 (lower-case hex) of ``role:text`` of all
    turns, joined by line breaks.  ``repaired`` must come straight from
    ``repair_turns``, whose rows are in order.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current, digest = None, None
        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in ("conv_id", "place", "role", "text", "report"))
            for conv_id, place, role, text, report in zip(*columns):
                if place == 0:
                    if current is not None:
                        yield (*current, digest.hexdigest())
                    current, digest = (conv_id, *(report[name] for name in names)), hashlib.sha256()
                else:
                    digest.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
        if current is not None:
            yield (*current, digest.hexdigest())

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(iter(batches), None)
        if first is None:
            return
        schema = pa.schema(
            [("conv_id", first.schema.field("conv_id").type), *((name, pa.int64()) for name in names[:-1]),
             ("audit", pa.string()), ("repaired_sha256", pa.string())]
        )

        def all_batches() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        yield from _in_batches(rows(all_batches()), schema, texts_at=7)

    counts = ", ".join(f"{name} long" for name in names[:-1])
    return repaired.mapInArrow(digests, f"conv_id {kind}, {counts}, audit string, repaired_sha256 string")
