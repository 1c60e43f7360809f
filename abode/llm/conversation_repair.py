"""Repair the structure of conversations at the least cost.

A sound conversation may open with a system turn, then a user and an assistant
take turns, and the assistant speaks last; an empty one is sound too.  Faulty
turns are mended by edits, each with a cost: keep (K) 0, change the role to user
or assistant (R) 2, delete (D) 3, insert an empty turn (I) 2.  Blank and repeated
turns must be deleted, and a truncated turn that stays costs 1 more.

The edits of a conversation are a path through a lattice whose nodes say how many
turns are done and who spoke last.  Two searches, one from either end, settle
nodes by cost until no cheaper or equally cheap path can be missing; of the
cheapest paths the one whose letters come first in ASCII order is taken.

Conversations pass through tasks turn by turn.  A long one is searched in pieces
and held only as its letters, never with its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from abode.session import materialize

KEEP, CHANGE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
WHITE = " \t\n\x0b\f\r"
# Who may speak next, by who spoke last.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
SOUND_ENDS = ("", "a")
NAMES = {"u": "user", "a": "assistant"}
# A long conversation is searched in pieces of so many turns.
PIECE = 256
BATCH_ROWS, BATCH_CHARS = 5_000, 8_000_000


def _moves(initial: str, fault: str | None) -> list[tuple[str, int, str, str]]:
    """Edits of one turn, as (letter, cost, who spoke before, who spoke after)."""
    moves = [("D", DELETE, last, last) for last in NEXT]
    if fault not in ("blank", "duplicate"):
        more = TRUNCATED * (fault == "truncated")
        moves += [("K", KEEP + more, last, initial) for last in NEXT if initial and initial in NEXT[last]]
        moves += [("R", CHANGE + more, last, NEXT[last][-1]) for last in NEXT]
    return moves


INSERTS = [("I", INSERT, last, NEXT[last][-1]) for last in NEXT]


def cheapest_edits(turns: list[tuple[str, str | None]], start: str = "", ends: Iterable[str] = SOUND_ENDS) -> tuple[int, str] | None:
    """Least cost and edits that lead through ``turns``, each given as the role's
    initial and a fault, from ``start`` to one of ``ends`` (who spoke last)."""
    moves, n = [_moves(*turn) for turn in turns], len(turns)
    # Forward and backward: labels of nodes, nodes to settle, settled nodes.  At
    # equal cost nodes are settled in the order of the turns, since free edits
    # lead on to the next turn.
    labels = {(0, start): (0, "")}, {(n, end): (0, "") for end in ends}
    heaps = [(0, 0, start)], [(0, -n, end) for end in sorted(ends)]
    settled: tuple[set, set] = set(), set()
    best = (inf, "")
    while heaps[0] or heaps[1]:
        tops = [heap[0][0] if heap else inf for heap in heaps]
        if sum(tops) > best[0]:
            break
        back = tops[1] <= tops[0]
        _, place, last = heappop(heaps[back])
        node = abs(place), last
        if node in settled[back]:
            continue
        settled[back].add(node)
        cost, letters = labels[back][node]
        turn = node[0] - back
        steps = [(1, m) for m in moves[turn]] if 0 <= turn < n else []
        for done, (letter, price, before, after) in steps + [(0, m) for m in INSERTS]:
            if last != (after if back else before):
                continue
            other = (node[0] - done, before) if back else (node[0] + done, after)
            label = cost + price, letter + letters if back else letters + letter
            if other in settled[not back]:
                rest = labels[not back][other]
                best = min(best, (label[0] + rest[0], rest[1] + label[1] if back else label[1] + rest[1]))
            if other not in settled[back] and label < labels[back].get(other, (inf,)):
                labels[back][other] = label
                heappush(heaps[back], (label[0], -other[0] if back else other[0], other[1]))
    return None if best[0] == inf else best


class _Audit:
    """Faults and cheapest edits of one conversation, fed turn by turn."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.turn = self.initial = None
        self.distinct = self.illegal = 0
        self.turns: list[tuple[str, str | None]] = []
        self.so_far = {"": (0, "")}

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.distinct = turn, self.distinct + 1
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if fault:
            self.faults[fault] += 1
        if len(self.turns) == PIECE:
            self.so_far = {end: found for end in NEXT if (found := self._best([end]))}
            self.turns = []
        self.turns.append((initial, fault))

    def _best(self, ends: Iterable[str]) -> tuple[int, str] | None:
        found = [(cost + more[0], letters + more[1]) for start, (cost, letters) in self.so_far.items()
                 if (more := cheapest_edits(self.turns, start, ends))]
        return min(found, default=None)

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.distinct
        return gaps, *self.faults.values(), self.illegal, *self._best(SOUND_ENDS)


def marked_turns(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Turns as ``key, turn, id, role, text, fault``.

    ``id`` numbers the rows as they are read and orders those of one turn.  The
    first fault that applies counts: 'blank' (nothing but ASCII white space),
    'duplicate' (role and text already seen in the conversation), 'truncated'
    (the last character that isn't white space is none of ``. ! ?``).  Null roles
    and texts are read as one space."""
    space = F.lit(" ")
    turns = materialize(rows.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), F.monotonically_increasing_id().alias("id"),
                                    F.coalesce(F.col(role), space).alias("role"), F.coalesce(F.col(text), space).alias("text")))
    first = (turns.groupBy("key", "role", F.sha2("text", 256).alias("digest"))
             .agg(F.min(F.struct("turn", "id"))["id"].alias("id"))
             .select("id", F.lit(True).alias("first")))
    end = F.substring(F.rtrim(F.col("text"), F.lit(WHITE)), -1, 1)
    fault = (F.when(end == "", "blank").when(F.col("first").isNull(), "duplicate").when(~end.isin(".", "!", "?"), "truncated"))
    return turns.join(first, "id", "left").select("key", "turn", "id", "role", "text", fault.alias("fault"))


def conversation_edits(marked: DataFrame) -> DataFrame:
    """One row per conversation of :func:`marked_turns`: ``gaps`` in its turn
    numbers, turns that are ``blank``, ``duplicate`` and ``truncated``,
    neighbouring roles that are ``illegal``, and the ``cost`` and letters
    (``audit``) of its cheapest edits."""
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple]:
            key, found = None, None
            for batch in batches:
                for own, *turn in zip(*(batch.column(c).to_pylist() for c in ("key", "turn", "initial", "fault"))):
                    if found is None or own != key:
                        if found:
                            yield key, *found.row()
                        key, found = own, _Audit()
                    found.add(*turn)
            if found:
                yield key, *found.row()
        yield from _batches(conversations(), schema)

    turns = marked.select("key", "turn", "id", F.substring("role", 1, 1).alias("initial"), "fault")
    schema = _arrow_schema(marked, [(c, pa.int64()) for c in counts] + [("audit", pa.string())])
    return (turns.repartition("key").sortWithinPartitions("key", "turn", "id")
            .mapInArrow(audit, f"key {_kind(marked)}, {', '.join(c + ' long' for c in counts)}, audit string"))


def repaired_turns(marked: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns that the edits leave, as ``key, place, edit, turn, role, text``;
    ``place`` counts from 0, and inserted turns have no text and no number."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turns() -> Iterator[tuple]:
            key, letters, last, place = None, iter(""), "", 0
            for batch in batches:
                for own, audit, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("key", "audit", "turn", "role", "text"))):
                    # A conversation's edits come before its turns; edits left
                    # over from the one before are insertions at its end.
                    for letter in letters:
                        if letter != "D":
                            kept = letter == "K"
                            last = role[:1] if kept else NEXT[last][-1]
                            yield (key, place, letter, None if letter == "I" else turn, role if kept else NAMES[last],
                                   "" if letter == "I" else text)
                            place += 1
                        if letter != "I":
                            break
                    if audit is not None:
                        key, letters, last, place = own, iter(audit), "", 0
            for _ in letters:
                last = NEXT[last][-1]
                yield key, place, "I", None, NAMES[last], ""
                place += 1
        yield from _batches(turns(), schema)

    schema = _arrow_schema(marked, [("place", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()),
                                    ("role", pa.string()), ("text", pa.string())])
    none = F.lit(None).cast("string")
    both = (edits.select("key", "audit", F.lit(None).cast("long").alias("turn"), F.lit(-1).cast("long").alias("id"), none.alias("role"), none.alias("text"))
            .union(marked.select("key", none, "turn", "id", "role", "text")))
    return (both.repartition("key").sortWithinPartitions("key", F.col("audit").isNull(), "turn", "id")
            .mapInArrow(apply, f"key {_kind(marked)}, place long, edit string, turn long, role string, text string"))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """``key`` and the SHA-256 of each conversation's ``role:text`` lines."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple]:
            key, found = None, None
            for batch in batches:
                for own, role, text in zip(*(batch.column(c).to_pylist() for c in ("key", "role", "text"))):
                    if found is None or own != key:
                        if found:
                            yield key, found.hexdigest()
                        key, found = own, hashlib.sha256()
                    else:
                        found.update(b"\n")
                    found.update(f"{role}:{text}".encode())
            if found:
                yield key, found.hexdigest()
        yield from _batches(conversations(), schema)

    schema = _arrow_schema(turns, [("repaired_sha256", pa.string())])
    return (turns.repartition("key").sortWithinPartitions("key", "place").select("key", "role", "text")
            .mapInArrow(digest, f"key {_kind(turns)}, repaired_sha256 string"))


def _kind(rows: DataFrame) -> str:
    return rows.schema["key"].dataType.simpleString()


def _arrow_schema(rows: DataFrame, fields: list[tuple[str, pa.DataType]]) -> pa.Schema:
    return pa.schema([("key", to_arrow_type(rows.schema["key"].dataType)), *fields])


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded length and size."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[-1])
        if len(held) == BATCH_ROWS or chars > BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def repair_report(rows: DataFrame, conversations: DataFrame, key: str = "conv_id", **columns: str) -> DataFrame:
    """One row for each ``key`` in ``conversations``: the faults of its turns in
    ``rows``, its cheapest edits, and a digest of what they leave.

    Conversations without turns have no faults and no edits.  Null keys are one
    conversation, repeated rows are duplicates, and further columns are ignored.
    """
    marked = materialize(marked_turns(rows, key, **columns))
    edits = materialize(conversation_edits(marked))
    found = edits.join(transcript_digests(repaired_turns(marked, edits)).withColumnRenamed("key", "_key"),
                       F.col("key").eqNullSafe(F.col("_key")), "left").drop("_key")
    every = conversations.select(F.col(key).alias("_key")).distinct()
    return (every.join(found, F.col("_key").eqNullSafe(F.col("key")), "left").drop("key")
            .fillna(0, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"])
            .fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}).withColumnRenamed("_key", key))
