"""Repair of conversations whose turns are missing, doubled, cut off or given to the wrong speaker.

A sound conversation is an optional system turn followed by pairs of a user's and an assistant's turn.
Turns can be kept, given to another role, deleted, or inserted without text, each at a price; of the
cheapest ways to a sound conversation the one whose letters come first in ASCII order is taken.

The search needs one letter for each turn, not its text.  It runs backwards over the turns, from
state to state (nothing yet, after a system, user or assistant turn), and keeps the prices of the way to
the end only at every n-th turn, n being the square root of the number of turns.  The way itself is found
forwards, working out each stretch between two such checkpoints again.  So a conversation's memory is its letters
and a few stretches, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched, chain, count, groupby
from math import inf, isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1  # prices; a turn that is kept without its end costs the last one more
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
ROLES = "sua"  # initials of system, user and assistant; any other role fits nowhere
SHORT = 64  # conversations up to this length share their results, as few patterns of turns differ

# States: nothing yet, after a system turn, after a user's, after an assistant's.  A conversation may end in the first and last.
_END = (0, inf, inf, 0)
_NEXT = (2, 2, 3, 2)  # where an inserted or reassigned turn leads: to whoever speaks next
_KEPT = {0: {0: 1}, 1: {0: 2, 1: 2, 3: 2}, 2: {2: 3}, 3: {}}  # role -> state before -> state after
_SPEAKER = {2: "user", 3: "assistant"}

TURN = "place long, turn long, role string, text string"
REPAIR = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _with_inserts(prices: list[float]) -> tuple[float, ...]:
    empty, system, user, assistant = prices
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(empty, INSERT + user), min(system, INSERT + user), user, assistant


def _choices(turn: int, state: int) -> Iterator[tuple[str, int, int]]:
    """(letter, price, next state) of what can be done with a turn, in ASCII order of the letters."""
    fault, role = divmod(turn, 4)
    yield "D", DELETE, state
    if fault < BLANK:
        if state in _KEPT[role]:
            yield "K", fault * CUT_OFF, _KEPT[role][state]
        yield "R", REROLE + fault * CUT_OFF, _NEXT[state]


_CHOICES = [[list(_choices(turn, state)) for state in range(4)] for turn in range(16)]


def _before(turn: int, after: tuple[float, ...]) -> tuple[float, ...]:
    """Least prices from each state to the end, before a turn, given those after it."""
    return _with_inserts([min(price + after[to] for _, price, to in _CHOICES[turn][state]) for state in range(4)])


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Price and letters (K keep, R new role, D delete, I insert) of the cheapest repair, of equal ones the first in ASCII order.

    Each byte stands for a turn: 4 * fault + the place of its initial in ROLES, 3 for others.
    """
    step = max(isqrt(len(turns)), 1)
    checkpoints = {}
    prices = _with_inserts(list(_END))
    for i in range(len(turns), -1, -1):
        if i < len(turns):
            prices = _before(turns[i], prices)
        if i % step == 0 or i == len(turns):
            checkpoints[i] = prices
    cost, state, letters = int(prices[0]), 0, []
    for start in range(0, len(turns) + 1, step):
        end = min(start + step, len(turns))
        stretch = [checkpoints[end]]
        for i in range(end - 1, start - 1, -1):
            stretch.append(_before(turns[i], stretch[-1]))
        for i in range(start, end):
            here, after = stretch[end - i], stretch[end - i - 1]
            done = False
            while not done:
                letter, state, done = _first_tight(turns[i], state, here, after)
                letters.append(letter)
    while checkpoints[len(turns)][state]:
        letters.append("I")
        state = _NEXT[state]
    return cost, "".join(letters)


def _first_tight(turn: int, state: int, here: tuple[float, ...], after: tuple[float, ...]) -> tuple[str, int, bool]:
    """The first letter on a cheapest way, the state after it, and whether it deals with the turn."""
    tight = [(letter, to, True) for letter, price, to in _CHOICES[turn][state] if here[state] == price + after[to]]
    if here[state] == INSERT + here[_NEXT[state]]:
        tight.append(("I", _NEXT[state], False))
    return min(tight)


_remembered = lru_cache(100_000)(cheapest_edits)


@dataclass
class _Tally:
    """What is kept of one conversation while its turns pass by."""

    turns: bytearray = field(default_factory=bytearray)
    first: int | None = None
    last: int | None = None
    distinct: int = 0

    def add(self, turn: int | None, code: int) -> None:
        self.turns.append(code)
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1

    def result(self) -> tuple:
        turns = bytes(self.turns)
        cost, audit = (_remembered if len(turns) <= SHORT else cheapest_edits)(turns)
        roles = turns.translate(bytes(b % 4 for b in range(256)))
        sound = sum(map(roles.count, (b"\0\1", b"\1\2", b"\2\1")))
        faults = [sum(turns.count(4 * fault + role) for role in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return gaps, *faults, len(turns) - 1 - sound, cost, audit


def _batches(rows: Iterable[tuple], conv: pa.DataType, columns: str, most: int = 4096) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches: the conversation, of its own type, and `columns` as Spark would declare them."""
    names, types = zip(*[part.split() for part in columns.split(", ")], strict=True)
    types = [conv, *[pa.int64() if t == "long" else pa.string() for t in types]]
    for part in batched(rows, most):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part, strict=True), types, strict=True)], ["conv", *names])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns], strict=True)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, whose turns come one after the other."""
    def found(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, turns in groupby(rows, itemgetter(0)):
            tally = _Tally()
            for _, turn, code in turns:
                tally.add(turn, code)
            yield conv, *tally.result()

    first = next(batches, None)
    if first is not None:
        yield from _batches(found(_rows(chain([first], batches))), first.schema.field(0).type, REPAIR)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Repaired turns in order.  A conversation's first row holds its letters, the others its turns."""
    for conv, turns in groupby(rows, itemgetter(0)):
        letters, state, place = iter(next(turns)[1]), 0, count()
        for letter in letters:
            turn, role, text = (None, "", "") if letter == "I" else next(turns)[2:]
            if letter == "D":
                continue
            state = _KEPT[(ROLES + role[:1]).index(role[:1])][state] if letter == "K" else _NEXT[state]
            yield conv, next(place), turn, role if letter == "K" else _SPEAKER[state], text


def _repaired_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(batches, None)
    if first is not None:
        yield from _batches(_edited(_rows(chain([first], batches))), first.schema.field(0).type, TURN, 256)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, turns in groupby(_edited(rows), itemgetter(0)):
            digest = hashlib.sha256()
            for _, place, _, role, text in turns:
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conv, digest.hexdigest()

    first = next(batches, None)
    if first is not None:
        yield from _batches(found(_rows(chain([first], batches))), first.schema.field(0).type, "sha256 string")


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with a checksum of their text, which orders turns of one number and finds repeated ones."""
    role, text = (F.coalesce(name, F.lit(" ")) for name in ("role", "text"))
    return conversations.select(F.col("conv_id").alias("conv"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"),
                                F.unhex(F.md5(text)).alias("hash"))


def repairs(conversations: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation: conv, gaps, blank, duplicate, truncated, illegal, cost, audit.

    `conversations` has conv_id, turn, role and text; other columns are left aside.  Turns are taken by
    number, null first, then by role and text.  A null role or text counts as one space, a null conv_id as
    a conversation of its own.  A turn is blank, or else a duplicate of an earlier one with its role and
    text, or else truncated if its last character is no `.`, `!` or `?`.  `gaps` counts missing
    turn numbers, `illegal` neighbours that may not follow each other.
    """
    turns = _turns(conversations).withColumns({"blank": ~F.col("text").rlike(r"[^ \t-\r]"), "ends": F.col("text").rlike(r"[.!?][ \t-\r]*\z")}).drop("text")
    earlier = Window.partitionBy("conv", "role", "hash").orderBy("turn")
    fault = F.when(F.col("blank"), BLANK).when(F.row_number().over(earlier) > 1, DUPLICATE).when(~F.col("ends"), TRUNCATED).otherwise(SOUND)
    # The place of the role's initial in ROLES, 3 for all others.
    role = F.when(F.substring("role", 1, 1) == "", 3).otherwise((F.expr(f"locate(substring(role, 1, 1), '{ROLES}')") + 3) % 4)
    return turns.repartition("conv").withColumn("code", (4 * fault + role).cast("int")).sortWithinPartitions("conv", "turn", "role", "hash").select(
        "conv", "turn", "code").mapInArrow(_repairs, f"conv {conversations.schema['conv_id'].dataType.simpleString()}, {REPAIR}")


def _with_letters(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """Each conversation's letters, then its turns, side by side: the text moves once, and no task holds a whole conversation."""
    letters = found.select("conv", "audit")
    both = letters.unionByName(_turns(conversations), allowMissingColumns=True)
    return both.repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), "turn", "role", "hash").select("conv", "audit", "turn", "role", "text")


def repaired_turns(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """The repaired conversations, given what `repairs` found: conv, place (from 0), turn (null if inserted), role, text."""
    return _with_letters(conversations, found).mapInArrow(_repaired_turns, f"conv {found.schema['conv'].dataType.simpleString()}, {TURN}")


def repaired_checksums(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """(conv, sha256) of each repaired conversation that has turns, as lines of `role:text`.

    A checksum reads a conversation's text in order, so one task reads it, turn by turn.
    """
    return _with_letters(conversations, found).mapInArrow(_checksums, f"conv {found.schema['conv'].dataType.simpleString()}, sha256 string")
