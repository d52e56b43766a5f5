"""Repair of conversations whose turns are blank, repeated, cut short or out of order.

A repaired conversation is empty or alternates between user and assistant,
perhaps after a system turn, and ends with the assistant. The cheapest edits are
found by dynamic programming over the turns. The edit sequences of all states
share their prefixes as linked nodes. Each node knows its ancestors 1, 2, 4, ...
steps back and a hash of its whole sequence, so two sequences of equal cost are
compared by searching for their longest common prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.session import ship_package

#: What each edit costs; a truncated turn that stays costs one more.
KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 2, 3, 2, 1
#: How far a conversation is repaired: nothing yet, or the role of its latest turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The states that a turn of each role can follow, and the state after it.
FOLLOWS = {"s": ((EMPTY,), SYSTEM), "u": ((EMPTY, SYSTEM, ASSISTANT), USER), "a": ((USER,), ASSISTANT)}
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Turns or characters after which the edits found so far are given out.
HELD_TURNS, HELD_CHARACTERS = 2_000, 1 << 23
MODULUS = (1 << 61) - 1


class Edits:
    """A sequence of edits: its last one and links to its prefixes."""

    __slots__ = ("code", "depth", "letter", "up")

    def __init__(self, before: Edits | None, letter: str) -> None:
        self.letter = letter
        if before is None:
            self.depth, self.code, self.up = 0, 1, ()
            return
        self.depth = before.depth + 1
        self.code = (before.code * 1_000_003 + ord(letter)) % MODULUS
        up = [before]
        while len(up[-1].up) >= len(up):
            up.append(up[-1].up[len(up) - 1])
        self.up = tuple(up)

    def at(self, depth: int) -> Edits:
        """The prefix of this length."""
        node = self
        while node.depth > depth:
            node = node.up[(node.depth - depth).bit_length() - 1]
        return node

    def since(self, start: Edits) -> str:
        """The edits after a prefix."""
        letters, node = [], self
        while node is not start:
            letters.append(node.letter)
            node = node.up[0]
        return "".join(reversed(letters))


def precedes(one: Edits, other: Edits) -> bool:
    """Whether one sequence comes before another in ASCII order."""
    depth = min(one.depth, other.depth)
    a, b = one.at(depth), other.at(depth)
    found = None
    if a.code != b.code:
        for k in range(len(a.up) - 1, -1, -1):
            if k < len(a.up) and a.up[k].code != b.up[k].code:
                a, b = a.up[k], b.up[k]
        found = a.letter < b.letter if a.letter != b.letter else None
        a, b = a.up[0], b.up[0]
    # Equal hashes may hide different edits, so the prefixes are compared until they are one.
    while a is not b:
        if a.letter != b.letter:
            found = a.letter < b.letter
        a, b = a.up[0], b.up[0]
    return one.depth < other.depth if found is None else found


def common(nodes: list[Edits]) -> Edits:
    """The longest prefix that sequences share as one node."""
    shared = nodes[0]
    for other in nodes[1:]:
        depth = min(shared.depth, other.depth)
        shared, other = shared.at(depth), other.at(depth)
        while shared is not other:
            k = next((k for k in range(len(shared.up) - 1, -1, -1) if shared.up[k] is not other.up[k]), 0)
            shared, other = shared.up[k], other.up[k]
    return shared


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """One edit: the turn it met (none for an insertion) and the role and text it leaves (none for a deletion)."""

    letter: str
    met: Turn | None
    role: str | None
    text: str | None
    cost: int


class _Repair:
    """The best edits of the turns so far, for each state they can lead to."""

    def __init__(self) -> None:
        self.root = Edits(None, "")
        self.best: dict[int, tuple[int, Edits]] = {EMPTY: (0, self.root)}
        self.held: list[Turn] = []
        self.state = EMPTY

    @staticmethod
    def _offer(best: dict[int, tuple[int, Edits]], state: int, cost: int, before: Edits, letter: str) -> None:
        known = best.get(state)
        if known is None or cost < known[0]:
            best[state] = cost, Edits(before, letter)
        elif cost == known[0] and precedes(new := Edits(before, letter), known[1]):
            best[state] = cost, new

    def _insert(self) -> None:
        """Let turns be inserted here."""
        reached = list(self.best)
        while reached:
            state = reached.pop()
            known, (cost, edits) = self.best.get(NEXT[state]), self.best[state]
            self._offer(self.best, NEXT[state], cost + INSERT, edits, "I")
            if self.best[NEXT[state]] is not known:
                reached.append(NEXT[state])

    def add(self, turn: Turn) -> None:
        self._insert()
        new: dict[int, tuple[int, Edits]] = {}
        extra = CUT_SHORT if turn.fault == TRUNCATED else 0
        states, after = FOLLOWS.get(turn.role[:1], ((), EMPTY))
        for state, (cost, edits) in self.best.items():
            self._offer(new, state, cost + DELETE, edits, "D")
            if turn.fault not in (BLANK, DUPLICATE):
                if state in states:
                    self._offer(new, after, cost + KEEP + extra, edits, "K")
                self._offer(new, NEXT[state], cost + REROLE + extra, edits, "R")
        # A state that costs more than its lead over a complete conversation can be worth is given up.
        if (complete := new.get(ASSISTANT)) is not None:
            for state, lead in ((EMPTY, DELETE), (SYSTEM, 0)):
                if state in new and new[state][0] > complete[0] + lead:
                    del new[state]
        self.best = new
        self.held.append(turn)

    def _give(self, letters: str) -> Iterator[Edit]:
        turns = iter(self.held[: len(letters) - letters.count("I")])
        for letter in letters:
            if letter == "I":
                self.state = NEXT[self.state]
                yield Edit(letter, None, NAMES[self.state], "", INSERT)
                continue
            met = next(turns)
            extra = CUT_SHORT if met.fault == TRUNCATED else 0
            if letter == "D":
                yield Edit(letter, met, None, None, DELETE)
            elif letter == "K":
                self.state = FOLLOWS[met.role[0]][1]
                yield Edit(letter, met, met.role, met.text, KEEP + extra)
            else:
                self.state = NEXT[self.state]
                yield Edit(letter, met, NAMES[self.state], met.text, REROLE + extra)
        del self.held[: len(letters) - letters.count("I")]

    def settled(self) -> Iterator[Edit]:
        """Edits that all states share; they are given out and forgotten."""
        shared = common([edits for _, edits in self.best.values()])
        letters = shared.since(self.root)
        self.root = Edits(None, "")
        # What is left is linked to a new root, so the old nodes can go; states still share what they shared.
        linked: dict[tuple[Edits, str], Edits] = {}
        for state, (cost, edits) in self.best.items():
            node = self.root
            for letter in edits.since(shared):
                if (node, letter) not in linked:
                    linked[node, letter] = Edits(node, letter)
                node = linked[node, letter]
            self.best[state] = cost, node
        yield from self._give(letters)

    def end(self) -> Iterator[Edit]:
        """The remaining edits, once all turns are in."""
        self._insert()
        ends = [self.best[state] for state in (EMPTY, ASSISTANT) if state in self.best]
        cost, edits = ends[0]
        if len(ends) > 1 and (ends[1][0] < cost or ends[1][0] == cost and precedes(ends[1][1], edits)):
            edits = ends[1][1]
        yield from self._give(edits.since(self.root))


def repair_turns(turns: Iterator[Turn]) -> Iterator[Edit]:
    """The cheapest edits that repair one conversation, in order; of equally cheap ones those whose letters come first."""
    repair, size, limit = _Repair(), 0, HELD_TURNS
    for turn in turns:
        repair.add(turn)
        size += len(turn.text)
        if len(repair.held) >= limit or size >= HELD_CHARACTERS:
            yield from repair.settled()
            size, limit = 0, max(HELD_TURNS, 2 * len(repair.held))
    yield from repair.end()


EDITS = "conv_id long, position long, edit string, turn long, fault string, old_role string, role string, text string, cost long"
_EDITS = pa.schema([
    ("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("fault", pa.string()),
    ("old_role", pa.string()), ("role", pa.string()), ("text", pa.string()), ("cost", pa.int64()),
])
SUMMARIES = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
_SUMMARIES = pa.schema([
    ("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")),
    ("audit", pa.string()), ("repaired_sha256", pa.string()),
])


def with_faults(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault): each turn with its first fault, if any.

    A turn is blank without a character other than white space, a duplicate if an
    earlier turn of the conversation has its role and text, and truncated if it
    does not end a sentence. A null role or text counts as one space.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit(" ")) for name in ("role", "text"))
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    # A digest spreads the turns of a large conversation over many tasks.
    same = Window.partitionBy("conv_id", F.sha2(F.concat_ws("\0", "role", "text"), 256)).orderBy(F.col("turn").asc_nulls_first())
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(trimmed == "", BLANK)
        .when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    )
    return turns.withColumn("fault", fault)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[Edit]]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for conversation, own in groupby(rows, lambda row: row[0]):
        yield conversation, repair_turns(Turn(*row[1:]) for row in own)


def _edit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for conversation, edits in _edits(batches):
        for position, (letter, met, role, text, cost) in enumerate(edits):
            turn, old_role, _, fault = met or (None,) * 4
            rows.append((conversation, position, letter, turn, fault, old_role, role, text, cost))
            size += 100 + len(text or "")
            if size > HELD_CHARACTERS:
                yield pa.RecordBatch.from_pylist([dict(zip(_EDITS.names, row, strict=True)) for row in rows], _EDITS)
                rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist([dict(zip(_EDITS.names, row, strict=True)) for row in rows], _EDITS)


def _summary(edits: Iterator[Edit]) -> dict[str, int | str]:
    found = dict.fromkeys(("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"), 0)
    letters, digest, separator = [], hashlib.sha256(), ""
    first = latest = before = None
    turns = 0
    for letter, met, role, text, cost in edits:
        letters.append(letter)
        found["cost"] += cost
        if role is not None:
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
        if met is None:
            continue
        if met.fault:
            found[met.fault] += 1
        if before is not None and before + met.role[:1] not in ("su", "ua", "au"):
            found["illegal"] += 1
        before = met.role[:1]
        if met.turn is not None and met.turn != latest:
            first, latest, turns = met.turn if first is None else first, met.turn, turns + 1
    if turns:
        found["gaps"] = latest - first + 1 - turns
    return found | {"audit": "".join(letters), "repaired_sha256": digest.hexdigest()}


def _summary_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for conversation, edits in _edits(batches):
        rows.append({"conv_id": conversation, **_summary(edits)})
        if len(rows) == 10_000:
            yield pa.RecordBatch.from_pylist(rows, _SUMMARIES)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _SUMMARIES)


def _in_order(conversations: DataFrame) -> DataFrame:
    """Whole conversations, turn by turn; equal turns in the order of role and text."""
    ship_package(conversations.sparkSession)
    turns = with_faults(conversations)
    # Of equal turns the one that is no duplicate comes first.
    repeated = F.coalesce(F.col("fault") == DUPLICATE, F.lit(False))
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", repeated)


def repair(conversations: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order, as rows.

    ``edit`` is K (kept), R (other role), D (deleted) or I (inserted, without a
    turn). ``role`` and ``text`` are those of the repaired conversation, null for
    a deletion. Null turns come first; a null role or text counts as one space;
    rows with a null conv_id are one conversation. An empty table gives no rows.
    A task reads its conversations as a stream, however long they are.
    """
    return _in_order(conversations).mapInArrow(_edit_rows, EDITS)


def repair_summaries(conversations: DataFrame) -> DataFrame:
    """For each conversation its faults, the cost and letters of its edits, and a checksum of the repaired turns.

    ``gaps`` counts the turns missing between the first and the last, ``illegal``
    the neighbouring turns whose roles cannot follow each other.
    """
    return _in_order(conversations).mapInArrow(_summary_rows, SUMMARIES)
