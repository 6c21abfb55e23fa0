"""Repair of the turn structure of conversations by the cheapest edits.

A well-formed conversation may start with a system turn and then alternates
user and assistant, ending with the assistant: ``(s?(ua)+)?`` in role initials.
Each turn is kept (0), given another role (3) or deleted (4); empty user or
assistant turns may be inserted anywhere (3 each).  Blank turns and turns whose
role and text were seen before must go; keeping a truncated turn costs 3 more.

Spark sorts the turns of each conversation and streams them through a task.
Between turns the task carries only the cheapest cost of each place in the
pattern; the choices that led there are written as four bytes a turn.  These
bytes, the turns and the digests of earlier turns stay in memory while they are
few and move to temporary files of the same task when a conversation is giant,
so that memory stays bounded.

Among edits of equal cost the string of their initials (D, I, K, R) that is
least in ASCII order wins.  Null roles and texts count as one space, null turn
numbers sort first, and turns with equal numbers follow in order of role and
text.  Repeated rows are duplicates.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
RESET_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: Bytes and digests of a conversation that a task holds before they move to a file.
HELD_BYTES = 8 << 20
HELD_DIGESTS = 1 << 18

#: Places in the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
_FINAL = (START, ASSISTANT)
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_NEVER = 1 << 30


# ---- cheapest edits -----------------------------------------------------------

def _inserted(place: int) -> Iterator[tuple[int, int]]:
    """Numbers of turns inserted at a place, and where they lead; a third would only repeat a place."""
    yield 0, place
    for number in (1, 2):
        place = USER if place != USER else ASSISTANT
        yield number, place


class Choice(NamedTuple):
    """The last edit that led to a place: from which place, after how many inserts, by keeping, resetting or deleting."""

    origin: int
    inserts: int
    edit: str

    def packed(self) -> int:
        return self.origin | self.inserts << 2 | "DKR".index(self.edit) << 4


_UNPACKED = {c.packed(): c for c in (Choice(o, i, e) for o in range(4) for i in range(3) for e in "DKR")}


class Front(NamedTuple):
    """Cheapest costs of the four places, above the least one, and the order of the edits that led there."""

    costs: tuple[int, ...]
    order: tuple[int, ...]


_BEGIN = Front((0, _NEVER, _NEVER, _NEVER), (0, 1, 2, 3))


@lru_cache(maxsize=None)
def _step(front: Front, initial: str, gone: bool, truncated: bool) -> tuple[int, Front, bytes]:
    """One turn further: the least cost added, the new front and each place's choice.

    Edits up to a turn end with that turn's own edit, so none is the beginning of another and their order is fixed by
    the order before and what was added.  Costs above the least one are bounded, so there are few different fronts.
    """
    best: dict[int, tuple] = {}
    for origin, cost in enumerate(front.costs):
        if cost == _NEVER:
            continue
        for inserts, place in _inserted(origin):
            options = [("D", DELETE_COST, place)]
            if not gone:
                extra = TRUNCATED_COST if truncated else 0
                options += [("K", extra, _NEXT.get((place, initial))),
                            ("R", extra + RESET_COST, ASSISTANT if place == USER else USER)]
            for edit, price, target in options:
                if target is not None:
                    found = (cost + INSERT_COST * inserts + price, front.order[origin], "I" * inserts + edit,
                             Choice(origin, inserts, edit))
                    best[target] = min(best.get(target, found), found)
    least = min(b[0] for b in best.values())
    ranked = sorted(best, key=lambda place: best[place][1:3])
    return least, Front(tuple(best[p][0] - least if p in best else _NEVER for p in range(4)),
                        tuple(ranked.index(p) if p in best else len(ranked) for p in range(4))), bytes(
        best[p][3].packed() if p in best else 0xFF for p in range(4))


def _finish(front: Front) -> tuple[int, int, int]:
    """The cheapest end: cost above the front's least one, place after the last turn, and inserts after it."""
    ends = [(cost + INSERT_COST * inserts, front.order[place], inserts, place)
            for place, cost in enumerate(front.costs) if cost < _NEVER
            for inserts, last in _inserted(place) if last in _FINAL]
    cost, _, inserts, place = min(ends)
    return cost, place, inserts


# ---- what a task holds of a conversation ----------------------------------------

class _Seen:
    """Digests met so far; full sets become sorted files that are searched in place."""

    def __init__(self):
        self.recent: set[bytes] = set()
        self.runs: list[np.memmap] = []

    def add(self, digest: bytes) -> bool:
        """Remember a digest; whether it was known."""
        if digest in self.recent:
            return True
        key = np.frombuffer(digest, ">u8")
        for run in self.runs:
            start, end = (np.searchsorted(run[:, 0], key[0], side) for side in ("left", "right"))
            if (run[start:end, 1] == key[1]).any():
                return True
        self.recent.add(digest)
        if len(self.recent) >= HELD_DIGESTS:
            run = np.frombuffer(b"".join(self.recent), ">u8").astype("u8").reshape(-1, 2)
            file = np.memmap(tempfile.TemporaryFile(), "u8", "w+", shape=run.shape)
            file[:] = run[np.argsort(run[:, 0])]
            self.runs.append(file)
            self.recent = set()
        return False


def _spool():
    return tempfile.SpooledTemporaryFile(max_size=HELD_BYTES)


def _backwards(file, width: int) -> Iterator[bytes]:
    """Records of a file from the last to the first, a block at a time."""
    end, block = file.tell(), width << 16
    while end > 0:
        start = max(end - block, 0)
        file.seek(start)
        data = file.read(end - start)
        yield from (data[k:k + width] for k in range(len(data) - width, -1, -width))
        end = start


@dataclass
class Conversation:
    """The turns of one conversation, taken in order, and then their cheapest repair."""

    conv_id: int
    gaps: int = 0
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    cost: int = 0
    _front: Front = _BEGIN
    _turns: int = 0
    _first: int | None = None
    _last: int | None = None
    _initial: str | None = None
    _seen: _Seen = field(default_factory=_Seen)
    _choices: tempfile.SpooledTemporaryFile = field(default_factory=_spool)
    _texts: tempfile.SpooledTemporaryFile = field(default_factory=_spool)

    def take(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            if self._first is None:
                self._first = turn
            elif turn > self._last + 1:
                self.gaps += turn - self._last - 1
            self._last = turn
        encoded = [role.encode(), text.encode()]
        known = self._seen.add(hashlib.blake2b(b"%d:%b%b" % (len(encoded[0]), *encoded), digest_size=16).digest())
        spoken = text.rstrip(SPACE)
        fault = "blank" if not spoken else "duplicate" if known else "truncated" if spoken[-1] not in ".!?" else None
        if fault:
            setattr(self, fault, getattr(self, fault) + 1)
        initial = role[:1]
        if self._initial is not None and self._initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self._initial = initial
        added, self._front, choices = _step(self._front, initial if initial in ("s", "u", "a") else "",
                                            fault in ("blank", "duplicate"), fault == "truncated")
        self.cost += added
        self._turns += 1
        self._choices.write(choices)
        self._texts.write(b"%d %d\n%b%b" % (*map(len, encoded), *encoded))

    def edits(self) -> Iterator[tuple[str, str, str]]:
        """Edits in order: initial, role and text after the edit (before it, for a deleted turn)."""
        cost, place, inserts = _finish(self._front)
        self.cost += cost
        with _spool() as path, self._choices as choices, self._texts as texts:
            # from the last turn back to the first
            ahead = inserts
            for packed in _backwards(choices, 4):
                choice = _UNPACKED[packed[place]]
                path.write(bytes([choice.packed()]))
                place = choice.origin
            texts.seek(0)
            place = START
            for packed in _backwards(path, 1):
                choice = _UNPACKED[packed[0]]
                for _ in range(choice.inserts):
                    place = ASSISTANT if place == USER else USER
                    yield "I", _ROLES[place], ""
                sizes = [int(n) for n in texts.readline().split()]
                role, text = (texts.read(n).decode() for n in sizes)
                if choice.edit == "K":
                    place = _NEXT[place, role[0]]
                elif choice.edit == "R":
                    place = ASSISTANT if place == USER else USER
                    role = _ROLES[place]
                yield choice.edit, role, text
            for _ in range(ahead):
                place = ASSISTANT if place == USER else USER
                yield "I", _ROLES[place], ""


# ---- streams ------------------------------------------------------------------

def _conversations(batches: Iterator[pd.DataFrame], finish: Callable[[Conversation], Iterator[tuple]]) -> Iterator[tuple]:
    """Rows that ``finish`` makes of each conversation, whose sorted turns may span batches."""
    current = None
    for batch in batches:
        for conv_id, known, turn, role, text in zip(*(batch[c].tolist() for c in _SORTED)):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    yield from finish(current)
                current = Conversation(conv_id)
            current.take(turn if known else None, role, text)
    if current is not None:
        yield from finish(current)


def _framed(rows: Iterator[tuple], columns: list[str], size: int = 5000) -> Iterator[pd.DataFrame]:
    while block := list(islice(rows, size)):
        yield pd.DataFrame(block, columns=columns)


_SORTED = ["conv_id", "known", "turn", "role", "text"]
_TURNS = "conv_id long, position long, edit string, role string, text string"
_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


def _report(conversation: Conversation) -> Iterator[tuple]:
    digest, audit, first = hashlib.sha256(), [], True
    for edit, role, text in conversation.edits():
        audit.append(edit)
        if edit != "D":
            digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
            first = False
    c = conversation
    yield (c.conv_id, c.gaps, c.blank, c.duplicate, c.truncated, c.illegal, c.cost, "".join(audit), digest.hexdigest())


def _repaired(conversation: Conversation) -> Iterator[tuple]:
    position = count()
    for edit, role, text in conversation.edits():
        yield conversation.conv_id, next(position) if edit != "D" else None, edit, role, text


def _sorted_turns(turns: DataFrame) -> DataFrame:
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").isNotNull().alias("known"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return rows.repartition("conv_id").sortWithinPartitions(*_SORTED)


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation, in order: the turns that remain have a position, deleted ones none.

    Takes conv_id, turn, role and text; other columns and rows without a conv_id are ignored.
    """
    columns = _TURNS.replace(",", "").split()[::2]
    return _sorted_turns(turns).mapInPandas(lambda batches: _framed(_conversations(batches, _repaired), columns), _TURNS)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired turns of each conversation.

    ``conversations`` names the conversations to report (``conv_id``), also those without any turn.
    """
    columns = _REPORT.replace(",", "").split()[::2]
    found = _sorted_turns(turns).mapInPandas(lambda batches: _framed(_conversations(batches, _report), columns), _REPORT)
    ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
    return (ids.join(found, "conv_id", "left").na.fill(0)
            .na.fill({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}))
