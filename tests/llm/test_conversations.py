"""Conversation repair: equal to a search over all edits, in memory and with temporary files."""

import hashlib
import os
import random
import re
from heapq import heappop, heappush

import pytest

from ratewise.llm import conversations
from ratewise.llm.conversations import Conversation, repair_report, repair_turns
from tests.conftest import data_dir

SCHEMA = "conv_id long, turn long, role string, text string, position int, known string"
EMPTY = hashlib.sha256().hexdigest()


def plain(turns):
    """The report of one conversation's sorted turns, by a search for the cheapest and then least edits."""
    faults, seen = [], set()
    for _, role, text in turns:
        spoken = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not spoken else "duplicate" if (role, text) in seen else
                      "truncated" if spoken[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done, result = [(0, "", "", ())], set(), None
    while heap:
        cost, audit, shape, kept = heappop(heap)
        n = sum(c != "I" for c in audit)
        if re.fullmatch("(s?(ua)+)?", shape) and n == len(turns):
            result = cost, audit, kept
            break
        if (n, shape[-1:], audit) in done:
            continue
        done.add((n, shape[-1:], audit))
        for role in ("user", "assistant"):
            if not re.search("III$", audit):
                heappush(heap, (cost + 3, audit + "I", shape + role[0], (*kept, f"{role}:")))
        if n < len(turns):
            _, role, text = turns[n]
            heappush(heap, (cost + 4, audit + "D", shape, kept))
            if faults[n] not in ("blank", "duplicate"):
                more = 3 * (faults[n] == "truncated")
                heappush(heap, (cost + more, audit + "K", shape + (role[:1] or "?"), (*kept, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heappush(heap, (cost + more + 3, audit + "R", shape + new[0], (*kept, f"{new}:{text}")))
        heap = [h for h in heap if re.fullmatch("s?(ua)*u?", h[2])]
        heap.sort()
    cost, audit, kept = result
    numbers = {t for t, _, _ in turns if t is not None}
    initials = [r[:1] for _, r, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(kept).encode()).hexdigest())


def made_up(rng, n):
    """Made-up turns with many faults."""
    numbers = sorted(rng.choice([None, *range(9)]) or 0 for _ in range(n))
    rows = [(t or None, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
             rng.choice(["Yes.", "No!", "cut off", " ", "", f"Text {rng.random()}.", f"Text {rng.random()}\n"]))
            for t in numbers]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


@pytest.mark.parametrize("held", [conversations.HELD_BYTES, 10])
def test_random_turns(monkeypatch, held):
    monkeypatch.setattr(conversations, "HELD_BYTES", held)
    monkeypatch.setattr(conversations, "HELD_DIGESTS", max(held // 5, 1))
    rng = random.Random(5)
    for _ in range(300):
        turns = made_up(rng, rng.randint(1, 6))
        conversation = Conversation(1)
        for turn in turns:
            conversation.take(*turn)
        assert next(conversations._report(conversation))[1:] == plain(turns), turns


def test_conversations_in_batches(spark):
    rng = random.Random(6)
    turns = {k: made_up(rng, rng.randint(1, 5)) for k in range(150)}
    rows = [(k, *t, None, "x") for k, some in turns.items() for t in some] + [(None, 1, "user", "Lost.", None, None)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    more = spark.createDataFrame([(1000,), (None,)], "conv_id long").union(df.select("conv_id"))
    found = {r[0]: tuple(r)[1:] for r in repair_report(df, more).collect()}
    assert found.pop(1000) == (0, 0, 0, 0, 0, 0, "", EMPTY)
    assert found == {k: plain(some) for k, some in turns.items()}
    assert repair_report(df.limit(0), df.limit(0)).count() == 0


def test_repaired_turns_and_nulls(spark):
    df = spark.createDataFrame([(1, 2, "assistant", "Hello.", 0, ""), (1, None, None, "Hi!", 0, ""), (2, 1, "user", None, 0, "")],
                               SCHEMA)
    rows = sorted((r for r in repair_turns(df).collect()), key=lambda r: (r.conv_id, r.position is None, r.position))
    assert [tuple(r) for r in rows] == [(1, 0, "R", "user", "Hi!"), (1, 1, "K", "assistant", "Hello."),
                                        (2, None, "D", "user", " ")]


def test_a_giant_conversation(spark):
    turns = spark.range(150_000).selectExpr("7 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                            "concat('Turn ', id, '.') AS text")
    row, = repair_report(turns, turns).collect()
    assert tuple(row)[1:7] == (0,) * 6 and row.audit == "K" * 150_000


def test_table(spark):
    df = spark.read.parquet(os.path.join(data_dir("sf0.01"), "conversations.parquet"))
    turns = {}
    for r in df.orderBy("conv_id", "turn", "role", "text").collect():
        turns.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    found = {r[0]: tuple(r)[1:] for r in repair_report(df, df).collect()}
    assert set(found) == set(turns)
    short = [k for k, some in turns.items() if len(some) <= 5]
    assert short and all(found[k] == plain(turns[k]) for k in short)
