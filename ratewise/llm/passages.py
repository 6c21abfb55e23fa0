"""Substring dedup: passages that documents share, found through compact windows.

Equal texts count once: each copy gives one row that leads to the first of them.

1. The Cartesian tree over the hashes of a text's twelve-word n-grams gives
   compact windows: ranges in which one n-gram has the smallest hash.  Every run
   of 24 equal words in two texts holds such an n-gram of both, and a similar
   passage of 50 words or more has such a run, unless its words repeat.
2. Windows join on their smallest n-gram, and each member of a list meets the
   list's first document.  The pair's texts are compared: runs of equal n-grams
   are chained, also across inserted and deleted words, and the longest stretch
   around the shared n-gram with at least the wanted similarity is the passage.
3. Where that leaves part of a window unexplained, the list's members are listed
   anew by each run of words as long as a passage, and meet the first document
   that holds all of it; so every exact repeat is found.
4. A window that is in no passage yet is weighed against the other earlier members
   of its list: the texts around both are chained, and it meets the first document
   with a passage there, else the one that lacks least.  So edited passages that the
   first document lacks are found as well, and a line that many documents share makes
   no pairs.  Weighing still takes time that grows with the square of the documents
   with that line.  A long passage with many edits around the window can be missed
   where another document seems closer.

Null texts and texts shorter than a passage share nothing.  Passages repeated
within one document are not reported.  Where one word is repeated again and again, a
passage fits at many shifts; only those that add words are reported.  Rows that share a doc_id count as one
document, and rows without one are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.jaccard_join import sent_to_partners
from ratewise.llm.storage import Workspace, broadcast_if_small
from ratewise.llm.words import SPACED, blocks, find_words, hash_words, mix, shingles

NGRAM = 5
WORDS = 50
SIMILARITY = 0.8
#: Words of the n-grams that windows join on, and of the shortest run of equal words that is sure to hold one.
SEED = 12
RUN = 24
#: Members of a list that are weighed against each other at once, and pairs whose surroundings are read at once.
SHEET = 1000
PAIRS = 20000
WINDOWS = "key bigint, id bigint, at int, before int, after int"
PARTNER = "struct<first_id:bigint,anchors:array<struct<at:int,first_at:int>>>"
PASSAGES = "doc_id bigint, start int, end int, first_doc_id bigint, first_start int"


def ngram_sequence(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(column, SPACED)
    return shingles(hash_words(words), words.offsets, NGRAM)


def _slide(values: np.ndarray, width: int, take) -> np.ndarray:
    """The extreme of each run of ``width`` values, by the run's start."""
    reach = 1
    while 2 * reach <= width:
        values = take(values[:len(values) - reach], values[reach:])
        reach *= 2
    rest = width - reach
    return take(values[:len(values) - rest], values[rest:]) if rest else values


def compact_windows(values: np.ndarray, offsets: np.ndarray, width: int):
    """Places with the smallest value of a range of ``width`` or more, and how far the range goes before and after.

    A smaller value next to such a range ends a longer one itself, so the tree needs these places only.
    """
    if len(values) < width:
        return (np.empty(0, np.int64),) * 3
    lowest = _slide(values, width, np.minimum)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    lowest[np.arange(len(lowest)) + width > ends[:len(lowest)]] = 0
    none = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_slide(np.concatenate((none, lowest, none)), width, np.maximum) == values)
    document = np.searchsorted(offsets, at, "right") - 1
    low, high = offsets[document].tolist(), (offsets[document + 1] - 1).tolist()
    own, places, above = values[at].tolist(), at.tolist(), []
    for k, place in enumerate(places):
        while above and places[above[-1]] >= low[k] and own[above[-1]] > own[k]:
            high[above.pop()] = place - 1
        if above and places[above[-1]] >= low[k]:
            low[k] = places[above[-1]] + 1
        above.append(k)
    low, high = np.array(low, np.int64), np.array(high, np.int64)
    wide = high - low + 1 >= width
    return at[wide], (at - low)[wide], (high - at)[wide]


def _thinned(keys: np.ndarray, document: np.ndarray, at: np.ndarray, step: int) -> np.ndarray:
    """Rows to keep where words repeat so closely that a key comes again within ``step`` places."""
    order = np.lexsort((at, keys, document))
    k, d, part = keys[order], document[order], at[order] // step
    same = (k[1:] == k[:-1]) & (d[1:] == d[:-1])
    kept = np.ones(len(at), bool)
    kept[order[1:-1]] = ~(same[:-1] & same[1:] & (part[1:-1] == part[:-2]))
    return np.flatnonzero(kept)


def _windows(words: int):
    """Compact windows of each run of ``RUN`` words, with the places before and after that a passage could take."""
    def run(batches):
        for block in blocks(batches):
            found = find_words(block.column("text"), SPACED)
            hashes, offsets = shingles(hash_words(found), found.offsets, SEED)
            at, before, after = compact_windows(hashes | np.uint64(1), offsets, RUN - SEED + 1)
            document = np.searchsorted(offsets, at, "right") - 1
            kept = _thinned(hashes[at], document, at - offsets[document], (RUN - SEED) // 2)
            at, document = at[kept], document[kept]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[at].view(np.int64)), pa.array(block.column("doc_id").to_numpy()[document], pa.int64()),
                 pa.array(at - offsets[document], pa.int32()),
                 *(pa.array(np.minimum(x[kept], words - SEED), pa.int32()) for x in (before, after))],
                names=["key", "id", "at", "before", "after"])
    return run


def sequence_bytes(column: pa.Array) -> list[bytes]:
    hashes, offsets = ngram_sequence(column)
    return [hashes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]


def _straight(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Runs of equal n-grams at equal places of two sequences: place in each, and length."""
    n = min(len(a), len(b))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], a[:n] == b[:n], [False])).astype(np.int8)))
    return np.stack((edges[::2], edges[::2], edges[1::2] - edges[::2]), axis=1)


def _nearest(a: np.ndarray, b: np.ndarray) -> tuple[int, int] | None:
    """The places of the equal n-grams that have the fewest others before them."""
    width = 16
    while True:
        if width > 64:
            _, i, j = np.intersect1d(a[:width], b[:width], return_indices=True)
        else:  # few enough to compare each with each
            i, j = np.nonzero(a[:width, None] == b[:width])
            if len(i) > 1:
                least = np.flatnonzero(i + j == (i + j).min())
                k = least[np.argmin(a[i[least]])]
                i, j = i[k:k + 1], j[k:k + 1]
        all_seen = width >= max(len(a), len(b))
        if len(i) and ((i + j).min() < width or all_seen):
            k = int(np.argmin(i + j))
            return int(i[k]), int(j[k])
        if all_seen:
            return None
        width *= 4


def _chained(a: np.ndarray, b: np.ndarray, cost: float, elsewhere: int) -> np.ndarray:
    """Like :func:`_straight`, but each run may stand at another offset than the one before it.

    The chain ends where all n-grams left, and as many as ``elsewhere``, could not outweigh the gap.
    """
    runs, i, j, balance = [], 0, 0, float(elsewhere)
    while (room := min(len(a) - i, len(b) - j)) > 0 and balance + room >= 0:
        reach = int((balance + room) / cost) + 1
        if (step := _nearest(a[i:i + reach], b[j:j + reach])) is None:
            break
        i, j, balance = i + step[0], j + step[1], balance - cost * sum(step)
        room, length, look = min(len(a) - i, len(b) - j), 0, 64
        while length < room:
            equal = a[i + length:i + min(length + look, room)] == b[j + length:j + min(length + look, room)]
            if not equal.all():
                length += int(np.argmin(equal))
                break
            length, look = length + len(equal), 2 * look
        runs.append((i, j, length))
        i, j, balance = i + length, j + length, balance + length
    return np.array(runs, np.int64).reshape(-1, 3)


def _stretch(before: np.ndarray, after: np.ndarray, cost: float) -> tuple[int, int]:
    """How many runs to take each way for the longest stretch that is similar enough.

    Stretches of p and q places with m equal ones share m of p + q - m n-grams.
    """
    balance, length = [], []
    for runs in (before, after):
        equal = np.cumsum(runs[:, 2])
        total = equal - cost * (runs[:, 0] + runs[:, 1] + 2 * runs[:, 2] - 2 * equal)
        balance.append(np.concatenate(([0.0], total)))
        length.append(np.concatenate(([0], runs[:, 1] + runs[:, 2])))
    most = np.maximum.accumulate(balance[1][::-1])[::-1]
    reach = np.searchsorted(-most, balance[0], "right") - 1
    back = int(np.argmax(np.where(reach >= 0, length[0] + length[1][reach], -1)))
    return back, max(int(reach[back]), 0)


class CommonRuns:
    """All runs of equal n-grams of two sequences, so that each way from one run to the next is searched once."""

    def __init__(self, runs: np.ndarray, sizes: tuple[int, int]):
        self.runs, self.sizes, self.known = runs, sizes, {}
        self.shift = runs[:, 1] - runs[:, 0]

    @classmethod
    def of(cls, a: np.ndarray, b: np.ndarray) -> tuple[CommonRuns, CommonRuns] | None:
        """The runs read backwards and forwards; None where n-grams repeat so often that there are too many."""
        order = np.argsort(b, kind="stable")
        low, high = (np.searchsorted(b[order], a, side) for side in ("left", "right"))
        times = high - low
        if (total := int(times.sum())) > 2 * (len(a) + len(b)):
            return None
        i = np.repeat(np.arange(len(a)), times)
        j = order[np.arange(total) + np.repeat(high - np.cumsum(times), times)]
        order = np.lexsort((i, j - i))
        i, j = i[order], j[order]
        starts = np.flatnonzero(np.concatenate(([True], (np.diff(i) != 1) | (np.diff(j) != 1)))[:total])
        runs = np.stack((i[starts], j[starts], np.diff(np.append(starts, total))), axis=1)
        sizes = len(a), len(b)
        mirrored = np.column_stack((sizes - runs[:, :2] - runs[:, 2:], runs[:, 2]))
        return cls(mirrored[np.lexsort((mirrored[:, 0], mirrored[:, 1] - mirrored[:, 0]))], sizes), cls(runs, sizes)

    def straight(self, i: int, j: int) -> np.ndarray:
        """Like :func:`_straight`, from two places on."""
        low, high = np.searchsorted(self.shift, (j - i, j - i + 1))
        runs = self.runs[low:high]
        start, end = np.maximum(runs[:, 0], i) - i, runs[:, 0] + runs[:, 2] - i
        return np.stack((start, start, end - start), axis=1)[end > start]

    def _next(self, i: int, j: int) -> tuple[int, int, int] | None:
        """Like :func:`_nearest`, with the length of the run from there."""
        x, y, length = self.runs.T
        skipped = np.maximum(np.maximum(i - x, j - y), 0)
        left = np.flatnonzero(skipped < length)
        if not len(left):
            return None
        x, y = x[left] + skipped[left], y[left] + skipped[left]
        k = int(np.argmin((x + y) * (self.sizes[0] + 1) + x))
        return int(x[k]) - i, int(y[k]) - j, int(length[left[k]] - skipped[left[k]])

    def chained(self, first: int, at: int, cost: float, elsewhere: int) -> np.ndarray:
        """Like :func:`_chained`, from two places on."""
        runs, i, j, balance = [], first, at, float(elsewhere)
        while (room := min(self.sizes[0] - i, self.sizes[1] - j)) > 0 and balance + room >= 0:
            if (i, j) not in self.known:
                self.known[i, j] = self._next(i, j)
            step = self.known[i, j]
            if step is None or max(step[:2]) > (balance + room) / cost:
                break
            i, j, length = i + step[0], j + step[1], step[2]
            runs.append((i - first, j - at, length))
            i, j, balance = i + length, j + length, balance - cost * (step[0] + step[1]) + length
        return np.array(runs, np.int64).reshape(-1, 3)


def _both_ways(a: np.ndarray, b: np.ndarray, first: int, at: int, cost: float, common: tuple[CommonRuns, CommonRuns] | None):
    """Runs before and after a shared n-gram, at equal places and then chained."""
    rest = len(a) - first, len(b) - at
    if common is None:
        back, on = (a[:first][::-1], b[:at][::-1]), (a[first:], b[at:])
        yield _straight(*back), _straight(*on)
        yield _chained(*back, cost, min(rest)), _chained(*on, cost, min(first, at))
    else:
        back, on = common
        yield back.straight(*rest), on.straight(first, at)
        yield back.chained(*rest, cost, min(rest)), on.chained(first, at, cost, min(first, at))


def _passage(a: np.ndarray, b: np.ndarray, first: int, at: int, similarity: float,
             common: tuple[CommonRuns, CommonRuns] | None = None):
    """Start and end in ``b``, start in ``a``, and the runs of the longest passage around a shared n-gram.

    Last come the places in ``b`` and ``a`` of the equal n-grams next to it, which may be in other passages.
    """
    cost, best = similarity / (1 - similarity), (0, 0, 0, [], [])
    for before, after in _both_ways(a, b, first, at, cost, common):
        left, right = _stretch(before, after, cost)
        beside = [(at - j - 1, first - i - 1) for i, j, _ in before[left:left + 1].tolist()]
        beside += [(at + j, first + i) for i, j, _ in after[right:right + 1].tolist()]
        before, after = before[:left], after[:right]
        start, first_start = (at - before[-1, 1:].sum(), first - before[-1, ::2].sum()) if left else (at, first)
        end = at + after[-1, 1:].sum() if right else at
        if end - start > best[1] - best[0]:
            runs = [(at - first + j - i, at + j, at + j + n) for i, j, n in after.tolist()]
            runs += [(at - first - j + i, at - j - n, at - j) for i, j, n in before.tolist()]
            best = int(start), int(end), int(first_start), runs, beside
    return best


def _run_around(a: np.ndarray, b: np.ndarray, first: int, at: int) -> tuple[int, int, int]:
    """The run of equal n-grams that holds a shared one, as in :func:`_passage`."""
    on, back = min(len(a) - first, len(b) - at), min(first, at)
    after = np.flatnonzero(a[first:first + on] != b[at:at + on])
    before = np.flatnonzero(a[first - back:first] != b[at - back:at])
    return at - first, at - back + (int(before[-1]) + 1 if len(before) else 0), at + (int(after[0]) if len(after) else on)


def _compare(width: int, similarity: float):
    def run(batches):
        for batch in batches:
            rows = []
            for row in range(batch.num_rows):
                a, b = (np.frombuffer(batch.column(c)[row].as_buffer(), np.uint64) for c in ("first_ngrams", "ngrams"))
                pair, done, found = (batch.column("id")[row].as_py(), batch.column("first_id")[row].as_py()), [], set()
                anchors = sorted((x["at"], x["first_at"]) for x in batch.column("anchors")[row].as_py())
                anchors = [(at, first) for at, first in anchors if at < len(b) and first < len(a)]
                covered, short, shifted, common = np.zeros(len(b), bool), [], [], CommonRuns.of(a, b)
                for again, (at, first) in ((k, x) for k in (False, True) for x in (shifted[::-1] if k else anchors)):
                    if any(d == at - first and s <= at < e for d, s, e in done):
                        continue
                    if at and b[at - 1] == b[at]:  # one word again and again fits at any shift
                        if covered[at] and not again:
                            shifted.append((at, first))
                            continue
                        _, low, high = _run_around(a, b, first, at)
                        amid = 0 < low and high < len(b) and b[low - 1] == b[low] and b[high - 1] == b[high]
                        if (covered[low:high].all() or any(s <= low and high <= e for s, e in short)
                                or (amid and high - low < width)):  # a shift to either end does as well
                            continue
                    start, end, first_start, runs, beside = _passage(a, b, first, at, similarity, common)
                    if end - start >= width:
                        found.add((pair[0], start, end + NGRAM - 1, pair[1], first_start))
                        done += runs
                        covered[start:end] = True
                        if not again:
                            anchors += [x for x in beside if not covered[x[0]]]
                    else:  # other n-grams of this run lead to the same stretch, which is too short
                        done.append(_run_around(a, b, first, at))
                        short.append(done[-1][1:])
                rows += sorted(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, (
                    pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32()))],
                names=["doc_id", "start", "end", "first_doc_id", "first_start"])
    return run


def _compared(texts: DataFrame, met: DataFrame, work: Workspace, name: str, width: int, similarity: float) -> DataFrame:
    """The passages around the places where documents met."""
    pairs = met.groupBy("id", F.col("first.id").alias("first_id")).agg(
        F.collect_set(F.struct("at", F.col("first.at").alias("first_at"))).alias("anchors"))
    partners = work.store(pairs.groupBy("id").agg(F.collect_list(F.struct("first_id", "anchors")).alias("partners")),
                          f"partners-{name}")
    firsts = work.store(partners.select(F.explode("partners.first_id").alias("id")).distinct()
                        .withColumn("partners", F.array("id")), f"sources-{name}")
    sent = (texts.join(broadcast_if_small(partners), F.col("doc_id") == F.col("id")).select("id", "partners", "text")
            .mapInArrow(sent_to_partners(sequence_bytes), f"id bigint, partner {PARTNER}, value binary"))
    own = (texts.join(broadcast_if_small(firsts), F.col("doc_id") == F.col("id")).select("id", "partners", "text")
           .mapInArrow(sent_to_partners(sequence_bytes), "id bigint, partner bigint, value binary"))
    return work.store(sent.select("id", "partner.*", F.col("value").alias("ngrams"))
                      .join(own.select(F.col("id").alias("first_id"), F.col("value").alias("first_ngrams")), "first_id")
                      .select("id", "first_id", "anchors", "ngrams", "first_ngrams")
                      .mapInArrow(_compare(width, similarity), PASSAGES), f"passages-{name}")


def _whole_passages(words: int):
    """A hash of each run of ``words`` words that starts in one of the document's ``ranges``."""
    def run(batches):
        for block in blocks(batches):
            found = find_words(block.column("text"), SPACED)
            hashes, offsets = shingles(hash_words(found), found.offsets, words)
            border = np.zeros(len(hashes) + 1, np.int64)
            for start, end, ranges in zip(offsets[:-1], offsets[1:], block.column("ranges").to_pylist()):
                for r in ranges:
                    border[min(start + r["low"], end)] += 1
                    border[min(start + r["high"] + 1, end)] -= 1
            at = np.flatnonzero(np.cumsum(border)[:-1] > 0)
            document = np.searchsorted(offsets, at, "right") - 1
            kept = _thinned(hashes[at], document, at - offsets[document], words)
            at, document = at[kept], document[kept]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[at].view(np.int64)), pa.array(block.column("id").to_numpy()[document], pa.int64()),
                 pa.array(at - offsets[document], pa.int32())], names=["key", "id", "at"])
    return run


def _surroundings(words: int):
    """Short hashes of the n-grams around each of a document's ``places``, as far as a passage of ``words`` words goes."""
    def run(batches):
        for block in blocks(batches):
            hashes, offsets = ngram_sequence(block.column("text"))
            short, rows = (hashes >> np.uint64(32)).astype(np.uint32), []
            for start, end, own, places in zip(offsets[:-1], offsets[1:], block.column("id").to_pylist(),
                                               block.column("places").to_pylist()):
                rows += [(p["key"], own, p["at"], p["sheets"], p["open"],
                          short[max(start, start + p["at"] - words):min(end, start + p["at"] + words + SEED)].tobytes())
                         for p in places]
            for k in range(0, len(rows), 5000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows[k:k + 5000]), (
                        pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.binary()))],
                    names=["key", "id", "at", "sheets", "open", "around"])
    return run


def _numbered(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Values that an owner has more than once made different: its first, its second and so on."""
    order = np.lexsort((values, owner))
    v, o, place = values[order], owner[order], np.arange(len(values))
    new = np.ones(len(values), bool)
    new[1:] = (v[1:] != v[:-1]) | (o[1:] != o[:-1])
    out = np.empty(len(values), np.uint64)
    out[order] = v + ((place - np.maximum.accumulate(np.where(new, place, 0))).astype(np.uint64) << np.uint64(32))
    return out


def _outlined(values: np.ndarray, owner: np.ndarray, owners: int, bits: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """A row of bits with one for each value of an owner, and how many of its values fell on the same bit as others."""
    spot = (mix(_numbered(values, owner)) % np.uint64(bits)).astype(np.int64)
    marked = np.zeros((owners, bits), bool)
    marked[owner, spot] = True
    return (np.packbits(marked, axis=1).view(np.uint64),
            np.bincount(owner, minlength=owners) - np.count_nonzero(marked, axis=1))


def _legs(x: np.ndarray, y: np.ndarray, edge: int, shared: np.ndarray, cost: float) -> list[tuple[np.ndarray, ...]]:
    """Balance and length of the stretch after each run of equal n-grams, and whether it is at the edge, for pairs of rows.

    Runs are chained as in :func:`_chained`, as long as the n-grams that a pair shares could outweigh the gaps.
    """
    i, j, spent, equal = (np.zeros(len(x), np.int64) for _ in range(4))
    active, legs = np.arange(len(x)), [(np.zeros(len(x)), j.copy(), j > 0)]
    while len(active):
        found, searched, gap = [], active, 0
        while len(searched := searched[cost * (spent[searched] + gap) <= shared[searched]]):
            for k in range(gap + 1):
                hit = x[searched, i[searched] + k] == y[searched, j[searched] + gap - k]
                if hit.any():
                    rows = searched[hit]
                    i[rows], j[rows], spent[rows] = i[rows] + k, j[rows] + gap - k, spent[rows] + gap
                    found.append(rows)
                    searched = searched[~hit]
            gap += 1
        active = running = np.concatenate(found) if found else active[:0]
        while len(running := running[x[running, i[running]] == y[running, j[running]]]):
            i[running], j[running], equal[running] = i[running] + 1, j[running] + 1, equal[running] + 1
        balance = np.full(len(x), -np.inf)
        balance[active] = equal[active] - cost * spent[active]
        legs.append((balance, i.copy(), np.maximum(i, j) >= edge))
    return legs


def _lacking(own: np.ndarray, other: np.ndarray, shared: np.ndarray, middle: int, width: int, cost: float) -> np.ndarray:
    """0 where two surroundings share a passage of ``width`` n-grams through their ``middle``.

    Otherwise how many equal n-grams past the edge would make it one; infinite where no stretch gets there.
    """
    beyond, lack = int(own.shape[1] / cost) + 2, np.full(len(own), np.inf)
    after, before = (_legs(*(np.pad(z, ((0, 0), (0, beyond)), constant_values=k) for k, z in enumerate(pair)),
                           pair[0].shape[1], shared, cost)
                     for pair in ((own[:, middle:], other[:, middle:]), (own[:, :middle][:, ::-1], other[:, :middle][:, ::-1])))
    for balance, length, at_edge in after:
        for balance_before, length_before, at_edge_before in before:
            total = balance + balance_before
            lack[(total >= 0) & (length + length_before >= width)] = 0
            lack = np.minimum(lack, np.where((total < 0) & (at_edge | at_edge_before), -total, np.inf))
    return lack


def _alike(reach: int, width: int, similarity: float):
    """For each open place, the first document of its list that shares a passage around it, as far as ``reach`` shows.

    Where none does, the document that lacks least: a passage that is much longer may still hold the place.
    """
    cost, least = similarity / (1 - similarity), int(np.ceil(similarity * width))

    def chosen(pairs):
        places, own, other, shared = (np.concatenate(c) for c in zip(*pairs))
        lack = _lacking(own, other, shared, reach, width, cost)
        places = np.insert(places[lack < np.inf], 3, np.ceil(lack[lack < np.inf]), axis=1)
        order = np.lexsort(places.T[::-1])
        _, first = np.unique(places[order, :3], axis=0, return_index=True)
        return pa.RecordBatch.from_arrays([pa.array(c).cast(t) for c, t in zip(places[order[first]].T, (
            pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32()))],
            names=["key", "id", "at", "lack", "first_id", "first_at"])

    def run(batches):
        pairs, waiting = [], 0
        for batch in batches:
            for one, other, members in zip(batch.column("one").to_pylist(), batch.column("other").to_pylist(),
                                           batch.column("members")):
                members = members.values
                ids, at, sheet, still = (members.field(c).to_numpy(zero_copy_only=False) for c in ("id", "at", "sheet", "open"))
                key, sizes = members.field("key")[0].as_py(), pc.binary_length(members.field("around")).to_numpy() // 4
                values = np.frombuffer(b"".join(members.field("around").to_pylist()), np.uint32)
                owner = np.repeat(np.arange(len(ids)), sizes)
                outline, hidden = _outlined(values.astype(np.uint64), owner, len(ids))
                column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes - reach + np.minimum(at, reach), sizes)
                around = [np.full((len(ids), 2 * reach + SEED), k, np.uint32) for k in (0, 1)]
                for table in around:
                    table[owner, column] = values
                for mine, theirs in {(one, other), (other, one)}:
                    earlier = np.flatnonzero(sheet == theirs)
                    for row in np.flatnonzero((sheet == mine) & still):
                        met = earlier[ids[earlier] < ids[row]]
                        shared = np.bitwise_count(outline[met] & outline[row]).sum(axis=1, dtype=np.int64) + hidden[row]
                        met, shared = met[shared >= least], shared[shared >= least]
                        places = np.column_stack((np.tile((key, ids[row], at[row]), (len(met), 1)), ids[met], at[met]))
                        pairs.append((places, np.broadcast_to(around[0][row], (len(met), 2 * reach + SEED)), around[1][met], shared))
                        waiting += len(met)
                        if waiting >= PAIRS:
                            yield chosen(pairs)
                            pairs, waiting = [], 0
        if pairs:
            yield chosen(pairs)
    return run


def _outside(rows: DataFrame, spans: DataFrame, low: str, end: str) -> DataFrame:
    """Rows whose words from ``low`` to ``end`` are not all in one of the document's passages."""
    return rows.join(broadcast_if_small(spans), (F.col("id") == F.col("doc_id")) & (F.col("start") <= F.expr(low))
                     & (F.expr(end) <= F.col("end")), "left_anti")


def _met_later(texts: DataFrame, members: DataFrame, spans: DataFrame, work: Workspace, words: int, similarity: float) -> DataFrame:
    """Passages around windows that are in none yet, shared with documents other than the first of the list.

    The surroundings of a window tell which documents share one there, so only the first of these is compared.
    """
    place = ["key", "id", "at"]
    still = work.store(_outside(members.where("id > first.id"), spans, "at", f"at + {SEED}").select(*place).distinct(), "open")
    lists = work.store(members.join(broadcast_if_small(still.select("key").distinct()), "key", "left_semi").groupBy("key")
                       .agg(F.count("*").alias("n")).where("n > 2")  # two have met
                       .select("key", F.ceil(F.col("n") / SHEET).cast("int").alias("sheets")), "open-lists")
    places = work.store(members.join(broadcast_if_small(lists), "key").join(
        broadcast_if_small(still.withColumn("open", F.lit(True))), place, "left").groupBy("id").agg(
        F.collect_set(F.struct("key", "at", "sheets", F.coalesce("open", F.lit(False)).alias("open"))).alias("places")), "places")
    around = (texts.join(broadcast_if_small(places), F.col("doc_id") == F.col("id")).select("id", "places", "text")
              .mapInArrow(_surroundings(2 * words), "key bigint, id bigint, at int, sheets int, open boolean, around binary")
              .withColumn("sheet", F.expr("pmod(hash(id, at), sheets)")).withColumn("with", F.explode(F.expr("sequence(0, sheets - 1)"))))
    width = words - NGRAM + 1
    met = (around.groupBy("key", F.least("sheet", "with").alias("one"), F.greatest("sheet", "with").alias("other"))
           .agg(F.collect_list(F.struct("key", "id", "at", "sheet", "open", "around")).alias("members"))
           .where("exists(members, m -> m.open)").select("one", "other", "members")
           .mapInArrow(_alike(2 * words, width, similarity), "key bigint, id bigint, at int, lack int, first_id bigint, first_at int"))
    met = work.store(met.groupBy(*place).agg(F.min(F.struct("lack", F.col("first_id").alias("id"), F.col("first_at").alias("at"))).alias("first")),
                     "alike")
    return _compared(texts, met, work, "alike", width, similarity)


def _copies(texts: DataFrame, work: Workspace) -> DataFrame:
    """Documents whose whole text an earlier one has, with the first such document."""
    prints = work.store(texts.select("doc_id", F.unhex(F.md5("text")).alias("print")), "prints")
    firsts = work.store(prints.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                        .where("first_id < last_id").drop("last_id"), "first-copies")
    return work.store(prints.join(broadcast_if_small(firsts), "print").where("doc_id > first_id")
                      .select(F.col("doc_id").alias("id"), "print", "first_id").distinct(), "copies")


def _whole_texts(words: int):
    def run(batches):
        for block in blocks(batches):
            counts = find_words(block.column("text"), SPACED).counts
            none = pa.array(np.zeros(len(counts), np.int32))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), none, pa.array(counts, pa.int32()), block.column("first_id"), none],
                names=["doc_id", "start", "end", "first_doc_id", "first_start"]).filter(pa.array(counts >= words))
    return run


def repeated_passages(documents: DataFrame, words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of ``words`` words or more that an earlier document holds too.

    ``start`` and ``end`` are places of words in the later document, ``first_start`` that in the first one.
    """
    work, width = Workspace(documents, "passages"), words - NGRAM + 1
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    copies = _copies(texts, work)
    copied = texts.join(broadcast_if_small(copies), (F.col("doc_id") == F.col("id")) & (F.unhex(F.md5("text")) == F.col("print")))
    whole_texts = work.store(copied.select("doc_id", "text", "first_id").mapInArrow(_whole_texts(words), PASSAGES), "whole-texts")
    texts = texts.join(broadcast_if_small(copies), (F.col("doc_id") == F.col("id"))
                       & (F.unhex(F.md5("text")) == F.col("print")), "left_anti")

    def shared(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
        """Rows whose key two documents have, each with the key's first place; they are dealt by key only once."""
        same = Window.partitionBy("key")
        listed = rows.withColumn("first", F.min(F.struct("id", *columns)).over(same)).withColumn("last_id", F.max("id").over(same))
        return work.store(listed.where("first.id < last_id").drop("last_id"), name)

    members = shared(texts.mapInArrow(_windows(words), WINDOWS), ["at", "before", "after"], "members")
    found = _compared(texts, members.where("id > first.id").where(
        F.least("before", "first.before") + F.least("after", "first.after") > RUN - SEED), work, "near", width, similarity)

    # where the first document doesn't account for all of a window, later ones may share more among themselves
    spans = work.store(found.select("doc_id", "start", "end").distinct(), "spans")
    wide = members.where(f"before + after >= {words - SEED}").withColumn("low", F.col("at") - F.col("before")).withColumn(
        "high", F.col("at") + F.col("after") - (words - SEED))
    still = work.store(_outside(wide.where("id > first.id"), spans, "low", f"high + {words}").select("key").distinct(), "unsettled")
    ranges = work.store(wide.join(broadcast_if_small(still), "key", "left_semi").groupBy("id").agg(
        F.collect_set(F.struct("low", "high")).alias("ranges")), "ranges")
    whole = (texts.join(broadcast_if_small(ranges), F.col("doc_id") == F.col("id")).select("id", "ranges", "text")
             .mapInArrow(_whole_passages(words), "key bigint, id bigint, at int"))
    again = _outside(shared(whole, ["at"], "whole-members").where("id > first.id"), spans, "at", f"at + {words}")
    more = _compared(texts, again, work, "whole", width, similarity)

    spans = work.store(found.unionAll(more).select("doc_id", "start", "end").distinct(), "all-spans")
    for part in (more, whole_texts, _met_later(texts, members, spans, work, words, similarity)):
        found = found.unionAll(part)
    return found.distinct()


def shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with an earlier one."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
