"""Periodic runs: stretches of words that repeat a block at once, over and over.

Only words in passages of half a run's length that occur twice can belong to a run, so the rest is left out first. What
remains of many texts becomes one sequence with an enhanced suffix array: suffix order, its inverse (ISA) and the common
prefix lengths (LCP) of neighbours. Two copies of a block that stand next to each other, followed by different words, are
two suffixes whose common prefix is exactly one block long. So they part at one place of the LCP array, where two child
intervals meet, and it is enough to look from each suffix of the smaller child one block ahead and one back and ask ISA
whether the other child holds it. Each such square is then rotated to the left as far as the words repeat: that is the run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MIN_WORDS = 12
#: Texts are taken together until they have so many words.
_TOGETHER = 1 << 19
#: Suffixes looked at in one step.
_STEP = 1 << 21
FOUND = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix array, its inverse and the common prefix length of each suffix with the one before it (0 for the first).

    ``symbols`` holds dense numbers from 0. Suffixes are ordered by prefixes of 1, 2, 4, ... symbols; the ranks of each step
    then measure the common prefixes from the longest power of two down.
    """
    n = len(symbols)
    ranks, width = [np.append(symbols, -1).astype(np.int64)], 1
    while True:
        last = ranks[-1]
        ahead = np.full(n, -1, np.int64)
        ahead[:max(n - width, 0)] = last[width:n]
        pair = last[:n] * (n + 1) + ahead + 1
        order = np.argsort(pair, kind="stable")
        ordered = pair[order]
        grown = np.empty(n + 1, np.int64)
        grown[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))
        grown[n] = -1
        if grown[order[-1]] == n - 1:
            break
        ranks.append(grown)
        width *= 2
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n, np.int64)
    while ranks:
        rank = ranks.pop()
        same = (rank[left] == rank[right]) & (left < n) & (right < n)
        step = same * width
        common[1:] += step
        left, right = np.minimum(left + step, n), np.minimum(right + step, n)
        width //= 2
    return order, grown[:n], common


def _nearest_below(values: np.ndarray, strict: bool) -> np.ndarray:
    """For each place the nearest one before it with a smaller (or, if not ``strict``, no larger) value, else -1."""
    before = np.arange(-1, len(values) - 1)
    open_ = np.arange(len(values))
    while len(open_):
        at = before[open_]
        blocked = at >= 0
        blocked[blocked] = (values[at[blocked]] >= values[open_[blocked]] if strict
                            else values[at[blocked]] > values[open_[blocked]])
        open_ = open_[blocked]
        before[open_] = before[before[open_]]
    return before


def branching_squares(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and block lengths of all squares whose next symbol ends the repetition, also of blocks that repeat themselves."""
    n = len(symbols)
    order, place, common = suffix_order(symbols)
    # The children that meet at a place of the LCP array are suffixes first..at-1 and at..last.
    first = np.maximum(_nearest_below(common, strict=True), 0)
    last = n - 1 - (_nearest_below(common[::-1], strict=False)[::-1] + 1)
    at = np.flatnonzero(common > 0)
    first, last, depth = first[at], last[at], common[at]
    lower = at - first <= last - at + 1
    begin, size = np.where(lower, first, at), np.where(lower, at - first, last - at + 1)
    other = np.where(lower, at, first), np.where(lower, last, at - 1)
    starts, blocks = [], []
    ends = np.cumsum(size)
    low = 0
    while low < len(at):
        high = max(int(np.searchsorted(ends, (ends[low - 1] if low else 0) + _STEP, side="right")), low + 1)
        part = np.arange(low, high)
        node = np.repeat(part, size[part])
        within = np.arange(len(node)) - np.repeat(ends[part] - size[part] - (ends[low - 1] if low else 0), size[part])
        suffix, d = order[begin[node] + within], depth[node]
        for sign in (1, -1):
            partner = suffix + sign * d
            there = (partner >= 0) & (partner < n)
            rank = place[partner[there]]
            hit = np.flatnonzero(there)[(rank >= other[0][node[there]]) & (rank <= other[1][node[there]])]
            starts.append(np.minimum(suffix[hit], partner[hit]))
            blocks.append(d[hit])
        low = high
    return np.concatenate(starts or [at]), np.concatenate(blocks or [at])


def _rotate_left(symbols: np.ndarray, start: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Where the repetition that holds each square begins."""
    start, moving = start.copy(), np.arange(len(start))
    for _ in range(32):
        a = start[moving] - 1
        moving = moving[(a >= 0) & (symbols[a] == symbols[a + block[moving]])]
        start[moving] -= 1
    for i in moving:
        a, b, width = int(start[i]), int(block[i]), 64
        while a:
            width = min(2 * width, a)
            differs = np.flatnonzero(symbols[a - width:a] != symbols[a - width + b:a + b])
            if len(differs):
                a -= width - 1 - int(differs[-1])
                break
            a -= width
        start[i] = a
    return start


def maximal_runs(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of at least ``least`` symbols and two periods."""
    start, block = branching_squares(symbols)
    found = []
    stop = start + 2 * block
    order = np.lexsort((block, stop))
    start, block, stop = start[order], block[order], stop[order]
    # Squares with one end belong to one run and its multiples, or to runs that overlap: settle the shortest block first.
    while len(start):
        lead = np.concatenate(([True], stop[1:] != stop[:-1]))
        begin = _rotate_left(symbols, start[lead], block[lead])
        found.append((begin, stop[lead] - begin, block[lead]))
        mine = np.cumsum(lead) - 1
        multiple = (block % block[lead][mine] == 0) & (start >= begin[mine])
        start, block, stop = (x[~multiple] for x in (start, block, stop))
    begin, length, period = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (start,) * 3
    long = length >= least
    return begin[long], length[long], period[long]


def _repeated_passages(words: np.ndarray, text: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a passage of ``least // 2`` words that its text holds twice; a few more may be marked."""
    size = max(least // 2, 1)
    n = len(words) - size + 1
    marked = np.zeros(len(words) + 1, np.int64)
    if n > 0:
        mix = text[:n].astype(np.uint64)
        for i in range(size):
            mix = (mix ^ words[i:i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            mix ^= mix >> np.uint64(29)
        order = np.argsort(mix)
        same = mix[order[1:]] == mix[order[:-1]]
        twice = np.zeros(n, bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        at = np.flatnonzero(twice)
        np.add.at(marked, at, 1)
        np.add.at(marked, at + size, -1)
    return np.cumsum(marked)[:-1] > 0


def runs_of_texts(texts: list[list[bytes]], least: int = MIN_WORDS) -> list[np.ndarray]:
    """For each list of words its runs: rows of start, length and period, by start, then period."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.cumsum(sizes) - sizes
    numbers: dict[bytes, int] = {}
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for text in texts for w in text), np.int64, int(sizes.sum()))
    text = np.repeat(np.arange(len(texts)), sizes)
    at = np.flatnonzero(_repeated_passages(words, text, least))
    if not len(at):
        return [np.empty((0, 3), np.int64)] * len(texts)
    # A symbol stands for a word of one text; where words were left out or a text ends, one that occurs nowhere else.
    gap = np.flatnonzero((np.diff(at) > 1) | (np.diff(text[at]) > 0)) + 1
    symbols = np.insert(text[at] * len(numbers) + words[at], gap, -np.arange(1, len(gap) + 1))
    origin = np.insert(at, gap, -1)
    start, length, period = maximal_runs(np.unique(symbols, return_inverse=True)[1], least)
    place = origin[start]
    owner = text[place]
    rows = np.column_stack((place - first[owner], length, period))
    order = np.lexsort((period, place))
    return np.split(rows[order], np.searchsorted(owner[order], np.arange(1, len(texts))))


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words without the repetitions: of each run, only the first period stays."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
    return b" ".join(words).decode("utf-8", "replace")


def _runs_and_texts(texts: Iterable[str | None], least: int) -> Iterator[tuple[np.ndarray, str]]:
    """Runs and collapsed text of each text, taken together in portions of a bounded number of words."""
    waiting, size = [], 0
    for whole in texts:
        waiting.append((whole or "").encode("utf-8", "replace").split())
        size += len(waiting[-1])
        if size >= _TOGETHER:
            yield from ((r, _collapsed(w, r)) for w, r in zip(waiting, runs_of_texts(waiting, least), strict=True))
            waiting, size = [], 0
    yield from ((r, _collapsed(w, r)) for w, r in zip(waiting, runs_of_texts(waiting, least), strict=True))


def find_runs(docs: DataFrame, text: str = "text", least: int = MIN_WORDS) -> DataFrame:
    """All columns of ``docs`` with ``runs`` and ``collapsed``; columns that already have these names are replaced.

    A run is a stretch of at least ``least`` words and two periods that repeats with that period, its smallest, and that no
    neighbouring word continues. ``runs`` lists them by start (word number from 0), then period. ``collapsed`` holds the
    words, joined by single spaces, without those that only repeat: of each run the first period stays. Words are divided
    by ASCII white space. A text that is null or has no words has no runs and collapses to an empty string.
    """
    rows = docs.select(F.col(text).alias("_text"), *[c for c in docs.columns if c not in ("runs", "collapsed")])
    schema = StructType([*rows.schema.fields[1:], *StructType.fromDDL(FOUND).fields])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_runs_and_texts((t.as_py() for t in batch.column(0)), least))
            numbers = np.concatenate([np.empty((0, 3), np.int64), *(r for r, _ in found)])
            lists = pa.ListArray.from_arrays(
                np.cumsum([0, *(len(r) for r, _ in found)], dtype=np.int32),
                pa.StructArray.from_arrays([pa.array(c) for c in numbers.T], ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], lists, pa.array([t for _, t in found], pa.string())],
                                             names=schema.names)

    return rows.mapInArrow(find, schema)
