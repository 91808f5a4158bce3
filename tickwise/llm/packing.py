"""Packing of token pieces into sequences of fixed length.

Documents become token pieces no longer than a sequence. How many pieces there are of each length is all the plan
needs: a configuration is a set of lengths that fit one sequence, and the configuration linear program asks for the
fewest sequences that cover the histogram. It is solved by multiplicative weights: lengths still short of their
cover weigh more, and a knapsack dynamic programme finds the configuration of the largest weight. The solution is
rounded down to whole sequences, what is left is planned again, and the last few pieces are packed by best fit. The
plan's size depends on the sequence length alone; pieces look up their place by length and number within the length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.ranks import numbered
from tickwise.llm.storage import stored

CAPACITY = 1024
END_ID = 2
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The same vocabulary for the tokenizers library, which is slower but reads any text.
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_END_OF_TEXT = "<|endoftext|>"
_FEW = 2000


def _encoder(ranks_path: str):
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={_END_OF_TEXT: len(ranks)})


def token_ids(ranks_path: str) -> Callable[[str], list[int]]:
    """A function from text to token ids; TOKENIZER_FILE is expected beside the ranks."""
    from tokenizers import Tokenizer

    fast, slow = _encoder(ranks_path), []

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:  # some hundred thousand white-space characters in a row are too many for its pattern
            slow[:] = slow or [Tokenizer.from_file(os.path.join(os.path.dirname(ranks_path), TOKENIZER_FILE))]
            return slow[0].encode(text, add_special_tokens=False).ids

    return encode


def token_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                 ranks_path: str | None = None, keep_ids: bool = True) -> DataFrame:
    """Cut every document's tokens, an end mark included, into pieces of at most ``capacity``.

    Returns ``key``, ``piece`` (from 0), ``start`` (tokens before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers) and, with ``keep_ids``, ``ids``. All pieces of a long document but the
    first are full. Null and empty texts give one piece with the end mark alone. ``ranks_path`` names the
    vocabulary on the executors and defaults to the file in the folder of TOKENIZER_DIR.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    kind = docs.schema[key].dataType.simpleString()
    ids_column = ", ids array<int>" if keep_ids else ""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = token_ids(path)
        for batch in batches:
            rows = []
            for name, whole in zip(batch["key"], batch["text"], strict=True):
                ids = np.array([*encode(whole or ""), END_ID], "<u4")
                stop = len(ids) % capacity or capacity
                start = piece = 0
                while start < len(ids):
                    part = ids[start:stop]
                    rows.append((name, piece, start, len(part), zlib.crc32(part.tobytes()))
                                + ((part.astype(np.int32),) if keep_ids else ()))
                    start, stop, piece = stop, stop + capacity, piece + 1
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32", "ids"][:5 + keep_ids])

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        cut, f"key {kind}, piece int, start bigint, length bigint, ids_crc32 bigint{ids_column}").withColumnRenamed("key", key)


def _best_configuration(value: np.ndarray, lengths: np.ndarray, capacity: int) -> dict[int, int]:
    """Lengths of the largest total value that fit one sequence, by dynamic programming over its fill."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    ends = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for fill in range(1, capacity + 1):
        best[fill] = best[fill - 1]
        if ends[fill]:
            totals = value[:ends[fill]] + best[fill - lengths[:ends[fill]]]
            at = int(totals.argmax())
            if totals[at] > best[fill]:
                best[fill], choice[fill] = totals[at], at
    found: dict[int, int] = {}
    fill = capacity
    while fill > 0:
        if choice[fill] < 0:
            fill -= 1
            continue
        found[int(choice[fill])] = found.get(int(choice[fill]), 0) + 1
        fill -= int(lengths[choice[fill]])
    return found


def _fractional(counts: np.ndarray, lengths: np.ndarray, capacity: int, steps: int) -> list[tuple[dict[int, int], float]]:
    """Configurations and how often to use them, about enough to cover ``counts``."""
    covered, used = np.zeros(len(lengths)), []
    rate = 12.0
    for _ in range(steps):
        weight = np.exp(-rate * (covered - covered.min())) / counts
        # The length itself breaks ties in favour of full sequences.
        found = _best_configuration(weight / weight.max() * lengths.max() + lengths * 1e-3, lengths, capacity)
        amount = min(counts[i] / n for i, n in found.items()) / 12
        for i, n in found.items():
            covered[i] += amount * n / counts[i]
        used.append((found, amount))
        if covered.min() >= 1:
            break
    return [(found, amount / max(covered.max(), 1)) for found, amount in used]


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY, steps: int = 300) -> pd.DataFrame:
    """Where the pieces of each length go.

    Each row serves the pieces of one ``length`` numbered from ``first`` on, ``each`` to a sequence, in the
    sequences from ``sequence`` on, at ``offset`` and behind. Rows are sorted by length and ``first``.
    """
    left = {n: c for n, c in histogram.items() if c > 0}
    taken = dict.fromkeys(left, 0)
    rows, sequence = [], 0

    def use(found: dict[int, int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for length, each in sorted(found.items(), reverse=True):
            rows.append((length, taken[length], each, sequence, offset))
            taken[length] += each * times
            left[length] -= each * times
            offset += each * length
        sequence += times

    if left.get(capacity):
        use({capacity: 1}, left[capacity])
    solved = False
    while sum(left.values()) > (_FEW if solved else 0):
        solved = True
        lengths = np.array(sorted(n for n, c in left.items() if c > 0))
        counts = np.array([left[n] for n in lengths], float)
        before = sum(left.values())
        # Equal configurations are added up before they are rounded down.
        amounts: Counter = Counter()
        for found, amount in _fractional(counts, lengths, capacity, steps):
            amounts[tuple(sorted(found.items()))] += amount
        for found, amount in amounts.items():
            named = {int(lengths[i]): n for i, n in found}
            times = min(int(amount + 1e-9), *(left[n] // each for n, each in named.items()))
            if times > 0:
                use(named, times)
        if sum(left.values()) > 0.9 * before:
            break
    for found, times in _best_fit(left, capacity):
        use(found, times)
    return pd.DataFrame(rows, columns=["length", "first", "each", "sequence", "offset"]).sort_values(
        ["length", "first"], ignore_index=True)


def _best_fit(left: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Fill sequences from the longest piece down, each time with the longest that fits; equal fillings at once."""
    remaining, out = {n: c for n, c in left.items() if c > 0}, []
    order = sorted(remaining, reverse=True)
    while remaining:
        found, room = {}, capacity
        for length in order:
            n = min(remaining.get(length, 0), room // length)
            if n:
                found[length], room = n, room - n * length
        times = min(remaining[length] // n for length, n in found.items())
        out.append((found, times))
        for length, n in found.items():
            remaining[length] -= n * times
            if not remaining[length]:
                del remaining[length]
        order = [n for n in order if n in remaining]
    return out


def pack_pieces(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``order`` names columns that tell pieces apart. All other columns stay. ``pieces`` should be a stored table.
    """
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(histogram, capacity)
    length, first, each, sequence, offset = (plan[c].to_numpy(np.int64) for c in plan)
    starts = np.searchsorted(length, np.arange(capacity + 2))

    @F.pandas_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        n, k = lengths.to_numpy(np.int64), numbers.to_numpy(np.int64)
        at = np.array([starts[a] + np.searchsorted(first[starts[a]:starts[a + 1]], b, side="right") - 1
                       for a, b in zip(n, k, strict=True)], np.int64)
        within = k - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + within // each[at],
                             "offset": offset[at] + within % each[at] * n})

    ranked = numbered(pieces, "length", order, "_number")
    return ranked.withColumn("_place", place("length", "_number")).select(
        *pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                   ranks_path: str | None = None, keep_ids: bool = True) -> DataFrame:
    """Token pieces of all documents with their places in as few sequences as possible; see the functions above."""
    pieces = stored(token_pieces(docs, key, text, capacity, ranks_path, keep_ids), "token-pieces")
    return pack_pieces(pieces, [key, "piece", "ids_crc32"], capacity)
