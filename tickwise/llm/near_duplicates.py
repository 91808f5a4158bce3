"""Near-duplicates by SimHash fingerprints and BK-trees.

A fingerprint holds the majority of each bit over the hashes of all word shingles. Equal fingerprints are
collapsed first. To find those within two bits, the 64 bits are cut into eight bytes: two differing bits touch at
most two bytes, so for some pair of bytes the other six agree. Fingerprints that agree on those 48 bits form a
shard, which can never hold more than 2**16 of them. Each shard becomes a BK-tree, children keyed by their
distance to the parent, and every member is looked up by following only the edges within the radius. Links are
then joined to connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import components
from tickwise.llm.storage import stored

SHINGLE = 3
MAX_BITS = 2
_SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of all word shingles of ``text`` (A-Z lowered), repeats included; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle, 0)
    stops = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], _SEED) for a, b in zip(starts[:last + 1].tolist(), stops, strict=True)),
                         np.uint64, last + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[at:at + _CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


class BKTree:
    """Burkhard-Keller tree over distinct 64-bit fingerprints under the Hamming distance."""

    def __init__(self, fingerprints: list[int]):
        self.root = fingerprints[0]
        self.children: dict[int, dict[int, int]] = {}
        for value in fingerprints[1:]:
            self._insert(value)

    def _insert(self, value: int) -> None:
        node = self.root
        while True:
            edges = self.children.setdefault(node, {})
            distance = (node ^ value).bit_count()
            if distance not in edges:
                edges[distance] = value
                return
            node = edges[distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        """All fingerprints of the tree at most ``radius`` bits from ``value``."""
        waiting = [self.root]
        while waiting:
            node = waiting.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                yield node
            for edge, child in self.children.get(node, {}).items():
                if abs(edge - distance) <= radius:
                    waiting.append(child)


def shard_links(members: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect all members within ``radius`` of each other, one fewer than each group has members."""
    tree, parent = BKTree(members), {m: m for m in members}

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []
    for member in members:
        for other in tree.within(member, radius):
            a, b = top(member), top(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((member, other))
    return links


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) among the distinct bigint column ``fp`` that connect all within ``max_bits`` bits."""
    bytes_ = [0xFF << (8 * i) for i in range(8)]
    masks = [~sum(free) & (2**64 - 1) for free in combinations(bytes_, max_bits)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    keyed = distinct.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed])).alias(
        "mask", "shared"))
    shards = keyed.groupBy("mask", "shared").agg(F.collect_list("fp").alias("members")).where(F.size("members") > 1)

    @F.pandas_udf("array<struct<a:bigint,b:bigint>>")
    def links(members: pd.Series) -> pd.Series:
        return members.map(lambda m: [{"a": _signed(a), "b": _signed(b)} for a, b in shard_links(
            np.sort(m).astype(np.uint64).tolist(), max_bits)])

    return shards.select(F.explode(links("members")).alias("l")).select("l.a", "l.b").distinct()


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``key``, ``fingerprint`` (bigint) and ``component`` (smallest key of the group) of every row.

    Rows whose fingerprints differ by at most ``max_bits`` bits are linked and groups are closed over links.
    Null, empty and blank texts share fingerprint zero and so form one group. Repeated rows stay.
    """

    @F.pandas_udf("bigint")
    def hashed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([_signed(fingerprint(t, shingle)) for t in batch], dtype="int64")

    marked = stored(docs.select(F.col(key).alias("key"), hashed(F.col(text)).alias("fp")), "fingerprints")
    first = marked.groupBy("fp").agg(F.min("key").alias("first"))
    groups = components(near_links(first.select("fp"), max_bits))
    rooted = first.join(groups, first.fp == groups.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component"))
    resolved = rooted.join(smallest, "root").select("fp", "component")
    return marked.join(resolved, "fp").select(F.col("key").alias(key), F.col("fp").alias("fingerprint"), "component")
