"""Sharding by rendezvous hashing over weighted shards.

Every shard draws a number for every record key; the record goes to the shard with the best draw. A shard's draw
depends on nothing but the key, the shard's number and its weight, so adding a shard moves only the records that the new
one wins, and removing one moves only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard number (from 0) of a record key; a shard gets a share of the keys in proportion to its weight.

    Keys are compared as text, so 7 and "7" agree. Null keys count as one key and share a shard. Equal draws,
    which need equal 53-bit hashes, go to the larger shard number.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("shards need positive weights")
    seed = F.xxhash64(F.coalesce(key.cast("string"), F.lit("")))

    def draw(shard: int, weight: float) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(seed, F.lit(shard)), 11) + 0.5) / float(2**53)
        return F.struct((F.log(unit) / weight).alias("draw"), F.lit(shard).alias("shard"))

    draws = [draw(i, w) for i, w in enumerate(weights)]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]
