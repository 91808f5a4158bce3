"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then a hash of everything.

Texts count as equal when only white space tells them apart. One scan measures every text and hashes its beginning;
most texts are alone with that pair of values and are settled. The pairs that occur more than once go to the second
scan as a bitmap of fixed size, and only texts that meet a set bit there are hashed in full. A crowded bitmap costs
more full hashes, never a wrong group, and no text is ever shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import stored

#: Characters without white space that the first hash covers.
PREFIX = 64
#: The bitmap holds 2**26 bits, as at most 2**20 rows of 64 bits.
_BITS = 26
#: A group with more than one in so many rows is joined by broadcast; there are fewer such groups than this.
_HOT = 1000


def squeezed(text: Column) -> Column:
    """``text`` without its ASCII white space; null becomes empty."""
    return reduce(lambda t, space: F.replace(t, F.lit(space), F.lit("")), " \t\n\x0b\x0c\r", F.coalesce(text, F.lit("")))


def _bit(text: Column) -> Column:
    """The bit of the bitmap that belongs to the length and the beginning of ``text``."""
    bare = squeezed(text)
    return F.pmod(F.xxhash64(F.length(bare), F.substring(bare, 1, PREFIX)), F.lit(1 << _BITS))


def _crowded(texts: DataFrame, text: str) -> DataFrame:
    """``word`` and ``bits``: the bitmap of all values that more than one row has."""
    several = texts.groupBy(_bit(F.col(text)).alias("bit")).count().where("count > 1")
    return several.groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits"))


def group_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Which row of each group of equal texts stays.

    Returns one row per row of ``docs``: all its columns but ``text``, then ``keep_id`` (``key`` of the row that
    stays), ``group_size`` and ``kept``; columns that already have one of these three names are replaced. The row with
    the longest original text stays, then that with the smallest key; null keys come last and of rows equal in both any
    one stays. Null, empty and blank texts are equal to each other. An empty table gives an empty result.
    """
    others = [c for c in docs.columns if c not in (text, "keep_id", "group_size", "kept")]
    rows = docs.select(F.struct(*others).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    bit = _bit(F.col("text"))
    seen = F.expr("(bits & shiftleft(1L, int(bit & 63))) <> 0")
    marked = rows.withColumn("bit", bit).withColumn("word", F.shiftright("bit", 6)).join(
        F.broadcast(_crowded(rows, "text")), "word", "left")
    # The smallest rank stays.
    rank = F.struct((-F.length(F.coalesce("text", F.lit("")))).alias("points"), F.col("key").isNull().alias("missing"),
                    "key", F.monotonically_increasing_id().alias("number"))
    hashed = stored(marked.select("row", rank.alias("rank"), F.when(seen, F.unhex(F.sha2(squeezed(F.col("text")), 256))).alias(
        "digest")), "text-digests")

    alone = hashed.where("digest is null").select("row", "rank", F.col("rank").alias("first"), F.lit(1).cast("bigint").alias("size"))
    shared = hashed.where("digest is not null")
    groups = stored(shared.groupBy("digest").agg(F.min("rank").alias("first"), F.count("*").alias("size")), "text-groups")
    hot = F.col("size") > shared.count() // _HOT + 1
    few = F.broadcast(groups.where(hot))
    crowd = shared.join(few, "digest").select("row", "rank", "first", "size")
    rest = shared.join(few.select("digest"), "digest", "left_anti").join(groups.where(~hot), "digest").select(
        "row", "rank", "first", "size")
    return alone.unionByName(crowd).unionByName(rest).select(
        "row.*", F.col("first.key").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("rank.number") == F.col("first.number")).alias("kept"))
