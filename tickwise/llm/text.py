"""Column helpers for whole texts: words, positions of pattern matches, running totals.

Everything here is built from SQL functions, so it runs inside the JVM and one very long text stays linear.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

_BLOCK = 128


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Array of the words of ``text``; a null text has none."""
    parts = F.split(F.coalesce(text, F.lit("")), SPACE)
    return F.filter(parts, lambda w: w != "")


def neighbours(hashes: Column, distance: int) -> Column:
    """Hash of each array element with the one ``distance`` places on; as many fewer elements as that."""
    ahead = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + distance)))
    return F.slice(ahead, 1, F.greatest(F.size(hashes) - distance, F.lit(0)))


def running_totals(values: Column) -> Column:
    """Running sums of a non-empty array<bigint>, built block by block so that long arrays stay cheap."""

    def extend(part: Column, start: Column) -> Column:
        grown = F.aggregate(part, F.array(start),
                            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)))
        return F.slice(grown, 2, _BLOCK)

    def place(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("bigint"), lambda a, x: a + x))
        starts = F.aggregate(totals, F.array(F.lit(0).cast("bigint")),
                             lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)))
        return F.flatten(let(starts, lambda s: F.transform(blocks, lambda b, i: extend(b, s[i]))))

    return let(values, lambda v: let(
        F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / _BLOCK).cast("int")),
                    lambda b: F.slice(v, b * _BLOCK + 1, _BLOCK)), place))


def spans(text: Column, pattern: str, context: int = 48) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` with their places in a non-null ``text``.

    Returns array<struct<start, stop, match, before, after>>: code points, ``stop`` exclusive; ``before``
    and ``after`` hold up to ``context`` characters between this match and its neighbours.
    """
    kind = "array<struct<start:bigint,stop:bigint,match:string,before:string,after:string>>"

    def place(found: Column) -> Column:
        def located(gaps: Column) -> Column:
            steps = F.transform(found, lambda m, i: (F.length(gaps[i]) + F.length(m)).cast("bigint"))
            return let(running_totals(steps), lambda ends: F.transform(found, lambda m, i: F.struct(
                (ends[i] - F.length(m)).alias("start"), ends[i].alias("stop"), m.alias("match"),
                F.substring(gaps[i], -context, context).alias("before"),
                F.substring(gaps[i + 1], 1, context).alias("after"))))

        return let(F.split(text, pattern, -1), located).cast(kind)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda found: F.when(F.size(found) == 0, F.array().cast(kind)).otherwise(place(found)))
