"""Windowed mean prices ("bars") per key.

A bar's ``time`` is its window **start**: the bar at ``time`` averages prices up to one window length
after it, and neighbouring sliding bars share ticks. ``ma1`` is therefore not a price anyone could
trade at ``time``.

Batch bars are built in two steps. Ticks are first reduced to one partial line per key and slot (a
slide-long interval), one hash update per tick; each slot line then feeds the ``window / slide``
windows that cover it. Only slot lines are multiplied, never ticks, and a busy key spreads over its
many slots. When the ticks are already partitioned by key and ``PART``, a stretch of neighbouring slots (see
``plans.common``), the first step runs without a shuffle, and slot lines of one window meet before the only exchange.

Means do not depend on the order in which partial sums meet, so equal sets of prices always give equal means (a sum
of doubles could flip comparisons such as "the mean three bars ahead is higher"). Prices on the 1e-8 grid of the feed
are summed as whole units, other finite prices below 1e12 as decimals with 18 places; both sums are exact. Only a
window that holds a NaN, an infinity, a greater price or one with more places is averaged as doubles.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Column of ticks that are partitioned by key and stretches of slots: the number of the tick's stretch.
PART = "_part"
#: Neighbouring slots of a pair that one task holds; their windows overlap.
SLOTS_PER_PART = 60
UNIT = 1e8
_UNIT_LIMIT = 1e9
_DECIMAL_LIMIT = 1e12
_FINE = "decimal(38,18)"
_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def duration_seconds(text: str) -> int | None:
    """Whole seconds of a duration such as ``"10 seconds"`` or ``"6 hours"``; None if not understood."""
    m = re.fullmatch(r"\s*(\d+)\s*(second|minute|hour|day|week)s?\s*", text.lower())
    return int(m.group(1)) * _SECONDS[m.group(2)] if m else None


def _units(value: Column) -> Column:
    """The value in whole units of 1e-8 when that loses nothing, else null."""
    whole = F.round(value * F.lit(UNIT))
    on_grid = (F.abs(value) < F.lit(_UNIT_LIMIT)) & (whole / F.lit(UNIT) == value)
    return F.when(on_grid, whole.cast("decimal(18,0)"))


def _fine(value: Column) -> Column:
    """The value as a decimal with 18 places when it is off the unit grid and that loses nothing, else null."""
    decimal = F.when(F.abs(value) < F.lit(_DECIMAL_LIMIT), value).cast(_FINE)
    return F.when(_units(value).isNull() & (decimal.cast("double") == value), decimal)


def exact_parts(value: Column) -> dict[str, Column]:
    """What ``bar_sums`` adds up besides the value itself; as columns they are worked out once for all windows of a tick."""
    return {"units": _units(value), "fine": _fine(value)}


def bar_sums(value: Column, units: Column | None = None, fine: Column | None = None) -> dict[str, Column]:
    """Aggregates that a mean is made of. ``units`` and ``fine`` are the value's ``exact_parts``, if there are columns of them."""
    units, fine = _units(value) if units is None else units, _fine(value) if fine is None else fine
    return {"n": F.count(value), "n_exact": F.count(units) + F.count(fine),
            "sum_units": F.sum(units), "sum_fine": F.sum(fine), "total": F.sum(value)}


def bar_means(n: Column, n_exact: Column, sum_units: Column, sum_fine: Column, total: Column) -> Column:
    count = n.cast("double")
    on_grid = sum_units.cast("double") / (count * F.lit(UNIT))
    mixed = (F.coalesce(sum_units.cast("double") / F.lit(UNIT), F.lit(0.0)) + sum_fine.cast("double")) / count
    return F.when(n > 0, F.when(n_exact < n, total / count).when(sum_fine.isNull(), on_grid).otherwise(mixed))


def exact_mean(value: Column) -> Column:
    """Aggregate: mean of non-null values whatever their order; NaN if any value is NaN."""
    return bar_means(**bar_sums(value))


def slot_parts(ticks: DataFrame, slot_col: str | None) -> list[str]:
    """What to group by beside key and slot, so that ticks partitioned by key and ``PART`` are not shuffled again."""
    return [PART] if slot_col and PART in ticks.columns else []


def slot_partials(ticks: DataFrame, slide_seconds: int, time_col: str = "ts", key: str = "symbol",
                  value: str = "price", slot_col: str | None = None) -> DataFrame:
    """One line per key and slot: ``symbol, slot, n, n_exact, sum_units, sum_fine, total, rows``.

    ``slot`` counts slides since the Unix epoch. ``slot_col`` names an existing slot column (already
    computed, for instance to partition by it); otherwise it is derived from ``time_col``. Ticks
    without a time are left out through the aggregates themselves rather than a filter, so that the
    test is not pushed below an earlier shuffle and evaluated twice.
    """
    us = F.lit(slide_seconds * 1_000_000)
    slot = F.col(slot_col) if slot_col else F.floor(F.unix_micros(F.col(time_col)) / us)
    timed = F.col(time_col).isNotNull()
    v = F.when(timed, F.col(value))
    parts = slot_parts(ticks, slot_col)
    grouped = ticks.groupBy(F.col(key).alias("symbol"), slot.alias("slot"), *parts).agg(
        *[c.alias(name) for name, c in bar_sums(v).items()], F.count(F.when(timed, 1)).alias("rows"))
    return grouped.where(F.col("rows") > 0).drop(*parts)


def bars_from_partials(partials: DataFrame, window_seconds: int, slide_seconds: int,
                       count_col: str | None = None, exact: bool = True) -> DataFrame:
    """Bars of slot lines: each slot feeds the ``window / slide`` windows covering it."""
    span = window_seconds // slide_seconds
    starts = partials.select("*", F.explode(F.sequence(F.lit(0), F.lit(span - 1))).alias("_k")) \
        .withColumn("_start", F.col("slot") - F.col("_k"))
    merged = starts.groupBy("symbol", "_start").agg(
        *[F.sum(c).alias(c) for c in ("n", "n_exact", "sum_units", "sum_fine", "total", "rows")])
    if exact:
        mean = bar_means(*[F.col(c) for c in ("n", "n_exact", "sum_units", "sum_fine", "total")])
    else:
        mean = F.when(F.col("n") > 0, F.col("total") / F.col("n").cast("double"))
    cols = [F.timestamp_seconds(F.col("_start") * slide_seconds).alias("time"), "symbol", mean.alias("ma1")]
    if count_col:
        cols.append(F.col("rows").alias(count_col))
    return merged.select(*cols)


def sliding_bars(ticks: DataFrame, window: str = "1 minute", slide: str = "10 seconds",
                 time_col: str = "ts", key: str = "symbol", value: str = "price",
                 count_col: str | None = None, exact: bool = True, slot_col: str | None = None) -> DataFrame:
    """Unweighted mean of ``value`` per key over epoch-aligned windows ``[start, start + window)``.

    Windows start every ``slide``, so each tick lies in ``window / slide`` of them; empty windows give
    no row. Nulls are ignored (all-null gives null), one NaN makes the mean NaN, and a null key forms
    its own group. ``exact`` sums without rounding (see the module notes); otherwise the mean is a
    plain double average. Streaming frames, and windows that are not a whole number of slides, use
    Spark's ``window`` grouping directly.
    """
    w_s, s_s = duration_seconds(window), duration_seconds(slide)
    if not ticks.isStreaming and w_s and s_s and w_s % s_s == 0:
        partials = slot_partials(ticks, s_s, time_col, key, value, slot_col)
        return bars_from_partials(partials, w_s, s_s, count_col, exact)
    win = F.window(F.col(time_col), window, slide)
    aggs = [(exact_mean(F.col(value)) if exact else F.avg(value)).alias("ma1")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return (ticks.where(F.col(time_col).isNotNull())
            .groupBy(win.alias("w"), F.col(key).alias("symbol"))
            .agg(*aggs)
            .select(F.col("w.start").alias("time"), "symbol", "ma1", *([count_col] if count_col else [])))


def price_spread(ticks: DataFrame, window_seconds: int = 60, slide_seconds: int = 10, time_col: str = "ts",
                 slot_col: str | None = None) -> DataFrame:
    """``time, symbol, ticks, price_range`` per window of ``sliding_bars``: number of prices and greatest less smallest.

    Built from slot lines like the bars. A window without any price has 0 ticks and a null range.
    """
    slot = F.col(slot_col) if slot_col else F.floor(F.unix_micros(F.col(time_col)) / (slide_seconds * 1_000_000))
    slots = ticks.where(F.col(time_col).isNotNull()).groupBy("symbol", slot.alias("slot"), *slot_parts(ticks, slot_col)).agg(
        F.count("price").alias("ticks"), F.max("price").alias("high"), F.min("price").alias("low"))
    covering = F.explode(F.sequence(F.lit(0), F.lit(window_seconds // slide_seconds - 1)))
    merged = slots.select("*", covering.alias("_k")).groupBy("symbol", (F.col("slot") - F.col("_k")).alias("_start")).agg(
        F.sum("ticks").alias("ticks"), (F.max("high") - F.min("low")).alias("price_range"))
    return merged.select(F.timestamp_seconds(F.col("_start") * slide_seconds).alias("time"), "symbol", "ticks",
                         "price_range")


def tumbling_bars(ticks: DataFrame, window: str = "1 minute", time_col: str = "ts",
                  key: str = "symbol", value: str = "price", exact: bool = True,
                  slot_col: str | None = None) -> DataFrame:
    """Mean price and tick count per key for each whole window (slide equal to the window)."""
    return sliding_bars(ticks, window, window, time_col, key, value, count_col="ticks", exact=exact,
                        slot_col=slot_col)
