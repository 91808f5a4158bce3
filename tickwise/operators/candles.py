"""Open, high, low and close prices per pair and period, for price charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.bars import slot_parts
from tickwise.operators.ticks import RECORD_KEY

#: Seconds of each period; every period is a whole number of the ones before it.
PERIODS = {"minute": 60, "hour": 3600, "day": 86400}


def candles(ticks: DataFrame, slot_col: str | None = None) -> DataFrame:
    """``period, symbol, time, open, high, low, close, ticks`` per pair and UTC minute, hour and day with ticks.

    ``ticks`` carry their record key. Open and close are the prices of the first and last tick by epoch; ticks of
    one epoch follow their place in the topic. Ticks are reduced to minutes once and the longer periods are made
    from those minutes, so a busy pair spreads over its minutes. ``slot_col`` names a column that already counts
    minutes since the Unix epoch, for ticks partitioned by it.
    """
    minute = F.col(slot_col) if slot_col else F.floor(F.unix_seconds("ts") / 60)
    tick = F.struct("epoch_s", *RECORD_KEY, "price")
    minutes = ticks.where("ts is not null").groupBy("symbol", minute.alias("_minute"), *slot_parts(ticks, slot_col)).agg(
        F.min(tick).alias("first"), F.max(tick).alias("last"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.count("*").alias("n"))
    start = F.col("_minute") * 60
    periods = F.array(*[F.struct(F.lit(name).alias("period"), (F.floor(start / length) * length).alias("start"))
                        for name, length in PERIODS.items()])
    merged = minutes.withColumn("_p", F.explode(periods)).groupBy("_p.period", "symbol", "_p.start").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.sum("n").alias("ticks"))
    return merged.select("period", "symbol", F.timestamp_seconds("start").alias("time"),
                         F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"), "ticks")
