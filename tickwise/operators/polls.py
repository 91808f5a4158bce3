"""Polled prices compared with the topic's ticks of the same pair around the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confirm_polls(polls: DataFrame, ticks: DataFrame, reach_seconds: int = 10) -> DataFrame:
    """``fetch_id, fetched_at, symbol, price, near_ticks, same_price, low, high``: one row per poll.

    A tick is near a poll of its pair when its ``epoch_s`` lies at most ``reach_seconds`` before or after ``fetched_at``.
    ``same_price`` counts near ticks with the poll's very price; ``low`` and ``high`` are null without any near tick.

    Time is cut into stretches of ``reach_seconds``. A tick goes to its own stretch, a poll to its own and both neighbours,
    so the join is on equal pairs and stretches, and a busy pair spreads over its stretches.
    """
    reach = reach_seconds * 1_000_000
    asked = polls.select("fetch_id", "fetched_at", "symbol", "price", F.unix_micros("fetched_at").alias("at"))
    asked = asked.withColumn("stretch", F.explode(F.sequence(F.floor((F.col("at") - reach) / reach), F.floor((F.col("at") + reach) / reach))))
    moment = F.round(F.col("epoch_s") * 1_000_000).cast("bigint")
    seen = ticks.select(F.col("symbol").alias("pair"), F.col("price").alias("seen"), moment.alias("moment")).withColumn(
        "part", F.floor(F.col("moment") / reach))
    near = (F.col("symbol") == F.col("pair")) & (F.col("stretch") == F.col("part")) & (F.abs(F.col("moment") - F.col("at")) <= reach)
    return asked.join(seen, near, "left").groupBy("fetch_id", "fetched_at", "symbol", "price").agg(
        F.count("seen").alias("near_ticks"), F.count(F.when(F.col("seen") == F.col("price"), 1)).alias("same_price"),
        F.min("seen").alias("low"), F.max("seen").alias("high"))
