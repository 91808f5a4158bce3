"""Health reports of the landed feeds: offsets, redeliveries, late ticks, pair spellings, bar coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.ticks import RECORD_KEY, distinct_records

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def offset_gaps(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, records landed, offsets never landed, extra copies.

    Records are first reduced to one line per offset with its copy count (a partial aggregate), so
    the per-partition aggregate never counts distinct values over raw rows.
    """
    per_offset = records.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_offset.groupBy("topic", "kafka_partition")
            .agg(F.min("kafka_offset").alias("min_offset"), F.max("kafka_offset").alias("max_offset"),
                 F.count(F.lit(1)).alias("records"), F.sum("_copies").alias("_rows"))
            .select("topic", "kafka_partition", "min_offset", "max_offset", "records",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
                    (F.col("_rows") - F.col("records")).alias("repeated_rows")))


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Payloads delivered at two or more distinct offsets (producer retries), byte for byte."""
    return (distinct_records(records.select(*RECORD_KEY, "kafka_ts", "value"))
            .where(F.col("value").isNotNull())
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("kafka_ts").alias("first_ts"),
                 F.max("kafka_ts").alias("last_ts"))
            .where(F.col("copies") >= 2)
            .select(F.col("value").cast("string").alias("value_text"), "copies", "first_ts", "last_ts"))


def arrival_high_water(ticks: DataFrame) -> DataFrame:
    """Adds ``high``: the greatest event time among ticks that arrived strictly earlier, all keys together.

    Arrival order is ``kafka_ts``, then partition, then offset. The running maximum is a prefix scan over
    the whole feed, computed in three levels so that no task sees more than one arrival second:
    per-second maxima, their running maximum within each hour and across hours (one row per hour),
    and finally the running maximum inside each second. Maximum is exact under any grouping.
    """
    sec = F.floor(F.unix_micros(F.col("kafka_ts")) / F.lit(1_000_000)).cast("bigint")
    t = ticks.withColumn("_sec", sec)
    per_sec = t.groupBy("_sec").agg(F.max("ts").alias("_smax")).withColumn("_hour", F.floor(F.col("_sec") / 3600))
    within_hour = Window.partitionBy("_hour").orderBy("_sec").rowsBetween(Window.unboundedPreceding, -1)
    per_sec = per_sec.withColumn("_before_in_hour", F.max("_smax").over(within_hour))
    per_hour = per_sec.groupBy("_hour").agg(F.max("_smax").alias("_hmax"))
    across_hours = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    per_hour = per_hour.select("_hour", F.max("_hmax").over(across_hours).alias("_before_hour"))
    carry = per_sec.join(per_hour, "_hour").select(
        "_sec", F.greatest("_before_in_hour", "_before_hour").alias("_carry"))
    within_sec = (Window.partitionBy("_sec").orderBy("kafka_ts", "kafka_partition", "kafka_offset")
                  .rowsBetween(Window.unboundedPreceding, -1))
    return (t.join(carry, "_sec")
            .withColumn("high", F.greatest(F.col("_carry"), F.max("ts").over(within_sec)))
            .drop("_sec", "_carry"))


def late_ticks(ticks: DataFrame, delay_seconds: int = 120) -> DataFrame:
    """Per pair: ticks, ticks behind a watermark ``delay_seconds`` under the high-water mark, worst lag.

    A tick stamped ahead of its arrival raises the mark, so ticks arriving after it can count as late.
    """
    marked = arrival_high_water(ticks.where(F.col("ts").isNotNull()))
    lag = F.unix_seconds(F.col("high")) - F.unix_seconds(F.col("ts"))
    return (marked.withColumn("_lag", lag)
            .groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("ticks"),
                 F.count(F.when(F.col("_lag") > delay_seconds, 1)).alias("late_ticks"),
                 F.greatest(F.lit(0).cast("bigint"), F.max("_lag")).alias("max_lag_seconds")))


def pair_spellings(ticks: DataFrame) -> DataFrame:
    """Pairs written more than one way (letter case, white space around, no-break spaces included)."""
    pair = F.upper(F.regexp_replace(F.col("symbol"), _EDGE_SPACE, ""))
    spelled = (ticks.where(F.col("symbol").isNotNull())
               .groupBy(pair.alias("pair"), "symbol").agg(F.count(F.lit(1)).alias("_n")))
    return (spelled.groupBy("pair")
            .agg(F.array_sort(F.collect_list("symbol")).alias("spellings"), F.sum("_n").alias("records"))
            .where(F.size("spellings") >= 2))


def bar_coverage(bars: DataFrame, slide_seconds: int = 10) -> DataFrame:
    """Per pair and UTC day: rows, distinct windows, windows missing inside the span, conflicting windows.

    A window conflicts when it carries two or more distinct non-null means (NaN counts as one value).
    One shuffle on (pair, day); the three aggregation levels then run inside each partition.
    """
    day = F.to_date(F.col("time"))
    keyed = bars.select("symbol", day.alias("day"), "time", "ma1").repartition("symbol", "day")
    per_value = keyed.groupBy("symbol", "day", "time", "ma1").agg(F.count(F.lit(1)).alias("_n"))
    per_time = per_value.groupBy("symbol", "day", "time").agg(
        F.sum("_n").alias("_rows"), F.count("ma1").alias("_values"))
    per_day = per_time.groupBy("symbol", "day").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("windows"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.count(F.when(F.col("_values") >= 2, 1)).alias("conflicting_windows"))
    span = (F.unix_seconds(F.col("last_time")) - F.unix_seconds(F.col("first_time"))) / slide_seconds
    return per_day.select("symbol", "day", "rows", "windows", "first_time", "last_time",
                          (span.cast("bigint") + 1 - F.col("windows")).alias("missing_windows"),
                          "conflicting_windows")


def feed_deviation(ledger_bars: DataFrame, topic_bars: DataFrame) -> DataFrame:
    """Per pair and UTC day, how many bars two feeds have and how far their means differ where both have one.

    Returns ``symbol, day, ledger_bars, topic_bars, compared, mean_deviation, max_deviation``. A deviation is relative
    to the topic's mean; below 1e-12 it counts as 0. Bars with a null pair are left out, and so are comparisons with
    a mean that is not finite or a topic mean of 0.
    """
    ours = ledger_bars.where("symbol is not null").select("symbol", "time", F.col("ma1").alias("_ours"), F.lit(1).alias("_a"))
    theirs = topic_bars.where("symbol is not null").select("symbol", "time", F.col("ma1").alias("_theirs"), F.lit(1).alias("_b"))
    limit = F.lit(float("inf"))
    usable = (F.abs("_ours") < limit) & (F.abs("_theirs") < limit) & (F.col("_theirs") != 0)
    apart = F.abs(F.try_divide("_ours", "_theirs") - 1)
    deviation = F.when(usable, F.when(apart < 1e-12, F.lit(0.0)).otherwise(apart))
    return ours.join(theirs, ["symbol", "time"], "full").withColumn("_d", deviation).groupBy(
        "symbol", F.to_date("time").alias("day")).agg(
        F.count("_a").alias("ledger_bars"), F.count("_b").alias("topic_bars"), F.count("_d").alias("compared"),
        F.avg("_d").alias("mean_deviation"), F.max("_d").alias("max_deviation"))
