"""Table loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.bars import PART, SLOTS_PER_PART
from tickwise.operators.ticks import RECORD_KEY, decode_ticks, distinct_records, partition_hints
from tickwise.schemas import LEDGER_LINE, TICKER_RESPONSE, TOPIC_RECORD
from tickwise.session import use_utc
from tickwise.sources.tables import load_table


#: Parts below the epoch that share the records without a readable time.
UNREADABLE_PARTS = 4096
#: Records that a task de-duplicates and decodes, so that its memory does not grow with the topic.
RECORDS_PER_TASK = 250_000


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records of the tick topic, read with the explicit record schema."""
    use_utc(spark)
    return load_table(spark, tables_dir, "tick_messages", TOPIC_RECORD)


def decoded_ticks(spark: SparkSession, tables_dir: str,
                  keep: tuple[str, ...] = ("topic", "kafka_partition", "kafka_offset"),
                  slot_seconds: int = 10) -> DataFrame:
    """One decoded tick per distinct record (lenient decoding), with its ``_slot`` and ``PART``.

    Raw records are hash-partitioned once by pair and a stretch of ``slot_seconds`` slots, read cheaply from the
    message text. Copies of a record are byte-equal, so they meet in one task and are dropped there;
    decoding then runs in parallel over all partitions whatever the layout of the landed files; and
    bars aggregate their first step (per pair and slot) without another shuffle. A raw record is
    hardly larger than its decoded tick, so this one exchange costs what shuffling ticks would. A busy
    pair spreads over its many stretches.
    """
    records = topic_records(spark, tables_dir)
    symbol, slot = partition_hints(F.col("value"), slot_seconds)
    cols = list(dict.fromkeys([*RECORD_KEY, *keep, "value"]))
    # Records without a readable time make no bar; their offsets spread them over parts of their own.
    part = F.coalesce(F.floor(slot / SLOTS_PER_PART), -1 - F.pmod(F.col("kafka_offset"), F.lit(UNREADABLE_PARTS)))
    raw = records.select(*cols, symbol.alias("_symbol"), part.alias(PART))
    tasks = max(spark.sparkContext.defaultParallelism, records.count() // RECORDS_PER_TASK + 1)
    unique = distinct_records(raw.repartition(tasks, "_symbol", PART))
    return decode_ticks(unique, keep=(*keep, PART), symbol_col="_symbol").withColumn(
        "_slot", F.floor(F.unix_seconds("ts") / slot_seconds))


def ticker_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, tables_dir, "ticker_responses", TICKER_RESPONSE)


def ledger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, tables_dir, "price_ledger", LEDGER_LINE)


def sink_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, tables_dir, "sink_bars")


def decision_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, tables_dir, "decision_logs")


def trade_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, tables_dir, "trade_settings")
