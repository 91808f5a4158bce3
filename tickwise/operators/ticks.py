"""Tick messages: decode, validate, quarantine and encode the ``epoch,pair,price`` wire format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions import (
    decimal_or_null,
    epoch_text,
    epoch_to_timestamp,
    is_decimal_text,
    is_finite_decimal_text,
    price_or_nan,
)

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]
DECODED_COLUMNS = ["epoch_s", "symbol", "price", "ts"]

# White space test that also covers the no-break space.
_BLANK = r"(?U)^\s*$"


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): ranges landed twice count once.

    Rows sharing a record key are copies of one record, so a distinct over whole rows is exact. It
    plans as a hash aggregate keyed by the row (a per-key ``first`` over text or binary columns would
    need a sort), partial on the map side. Producer retries sit at other offsets and stay.
    """
    return records.distinct()


def _fields(value: Column) -> Column:
    return F.split(value.cast("string"), ",", -1)


def decode_ticks(records: DataFrame, strict: bool = False, keep: tuple[str, ...] = tuple(RECORD_KEY),
                 symbol_col: str | None = None) -> DataFrame:
    """Split and type each message into ``epoch_s, symbol, price, ts``.

    Lenient by default: a bad field becomes null (``NaN`` prices stay NaN) and fields after the third
    are ignored. ``ts`` is the epoch cut toward zero to whole seconds, UTC. With ``strict=True`` the job
    fails on the first malformed record (see ``message_defect``) and yields no rows. ``symbol_col``
    names a column already holding the second field (taken before a shuffle, so that partitioning by
    it carries over); otherwise the field is read here.
    """
    out = records
    if strict:
        defect = message_defect(F.col("value"))
        out = out.where(F.when(defect.isNotNull(), F.raise_error(F.concat(
            F.lit("malformed tick record topic="), F.coalesce(F.col("topic"), F.lit("null")),
            F.lit(" partition="), F.coalesce(F.col("kafka_partition").cast("string"), F.lit("null")),
            F.lit(" offset="), F.coalesce(F.col("kafka_offset").cast("string"), F.lit("null")),
            F.lit(": "), defect))).otherwise(F.lit(True)))
    # Split once and parse the epoch once; later expressions refer to those columns.
    carried = [symbol_col] if symbol_col else []
    split = out.select(*keep, *carried, _fields(F.col("value")).alias("_p"))
    symbol = F.col(symbol_col).alias("symbol") if symbol_col else F.get(F.col("_p"), 1).alias("symbol")
    fields = split.select(*keep, decimal_or_null(F.get(F.col("_p"), 0)).alias("epoch_s"), symbol,
                          price_or_nan(F.get(F.col("_p"), 2)).alias("price"))
    return fields.select(*keep, "epoch_s", "symbol", "price", epoch_to_timestamp(F.col("epoch_s")).alias("ts"))


def partition_hints(value: Column, slot_seconds: int) -> tuple[Column, Column]:
    """``(symbol, slot)`` of a raw message, cheap enough to compute before decoding.

    For every message with a valid event time these equal the decoded pair and the slot
    ``floor(ts / slot_seconds)``; for others they are still a fixed function of the bytes, so copies
    of a record always agree.
    """
    parts = _fields(value)
    secs = F.trim(F.get(parts, 0)).try_cast("double").try_cast("bigint")
    return F.get(parts, 1), F.floor(secs / F.lit(slot_seconds))


def message_defect(value: Column) -> Column:
    """The first failed check of a message, or null when it is well formed.

    Checks in order: null_value, field_count (not exactly three comma-separated fields), bad_epoch
    (first field not a decimal number), epoch_range (its whole seconds outside years 0001-9999),
    bad_symbol (second field empty or blank), bad_price (third field not a finite decimal number).
    Zero prices, epochs ahead of arrival and odd spellings of a pair are well formed.
    """
    parts = _fields(value)
    first, second, third = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(F.size(parts) != 3, F.lit("field_count"))
            .when(~is_decimal_text(first), F.lit("bad_epoch"))
            .when(epoch_to_timestamp(decimal_or_null(first)).isNull(), F.lit("epoch_range"))
            .when(second.rlike(_BLANK), F.lit("bad_symbol"))
            .when(~is_finite_decimal_text(third), F.lit("bad_price")))


def quarantine_messages(records: DataFrame) -> DataFrame:
    """Malformed records with one reason code each, for review apart from good ticks."""
    reason = message_defect(F.col("value"))
    return (records.select(*RECORD_KEY, reason.alias("reason"),
                           F.col("value").cast("string").alias("value_text"))
            .where(F.col("reason").isNotNull()))


def well_formed(records: DataFrame) -> DataFrame:
    """Records passing every check of ``message_defect``."""
    return records.where(message_defect(F.col("value")).isNull())


def encode_ticks(ticks: DataFrame, price_text: str = "price_text", time_col: str = "ts",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Wire messages ``epoch,pair,price`` with the epoch in seconds to six decimals.

    ``price_text`` is written unchanged, so a price the source wrote as text keeps its digits. Built
    with ``concat`` rather than ``concat_ws``, which would skip a null field and shift the others.
    """
    value = F.concat(epoch_text(F.col(time_col)), F.lit(","), F.col("symbol"), F.lit(","), F.col(price_text))
    return ticks.select(*keep, value.alias("value"))


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Union tick sets by column name; nothing is de-duplicated across feeds."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
