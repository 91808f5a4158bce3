"""Cleaning of landed bars: normalise types, drop incomplete rows, drop exact duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions import ntz_as_utc

BAR_COLUMNS = ("time", "symbol", "ma1")


def normalize_types(df: DataFrame) -> DataFrame:
    """Cast ``time`` to a timestamp, ``symbol`` to text and ``ma1`` to a double, each only if present.

    Text that does not parse becomes null instead of failing; other columns are kept as they are.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    casts = {}
    if "time" in types:
        t = types["time"]
        if isinstance(t, T.TimestampNTZType):
            casts["time"] = ntz_as_utc(F.col("time"))
        elif isinstance(t, T.StringType):
            casts["time"] = F.try_to_timestamp(F.col("time"))
        elif not isinstance(t, T.TimestampType):
            casts["time"] = F.col("time").try_cast("timestamp")
    if "symbol" in types and not isinstance(types["symbol"], T.StringType):
        casts["symbol"] = F.col("symbol").cast("string")
    if "ma1" in types and not isinstance(types["ma1"], T.DoubleType):
        casts["ma1"] = F.col("ma1").try_cast("double")
    return df.withColumns(casts) if casts else df


def drop_incomplete(df: DataFrame, subset: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Drop rows holding a null, or a NaN in a floating column, in any (or the named) columns.

    Infinite values stay.
    """
    return df.dropna(how="any", subset=list(subset) if subset else None)


def dedupe(df: DataFrame) -> DataFrame:
    """Keep one copy of each set of exactly equal rows."""
    return df.dropDuplicates()


def clean_bars(bars: DataFrame) -> DataFrame:
    """Landed bars cleaned: typed, complete (no null or NaN), without exact duplicate rows.

    Two rows with the same pair and time but different ``ma1`` both stay. Cleaning twice changes
    nothing.
    """
    return dedupe(drop_incomplete(normalize_types(bars), list(BAR_COLUMNS)))


def _incomplete(df: DataFrame):
    cond = F.lit(False)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for c in BAR_COLUMNS:
        miss = F.col(c).isNull()
        if isinstance(types.get(c), (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(F.col(c))
        cond = cond | miss
    return cond


def cleaning_report(bars: DataFrame, cleaned: DataFrame | None = None) -> DataFrame:
    """Row counts of cleaning: ``rows_in, rows_incomplete, rows_duplicate, rows_out``.

    One pass: rows are grouped by their whole content (a partial aggregate, so repeats collapse before
    the shuffle), then one conditional aggregate counts the groups. With ``cleaned``, the stored result of
    ``clean_bars``, its rows are counted instead and no bar is shuffled.
    """
    typed = normalize_types(bars).select(*BAR_COLUMNS)
    if cleaned is not None:
        counts = typed.agg(F.count(F.lit(1)).alias("rows_in"), F.count(F.when(_incomplete(typed), 1)).alias("rows_incomplete"))
        return counts.crossJoin(cleaned.agg(F.count(F.lit(1)).alias("rows_out"))).select(
            "rows_in", "rows_incomplete", (F.col("rows_in") - F.col("rows_incomplete") - F.col("rows_out")).alias("rows_duplicate"),
            "rows_out")
    grouped = (typed.withColumn("_incomplete", _incomplete(typed))
               .groupBy(*BAR_COLUMNS, "_incomplete").agg(F.count(F.lit(1)).alias("_n")))
    return grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.sum(F.when(F.col("_incomplete"), F.col("_n"))), F.lit(0)).cast("bigint").alias("rows_incomplete"),
        F.count(F.when(~F.col("_incomplete"), 1)).alias("rows_out"),
    ).select("rows_in", "rows_incomplete",
             (F.col("rows_in") - F.col("rows_incomplete") - F.col("rows_out")).alias("rows_duplicate"),
             "rows_out")
