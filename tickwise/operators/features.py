"""Rolling features of a bar series, per key, over frames that count rows (not time).

Every window here shares one specification: partitioned by key and ordered by ``time`` then ``ma1``
(``ma1`` breaks ties between two bars landed for one time). Catalyst therefore plans the whole feature
table with a single shuffle and a single sort. Frames include the current row and shrink at the start
of a series. Column names keep the feature table's names: ``_20`` frames hold 21 rows and ``_10``
frames 11.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwise.schemas import FEATURE_COLUMNS, TRADING_FEATURES


def series_window(key: str = "symbol", order: tuple[str, ...] = ("time", "ma1")) -> WindowSpec:
    """The ordering of a series: partitioned by key, ordered by time then value."""
    return Window.partitionBy(key).orderBy(*order)


def _feature_columns(bars: DataFrame, w: WindowSpec, key: str, keep: tuple[str, ...] = ()) -> DataFrame:
    def frame(rows: int) -> WindowSpec:
        return w.rowsBetween(-(rows - 1), Window.currentRow)

    prev = F.lag("ma1").over(w)
    first = bars.select(
        "time", key, "ma1", *keep,
        prev.alias("ma1_prev"),
        (F.col("ma1") - prev).alias("ma1_diff"),
        F.when(prev > 0, F.col("ma1") / prev - 1).alias("ma1_pct"),
        F.avg("ma1").over(frame(6)).alias("ma1_mean_6"),
        F.stddev_samp("ma1").over(frame(6)).alias("ma1_std_6"),
        F.avg("ma1").over(frame(21)).alias("ma1_mean_20"),
        F.stddev_samp("ma1").over(frame(21)).alias("ma1_std_20"),
        F.avg("ma1").over(frame(11)).alias("ma_short_10"),
        F.lead("ma1", 3).over(w).alias("ma1_fwd3"),
    )
    return first.select(
        "*",
        F.when(F.col("ma1_std_6") > 0, (F.col("ma1") - F.col("ma1_mean_6")) / F.col("ma1_std_6")).alias("zscore_6"),
        F.avg(F.abs(F.col("ma1_pct"))).over(frame(21)).alias("vol_20"),
        F.col("ma1_mean_20").alias("ma_long_20"),
        F.when(F.col("ma_short_10") > F.col("ma1_mean_20"), F.lit(1)).otherwise(F.lit(0)).alias("ma_cross"),
        F.when(F.col("ma1_fwd3") > F.col("ma1"), F.lit(1)).otherwise(F.lit(0)).alias("label_up3"),
    )


# Rows a feature reaches behind (21-row frames over the change, which itself looks one row back) and
# ahead (the 3-row look-ahead label).
FEATURE_REACH_BACK = 21
FEATURE_REACH_AHEAD = 3


def build_features(bars: DataFrame, key: str = "symbol", split_rows: int | None = 200_000,
                   bucket_seconds: int = 86_400, keep: tuple[str, ...] = ()) -> DataFrame:
    """The feature table of clean bars: ``time``, ``symbol``, ``ma1`` and 14 derived columns, then those of ``keep``.

    Rows holding any null or NaN are dropped at the end, which removes each series' first row, its
    last three rows, rows after a non-positive mean and rows whose last six means are equal.

    A series longer than ``split_rows`` is cut into chunks of that many rows, each with copies of the 21 rows before it and
    the 3 rows after it, so a busy pair spreads over many tasks and no window buffers a longer series. Positions come
    from per-day row counts (see ``series_positions``). The other series are shuffled once and have one window each. Series
    are counted first, so ``bars`` is read more than once: give a stored table. With ``split_rows=None`` one window per pair
    gives the same rows.
    """
    cols = [key if c == "symbol" else c for c in FEATURE_COLUMNS]

    def whole(series: DataFrame) -> DataFrame:
        return _feature_columns(series, series_window(key), key, keep).select(*cols, *keep).dropna(how="any", subset=cols)

    if split_rows is None:
        return whole(bars)
    long = bars.groupBy(F.col(key).alias("_long")).count().where(F.col("count") > split_rows).select("_long")
    if long.isEmpty():
        return whole(bars)
    # There is at most one long series for every ``split_rows`` rows.
    is_long = bars[key].eqNullSafe(F.col("_long"))
    short = whole(bars.join(F.broadcast(long), is_long, "left_anti"))
    bars = bars.join(F.broadcast(long), is_long, "left_semi")
    positioned = series_positions(bars.select("time", key, "ma1", *keep), key, ("time", "ma1"), bucket_seconds)
    chunked = with_overlap(positioned, split_rows, FEATURE_REACH_BACK, FEATURE_REACH_AHEAD)
    w = Window.partitionBy(key, "_chunk").orderBy("_pos")
    out = _feature_columns(chunked, w, key, keep=("_home", "_chunk", "_pos", *keep)).where(F.col("_home"))
    return out.select(*cols, *keep).dropna(how="any", subset=cols).unionByName(short)


def series_positions(df: DataFrame, key: str = "symbol", order: tuple[str, ...] = ("time", "ma1"),
                     bucket_seconds: int = 86_400) -> DataFrame:
    """Adds ``_pos``: the 1-based position of each row in its key's series, computed without one
    task per key.

    Rows are counted per key and time bucket (a small table: one row per key and day), the counts are
    summed into each bucket's starting offset, and the rows are numbered within their bucket. Every
    step works on one bucket of one key at a time, so a busy key is spread over its buckets. ``order``
    must start with ``time``.
    """
    bucket = F.floor(F.unix_seconds(F.col("time")) / F.lit(bucket_seconds))
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col(key).alias("_k"), F.col("_bucket").alias("_b"),
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = b.join(offsets, b[key].eqNullSafe(offsets["_k"]) & (b["_bucket"] == offsets["_b"]))
    within = Window.partitionBy(key, "_bucket").orderBy(*order)
    return (joined.withColumn("_pos", F.col("_offset") + F.row_number().over(within))
            .drop("_k", "_b", "_offset", "_bucket"))


def with_overlap(positioned: DataFrame, chunk_rows: int, back: int, ahead: int) -> DataFrame:
    """Cut series into chunks of ``chunk_rows`` positions, adding overlap copies of the ``back`` rows
    before and the ``ahead`` rows after each chunk; ``_home`` marks the rows a chunk owns.

    Each row is emitted once for its own chunk and at most once more for each neighbour, in one pass.
    """
    if chunk_rows <= back + ahead:
        raise ValueError("chunk_rows must exceed the overlap")
    idx = F.col("_pos") - 1
    chunk = F.floor(idx / F.lit(chunk_rows))
    offset = idx - chunk * F.lit(chunk_rows)
    slots = F.array(
        F.struct(chunk.alias("c"), F.lit(True).alias("h")),
        F.when(offset >= chunk_rows - back, F.struct((chunk + 1).alias("c"), F.lit(False).alias("h"))),
        F.when(offset < ahead, F.struct((chunk - 1).alias("c"), F.lit(False).alias("h"))),
    )
    exploded = positioned.select("*", F.explode(F.filter(slots, lambda x: x.isNotNull())).alias("_slot"))
    return exploded.select(*positioned.columns, F.col("_slot.c").alias("_chunk"), F.col("_slot.h").alias("_home"))


def features_preview(features: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest feature rows by time, pair and mean, numbered from 1."""
    top = features.orderBy("time", "symbol", "ma1").limit(n)
    return top.select(F.row_number().over(Window.orderBy("time", "symbol", "ma1")).cast("int").alias("rank"),
                      *features.columns)


def feature_drift(features: DataFrame, columns: list[str] | None = None, key: str = "symbol") -> DataFrame:
    """Per key, UTC day and feature: rows, mean, population deviation, smallest and greatest value.

    Shows when the inputs of the learner shift. Features are unpivoted to one line per row and
    feature and aggregated partially on the map side, so a busy key costs no more than many small ones.
    """
    cols = columns or TRADING_FEATURES
    long = features.select(key, F.to_date(F.col("time")).alias("day"),
                           *[F.col(c).cast("double").alias(c) for c in cols]) \
        .unpivot([key, "day"], cols, "feature", "value")
    return long.groupBy(key, "day", "feature").agg(
        F.count("value").alias("rows"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
