"""Training examples of the two trainers, built from the feature table.

The trading trainer learns the sign of the return ``horizon`` rows ahead; the monitoring trainer the
direction ``horizon`` rows ahead. Both look ahead over the feature table as stored, gaps included,
without re-spacing, and number the kept examples per pair from 1 in series order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark.sql import Window

from tickwise.operators.features import series_positions, series_window, with_overlap
from tickwise.schemas import LOOKAHEAD_COLUMNS, TRADING_FEATURES

REQUIRED = ("time", "symbol", "ma1")


def check_columns(df: DataFrame, required: tuple[str, ...] = REQUIRED) -> DataFrame:
    """Raise when a required column is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df


def select_features(df: DataFrame, label: str | None = None, exclude: tuple[str, ...] = (),
                    include_lookahead: bool = False) -> list[str]:
    """Numeric feature columns of ``df``: every ``NumericType`` column but the label and excluded ones.

    The label is ``label`` if given, else ``label`` or ``y`` when present. The stored look-ahead columns
    are excluded unless ``include_lookahead``. ``ma1`` comes first; raises when nothing is left.
    """
    if label is None:
        label = next((c for c in ("label", "y") if c in df.columns), None)
    skip = {"time", "symbol", "n", "ma1_fwd", "ret_fwd", *exclude}
    if label:
        skip.add(label)
    if not include_lookahead:
        skip.update(LOOKAHEAD_COLUMNS)
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in skip]
    if "ma1" in cols:
        cols = ["ma1"] + [c for c in cols if c != "ma1"]
    if not cols:
        raise ValueError("no numeric feature columns left")
    return cols


def fill_features(df: DataFrame, cols: list[str]) -> DataFrame:
    """Features as doubles with null read as 0."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols})


def _series_frame(df: DataFrame, key: str, back: int, ahead: int, split_rows: int | None):
    """A frame and window ordering for look-back/look-ahead columns, plus the step that finishes it.

    Unsplit: one window per key. Split: rows get their series position and are cut into chunks with
    ``back`` and ``ahead`` overlap copies (see ``features.with_overlap``), so a busy key spreads over
    many tasks; the finishing step keeps each chunk's own rows. Both give the same rows.
    """
    if split_rows is None:
        return df, series_window(key), lambda d: d
    chunked = with_overlap(series_positions(df, key), split_rows, back, ahead)
    w = Window.partitionBy(key, "_chunk").orderBy("_pos")
    return chunked, w, lambda d: d.where(F.col("_home")).drop("_home", "_chunk", "_pos")


def _numbered(df: DataFrame, key: str, split_rows: int | None) -> DataFrame:
    """``n``: 1-based position of each row in its key's series, in time then ``ma1`` order."""
    if split_rows is None:
        return df.withColumn("n", F.row_number().over(series_window(key)).cast("bigint"))
    return series_positions(df, key).withColumnRenamed("_pos", "n")


def forward_return(features: DataFrame, horizon: int = 6, key: str = "symbol",
                   split_rows: int | None = None) -> DataFrame:
    """``ma1_fwd`` and its ``time_fwd`` (``horizon`` rows ahead), ``ret_fwd = ma1_fwd / ma1 - 1``, ``label = ret_fwd > 0``.

    Rows without a future row are dropped, then rows with ``ma1 = 0`` (their return is undefined).
    """
    frame, w, finish = _series_frame(features, key, 0, horizon, split_rows)
    ahead = finish(frame.withColumns({"ma1_fwd": F.lead("ma1", horizon).over(w),
                                      "time_fwd": F.lead("time", horizon).over(w)}))
    ahead = ahead.where(F.col("ma1_fwd").isNotNull() & (F.col("ma1") != 0))
    ret = F.try_divide(F.col("ma1_fwd"), F.col("ma1")) - 1
    return (ahead.withColumn("ret_fwd", ret)
            .withColumn("label", F.when(F.col("ret_fwd") > 0, F.lit(1)).otherwise(F.lit(0))))


def trading_examples(features: DataFrame, horizon: int = 6, key: str = "symbol",
                     feature_cols: list[str] | None = None, include_lookahead: bool = False,
                     split_rows: int | None = 200_000, with_exit: bool = False) -> DataFrame:
    """Examples of the trading trainer: ``symbol, n, time, label, ret_fwd`` and the features.

    ``with_exit`` adds ``time_fwd``, the time of the row that gave the return.

    Features default to the 13 numeric columns of the feature table (``ma_cross`` as a double), null
    read as 0; the stored look-ahead columns are added only with ``include_lookahead``. With
    ``split_rows`` the look-ahead and the numbering work on chunks of a series, not whole series.
    """
    check_columns(features)
    cols = list(feature_cols or TRADING_FEATURES)
    if include_lookahead:
        cols += [c for c in LOOKAHEAD_COLUMNS if c not in cols]
    source = features.select(*dict.fromkeys([key, "time", "ma1", *cols]))
    kept = forward_return(source, horizon, key, split_rows)
    numbered = _numbered(kept, key, split_rows)
    out = numbered.select(key, "n", "time", *(["time_fwd"] if with_exit else []), "label", "ret_fwd", *cols)
    return fill_features(out, cols)


def ensure_label(df: DataFrame, horizon: int = 3, key: str = "symbol") -> DataFrame:
    """Keep an existing ``label`` or ``y``; otherwise ``label = 1`` when ``ma1`` rises ``horizon`` rows ahead.

    A missing future gives 0 and the row stays. Raises without ``ma1``.
    """
    if "label" in df.columns:
        return df
    if "y" in df.columns:
        return df.withColumnRenamed("y", "label")
    check_columns(df, ("ma1",))
    fwd = F.lead("ma1", horizon).over(series_window(key))
    return df.withColumn("label", F.when(fwd > F.col("ma1"), F.lit(1)).otherwise(F.lit(0)))


def lag_deltas(df: DataFrame, lags: tuple[int, ...] = (1, 3), key: str = "symbol") -> DataFrame:
    """``delta<k> = ma1 - ma1`` of ``k`` rows earlier, for each ``k``."""
    w = series_window(key)
    return df.withColumns({f"delta{k}": F.col("ma1") - F.lag("ma1", k).over(w) for k in lags})


def monitoring_examples(features: DataFrame, horizon: int = 3, key: str = "symbol",
                        split_rows: int | None = 200_000, feature_cols: list[str] | None = None,
                        label: str | None = None) -> DataFrame:
    """Examples of the monitoring trainer: ``symbol, n, time, label`` and the features.

    The label looks ``horizon`` rows ahead (0 without a future row) unless ``label`` names a column that holds it.
    Features are ``feature_cols``, by default the 13 of the trading trainer, plus 1- and 3-row deltas of ``ma1``.
    Rows with a null or NaN label or feature are then dropped, which removes each series' first three rows. With
    ``split_rows`` the look-ahead, the deltas and the numbering work on chunks of a series, not whole series.
    """
    check_columns(features)
    cols = list(feature_cols or TRADING_FEATURES)
    given = [F.col(label).alias("label")] if label else []
    source = features.select(key, "time", *given, *[F.col(c).cast("double").alias(c) for c in dict.fromkeys(["ma1", *cols])])
    frame, w, finish = _series_frame(source, key, 3, horizon, split_rows)
    added = {"delta1": F.col("ma1") - F.lag("ma1", 1).over(w), "delta3": F.col("ma1") - F.lag("ma1", 3).over(w)}
    if not label:
        added["label"] = F.when(F.lead("ma1", horizon).over(w) > F.col("ma1"), F.lit(1)).otherwise(F.lit(0))
    kept = finish(frame.withColumns(added)).dropna(how="any", subset=["label", *cols, "delta1", "delta3"])
    numbered = _numbered(kept, key, split_rows)
    return numbered.select(key, "n", "time", F.col("label").cast("int").alias("label"), *cols, "delta1", "delta3")
