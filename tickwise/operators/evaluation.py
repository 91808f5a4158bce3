"""Signals, fee-adjusted profit, decision logs and accuracy of scored examples.

Per-key running metrics are window functions ordered by the example number ``n`` (times can tie).
Rolling accuracy is the difference of two running sums (``lag`` of the running sum), so each row
costs O(1) whatever the window length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions import utc_text
from tickwise.session import cut_lineage


def threshold_signal(scored: DataFrame, threshold: float = 0.60, proba: str = "proba_up") -> DataFrame:
    """``signal = 1`` (go long) when the probability reaches the threshold, else 0 (stay flat)."""
    return scored.withColumn("signal", F.when(F.col(proba) >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0)))


def predict_class(scored: DataFrame, proba: str = "proba_up") -> DataFrame:
    """``prediction = 1`` when the probability is above 0.5; a tie or no prediction gives 0."""
    return scored.withColumn("prediction", F.when(F.col(proba) > F.lit(0.5), F.lit(1)).otherwise(F.lit(0)))


def trade_pnl(signals: DataFrame, fee_bps: float = 1.0) -> DataFrame:
    """``trade_pnl = ret_fwd - fee_bps / 10000`` on a signal, else 0.

    One fee per signal; overlapping trades add up, with no compounding and no position.
    """
    return signals.withColumn("trade_pnl", F.when(F.col("signal") == 1, F.col("ret_fwd") - F.lit(fee_bps / 10000.0))
                              .otherwise(F.lit(0.0)))


def decision_log(trades: DataFrame, key: str = "symbol") -> DataFrame:
    """One row per example, traded or not: ``symbol, n, time`` (ISO text, UTC), probability, signal,
    true label, forward return and profit."""
    return trades.select(
        key, "n", utc_text(F.col("time"), "yyyy-MM-dd'T'HH:mm:ss").alias("time"),
        "proba_up", F.col("signal").cast("int").alias("signal"), F.col("label").cast("int").alias("y_true"),
        "ret_fwd", "trade_pnl")


def trading_summary(decisions: DataFrame, key: str = "symbol") -> DataFrame:
    """Per key: examples ``n``, ``accuracy`` of the signal, ``trades`` and summed profit ``pnl``."""
    return decisions.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("signal") == F.col("y_true")).cast("double")).alias("accuracy"),
        F.count(F.when(F.col("signal") == 1, 1)).alias("trades"),
        F.sum("trade_pnl").alias("pnl"))


def accuracy(df: DataFrame, prediction: str, label: str, key: str = "symbol") -> DataFrame:
    """Share of rows predicted correctly, per key."""
    return df.groupBy(key).agg(F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("accuracy"))


def bucketed_running_sums(df: DataFrame, key: str, order: str | list[str], bucket: F.Column,
                          sums: dict[str, F.Column], ties: bool = False) -> DataFrame:
    """Adds one running sum per entry of ``sums``, per key in ``order``, without one task per key.

    ``bucket`` must be monotone in ``order`` (rows of a later bucket come later). Totals per key and
    bucket form a small table whose running sums give each bucket's starting offset; within a bucket
    the running sum is a window over that bucket alone. So a key holding a third of all rows spreads
    over its buckets. With ``ties`` rows sharing an ``order`` value share their sums (a range frame);
    otherwise each row adds in turn.
    """
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy(key, "_bucket").agg(*[F.sum(e).alias(f"_t_{n}") for n, e in sums.items()])
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col(key).alias("_k"), F.col("_bucket").alias("_b"),
                            *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in sums])
    joined = b.join(offsets, b[key].eqNullSafe(offsets["_k"]) & (b["_bucket"] == offsets["_b"]))
    within = Window.partitionBy(key, "_bucket").orderBy(*([order] if isinstance(order, str) else order))
    frame = (within.rangeBetween(Window.unboundedPreceding, Window.currentRow) if ties
             else within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = joined.withColumns({n: F.col(f"_o_{n}") + F.sum(e).over(frame) for n, e in sums.items()})
    return out.drop("_k", "_b", "_bucket", *[f"_o_{n}" for n in sums])


# Examples per bucket of the running sums over example numbers.
RUNNING_BUCKET_ROWS = 100_000


def cumulative_pnl(trades: DataFrame, key: str = "symbol", order: str = "n") -> DataFrame:
    """Running profit ``cum_pnl`` and running trade count ``trades_so_far`` per key, in ``order``.

    ``order`` is the example number, so buckets of consecutive numbers split a long series.
    """
    sums = {"cum_pnl": F.col("trade_pnl"), "trades_so_far": F.when(F.col("signal") == 1, 1).otherwise(0)}
    bucket = F.floor(F.col(order) / F.lit(RUNNING_BUCKET_ROWS))
    out = bucketed_running_sums(trades.select(key, order, "trade_pnl", "signal"), key, order, bucket, sums)
    return out.select(key, order, "trade_pnl", "cum_pnl", F.col("trades_so_far").cast("bigint").alias("trades_so_far"))


def accuracy_curve(predictions: DataFrame, window: int = 500, key: str = "symbol", order: str = "n",
                   prediction: str = "prediction", label: str = "label", bucket_rows: int = RUNNING_BUCKET_ROWS) -> DataFrame:
    """Per key and example: accuracy so far (``acc_global``) and over the last ``window`` (``acc_rolling``).

    A hit is a prediction equal to the label. ``order`` is the example number, 1 and up without gaps; buckets of
    ``bucket_rows`` consecutive numbers split a long series. Totals of the earlier buckets start the accuracy so far,
    and copies of the ``window`` examples before a bucket serve its rolling accuracy. ``predictions`` is read twice.
    """
    bucket = F.floor(F.col(order) / F.lit(bucket_rows))
    hit = F.when(F.col(prediction) == F.col(label), F.lit(1)).otherwise(F.lit(0))
    hits = predictions.select(key, order, F.col(prediction).cast("int").alias("prediction"),
                              F.col(label).cast("int").alias("label"), hit.alias("_hit"), bucket.alias("_home"))
    totals = hits.groupBy(key, "_home").agg(F.sum("_hit").alias("_t"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_home").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col(key).alias("_k"), F.col("_home").alias("_b"),
                           F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_hits_before"),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"))
    last = F.floor((F.col(order) + F.lit(window)) / F.lit(bucket_rows))
    w = Window.partitionBy(key, "_bucket").orderBy(order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.col("_home") == F.col("_bucket")
    summed = hits.withColumn("_bucket", F.explode(F.sequence("_home", last))).withColumns({
        "_seen": F.sum("_hit").over(run),
        "_own_hits": F.sum(F.when(own, F.col("_hit")).otherwise(0)).over(run),
        "_own_rows": F.sum(own.cast("int")).over(run),
    }).withColumn("_rolling", F.col("_seen") - F.coalesce(F.lag("_seen", window).over(w), F.lit(0))).where(own)
    placed = summed.join(starts, summed[key].eqNullSafe(starts["_k"]) & (summed["_bucket"] == starts["_b"]))
    position = F.col("_rows_before") + F.col("_own_rows")
    return placed.select(key, order, "prediction", "label",
                         ((F.col("_hits_before") + F.col("_own_hits")) / position).alias("acc_global"),
                         (F.col("_rolling") / F.least(position, F.lit(window))).alias("acc_rolling"))


def running_accuracy(predictions: DataFrame, key: str = "symbol", order: str = "n",
                     prediction: str = "prediction", label: str = "label") -> DataFrame:
    """Accuracy so far per key, the current example included (``acc_global``)."""
    return accuracy_curve(predictions, 1, key, order, prediction, label).select(key, order, "acc_global")


def rolling_accuracy(predictions: DataFrame, window: int = 500, key: str = "symbol", order: str = "n",
                     prediction: str = "prediction", label: str = "label") -> DataFrame:
    """Accuracy of the last ``min(n, window)`` predictions per key (``acc_rolling``)."""
    return accuracy_curve(predictions, window, key, order, prediction, label).select(key, order, "acc_rolling")


def progress_report(curve: DataFrame, every: int = 1000, order: str = "n", key: str = "symbol") -> DataFrame:
    """The accuracy rows at every ``every``-th example of each key."""
    return (curve.where((F.col(order) > 0) & (F.col(order) % every == 0))
            .select(key, order, "acc_global", "acc_rolling"))


def monitoring_summary(curve: DataFrame, key: str = "symbol", order: str = "n") -> DataFrame:
    """Final ``n``, global and rolling accuracy per key: the accuracy row of each key's last example."""
    last = F.max_by(F.struct("acc_global", "acc_rolling"), F.col(order))
    return (curve.groupBy(key).agg(F.count(F.lit(1)).alias("n"), last.alias("_last"))
            .select(key, "n", "_last.acc_global", "_last.acc_rolling"))




def threshold_replay(rows: DataFrame, grid: DataFrame, key: str = "symbol", proba: str = "proba_up",
                     label: str = "label", ret: str = "ret_fwd") -> DataFrame:
    """Trading results of scored rows under every (threshold, fee_bps) of a grid, per key.

    ``key, threshold, fee_bps, n, trades, accuracy, pnl`` with signal = probability at or above the
    threshold and profit = return less the fee on each signal.

    No rows x grid product is formed. Rows are reduced to one line per (key, probability); each key's
    thresholds are merged into that stream, and running sums in descending probability order give, at
    each threshold, the counts and return sum of the rows at or above it. Fees then enter linearly:
    ``pnl = return sum - trades * fee``. Only the (keys x thresholds) grid of the answer is built. The
    totals per probability are stored once, so ``rows`` (often a learning pass) is computed once.
    """
    thresholds = grid.select("threshold").distinct()
    per_proba = cut_lineage(rows.groupBy(key, F.col(proba).alias("level")).agg(
        F.count(F.lit(1)).alias("c"),
        F.count(F.when(F.col(label) == 1, 1)).alias("ones"),
        F.count(F.when(F.col(label) == 0, 1)).alias("zeros"),
        F.sum(ret).alias("ret")))
    totals = per_proba.groupBy(key).agg(F.sum("c").alias("n"), F.sum("zeros").alias("zeros_total"))
    keys = per_proba.select(key).distinct()
    marks = keys.crossJoin(thresholds).select(
        key, F.col("threshold").alias("level"), F.lit(1).alias("kind"),
        F.lit(0).cast("bigint").alias("c"), F.lit(0).cast("bigint").alias("ones"),
        F.lit(0).cast("bigint").alias("zeros"), F.lit(0.0).alias("ret"))
    stream = per_proba.select(key, "level", F.lit(0).alias("kind"), "c", "ones", "zeros", "ret").unionByName(marks)
    # Running sums in descending probability order, split by probability buckets of one per mille.
    descending = stream.withColumn("_down", -F.col("level"))
    bucket = F.floor(F.col("_down") * F.lit(1000))
    sums = {f"{c}_up": F.col(c) for c in ("c", "ones", "zeros", "ret")}
    above = bucketed_running_sums(descending, key, ["_down", "kind"], bucket, sums).where(F.col("kind") == 1)
    joined = above.join(totals, key).join(grid, F.col("level") == F.col("threshold"))
    correct = F.col("ones_up") + (F.col("zeros_total") - F.col("zeros_up"))
    return joined.select(
        key, "threshold", "fee_bps", "n",
        F.col("c_up").alias("trades"),
        (correct / F.col("n")).alias("accuracy"),
        (F.col("ret_up") - F.col("c_up") * (F.col("fee_bps") / 10000.0)).alias("pnl"))
