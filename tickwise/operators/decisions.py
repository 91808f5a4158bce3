"""Logged decisions of earlier trading runs: summaries, profit curves, audits and threshold replays.

A run's settings are read from its name ``run_<time>_th<pct>_bps<fee>``; names cut the numbers to
whole values, so a run traded at 0.57 carries ``th56`` and the audit shows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.evaluation import bucketed_running_sums, threshold_replay


def _name_number(tag: str) -> F.Column:
    pattern = f"_{tag}([0-9]+)"
    return F.when(F.col("run_name").rlike(pattern),
                  F.regexp_extract(F.col("run_name"), pattern, 1).try_cast("int"))


def run_settings(df: DataFrame) -> DataFrame:
    """``threshold_pct`` and ``fee_bps``: the whole numbers after ``_th`` and ``_bps`` (null if absent)."""
    return df.withColumns({"threshold_pct": _name_number("th"), "fee_bps": _name_number("bps")})


def distinct_logs(logs: DataFrame) -> DataFrame:
    """Exactly repeated rows count once."""
    return logs.dropDuplicates()


def log_summary(logs: DataFrame) -> DataFrame:
    """Per run: settings from the name, examples, signal accuracy, trades, profit, first and last time."""
    per_run = distinct_logs(logs).groupBy("run_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("signal") == F.col("y_true")).cast("double")).alias("accuracy"),
        F.count(F.when(F.col("signal") == 1, 1)).alias("trades"),
        F.sum("trade_pnl").alias("pnl"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"))
    return run_settings(per_run).select("run_name", "threshold_pct", "fee_bps", "n", "accuracy", "trades",
                                        "pnl", "first_time", "last_time")


def best_runs(logs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` runs with the greatest profit (ties by name), ranked from 1."""
    top = log_summary(logs).orderBy(F.col("pnl").desc(), F.col("run_name").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("pnl").desc(), F.col("run_name").asc()))
    return top.select(rank.cast("int").alias("rank"), "run_name", "pnl", "trades", "accuracy")


def cumulative_by_run(logs: DataFrame) -> DataFrame:
    """Running profit and trade count of each run in time order; rows sharing a time share the sums.

    Runs are split by the day part of their ISO time text (a prefix, so text order is kept), see
    ``evaluation.bucketed_running_sums``.
    """
    timed = distinct_logs(logs).where(F.col("time").isNotNull()).select("run_name", "time", "trade_pnl", "signal")
    sums = {"cum_pnl": F.col("trade_pnl"), "trades_so_far": F.when(F.col("signal") == 1, 1).otherwise(0)}
    out = bucketed_running_sums(timed, "run_name", "time", F.substring(F.col("time"), 1, 10), sums, ties=True)
    return out.select("run_name", "time", "trade_pnl", "cum_pnl",
                      F.col("trades_so_far").cast("bigint").alias("trades_so_far"))


def audit_logs(logs: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Rows whose signal, profit or label break the trading rules of their run's settings.

    ``signal_ok``: signal is 1 exactly when ``proba_up`` reaches the threshold; ``pnl_ok``: profit is
    the return less the fee on a signal and exactly 0 otherwise; ``label_ok``: ``y_true`` is 1 exactly
    when the return is positive. A check needing a number the name lacks is null, and such rows are
    listed too.
    """
    named = run_settings(distinct_logs(logs))
    threshold = F.col("threshold_pct") / 100.0
    fee = F.col("fee_bps") / 10000.0
    is_signal = F.col("signal") == 1
    signal_ok = is_signal == (F.col("proba_up") >= threshold)
    pnl_ok = F.when(is_signal, F.abs(F.col("trade_pnl") - (F.col("ret_fwd") - fee)) <= tolerance) \
              .otherwise(F.col("trade_pnl") == 0)
    label_ok = (F.col("y_true") == 1) == (F.col("ret_fwd") > 0)
    checked = named.select("run_name", "time", "proba_up", "signal", "y_true", "ret_fwd", "trade_pnl",
                           signal_ok.alias("signal_ok"), pnl_ok.alias("pnl_ok"), label_ok.alias("label_ok"))
    all_ok = F.coalesce(F.col("signal_ok") & F.col("pnl_ok") & F.col("label_ok"), F.lit(False))
    return checked.where(~all_ok)


def rethreshold(logs: DataFrame, settings: DataFrame) -> DataFrame:
    """Replay each run's logged probabilities under every distinct (threshold, fee) of a settings grid.

    The logged signal and profit are ignored; see ``evaluation.threshold_replay`` for the method.
    """
    grid = settings.select(F.col("threshold").cast("double").alias("threshold"),
                           F.col("fee_bps").cast("double").alias("fee_bps")).distinct()
    return threshold_replay(distinct_logs(logs), grid, key="run_name", label="y_true")
