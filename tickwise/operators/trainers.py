"""The two trainers as DataFrame jobs: trading (signals and profit) and monitoring (accuracy over time)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame

from tickwise.operators.evaluation import (
    accuracy_curve,
    decision_log,
    monitoring_summary,
    predict_class,
    progress_report,
    threshold_signal,
    trade_pnl,
    trading_summary,
)
from tickwise.operators.examples import monitoring_examples, select_features, trading_examples
from tickwise.operators.learning import online_logistic
from tickwise.schemas import LOOKAHEAD_COLUMNS, MONITORING_FEATURES, TRADING_FEATURES
from tickwise.session import cut_lineage

# Headed CSV that keeps field texts exactly (Spark trims spaces around fields on write by default).
CSV_TEXT = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _gathered(features: DataFrame) -> DataFrame:
    """Each pair's rows in one partition. The learner needs them there, so its examples are built there too: one shuffle."""
    return features.repartition("symbol")


def score_trading(features: DataFrame, horizon: int = 6, lr: float = 0.01, label_delay: int = 0,
                  include_lookahead: bool = False, with_exit: bool = False, gathered: bool = False) -> DataFrame:
    """Trading examples scored by the online learner: ``symbol, n, time, label, ret_fwd, proba_up``.

    Threshold and fee do not affect learning, so one scoring pass serves any number of them. ``with_exit`` adds
    ``time_fwd``, when the return is known. ``gathered`` says that ``features`` are partitioned by pair already, so they are
    not shuffled again.
    """
    examples = trading_examples(features if gathered else _gathered(features), horizon, include_lookahead=include_lookahead,
                                split_rows=None, with_exit=with_exit)
    cols = TRADING_FEATURES + (LOOKAHEAD_COLUMNS if include_lookahead else [])
    keep = ("time", "label", "ret_fwd", *(("time_fwd",) if with_exit else ()))
    return online_logistic(examples, cols, lr=lr, label_delay=label_delay, keep=keep, gathered=True)


def decide(scored: DataFrame, threshold: float = 0.60, fee_bps: float = 1.0) -> DataFrame:
    """Decisions of scored trading examples: signal, profit, one row per example."""
    return decision_log(trade_pnl(threshold_signal(scored, threshold), fee_bps))


def evaluate_trading(features: DataFrame, horizon: int = 6, threshold: float = 0.60, fee_bps: float = 1.0,
                     lr: float = 0.01, label_delay: int = 0, include_lookahead: bool = False,
                     gathered: bool = False) -> DataFrame:
    """Per-pair decisions of the trading trainer: ``symbol, n, time, proba_up, signal, y_true, ret_fwd,
    trade_pnl``. Long or flat, never short."""
    scored = score_trading(features, horizon, lr, label_delay, include_lookahead, gathered=gathered)
    return decide(scored, threshold, fee_bps)


def trading_run_summary(features: DataFrame, **kwargs) -> DataFrame:
    """``symbol, n, accuracy, trades, pnl`` of a trading evaluation."""
    return trading_summary(evaluate_trading(features, **kwargs))


def run_name(threshold: float, fee_bps: float, run_time: datetime | None = None) -> str:
    """``run_<UTC yyyyMMdd_HHmmss>_th<pct>_bps<fee>`` with the percentage rounded, not cut."""
    t = (run_time or datetime.now(timezone.utc)).astimezone(timezone.utc)
    return f"run_{t:%Y%m%d_%H%M%S}_th{round(threshold * 100)}_bps{fee_bps:g}"


def write_decisions(decisions: DataFrame, root: str, threshold: float, fee_bps: float,
                    run_time: datetime | None = None) -> str:
    """Overwrite a headed CSV folder of decisions named after the run; written in parallel.

    Texts are written as they are (pairs with spaces around keep them). The files are compressed with gzip, which CSV readers
    unpack by themselves and which leaves a third of their size.
    """
    path = f"{root.rstrip('/')}/{run_name(threshold, fee_bps, run_time)}"
    decisions.write.mode("overwrite").options(**CSV_TEXT, compression="gzip").csv(path)
    return path


def read_decisions(spark, path: str, schema) -> DataFrame:
    """Read a decision folder written by ``write_decisions``."""
    return spark.read.schema(schema).options(**CSV_TEXT).csv(path)


def score_online(features: DataFrame, horizon: int = 3, lr: float = 0.01, label_delay: int = 0,
                 gathered: bool = False) -> DataFrame:
    """Monitoring examples scored and classified: ``symbol, n, label, proba_up, prediction``.

    ``gathered`` says that ``features`` are partitioned by pair already, so they are not shuffled again.
    """
    examples = monitoring_examples(features if gathered else _gathered(features), horizon, split_rows=None)
    scored = online_logistic(examples, MONITORING_FEATURES, lr=lr, label_delay=label_delay, keep=("label",), gathered=True)
    return predict_class(scored)


def online_curve(features: DataFrame, horizon: int = 3, window: int = 500, lr: float = 0.01,
                 gathered: bool = False) -> DataFrame:
    """Accuracy after every example of the monitoring trainer, per pair; scores are checkpointed, so learning runs once."""
    return accuracy_curve(cut_lineage(score_online(features, horizon, lr, gathered=gathered)), window)


def enriched_curve(features: DataFrame, horizon: int = 3, window: int = 500, lr: float = 0.01,
                   gathered: bool = False) -> DataFrame:
    """Accuracy curve of the monitoring trainer on a table with columns of its own.

    Every numeric column is a feature, whatever its name. A ``label`` or ``y`` column is kept as the label; without
    one the label is built from ``ma1``. Raises when neither is there or no numeric column is left.
    """
    label = next((c for c in ("label", "y") if c in features.columns), None)
    cols = select_features(features, label)
    source = features if gathered else _gathered(features)
    examples = monitoring_examples(source, horizon, split_rows=None, feature_cols=cols, label=label)
    scored = online_logistic(examples, [*cols, "delta1", "delta3"], lr=lr, keep=("label",), gathered=True)
    return accuracy_curve(cut_lineage(predict_class(scored)), window)


def evaluate_online(features: DataFrame, horizon: int = 3, window: int = 500, lr: float = 0.01,
                    gathered: bool = False) -> DataFrame:
    """Final ``n``, ``acc_global`` and ``acc_rolling`` per pair of the monitoring trainer."""
    return monitoring_summary(online_curve(features, horizon, window, lr, gathered))


def online_progress(features: DataFrame, horizon: int = 3, window: int = 500, every: int = 1000,
                    lr: float = 0.01) -> DataFrame:
    """Progress lines: both accuracies at every ``every``-th example of each pair."""
    return progress_report(online_curve(features, horizon, window, lr), every)
