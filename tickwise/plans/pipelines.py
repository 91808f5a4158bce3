"""Whole chains from the landed tick topic: bars, cleaning, features, trainers, each stage written out.

Every stage is written to its own folder under the shared checkpoint folder and the next stage reads
it back, so a lost executor never forces recomputation of the chain from the raw topic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators.backtests import executable_backtest, fill_delays, slot_prices
from tickwise.operators.bars import price_spread, sliding_bars
from tickwise.operators.cleaning import clean_bars, cleaning_report
from tickwise.operators.daily_model import SHAPE_FEATURES, daily_log_loss, daily_models, forecast_days, price_shape
from tickwise.operators.evaluation import (
    monitoring_summary,
    progress_report,
    threshold_signal,
    trade_pnl,
    trading_summary,
)
from tickwise.operators.examples import trading_examples
from tickwise.operators.features import build_features
from tickwise.operators.ticks import RECORD_KEY, decode_ticks, well_formed
from tickwise.operators.trainers import (
    enriched_curve,
    evaluate_trading,
    online_curve,
    read_decisions,
    score_trading,
    write_decisions,
)
from tickwise.plans import learning_jobs, sql_parts
from tickwise.plans.common import decoded_ticks, topic_records
from tickwise.plans.report import write_report
from tickwise.session import cut_lineage, output_root
from tickwise.sources.tables import read_table, write_table


#: Clean bars that a trainer's task takes in, so that its memory does not grow with the topic.
BARS_PER_TASK = 500_000


@dataclass
class FeatureRun:
    """Folders written by one run of the tick-to-feature chain.

    ``clean`` holds the bars that the features are made of, with the columns ``further`` that go with them.
    """

    bars: str
    clean: str
    features: str
    further: tuple[str, ...] = ()


def ticks_to_feature_folders(spark: SparkSession, tables_dir: str, out: str | None = None,
                             extra: DataFrame | None = None) -> FeatureRun:
    """Run bars -> clean bars -> features, writing each stage and the cleaning counts under ``out``.

    ``extra`` holds further columns per ``time, symbol`` for the feature table. They are joined to the narrow bars.
    """
    root = output_root(spark, "chain", out)
    bars_path = write_table(sliding_bars(decoded_ticks(spark, tables_dir, keep=()), slot_col="_slot"), f"{root}/bars")
    bars = read_table(spark, bars_path)
    clean_path = write_table(clean_bars(bars), f"{root}/bars_clean")
    clean, more = read_table(spark, clean_path), ()
    write_report("cleaning report", cleaning_report(bars, clean), f"{root}/cleaning_report")
    if extra is not None:
        more = tuple(c for c in extra.columns if c not in ("time", "symbol"))
        clean_path = write_table(clean.join(extra, ["time", "symbol"]), f"{root}/bars_enriched")
        clean = read_table(spark, clean_path)
    features_path = write_table(build_features(clean, keep=more), f"{root}/features")
    return FeatureRun(bars_path, clean_path, features_path, more)


def gathered_features(spark: SparkSession, run: FeatureRun) -> DataFrame:
    """The run's feature table with all rows of a pair in one partition, as the trainers need them.

    Features are many times as wide as the bars they are made of. So the bars are shuffled and the features worked out again
    behind the shuffle; the rows are those of the features folder.
    """
    clean = read_table(spark, run.clean)
    tasks = max(spark.sparkContext.defaultParallelism, clean.count() // BARS_PER_TASK + 1)
    return build_features(clean.repartition(tasks, "symbol"), split_rows=None, keep=run.further)


def ticks_to_features(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The feature table built from the landed tick topic, read back from its folder."""
    return read_table(spark, ticks_to_feature_folders(spark, tables_dir, out).features)


def ticks_to_trading_summary(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per-pair trading results from the landed tick topic; decisions are written as a CSV run folder."""
    run = ticks_to_feature_folders(spark, tables_dir, out)
    decisions = evaluate_trading(gathered_features(spark, run), gathered=True)
    path = write_decisions(decisions, f"{run.features}_decisions", 0.60, 1.0)
    written = read_decisions(spark, path, decisions.schema)
    return trading_summary(written)


def ticks_to_online_evaluation(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per-pair accuracies of the monitoring trainer from the landed tick topic; writes all progress rows."""
    run = ticks_to_feature_folders(spark, tables_dir, out)
    curve = cut_lineage(online_curve(gathered_features(spark, run), gathered=True))
    write_report("monitoring progress", progress_report(curve, every=1000), f"{run.features}_progress")
    return monitoring_summary(curve)


def ticks_to_enriched_evaluation(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per-pair accuracies of the monitoring trainer on features enriched by tick counts and price ranges.

    The enriched table brings its own label, and the trainer finds the features by their type.
    """
    spread = price_spread(decoded_ticks(spark, tables_dir, keep=()), slot_col="_slot")
    run = ticks_to_feature_folders(spark, tables_dir, out, extra=spread)
    enriched = gathered_features(spark, run).drop("ma1_fwd3").withColumnRenamed("label_up3", "label")
    curve = cut_lineage(enriched_curve(enriched, gathered=True))
    write_report("monitoring progress", progress_report(curve, every=1000), f"{run.features}_progress")
    return monitoring_summary(curve)


def ticks_to_executable_backtest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per-pair profit of the trading signals at tick prices that could be had, beside the profit on bar means.

    Labels are learned only once known. Prices and scored signals are read more than once and so checkpointed.
    """
    run = ticks_to_feature_folders(spark, tables_dir, out)
    scored = score_trading(gathered_features(spark, run), label_delay=6, with_exit=True, gathered=True)
    trades = cut_lineage(trade_pnl(threshold_signal(scored)).select("symbol", "n", "time", "time_fwd", "signal", "trade_pnl"))
    ticks = decode_ticks(well_formed(topic_records(spark, tables_dir)), keep=tuple(RECORD_KEY))
    return executable_backtest(trades, cut_lineage(slot_prices(ticks)))


def bar_fill_delay_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per pair and UTC hour, how long trading signals wait for a tick to buy at once their bar is complete."""
    run = ticks_to_feature_folders(spark, tables_dir, out)
    scored = score_trading(gathered_features(spark, run), label_delay=6, gathered=True)
    ticks = decode_ticks(well_formed(topic_records(spark, tables_dir)), keep=())
    return fill_delays(threshold_signal(scored), ticks)


def daily_model_trading(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each day's bars forecast and traded with one model for all pairs, trained on what was known when the day began.

    Under ``out`` (by default a fresh folder) lie the trained ``models``, one row per day, the ``forecasts`` and each
    day's ``log_loss`` beside that of a constant forecast.
    """
    root = output_root(spark, "daily-model", out)
    run = ticks_to_feature_folders(spark, tables_dir, root)
    examples = cut_lineage(trading_examples(price_shape(gathered_features(spark, run)), 6, feature_cols=SHAPE_FEATURES,
                                            split_rows=None, with_exit=True))
    models = read_table(spark, write_table(daily_models(examples), f"{root}/models"))
    trades = trade_pnl(threshold_signal(forecast_days(examples, models)))
    forecasts = read_table(spark, write_table(
        trades.select("symbol", "time", "label", "ret_fwd", "proba_up", "signal", "trade_pnl"), f"{root}/forecasts"))
    write_report("daily log loss", daily_log_loss(forecasts, models), f"{root}/log_loss")
    return forecasts


# Reference SQL (DuckDB) of the tick-to-feature chain, used by the tests.

TICK_FEATURES_SQL = f"""
WITH {sql_parts.BARS_CTE},
clean AS (
    SELECT DISTINCT time, symbol, ma1 FROM bars WHERE symbol IS NOT NULL AND ma1 IS NOT NULL AND NOT (isnan(ma1) OR CAST(ma1 AS VARCHAR) ILIKE '%nan')
),
{sql_parts.features_cte('clean')}
SELECT * FROM features
"""

TICK_TRADING_SUMMARY_SQL = learning_jobs.trading_summary_sql(
    learning_jobs.trading_decisions_sql(learning_jobs.trading_examples_sql(TICK_FEATURES_SQL)))

TICK_ONLINE_SUMMARY_SQL = learning_jobs.online_summary_sql(
    learning_jobs.accuracy_curve_sql(learning_jobs.monitoring_examples_sql(TICK_FEATURES_SQL)))
