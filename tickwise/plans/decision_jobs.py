"""Jobs over the decision logs of earlier trading runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators.backtests import single_position
from tickwise.operators.decisions import audit_logs, best_runs as top_runs, cumulative_by_run, log_summary, rethreshold
from tickwise.plans.common import decision_logs, trade_settings


def decision_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged run: settings from the name, examples, accuracy, trades and profit."""
    return log_summary(decision_logs(spark, tables_dir))


def cumulative_pnl_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit curve of each logged run."""
    return cumulative_by_run(decision_logs(spark, tables_dir))


def decision_log_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged rows that break their run's trading rules."""
    return audit_logs(decision_logs(spark, tables_dir))


def best_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most profitable logged runs."""
    return top_runs(decision_logs(spark, tables_dir))


def rethreshold_decision_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's logged probabilities replayed under every threshold and fee of the settings grid."""
    return rethreshold(decision_logs(spark, tables_dir), trade_settings(spark, tables_dir))


def single_position_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged run with one position at a time and profits reinvested: trades, growth and worst drawdown."""
    return single_position(decision_logs(spark, tables_dir))


# Reference SQL (DuckDB) of the decision-log jobs, used by the tests.

_DISTINCT_LOGS_CTE = """
logs AS (SELECT DISTINCT * FROM decision_logs)"""

LOG_SUMMARY_SQL = f"""
WITH {_DISTINCT_LOGS_CTE}
SELECT run_name,
       TRY_CAST(nullif(regexp_extract(run_name, '_th([0-9]+)', 1), '') AS INTEGER) AS threshold_pct,
       TRY_CAST(nullif(regexp_extract(run_name, '_bps([0-9]+)', 1), '') AS INTEGER) AS fee_bps,
       count(*) AS n, avg(CASE WHEN signal = y_true THEN 1.0 ELSE 0.0 END) AS accuracy,
       count(*) FILTER (WHERE signal = 1) AS trades, sum(trade_pnl) AS pnl,
       min(time) AS first_time, max(time) AS last_time
FROM logs GROUP BY run_name
"""

BEST_RUNS_SQL = f"""
WITH summary AS ({LOG_SUMMARY_SQL})
SELECT (row_number() OVER (ORDER BY pnl DESC, run_name))::INTEGER AS rank, run_name, pnl, trades, accuracy
FROM summary ORDER BY pnl DESC, run_name LIMIT 10
"""

CUMULATIVE_BY_RUN_SQL = f"""
WITH {_DISTINCT_LOGS_CTE}
SELECT run_name, time, trade_pnl,
       sum(trade_pnl) OVER w AS cum_pnl,
       count(*) FILTER (WHERE signal = 1) OVER w AS trades_so_far
FROM logs WHERE time IS NOT NULL
WINDOW w AS (PARTITION BY run_name ORDER BY time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

AUDIT_SQL = f"""
WITH {_DISTINCT_LOGS_CTE},
named AS (
    SELECT *,
           TRY_CAST(nullif(regexp_extract(run_name, '_th([0-9]+)', 1), '') AS INTEGER) / 100.0 AS threshold,
           TRY_CAST(nullif(regexp_extract(run_name, '_bps([0-9]+)', 1), '') AS INTEGER) / 10000.0 AS fee
    FROM logs
),
checked AS (
    SELECT run_name, time, proba_up, signal, y_true, ret_fwd, trade_pnl,
           (signal = 1) = (proba_up >= threshold) AS signal_ok,
           CASE WHEN signal = 1 THEN abs(trade_pnl - (ret_fwd - fee)) <= 1e-12 ELSE trade_pnl = 0 END AS pnl_ok,
           (y_true = 1) = (ret_fwd > 0) AS label_ok
    FROM named
)
SELECT * FROM checked WHERE NOT coalesce(signal_ok AND pnl_ok AND label_ok, false)
"""

RETHRESHOLD_SQL = f"""
WITH {_DISTINCT_LOGS_CTE},
grid AS (SELECT DISTINCT threshold::DOUBLE AS threshold, fee_bps::DOUBLE AS fee_bps FROM trade_settings)
SELECT run_name, threshold, fee_bps, count(*) AS n,
       count(*) FILTER (WHERE proba_up >= threshold) AS trades,
       avg(CASE WHEN (CASE WHEN proba_up >= threshold THEN 1 ELSE 0 END) = y_true THEN 1.0 ELSE 0.0 END) AS accuracy,
       sum(CASE WHEN proba_up >= threshold THEN ret_fwd - fee_bps / 10000.0 ELSE 0.0 END) AS pnl
FROM logs, grid GROUP BY run_name, threshold, fee_bps
"""
