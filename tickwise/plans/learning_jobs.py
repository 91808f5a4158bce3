"""Trainer jobs over the feature table of the landed bars."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.alarms import accuracy_drops
from tickwise.operators.backtests import walk_forward
from tickwise.operators.evaluation import (
    cumulative_pnl,
    monitoring_summary,
    predict_class,
    progress_report,
    threshold_replay,
    trading_summary,
)
from tickwise.operators.examples import monitoring_examples as monitoring_rows
from tickwise.operators.examples import trading_examples as trading_rows
from tickwise.operators.learning import explain_signals, model_state, online_logistic, online_standardize
from tickwise.operators.trainers import (
    evaluate_trading as trading_decisions,
    online_curve,
    online_progress,
    score_trading,
    read_decisions,
    write_decisions,
)
from tickwise.plans import bar_jobs, sql_parts
from tickwise.plans.bar_jobs import feature_table
from tickwise.plans.common import trade_settings
from tickwise.plans.report import write_report
from tickwise.schemas import MONITORING_FEATURES, TRADING_FEATURES
from tickwise.session import cut_lineage, output_root


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table of the landed bars, checkpointed once: the trainers read it more than once
    (once to count rows per day, once for the examples themselves)."""
    return cut_lineage(feature_table(spark, tables_dir))


def trading_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading trainer examples (6-row-ahead return and label, 13 features)."""
    return trading_rows(_features(spark, tables_dir), 6)


def monitoring_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitoring trainer examples (3-row-ahead label, 15 features)."""
    return monitoring_rows(_features(spark, tables_dir), 3)


def online_logistic_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair, the online learner's probability for each trading example, scored before learning."""
    ex = trading_rows(_features(spark, tables_dir), 6)
    return online_logistic(ex, TRADING_FEATURES).select("symbol", "n", "time", "proba_up")


def online_standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair, each trading feature standardised by the moments of earlier examples."""
    return online_standardize(cut_lineage(trading_rows(_features(spark, tables_dir), 6)), TRADING_FEATURES)


def online_model_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final learner state per pair and feature."""
    ex = trading_rows(_features(spark, tables_dir), 6)
    return model_state(ex, TRADING_FEATURES)


def signal_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every buy signal of the trading trainer, how much each feature pushed the probability of a rise up or down."""
    return explain_signals(trading_rows(_features(spark, tables_dir), 6), TRADING_FEATURES)


def accuracy_drop_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples at which a pair's monitoring trainer is shown to have become worse, with the accuracy before and after."""
    examples = monitoring_rows(_features(spark, tables_dir))
    scored = online_logistic(examples, MONITORING_FEATURES, keep=("time", "label"))
    return accuracy_drops(predict_class(scored))


def evaluate_trading(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per-pair trading decisions as a headed CSV run folder, with the per-pair summary beside it."""
    root = output_root(spark, "trading", out)
    decisions = trading_decisions(_features(spark, tables_dir))
    path = write_decisions(decisions, f"{root}/decisions", 0.60, 1.0)
    written = read_decisions(spark, path, decisions.schema)
    write_report("trading summary", trading_summary(written), f"{root}/summary")
    return written


def trading_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair: examples, signal accuracy, trades and profit of the trading evaluation."""
    return trading_summary(trading_decisions(_features(spark, tables_dir)))


def trading_pnl_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair, running profit and trade count example by example."""
    return cumulative_pnl(cut_lineage(trading_decisions(_features(spark, tables_dir))))


def evaluate_online(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Monitoring trainer: final global and 500-example rolling accuracy per pair; all progress rows
    (every 1000th example) go to ``out``/progress.

    The accuracy curve feeds two outputs, so it is checkpointed once instead of learned twice.
    """
    curve = cut_lineage(online_curve(_features(spark, tables_dir)))
    write_report("monitoring progress", progress_report(curve, every=1000),
                 f"{output_root(spark, 'monitoring', out)}/progress")
    return monitoring_summary(curve)


def online_accuracy_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair, the monitoring trainer's running and rolling accuracy after every example."""
    return online_curve(_features(spark, tables_dir))


def online_progress_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both accuracies at every 1000th example of each pair."""
    return online_progress(_features(spark, tables_dir), every=1000)


def fair_delay_trading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading summary when each label is learned only six rows later, once it would be known."""
    return trading_summary(trading_decisions(_features(spark, tables_dir), label_delay=6))


def lookahead_leakage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair, how much the stored look-ahead columns inflate accuracy when used as features.

    Both evaluations read one checkpointed feature table.
    """
    features = _features(spark, tables_dir)
    clean = trading_summary(trading_decisions(features)).select("symbol", "n", F.col("accuracy").alias("accuracy_clean"))
    leaky = trading_summary(trading_decisions(features, include_lookahead=True)).select(
        "symbol", F.col("accuracy").alias("accuracy_leaky"))
    return clean.join(leaky, "symbol").select(
        "symbol", "n", "accuracy_clean", "accuracy_leaky",
        (F.col("accuracy_leaky") - F.col("accuracy_clean")).alias("gain"))


def threshold_fee_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading results per setting and pair, one learning pass per distinct horizon.

    The settings grid is a fixed small table; its distinct horizons decide how many learning passes
    run. Each pass's scores are replayed under that horizon's thresholds and fees without retraining.
    """
    settings = trade_settings(spark, tables_dir)
    features = _features(spark, tables_dir)
    horizons = sorted(r[0] for r in settings.select("label_horizon").distinct().collect())
    results = None
    for h in horizons:
        grid = settings.where(F.col("label_horizon") == h).select("setting_id", "threshold", "fee_bps")
        levels = grid.select("threshold", "fee_bps").distinct()
        replay = threshold_replay(score_trading(features, horizon=int(h)), levels)
        swept = replay.join(grid, ["threshold", "fee_bps"]).select(
            "setting_id", "symbol", "n", "accuracy", "trades", "pnl")
        results = swept if results is None else results.unionByName(swept)
    return results


def walk_forward_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's hours traded with the setting that had earned most before the hour, per fee.

    One learning pass per distinct horizon of the small settings grid; labels are learned only once known.
    """
    settings = trade_settings(spark, tables_dir)
    features = _features(spark, tables_dir)
    grid = settings.select("label_horizon", "threshold").distinct().collect()
    scored = [score_trading(features, int(h), label_delay=int(h), with_exit=True).withColumn("label_horizon", F.lit(h))
              for h in sorted({r.label_horizon for r in grid})]
    return walk_forward(cut_lineage(reduce(DataFrame.unionByName, scored)), settings, sorted({r.threshold for r in grid}))


# Reference SQL (DuckDB) of the example builders, used by the tests.

_FEATURE_LIST = ", ".join(TRADING_FEATURES[:-1])

def trading_examples_sql(features_sql: str, horizon: int = 6, lookahead: bool = False) -> str:
    """Reference SQL of the trading examples over a feature-table query."""
    extra = ", ma1_fwd3::DOUBLE AS ma1_fwd3, label_up3::DOUBLE AS label_up3" if lookahead else ""
    return f"""
WITH features AS ({features_sql}),
ahead AS (
    SELECT *, lead(ma1, {horizon}) OVER (PARTITION BY symbol ORDER BY time, ma1) AS ma1_fwd FROM features
),
kept AS (
    SELECT *, ma1_fwd / ma1 - 1 AS ret_fwd FROM ahead WHERE ma1_fwd IS NOT NULL AND ma1 <> 0
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY time, ma1) AS n, time,
       CASE WHEN ret_fwd > 0 THEN 1 ELSE 0 END AS label, ret_fwd, {_FEATURE_LIST}, ma_cross::DOUBLE AS ma_cross{extra}
FROM kept
"""


def monitoring_examples_sql(features_sql: str, horizon: int = 3) -> str:
    """Reference SQL of the monitoring examples over a feature-table query."""
    return f"""
WITH features AS ({features_sql}),
labelled AS (
    SELECT *,
           CASE WHEN lead(ma1, {horizon}) OVER w > ma1 THEN 1 ELSE 0 END AS label,
           ma1 - lag(ma1, 1) OVER w AS delta1,
           ma1 - lag(ma1, 3) OVER w AS delta3
    FROM features WINDOW w AS (PARTITION BY symbol ORDER BY time, ma1)
),
kept AS (SELECT * FROM labelled WHERE delta1 IS NOT NULL AND delta3 IS NOT NULL)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY time, ma1) AS n, time, label::INTEGER AS label,
       {_FEATURE_LIST}, ma_cross::DOUBLE AS ma_cross, delta1, delta3
FROM kept
"""


TRADING_EXAMPLES_SQL = trading_examples_sql(bar_jobs.FEATURES_SQL)
MONITORING_EXAMPLES_SQL = monitoring_examples_sql(bar_jobs.FEATURES_SQL)


def _z(count: str, mean: str, m2: str, x: str) -> str:
    """SQL list: each feature standardised by running moments, 0 without a usable deviation."""
    return (f"list_transform(list_zip({x}, {mean}, {m2}), lambda s: CASE WHEN {count} > 0 "
            f"AND sqrt(s[3] / {count}) > 1e-9 * abs(s[2]) THEN (s[1] - s[2]) / sqrt(s[3] / {count}) "
            f"ELSE 0.0::DOUBLE END)")


def online_learner_sql(examples_sql: str, features: list[str], keep: tuple[str, ...] = (),
                       with_state: bool = False) -> str:
    """Reference SQL of the online learner (learning rate 0.01, no label delay) as a recursive query.

    Per symbol, step n carries the running count, mean and squared-deviation sum of each feature,
    the weights and the intercept; it scores example n with the state of step n - 1, then learns it.
    """
    carried = "".join(f", {c}" for c in keep)
    carried_e = "".join(f", e.{c}" for c in keep)
    zero = "list_transform(x, lambda v: 0.0::DOUBLE)"
    return f"""
WITH RECURSIVE ex AS (
    SELECT symbol, n, time, label::DOUBLE AS y, [{", ".join(features)}] AS x{carried} FROM ({examples_sql})
),
learner(symbol, n, time{carried}, proba_up, cnt, mean, m2, w, b) AS (
    SELECT symbol, n, time{carried}, 0.5::DOUBLE, 1, x, {zero}, {zero}, (-0.01 * (0.5 - y))::DOUBLE
    FROM ex WHERE n = 1
    UNION ALL
    SELECT e.symbol, e.n, e.time{carried_e},
           1 / (1 + exp(-(list_inner_product(l.w, {_z("l.cnt", "l.mean", "l.m2", "e.x")}) + l.b))),
           l.cnt + 1, u.mean1, u.m21,
           list_transform(list_zip(l.w, u.zp), lambda s: s[1] - 0.01 * u.g * s[2]),
           l.b - 0.01 * u.g
    FROM learner l JOIN ex e ON e.symbol = l.symbol AND e.n = l.n + 1,
    LATERAL (
        SELECT mean1, m21, zp, 1 / (1 + exp(-(list_inner_product(l.w, zp) + l.b))) - e.y AS g
        FROM (
            SELECT mean1, m21, {_z("(l.cnt + 1)", "mean1", "m21", "e.x")} AS zp
            FROM (
                SELECT mean1, list_transform(list_zip(e.x, l.mean, mean1, l.m2),
                                             lambda s: s[4] + (s[1] - s[2]) * (s[1] - s[3])) AS m21
                FROM (SELECT list_transform(list_zip(e.x, l.mean),
                                            lambda s: s[2] + (s[1] - s[2]) / (l.cnt + 1)) AS mean1)
            )
        )
    ) AS u
)
SELECT * {"" if with_state else "EXCLUDE (cnt, mean, m2, w, b)"} FROM learner
"""


def trading_decisions_sql(examples_sql: str, threshold: float = 0.60, fee_bps: float = 1.0,
                          features: list[str] | None = None) -> str:
    """Reference SQL of per-example trading decisions over a trading-examples query."""
    scored = online_learner_sql(examples_sql, features or TRADING_FEATURES, keep=("ret_fwd", "label"))
    return f"""
WITH scored AS ({scored}),
signals AS (SELECT *, CASE WHEN proba_up >= {threshold} THEN 1 ELSE 0 END AS signal FROM scored)
SELECT symbol, n, strftime(make_timestamp(epoch_us(time)), '%Y-%m-%dT%H:%M:%S') AS time, proba_up,
       signal::INTEGER AS signal, label::INTEGER AS y_true, ret_fwd,
       CASE WHEN signal = 1 THEN ret_fwd - {fee_bps} / 10000 ELSE 0.0 END AS trade_pnl
FROM signals
"""


def trading_summary_sql(decisions_sql: str) -> str:
    return f"""
SELECT symbol, count(*) AS n, avg(CASE WHEN signal = y_true THEN 1.0 ELSE 0.0 END) AS accuracy,
       count(*) FILTER (WHERE signal = 1) AS trades, sum(trade_pnl) AS pnl
FROM ({decisions_sql}) GROUP BY symbol
"""


def accuracy_curve_sql(examples_sql: str, window: int = 500) -> str:
    """Reference SQL of the monitoring trainer's accuracy after every example."""
    scored = online_learner_sql(examples_sql, MONITORING_FEATURES, keep=("label",))
    return f"""
WITH scored AS ({scored}),
hits AS (
    SELECT symbol, n, CASE WHEN proba_up > 0.5 THEN 1 ELSE 0 END AS prediction, label::INTEGER AS label
    FROM scored
)
SELECT symbol, n, prediction::INTEGER AS prediction, label,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY symbol ORDER BY n
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS acc_global,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY symbol ORDER BY n
           ROWS BETWEEN {window - 1} PRECEDING AND CURRENT ROW) AS acc_rolling
FROM hits
"""


def online_summary_sql(curve_sql: str) -> str:
    return f"""
SELECT symbol, max(n) AS n, arg_max(acc_global, n) AS acc_global, arg_max(acc_rolling, n) AS acc_rolling
FROM ({curve_sql}) GROUP BY symbol
"""


def online_progress_sql(curve_sql: str, every: int = 1000) -> str:
    return f"SELECT symbol, n, acc_global, acc_rolling FROM ({curve_sql}) WHERE n % {every} = 0"


ONLINE_SCORES_SQL = f"""SELECT symbol, n, time, proba_up FROM ({online_learner_sql(TRADING_EXAMPLES_SQL,
                                                                                   TRADING_FEATURES)})"""
TRADING_DECISIONS_SQL = trading_decisions_sql(TRADING_EXAMPLES_SQL)
TRADING_SUMMARY_SQL = trading_summary_sql(TRADING_DECISIONS_SQL)
TRADING_PNL_CURVE_SQL = f"""
SELECT symbol, n, trade_pnl,
       sum(trade_pnl) OVER w AS cum_pnl, count(*) FILTER (WHERE signal = 1) OVER w AS trades_so_far
FROM ({TRADING_DECISIONS_SQL})
WINDOW w AS (PARTITION BY symbol ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
ACCURACY_CURVE_SQL = accuracy_curve_sql(MONITORING_EXAMPLES_SQL)
ONLINE_SUMMARY_SQL = online_summary_sql(ACCURACY_CURVE_SQL)
ONLINE_PROGRESS_SQL = online_progress_sql(ACCURACY_CURVE_SQL)

_LEAKY_FEATURES = TRADING_FEATURES + ["ma1_fwd3", "label_up3"]
LOOKAHEAD_LEAKAGE_SQL = f"""
WITH clean AS ({trading_summary_sql(TRADING_DECISIONS_SQL)}),
leaky AS ({trading_summary_sql(trading_decisions_sql(trading_examples_sql(bar_jobs.FEATURES_SQL, lookahead=True),
                                                     features=_LEAKY_FEATURES))})
SELECT clean.symbol, clean.n, clean.accuracy AS accuracy_clean, leaky.accuracy AS accuracy_leaky,
       leaky.accuracy - clean.accuracy AS gain
FROM clean JOIN leaky USING (symbol)
"""


def _horizon_scores(h: int) -> str:
    scored = online_learner_sql(trading_examples_sql(bar_jobs.FEATURES_SQL, h), TRADING_FEATURES,
                                keep=("ret_fwd", "label"))
    return f"SELECT {h} AS label_horizon, symbol, proba_up, label, ret_fwd FROM ({scored})"


# The settings grid of these tables holds horizons 3 and 6.
THRESHOLD_FEE_SWEEP_SQL = f"""
WITH scored AS ({_horizon_scores(3)} UNION ALL {_horizon_scores(6)}),
swept AS (
    SELECT t.setting_id, s.symbol, s.label, s.ret_fwd, t.fee_bps,
           CASE WHEN s.proba_up >= t.threshold THEN 1 ELSE 0 END AS signal
    FROM scored s JOIN trade_settings t ON t.label_horizon = s.label_horizon
)
SELECT setting_id, symbol, count(*) AS n, avg(CASE WHEN signal = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       count(*) FILTER (WHERE signal = 1) AS trades,
       sum(CASE WHEN signal = 1 THEN ret_fwd - fee_bps / 10000 ELSE 0.0 END) AS pnl
FROM swept GROUP BY setting_id, symbol
"""


_Z_FEATURES = ",\n       ".join(
    f"CASE WHEN n > 1 AND stddev_pop({c}) OVER w > 1e-9 * abs(avg({c}) OVER w) "
    f"THEN ({c} - avg({c}) OVER w) / stddev_pop({c}) OVER w ELSE 0.0 END AS z_{c}" for c in TRADING_FEATURES)

STANDARDIZED_FEATURES_SQL = f"""
SELECT symbol, n,
       {_Z_FEATURES}
FROM ({TRADING_EXAMPLES_SQL})
WINDOW w AS (PARTITION BY symbol ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

_FEATURE_NAMES = ", ".join(f"'{c}'" for c in TRADING_FEATURES)

MODEL_STATE_SQL = f"""
WITH steps AS ({online_learner_sql(TRADING_EXAMPLES_SQL, TRADING_FEATURES, with_state=True)}),
last AS (SELECT symbol, arg_max(w, n) AS w, arg_max(b, n) AS b FROM steps GROUP BY symbol),
weights AS (SELECT symbol, unnest([{_FEATURE_NAMES}]) AS feature, unnest(w) AS weight, b AS intercept FROM last),
long AS (
    UNPIVOT (SELECT symbol, {", ".join(TRADING_FEATURES)} FROM ({TRADING_EXAMPLES_SQL}))
    ON {", ".join(TRADING_FEATURES)} INTO NAME feature VALUE value
),
stats AS (
    SELECT symbol, feature, count(*) AS examples, avg(value) AS mean, var_pop(value) AS variance
    FROM long GROUP BY symbol, feature
)
SELECT symbol, feature, examples, mean, variance, weight, intercept FROM stats JOIN weights USING (symbol, feature)
"""


def delayed_learner_sql(examples_sql: str, features: list[str], delay: int) -> str:
    """Reference SQL of the online learner when each label is learned ``delay`` rows late.

    Standardised features come from running windows (moments of earlier examples for scoring, of the
    examples up to and including one for learning); the recursion carries only weights and intercept,
    learning example n - 1 - delay just before scoring example n.
    """
    def z(frame: str, first_zero: bool) -> str:
        items = []
        for c in features:
            m, sd = f"avg({c}) OVER {frame}", f"stddev_pop({c}) OVER {frame}"
            cond = f"{'n > 1 AND ' if first_zero else ''}{sd} > 1e-9 * abs({m})"
            items.append(f"CASE WHEN {cond} THEN ({c} - {m}) / {sd} ELSE 0.0::DOUBLE END")
        return "[" + ", ".join(items) + "]"

    zero = f"[{', '.join(['0.0::DOUBLE'] * len(features))}]"
    return f"""
WITH RECURSIVE ex AS (
    SELECT symbol, n, time, label, ret_fwd, label::DOUBLE AS y,
           {z("before", True)} AS z, {z("upto", False)} AS zp
    FROM ({examples_sql})
    WINDOW before AS (PARTITION BY symbol ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           upto AS (PARTITION BY symbol ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
learner(symbol, n, time, label, ret_fwd, proba_up, w, b) AS (
    SELECT symbol, n, time, label, ret_fwd, 0.5::DOUBLE, {zero}, 0.0::DOUBLE FROM ex WHERE n = 1
    UNION ALL
    SELECT e.symbol, e.n, e.time, e.label, e.ret_fwd,
           1 / (1 + exp(-(list_inner_product(u.w, e.z) + u.b))), u.w, u.b
    FROM learner l JOIN ex e ON e.symbol = l.symbol AND e.n = l.n + 1
    LEFT JOIN ex k ON k.symbol = l.symbol AND k.n = l.n - {delay},
    LATERAL (
        SELECT CASE WHEN k.n IS NULL THEN l.w
                    ELSE list_transform(list_zip(l.w, k.zp), lambda s: s[1] - 0.01 * g * s[2]) END AS w,
               CASE WHEN k.n IS NULL THEN l.b ELSE l.b - 0.01 * g END AS b
        FROM (SELECT 1 / (1 + exp(-(list_inner_product(l.w, k.zp) + l.b))) - k.y AS g)
    ) AS u
)
SELECT symbol, n, time, label, ret_fwd, proba_up FROM learner
"""


FAIR_DELAY_SQL = trading_summary_sql(f"""
SELECT symbol, n, CASE WHEN proba_up >= 0.60 THEN 1 ELSE 0 END AS signal, label AS y_true,
       CASE WHEN proba_up >= 0.60 THEN ret_fwd - 1.0 / 10000 ELSE 0.0 END AS trade_pnl
FROM ({delayed_learner_sql(TRADING_EXAMPLES_SQL, TRADING_FEATURES, 6)})
""")
