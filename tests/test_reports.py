import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tickwise.operators.audits import late_ticks, offset_gaps, pair_spellings
from tickwise.operators.decisions import audit_logs, best_runs, log_summary, rethreshold


def test_late_ticks_match_a_sequential_scan(spark):
    rng = np.random.default_rng(11)
    n = 400
    arrival = np.sort(rng.integers(0, 20000, n))
    lag = rng.choice([0, 0, 0, 5, 200, 900, -3600], n)
    ts = arrival - lag
    sym = rng.choice(["A", "B", None], n)
    pdf = pd.DataFrame({"symbol": sym, "kafka_partition": rng.integers(0, 3, n).astype("int32"),
                        "kafka_offset": np.arange(n), "kafka_ts": pd.to_datetime(arrival * 1000, unit="ms"),
                        "ts": pd.to_datetime(ts, unit="s")})
    df = spark.createDataFrame(pdf)
    got = {r.symbol: (r.ticks, r.late_ticks, r.max_lag_seconds) for r in late_ticks(df).collect()}
    order = pdf.sort_values(["kafka_ts", "kafka_partition", "kafka_offset"]).reset_index(drop=True)
    high = order.ts.cummax().shift(1)
    lagged = (high - order.ts).dt.total_seconds()
    order["late"] = lagged > 120
    order["lag"] = lagged
    want = {}
    for s, g in order.groupby(order.symbol.fillna("<null>")):
        key = None if s == "<null>" else s
        want[key] = (len(g), int(g.late.sum()), int(max(0, g.lag.max())))
    assert got == want


def test_offset_gaps_and_spellings(spark):
    rows = [("t", 0, o) for o in [1, 2, 2, 5]] + [("t", 1, 7)]
    gaps = {r.kafka_partition: (r.min_offset, r.max_offset, r.records, r.missing, r.repeated_rows)
            for r in offset_gaps(spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long"))
            .collect()}
    assert gaps == {0: (1, 5, 3, 2, 1), 1: (7, 7, 1, 0, 0)}
    spell = spark.createDataFrame([("XRVNUSDZ",), (" XRVNUSDZ ",), ("xrvnusdz",), ("AAA ",), ("AAA",),
                                   ("BBB",), (None,)], "symbol string")
    got = {r.pair: (r.spellings, r.records) for r in pair_spellings(spell).collect()}
    assert got == {"XRVNUSDZ": ([" XRVNUSDZ ", "XRVNUSDZ", "xrvnusdz"], 3), "AAA": (["AAA", "AAA "], 2)}


def logs(spark):
    rows = [("run_20260304_030000_th60_bps1", "2026-03-02T00:00:10", 0.61, 1, 1, 0.002, 0.0019),
            ("run_20260304_030000_th60_bps1", "2026-03-02T00:00:20", 0.59, 0, 0, -0.001, 0.0),
            ("run_20260304_030000_th60_bps1", "2026-03-02T00:00:20", 0.59, 0, 0, -0.001, 0.0),
            ("run_20260304_030000_th56_bps2", "2026-03-02T00:00:10", 0.57, 1, 0, 0.0, -0.00025),
            ("run_x", None, 0.9, 1, 1, 0.01, 0.0099)]
    return spark.createDataFrame(rows, "run_name string, time string, proba_up double, signal int, y_true int, "
                                       "ret_fwd double, trade_pnl double")


def test_log_summary_audit_and_best(spark):
    s = {r.run_name: r for r in log_summary(logs(spark)).collect()}
    a = s["run_20260304_030000_th60_bps1"]
    assert (a.threshold_pct, a.fee_bps, a.n, a.trades) == (60, 1, 2, 1)
    assert s["run_x"].threshold_pct is None and s["run_x"].first_time is None
    audit = {(r.run_name, r.time): (r.signal_ok, r.pnl_ok, r.label_ok) for r in audit_logs(logs(spark)).collect()}
    assert audit == {("run_20260304_030000_th56_bps2", "2026-03-02T00:00:10"): (True, False, True),
                     ("run_x", None): (None, None, True)}
    best = [r.run_name for r in best_runs(logs(spark)).collect()]
    assert best[0] == "run_x" and len(best) == 3


def test_rethreshold_matches_direct_replay(spark):
    rng = np.random.default_rng(5)
    n = 300
    pdf = pd.DataFrame({"run_name": rng.choice(["r1", "r2"], n), "time": "t",
                        "proba_up": rng.choice([0.4, 0.5, 0.55, 0.6, 0.65, 0.7, 0.8], n),
                        "signal": 0, "y_true": rng.integers(0, 2, n).astype("int32"),
                        "ret_fwd": rng.normal(0, 0.01, n), "trade_pnl": 0.0})
    pdf["signal"] = pdf["signal"].astype("int32")
    grid = spark.createDataFrame([(1, 3, 0.5, 0.0), (2, 3, 0.6, 1.0), (3, 6, 0.6, 1.0), (4, 6, 0.65, 2.5)],
                                 "setting_id long, label_horizon int, threshold double, fee_bps double")
    got = {(r.run_name, r.threshold, r.fee_bps): (r.n, r.trades, r.accuracy, r.pnl)
           for r in rethreshold(spark.createDataFrame(pdf), grid).collect()}
    assert len(got) == 2 * 3
    for (run, th, fee), (cnt, trades, acc, pnl) in got.items():
        g = pdf[pdf.run_name == run]
        sig = (g.proba_up >= th).astype(int)
        assert cnt == len(g) and trades == sig.sum()
        assert acc == pytest.approx((sig == g.y_true).mean())
        assert pnl == pytest.approx(((g.ret_fwd - fee / 10000) * sig).sum(), abs=1e-12)


def test_reports_are_written_in_full(spark, scratch):
    from pyspark.sql import functions as F

    from tickwise.operators.evaluation import progress_report
    from tickwise.plans.report import write_report

    # 30 pairs of 4000 examples each: 120 progress rows.
    curve = spark.range(1, 4001).select(
        F.col("id").alias("n"), F.explode(F.sequence(F.lit(1), F.lit(30))).alias("symbol"),
        F.lit(0.5).alias("acc_global"), F.lit(0.5).alias("acc_rolling"))
    written = spark.read.parquet(write_report("progress", progress_report(curve), f"{scratch}/progress"))
    assert written.count() == 120 and written.select("symbol").distinct().count() == 30
