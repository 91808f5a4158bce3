import random

import pytest

from tickwise.operators.evaluation import (
    accuracy_curve,
    cumulative_pnl,
    threshold_signal,
    trade_pnl,
    trading_summary,
)


def scored(spark):
    rows = [("A", 1, 0.60, 1, 0.002), ("A", 2, 0.59, 1, 0.001), ("A", 3, 0.75, 0, -0.001), ("A", 4, 0.50, 0, 0.0),
            ("A", 5, 0.90, 1, 0.00005)]
    return spark.createDataFrame(rows, "symbol string, n long, proba_up double, label int, ret_fwd double")


def test_signals_profit_and_running_metrics(spark):
    trades = trade_pnl(threshold_signal(scored(spark), 0.60), 1.0)
    rows = trades.orderBy("n").collect()
    assert [r.signal for r in rows] == [1, 0, 1, 0, 1]
    assert [r.trade_pnl for r in rows] == pytest.approx([0.0019, 0, -0.0011, 0, -0.00005])
    cum = cumulative_pnl(trades).orderBy("n").collect()
    assert [r.cum_pnl for r in cum] == pytest.approx([0.0019, 0.0019, 0.0008, 0.0008, 0.00075])
    assert [r.trades_so_far for r in cum] == [1, 1, 2, 2, 3]
    curve = accuracy_curve(trades, window=3, prediction="signal").orderBy("n").collect()
    assert [r.acc_global for r in curve] == pytest.approx([1, 1 / 2, 1 / 3, 1 / 2, 3 / 5])
    assert [r.acc_rolling for r in curve] == pytest.approx([1, 1 / 2, 1 / 3, 1 / 3, 2 / 3])
    summary = trading_summary(trades.withColumnRenamed("label", "y_true")).collect()[0]
    assert (summary.n, summary.accuracy, summary.trades) == (5, pytest.approx(0.6), 3)
    assert summary.pnl == pytest.approx(0.00075)


def test_named_accuracy_helpers(spark):
    from tickwise.operators.evaluation import rolling_accuracy, running_accuracy

    trades = threshold_signal(scored(spark), 0.60)
    run = [r.acc_global for r in running_accuracy(trades, prediction="signal").orderBy("n").collect()]
    roll = [r.acc_rolling for r in rolling_accuracy(trades, 3, prediction="signal").orderBy("n").collect()]
    assert run == pytest.approx([1, 1 / 2, 1 / 3, 1 / 2, 3 / 5])
    assert roll == pytest.approx([1, 1 / 2, 1 / 3, 1 / 3, 2 / 3])


def test_bucketed_running_sums_equal_plain_running_sums(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tickwise.operators.evaluation import bucketed_running_sums

    rng = random.Random(9)
    rows = [(rng.choice(["r1", "r2", None]), rng.randint(0, 40), rng.choice([0, 1]), rng.uniform(-1, 1))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, t int, signal int, pnl double")
    sums = {"cum": F.col("pnl"), "cnt": F.col("signal")}
    got = bucketed_running_sums(df, "k", "t", F.floor(F.col("t") / 7), sums, ties=True)
    w = Window.partitionBy("k").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("*", F.sum("pnl").over(w).alias("cum"), F.sum("signal").over(w).alias("cnt"))
    g = sorted((r.k or "", r.t, r.signal, round(r.pnl, 12), round(r.cum, 9), r.cnt) for r in got.collect())
    e = sorted((r.k or "", r.t, r.signal, round(r.pnl, 12), round(r.cum, 9), r.cnt) for r in want.collect())
    assert g == e


def test_decision_folder_keeps_pair_texts(spark, scratch):
    from tickwise.operators.trainers import read_decisions, write_decisions

    rows = [(" A ", 1, "2026-03-02T00:00:10", 0.7, 1, 1, 0.002, 0.0019), ("A", 1, "2026-03-02T00:00:10", 0.1, 0, 0,
                                                                         -0.001, 0.0)]
    decisions = spark.createDataFrame(rows, "symbol string, n long, time string, proba_up double, signal int, "
                                            "y_true int, ret_fwd double, trade_pnl double")
    path = write_decisions(decisions, scratch, 0.60, 1.0)
    assert path.rsplit("/", 1)[1].endswith("_th60_bps1")
    back = read_decisions(spark, path, decisions.schema)
    assert sorted(back.collect()) == sorted(decisions.collect())


def test_accuracy_curve_is_the_same_in_any_buckets(spark):
    rng = random.Random(4)
    rows = [(k, i, rng.randint(0, 1), rng.randint(0, 1)) for k, size in (("A", 57), ("B", 3), (None, 12)) for i in range(1, size + 1)]
    df = spark.createDataFrame(rows, "symbol string, n bigint, prediction int, label int")
    want = {}
    for k, i, *_ in rows:
        hits = [p == y for key, j, p, y in rows if key == k and j <= i]
        want[k, i] = (sum(hits) / len(hits), sum(hits[-7:]) / len(hits[-7:]))
    for bucket_rows in (4, 10, 100_000):
        got = accuracy_curve(df, 7, bucket_rows=bucket_rows).collect()
        assert {(r.symbol, r.n): (r.acc_global, r.acc_rolling) for r in got} == want and len(got) == len(rows)
