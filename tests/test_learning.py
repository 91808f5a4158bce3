import math

import numpy as np
import pandas as pd
import pytest

from tickwise.operators.learning import model_state, online_logistic, online_standardize


def _scale(X, i, x):
    if i == 0:
        return np.zeros_like(x)
    m = X[:i].mean(axis=0)
    sd = X[:i].std(axis=0)
    ok = sd > 1e-9 * np.abs(m)
    return np.where(ok, (x - m) / np.where(ok, sd, 1.0), 0.0)


def brute_force(X, y, lr=0.01, delay=0):
    """Straightforward quadratic-time restatement of the learner, for comparison."""
    n, f = X.shape
    w, b = np.zeros(f), 0.0
    learned = 0
    probs = []

    def learn(k):
        nonlocal w, b
        zp = _scale(X, k + 1, X[k])
        g = 1 / (1 + math.exp(-(w @ zp + b))) - y[k]
        w = w - lr * g * zp
        b = b - lr * g

    for i in range(n):
        while learned < i - delay:
            learn(learned)
            learned += 1
        z = _scale(X, i, X[i])
        probs.append(1 / (1 + math.exp(-(w @ z + b))))
    while learned < n:
        learn(learned)
        learned += 1
    return np.array(probs), w, b


def examples(spark, keyed):
    rows = []
    for key, (X, y) in keyed.items():
        for i in range(len(y)):
            rows.append((key, i + 1, int(y[i]), *map(float, X[i])))
    cols = ["symbol", "n", "label"] + [f"x{j}" for j in range(X.shape[1])]
    return spark.createDataFrame(pd.DataFrame(rows, columns=cols))


def test_fixed_single_feature_sequence(spark):
    X = np.array([[1.0], [3.0], [2.0], [6.0], [4.0]])
    y = np.array([1, 1, 0, 1, 0])
    ex = examples(spark, {"A": (X, y)})
    got = [r.proba_up for r in online_logistic(ex, ["x0"], keep=()).orderBy("n").collect()]
    assert got == pytest.approx([0.5, 0.501249997, 0.502496854, 0.507348519, 0.504213401], abs=1e-9)
    st = model_state(ex, ["x0"]).collect()[0]
    assert (st.examples, st.mean, st.variance) == (5, pytest.approx(3.2), pytest.approx(2.96))
    assert st.weight == pytest.approx(0.010609883, abs=1e-9)
    assert st.intercept == pytest.approx(0.004890249, abs=1e-9)


@pytest.mark.parametrize("delay", [0, 6])
def test_matches_brute_force_across_keys_and_batches(spark, delay):
    rng = np.random.default_rng(7)
    keyed = {}
    for key, n in [("A", 120), ("B", 45), ("C", 1), ("D", 30)]:
        X = np.column_stack([100 + rng.normal(0, 1, n).cumsum(), rng.normal(0, 1, n), np.full(n, 3.0)])
        y = (rng.random(n) > 0.5).astype(int)
        keyed[key] = (X, y)
    ex = examples(spark, keyed)
    feats = ["x0", "x1", "x2"]
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = online_logistic(ex.repartition(3), feats, label_delay=delay, keep=()).toPandas()
        state = model_state(ex, feats, label_delay=delay).toPandas()
        z = online_standardize(ex, feats).toPandas()
        pieces = online_standardize(ex, feats, chunk_rows=7).toPandas()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    for key, (X, y) in keyed.items():
        probs, w, b = brute_force(X, y, delay=delay)
        mine = got[got.symbol == key].sort_values("n").proba_up.to_numpy()
        np.testing.assert_allclose(mine, probs, rtol=1e-9, atol=1e-12)
        st = state[state.symbol == key].set_index("feature").loc[feats]
        np.testing.assert_allclose(st.weight.to_numpy(), w, rtol=1e-9, atol=1e-12)
        assert st.intercept.iloc[0] == pytest.approx(b, abs=1e-12)
        np.testing.assert_allclose(st["mean"].to_numpy(), X.mean(axis=0), rtol=1e-12)
        np.testing.assert_allclose(st.variance.to_numpy(), X.var(axis=0), rtol=1e-9, atol=1e-12)
        zs = z[z.symbol == key].sort_values("n")[[f"z_{c}" for c in feats]].to_numpy()
        want = np.array([_scale(X, i, X[i]) for i in range(len(y))])
        np.testing.assert_allclose(zs, want, rtol=1e-9, atol=1e-9)
        zs = pieces[pieces.symbol == key].sort_values("n")[[f"z_{c}" for c in feats]].to_numpy()
        np.testing.assert_allclose(zs, want, rtol=1e-9, atol=1e-9)


def test_first_probability_is_one_half_and_keys_are_independent(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(0, 1, (40, 2))
    y = (rng.random(40) > 0.5).astype(int)
    alone = online_logistic(examples(spark, {"A": (X, y)}), ["x0", "x1"], keep=()).toPandas()
    both = online_logistic(examples(spark, {"A": (X, y), "B": (X * 3, 1 - y)}), ["x0", "x1"], keep=()).toPandas()
    a = both[both.symbol == "A"].sort_values("n").proba_up.to_numpy()
    np.testing.assert_array_equal(a, alone.sort_values("n").proba_up.to_numpy())
    assert a[0] == 0.5


def test_trainer_finds_numeric_columns_and_keeps_a_label(spark):
    import pytest
    from pyspark.sql import functions as F
    from tickwise.operators.evaluation import monitoring_summary
    from tickwise.operators.trainers import enriched_curve

    rows = spark.range(400).select(
        F.lit("A").alias("symbol"), F.timestamp_seconds(F.col("id") * 10).alias("time"),
        (F.lit(100.0) + F.pmod(F.xxhash64("id"), F.lit(7))).alias("ma1"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2)).alias("y"))
    # The extra column tells the given label, which the price alone does not.
    told = rows.withColumn("hint", (F.col("y") * 3).cast("decimal(9,2)"))

    def result(df):
        return monitoring_summary(enriched_curve(df)).first()

    assert result(told).n == 397 and result(told).acc_global > 0.9 > 0.7 > result(rows).acc_global
    assert result(told) == result(told.withColumn("note", F.lit("text")))
    assert result(rows.drop("y")).n == 397
    with pytest.raises(ValueError):
        enriched_curve(rows.drop("y", "ma1"))
