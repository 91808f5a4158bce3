"""Alarms, explanations and fill delays on small made-up series."""

import datetime as dt
import math

import numpy as np
import pytest

from tickwise.operators.alarms import AdaptiveWindow, accuracy_drops
from tickwise.operators.backtests import fill_delays
from tickwise.operators.learning import explain_signals, online_logistic

T0 = dt.datetime(2024, 1, 1)


def all_changes(hits, delta):
    """Every cut of the window tried for every example."""
    window, found = [], []
    for at, hit in enumerate(hits):
        window.append(hit)
        n, sums = len(window), np.cumsum(window)
        if n < 2:
            continue
        older = np.arange(1, n)
        newer = n - older
        margins = np.abs(sums[:-1] / older - (sums[-1] - sums[:-1]) / newer) - np.sqrt(
            (1 / older + 1 / newer) / 2 * math.log(4 * n / delta))
        if margins.max() >= 0:
            cut = int(np.flatnonzero(margins >= margins.max() - 1e-12)[-1]) + 1
            found.append((at, cut, np.mean(window[:cut]), n - cut, np.mean(window[cut:])))
            window = window[cut:]
    return found


@pytest.mark.parametrize("delta", [0.002, 0.3])
def test_changes_equal_a_search_over_all_cuts(delta):
    rng = np.random.default_rng(4)
    for _ in range(12):
        hits = np.concatenate([rng.random(rng.integers(5, 600)) < rng.random() for _ in range(4)]).astype(int).tolist()
        window = AdaptiveWindow(delta)
        found = [(i, *changed) for i, changed in enumerate(map(window.add, hits)) if changed]
        assert found == [pytest.approx(c) for c in all_changes(hits, delta)]


def test_a_planted_drop_is_reported_soon_and_a_steady_series_is_not(spark):
    rng = np.random.default_rng(2)
    steady = (rng.random(3000) < 0.7).astype(int)
    falling = np.concatenate((steady[:1500], (rng.random(1500) < 0.4).astype(int)))
    rows = [(s, i + 1, T0 + dt.timedelta(seconds=10 * i), int(h), 1) for s, hits in (("A", steady), ("B", falling), ("C", falling[::-1]))
            for i, h in enumerate(hits)]
    table = spark.createDataFrame(rows, "symbol string, n bigint, time timestamp, prediction int, label int")
    drop, = accuracy_drops(table).collect()
    assert drop.symbol == "B" and 1500 < drop.n < 1700
    assert drop.accuracy_before == pytest.approx(0.7, abs=0.05) and drop.accuracy_after < 0.5
    assert accuracy_drops(table.limit(0)).count() == 0


@pytest.mark.parametrize("delay", [0, 3])
def test_contributions_add_up_to_the_score(spark, delay):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 2))
    rows = [("A", i + 1, int(a + 0.1 * b > 0), float(a), float(b)) for i, (a, b) in enumerate(x)]
    examples = spark.createDataFrame(rows, "symbol string, n bigint, label int, x double, y double")
    scores = {r.n: r.proba_up for r in online_logistic(examples, ["x", "y"], keep=(), label_delay=delay).collect()}
    parts = explain_signals(examples, ["x", "y"], keep=(), label_delay=delay).collect()
    sums = {}
    for r in parts:
        sums.setdefault(r.n, {})[r.feature] = r.contribution
    assert set(sums) == {n for n, p in scores.items() if p >= 0.6} and len(sums) > 20
    for n, found in sums.items():
        assert set(found) == {"x", "y", "intercept"}
        assert 1 / (1 + math.exp(-sum(found.values()))) == pytest.approx(scores[n])


def test_signals_wait_for_the_first_tick_after_their_bar(spark):
    hour = dt.datetime(2024, 1, 1, 1)
    trades = [("A", hour - dt.timedelta(seconds=60), 1), ("A", hour, 1), ("A", hour + dt.timedelta(seconds=10), 0),
              ("A", hour + dt.timedelta(seconds=300), 1), ("B", hour, 1)]
    start = hour.replace(tzinfo=dt.timezone.utc).timestamp()
    ticks = [("A", start - 0.5, 1.0), ("A", start + 0.25, 0.0), ("A", start + 2.5, 3.0), ("A", start + 100, 4.0), ("b", start + 61, 1.0)]
    found = fill_delays(spark.createDataFrame(trades, "symbol string, time timestamp, signal int"),
                        spark.createDataFrame(ticks, "symbol string, epoch_s double, price double"))
    assert sorted(tuple(r) for r in found.collect()) == [("A", hour, 3, 2, 21.25, 40.0), ("B", hour, 1, 0, None, None)]
