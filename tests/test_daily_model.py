"""The daily model compared with a plain fit over small made-up series."""

import math
import os
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from tickwise.operators.daily_model import SHAPE_FEATURES, daily_log_loss, daily_models, forecast_days, price_shape
from tickwise.plans.pipelines import daily_model_trading

START = datetime(2026, 3, 2)
COLUMNS = "symbol string, time timestamp, time_fwd timestamp, label int, ret_fwd double, " + ", ".join(
    f"{c} double" for c in SHAPE_FEATURES)


def made_up_examples(days=4, per_day=400):
    """Rises follow the first feature, in part; some bars end exactly at midnight, some just after it."""
    rng = random.Random(21)
    rows = []
    for i in range(days * per_day):
        day, time = divmod(i, per_day)
        if day == 2:
            continue
        time = START + timedelta(days=day, seconds=216 * time)
        x = [rng.gauss(0, 1) for _ in SHAPE_FEATURES]
        label = int(x[0] + rng.gauss(0, 1) > 0.2)
        rows.append((rng.choice("AB"), time, time + timedelta(seconds=60), label, label - 0.5, *x))
    for seconds in (0, 0.000001, 10):
        end = START + timedelta(days=1, seconds=seconds)
        rows.append(("edge", end - timedelta(seconds=120), end - timedelta(seconds=60), 1, 0.5, *[3.0] * len(SHAPE_FEATURES)))
    return rows


def plain_model(rows, ridge):
    x, y = np.array([r[5:] for r in rows]), np.array([r[3] for r in rows])
    up, down = x[y == 1].mean(0), x[y == 0].mean(0)
    centred = x - np.where(y[:, None] == 1, up, down)
    weights = len(y) * np.linalg.inv(centred.T @ centred + ridge * np.eye(x.shape[1])) @ (up - down)
    return math.log((y.sum() + 1) / ((1 - y).sum() + 1)) - weights @ (up + down) / 2, weights


def test_each_day_learns_from_all_that_was_known_when_it_began(spark):
    rows = made_up_examples()
    examples = spark.createDataFrame(rows, COLUMNS).repartition(5)
    models = daily_models(examples, ridge=50.0)
    got = {r.day: r for r in models.collect()}
    days = sorted({r[1].date() for r in rows})
    assert sorted(got) == days[1:]
    forecasts = {(r.symbol, r.time): r.proba_up for r in forecast_days(examples, models).collect()}
    assert len(forecasts) == sum(r[1].date() in got for r in rows)
    losses = {r.day: r for r in daily_log_loss(forecast_days(examples, models), models).collect()}
    for day in days[1:]:
        midnight = datetime(day.year, day.month, day.day)
        known = [r for r in rows if r[2] + timedelta(seconds=60) <= midnight]
        intercept, weights = plain_model(known, 50.0)
        assert (got[day].known, got[day].rises) == (len(known), sum(r[3] for r in known))
        assert [got[day].intercept, *[got[day][c] for c in SHAPE_FEATURES]] == pytest.approx([intercept, *weights])
        own, share = [r for r in rows if r[1].date() == day], got[day].rises / got[day].known
        probas = [1 / (1 + math.exp(-intercept - weights @ np.array(r[5:]))) for r in own]
        assert [forecasts[r[0], r[1]] for r in own] == pytest.approx(probas)
        assert losses[day].examples == len(own) and losses[day].known == len(known)
        assert losses[day].log_loss == pytest.approx(-np.mean([math.log(p if r[3] else 1 - p) for r, p in zip(own, probas)]))
        assert losses[day].constant_log_loss == pytest.approx(
            -np.mean([math.log(share if r[3] else 1 - share) for r in own]))
        assert losses[day].log_loss < 0.9 * losses[day].constant_log_loss


def test_one_label_only_gives_a_constant_forecast(spark):
    rows = [(*r[:3], 1, *r[4:]) for r in made_up_examples(2, 30)]
    model, = daily_models(spark.createDataFrame(rows, COLUMNS)).collect()
    assert [model[c] for c in SHAPE_FEATURES] == [0.0] * len(SHAPE_FEATURES)
    assert model.intercept == pytest.approx(math.log(model.known + 1))


def test_no_examples_give_no_models(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert daily_models(empty).count() == 0
    assert forecast_days(empty, daily_models(empty)).count() == 0


def test_shapes_do_not_depend_on_the_price_and_stay_bounded(spark):
    def row(scale, vol=0.01):
        return (2.0 * scale, 0.02, 1.9 * scale, 1.0, vol, 1.8 * scale, 1.7 * scale)

    rows = [row(1.0), row(1000.0), row(1.0, 0.0), row(float("inf")), (1.0, None, 0.0, float("nan"), 1e-300, -1.0, 1.0)]
    shapes = [tuple(r) for r in price_shape(spark.createDataFrame(
        rows, "ma1 double, ma1_pct double, ma1_mean_6 double, zscore_6 double, vol_20 double, ma_short_10 double, "
              "ma1_mean_20 double").coalesce(1)).select(*SHAPE_FEATURES).collect()]
    assert shapes[0] == pytest.approx((2.0, 1.0, 100 * (2 / 1.9 - 1), 8.0, 10.0))
    assert shapes[1] == pytest.approx(shapes[0])
    assert shapes[2] == (0.0, 1.0, 0.0, 0.0, 0.0)
    assert all(math.isfinite(v) and abs(v) <= 10 for s in shapes for v in s)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_daily_trading_keeps_its_models_and_reports(spark, data_root, scratch, tables):
    got = daily_model_trading(spark, os.path.join(data_root, tables), f"{scratch}/run")
    assert got.columns == ["symbol", "time", "label", "ret_fwd", "proba_up", "signal", "trade_pnl"]
    rows = got.collect()
    assert len({(r.symbol, r.time) for r in rows}) == len(rows)
    for r in rows:
        assert 0 <= r.proba_up <= 1 and r.signal == int(r.proba_up >= 0.6)
        assert r.trade_pnl == (r.ret_fwd - 0.0001 if r.signal else 0.0)
    days = {r.time.date() for r in rows}
    assert days <= {r.day for r in spark.read.parquet(f"{scratch}/run/models").collect()}
    assert days == {r.day for r in spark.read.parquet(f"{scratch}/run/log_loss").collect()}
