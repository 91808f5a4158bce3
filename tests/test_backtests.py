"""Backtests compared with plain loops over small made-up series."""

import random
from datetime import datetime, timedelta

import pytest

from tickwise.operators.backtests import executable_backtest, single_position, slot_prices, walk_forward

START = datetime(2026, 3, 2)


def test_single_position_equals_a_plain_replay(spark):
    rng = random.Random(4)
    rows = []
    for run, signals in (("busy", 0.7), ("calm", 0.1), ("never", 0.0)):
        for i in range(900):
            time = (START + timedelta(seconds=20 * (i // 2))).isoformat()
            pnl = rng.uniform(-0.02, 0.021)
            rows.append((run, time, rng.random(), int(rng.random() < signals), pnl, int(pnl > 0), pnl))
    rows += rows[:50] + [("busy", None, 0.9, 1, 0.5, 1, 0.5)]
    logs = spark.createDataFrame(rows, "run_name string, time string, proba_up double, signal int, ret_fwd double, "
                                       "y_true int, trade_pnl double").repartition(5)
    got = {r.run_name: r for r in single_position(logs).collect()}
    assert set(got) == {"busy", "calm", "never"}
    for run, result in got.items():
        series = sorted({(r[1], r[2], r[3], r[4], r[6], r[5]) for r in rows if r[0] == run and r[1]})
        capital = peak = 1.0
        drawdown, trades, last = 0.0, 0, -100
        for i, (_, _, signal, _, pnl, _) in enumerate(series):
            if signal == 1 and i - last > 5:
                last, trades, capital = i, trades + 1, capital * (1 + pnl)
                peak = max(peak, capital)
                drawdown = max(drawdown, 1 - capital / peak)
        assert (result.signals, result.trades) == (sum(s[2] for s in series), trades)
        assert (result.growth, result.max_drawdown) == (pytest.approx(capital), pytest.approx(drawdown))


def test_signals_are_filled_at_the_first_prices_after_their_bars(spark):
    rng = random.Random(8)
    epoch = START.timestamp()
    ticks = [(s, epoch + rng.choice([0, 90_000]) + rng.randint(0, 3000) / 2, rng.choice([0.0, 1.5, 2.0, 2.5]), "t", 0, i)
             for i, s in enumerate(["A", "B"] * 150)]
    trades = [(s, n, START + timedelta(seconds=10 * n), START + timedelta(seconds=10 * n + day * 90_000 + 60),
               int(rng.random() < 0.5), 0.01 * n) for s in ("A", "B") for n, day in enumerate([0, 1] * 70)]
    trades.append(("quiet", 1, START, START, 0, 0.0))
    prices = slot_prices(spark.createDataFrame(
        ticks, "symbol string, epoch_s double, price double, topic string, kafka_partition int, kafka_offset long"))
    got = {r.symbol: r for r in executable_backtest(spark.createDataFrame(
        trades, "symbol string, n long, time timestamp, time_fwd timestamp, signal int, trade_pnl double"),
        prices).collect()}

    def first_price(symbol, time):
        later = [(t[1], t[5], t[2]) for t in ticks if t[0] == symbol and t[2] > 0 and t[1] >= time.timestamp() + 60]
        return min(later)[2] if later else None

    assert set(got) == {"A", "B", "quiet"}
    assert tuple(got["quiet"])[1:] == (0, 0, 0.0, 0.0)
    for symbol in ("A", "B"):
        signals = [t for t in trades if t[0] == symbol and t[4]]
        fills = [(first_price(symbol, t[2]), first_price(symbol, t[3]), t[5]) for t in signals]
        fills = [f for f in fills if f[0] and f[1]]
        assert (got[symbol].signals, got[symbol].filled) == (len(signals), len(fills))
        assert got[symbol].pnl == pytest.approx(sum(sell / buy - 1.0001 for buy, sell, _ in fills))
        assert got[symbol].bar_pnl == pytest.approx(sum(f[2] for f in fills))


def test_settings_are_chosen_from_past_results_only(spark):
    rng = random.Random(15)
    scored = [(h, s, START + timedelta(minutes=7 * i), START + timedelta(minutes=7 * (i + h)), rng.random(),
               rng.uniform(-0.01, 0.01)) for h in (3, 6) for s in ("A", "B") for i in range(120 - h)]
    thresholds = [0.4, 0.6, 0.8]
    settings = [(10 * h + k + (100 if fee else 0), h, t, fee) for h in (3, 6) for k, t in enumerate(thresholds)
                for fee in (0.0, 5.0)]
    got = {(r.symbol, r.hour, r.fee_bps): tuple(r)[3:] for r in walk_forward(
        spark.createDataFrame(scored, "label_horizon int, symbol string, time timestamp, time_fwd timestamp, "
                                      "proba_up double, ret_fwd double"),
        spark.createDataFrame(settings, "setting_id long, label_horizon int, threshold double, fee_bps double"),
        thresholds).collect()}

    def pnl(rows, threshold, fee):
        return sum(r[5] - fee / 10000 for r in rows if r[4] >= threshold)

    want = {}
    for symbol in ("A", "B"):
        for hour in (START + timedelta(hours=k) for k in range(20)):
            for fee in (0.0, 5.0):
                rivals = []
                for setting, horizon, threshold, its_fee in sorted(settings):
                    rows = [r for r in scored if r[0] == horizon and r[1] == symbol]
                    known = [r for r in rows if r[3] < hour]
                    if its_fee == fee and known:
                        current = [r for r in rows if hour <= r[2] < hour + timedelta(hours=1)]
                        rivals.append((setting, pnl(known, threshold, fee), len(current),
                                       sum(r[4] >= threshold for r in current), pnl(current, threshold, fee)))
                if rivals:
                    top = max(r[1] for r in rivals)
                    winner = next(r for r in rivals if r[1] >= top - 1e-9)
                    if winner[2]:
                        want[symbol, hour, fee] = winner
    assert want and got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row)
