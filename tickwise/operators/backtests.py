"""Backtests closer to real trading: one position at a time, prices that could be had, settings chosen without hindsight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.decisions import distinct_logs
from tickwise.session import cut_lineage

HOLD_ROWS = 6
#: Profits closer than this count as equal when settings compete.
SAME_PNL = 1e-9

_STATE = ("wait", "trades", "growth", "peak", "low", "drop")


def _state(*values: Column) -> Column:
    return F.struct(*[v.alias(name) for v, name in zip(values, _STATE, strict=True)])


def _untouched(wait: int) -> Column:
    return _state(F.lit(wait), F.lit(0).cast("bigint"), F.lit(1.0), F.lit(1.0), F.lit(1.0), F.lit(0.0))


def single_position(logs: DataFrame, hold_rows: int = HOLD_ROWS) -> DataFrame:
    """Each run replayed with one position at a time and profits reinvested.

    A signal opens a trade unless one of the ``hold_rows - 1`` rows before it did. Capital starts at 1 and every
    trade multiplies it by ``1 + trade_pnl``, taken to be positive. Returns ``run_name, signals, trades, growth``
    (final capital) and ``max_drawdown`` (greatest fall from the highest capital so far).

    Runs are cut by the hour part of their ISO time text. An hour is replayed once for each number of rows that an
    earlier trade may still block, and the hours' results are then chained, so a long run spreads over many tasks.
    """
    def trade(state: Column, row: Column) -> Column:
        opens = (row["signal"] == 1) & (state["wait"] == 0)
        growth = F.when(opens, state["growth"] * (1 + row["trade_pnl"])).otherwise(state["growth"])
        peak = F.greatest(state["peak"], growth)
        return _state(F.when(opens, F.lit(hold_rows - 1)).otherwise(F.greatest(state["wait"] - 1, F.lit(0))),
                      state["trades"] + opens.cast("bigint"), growth, peak, F.least(state["low"], growth),
                      F.greatest(state["drop"], 1 - growth / peak))

    def chain(state: Column, hour: Column) -> Column:
        def after(part: Column) -> Column:
            start = state["growth"]
            return _state(part["wait"], state["trades"] + part["trades"], start * part["growth"],
                          F.greatest(state["peak"], start * part["peak"]), F.least(state["low"], start * part["low"]),
                          F.greatest(state["drop"], part["drop"], 1 - start * part["low"] / state["peak"]))

        return after(F.get(hour["parts"], state["wait"]))

    row = F.struct("time", "proba_up", "signal", "ret_fwd", "trade_pnl", "y_true")
    hours = distinct_logs(logs).where(F.col("time").isNotNull()).groupBy(
        "run_name", F.substring("time", 1, 13).alias("hour")).agg(
        F.sort_array(F.collect_list(row)).alias("rows"), F.count(F.when(F.col("signal") == 1, 1)).alias("signals"))
    replayed = hours.select("run_name", "hour", "signals", F.array(*[
        F.aggregate("rows", _untouched(wait), trade) for wait in range(hold_rows)]).alias("parts"))
    runs = replayed.groupBy("run_name").agg(
        F.sum("signals").alias("signals"), F.sort_array(F.collect_list(F.struct("hour", "parts"))).alias("hours"))
    return runs.select("run_name", "signals", F.aggregate("hours", _untouched(0), chain).alias("end")).select(
        "run_name", "signals", "end.trades", "end.growth", F.col("end.drop").alias("max_drawdown"))


def slot_prices(ticks: DataFrame, slot_seconds: int = 10) -> DataFrame:
    """``symbol, slot, price``: the first positive price of each pair in each time slot that has one.

    Ticks of one ``epoch_s`` count in the order of their place in the topic.
    """
    first = F.struct("epoch_s", "topic", "kafka_partition", "kafka_offset")
    slot = F.floor(F.col("epoch_s") / F.lit(slot_seconds)).cast("bigint")
    return ticks.where(F.col("price") > 0).groupBy("symbol", slot.alias("slot")).agg(
        F.min_by("price", first).alias("price"))


def fill_orders(orders: DataFrame, prices: DataFrame, part_slots: int = 8640) -> DataFrame:
    """Add ``fill`` to orders (``symbol``, ``slot`` and others): the first price in the order's slot or later.

    Orders behind the last price get null. A pair's slots are cut into parts of ``part_slots``; each part knows the
    first price after it, so a busy pair spreads over its parts. Both inputs are read twice.
    """
    rows = orders.withColumn("_order", F.lit(True)).unionByName(prices, allowMissingColumns=True).withColumn(
        "_part", F.floor(F.col("slot") / F.lit(part_slots)))
    firsts = rows.groupBy("symbol", "_part").agg(
        F.min(F.when(F.col("price").isNotNull(), F.struct("slot", "price")))["price"].alias("_first"))
    later = Window.partitionBy("symbol").orderBy(F.desc("_part")).rowsBetween(Window.unboundedPreceding, -1)
    nexts = firsts.select("symbol", "_part", F.last("_first", ignorenulls=True).over(later).alias("_next"))
    # From the latest slot back, a slot's own price before its orders.
    back = Window.partitionBy("symbol", "_part").orderBy(F.desc("slot"), F.col("_order").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = rows.join(nexts, ["symbol", "_part"]).withColumn(
        "fill", F.coalesce(F.last("price", ignorenulls=True).over(back), F.col("_next")))
    return found.where("_order").select(*orders.columns, "fill")


def executable_backtest(trades: DataFrame, prices: DataFrame, fee_bps: float = 1.0, bar_seconds: int = 60,
                        slot_seconds: int = 10) -> DataFrame:
    """Per pair, the profit of its signals at prices that could be had once their bars were complete.

    ``trades`` holds ``symbol, n, time, time_fwd, signal, trade_pnl`` with bar times on whole slots; ``prices`` comes
    from ``slot_prices``. A signal buys at the first price after its bar is complete and sells at the first one after
    the bar at ``time_fwd`` is. Returns ``symbol, signals, filled, pnl, bar_pnl``; the last is the profit on bar
    means of the same filled signals. Pairs without a signal have a row of zeros.
    """
    def slot(time: str) -> Column:
        return F.floor((F.unix_seconds(F.col(time)) + bar_seconds) / F.lit(slot_seconds)).cast("bigint")

    sides = F.explode(F.array(F.struct(F.lit("buy").alias("side"), slot("time").alias("slot")),
                              F.struct(F.lit("sell").alias("side"), slot("time_fwd").alias("slot"))))
    orders = trades.where("signal = 1").select("symbol", "n", "trade_pnl", sides.alias("_o")).select(
        "symbol", "n", "trade_pnl", "_o.side", "_o.slot")
    pairs = fill_orders(orders, prices).groupBy("symbol", "n").agg(
        F.max("trade_pnl").alias("trade_pnl"), F.max(F.when(F.col("side") == "buy", F.col("fill"))).alias("buy"),
        F.max(F.when(F.col("side") == "sell", F.col("fill"))).alias("sell"))
    done = pairs.where("buy is not null and sell is not null").groupBy("symbol").agg(
        F.count(F.lit(1)).alias("filled"), F.sum(F.col("sell") / F.col("buy") - 1 - fee_bps / 10000).alias("pnl"),
        F.sum("trade_pnl").alias("bar_pnl"))
    signals = trades.groupBy("symbol").agg(F.count(F.when(F.col("signal") == 1, 1)).alias("signals"))
    return signals.join(done, "symbol", "left").select(
        "symbol", "signals", F.coalesce("filled", F.lit(0).cast("bigint")).alias("filled"),
        F.coalesce("pnl", F.lit(0.0)).alias("pnl"), F.coalesce("bar_pnl", F.lit(0.0)).alias("bar_pnl"))


def fill_delays(trades: DataFrame, ticks: DataFrame, bar_seconds: int = 60, slot_seconds: int = 10) -> DataFrame:
    """Per pair and UTC hour, how long signals wait for the first positive price after their bar is complete.

    ``trades`` holds ``symbol, time, signal``, ``ticks`` ``symbol, epoch_s, price``; delays are in seconds with fractions.
    Returns ``symbol, hour, signals, filled, mean_delay, max_delay`` for the hours in which a signal's bar was complete.
    """
    complete = F.unix_seconds("time") + bar_seconds
    orders = trades.where("signal = 1").select("symbol", complete.alias("complete"), F.floor(complete / slot_seconds).alias("slot"))
    slot = F.floor(F.col("epoch_s") / slot_seconds)
    # The moment of a slot's first tick takes the place of its price.
    moments = ticks.where("price > 0").groupBy("symbol", slot.alias("slot")).agg(F.min("epoch_s").alias("price"))
    waited = fill_orders(cut_lineage(orders), cut_lineage(moments)).withColumn("delay", F.col("fill") - F.col("complete"))
    return waited.groupBy("symbol", F.date_trunc("hour", F.timestamp_seconds("complete")).alias("hour")).agg(
        F.count("*").alias("signals"), F.count("delay").alias("filled"), F.avg("delay").alias("mean_delay"),
        F.max("delay").alias("max_delay"))


def walk_forward(scored: DataFrame, settings: DataFrame, thresholds: list[float]) -> DataFrame:
    """Each pair's hours traded with the setting that had earned most before the hour.

    ``scored`` holds ``label_horizon, symbol, time, time_fwd, proba_up, ret_fwd``, ``settings`` a small grid of
    ``setting_id, label_horizon, threshold, fee_bps`` and ``thresholds`` its distinct thresholds in rising order. An
    example's profit is known to the hours that begin after ``time_fwd``. Settings compete within one fee, which is a
    cost and no choice; the smallest id wins among equals. Returns ``symbol, hour, fee_bps, setting_id, past_pnl, n,
    trades, pnl`` for the hours in which the winner has examples.

    Examples are first summed per hour and per number of thresholds they reach; settings are applied to those sums.
    """
    reached = F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda t: t <= F.col("proba_up")))
    hour = F.date_trunc("hour", F.col("time"))
    known_from = F.date_trunc("hour", F.col("time_fwd")) + F.expr("INTERVAL 1 HOUR")
    sums = scored.groupBy("label_horizon", "symbol", hour.alias("traded"), known_from.alias("known"),
                          reached.alias("reached")).agg(F.count(F.lit(1)).alias("c"), F.sum("ret_fwd").alias("ret"))
    rank = F.array_position(F.array(*map(F.lit, thresholds)), F.col("threshold")).cast("int")
    grid = settings.select("setting_id", "label_horizon", F.col("fee_bps").cast("double").alias("fee_bps"),
                           rank.alias("rank"))
    long = F.col("reached") >= F.col("rank")
    per_setting = sums.join(grid, "label_horizon").groupBy("symbol", "setting_id", "fee_bps", "traded", "known").agg(
        F.sum("c").alias("n"), F.sum(F.when(long, F.col("c")).otherwise(0)).alias("trades"),
        F.sum(F.when(long, F.col("ret") - F.col("c") * F.col("fee_bps") / 10000).otherwise(0.0)).alias("pnl"))
    key = ["symbol", "setting_id", "fee_bps"]
    nothing = F.lit(0).cast("bigint")
    now = per_setting.select(*key, F.col("traded").alias("hour"), "n", "trades", "pnl", nothing.alias("seen"),
                             F.lit(0.0).alias("earned"))
    past = per_setting.select(*key, F.col("known").alias("hour"), nothing.alias("n"), nothing.alias("trades"),
                              F.lit(0.0).alias("pnl"), F.col("n").alias("seen"), F.col("pnl").alias("earned"))
    # Every setting of a pair competes in every hour in which any of them has examples.
    hours = per_setting.select("symbol", F.col("traded").alias("hour")).distinct()
    idle = per_setting.select(*key).distinct().join(hours, "symbol").select(
        *key, "hour", nothing.alias("n"), nothing.alias("trades"), F.lit(0.0).alias("pnl"), nothing.alias("seen"),
        F.lit(0.0).alias("earned"))
    hourly = now.unionByName(past).unionByName(idle).groupBy(*key, "hour").agg(
        *[F.sum(c).alias(c) for c in ("n", "trades", "pnl", "seen", "earned")])
    so_far = Window.partitionBy(*key).orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rivals = hourly.withColumns({"seen": F.sum("seen").over(so_far), "past_pnl": F.sum("earned").over(so_far)}).where(
        "seen > 0")
    best = rivals.groupBy("symbol", "hour", "fee_bps").agg(
        F.max("past_pnl").alias("best"),
        F.sort_array(F.collect_list(F.struct("setting_id", "past_pnl", "n", "trades", "pnl"))).alias("all"))
    won = best.select("symbol", "hour", "fee_bps", F.filter(
        "all", lambda s: s["past_pnl"] >= F.col("best") - SAME_PNL)[0].alias("w"))
    return won.select("symbol", "hour", "fee_bps", "w.*").where("n > 0")
