"""One model for all pairs, trained anew for each UTC day on everything known when the day began.

The model is a linear discriminant: the log-odds of a rise are a weighted sum of a few features. Its training data are
sums (counts, feature sums and products), and sums add up. So each day's examples are summed once, running totals over
the days give every day the sums of all that was known before it, and each model is solved from one row of totals.
Examples are read once for all days together, however long the history is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Recent price moves in units of the pair's own volatility, so that pairs of any price and calmness share one model.
SHAPE_FEATURES = ["last_move", "zscore", "over_mean_6", "over_mean_10", "over_mean_20"]

MODEL_SCHEMA = "day date, known long, rises long, intercept double, " + ", ".join(f"{c} double" for c in SHAPE_FEATURES)

_PRODUCTS = [(i, j) for i in range(len(SHAPE_FEATURES)) for j in range(i, len(SHAPE_FEATURES))]


def _bounded(value: Column, limit: float) -> Column:
    """``value`` cut to ``limit`` either way; null and NaN give 0."""
    known = F.when(value.isNotNull() & ~F.isnan(value), value).otherwise(F.lit(0.0))
    return F.greatest(F.lit(-limit), F.least(F.lit(limit), known))


def price_shape(features: DataFrame) -> DataFrame:
    """Adds ``SHAPE_FEATURES`` to a feature table, each from columns of the same row."""
    def moves(change: Column) -> Column:
        return F.try_divide(change, F.col("vol_20"))

    def above(mean: str) -> Column:
        return moves(F.try_divide(F.col("ma1"), F.col(mean)) - 1)

    return features.withColumns({
        "last_move": _bounded(moves(F.col("ma1_pct")), 4.0),
        "zscore": _bounded(F.col("zscore_6"), 3.0),
        "over_mean_6": _bounded(above("ma1_mean_6"), 6.0),
        "over_mean_10": _bounded(above("ma_short_10"), 8.0),
        "over_mean_20": _bounded(above("ma1_mean_20"), 10.0),
    })


def _known_totals(examples: DataFrame, bar_seconds: int) -> DataFrame:
    """Per day with examples, the sums over all examples known when it began; days without any are left out.

    An example is known from the first midnight at or after the end of the bar that gave its return.
    """
    x = [F.col(c) for c in SHAPE_FEATURES]
    rise = F.col("label") == 1
    sums = {"known": F.count(F.lit(1)), "rises": F.count(F.when(rise, 1)),
            **{f"sum_{i}": F.sum(c) for i, c in enumerate(x)},
            **{f"rise_sum_{i}": F.sum(F.when(rise, c).otherwise(0.0)) for i, c in enumerate(x)},
            **{f"product_{i}_{j}": F.sum(x[i] * x[j]) for i, j in _PRODUCTS}}
    just_before_end = F.timestamp_micros(F.unix_micros("time_fwd") + F.lit(bar_seconds * 1_000_000 - 1))
    learned = (examples.groupBy(F.date_add(F.to_date(just_before_end), 1).alias("day"))
               .agg(*[total.alias(name) for name, total in sums.items()]))
    traded = examples.select(F.to_date("time").alias("day"), F.lit(True).alias("traded")).distinct()
    # One row per day from here on.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (learned.join(traded, "day", "full")
            .select("day", "traded", *[F.sum(name).over(so_far).alias(name) for name in sums])
            .where(F.col("traded") & (F.col("known") > 0)).drop("traded"))


def solve_model(totals: dict[str, float], ridge: float) -> tuple[float, list[float]]:
    """Intercept and weights of the linear discriminant that belongs to one row of totals.

    ``ridge`` counts as that many further examples without any signal: it keeps the weights small while few examples
    are known. When only one label was seen, all weights are 0.
    """
    d = len(SHAPE_FEATURES)
    known, rises = float(totals["known"]), float(totals["rises"])
    falls = known - rises
    prior = float(np.log((rises + 1) / (falls + 1)))
    if not rises or not falls:
        return prior, [0.0] * d
    rise_sum = np.array([totals[f"rise_sum_{i}"] for i in range(d)])
    up = rise_sum / rises
    down = (np.array([totals[f"sum_{i}"] for i in range(d)]) - rise_sum) / falls
    within = np.empty((d, d))
    for i, j in _PRODUCTS:
        within[i, j] = within[j, i] = totals[f"product_{i}_{j}"]
    within -= rises * np.outer(up, up) + falls * np.outer(down, down)
    weights = known * np.linalg.solve(within + ridge * np.eye(d), up - down)
    return prior - float(weights @ (up + down)) / 2, weights.tolist()


def daily_models(examples: DataFrame, bar_seconds: int = 60, ridge: float = 1000.0) -> DataFrame:
    """One model per UTC day of ``examples``: ``day, known, rises, intercept`` and a weight per feature.

    ``examples`` holds ``time``, ``time_fwd`` (start of the bar that gave the return), ``label`` and the columns of
    ``SHAPE_FEATURES``. ``known`` and ``rises`` count the examples the model learned from and those with label 1.
    """
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for totals in batch.to_dict("records"):
                intercept, weights = solve_model(totals, ridge)
                rows.append((totals["day"], totals["known"], totals["rises"], intercept, *weights))
            yield pd.DataFrame(rows, columns=["day", "known", "rises", "intercept", *SHAPE_FEATURES])

    return _known_totals(examples, bar_seconds).mapInPandas(solve, MODEL_SCHEMA)


def forecast_days(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Adds ``proba_up``, forecast by the model of the example's day. Examples of days without a model are left out.

    The models go to every task: they are one short row per day.
    """
    model = F.broadcast(models.select("day", F.struct("intercept", *SHAPE_FEATURES).alias("_model")))
    odds = F.col("_model.intercept")
    for c in SHAPE_FEATURES:
        odds = odds + F.col(f"_model.{c}") * F.col(c)
    return (examples.withColumn("day", F.to_date("time")).join(model, "day")
            .withColumn("proba_up", 1 / (1 + F.exp(-odds))).drop("_model", "day"))


def daily_log_loss(forecasts: DataFrame, models: DataFrame) -> DataFrame:
    """Per day: ``examples``, ``known``, the mean ``log_loss`` of the forecasts and ``constant_log_loss``.

    The latter belongs to always forecasting the known examples' share of rises. Forecasts count as at least 1e-15
    away from 0 and 1.
    """
    def loss(p: Column) -> Column:
        p = F.greatest(F.lit(1e-15), F.least(F.lit(1 - 1e-15), p))
        return -F.log(F.when(F.col("label") == 1, p).otherwise(1 - p))

    share = F.broadcast(models.select("day", "known", (F.col("rises") / F.col("known")).alias("_share")))
    return (forecasts.withColumn("day", F.to_date("time")).join(share, "day")
            .groupBy("day").agg(F.count(F.lit(1)).alias("examples"), F.first("known").alias("known"),
                                F.avg(loss(F.col("proba_up"))).alias("log_loss"),
                                F.avg(loss(F.col("_share"))).alias("constant_log_loss")))
