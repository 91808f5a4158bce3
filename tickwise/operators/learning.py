"""Online standardised logistic regression, one model per key, trained in parallel on executors.

The learner makes one pass over each key's examples in order and, for every example, predicts the
probability of a rise before learning from it (prequential evaluation). Definition, per key:

1. Weights ``w`` and intercept ``b`` start at 0, so the first probability is 0.5.
2. Standardise ``x`` by the mean and population deviation of **earlier** examples (Welford's running
   moments); a feature is 0 when there is no earlier example or its deviation is at most 1e-9 times
   its absolute mean. Emit ``proba_up = sigmoid(w . z + b)``.
3. To learn an example, standardise it with statistics that include it (``z'``), then with
   ``g = sigmoid(w . z' + b) - y``: ``w -= lr * g * z'`` and ``b -= lr * g``.

With ``label_delay = d`` an example is learned only ``d`` rows later, just before scoring example
``i + d + 1``, so no score uses a label that would not yet be known.

Execution: examples are hash-partitioned by key and sorted within partitions by key and order; one
``mapInPandas`` task streams each partition through Arrow batches, carrying a key's state across batch
boundaries. Memory per task is the state of one key (a few vectors), never a whole group. The running
moments are computed vectorised per batch; only the weight update, which depends on the previous row,
loops in Python. Keys are independent: adding a key leaves every other key's output unchanged. One
key's pass is sequential by definition (each update needs the previous weights), so it runs in one
task; parallelism comes from the number of keys.
"""

from __future__ import annotations

import math
import sys
from collections import deque

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the task, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCORES = "scores"
STATE = "state"
EXPLAINED = "explained"

_EPS_REL = 1e-9


def _sigmoid(s: float) -> float:
    if s >= 0:
        return 1.0 / (1.0 + math.exp(-s))
    e = math.exp(s)
    return e / (1.0 + e)


class _KeyState:
    __slots__ = ("count", "mean", "m2", "w", "b", "pending")

    def __init__(self, f: int):
        self.count = 0
        self.mean = np.zeros(f)
        self.m2 = np.zeros(f)
        self.w = np.zeros(f)
        self.b = 0.0
        self.pending = deque()

    def moments(self, x: np.ndarray):
        """Running moments before and after each row of block ``x``; updates the carried state."""
        m = x.shape[0]
        c0 = self.count
        shift = self.mean if c0 > 0 else x[0]
        c_incl = c0 + np.arange(1, m + 1, dtype=np.float64)
        mean_incl = shift + (c0 * (self.mean - shift) + np.cumsum(x - shift, axis=0)) / c_incl[:, None]
        mean_prev = np.vstack([self.mean[None, :], mean_incl[:-1]])
        m2_incl = self.m2 + np.cumsum((x - mean_prev) * (x - mean_incl), axis=0)
        m2_prev = np.vstack([self.m2[None, :], m2_incl[:-1]])
        c_prev = c_incl - 1
        self.count = c0 + m
        self.mean = mean_incl[-1].copy()
        self.m2 = m2_incl[-1].copy()
        return c_prev, mean_prev, m2_prev, c_incl, mean_incl, m2_incl

    def learn(self, zp: np.ndarray, y: float, lr: float):
        g = _sigmoid(float(self.w.dot(zp)) + self.b) - y
        self.w -= (lr * g) * zp
        self.b -= lr * g


def _standardize(x, count, mean, m2):
    with np.errstate(divide="ignore", invalid="ignore"):
        std = np.sqrt(np.where(count[:, None] > 0, m2 / np.maximum(count, 1)[:, None], 0.0))
        ok = (count[:, None] > 0) & (std > _EPS_REL * np.abs(mean))
        return np.where(ok, (x - mean) / np.where(ok, std, 1.0), 0.0)


def _runs(keys: np.ndarray):
    """Start and end indexes of runs of equal keys (null keys compare equal to each other)."""
    n = len(keys)
    if n == 0:
        return []
    k = pd.Series(keys, dtype=object)
    same = (k.shift(1) == k) | (k.shift(1).isna() & k.isna())
    same.iloc[0] = False
    starts = np.flatnonzero(~same.to_numpy())
    ends = np.append(starts[1:], n)
    return list(zip(starts, ends))


def _pass_function(features, label, key, order, keep, lr, delay, mode):
    f = len(features)

    def run(batches):
        state = None
        current = object()
        for pdf in batches:
            if len(pdf) == 0:
                continue
            keys = pdf[key].to_numpy(dtype=object)
            x_all = pdf[features].to_numpy(dtype=np.float64)
            y_all = pdf[label].to_numpy(dtype=np.float64)
            outputs = []
            for s, e in _runs(keys):
                k = keys[s]
                same_key = (k == current) or (k is None and current is None)
                if not same_key:
                    if state is not None and mode == STATE:
                        outputs.append(_state_rows(current, state, features, lr, delay, key))
                    state = _KeyState(f)
                    current = k
                x = x_all[s:e]
                c_prev, mean_prev, m2_prev, c_incl, mean_incl, m2_incl = state.moments(x)
                z = _standardize(x, c_prev, mean_prev, m2_prev)
                zp = _standardize(x, c_incl, mean_incl, m2_incl)
                y = y_all[s:e].tolist()
                proba = np.empty(e - s)
                # What each feature, and last the intercept, adds to the log-odds.
                parts = np.empty((e - s, f + 1)) if mode == EXPLAINED else None
                if delay == 0:
                    w = state.w
                    b = state.b
                    for i in range(e - s):
                        proba[i] = _sigmoid(float(w.dot(z[i])) + b)
                        if parts is not None:
                            parts[i, :f], parts[i, f] = w * z[i], b
                        zpi = zp[i]
                        g = _sigmoid(float(w.dot(zpi)) + b) - y[i]
                        w -= (lr * g) * zpi
                        b -= lr * g
                    state.b = b
                else:
                    pending = state.pending
                    for i in range(e - s):
                        pending.append((zp[i], y[i]))
                        while len(pending) > delay + 1:
                            zq, yq = pending.popleft()
                            state.learn(zq, yq, lr)
                        proba[i] = _sigmoid(float(state.w.dot(z[i])) + state.b)
                        if parts is not None:
                            parts[i, :f], parts[i, f] = state.w * z[i], state.b
                if mode != STATE:
                    part = pdf.iloc[s:e][[key, order, *keep]].reset_index(drop=True)
                    part["proba_up"] = proba
                    if parts is not None:
                        part["contributions"] = list(parts)
                    outputs.append(part)
            if outputs:
                yield pd.concat(outputs, ignore_index=True)
        if state is not None and mode == STATE:
            yield _state_rows(current, state, features, lr, delay, key)

    return run


def _state_rows(k, state: _KeyState, features, lr, delay, key):
    while state.pending:
        zq, yq = state.pending.popleft()
        state.learn(zq, yq, lr)
    var = state.m2 / state.count if state.count else np.zeros(len(features))
    return pd.DataFrame({
        key: [k] * len(features),
        "feature": list(features),
        "examples": np.full(len(features), state.count, dtype=np.int64),
        "mean": state.mean,
        "variance": var,
        "weight": state.w.copy(),
        "intercept": np.full(len(features), state.b),
    })


def _prepare(examples: DataFrame, key: str, order: str, cols: list[str], gathered: bool = False) -> DataFrame:
    rows = examples.select(*dict.fromkeys(cols))
    return (rows if gathered else rows.repartition(key)).sortWithinPartitions(key, order)


def online_logistic(examples: DataFrame, features: list[str], label: str = "label", key: str = "symbol",
                    order: str = "n", lr: float = 0.01, label_delay: int = 0,
                    keep: tuple[str, ...] = ("time",), gathered: bool = False) -> DataFrame:
    """``key, order, *keep, proba_up``: each example's probability of a rise, scored before learning it.

    ``gathered`` says that ``examples`` are partitioned by ``key`` already, so they are not shuffled again.
    """
    fields = {f.name: f for f in examples.schema.fields}
    cols = [key, order, *keep, label, *features]
    schema = T.StructType([fields[key], fields[order], *[fields[c] for c in keep],
                           T.StructField("proba_up", T.DoubleType())])
    fn = _pass_function(list(features), label, key, order, list(keep), lr, label_delay, SCORES)
    return _prepare(examples, key, order, cols, gathered).mapInPandas(fn, schema)


def explain_signals(examples: DataFrame, features: list[str], threshold: float = 0.60, label: str = "label",
                    key: str = "symbol", order: str = "n", lr: float = 0.01, label_delay: int = 0,
                    keep: tuple[str, ...] = ("time",)) -> DataFrame:
    """``key, order, *keep, feature, contribution``: why the learner expects a rise, for examples scored ``threshold`` or more.

    A contribution is what the feature's distance from its mean so far adds to the log-odds of a rise; that of ``intercept``
    is the same for all features. The contributions of an example add up to the log-odds of its ``proba_up``.
    """
    fields = {f.name: f for f in examples.schema.fields}
    cols = [key, order, *keep, label, *features]
    schema = T.StructType([fields[key], fields[order], *[fields[c] for c in keep], T.StructField("proba_up", T.DoubleType()),
                           T.StructField("contributions", T.ArrayType(T.DoubleType()))])
    fn = _pass_function(list(features), label, key, order, list(keep), lr, label_delay, EXPLAINED)
    signals = _prepare(examples, key, order, cols).mapInPandas(fn, schema).where(F.col("proba_up") >= threshold)
    names = F.array(*map(F.lit, [*features, "intercept"]))
    return signals.select(key, order, *keep, F.inline(F.arrays_zip(names.alias("feature"), F.col("contributions").alias("contribution"))))


def online_standardize(examples: DataFrame, features: list[str], key: str = "symbol", order: str = "n",
                       keep: tuple[str, ...] = (), chunk_rows: int = 50_000) -> DataFrame:
    """``key, order, *keep, z_<feature>...``: each feature scaled by the moments of earlier examples.

    ``order`` numbers a key's examples from 1. Nothing here depends on the row before, so a series is cut into chunks of
    ``chunk_rows`` examples and a busy key spreads over many tasks: the moments of whole chunks are added up into those
    before each chunk (one small row per chunk), and running moments within the chunk are merged with them. ``examples`` is
    read twice: give a stored table.
    """
    rows = examples.select(key, order, *keep, *[F.col(c).cast("double").alias(f"_x_{c}") for c in features],
                           F.floor((F.col(order) - 1) / chunk_rows).alias("_chunk"))
    chunks = rows.groupBy(key, "_chunk").agg(F.count("*").alias("_rows"), *[
        m.alias(f"_{name}_{c}") for c in features for name, m in _moments(f"_x_{c}").items()])
    series = Window.partitionBy(key).orderBy("_chunk")
    earlier = series.rowsBetween(Window.unboundedPreceding, -1)
    count, before = F.sum("_rows").over(earlier), []
    for c in features:
        # Distances from the first chunk's mean keep the sums of squares small.
        base = F.first(f"_mean_{c}").over(series.rowsBetween(Window.unboundedPreceding, 0))
        before += [base.alias(f"_base_{c}"), (F.col(f"_mean_{c}") - base).alias(f"_away_{c}")]
    chunks = chunks.select("*", *before)
    prefix = []
    for c in features:
        away = F.sum(F.col("_rows") * F.col(f"_away_{c}")).over(earlier)
        squares = F.sum(F.col(f"_m2_{c}") + F.col("_rows") * F.col(f"_away_{c}") ** 2).over(earlier)
        prefix += [(F.col(f"_base_{c}") + away / count).alias(f"_mean0_{c}"),
                   F.greatest(squares - away**2 / count, F.lit(0.0)).alias(f"_m20_{c}")]
    starts = chunks.select(F.col(key).alias("_key"), F.col("_chunk").alias("_of"), F.coalesce(count, F.lit(0)).alias("_count0"), *prefix)

    within = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(starts, rows[key].eqNullSafe(starts["_key"]) & (F.col("_chunk") == F.col("_of"))).select(
        "*", F.count("*").over(within).alias("_count1"), *[
            m.over(within).alias(f"_{name}1_{c}") for c in features for name, m in _moments(f"_x_{c}", whole=False).items()])
    return placed.select(key, order, *keep, *[_scaled(c).alias(f"z_{c}") for c in features])


def _moments(column: str, whole: bool = True) -> dict[str, Column]:
    """Mean and variance of a column as aggregates; with ``whole`` the sum of squared deviations instead of the variance."""
    variance = F.var_pop(column)
    return {"mean": F.avg(column), "m2": variance * F.count(column)} if whole else {"mean": F.avg(column), "var": variance}


def _scaled(feature: str) -> Column:
    """The feature scaled by the moments of its chunk so far merged with those of earlier chunks; 0 without a deviation."""
    def of(name: str) -> Column:
        return F.coalesce(F.col(f"_{name}_{feature}"), F.lit(0.0))

    before, here = F.col("_count0"), F.col("_count1")
    count = F.nullif(before + here, F.lit(0))
    apart = F.when((before > 0) & (here > 0), of("mean1") - of("mean0")).otherwise(0.0)
    mean = F.when(before > 0, of("mean0") + apart * here / count).otherwise(of("mean1"))
    deviation = F.sqrt((of("m20") + of("var1") * here + apart**2 * before * here / count) / count)
    return F.when(deviation > _EPS_REL * F.abs(mean), (F.col(f"_x_{feature}") - mean) / deviation).otherwise(0.0)


def model_state(examples: DataFrame, features: list[str], label: str = "label", key: str = "symbol",
                order: str = "n", lr: float = 0.01, label_delay: int = 0) -> DataFrame:
    """Final learner state per key and feature: examples, mean, population variance, weight, intercept."""
    fields = {f.name: f for f in examples.schema.fields}
    cols = [key, order, label, *features]
    schema = T.StructType([fields[key], T.StructField("feature", T.StringType()),
                           T.StructField("examples", T.LongType()), T.StructField("mean", T.DoubleType()),
                           T.StructField("variance", T.DoubleType()), T.StructField("weight", T.DoubleType()),
                           T.StructField("intercept", T.DoubleType())])
    fn = _pass_function(list(features), label, key, order, [], lr, label_delay, STATE)
    return _prepare(examples, key, order, cols).mapInPandas(fn, schema)
