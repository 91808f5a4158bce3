"""Toxicity scores from confirmed toxic texts and unlabelled ones.

Clean examples are never taken for granted: the training sample holds toxic texts and plain unlabelled text, which
contains some toxic texts itself. A linear classifier over hashed words and word beginnings minimises the
non-negative positive-unlabelled risk: with class prior ``p``, the risk of calling unlabelled text toxic less ``p``
times that of calling toxic text toxic, held at zero or above, plus ``p`` times the risk of missing toxic text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.samples import spread_sample

BUCKETS = 1 << 18
STEMS = (4, 5)
MAX_TOXIC = 2000
MAX_UNLABELLED = 6000
_MAX_CACHED = 500_000


def word_features(word: str) -> tuple[int, ...]:
    """Buckets of a lower-cased word and of its beginnings."""
    parts = [word, *(f"{word[:n]}\x00" for n in STEMS if len(word) >= n)]
    return tuple(zlib.crc32(p.encode("utf-8", "replace")) & (BUCKETS - 1) for p in parts)


def text_features(text: str | None) -> np.ndarray:
    """Buckets of all distinct words of a text; a bucket appears once for each word that has it."""
    distinct = set((text or "").lower().split())
    return np.array([b for w in distinct for b in word_features(w)], dtype=np.int32)


class Model(NamedTuple):
    weights: np.ndarray
    bias: float


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -50, 50)))


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 120,
          rate: float = 0.1, decay: float = 3e-4) -> Model:
    """Minimise the non-negative positive-unlabelled logistic risk with Adam over the whole sample.

    Only buckets that occur ten times or more in the sample, and in under a third as many places as there are
    texts, get a weight: rarer ones would be learned by heart, more common ones tell nothing. The weights are
    averaged over the second half of the steps, since the risk's floor makes single steps swing. No weight is
    negative: harmless words, however many, do not make up for an insult.
    """
    prior = min(max(prior, 1e-3), 0.5)
    texts = len(toxic) + len(unlabelled)
    flat = np.concatenate([*toxic, *unlabelled, np.zeros(0, np.int32)])
    rows = np.repeat(np.arange(texts, dtype=np.int32), [len(t) for t in (*toxic, *unlabelled)])
    seen = np.bincount(flat, minlength=BUCKETS)
    telling = (seen >= 10) & (seen <= texts / 3)
    kept = telling[flat]
    used, flat, rows = np.flatnonzero(telling), (np.cumsum(telling, dtype=np.int32) - 1)[flat[kept]], rows[kept]
    positive = np.arange(texts) < len(toxic)
    n_pos, n_un = max(len(toxic), 1), max(len(unlabelled), 1)
    w, bias = np.zeros(len(used) + 1), np.log(prior / (1 - prior))
    mean, square, settled = np.zeros(len(w)), np.zeros(len(w)), np.zeros(len(w))
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights=w[flat], minlength=texts) + bias + w[-1]
        p = _sigmoid(score)
        loss_as_clean = np.logaddexp(0, score)
        negative = loss_as_clean[~positive].sum() / n_un - prior * loss_as_clean[positive].sum() / n_pos
        # d/dscore of log(1 + e^s) is p, of log(1 + e^-s) is p - 1.
        clean_part = np.where(positive, -prior * p / n_pos, p / n_un)
        grad = np.where(positive, prior * (p - 1) / n_pos, 0.0) + clean_part if negative >= 0 else -clean_part
        g = np.append(np.bincount(flat, weights=grad[rows], minlength=len(used)), grad.sum()) + decay * w
        mean = 0.9 * mean + 0.1 * g
        square = 0.999 * square + 0.001 * g * g
        slowed = rate * (1 - step / (steps + 1))
        w -= slowed * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        w[:-1] = np.maximum(w[:-1], 0)
        if 2 * step > steps:
            settled += w / (steps - steps // 2)
    w = settled
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = w[:-1]
    return Model(weights, float(bias + w[-1]))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        max_toxic: int = MAX_TOXIC, max_unlabelled: int = MAX_UNLABELLED) -> Model:
    """Train on at most ``max_toxic`` texts labelled 1 and ``max_unlabelled`` texts taken without their labels.

    The class prior is the share of ones among ``labels``. Both samples are spread evenly over the keys and
    the same at every run. Without toxic examples the model scores every text as the prior.
    """
    prior = labels.where(F.col(label).isNotNull()).agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0
    wanted = spread_sample(labels.where(F.col(label) == 1).select(key).distinct(), key, max_toxic).withColumn(
        "positive", F.lit(True)).unionByName(spread_sample(docs.select(key), key, max_unlabelled).withColumn(
            "positive", F.lit(False)))

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    rows = docs.select(key, text).join(F.broadcast(wanted), key).select("positive", features(text).alias("f")).toPandas()
    toxic, unlabelled = ([np.asarray(f, np.int32) for f in rows.f[rows.positive == side]] for side in (True, False))
    return train(toxic, unlabelled, prior)


def toxicity_score(text: Column, model: Model) -> Column:
    """Probability that a text is toxic, over all its words; null and empty texts score as the bias alone."""
    weights, bias = model

    class Known(dict):
        def __missing__(self, word: str) -> float:
            if len(self) > _MAX_CACHED:
                self.clear()
            self[word] = value = float(weights[list(word_features(word))].sum())
            return value

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Known()
        for texts in batches:
            sums = [sum(sorted(map(known.__getitem__, set((t or "").lower().split())))) for t in texts]
            yield pd.Series(_sigmoid(np.array(sums, float) + bias))

    return score(text)
