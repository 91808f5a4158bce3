"""Quality scores by logistic regression over hashed word n-grams.

A text is a sparse vector: the shares of its tokens and token pairs that fall in each bucket. The weights are learned by
follow-the-regularised-leader updates, one text at a time, whose L1 term keeps rare n-grams at zero. A score is the
dot product of the text's vector with the weights, put through the logistic function.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.samples import spread_sample

BUCKETS = 1 << 18
MAX_LABELLED = 4000
_MAX_CACHED = 500_000
#: A token is a run of letters and digits or a run of other signs.
_TOKEN = re.compile(r"\w+|[^\w\s]+")


class _Ids(dict):
    """Token to 32-bit hash, remembered for frequent tokens."""

    def __missing__(self, token: str) -> int:
        if len(self) > _MAX_CACHED:
            self.clear()
        self[token] = value = zlib.crc32(token.encode("utf-8", "replace"))
        return value


def grams(text: str | None, ids: _Ids) -> np.ndarray:
    """Buckets of all tokens and neighbouring token pairs of a text, repeats included.

    A token pair of two equal tokens adds bucket 0 and a pair seen earlier in the text adds bucket 1, so that
    repetition shows whatever the words are.
    """
    tokens = _TOKEN.findall(text or "")
    one = np.fromiter(map(ids.__getitem__, tokens), np.uint64, len(tokens))
    two = one[:-1] * np.uint64(0x9E3779B1) + one[1:] * np.uint64(0x85EBCA6B)
    found = (np.concatenate([one, two ^ (two >> np.uint64(29))]) & np.uint64(BUCKETS - 1)).astype(np.int32)
    doubled, again = np.count_nonzero(one[1:] == one[:-1]), len(two) - len(np.unique(two))
    return np.concatenate([found, np.repeat(np.array([0, 1], np.int32), [doubled, again])])


def _vector(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ids, counts = np.unique(buckets, return_counts=True)
    return ids.astype(np.int32), (counts / max(counts.sum(), 1) * _SCALE).astype(np.float32)


#: Shares are small numbers; this brings them to the size the step lengths below are made for.
_SCALE = 30.0


class Model(NamedTuple):
    weights: np.ndarray
    bias: float


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 3, alpha: float = 0.3,
          beta: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> Model:
    """Follow-the-regularised-leader over (bucket ids, values, label) in the given order."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[i])) / alpha + l2)

    for _ in range(passes):
        for ids, values, label in examples:
            i, x = np.append(ids, BUCKETS), np.append(values, 1.0)
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -50, 50))) - label) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    final = weights(slice(None))
    return Model(final[:-1].astype(np.float32), float(final[-1]))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
        max_labelled: int = MAX_LABELLED) -> Model:
    """Train on at most ``max_labelled`` labelled texts, spread evenly over the keys.

    Rows without a label or text partner are left out; without any example every score is one half.
    """
    wanted = spread_sample(labels.where(F.col(label).isNotNull()).select(
        key, F.col(label).cast("int").alias("label")).dropDuplicates([key]), key, max_labelled)

    @F.pandas_udf("struct<ids:array<int>,values:array<float>>")
    def vectors(texts: pd.Series) -> pd.DataFrame:
        known = _Ids()
        found = [_vector(grams(t, known)) for t in texts]
        return pd.DataFrame({"ids": [f[0] for f in found], "values": [f[1] for f in found]})

    rows = docs.select(key, text).join(F.broadcast(wanted), key).select(
        F.xxhash64(key).alias("at"), "label", vectors(text).alias("v")).select("at", "label", "v.*").toPandas()
    rows = rows.sort_values("at", kind="stable")
    return train([(np.asarray(i), np.asarray(v), y) for i, v, y in zip(rows.ids, rows["values"], rows.label, strict=True)])


def quality_score(text: Column, model: Model) -> Column:
    """Probability that a text is of good quality, over all its n-grams; empty texts score as the bias alone."""
    weights, bias = model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _Ids()
        for texts in batches:
            sums = []
            for t in texts:
                found = grams(t, known)
                sums.append(float(weights[found].sum(dtype=np.float64)) * _SCALE / max(len(found), 1))
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float) + bias, -50, 50))))

    return score(text)
