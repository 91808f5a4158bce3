"""Alarms when a learner stops working: an adaptive window over its hits that is cut wherever their rate has changed.

Each example joins its key's window. A cut of the window is a change when the mean hit before and after it differ by more
than chance allows; the older part then leaves the window for good. Looking at every cut for every example would take time
with the square of the series. But a mean over many examples moves slowly, so the distance of a cut from being a change
says for how many further examples it cannot become one. Cuts are looked at in blocks, each when it next could matter.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK = 128
_TIE = 1e-12
_FOUND = {"examples_before": T.LongType(), "accuracy_before": T.DoubleType(), "examples_after": T.LongType(),
          "accuracy_after": T.DoubleType()}


class AdaptiveWindow:
    """The hits since the last change of one key; memory grows by eight bytes for each of them."""

    def __init__(self, delta: float):
        self.delta = delta
        self._start(np.empty(0, np.int64))

    def _start(self, sums: np.ndarray) -> None:
        """Begin with these running sums of hits."""
        self.size = len(sums)
        self.sums = np.zeros(max(2 * self.size, 1024) + 1, np.int64)
        self.sums[1:self.size + 1] = sums
        # Cuts by block: first one, the one behind the last (None while the block grows), and when to look next.
        self.blocks = [[1, None, self.size]]
        self.next = self.size

    def _next_block(self) -> None:
        """Close the growing block, and join older ones: the further back, the rarer a look at them."""
        self.blocks[-1][1] = self.size
        joined = [self.blocks[0]]
        for block in self.blocks[1:]:
            if block[1] - joined[-1][0] <= max((self.size - block[1]) // 8, _BLOCK):
                joined[-1] = [joined[-1][0], block[1], min(joined[-1][2], block[2])]
            else:
                joined.append(block)
        self.blocks = [*joined, [self.size, None, self.size + 1]]
        self.next = min(due for _, _, due in self.blocks)

    def _margins(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """How far the cuts after ``first`` to ``last`` - 1 examples exceed their bounds, and the bounds."""
        older = np.arange(first, last)
        newer, hits = self.size - older, self.sums[first:last]
        bound = np.sqrt((1 / older + 1 / newer) / 2 * math.log(4 * self.size / self.delta))
        return np.abs(hits / older - (self.sums[self.size] - hits) / newer) - bound, bound

    def add(self, hit: int) -> tuple[int, float, int, float] | None:
        """Take in the next example; returns size and mean of the older and the newer part if there is a change."""
        if self.size + 1 == len(self.sums):
            self.sums = np.concatenate((self.sums, np.zeros(len(self.sums), np.int64)))
        self.size += 1
        self.sums[self.size] = self.sums[self.size - 1] + hit
        if self.size - self.blocks[-1][0] >= _BLOCK:
            self._next_block()
        if self.size < self.next:
            return None
        for block in self.blocks:
            first, last, due = block
            if due > self.size:
                continue
            # With fewer newer examples than this no difference is large enough.
            wait = least = math.log(4 * self.size / self.delta) / 2 - 1
            if first < (last or self.size):
                margins, bound = self._margins(first, last or self.size)
                if margins.max() > -1e-9 and (changed := self._cut()):
                    return changed
                # One more example moves the newer mean by less than 1 / newer and lowers the bound by less than half of
                # bound / newer. The growing block is looked at before its new cuts can matter.
                newer = self.size - np.arange(first, last or self.size)
                steps = np.maximum(-margins * newer / (1 + bound / 2), least - newer).min()
                wait = steps if last else min(steps, least)
            block[2] = self.size + max(int(wait), 1)
        self.next = min(due for _, _, due in self.blocks)
        return None

    def _cut(self) -> tuple[int, float, int, float] | None:
        margins, _ = self._margins(1, self.size)
        if margins.max() < 0:
            return None
        older = int(np.flatnonzero(margins >= margins.max() - _TIE)[-1]) + 1
        hits, total, size = int(self.sums[older]), int(self.sums[self.size]), self.size
        self._start(self.sums[older + 1:size + 1] - hits)
        return older, hits / older, size - older, (total - hits) / (size - older)


def accuracy_drops(predictions: DataFrame, delta: float = 0.002, key: str = "symbol", order: str = "n",
                   prediction: str = "prediction", label: str = "label", keep: tuple[str, ...] = ("time",)) -> DataFrame:
    """Examples at which a key's accuracy is shown to have fallen, with the accuracy before and after.

    Returns ``key, order, *keep, examples_before, accuracy_before, examples_after, accuracy_after``. ``delta`` bounds the
    chance of a false alarm. Rises also end a window but give no row. A key's series runs through one task in Arrow batches,
    since each cut depends on those before it; keys run side by side.
    """
    fields = {f.name: f for f in predictions.schema.fields}
    kept = [key, order, *keep]

    def watch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, window = object(), None
        for batch in batches:
            rows, found = [], []
            hits = (batch[prediction] == batch[label]).astype(int).tolist()
            for i, (name, hit) in enumerate(zip(batch[key].tolist(), hits, strict=True)):
                if window is None or name != current:
                    current, window = name, AdaptiveWindow(delta)
                changed = window.add(hit)
                if changed and changed[3] < changed[1]:
                    rows.append(i)
                    found.append(changed)
            drops = pd.DataFrame(found, columns=list(_FOUND))
            yield pd.concat([batch.iloc[rows][kept].reset_index(drop=True), drops], axis=1)

    schema = T.StructType([fields[c] for c in kept] + [T.StructField(n, t) for n, t in _FOUND.items()])
    return predictions.select(*kept, prediction, label).repartition(key).sortWithinPartitions(key, order).mapInPandas(watch, schema)
