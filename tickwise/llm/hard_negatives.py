"""Hard negatives: rows of other labels whose inner product with an anchor is close below that of its positives.

Candidates are dealt to cover trees of bounded size. One more component brings all vectors of a tree to the same norm, so
inner products become angles: a node and the greatest angle to anything below it bound every inner product in its
subtree. Anchors go to the trees in blocks. For each of them a tree is searched best first; nodes whose bounds lie outside
all windows, or below the results already found, are skipped with everything under them, and what remains is scored
exactly. Each task carries its best results from tree to tree, and a ranking over the tasks' results gives the final ones.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.storage import stored

#: Vectors of one tree, on average.
TREE_ROWS = 4096
#: Anchors that search all trees at a time; each block is one pass over the trees.
ANCHOR_BLOCK = 20_000
_TOGETHER = 64
_FEW = 8
_ANY = np.iinfo(np.int64).max
_HITS = "anchor_id bigint, id bigint, score bigint"


class Tree(NamedTuple):
    """Nodes are rows; the children of a node are the rows ``first`` to ``last`` - 1, and row 0 is the root."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    first: np.ndarray
    last: np.ndarray
    #: Cosine of the greatest angle between a node and anything below it.
    cover: np.ndarray


def _net(points: np.ndarray, rows: np.ndarray, least: float) -> list[tuple[int, np.ndarray]]:
    """Centres among ``rows`` with the rows each one covers: cosine ``least`` or more to it, and less between centres."""
    groups = []
    while len(rows):
        block = rows[:256]
        near = points[block] @ points[block].T >= least
        covered, centres = np.zeros(len(block), bool), []
        for i in range(len(block)):
            if not covered[i]:
                centres.append(i)
                covered |= near[i]
        cosines = points[rows] @ points[block[centres]].T
        owner = cosines.argmax(axis=1)
        inside = cosines[np.arange(len(rows)), owner] >= least
        owner[centres], inside[centres] = np.arange(len(centres)), True
        order = np.flatnonzero(inside)[np.argsort(owner[inside], kind="stable")]
        parts = np.split(rows[order], np.cumsum(np.bincount(owner[inside], minlength=len(centres)))[:-1])
        groups += [(int(block[c]), part[part != block[c]]) for c, part in zip(centres, parts, strict=True)]
        rows = rows[~inside]
    return groups


def cover_tree(ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> Tree:
    """The tree over the rows of ``points`` (whole numbers)."""
    norms = np.sqrt((points.astype(float) ** 2).sum(axis=1))
    largest = norms.max() or 1.0
    unit = np.column_stack((points / largest, np.sqrt(np.maximum(1 - (norms / largest) ** 2, 0))))
    order, first, last, cover = [0], [], [], []
    below = [(np.arange(1, len(ids)), 2.0)]
    # Nodes are numbered level by level, so the children of each stand side by side.
    for node, (rows, reach) in zip(order, below, strict=True):
        first.append(len(order))
        cosines = unit[rows] @ unit[node]
        cover.append(float(min(cosines.min(initial=1.0), 1.0)))
        while len(rows):
            # Two unit vectors at an angle with this cosine are ``reach`` apart.
            reach = min(reach, float(np.sqrt(max(2 - 2 * cosines.min(), 0)))) / 2
            if len(rows) <= _FEW or reach < 1e-6:
                groups, rows = [(int(r), rows[:0]) for r in rows], rows[:0]
            else:
                near = cosines >= 1 - reach**2 / 2
                groups = _net(unit, rows[~near], 1 - reach**2 / 2)
                rows, cosines = rows[near], cosines[near]
            order += [centre for centre, _ in groups]
            below += [(members, reach) for _, members in groups]
        last.append(len(order))
    order = np.array(order)
    return Tree(ids[order], labels[order], points[order], np.array(first), np.array(last), np.array(cover))


class Search:
    """The best results of one anchor so far, in each of its windows of scores."""

    def __init__(self, anchor: int, label: int, point: np.ndarray, windows: np.ndarray, same: bool, most: int):
        self.anchor, self.label, self.point, self.same, self.most = anchor, label, point, same, most
        self.low, self.high = windows[:, 0], windows[:, 1]
        self.need = self.low.copy()
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)
        self.norm = float(np.sqrt((point.astype(float) ** 2).sum()))

    def take(self, scores: np.ndarray, tree: Tree, nodes: slice) -> None:
        """Keep those of ``nodes`` that are among the best of a window."""
        good = np.flatnonzero((scores >= self.need.min()) & (scores <= self.high.max()))
        ids, labels = tree.ids[nodes][good], tree.labels[nodes][good]
        right = (labels == self.label) & (ids != self.anchor) if self.same else labels != self.label
        if not right.any():
            return
        scores = np.concatenate((self.scores, scores[good][right].astype(np.int64)))
        ids = np.concatenate((self.ids, ids[right]))
        order = np.lexsort((ids, -scores))
        scores, ids = scores[order], ids[order]
        starts, stops = np.searchsorted(-scores, -self.high), np.searchsorted(-scores, -self.low, side="right")
        kept = np.zeros(len(ids), bool)
        for i, (a, b) in enumerate(zip(starts.tolist(), stops.tolist(), strict=True)):
            kept[a:min(b, a + self.most)] = True
            if b - a >= self.most:
                self.need[i] = scores[a + self.most - 1]
        self.scores, self.ids = scores[kept], ids[kept]

    def open(self, upper: float, lower: float) -> bool:
        """Whether a score between the bounds could still be a result."""
        return bool(((upper >= self.need) & (lower <= self.high)).any())

    def descend(self, tree: Tree, points: np.ndarray, point: np.ndarray, largest: float, scores: np.ndarray) -> None:
        """Search ``tree``; ``scores`` are those of the root and its children."""
        scale, waiting, nodes = self.norm * largest, [], slice(0, len(scores))
        slack = 1e-6 * scale
        while True:
            self.take(scores, tree, nodes)
            inner = np.flatnonzero(tree.last[nodes] > tree.first[nodes])
            inner = inner[inner + nodes.start > 0]
            if len(inner):
                cosine = np.clip(scores[inner] / (scale or 1.0), -1, 1)
                cover = tree.cover[nodes][inner]
                flat, tilt = cosine * cover, np.sqrt((1 - cosine**2) * (1 - cover**2))
                upper = np.where(cosine >= cover, 1, flat + tilt) * scale + slack
                lower = np.where(cosine <= -cover, -1, flat - tilt) * scale - slack
                for node, u, w in zip((inner + nodes.start).tolist(), upper.tolist(), lower.tolist(), strict=True):
                    if self.open(u, w):
                        heapq.heappush(waiting, (-u, w, node))
            while waiting:
                upper, lower, node = heapq.heappop(waiting)
                if self.open(-upper, lower):
                    break
            else:
                return
            nodes = slice(tree.first[node], tree.last[node])
            scores = points[nodes] @ point


def _search_tree(tree: Tree, searches: list[Search]) -> None:
    largest = float(np.sqrt((tree.points.astype(float) ** 2).sum(axis=1).max()))
    # Sums of doubles are exact below 2**53, and much faster than sums of longs.
    kind = np.float64 if largest * max(s.norm for s in searches) < 2**52 else np.int64
    points = tree.points.astype(kind)
    for at in range(0, len(searches), _TOGETHER):
        part = searches[at:at + _TOGETHER]
        anchors = np.stack([s.point for s in part]).astype(kind)
        scores = anchors @ points[:tree.last[0]].T
        for search, point, row in zip(part, anchors, scores, strict=True):
            search.descend(tree, points, point, largest, row)


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def plant_trees(vectors: DataFrame, width: int, trees: int) -> DataFrame:
    """Cover trees over ``id``, ``label`` and ``vector`` (bigint, ``width`` numbers each), one row a tree.

    Of rows with the same id, that with the smallest label, then vector, takes part.
    """
    arrays = ["ids", "labels", "points", "first", "last", "cover"]

    def plant(rows: pa.Table) -> pa.Table:
        ids, labels, points = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], width)
        order = np.lexsort((*points.T[::-1], labels, ids))
        order = order[np.concatenate(([True], np.diff(ids[order]) != 0))]
        tree = cover_tree(ids[order], labels[order], points[order])
        return pa.table({n: pa.array([np.ascontiguousarray(a).tobytes()], pa.binary()) for n, a in zip(arrays, tree, strict=True)})

    dealt = vectors.withColumn("tree", F.pmod(F.xxhash64("id"), F.lit(trees)))
    return dealt.groupBy("tree").applyInArrow(plant, ", ".join(f"{a} binary" for a in arrays))


def _search_all(trees: DataFrame, anchors: pa.Table, width: int, windows: dict[int, np.ndarray] | None, most: int) -> DataFrame:
    """Each task's best results for every anchor: the nearest of its label, or with ``windows`` those of other labels."""
    ids, labels, points = anchors["id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["vector"], width)
    every = np.array([[-_ANY, _ANY]])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Search(i, y, x, every if windows is None else windows[i], windows is None, most)
                    for i, y, x in zip(ids.tolist(), labels.tolist(), points, strict=True) if windows is None or i in windows]
        for batch in batches:
            for row in batch.to_pylist():
                whole = {k: np.frombuffer(v, np.float64 if k == "cover" else np.int64) for k, v in row.items()}
                if searches:
                    _search_tree(Tree(**whole | {"points": whole["points"].reshape(-1, width)}), searches)
        for at in range(0, len(searches), 1000):
            part = searches[at:at + 1000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([s.anchor for s in part], [len(s.ids) for s in part]).astype(np.int64)),
                 pa.array(np.concatenate([s.ids for s in part])), pa.array(np.concatenate([s.scores for s in part]))],
                names=["anchor_id", "id", "score"])

    return trees.mapInArrow(search, _HITS)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label", positives: int = 5, negatives: int = 10, low: int = 30,
                        high: int = 90) -> DataFrame:
    """The hardest negatives of every anchor and positive.

    ``vector`` holds whole numbers. A row's score is its inner product with the anchor; higher comes first, then the
    smaller key. An anchor's positives are its first ``positives`` other rows of the same label. For each of them the
    first ``negatives`` rows of other labels follow whose score lies between ``low`` and ``high`` percent of the
    positive's, both included. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows with a null key, label, vector or component take no part; of rows with the same key one does. Shorter vectors are
    filled up with zeros. Fewer rows than asked for give fewer results, an empty table gives none. Scores must fit a long.
    """
    spark = rows.sparkSession
    complete = F.col(key).isNotNull() & F.col(label).isNotNull() & F.forall(vector, lambda x: x.isNotNull())
    usable = rows.where(complete).select(F.col(key).cast("bigint").alias("id"), F.xxhash64(label).alias("label"),
                                         F.col(vector).cast("array<bigint>").alias("vector"), is_anchor.alias("anchor"))
    count, width = usable.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 1, 1)
    usable = usable.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vector"))))
    trees = stored(plant_trees(usable.drop("anchor"), width, count // TREE_ROWS + 1), "vector-trees")
    first = F.min(F.struct("label", "vector", "anchor")).alias("row")
    anchors = stored(usable.groupBy("id").agg(first).where("row.anchor").select("id", "row.label", "row.vector"), "anchors")
    blocks = anchors.count() // ANCHOR_BLOCK + 1

    best = [F.col("score").desc(), "id"]
    results = []
    for at in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)) == at).toArrow()
        found = _search_all(trees, block, width, None, positives)
        rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(*best))
        pairs = stored(found.withColumn("rank", rank).where(F.col("rank") <= positives).select(
            "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
        windows: dict[int, list] = {}
        for anchor, score in zip(*(c.to_pylist() for c in pairs.select("anchor_id", "positive_score").toArrow().columns), strict=True):
            # Whole scores within the two percentages.
            windows.setdefault(anchor, []).append((-(-low * score // 100), high * score // 100))
        found = _search_all(trees, block, width, {k: np.array(v) for k, v in windows.items()}, negatives)
        score, limit = (F.col(c).cast("decimal(20,0)") for c in ("score", "positive_score"))
        inside = (limit * low <= score * 100) & (score * 100 <= limit * high)
        rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(*best))
        results.append(stored(found.join(pairs, "anchor_id").where(inside).withColumn("rank", rank).where(
            F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                                               "positive_score", F.col("score").alias("negative_score")), "hard-negatives"))
    whole = results[0]
    for other in results[1:]:
        whole = whole.unionByName(other)
    return whole
