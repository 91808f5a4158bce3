"""Exact duplicates, periodic runs and hard negatives against brute force, on small rows made up here."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import exact_duplicates, hard_negatives, jobs, periodic_runs

SPACE = re.compile(r"[\x20\x09-\x0D]")


def test_one_row_of_each_text_stays(spark, scratch):
    long = "same start " * 30
    texts = [(1, None), (2, ""), (3, " \n\t"), (4, "ab c"), (5, "a b  c"), (6, "abc"), (6, "abc"), (None, "abc"), (7, "a bc"),
             (8, long + "x"), (9, long + "y"), (10, long + "x "), (None, "alone"), (11, "żółć 😀"), (12, "żółć😀")]
    texts += [(100 + i, "copy of many") for i in range(3000)]
    docs = spark.createDataFrame([(i, t, "x", True) for i, t in texts], "doc_id bigint, text string, rank string, kept boolean")
    found = exact_duplicates.group_exact_duplicates(docs.repartition(3))
    assert found.columns == ["doc_id", "rank", "keep_id", "group_size", "kept"]
    groups = {}
    for i, t in texts:
        groups.setdefault(SPACE.sub("", t or ""), []).append((-len(t or ""), i is None, i))
    want = sorted((str(i), str(min(g)[2]), len(g)) for g in groups.values() for _, _, i in g)
    rows = found.collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in rows) == want
    assert sum(r.kept for r in rows) == len(groups) and all(r.doc_id == r.keep_id for r in rows if r.kept)
    assert exact_duplicates.group_exact_duplicates(docs.limit(0)).count() == 0

    docs.where("doc_id is not null").dropDuplicates(["doc_id"]).write.parquet(f"{scratch}/documents.parquet")
    report = {r.doc_id: r for r in jobs.exact_duplicate_groups(spark, scratch).collect()}
    assert report[9].text_sha256 == hashlib.sha256(SPACE.sub("", long + "y").encode()).hexdigest()
    assert (report[4].keep_id, report[5].group_size, report[8].keep_id, report[10].kept) == (5, 3, 10, True)


def plain_runs(words, least):
    """Every stretch that repeats with some period, for all periods in turn; multiples of a period find the same stretch."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            stop = at
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop - at + period >= max(least, 2 * period):
                found.setdefault((at, stop - at + period), period)
            at = max(stop, at + 1)
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_match_a_search_over_all_periods(least):
    rng = random.Random(least)
    for _ in range(150):
        texts = []
        for _ in range(rng.randint(1, 5)):
            text, letters = [], rng.choice([1, 2, 3, 9])
            while len(text) < rng.randint(0, 80):
                text += [b"%d" % rng.randrange(letters) for _ in range(rng.randint(1, 9))] * rng.randint(1, 6)
            texts.append(text)
        found = periodic_runs.runs_of_texts(texts, least)
        assert [[tuple(r) for r in f.tolist()] for f in found] == [plain_runs(t, least) for t in texts]


def test_very_long_runs_are_whole():
    tail = [b"%d" % (i * i) for i in range(1000)]
    found = periodic_runs.runs_of_texts([[b"a"] * 200_000, [b"a", b"b", b"c"] * 50_000 + tail])
    assert [f.tolist() for f in found] == [[[0, 200_000, 1]], [[0, 150_000, 3]]]


def test_repetition_is_reported_and_removed(spark):
    said = "x y z " + "one two\n three " * 5 + "one end"
    rows = [(1, None), (2, " "), (3, "no repetition here"), (None, said), (4, said), (4, said)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, runs string")
    found = {r.doc_id: r for r in periodic_runs.find_runs(docs).collect()}
    assert [tuple(r) for r in found[4].runs] == [(2, 16, 3)] and found[4].collapsed == "x y z one two three end"
    assert (found[1].runs, found[1].collapsed, found[2].collapsed) == ([], "", "") and found[None].runs
    report = {r.doc_id: r for r in jobs.repetition_report(docs).collect()}
    assert tuple(report[4]) == (4, 1, 2, 16, 3, 5333, hashlib.sha256(b"2,16,3\n").hexdigest(),
                                hashlib.sha256(found[4].collapsed.encode()).hexdigest())
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(report[1]) == (1, 0, None, None, None, None, empty, empty)
    assert jobs.repetition_report(docs.limit(0)).count() == 0


def plain_negatives(rows, anchors, positives, negatives, low, high):
    out = []
    for a, label, x in rows:
        if a not in anchors:
            continue
        scored = sorted((-int(np.dot(x, y)), i, other) for i, other, y in rows)
        for p, i in [(-s, i) for s, i, other in scored if other == label and i != a][:positives]:
            fit = [(i2, -s) for s, i2, other in scored if other != label and low * p <= -100 * s <= high * p][:negatives]
            out += [(a, i, k + 1, n, p, s) for k, (n, s) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1, 10**7])
def test_negatives_match_a_full_search(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 12)
    rng = np.random.default_rng(scale)
    centres = rng.integers(-90, 90, (12, 6))
    points = centres[rng.integers(0, 12, 600)] + rng.integers(-9, 9, (600, 6)) * rng.integers(0, 2, (600, 1))
    points[:40], points[40:44] = points[50], 0
    rows = [(i, int(rng.integers(0, 4)), (p * scale).tolist()) for i, p in enumerate(points)]
    odd = [(1000, None, [1] * 6), (1020, 1, None), (1040, 1, [1, None, 1, 1, 1, 1]), (None, 1, [1] * 6), rows[20]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id bigint, label int, embedding array<bigint>, score string")
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0, positives=3, negatives=4)
    assert sorted(tuple(r) for r in found.collect()) == plain_negatives(rows, set(range(0, 600, 20)), 3, 4, 30, 90)


def test_few_or_no_vectors_give_few_or_no_negatives(spark):
    table = spark.createDataFrame([(0, 1, [1.0]), (1, 1, [0.5, 0.25]), (2, 2, [0.4]), (3, 2, [float("nan")])],
                                  "vec_id bigint, label int, embedding array<float>")
    assert [tuple(r) for r in jobs.hard_negatives(table).collect()] == [(0, 1, 1, 2, 32768, 26112)]
    assert jobs.hard_negatives(table.limit(0)).count() == 0
