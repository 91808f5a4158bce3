"""Quality rules: hard limits on length and repetition, then a likelihood ratio of hashed n-grams.

Words and word pairs are hashed into a fixed number of buckets. Two multinomials over the buckets are counted,
one from trusted texts and one from the whole corpus; a text's score is the mean over its n-grams of
``log(p_trusted / p_corpus)``. Texts that read like the trusted ones score near or above zero, texts made of
n-grams that trusted ones hardly use score far below. Every text is kept or dropped by one fixed threshold.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import WORD, let, neighbours, words

BUCKETS = 1 << 16
MIN_MEAN_RATIO = -0.13
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def _grams(hashes: Column, pairs: Column, buckets: int) -> Column:
    """Buckets of all words and neighbouring word pairs, from their hashes."""
    mask = F.lit(buckets - 1).cast("bigint")
    return F.transform(F.concat(hashes, pairs), lambda h: h.bitwiseAND(mask).cast("int"))


def _word_hashes(found: Column) -> Column:
    return F.transform(found, lambda w: F.xxhash64(w))


def gram_counts(docs: DataFrame, trusted: Column, text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """N-grams of ``docs`` per ``bucket``: all of them (``n``) and those of the trusted rows (``target``)."""
    grams = docs.select(
        F.coalesce(trusted, F.lit(False)).cast("int").alias("target"),
        F.explode(let(_word_hashes(words(F.col(text))),
                      lambda h: _grams(h, neighbours(h, 1), buckets))).alias("bucket"))
    return grams.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("target").alias("target"))


def ratios_of_counts(seen: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """``log(p_trusted / p_corpus)`` per bucket with add-one smoothing, from one row of counts per bucket."""
    every = seen.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    counts = every.join(seen, "bucket", "left").select(
        "bucket", (F.coalesce("n", F.lit(0)) + 1).alias("n"), (F.coalesce("target", F.lit(0)) + 1).alias("target"))
    table = counts.agg(
        F.sort_array(F.collect_list(F.struct("bucket", (F.log("target") - F.log("n")).alias("log_odds")))).alias("rows"),
        F.sum("n").alias("n"), F.sum("target").alias("target"))
    shift = F.log(F.col("n")) - F.log(F.col("target"))
    return table.select(F.when(F.col("target") == buckets, F.array_repeat(F.lit(0.0), buckets)).otherwise(
        F.transform("rows", lambda r: r["log_odds"] + shift))).first()[0]


def log_ratios(docs: DataFrame, trusted: Column, text: str = "text", buckets: int = BUCKETS) -> list[float]:
    """``log(p_trusted / p_corpus)`` per bucket, counted over all of ``docs`` with add-one smoothing.

    ``trusted`` marks the rows of the target set (null: not trusted). ``buckets`` is a power of two; the
    result has that length, whatever the corpus size. Without any trusted text all ratios are zero.
    """
    return ratios_of_counts(gram_counts(docs, trusted, text, buckets), buckets)


def _repeated_words(pairs: Column) -> Column:
    """Words that lie in an eight-word window found twice or more in the text, the first one included."""

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        repeated = let(ordered, lambda o: F.sort_array(F.transform(F.filter(
            o, lambda x, i: ((i > 0) & (F.get(o, i - 1)["h"] == x["h"]))
            | F.coalesce(F.get(o, i + 1)["h"] == x["h"], F.lit(False))), lambda x: x["at"])))
        start = F.struct(F.lit(0).alias("n"), F.lit(-8).alias("last"))
        return let(repeated, lambda at: F.aggregate(
            at, start,
            lambda acc, i: F.struct((acc["n"] + F.least(F.lit(8), i - acc["last"])).alias("n"),
                                    i.alias("last")),
            lambda acc: acc["n"]))

    eights = let(let(pairs, lambda p: neighbours(p, 2)), lambda p: neighbours(p, 4))
    return let(eights, lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(covered(found))).cast("bigint")


def judge_quality(docs: DataFrame, ratios: list[float], text: str = "text",
                  min_mean_ratio: float = MIN_MEAN_RATIO) -> DataFrame:
    """Add word statistics, ``base_failed``, ``mean_ratio`` and ``kept`` to every row.

    ``ratios`` comes from ``log_ratios``. A null, empty or blank text has no words and fails the base rules;
    its ``mean_ratio`` is null. Equal texts get equal verdicts. Input columns stay, unless named like one of
    the added columns, which then takes their place.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    buckets = len(ratios)
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))

    def measured(found: Column) -> Column:
        return let(_word_hashes(found), lambda h: let(neighbours(h, 1), lambda p: F.struct(
            F.size(found).cast("bigint").alias("n_words"),
            F.length(F.array_join(found, "")).cast("bigint").alias("word_chars"),
            _repeated_words(p).alias("n_repeat_words"),
            (F.aggregate(_grams(h, p, buckets), F.lit(0.0), lambda total, b: total + table[b])
             / F.nullif(F.size(h) + F.size(p), F.lit(0))).alias("mean_ratio"))))

    judged = docs.withColumn("_m", let(words(F.col(text)), measured)).withColumns({
        "n_words": F.col("_m.n_words"),
        "word_chars": F.col("_m.word_chars"),
        "n_symbols": F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("bigint"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        "n_repeat_words": F.col("_m.n_repeat_words"),
        "mean_ratio": F.col("_m.mean_ratio"),
    }).drop("_m")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("mean_ratio") >= min_mean_ratio))
