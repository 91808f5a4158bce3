"""Benchmark decontamination by question templates.

Texts are brought to a template form: numbers, names and units become typed slots, everything else is lower-cased
words. Windows of eight template words are hashed and joined with those of the benchmark, which also catches
questions whose numbers or names were changed. A find is kept only if its slots are consistent: within the matched
windows, most slots that hold one value in the question must hold one value in the text as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import stored
from tickwise.llm.text import let, neighbours

WINDOW = 8
MIN_WINDOWS = 6
MIN_SHARE = 0.5
#: Shorter items say too little: a text that holds one among other words is no leak.
MIN_WORDS = 5
MAX_BROADCAST_WINDOWS = 1_000_000
MAX_BROADCAST_HITS = 1_000_000

#: Units that may follow a number.
UNITS = ("km|cm|mm|m|miles?|feet|ft|inch(?:es)?|kg|g|mg|lbs?|pounds?|tons?|litres?|liters?|ml|l|hours?|minutes?|"
         "seconds?|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent|degrees?|mph|kmh")

_NUMBER = r"[0-9]++(?:[.,:/][0-9]++)*+"
_NAME = r"\p{Lu}(?<=[^.!?\s]\s\p{Lu})(\p{Ll}+)"
# Slots carry their type and value: §n12 is a number, §akim a name, §ukm a unit.
_SLOT = "§"


def template_words(text: Column) -> Column:
    """Template words of ``text``: lower-case words, and slots that keep their value behind a type mark."""
    named = F.regexp_replace(F.coalesce(text, F.lit("")), _NAME, f"{_SLOT}a$0")
    numbered = F.when(named.rlike("[0-9]"), F.regexp_replace(
        F.regexp_replace(named, _NUMBER, f"{_SLOT}n$0"),
        rf"(?i)({_SLOT}n[0-9.,:/]*+)\s?({UNITS})(?![\p{{L}}\p{{N}}])", rf"$1 {_SLOT}u$2")).otherwise(named)
    split = F.split(F.lower(numbered), rf"(?:[^\p{{L}}\p{{N}}{_SLOT}.,:/]|[.,:/](?![0-9]))+")
    return F.filter(split, lambda w: w != "")


def _windows(found: Column) -> Column:
    """Hashes of all eight-word windows; a shorter text is one window of its own."""
    plain = F.transform(found, lambda w: F.xxhash64(
        F.when(w.startswith(_SLOT), F.substring(w, 1, 2)).otherwise(w)))
    return let(plain, lambda h: F.when(F.size(h).between(1, WINDOW - 1), F.array(F.xxhash64(h))).otherwise(
        let(let(neighbours(h, 1), lambda p: neighbours(p, 2)), lambda p: neighbours(p, 4))))


def _placed(hashes: Column) -> Column:
    return F.transform(hashes, lambda h, i: F.struct(i.alias("_place"), h.alias("_hash")))


def _short_windows(found: Column, sizes: list[int]) -> Column:
    """Places and hashes of all windows as long as the shorter benchmark items; the shortest must be the whole text."""
    plain = F.transform(found, lambda w: F.xxhash64(
        F.when(w.startswith(_SLOT), F.substring(w, 1, 2)).otherwise(w)))

    def of_size(size: int, hashes: Column) -> Column:
        every = F.slice(F.transform(hashes, lambda h, i: F.xxhash64(F.array(
            *[F.get(hashes, i + k) for k in range(size)]))), 1, F.greatest(F.size(hashes) - size + 1, F.lit(0)))
        return every if size >= MIN_WORDS else F.when(F.size(hashes) == size, every).otherwise(F.array().cast("array<bigint>"))

    return let(plain, lambda h: F.concat(*[_placed(of_size(size, h)) for size in sizes]))


def _consistent(pairs: Column) -> Column:
    """Whether more than half of the slot pairs (ours, theirs) give their question's value its usual value in the text."""
    def most_frequent(values: Column) -> Column:
        return F.array_max(F.transform(F.array_distinct(values), lambda v: F.size(F.filter(values, lambda x: x == v))))

    def agreeing(found: Column) -> Column:
        asked = F.array_distinct(F.transform(found, lambda p: p["theirs"]))
        return F.aggregate(F.transform(asked, lambda value: let(F.transform(F.filter(
            found, lambda p: p["theirs"] == value), lambda p: p["ours"]), most_frequent)), F.lit(0), lambda n, x: n + x)

    return let(pairs, lambda found: (F.size(found) == 0) | (2 * agreeing(found) > F.size(found)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Benchmark items found in ``docs``: one row per document and item with the matched share.

    Returns ``key``, ``item``, ``windows`` (matching template windows at one alignment) and ``share`` (of the
    item's windows). An item counts as found with half of its windows or with six in a row of places, 13 words.
    Items of fewer than five template words are found only where they are the whole text.
    Null or empty texts match nothing and repeated rows give one result; rows with a null key count as one document. An empty benchmark finds nothing.
    """
    items = stored(benchmark.select(F.col(item).alias("_item"), template_words(F.col(item_text)).alias("_theirs"))
                   .where(F.size("_theirs") > 0).withColumn("_hashes", _windows(F.col("_theirs"))), "benchmark")
    short = [r[0] for r in items.where(F.size("_theirs") < WINDOW).select(F.size("_theirs")).distinct().collect()]
    parts = items.select("_item", F.size("_hashes").alias("_of"), F.posexplode("_hashes").alias("_at", "_hash"))
    # The benchmark's windows go to every task while they are few; a larger set is joined by hash.
    if parts.count() <= MAX_BROADCAST_WINDOWS:
        parts = F.broadcast(parts)

    # As a struct the key can be null and still be joined.
    source = docs.select(F.struct(F.col(key).alias("of")).alias("_key"), F.col(text).alias("_text"))
    windows = let(template_words(F.col("_text")), lambda w: F.concat(
        let(F.when(F.size(w) >= WINDOW, _windows(w)).otherwise(F.array().cast("array<bigint>")), _placed),
        *([_short_windows(w, short)] if short else [])))
    hits = source.select("_key", F.inline(windows)).join(parts, "_hash").groupBy(
        "_key", "_item", "_of", (F.col("_place") - F.col("_at")).alias("_shift")).agg(
        F.collect_set("_at").alias("_starts")).withColumn("_windows", F.size("_starts"))
    enough = F.col("_windows") >= F.least(F.lit(MIN_WINDOWS), F.ceil(F.col("_of") * MIN_SHARE))
    found = stored(hits.where(enough), "template-hits")

    # Slots matter only where the item has any; those finds go back to the text for their values.
    slotted = items.where(F.exists("_theirs", lambda w: w.startswith(_SLOT))).select("_item", "_theirs")
    sure = found.join(slotted.select("_item"), "_item", "left_anti").select("_key", "_item", "_windows", "_of")
    hits = found.join(slotted, "_item")
    # While hits are few they go to the texts, which then need not be shuffled.
    if found.count() <= MAX_BROADCAST_HITS:
        hits = F.broadcast(hits)
    doubtful = source.join(hits, "_key").withColumn("_ours", template_words(F.col("_text")))

    width = F.least(F.lit(WINDOW), F.size("_theirs"))
    matched = F.array_distinct(F.flatten(F.transform("_starts", lambda at: F.sequence(at, at + width - 1))))
    pairs = F.filter(F.transform(matched, lambda i: F.struct(
        F.get("_ours", (i + F.col("_shift")).cast("int")).alias("ours"), F.get("_theirs", i).alias("theirs"))),
        lambda p: p["ours"].startswith(_SLOT) & p["theirs"].startswith(_SLOT))
    checked = doubtful.where(_consistent(pairs)).select("_key", "_item", "_windows", "_of")
    return sure.unionByName(checked).groupBy("_key", "_item").agg(
        F.max("_windows").alias("windows"), F.max(F.col("_windows") / F.col("_of")).alias("share")).select(
        F.col("_key.of").alias(key), F.col("_item").alias(item), "windows", "share")
