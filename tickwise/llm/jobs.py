"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (
    decontamination,
    exact_duplicates,
    near_duplicates,
    packing,
    page_text,
    periodic_runs,
    personal_data,
    quality_model,
    quality_rules,
    ranks,
    samples,
    sharding,
    storage,
    toxicity,
)
from tickwise.llm.hard_negatives import mine_hard_negatives


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


#: Ids of texts labelled as good that may go to every task; more of them are joined by a shuffle.
TRUSTED_BLOCK = 1 << 20


def quality_ratios(spark: SparkSession, tables_dir: str, docs: DataFrame, block: int = TRUSTED_BLOCK) -> list[float]:
    """Log ratios over all of ``docs``, with all texts labelled as good as the trusted set.

    The corpus is read once, however many labels there are. Up to ``block`` labels texts are not shuffled for it.
    """
    good = _table(spark, tables_dir, "labels").where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    good = storage.stored(good.withColumn("trusted", F.lit(True)), "trusted-ids")
    texts = docs.select("doc_id", "text")
    if good.count() <= block:
        marked = texts.join(F.broadcast(good), "doc_id", "left")
    else:
        # Texts without an id have no label and need no partner.
        marked = texts.where("doc_id is not null").join(good, "doc_id", "left").unionByName(
            texts.where("doc_id is null").withColumn("trusted", F.lit(None).cast("boolean")))
    return quality_rules.ratios_of_counts(storage.stored(quality_rules.gram_counts(marked, F.col("trusted")), "gram-counts"))


def rule_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics of every document, whether it fails the base rules, and whether it is kept."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = quality_rules.judge_quality(docs, quality_ratios(spark, tables_dir, docs))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "mean_ratio")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind and the places of all spans."""
    base = ("email", "ip", "card", "phone")
    every = tuple(kind.name for kind in personal_data.KINDS)
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *[F.size(F.col("found")[kind]).cast("bigint").alias(f"n_{kind}") for kind in base],
        F.sha2(personal_data.span_list(F.col("found"), base), 256).alias("base_sha256"),
        personal_data.span_list(F.col("found"), every).alias("spans"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark question, also with other numbers or names: one row per pair."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id among its near-duplicates."""
    groups = near_duplicates.group_near_duplicates(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; one fifth of the labels is held out of the training."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    seen = samples.fold("doc_id", 5) != 0
    model = toxicity.fit(docs.where(seen), _table(spark, tables_dir, "labels").where(seen))
    return docs.select("doc_id", (~seen).alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias(
        "score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; one quarter of the labels is held out of the training."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    seen = samples.fold("doc_id", 4) != 2
    model = quality_model.fit(docs.where(seen), _table(spark, tables_dir, "labels").where(seen))
    return docs.select("doc_id", (~seen).alias("held_out"), quality_model.quality_score(F.col("text"), model).alias(
        "score")).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document among 24 of equal weight, its place there, and its shard once a 25th is added."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = storage.stored(_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), sharding.rendezvous_shard(F.col("doc_id"), [1.0] * 24).alias("shard"),
        sharding.rendezvous_shard(F.col("doc_id"), [1.0] * 25).alias("grown_shard")), "shards")
    return ranks.numbered(rows, "shard", ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 1024 tokens."""
    packed = packing.pack_documents(_table(spark, tables_dir, "documents"), keep_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_main_text(_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which document of those with the same text stays, and the digest of its text."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.sha2(exact_duplicates.squeezed(F.col("text")), 256).alias("text_sha256"))
    return exact_duplicates.group_exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repetition_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: how many, the longest, and digests of all runs and of the text without them."""
    found = periodic_runs.find_runs(docs.select("doc_id", "text"))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("size"), r.start, r.period)))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.size")).alias("length"), F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.size div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every row whose vec_id is divisible by 100, by inner products of components in steps of 1/256."""
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    steps = F.when(finite, F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("bigint")))
    return mine_hard_negatives(embeddings.select("vec_id", "label", steps.alias("embedding")), F.col("vec_id") % 100 == 0)
