"""Corpus pipeline: from raw documents to packed training sequences.

Quality rules, near-duplicates, benchmark leaks, personal data, packing. Each stage takes the documents that the one
before it kept, written as Parquet in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import decontamination, jobs, near_duplicates, packing, personal_data, quality_rules
from tickwise.llm.storage import stored
from tickwise.session import remove_folder, scratch_path


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null, empty and very short texts fail them."""
    judged = quality_rules.judge_quality(docs.select(F.struct("*").alias("_doc"), "text"),
                                         jobs.quality_ratios(spark, tables_dir, docs))
    return judged.where("kept").select("_doc.*")


#: Row numbers that may go to every task.
MAX_BROADCAST_ROWS = 1_000_000


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a row number ``_row`` that stays the same however often they are read; doc_ids may repeat or be null.

    A row of a Parquet table is known by its file and its place there. Other rows are written down once.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    try:
        return docs.select("*", place.alias("_row"))
    except AnalysisException:
        return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` but those whose ``_row`` is in ``dropped``; texts are shuffled only if that table is large."""
    dropped = stored(dropped, "dropped-rows")
    if dropped.count() <= MAX_BROADCAST_ROWS:
        dropped = F.broadcast(dropped)
    return rows.join(dropped, "_row", "left_anti").drop("_row")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest doc_id, or any if none has one."""
    rows = _numbered(docs)
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row").alias("_key")
    groups = near_duplicates.group_near_duplicates(rows.select(key, "text"), "_key")
    return _without(rows, groups.where("_key._row <> component._row").select("_key._row"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark question in them."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    rows = _numbered(docs)
    return _without(rows, decontamination.find_leaks(rows, benchmark, "_row").select("_row").distinct())


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the new text where it exists."""
    redacted = personal_data.redact(docs)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents with their ids and places in sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces.

    Each stage's documents are removed once the next stage is written, so two copies of the corpus exist at most.
    """
    docs, before = spark.read.parquet(f"{tables_dir}/documents.parquet"), None
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        kept = stage(spark, docs, tables_dir)
        kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
        if before:
            remove_folder(spark, before)
        before = path
    return docs
