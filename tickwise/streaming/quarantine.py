"""Streaming counts of malformed tick records, for alerting on feed breakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators.ticks import RECORD_KEY, message_defect
from tickwise.streaming.landings import ConsumedOffsets

_COUNTS = "reason string, records bigint, batch_id bigint"


def count_defects(records: DataFrame, counts_path: str, checkpoint: str, trigger: str | None = None,
                  available_now: bool = False) -> StreamingQuery:
    """Start a stream that appends each micro-batch's malformed records per reason to ``counts_path``.

    A record counts in the micro-batch where it first arrives, however late; copies that land later count nowhere.
    A replayed micro-batch overwrites its own counts, so none is counted twice after a stop.
    """
    spark = records.sparkSession
    consumed = ConsumedOffsets(spark, f"{checkpoint}/consumed_ranges")
    spark.createDataFrame([], "reason string, records bigint").write.mode("overwrite").parquet(
        f"{counts_path}/batch_id=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = consumed.first_landings(batch.select(*RECORD_KEY, message_defect(F.col("value")).alias("reason")), batch_id).persist()
        try:
            fresh.where("reason is not null").groupBy("reason").agg(F.count("*").alias("records")).write.mode("overwrite").parquet(
                f"{counts_path}/batch_id={batch_id}")
            consumed.remember(fresh, batch_id)
        finally:
            fresh.unpersist()

    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def read_defect_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """``batch_id, reason, records`` written so far."""
    return spark.read.schema(_COUNTS).parquet(counts_path).select("batch_id", "reason", "records")
