"""Latest valid price per pair from the tick stream, kept in streaming state across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators.ticks import decode_ticks
from tickwise.streaming.snapshots import Snapshots, newest_snapshot

_ARRIVAL = ["kafka_ts", "kafka_partition", "kafka_offset"]
_PRICES = "symbol string, ts timestamp, price double, kafka_ts timestamp, kafka_partition int, kafka_offset bigint"


def _latest(ticks: DataFrame) -> DataFrame:
    last = F.max(F.struct(*_ARRIVAL, "ts", "price"))
    return ticks.groupBy("symbol").agg(last.alias("_l")).select("symbol", "_l.ts", "_l.price", "_l.kafka_ts",
                                                                 "_l.kafka_partition", "_l.kafka_offset")


def latest_price_stream(records: DataFrame) -> DataFrame:
    """Per pair, the valid tick that arrived last (greatest broker time, then partition, then offset).

    Arrival decides, not event time, so a late tick can be the latest. Valid means non-null time, pair
    and price, and a price that is not NaN. The state is one row per pair; a record landed twice
    cannot change a maximum, so no de-duplication state is needed.
    """
    ticks = decode_ticks(records, keep=tuple(_ARRIVAL))
    valid = ticks.where(F.col("ts").isNotNull() & F.col("symbol").isNotNull() & F.col("price").isNotNull()
                        & ~F.isnan(F.col("price")))
    return _latest(valid)


def write_latest_prices(latest: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                        available_now: bool = False) -> StreamingQuery:
    """Keep one row per pair under ``path``: each micro-batch merges the pairs it updates into the table before it.

    Readers see the whole table of one micro-batch or the next, never a part; a replay writes the same table again.
    """
    prices = Snapshots(latest.sparkSession, path, _PRICES)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        prices.write(batch_id, _latest(prices.before(batch_id).unionByName(batch)))

    writer = (latest.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def read_latest_prices(spark: SparkSession, path: str) -> DataFrame:
    """The current latest price per pair as kept by ``write_latest_prices``; reads one row per pair."""
    return newest_snapshot(spark, path, _PRICES).select("symbol", "ts", "price", "kafka_ts")
