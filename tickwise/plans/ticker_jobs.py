"""Jobs over landed ticker replies: parse, poll to ledger, publish to the topic, poller health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators.ledger import format_ledger
from tickwise.operators.tickers import fetch_health, parse_tickers
from tickwise.operators.ticks import encode_ticks
from tickwise.plans import sql_parts
from tickwise.plans.common import ticker_responses
from tickwise.session import cut_lineage, output_root
from tickwise.sources.ledger import append_ledger
from tickwise.sources.tables import read_table, write_table
from tickwise.sources.topic import write_messages

_POLLED = "seq bigint, timestamp string, symbol string, price string"


def parse_ticker_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable prices of the landed replies with the requested pair and poll time."""
    return parse_tickers(ticker_responses(spark, tables_dir)).select("fetch_id", "fetched_at", "symbol", "price")


def poll_tickers_to_ledger(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Append each usable polled price to the CSV ledger ``out``/ledger as UTC time text, pair and two-decimal price.

    The table ``out``/polls beside it keeps the same lines with ``seq``, the id of their poll, and is returned. A further
    run on the same folder appends only polls that are not there yet. Failed replies give no line.
    """
    root = output_root(spark, "poller", out)
    prices = parse_tickers(ticker_responses(spark, tables_dir)).withColumnRenamed("fetch_id", "seq")
    # An empty first part, so that the table can be read before the first line.
    spark.createDataFrame([], _POLLED).write.mode("append").parquet(f"{root}/polls")
    polls = spark.read.schema(_POLLED).parquet(f"{root}/polls")
    lines = cut_lineage(format_ledger(prices.join(polls, "seq", "left_anti"), time_col="fetched_at", keep=("seq",)))
    append_ledger(lines, f"{root}/ledger")
    lines.select("seq", "timestamp", "symbol", "price").write.mode("append").parquet(f"{root}/polls")
    return spark.read.schema(_POLLED).parquet(f"{root}/polls")


def publish_ticks(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Encode each usable polled price as an ``epoch,pair,price`` message and publish it.

    Offline the topic is the text folder ``out``/messages of bare messages; the returned rows pair each message with its poll id.
    """
    prices = parse_tickers(ticker_responses(spark, tables_dir))
    messages = encode_ticks(prices, time_col="fetched_at", keep=("fetch_id",))
    root = output_root(spark, "topic", out)
    published = read_table(spark, write_table(messages.select("fetch_id", "value"), f"{root}/polls"))
    write_messages(published, f"{root}/messages", format="text")
    return published


def fetch_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poller health per pair and UTC hour."""
    return fetch_health(ticker_responses(spark, tables_dir))


# Reference SQL (DuckDB) of the ticker jobs, used by the tests.

PARSED_TICKERS_SQL = f"""
WITH {sql_parts.PARSED_REPLIES_CTE}
SELECT fetch_id, fetched_at, symbol, price FROM priced WHERE price IS NOT NULL
"""

POLLED_LEDGER_SQL = f"""
WITH {sql_parts.PARSED_REPLIES_CTE}
SELECT fetch_id AS seq, strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%d %H:%M:%S') AS timestamp,
       symbol, printf('%.2f', price) AS price
FROM priced WHERE price IS NOT NULL
"""

FETCH_HEALTH_SQL = f"""
WITH {sql_parts.PARSED_REPLIES_CTE}
SELECT symbol, to_timestamp(floor(epoch(fetched_at) / 3600)::BIGINT * 3600) AS hour,
       count(*) AS polls, count(price) AS priced,
       count(*) FILTER (WHERE http_status IS NULL) AS timeouts,
       count(*) FILTER (WHERE http_status IS NOT NULL AND http_status <> 200) AS errors
FROM priced GROUP BY ALL
"""

PUBLISHED_MESSAGES_SQL = f"""
WITH {sql_parts.PARSED_REPLIES_CTE}
SELECT fetch_id,
       printf('%d.%06d', epoch_us(fetched_at) // 1000000, epoch_us(fetched_at) % 1000000) || ',' || symbol || ','
           || price_text AS value
FROM priced WHERE price IS NOT NULL
"""
