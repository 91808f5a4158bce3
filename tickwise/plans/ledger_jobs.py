"""Jobs over the landed price ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators.audits import feed_deviation
from tickwise.operators.bars import sliding_bars
from tickwise.operators.ledger import clean_ledger as clean_lines
from tickwise.operators.ledger import latest_line, latest_per_symbol, ledger_ticks, quarantine_ledger, typed_lines
from tickwise.plans import sql_parts
from tickwise.plans.common import decoded_ticks, ledger_lines
from tickwise.session import output_root
from tickwise.sources.tables import read_table, write_table


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger line: texts kept, price as a number (null when not a number)."""
    return typed_lines(ledger_lines(spark, tables_dir))


def latest_price_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-price answer: the line with the greatest line number, whatever it holds."""
    return latest_line(ledger_lines(spark, tables_dir)).select("line_no", "timestamp", "symbol", "price")


def latest_price_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair, the latest line carrying a finite numeric price."""
    return latest_per_symbol(ledger_lines(spark, tables_dir))


def ledger_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cannot serve as prices, with the first reason found."""
    return quarantine_ledger(ledger_lines(spark, tables_dir))


def clean_ledger(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The typed, de-duplicated ledger, written as a table to ``out`` in place of the previous one."""
    path = write_table(clean_lines(ledger_lines(spark, tables_dir)), output_root(spark, "clean_ledger", out))
    return read_table(spark, path)


def ledger_minute_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute mean price per pair every 10 seconds as the poller's ledger saw it."""
    return sliding_bars(ledger_ticks(ledger_lines(spark, tables_dir)))


def feed_deviation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair and day, how far the poller's bars lie from the topic's."""
    return feed_deviation(ledger_minute_bars(spark, tables_dir),
                          sliding_bars(decoded_ticks(spark, tables_dir, keep=()), slot_col="_slot"))


# Reference SQL (DuckDB) of the ledger jobs, used by the tests.

TYPED_LEDGER_SQL = f"""
SELECT line_no, timestamp, symbol, {sql_parts.decimal('price')} AS price FROM price_ledger
"""

LATEST_LINE_SQL = TYPED_LEDGER_SQL + """
ORDER BY line_no DESC NULLS LAST, timestamp DESC NULLS LAST, symbol DESC NULLS LAST, price DESC NULLS LAST
LIMIT 1"""

LATEST_PER_SYMBOL_SQL = f"""
WITH ranked AS (
    SELECT symbol, line_no, timestamp, {sql_parts.finite_decimal('price')} AS price,
           row_number() OVER (PARTITION BY symbol ORDER BY line_no DESC NULLS LAST, timestamp DESC NULLS LAST,
                                                           price DESC NULLS LAST) AS rn
    FROM price_ledger
    WHERE symbol IS NOT NULL AND {sql_parts.finite_decimal('price')} IS NOT NULL
)
SELECT symbol, line_no, timestamp, price FROM ranked WHERE rn = 1
"""

_CHECKED_LEDGER_CTE = f"""
checked AS (
    SELECT *,
           CASE WHEN timestamp = 'timestamp' AND symbol = 'symbol' AND price = 'price' THEN 'header'
                WHEN timestamp IS NULL
                     OR NOT regexp_full_match(timestamp, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                     OR try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_timestamp'
                WHEN symbol IS NULL OR regexp_full_match(symbol, '[\\s\\x{{00a0}}]*') THEN 'bad_symbol'
                WHEN {sql_parts.finite_decimal('price')} IS NULL THEN 'bad_price'
           END AS reason
    FROM price_ledger
)"""

LEDGER_QUARANTINE_SQL = f"""
WITH {_CHECKED_LEDGER_CTE}
SELECT line_no, reason, timestamp, symbol, price FROM checked WHERE reason IS NOT NULL
"""

CLEAN_LEDGER_SQL = f"""
WITH {_CHECKED_LEDGER_CTE}
SELECT min(line_no) AS line_no, strptime(timestamp, '%Y-%m-%d %H:%M:%S')::TIMESTAMP AS logged_at, symbol,
       TRY_CAST(trim(price) AS DOUBLE) AS price
FROM checked WHERE reason IS NULL
GROUP BY timestamp, symbol, price
"""

LEDGER_BARS_SQL = f"""
WITH lines AS ({CLEAN_LEDGER_SQL})
SELECT to_timestamp((floor(epoch(logged_at - INTERVAL 1 HOUR) / 10)::BIGINT - k) * 10) AS time, symbol,
       {sql_parts.EXACT_MEAN} AS ma1
FROM lines, range(6) AS r(k) GROUP BY ALL
"""

FEED_DEVIATION_SQL = f"""
WITH {sql_parts.BARS_CTE},
polled AS ({LEDGER_BARS_SQL}),
pairs AS (
    SELECT coalesce(p.symbol, b.symbol) AS symbol, (coalesce(p.time, b.time) AT TIME ZONE 'UTC')::DATE AS day,
           p.time AS polled_time, b.time AS topic_time,
           CASE WHEN isfinite(p.ma1) AND isfinite(b.ma1) AND b.ma1 <> 0 THEN abs(p.ma1 / b.ma1 - 1) END AS apart
    FROM (SELECT * FROM polled WHERE symbol IS NOT NULL) p
    FULL JOIN (SELECT * FROM bars WHERE symbol IS NOT NULL) b ON p.symbol = b.symbol AND p.time = b.time
)
SELECT symbol, day, count(polled_time) AS ledger_bars, count(topic_time) AS topic_bars, count(apart) AS compared,
       avg(CASE WHEN apart < 1e-12 THEN 0 ELSE apart END) AS mean_deviation,
       max(CASE WHEN apart < 1e-12 THEN 0 ELSE apart END) AS max_deviation
FROM pairs GROUP BY symbol, day
"""
