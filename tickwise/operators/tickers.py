"""Ticker replies of the price endpoint: extract usable prices, measure poller health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions import DECIMAL_PATTERN, shortest_decimal_text

_NUMERIC_TYPES = r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"


def ticker_price(body: Column) -> tuple[Column, Column]:
    """``(price, price_text)`` of a reply body; both null when the reply is unusable.

    Usable means the body is one complete JSON object whose top-level ``price`` is a JSON number or a
    JSON string holding a decimal number. ``price_text`` is the price as the reply wrote it: a string
    passes unchanged, a number is written as the shortest text that reads back to the same double.
    """
    trimmed = F.btrim(body, F.lit(" \t\r\n\f\v"))
    doc = F.try_parse_json(trimmed)
    kind = F.schema_of_variant(F.try_variant_get(doc, "$.price", "variant"))
    text = F.try_variant_get(doc, "$.price", "string")
    number = F.try_variant_get(doc, "$.price", "double")
    is_object = F.schema_of_variant(doc).startswith("OBJECT") & trimmed.endswith("}")
    from_string = is_object & (kind == "STRING") & text.rlike(DECIMAL_PATTERN)
    from_number = is_object & kind.rlike(_NUMERIC_TYPES)
    price = F.when(from_string, F.trim(text).try_cast("double")).when(from_number, number)
    price_text = F.when(from_string, text).when(from_number, shortest_decimal_text(number))
    return price, price_text


def parse_tickers(responses: DataFrame) -> DataFrame:
    """Usable prices of landed replies: ``fetch_id, fetched_at, symbol, price, price_text``.

    Null, truncated or non-JSON bodies, error objects and null or non-numeric prices are skipped; the
    HTTP status is not consulted. ``symbol`` is the requested pair even when the body names another.
    """
    price, price_text = ticker_price(F.col("body"))
    parsed = responses.select("fetch_id", "fetched_at", "symbol", price.alias("price"),
                              price_text.alias("price_text"))
    return parsed.where(F.col("price").isNotNull())


def fetch_health(responses: DataFrame) -> DataFrame:
    """Poller health per requested pair and UTC hour: polls, usable prices, timeouts and error replies.

    One aggregate over the replies; the usable flag is computed in place, so no join back is needed.
    """
    price, _ = ticker_price(F.col("body"))
    status = F.col("http_status")
    return (responses.groupBy("symbol", F.date_trunc("hour", F.col("fetched_at")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("polls"),
                 F.count(price).alias("priced"),
                 F.count(F.when(status.isNull(), 1)).alias("timeouts"),
                 F.count(F.when(status.isNotNull() & (status != 200), 1)).alias("errors")))
