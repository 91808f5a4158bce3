from tickwise.operators.tickers import fetch_health, parse_tickers
from tickwise.plans import ticker_jobs
from tickwise.schemas import TICKER_RESPONSE


def replies(spark, bodies, statuses=None):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2, 10, 0, 0)
    statuses = statuses or [200] * len(bodies)
    rows = [(i, t0 + dt.timedelta(minutes=i), "BTCUSDT", s, b) for i, (b, s) in enumerate(zip(bodies, statuses))]
    return spark.createDataFrame(rows, TICKER_RESPONSE)


def test_usable_prices_are_extracted_and_failures_skipped(spark):
    # Made-up endpoint replies for the test, many of them broken on purpose.
    bodies = ['{"symbol":"BTCUSDT","price":"42000.12000000"}', '{"price":7.5}', '{"msg":"error"}', "not json",
              '{"price":"1.5"', '{"price": null}', '{"price":"abc"}', '{"err":{"price":3}}',
              '  {\n "price" : "2.5"\n}  ', '{"price":true}', None, '{"symbol":"ETHUSDT","price":0}',
              '{"price":7}', '{"price":0.00035}', '{"price":12345678.9}']
    got = {r.fetch_id: (r.price, r.price_text, r.symbol) for r in parse_tickers(replies(spark, bodies)).collect()}
    assert got == {0: (42000.12, "42000.12000000", "BTCUSDT"), 1: (7.5, "7.5", "BTCUSDT"),
                   8: (2.5, "2.5", "BTCUSDT"), 11: (0.0, "0.0", "BTCUSDT"), 12: (7.0, "7.0", "BTCUSDT"),
                   13: (0.00035, "0.00035", "BTCUSDT"), 14: (12345678.9, "12345678.9", "BTCUSDT")}


def test_fetch_health_counts(spark):
    bodies = ['{"price":"1.0"}', '{"error":"x"}', None, "<html>bad gateway</html>"]
    rows = fetch_health(replies(spark, bodies, [200, 429, None, 502])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.polls, r.priced, r.timeouts, r.errors) == (4, 1, 1, 2)


def test_published_messages_decode_back_to_the_polled_prices(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from tickwise.operators.ticks import decode_ticks
    from tickwise.plans.ticker_jobs import parse_ticker_responses, publish_ticks

    tables = os.path.join(data_root, "sf0.001")
    published = publish_ticks(spark, tables).withColumn("value", F.col("value").cast("binary"))
    back = decode_ticks(published, keep=("fetch_id",))
    polled = parse_ticker_responses(spark, tables)
    joined = back.join(polled, "fetch_id").select(
        "fetch_id", back.symbol.alias("a_sym"), polled.symbol.alias("b_sym"), back.price.alias("a_price"),
        polled.price.alias("b_price"), back.ts, F.timestamp_seconds(F.unix_seconds(polled.fetched_at)).alias("b_ts"))
    rows = joined.collect()
    assert len(rows) == polled.count() > 0
    assert all(r.a_sym == r.b_sym and r.a_price == r.b_price and r.ts == r.b_ts for r in rows)


def test_white_space_around_a_reply_is_ignored(spark):
    from pyspark.sql import functions as F

    from tickwise.operators.tickers import ticker_price

    bodies = ['{"price":"1.5"}\n', '\r\n{"price":"1.5"}\r\n', '\t{"price":"1.5"}\t ', '{"price":"1.5"\n']
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    assert [r[0] for r in rows.orderBy("i").select(ticker_price(F.col("body"))[0]).collect()] == [1.5, 1.5, 1.5, None]


def test_poller_appends_new_polls_to_its_ledger(spark, scratch):
    import datetime as dt
    import glob

    def poll(i, body):
        return (i, dt.datetime(2024, 1, 1, 0, 0, i), "A", 200, body)

    schema = "fetch_id bigint, fetched_at timestamp, symbol string, http_status int, body string"
    for replies in ([poll(1, '{"price": "2.675"}'), poll(2, "oops")], [poll(3, '{"price": 7}')], []):
        spark.createDataFrame(replies, schema).write.mode("append").parquet(f"{scratch}/ticker_responses.parquet")
        polled = ticker_jobs.poll_tickers_to_ledger(spark, scratch, out=f"{scratch}/out")
    assert sorted(tuple(r) for r in polled.collect()) == [
        (1, "2024-01-01 00:00:01", "A", "2.67"), (3, "2024-01-01 00:00:03", "A", "7.00")]
    parts = [open(f).read().splitlines() for f in glob.glob(f"{scratch}/out/ledger/*.csv")]
    assert {p[0] for p in parts if p} == {"timestamp,symbol,price"}
    assert sorted(line for p in parts for line in p[1:]) == ["2024-01-01 00:00:01,A,2.67", "2024-01-01 00:00:03,A,7.00"]
