import datetime as dt

from pyspark.sql import functions as F

from tickwise.operators.bars import sliding_bars, tumbling_bars
from tickwise.operators.cleaning import clean_bars, cleaning_report

T0 = 1704067200


def ticks(spark, rows):
    return spark.createDataFrame(rows, "symbol string, price double, sec long").select(
        "symbol", "price", F.timestamp_seconds("sec").alias("ts"))


def as_dict(df):
    return {(r.symbol, int(r.time.timestamp())): r.ma1 for r in df.collect()}


def test_each_tick_lies_in_six_windows(spark):
    got = as_dict(sliding_bars(ticks(spark, [("A", 100.0, T0 + 5)])))
    assert sorted(k[1] - T0 for k in got) == [-50, -40, -30, -20, -10, 0]
    assert set(got.values()) == {100.0}


def test_null_and_nan_prices_and_null_pair(spark):
    got = as_dict(sliding_bars(ticks(spark, [("A", None, T0), ("B", None, T0), ("B", 2.0, T0),
                                              ("C", float("nan"), T0), ("C", 1.0, T0), (None, 3.0, T0)])))
    assert got[("A", T0)] is None
    assert got[("B", T0)] == 2.0
    assert got[("C", T0)] != got[("C", T0)]
    assert got[(None, T0)] == 3.0


def test_equal_sets_of_prices_give_equal_means(spark):
    # Three copies of a price whose double sum is not exact: the mean must still equal the price.
    rows = [("A", 5.2066, T0 + 1), ("A", 5.2066, T0 + 2), ("A", 5.2066, T0 + 3), ("A", 0.1, T0 + 100),
            ("A", 0.2, T0 + 100), ("A", 0.3, T0 + 200)]
    got = as_dict(sliding_bars(ticks(spark, rows), "10 seconds", "10 seconds"))
    assert got[("A", T0)] == 5.2066
    assert got[("A", T0 + 100)] == 0.15000000000000002 or abs(got[("A", T0 + 100)] - 0.15) < 1e-15


def test_tumbling_counts_null_prices(spark):
    r = tumbling_bars(ticks(spark, [("A", 1.0, T0 + 1), ("A", None, T0 + 59), ("A", 3.0, T0 + 60)])) \
        .orderBy("time").collect()
    assert [(int(x.time.timestamp()) - T0, x.ma1, x.ticks) for x in r] == [(0, 1.0, 2), (60, 3.0, 1)]


def test_cleaning_cases(spark):
    # Made-up bar rows for the test, several incomplete on purpose.
    rows = [("2024-01-01 00:00:00", "A", "100.0"), ("2024-01-01 00:00:00", "A", "100"),
            ("2024-01-01 00:00:00", "A", "101.0"), (None, "A", "1"), ("junk", "A", "1"),
            ("2024-01-01 00:00:10", None, "1"), ("2024-01-01 00:00:20", "A", "NaN"),
            ("2024-01-01 00:00:30", "A", "oops")]
    bars = spark.createDataFrame(rows, "time string, symbol string, ma1 string")
    out = sorted((r.time, r.symbol, r.ma1) for r in clean_bars(bars).collect())
    assert out == [(dt.datetime(2024, 1, 1), "A", 100.0), (dt.datetime(2024, 1, 1), "A", 101.0)]
    rep = cleaning_report(bars).collect()[0]
    assert (rep.rows_in, rep.rows_incomplete, rep.rows_duplicate, rep.rows_out) == (8, 5, 1, 2)


def test_cleaning_is_idempotent(spark):
    rows = [(dt.datetime(2024, 1, 1), "A", 1.0), (dt.datetime(2024, 1, 1), "A", 1.0),
            (dt.datetime(2024, 1, 1), "A", 2.0), (dt.datetime(2024, 1, 1), "B", float("inf"))]
    bars = spark.createDataFrame(rows, "time timestamp, symbol string, ma1 double")
    once = clean_bars(bars)
    twice = clean_bars(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == 3


def test_means_are_right_for_every_price(spark):
    from pyspark.sql import functions as F

    from tickwise.operators.bars import exact_mean, tumbling_bars

    many = spark.range(100_000).select(F.lit("high").alias("symbol"), F.lit(999_999.0).alias("price"))
    prices = [("tiny", 4e-10), ("tiny", 4e-10), ("small", 1.03e-8), ("small", 1.03e-8), ("small", 1.03e-8),
              ("huge", 3e11), ("huge", 3e11), ("mixed", 0.5), ("mixed", 1e-10)]
    ticks = many.unionByName(spark.createDataFrame(prices, "symbol string, price double")).withColumn(
        "ts", F.timestamp_seconds(F.lit(1_700_000_000)))
    want = {"high": 999_999.0, "tiny": 4e-10, "small": 1.03e-8, "huge": 3e11, "mixed": (0.5 + 1e-10) / 2}
    assert {r.symbol: r.ma1 for r in tumbling_bars(ticks).collect()} == want
    assert {r[0]: r[1] for r in ticks.groupBy("symbol").agg(exact_mean(F.col("price"))).collect()} == want
