"""How often the tick chain moves its rows between tasks, and how many of them a task holds."""

import datetime as dt

from pyspark.sql import functions as F

from tickwise.operators import bars, trainers
from tickwise.operators.cleaning import clean_bars, cleaning_report
from tickwise.operators.features import build_features
from tickwise.plans import pipelines


def stored_features(spark, scratch, keep=()):
    """Made-up bars of two pairs and their features."""
    rows = [(dt.datetime(2024, 1, 1) + dt.timedelta(seconds=10 * i), s, float(100 + (i * k) % 13), i)
            for s, k in (("A", 5), ("B", 7)) for i in range(60)]
    clean = spark.createDataFrame(rows, "time timestamp, symbol string, ma1 double, ticks long")
    build_features(clean, keep=keep).write.parquet(f"{scratch}/features")
    return spark.read.parquet(f"{scratch}/features")


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_trainers_move_the_feature_table_once(spark, scratch):
    features = stored_features(spark, scratch)
    assert exchanges(trainers.score_trading(features, label_delay=6, with_exit=True)) == 1
    assert exchanges(trainers.score_online(features)) == 1


def test_gathered_ticks_are_learned_from_without_another_shuffle(spark):
    rows = [(dt.datetime(2024, 1, 1) + dt.timedelta(seconds=10 * i), s, float(100 + (i * k) % 13))
            for s, k in (("A", 5), ("B", 7)) for i in range(60)]
    ticks = spark.createDataFrame(rows, "ts timestamp, symbol string, price double")

    def scores(source, gathered):
        return trainers.score_online(build_features(bars.sliding_bars(source), split_rows=None), gathered=gathered)

    once, again = scores(ticks.repartition("symbol"), True), scores(ticks, False)
    assert exchanges(once) == 1 < exchanges(again)
    found = sorted(map(tuple, once.collect()))
    assert len(found) > 80 and found == sorted(map(tuple, again.collect()))


def test_further_columns_of_the_bars_stay_with_their_rows(spark, scratch):
    features = stored_features(spark, scratch, keep=("ticks",))
    start = dt.datetime(2024, 1, 1)
    rows = features.select("time", "ticks").collect()
    assert len(rows) > 80 and all(r.time == start + dt.timedelta(seconds=10 * r.ticks) for r in rows)


def topic(spark, scratch, n):
    """Made-up messages, one a second, each landed twice."""
    start = dt.datetime(2024, 1, 1)
    rows = [("t", 0, i, start + dt.timedelta(seconds=i), 0, None, f"{1704067200 + i},A,{i}".encode()) for i in range(n)] * 2
    spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, kafka_ts_type int, "
                          "msg_key binary, value binary").write.parquet(f"{scratch}/tick_messages.parquet")


def test_counts_of_stored_clean_bars_need_no_shuffle_of_bars(spark, scratch):
    time = dt.datetime(2024, 1, 1)
    rows = [(time, "A", 1.0)] * 3 + [(time, "A", 2.0), (time, None, 1.0), (time, "B", float("nan")), (None, "B", 1.0)]
    landed = spark.createDataFrame(rows, "time timestamp, symbol string, ma1 double")
    clean_bars(landed).write.parquet(f"{scratch}/clean")
    counts = cleaning_report(landed, spark.read.parquet(f"{scratch}/clean"))
    assert "hashpartitioning" not in counts._jdf.queryExecution().executedPlan().toString()
    assert counts.collect() == cleaning_report(landed).collect() == [(7, 3, 2, 2)]


def stored_bars(spark, scratch):
    """Made-up clean bars: one pair with many, two with few."""
    start = dt.datetime(2024, 1, 1)
    rows = [(start + dt.timedelta(seconds=10 * i), s, float(100 + (i * k) % 13))
            for s, k, n in (("A", 5, 300), ("B", 7, 60), (None, 3, 70)) for i in range(n)]
    spark.createDataFrame(rows, "time timestamp, symbol string, ma1 double").write.parquet(f"{scratch}/clean")
    return spark.read.parquet(f"{scratch}/clean")


def test_only_long_series_are_cut_into_chunks(spark, scratch):
    clean = stored_bars(spark, scratch)
    assert exchanges(build_features(clean, split_rows=300)) == 1
    some, whole = build_features(clean, split_rows=100), build_features(clean, split_rows=None)
    assert whole.count() > 350 and some.exceptAll(whole).isEmpty() and whole.exceptAll(some).isEmpty()


def test_trainers_shuffle_bars_not_the_wide_features_made_of_them(spark, scratch):
    clean = stored_bars(spark, scratch).where(F.col("symbol").isNotNull())
    build_features(clean).write.parquet(f"{scratch}/features")
    run = pipelines.FeatureRun("", f"{scratch}/clean", f"{scratch}/features")
    stored = spark.read.parquet(run.features)
    features = pipelines.gathered_features(spark, run).where(F.col("symbol").isNotNull())
    scored = trainers.score_trading(features, gathered=True)
    moved = [line for line in scored._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange " in line]
    assert len(moved) == 1 and "vol_20" not in moved[0]
    assert scored.exceptAll(trainers.score_trading(stored)).isEmpty() and scored.count() > 300
    assert features.exceptAll(stored).isEmpty() and stored.exceptAll(features).isEmpty()
