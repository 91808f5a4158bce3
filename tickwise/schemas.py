"""Explicit schemas of the datasets the jobs read and write."""

from pyspark.sql import types as T

# Records of the tick topic as landed from a Kafka source, columns renamed to avoid keywords.
TOPIC_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("kafka_ts_type", T.IntegerType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Replies of the price endpoint, one per poll.
TICKER_RESPONSE = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Lines of the price ledger as stored: every field is text.
LEDGER_LINE = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.StringType()),
])

# One decoded tick.
TICK = T.StructType([
    T.StructField("epoch_s", T.DoubleType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
])

# One bar: mean price of the window starting at ``time``.
BAR = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ma1", T.DoubleType()),
])

# Rolling features in table order.
FEATURE_COLUMNS = [
    "time", "symbol", "ma1", "ma1_prev", "ma1_diff", "ma1_pct",
    "ma1_mean_6", "ma1_std_6", "ma1_mean_20", "ma1_std_20",
    "zscore_6", "vol_20", "ma_short_10", "ma_long_20", "ma_cross",
    "ma1_fwd3", "label_up3",
]

# The numeric features the trainers learn from, in this order.
TRADING_FEATURES = [
    "ma1", "ma1_prev", "ma1_diff", "ma1_pct", "ma1_mean_6", "ma1_std_6",
    "ma1_mean_20", "ma1_std_20", "zscore_6", "vol_20", "ma_short_10", "ma_long_20", "ma_cross",
]
MONITORING_FEATURES = TRADING_FEATURES + ["delta1", "delta3"]

# Stored look-ahead columns; learning from them leaks the future.
LOOKAHEAD_COLUMNS = ["ma1_fwd3", "label_up3"]

# Trading decisions, one per example.
DECISION = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("time", T.StringType()),
    T.StructField("proba_up", T.DoubleType()),
    T.StructField("signal", T.IntegerType()),
    T.StructField("y_true", T.IntegerType()),
    T.StructField("ret_fwd", T.DoubleType()),
    T.StructField("trade_pnl", T.DoubleType()),
])
