import pytest
from pyspark.sql import functions as F

from tickwise.operators.ticks import decode_ticks, encode_ticks, quarantine_messages
from tickwise.schemas import TOPIC_RECORD


def records(spark, values):
    rows = [("price-ticks", 0, i, None, 0, None, None if v is None else v.encode("utf-8"))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def decoded(spark, values, strict=False):
    out = decode_ticks(records(spark, values), strict=strict).orderBy("kafka_offset").collect()
    return [(r.epoch_s, r.symbol, r.price, None if r.ts is None else int(r.ts.timestamp())) for r in out]


def test_lenient_decoding_of_message_cases(spark):
    # Made-up tick messages for the test; most are malformed on purpose.
    got = decoded(spark, [
        "1704067210,AUTOTEST,123.45",
        "1704067209.9,BTCUSDT,42000.12000000",
        "1704067220,BTCUSDT",
        "abc,BTCUSDT,1.0",
        "1704067230,BTCUSDT,oops",
        "1704067240,BTCUSDT,5.0,extra",
        "",
    ])
    assert got[0] == (1704067210.0, "AUTOTEST", 123.45, 1704067210)
    assert got[1] == (1704067209.9, "BTCUSDT", 42000.12, 1704067209)
    assert got[2] == (1704067220.0, "BTCUSDT", None, 1704067220)
    assert got[3] == (None, "BTCUSDT", 1.0, None)
    assert got[4] == (1704067230.0, "BTCUSDT", None, 1704067230)
    assert got[5] == (1704067240.0, "BTCUSDT", 5.0, 1704067240)
    assert got[6] == (None, None, None, None)


def test_nan_price_millisecond_epoch_and_spaces(spark):
    got = decoded(spark, ["1704067210.5,X,NaN", "1704067210123,X,1.0", "1704067210, x ,2", "-1.5,X,1"])
    assert got[0][2] != got[0][2]  # NaN
    assert got[1][3] is None  # an epoch in milliseconds is far outside years 0001-9999
    assert got[2][1] == " x " and got[2][3] == 1704067210
    assert got[3][3] == -1  # cut toward zero


def test_null_value_gives_nulls(spark):
    assert decoded(spark, [None]) == [(None, None, None, None)]


def test_strict_decoding_fails_on_first_malformed_record(spark):
    with pytest.raises(Exception, match="malformed tick record"):
        decoded(spark, ["1704067210,AUTOTEST,123.45", "1704067220,BTCUSDT"], strict=True)
    assert decoded(spark, ["1704067210,AUTOTEST,123.45"], strict=True)[0][1] == "AUTOTEST"


def test_quarantine_reason_codes_in_order(spark):
    # Made-up, deliberately malformed messages, one per reason.
    values = [None, "1,2", "abc,X,1", "99999999999999,X,1", "1704067210,   ,1", "1704067210,X,NaN",
              "1704067210,X,1e999", "1704067210,X,0", "1704067210, x ,5"]
    got = dict((r.kafka_offset, r.reason) for r in quarantine_messages(records(spark, values)).collect())
    assert got == {0: "null_value", 1: "field_count", 2: "bad_epoch", 3: "epoch_range", 4: "bad_symbol",
                   5: "bad_price", 6: "bad_price"}


def test_encode_then_decode_round_trip(spark):
    ticks = spark.createDataFrame(
        [("AAAUSDZ", "42000.12000000", "2026-03-02 10:00:01.123456"), ("B", "7.0", "2026-03-02 10:00:02")],
        "symbol string, price_text string, t string").select(
        "symbol", "price_text", F.to_timestamp("t").alias("ts"))
    msgs = encode_ticks(ticks, keep=("symbol",)).collect()
    assert msgs[0].value == "1772445601.123456,AAAUSDZ,42000.12000000"
    back = decoded(spark, [m.value for m in msgs])
    assert back[0][1:] == ("AAAUSDZ", 42000.12, 1772445601)
    assert back[1][1:] == ("B", 7.0, 1772445602)
