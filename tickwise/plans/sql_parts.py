"""Fragments shared by the reference SQL of the queries (DuckDB dialect).

The reference SQL states, independently of the Spark code, what a query returns; tests run it in
DuckDB over the same tables and compare.
"""

# A decimal number with optional sign, fraction and exponent, white space around (RE2 syntax).
DECIMAL_RE = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def decimal(expr: str) -> str:
    """SQL: the text as a double when it is a decimal number, else null."""
    return f"(CASE WHEN regexp_full_match({expr}, '{DECIMAL_RE}') THEN TRY_CAST(trim({expr}) AS DOUBLE) END)"


def finite_decimal(expr: str) -> str:
    return f"(CASE WHEN isfinite({decimal(expr)}) THEN {decimal(expr)} END)"


# Mean of ``price``, exact up to the final rounding (decimal sum), NaN if any price is NaN.
EXACT_MEAN = ("(CASE WHEN count(*) FILTER (WHERE (isnan(price) OR CAST(price AS VARCHAR) ILIKE '%nan') OR abs(price) >= 1e12) > 0 THEN avg(price) "
              "ELSE avg(CASE WHEN NOT (isnan(price) OR CAST(price AS VARCHAR) ILIKE '%nan') AND abs(price) < 1e12 THEN price END::VARCHAR::DECIMAL(38,18))::DOUBLE END)")


def exact_mean(col: str) -> str:
    return EXACT_MEAN.replace("price", col)


# Distinct topic records decoded leniently: columns of the record plus epoch_s, symbol, price, ts.
DECODED_CTE = f"""
records AS (
    SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *
    FROM tick_messages
),
fields AS (
    SELECT *, string_split(decode(value), ',') AS p FROM records
),
parsed AS (
    SELECT topic, kafka_partition, kafka_offset, kafka_ts, value,
           {decimal('p[1]')} AS epoch_s,
           p[2] AS symbol,
           CASE WHEN trim(p[3]) = 'NaN' THEN 'NaN'::DOUBLE ELSE {decimal('p[3]')} END AS price
    FROM fields
),
decoded AS (
    SELECT *,
           CASE WHEN trunc(epoch_s) BETWEEN -62135596800 AND 253402300799
                THEN to_timestamp(trunc(epoch_s)) END AS ts
    FROM parsed
)"""

# Sliding one-minute windows every 10 seconds over the decoded ticks.
BARS_CTE = DECODED_CTE + f""",
bars AS (
    SELECT to_timestamp((floor(epoch(ts) / 10)::BIGINT - k) * 10) AS time, symbol, {EXACT_MEAN} AS ma1
    FROM decoded, range(6) AS r(k)
    WHERE ts IS NOT NULL
    GROUP BY ALL
)"""

# Landed bars cleaned: complete rows, distinct.
CLEAN_BARS_CTE = """
clean AS (
    SELECT DISTINCT time, symbol, ma1 FROM sink_bars
    WHERE time IS NOT NULL AND symbol IS NOT NULL AND ma1 IS NOT NULL AND NOT (isnan(ma1) OR CAST(ma1 AS VARCHAR) ILIKE '%nan')
)"""


def features_cte(source: str) -> str:
    """SQL CTE ``features`` of the rolling feature table over a CTE ``source`` (time, symbol, ma1)."""
    return f"""
f1 AS (
    SELECT time, symbol, ma1,
           lag(ma1) OVER w AS ma1_prev,
           avg(ma1) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS ma1_mean_6,
           stddev_samp(ma1) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS ma1_std_6,
           avg(ma1) OVER (w ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS ma1_mean_20,
           stddev_samp(ma1) OVER (w ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS ma1_std_20,
           avg(ma1) OVER (w ROWS BETWEEN 10 PRECEDING AND CURRENT ROW) AS ma_short_10,
           lead(ma1, 3) OVER w AS ma1_fwd3
    FROM {source}
    WINDOW w AS (PARTITION BY symbol ORDER BY time, ma1)
),
f2 AS (
    SELECT *, ma1 - ma1_prev AS ma1_diff,
           CASE WHEN ma1_prev > 0 THEN ma1 / ma1_prev - 1 END AS ma1_pct
    FROM f1
),
f3 AS (
    SELECT *,
           CASE WHEN ma1_std_6 > 0 THEN (ma1 - ma1_mean_6) / ma1_std_6 END AS zscore_6,
           avg(abs(ma1_pct)) OVER (PARTITION BY symbol ORDER BY time, ma1
                                   ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS vol_20,
           ma1_mean_20 AS ma_long_20,
           CASE WHEN ma_short_10 > ma1_mean_20 THEN 1 ELSE 0 END AS ma_cross,
           CASE WHEN ma1_fwd3 > ma1 THEN 1 ELSE 0 END AS label_up3
    FROM f2
),
features AS (
    SELECT time, symbol, ma1, ma1_prev, ma1_diff, ma1_pct, ma1_mean_6, ma1_std_6, ma1_mean_20,
           ma1_std_20, zscore_6, vol_20, ma_short_10, ma_long_20, ma_cross::INTEGER AS ma_cross,
           ma1_fwd3, label_up3::INTEGER AS label_up3
    FROM f3
    WHERE ma1_prev IS NOT NULL AND ma1_diff IS NOT NULL AND ma1_pct IS NOT NULL
      AND ma1_std_6 IS NOT NULL AND ma1_std_20 IS NOT NULL AND zscore_6 IS NOT NULL
      AND vol_20 IS NOT NULL AND ma1_fwd3 IS NOT NULL
      AND NOT (isnan(ma1) OR CAST(ma1 AS VARCHAR) ILIKE '%nan') AND NOT (isnan(ma1_prev) OR CAST(ma1_prev AS VARCHAR) ILIKE '%nan') AND NOT (isnan(ma1_diff) OR CAST(ma1_diff AS VARCHAR) ILIKE '%nan') AND NOT (isnan(ma1_pct) OR CAST(ma1_pct AS VARCHAR) ILIKE '%nan')
      AND NOT (isnan(ma1_mean_6) OR CAST(ma1_mean_6 AS VARCHAR) ILIKE '%nan') AND NOT (isnan(ma1_std_6) OR CAST(ma1_std_6 AS VARCHAR) ILIKE '%nan') AND NOT (isnan(ma1_mean_20) OR CAST(ma1_mean_20 AS VARCHAR) ILIKE '%nan')
      AND NOT (isnan(ma1_std_20) OR CAST(ma1_std_20 AS VARCHAR) ILIKE '%nan') AND NOT (isnan(zscore_6) OR CAST(zscore_6 AS VARCHAR) ILIKE '%nan') AND NOT (isnan(vol_20) OR CAST(vol_20 AS VARCHAR) ILIKE '%nan')
      AND NOT (isnan(ma_short_10) OR CAST(ma_short_10 AS VARCHAR) ILIKE '%nan') AND NOT (isnan(ma1_fwd3) OR CAST(ma1_fwd3 AS VARCHAR) ILIKE '%nan')
)"""


# Ticker replies with their usable price (null when the reply is unusable).
PARSED_REPLIES_CTE = f"""
replies AS (
    SELECT *, trim(body) AS b FROM ticker_responses
),
docs AS (
    SELECT *, CASE WHEN json_valid(b) AND json_type(b::JSON) = 'OBJECT' THEN b::JSON END AS doc FROM replies
),
members AS (
    SELECT *, json_type(doc, '$.price') AS kind, json_extract_string(doc, '$.price') AS text FROM docs
),
priced AS (
    SELECT fetch_id, fetched_at, symbol, http_status,
           CASE WHEN kind = 'VARCHAR' THEN {decimal('text')}
                WHEN kind IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(text AS DOUBLE) END AS price,
           CASE WHEN kind = 'VARCHAR' THEN text ELSE CAST(TRY_CAST(text AS DOUBLE) AS VARCHAR) END AS price_text
    FROM members
)"""
