"""Jobs over landed bars: cleaning, the feature table, coverage and file previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators.audits import bar_coverage
from tickwise.operators.cleaning import clean_bars as clean, cleaning_report as report
from tickwise.operators.features import build_features as features_of, feature_drift
from tickwise.operators.features import features_preview as earliest
from tickwise.plans import sql_parts
from tickwise.plans.common import sink_bars
from tickwise.plans.report import write_report
from tickwise.session import cut_lineage, output_root, use_utc
from tickwise.sources.tables import preview_files, read_table, write_table


def clean_landed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned landed bars as a lazy frame (no writes)."""
    return clean(sink_bars(spark, tables_dir))


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table of the landed bars; the clean bars are checkpointed, since its steps read them twice."""
    return features_of(cut_lineage(clean_landed_bars(spark, tables_dir)))


def clean_bars(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Clean the landed bars into ``out``/bars_clean, replacing what was there.

    Counts go to ``out``/cleaning_report and ten of the bars as they landed to ``out``/bars_sample.
    """
    root = output_root(spark, "clean", out)
    bars = sink_bars(spark, tables_dir)
    write_report("sample of bars", bars.limit(10), f"{root}/bars_sample")
    write_report("cleaning report", report(bars), f"{root}/cleaning_report")
    return read_table(spark, write_table(clean(bars), f"{root}/bars_clean"))


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of cleaning the landed bars."""
    return report(sink_bars(spark, tables_dir))


def build_features(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Feature table of the cleaned bars in ``out``/features; its ten earliest rows go to ``out``/features_preview.

    The clean bars are written first, so that they are cleaned once for all steps of the feature build.
    """
    root = output_root(spark, "features", out)
    cleaned = read_table(spark, write_table(clean_landed_bars(spark, tables_dir), f"{root}/bars_clean"))
    features = read_table(spark, write_table(features_of(cleaned), f"{root}/features"))
    write_report("earliest feature rows", earliest(features), f"{root}/features_preview")
    return features


def features_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten earliest feature rows, ranked."""
    return earliest(feature_table(spark, tables_dir))


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair, UTC day and trading feature: rows, mean, spread and range of the feature table."""
    return feature_drift(feature_table(spark, tables_dir))


def bar_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair and UTC day, how complete the landed bar series is."""
    return bar_coverage(sink_bars(spark, tables_dir))


def preview_bar_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the first five non-empty Parquet files of the bar folder, tagged by file name."""
    use_utc(spark)
    return preview_files(spark, f"{tables_dir.rstrip('/')}/sink_bars.parquet", 5)


# Reference SQL (DuckDB) of the bar jobs, used by the tests.

CLEAN_BARS_SQL = f"""
WITH {sql_parts.CLEAN_BARS_CTE}
SELECT time, symbol, ma1 FROM clean
"""

CLEANING_COUNTS_SQL = """
WITH flagged AS (
    SELECT *, (time IS NULL OR symbol IS NULL OR ma1 IS NULL OR (isnan(ma1) OR CAST(ma1 AS VARCHAR) ILIKE '%nan')) AS incomplete FROM sink_bars
)
SELECT count(*) AS rows_in,
       count(*) FILTER (WHERE incomplete) AS rows_incomplete,
       count(*) - count(*) FILTER (WHERE incomplete)
         - (SELECT count(*) FROM (SELECT DISTINCT time, symbol, ma1 FROM flagged WHERE NOT incomplete)) AS rows_duplicate,
       (SELECT count(*) FROM (SELECT DISTINCT time, symbol, ma1 FROM flagged WHERE NOT incomplete)) AS rows_out
FROM flagged
"""

FEATURES_SQL = f"""
WITH {sql_parts.CLEAN_BARS_CTE}, {sql_parts.features_cte('clean')}
SELECT * FROM features
"""

FEATURES_PREVIEW_SQL = f"""
WITH {sql_parts.CLEAN_BARS_CTE}, {sql_parts.features_cte('clean')}
SELECT (row_number() OVER (ORDER BY time, symbol, ma1))::INTEGER AS rank, *
FROM features ORDER BY time, symbol, ma1 LIMIT 10
"""

BAR_COVERAGE_SQL = """
WITH per_time AS (
    SELECT symbol, (time AT TIME ZONE 'UTC')::DATE AS day, time, count(*) AS n,
           count(DISTINCT ma1) AS values
    FROM sink_bars GROUP BY ALL
)
SELECT symbol, day, sum(n)::BIGINT AS rows, count(*) AS windows, min(time) AS first_time, max(time) AS last_time,
       ((epoch(max(time)) - epoch(min(time))) / 10)::BIGINT + 1 - count(*) AS missing_windows,
       count(*) FILTER (WHERE values >= 2) AS conflicting_windows
FROM per_time GROUP BY symbol, day
"""

_DRIFT_FEATURES = ["ma1", "ma1_prev", "ma1_diff", "ma1_pct", "ma1_mean_6", "ma1_std_6", "ma1_mean_20",
                   "ma1_std_20", "zscore_6", "vol_20", "ma_short_10", "ma_long_20", "ma_cross"]

FEATURE_DRIFT_SQL = f"""
WITH {sql_parts.CLEAN_BARS_CTE}, {sql_parts.features_cte('clean')},
long AS (
    UNPIVOT (SELECT symbol, (time AT TIME ZONE 'UTC')::DATE AS day,
                    {", ".join(f"{c}::DOUBLE AS {c}" for c in _DRIFT_FEATURES)} FROM features)
    ON {", ".join(_DRIFT_FEATURES)} INTO NAME feature VALUE value
)
SELECT symbol, day, feature, count(value) AS rows, avg(value) AS mean, stddev_pop(value) AS std,
       min(value) AS min, max(value) AS max
FROM long GROUP BY ALL
"""
