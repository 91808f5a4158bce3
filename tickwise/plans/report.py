"""Reports that jobs write beside their results."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tickwise.sources.tables import write_table

log = logging.getLogger("tickwise")


def write_report(title: str, df: DataFrame, path: str) -> str:
    """Replace the Parquet folder at ``path`` with every row of a report and log where it is."""
    write_table(df, path)
    log.warning("%s written to %s", title, path)
    return path
