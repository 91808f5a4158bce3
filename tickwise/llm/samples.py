"""Bounded, repeatable training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """Fold number of a row: CRC-32 of its key as text, modulo ``folds``. Null keys fall in fold 0."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def spread_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """The ``most`` rows with the smallest key hashes: evenly spread, and the same at every run."""
    return rows.orderBy(F.xxhash64(key), key).limit(most)
