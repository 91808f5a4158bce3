"""Gapless numbering within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_CELL_ROWS = 2000


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: each row's number from 0, without gaps, within the rows of equal ``group``.

    A group is cut into cells by the hash of ``order``, so a group that holds most rows is still numbered by many
    tasks; a running sum over the cells' sizes gives each cell its first number. Rows equal in ``order`` get
    different numbers in any order. ``rows`` is read twice and should be a stored table.
    """
    cells = rows.count() // _CELL_ROWS + 1
    # As a struct the group can be null and still be joined, by the partitioning that the window has already made.
    placed = rows.withColumn("_key", F.struct(group)).withColumn(
        "_cell", F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int"))
    sizes = placed.groupBy("_key", "_cell").agg(F.count("*").alias("_size"))
    before = Window.partitionBy("_key").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("_key", "_cell", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy("_key", "_cell").orderBy(*order)) - 1
    return placed.withColumn("_within", within).join(firsts, ["_key", "_cell"]).withColumn(
        name, F.col("_first") + F.col("_within")).drop("_key", "_cell", "_within", "_first")
