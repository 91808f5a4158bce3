"""Parquet tables: scan, overwrite and per-file preview."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan a Parquet dataset (a file or a folder, local or on an object store).

    With ``schema`` the scan reads only those columns, without a footer pass to infer them.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def load_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan the table ``name`` of a folder holding one ``<name>.parquet`` dataset per table."""
    return read_table(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", schema)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the Parquet dataset at ``path`` with ``df``; optionally partitioned by columns."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def preview_files(spark: SparkSession, path: str, n: int = 5, schema: StructType | None = None) -> DataFrame:
    """Every row of the first ``n`` Parquet files of a dataset that hold rows, tagged by file name.

    Files are taken in ascending order of base name; files without rows are skipped whatever their byte size. Names
    come from the file listing and no file behind the chosen ones is opened, so a large folder costs no more than a small one.
    """
    scan, name = read_table(spark, path, schema), F.col("_metadata.file_name")
    files: dict[str, list[str]] = {}
    for file in map(unquote, scan.inputFiles()):
        files.setdefault(file.rsplit("/", 1)[-1], []).append(file)

    def rows_of(names: list[str]) -> DataFrame:
        if len(names) == len(files):
            return scan
        return spark.read.schema(scan.schema).option("basePath", path).parquet(*[f for x in names for f in files[x]])

    waiting, chosen = sorted(files), []
    while waiting and len(chosen) < n:
        more = n - len(chosen)
        ahead, waiting = waiting[:more], waiting[more:]
        chosen += sorted(r[0] for r in rows_of(ahead).select(name).distinct().collect())
    shown = rows_of(chosen) if chosen else scan.limit(0)
    return shown.where(name.isin(chosen)).select(name.alias("file_name"), *scan.columns)
