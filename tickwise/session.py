"""Session helpers: time zone, scratch folders and lineage cuts.

All jobs interpret times as UTC. Intermediate and output folders of the end-to-end jobs live under the
shared checkpoint folder the cluster names (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``),
so that every executor can reach them and they survive the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; every timestamp in the feeds is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this application.

    Read from ``spark.checkpoint.dir`` or from the folder set with ``setCheckpointDir``. Raises when
    neither is set: a machine-local temporary folder would not survive on a cluster.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running jobs that write intermediate stages"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the checkpoint root for one run of one job stage."""
    return f"{checkpoint_root(spark)}/tickwise/{label}-{uuid.uuid4().hex[:12]}"


def output_root(spark: SparkSession, label: str, out: str | None) -> str:
    """The folder a job writes to: the one its caller names, else a fresh one for this run.

    A batch job run again on a named folder replaces its earlier results; a stream job resumes there.
    """
    return out.rstrip("/") if out else scratch_path(spark, label)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return a frame reading it back."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling code has written itself in this run, wherever it is stored."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
