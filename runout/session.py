"""Where jobs write their tables.

Jobs write to a shared folder so that executors lost mid-run can recompute
from stored stages.  The folder is read from the session: ``runout.output.dir``
when set, else a ``runout`` folder below ``spark.checkpoint.dir``.  A
single-machine session (``local`` master) without either setting gets a
fresh scratch folder of its own, recorded as its checkpoint folder; on a
cluster the setting is required, since a folder on one machine is not
visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder the cluster names, or None when unset."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs."""
    root = spark.conf.get("runout.output.dir", None)
    if root:
        return root.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no output folder: set runout.output.dir or spark.checkpoint.dir on the session"
            )
        base = tempfile.mkdtemp(prefix="runout-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/") + "/runout"


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path of a table below the output root."""
    return "/".join([output_root(spark), *parts])


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet, overwriting, and return the stored table.

    Reading the result back cuts the lineage: later stages start from the
    written files instead of recomputing the plan.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of this run and return the stored table.

    Every call gets a folder of its own, so a table returned earlier stays
    readable when the same job runs again on other data.
    """
    path = output_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
