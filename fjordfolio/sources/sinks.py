"""Where jobs write: published tables, appended tables, views and stream state.

Every output folder comes from the session (``spark.sql.warehouse.dir`` for
tables, ``spark.checkpoint.dir`` for stream checkpoints), so on a cluster
they are the shared folders the cluster names, never a machine-local
temporary folder.  A job never overwrites a folder it is reading: multi-step
jobs give each step its own folder, and writing a step and reading it back is
what cuts lineage.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, else one inside the warehouse."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return f"{warehouse_dir(spark)}/_checkpoints"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the warehouse."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{warehouse_dir(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` (replacing it) and read it back.

    Reading the written files back cuts the lineage, so later steps start
    from stored data rather than recomputing the plan, and a lost executor
    only costs the re-read of files.  With ``partition_by`` the table is
    laid out in one folder per value, so filters on those columns read only
    the matching folders.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to the table at ``path`` without rewriting existing files."""
    df.write.mode("append").parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` under ``name`` for SQL in this session (a view, computed on read)."""
    df.createOrReplaceTempView(name)
    return df


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True
