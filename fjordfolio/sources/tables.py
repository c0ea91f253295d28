"""Readers for the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fjordfolio.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet dataset each)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one warehouse table with its declared schema (no inference).

    Column pruning and filter pushdown reach the Parquet scan because the
    schema is fixed up front and callers only select what they use.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
