"""Read the named Parquet tables of a source folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..store import glob_literal


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables, read literally (no glob)."""
    return spark.read.parquet(glob_literal(table_path(source_dir, name)))


def mail_file_listing(spark: SparkSession, source_dir: str, name: str = "mail_files") -> DataFrame:
    """A stored binary file listing of a mail directory: path, modification_time, length,
    content, and the location of each row (``_file``, ``_row``) for key-only de-duplication."""
    return read_table(spark, source_dir, name).select(
        "path", "modification_time", F.col("length").cast("long").alias("length"), "content",
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"),
    )
