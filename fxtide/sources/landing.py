"""Landed tables: one Parquet dataset per table under a root folder.

A table named ``rate_messages`` lives at ``<root>/rate_messages.parquet``,
either as one file or as a folder of part files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Where a landed table lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """Read a landed table as a batch DataFrame."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream of its files.

    A table stored as a folder is streamed file by file. A table stored as a
    single file is streamed from its parent folder with a file-name filter,
    since a file stream always watches a folder.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
