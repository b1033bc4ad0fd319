"""Readers for the tables, in batch and as file streams.

A table ``name`` lives in a folder as ``name.parquet``, one file or a folder of
part files, and any number of ``name-<n>.parquet`` that producers add later.
Batch readers and streams see the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rectiflow.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_pattern(folder: str, name: str) -> str:
    """All files and folders of a table, those added later included."""
    return f"{folder.rstrip('/')}/{name}{{,-*}}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_pattern(folder, name))


MAX_FILES_KEY = "rectiflow.stream.maxFilesPerTrigger"


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """File stream of a table: every file of it that is or appears in
    ``folder``, each processed once.

    ``max_files_per_trigger`` (default: the session setting
    ``rectiflow.stream.maxFilesPerTrigger``, if any) bounds the files one
    micro-batch takes, so a large backlog is worked off in steps.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger is None:
        configured = spark.conf.get(MAX_FILES_KEY, None)
        max_files_per_trigger = int(configured) if configured else None
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_pattern(folder, name))
