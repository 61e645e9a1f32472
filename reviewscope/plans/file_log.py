"""Which feed files a stored log holds, and where.

A log folder has a table ``manifest`` with a partition per version, of which only the newest counts. It has one row
per feed file: ``file_name``, ``partition`` (the part of the log that holds what the file brought) and ``arrival_month``, if
the log keeps months apart. A version appears in one step, complete, after the data it names. So a stop at any
point leaves the old state or the new one: data that no manifest names doesn't exist for readers, and its files are
applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.session import work_dir
from reviewscope.sources.sinks import partition_values

#: So many file names, of about a hundred bytes each, go to every task; of more, lines are looked up by a shuffle.
BROADCAST_FILES = 100_000


def read_manifest(spark: SparkSession, log_dir: str) -> tuple[int, DataFrame]:
    """The newest version (-1 for a new log) and its rows."""
    version = max(partition_values(spark, f"{log_dir}/manifest", "version"), default=-1)
    if version < 0:
        return version, spark.createDataFrame([], "file_name string, arrival_month string, partition string")
    return version, spark.read.parquet(f"{log_dir}/manifest/version={version}")


def lines_of_new_files(lines: DataFrame, logged: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """(lines, files): the lines of files whose ``file_name`` is not in ``logged``, and those names; None if there are none.

    Finding the names reads no line's text. The lines are read by the range of new names, which Parquet
    statistics turn into row groups to skip, since files are named by their month. Only if the range also holds
    files that are logged already are lines looked up by name.
    """
    work_dir(lines.sparkSession)
    files = lines.select("file_name").distinct().join(logged.select("file_name"), "file_name", "left_anti").checkpoint()
    first, last, count = files.agg(F.min("file_name"), F.max("file_name"), F.count("*")).first()
    if not count:
        return None
    lines = lines.where(F.col("file_name").between(first, last))
    if not logged.where(F.col("file_name").between(first, last)).isEmpty():
        lines = lines.join(F.broadcast(files) if count <= BROADCAST_FILES else files, "file_name", "left_semi")
    return lines, files
