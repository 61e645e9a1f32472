"""The current records of a feed, stored as a log of what each feed file brought.

Applying new files writes one segment with each record's last version in each of them, and a manifest (see
:mod:`reviewscope.plans.file_log`) that names the files. Nothing stored is rewritten, so a small batch is a small
write. Readers take each record's latest arrival over all files in the manifest. Every few batches the segments are
folded into one. A faulty file is withdrawn by a manifest without it, and records fall back to what other files say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.operators.merge import ARRIVAL_ORDER, feed_objects, merge_latest
from reviewscope.plans.file_log import lines_of_new_files, read_manifest
from reviewscope.session import new_output_dir
from reviewscope.sources.sinks import write_version

#: Segments that are folded into one when a batch would add another.
FOLD_AFTER = 16


def _write_segment(versions: DataFrame, log_dir: str) -> str:
    segment = new_output_dir(versions.sparkSession, "segment").rsplit("/", 1)[1]
    versions.write.parquet(f"{log_dir}/versions/segment={segment}")
    return segment


def _live_versions(manifest: DataFrame, log_dir: str) -> DataFrame:
    """The stored versions that come from files in the manifest, each file from the segment that the manifest names."""
    segments = [r.partition for r in manifest.select("partition").distinct().collect()]
    stored = manifest.sparkSession.read.option("basePath", f"{log_dir}/versions").parquet(*(f"{log_dir}/versions/segment={name}" for name in segments))
    return stored.join(manifest.select("file_name", F.col("partition").alias("segment")), ["file_name", "segment"], "left_semi").drop("segment")


def apply_new_files(lines: DataFrame, fields: list[tuple[str, str]], key: str, log_dir: str, fold_after: int = FOLD_AFTER) -> bool:
    """Add the records of feed files that the log doesn't have yet; returns whether there were any.

    Only lines of those files are parsed. Objects without ``key`` are ignored.
    """
    version, manifest = read_manifest(lines.sparkSession, log_dir)
    found = lines_of_new_files(lines, manifest)
    if found is None:
        return False
    new, files = found
    carried = [name for name, _ in fields] + ["line_id", *ARRIVAL_ORDER]
    versions = feed_objects(new, fields).where(F.col(key).isNotNull()).groupBy(key, "file_name").agg(
        F.max_by(F.struct(*carried), F.struct(*ARRIVAL_ORDER)).alias("latest")).select("latest.*")
    written = _write_segment(versions, log_dir)
    manifest = manifest.unionByName(files.withColumn("partition", F.lit(written)), allowMissingColumns=True)
    if manifest.select("partition").distinct().count() > fold_after:
        manifest = manifest.withColumn("partition", F.lit(_write_segment(_live_versions(manifest, log_dir), log_dir)))
    write_version(manifest, f"{log_dir}/manifest", version + 1)
    return True


def withdraw_files(files: DataFrame, log_dir: str) -> None:
    """Take the feed files named in ``file_name`` out of the log, as if they had never arrived. They can be applied again."""
    version, manifest = read_manifest(files.sparkSession, log_dir)
    if not manifest.join(files, "file_name", "left_semi").isEmpty():
        write_version(manifest.join(files, "file_name", "left_anti"), f"{log_dir}/manifest", version + 1)


def read_current(spark: SparkSession, log_dir: str, fields: list[tuple[str, str]], key: str) -> DataFrame:
    """Each record's ``fields`` as last delivered, with ``line_id`` and ``arrived_at`` of that line. Other fields are not read."""
    names = [name for name, _ in fields]
    _, manifest = read_manifest(spark, log_dir)
    if manifest.isEmpty():
        types = {"string": "string", "number": "double", "integer": "bigint"}
        return spark.createDataFrame([], ", ".join(f"{name} {types[kind]}" for name, kind in fields) + ", line_id bigint, arrived_at timestamp")
    return merge_latest(_live_versions(manifest, log_dir), key, names).select(*names, "line_id", "arrived_at")
