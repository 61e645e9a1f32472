"""A log of rating changes per feed file, compacted to one entry per business and arrival month.

A log folder holds

* ``changes/<id>``: what new feed files changed, partitioned by the files' month of arrival. Written once, never altered;
* ``manifest``: the files in the log and the partition that holds their changes (see :mod:`reviewscope.plans.file_log`).

Compacting a month writes its changes added up as
a new partition and a manifest that names that one instead, so the older partitions are not opened again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions.dates import utc_month
from reviewscope.operators.merge import feed_objects
from reviewscope.plans.feeds import arrival_batches
from reviewscope.plans.file_log import lines_of_new_files, read_manifest
from reviewscope.schemas import REVIEW_FIELDS
from reviewscope.session import new_output_dir
from reviewscope.sources.sinks import partition_names, write_version
from reviewscope.sources.tables import load_review_lines

KEY = ["arrival_month", "business_id"]
_LOG_ROW = "arrival_month string, business_id string, n_review bigint, n_rated bigint, sum_stars double"


def _write_changes(changes: DataFrame, log_dir: str) -> str:
    """Write changes under a new id, which is returned. Each month is a partition of its own."""
    path = new_output_dir(changes.sparkSession, "changes").rsplit("/", 1)[1]
    changes.withColumn("month", F.col("arrival_month")).repartition("month").write.partitionBy("month").parquet(f"{log_dir}/changes/{path}")
    return path


def _added_up(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*KEY).agg(*(F.sum(name).alias(name) for name in ("n_review", "n_rated", "sum_stars")))


def log_changes(lines: DataFrame, log_dir: str) -> bool:
    """Add the changes of feed files that the log doesn't have yet; returns whether there were any.

    A change counts a file's good objects of one business, those with stars, and adds up their stars.
    """
    spark = lines.sparkSession
    version, manifest = read_manifest(spark, log_dir)
    found = lines_of_new_files(lines, manifest)
    if found is None:
        return False
    new, files = found
    objects = feed_objects(new, REVIEW_FIELDS).select(utc_month("arrived_at").alias("arrival_month"), "business_id", "stars")
    changes = objects.groupBy(*KEY).agg(F.count("*").alias("n_review"), F.count("stars").alias("n_rated"), F.coalesce(F.sum("stars"), F.lit(0.0)).alias("sum_stars"))
    written = _write_changes(changes, log_dir)
    months = new.groupBy("file_name").agg(utc_month(F.min("arrived_at")).alias("arrival_month"))
    named = months.select("file_name", "arrival_month", F.concat(F.lit(f"{written}/month="), "arrival_month").alias("partition"))
    write_version(manifest.unionByName(named), f"{log_dir}/manifest", version + 1)
    return True


def _live_partitions(manifest: DataFrame, log_dir: str) -> list[str]:
    """The partitions that the manifest names and that exist; files without good objects may have left none."""
    found = manifest.select("partition").distinct().collect()  # one row per month, and per month and run since compaction
    written = {id_: set(partition_names(manifest.sparkSession, f"{log_dir}/changes/{id_}", "month")) for id_ in {r.partition.split("/")[0] for r in found}}
    return [f"{log_dir}/changes/{r.partition}" for r in found if r.partition.split("month=")[1] in written[r.partition.split("/")[0]]]


def _read_changes(manifest: DataFrame, log_dir: str) -> DataFrame:
    paths, spark = _live_partitions(manifest, log_dir), manifest.sparkSession
    return spark.read.schema(_LOG_ROW).parquet(*paths) if paths else spark.createDataFrame([], _LOG_ROW)


def read_rating_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """(arrival_month, business_id, n_review, n_rated, sum_stars): compacted entries and newer changes added up."""
    return _added_up(_read_changes(read_manifest(spark, log_dir)[1], log_dir))


def compact(spark: SparkSession, log_dir: str) -> None:
    """Fold each month that has changes in several partitions into one entry per business. Other months stay as they are."""
    version, manifest = read_manifest(spark, log_dir)
    several = manifest.groupBy("arrival_month").agg(F.count_distinct("partition").alias("n")).where("n > 1").select("arrival_month")
    if several.isEmpty():
        return
    scattered = manifest.join(several, "arrival_month", "left_semi")
    written = _write_changes(_added_up(_read_changes(scattered, log_dir)), log_dir)
    moved = scattered.withColumn("partition", F.concat(F.lit(f"{written}/month="), "arrival_month"))
    write_version(manifest.join(several, "arrival_month", "left_anti").unionByName(moved, allowMissingColumns=True), f"{log_dir}/manifest", version + 1)


def compact_rating_log_job(spark: SparkSession, tables_dir: str, log_dir: str | None = None, batches: int = 3) -> DataFrame:
    """(arrival_month, business_id, n_review, n_rated, sum_stars) of the review feed, logged batch by batch and compacted."""
    log_dir = log_dir or new_output_dir(spark, "rating_log")
    for lines in arrival_batches(load_review_lines(spark, tables_dir), batches):
        log_changes(lines, log_dir)
        compact(spark, log_dir)
    return read_rating_log(spark, log_dir)
