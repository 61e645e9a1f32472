"""Searching reviews through a stored index of their words, extended by new feed files.

Each run over new files adds a segment with two tables: ``words``, how often each review uses each word, dealt out
by word so that a search opens only the parts that can hold its words; and ``documents``, each review's number of
words and its time of arrival. Segments are never altered. An edited review is in several of them, and its latest
arrival tells which one counts. A manifest (see :mod:`reviewscope.plans.file_log`) names the segments and the files in them.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.operators.merge import ARRIVAL_ORDER, feed_objects, merge_latest
from reviewscope.operators.ranking import top_k_per_group
from reviewscope.plans.feeds import arrival_batches
from reviewscope.plans.file_log import lines_of_new_files, read_manifest
from reviewscope.schemas import REVIEW_FIELDS
from reviewscope.session import new_output_dir
from reviewscope.sources.sinks import write_version
from reviewscope.sources.tables import load_review_lines

SEARCHES = ["friendly staff", "cold soup", "rude waiter refund"]
#: Parts that the words of a segment are dealt out to.
WORD_PARTS = 64


def _words(text):
    return F.transform(F.regexp_extract_all(text, F.lit(r"(\p{L}+)")), F.lower)


def _part(word):
    return F.pmod(F.xxhash64(word), F.lit(WORD_PARTS)).cast("int")


def extend_index(lines: DataFrame, index_dir: str) -> None:
    """Add the reviews of feed files that the index at ``index_dir`` doesn't have yet."""
    spark = lines.sparkSession
    version, manifest = read_manifest(spark, index_dir)
    found = lines_of_new_files(lines, manifest)
    if found is None:
        return
    new, files = found
    segment = new_output_dir(spark, "segment").rsplit("/", 1)[1]
    latest = merge_latest(feed_objects(new, REVIEW_FIELDS), "review_id", ["review_id", "text"])
    texts = latest.select("review_id", F.struct(*ARRIVAL_ORDER).alias("seen"), _words("text").alias("words")).persist(StorageLevel.DISK_ONLY)
    try:
        texts.select("review_id", "seen", F.when(F.col("words").isNotNull(), F.size("words")).alias("n_words")).write.parquet(f"{index_dir}/documents/{segment}")
        (texts.select("review_id", F.explode("words").alias("word")).groupBy("review_id", "word").agg(F.count("*").alias("n"))
         .withColumn("part", _part("word")).repartition("part").sortWithinPartitions("part", "word").write.partitionBy("part").parquet(f"{index_dir}/words/{segment}"))
    finally:
        texts.unpersist()
    write_version(manifest.unionByName(files.withColumn("partition", F.lit(segment)), allowMissingColumns=True), f"{index_dir}/manifest", version + 1)


def search_reviews(spark: SparkSession, index_dir: str, searches: list[str], k: int = 10) -> DataFrame:
    """(search, position, review_id, score): the ``k`` reviews that match each search best, from the index alone.

    A review scores for each distinct word of the search that it uses: more for a rare word, for a word that it
    repeats, and if it is short. Case and order of words change nothing.
    """
    segments = [r.partition for r in read_manifest(spark, index_dir)[1].select("partition").distinct().collect()]
    if not segments:
        return spark.createDataFrame([], "search string, position bigint, review_id string, score double")
    stored = lambda table, schema: reduce(DataFrame.unionByName, [
        spark.read.schema(schema).parquet(f"{index_dir}/{table}/{segment}").withColumn("segment", F.lit(n)) for n, segment in enumerate(segments)])
    seen = spark.read.parquet(f"{index_dir}/documents/{segments[0]}").schema["seen"].dataType.simpleString()
    # No id is null. Saying so here keeps the plans of all uses below alike, so that they share one shuffle.
    documents = (stored("documents", f"review_id string, seen {seen}, n_words int").where("review_id is not null")
                 .groupBy("review_id").agg(F.max(F.struct("seen", "segment", "n_words")).alias("latest"))
                 .select("review_id", "latest.segment", "latest.n_words").where("n_words is not null"))
    asked = spark.createDataFrame([(search,) for search in searches], "search string").select("search", F.explode(F.array_distinct(_words("search"))).alias("word"))
    words = [r.word for r in asked.select("word").distinct().collect()]
    parts = [r.part for r in spark.createDataFrame([(word,) for word in words], "word string").select(_part("word").alias("part")).distinct().collect()]
    wanted = stored("words", "word string, review_id string, n bigint, part int").where(F.col("part").isin(parts) & F.col("word").isin(words)).drop("part")
    used = wanted.join(documents, ["review_id", "segment"])
    total = documents.agg(F.count("*").alias("n_documents"), F.avg("n_words").alias("mean_words"))
    spread = used.groupBy("word").agg(F.count("*").alias("n_with"))
    # The broadcast tables have a row per searched word, however large the index is.
    scored = used.join(F.broadcast(spread), "word").join(F.broadcast(asked), "word").join(F.broadcast(total)).withColumn("score", F.expr(
        "ln(1 + (n_documents - n_with + 0.5D) / (n_with + 0.5D)) * 2.2D * n / (n + 0.3D + 0.9D * n_words / mean_words)"))
    # A review has one current segment. Grouping by it too keeps the rows where the join has put them.
    matches = scored.groupBy("search", "review_id", "segment").agg(F.round(F.sum("score"), 9).alias("score"))
    return top_k_per_group(matches, ["search"], [F.desc("score"), F.col("review_id")], k).select("search", "position", "review_id", "score")


def review_search(spark: SparkSession, tables_dir: str, index_dir: str | None = None, batches: int = 3) -> DataFrame:
    """The ten reviews of the raw feed that match each of three searches best, after indexing the feed batch by batch."""
    index_dir = index_dir or new_output_dir(spark, "review_index")
    for lines in arrival_batches(load_review_lines(spark, tables_dir), batches):
        extend_index(lines, index_dir)
    return search_reviews(spark, index_dir, SEARCHES)
