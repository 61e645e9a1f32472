"""From a documents table to packed training sequences.

Each stage works on what the one before it kept and is written as Parquet, so a failed run can go on
from the last finished stage. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewscope.llm import queries
from reviewscope.llm.decontamination import remove_contaminated
from reviewscope.llm.near_duplicates import drop_near_duplicates
from reviewscope.llm.quality import held_out, quality_scores, train_quality_model
from reviewscope.llm.repeated_text import remove_repeats
from reviewscope.session import new_output_dir
from reviewscope.sources.tables import load_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, trained on the labels table, scores 0.5 or more."""
    model = train_quality_model(docs, load_table(spark, sf_dir, "labels").where(~held_out()))
    return quality_scores(docs, model).where("score >= 0.5").select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long passages that occur more than once."""
    return remove_repeats(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated by the benchmark table."""
    return remove_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its training sequence and place there."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``; returns what the last one does."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
