"""The corpus jobs over a folder of tables, each with its usual settings and a digest of its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.decontamination import benchmark_matches
from reviewscope.llm.licenses import find_licenses
from reviewscope.llm.near_duplicates import near_duplicate_groups
from reviewscope.llm.near_vectors import near_vector_groups
from reviewscope.llm.packing import pack
from reviewscope.llm.quality import held_out, quality_scores, train_quality_model
from reviewscope.llm.repeated_text import without_repeats
from reviewscope.llm.tokens import default_ranks_path, token_pieces
from reviewscope.llm.web_archive import read_archive, write_archive
from reviewscope.llm.whitening import fit_whitening, integer_vectors, whiten
from reviewscope.session import new_output_dir
from reviewscope.sources.tables import load_table

#: Tokens in a training sequence, and the id that ends each document.
SEQUENCE_TOKENS = 1024
END_ID = 2
#: The capture date that archived pages carry; the page table has none.
CAPTURED_AT = "2024-01-01T00:00:00Z"


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every page, archived and read back."""
    path = new_output_dir(spark, "web-archive")
    write_archive(load_table(spark, tables_dir, "pages"), path, CAPTURED_AT)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document; the model learns from those not held out."""
    documents, labels = (load_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = train_quality_model(documents, labels.where(~held_out()))
    return quality_scores(documents, model, ["doc_id"]).select(
        "document.doc_id", held_out("document.doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated): how much of each document is benchmark text."""
    documents, benchmark = (load_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    ids = F.array_sort(F.transform(F.array_compact("items"), lambda item: item.cast("string")))
    return benchmark_matches(documents, benchmark, ["doc_id"]).select(
        "document.doc_id", "n_words", "n_hit", F.size(ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, license, coverage, n_notices) of every document: its best-covered notice, if any, and how many it has."""
    best = F.array_max(F.transform("licenses", lambda x: F.struct(x["coverage"], x["n_words"], x["license"])))
    return find_licenses(load_table(spark, tables_dir, "documents"), keep=["doc_id"]).select(
        "document.doc_id", best["license"].alias("license"), best["coverage"].alias("coverage"), F.size("licenses").alias("n_notices"))


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every document without its repeated passages."""
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span["length"])
    return without_repeats(load_table(spark, tables_dir, "documents"), ["doc_id"]).select(
        "document.doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) of every piece of every document."""
    pieces = token_pieces(documents, default_ranks_path(), SEQUENCE_TOKENS, END_ID, ["doc_id"])
    pieces = pieces.select("document.doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces, SEQUENCE_TOKENS).select("piece.*", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of the documents table goes in the training sequences."""
    return pack_documents(load_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): every document's group of near duplicates."""
    return near_duplicate_groups(load_table(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(vec_id, n_links, component_id, kept): every vector's number of near duplicates and its group."""
    return near_vector_groups(load_table(spark, tables_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error): every usable vector on up to 16 components."""
    vectors = integer_vectors(load_table(spark, tables_dir, "embeddings"), ["vec_id"])
    model = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    return whiten(vectors, model).select("row.vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), F.col("deviation").cast("bigint").alias("deviation"), "whitened",
        F.array(*map(F.lit, model.explained.tolist()))[F.col("place")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))
