"""Predefined queries, each applying one text operator with its standard parameters to a full input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinkwatch.llm import (
    contamination,
    language_id,
    language_model,
    license_catalog,
    licenses,
    near_duplicates,
    pieces,
    sharding,
    simhash_dedup,
    substrings,
)
from brinkwatch.llm.pages import extraction

SHARDS = 24
RECORD_HEADER_BYTES = 8
ENCODING_DIGEST_EXPRS = [
    "bigint(size(ids)) AS n_tokens",
    "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
    "sha2(decoded, 256) AS decoded_sha256",
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license each document matches as a whole, and the licenses whose notices it contains."""
    return licenses.scan_licenses(
        read_table(spark, data_dir, "documents"),
        license_catalog.standard_licenses(spark),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts."""
    records = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"coalesce(octet_length(text), 0) + {RECORD_HEADER_BYTES}L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "unhex(sha2(text, 256)) AS digest",
    )
    return sharding.with_shards(
        records, SHARDS, F.col("size"), F.col("digest")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents, returning word counts and a digest of the remaining text."""
    deduped = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    words_sql = r"array_remove(split(coalesce(text, ''), r'[\x20\x09-\x0D]'), '')"
    return deduped.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2(array_join({words_sql}, ' '), 256) AS kept_sha256",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extraction.with_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its first document."""
    return near_duplicates.near_duplicate_classes(
        read_table(spark, data_dir, "documents")
    ).select("doc_id", "class_id")


def _with_held_out(docs: DataFrame, folds: int, fold: int) -> DataFrame:
    return docs.withColumn(
        "held_out", F.expr(f"crc32(CAST(doc_id AS STRING)) % {folds} <=> {fold}")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under language models trained on 90% of the documents."""
    docs = _with_held_out(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        folds=10,
        fold=0,
    )
    model = language_model.train(docs.where("NOT held_out"))
    return language_model.score(docs, model).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text, and the number of bytes its tokens span."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    span_sql = (
        "bigint(coalesce(array_max(ends) - array_min(starts), 0)) AS n_spanned_bytes"
    )
    return pieces.round_trip(docs, pieces.read_model()).selectExpr(
        "doc_id", *ENCODING_DIGEST_EXPRS, span_sql
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document that contains a benchmark item, paired with that item."""
    return contamination.find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's language using profiles trained on two thirds of the documents."""
    docs = _with_held_out(read_table(spark, data_dir, "documents"), folds=3, fold=1)
    profiles = language_id.learn_profiles(docs.where("NOT held_out"))
    return language_id.with_language(
        docs.select("doc_id", "held_out", "text"), profiles
    ).drop("text")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its connected component at Hamming radius 3."""
    components = simhash_dedup.simhash_components(
        read_table(spark, data_dir, "documents")
    )
    return components.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )
