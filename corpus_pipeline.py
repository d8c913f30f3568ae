"""From raw documents to token ids: identify the language, deduplicate, decontaminate and encode.

Usage: spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

The input folder contains `documents.parquet` (doc_id, text, lang and any other columns) and `benchmark.parquet`. Every
stage takes (spark, docs, sf_dir), and all but the last preserve the input schema. Empty input produces empty output,
and texts are never truncated, whatever their length.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinkwatch.llm import (
    contamination,
    language_id,
    near_duplicates,
    pieces,
    substrings,
)
from brinkwatch.llm.frames import column_named
from brinkwatch.llm.queries import ENCODING_DIGEST_EXPRS, read_table
from brinkwatch.session import build_session
from brinkwatch.sources.scratch import ParquetCheckpointer

log = logging.getLogger("corpus_pipeline")


def _pack_row(docs: DataFrame) -> DataFrame:
    """Select doc_id and text, nesting the rest of the row in a struct to avoid name collisions with operator output."""
    return docs.select(
        F.struct("*").withField("text", F.lit("")).alias("row"), "doc_id", "text"
    )


def _unpack_row(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or match no language profile learned from the rows with a `lang`.

    Each language's distance threshold is calibrated on its own texts. If no rows are labelled, every text that
    contains a letter is kept.
    """
    return _unpack_row(language_id.filter_known_languages(_pack_row(docs), docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest doc_id. Rows with a null doc_id or text are kept."""
    return near_duplicates.drop_near_duplicates(docs).select(
        *map(column_named, docs.columns)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document and drop documents emptied as a result. Other rows are unchanged."""
    deduplicated = substrings.remove_repeated_passages(_pack_row(docs)).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        n_chars = F.expr("IF(n_removed > 0, length(text), row.n_chars)").cast(
            docs.schema["n_chars"].dataType
        )
        deduplicated = deduplicated.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return _unpack_row(deduplicated)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item that is unlikely to match by chance. Keep null and empty texts."""
    return contamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, their digests, and whether decoding is lossless. Null text is treated as empty."""
    encoded = pieces.round_trip(docs.select("doc_id", "text"), pieces.read_model())
    return encoded.selectExpr(
        "doc_id",
        "ids",
        *ENCODING_DIGEST_EXPRS,
        "decoded = coalesce(text, '') AS lossless"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, checkpointing each stage's output as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = ParquetCheckpointer()
    n_rows = docs.count()
    for name, stage in STAGES:
        docs = checkpointer.hand_on(stage(spark, docs, sf_dir))
        n_before, n_rows = n_rows, docs.count()
        log.info("%s dropped %d of %d rows", name, n_before - n_rows, n_before)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    logging.basicConfig()
    log.setLevel(logging.INFO)
    run(build_session(), arguments.input).write.parquet(arguments.output)
