"""Predefined corpus queries. Each takes a Spark session and the directory containing the corpus tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id,
embedding, label) and ``pages`` (page_id, url, html). Vocabulary files are read from the directory set in the
``TOKENIZER_DIR`` environment variable. Queries write all of their files under ``spark.checkpoint.dir``.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortfuse.llm.mixing import mix_sources
from cohortfuse.llm.near_duplicates import near_duplicates
from cohortfuse.llm.pieces import encode_and_decode
from cohortfuse.llm.quality import fit_quality, score_quality
from cohortfuse.llm.range_join import embedding_duplicates
from cohortfuse.llm.token_counts import count_tokens
from cohortfuse.llm.token_files import read_token_files, write_token_files
from cohortfuse.llm.top_k import quantise, top_inner_products
from cohortfuse.llm.toxicity import fit_toxicity, score_toxicity
from cohortfuse.llm.warc import read_archive, write_archive
from cohortfuse.runtime import new_folder
from cohortfuse.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)


def vocabulary_file(name: str, directory: str | None = None) -> str:
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_file_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Write documents as entropy-coded token ids (EOS id 1), then read back each one's offset, length and CRC-32."""
    output_dir = new_folder(spark, "token-files")
    write_token_files(
        read_table(spark, tables, "documents"),
        output_dir,
        vocabulary_file(WORD_VOCABULARY),
        end_id=1,
    )
    tokens_df = read_token_files(spark, output_dir, packed=True)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def embedding_components(spark: SparkSession, tables: str) -> DataFrame:
    """Return each vector's degree and connected component, linking same-label vectors at cosine similarity >= 0.93."""
    return embedding_duplicates(
        read_table(spark, tables, "embeddings"), threshold=0.93, within="label"
    )


def piece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SentencePiece token count and the SHA-256 digests of its token ids and decoded text."""
    return encode_and_decode(
        read_table(spark, tables, "documents"), vocabulary_file(PIECE_VOCABULARY)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the word count taken from each document, with source weights cycling 5, 2, 1 and at most three epochs."""
    mix = mix_sources(
        read_table(spark, tables, "documents"), SOURCE_WEIGHTS, share=1.0, max_epochs=3
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Quantise vectors to steps of 1/256 and return the top 5 inner-product neighbours of each id divisible by 50."""
    vectors_df = read_table(spark, tables, "embeddings").withColumn(
        "embedding", quantise(col("embedding"), 256)
    )
    return top_inner_products(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), k=5, skip_own=True
    )


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    counts_df = count_tokens(
        read_table(spark, tables, "documents"), vocabulary_file(WORD_VOCABULARY)
    )
    return counts_df.selectExpr(
        "doc_id", "n_bytes", "n_tokens", "n_tokens > 2048 AS over_limit"
    )


def text_components(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's connected component, linking texts at Jaccard similarity >= 0.85 on 5-word shingles."""
    return near_duplicates(
        read_table(spark, tables, "documents"), threshold=0.85, shingle_words=5
    )


def quality_grades(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the quality model on labelled documents and return every document's expected grade and ``kept`` flag."""
    documents_df = read_table(spark, tables, "documents")
    model = fit_quality(documents_df, read_table(spark, tables, "labels"))
    return score_quality(documents_df, model).select(
        "doc_id", "expected_grade", "tail_probability", "kept"
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Round-trip all pages through WARC, writing duplicate payloads of 1,000 bytes or more as revisit records.

    Size and digest are computed from the payload for response records, and are the declared values for revisits.
    """
    output_dir = new_folder(spark, "web-archive")
    write_archive(
        read_table(spark, tables, "pages"),
        output_dir,
        datetime.now(UTC),
        revisit_bytes=1000,
    )
    return read_archive(spark, output_dir).selectExpr(
        "page_id",
        "coalesce(length(payload), payload_bytes) AS payload_bytes",
        "coalesce(sha1(payload), payload_digest) AS payload_digest",
        "record_type",
        "refers_to",
    )


def toxicity_severities(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the toxicity model on labelled documents and return every document's expected severity and ``toxic`` flag."""
    documents_df = read_table(spark, tables, "documents")
    model = fit_toxicity(documents_df, read_table(spark, tables, "labels"))
    return score_toxicity(documents_df, model).select(
        "doc_id", "expected_severity", "toxic_probability", "toxic"
    )
