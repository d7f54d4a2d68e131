"""Training corpus pipeline: quality and toxicity filtering, near-deduplication, source mixing and tokenization.

Each stage takes a Spark session, the documents output by the previous stage, and the folder of corpus tables. Every
stage except the last preserves the input schema.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cohortfuse.llm.mixing import mix_sources, mixed_documents
from cohortfuse.llm.near_duplicates import drop_near_duplicates
from cohortfuse.llm.pieces import encode_and_decode
from cohortfuse.llm.quality import fit_quality, select_quality
from cohortfuse.llm.queries import PIECE_VOCABULARY, SOURCE_WEIGHTS, vocabulary_file
from cohortfuse.llm.toxicity import drop_toxic, fit_toxicity
from cohortfuse.runtime import build_session, new_folder
from cohortfuse.sources import files
from cohortfuse.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no words or are rated low quality by a model trained on the ``labels`` table."""
    return select_quality(docs, fit_quality(docs, read_table(spark, sf_dir, "labels")))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table. Keep all if none are labelled."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per connected component, at a Jaccard threshold of 0.8 on five-word shingles."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to the same total word count, with source weights cycling through 5, 2 and 1.

    A document appears once per epoch that samples it (at most three), trimmed to the sampled passages.
    """
    mixed_df = mixed_documents(
        mix_sources(docs, SOURCE_WEIGHTS, share=1.0, max_epochs=3)
    )
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


def encode_to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece token ids, token count and lossless round-trip flag. Null text yields no ids."""
    return encode_and_decode(docs, vocabulary_file(PIECE_VOCABULARY)).selectExpr(
        "doc_id",
        "source",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS lossless",
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("sentencepiece", encode_to_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's result.

    Each stage writes a Parquet table to ``output``, which defaults to a new folder under ``spark.checkpoint.dir``.
    Tables are committed atomically, and rerunning with the same ``output`` skips the completed stages.
    """
    output = output or new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = f"{output}/{name}"
        if not files.exists(spark, stage_path):
            files.publish_atomically(
                spark,
                stage_path,
                stage(spark, docs, sf_dir).write.mode("append").parquet,
            )
        docs = spark.read.parquet(stage_path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the stages' tables; name it again to resume",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    run(spark, args.tables, args.output)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.output}/{name}").count())


if __name__ == "__main__":
    main()
