"""Validate the corpus queries on the sample tables against SQL, reference tokenizers and held-out labels."""

import hashlib
import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from cohortfuse.llm import queries, queries_sql
from cohortfuse.llm.quality import fit_quality, score_quality
from cohortfuse.llm.toxicity import fit_toxicity, score_toxicity
from cohortfuse.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def texts(sample_tables) -> dict[int, str]:
    rows = (
        pq.read_table(f"{sample_tables}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="module")
def word_ids(texts, word_library) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in word_library.encode_batch(
            list(texts.values()), add_special_tokens=False
        )
    ]


@pytest.mark.parametrize(
    "name",
    ["embedding_components", "nearest_embeddings", "text_components", "archived_pages"],
)
def test_query_matches_reference_sql(spark, sample_tables, name):
    expected = run_sql(getattr(queries_sql, name.upper()), sample_tables)
    actual = getattr(queries, name)(spark, sample_tables).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_token_file_digests_match_reference_tokenizer(
    spark, sample_tables, texts, word_ids
):
    ids_with_eos = [np.array([*ids, 1], "<u4") for ids in word_ids]
    expected = zip(
        texts,
        accumulate(map(len, ids_with_eos), initial=0),
        map(len, ids_with_eos),
        map(zlib.crc32, ids_with_eos),
    )
    assert sorted(
        map(tuple, queries.token_file_digests(spark, sample_tables).collect())
    ) == list(expected)


def test_token_counts_match_reference_tokenizer(spark, sample_tables, texts, word_ids):
    expected = [
        (i, len(text.encode()), len(ids), len(ids) > 2048)
        for (i, text), ids in zip(texts.items(), word_ids)
    ]
    assert (
        sorted(
            map(tuple, queries.document_token_counts(spark, sample_tables).collect())
        )
        == expected
    )


def test_sentencepiece_round_trip_matches_reference_in_one_udf_pass(
    spark, sample_tables, texts, piece_library
):
    def compute_digests(ids: list[int]) -> list[str]:
        payloads = ",".join(map(str, ids)), piece_library.decode(ids)
        return [hashlib.sha256(payload.encode()).hexdigest() for payload in payloads]

    expected = [
        (i, len(ids), *compute_digests(ids))
        for i, ids in zip(texts, piece_library.encode(list(texts.values())))
    ]
    result_df = queries.piece_round_trip(spark, sample_tables)
    assert sorted(map(tuple, result_df.collect())) == expected
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count("apply(") == 1
    )


def test_source_mix_meets_per_source_targets(spark, sample_tables, texts):
    mix = queries.source_mix(spark, sample_tables).toPandas()
    source_totals = mix.groupby("source").agg({"taken": "sum", "target": "max"})
    assert sorted(mix.doc_id) == list(texts) and (mix.taken <= 3 * mix["size"]).all()
    assert source_totals.target.sum() == pytest.approx(
        sum(len(text.encode().split()) for text in texts.values())
    )
    assert ((source_totals.taken - source_totals.target).abs() <= 0.5).all()


@pytest.mark.parametrize(
    ("query", "verdict", "label"),
    [
        (queries.quality_grades, "kept", "quality"),
        (queries.toxicity_severities, "toxic", "toxic"),
    ],
)
def test_classifier_queries_score_every_document(
    spark, sample_tables, texts, query, verdict, label
):
    predictions = dict(query(spark, sample_tables).select("doc_id", verdict).collect())
    labels = (
        read_table(spark, sample_tables, "labels").select("doc_id", label).collect()
    )
    assert predictions.keys() == texts.keys()
    assert (
        np.mean(
            [predictions[doc_id] == bool(true_label) for doc_id, true_label in labels]
        )
        >= 0.98
    )


@pytest.mark.parametrize(
    ("fit", "score", "verdict", "label", "least_right"),
    [
        (fit_quality, score_quality, "kept", "quality", {0: 0.95, 1: 0.99}),
        (fit_toxicity, score_toxicity, "toxic", "toxic", {0: 0.99, 1: 0.9}),
    ],
)
def test_classifier_meets_minimum_recall_on_held_out_labels(
    spark, fit, score, verdict, label, least_right
):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs_df, labels_df = (
        read_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    held_out_df = labels_df.where("doc_id % 4 = 0").select(
        "doc_id", col(label).alias("truth")
    )
    scored_df = score(
        docs_df.join(held_out_df, "doc_id"),
        fit(docs_df, labels_df.where("doc_id % 4 != 0")),
    )
    recall = dict(
        scored_df.groupBy("truth")
        .agg(expr(f"avg(int(int({verdict}) = truth))"))
        .collect()
    )
    assert all(
        recall[true_label] >= min_recall
        for true_label, min_recall in least_right.items()
    ), recall
