from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cohortfuse.sources.tables import read_table
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)


@pytest.fixture(scope="module")
def output(spark, sample_tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    corpus_pipeline.run(spark, sample_tables, str(output_dir))
    return output_dir


def read_parquet_rows(path) -> list[dict]:
    return pq.read_table(path).to_pylist()


def test_each_filter_stage_consumes_previous_stage_output(sample_tables, output):
    labels = {
        row["doc_id"]: row
        for row in read_parquet_rows(f"{sample_tables}/labels.parquet")
    }
    paths = [
        f"{sample_tables}/documents.parquet",
        *(output / name for name, _ in corpus_pipeline.STAGES[:3]),
    ]
    raw, high_quality, non_toxic, deduped = (
        {row["doc_id"]: row for row in read_parquet_rows(path)} for path in paths
    )
    assert raw.keys() > high_quality.keys() > non_toxic.keys() > deduped.keys()
    assert all(row == raw[doc_id] for doc_id, row in deduped.items())
    assert sum(
        (doc_id in high_quality) != row["quality"] for doc_id, row in labels.items()
    ) <= 0.02 * len(labels)
    assert sum(
        (i in non_toxic) == row["toxic"]
        for i, row in labels.items()
        if i in high_quality
    ) <= 0.02 * len(labels)
    assert len({row["text"] for row in deduped.values()}) == len(deduped)


def test_mixing_preserves_word_count_and_all_rows_are_encoded(output, piece_library):
    deduped, mixed, encoded = (
        read_parquet_rows(output / name) for name, _ in corpus_pipeline.STAGES[2:]
    )
    word_counts = [
        sum(len(row["text"].encode().split()) for row in rows)
        for rows in (deduped, mixed)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], abs=10) and list(
        mixed[0]
    ) == list(deduped[0])
    assert max(Counter(row["doc_id"] for row in mixed).values()) in (2, 3)
    assert all(row["n_chars"] == len(row["text"]) for row in mixed)
    expected = sorted(
        (row["doc_id"], piece_library.encode(row["text"])) for row in mixed
    )
    assert sorted((row["doc_id"], row["ids"]) for row in encoded) == expected


def test_rerun_skips_completed_stages(spark, sample_tables, output, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, sample_tables, str(output)).count() == len(
        read_parquet_rows(output / "mixing")
    )


def test_cli_prints_row_count_per_stage(
    spark, sample_tables, output, monkeypatch, capsys
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main(["--tables", sample_tables, "--output", str(output)])
    expected = [
        f"{name} {len(read_parquet_rows(output / name))}"
        for name, _ in corpus_pipeline.STAGES
    ]
    assert capsys.readouterr().out.splitlines() == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tiny_tables, name, stage):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(100_000, 1)]),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    schema_df = read_table(spark, tiny_tables, "documents").limit(0)
    docs_df = schema_df.unionByName(documents(spark, rows), allowMissingColumns=True)
    result_df = stage(spark, docs_df, tiny_tables)
    assert {row.doc_id for row in result_df.collect()} <= {doc_id for doc_id, _ in rows}
    assert (
        name == "sentencepiece"
        or result_df.columns == schema_df.columns + CONFLICTING_COLUMN_NAMES
    )
    assert stage(spark, docs_df.limit(0), tiny_tables).collect() == []
