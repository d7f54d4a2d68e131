from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import PythonException

from cohortfuse.llm.rans import FrequencyTable
from cohortfuse.llm.token_files import read_token_files, write_token_files
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text


@settings(deadline=None, max_examples=40)
@given(
    strategies.lists(strategies.integers(0, 200_000), max_size=40),
    strategies.integers(1, 60),
)
def test_rans_round_trips_arbitrary_ids(pattern, repeats):
    ids = np.array(pattern * repeats, np.int32)
    table = FrequencyTable.from_counts(np.bincount(ids))
    assert np.array_equal(
        FrequencyTable.from_bytes(table.to_bytes()).decode(
            *table.encode(ids), len(ids)
        ),
        ids,
    )


def test_encoded_size_is_close_to_entropy():
    ids = np.random.default_rng(0).zipf(1.2, 500_000) % 50_000
    counts = np.bincount(ids)
    entropy_bytes = -np.log2(counts[ids] / len(ids)).sum() / 8
    assert (
        sum(part.nbytes for part in FrequencyTable.from_counts(counts).encode(ids))
        < 1.03 * entropy_bytes
    )


def test_edge_case_rows_round_trip_in_id_order_across_files_and_blocks(
    spark, word_file, word_library, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(30_000, 0),
        *(generate_text(seed, seed) for seed in range(120)),
    ]
    rows = [((index * 7919) % 1009 - 500, text) for index, text in enumerate(texts)]
    rows += [
        (None, "no id"),
        (None, "none either"),
        (2**62, "b"),
        (2**62, "a"),
        (2**62, "a"),
    ]
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, rows),
        output_dir,
        word_file,
        end_id=1,
        block_tokens=500,
        file_tokens=4000,
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    ids_per_doc = [
        [*word_library.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in rows
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc_id, offset, len(token_ids), token_ids)
        for (doc_id, _), offset, token_ids in zip(rows, offsets, ids_per_doc)
    ]
    assert (
        list(map(tuple, read_token_files(spark, output_dir).orderBy("start").collect()))
        == expected
    )

    checkpoints_df = spark.read.parquet(f"{output_dir}/checkpoints")
    assert (
        checkpoints_df.count()
        > 3 * checkpoints_df.select("file").distinct().count()
        > 9
    )
    rows_in_range = (
        read_token_files(spark, output_dir, id_range=(-20, 90), packed=True)
        .orderBy("start")
        .collect()
    )
    expected_in_range = [
        token_ids
        for doc_id, _, _, token_ids in expected
        if doc_id is not None and -20 <= doc_id <= 90
    ]
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in rows_in_range
    ] == expected_in_range


def test_skewed_id_is_split_across_tasks_and_preserves_order(
    spark, word_file, word_library, tmp_path
):
    session = spark.newSession()
    output_dir = str(tmp_path / "tokens")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [generate_text(30, seed) for seed in range(200)]
    write_token_files(
        documents(session, [(7, text) for text in texts]),
        output_dir,
        word_file,
        end_id=1,
    )
    assert len(list(tmp_path.glob("tokens/data/*.rans"))) > 4
    expected = [
        [*word_library.encode(text, add_special_tokens=False).ids, 1]
        for text in sorted(texts)
    ]
    assert [
        row.ids
        for row in read_token_files(spark, output_dir).orderBy("start").collect()
    ] == expected


def test_ignores_orphaned_task_files_and_detects_corruption(spark, word_file, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, [(1, generate_text(500, 1))]), output_dir, word_file, end_id=1
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), output_dir, word_file, end_id=1)
    (data_file,) = tmp_path.glob("tokens/data/*.rans")
    content = bytearray(data_file.read_bytes())
    data_file.with_name("part-000000-00000-99999.rans").write_bytes(content)
    assert read_token_files(spark, output_dir).count() == 1

    # Simulate corruption by flipping one bit.
    content[-10] ^= 1
    data_file.write_bytes(content)
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, output_dir).collect()


def test_empty_input_writes_empty_dataset(spark, word_file, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path / "tokens"), word_file, end_id=1
    )
    result_df = read_token_files(spark, str(tmp_path / "tokens"))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "start", "n_tokens", "ids"],
        [],
    )
