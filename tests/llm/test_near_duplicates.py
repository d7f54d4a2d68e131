import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from cohortfuse.llm import path_trees
from cohortfuse.llm.near_duplicates import drop_near_duplicates, near_duplicates
from cohortfuse.llm.shingles import intersection_sizes, shingle_sets, sketch
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    components_of,
    documents,
    generate_text,
    words,
)


def shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force_near_duplicates(rows, threshold_percent: int) -> Counter:
    doc_shingles = {doc_id: shingles(text) for doc_id, text in rows}
    pairs = combinations([doc_id for doc_id in doc_shingles if doc_shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(doc_shingles[a] & doc_shingles[b])
        >= threshold_percent * len(doc_shingles[a] | doc_shingles[b])
    ]
    component_ids = components_of(doc_shingles, edges)
    return Counter(
        (i, len(doc_shingles[i]), component_ids[i], component_ids[i] == i)
        for i, _ in rows
    )


def apply_random_edits(original: list[str], n_edits: int, seed: int) -> list[str]:
    edit_positions = random.Random(seed).sample(range(len(original)), n_edits)
    return [
        f"edit{seed}" if position in edit_positions else word
        for position, word in enumerate(original)
    ]


def make_rows_with_random_ids(texts: list[list[str]]) -> list[tuple]:
    return list(
        zip(
            random.Random(0).sample(range(-500, 5000), len(texts)), map(" ".join, texts)
        )
    )


@settings(deadline=None)
@given(
    strategies.lists(
        strategies.one_of(strategies.none(), strategies.text("aAbÉé \n", max_size=40)),
        min_size=1,
    )
)
def test_shingle_set_and_intersection_sizes_are_exact(texts):
    hashes, offsets = shingle_sets(pa.array(texts, pa.string()), 5)
    expected_sets = list(map(shingles, texts))
    overlap_counts = intersection_sizes(hashes, offsets, len(texts))
    assert np.diff(offsets).tolist() == list(map(len, expected_sets))
    assert all(
        overlap_counts[a, b] == len(expected_sets[a] & expected_sets[b])
        for a, b in combinations(range(len(texts)), 2)
    )


def test_single_tree_collision_rate_matches_predicted_probability(spark):
    texts = [
        " ".join(words(204, seed)[:length])
        for seed in range(3000)
        for length in (204, 174)
    ]
    signatures = sketch(pa.array(texts), 5, seed=0).field("signature")
    signatures_df = spark.createDataFrame(
        pa.table({"pair": np.arange(6000) // 2, "signature": signatures})
    )
    node_counts_df = (
        path_trees.descend(path_trees.assign_root_nodes(signatures_df, 1, seed=0), 0.85)
        .groupBy("pair", "node")
        .count()
    )
    collision_rate = (
        node_counts_df.filter("count = 2").select("pair").distinct().count() / 3000
    )
    assert collision_rate == pytest.approx(
        1 - path_trees.miss_probability(0.85, 1, path_trees.LEVELS_PER_STEP), abs=0.03
    )


def test_near_threshold_pairs_and_chains_match_brute_force(spark, no_broadcasts):
    texts = [
        words(104, seed)[:length]
        for seed in range(150)
        for length in (104, 88 + seed % 2)
    ]
    texts.append(words(150, 1000))
    for step in range(40):
        texts.append(apply_random_edits(texts[-1], 2, step))
    rows = make_rows_with_random_ids(texts)
    assert Counter(
        map(tuple, near_duplicates(documents(spark, rows), 0.85).collect())
    ) == brute_force_near_duplicates(rows, 85)


def test_oversized_nodes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("cohortfuse.llm.near_duplicates._SCOUTED_SHARE", 0.1)
    dense_base = words(300, 1)
    sparse_base = words(120, 2)
    boilerplate = words(80, 3)
    texts = [apply_random_edits(dense_base, 1, seed) for seed in range(150)] + [
        apply_random_edits(dense_base, 5, seed) for seed in range(200, 210)
    ]
    texts += [
        apply_random_edits(sparse_base, 1 + seed % 3, seed) for seed in range(300, 450)
    ]
    texts += [
        boilerplate + words(25, seed // 2 + 10) + ["end"] * (seed % 2)
        for seed in range(100)
    ]
    rows = make_rows_with_random_ids(texts + [dense_base] * 200)
    actual = near_duplicates(
        documents(spark, rows), 0.85, recall=0.9999, node_limit=20
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_near_duplicates(rows, 85)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(300_000, 1)
    cases = ["One two", "one\tTWO ", "one two three", "É", "é", "a " * 9, "a " * 5]
    cases += [long_text, long_text + " more", long_text[:900_000]]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *cases]),
        (99, "a repeated row"),
        (99, "a repeated row"),
    ]
    actual = near_duplicates(documents(spark, [*rows, (None, "one two")])).collect()
    assert Counter(map(tuple, actual)) == brute_force_near_duplicates(
        rows, 80
    ) + Counter([(None, 1, None, True)])


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    input_df = documents(
        spark,
        [
            (3, generate_text(99, 1)),
            (2, generate_text(100, 1)),
            (1, generate_text(100, 2)),
            (4, None),
            (5, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert sorted(deduplicated_df.collect()) == sorted(
        input_df.filter("doc_id != 3").collect()
    )
    assert deduplicated_df.columns == input_df.columns


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    expected_rows = [
        (1, generate_text(100, 1)),
        (2, generate_text(100, 2)),
        (3, generate_text(100, 3)),
        (4, generate_text(100, 4)),
        (6, None),
        (7, None),
    ]
    expected_rows.append((None, generate_text(100, 5)))
    duplicate_with_reused_id = [(2, generate_text(99, 1))]
    duplicates_sharing_id = [(5, generate_text(99, 3)), (5, generate_text(99, 4))]
    rows = (
        expected_rows
        + expected_rows[3:]
        + duplicate_with_reused_id
        + duplicates_sharing_id
        + [(None, generate_text(98, 1))]
    )
    input_df = documents(spark, rows).selectExpr(
        "*", "map('cannot', 'be sorted') AS name"
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(expected_rows)
    assert deduplicated_df.columns == input_df.columns


def test_empty_input_has_no_duplicates(spark):
    result_df = near_duplicates(documents(spark, []))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "n_shingles", "component_id", "kept"],
        [],
    )
