import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from cohortfuse.llm import range_join
from cohortfuse.llm.range_join import (
    find_candidate_cells,
    embedding_duplicates,
    halfway_is_cheaper,
)
from tests.llm.made_up import components_of, table


def embeddings(spark, rows):
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
        label=pa.int32(),
    )


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.fixture(params=[False, True], ids=["one_way", "halfway"])
def either_way(request, monkeypatch):
    monkeypatch.setattr(range_join, "halfway_is_cheaper", lambda *_: request.param)


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize(("width", "threshold"), [(3, 0.99), (24, 0.93)])
def test_link_counts_and_components_match_brute_force(spark, width, threshold):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(900, width))
    vectors[300:600] = vectors[0] + 0.25 * vectors[300:600]
    vectors[600:700] = vectors[rng.integers(295, 305, 100)]
    ids = rng.permutation(900) - 100
    labels = (rng.random(900) < 0.2).astype(int)
    rows = list(zip(ids.tolist(), vectors.tolist(), labels.tolist()))
    actual = embedding_duplicates(
        embeddings(spark, rows), threshold, within="label", cell_rows=20
    ).collect()

    adjacency = (
        (normalise_rows(vectors) @ normalise_rows(vectors).T >= threshold)
        & np.equal.outer(labels, labels)
        & ~np.eye(900, dtype=bool)
    )
    component_ids = components_of(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    expected = [
        (i, degree, component_ids[i], component_ids[i] == i)
        for i, degree in zip(ids.tolist(), adjacency.sum(axis=1))
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_low_dimensional_vectors_have_few_candidate_cells():
    points = normalise_rows(np.random.default_rng(0).normal(size=(5000, 3)))
    _, candidate_mask = find_candidate_cells(points, points[:100], radius=0.05)
    assert 1 < candidate_mask.sum(axis=1).mean() < 2


def test_halfway_strategy_is_cheaper_for_many_high_dimensional_cells():
    points = normalise_rows(np.random.default_rng(0).normal(size=(4200, 64)))
    pivots = points[200:]
    radius = math.sqrt(2 - 2 * 0.93)
    one_way_count, halfway_count = (
        find_candidate_cells(points[:200], pivots, radius, halfway)[1].sum()
        for halfway in (False, True)
    )
    assert halfway_count < one_way_count / 3
    assert halfway_is_cheaper(pivots, radius)
    assert not any(
        halfway_is_cheaper(pivot_set, radius)
        for pivot_set in (pivots[:1], normalise_rows(pivots[0] + 0.05 * pivots))
    )


@pytest.mark.usefixtures("either_way")
def test_pairs_symmetric_about_cell_boundary_are_counted_once(spark):
    lattice = np.array(
        [vector for vector in product(range(-2, 3), repeat=3) if any(vector)], float
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(lattice.tolist())]
    actual = (
        embedding_duplicates(embeddings(spark, rows), 0.85, cell_rows=2)
        .orderBy("vec_id")
        .collect()
    )
    assert [row.n_links for row in actual] == (
        (normalise_rows(lattice) @ normalise_rows(lattice).T >= 0.85).sum(axis=1) - 1
    ).tolist()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(100 + index, vector, 0) for index, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1.0, 1.0], 0),
        (2, [1e300, 1e300], 0),
        (3, [1e-300, 1e-300], 0),
        (3, [1e-300, 1e-300], 0),
    ]
    rows += [
        (4, [1.0, 1.0], None),
        (5, [1.0, 1.0], None),
        (6, [1.0, 1.0], 1),
        (7, [1.0, 1.0, 0.0], 0),
    ]
    actual = embedding_duplicates(
        embeddings(spark, [*rows, (None, [1.0, 1.0], 0)]), 0.93, within="label"
    ).collect()
    expected = [
        (i, 3, 1, i == 1) if i <= 3 else (i, 0, i, True) for i, _, _ in rows
    ] + [(None, 0, None, True)]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_links_are_counted_per_vector_for_duplicate_ids(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0), (3, [0.1, 1.0], 0)]
    rows += [(9, [1.0, 0.2], 0), (9, [0.0, 1.0], 0), (9, [-1.0, 0.0], 0)]
    actual = (
        embedding_duplicates(embeddings(spark, rows), 0.93)
        .filter("vec_id = 9")
        .collect()
    )
    assert sorted((row.n_links, row.kept) for row in actual) == [
        (0, True),
        (1, False),
        (2, False),
    ]


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [4.0, 3.0], 1), (3, [4.0, -3.0000001], 2)]
    actual = (
        embedding_duplicates(embeddings(spark, rows), 0.8).orderBy("vec_id").collect()
    )
    assert [row.component_id for row in actual] == [1, 1, 3]


def test_empty_input_returns_no_links(spark):
    result_df = embedding_duplicates(embeddings(spark, []), 0.93, within="label")
    assert (result_df.columns, result_df.collect()) == (
        ["vec_id", "n_links", "component_id", "kept"],
        [],
    )
