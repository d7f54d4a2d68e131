import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col

from cohortfuse.llm.kd_tree import NO_SCORE, build_tree, search_forest, search_tree
from cohortfuse.llm.top_k import quantise, top_inner_products
from tests.llm.made_up import table


def make_integer_vectors_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.int64()))


def brute_force_top_k(rows, queries, k, skip_own=True):
    matches = []
    for query_id, query in queries:
        candidates = [
            (i, vector)
            for i, vector in rows
            if len(vector) == len(query) and not (skip_own and i == query_id)
        ]
        top_k = sorted((-math.sumprod(query, vector), i) for i, vector in candidates)[
            :k
        ]
        matches += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        ]
    return sorted(matches)


@settings(deadline=None)
@given(
    strategies.lists(
        strategies.tuples(*[strategies.integers(-3, 3)] * 3), min_size=1, max_size=40
    ),
    strategies.integers(1, 6),
    strategies.sampled_from([0, 10**9]),
)
def test_tree_search_matches_brute_force(vectors, leaf_rows, offset):
    ids = np.arange(len(vectors))[::-1]
    points = np.array(vectors) + offset
    scores, match_ids, _ = search_tree(
        build_tree(ids, points, leaf_rows), points, np.full(len(ids), NO_SCORE), 4, ids
    )
    matches = [
        (ids[q], rank + 1, match_ids[q, rank], scores[q, rank])
        for q, rank in np.argwhere(scores != NO_SCORE)
    ]
    rows = list(zip(ids.tolist(), points.tolist()))
    assert sorted(matches) == brute_force_top_k(rows, rows, 4)


def test_score_lower_bound_improves_bounding_box_pruning():
    points = np.random.default_rng(0).integers(-1000, 1000, (4096, 3))
    tree = build_tree(np.arange(4096), points, 16)
    queries = points[:50]
    scores, _, visits_without_bound = search_tree(
        tree, queries, np.full(50, NO_SCORE), 5, None
    )
    _, _, visits_with_bound = search_tree(tree, queries, scores[:, 0], 5, None)
    assert visits_with_bound < visits_without_bound < 50 * 256 / 20


def test_forest_search_matches_single_tree_search():
    rng = np.random.default_rng(2)
    ids = rng.permutation(300)
    points = rng.integers(-2, 3, (300, 3))
    lower_bounds = np.full(300, NO_SCORE)
    forest = [
        build_tree(ids[shard], points[shard], 4)
        for shard in np.split(np.arange(300), [2, 3, 100, 200])
    ]
    *expected, _ = search_tree(build_tree(ids, points, 4), points, lower_bounds, 5, ids)
    assert np.array_equal(search_forest(forest, points, lower_bounds, 5, ids), expected)


@pytest.mark.parametrize(
    ("shard_rows", "task_values"), [(70, 350), (15, 150), (5, 10_000)]
)
def test_top_k_matches_brute_force_across_shards_and_query_blocks(
    spark, shard_rows, task_values
):
    vectors = np.random.default_rng(1).integers(-4, 5, (600, 5))
    vectors[::3] = 4
    rows = list(enumerate(vectors.tolist()))
    size_options = {
        "shard_rows": shard_rows,
        "query_rows": 25,
        "leaf_rows": 8,
        "task_values": task_values,
    }
    result_df = top_inner_products(
        make_integer_vectors_df(spark, rows),
        make_integer_vectors_df(spark, rows[::7]),
        5,
        True,
        **size_options,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        rows, rows[::7], 5
    )


def test_skips_invalid_vectors_and_returns_all_matches_when_fewer_than_k(spark):
    valid_rows = [
        (1, [0.5, -0.001]),
        (2, [0.0, 0.0]),
        (3, [1.0, 1.0]),
        (4, [1.0, 2.0, 3.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [1.0, -math.inf]),
        (10, [1e30, 1.0]),
    ]
    rows = [*valid_rows, *invalid_rows, valid_rows[0], (None, [9.0, 9.0])]
    vectors_df = table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))
    vectors_df = vectors_df.withColumn("embedding", quantise(col("embedding"), 256))
    quantised_rows = [
        (i, [math.floor(256 * x) for x in vector]) for i, vector in valid_rows
    ]
    actual = top_inner_products(vectors_df, vectors_df, 5, shard_rows=2).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(
        quantised_rows, quantised_rows, 5, skip_own=False
    )


def test_empty_input_returns_no_matches(spark):
    empty_df = make_integer_vectors_df(spark, [])
    single_row_df = make_integer_vectors_df(spark, [(1, [1])])
    assert (
        top_inner_products(empty_df, single_row_df, 5).collect()
        == top_inner_products(single_row_df, empty_df, 5).collect()
        == []
    )
