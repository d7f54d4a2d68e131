"""Check that skew-resistant operators match a plain window or join and spread hot keys across partitions."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, spark_partition_id

from cohortfuse.operators.basics import create_local_dataframe
from cohortfuse.operators.connected import connected_components, label_components
from cohortfuse.operators.skew import (
    broadcast_or_salted_join,
    skewed_left_join,
    with_row_number,
    with_running_total,
)
from tests.compare import assert_same_rows


@pytest.fixture
def skewed(spark):
    return spark.range(3000).selectExpr(
        "id", "IF(id % 2 = 0, 'hot', string(id % 50)) AS key", "id % 7 AS value"
    )


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate plans for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def _max_hot_key_partition_share(df) -> float:
    partition_ids = [
        row.task
        for row in df.withColumn("task", spark_partition_id()).collect()
        if row.key == "hot"
    ]
    return np.bincount(partition_ids).max() / len(partition_ids)


@pytest.mark.usefixtures("as_if_large")
def test_running_total_matches_window_function(skewed):
    totals_df = with_running_total(
        skewed, ["key"], ["id"], "id DIV 50", "value", "total"
    )
    assert_same_rows(
        totals_df,
        skewed.selectExpr(
            "*", "sum(value) OVER (PARTITION BY key ORDER BY id) AS total"
        ),
    )
    assert _max_hot_key_partition_share(totals_df) < 0.4


@pytest.mark.usefixtures("as_if_large")
def test_row_number_matches_window_function(skewed):
    numbered_df = with_row_number(skewed, ["key"], [desc("value"), "id"], "place")
    expected_df = skewed.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY value DESC, id) AS place"
    )
    assert_same_rows(numbered_df, expected_df)
    assert _max_hot_key_partition_share(numbered_df) < 0.5


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_uses_salted_join_when_lookup_is_too_large_to_broadcast(spark, skewed, how):
    lookup_df = create_local_dataframe(
        spark, [("hot", 1), ("3", 2), ("absent", 3)], "key string, fact int"
    )
    salted_df = broadcast_or_salted_join(
        skewed, lookup_df, "key", "id", how, broadcast_bytes=0
    )
    assert "Broadcast" not in salted_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(salted_df, skewed.join(lookup_df, "key", how))
    assert_same_rows(
        broadcast_or_salted_join(skewed, lookup_df, "key", "id", how), salted_df
    )
    assert _max_hot_key_partition_share(salted_df) < 0.25


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("rows_per_part", [1, 40])
def test_left_join_distributes_right_side_duplicates(spark, skewed, rows_per_part):
    rows = [
        ("hot", True),
        ("hot", True),
        ("hot", False),
        ("3", True),
        ("5", False),
        ("alone", True),
        (None, True),
    ]
    left = create_local_dataframe(spark, rows, "key string, eligible boolean")
    right = skewed.selectExpr("key", "1 AS copy")
    joined_df = skewed_left_join(left, right, "key", "eligible", rows_per_part)
    assert_same_rows(
        joined_df,
        left.join(right, (left.key == right.key) & left.eligible, "left").drop(
            right.key
        ),
    )
    assert _max_hot_key_partition_share(joined_df) < 0.4


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("partners", [0, 1, 90])
@pytest.mark.parametrize("spread_by", [None, "id"])
def test_left_join_distributes_left_side_hot_key(spark, skewed, partners, spread_by):
    left = skewed.selectExpr(
        "nullif(key, '7') AS key",
        "id" if spread_by else "0 AS id",
        "value > 0 AS eligible",
    )
    keys = ["hot"] * partners + ["3", "3", "absent"] + [None] * 90
    right = create_local_dataframe(
        spark,
        [(key, number) for number, key in enumerate(keys)],
        "key string, number int",
    )
    joined_df = skewed_left_join(left, right, "key", "eligible", 40, spread_by)
    assert_same_rows(
        joined_df,
        left.join(right, (left.key == right.key) & left.eligible, "left").drop(
            right.key
        ),
    )
    assert _max_hot_key_partition_share(joined_df) < 0.4


@given(st.lists(st.tuples(st.integers(0, 24), st.integers(0, 24)), max_size=30))
def test_component_label_is_minimum_node_id(edges):
    expected = list(range(25))
    for a, b in edges * 25:
        expected[a] = expected[b] = min(expected[a], expected[b])
    assert (
        label_components(25, *np.array(edges, int).reshape(-1, 2).T).tolist()
        == expected
    )


def test_long_chains_are_contracted_to_fit_local_edge_limit(spark):
    edges_df = (
        spark.range(2000)
        .filter("id % 1000 != 999")
        .selectExpr("'one' AS subject", "id AS a", "id + 1 AS b")
    )
    components = connected_components(edges_df, max_local_edges=100).groupBy(
        "component"
    )
    actual = (
        components.agg(F.min("node"), F.max("node"), count("node"))
        .drop("component")
        .collect()
    )
    assert sorted(actual) == [(0, 999, 1000), (1000, 1999, 1000)]


def test_partition_size_stays_bounded_with_many_graphs(spark, monkeypatch):
    monkeypatch.setattr("cohortfuse.operators.connected.EDGES_PER_TASK", 20)
    edges_df = spark.range(400).selectExpr(
        "string(id) AS subject", "2 * id AS a", "2 * id + 1 AS b"
    )
    nodes = (
        connected_components(edges_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row[:2] for row in nodes) == [
        (node, node - node % 2) for node in range(800)
    ]
    assert np.bincount([row.task for row in nodes]).max() <= 80
