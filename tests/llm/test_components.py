import random
from collections import Counter
from itertools import combinations

import pyarrow as pa

from cohortfuse.llm.components import find_connected_components
from cohortfuse.llm.tiles import replicate_to_tiles
from tests.llm.made_up import components_of


def assert_components(spark, edges, **kwargs):
    actual = find_connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"])), **kwargs
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        components_of({node for edge in edges for node in edge}, edges).items()
    )


def test_finds_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain_edges = [(node, node + 1) for node in range(-300, 0)]
    star_edges = [(node, 1500) for node in range(1000, 1200)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(300)
    ]
    assert_components(
        spark, chain_edges + star_edges + random_edges + star_edges, last_links=100
    )


def test_handles_high_degree_nodes_without_broadcast(spark, no_broadcasts):
    assert_components(
        spark, [(node, 50) for node in range(100)] + [(99, 200), (201, 200), (300, 301)]
    )


def test_each_pair_with_a_home_member_is_compared_in_exactly_one_tile(spark):
    members = [("hot", node, node < 23) for node in range(60)] + [
        ("pair", 70, True),
        ("pair", 71, False),
    ]
    members += [("guests only", 80, False), ("guests only", 81, False)]
    rows = replicate_to_tiles(
        spark.createDataFrame(members, "cell string, id long, home boolean"), "cell", 8
    ).collect()
    pair_counts = Counter(
        (a.id, b.id)
        for a, b in combinations(sorted(rows, key=lambda row: row.id), 2)
        if a.tile == b.tile
        and (a.is_inner != b.is_inner or (a.is_inner and a.tile.diagonal))
    )
    assert pair_counts == Counter(
        (a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and (a[2] or b[2])
    )
    assert max(Counter(row.tile for row in rows).values()) <= 24
