"""Connected components, each labelled with its minimum node ID."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortfuse.operators.connected import label_components
from cohortfuse.operators.skew import broadcast_or_salted_join
from cohortfuse.runtime import checkpoint

# At or below this edge count, finishing in a single task is faster than further contraction rounds.
MAX_LOCAL_EDGES = 10_000


def find_connected_components(
    edges: DataFrame, last_links: int = MAX_LOCAL_EDGES, _step: int = 0
) -> DataFrame:
    """Given edges (``a``, ``b``), return each node's ``id`` and ``component``, the minimum ID reachable from it.

    Uses iterative graph contraction. In even steps each node merges into its minimum-ID neighbour, which collapses a
    star of any size in one step. In odd steps it merges into its minimum-hash neighbour, which shortens chains by a
    constant fraction, so the number of steps is logarithmic in the graph size. To avoid skew, neighbours are aggregated
    before each shuffle and joins are broadcast or salted, so no task receives all edges of a high-degree node.
    """
    neighbours = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (id, near)")
    if _step % 2 == 0:
        parents = neighbours.groupBy("id").agg(expr("min(near) AS parent"))
    else:
        hubs = checkpoint(
            neighbours.groupBy("id").agg(
                expr(f"min_by(near, xxhash64(near, {_step})) AS hub")
            )
        )
        hub_labels = hubs.groupBy("hub").agg(expr("min(id) AS parent"))
        parents = broadcast_or_salted_join(
            hubs, hub_labels, "hub", spread_by="id"
        ).select("id", "parent")
    parents = checkpoint(parents)

    relabelled = broadcast_or_salted_join(
        edges, parents.toDF("a", "parent_a"), "a", spread_by="b"
    )
    relabelled = broadcast_or_salted_join(
        relabelled, parents.toDF("b", "parent_b"), "b", spread_by="a"
    ).filter("parent_a != parent_b")
    contracted = checkpoint(
        relabelled.selectExpr(
            "least(parent_a, parent_b) a", "greatest(parent_a, parent_b) b"
        ).distinct()
    )
    n_remaining_edges = contracted.count()
    if n_remaining_edges == 0:
        return parents.toDF("id", "component")
    if n_remaining_edges <= last_links:
        parent_labels = contracted.repartition(1).mapInArrow(
            _label_components_locally, "id long, component long"
        )
    else:
        parent_labels = find_connected_components(contracted, last_links, _step + 1)
    labelled = broadcast_or_salted_join(
        parents,
        parent_labels.toDF("parent", "component"),
        "parent",
        spread_by="id",
        how="left",
    )
    return labelled.selectExpr("id", "coalesce(component, parent) AS component")


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(list(batches))
    ids, (a, b) = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    yield pa.record_batch(
        {"id": ids, "component": ids[label_components(len(ids), a, b)]}
    )
