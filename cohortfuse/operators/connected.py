"""Connected components for per-subject graphs of any size and diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortfuse.operators.basics import list_slices
from cohortfuse.runtime import checkpoint, get_task_count

# Maximum number of edges per subject that can be labelled in memory.
MAX_LOCAL_EDGES = 500_000

# Target number of edges per task. Within a task, small graphs are labelled together in chunks.
EDGES_PER_TASK = 250_000
_EDGES_PER_STEP = 65_536


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its component, given edges between ``src`` and ``dst``."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        src, dst = labels[src], labels[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return labels


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES, _depth: int = 0
) -> DataFrame:
    """Compute (``node``, ``component``) from edges (``subject``, ``a``, ``b``). Subjects must not share node IDs.

    While any subject has too many edges for one task, the graph is contracted: each node is mapped to the node
    with the smallest hash among itself and its neighbours, which removes a constant fraction of nodes on average
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = edges.filter("a != b").selectExpr(
        "subject", "least(a, b) AS a", "greatest(a, b) AS b"
    )
    edges = checkpoint(edges.distinct())
    edge_counts = edges.groupBy("subject").agg(expr("count(*) AS n"))
    max_subject_edges, total_edges = edge_counts.selectExpr(
        "coalesce(max(n), 0)", "coalesce(sum(n), 0)"
    ).first()
    if max_subject_edges <= max_local_edges:
        edges = edges.repartition(
            get_task_count(edges.sparkSession, total_edges, EDGES_PER_TASK), "subject"
        )
        graphs = edges.groupBy("subject").agg(
            expr("collect_list(struct(a, b)) AS edges")
        )
        return graphs.mapInArrow(_label_graph_batches, "node long, component long")

    neighbours = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, near)")
    parents = checkpoint(
        neighbours.groupBy("node").agg(
            expr(f"min_by(near, xxhash64(near, {_depth})) AS parent")
        )
    )
    contracted = (
        edges.join(parents.toDF("a", "parent_a"), "a")
        .join(parents.toDF("b", "parent_b"), "b")
        .selectExpr("subject", "parent_a AS a", "parent_b AS b")
    )
    parent_components = connected_components(
        contracted, max_local_edges, _depth + 1
    ).toDF("parent", "component")
    return parents.join(parent_components, "parent", "left").selectExpr(
        "node", "coalesce(component, parent) AS component"
    )


def _label_graph_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for graphs in (batch["edges"] for batch in batches):
        for chunk in list_slices(graphs, _EDGES_PER_STEP):
            endpoints = np.stack(
                [column.to_numpy() for column in graphs[chunk].flatten().flatten()]
            )
            nodes, (src, dst) = np.unique(endpoints, return_inverse=True)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "component": nodes[label_components(len(nodes), src, dst)],
                }
            )
