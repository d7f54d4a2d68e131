"""Near-duplicate detection for embeddings using an exact metric range join.

On the unit sphere, a minimum cosine similarity is equivalent to a maximum distance, the radius. Pivots partition the
sphere into Voronoi cells. Each vector is assigned to the cell of its nearest pivot (its home cell) and replicated to
every cell that the triangle inequality cannot rule out. Cells are then joined independently (Das Sarma, He and
Chaudhuri, "ClusterJoin", 2014).

There are two replication strategies for a pair of cells. With *one-way* replication, one cell sends the other all
vectors within the radius of their boundary. With *halfway* replication, both send the vectors within half the radius,
and a pair is counted on the side that contains its midpoint. One-way creates fewer replicas when most vectors are near
most boundaries; halfway creates fewer when there are many cells in many dimensions.

The join is always exact, but pruning depends on the data: evenly distributed high-dimensional vectors are near many
boundaries, and with few cells the cost approaches that of a blockwise all-pairs comparison.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from cohortfuse.llm.arrays import as_lists, as_matrix, lengths_to_offsets
from cohortfuse.llm.components import find_connected_components
from cohortfuse.llm.tasks import column
from cohortfuse.llm.tiles import replicate_to_tiles, link_tile
from cohortfuse.operators.skew import broadcast_or_salted_join
from cohortfuse.runtime import checkpoint

CELL_ROWS = 2048
# Pivots are broadcast, so cap both their count and their total number of elements (32 MB).
MAX_PIVOTS = 16_384
_MAX_PIVOT_VALUES = 1 << 22
_DISTANCES_AT_ONCE = 1 << 20
# Unit vectors are rounded to multiples of this step so their dot products with pivots are exact in any summation
# order, and all tasks agree on where a midpoint lies. The similarity check still uses the unrounded vectors.
_GRID = 2.0**-25

_USABLE = """id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"""


def embedding_duplicates(
    vectors_df: DataFrame,
    threshold: float,
    within: str | None = None,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Link all pairs of vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row: its id, ``n_links`` (number of directly linked rows), ``component_id`` (smallest
    id in its connected component) and ``kept`` (whether its id equals ``component_id``).

    Vectors are compared only if they have the same dimension and, when ``within`` is set, the same non-null value in
    that column. Vectors that are null, empty, all-zero or contain a null or non-finite element are never linked.
    Rows with a null id are also never linked, and are kept. Duplicate rows are linked like any other identical
    vectors. Different vectors that share an id have separate link counts, but the shared id may merge their
    components. Identical vectors are deduplicated into one weighted vector for the join. ``cell_rows`` is the target
    cell size and does not affect the result.
    """
    label = column(within).cast("string") if within else lit("")
    keyed_df = (
        vectors_df.select(column(vec_id).cast("long"), column(embedding), label)
        .toDF("id", "vector", "label")
        .selectExpr(
            "id",
            "vector",
            f"IF({_USABLE}, concat(size(vector), ':', label), NULL) AS space",
        )
        .selectExpr(
            "*",
            "IF(space IS NULL, NULL, struct(xxhash64(space, vector), xxhash64(vector, space))) AS copy",
        )
    )
    points_df = checkpoint(
        keyed_df.filter("space IS NOT NULL")
        .groupBy("copy", "space", "vector")
        .agg(expr("min(id) AS id"), expr("count(*) AS weight"))
        .withColumn("variant", xxhash64("copy"))
    )
    radius = math.sqrt(max(2 - 2 * threshold, 0))
    layouts = _sample_layouts(points_df, radius, cell_rows)
    matches_df = checkpoint(
        _join_cells(
            _assign_to_cells(points_df, layouts, radius), layouts, threshold, cell_rows
        )
    )
    degrees_df = matches_df.groupBy("id", "variant").agg(
        expr("sum(partners) AS partners")
    )
    components_df = find_connected_components(
        matches_df.filter("id != root").selectExpr("id AS a", "root AS b")
    )
    linked_df = (
        points_df.select("id", "variant", "copy", "weight")
        .join(degrees_df, ["id", "variant"], "left")
        .join(components_df, "id", "left")
        .selectExpr(
            "copy",
            "weight - 1 + coalesce(partners, 0) AS links",
            "coalesce(component, id) AS component",
        )
        .filter("links > 0")
    )
    return broadcast_or_salted_join(
        keyed_df.select("id", "copy"), linked_df, "copy", spread_by="id", how="left"
    ).select(
        col("id").alias(vec_id),
        expr("coalesce(links, 0) AS n_links"),
        expr("coalesce(component, id) AS component_id"),
        expr("coalesce(component = id, true) AS kept"),
    )


def find_candidate_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float, halfway: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's home cell and a mask of the cells it must be sent to.

    A neighbour in cell j (or, with ``halfway``, a midpoint on j's side) is no closer to the home pivot than to pivot
    j. By the triangle inequality, its distance from the vector is at least half the difference between the vector's
    distances to the two pivots. In Euclidean space it is also at least the distance to their bisecting hyperplane.
    """
    cosines = points @ pivots.T
    home_cells = cosines.argmax(axis=1)
    max_cosines = cosines.max(axis=1, keepdims=True)
    # The tolerance exceeds any distance error from rounding to the grid, so no pair can be missed.
    tolerance = 4 * math.sqrt(_GRID * math.sqrt(points.shape[1]))
    margin = (radius / 2 if halfway else radius) + tolerance
    near_boundary = (
        _cosine_to_euclidean(cosines) - _cosine_to_euclidean(max_cosines) <= 2 * margin
    )
    near_boundary &= max_cosines - cosines <= margin * (
        _cosine_to_euclidean(pivots[home_cells] @ pivots.T) + tolerance
    )
    source = home_cells[:, None]
    target = np.arange(len(pivots))
    is_sender = halfway or ((source + target) % 2 == 1) == (source < target)
    return home_cells, (near_boundary & is_sender) | (source == target)


def halfway_is_cheaper(pivots: np.ndarray, radius: float) -> bool:
    """Estimate whether halfway replication creates fewer replicas, using some of the random pivots as sample points."""
    sample, remaining = np.split(
        pivots, [min(len(pivots) // 4, _DISTANCES_AT_ONCE // len(pivots))]
    )
    one_way, halfway = (
        find_candidate_cells(sample, remaining, radius, mode)[1].sum()
        for mode in (False, True)
    )
    return bool(halfway < one_way)


def _sample_layouts(df: DataFrame, radius: float, cell_rows: int) -> Broadcast:
    """Broadcast each space's pivots and whether it uses halfway replication.

    Pivots are sampled uniformly from all points, so each space gets cells in proportion to its size.
    """
    count, max_dim = df.selectExpr("count(*)", "coalesce(max(size(vector)), 1)").first()
    n_pivots = min(count // cell_rows, MAX_PIVOTS, _MAX_PIVOT_VALUES // max_dim)
    sample_df = (
        df.filter(f"pmod(xxhash64(copy), {max(count, 1)}) < {2 * n_pivots}")
        .orderBy("copy")
        .limit(n_pivots)
    )
    spaces = _group_by_space(
        sample_df.select("space", "vector").toArrow().combine_chunks()
    )
    pivots_by_space = {space: _unit_vectors(points) for space, points in spaces}
    layouts = {
        space: (pivots, halfway_is_cheaper(pivots, radius))
        for space, pivots in pivots_by_space.items()
    }
    return df.sparkSession.sparkContext.broadcast(layouts)


def _assign_to_cells(df: DataFrame, layouts: Broadcast, radius: float) -> DataFrame:
    schema = (
        df.drop("copy")
        .selectExpr("*", "0L AS home_cell", "CAST(NULL AS array<long>) AS cells")
        .schema
    )
    cell_expr = "concat(pivot, ':', space) AS cell"
    return (
        checkpoint(
            df.drop("copy").mapInArrow(
                partial(_assign_batches, layouts, radius), schema
            )
        )
        .selectExpr("*", "explode(cells) AS pivot")
        .selectExpr(
            cell_expr,
            "pivot = home_cell AS home",
            "home_cell",
            "id",
            "variant",
            "weight",
            "vector",
        )
    )


def _assign_batches(
    layouts: Broadcast, radius: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for space, points in _group_by_space(pa.table(batch)):
            # A space with no sampled pivots is a single cell, so any vector can serve as its pivot.
            pivots, halfway = layouts.value.get(space) or (
                _unit_vectors(points[:1]),
                False,
            )
            for chunk in points.to_batches(_DISTANCES_AT_ONCE // max(pivots.shape) + 1):
                home_cells, cell_mask = find_candidate_cells(
                    _unit_vectors(chunk), pivots, radius, halfway
                )
                cells = as_lists(
                    np.nonzero(cell_mask)[1], lengths_to_offsets(cell_mask.sum(axis=1))
                )
                yield chunk.append_column(
                    "home_cell", pa.array(home_cells)
                ).append_column("cells", cells)


def _join_cells(
    df: DataFrame, layouts: Broadcast, threshold: float, cell_rows: int
) -> DataFrame:
    """Return each matched point's total neighbour weight and component ``root`` within each tile."""

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_inner", "descending"), ("id", "ascending")])
        ids = tile["id"].to_numpy()
        home_cells = tile["home_cell"].to_numpy()
        scaled = _rescale_vectors(tile)
        sq_norms = np.einsum("ij,ij->i", scaled, scaled)
        cell, space = tile["tile"][0]["cell"].as_py().split(":", 1)
        pivots, halfway = layouts.value.get(space, (None, False))
        unit_vecs = _unit_vectors(tile) if halfway else None

        def match_pairs(rows: slice, cols: slice) -> np.ndarray:
            mask = (
                scaled[rows]
                @ scaled[cols].T
                / np.sqrt(np.outer(sq_norms[rows], sq_norms[cols]))
                >= threshold
            )
            if halfway:
                matched = np.flatnonzero(mask.any(axis=0))
                idx = matched + cols.start
                mask[:, matched] &= _cell_owns_pair(
                    unit_vecs[rows], unit_vecs[idx], home_cells[idx], int(cell), pivots
                )
            return mask

        n_inner = tile["is_inner"].to_numpy().sum()
        is_diagonal = tile["tile"][0]["diagonal"].as_py()
        labels, degrees = link_tile(
            tile["weight"].to_numpy(), n_inner, is_diagonal, match_pairs
        )
        result = pa.table(
            {
                "id": ids,
                "variant": tile["variant"],
                "partners": degrees,
                "root": ids[labels],
            }
        )
        return result.filter(degrees > 0)

    tiles_df = replicate_to_tiles(df, "cell", capacity=2 * cell_rows)
    return tiles_df.groupBy("tile").applyInArrow(
        join_tile, "id long, variant long, partners long, root long"
    )


def _cell_owns_pair(
    left: np.ndarray,
    right: np.ndarray,
    right_cells: np.ndarray,
    cell: int,
    pivots: np.ndarray,
) -> np.ndarray:
    """Check if each pair's midpoint is closer to this cell's pivot than the other cell's. Ties go to the lower cell."""
    unique_cells, inverse = np.unique(right_cells, return_inverse=True)
    normals = pivots[cell] - pivots[unique_cells]
    projections = (left @ normals.T)[:, inverse] + np.einsum(
        "ij,ij->i", right, normals[inverse]
    )
    return np.where(cell <= right_cells, projections >= 0, projections > 0)


def _group_by_space(points: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    indexed = pa.table({"space": points["space"], "row": np.arange(len(points))})
    for space, rows in zip(
        *indexed.group_by("space", use_threads=False)
        .aggregate([("row", "list")])
        .columns
    ):
        yield space.as_py(), points.take(rows.values)


def _rescale_vectors(points: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Cast vectors to float64 and scale each by a power of two, which is exact and prevents overflow when squaring."""
    matrix = as_matrix(points["vector"]).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _unit_vectors(points: pa.Table | pa.RecordBatch) -> np.ndarray:
    scaled = _rescale_vectors(points)
    return (
        np.rint(scaled / np.linalg.norm(scaled, axis=1, keepdims=True) / _GRID) * _GRID
    )


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
