"""Exact maximum 3D and in-plane tumour diameters, computed without comparing all pairs of surface points.

Surface points are the midpoints of a region's outer voxel faces. Three pruning steps reduce the search space:

* Only the two endpoints of a grid line can belong to a farthest pair. Most other voxels are filtered out as they
  are read, and an aggregation finds the endpoints among the rest.
* Each voxel set is split into blocks, indexed from its region's minimum corner. If there are several blocks,
  coarse-to-fine joins select the block pairs that are far enough apart to contain the farthest pair.
* Within a block pair, each layer is reduced to its convex hull vertices. A branch-and-bound search bisects these
  into smaller cells and prunes a cell pair once its bounding boxes cannot exceed the best distance found.

Lines run along ``w`` in one of three axis rotations (u, v, w), called the ``view``; its planes have constant ``u``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from cohortfuse.functions.sql import aliased_columns
from cohortfuse.operators.radiomics.region import (
    get_region_task_count,
    select_valid_spacings,
)
from cohortfuse.runtime import checkpoint
from cohortfuse.schemas import AXES, SPACING

# A block has 2 ** BLOCK_BITS voxels per side, so its line count is at most the square of that.
BLOCK_BITS = 7

# Limit on the factor by which a voxel set's cell count may grow in one refinement step.
_FAN_OUT = 32

_CUBE = ["subject", *(f"cube_{axis}" for axis in AXES)]
_FACTS = [*SPACING, "has_others"]
_SET = ["subject", "view", "plane"]
_SPACE = 3
_FEATURES = {
    "maximum3ddiameter": _SPACE,
    "maximum2ddiameterslice": 2,
    "maximum2ddiametercolumn": 1,
    "maximum2ddiameterrow": 0,
}

# The voxel sets that a layer belongs to, with planes indexed in half voxels; ``faces`` flags the axes along which
# a set extends to the voxel faces. A plane between two layers includes all voxels of both, although only some
# have a face on it. This is safe because any extra pair also occurs in one of the layers with a greater distance.
_MEMBERSHIPS = f"""array_compact(array(
    struct(view, 2 * u AS plane, array(0, 1, 1) AS faces),
    struct(view, 2 * u - 1 AS plane, array(0, 0, 0) AS faces),
    struct(view, 2 * u + 1 AS plane, array(0, 0, 0) AS faces),
    IF(view = 2, struct({_SPACE} AS view, 0L AS plane, array(1, 1, 1) AS faces), NULL)))"""


def _is_line_endpoint(
    subject: np.ndarray, u: np.ndarray, v: np.ndarray, w: np.ndarray
) -> np.ndarray:
    """Return a mask of the input voxels that are first or last on their line along ``w``."""
    order = np.lexsort((w, v, u, subject))
    line_boundaries = np.diff(np.stack([subject, u, v])[:, order]).any(axis=0)
    is_endpoint = np.empty(len(order), bool)
    is_endpoint[order] = np.append(True, line_boundaries) | np.append(
        line_boundaries, True
    )
    return is_endpoint


def _filter_hull_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep each batch's voxels that are line endpoints along at least two axes, as all layer hull vertices are.

    A voxel between two others in its batch is also between them in the full region, so row order does not matter.
    """
    for batch in batches:
        subject = batch["subject"].dictionary_encode().indices.to_numpy()
        x, y, z = (batch[axis].to_numpy() for axis in AXES)
        endpoint_counts = sum(
            _is_line_endpoint(subject, *view)
            for view in ((x, y, z), (y, z, x), (z, x, y))
        )
        yield batch.filter(endpoint_counts >= 2)


def _with_cube_indices(voxels: DataFrame, block_bits: int) -> DataFrame:
    return voxels.select(
        "*",
        *aliased_columns(
            {axis: f"shiftright({axis}, {block_bits})" for axis in AXES}, "cube_"
        ),
    )


def _get_relative_candidates(
    region: DataFrame, volumes: DataFrame, block_bits: int, num_partitions: int
) -> DataFrame:
    """Return hull candidates relative to their region's minimum corner, with its spacing and ``has_others``.

    With relative coordinates, a region no wider than a cube fits in one regardless of its grid position. Region
    metadata is joined to the voxels by cube, so a large region is distributed across tasks.
    """
    voxels = region.select("subject", *AXES).dropna()
    min_exprs, max_exprs = (
        {a: f"{agg}({agg}_{a}) OVER (PARTITION BY subject)" for a in AXES}
        for agg in ("min", "max")
    )
    spans_multiple_cubes = " OR ".join(
        f"{max_exprs[axis]} - {min_exprs[axis]} >= {2**block_bits}" for axis in AXES
    )
    cubes = (
        _with_cube_indices(voxels, block_bits)
        .groupBy(_CUBE)
        .agg(
            *aliased_columns(
                {
                    f"{agg}_{axis}": f"{agg}({axis})"
                    for agg in ("min", "max")
                    for axis in AXES
                }
            )
        )
        .select(
            *_CUBE,
            *aliased_columns(min_exprs, "least_"),
            expr(f"{spans_multiple_cubes} AS has_others"),
        )
        .join(select_valid_spacings(volumes), "subject")
    )
    return (
        _with_cube_indices(
            voxels.mapInArrow(_filter_hull_candidates, voxels.schema), block_bits
        )
        .repartition(num_partitions, *_CUBE)
        .join(cubes.repartition(num_partitions, *_CUBE).hint("shuffle_hash"), _CUBE)
        .selectExpr(
            "subject", *(f"{axis} - least_{axis} AS {axis}" for axis in AXES), *_FACTS
        )
    )


def _build_blocks(region: DataFrame, volumes: DataFrame, block_bits: int) -> DataFrame:
    """Build one row per voxel set and ``block`` with its ``lines``, spacing in mm and ``padding`` to the faces.

    A block is the part of a set within one cube, so all aggregations share a single shuffle by cube.
    ``has_others`` is true only if the region spans several cubes, so blocks may need comparing with each other.
    """
    num_partitions = get_region_task_count(region)
    cube_columns = [*_CUBE, *_FACTS]
    layers = (
        _with_cube_indices(
            _get_relative_candidates(region, volumes, block_bits, num_partitions),
            block_bits,
        )
        .repartition(num_partitions, *_CUBE)
        .selectExpr(
            *cube_columns,
            "stack(3, 0, x, y, z, 1, y, z, x, 2, z, x, y) AS (view, u, v, w)",
        )
        .groupBy(*cube_columns, "view", "u", "v")
        .agg(*aliased_columns({"low": "min(w)", "high": "max(w)"}))
        .groupBy(*cube_columns, "view", "u")
        .agg(expr("flatten(collect_list(array(u, v, low, high))) AS lines"))
    )
    block = (
        "slice(array(cube_x, cube_y, cube_z, cube_x, cube_y), least(view, 2) + 1, 3)"
    )
    spacing = "array(array(0, sy, sz), array(0, sz, sx), array(0, sx, sy), array(sz, sx, sy))[view]"
    padding = "zip_with(spacing, faces, (s, f) -> s * f)"
    return (
        layers.selectExpr("* EXCEPT (view)", f"inline({_MEMBERSHIPS})")
        .groupBy(*cube_columns, "view", "plane", "faces")
        .agg(expr("flatten(collect_list(lines)) AS lines"))
        .selectExpr("*", f"{spacing} AS spacing")
        .selectExpr(
            *_SET,
            f"{block} AS block",
            "lines",
            "spacing",
            f"{padding} AS padding",
            "has_others",
        )
    )


def _search_levels(block_positions: DataFrame, max_level: int) -> Iterator[int]:
    """Yield levels (cell size 2 ** level blocks) down to 0, taking the largest steps the fan-out limit allows.

    The number of iterations therefore depends on the number of blocks, not on the distance between them.
    """
    cell_counts = checkpoint(
        block_positions.selectExpr("*", f"explode(sequence(0, {max_level})) AS level")
        .groupBy(*_SET, "level")
        .agg(expr("count(DISTINCT transform(block, c -> shiftright(c, level))) AS n"))
    )
    level = max_level + 1
    while level:
        current_count = f"coalesce(max(IF(level = {level}, n, NULL)) OVER (PARTITION BY {', '.join(_SET)}), 1)"
        levels_over_limit = cell_counts.selectExpr(
            "level", f"n > {_FAN_OUT} * {current_count} AS too_fine"
        ).filter("too_fine")
        level = levels_over_limit.selectExpr("coalesce(max(level) + 1, 0)").first()[0]
        yield level


def _find_candidate_block_pairs(
    block_positions: DataFrame, max_level: int
) -> DataFrame:
    """Find the pairs of distinct blocks ``a``, ``b`` that may contain each set's farthest voxels.

    At ``max_level`` a set spans at most eight cells. Each refinement step subdivides the remaining cell pairs
    and prunes those whose upper distance bound is below another pair's lower bound.
    """

    def distance_bound_expr(cell_offset: int) -> str:
        """Build SQL for a distance bound, omitting the cell size factor common to all bounds at a level."""
        gaps = [
            f"greatest(abs(a[{axis}] - b[{axis}]) + {cell_offset}, 0) * spacing[{axis}]"
            for axis in range(3)
        ]
        return f"hypot(hypot({gaps[0]}, {gaps[1]}), {gaps[2]})"

    parent_cell = "array(0L, 0L, 0L)"
    pairs = block_positions.selectExpr(
        *_SET, "spacing", f"{parent_cell} AS a", f"{parent_cell} AS b"
    ).distinct()
    for level in _search_levels(block_positions, max_level):
        child_cell = f"transform(block, c -> shiftright(c, {level}))"
        cell_mapping = block_positions.selectExpr(
            *_SET, f"{parent_cell} AS whole", f"{child_cell} AS part"
        ).distinct()
        child_pairs = (
            pairs.join(cell_mapping.toDF(*_SET, "a", "part_a"), [*_SET, "a"])
            .join(cell_mapping.toDF(*_SET, "b", "part_b"), [*_SET, "b"])
            .filter("a != b OR part_a <= part_b")
            .selectExpr(*_SET, "spacing", "part_a AS a", "part_b AS b")
        )
        lower_bounds = child_pairs.groupBy(_SET).agg(
            expr(f"max({distance_bound_expr(-1)}) AS assured")
        )
        pairs = checkpoint(
            child_pairs.join(lower_bounds, _SET)
            .filter(f"{distance_bound_expr(1)} >= assured")
            .drop("assured")
        )
        parent_cell = child_cell
    return pairs.filter("a != b").select(*_SET, "a", "b")


def _reach(offsets: np.ndarray, padding: np.ndarray) -> np.ndarray:
    """Return the Euclidean length of each offset, padded along the axis that increases it most."""
    gain = padding * (2 * np.abs(offsets) + padding)
    return np.sqrt((offsets * offsets).sum(axis=0) + gain.max(axis=0))


def _upper_hull(layer_ids: np.ndarray, v: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Return the indices of each layer's upper convex hull vertices. Points must be sorted by layer and ``v``."""
    hull_idx = np.arange(len(v))
    while True:
        dv = np.diff(v[hull_idx])
        dw = np.diff(w[hull_idx])
        same_layer = np.diff(layer_ids[hull_idx]) == 0
        is_edge = same_layer & (dv > 0)
        is_redundant = (
            is_edge[:-1] & is_edge[1:] & (dw[:-1] * dv[1:] <= dw[1:] * dv[:-1])
        )
        if not is_redundant.any():
            return hull_idx
        hull_idx = np.delete(hull_idx, np.flatnonzero(is_redundant) + 1)


def _find_hull_vertices(lines: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the layer hull vertices as 3 x n grid offsets from each row's first vertex, and the count per row."""
    row_ids = np.repeat(np.arange(len(lines)), np.diff(lines.offsets) // 4)
    u, v, low, high = lines.flatten().to_numpy().reshape(-1, 4).T
    # Split layers at every multiple of 2 ** 20 so the hull's cross products do not overflow 64 bits.
    keys = np.stack([v, high >> 20, v >> 20, u, row_ids])
    order = np.lexsort(keys)
    layer_ids = np.diff(keys[1:, order], axis=1, prepend=0).any(axis=0).cumsum()
    upper_idx, lower_idx = (
        order[_upper_hull(layer_ids, v[order], w[order])] for w in (high, -low)
    )
    hull_idx = np.concatenate([upper_idx, lower_idx])
    vertices = np.stack(
        [u[hull_idx], v[hull_idx], np.concatenate([high[upper_idx], low[lower_idx]])]
    )
    vertices = vertices[:, np.argsort(row_ids[hull_idx], kind="stable")]
    counts = np.bincount(row_ids[hull_idx])
    return (
        vertices - vertices[:, counts.cumsum() - counts].repeat(counts, axis=1),
        counts,
    )


def _search_max_distances(
    points: np.ndarray, sizes: np.ndarray, padding: np.ndarray
) -> np.ndarray:
    """Find the maximum padded distance in each contiguous point group. ``a`` and ``b`` index candidate cell pairs."""
    max_distances = np.zeros(len(sizes))
    cell_to_row = a = b = np.arange(len(sizes))
    while len(a):
        starts, row_ids = sizes.cumsum() - sizes, cell_to_row[a]
        low, high = (
            ufunc.reduceat(points, starts, axis=1) for ufunc in (np.minimum, np.maximum)
        )
        np.maximum.at(
            max_distances,
            row_ids,
            _reach(
                points[:, starts[a]] - points[:, starts[b] + sizes[b] - 1],
                padding[:, row_ids],
            ),
        )
        is_candidate = (
            _reach(
                np.maximum(high[:, a] - low[:, b], high[:, b] - low[:, a]),
                padding[:, row_ids],
            )
            > max_distances[row_ids]
        )
        active_cells, (a, b) = np.unique(
            [a[is_candidate], b[is_candidate]], return_inverse=True
        )

        # Bisect each remaining cell along its longest axis and generate the child cell pairs.
        cell_ids = np.repeat(np.arange(len(sizes)), sizes)
        point_idx = np.flatnonzero(np.isin(cell_ids, active_cells, kind="table"))
        split_coords = points[
            (high - low).argmax(axis=0)[cell_ids[point_idx]], point_idx
        ]
        points = points[:, point_idx[np.lexsort((split_coords, cell_ids[point_idx]))]]
        child_sizes = np.column_stack(
            [(sizes[active_cells] + 1) // 2, sizes[active_cells] // 2]
        ).ravel()
        a = (2 * a[:, None] + [0, 0, 1, 1]).ravel()
        b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
        non_empty = child_sizes > 0
        is_valid = non_empty[a] & non_empty[b] & (a <= b)
        new_ids = non_empty.cumsum() - 1
        a = new_ids[a[is_valid]]
        b = new_ids[b[is_valid]]
        sizes = child_sizes[non_empty]
        cell_to_row = cell_to_row[active_cells].repeat(2)[non_empty]
    return max_distances


def _compute_diameters(
    lines: pa.Array, spacing: pa.Array, padding: pa.Array
) -> pa.Array:
    """Compute each row's maximum distance between endpoints of its lines (u, v, low, high), vectorised over rows."""
    scale, pad = (
        values.flatten().to_numpy().reshape(-1, 3).T for values in (spacing, padding)
    )
    vertices, counts = _find_hull_vertices(lines)
    return pa.array(
        _search_max_distances(vertices * scale.repeat(counts, axis=1), counts, pad)
    )


def diameter_features(
    region: DataFrame, volumes: DataFrame, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Compute the four diameters by searching within each block, then across sufficiently distant block pairs.

    The first search runs in the task that builds the block. Lines are retained only if the second may need them.
    """
    diameter = arrow_udf(_compute_diameters, "double")(
        "lines", "spacing", "padding"
    ).alias("diameter")
    retained_block = expr(
        "IF(has_others, struct(plane, block, lines, spacing, padding), NULL) AS kept"
    )
    block_results = checkpoint(
        _build_blocks(region, volumes, block_bits).select(
            "subject", "view", diameter, retained_block
        )
    )
    diameters = block_results.drop("kept")
    blocks = block_results.filter("kept IS NOT NULL").select(
        "subject", "view", "kept.*"
    )
    spans = ", ".join(f"max(block[{axis}]) - min(block[{axis}])" for axis in range(3))
    multi_block_sets = (
        blocks.groupBy(_SET).agg(expr(f"greatest({spans}) AS span")).filter("span > 0")
    )
    if max_span := multi_block_sets.agg(F.max("span")).first()[0]:
        block_positions = checkpoint(
            blocks.join(multi_block_sets, _SET, "left_semi").select(
                *_SET, "block", "spacing"
            )
        )
        pairs = (
            _find_candidate_block_pairs(block_positions, (max_span - 1).bit_length())
            .selectExpr("*", "explode(array(a, b)) AS block")
            .join(blocks.hint("merge"), [*_SET, "block"])
            .groupBy(*_SET, "a", "b", "spacing", "padding")
            .agg(expr("flatten(collect_list(lines)) AS lines"))
        )
        diameters = diameters.unionByName(pairs.select("subject", "view", diameter))
    agg_exprs = {
        name: f"max(IF(view = {view}, diameter, NULL))"
        for name, view in _FEATURES.items()
    }
    return diameters.groupBy("subject").agg(
        *aliased_columns(agg_exprs, prefix="original_shape_")
    )
