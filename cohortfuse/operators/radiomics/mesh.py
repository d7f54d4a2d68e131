"""Enclosed volume and surface area of a tumour's marching-cubes mesh.

A cell is the cube between eight voxel centres, and the surface inside it depends only on which of them are in
the region. The mesh is therefore never materialised: Spark counts the cells matching each of the 255 patterns,
and a lookup table provides each pattern's volume and triangles.
"""

from functools import cache
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cohortfuse.functions.sql import aliased_columns
from cohortfuse.operators.basics import create_local_dataframe
from cohortfuse.operators.radiomics.region import (
    get_region_task_count,
    select_valid_spacings,
)

# Corner (x, y, z) is bit 4x + 2y + z of a pattern.
_CORNERS = list(product((0, 1), repeat=3))

# Number of consecutive voxels along z packed into one bitmask (a strip).
_STRIP_LENGTH = 32

# Cell columns are partitioned into patches of 2 ** _PATCH_BITS cells per side and one strip high.
_PATCH_BITS = 7
_PATCH_KEYS = ["subject", "patch_x", "patch_y", "start"]

_FEATURES = {
    "meshvolume": "volume",
    "surfacearea": "area",
    "surfacevolumeratio": "area / volume",
    "sphericity": "cbrt(36 * pi() * volume * volume) / area",
}

Point = tuple[float, ...]


def _face_corners(axis: int, side: int) -> list[Point]:
    """Return the corners of a cell face in anticlockwise order, as seen from outside."""
    square = [(0, 0), (1, 0), (1, 1), (0, 1)]
    return [
        tuple(np.roll((side, *corner), axis))
        for corner in (square if side else square[::-1])
    ]


def _trace_polygons(inside: set[Point]) -> list[np.ndarray]:
    """Trace closed polygons of edge midpoints around the inside corners, with outward-facing normals.

    On each face, every run of adjacent inside corners is enclosed separately, so diagonal voxels stay disconnected.
    """
    successor = {}
    for axis, side in product(range(3), (0, 1)):
        corners = _face_corners(axis, side)
        edges = zip(corners, corners[1:] + corners[:1])
        crossings = [
            (b in inside, tuple(np.add(a, b) / 2))
            for a, b in edges
            if (a in inside) != (b in inside)
        ]
        for (enters_region, start), (_, end) in zip(
            crossings, crossings[1:] + crossings[:1]
        ):
            if enters_region:
                successor[start] = end
    polygons = []
    while successor:
        polygon = [next(iter(successor))]
        while (next_vertex := successor.pop(polygon[-1])) != polygon[0]:
            polygon.append(next_vertex)
        polygons.append(np.array(polygon))
    return polygons


@cache
def cell_shapes() -> list[tuple[int, float, list[list[float]]]]:
    """Build the lookup table of each pattern's enclosed volume and triangle area vectors in a unit cell.

    Polygons are fan-triangulated around their vertex mean. The volume is the flux of the field (x, 0, 0) out of
    the enclosed part (divergence theorem): through the triangles and the covered fraction of the face at x = 1.
    """
    shapes = []
    for pattern in range(1, 256):
        inside = {corner for bit, corner in enumerate(_CORNERS) if pattern >> bit & 1}
        face_mask = [corner in inside for corner in _face_corners(0, 1)]
        is_diagonal = sum(face_mask) == 2 and face_mask[0] == face_mask[2]
        volume = 1 / 4 if is_diagonal else (0, 1 / 8, 1 / 2, 7 / 8, 1)[sum(face_mask)]
        triangles = []
        for polygon in _trace_polygons(inside):
            centre = polygon.mean(axis=0)
            next_vertices = np.roll(polygon, -1, axis=0)
            areas = np.cross(polygon - centre, next_vertices - centre) / 2
            volume += areas[:, 0] @ (polygon + next_vertices + centre)[:, 0] / 3
            triangles += areas.tolist()
        shapes.append((pattern, float(volume), triangles))
    return shapes


def _patch_index(column: str) -> str:
    return f"shiftright({column}, {_PATCH_BITS})"


def count_patterns(region: DataFrame) -> DataFrame:
    """Count cells by subject and ``pattern``. Strips are replicated to their cell columns after the shuffle."""
    strips = region.groupBy(
        "subject", "x", "y", expr(f"z - pmod(z, {_STRIP_LENGTH}) AS start")
    ).agg(expr(f"bit_or(shiftleft(1L, int(pmod(z, {_STRIP_LENGTH})))) AS bits"))
    # Each strip borders four cell columns, and its first voxel is also a corner of the last cells of the strip below.
    replicated_strips = (
        strips.selectExpr(
            "* EXCEPT (start, bits)",
            f"stack(2, start, bits, start - {_STRIP_LENGTH}, shiftleft(bits & 1, {_STRIP_LENGTH})) AS (start, bits)",
        )
        .filter("bits != 0")
        .selectExpr(
            "*",
            f"explode(sequence({_patch_index('x - 1')}, {_patch_index('x')})) AS patch_x",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_patch_index('y - 1')}, {_patch_index('y')})) AS patch_y",
        )
        .repartition(get_region_task_count(region), *_PATCH_KEYS)
        .selectExpr("*", "explode(array(0, 1, 2, 3)) AS edge")
        .selectExpr("*", "x - edge DIV 2 AS column_x", "y - (edge & 1) AS column_y")
        .filter(
            f"{_patch_index('column_x')} = patch_x AND {_patch_index('column_y')} = patch_y"
        )
    )
    cell_columns = replicated_strips.groupBy(*_PATCH_KEYS, "column_x", "column_y").agg(
        *aliased_columns(
            {f"edge{edge}": f"bit_or(IF(edge = {edge}, bits, 0))" for edge in range(4)}
        )
    )
    pattern = " | ".join(
        f"shiftleft(shiftright(edge{edge}, cell) & 3, {2 * edge})" for edge in range(4)
    )
    return (
        cell_columns.selectExpr(
            "*", f"explode(sequence(0, {_STRIP_LENGTH - 1})) AS cell"
        )
        .selectExpr("subject", f"int({pattern}) AS pattern")
        .filter("pattern != 0")
        .groupBy("subject", "pattern")
        .count()
    )


def mesh_features(region: DataFrame, volumes: DataFrame) -> DataFrame:
    """Compute mesh volume, surface area, their ratio and sphericity. Spacing is applied after counting patterns."""
    schema = "pattern int, volume double, triangles array<array<double>>"
    shape_lookup = create_local_dataframe(region.sparkSession, cell_shapes(), schema)
    triangle_area = "hypot(hypot(t[0] * sy * sz, t[1] * sx * sz), t[2] * sx * sy)"
    agg_exprs = {
        "volume": "sum(count * volume * sx * sy * sz)",
        "area": f"sum(count * aggregate(triangles, 0D, (area, t) -> area + {triangle_area}))",
    }
    return (
        count_patterns(region)
        .join(select_valid_spacings(volumes), "subject")
        .join(broadcast(shape_lookup), "pattern")
        .groupBy("subject")
        .agg(*aliased_columns(agg_exprs))
        .select("subject", *aliased_columns(_FEATURES, prefix="original_shape_"))
    )
