"""Render PNG images that overlay a mask on three orthogonal views of its CT scan, for visual inspection.

Every voxel in the three planes maps to at least one pixel. Each image is split into horizontal bands that are rendered
and compressed in parallel. The task that writes the file only has to concatenate the compressed bands.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortfuse.functions.sql import array_of, aliased_columns
from cohortfuse.functions.values import finite_or_null
from cohortfuse.operators.imaging.inspection import BY_NEIGHBOURHOOD, centre_planes
from cohortfuse.operators.skew import broadcast_or_salted_join
from cohortfuse.runtime import checkpoint, get_task_count
from cohortfuse.schemas import AXES, SPACING
from cohortfuse.sources.files import as_uri
from cohortfuse.sources.task_files import file_stem, replacing

# Small volumes are upscaled until their longest side has this many pixels.
LEAST_VIEW_PIXELS = 256
BAND_PIXELS = 1 << 20
MASK_COLOUR = (255, 255, 0)
MASK_OPACITY = 0.4

# Approximate number of voxels rendered per task. They are all sent to Python in one batch, at 32 bytes each.
CELLS_PER_TASK = 250_000
_LISTED_PER_BATCH = 1024

# Number of grey levels in the palette. They are followed by the same levels blended with the mask colour.
_GREYS = 128
_ADLER_MODULUS = 65_521

_PICTURE = ("subject", "width", "height", "band_rows")
_BAND = "subject string, width long, height long, band_rows long, band long, data binary, length long, adler long"


def _build_view_sql(row_axis: str, col_axis: str, left: str) -> str:
    """Build a SQL struct with a view's position in the image and its dimensions in voxels and pixels."""
    return f"""struct('{row_axis}' AS down, '{col_axis}' AS across, n{row_axis} AS n_down, n{col_axis} AS n_across,
        p{row_axis} AS height, p{col_axis} AS width, (height - p{row_axis}) DIV 2 AS top, {left} AS `left`)"""


def _compute_layouts(
    planes: DataFrame, volumes: DataFrame, band_pixels: int
) -> DataFrame:
    """Compute each subject's image size, intensity range and ``views`` of the x, y and z planes.

    The physical aspect ratio is preserved unless a voxel would get less than one pixel. The last view is in landscape
    orientation so that the image is never much larger than its largest plane.
    """
    agg_exprs = {f"{axis}0": f"bigint(min({axis}))" for axis in AXES}
    agg_exprs |= {f"n{axis}": f"bigint(max({axis})) - min({axis}) + 1" for axis in AXES}
    agg_exprs |= {
        "darkest": "min(intensity)",
        "contrast": "greatest(double(max(intensity)) - min(intensity), 1)",
    }
    lengths_mm = {
        axis: f"n{axis} * IF({finite_or_null(f's{axis}')} > 0, s{axis}, 1)"
        for axis in AXES
    }
    scale = f"greatest({LEAST_VIEW_PIXELS}, nx, ny, nz) / greatest({', '.join(lengths_mm.values())})"
    last_view = f"IF(px <= py, {_build_view_sql('x', 'y', 'px + py')}, {_build_view_sql('y', 'x', 'px + py')})"
    return (
        planes.groupBy("subject")
        .agg(*aliased_columns(agg_exprs))
        .join(volumes.select("subject", *SPACING), "subject", "left")
        .selectExpr(
            "*",
            *(
                f"greatest(n{axis}, bigint(round({scale} * {lengths_mm[axis]}))) AS p{axis}"
                for axis in AXES
            ),
        )
        .selectExpr(
            "*",
            "greatest(pz, least(px, py)) AS height",
            "px + py + greatest(px, py) AS width",
        )
        .selectExpr(
            *("subject", "x0", "y0", "z0", "darkest", "contrast", "width", "height"),
            f"greatest({band_pixels} DIV width, 1) AS band_rows",
            f"{array_of([_build_view_sql('z', 'y', '0L'), _build_view_sql('z', 'x', 'py'), last_view])} AS views",
        )
    )


def _group_cells_by_band(planes: DataFrame, layouts: DataFrame) -> DataFrame:
    """Collect the visible ``cells`` (view, voxel row, voxel column, palette index) for each subject and band."""
    n_partitions = get_task_count(planes.sparkSession, planes.count(), CELLS_PER_TASK)
    offset_cases = " ".join(f"WHEN '{axis}' THEN {axis} - {axis}0" for axis in AXES)
    start_row, end_row = (
        f"(({row}) * v.height + v.n_down - 1) DIV v.n_down + v.top"
        for row in ("i", "i + 1")
    )
    palette_index = f"bigint(round((double(intensity) - darkest) / contrast * {_GREYS - 1})) + IF(marked, {_GREYS}, 0)"
    band_sql = f"explode(sequence(({start_row}) DIV band_rows, ({end_row} - 1) DIV band_rows)) AS band"
    cells = (
        broadcast_or_salted_join(planes, layouts, "subject", spread_by=BY_NEIGHBOURHOOD)
        .selectExpr("*", "instr('xyz', axis) - 1 AS view", "views[view] AS v")
        .selectExpr(
            "*",
            f"CASE v.down {offset_cases} END AS i",
            f"CASE v.across {offset_cases} END AS j",
        )
        .selectExpr("subject", f"array(view, i, j, {palette_index}) AS cell", band_sql)
        .repartition(n_partitions, "subject", "band")
        .groupBy("subject", "band")
        .agg(expr("flatten(collect_list(cell)) AS cells"))
    )
    band_layouts = layouts.selectExpr(
        *_PICTURE, "views", "explode(sequence(0L, (height - 1) DIV band_rows)) AS band"
    )
    return cells.join(band_layouts.hint("merge"), ["subject", "band"]).select(
        *_PICTURE, "band", "views", "cells"
    )


def _render_band(band: dict, views: list[dict], cells: np.ndarray) -> np.ndarray:
    """Render a band as a 2D array of palette indices."""
    first_row = band["band"] * band["band_rows"]
    pixels = np.zeros(
        (min(band["band_rows"], band["height"] - first_row), band["width"]), np.uint8
    )
    for view_index, view in enumerate(views):
        _, cell_rows, cell_columns, palette_indices = cells[cells[:, 0] == view_index].T
        if len(palette_indices):
            rows = np.arange(
                max(first_row, view["top"]),
                min(first_row + len(pixels), view["top"] + view["height"]),
            )
            voxel_rows = (rows - view["top"]) * view["n_down"] // view["height"]
            voxel_columns = np.arange(view["width"]) * view["n_across"] // view["width"]
            plane = np.zeros(
                (voxel_rows[-1] - voxel_rows[0] + 1, view["n_across"]), np.uint8
            )
            plane[cell_rows - voxel_rows[0], cell_columns] = palette_indices
            upscaled = plane[:, voxel_columns][voxel_rows - voxel_rows[0]]
            pixels[rows - first_row, view["left"] : view["left"] + view["width"]] = (
                upscaled
            )
    return pixels


def _deflate_rows(pixels: np.ndarray) -> dict:
    """Compress pixel rows into a byte-aligned deflate segment, so that segments can be concatenated."""
    scanlines = np.pad(pixels, ((0, 0), (1, 0))).tobytes()
    compressor = zlib.compressobj(3, wbits=-15)
    data = compressor.compress(scanlines) + compressor.flush(zlib.Z_SYNC_FLUSH)
    return {"data": data, "length": len(scanlines), "adler": zlib.adler32(scanlines)}


def _render_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bands = zip(
            batch.select([*_PICTURE, "band"]).to_pylist(),
            batch["views"].to_pylist(),
            batch["cells"],
        )
        rendered = (
            (band, _render_band(band, views, cells.values.to_numpy().reshape(-1, 4)))
            for band, views, cells in bands
        )
        yield pa.RecordBatch.from_pylist(
            [band | _deflate_rows(pixels) for band, pixels in rendered]
        )


def _fill_missing_bands(
    bands: Iterable[dict], width: int, height: int, band_rows: int
) -> Iterator[dict]:
    blank_band, next_row = (
        cache(lambda n_rows: _deflate_rows(np.zeros((n_rows, width), np.uint8))),
        0,
    )
    for band in chain(bands, [None]):
        gap_end = band["band"] * band_rows if band else height
        yield from (
            blank_band(min(band_rows, gap_end - row))
            for row in range(next_row, gap_end, band_rows)
        )
        if band:
            yield band
            next_row = gap_end + band_rows


def _iter_png_chunks(
    bands: Iterable[dict], width: int, height: int
) -> Iterator[tuple[bytes, bytes]]:
    greys = np.linspace(0, 255, _GREYS)[:, None].repeat(3, axis=1)
    palette = np.vstack(
        [greys, (1 - MASK_OPACITY) * greys + MASK_OPACITY * np.array(MASK_COLOUR)]
    )
    yield b"IHDR", struct.pack(">2I5B", width, height, 8, 3, 0, 0, 0)
    yield b"PLTE", palette.round().astype(np.uint8).tobytes()
    # zlib stream layout: header, bands, an empty final block, and an Adler-32 combined from the per-band checksums.
    yield b"IDAT", b"\x78\x5e"
    adler_low, adler_high = 1, 0
    for band in bands:
        yield b"IDAT", band["data"]
        adler_high = (
            adler_high + (band["adler"] >> 16) + band["length"] * (adler_low - 1)
        ) % _ADLER_MODULUS
        adler_low = (adler_low + (band["adler"] & 0xFFFF) - 1) % _ADLER_MODULUS
    yield b"IDAT", b"\x03\x00" + struct.pack(">2H", adler_high, adler_low)
    yield b"IEND", b""


def _written(
    folder: str, folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for (subject, width, height, band_rows), bands in groupby(
        rows, itemgetter(*_PICTURE)
    ):
        file_name = f"{file_stem(subject)}.png"
        with replacing(folder_uri, file_name) as stream:
            stream.write(b"\x89PNG\r\n\x1a\n")
            for chunk_type, data in _iter_png_chunks(
                _fill_missing_bands(bands, width, height, band_rows), width, height
            ):
                stream.write(
                    struct.pack(">I", len(data))
                    + chunk_type
                    + data
                    + struct.pack(">I", zlib.crc32(chunk_type + data))
                )
            file_size = stream.tell()
        yield {
            "subject": subject,
            "file_bytes": file_size,
            "file_path": f"{folder}/{file_name}",
        }


def _write_png_files(
    folder: str, folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return map(
        pa.RecordBatch.from_pylist,
        batched(_written(folder, folder_uri, batches), _LISTED_PER_BATCH),
    )


def write_planes(
    planes: DataFrame, volumes: DataFrame, folder: str, band_pixels: int = BAND_PIXELS
) -> DataFrame:
    """Write ``<subject>.png`` for each subject in the output of ``centre_planes``, and return a file manifest.

    Missing or invalid voxel spacing defaults to 1 mm.
    """
    planes = checkpoint(planes)
    bands = _group_cells_by_band(
        planes, checkpoint(_compute_layouts(planes, volumes, band_pixels))
    ).mapInArrow(_render_bands, _BAND)
    write_partition = partial(
        _write_png_files, folder, as_uri(planes.sparkSession, folder)
    )
    sorted_bands = bands.repartition("subject").sortWithinPartitions("subject", "band")
    return checkpoint(
        sorted_bands.mapInArrow(
            write_partition, "subject string, file_bytes long, file_path string"
        )
    )


def write_overlays(
    voxels: DataFrame, volumes: DataFrame, folder: str, band_pixels: int = BAND_PIXELS
) -> DataFrame:
    """Write ``<subject>.png`` for each volume with a non-empty mask, and return a file manifest."""
    return write_planes(centre_planes(voxels), volumes, folder, band_pixels)
