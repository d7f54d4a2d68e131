"""Export volumes and masks as compressed NIfTI-1 files for imaging viewers.

A gzip file can contain multiple members, so each volume is split into chunks that are populated and compressed in
parallel. The task that writes the file only has to concatenate the compressed chunks.
"""

import gzip
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cohortfuse.operators.imaging.inspection import BY_NEIGHBOURHOOD, bounding_boxes
from cohortfuse.operators.skew import broadcast_or_salted_join
from cohortfuse.runtime import checkpoint
from cohortfuse.schemas import SPACING
from cohortfuse.sources.files import as_uri
from cohortfuse.sources.tables import LoadTable
from cohortfuse.sources.task_files import file_stem, replacing

# NIfTI-1 stores each dimension as a signed 16-bit integer.
MAX_SIDE = 32_767
CHUNK_VOXELS = 1 << 18

# Rows use far more memory as Python objects, so limit how many are converted or buffered at a time.
_ROWS_PER_BATCH = 256

# Voxel dtype and NIfTI datatype code for each kind of file.
_STORAGE_TYPES = {"image": (np.dtype("<i4"), 8), "mask": (np.dtype("u1"), 2)}

FOLDERS = {"image": "CT-Nifti", "mask": "CT-SEG"}

_CHUNK_SCHEMA = "subject string, start long, length long, kind string, value_sum long, member binary, crc long, crc_shift long"

_CRC_POLYNOMIAL = 0xEDB88320

_FILE_COLUMNS = ("subject", "kind", "nx", "ny", "nz", *SPACING)


def _build_header(
    kind: str, shape: tuple[int, ...], spacing: tuple[float, ...]
) -> bytes:
    """Build a 348-byte single-file header with a diagonal affine, followed by the 4-byte "no extensions" flag."""
    dtype, datatype_code = _STORAGE_TYPES[kind]
    sx, sy, sz = spacing
    header = bytearray(352)
    struct.pack_into("<i", header, 0, 348)
    struct.pack_into("<8h", header, 40, 3, *shape, 1, 1, 1, 1)
    struct.pack_into("<2h", header, 70, datatype_code, 8 * dtype.itemsize)
    struct.pack_into("<8f", header, 76, 1, abs(sx), abs(sy), abs(sz), 1, 1, 1, 1)
    struct.pack_into(
        "<2f", header, 108, len(header), 1
    )  # vox_offset and scl_slope: data offset and scale
    struct.pack_into("<b", header, 123, 2)  # xyzt_units: millimetres
    struct.pack_into("<h", header, 254, 2)  # sform_code: use the affine below
    struct.pack_into("<12f", header, 280, sx, 0, 0, 0, 0, sy, 0, 0, 0, 0, sz, 0)
    struct.pack_into("4s", header, 344, b"n+1")
    return bytes(header)


def _compress_gzip_member(data: bytes, effort: int = 3) -> dict:
    """Compress data into a gzip ``member``, with its ``crc`` and the ``crc_shift`` used to combine CRCs."""
    zeros = bytes(len(data))
    return {
        "member": gzip.compress(data, effort, mtime=0),
        "crc": zlib.crc32(data),
        "crc_shift": zlib.crc32(zeros, 1 << 31) ^ zlib.crc32(zeros),
    }


def _combine_crc(crc: int, chunk: dict) -> int:
    """Extend a running CRC-32 by one chunk without reading its data, by multiplying modulo the CRC polynomial."""
    combined_crc = chunk["crc"]
    for power in range(32):
        if chunk["crc_shift"] >> (31 - power) & 1:
            combined_crc ^= crc
        crc = crc >> 1 ^ _CRC_POLYNOMIAL * (crc & 1)
    return combined_crc


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )


def _compress_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack each chunk's voxels and compress them into image and mask gzip members.

    From high to low bits, a packed voxel holds its intensity, an 8-bit label and a 24-bit offset within the chunk.
    """
    for batch in _split_batches(batches):
        rows = []
        for chunk, voxels in zip(
            batch.drop_columns("voxels").to_pylist(), batch["voxels"]
        ):
            packed = voxels.values.to_numpy()
            for kind, values in (
                ("image", packed >> 32),
                ("mask", packed >> 24 & 0xFF),
            ):
                data = np.zeros(chunk["length"], _STORAGE_TYPES[kind][0])
                data[packed & 0xFFFFFF] = values
                rows.append(
                    chunk
                    | {"kind": kind, "value_sum": int(values.sum())}
                    | _compress_gzip_member(data.tobytes())
                )
        yield pa.RecordBatch.from_pylist(rows)


def _compress_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each slice as one chunk, writing an empty mask as all zeros.

    Slice rows map to x, the fastest-varying axis in the file.
    """
    for batch in _split_batches(batches):
        rows = []
        for slice_key, pixels, mask in zip(
            batch.select(["subject", "slice_no"]).to_pylist(), *batch.columns[2:]
        ):
            intensities, labels = (
                image.values.flatten().to_numpy() for image in (pixels, mask)
            )
            length = len(intensities)
            chunk = {
                "subject": slice_key["subject"],
                "start": slice_key["slice_no"] * length,
                "length": length,
            }
            for kind, values in (
                ("image", intensities),
                ("mask", labels if len(labels) else np.zeros(length, "u1")),
            ):
                data = values.astype(_STORAGE_TYPES[kind][0]).reshape(len(pixels), -1)
                rows.append(
                    chunk
                    | {"kind": kind, "value_sum": int(data.sum())}
                    | _compress_gzip_member(data.tobytes(order="F"))
                )
        yield pa.RecordBatch.from_pylist(rows)


def _zero_fill_gaps(
    chunks: Iterable[dict], n_voxels: int, bytes_per_voxel: int
) -> Iterator[dict]:
    """Yield a file's chunks in order, inserting zero-filled chunks wherever the volume has no voxels."""
    zero_chunk = cache(
        lambda length: {"value_sum": 0}
        | _compress_gzip_member(bytes(length * bytes_per_voxel), effort=6)
    )
    offset = 0
    for chunk in chain(chunks, [None]):
        gap_end = chunk["start"] if chunk else n_voxels
        yield from (
            zero_chunk(min(CHUNK_VOXELS, gap_end - start))
            for start in range(offset, gap_end, CHUNK_VOXELS)
        )
        if chunk:
            yield chunk
            offset = chunk["start"] + chunk["length"]


def _write_data(
    stream: pa.NativeFile, chunks: Iterable[dict], n_voxels: int, bytes_per_voxel: int
) -> dict:
    value_sum = crc = 0
    for chunk in _zero_fill_gaps(chunks, n_voxels, bytes_per_voxel):
        stream.write(chunk["member"])
        value_sum += chunk["value_sum"]
        crc = _combine_crc(crc, chunk)
    return {
        "data_bytes": n_voxels * bytes_per_voxel,
        "value_sum": value_sum,
        "data_crc32": crc,
    }


def _written(
    folder: str, folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    rows = (row for batch in _split_batches(batches) for row in batch.to_pylist())
    for (subject, kind, nx, ny, nz, *spacing), chunks in groupby(
        rows, itemgetter(*_FILE_COLUMNS)
    ):
        file_name = f"{file_stem(subject)}.nii.gz"
        with replacing(f"{folder_uri}/{FOLDERS[kind]}", file_name) as stream:
            stream.write(
                _compress_gzip_member(_build_header(kind, (nx, ny, nz), spacing))[
                    "member"
                ]
            )
            stats = _write_data(
                stream, chunks, nx * ny * nz, _STORAGE_TYPES[kind][0].itemsize
            )
        path = f"{folder}/{FOLDERS[kind]}/{file_name}"
        yield {
            "subject": subject,
            "kind": kind,
            "sides": [nx, ny, nz],
            **stats,
            "file_path": path,
        }


def _write_files(
    folder: str, folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return map(
        pa.RecordBatch.from_pylist,
        batched(_written(folder, folder_uri, batches), _ROWS_PER_BATCH),
    )


def _filter_oversized_boxes(boxes: DataFrame, folder: str) -> DataFrame:
    """Drop bounding boxes that exceed the NIfTI-1 dimension limit and record them in the ``too_wide`` report."""
    boxes = checkpoint(boxes)
    is_oversized = expr(f"greatest(nx, ny, nz) > {MAX_SIDE}")
    report = LoadTable(boxes.sparkSession, f"{folder}/too_wide")
    report.append(
        boxes.filter(is_oversized).selectExpr(
            "subject", *(f"bigint(n{axis}) AS n{axis}" for axis in "xyz")
        )
    )
    return boxes.filter(~is_oversized)


def read_oversized_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the oversized subjects skipped by the latest export to a folder, with their dimensions."""
    report = LoadTable(spark, f"{folder}/too_wide")
    return report.read(report.loads()[-1:])


def _write_chunks(chunks: DataFrame, boxes: DataFrame, folder: str) -> DataFrame:
    manifest = (
        chunks.repartition("subject")
        .join(
            boxes.select("subject", "nx", "ny", "nz", *SPACING).hint("merge"), "subject"
        )
        .sortWithinPartitions("subject", "kind", "start")
        .mapInArrow(
            partial(_write_files, folder, as_uri(chunks.sparkSession, folder)),
            "subject string, kind string, sides array<long>, data_bytes long, value_sum long, data_crc32 long, "
            "file_path string",
        )
    )
    shape_exprs = (
        f"int(sides[{index}]) AS n{axis}" for index, axis in enumerate("xyz")
    )
    return checkpoint(
        manifest.selectExpr(
            "subject", "kind", *shape_exprs, "* EXCEPT (subject, kind, sides)"
        )
    )


def write_nifti(
    voxels: DataFrame, volumes: DataFrame, folder: str, chunk_voxels: int = CHUNK_VOXELS
) -> DataFrame:
    """Write ``CT-Nifti/<subject>.nii.gz`` and ``CT-SEG/<subject>.nii.gz``, and return a manifest with checksums.

    The grid is the bounding box of a subject's voxels, with missing voxels set to 0. Existing files are overwritten.
    Subjects that exceed the NIfTI-1 dimension limit are skipped; use ``read_oversized_subjects`` to list them.
    """
    boxes = _filter_oversized_boxes(
        bounding_boxes(voxels).join(volumes.select("subject", *SPACING), "subject"),
        folder,
    )
    packed_voxel_sql = "shiftleft(bigint(intensity), 32) | shiftleft(bigint(mask_label & 255), 24) | (place - start)"
    chunks = (
        broadcast_or_salted_join(voxels, boxes, "subject", spread_by=BY_NEIGHBOURHOOD)
        .selectExpr("*", "((z - z0) * ny + y - y0) * nx + x - x0 AS place")
        .selectExpr("*", f"place - place % {chunk_voxels} AS start")
        .groupBy(
            "subject",
            "start",
            expr(f"least({chunk_voxels}, nx * ny * nz - start) AS length"),
        )
        .agg(expr(f"collect_list({packed_voxel_sql}) AS voxels"))
    )
    return _write_chunks(
        chunks.mapInArrow(_compress_chunks, _CHUNK_SCHEMA), boxes, folder
    )


def write_nifti_from_slices(
    slices: DataFrame, volumes: DataFrame, folder: str
) -> DataFrame:
    """Like ``write_nifti``, but for stacked slices whose dimensions are given in ``volumes``.

    Slices are compressed map-side, before the shuffle.
    """
    chunks = slices.select("subject", "slice_no", "pixels", "mask").mapInArrow(
        _compress_slices, _CHUNK_SCHEMA
    )
    return _write_chunks(chunks, _filter_oversized_boxes(volumes, folder), folder)
