"""Decode the DICOM files in per-subject folders into the ``scan_files`` and ``seg_frames`` tables.

Supports little-endian files with implicit or explicit value representations (VRs). The output includes every file and
every frame that a file declares. If the pixel data or the entire header is missing, ``reason`` records why.
"""

import struct
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from cohortfuse.functions.sql import literal
from cohortfuse.runtime import checkpoint, get_task_count
from cohortfuse.sources.files import as_uri, exists
from cohortfuse.sources.task_files import make_content_reader, list_directory, walk

_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "arrived_at": pa.timestamp("us", "UTC"),
    }
)

# Each row represents either a file or one frame of a segmentation file.
_DECODED_SCHEMA = pa.schema(
    {
        **dict(zip(_LISTING_SCHEMA.names, _LISTING_SCHEMA.types)),
        **dict.fromkeys(("study_uid", "modality", "sop_uid"), pa.string()),
        **dict.fromkeys(("pos_x", "pos_y", "pos_z", "px_row", "px_col"), pa.float64()),
        **dict.fromkeys(("n_rows", "n_cols"), pa.int32()),
        "pixels": pa.list_(pa.list_(pa.int32())),
        "ref_uids": pa.list_(pa.string()),
        "frame_no": pa.int64(),
        "ref_uid": pa.string(),
        "reason": pa.string(),
    }
)

# Keep output batches small: a 1-bit-per-pixel segmentation expands 32x when decoded.
_ROWS_PER_BATCH = 64
_NAMES_PER_BATCH = 4096

# Each file adds a fixed open cost in bytes, which limits the number of small files per task.
_BYTES_PER_TASK = 128 * 1024 * 1024
_OPEN_COST_BYTES = 4096

# Matches paths that Spark's file sources treat as hidden or still being written.
_HIDDEN_PATH_PATTERN = literal(r"(^|/)(\.|_[^/=]*(/|$))|\._COPYING_(/|$)")

# Standard DICOM tags.
_TRANSFER_SYNTAX = 0x00020010
_SOP_UID = 0x00080018
_MODALITY = 0x00080060
_STUDY_UID = 0x0020000D
_POSITION = 0x00200032
_SPACING = 0x00280030
_ROWS = 0x00280010
_COLUMNS = 0x00280011
_FRAME_COUNT = 0x00280008
_BITS = 0x00280100
_IS_SIGNED = 0x00280103
_PIXELS = 0x7FE00010
_SERIES = 0x00081115
_INSTANCES = 0x0008114A
_NAMED_UID = 0x00081155
_PER_FRAME = 0x52009230
_DERIVATION = 0x00089124
_SOURCE = 0x00082112
_PLANE = 0x00209113
_ITEM = 0xFFFEE000
_ITEM_END = 0xFFFEE00D
_SEQUENCE_END = 0xFFFEE0DD

_NESTED_TAGS = {_ITEM, _SERIES, _INSTANCES, _PER_FRAME, _DERIVATION, _SOURCE, _PLANE}
_LONG_FORM_VRS = set(b"OB OD OF OL OV OW SQ SV UC UN UR UT UV".split())
_UNDEFINED_LENGTH = 0xFFFFFFFF
_IMPLICIT_SYNTAX = "1.2.840.10008.1.2"
_EXPLICIT_SYNTAX = "1.2.840.10008.1.2.1"
_UNSUPPORTED_SYNTAXES = {
    "1.2.840.10008.1.2.2": "big_endian",
    "1.2.840.10008.1.2.1.99": "deflated",
}

Elements = dict[int, list]


def _read_elements(
    data: bytes, offset: int, end: int, explicit_vr: bool
) -> tuple[Elements, int]:
    """Parse up to ``end`` or a delimiter, recursing into sequences. Return the values by tag and the next offset."""
    elements: Elements = {}
    while offset < end:
        group, number, length = struct.unpack_from("<HHI", data, offset)
        tag = group << 16 | number
        vr = data[offset + 4 : offset + 6]
        offset = offset + 8
        if group != 0xFFFE and explicit_vr and vr in _LONG_FORM_VRS:
            length = struct.unpack_from("<I", data, offset)[0]
            offset = offset + 4
        elif group != 0xFFFE and explicit_vr:
            length >>= 16
        if tag in (_ITEM_END, _SEQUENCE_END) or (tag, length) == (
            _PIXELS,
            _UNDEFINED_LENGTH,
        ):
            break
        if length == _UNDEFINED_LENGTH or tag in _NESTED_TAGS:
            value, offset = _read_elements(
                data, offset, min(offset + length, end), explicit_vr and vr != b"UN"
            )
        else:
            value = data[offset : offset + length]
            offset = offset + length
        elements.setdefault(tag, []).append(value)
    return elements, offset


def _get_sequence_items(elements: Elements, *sequence_tags: int) -> list[Elements]:
    """Return the items of a nested sequence, following the first item of each parent sequence."""
    items = [elements]
    for tag in sequence_tags:
        items = items[0][tag][0].get(_ITEM, []) if items and tag in items[0] else []
    return items


def _text(elements: Elements, *tag_path: int) -> str | None:
    parent = next(iter(_get_sequence_items(elements, *tag_path[:-1])), {})
    return parent.get(tag_path[-1], [b""])[0].decode("latin-1").strip("\0 ") or None


def _read_decimals(
    names: tuple[str, ...], elements: Elements, *tag_path: int
) -> dict[str, float]:
    text = _text(elements, *tag_path)
    return dict(zip(names, map(float, text.split("\\")))) if text else {}


def _read_uint16(elements: Elements, tag: int) -> int | None:
    return struct.unpack("<H", elements[tag][0])[0] if tag in elements else None


def _pictures(elements: Elements, n_rows: int, n_cols: int) -> list[list[np.ndarray]]:
    """Return each frame as rows of raw pixel values, or [] if the data is missing, compressed or truncated."""
    n_pixels = int(_text(elements, _FRAME_COUNT) or 1) * n_rows * n_cols
    bits = _read_uint16(elements, _BITS)
    data = elements.get(_PIXELS, [b""])[0]
    if bits not in (1, 8, 16, 32) or not 0 < n_pixels * bits <= 8 * len(data):
        return []
    if bits == 1:
        values = np.unpackbits(
            np.frombuffer(data, np.uint8), count=n_pixels, bitorder="little"
        )
    else:
        values = np.frombuffer(
            data,
            f"<{'i' if _read_uint16(elements, _IS_SIGNED) else 'u'}{bits // 8}",
            n_pixels,
        )
    return [
        list(frame) for frame in values.astype(np.int32).reshape(-1, n_rows, n_cols)
    ]


def _decode_dicom(data: bytes) -> list[dict]:
    """Decode a DICOM file into one file-level row, followed by one row per frame if it is a segmentation."""
    if data[128:132] != b"DICM":
        return [{"reason": "not_dicom"}]
    file_meta, dataset_offset = _read_elements(
        data, 132, 144 + struct.unpack_from("<I", data, 140)[0], True
    )
    syntax = _text(file_meta, _TRANSFER_SYNTAX)
    if syntax in _UNSUPPORTED_SYNTAXES:
        return [{"reason": _UNSUPPORTED_SYNTAXES[syntax]}]
    elements, _ = _read_elements(
        data, dataset_offset, len(data), syntax != _IMPLICIT_SYNTAX
    )
    position_columns = ("pos_x", "pos_y", "pos_z")
    shape = {
        "n_rows": _read_uint16(elements, _ROWS),
        "n_cols": _read_uint16(elements, _COLUMNS),
    }
    is_uncompressed = syntax in (_IMPLICIT_SYNTAX, _EXPLICIT_SYNTAX, None)
    images = (
        _pictures(elements, shape["n_rows"] or 0, shape["n_cols"] or 0)
        if is_uncompressed
        else []
    )
    error = (
        "compressed_pixels"
        if not is_uncompressed
        else "malformed_pixels" if _PIXELS in elements else "no_pixels"
    )
    reason = {"reason": None if images else error}
    header = {
        "study_uid": _text(elements, _STUDY_UID),
        "modality": _text(elements, _MODALITY),
        "sop_uid": _text(elements, _SOP_UID),
        **_read_decimals(position_columns, elements, _POSITION),
        **_read_decimals(("px_row", "px_col"), elements, _SPACING),
        **shape,
        **reason,
    }
    if header["modality"] != "SEG":
        return [
            header
            | (
                {"reason": "multi_frame"}
                if len(images) > 1
                else {"pixels": next(iter(images), None)}
            )
        ]
    frame_pairs = (
        (frame_meta or {}, image)
        for frame_meta, image in zip_longest(
            _get_sequence_items(elements, _PER_FRAME), images
        )
    )
    frame_rows = [
        {
            "frame_no": frame_no,
            "ref_uid": _text(frame_meta, _DERIVATION, _SOURCE, _NAMED_UID),
            "pixels": image,
            **shape,
        }
        | _read_decimals(position_columns, frame_meta, _PLANE, _POSITION)
        | reason
        for frame_no, (frame_meta, image) in enumerate(frame_pairs)
    ]
    ref_uids = [
        _text(instance, _NAMED_UID)
        for instance in _get_sequence_items(elements, _SERIES, _INSTANCES)
    ]
    return [header | {"ref_uids": ref_uids or None}, *frame_rows]


def _read_file_rows(
    file_info: dict, read_content: Callable[[str], bytes]
) -> list[dict]:
    if not file_info["size_bytes"]:
        return [file_info | {"reason": "empty"}]
    if not file_info["file_path"].endswith(".dcm"):
        return [file_info]
    content = read_content(file_info["file_path"])
    try:
        return [file_info | row for row in _decode_dicom(content)]
    except (ValueError, TypeError, AttributeError, RecursionError, struct.error):
        return [file_info | {"reason": "malformed_header"}]


def _decode_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    read_content = make_content_reader(folder_uri)
    rows = (
        row
        for batch in batches
        for file in batch.to_pylist()
        for row in _read_file_rows(file, read_content)
    )
    for batch_rows in batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(batch_rows, _DECODED_SCHEMA)


def _list_subjects(
    folder_uri: str, _: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for names in batched(list_directory(folder_uri), _NAMES_PER_BATCH):
        yield pa.record_batch({"name": names})


def _list_subject_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for batch in batches
        for name in batch["name"].to_pylist()
        for entry in walk(folder_uri, name)
    )
    rows = (
        {"file_path": path, "size_bytes": info.size, "arrived_at": info.mtime}
        for path, info in entries
    )
    for batch_rows in batched(rows, _NAMES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(batch_rows, _LISTING_SCHEMA)


def _list_files(spark: SparkSession, folder_uri: str) -> DataFrame:
    """List files that are empty or not hidden. One task finds the subject folders, then parallel tasks walk them."""
    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(partial(_list_subjects, folder_uri), "name string")
        .where(f"name NOT RLIKE {_HIDDEN_PATH_PATTERN}")
        .repartition(4 * spark.sparkContext.defaultParallelism, "name")
        .mapInArrow(
            partial(_list_subject_files, folder_uri), from_arrow_schema(_LISTING_SCHEMA)
        )
        .where(f"size_bytes = 0 OR file_path NOT RLIKE {_HIDDEN_PATH_PATTERN}")
    )


def read_dicom(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under ``folder/<subject>/`` as file rows and frame rows, distinguished by ``is_frame``.

    Spark's file sources hold every file's status in driver memory, which does not scale to millions of slices.
    Instead, the listing is a DataFrame and each task opens the files in its own partition.

    Only files ending in ".dcm" are opened. Persist the result before ``split_decoded`` to avoid reading them twice.
    """
    if not exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    folder_uri = as_uri(spark, folder)
    listing = checkpoint(_list_files(spark, folder_uri))
    total_cost_bytes = listing.selectExpr(
        f"coalesce(sum(size_bytes + {_OPEN_COST_BYTES}), 0)"
    ).first()[0]
    return (
        listing.repartitionByRange(
            get_task_count(spark, total_cost_bytes, _BYTES_PER_TASK), "file_path"
        )
        .mapInArrow(
            partial(_decode_files, folder_uri), from_arrow_schema(_DECODED_SCHEMA)
        )
        .selectExpr("*", "frame_no IS NOT NULL AS is_frame")
    )


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded rows into the ``scan_files`` and ``seg_frames`` tables."""
    files = decoded.where("NOT boolean(is_frame)").selectExpr(
        "file_path",
        "substring_index(file_path, '/', 1) AS subject",
        "* EXCEPT (file_path, frame_no, ref_uid, reason, is_frame)",
    )
    frames = decoded.where("boolean(is_frame)")
    return files, frames.select(
        "file_path", "frame_no", "ref_uid", "pos_z", "n_rows", "n_cols", "pixels"
    )


def get_file_statuses(decoded: DataFrame) -> DataFrame:
    """Return each file's ``status``: 'decoded', 'ignored' (not ".dcm"), 'header_only' or 'rejected'.

    For the last two, ``reason`` gives the cause.
    """
    status_sql = """CASE WHEN NOT endswith(file_path, '.dcm') THEN 'ignored' WHEN reason IS NULL THEN 'decoded'
        WHEN coalesce(study_uid, modality, sop_uid) IS NULL THEN 'rejected' ELSE 'header_only' END"""
    return decoded.where("NOT boolean(is_frame)").selectExpr(
        "file_path", f"{status_sql} AS status", "reason"
    )
