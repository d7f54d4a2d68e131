"""Builders for small synthetic DICOM test files."""

import struct

import numpy as np

EXPLICIT = "1.2.840.10008.1.2.1"
IMPLICIT = "1.2.840.10008.1.2"
COMPRESSED = "1.2.840.10008.1.2.4.70"
UNDEFINED_LENGTH = 0xFFFFFFFF


def _encode_item_tag(element_number: int, length: int) -> bytes:
    return struct.pack("<HHI", 0xFFFE, element_number, length)


def _encode(elements: dict, explicit: bool) -> bytes:
    """Encode string, uint16, bytes and sequence elements. Sequence length is defined for odd tags, undefined for even."""
    encoded = b""
    for tag, value in sorted(elements.items()):
        length = None
        if isinstance(value, str):
            vr = b"LO"
            data = value.encode() + b" " * (len(value) % 2)
        elif isinstance(value, int):
            vr, data = b"US", struct.pack("<H", value)
        elif isinstance(value, bytes):
            vr, data = b"OW", value
        elif tag % 2:
            items = [_encode(item, explicit) for item in value]
            vr = b"SQ"
            data = b"".join(
                _encode_item_tag(0xE000, len(item)) + item for item in items
            )
        else:
            items = [
                _encode_item_tag(0xE000, UNDEFINED_LENGTH)
                + _encode(item, explicit)
                + _encode_item_tag(0xE00D, 0)
                for item in value
            ]
            vr = b"SQ"
            data = b"".join(items) + _encode_item_tag(0xE0DD, 0)
            length = UNDEFINED_LENGTH
        length_format = (
            "<I" if not explicit else "<2xI" if vr in (b"OW", b"SQ") else "<H"
        )
        encoded += struct.pack("<HH", *divmod(tag, 0x10000)) + vr * explicit
        encoded += struct.pack(length_format, length or len(data)) + data
    return encoded


def encode_dicom_file(elements: dict, transfer_syntax: str = EXPLICIT) -> bytes:
    file_meta = _encode({0x00020010: transfer_syntax}, explicit=True)
    preamble = (
        bytes(128) + b"DICM" + struct.pack("<HH2sHI", 2, 0, b"UL", 4, len(file_meta))
    )
    return (
        preamble + file_meta + _encode(elements, explicit=transfer_syntax != IMPLICIT)
    )


def make_ct_slice(slice_index: int, pixels: np.ndarray) -> dict:
    return {
        **{
            0x00080018: f"2.999.{slice_index}",
            0x00080060: "CT",
            0x0020000D: "2.999",
            0x00091000: [{0x00080060: "nested"}],
        },
        **{0x00200032: f"-1.5\\2\\{2.5 * slice_index}", 0x00280030: "0.5\\0.75"},
        **{
            0x00280010: len(pixels),
            0x00280011: len(pixels.T),
            0x00280100: 16,
            0x00280103: 1,
        },
        0x7FE00010: pixels.astype("<i2").tobytes(),
    }


def make_segmentation(frames: np.ndarray) -> dict:
    """Build the elements of a 1-bit-per-pixel segmentation in which frame n references slice n."""
    slice_refs = [
        {0x00081155: f"2.999.{slice_index}"} for slice_index in range(len(frames))
    ]
    return {
        **{
            0x00080060: "SEG",
            0x0020000D: "2.999",
            0x00081115: [{0x0008114A: slice_refs}],
        },
        **{
            0x00280008: str(len(frames)),
            0x00280010: frames.shape[1],
            0x00280011: frames.shape[2],
            0x00280100: 1,
        },
        0x52009230: [
            {
                0x00089124: [{0x00082112: [slice_ref]}],
                0x00209113: [{0x00200032: f"0\\0\\{2.5 * slice_index}"}],
            }
            for slice_index, slice_ref in enumerate(slice_refs)
        ],
        0x7FE00010: np.packbits(frames, bitorder="little").tobytes(),
    }
