"""The Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read the file sequentially. The seek table lists frame sizes to allow random access.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from cohortfuse.llm.arrays import lengths_to_offsets

# Magic numbers and checksum flag defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_WITH_CHECKSUMS = 0x80
# Entry layout: compressed size, decompressed size, checksum. Footer layout: frame count, flags, magic number.
_ENTRY, _ENTRY_SIZE = "<III", 12
_FOOTER, _FOOTER_SIZE = "<IBI", 9


class FrameWriter:
    def __init__(self, stream: pa.NativeFile, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = []

    def add(self, content: bytes) -> int:
        """Write a compressed frame and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )
        return len(self._entries) - 1

    def finish(self) -> None:
        table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), _WITH_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._stream.write(struct.pack("<II", _SKIPPABLE_MAGIC, len(table)) + table)


class FrameReader:
    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        footer_offset = stream.size() - _FOOTER_SIZE
        n_frames, flags, magic = struct.unpack(
            _FOOTER, stream.read_at(_FOOTER_SIZE, footer_offset)
        )
        if (flags, magic) != (_WITH_CHECKSUMS, _SEEKABLE_MAGIC):
            raise ValueError("The file does not end in a seek table with checksums.")
        table = stream.read_at(
            n_frames * _ENTRY_SIZE, footer_offset - n_frames * _ENTRY_SIZE
        )
        self._entries = np.frombuffer(table, "<u4").reshape(n_frames, 3)
        self._offsets = lengths_to_offsets(self._entries[:, 0].astype(np.int64))

    def read(self, index: int) -> bytes:
        compressed_size, decompressed_size, checksum = self._entries[index].tolist()
        content = zstandard.decompress(
            self._stream.read_at(compressed_size, self._offsets[index]),
            decompressed_size,
        )
        if _checksum(content) != checksum:
            raise ValueError(f"Frame {index} fails its checksum.")
        return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
