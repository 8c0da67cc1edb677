"""Zstandard's seekable format: independent frames followed by a skippable frame containing the seek table.

Any Zstandard decoder can read these files sequentially. The seek table lists frame sizes to allow random access.
"""

from __future__ import annotations

import os
import struct
from typing import BinaryIO

import numpy as np
import zstandard

from rimecast.llm.arrays import lengths_to_offsets

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER = "<II"
_ENTRY = "<II"
_FOOTER = "<IBI"
_CHECKSUM_FLAG = 0x80


class FrameWriter:
    """Appends compressed frames to a stream. Call ``finish`` to write the seek table."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream, self._entries = stream, []
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)

    def append(self, content: bytes) -> int:
        """Write ``content`` as one compressed frame and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_TABLE_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Reads individual frames from a seekable stream. A missing seek table or corrupt frame raises an error."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = stream.seek(-struct.calcsize(_FOOTER), os.SEEK_END)
        self.n_frames, flags, magic = struct.unpack(_FOOTER, stream.read())
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end with a seek table")
        n_fields = 3 if flags & _CHECKSUM_FLAG else 2
        stream.seek(footer_start - 4 * n_fields * self.n_frames)
        self._offsets = lengths_to_offsets(
            np.frombuffer(stream.read(4 * n_fields * self.n_frames), "<u4")[::n_fields]
        ).tolist()

    def frame(self, index: int) -> bytes:
        self._stream.seek(self._offsets[index])
        return self._decompressor.decompress(
            self._stream.read(self._offsets[index + 1] - self._offsets[index])
        )
