"""Read and write token files in the Zstandard seekable format.

    one frame per document   token ids, as little-endian uint16 or uint32
    a skippable frame        a checksum of the rest of this frame, the token id width, and the document ids
    the seek table           each frame's compressed size, uncompressed size and checksum

Any Zstandard tool can decompress a file to raw token ids. The seek table gives random access to documents.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

from smeltery.errors import SmelteryError
from smeltery.llm.arrays import lengths_to_offsets

# The magic numbers and the checksum flag of the format.
_DIRECTORY_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_FRAME_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptTokenFileError(SmelteryError):
    """Raised when a token file is truncated or fails checksum validation."""


class FrameWriter:
    """Write one frame per document to a stream. Call ``finish`` to append the directory and seek table."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 1):
        self._stream = stream
        self._id_bytes = id_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._directory = bytearray([id_bytes])
        self._entries = bytearray()
        self.size = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        uncompressed = ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        self._directory += struct.pack("<q", doc_id)

    def finish(self) -> None:
        payload = struct.pack("<I", _checksum(self._directory)) + self._directory
        self._write_frame(_build_skippable_frame(_DIRECTORY_MAGIC, payload), b"")
        footer = _FOOTER.pack(
            len(self._entries) // _ENTRY.size, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries += _ENTRY.pack(
            len(frame), len(uncompressed), _checksum(uncompressed)
        )
        self.size += len(frame) + _ENTRY.size


class FrameReader:
    """Load ``doc_ids`` and their ``lengths`` in tokens from the end of a file, and read frames on demand."""

    def __init__(self, stream: BinaryIO, name: str):
        self._stream = stream
        self._name = name
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = stream.seek(0, 2) - _FOOTER.size
        num_frames, flags, magic = _FOOTER.unpack(
            self._read(footer_start, _FOOTER.size)
        )
        self._expect(
            (flags, magic) == (_HAS_CHECKSUMS, _FOOTER_MAGIC) and num_frames > 0,
            "has no seek table",
        )
        entries = np.frombuffer(
            self._read(
                footer_start - num_frames * _ENTRY.size, num_frames * _ENTRY.size
            ),
            "<u4",
        )
        self._places = lengths_to_offsets(entries[::3])
        self._checksums = entries[2::3]

        payload = self._frame(num_frames - 1)[_FRAME_HEADER.size :]
        self._expect(
            payload[:4] == struct.pack("<I", _checksum(payload[4:])),
            "has a damaged directory",
        )
        self._id_bytes = payload[4]
        self.doc_ids = np.frombuffer(payload[5:], "<i8")
        self.lengths = entries[1:-3:3].astype(np.int64) // self._id_bytes

    def ids(self, frame_idx: int) -> np.ndarray:
        """Return the token ids of the document at the given frame index."""
        try:
            uncompressed = self._decompressor.decompress(self._frame(frame_idx))
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(
                f"{self._name} has a damaged frame {frame_idx}"
            ) from error
        self._expect(
            _checksum(uncompressed) == self._checksums[frame_idx],
            f"has a wrong checksum in frame {frame_idx}",
        )
        return np.frombuffer(uncompressed, f"<u{self._id_bytes}")

    def _frame(self, frame_idx: int) -> bytes:
        start, end = self._places[frame_idx : frame_idx + 2].tolist()
        return self._read(start, end - start)

    def _read(self, start: int, size: int) -> bytes:
        self._expect(start >= 0, "is cut short")
        self._stream.seek(start)
        return self._stream.read(size)

    def _expect(self, condition: bool, message: str) -> None:
        if not condition:
            raise CorruptTokenFileError(f"{self._name} {message}")


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _FRAME_HEADER.pack(magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxh64_intdigest(data) & 0xFFFFFFFF
