"""Read and write the Zstandard seekable format: independent frames followed by a seek table in a skippable frame."""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts from the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. A record never spans two frames."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending, self._entries = bytearray(), []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the uncompressed frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        position = len(self._entries), len(self._pending)
        self._pending += record
        return position

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_HEADER, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._stream.write(frame)
            self._entries.append(struct.pack(_ENTRY, len(frame), len(self._pending)))
            self._pending = bytearray()


class SeekableReader:
    """Provides random access to frames using the seek table."""

    def __init__(self, file: pa.NativeFile):
        footer_bytes = struct.calcsize(_FOOTER)
        table_end = file.size() - footer_bytes
        footer = file.read_at(footer_bytes, max(table_end, 0))
        if table_end < 0 or not footer.endswith(SEEKABLE_MAGIC.to_bytes(4, "little")):
            raise ValueError("The file doesn't end in a seek table.")
        self.frames, _, _ = struct.unpack(_FOOTER, footer)
        table_bytes = self.frames * struct.calcsize(_ENTRY)
        entries = struct.iter_unpack(
            _ENTRY, file.read_at(table_bytes, table_end - table_bytes)
        )
        self._starts = list(
            accumulate((compressed_bytes for compressed_bytes, _ in entries), initial=0)
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, index: int) -> bytes:
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
