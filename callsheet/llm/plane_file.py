"""A file format for token ids, stored as compressed byte planes with a chunk index.

Ids are split into fixed-size chunks; only the last may be shorter. A chunk's little-endian
32-bit ids are transposed into four planes, one for each byte, and every plane is a zstandard frame
with a checksum. The high planes are nearly constant and take almost no space::

    plane 0 .. plane 3 of chunk 0, plane 0 .. plane 3 of chunk 1, ...
    chunk index   uint64 offset of every plane, then the offset of the index itself
    footer        uint64 number of ids, uint32 ids per chunk, the magic bytes
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

MAGIC = b"IDPLANE1"
CHUNK_IDS = 2**16
PLANES = 4

_FOOTER = struct.Struct("<QI8s")


class PlaneWriter:
    """Appends ids to a stream, buffering them until a chunk is full."""

    def __init__(self, stream: pa.NativeFile, chunk_ids: int = CHUNK_IDS):
        self.size = 0
        self._stream, self._chunk_ids = stream, chunk_ids
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._pending = np.empty(0, "<u4")
        self._index = [0]

    def append(self, ids: np.ndarray) -> None:
        """Append ids and write out any complete chunks."""
        self.size += len(ids)
        pending = np.concatenate([self._pending, ids.astype("<u4")])
        flush_size = len(pending) - len(pending) % self._chunk_ids
        for chunk in pending[:flush_size].reshape(-1, self._chunk_ids):
            self._write_chunk(chunk)
        self._pending = pending[flush_size:]

    def finish(self) -> None:
        """Write the last chunk, the index and the footer. The file is unreadable until this is called."""
        if len(self._pending):
            self._write_chunk(self._pending)
        self._stream.write(np.array(self._index, "<u8").tobytes())
        self._stream.write(_FOOTER.pack(self.size, self._chunk_ids, MAGIC))

    def _write_chunk(self, ids: np.ndarray) -> None:
        for plane in ids.view(np.uint8).reshape(-1, PLANES).T:
            frame = self._compressor.compress(np.ascontiguousarray(plane))
            self._stream.write(frame)
            self._index.append(self._index[-1] + len(frame))


class PlaneReader:
    """Reads any range of ids, fetching only the required chunks. Raises ``ValueError`` on an incomplete file."""

    def __init__(self, file: pa.NativeFile):
        footer_start = file.size() - _FOOTER.size
        footer = file.read_at(_FOOTER.size, max(0, footer_start))
        if footer_start < 0 or not footer.endswith(MAGIC):
            raise ValueError("This is not a finished file of token ids")
        self.size, self._chunk_ids, _ = _FOOTER.unpack(footer)
        index_bytes = 8 * (PLANES * -(-self.size // self._chunk_ids) + 1)
        self._index = np.frombuffer(
            file.read_at(index_bytes, footer_start - index_bytes), "<u8"
        ).tolist()
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._last_number, self._last_chunk = None, None

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` ids starting at position ``start``."""
        if not 0 <= start <= start + count <= self.size:
            raise ValueError(
                f"The file has {self.size} ids, not {start} to {start + count}"
            )
        parts = [np.empty(0, "<u4")]
        while count:
            chunk_number, offset = divmod(start, self._chunk_ids)
            parts.append(self._chunk(chunk_number)[offset : offset + count])
            start = start + len(parts[-1])
            count = count - len(parts[-1])
        return np.concatenate(parts)

    def _chunk(self, chunk_number: int) -> np.ndarray:
        if chunk_number != self._last_number:
            start, *ends = self._index[
                PLANES * chunk_number : PLANES * (chunk_number + 1) + 1
            ]
            compressed = np.frombuffer(
                self._file.read_at(ends[-1] - start, start), np.uint8
            )
            frames = np.split(compressed, [end - start for end in ends[:-1]])
            planes = [
                np.frombuffer(self._decompressor.decompress(frame), np.uint8)
                for frame in frames
            ]
            self._last_number, self._last_chunk = (
                chunk_number,
                np.column_stack(planes).view("<u4").ravel(),
            )
        return self._last_chunk
