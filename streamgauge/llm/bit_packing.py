"""Bit-packed file format for token ids, using the minimum bit width for the vocabulary.

All numbers are little-endian. The file layout is:

- data: blocks of 64 ids, each `bits` 64-bit words long, with id `i` at bit offset `i * bits`;
- index: each document's id and its end offset in tokens, as two 64-bit integers;
- footer: the document count, `bits` and the magic bytes `TOKPACK1`, 8 bytes each.

Block `b` starts at byte offset `8 * bits * b`, so any range of ids takes one read and no scan.
"""

import struct

import numpy as np
import pyarrow as pa

IDS_PER_BLOCK = 64

_FOOTER = struct.Struct("<qq8s")
_MAGIC = b"TOKPACK1"


def bits_for(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every id in the vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack the ids into full blocks, zero-padding the last block."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} doesn't fit into {bits} bits")
    lanes = np.pad(ids, (0, -len(ids) % IDS_PER_BLOCK)).reshape(-1, IDS_PER_BLOCK).T
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * bits, 64)
        values = values.astype(np.uint64)
        words[word] |= values << np.uint64(shift)
        if shift + bits > 64:
            words[word + 1] |= values >> np.uint64(64 - shift)
    return words.T.tobytes()


def unpack(blocks: bytes, bits: int) -> np.ndarray:
    """Unpack all ids from full blocks, one lane at a time, vectorized across blocks."""
    words = np.ascontiguousarray(np.frombuffer(blocks, "<u8").reshape(-1, bits).T)
    lanes = np.empty((IDS_PER_BLOCK, words.shape[1]), "<u4")
    for lane in range(IDS_PER_BLOCK):
        word, shift = divmod(lane * bits, 64)
        values = words[word] >> np.uint64(shift)
        if shift + bits > 64:
            values |= words[word + 1] << np.uint64(64 - shift)
        lanes[lane] = values & np.uint64(2**bits - 1)
    return lanes.T.ravel()


class PackedWriter:
    """Streams documents to a packed file, buffering only the index and the last partial block."""

    def __init__(self, stream: pa.NativeFile, bits: int):
        self._stream, self._bits = stream, bits
        self._unwritten = np.empty(0, np.uint32)
        self._index = bytearray()
        self.documents = self.tokens = 0

    def append(self, doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append documents, where document `d` has token ids `ids[offsets[d]:offsets[d + 1]]`."""
        self._index += (
            np.column_stack((doc_ids, self.tokens + offsets[1:]))
            .astype("<i8")
            .tobytes()
        )
        self.documents += len(doc_ids)
        self.tokens += len(ids)
        ids = np.concatenate((self._unwritten, ids))
        full_block_ids, self._unwritten = np.split(
            ids, [len(ids) - len(ids) % IDS_PER_BLOCK]
        )
        self._stream.write(pack(full_block_ids, self._bits))

    def finish(self) -> None:
        """Write the last block, the index and the footer."""
        self._stream.write(pack(self._unwritten, self._bits))
        self._stream.write(
            self._index + _FOOTER.pack(self.documents, self._bits, _MAGIC)
        )


class PackedReader:
    """Random-access reader. Document `d` has id `doc_ids[d]` and tokens `bounds[d]:bounds[d + 1]`."""

    def __init__(self, file: pa.NativeFile):
        footer_start = max(file.size() - _FOOTER.size, 0)
        footer = file.read_at(_FOOTER.size, footer_start)
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            raise ValueError("not a whole file of packed token ids")
        num_docs, self.bits, _ = _FOOTER.unpack(footer)
        index = np.frombuffer(
            file.read_at(16 * num_docs, footer_start - 16 * num_docs), "<i8"
        )
        self.doc_ids = index[0::2]
        self.bounds = np.append(0, index[1::2])
        self._file = file

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(
                f"ids {start}:{stop} lie outside the file's {self.bounds[-1]}"
            )
        start_block = start // IDS_PER_BLOCK
        stop_block = -(-stop // IDS_PER_BLOCK)
        block_bytes = 8 * self.bits
        blocks = self._file.read_at(
            (stop_block - start_block) * block_bytes, start_block * block_bytes
        )
        return unpack(blocks, self.bits)[start % IDS_PER_BLOCK :][: stop - start]
