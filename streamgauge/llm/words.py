"""Vectorized word splitting and hashing over UTF-8 bytes, avoiding per-word Python objects."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from streamgauge.llm.arrays import (
    ODD_MULTIPLIER,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 48


def byte_class(characters: str, beyond_ascii: bool = False) -> bytes:
    """Build a lookup table for `in_class` that matches the given ASCII characters.

    If `beyond_ascii` is set, all non-ASCII bytes match as well.
    """
    return bytes(
        chr(code) in characters if code < 128 else beyond_ascii for code in range(256)
    )


def in_class(data: bytes, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to the character class."""
    return np.frombuffer(data.translate(table), bool)


_WHITE_SPACE = byte_class(string.whitespace)
_LETTERS_AND_DIGITS = byte_class(
    string.ascii_letters + string.digits, beyond_ascii=True
)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as offsets into a shared byte buffer.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` contains words `bounds[t]:bounds[t + 1]`.
    In `data`, text `t` starts at byte `text_starts[t]` and is followed by a newline.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace without normalizing them. Null texts have no words."""
        data, text_starts = _concat_texts(texts)
        return cls._marked(data, text_starts, ~in_class(data, _WHITE_SPACE))

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercase alphanumeric words, replacing `ß` with `ss`.

        Non-ASCII characters count as letters, except Latin-1 punctuation and U+2000 to U+203F.
        """
        data, text_starts = _concat_texts(pc.utf8_lower(texts))
        data = data.replace("ß".encode(), b"ss")
        word_mask = in_class(data, _LETTERS_AND_DIGITS).copy()
        byte_values = np.frombuffer(data, np.uint8)
        latin_starts = np.flatnonzero(byte_values == 0xC2)
        general_starts = np.flatnonzero(byte_values == 0xE2)
        word_mask[latin_starts[:, None] + np.arange(2)] = False
        word_mask[
            general_starts[byte_values[general_starts + 1] == 0x80, None] + np.arange(3)
        ] = False
        return cls._marked(data, text_starts, word_mask)

    @classmethod
    def _marked(
        cls, data: bytes, text_starts: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the first word index of every sliding window of `width` words within a text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)
        lengths = self.ends - self.starts
        hashes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(
            hashes
            + (lengths + (seed << 32)).view(np.uint64) * np.uint64(ODD_MULTIPLIER)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(word, seed) for word in self.slices(pending, 1)
        ]
        return hashes

    def slices(
        self, start_indices: np.ndarray, counts: np.ndarray | int
    ) -> list[bytes]:
        """Return the bytes spanning `counts` words from each word index in `start_indices`."""
        starts = self.starts[start_indices].tolist()
        ends = self.ends[start_indices + counts - 1].tolist()
        return [self.data[start:end] for start, end in zip(starts, ends)]

    def strings(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        offsets = np.append(np.column_stack((self.starts, self.ends)), len(self.data))
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.string(), len(offsets) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def joined(self, keep_mask: np.ndarray | None = None) -> pa.Array:
        """Join each text's words with single spaces, optionally filtering them by `keep_mask`."""
        words, bounds = self.strings(), self.bounds
        if keep_mask is not None:
            words = words.filter(keep_mask)
            bounds = lengths_to_offsets(keep_mask)[bounds]
        return pc.binary_join(pa.LargeListArray.from_arrays(bounds, words), " ")


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts with a newline after each, and return the buffer and their offsets."""
    encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return b"\n".join([*encoded_texts, b""]), lengths_to_offsets(
        [len(text) + 1 for text in encoded_texts]
    )
