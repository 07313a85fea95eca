"""Language-independent surface features for scoring line quality."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from streamgauge.llm.arrays import lengths_to_offsets
from streamgauge.llm.words import Words, byte_class, in_class

_CHARACTER_CLASSES = {
    "capitals": byte_class(string.ascii_uppercase),
    "digits": byte_class(string.digits),
    "stops_and_commas": byte_class(".,"),
    "exclamations": byte_class("!?"),
    "symbols": byte_class("#$%&*+/<=>@[\\]^_`{|}~"),
}
_SENTENCE_ENDS = byte_class(".?\"'")
_PUNCTUATION = byte_class(string.punctuation)

# All but the first two are flags or are based on fractions of the line's bytes or words.
BASE_FEATURES = [
    "log_words",
    "log_word_length",
    *_CHARACTER_CLASSES,
    "short_words",
    "lone_marks",
    "stutters",
    "repeated_words",
    "ends_sentence",
]


class Lines(NamedTuple):
    """Features of non-blank lines. Text `t` spans rows `bounds[t]:bounds[t + 1]`."""

    own_features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Extract features for every non-blank line. A null text has no lines."""
        lines_per_text = pc.split_pattern(texts.fill_null(""), "\n")
        lines = pc.ascii_trim_whitespace(lines_per_text.flatten())
        lengths = pc.binary_length(lines).to_numpy()
        bounds = lengths_to_offsets(lengths > 0)[
            lengths_to_offsets(lines_per_text.value_lengths().to_numpy())
        ]
        return cls(
            _extract_features(Words.split(lines.filter(lengths > 0))),
            lengths[lengths > 0],
            bounds,
        )

    def features(self) -> np.ndarray:
        """Return an intercept column, then the features of the current, previous and next line.

        At the start or end of a text, the line's own features replace the missing neighbour's.
        """
        row_indices = np.arange(len(self.lengths))
        line_counts = np.diff(self.bounds)
        prev_indices = np.maximum(
            row_indices - 1, np.repeat(self.bounds[:-1], line_counts)
        )
        next_indices = np.minimum(
            row_indices + 1, np.repeat(self.bounds[1:] - 1, line_counts)
        )
        base = self.own_features
        return np.column_stack(
            (np.ones(len(row_indices)), base, base[prev_indices], base[next_indices])
        )

    def mean_by_length(self, values: np.ndarray) -> np.ndarray:
        """Return each text's length-weighted mean of per-line values, or 0 if it has no lines."""
        line_counts = np.diff(self.bounds)
        text_indices = np.repeat(np.arange(len(line_counts)), line_counts)
        total_lengths = np.bincount(text_indices, self.lengths, len(line_counts))
        return np.bincount(
            text_indices, values * self.lengths, len(line_counts)
        ) / np.maximum(total_lengths, 1)


def _extract_features(words: Words) -> np.ndarray:
    word_counts = words.counts
    byte_counts = np.diff(words.text_starts)
    word_lengths = words.ends - words.starts
    line_indices = np.repeat(np.arange(len(word_counts)), word_counts)
    line_word_keys = line_indices << 32 | (words.hashes() >> np.uint64(32)).view(
        np.int64
    )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, words.bounds[:-1], dtype=np.int32) / word_counts

    def byte_fraction(char_class: bytes) -> np.ndarray:
        mask = in_class(words.data, char_class)
        return (
            np.add.reduceat(mask, words.text_starts[:-1], dtype=np.int32) / byte_counts
        )

    def matches_class_at(offsets: np.ndarray, char_class: bytes) -> np.ndarray:
        return in_class(
            np.frombuffer(words.data, np.uint8)[offsets].tobytes(), char_class
        )

    is_punctuation_token = (word_lengths == 1) & matches_class_at(
        words.starts, _PUNCTUATION
    )
    features = {
        "log_words": np.log(word_counts) / 5,
        "log_word_length": np.log(byte_counts / word_counts / 6),
        **{
            name: np.sqrt(byte_fraction(char_class))
            for name, char_class in _CHARACTER_CLASSES.items()
        },
        "short_words": word_fraction((word_lengths <= 3) & ~is_punctuation_token),
        "lone_marks": word_fraction(is_punctuation_token),
        "stutters": word_fraction(np.diff(line_word_keys, prepend=-1) == 0),
        "repeated_words": word_fraction(
            np.diff(np.sort(line_word_keys), prepend=-1) == 0
        ),
        "ends_sentence": matches_class_at(words.text_starts[1:] - 2, _SENTENCE_ENDS),
    }
    return np.column_stack([features[name] for name in BASE_FEATURES]).astype(
        np.float32
    )
