"""Encode batches of text as token ids using a `tokenizers` vocabulary file."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from streamgauge.llm.arrays import lengths_to_offsets, to_list_array
from streamgauge.llm.word_memory import WordCache
from streamgauge.llm.words import Words

_WORDS_PER_CALL = 2000
_SPACING_PROBE = " It's  one,\ttwo\n\n3 4\x0b\x0c.\r\n"


class Encoder:
    """A batch encoder equivalent to tokenizing each full text without adding special tokens.

    If the tokenizer uses an end-of-word suffix and discards whitespace, words can be encoded
    independently, so each distinct word is tokenized only once.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = WordCache(self._encode_each)
        self._by_word = self._ignores_spacing()

    @property
    def vocabulary_size(self) -> int:
        """The highest token id plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and text offsets."""
        ids, offsets = (
            self._encode_words(texts) if self._by_word else self._encode_texts(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ignores_spacing(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        per_word_ids = [
            token for word in _SPACING_PROBE.split() for token in self._ids(word)
        ]
        return (
            bool(getattr(self._tokenizer.model, "end_of_word_suffix", None))
            and all(token.content.split() == [token.content] for token in added_tokens)
            and per_word_ids == self._ids(_SPACING_PROBE)
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        per_text_ids = [
            np.array(self._ids(text or ""), np.uint32) for text in texts.to_pylist()
        ]
        return np.concatenate(per_text_ids), lengths_to_offsets(
            [len(ids) for ids in per_text_ids]
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.split(texts)
        dict_array = words.strings().dictionary_encode()
        unique_idx = np.empty(len(dict_array.dictionary), np.int64)
        unique_idx[dict_array.indices.to_numpy()] = np.arange(len(dict_array))
        hashes = replace(
            words, starts=words.starts[unique_idx], ends=words.ends[unique_idx]
        ).hashes()
        ids = self._memory.ids_of(dict_array.dictionary, hashes).take(
            dict_array.indices
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds].astype(
            np.int64
        )

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Tokenizing joined words is faster than passing a list."""
        parts = []
        for offset in range(0, len(words), _WORDS_PER_CALL):
            chunk = words.slice(offset, _WORDS_PER_CALL)
            text = pc.binary_join(to_list_array(chunk, np.array([0, len(chunk)])), " ")[
                0
            ].as_py()
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            # A token that starts at a separator space belongs to the following word.
            space_offsets = lengths_to_offsets(pc.utf8_length(chunk).to_numpy() + 1) - 1
            token_offsets = np.searchsorted(
                [start for start, _ in encoding.offsets], space_offsets
            )
            parts.append(
                to_list_array(np.array(encoding.ids, np.uint32), token_offsets)
            )
        return pa.concat_arrays(parts)
