"""Tests that token files store the tokenizer's ids losslessly at the minimum bit width."""

import os
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from streamgauge.llm import word_memory
from streamgauge.llm.bit_packing import (
    PackedReader,
    PackedWriter,
    bits_for,
    pack,
    unpack,
)
from streamgauge.llm.encoder import Encoder
from streamgauge.llm.token_files import read_token_files, write_token_files
from streamgauge.llm.words import Words
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, documents, make_dirty_data
from tests.support.compare import collect_dicts


def get_vocabulary_path(name):
    return Path(os.environ["TOKENIZER_DIR"]) / name


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_layout_and_round_trip(bits):
    ids = np.random.default_rng(bits).integers(2**bits, size=130, dtype=np.uint32)
    packed = pack(ids, bits)
    expected_int = sum(int(token_id) << bits * i for i, token_id in enumerate(ids))
    assert packed == expected_int.to_bytes(24 * bits, "little")
    assert unpack(packed, bits)[:130].tolist() == ids.tolist()


def test_bit_width_is_minimal_and_overflow_is_rejected():
    vocab_sizes = (1, 2, 3, 32_768, 32_769, 65_536, 65_537)
    assert list(map(bits_for, vocab_sizes)) == [1, 1, 2, 15, 16, 16, 17]
    with pytest.raises(ValueError):
        pack(np.array([8]), 3)


def test_packed_reader_supports_random_access():
    ids = np.arange(200, dtype=np.uint32)
    stream = pa.BufferOutputStream()
    writer = PackedWriter(stream, 11)
    writer.append(np.array([5, 6]), ids[:70], np.array([0, 1, 70]))
    writer.append(np.array([9]), ids[70:], np.array([0, 130]))
    writer.finish()
    content = stream.getvalue()
    reader = PackedReader(pa.BufferReader(content))
    assert (reader.doc_ids.tolist(), reader.bounds.tolist()) == (
        [5, 6, 9],
        [0, 1, 70, 200],
    )
    for start, stop in [(0, 200), (0, 0), (63, 65), (64, 128), (199, 200)]:
        assert reader.ids(start, stop).tolist() == list(range(start, stop))
    with pytest.raises(IndexError):
        reader.ids(190, 201)
    with pytest.raises(ValueError):
        PackedReader(pa.BufferReader(content[:-1]))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = get_vocabulary_path(request.param).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.sampled_from(EDGE_CASE_TEXTS) | st.text() | st.text("aAsΣ'1.,! \ń ̸<"),
        min_size=1,
        max_size=5,
    )
)
def test_encoder_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=1)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected


def test_new_words_are_still_cached_after_many_distinct_words():
    encoder = Encoder(
        get_vocabulary_path("word_bpe_49k.json").read_text(encoding="utf-8")
    )
    encoder.encode(pa.array([" ".join(f"{i:x}" for i in range(310_000))]), end_id=1)
    new_texts = pa.array(["words of another language"])
    first_ids, _ = encoder.encode(new_texts, end_id=1)
    encoder._tokenizer = Mock(wraps=encoder._tokenizer)
    assert encoder.encode(new_texts, end_id=1)[0].tolist() == first_ids.tolist()
    assert encoder._tokenizer.mock_calls == []


@pytest.mark.parametrize("hash_mask", [2**64 - 1, 3])
def test_full_cache_and_hash_collisions_do_not_change_ids(
    encoders, monkeypatch, hash_mask
):
    original_hash_fn = Words.hashes
    tokenizer = encoders[1]
    monkeypatch.setattr(
        Words, "hashes", lambda words: original_hash_fn(words) & np.uint64(hash_mask)
    )
    monkeypatch.setattr(word_memory, "MAX_REMEMBERED_BYTES", 8_000)
    encoder = Encoder(tokenizer.to_str())
    rng = np.random.default_rng(4)
    # Build synthetic text from characters that normalisation decomposes, composes or strips.
    characters = list("    aeS'1.İ😀\u00a0\u2003\u0301\u0323\u0344\u0f73\u1100\u1161")
    for _ in range(100):
        text = "".join(rng.choice(characters, 300))
        ids, _ = encoder.encode(pa.array([text]), end_id=1)
        assert ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]
        assert encoder._memory._bytes() <= 8_000


def test_documents_are_stored_in_id_order_including_duplicates(spark, folder):
    texts = [TextGenerator(18).text(40_000), *EDGE_CASE_TEXTS]
    vocab_path = str(get_vocabulary_path("word_bpe_49k.json"))
    write_token_files(
        make_dirty_data(documents(spark, texts)),
        folder / "tokens",
        vocab_path,
        end_id=70_000,
    )
    results = sorted(
        collect_dicts(read_token_files(folder / "tokens")), key=lambda row: row["start"]
    )
    doc_ids = range(len(texts))
    assert [row["doc_id"] for row in results] == sorted([*doc_ids, *doc_ids[::3]])
    tokenizer = Tokenizer.from_file(vocab_path)
    start = 0
    for row in results:
        ids = [
            *tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids,
            70_000,
        ]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)
