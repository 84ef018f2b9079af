import zlib
from collections import defaultdict
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scorebook.llm import recipe
from scorebook.llm.hilbert import hilbert_keys
from scorebook.llm.packing import CurveSettings, assemble_sequences, pack_documents
from scorebook.llm.queries import packed_sequences
from scorebook.llm.tokens import TextEncoder, resolve_tokenizer_path
from tests.llm.support import (
    random_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0.,!?'aZÉßÿİΣ\u0301\u0958中😀1_<\x00",
    "'s",
    "'LL",
    "word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(recipe.TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return TextEncoder(Path(path).read_text(encoding="utf-8"))


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert encoder.by_word
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        ids_of(text) for text in texts
    ]


def test_stems_and_suffixes_are_each_encoded_once(path, ids_of):
    # Synthetic words: every combination of stem and suffix.
    stems = ["".join(letters) for letters in product("bRéÖk", repeat=4)]
    suffixes = ["", "'d", ")", "-ish", "42", '!"']
    text = " ".join(stem + suffix for stem in stems for suffix in suffixes)
    encoder = TextEncoder(Path(path).read_text(encoding="utf-8"))
    encoder._tokenizer = tokenizer_spy = Mock(wraps=encoder._tokenizer)
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == ids_of(text)
    batch_inputs = [
        piece
        for call in tokenizer_spy.encode_batch_fast.call_args_list
        for piece in call.args[0]
    ]
    assert len(batch_inputs) == len(set(batch_inputs)) and set(batch_inputs) <= set(
        suffixes
    )
    assert tokenizer_spy.model.tokenize.call_count == len(stems)


def test_encoding_matches_tokenizer_for_any_character_after_stem(encoder, ids_of):
    # Synthetic words around every code point up to the end of the Unicode General Punctuation block.
    texts = [f"Él{char} e{char}s {char}Y" for char in map(chr, range(0x2070))]
    ids, offsets = encoder.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        ids_of(text) for text in texts
    ]


@pytest.mark.parametrize("added", ["e-mail", "bookish", "<sep>"])
def test_added_tokens_are_not_split(path, added):
    tokenizer = Tokenizer.from_file(path)
    text = f"An {added}, un{added}ly ({added})"
    tokenizer.add_tokens([added])
    ids, _ = TextEncoder(tokenizer.to_str()).encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_whitespace_preserving_tokenizer_uses_full_text_encoding():
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    text = "Two  spaces,\nand Case."
    ids, _ = TextEncoder(Path(path).read_text(encoding="utf-8")).encode(
        pa.array([text, None])
    )
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_hilbert_order_clusters_documents_by_topic():
    topics = np.arange(1000) % 20
    ids = (
        topics[:, None] * 1000 + np.random.default_rng(0).integers(60, size=(1000, 300))
    ).astype(np.uint32)
    ordered_topics = topics[
        np.argsort(CurveSettings().keys(ids.ravel(), np.full(1000, 300)))
    ]
    assert np.mean(ordered_topics[1:] == ordered_topics[:-1]) > 0.8


def test_packs_sample_contiguously_in_hilbert_order(spark, sample_dir, ids_of):
    ids_by_doc = {
        doc["doc_id"]: np.array([*ids_of(doc["text"]), 1], "<u4")
        for doc in read_sample_rows(sample_dir, "documents")
    }
    chunks = (
        packed_sequences(spark, sample_dir).orderBy("sequence_id", "offset").collect()
    )
    position, packed_counts = 0, defaultdict(int)
    for chunk in chunks:
        assert (chunk.sequence_id, chunk.offset) == divmod(
            position, 2048
        ) and 0 < chunk.length <= 2048 - chunk.offset
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(ids_by_doc[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        position += chunk.length
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert [chunk.curve_key for chunk in chunks] == sorted(
        chunk.curve_key for chunk in chunks
    )


def test_edge_case_rows_round_trip_through_padded_sequences(spark, path, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (3, "used twice"),
        (3, "used twice"),
        (None, "no id"),
        (4, random_text(0, 3000)),
    ]
    docs = with_clashing_columns(
        table(spark, "documents", rows), "ids", "offset", "copy"
    )
    chunks = pack_documents(docs, path, end_id=1, sequence_tokens=100)
    reconstructed = defaultdict(list)
    token_stream = []
    for chunk in chunks.orderBy("sequence_id", "offset").collect():
        reconstructed[chunk.doc_id, chunk.copy] += np.frombuffer(
            chunk.token_ids, "<u4"
        ).tolist()
        token_stream += np.frombuffer(chunk.token_ids, "<u4").tolist()
    assert reconstructed == {
        (doc_id, 0): [*ids_of(text), 1] for doc_id, text in rows
    } | {(3, 1): [*ids_of("used twice"), 1]}
    assert list(reconstructed)[-1] == (3, 1)
    sequences = (
        assemble_sequences(chunks, 100, pad_id=7).orderBy("sequence_id").collect()
    )
    padding = (
        0 if (len(token_stream) % 100).bit_count() == 1 else -len(token_stream) % 100
    )
    assert (
        np.frombuffer(b"".join(row.token_ids for row in sequences), "<u4").tolist()
        == token_stream + [7] * padding
    )
