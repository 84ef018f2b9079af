"""Encode batches of texts as token ids with a ``tokenizers`` vocabulary."""

import os
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers

from scorebook.llm.arrays import binary_array, binary_parts, lengths_to_offsets
from scorebook.llm.words import Words

_MAX_CACHED_PIECES = 600_000
_WORDS_PER_BATCH = 256

# Latin-1 letters, each of which is still a single letter after normalisation and lowercasing.
_LETTERS = "".join(
    letter
    for letter in map(chr, (*range(0x80), *range(0xC0, 0x100)))
    if letter.isalpha()
)

# Synthetic text covering every kind of token boundary that per-word encoding relies on.
_PROBE_TEXT = " The  QUICK, brown\tfox's Élan...\r\n\x0b\x0cjumped?! 1984; naïve: (twice) é ́x. İ. a-b The end "
_PROBE_TEXT += " ".join(f"Cut{chr(code)}short" for code in range(0x80))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Batch encoder that produces the same ids as tokenizing each full text without adding special tokens.

    A tokenizer spends most of its time on repeated words. If the vocabulary has an end-of-word suffix,
    and a probe shows that the tokenizer ignores case and whitespace and splits before punctuation, each
    distinct word is encoded once and cached as two pieces: its leading letters (the stem) and the
    remaining suffix. Otherwise, texts are passed to the tokenizer unchanged.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if hasattr(self._tokenizer.model, "_resize_cache"):
            # Disable the built-in cache: it outlives the model, so worker memory would grow with every task.
            self._tokenizer.model._resize_cache(0)
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self.id_limit = max(vocabulary.values()) + 1
        self._ends_word = np.zeros(self.id_limit, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._forget()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # An alphabetic added token could match inside a stem, which must have exactly one end-of-word token.
        marks_word_ends = bool(suffix) and not any(map(str.isalpha, added_tokens))
        stems = " ".join([_LETTERS, *_LETTERS]).lower()
        self._by_model = marks_word_ends and self._model_ids(stems) == self._ids(stems)
        probe = " ".join(
            [_PROBE_TEXT, *(f"{token} in{token}side" for token in added_tokens)]
        )
        self.by_word = marks_word_ends and self._encode_by_word(pa.array([probe]))[
            0
        ].tobytes() == self._ids(probe)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it. Null texts produce no tokens."""
        if self.by_word:
            return self._encode_by_word(texts)
        data, offsets = binary_parts(
            pa.array(
                [self._ids(text or "") for text in texts.to_pylist()], pa.large_binary()
            )
        )
        return data.view(np.uint32), offsets // 4

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        distinct_words, word_indices = words.distinct()
        stems, suffixes = _split_stems_and_suffixes(
            pc.ascii_rtrim(distinct_words.cast(pa.string()), " ")
        )
        ids = self._piece_ids(pa.concat_arrays([stems, suffixes]))
        separator = pa.scalar(b"", pa.large_binary())
        ids_per_word = pc.binary_join_element_wise(
            ids[: len(stems)], ids[len(stems) :], separator
        )
        data, offsets = binary_parts(ids_per_word.take(word_indices))
        return data.view(np.uint32), offsets[words.first] // 4

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids, encoding only cache misses. The cache uses Arrow arrays to save memory."""
        if len(self._known) > _MAX_CACHED_PIECES:
            self._forget()
        encoded = pieces.dictionary_encode()
        # Use the cache as the probe side so the hash table only holds this batch's distinct pieces.
        positions = pc.index_in(self._known, encoded.dictionary)
        hit_indices = positions.drop_null().to_numpy()
        cached_ids = self._known_ids.filter(positions.is_valid())
        miss_indices = np.delete(np.arange(len(encoded.dictionary)), hit_indices)
        uncached = encoded.dictionary.take(miss_indices)
        is_stem = (_byte_lengths(pc.utf8_ltrim(uncached, _LETTERS)) == 0) & (
            _byte_lengths(uncached) > 0
        )
        stems = uncached.filter(is_stem)
        non_stems = uncached.filter(~is_stem)
        new_ids = [
            *map(self._stem_ids, _iter_batches(stems)),
            *map(self._each_ids, _iter_batches(non_stems)),
        ]
        self._known = pa.concat_arrays([self._known, stems, non_stems])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        order = np.empty(len(encoded.dictionary), np.int64)
        order[
            np.concatenate([hit_indices, miss_indices[is_stem], miss_indices[~is_stem]])
        ] = np.arange(len(order))
        return pa.concat_arrays([cached_ids, *new_ids]).take(
            order[encoded.indices.to_numpy()]
        )

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.string()), pa.array(
            [], pa.large_binary()
        )

    def _stem_ids(self, stems: pa.Array) -> pa.Array:
        """Encode stems in a single call and split the result at end-of-word tokens."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(stems)], stems), " ")[
            0
        ].as_py()
        ids = np.frombuffer(
            self._model_ids(joined) if self._by_model else self._ids(joined), np.uint32
        )
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        if len(end_offsets) != len(stems):
            return self._each_ids(stems)
        return binary_array(ids, 4 * np.concatenate([[0], end_offsets]))

    def _each_ids(self, pieces: pa.Array) -> pa.Array:
        ids = [
            enc.ids
            for enc in self._tokenizer.encode_batch_fast(
                pieces.to_pylist(), add_special_tokens=False
            )
        ]
        return binary_array(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            4 * lengths_to_offsets([*map(len, ids)]),
        )

    def _model_ids(self, stems: str) -> bytes:
        """Encode lowercase stems directly with a byte-level model; they need no normalisation or pre-tokenization."""
        to_byte_level = normalizers.ByteLevel().normalize_str
        tokenize = self._tokenizer.model.tokenize
        ids = [
            token.id
            for stem in to_byte_level(stems).split(to_byte_level(" "))
            for token in tokenize(stem)
        ]
        return array("I", ids).tobytes()

    def _ids(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        ).tobytes()


def _split_stems_and_suffixes(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split each word into a lowercased stem (its leading letters) and the remaining suffix.

    Splitting is only safe before an ASCII character. If a non-ASCII one follows the stem, the whole word is the suffix.
    """
    data, offsets = binary_parts(words)
    starts, ends = offsets[:-1], offsets[1:]
    stem_ends = ends - _byte_lengths(pc.utf8_ltrim(words, _LETTERS))
    stem_ends = np.where(
        (stem_ends == ends) | (data[np.minimum(stem_ends, ends - 1)] < 0x80),
        stem_ends,
        starts,
    )
    parts = binary_array(
        data, np.append(np.column_stack([starts, stem_ends]), len(data))
    ).cast(pa.string())
    stem_indices = np.arange(0, len(parts), 2)
    return pc.utf8_lower(parts.take(stem_indices)), parts.take(stem_indices + 1)


def _iter_batches(pieces: pa.Array) -> Iterator[pa.Array]:
    return (
        pieces.slice(start, _WORDS_PER_BATCH)
        for start in range(0, len(pieces), _WORDS_PER_BATCH)
    )


def _byte_lengths(pieces: pa.Array) -> np.ndarray:
    return pc.binary_length(pieces).to_numpy()
