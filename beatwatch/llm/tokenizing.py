"""Tokenise Arrow batches of text, producing exactly the same ids as the ``tokenizers`` library."""

from __future__ import annotations

import json
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Latin, Greek or Cyrillic letters after an optional space. A byte-level pre-tokenizer never splits such a word.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏα-ωЀ-џ]+$"

# Byte-level vocabularies map printable bytes to themselves, and all others to code points starting at 256.
_UNPRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_CODE_POINT = [
    256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte
    for byte in range(256)
]

_MAX_CACHE_BYTES = 24 * 2**20


class BatchTokenizer:
    """Encodes whole texts on one thread, without adding special tokens, truncating or padding.

    A byte-level BPE never merges across word boundaries, and most words are repeats. For such a tokenizer the texts
    are split at those boundaries, each distinct chunk is encoded once, and the results are kept in a bounded cache.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        has_added_words = any(token.strip().isalpha() for token in self._added)
        self._by_chunk = (
            _encodes_words_independently(json.loads(definition)) and not has_added_words
        )
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets delimiting each text. Nulls are treated as empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        if not self._by_chunk:
            encoded = self._encode_each(texts, [False] * len(texts))
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        chunks, chunk_offsets = self._chunks(texts)
        # Dictionary encoding orders values by first appearance, so cached chunks keep their indices.
        dict_array = pa.concat_arrays([self._known, chunks]).dictionary_encode()
        uncached = dict_array.dictionary[len(self._known) :]
        indices = dict_array.indices[len(self._known) :]
        plain_word_mask = pc.match_substring_regex(uncached, _PLAIN_WORD).to_pylist()
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_each(uncached, plain_word_mask)]
        )
        if dict_array.dictionary.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._known, self._known_ids = dict_array.dictionary, ids
        encoded = ids.take(indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[chunk_offsets]

    def _encode_each(
        self, texts: pa.Array, plain_word_mask: list[bool]
    ) -> pa.LargeListArray:
        """Encode each text. Plain words go directly to the model, which takes a third of the full pipeline's time."""
        ids = array("I")
        offsets = array("q", [0])
        tokenize = self._tokenizer.model.tokenize
        for text, is_word in zip(
            texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
            plain_word_mask,
        ):
            if is_word:
                ids.extend(
                    [
                        token.id
                        for token in tokenize(
                            text.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                        )
                    ]
                )
            else:
                ids.extend(
                    self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
                )
            offsets.append(len(ids))
        return pa.LargeListArray.from_arrays(np.asarray(offsets), np.asarray(ids))

    def _chunks(
        self, texts: pa.LargeStringArray
    ) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Split texts at boundaries no token can span. Return the chunks and the index of each text's first chunk."""
        _, offset_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]

        # In UTF-8, every whitespace character begins with one of these bytes.
        may_start_space = (
            (data <= 0x20) | (data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))
        )
        is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & ~may_start_space[1:]
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        for token in self._added:
            for row in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
                is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True

        boundaries = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return chunks, np.searchsorted(boundaries, offsets)


def _encodes_words_independently(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition["model"].get("dropout")
    )
