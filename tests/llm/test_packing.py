"""Tests that sequence packing preserves token IDs exactly and produces nearly full sequences."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from beatwatch.llm import jobs
from beatwatch.llm.packing import (
    OpenBins,
    PackingConfig,
    Chunk,
    pack_documents,
    to_sequences,
)
from beatwatch.llm.tokenizing import BatchTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    read_stored_rows,
    with_clashing_columns,
)

FRAGMENTS = [
    *"ab Z  \n\t'.,1é中ж😀\u00a0\u2003\u0085\x1f\x00",
    "'s",
    "'ll",
    " the",
    "\n\n",
    "<|endoftext|>",
    "e\u0301",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(jobs.tokenizer_path())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_tokenizers(request) -> tuple[Tokenizer, BatchTokenizer]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return Tokenizer.from_str(tokenizer_json), BatchTokenizer(tokenizer_json)


def encode_with_eos(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def validate_and_get_sequence_lengths(chunks: list) -> list[int]:
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id] and chunk.length > 0
        sequence_lengths[chunk.sequence_id] += chunk.length
    return sorted(sequence_lengths.values())


def get_piece_lengths(bins) -> list[list[int]]:
    return [[chunk.length for chunk in bin_.pieces] for bin_ in bins]


def make_pieces(*sizes: int) -> list[Chunk]:
    return [Chunk(i, 0, size, bytes(4 * size)) for i, size in enumerate(sizes)]


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
    )
)
def test_batch_encoding_matches_per_text_encoding(both_tokenizers, texts):
    reference, batched = both_tokenizers
    ids, offsets = batched.encode(pa.array(["sliced off", *texts], pa.string())[1:])
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_places_chunk_in_best_fit_bin():
    open_bins = OpenBins(PackingConfig(length=10, open_windows=3))
    assert get_piece_lengths(open_bins.place(make_pieces(5, 7, 6, 2, 4))) == [[6, 4]]
    assert get_piece_lengths(open_bins.windows) == [[7, 2], [5]]


def test_evicts_fullest_bin_when_chunk_does_not_fit():
    open_bins = OpenBins(PackingConfig(length=10, open_windows=2, max_padding=10))
    assert get_piece_lengths(open_bins.place(make_pieces(6, 8, 7))) == [[8]]
    assert get_piece_lengths(open_bins.windows) == [[7], [6]]


def test_splits_chunk_to_fill_bin_exceeding_max_padding():
    open_bins = OpenBins(PackingConfig(length=10, open_windows=2, max_padding=1))
    assert get_piece_lengths(open_bins.place(make_pieces(6, 8, 7))) == [[8, 2]]
    assert get_piece_lengths(open_bins.drain()) == [[6, 4], [1]]


@pytest.mark.parametrize(
    "packing",
    [PackingConfig(), PackingConfig(length=64, open_windows=4, max_padding=2)],
)
def test_every_token_appears_in_exactly_one_chunk(table, tokenizer, packing):
    random = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(random, random.randrange(400)) for _ in range(150)),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (7, "the same id"),
        *[(500, "a repeated row")] * 3,
    ]
    docs = with_clashing_columns(table(rows, n_partitions=5), "start", "ids", "offset")
    chunks = pack_documents(docs, jobs.tokenizer_path(), packing).collect()

    packed_tokens = Counter(
        (chunk.doc_id, chunk.doc_tokens, position, token)
        for chunk in chunks
        for position, token in enumerate(
            np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start
        )
    )
    encoded = [(doc_id, encode_with_eos(tokenizer, text)) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in encoded
        for entry in enumerate(ids)
    )
    _, *sequence_lengths = validate_and_get_sequence_lengths(chunks)
    assert (
        packing.length - packing.max_padding
        <= sequence_lengths[0]
        <= sequence_lengths[-1]
        <= packing.length
    )


def test_short_documents_are_not_split_when_padding_is_unlimited(table):
    random = Random(1)
    docs = table(
        enumerate(random_text(random, random.randrange(15)) for _ in range(100))
    )
    chunks = pack_documents(
        docs,
        jobs.tokenizer_path(),
        PackingConfig(length=64, open_windows=4, max_padding=64),
    ).collect()
    assert sorted(chunk.doc_id for chunk in chunks) == list(range(100))


def test_to_sequences_concatenates_chunks_and_right_pads(table, tokenizer):
    packing = PackingConfig(length=8)
    chunks = pack_documents(
        table([(1, "one two three"), (2, "four")]), jobs.tokenizer_path(), packing
    )
    [sequence] = to_sequences(chunks, packing, pad_id=9).collect()
    expected = [
        *encode_with_eos(tokenizer, "one two three"),
        *encode_with_eos(tokenizer, "four"),
        9,
        9,
    ]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected
    assert (sequence.n_tokens, sequence.offsets) == (6, [0, 4])


def test_empty_input_produces_no_chunks(table):
    assert pack_documents(table([]), jobs.tokenizer_path()).collect() == []


def test_job_computes_token_id_checksums_for_sample_corpus(
    spark, sample_archive, tokenizer
):
    tokens_by_doc = {
        doc_id: encode_with_eos(tokenizer, text)
        for doc_id, text in read_stored_rows(
            sample_archive, "documents", "doc_id", "text"
        )
    }
    chunks = jobs.packed_pieces(spark, sample_archive).collect()
    for chunk in chunks:
        token_ids = tokens_by_doc[chunk.doc_id]
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(
                token_ids[chunk.start : chunk.start + chunk.length], "<u4"
            ).tobytes()
        )
        assert chunk.doc_tokens == len(token_ids)
    sequence_lengths = validate_and_get_sequence_lengths(chunks)
    assert (
        sum(sequence_lengths)
        == sum(map(len, tokens_by_doc.values()))
        > 0.99 * 2048 * len(sequence_lengths)
    )
