"""Pack tokenised documents into training sequences using bounded-space online best-fit bin packing.

Each task keeps a fixed number of open bins. A chunk goes into the bin with the tightest fit; if it fits into none,
the fullest bin is emitted and a new one is opened. Only the bins that are still open at the end of a task are
shuffled, to be merged with the leftovers of other tasks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import islice
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    rpad,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from beatwatch.llm.batches import slice_by_bytes, release_memory
from beatwatch.llm.rows import limit_arrow_batch_size
from beatwatch.llm.tokenizing import BatchTokenizer
from beatwatch.workspace import materialize_to_parquet

ID_BYTES = 4

_CHUNKS_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
    ]
    + [("ids", pa.binary()), ("is_leftover", pa.bool_())]
)
_TEXT_BYTES_PER_BATCH = 4 * 2**20
_BINS_PER_BATCH = 512
_TASKS_PER_MERGE = 8

# Sequence id layout, from high to low bits: the partition id, a one-bit merge flag, and a per-task counter.
_COUNT_BITS = 32


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    A bin with more than ``max_padding`` free positions is filled before it is emitted, by splitting the chunk that
    fit into no bin. With ``max_padding`` equal to ``length``, only documents longer than a sequence are split.
    """

    length: int = 2048
    end_id: int = 1
    open_windows: int = 128
    max_padding: int = 16

    def __post_init__(self) -> None:
        if self.length < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(
                "length and open_windows must be positive, and max_padding must not be negative"
            )


class Chunk(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, begin: int, end: int) -> Chunk:
        return self._replace(
            start=self.start + begin, ids=self.ids[begin * ID_BYTES : end * ID_BYTES]
        )


@dataclass
class SequenceBin:
    room: int
    pieces: list[Chunk] = field(default_factory=list)

    def take(self, chunk: Chunk) -> Chunk:
        """Add as much of the chunk as fits, and return the remainder."""
        n_taken = min(self.room, chunk.length)
        self.pieces.append(chunk.part(0, n_taken))
        self.room -= n_taken
        return chunk.part(n_taken, chunk.length)


class OpenBins:
    """The bins that still accept chunks, sorted by ascending remaining capacity."""

    def __init__(self, packing: PackingConfig):
        self.packing = packing
        self.windows: list[SequenceBin] = []

    def place(self, chunks: Iterable[Chunk]) -> Iterator[SequenceBin]:
        """Pack chunks that are no longer than a sequence, and yield each bin as it is closed."""
        remaining_capacity = attrgetter("room")
        for chunk in chunks:
            if (
                len(self.windows) == self.packing.open_windows
                and self.windows[-1].room < chunk.length
            ):
                fullest = self.windows.pop(0)
                if fullest.room > self.packing.max_padding:
                    chunk = fullest.take(chunk)
                yield fullest
            best_idx = bisect_left(self.windows, chunk.length, key=remaining_capacity)
            seq_bin = (
                self.windows.pop(best_idx)
                if best_idx < len(self.windows)
                else SequenceBin(self.packing.length)
            )
            seq_bin.take(chunk)
            if seq_bin.room:
                insort(self.windows, seq_bin, key=remaining_capacity)
            else:
                yield seq_bin

    def drain(self) -> Iterator[SequenceBin]:
        """Close all bins, filling the fullest from the emptiest, so that only the last may exceed ``max_padding``."""
        while self.windows:
            fullest = self.windows.pop(0)
            while self.windows and fullest.room > self.packing.max_padding:
                emptiest = self.windows[-1]
                chunk = emptiest.pieces.pop()
                emptiest.room += chunk.length
                if (remainder := fullest.take(chunk)).length:
                    emptiest.take(remainder)
                elif not emptiest.pieces:
                    self.windows.pop()
            yield fullest


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    packing: PackingConfig = PackingConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents and pack them into sequences, returning one row per chunk.

    The output columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids``.
    A document is encoded as its token ids followed by ``packing.end_id``, and each token is in exactly one chunk.
    ``start`` is the chunk's token offset in the document, and ``offset`` its token offset in the sequence. ``ids`` are
    little-endian 32-bit integers. ``tokenizer_file`` is a ``tokenizers`` JSON file on the machine that submits the job.

    A null or empty text produces only the end id, and a long text spans several sequences. Every row is packed,
    including duplicates and rows with a null id. Ties between bins go to the one that reached its fill level first.
    Other columns are ignored, and empty input gives empty output. The packing depends on the input partitioning, and
    sequence ids are not consecutive.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = docs.select(
        col(id_col).cast("bigint").alias("doc_id"),
        col(text_col).cast("string").alias("text"),
    )
    schema = from_arrow_schema(_CHUNKS_SCHEMA)
    limit_arrow_batch_size(docs.sparkSession)
    packed = materialize_to_parquet(
        texts.mapInArrow(partial(_pack_partition, definition, packing), schema)
    )
    merged = (
        packed.where("is_leftover")
        .withColumn(
            "merge_no",
            floor(shiftright("sequence_id", _COUNT_BITS + 1) / _TASKS_PER_MERGE),
        )
        .groupBy("merge_no")
        .applyInArrow(lambda leftovers: _repack_open_bins(packing, leftovers), schema)
    )
    return packed.where(~col("is_leftover")).unionByName(merged).drop("is_leftover")


def to_sequences(
    chunks: DataFrame, packing: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Aggregate chunks into one row per sequence, with its padded ``ids``, ``n_tokens`` and chunk ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated,
        packing.length * ID_BYTES,
        lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )


def _pack_partition(
    definition: str, packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    open_bins = OpenBins(packing)

    def iter_bins() -> Iterator[tuple[SequenceBin, bool]]:
        for seq_bin in open_bins.place(_tokenize_chunks(definition, packing, batches)):
            yield seq_bin, False
        for seq_bin in open_bins.windows:
            yield seq_bin, True

    yield from _to_record_batches(
        iter_bins(), TaskContext.get().partitionId() << (_COUNT_BITS + 1)
    )
    release_memory()


def _tokenize_chunks(
    definition: str, packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Chunk]:
    tokenizer = None
    eos_bytes = packing.end_id.to_bytes(ID_BYTES, "little")
    for batch in batches:
        tokenizer = tokenizer or BatchTokenizer(definition)
        for rows in slice_by_bytes(batch["text"], _TEXT_BYTES_PER_BATCH):
            ids, offsets = tokenizer.encode(batch["text"][rows])
            for doc_id, begin, stop in zip(
                batch["doc_id"][rows].to_pylist(),
                offsets.tolist(),
                offsets[1:].tolist(),
            ):
                document = Chunk(
                    doc_id,
                    0,
                    stop - begin + 1,
                    ids[begin:stop].astype("<u4").tobytes() + eos_bytes,
                )
                for start in range(0, document.length, packing.length):
                    yield document.part(start, start + packing.length)


def _repack_open_bins(packing: PackingConfig, leftovers: pa.Table) -> pa.Table:
    """Repack the chunks from the open bins of a group of tasks, longest first."""
    sort_keys = [
        ("length", "descending"),
        *((name, "ascending") for name in Chunk._fields),
    ]
    chunks = (
        Chunk(**row)
        for row in leftovers.sort_by(sort_keys).select(Chunk._fields).to_pylist()
    )
    open_bins = OpenBins(packing)
    bins = [*open_bins.place(chunks), *open_bins.drain()]
    first_id = (2 * leftovers["merge_no"][0].as_py() + 1) << _COUNT_BITS
    return pa.Table.from_batches(
        _to_record_batches(((seq_bin, False) for seq_bin in bins), first_id),
        _CHUNKS_SCHEMA,
    )


def _to_record_batches(
    bins: Iterable[tuple[SequenceBin, bool]], first_id: int
) -> Iterator[pa.RecordBatch]:
    numbered_bins = enumerate(bins, first_id)
    while bin_batch := list(islice(numbered_bins, _BINS_PER_BATCH)):
        rows = []
        for sequence_id, (seq_bin, is_leftover) in bin_batch:
            offset = 0
            for chunk in seq_bin.pieces:
                doc_id, start, doc_tokens, ids = chunk
                rows.append(
                    (
                        doc_id,
                        start,
                        chunk.length,
                        doc_tokens,
                        sequence_id,
                        offset,
                        ids,
                        is_leftover,
                    )
                )
                offset += chunk.length
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_CHUNKS_SCHEMA)
