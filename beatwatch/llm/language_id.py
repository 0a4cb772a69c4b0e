"""Language identification: sparse multinomial logistic regression on TF-IDF weights of character n-grams.

Spark computes document frequencies over all labelled rows and extracts features from a bounded sample. The weights
are fitted on 80% of that sample by ``ftrl``, and the temperature is calibrated on the rest. Prediction is a single
pass over the full texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    get,
    lit,
    octet_length,
    struct,
)

from beatwatch.functions.draws import uniform
from beatwatch.llm.batches import (
    slice_by_bytes,
    lengths_to_offsets,
    find_run_boundaries,
)
from beatwatch.llm.ftrl import Ftrl, SparseRows, fit_temperature, softmax
from beatwatch.llm.rows import limit_arrow_batch_size, with_struct_fields
from beatwatch.models.kernels import MAX_MODEL_BYTES
from beatwatch.operators.frames import unique_column_name

UNDETERMINED = "und"

_TEXT_BYTES_PER_BATCH = 2**17
_CALIBRATION_STRIDE = 5
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ASCII_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class NGrams:
    """Character 1- to ``longest``-grams, hashed to ``bits`` bits. Ignores case, digits and ASCII punctuation."""

    longest: int = 3
    bits: int = 18

    def count(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, SparseRows]]:
        """Yield batches of row indices and n-gram counts for the texts that contain a letter."""
        for batch_slice in slice_by_bytes(texts, _TEXT_BYTES_PER_BATCH):
            strings = texts[batch_slice].to_pylist()
            row_indices = [
                i
                for i, text in enumerate(strings)
                if text and any(map(str.isalpha, text))
            ]
            if row_indices:
                yield batch_slice.start + np.array(row_indices), self._count(
                    [strings[i] for i in row_indices]
                )

    def _count(self, texts: Sequence[str]) -> SparseRows:
        normalised = [
            f" {text.lower()} ".encode().translate(_ASCII_NON_LETTERS_TO_SPACE).decode()
            for text in texts
        ]
        characters = np.frombuffer("".join(normalised).encode("utf-32-le"), "<u4")
        key_type = np.uint32 if len(texts) < 2 ** (32 - self.bits) else np.uint64
        row_bases = np.arange(len(texts) + 1, dtype=key_type) << key_type(self.bits)
        bases = np.repeat(row_bases[:-1], [len(text) for text in normalised])
        is_space = characters == ord(" ")
        keep_mask = np.append(
            True, ~(is_space[1:] & is_space[:-1]) | (bases[1:] != bases[:-1])
        )
        characters = characters[keep_mask]
        bases = bases[keep_mask]

        keys = []
        hashes = np.zeros(len(characters) + 1, np.uint32)
        for offset in range(min(self.longest, len(characters))):
            hashes = (hashes[:-1] + characters[offset:]) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint32(15)
            within_text = bases[offset:] == bases[: len(hashes)]
            keys.append(
                (bases[offset:] | (hashes >> np.uint32(32 - self.bits)))[within_text]
            )
        keys = np.sort(np.concatenate(keys))
        boundaries = find_run_boundaries(keys)
        keys = keys[boundaries[:-1]]
        columns = (keys & key_type(2**self.bits - 1)).astype(np.int32)
        return SparseRows(
            np.searchsorted(keys, row_bases),
            columns,
            np.diff(boundaries).astype(np.float32),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` has a row per language and a column per used feature. ``column_of`` maps each feature to its column,
    and unused features to an all-zero column.
    """

    languages: Sequence[str]
    ngrams: NGrams
    idf: np.ndarray
    column_of: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: Column) -> Column:
        """Return a struct of the predicted language, ``lang_pred``, and its calibrated probability, ``score``."""

        @arrow_udf("lang_pred string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            labels = np.full(len(texts), len(self.languages))
            scores = np.zeros(len(texts))
            for row_indices, counts in (
                self.ngrams.count(texts) if self.languages else ()
            ):
                features = _tf_idf(counts, self.idf)._replace(
                    columns=self.column_of[counts.columns]
                )
                probabilities = softmax(features.times(self.weights) / self.temperature)
                labels[row_indices], scores[row_indices] = probabilities.argmax(
                    axis=1
                ), probabilities.max(axis=1)
            predictions = pa.array([*self.languages, UNDETERMINED]).take(labels)
            return pa.StructArray.from_arrays(
                [predictions, pa.array(scores)], ["lang_pred", "score"]
            )

        return identify(text.cast("string"))


def fit_language_model(
    labelled: DataFrame,
    *,
    text_col: str = "text",
    label_col: str = "lang",
    max_sample_rows: int = 8_000,
    sample_bytes: int = 16 * 2**20,
    ngrams: NGrams = NGrams(),
    optimiser: Ftrl = Ftrl(),
) -> LanguageModel:
    """Fit a model on the labelled rows whose text contains a letter. Return an empty model if there are none.

    The weights are fitted on at most ``max_sample_rows`` distinct, untruncated texts totalling about ``sample_bytes``.
    Both budgets are split equally across languages, so rare languages are not under-represented. Sampling uses a hash
    of the text, so the model doesn't depend on row order or partitioning.
    """
    limit_arrow_batch_size(labelled.sparkSession)
    df = labelled.select(
        col(text_col).cast("string").alias("text"),
        col(label_col).cast("string").alias("lang"),
    )
    df = df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    df = df.withColumn("draw", uniform("language sample", optimiser.seed, "text"))
    max_languages = MAX_MODEL_BYTES // (4 * 2**ngrams.bits)
    aggs = (
        F.count("*").alias("n_rows"),
        F.sum(octet_length("text")).alias("n_bytes"),
        F.min("draw").alias("draw"),
    )
    lang_stats = (
        df.groupBy("lang").agg(*aggs).orderBy("lang").limit(max_languages + 1).collect()
    )
    if len(lang_stats) > max_languages:
        raise ValueError(
            f"a model of {ngrams.bits}-bit features can tell at most {max_languages} languages apart"
        )
    if not lang_stats:
        return LanguageModel((), ngrams, np.empty(0), np.empty(0), np.empty(0), 1.0)

    languages = [stats.lang for stats in lang_stats]
    idf = _inverse_document_frequencies(
        df, ngrams, sum(stats.n_rows for stats in lang_stats)
    )
    rows_per_lang = max_sample_rows / len(lang_stats)
    bytes_per_lang = sample_bytes / len(lang_stats)
    rates = [
        max(
            stats.draw,
            min(rows_per_lang / stats.n_rows, bytes_per_lang / stats.n_bytes),
        )
        for stats in lang_stats
    ]
    features, labels = _sample_features(
        df, languages, rates, max_sample_rows, partial(_extract_features, ngrams, idf)
    )

    seen = np.flatnonzero(np.bincount(features.columns))
    features = features._replace(
        columns=_build_feature_index(seen, ngrams)[features.columns]
    )
    is_calibration = _select_calibration_rows(labels)
    train_indices = np.flatnonzero(~is_calibration)
    calibration_indices = np.flatnonzero(is_calibration)
    weights = optimiser.fit(
        features.take(train_indices), labels[train_indices], len(languages), len(seen)
    )
    temperature = fit_temperature(
        features.take(calibration_indices).times(weights), labels[calibration_indices]
    )
    is_used = weights.any(axis=0)
    padded_weights = np.pad(weights[:, is_used], ((0, 0), (0, 1)))
    return LanguageModel(
        languages,
        ngrams,
        idf,
        _build_feature_index(seen[is_used], ngrams),
        padded_weights,
        temperature,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability, ``score``, to every row, based only on that row's full text.

    Null texts and texts without a letter get ``und`` with a score of 0, as do all texts if the model is empty. Ties
    are broken alphabetically by language. Duplicate rows get identical results, and empty input gives empty output.
    Existing columns with the output names are overwritten, and all others are preserved.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return with_struct_fields(docs, model.predict(col(text_col)))


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Filter to rows predicted to be in one of ``languages`` with at least ``min_score``, leaving them unchanged.

    ``languages`` defaults to all of the model's languages. An empty model can't classify anything, so in that case
    every row whose text contains a letter is kept.
    """
    if not model.languages:
        return docs.filter(col(text_col).rlike(r"\p{L}"))
    limit_arrow_batch_size(docs.sparkSession)
    prediction_col = unique_column_name(docs, "guess")
    prediction = col(prediction_col)
    is_target_language = prediction["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    predicted = with_struct_fields(
        docs, struct(model.predict(col(text_col)).alias(prediction_col))
    )
    return predicted.filter(
        is_target_language & (prediction["score"] >= min_score)
    ).drop(prediction_col)


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF rows. TF is linear, so each language in a mixed text is weighted by its share."""
    values = counts.values * idf[counts.columns]
    norms = np.sqrt(np.add.reduceat(values * values, counts.offsets[:-1]))
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.offsets)))


def _inverse_document_frequencies(
    df: DataFrame, ngrams: NGrams, n_docs: int
) -> np.ndarray:
    def count_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(2**ngrams.bits, np.int64)
        for batch in batches:
            for _, counts in ngrams.count(batch["text"]):
                np.add.at(doc_counts, counts.columns, 1)
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(doc_counts),
                "n_docs": doc_counts[doc_counts > 0],
            }
        )

    partial_counts = df.select("text").mapInArrow(
        count_in_partition, "feature bigint, n_docs bigint"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("n_docs").alias("n_docs")).toArrow()
    )
    frequencies = np.zeros(2**ngrams.bits)
    frequencies[totals["feature"].to_numpy()] = totals["n_docs"].to_numpy()
    return (1 + np.log((1 + n_docs) / (1 + frequencies))).astype(np.float32)


def _extract_features(
    ngrams: NGrams, idf: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_indices, counts in ngrams.count(batch["text"]):
            offsets, columns, values = _tf_idf(counts, idf)
            features = [
                pa.ListArray.from_arrays(offsets.astype(np.int32), entries)
                for entries in (columns, values)
            ]
            passthrough = [batch[name].take(row_indices) for name in ("turn", "label")]
            yield pa.record_batch(
                [*passthrough, *features], names=["turn", "label", "columns", "values"]
            )


def _sample_features(
    df: DataFrame,
    languages: list[str],
    rates: list[float],
    max_rows: int,
    featurise: partial,
) -> tuple[SparseRows, np.ndarray]:
    """Return features and label indices for a stratified sample of distinct texts, using per-language ``rates``."""
    label = (array_position(lit(languages), col("lang")) - 1).cast("int")
    rate = get(lit(rates), "label")
    sample = (
        df.withColumn("label", label)
        .filter(col("draw") <= rate)
        .select((col("draw") / rate).alias("turn"), "label", "text")
        .distinct()
        .mapInArrow(
            featurise, "turn double, label int, columns array<int>, values array<float>"
        )
        .orderBy("turn", "label")
        .limit(max_rows)
        .toArrow()
    )
    columns = sample["columns"].combine_chunks()
    values = sample["values"].combine_chunks()
    offsets = lengths_to_offsets(columns.value_lengths().to_numpy())
    return (
        SparseRows(offsets, columns.flatten().to_numpy(), values.flatten().to_numpy()),
        sample["label"].to_numpy(),
    )


def _select_calibration_rows(labels: np.ndarray) -> np.ndarray:
    """Return a mask selecting every fifth row per language, so no language loses its only training example."""
    mask = np.zeros(len(labels), dtype=bool)
    for label in np.unique(labels):
        mask[
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    return mask


def _build_feature_index(features: np.ndarray, ngrams: NGrams) -> np.ndarray:
    """Map every possible feature hash to its index in ``features``, or to ``len(features)`` if absent."""
    indices = np.full(2**ngrams.bits, len(features), np.int32)
    indices[features] = np.arange(len(features))
    return indices
