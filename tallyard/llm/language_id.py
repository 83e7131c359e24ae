"""Language identification with a byte-level bidirectional recurrent network.

The network predicts language probabilities for every byte, which are mean-pooled per document.
Texts are split into windows that overlap by `CONTEXT` bytes on either side, so that texts of any
length can be classified in batches, in bounded memory and without truncation.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from tallyard.llm.batches import BLOCK_SIZE, Columns, with_computed_columns
from tallyard.llm.corpus import sample_per_label, sanitised_text
from tallyard.llm.gru import (
    PADDING,
    Adam,
    Weights,
    init_weights,
    predict_probabilities,
    loss_and_gradients,
)
from tallyard.llm.texts import list_of_structs, utf8_bytes

UNDETERMINED = "und"

WINDOW = 256
CONTEXT = 12
INFERENCE_BATCH_SIZE = 2000

EXCERPT_BYTES = 1024
TRAINING_WINDOW = 48
TRAINING_BATCH_SIZE = 64
LEARNING_RATE = 0.02


class LanguageModel(NamedTuple):
    """Trained network weights and the language labels, in the order of the network's outputs."""

    languages: list[str]
    weights: Weights


def train_language_model(
    docs: DataFrame,
    docs_per_language: int = 500,
    n_hidden: int = 8,
    n_steps: int = 150,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on the `text` of documents with a non-null `lang`.

    Samples up to `docs_per_language` documents per language and takes one random excerpt of
    `EXCERPT_BYTES` from each. The sample does not depend on partitioning. Languages are weighted
    equally regardless of frequency. Without any labelled text, the model has no languages.
    Increase `n_hidden` and `n_steps` when training on many languages.
    """
    text_bytes = sanitised_text().cast("binary")
    sample_hash = F.xxhash64(F.lit(seed), "doc_id", text_bytes)
    start = F.pmod(
        sample_hash, F.greatest(F.length(text_bytes) - EXCERPT_BYTES + 1, F.lit(1))
    ).cast("int")
    excerpts = docs.select(
        F.col("lang").cast("string"),
        sample_hash.alias("draw"),
        F.substring(text_bytes, start + 1, EXCERPT_BYTES).alias("excerpt"),
    )
    sampled = sample_per_label(
        excerpts, F.col("lang"), F.col("draw"), docs_per_language
    )
    examples = [
        (row.lang, bytes(row.excerpt)) for row in sampled.collect() if row.excerpt
    ]
    return (
        _fit(sorted(examples), n_hidden, n_steps, seed)
        if examples
        else LanguageModel([], {})
    )


def _fit(
    examples: list[tuple[str, bytes]], n_hidden: int, n_steps: int, seed: int
) -> LanguageModel:
    """Train on random windows of the excerpts. `examples` must be sorted by language."""
    languages, counts = np.unique([lang for lang, _ in examples], return_counts=True)
    data, offsets = utf8_bytes(pa.array([excerpt for _, excerpt in examples]))

    rng = np.random.default_rng(seed)
    optimiser = Adam(init_weights(n_hidden, len(languages), rng))
    padded = _pad_bytes(data, TRAINING_WINDOW)
    for step in range(n_steps):
        labels = rng.integers(len(languages), size=TRAINING_BATCH_SIZE)
        example_indices = lengths_to_offsets(counts)[labels] + rng.integers(
            counts[labels]
        )
        text_starts = offsets[example_indices]
        text_ends = offsets[example_indices + 1]
        window_starts = text_starts + rng.integers(
            np.maximum(text_ends - text_starts - TRAINING_WINDOW, 0) + 1
        )
        symbols = _extract_windows(
            padded, TRAINING_WINDOW, window_starts, text_starts, text_ends
        )
        _, gradients = loss_and_gradients(optimiser.weights, symbols, labels)
        optimiser.step(gradients, LEARNING_RATE * min(1.0, 2 * (1 - step / n_steps)))
    return LanguageModel(languages.tolist(), optimiser.weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its mean-pooled probability `score`, and `lang_scores` for all languages.

    Predictions use only the text. Null or empty texts and texts with no letters get `und` with all
    scores 0, as does every text if the model has no languages. Ties are broken alphabetically by
    language. Rows are processed independently, so null ids and duplicate rows pass through. Empty
    input returns no rows.
    """
    n_languages = len(model.languages)
    labels = pa.array([UNDETERMINED, *model.languages])

    def predict_batch(texts: pa.Array) -> Columns:
        data, offsets = utf8_bytes(texts)
        scores = np.zeros((len(texts), 1 + n_languages))
        for text_indices, probabilities in _predict_windows(model, data, offsets):
            np.add.at(scores[:, 1:], text_indices, probabilities.sum(0).T)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        scores *= (has_letter / np.maximum(np.diff(offsets), 1))[:, None]
        scores = scores.round(4)
        return {
            "lang_pred": labels.take(scores.argmax(1)),
            "score": scores.max(1),
            "lang_scores": pa.MapArray.from_arrays(
                np.arange(len(texts) + 1) * n_languages,
                pa.array(model.languages * len(texts), pa.string()),
                scores[:, 1:].ravel(),
            ),
        }

    output_schema = "lang_pred string, score double, lang_scores map<string, double>"
    return with_computed_columns(
        docs, output_schema, predict_batch, block_size=16 * BLOCK_SIZE
    )


def with_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_spans`: the byte ranges [`start`, `end`) with the same predicted `lang`.

    The spans cover the whole text. An empty text, or a model with no languages, produces no spans.
    """

    def compute_spans(texts: pa.Array) -> Columns:
        data, offsets = utf8_bytes(texts)
        predictions = _predict_windows(model, data, offsets)
        batch_labels = [probs.argmax(1).T[probs.any(1).T] for _, probs in predictions]
        labels = np.concatenate([np.empty(0, np.int64), *batch_labels])
        text_indices = parent_indices(np.diff(offsets))[: len(labels)]
        span_offsets = run_offsets(text_indices, labels)
        span_text_indices = text_indices[span_offsets[:-1]]
        return {
            "lang_spans": list_of_structs(
                np.searchsorted(span_text_indices, np.arange(len(texts) + 1)),
                start=span_offsets[:-1] - offsets[span_text_indices],
                end=span_offsets[1:] - offsets[span_text_indices],
                lang=pa.array(model.languages, pa.string()).take(
                    labels[span_offsets[:-1]]
                ),
            )
        }

    return with_computed_columns(
        docs,
        "lang_spans array<struct<start:long, end:long, lang:string>>",
        compute_spans,
    )


def _predict_windows(
    model: LanguageModel, data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, probabilities) per batch of windows, with padding masked to 0."""
    if not model.languages:
        return
    width = WINDOW + 2 * CONTEXT
    padded = _pad_bytes(data, width)
    n_windows = -(-np.diff(offsets) // WINDOW)
    text_indices = parent_indices(n_windows)
    window_starts = (
        offsets[text_indices] + concat_ranges(0, n_windows) * WINDOW - CONTEXT
    )
    for batch_start in range(0, len(window_starts), INFERENCE_BATCH_SIZE):
        batch_indices = text_indices[batch_start : batch_start + INFERENCE_BATCH_SIZE]
        symbols = _extract_windows(
            padded,
            width,
            window_starts[batch_start:][:INFERENCE_BATCH_SIZE],
            offsets[batch_indices],
            offsets[batch_indices + 1],
        )
        probabilities = predict_probabilities(model.weights, symbols)[CONTEXT:-CONTEXT]
        probabilities *= (symbols[CONTEXT:-CONTEXT] != PADDING)[:, None].astype(
            np.float32
        )
        yield batch_indices, probabilities


def _pad_bytes(data: np.ndarray, width: int) -> np.ndarray:
    return np.pad(data.astype(np.int16), width)


def _extract_windows(
    padded: np.ndarray,
    width: int,
    window_starts: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
) -> np.ndarray:
    """Return symbols of shape (time, batch), with `PADDING` outside each window's source text."""
    timesteps = np.arange(width)[:, None]
    in_bounds = (timesteps >= text_starts - window_starts) & (
        timesteps < text_ends - window_starts
    )
    return np.where(
        in_bounds, sliding_window_view(padded, width)[window_starts + width].T, PADDING
    )
