"""Toxicity scoring based on the maximal scoring segments of a text's token log-odds.

Tokens are words and their stems. Those significantly more common in toxic documents are scored by
their log-odds under a Dirichlet prior, and all others share one slightly negative score. A linear
scan then finds every maximal scoring passage (Ruzzo and Tompa, 1999). In clean text of n words,
about K n exp(-lambda S) passages reach a score S by chance (Karlin and Altschul, 1990). This gives
a significance threshold for any document length. The surprise of the significant passages is summed
and calibrated to a probability.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    parent_indices,
    segment_sums,
)
from tallyard.llm.batches import Columns, with_computed_columns
from tallyard.llm.corpus import sample_per_label, sanitised_text, working_space
from tallyard.llm.texts import Words, list_of_structs, tokenize_lower_case
from tallyard.storage.workspace import stage

# The Dirichlet prior: pseudo-counts per token, split between classes in proportion to their size.
PRIOR_COUNT = 2.0

# Stems are prefixes of these lengths taken from longer words, so unseen inflections can be scored.
STEM_LENGTHS = range(3, 9)

# Minimum log-odds and G statistic for a token to get its own score. With so many tokens, some pass
# by chance, so the score is scaled by confidence, reaching half weight at HALF_SURE_G_STATISTIC.
MIN_LOG_ODDS = 1.5
MIN_G_STATISTIC, HALF_SURE_G_STATISTIC = 8.0, 16.0

# Cap the predicted probability, since no amount of evidence makes a label certain.
MAX_PROBABILITY = 0.99

# Minimum penalty for words outside the lexicon, so that passages do not extend indefinitely.
MIN_WORD_PENALTY = 0.01


class Lexicon(NamedTuple):
    """Hashes of discriminative words and stems, their log-odds, and the score of all other words."""

    tokens: np.ndarray
    scores: np.ndarray
    background: float


class CalibrationCurve(NamedTuple):
    """A logistic curve over the log of a text's total surprise, with a probability floor.

    The floor accounts for toxic texts with no lexicon match, which would otherwise flatten the curve.
    """

    floor: float
    midpoint: float = np.inf
    slope: float = 1.0

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        """Map the total surprise of each text's significant passages to a toxicity probability."""
        sigmoid = 0.5 + 0.5 * np.tanh(
            self.slope * (np.log1p(surprise) - self.midpoint) / 2
        )
        return self.floor + (MAX_PROBABILITY - self.floor) * sigmoid


class ToxicityModel(NamedTuple):
    """A lexicon, the K (`rate`) and lambda (`decay`) of clean text, and a calibration curve."""

    lexicon: Lexicon
    rate: float
    decay: float
    curve: CalibrationCurve

    def surprise(self, scores: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the negative log E-value (count expected by chance); significant if positive."""
        return self.decay * scores - np.log(self.rate * n_words)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_label: int = 4000,
    max_tokens: int = 50_000,
) -> ToxicityModel:
    """Train a model on the full text of up to `docs_per_label` documents per `toxic` label.

    Null labels and ids are ignored, duplicate ids count once, and conflicting labels resolve to
    toxic. Calibration scores each sampled document using leave-one-out counts. Without examples of
    both labels, every text gets the smoothed base rate of toxic labels.
    """
    labels_df = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    labels_df = labels_df.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    with working_space(docs.sparkSession):
        labels_df = stage(labels_df, "toxicity-labels")
        base_rate = labels_df.agg(
            (F.count_if("toxic") + 0.1) / (F.count("*") + 1)
        ).first()[0]
        sampled_labels_df = sample_per_label(
            labels_df, F.col("toxic"), F.xxhash64("doc_id"), docs_per_label
        )
        sample_df = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels_df), "doc_id"
        )
        sample_df = stage(
            sample_df.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")),
            "sample",
        )
        lexicon, toxic_holdout, clean_holdout = _build_lexicons(sample_df, max_tokens)
        examples = _score_passages(sample_df, toxic_holdout, clean_holdout)
    return _calibrate_model(lexicon, examples, base_rate)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability of being toxic, and all significant `toxic_passages`.

    Each passage has character offsets `start` (inclusive) and `end` (exclusive), `log_odds` and
    `p_value`. Only the text is used. A null or empty text has no passages and gets the same score
    as any other text without passages. Rows are scored independently, so null ids and duplicate
    rows pass through. Empty input returns no rows.
    """

    def score_batch(texts: pa.Array) -> Columns:
        words = tokenize_lower_case(texts)
        text_idx, first, last, log_odds = _find_passages(
            words, _score_words(words, model.lexicon)
        )
        surprise = model.surprise(log_odds, np.diff(words.offsets)[text_idx])
        significant = np.flatnonzero(surprise > 0)
        offsets = np.searchsorted(text_idx[significant], np.arange(len(texts) + 1))
        text_starts = words.origins[text_idx[significant]]
        return {
            "score": model.curve.probability(
                segment_sums(surprise[significant], offsets)
            ).round(9),
            "toxic_passages": list_of_structs(
                offsets,
                start=words.starts[first[significant]] - text_starts,
                end=words.ends[last[significant]] - text_starts,
                log_odds=log_odds[significant],
                p_value=-np.expm1(-np.exp(-surprise[significant])),
            ),
        }

    passage_schema = "struct<start: long, end: long, log_odds: double, p_value: double>"
    return with_computed_columns(
        docs, f"score double, toxic_passages array<{passage_schema}>", score_batch
    )


def find_maximal_segments(
    totals_before: list[float], totals_after: list[float]
) -> Iterator[tuple[int, int]]:
    """Find the first and last index of every maximal scoring segment in linear time.

    The inputs hold a sequence's cumulative sums just before and after each of its positive scores.
    """
    # Each entry holds a segment and the index of the nearest earlier one with a lower start total.
    stack: list[tuple[int, int, int]] = []
    for i in range(len(totals_before)):
        first, predecessor = i, len(stack) - 1
        while True:
            while (
                predecessor >= 0
                and totals_before[stack[predecessor][0]] >= totals_before[first]
            ):
                predecessor = stack[predecessor][2]
            if (
                predecessor < 0
                or totals_after[stack[predecessor][1]] >= totals_after[i]
            ):
                break
            merge_idx = predecessor
            first, _, predecessor = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((first, i, predecessor))
    return ((first, last) for first, last, _ in stack)


def _hash_tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of token hashes per distinct word, and the row index of every word."""
    encoded = pc.dictionary_encode(words.hashes)
    word_hashes = encoded.dictionary.to_numpy()
    vocab_idx = encoded.indices.to_numpy()
    occurrence_idx = np.empty(len(word_hashes), np.int64)
    occurrence_idx[vocab_idx] = np.arange(len(vocab_idx))
    starts = words.starts[occurrence_idx]
    ends = words.ends[occurrence_idx]
    tokens = [word_hashes]
    stem_hashes = np.zeros(len(word_hashes), np.uint64)
    for length in range(1, STEM_LENGTHS.stop):
        stem_hashes = (
            stem_hashes + words.letters.take(starts + length - 1, mode="clip")
        ) * GOLDEN_GAMMA
        if length in STEM_LENGTHS:
            tokens.append(np.where(starts + length < ends, stem_hashes, word_hashes))
    return np.stack(tokens, axis=1).view(np.int64), vocab_idx


def _score_words(words: Words, lexicon: Lexicon) -> np.ndarray:
    """Return each word's highest token score, in integer millionths so that sums are exact."""
    scores = np.rint(np.append(lexicon.scores, lexicon.background) * 1e6).astype(
        np.int64
    )
    tokens, vocab_idx = _hash_tokens(words)
    lexicon_idx = (
        pc.index_in(tokens.T.ravel(), pa.array(lexicon.tokens)).fill_null(-1).to_numpy()
    )
    return scores[lexicon_idx].reshape(tokens.T.shape).max(0)[vocab_idx]


def _find_passages(words: Words, scores: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the text index, first and last word index, and score of every maximal passage."""
    totals = lengths_to_offsets(scores)
    positive_idx = np.flatnonzero(scores > 0)
    totals_before = totals[positive_idx].tolist()
    totals_after = totals[positive_idx + 1].tolist()
    bounds = np.searchsorted(positive_idx, words.offsets).tolist()
    segments = [
        (text_idx, start + first, start + last)
        for text_idx, (start, end) in enumerate(zip(bounds, bounds[1:]))
        for first, last in find_maximal_segments(
            totals_before[start:end], totals_after[start:end]
        )
    ]
    text_idx, first, last = np.array(segments, np.int64).reshape(-1, 3).T
    first, last = positive_idx[first], positive_idx[last]
    return text_idx, first, last, (totals[last + 1] - totals[first]) / 1e6


def _build_lexicons(sample_df: DataFrame, max_tokens: int) -> list[Lexicon]:
    """Build the full lexicon and its leave-one-out variants for toxic and clean documents."""

    def extract_tokens(texts: pa.Array) -> Columns:
        words = tokenize_lower_case(texts)
        tokens, vocab_idx = _hash_tokens(words)
        offsets = pa.array(tokens.shape[1] * words.offsets, pa.int32())
        return {"tokens": pa.ListArray.from_arrays(offsets, tokens[vocab_idx].ravel())}

    tokens_df = with_computed_columns(sample_df, "tokens array<long>", extract_tokens)
    doc_tokens_df = tokens_df.select(
        "toxic", F.explode(F.array_distinct("tokens")).alias("token")
    )
    counts_df = doc_tokens_df.groupBy("token").agg(
        F.count_if("toxic").alias("in_toxic"),
        F.count_if(~F.col("toxic")).alias("in_clean"),
    )
    counts_df = stage(counts_df, "token-counts")
    n_toxic = F.col("in_toxic")
    n_clean = F.col("in_clean")
    total_toxic, total_clean = (
        n or 0 for n in counts_df.agg(F.sum(n_toxic), F.sum(n_clean)).first()
    )
    toxic_share = (total_toxic + 1) / (total_toxic + total_clean + 2)
    variants = [
        (n_toxic, n_clean),
        (n_toxic - 1, n_clean),
        (n_toxic, F.greatest(n_clean - 1, F.lit(0))),
    ]
    scored_df = counts_df.filter(n_toxic > 0).select(
        "*",
        F.array(*(_log_odds(*variant, toxic_share) for variant in variants)).alias(
            "scores"
        ),
    )
    significant_df = scored_df.filter(F.array_max("scores").isNotNull())
    rows = (
        significant_df.orderBy(F.array_max("scores").desc(), "token")
        .limit(max_tokens)
        .collect()
    )

    lexicon_rows = [row for row in rows if row.scores[0] is not None]
    toxic_oov_rate = 1 - sum(row.in_toxic for row in lexicon_rows) / (total_toxic + 1)
    clean_oov_rate = 1 - sum(row.in_clean for row in lexicon_rows) / (total_clean + 1)
    background = min(float(np.log(toxic_oov_rate / clean_oov_rate)), -MIN_WORD_PENALTY)
    hashes = np.array([row.token for row in rows], np.int64)
    scores = np.array([row.scores for row in rows], float).reshape(-1, len(variants))
    return [
        Lexicon(hashes, np.nan_to_num(variant_scores, nan=background), background)
        for variant_scores in scores.T
    ]


def _log_odds(n_toxic: Column, n_clean: Column, toxic_share: float) -> Column:
    """Return a token's confidence-weighted log-odds, or null if it is not significant.

    `toxic_share` is the fraction of all tokens that come from toxic text.
    """
    log_odds = F.log(
        (n_toxic / toxic_share + PRIOR_COUNT)
        / (n_clean / (1 - toxic_share) + PRIOR_COUNT)
    )

    def deviance(count: Column, expected_share: float) -> Column:
        weighted_log_ratio = count * F.log(
            count / ((n_toxic + n_clean) * expected_share)
        )
        return F.when(count > 0, 2 * weighted_log_ratio).otherwise(0.0)

    g_statistic = deviance(n_toxic, toxic_share) + deviance(n_clean, 1 - toxic_share)
    is_significant = (
        (log_odds >= MIN_LOG_ODDS) & (n_toxic > 1) & (g_statistic >= MIN_G_STATISTIC)
    )
    return F.when(
        is_significant,
        log_odds / (1 + F.exp((HALF_SURE_G_STATISTIC - g_statistic) / 4)),
    )


def _score_passages(
    sample_df: DataFrame, toxic_holdout: Lexicon, clean_holdout: Lexicon
) -> list[tuple]:
    """Collect the label, word count and passage scores of each sampled document."""

    def score_batch(docs: pa.StructArray) -> Columns:
        words = tokenize_lower_case(docs.field("text"))
        n_words = np.diff(words.offsets)
        is_toxic = np.repeat(
            docs.field("toxic").to_numpy(zero_copy_only=False), n_words
        )
        word_scores = np.where(
            is_toxic,
            _score_words(words, toxic_holdout),
            _score_words(words, clean_holdout),
        )
        text_idx, _, _, passage_scores = _find_passages(words, word_scores)
        offsets = pa.array(
            np.searchsorted(text_idx, np.arange(len(docs) + 1)), pa.int32()
        )
        return {
            "n_words": n_words,
            "scores": pa.ListArray.from_arrays(offsets, passage_scores),
        }

    labelled_text = F.struct(sanitised_text().alias("text"), "toxic")
    scored_df = with_computed_columns(
        sample_df, "n_words long, scores array<double>", score_batch, of=labelled_text
    )
    return sorted(map(tuple, scored_df.select("toxic", "n_words", "scores").collect()))


def _calibrate_model(
    lexicon: Lexicon, examples: list[tuple], base_rate: float
) -> ToxicityModel:
    is_toxic = np.array([toxic for toxic, _, _ in examples], bool)
    n_words = np.array([n for _, n, _ in examples], np.int64)
    n_passages = np.array([len(doc_scores) for _, _, doc_scores in examples], np.int64)
    scores = np.array([score for _, _, doc_scores in examples for score in doc_scores])
    doc_idx = parent_indices(n_passages)

    # Maximum likelihood fit on the clean documents' passages, plus one pseudo-observation of score 1.
    clean_scores = np.append(scores[~is_toxic[doc_idx]], 1.0)
    rate = len(clean_scores) / (n_words[~is_toxic].sum() + 1)
    model = ToxicityModel(
        lexicon,
        float(rate),
        float(1 / clean_scores.mean()),
        CalibrationCurve(base_rate),
    )
    if is_toxic.all() or not is_toxic.any():
        return model

    surprise = np.maximum(model.surprise(scores, n_words[doc_idx]), 0)
    total_surprise = segment_sums(surprise, lengths_to_offsets(n_passages))
    return model._replace(
        curve=_fit_calibration_curve(total_surprise, is_toxic, base_rate)
    )


def _fit_calibration_curve(
    surprise: np.ndarray, is_toxic: np.ndarray, base_rate: float
) -> CalibrationCurve:
    """Fit the curve by grid search, reweighting the sampled classes to match the base rate."""
    weights = np.where(
        is_toxic, base_rate / is_toxic.sum(), (1 - base_rate) / (~is_toxic).sum()
    )

    def log_likelihood(curve: CalibrationCurve) -> float:
        probability = curve.probability(surprise)
        return weights @ np.log(np.where(is_toxic, probability, 1 - probability))

    floors = base_rate * np.array([0.02, 0.05, 0.1, 0.2, 0.4, 1])
    grid = itertools.product(floors, np.arange(0.5, 5, 0.125), (2, 3, 5, 8))
    return max(itertools.starmap(CalibrationCurve, grid), key=log_likelihood)
