"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012)."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from toolscape.llm.documents import deduplicate_rows, text_or_empty
from toolscape.llm.linear import (
    MAX_FEATURE_VALUES,
    Features,
    LinearScorer,
    constant_scorer,
    fit_scorer,
    sample_distinct,
)
from toolscape.llm.tasks import sum_counts, with_computed
from toolscape.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.3
_SHORTEST, _LONGEST = 3, 6
_HASH_BITS = 20
_DIMENSION = 2**_HASH_BITS
# Fibonacci hashing: 2 ** 64 divided by the golden ratio, which distributes the product's high bits evenly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Cap each text's contribution to an n-gram count: repeats are informative, but one repetitive text must not dominate.
_MAX_COUNT_PER_TEXT = 3
# Feature selection: keep an n-gram only if its G statistic and absolute log-count ratio both reach these thresholds.
_MIN_G_STATISTIC = 15.1
_MIN_RATIO = 1.0
# Added to the text length when computing rates, so that one n-gram cannot dominate the score of a very short text.
_PADDING_CHARS = 500


@dataclass(frozen=True)
class ToxicityModel:
    """Log-count ratios of the hashed n-grams, and the linear classifier trained on the scaled features."""

    ratios: np.ndarray
    scorer: LinearScorer


def fit_toxicity(
    labelled_df: DataFrame,
    max_examples: int = 20_000,
    penalty: float = 1.0,
    max_values: int = MAX_FEATURE_VALUES,
) -> ToxicityModel:
    """Fit a toxicity model on a DataFrame with ``text`` and ``toxic`` columns.

    The ratios use all labelled texts. The classifier is fitted on a sample of at most ``max_examples`` texts,
    or fewer if the sample exceeds ``max_values`` feature values. Labels other than 0 and 1, including null,
    are ignored. Texts are deduplicated per label. With no labels, or only one class, the model gives every
    text the same score.
    """
    valid_df = labelled_df.filter(col("toxic").isin(0, 1))
    examples = valid_df.select(
        text_or_empty().alias("text"), col("toxic").cast("int").alias("target")
    )
    with scratch_scope(labelled_df.sparkSession):
        train_df = materialize(examples)
        ratios = log_count_ratios(
            sum_counts(
                deduplicate_rows(train_df), 2 * _DIMENSION, _accumulate_ngram_counts
            ).reshape(2, -1)
        )
        sample = sample_distinct(train_df, max_examples)
        initial_scorer = constant_scorer(_DIMENSION, 0.1)
        scorer = fit_scorer(
            sample,
            col("text"),
            partial(_build_features, ratios),
            initial_scorer,
            penalty,
            max_values,
        )
    return ToxicityModel(ratios, scorer)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, each text's toxicity probability, and ``predicted``: 1 at or above ``threshold``, else 0.

    The score depends only on the text. Null and empty texts score the same as a text with no selected n-grams.
    Rows, including duplicates, are scored independently without a shuffle, so empty input gives empty output.
    Existing ``score`` and ``predicted`` columns are overwritten; other columns pass through.
    """
    return _with_score(docs, "text", model).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving the input columns."""
    scored = _with_score(docs.select(struct("*").alias("row")), "row.text", model)
    return scored.filter(col("score") < threshold).select("row.*")


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-gram indices and counts of the lower-cased text, treating control characters as spaces."""
    chars = (
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        .clip(ord(" "))
        .astype(np.uint64)
    )
    hashes, indices = chars * _HASH_MULTIPLIER, []
    for length in range(2, _LONGEST + 1):
        hashes = (hashes[:-1] ^ chars[length - 1 :]) * _HASH_MULTIPLIER
        if length >= _SHORTEST:
            indices.append((hashes >> (64 - _HASH_BITS)).astype(np.int32))
    return np.unique(np.concatenate(indices), return_counts=True)


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute the log ratio of each n-gram's relative frequency in class 1 to class 0 from per-class counts.

    Smoothing splits one pseudo-count between the classes in proportion to their size. Ratios that are small
    or not statistically significant are set to 0.
    """
    class_shares = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_non_toxic, log_toxic = np.log(counts / class_shares + 1)
    expected = class_shares * counts.sum(axis=0).clip(1)
    g_statistic = 2 * (counts * np.log(counts.clip(1) / expected)).sum(axis=0)
    ratios = (log_toxic - log_non_toxic).astype(np.float32)
    return np.where(
        (g_statistic >= _MIN_G_STATISTIC) & (np.abs(ratios) >= _MIN_RATIO), ratios, 0
    )


def _accumulate_ngram_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
    for text, target in zip(batch["text"].to_pylist(), batch["target"].to_pylist()):
        indices, occurrences = ngram_counts(text)
        counts[target * _DIMENSION + indices] += occurrences.clip(
            max=_MAX_COUNT_PER_TEXT
        )


def _build_features(ratios: np.ndarray, text: str) -> Features:
    """Weight each ratio by log1p of its n-gram's rate per 1,000 characters, normalising for text length."""
    indices, counts = ngram_counts(text)
    selected = np.flatnonzero(ratios[indices])
    rates = 1000 * counts[selected] / (len(text) + _PADDING_CHARS)
    return indices[selected], (ratios[indices[selected]] * np.log1p(rates)).astype(
        np.float32
    )


def _with_score(df: DataFrame, text: str, model: ToxicityModel) -> DataFrame:
    def score_text(value: str) -> tuple[float]:
        return (model.scorer.probability(_build_features(model.ratios, value)),)

    return with_computed(df, text_or_empty(text), score_text, "score double")
