"""Weakly supervised quality classifier: a linear scorer trained on labels aggregated from heuristic votes."""

import string
import zlib
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, log, when

from toolscape.llm.documents import text_or_empty
from toolscape.llm.label_model import ABSTAIN, NO, YES, LabelModel, fit_label_model
from toolscape.llm.linear import (
    MAX_FEATURE_VALUES,
    Features,
    LinearScorer,
    constant_scorer,
    fit_scorer,
    hashed,
    sample_distinct,
)
from toolscape.llm.tasks import with_computed
from toolscape.llm.text_statistics import ratio_or_zero, with_statistics

_DIMENSION = 2**18
# Maps each byte to its character class for word shape features. All non-ASCII bytes are treated as letters.
_CHAR_CLASS_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"9" * 10 + b"a" * (26 + 128),
)


@dataclass(frozen=True)
class QualityModel:
    """The label model (estimated labeller accuracies) and the scorer trained on its posterior labels."""

    labels: LabelModel
    scorer: LinearScorer


def standard_labellers() -> dict[str, Column]:
    """Return overlapping labelling functions over ``with_statistics`` columns. ``YES`` means good; null abstains."""
    symbol_ratio = ratio_or_zero("n_symbols", "n_words")
    uppercase_ratio = ratio_or_zero("n_capitals", "word_chars")
    non_letter_ratio = ratio_or_zero("n_non_letters", "word_chars")
    mean_word_length = ratio_or_zero("word_chars", "n_words")
    dup_line_ratio = ratio_or_zero("n_dup_lines", "n_lines")
    sentence_end_ratio = ratio_or_zero("n_sentence_ends", "n_words")
    # Herdan's index. Unlike the type-token ratio, it is nearly independent of text length.
    lexical_diversity = log(col("n_distinct_words") + 2) / log(col("n_words") + 2)
    has_min_words = col("n_words") >= 5
    is_plain = (symbol_ratio < 0.03) & (uppercase_ratio < 0.2)
    is_diverse = (lexical_diversity > 0.85) & (dup_line_ratio < 0.4)
    return {
        "nearly_empty": when(col("word_chars") < 3, NO),
        "many_symbols": when(symbol_ratio > 0.1, NO),
        "shouting": when(has_min_words & (uppercase_ratio > 0.4), NO),
        "few_letters": when(has_min_words & (non_letter_ratio > 0.25), NO),
        "repeated_lines": when(dup_line_ratio >= 0.4, NO),
        "poor_vocabulary": when(lexical_diversity < 0.75, NO),
        "odd_word_length": when(~mean_word_length.between(2, 15), NO),
        "no_sentences": when(
            (col("n_words") >= 100) & (sentence_end_ratio < 0.005), NO
        ),
        "plain_and_varied": when(has_min_words & is_plain & is_diverse, YES),
        "whole_sentences": when(
            sentence_end_ratio.between(0.02, 0.35)
            & (non_letter_ratio < 0.08)
            & is_diverse,
            YES,
        ),
        "running_text": when(
            (col("n_words") >= 50) & is_plain & (lexical_diversity > 0.9), YES
        ),
    }


def fit_quality(
    docs: DataFrame,
    labellers: Mapping[str, Column] | None = None,
    max_examples: int = 10_000,
    penalty: float = 0.02,
    max_values: int = MAX_FEATURE_VALUES,
) -> QualityModel:
    """Fit a quality model on the ``text`` column of unlabelled documents.

    Labeller accuracies are estimated from the votes on all rows. The scorer is trained on the posterior
    labels of up to ``max_examples`` distinct texts, excluding those with no votes. The sample is reduced
    further if it exceeds ``max_values`` feature values. With no votes at all, the scorer accepts every text.
    """
    labellers = labellers or standard_labellers()
    votes = array(*(coalesce(vote, lit(ABSTAIN)) for vote in labellers.values()))
    texts_df = docs.select(text_or_empty().alias("text"))
    label_model = fit_label_model(with_statistics(texts_df), votes, list(labellers))
    # explode() blocks pushdown of the filter below, which would recompute the statistics for each vote.
    votes_df = with_statistics(sample_distinct(texts_df, max_examples)).withColumn(
        "votes", explode(array(votes))
    )
    train_df = votes_df.withColumn(
        "target", label_model.posterior(col("votes"))
    ).filter("target != 0.5")
    scorer = fit_scorer(
        train_df,
        col("text"),
        text_features,
        constant_scorer(_DIMENSION, 0.9),
        penalty,
        max_values,
    )
    return QualityModel(label_model, scorer)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (the probability that the full text is high quality) and ``kept`` (``score >= threshold``).

    Null and blank texts score 0. Rows, including duplicates, are scored independently without a shuffle,
    so empty input gives empty output. Existing columns with either name are replaced; others are preserved.
    """
    scorer = model.scorer

    def score_text(text: str) -> tuple[float]:
        return (scorer.probability(text_features(text)) if text.strip() else 0.0,)

    return with_computed(docs, text_or_empty(), score_text, "score double").withColumn(
        "kept", col("score") >= threshold
    )


def text_features(text: str) -> Features:
    """Extract hashed features: word and word shape frequencies, the all-caps ratio and three repetition ratios.

    A word shape collapses each run of uppercase letters, lowercase letters, digits or any other repeated
    character into one symbol, so ``Hello!!`` becomes ``Aa!``.
    """
    word_hashes = np.fromiter(map(zlib.crc32, text.lower().encode().split()), np.uint32)
    char_classes = np.frombuffer(
        f" {text}".encode().translate(_CHAR_CLASS_TABLE), np.uint8
    )
    shape_counts = Counter(
        char_classes[1:][char_classes[1:] != char_classes[:-1]].tobytes().split()
    )
    unique_hashes, counts = np.unique(word_hashes, return_counts=True)
    lines = list(filter(str.strip, text.split("\n")))
    n_words = max(len(word_hashes), 1)
    named_features = {
        f"shape {shape}": count / n_words for shape, count in shape_counts.items()
    } | {
        "capitals": sum(map(str.isupper, text.split())) / n_words,
        "repeated neighbour": np.count_nonzero(word_hashes[1:] == word_hashes[:-1])
        / n_words,
        "repeated word": (len(word_hashes) - len(unique_hashes)) / n_words,
        "repeated line": (len(lines) - len(set(lines))) / max(len(lines), 1),
    }
    indices = np.concatenate(
        [
            unique_hashes % _DIMENSION,
            [hashed(name, _DIMENSION) for name in named_features],
        ]
    )
    return indices.astype(np.int32), np.concatenate(
        [counts / n_words, list(named_features.values())], dtype=np.float32
    )
