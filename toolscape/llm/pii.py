"""Detect and redact PII using fixed rules and a span classifier trained by weak supervision."""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, make_valid_utf8

from toolscape.llm.documents import text_or_empty
from toolscape.llm.label_model import LabelModel, fit_label_model
from toolscape.llm.linear import (
    MAX_FEATURE_VALUES,
    Features,
    LinearScorer,
    constant_scorer,
    fit_scorer,
    hashed,
    sample_distinct,
)
from toolscape.llm.pii_labellers import (
    LABELLERS,
    Mention,
    extract_mention,
    apply_labellers,
)
from toolscape.llm.pii_patterns import Span, find_candidate_spans
from toolscape.llm.tasks import with_computed
from toolscape.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.6
_NUM_HASHED_FEATURES = 2**18
_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, `end`: int, certain: boolean>>"
)


@dataclass(frozen=True)
class PiiModel:
    """A label model of estimated labeller accuracies, and the span classifier trained on its posterior labels."""

    labels: LabelModel
    scorer: LinearScorer


def fit_pii(
    docs: DataFrame,
    max_examples: int = 50_000,
    penalty: float = 1.0,
    max_values: int = MAX_FEATURE_VALUES,
) -> PiiModel:
    """Train a PII model on the candidate spans in the ``text`` of unlabelled documents.

    Labeller accuracies are estimated from the votes on all candidates. The classifier's shape and context
    weights are fitted to the posterior labels of at most ``max_examples`` distinct candidates that received
    a vote, or fewer if they exceed ``max_values`` feature values. The votes are excluded from the training
    features to avoid label leakage, and are added afterwards with the label model's weights. The classifier
    can therefore break ties and override a weak vote, while span kinds absent from the corpus are still
    scored by their votes.
    """

    def featurise_candidates(text: str) -> tuple[list]:
        mentions = (extract_mention(text, span) for span in find_candidate_spans(text))
        return (
            [
                (apply_labellers(mention), _hash_mention_features(mention))
                for mention in mentions
            ],
        )

    schema = "found array<struct<votes: array<tinyint>, clues: array<int>>>"
    with scratch_scope(docs.sparkSession):
        candidates = materialize(
            with_computed(docs, text_or_empty(), featurise_candidates, schema).select(
                inline("found")
            )
        )
        label_model = fit_label_model(candidates, col("votes"), list(LABELLERS))
        labelled = candidates.withColumn(
            "target", label_model.posterior(col("votes"))
        ).filter("target != 0.5")
        examples = sample_distinct(labelled, max_examples)
        initial_scorer = constant_scorer(len(LABELLERS) + _NUM_HASHED_FEATURES, 0.5)
        featurise = partial(_build_features, [])
        scorer = fit_scorer(
            examples,
            col("clues"),
            featurise,
            initial_scorer,
            penalty,
            max_values,
            fit_bias=False,
        )
    return PiiModel(
        label_model,
        LinearScorer(
            scorer.weights + np.pad(label_model.weights, (0, _NUM_HASHED_FEATURES)),
            scorer.bias,
        ),
    )


def find_pii(
    docs: DataFrame, model: PiiModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of the PII in each full text, sorted by start.

    All fixed-rule matches for e-mail addresses, IP addresses, cards and phones are included and marked
    ``certain``; ties on start follow that order. Other candidates are included if their classifier probability
    is at least ``threshold``, unless they overlap a ``certain`` span or an earlier or longer accepted span.

    Null and empty texts have no spans. Rows, including duplicates, are processed independently without a
    shuffle, so empty input gives empty output. Other columns are preserved, except an existing ``spans``.
    """
    scorer = model.scorer
    return with_computed(
        docs,
        text_or_empty(),
        lambda text: (_spans(text, scorer, threshold),),
        _SPANS_SCHEMA,
    )


def redact_pii(
    docs: DataFrame, model: PiiModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Replace the spans that ``find_pii`` detects in ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's placeholder. Everything else, including null text,
    is unchanged.
    """
    scorer = model.scorer

    def redact(text: str | None) -> tuple[str | None]:
        return (text and _redact_spans(text, _spans(text, scorer, threshold)),)

    return with_computed(docs, make_valid_utf8("text"), redact, "text string")


def _hash_mention_features(mention: Mention) -> list[int]:
    """Return hashed feature indices for a mention's shape, length and context words, each crossed with its kind."""
    shape = re.sub(
        "[A-Z]+", "A", re.sub("[a-z]+", "a", re.sub(r"\d", "9", mention.value))
    )
    feature_names = [f"shape {shape}", f"length {len(mention.value)}"]
    feature_names += [f"before {word}" for word in mention.before] + [
        f"after {word}" for word in mention.after
    ]
    return [
        len(LABELLERS) + hashed(f"{mention.kind} {name}", _NUM_HASHED_FEATURES)
        for name in feature_names
    ]


def _build_features(votes: list[int], clues: list[int]) -> Features:
    return np.array([*range(len(votes)), *clues], np.int32), np.array(
        votes + [1] * len(clues), np.float32
    )


def _spans(text: str, scorer: LinearScorer, threshold: float) -> list[Span]:
    candidates = find_candidate_spans(text)
    accepted = []
    covered = bytearray(len(text) if candidates else 0)
    uncertain = sorted(
        (span for span in candidates if not span.certain),
        key=lambda span: (span.start, -span.end),
    )
    for span in [span for span in candidates if span.certain] + uncertain:
        if span.certain or (
            covered.find(1, span.start, span.end) < 0
            and _score_span(text, span, scorer) >= threshold
        ):
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            accepted.append(span)
    return sorted(accepted, key=lambda span: span.start)


def _score_span(text: str, span: Span, scorer: LinearScorer) -> float:
    mention = extract_mention(text, span)
    return scorer.probability(
        _build_features(apply_labellers(mention), _hash_mention_features(mention))
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
