"""Detection and redaction of personal data (PII) with a weakly supervised classifier.

Noisy labelers vote on every candidate span in the corpus. Spark counts the distinct patterns of
votes and traits, of which there are a few thousand at most. From those counts,
expectation-maximisation estimates each labeler's reliability for each kind, and from that the
probability that each pattern is personal data. These soft labels train the final classifier, so no
manual labels are needed (Dawid and Skene, 1979; Ratner et al., 2016).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listweave.llm.batches import map_each_text
from listweave.llm.frames import get_unused_column_name, with_struct_fields
from listweave.llm.learning import fit_logistic, logit, sigmoid
from listweave.llm.span_labelers import KINDS, LABELERS, candidates

Span = tuple[str, int, int, bool]

_SPANS_DDL = "array<struct<kind string, start bigint, end bigint, base boolean>>"
_PATTERNS_DDL = "array<struct<kind string, votes array<int>, traits array<string>>>"
_KIND_ORDER = {kind: index for index, kind in enumerate(KINDS)}

_PRIOR_RELIABILITY = 0.85
_PRIOR_VOTES = 20
_RELIABILITY_RANGE = (0.55, 0.99)
_NO_VOTE_PROBABILITY = 0.02
_EM_STEPS = 100


@dataclass(frozen=True)
class SpanModel:
    """Classifier weights by feature, and estimated reliabilities by (kind, labeler)."""

    weights: dict[str, float]
    reliabilities: dict[tuple[str, str], float]
    min_probability: float = 0.6

    def accepts(self, kind: str, votes: Sequence[int], traits: Sequence[str]) -> bool:
        """Return whether a candidate's predicted probability is at least ``min_probability``."""
        log_odds = sum(
            self.weights.get(name, 0.0) for name in _build_features(kind, votes, traits)
        )
        return log_odds >= logit(self.min_probability)


def _build_features(
    kind: str, votes: Sequence[int], traits: Sequence[str]
) -> list[str]:
    vote_features = [
        f"{labeler} {vote:+d}"
        for labeler, vote in zip(LABELERS, votes, strict=True)
        if vote
    ]
    shared_features = vote_features or ["no vote"]
    return [
        *shared_features,
        *(f"{kind}: {feature}" for feature in (*shared_features, *traits)),
    ]


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and the probability that each pattern is positive.

    Args:
        votes: A matrix of 1, -1 or 0 (abstain), with a row per pattern and a column per labeler.
        counts: The number of occurrences of each pattern.
    """
    vote_mask = np.abs(votes)
    # Ignore single-vote patterns: with no other vote to compare, they say nothing about accuracy.
    overlap_counts = counts * (vote_mask.sum(axis=1) > 1)
    reliability = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_EM_STEPS):
        positive_prob = sigmoid(votes @ logit(reliability))[:, None]
        expected_correct = overlap_counts @ (
            vote_mask * np.where(votes > 0, positive_prob, 1 - positive_prob)
        )
        estimate = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            overlap_counts @ vote_mask + _PRIOR_VOTES
        )
        reliability = np.clip(estimate, *_RELIABILITY_RANGE)
    positive_prob = sigmoid(votes @ logit(reliability))
    return reliability, np.where(
        vote_mask.any(axis=1), positive_prob, _NO_VOTE_PROBABILITY
    )


def _extract_vote_patterns(text: str) -> list[tuple[str, Sequence[int], Sequence[str]]]:
    return [
        (candidate.kind, candidate.votes, candidate.traits)
        for candidate in candidates(text)
    ]


def train_span_model(documents: DataFrame, text: str = "text") -> SpanModel:
    """Train on the candidate spans of all documents. With no candidates, the model accepts nothing."""
    votes_df = documents.select(
        F.inline_outer(map_each_text(_extract_vote_patterns, text, _PATTERNS_DDL))
    )
    patterns = sorted(
        votes_df.where("kind IS NOT NULL").groupBy(votes_df.columns).count().collect()
    )
    if not patterns:
        return SpanModel({}, {})
    kinds, votes, counts = (
        np.array([row[field] for row in patterns])
        for field in ("kind", "votes", "count")
    )
    soft_labels = np.empty(len(patterns))
    reliabilities = {}
    for kind in KINDS:
        kind_mask = kinds == kind
        reliability, soft_labels[kind_mask] = estimate_reliabilities(
            votes[kind_mask], counts[kind_mask]
        )
        reliabilities |= {
            (kind, labeler): float(r)
            for labeler, r in zip(LABELERS, reliability, strict=True)
        }

    feature_sets = [set(_build_features(*pattern[:3])) for pattern in patterns]
    feature_names = sorted(set().union(*feature_sets))
    features = np.array(
        [
            [name in feature_set for name in feature_names]
            for feature_set in feature_sets
        ],
        float,
    )
    # Log-scale the counts so that common capitalised phrases don't outweigh the rare patterns.
    weights = fit_logistic(features, soft_labels, np.log2(1 + counts), penalty=0.1)
    return SpanModel(
        dict(zip(feature_names, weights.tolist(), strict=True)), reliabilities
    )


def spans_in(text: str, model: SpanModel) -> list[Span]:
    """Return all base spans, plus accepted candidates not fully covered by earlier spans."""
    spans, covered = [], bytearray(len(text))
    for kind, start, end, is_base, votes, traits in candidates(text):
        if is_base or (
            covered.find(0, start, end) >= 0 and model.accepts(kind, votes, traits)
        ):
            covered[start:end] = b"\1" * (end - start)
            spans.append((kind, start, end, is_base))
    return sorted(spans, key=lambda span: (_KIND_ORDER[span[0]], span[1]))


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``, merging overlapping spans."""
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(
    documents: DataFrame, model: SpanModel, text: str = "text"
) -> DataFrame:
    """Add a ``spans`` array, sorted by kind and then start; it is empty for null or empty text.

    Each span has a ``kind``, ``start`` and ``end`` (exclusive) offsets in code points, and a
    ``base`` flag for fixed-pattern matches, which are kept regardless of the model's prediction.
    """
    spans = map_each_text(partial(spans_in, model=model), text, _SPANS_DDL)
    return with_struct_fields(documents, F.struct(spans.alias("spans")))


def redact_personal_data(
    documents: DataFrame, model: SpanModel, text: str = "text"
) -> DataFrame:
    """Redact personal data in the ``text`` column. Nulls and texts with no matches are unchanged."""

    def redact_or_none(content: str) -> str | None:
        spans = spans_in(content, model)
        return redact(content, spans) if spans else None

    redacted_col = get_unused_column_name(documents, "redacted")
    fields = F.struct(map_each_text(redact_or_none, text, "string").alias(redacted_col))
    return (
        with_struct_fields(documents, fields)
        .withColumn(text, F.coalesce(redacted_col, text))
        .drop(redacted_col)
    )
