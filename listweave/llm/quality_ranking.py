"""A document quality classifier trained on pairwise preferences.

In the Bradley-Terry model, the probability that one document is preferred to another is the
sigmoid of the difference between their *strengths*. Strength is linear in the text features, so
the weights are fitted by minimizing logistic loss on feature differences. Strengths are only
defined up to an additive constant, so the decision threshold is set at a corpus quantile.
"""

import string
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listweave.llm.batches import map_each_text
from listweave.llm.frames import bounded_sample, with_struct_fields
from listweave.llm.learning import Adam, fit_logistic, logit, sigmoid
from listweave.workspace import materialize

SCORE_THRESHOLD = 0.3

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    " ",
    "\n",
    ".",
    ",",
    "!?",
    "#*$%&",
    "|",
    "<>{}[]=_/\\",
)
_CLASS_MEMBERS = np.array(
    [[chr(byte) in members for byte in range(256)] for members in _CHARACTER_CLASSES],
    np.float32,
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 8
_WORD_BUCKETS = 512
_PAIRS_PER_DOCUMENT = 20
_STEPS, _RATE, _PENALTY = 300, 0.05, 1e-3
_BINS_PER_UNIT = 100


def _duplicate_ratio(values: np.ndarray) -> float:
    sorted_values = np.sort(values)
    return np.count_nonzero(sorted_values[1:] == sorted_values[:-1]) / max(
        len(values), 1
    )


def text_features(text: str) -> np.ndarray:
    """Extract character class ratios, length and repetition stats, and hashed word frequencies."""
    raw = text.encode()
    words = raw.lower().split()
    lines = [line for line in raw.split(b"\n") if line]
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    n_bytes = max(len(raw), 1)
    n_words = max(len(words), 1)
    byte_counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    buckets = np.bincount(hashes % _WORD_BUCKETS, minlength=_WORD_BUCKETS)
    bigram_hashes = hashes[1:] * 1009 + hashes[:-1]
    stats = [
        np.log1p(len(words)) / 10,
        np.log1p(len(raw) / n_words) / 10,
        max(buckets.max() - 1, 0) / n_words,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / n_words,
        _duplicate_ratio(hashes),
        _duplicate_ratio(bigram_hashes),
        _duplicate_ratio(bigram_hashes[2:] * 1013 + bigram_hashes[:-2]),
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]
    features = np.concatenate(
        [_CLASS_MEMBERS @ byte_counts / n_bytes, stats, buckets / n_words]
    )
    return np.sqrt(features, dtype=np.float32)


def sample_preference_pairs(
    is_good: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each document with several of the opposite label; return winner and loser indices."""
    rng = np.random.default_rng(seed)
    indices = np.arange(len(is_good))
    good, bad = (
        np.repeat(indices[mask], _PAIRS_PER_DOCUMENT) for mask in (is_good, ~is_good)
    )
    winners = np.concatenate([good, rng.choice(good, len(bad))])
    return winners, np.concatenate([rng.choice(bad, len(good)), bad])


def fit_bradley_terry(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> np.ndarray:
    """Fit feature weights to preference pairs by L2-regularized maximum likelihood."""
    scales = np.ones(features.shape[1], np.float32)
    scales[:_NUM_STATISTICS] /= features[:, :_NUM_STATISTICS].std(axis=0) + 0.05
    weights = np.zeros_like(scales)
    optimizer = Adam({"weights": weights}, _RATE, _STEPS)
    for _ in range(_STEPS):
        strengths = features @ (weights * scales)
        errors = sigmoid(strengths[losers] - strengths[winners]) / len(winners)
        loser_err, winner_err = (
            np.bincount(idx, errors, len(features)) for idx in (losers, winners)
        )
        gradient = (loser_err - winner_err).astype(np.float32) @ features * scales
        optimizer.step({"weights": gradient + _PENALTY * weights})
    return weights * scales


def _strength(weights: np.ndarray, text: str) -> Column:
    return map_each_text(
        lambda content: float(text_features(content) @ weights), text, "double"
    )


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and the strength threshold that rejects ``reject_share`` of the corpus."""

    weights: np.ndarray
    threshold: float
    reject_share: float
    slope: float


class _StrengthHistogram:
    """A fine-grained histogram of document strengths across the full corpus."""

    def __init__(self, documents: DataFrame, strength: Column) -> None:
        binned = documents.select(F.floor(strength * _BINS_PER_UNIT).alias("bin"))
        bins, counts = np.array(sorted(binned.groupBy("bin").count().collect())).T
        midpoints = (bins[:-1] + 1 + bins[1:]) / 2
        self._cuts = (
            np.concatenate([bins[:1] - 1, midpoints, bins[-1:] + 2]) / _BINS_PER_UNIT
        )
        self._shares = np.concatenate([[0], np.cumsum(counts)]) / counts.sum()

    def quantile(self, fraction: float) -> float:
        """Return the threshold closest to the ``fraction`` quantile, without splitting ties."""
        return float(self._cuts[np.abs(self._shares - fraction).argmin()])

    def best_share(self, strengths: np.ndarray, is_good: np.ndarray) -> float:
        """Return the rejection rate with the fewest errors; ties use the most central threshold."""
        n_below = [
            np.searchsorted(np.sort(strengths[mask]), self._cuts)
            for mask in (is_good, ~is_good)
        ]
        errors = n_below[0] - n_below[1]
        is_best = errors == errors.min()
        cutoffs = self._cuts[is_best]
        return float(
            self._shares[is_best][
                np.abs(cutoffs - (cutoffs[0] + cutoffs[-1]) / 2).argmin()
            ]
        )


def _sample_labelled_features(
    documents: DataFrame, labels: DataFrame, max_per_label: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and boolean labels for up to ``max_per_label`` documents per class."""
    votes = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("vote"))
    )
    majority = votes.where("vote <> 0.5").selectExpr("doc_id", "vote > 0.5 AS good")
    matched = materialize(
        majority.join(documents.select("doc_id").distinct(), "doc_id"), "labels"
    )
    good, bad = (
        bounded_sample(matched.where(cond), max_per_label)
        for cond in ("good", "NOT good")
    )
    sample = (
        documents.join(F.broadcast(good.union(bad)), "doc_id")
        .groupBy("doc_id", "good")
        .agg(F.min("text").alias("text"))
        .select(
            "doc_id",
            "good",
            map_each_text(text_features, "text", "array<float>").alias("x"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    features = sample["x"].combine_chunks().flatten().to_numpy()
    return (
        features.reshape(-1, _NUM_STATISTICS + _WORD_BUCKETS),
        sample["good"].to_numpy(),
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_per_label: int = 4000,
) -> QualityModel:
    """Fit weights on labelled documents and select a threshold from the full corpus.

    Args:
        documents: ``doc_id`` and ``text``. Strength depends only on the text.
        labels: ``doc_id`` and ``quality``; a document labelled 1 is preferred to one labelled 0.
            Multiple labels are resolved by majority vote; ties and nulls are ignored. If either
            class is missing, there are no preference pairs and the model keeps every document.
        reject_share: The fraction of the corpus to reject. Defaults to the fraction that
            misclassifies the fewest labelled documents.
        max_per_label: Maximum number of documents per class used to fit the weights.
    """
    documents = documents.select("doc_id", "text")
    features, is_good = _sample_labelled_features(documents, labels, max_per_label)
    if is_good.all() or not is_good.any():
        return QualityModel(
            np.zeros(features.shape[1], np.float32), float(logit(SCORE_THRESHOLD)), 0, 1
        )
    weights = fit_bradley_terry(features, *sample_preference_pairs(is_good))
    histogram = _StrengthHistogram(documents, _strength(weights, "text"))
    strengths = features @ weights
    fraction = (
        histogram.best_share(strengths, is_good)
        if reject_share is None
        else reject_share
    )
    threshold = histogram.quantile(fraction)
    [slope] = fit_logistic(
        (strengths - threshold)[:, None], is_good, np.ones(len(is_good)), penalty=1
    )
    return QualityModel(weights, threshold, fraction, max(float(slope), 0.1))


def score_quality(
    documents: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add ``strength``, ``score`` (between 0 and 1, increasing with strength) and ``predicted``.

    The score equals ``SCORE_THRESHOLD`` at the model's threshold; ``predicted`` is 1 at or above
    it and 0 otherwise. Identical texts get identical scores, and null text is treated as empty.
    """
    scored = with_struct_fields(
        documents, F.struct(_strength(model.weights, text).alias("strength"))
    )
    log_odds = model.slope * (F.col("strength") - model.threshold) + float(
        logit(SCORE_THRESHOLD)
    )
    scored = scored.withColumn("score", 1 / (1 + F.exp(-log_odds)))
    return scored.withColumn(
        "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
    )
