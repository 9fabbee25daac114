"""Unsupervised match probability model for individuals (Fellegi and Sunter, 1969).

Spark aggregates the candidate pairs into counts for the sixteen agreement patterns. These counts
are sufficient statistics for expectation-maximisation, so its iterations do not rescan the pairs.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel
from listweave.operators.attributes import (
    BIRTH_PLACE,
    ID_NUMBER,
    SharedAttributes,
    extract_attribute_values,
)
from listweave.operators.copies import DuplicateGroups
from listweave.operators.linkage import Linkage
from listweave.plans.learning.evidence import link_representatives
from listweave.rules import BirthTest
from listweave.schemas import INDIVIDUAL, PAIR_KEY
from listweave.sources.tables import read_lists
from listweave.workspace import materialize

logger = logging.getLogger(__name__)

AGREEMENTS = {
    "name": "name_distance = 0",
    "birth": "birth_agrees IS NOT NULL",
    "place": "places > 0",
    "number": "numbers > 0",
}

# Row n is the agreement vector for pattern n, where bit i encodes agreement i.
_PATTERNS = (np.arange(2 ** len(AGREEMENTS))[:, None] >> np.arange(len(AGREEMENTS))) & 1


@dataclass(frozen=True)
class AgreementModel:
    """Match prior ``p`` and agreement probabilities for matches (``m``) and non-matches (``u``)."""

    p: float = 0.5
    m: tuple[float, ...] = (0.9,) * len(AGREEMENTS)
    u: tuple[float, ...] = (0.1,) * len(AGREEMENTS)

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[int, int], iterations: int = 20
    ) -> "AgreementModel":
        """Run expectation-maximisation on the pair counts per pattern."""
        counts = np.array(
            [pattern_counts.get(pattern, 0) for pattern in range(len(_PATTERNS))]
        )

        def estimate_probs(weights: np.ndarray) -> tuple[float, ...]:
            return tuple(((weights @ _PATTERNS + 0.5) / (weights.sum() + 1)).tolist())

        model = cls()
        for _ in range(iterations if counts.any() else 0):
            match_counts = counts * model.posteriors()
            prior = float(match_counts.sum() / counts.sum())
            model = cls(
                prior,
                estimate_probs(match_counts),
                estimate_probs(counts - match_counts),
            )
        return model

    def posteriors(self) -> np.ndarray:
        """Return the posterior match probability for each pattern."""
        match_joint, non_match_joint = (
            prior * np.where(_PATTERNS, probs, np.subtract(1, probs)).prod(axis=1)
            for prior, probs in ((self.p, self.m), (1 - self.p, self.u))
        )
        return match_joint / (match_joint + non_match_joint)

    def probability(self, pattern: Column) -> Column:
        """Map a column of agreement patterns to match probabilities."""
        return F.lit(self.posteriors().tolist())[pattern]


def agreement_patterns(linkage: Linkage) -> tuple[DataFrame, DuplicateGroups]:
    """Return each ``link_representatives`` pair's agreement pattern, and the duplicate groups."""
    values = extract_attribute_values(
        linkage.records, places=BIRTH_PLACE, numbers=ID_NUMBER
    )
    (pairs, duplicate_groups), births, shared_attributes = run_in_parallel(
        values.sparkSession,
        lambda: link_representatives(linkage),
        lambda: linkage.births,
        lambda: SharedAttributes(values, ["places", "numbers"]),
    )
    dob_pairs = births.agreeing(pairs, BirthTest.OVERLAP)
    bitmask = " + ".join(
        f"if({cond}, {2**bit}, 0)" for bit, cond in enumerate(AGREEMENTS.values())
    )
    patterns = (
        shared_attributes.count(pairs)
        .join(
            dob_pairs.selectExpr(*PAIR_KEY, "true AS birth_agrees").distinct(),
            PAIR_KEY,
            "left",
        )
        .selectExpr("uk_id", "ofac_id", f"{bitmask} AS pattern")
    )
    return materialize(patterns, "patterns"), duplicate_groups


def unsupervised_match_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the agreement model and score every pair of individuals with similar names."""
    linkage = Linkage(read_lists(spark, tables_dir), types=[INDIVIDUAL])
    patterns, duplicate_groups = agreement_patterns(linkage)
    counts = (
        duplicate_groups.with_pair_count(patterns).groupBy("pattern").sum("pair_count")
    )
    model = AgreementModel.fit(dict(counts.collect()))
    logger.info("agreements %s: %s", list(AGREEMENTS), model)
    probability = model.probability(F.col("pattern")).alias("match_probability")
    return duplicate_groups.expand_pairs(patterns).select(
        "uk_id", "ofac_id", probability
    )
