"""Active learning: select the unreviewed pairs that are most informative for the match model.

In logistic regression, how much a verdict reduces the coefficient variance depends on the pair's
features and probability but not on the verdict itself (Schein and Ungar, "Active learning for
logistic regression", 2007). Several batches can therefore be planned ahead: each selects the pairs
that most reduce the model's uncertainty over all candidates, assuming that all earlier pairs
have been reviewed. Rerunning with new verdicts refits the model and rebuilds the queue.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel
from listweave.functions.text import parse_id
from listweave.operators.linkage import Linkage
from listweave.operators.ranking import top_per_key
from listweave.operators.reviews import map_reviews_to_representatives, verdicts
from listweave.plans.learning.evidence import feature_names, build_pair_features
from listweave.plans.learning.match_model import (
    PRIOR_PRECISION,
    fit_match_model,
    score_pairs,
)
from listweave.schemas import PAIR_KEY
from listweave.sources.tables import read_lists, read_table
from listweave.workspace import materialize

_QUEUE_DDL = "batch_no int, place int, kind bigint, turn int, expected_gain double"


@dataclass
class _CoefficientUncertainty:
    """The coefficient covariance and the candidates' mean Fisher information (``relevance``)."""

    covariance: np.ndarray
    relevance: np.ndarray

    def gains(self, directions: np.ndarray) -> np.ndarray:
        """Return, for each row, the expected reduction in mean log loss from one verdict."""
        leverage = directions @ self.covariance
        reduction = np.sum(leverage @ self.relevance * leverage, axis=1)
        return reduction / (1 + np.sum(leverage * directions, axis=1)) / 2

    def add_verdict(self, direction: np.ndarray) -> None:
        """Apply the rank-one covariance update for one verdict on a pair with this direction."""
        leverage = self.covariance @ direction
        correction = np.outer(leverage, leverage) / (1 + leverage @ direction)
        self.covariance = self.covariance - correction


def _fisher_information(pairs: DataFrame, num_terms: int) -> np.ndarray:
    """Compute the pairs' Fisher information: the sum of the outer products of their directions."""
    cells = (
        pairs.groupBy("direction")
        .count()
        .selectExpr("*", "posexplode(direction) AS (row, left)")
        .selectExpr("*", "posexplode(direction) AS (column, right)")
        .groupBy("row", "column")
        .agg(F.expr("sum(count * left * right)"))
    )
    matrix = np.zeros((num_terms, num_terms))
    for row, column, value in cells.collect():
        matrix[row, column] = value
    return matrix


def _pick(
    directions: np.ndarray,
    available: np.ndarray,
    uncertainty: _CoefficientUncertainty,
    count: int,
) -> Iterator[tuple[int, int, float]]:
    """Greedily select the highest-gain direction ``count`` times, or until no pairs remain.

    Yields its row index, the number of times it has been selected, and its gain. Each selection
    lowers the gain of similar directions, which keeps the selected pairs diverse.
    """
    selected = np.zeros_like(available)
    for _ in range(min(count, available.sum())):
        gains = np.where(selected < available, uncertainty.gains(directions), -np.inf)
        best_idx = int(gains.argmax())
        uncertainty.add_verdict(directions[best_idx])
        selected[best_idx] += 1
        yield best_idx, int(selected[best_idx]), float(gains[best_idx])


def plan_reviews(
    features: DataFrame, reviews: DataFrame, batches: int, batch_size: int
) -> DataFrame:
    """Plan ``batches`` of ``batch_size`` unreviewed pairs from a ``build_pair_features`` table.

    Pairs with identical features are grouped into one ``kind``. Selection runs over these groups,
    whose number is bounded by the feature space (below 160,000) regardless of the pair count.
    """
    spark = features.sparkSession
    id_cols = ["uk_id", "ofac_id"]
    terms = ["1", *feature_names(features)]
    scored = (
        score_pairs(fit_match_model(features, reviews), features)
        .withColumn(
            "doubt", F.expr("sqrt(match_probability * (1 - match_probability))")
        )
        .selectExpr(
            *PAIR_KEY,
            "match_probability",
            f"array({', '.join(f'doubt * {term}' for term in terms)}) AS direction",
            f"xxhash64({', '.join(PAIR_KEY)}) AS lot",
        )
    )
    scored = materialize(scored, "scored")
    unreviewed = scored.join(
        reviews.withColumn("uk_id", parse_id("uk_id")), id_cols, "anti"
    )
    unreviewed = unreviewed.withColumn("kind", F.xxhash64("direction"))
    groups, reviewed_fisher, total_fisher, candidate_count = run_in_parallel(
        spark,
        lambda: unreviewed.groupBy("kind", "direction")
        .count()
        .toArrow()
        .sort_by("kind"),
        lambda: _fisher_information(
            scored.join(verdicts(reviews), id_cols, "semi"), len(terms)
        ),
        lambda: _fisher_information(scored, len(terms)),
        scored.count,
    )
    covariance = np.linalg.inv(reviewed_fisher + PRIOR_PRECISION * np.eye(len(terms)))
    uncertainty = _CoefficientUncertainty(
        covariance, total_fisher / max(candidate_count, 1)
    )

    directions = (
        groups["direction"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(terms))
    )
    selections = _pick(
        directions, groups["count"].to_numpy(), uncertainty, batches * batch_size
    )
    queue = [
        (
            i // batch_size + 1,
            i % batch_size + 1,
            groups["kind"][row].as_py(),
            rank,
            gain,
        )
        for i, (row, rank, gain) in enumerate(selections)
    ]
    max_rank = max((rank for *_, rank, _ in queue), default=1)
    pool = top_per_key(unreviewed, ["kind"], ["lot"], max_rank).withColumnRenamed(
        "place", "turn"
    )
    planned = spark.createDataFrame(queue, _QUEUE_DDL).join(pool, ["kind", "turn"])
    output_cols = ["batch_no", "place", *PAIR_KEY, "match_probability", "expected_gain"]
    return planned.select(output_cols).orderBy("batch_no", "place")


def active_review_queue(
    spark: SparkSession, tables_dir: str, batches: int = 5, batch_size: int = 20
) -> DataFrame:
    """Return batches of the unreviewed candidates whose verdicts would most improve the model.

    Ids with identical records are deduplicated, since a verdict on one applies to all of them.
    """
    features, duplicates = build_pair_features(Linkage(read_lists(spark, tables_dir)))
    reviews = map_reviews_to_representatives(
        read_table(spark, tables_dir, "match_reviews"), duplicates
    )
    return plan_reviews(features, reviews, batches, batch_size)
