"""Match probability model trained on analyst verdicts, as an alternative to rule-based ranking."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel
from listweave.operators.copies import DuplicateGroups
from listweave.operators.frames import union_all
from listweave.operators.linkage import Linkage
from listweave.operators.reviews import map_reviews_to_representatives, verdicts
from listweave.plans.learning.evidence import feature_names, build_pair_features
from listweave.schemas import PAIR_KEY
from listweave.sources.tables import read_lists, read_table
from listweave.workspace import materialize, scratch_path

logger = logging.getLogger(__name__)

TRAINING_CUTOFF = datetime(2024, 3, 1, tzinfo=UTC)

PRIOR_PRECISION = 1.0
"""L2 regularization strength, equivalent to a standard normal prior on each coefficient."""


@dataclass(frozen=True)
class HoldoutMetrics:
    """Evaluation metrics for predicted probabilities on the holdout set."""

    pairs: int
    area_under_roc: float | None
    mean_squared_error: float | None


def fit_match_model(features: DataFrame, reviews: DataFrame) -> PipelineModel:
    """Fit a logistic regression on a ``build_pair_features`` table, using verdicts as labels.

    Pairs with the same features and label are aggregated into one weighted row. Each class gets a
    pseudo-observation of weight 0.5, so the model can be fitted even if a class has no reviews.
    """
    feature_cols = feature_names(features)
    examples = (
        features.join(verdicts(reviews), ["uk_id", "ofac_id"])
        .groupBy(*feature_cols, F.expr("double(verdict) AS label"))
        .agg(F.expr("double(count(*)) AS weight"))
    )
    synthetic = features.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) label", "0.5D weight"
    )
    training = materialize(union_all([examples, synthetic]).fillna(0.0), "training")
    regression = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_PRECISION / training.agg(F.sum("weight")).first()[0],
        standardization=False,
        tol=1e-4,
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    return Pipeline(stages=[assembler, regression]).fit(training)


def score_pairs(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``match_probability`` to a ``build_pair_features`` table.

    Scoring uses a column expression because a newly fitted model references its SparkSession and
    cannot always be serialized to the executors.
    """
    assembler, regression = model.stages
    weights = zip(
        assembler.getInputCols(),
        regression.coefficients.toArray().tolist(),
        strict=True,
    )
    log_odds = sum(
        (F.col(name) * weight for name, weight in weights), F.lit(regression.intercept)
    )
    return features.withColumn("match_probability", 1 / (1 + F.exp(-log_odds)))


def _score_all(
    model: PipelineModel, features: DataFrame, groups: DuplicateGroups
) -> DataFrame:
    return groups.expand_pairs(
        score_pairs(model, features).select(*PAIR_KEY, "match_probability")
    )


def score_with_saved_model(
    spark: SparkSession, tables_dir: str, model_path: str
) -> DataFrame:
    """Score every candidate pair with a previously saved model, without retraining."""
    features, duplicate_groups = build_pair_features(
        Linkage(read_lists(spark, tables_dir))
    )
    return _score_all(PipelineModel.load(model_path), features, duplicate_groups)


def evaluate_predictions(scored: DataFrame) -> HoldoutMetrics:
    """Compute the ROC AUC and mean squared error of ``match_probability`` against ``verdict``."""
    labelled = scored.selectExpr("match_probability", "double(verdict) AS label")
    count, mse, has_both_classes = labelled.selectExpr(
        "count(*)", "avg(pow(match_probability - label, 2))", "min(label) < max(label)"
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="match_probability")
    return HoldoutMetrics(
        count, evaluator.evaluate(labelled) if has_both_classes else None, mse
    )


def learned_match_probability(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on reviews before ``cutoff`` and predict the match probability of each candidate pair.

    The model is saved as ``match_model`` under ``output``. Pairs first decided at or after the
    cutoff are flagged ``held_out``, and the evaluation metrics for them are logged.
    """
    reviews = read_table(spark, tables_dir, "match_reviews")
    features, duplicate_groups = build_pair_features(
        Linkage(read_lists(spark, tables_dir))
    )
    train_reviews = reviews.where(F.col("reviewed_at") < cutoff)
    model = fit_match_model(
        features, map_reviews_to_representatives(train_reviews, duplicate_groups)
    )

    def score_and_evaluate() -> DataFrame:
        held_out = F.coalesce(F.col("first_decided_at") >= cutoff, F.lit(False))
        scored = materialize(
            _score_all(model, features, duplicate_groups)
            .join(verdicts(reviews), ["uk_id", "ofac_id"], "left")
            .select(
                *PAIR_KEY, "match_probability", held_out.alias("held_out"), "verdict"
            ),
            "scored",
        )
        logger.info("%s", evaluate_predictions(scored.where("held_out")))
        return scored.drop("verdict")

    def save_model() -> None:
        model.write().overwrite().save(
            f"{output or scratch_path(spark, 'learned')}/match_model"
        )

    scored, _ = run_in_parallel(spark, score_and_evaluate, save_model)
    return scored
