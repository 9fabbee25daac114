"""Classify names as entities or individuals, for screening requests with no type."""

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listweave.execution import repartition_scan
from listweave.functions.text import clean, words
from listweave.plans.learning.match_model import TRAINING_CUTOFF
from listweave.schemas import ENTITY, INDIVIDUAL, MATCHED_TYPES
from listweave.sources.tables import read_table
from listweave.workspace import materialize

logger = logging.getLogger(__name__)

_NUM_HASH_FEATURES = 2**16


def name_tokens(name_col: str) -> Column:
    """Tokenize a name, adding suffix, length, word count and punctuation tokens for unseen words."""
    name_words = words(name_col)
    return F.concat(
        name_words,
        F.transform(
            name_words, lambda word: F.concat(F.lit("-"), F.substring(word, -3, 3))
        ),
        F.transform(
            name_words, lambda word: F.concat(F.lit("length "), F.length(word))
        ),
        F.array(F.concat(F.lit("words "), F.size(name_words))),
        F.regexp_extract_all(name_col, F.lit(r"\p{Punct}"), 0),
    )


def fit_type_model(labelled: DataFrame) -> PipelineModel:
    """Fit naive Bayes in a single pass over ``name`` and ``type`` rows; class 1 is an entity.

    An example with no tokens is added for each class, so the model can be fitted on any input.
    """
    examples = labelled.select(
        name_tokens("name"), F.expr(f"double(type = '{ENTITY}')")
    )
    synthetic = labelled.sparkSession.range(0, 2, 1, 1).selectExpr(
        "array()", "double(id)"
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    training = examples.union(synthetic).toDF("tokens", "label")
    return Pipeline(stages=[hashing_tf, NaiveBayes()]).fit(training)


def predict_type(model: PipelineModel, names: DataFrame) -> DataFrame:
    """Add ``predicted_type`` to rows with a cleaned ``name``."""
    predictions = model.transform(names.withColumn("tokens", name_tokens("name")))
    label_expr = f"if(prediction = 1, '{ENTITY}', '{INDIVIDUAL}') AS predicted_type"
    return predictions.selectExpr(*names.columns, label_expr)


def learned_request_type(
    spark: SparkSession, tables_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on labelled requests before ``cutoff`` and predict the type of every requested name.

    Names with exactly one known type and no request before the cutoff are flagged ``held_out``,
    and the accuracy on them is logged.
    """
    known_type = F.when(F.col("type").isin(*MATCHED_TYPES), F.col("type"))
    is_before_cutoff = F.col("requested_at") < cutoff
    names = (
        read_table(spark, tables_dir, "screening_requests")
        .groupBy(clean("name").alias("name"))
        .agg(
            F.collect_set(F.when(is_before_cutoff, known_type)).alias("early_types"),
            F.collect_set(known_type).alias("types"),
            F.bool_or(is_before_cutoff).alias("seen_early"),
        )
        .where("name <> ''")
        .withColumn("held_out", F.expr("NOT seen_early AND size(types) = 1"))
    )
    names = repartition_scan(materialize(names, "names"))
    model = fit_type_model(names.selectExpr("name", "explode(early_types) AS type"))
    predictions = materialize(predict_type(model, names), "predicted-types")
    count, accuracy = (
        predictions.where("held_out")
        .selectExpr("count(*)", "avg(double(predicted_type = types[0]))")
        .first()
    )
    logger.info("accuracy on %d held-out names: %s", count, accuracy)
    return predictions.select("name", "predicted_type", "held_out")
