"""From raw documents to packed training sequences: filter, deduplicate, redact and pack.

Each stage takes the Spark session, the previous stage's output, and the input tables directory.
All stages except the last preserve their input columns. Every stage accepts an empty DataFrame.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listweave.execution import repartition_scan
from listweave.llm import queries
from listweave.llm.near_duplicates import drop_near_duplicates
from listweave.llm.packing import pack_chunks
from listweave.llm.personal_data import train_span_model, redact_personal_data
from listweave.llm.quality_ranking import score_quality
from listweave.llm.quality_rules import filter_by_quality_rules
from listweave.llm.tables import read_corpus_table
from listweave.session import build_session
from listweave.workspace import scratch_path, scratch_scope, write_table


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a document- or source-level rule, including null and empty ones."""
    return filter_by_quality_rules(docs)


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, treating null text as empty.

    The model and its quantile threshold are fitted on the raw corpus in ``sf_dir``. The
    rule-filtered corpus has too few negative examples, and its quantile would drop good documents.
    """
    model = queries.corpus_quality_model(spark, sf_dir)
    scored_df = score_quality(docs.select("text", F.struct("*").alias("row")), model)
    return scored_df.where("predicted = 1").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its type and recompute ``n_chars``. Null text stays null, with length 0."""
    redacted_df = redact_personal_data(docs, train_span_model(docs))
    return redacted_df.withColumn(
        "n_chars", F.expr("bigint(coalesce(length(text), 0))")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ``ids``, sequence and offset. Null text yields one EOS token."""
    return pack_chunks(queries.training_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_by_rules),
    ("quality_classifier", keep_by_classifier),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage writes a Parquet table named after it under ``output``, which the next stage
    reads. A stage's intermediate tables are cleaned up as soon as it finishes.
    """
    output_dir = output or scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_table(
                stage(spark, repartition_scan(docs), sf_dir), f"{output_dir}/{name}"
            )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, reusing the active Spark session if there is one."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus pipeline")
    run(spark, options.tables_dir, options.output)


if __name__ == "__main__":
    main()
