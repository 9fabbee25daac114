"""Verify that executed plans split a skewed join key across tasks when broadcasting is disabled."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from listweave.operators.components import with_component
from listweave.operators.copies import group_by_content
from listweave.operators.duplicates import duplicate_partners, with_uk_match_count
from listweave.operators.hops import hops_from_origins
from listweave.operators.word_join import word_cosine_pairs
from listweave.plans.resolution.queries import label_clusters
from listweave.streaming.requests import HourlyHitCounts, RespelledRetries
from listweave.workspace import materialize
from tests.builders import entity, make_lists

SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    # AQE splits a skewed partition by map task, so even small tables need multiple files.
    "spark.sql.files.maxRecordsPerFile": "1000",
    "spark.listweave.taskRows": "3000",
}
REQUEST_EXPRS = (
    "id AS request_id",
    "id AS requester_id",
    "timestamp_seconds(id) AS requested_at",
    "timestamp_seconds(id) AS received_at",
    "'Entity' AS type",
    "concat('firm ', key) AS name",
    "string(NULL) AS date_of_birth",
    "string(NULL) AS country",
)


def _matches(rows):
    return rows.selectExpr("string(id < 0) AS type", "key AS uk_id", "id AS ofac_id")


def _screened(job_cls):
    def run(rows, output_dir):
        lists = make_lists(rows.sparkSession, [entity("1", "firm 0")], [])
        job = job_cls(rows.sparkSession, output_dir, lists)
        job.process(rows.selectExpr(*REQUEST_EXPRS), version=0)
        return job.result()

    return run


def _group_duplicates(rows, _):
    return group_by_content(
        rows.withColumn("list_name", F.lit("uk")), (), F.array("key")
    ).members


def _find_word_cosine_pairs(rows, _):
    return word_cosine_pairs(
        rows.selectExpr("'uk' list_name", "concat(id, ' w', key) name"), 0.8
    )


def _compute_hops(rows, _):
    return hops_from_origins(rows.toDF("id", "value"), rows.sparkSession.range(1, 2))


# Each case is (function to run, regex for a skewed key column, minimum number of skew joins).
CASES = {
    "hourly counts": (_screened(HourlyHitCounts), "profile", 1),
    "retries": (_screened(RespelledRetries), "profile", 1),
    "match counts": (lambda rows, _: with_uk_match_count(_matches(rows)), "uk_id", 1),
    "duplicate table": (
        lambda rows, _: duplicate_partners(_matches(rows)),
        "list_name",
        1,
    ),
    "words": (_find_word_cosine_pairs, "word", 1),
    "copies": (_group_duplicates, "high", 1),
    "hub": (lambda rows, _: with_component(rows, "id", "key"), "key", 1),
    "giant component": (lambda rows, _: label_clusters(_matches(rows)), "component", 1),
    "shared address": (_compute_hops, "(?:key|value)", 3),
}


@pytest.mark.parametrize("case", CASES)
def test_hot_key_triggers_skew_join(spark, tmp_path, capsys, monkeypatch, case):
    session, (run, key_pattern, min_skew_joins) = spark.newSession(), CASES[case]
    for name, value in SPARK_CONF.items():
        session.conf.set(name, value)
    rows = materialize(
        session.range(8000).selectExpr("id", "if(id % 20 = 0, id, 0) key"), "rows"
    )
    original_write = DataFrameWriter.parquet

    def print_executed_plan(df):
        df.collect()
        df.explain()

    def explain_and_write(writer, *args, **kwargs):
        print_executed_plan(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    print_executed_plan(run(rows, str(tmp_path)))
    assert (
        len(
            re.findall(
                rf"skew=true\) \[[^\]]*\b{key_pattern}#", capsys.readouterr().out
            )
        )
        >= min_skew_joins
    )
