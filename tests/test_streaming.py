"""Streaming results don't depend on arrival order, redeliveries, batch boundaries or restarts."""

import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from listweave.operators.births import BirthDateRanges
from listweave.operators.edit_join import EditKeys
from listweave.operators.screening import Screen
from listweave.plans.jobs.delivery import restore_delivery
from listweave.sources.deliveries import stream_delivery
from listweave.sources.tables import (
    read_changes,
    read_lists,
    read_table,
    stream_changes,
    stream_table,
)
from listweave.sources.versioned import History
from listweave.streaming.changes import ChangeMatcher, CrossListingLag, LatestListings
from listweave.streaming.files import FileIngest
from listweave.streaming.requests import (
    HourlyHitCounts,
    RespelledRetries,
    ScreeningAlerts,
)
from tests.compare import assert_matches_sql, expected_sql_rows

FEEDS = ("uk_changes", "ofac_changes", "screening_requests")


@pytest.fixture(scope="module")
def tables(awkward_tables, tmp_path_factory):
    """Copy the edge-case tables, splitting each feed's shuffled, duplicated rows into two files."""
    tables_dir = tmp_path_factory.mktemp("feeds")
    ignore_feeds = shutil.ignore_patterns(*(f"{feed}.parquet" for feed in FEEDS))
    shutil.copytree(awkward_tables, tables_dir, ignore=ignore_feeds, dirs_exist_ok=True)
    for feed in FEEDS:
        rows = pq.read_table(f"{awkward_tables}/{feed}.parquet")
        feed_dir = tables_dir / f"{feed}.parquet"
        feed_dir.mkdir()
        pq.write_table(rows[: len(rows) // 2], feed_dir / "first.parquet")
        pq.write_table(rows[len(rows) // 2 :], feed_dir / "second.parquet")
    return str(tables_dir)


def _run_with_restart(make_job, stream_df):
    """Fail after the second micro-batch is written but before Spark commits it, then restart."""
    failing_job = make_job()
    original_process = failing_job.process

    def process_and_fail(batch_df, version):
        original_process(batch_df, version)
        if version == 1:
            raise InterruptedError("stopped by the test")

    failing_job.process = process_and_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        failing_job.run(stream_df)
    return make_job().run(stream_df)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (LatestListings, "stream_apply_changes"),
        (CrossListingLag, "stream_cross_listing_lag"),
    ],
)
def test_change_feed_jobs_recover_after_restart(
    spark, tables, tmp_path, monkeypatch, job, name
):
    monkeypatch.setattr(
        "listweave.streaming.changes.History", partial(History, parts_per_bundle=2)
    )
    stream_df = stream_changes(spark, tables, files_per_batch=1)
    assert_matches_sql(
        _run_with_restart(partial(job, spark, str(tmp_path)), stream_df), tables, name
    )


def test_change_matcher_recovers_after_restart(spark, tables, tmp_path):
    make_job = partial(ChangeMatcher, spark, str(tmp_path), read_lists(spark, tables))
    result_df = _run_with_restart(
        make_job, stream_changes(spark, tables, files_per_batch=1)
    )
    assert_matches_sql(result_df, tables, "stream_match_changes")


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (ScreeningAlerts, "stream_screening_alerts"),
        (HourlyHitCounts, "stream_hourly_hit_counts"),
        (RespelledRetries, "stream_respelled_retries"),
    ],
)
def test_screening_jobs_recover_after_restart(spark, tables, tmp_path, job, name):
    make_job = partial(job, spark, str(tmp_path), read_lists(spark, tables))
    stream_df = stream_table(spark, tables, "screening_requests", files_per_batch=1)
    assert_matches_sql(_run_with_restart(make_job, stream_df), tables, name)


@pytest.mark.parametrize("job", [ChangeMatcher, ScreeningAlerts])
def test_micro_batch_does_not_repeat_list_preprocessing(
    spark, tables, tmp_path, monkeypatch, job
):
    job_instance = job(spark, str(tmp_path), read_lists(spark, tables))
    for cls, method_name in (
        (EditKeys, "index_entries"),
        (Screen, "_unfold"),
        (BirthDateRanges, "__init__"),
    ):
        monkeypatch.setattr(cls, method_name, None)
    requests_df = read_table(spark, tables, "screening_requests")
    job_instance.process(
        read_changes(spark, tables) if job is ChangeMatcher else requests_df, version=0
    )
    assert not job_instance.result().isEmpty()


def test_file_ingest_recovers_after_restart(spark, tables, tmp_path):
    make_job = partial(FileIngest, spark, str(tmp_path))
    stream_df = stream_delivery(
        spark, restore_delivery(spark, tables), files_per_batch=2
    )
    assert_matches_sql(
        _run_with_restart(make_job, stream_df), tables, "stream_ingest_files"
    )
    assert make_job().records.read().count() == len(
        expected_sql_rows(tables, "ingest_list_files")
    )
    assert make_job().quarantine.read().count() == len(
        expected_sql_rows(tables, "rejected_lines")
    )
