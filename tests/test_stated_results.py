"""Test that each job and report returns the same rows as the reference SQL next to its code."""

from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from listweave.limits import Limit
from listweave.reports import all_reports
from listweave.sql_statements import has_statement
from tests.builders import TINY_LIMITS, session_with_limits, write_tables
from tests.compare import assert_matches_sql

REPORTS = all_reports()
REPORTS_WITH_EXPECTED_RESULTS = sorted(filter(has_statement, REPORTS))

# Together, these reports cover every code path specific to skewed keys and large inputs.
SKEW_SENSITIVE = [
    "address_distance_quantiles",
    "apply_review_verdicts",
    "delivery_stage_trace",
    "entity_candidates",
    "entity_match_job",
    "hits_per_listing",
    "incremental_rematch",
    "individual_match_job",
    "individual_scores",
    "match_clusters",
    "mutual_best_matches",
    "name_threshold_sweep",
    "near_duplicates_within_list",
    "review_shortlist",
    "screen_as_of_request_time",
    "screen_requests",
    "stream_match_changes",
    "stream_screening_alerts",
    "unsupervised_match_probability",
    "written_match_lookup",
]

# These reports return rows for empty input, iterate until convergence, or read their own output.
EMPTY_INPUT_SENSITIVE = [
    "apply_review_verdicts",
    "delivery_stage_trace",
    "entity_match_job",
    "file_schema_drift",
    "incremental_rematch",
    "ingest_list_files",
    "linked_entity_hops",
    "list_validation_report",
    "match_delivered_files",
    "match_precision_recall",
    "name_threshold_sweep",
    "one_to_one_matches",
    "position_mentions",
    "stream_ingest_files",
    "stream_respelled_retries",
    "unsupervised_match_probability",
    "written_match_lookup",
]

CheckFutures = dict[str, Future[None]]


def _run_checks_concurrently(
    request: pytest.FixtureRequest, tables_dir: str, limits: Mapping[Limit, int]
) -> Iterator[CheckFutures]:
    """Run report checks concurrently for the selected tests that use the calling fixture."""
    spark: SparkSession = request.getfixturevalue("spark")
    session = session_with_limits(spark, limits)

    def check_report(name: str) -> None:
        assert_matches_sql(REPORTS[name](session, tables_dir), tables_dir, name)

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    report_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(check_report, name) for name in report_names}
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_sample(
    request: pytest.FixtureRequest, data_root: Path
) -> Iterator[CheckFutures]:
    yield from _run_checks_concurrently(request, str(data_root / "sf0.001"), {})


@pytest.fixture(scope="module")
def on_awkward(
    request: pytest.FixtureRequest, awkward_tables: str
) -> Iterator[CheckFutures]:
    yield from _run_checks_concurrently(request, awkward_tables, {})


@pytest.fixture(scope="module")
def under_tiny_limits(
    request: pytest.FixtureRequest, awkward_tables: str
) -> Iterator[CheckFutures]:
    yield from _run_checks_concurrently(request, awkward_tables, TINY_LIMITS)


@pytest.fixture(scope="module")
def on_empty(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[CheckFutures]:
    yield from _run_checks_concurrently(
        request, write_tables(tmp_path_factory.mktemp("empty")), {}
    )


@pytest.mark.parametrize("name", REPORTS_WITH_EXPECTED_RESULTS)
def test_matches_sql_on_sample_tables(on_sample, name):
    on_sample[name].result()


@pytest.mark.parametrize("name", REPORTS_WITH_EXPECTED_RESULTS)
def test_matches_sql_on_edge_case_tables(on_awkward, name):
    on_awkward[name].result()


@pytest.mark.parametrize("name", SKEW_SENSITIVE)
def test_matches_sql_with_skew_handling(under_tiny_limits, name):
    under_tiny_limits[name].result()


@pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE)
def test_matches_sql_on_empty_tables(on_empty, name):
    on_empty[name].result()
