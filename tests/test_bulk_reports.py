"""Tests that reports give the same rows with the bulk name join used for large lists.

The reports must not fall back to the row-by-row name join.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from listweave import limits
from listweave.operators.edit_join import EditKeys
from listweave.reports import all_reports
from listweave.sql_statements import has_statement
from tests.builders import session_with_limits, collect_tuples
from tests.compare import assert_matches_sql

REPORT_NAMES = [
    "apply_review_verdicts",
    "id_number_matches",
    "incremental_rematch",
    "match_clusters",
    "match_differences",
    "match_precision_recall",
    "match_score_histogram",
    "mutual_best_matches",
    "name_pairs",
    "name_threshold_sweep",
    "near_duplicates_within_list",
    "one_sided_delistings",
    "one_to_one_matches",
    "reordered_name_pairs",
    "review_sample",
    "review_shortlist",
    "stage_table_catalog",
    "stream_match_changes",
    "stream_respelled_retries",
    "stream_screening_alerts",
    "strict_alias_matches",
    "unmatched_records",
]


@pytest.fixture(scope="module")
def in_bulk(spark, awkward_tables) -> Iterator[dict[str, Future[None]]]:
    bulk_session = session_with_limits(spark, {limits.BULK_TEXTS_THRESHOLD: 0})
    reports = all_reports()
    reports_without_sql = [name for name in REPORT_NAMES if not has_statement(name)]
    baseline_rows = {
        name: collect_tuples(reports[name](spark, awkward_tables))
        for name in reports_without_sql
    }

    def check_report(name: str) -> None:
        report_df = reports[name](bulk_session, awkward_tables)
        if name in baseline_rows:
            assert collect_tuples(report_df) == baseline_rows[name]
        else:
            assert_matches_sql(report_df, awkward_tables, name)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        patch.delattr(EditKeys, "fitted_to")
        yield {name: pool.submit(check_report, name) for name in REPORT_NAMES}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_report_matches_reference_with_bulk_name_join(in_bulk, name):
    in_bulk[name].result()
