"""Test that large-list code paths minimize shuffles and shuffled columns without changing results.

All names and places are fictional.
"""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from listweave import limits
from listweave.operators import bulk_edits
from listweave.operators.edit_join import EditIndex
from listweave.operators.linkage import Linkage
from listweave.operators.name_links import NameLinks
from listweave.operators.skew import tiled_join
from listweave.plans.names import queries as name_queries
from listweave.plans.stages import catalog
from listweave.reports import all_reports
from listweave.schemas import MATCHED_TYPES
from listweave.sources.tables import read_lists
from listweave.sql_statements import has_statement
from listweave.streaming import requests
from tests.builders import (
    address,
    entity,
    make_df,
    session_with_limits,
    collect_tuples,
    write_tables,
)
from tests.compare import assert_matches_sql

REPORT_NAMES = [
    "reordered_name_pairs",
    "strict_alias_matches",
    "apply_review_verdicts",
    "mutual_best_matches",
    "review_sample",
    "match_score_histogram",
    "match_differences",
    "one_sided_delistings",
    "match_clusters",
    "one_to_one_matches",
    "unmatched_records",
    "match_precision_recall",
    "name_pairs",
    "id_number_matches",
    "stream_respelled_retries",
    "stage_table_catalog",
    "stream_screening_alerts",
]

LARGE_LIST_LIMITS = {
    limits.BULK_TEXTS_THRESHOLD: 0,
    limits.LINK_COUNT_THRESHOLD: 0,
    limits.PARTY_SKEW_THRESHOLD: 4,
}


def _get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _record_calls(patch: pytest.MonkeyPatch, target: object, name: str) -> list[tuple]:
    """Spy on a function and return a list that collects (*args, result) for each call."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        result = original(*args, **kwargs)
        calls.append((*args, result))
        return result

    patch.setattr(target, name, spy)
    return calls


@pytest.fixture
def firms(tmp_path) -> str:
    office = address("Orvania", "1 Teskil Road")
    uk = [entity("1", "Brel Mining", office), entity("2", "Quodrun Optics", office)]
    ofac = [entity(7, "Brell Mining", office), entity(8, "Zhavik Timber", office)]
    return write_tables(tmp_path / "firms", uk_list=uk, ofac_list=ofac)


@pytest.fixture(scope="class")
def as_if_large(spark, awkward_tables) -> Iterator[dict[str, Future[None]]]:
    reports = all_reports()
    reports_without_sql = [name for name in REPORT_NAMES if not has_statement(name)]
    baseline_rows = {
        name: collect_tuples(reports[name](spark, awkward_tables))
        for name in reports_without_sql
    }

    def check_report(name: str) -> None:
        session = session_with_limits(spark, LARGE_LIST_LIMITS)
        actual = reports[name](session, awkward_tables)
        if name in baseline_rows:
            assert collect_tuples(actual) == baseline_rows[name]
        else:
            assert_matches_sql(actual, awkward_tables, name)
        plans = [
            _get_executed_plan(pairs)
            for *_, pairs in join_calls
            if pairs.sparkSession is session
        ]
        assert plans
        assert not any(
            re.search(r"(BroadcastHashJoin.*_name#|LeftSemi)", plan) for plan in plans
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        join_calls = _record_calls(patch, NameLinks, "join_ordinary")
        yield {name: pool.submit(check_report, name) for name in REPORT_NAMES}
        pool.shutdown(cancel_futures=True)


class TestReports:
    @pytest.mark.parametrize("name", REPORT_NAMES)
    def test_pair_join_does_not_broadcast_or_semi_join_lists(self, as_if_large, name):
        as_if_large[name].result()


def test_serialized_batches_are_compact_and_preserve_groups(monkeypatch):
    monkeypatch.setattr(bulk_edits, "_PACKED_BYTES_AT_ONCE", 50_000)
    rows = [
        {
            "_key": n % 40,
            "text": f"жук {n:04} trading ltd",
            "_group": n % 4,
            "_task": n % 2,
        }
        for n in range(5000)
    ]
    table = pa.Table.from_pylist(rows)
    serialized = list(bulk_edits._serialize_batches(iter(table.to_batches(700))))
    assert (
        len(serialized) > 1
        and sum(batch.nbytes for batch in serialized) < table.nbytes / 3
    )
    groups = [
        group.sort_by("text").to_pylist()
        for group in bulk_edits._deserialize_groups(serialized)
    ]
    assert sorted(groups, key=lambda group: group[0]["_group"]) == [
        rows[n::4] for n in range(4)
    ]


def test_skewed_links_are_read_from_separate_files(spark, firms):
    links = Linkage(
        read_lists(session_with_limits(spark, {limits.PARTY_SKEW_THRESHOLD: 0}), firms)
    ).links
    assert collect_tuples(links.crowded, "uk_name", "ofac_name") == [
        ("brel mining", "brell mining")
    ]
    assert not set(links.crowded.inputFiles()) & set(links.table.inputFiles())
    assert links.where("name_distance = 0").crowded.isEmpty()


def test_original_names_are_linked_only_for_ids_with_reordered_pairs(
    spark, firms, monkeypatch
):
    link_calls = _record_calls(monkeypatch, name_queries, "link_names")
    assert collect_tuples(name_queries.reordered_name_pairs(spark, firms)) == [
        ("Entity", 1, 7, 1, False)
    ]
    assert [names.count() for names, *_ in link_calls] == [4, 2]


def test_strict_matches_reuse_pair_join_and_apply_per_record(
    spark, tmp_path, monkeypatch
):
    office = address("Orvania")
    uk = [
        entity("1", "Brel Mining", office),
        entity("1", "Brell Mining", office, aliases=[]),
    ]
    ofac = [
        entity(7, "Brel Mining", office, aliases=[]),
        entity(8, "Brel Mining", office),
    ]
    join_calls = _record_calls(monkeypatch, NameLinks, "join_ordinary")
    tables_dir = write_tables(tmp_path, uk_list=uk, ofac_list=ofac)
    matches = all_reports()["strict_alias_matches"](spark, tables_dir)
    assert collect_tuples(matches) == [
        ("Entity", 7, 1, 0, 1, 1),
        ("Entity", 8, 1, 0, None, None),
    ]
    assert len(join_calls) == len(MATCHED_TYPES)


def test_fallback_candidates_reuse_pair_join(spark, tmp_path, monkeypatch):
    office = address("Orvania")
    reviewed_at = datetime(2024, 1, 1, tzinfo=UTC)
    review = {
        "review_id": 1,
        "uk_id": "1",
        "ofac_id": 7,
        "reviewed_at": reviewed_at,
        "confirmed": False,
    }
    uk = [entity("1", "Brel Mining", office), entity("2", "Brell Mining", office)]
    ofac = [entity(7, "Brel Mining", office)]
    tables_dir = write_tables(
        tmp_path, uk_list=uk, ofac_list=ofac, match_reviews=[review]
    )
    join_calls = _record_calls(monkeypatch, NameLinks, "join_ordinary")
    crosswalk = all_reports()["apply_review_verdicts"](spark, tables_dir)
    assert collect_tuples(crosswalk) == [("Entity", 7, 2, 1, "fallback")]
    assert len(join_calls) == len(MATCHED_TYPES)


def test_mutual_best_matches_do_not_recompute_scores(spark, firms):
    matches = all_reports()["mutual_best_matches"](spark, firms)
    assert "levenshtein" not in _get_executed_plan(matches)
    assert collect_tuples(matches) == [("Entity", 7, 1, 1)]


def test_matches_without_text_columns_do_not_shuffle_names_after_join(spark, firms):
    matches = Linkage(read_lists(spark, firms)).matches()
    assert not re.search(r"Aggregate.*uk_name", _get_executed_plan(matches))
    assert collect_tuples(matches) == [("Entity", 7, 1, 1)]


def test_unranked_candidates_are_joined_without_address_details(
    spark, firms, monkeypatch
):
    join_calls = _record_calls(monkeypatch, NameLinks, "join_ordinary")
    assert collect_tuples(
        Linkage(read_lists(spark, firms)).entities.spanning_pairs()
    ) == [(1, 7)]
    ((*_, pairs),) = join_calls
    assert collect_tuples(pairs, "uk_addresses.country", "uk_addresses.value") == [
        (["Orvania"], [None])
    ]


def test_deduplication_compares_all_records_of_ids_with_skewed_names(spark, tmp_path):
    names = {
        1: "Brel Mining",
        2: "Brel Mining",
        3: "Brel Mining",
        4: "Quodrun",
        5: "Quodrun",
    }
    uk = [
        *(entity(str(n), name) for n, name in names.items()),
        entity("3", "Zhavik Timber"),
    ]
    tables_dir = write_tables(
        tmp_path, uk_list=uk, ofac_list=[entity(7, "Brel Mining")]
    )
    session = session_with_limits(spark, {limits.PARTY_SKEW_THRESHOLD: 2})
    _, duplicates = Linkage(read_lists(session, tables_dir)).without_copies()
    assert collect_tuples(duplicates.members, "id", "keep_id") == [(1, 1), (2, 1)]


def test_unmatched_records_do_not_recompute_scores(spark, firms):
    unmatched = all_reports()["unmatched_records"](spark, firms)
    assert "levenshtein" not in _get_executed_plan(unmatched)
    assert collect_tuples(unmatched, "id", "reason") == [
        (2, "no_similar_name"),
        (8, "no_similar_name"),
    ]


def test_skewed_keys_are_counted_in_one_pass(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    left, right = (
        spark.range(500).selectExpr("0L AS key", f"id AS {name}") for name in "ab"
    )
    pairs = tiled_join(left.mapInArrow(count_rows, left.schema), right, ["key"])
    assert rows_scanned.value == 500
    assert pairs.count() == 500 * 500


def test_large_index_does_not_rematerialize_stored_texts(spark):
    session = session_with_limits(spark, {limits.BULK_TEXTS_THRESHOLD: 0})
    index = EditIndex(
        session.range(5).selectExpr("string(id) AS text"), "text", 0, stored=True
    )
    assert not index.entries.rows.inputFiles()
    assert collect_tuples(
        index.lookup(session.sql("SELECT '3' AS probe"), "probe")
    ) == [("3", "3", 0)]


def _build_requests(spark, *request_specs: tuple[int, str]) -> DataFrame:
    """Build requests from (requester_id, name) tuples, timestamped one second apart."""
    rows = [(request_id, *spec) for request_id, spec in enumerate(request_specs)]
    return make_df(
        spark, rows, "request_id bigint, requester_id bigint, name string"
    ).selectExpr(
        "*",
        *(
            f"timestamp_seconds(request_id) AS {name}"
            for name in ("requested_at", "received_at")
        ),
        *(f"string(NULL) AS {name}" for name in ("type", "date_of_birth", "country")),
    )


def test_retry_detection_only_considers_requests_near_a_hit(
    spark, firms, tmp_path, monkeypatch
):
    job = requests.RespelledRetries(
        spark, str(tmp_path / "job"), read_lists(spark, firms)
    )
    index_calls = _record_calls(monkeypatch, requests, "EditIndex")
    join_calls = _record_calls(monkeypatch, requests, "join_new_rows")
    job.process(
        _build_requests(spark, (1, "Brel Mini"), (1, "Brel Min"), (2, "Nobody")),
        version=0,
    )
    assert collect_tuples(job.result(), "first_request_id", "retry_request_id") == [
        (0, 1)
    ]
    assert [texts.count() for texts, *_ in index_calls] == [2]
    assert [retries.count() for _, retries, *_ in join_calls] == [1]


def test_pair_stages_reuse_materialized_pairs(spark, firms):
    stages = catalog._pair_stages(Linkage(read_lists(spark, firms)))
    assert not any(firms in path for df in stages.values() for path in df.inputFiles())
    assert collect_tuples(stages["entity_match_job"], "uk_id", "ofac_id") == [(1, 7)]


def test_alert_aggregation_excludes_requests_without_hits(
    spark, firms, tmp_path, monkeypatch
):
    job = requests.ScreeningAlerts(
        spark, str(tmp_path / "job"), read_lists(spark, firms)
    )
    join_calls = _record_calls(monkeypatch, requests, "tiled_join")
    job.process(
        _build_requests(spark, *[(1, "Zhavik Timber")] * 2, (2, "Nobody")), version=0
    )
    assert collect_tuples(job.result(), "requester_id", "id", "request_count") == [
        (1, 8, 2)
    ]
    assert [aggregated_requests.count() for aggregated_requests, *_ in join_calls] == [
        1
    ]
