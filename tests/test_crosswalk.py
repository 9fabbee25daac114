"""Tests for review verdicts overriding automatic matches. All names and reviews are synthetic."""

from datetime import UTC, datetime

import pytest

from listweave.limits import PARTY_SKEW_THRESHOLD
from listweave.plans.review.queries import apply_review_verdicts
from tests.builders import (
    entity,
    make_person,
    session_with_limits,
    collect_tuples,
    write_tables,
)


def _build_reviews(*verdicts):
    """Build review rows with sequential IDs from (uk_id, ofac_id, day, confirmed) tuples."""
    return [
        {
            "review_id": review_id,
            "uk_id": f" {uk_id}",
            "ofac_id": ofac_id,
            "reviewed_at": datetime(2024, 1, day, tzinfo=UTC),
            "confirmed": confirmed,
        }
        for review_id, (uk_id, ofac_id, day, confirmed) in enumerate(verdicts)
    ]


@pytest.mark.parametrize("limits", [{}, {PARTY_SKEW_THRESHOLD: 2}])
def test_selects_confirmed_or_best_unrejected_match_per_id(spark, tmp_path, limits):
    uk = [
        *(entity(str(n), "Brel Shipping") for n in range(1, 12)),
        entity("50", "Eld Optics"),
    ]
    uk.append(make_person("60", "Orvan Teskil"))
    ofac = [entity(n, "Brel Shiping") for n in range(1, 6)]
    ofac += [
        entity(6, "Eld Optics"),
        entity(7, "Unlike Any"),
        entity(8, "Nor This One"),
    ]
    reviews = _build_reviews(
        *[(1, 1, 1, None), (2, 1, 1, False), (60, 1, 1, True)],
        *[(1, 2, 1, True), (1, 2, 2, False), (1, 2, 3, None)],
        *((n, 3, 1, False) for n in range(1, 11)),
        *[(4, 4, 2, True), (5, 4, 2, True), (6, 4, 1, True)],
        *((n, 5, 1, False) for n in range(1, 8)),
        *[(50, 6, 1, False), (50, 7, 1, True), (99, 8, 1, True)],
    )
    tables = write_tables(
        tmp_path / "input", uk_list=uk, ofac_list=ofac, match_reviews=reviews
    )
    assert collect_tuples(
        apply_review_verdicts(session_with_limits(spark, limits), tables).drop("type")
    ) == [
        (1, 1, 1, "automatic"),
        (2, 2, 1, "fallback"),
        (3, 11, 1, "fallback"),
        (4, 5, 1, "confirmed"),
        (5, 8, 1, "fallback"),
        (6, None, 50, "withdrawn"),
        (7, 50, None, "confirmed"),
    ]


def test_rerun_overwrites_published_crosswalk(spark, tmp_path):
    lists = {
        "uk_list": [entity("1", "Eld Optics")],
        "ofac_list": [entity(2, "Eld Optics")],
    }
    output_path = str(tmp_path / "crosswalk")
    for reviews, basis in (
        ([], "automatic"),
        (_build_reviews((1, 2, 1, False)), "withdrawn"),
    ):
        tables = write_tables(tmp_path / basis, **lists, match_reviews=reviews)
        apply_review_verdicts(spark, tables, output_path)
        assert collect_tuples(spark.read.parquet(output_path), "ofac_id", "basis") == [
            (2, basis)
        ]
