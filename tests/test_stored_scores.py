"""Reports that derive several results from one matching step join the records only once."""

import pytest

from listweave import limits
from listweave.operators.name_links import NameLinks
from listweave.reports import all_reports
from listweave.schemas import MATCHED_TYPES
from tests.builders import session_with_limits
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("name", ["name_threshold_sweep", "review_shortlist"])
def test_records_are_joined_once_for_counts_and_ranks(
    spark, awkward_tables, monkeypatch, name
):
    join_calls = []
    original_join = NameLinks.join_ordinary

    def spy_join(links, *args):
        join_calls.append(links)
        return original_join(links, *args)

    monkeypatch.setattr(NameLinks, "join_ordinary", spy_join)
    session = session_with_limits(
        spark, {limits.PARTY_SKEW_THRESHOLD: 2, limits.BULK_TEXTS_THRESHOLD: 0}
    )
    assert_matches_sql(
        all_reports()[name](session, awkward_tables), awkward_tables, name
    )
    assert len(join_calls) == len(MATCHED_TYPES)
