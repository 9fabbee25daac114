"""Tests for matching two list editions with a shared name join. All names are synthetic."""

from datetime import UTC, datetime
from unittest.mock import patch

import pytest

from listweave import limits
from listweave.operators.name_links import NameLinks
from listweave.plans.editions.queries import match_differences
from listweave.schemas import MATCHED_TYPES
from tests.builders import (
    entity,
    make_person,
    session_with_limits,
    collect_tuples,
    write_tables,
)


def _build_change_feed(*records):
    """Build one change event per record: an amendment if it has a name, otherwise a removal."""
    timestamps = dict.fromkeys(
        ("published_at", "received_at"), datetime(2024, 1, 1, tzinfo=UTC)
    )
    return [
        {
            "change_id": n,
            "change_kind": "amend" if "name" in row else "remove",
            **timestamps,
            **row,
        }
        for n, row in enumerate(records)
    ]


@pytest.mark.parametrize(
    "sizes",
    [{}, {limits.LINK_COUNT_THRESHOLD: 0, limits.FACT_SKEW_THRESHOLD: 1}],
    ids=["small", "large"],
)
def test_editions_share_name_join_but_not_birth_dates(spark, tmp_path, sizes):
    tables = write_tables(
        tmp_path,
        uk_list=[
            entity("1", "Brel Mining"),
            entity("2", "Brell Mining"),
            entity("3", "Quodrun Optics"),
            make_person("4", "Orvan Teskil", "05/03/1971", "05/03/1972"),
        ],
        ofac_list=[
            entity(1, "Brel Mining"),
            entity(4, "Quodrun Optics"),
            make_person(8, "Orvan Teskil", "1971"),
            make_person(9, "Orvan Teskil", "1950"),
        ],
        uk_changes=_build_change_feed(
            {"id": "1"}, make_person("4", "Orvan Teskil", "05/03/1980")
        ),
        ofac_changes=_build_change_feed(make_person(9, "Orvan Teskil", "1980")),
    )
    original_join = NameLinks.join_ordinary
    with patch.object(
        NameLinks, "join_ordinary", autospec=True, side_effect=original_join
    ) as join_spy:
        differences_df = match_differences(session_with_limits(spark, sizes), tables)
    assert collect_tuples(differences_df) == [
        ("Entity", 1, 1, 2, "moved"),
        ("Individual", 8, 4, None, "lost"),
        ("Individual", 9, None, 4, "new"),
    ]
    assert join_spy.call_count == len(MATCHED_TYPES)
