"""Tests for parties delisted from only one list. All names are synthetic."""

from datetime import UTC, datetime
from unittest.mock import patch

from listweave.plans.editions import queries
from tests.builders import entity, collect_tuples, write_tables


def test_aggregates_only_parties_with_one_sided_match(spark, tmp_path):
    uk = {"1": "Brel Mining", "2": "Quodrun Optics", "3": "Zhavik Timber"}
    ofac = {
        6: "Brel Mining",
        7: "Quodrun Optics",
        8: "Quodrun Optics",
        9: "Zhavik Timber",
    }
    timestamps = dict.fromkeys(
        ("published_at", "received_at"), datetime(2024, 1, 1, tzinfo=UTC)
    )
    tables = write_tables(
        tmp_path,
        uk_list=[entity(*record) for record in uk.items()],
        ofac_list=[entity(*record) for record in ofac.items()],
        ofac_changes=[
            {"change_id": n, "change_kind": "remove", "id": n, **timestamps}
            for n in (6, 7)
        ],
    )
    with patch.object(queries, "join_summary", wraps=queries.join_summary) as join_spy:
        delisted_df = queries.one_sided_delistings(spark, tables)
    assert collect_tuples(delisted_df, "uk_id", "ofac_id", "removed_from") == [
        (1, 6, "ofac")
    ]
    assert collect_tuples(join_spy.call_args.args[1], "uk_id", "on_ofac") == [
        (1, False),
        (2, True),
    ]
