"""Test joining review verdicts to their record types. All names are fictional."""

from datetime import UTC, datetime
from unittest.mock import patch

from listweave.operators import reviews
from listweave.schemas import TABLE_SCHEMAS
from tests.builders import entity, make_df, make_lists, make_person, collect_tuples


def test_type_lookup_materializes_only_reviewed_parties(spark):
    uk = [
        *(entity(str(n), "Brel") for n in range(30)),
        make_person("1", "Orvan"),
        entity("1", "Brell"),
    ]
    ofac = [*(entity(n, "Brel") for n in range(30)), make_person(7, "Orvan")]
    reviewed_at = datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        (1, " 1", 7, reviewed_at, True),
        (2, "99", 7, reviewed_at, False),
        (3, "none", 7, reviewed_at, True),
    ]
    match_reviews = make_df(spark, rows, TABLE_SCHEMAS["match_reviews"])
    with patch.object(
        reviews, "materialize", wraps=reviews.materialize
    ) as materialize_spy:
        verdicts = reviews.typed_verdicts(match_reviews, make_lists(spark, uk, ofac))
    actual = collect_tuples(verdicts, "type", "uk_id", "ofac_id", "verdict")
    assert actual == [("Entity", 1, 7, True), ("Individual", 1, 7, True)]
    assert [call.args[0].count() for call in materialize_spy.call_args_list] == [4]
