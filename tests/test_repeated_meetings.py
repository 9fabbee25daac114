"""Test pair deduplication for strings that share multiple segments. All names are fictional."""

import pytest

from listweave import limits
from listweave.operators.edit_join import EditIndex
from tests.builders import make_df, session_with_limits, collect_tuples
from tests.shuffles import collect_shuffle_metrics


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_bulk_lookup_shuffles_each_pair_once(spark, max_edits):
    session = session_with_limits(spark, {limits.BULK_TEXTS_THRESHOLD: 0})
    text = "quodrun optics"
    expected_distances = {
        text: 0,
        "kuodrun optics": 1,
        "quodrun optic": 1,
        "quodrun-optics": 1,
    }
    index = EditIndex(make_df(session, [(text,)], "text string"), "text", max_edits)
    pairs = index.lookup(
        make_df(session, [(probe,) for probe in expected_distances], "probe string"),
        "probe",
    )
    assert [
        count
        for keys, count in collect_shuffle_metrics(pairs)
        if "name_distance" in keys
    ] == [4]
    assert collect_tuples(pairs, "probe", "name_distance") == sorted(
        expected_distances.items()
    )
