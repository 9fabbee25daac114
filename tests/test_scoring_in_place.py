"""Test that record pairs from large lists are scored in the task that generates them.

All names and places are fictional.
"""

import pytest

from listweave import limits
from listweave.operators.linkage import Linkage
from listweave.plans.tuning.queries import match_score_histogram
from listweave.rules import BirthTest, MatchRules
from listweave.schemas import INDIVIDUAL
from listweave.sources.tables import read_lists
from tests.builders import (
    address,
    entity,
    make_person,
    session_with_limits,
    collect_tuples,
    write_tables,
)
from tests.compare import assert_matches_sql
from tests.shuffles import collect_shuffle_metrics


def test_same_name_pairs_failing_secondary_checks_are_not_shuffled(spark, tmp_path):
    uk, ofac = [], []
    for n in range(40):
        office = address(chr(0x4E00 + n) * 3)
        uk += [
            make_person(str(n), "Orvan Teskil", f"05/03/{1940 + n}"),
            entity(str(n), "Brel", office),
        ]
        ofac += [
            make_person(n, "Orvan Teskil", str(1940 + n)),
            entity(n, "Brel", office),
        ]
    tables_dir = write_tables(tmp_path, uk_list=uk, ofac_list=ofac)
    histogram = match_score_histogram(
        session_with_limits(spark, {limits.LINK_COUNT_THRESHOLD: 0}), tables_dir
    )
    shuffles = collect_shuffle_metrics(histogram)
    assert max(count for _, count in shuffles) == 40
    name_shuffle_counts = [count for keys, count in shuffles if "uk_name" in keys]
    assert sorted(name_shuffle_counts) == [1, 1, 40, 40]
    assert_matches_sql(histogram, tables_dir, "match_score_histogram")


@pytest.mark.parametrize("test", BirthTest)
@pytest.mark.parametrize("most", [2, 200], ids=["busy ids", "no busy id"])
def test_all_birth_dates_of_an_id_apply_to_each_of_its_names(
    spark, tmp_path, most, test
):
    uk = [
        make_person("1", "Orvan Teskil", "01/01/1950", "01/01/1951", "01/01/1952"),
        make_person("1", "Quodrun Zhavik", "05/03/1971"),
        make_person("2", "Brel Miskov", "02/01/1980"),
        make_person("3", "Dalu Verrin", "05/03/1971"),
    ]
    ofac = [
        make_person(7, "Orvan Teskil", "05 Mar 1971"),
        make_person(8, "Brell Miskov", "1960", "1961", "1962", "1980"),
        make_person(9, "Dalu Verrin", "Mar 1971"),
        make_person(10, "Dalu Verrin", "1972 to 1970", "unknown"),
    ]
    tables_dir = write_tables(tmp_path, uk_list=uk, ofac_list=ofac)
    thresholds = {
        limits.LINK_COUNT_THRESHOLD: 0,
        limits.OFFER_COUNT_THRESHOLD: 1,
        limits.FACT_SKEW_THRESHOLD: most,
    }
    lists = read_lists(session_with_limits(spark, thresholds), tables_dir)
    best_pairs = Linkage(
        lists, MatchRules(birth_test=test), [INDIVIDUAL]
    ).individuals.best_pairs()
    assert collect_tuples(best_pairs, "ofac_id", "uk_id", "dob_distance") == [
        (7, 1, 0),
        (8, 2, 1),
        (9, 3, 4),
    ]
