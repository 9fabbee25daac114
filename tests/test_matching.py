"""Test the matching and screening rules on small synthetic datasets with known results."""

import pytest
from pyspark.sql import functions as F

from listweave import BirthTest, CircaPadding, Linkage, MatchRules, Screen
from listweave.operators.duplicates import (
    duplicate_partners,
    duplicate_report,
    lookup_source_records,
)
from listweave.operators.records import usable_records
from listweave.operators.screening import with_profile
from tests.builders import (
    address,
    aliases,
    entity,
    make_df,
    make_lists,
    make_person,
    collect_tuples,
)

UK_RECORDS = [
    entity(" 01", "Brel Shipping", address("Norland", "9 Quay Street, Varn")),
    entity("2", "Brel Shipping", address("Norland", "1 Mill Road, Eld")),
    entity("3", "Ashcraft Metals", address("Sudia"), aliases=[]),
    entity("4", "KMT", aliases=[]),
    entity("6", "Tymczak Optics", aliases=aliases(None, "Varn Lens Works")),
    entity("5", "Tymczak Optics", aliases=[]),
    entity("x7", "Unusable Id Company"),
    entity("8", "Wrong Case Company", type="entity"),
    make_person("20", "Orvan Teskil", "05/03/1971", place_of_birth="Varn", aliases=[]),
    make_person(
        "21", "Orvan Teskil", "05/03/1971", place_of_birth="Eld, Norland", aliases=[]
    ),
    make_person("22", "Sarka Lindqvar", "00/00/1980", aliases=[]),
    make_person("23", "Hedda Morvay", "01/08/1959", aliases=[]),
    make_person("24", "Undated Person", aliases=[]),
]
OFAC_RECORDS = [
    record | {"aliases": []}
    for record in (
        entity(101, " BREL SHIPING", address("Norlant", "1 Mill Road, , Eld")),
        entity(103, "Ashcraft Metals", address("Norland")),
        entity(104, "KLB"),
        entity(105, "Tymczak Optics", address("Sudia")),
        entity(106, "Varn Lens Works"),
        entity(107, "Varn Lens Work"),
        entity(108, "Unusable Id Company"),
        entity(109, "Wrong Case Company"),
        entity(110, "Orvan Teskil"),
        make_person(120, "Orvan Teskill", "Mar 1971", place_of_birth="Eld"),
        make_person(122, "Sarka Lindqvar", "17 Aug 1980"),
        make_person(123, "Hedda Morvay", "circa 1960"),
        make_person(124, "Undated Person"),
    )
]
EXPECTED_MATCHES = {101: 2, 104: 4, 105: 5, 106: 6, 107: 6, 120: 21, 123: 23}


@pytest.fixture(scope="module")
def linkage(spark):
    return Linkage(make_lists(spark, UK_RECORDS, OFAC_RECORDS))


@pytest.mark.parametrize(
    ("changes", "gained", "lost"),
    [
        ({}, {}, []),
        ({"max_name_edits": 0}, {}, [101, 104, 107, 120]),
        ({"max_country_edits": 7}, {103: 3}, []),
        ({"characters_per_edit": 5}, {}, [104]),
        ({"strict_aliases": True}, {}, [101]),
        ({"birth_test": BirthTest.OVERLAP}, {122: 22}, []),
        ({"circa": CircaPadding(0, 0, 0)}, {}, [123]),
    ],
)
def test_rule_override_changes_only_expected_matches(linkage, changes, gained, lost):
    actual = dict(
        collect_tuples(linkage.with_rules(**changes).matches(), "ofac_id", "uk_id")
    )
    assert actual == {
        ofac: uk for ofac, uk in (EXPECTED_MATCHES | gained).items() if ofac not in lost
    }


def test_match_includes_normalized_fields_and_scores(linkage):
    normalized_fields = (
        "orvan teskil",
        "orvan teskill",
        "05/03/1971",
        "mar 1971",
        "eld, norland",
        "eld",
    )
    match = linkage.individuals.matches().where("ofac_id = 120")
    assert collect_tuples(match) == [
        (21, 120, *normalized_fields, None, None, 1, 4, 1, -1, 1)
    ]


def test_negative_limits_are_rejected():
    with pytest.raises(ValueError, match="negative"):
        MatchRules(max_name_edits=-1)
    with pytest.raises(ValueError, match="negative"):
        CircaPadding(days_around_day=-1)


def test_duplicates_are_reported_in_both_directions(spark):
    pairs = [(1, 11), (1, 10), (1, 10), (2, 12), (3, 12), (4, 13), (4, 13)]
    report = duplicate_report(make_df(spark, pairs, "uk_id bigint, ofac_id bigint"))
    assert collect_tuples(report) == [("ofac", 12, 2, [2, 3]), ("uk", 1, 2, [10, 11])]


def test_duplicate_partners_counts_and_lists_all_matched_ids(spark):
    matches = spark.range(1000).selectExpr(
        "greatest(id, 900) AS uk_id", "id AS ofac_id"
    )
    assert collect_tuples(duplicate_partners(matches)) == [
        ("uk", 900, 901, n) for n in range(901)
    ]


def test_source_records_can_be_looked_up_by_either_id(linkage):
    by_uk = lookup_source_records(linkage.matches(), linkage.lists, uk_id=6)
    by_ofac = lookup_source_records(
        linkage.matches(), linkage.lists, ofac_ids=[101, 103]
    )
    assert collect_tuples(by_uk, "ofac_id") == [(106,), (107,)]
    assert collect_tuples(by_ofac, "uk_id", "name") == [
        (None, "Ashcraft Metals"),
        (2, " BREL SHIPING"),
    ]


def test_duplicates_in_both_lists_are_matched_without_join_explosion(spark):
    """Joining 50,000 duplicates on each side would produce 2.5 billion rows."""
    office = address("Norland", "1 Mill Road, Eld")
    lists = make_lists(
        spark, [entity("1", "Brel Ltd", office)], [entity(1, "Brell Ltd", office)]
    )
    duplicates = lists.withColumn(
        "id", F.explode(F.sequence(F.col("id"), F.lit(50_000)))
    )
    matches = Linkage(duplicates, types=["Entity"]).matches()
    assert collect_tuples(matches.groupBy("uk_id", "name_distance").count()) == [
        (1, 1, 50_000)
    ]


def test_screening_applies_secondary_checks_only_to_provided_fields(spark, linkage):
    expected = {
        ("Entity", "ASHCRAFT METAL", None, "Sudia"): [3],
        ("Entity", "Ashcraft Metals", None, None): [3, 103],
        ("Individual", "Orvan Teskil", "06/03/1971", None): [120],
        ("Individual", "Undated Person", "unreadable", None): [24, 124],
        ("Individual", "Undated Person", "05/03/1971", None): [],
        (None, "Orvan Teskil", "00/00/1971", "Sudia"): [20, 21, 110, 120],
        ("Ship", "Ashcraft Metals", None, None): [],
    }
    schema = (
        "request_id int, type string, name string, date_of_birth string, country string"
    )
    requests = with_profile(
        make_df(spark, [(n, *row) for n, row in enumerate(expected)], schema)
    )
    hits = Screen(usable_records(linkage.lists), ["id"]).hits(requests)
    assert collect_tuples(requests.join(hits, "profile"), "request_id", "id") == [
        (request_id, hit_id)
        for request_id, ids in enumerate(expected.values())
        for hit_id in ids
    ]
