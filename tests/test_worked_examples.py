"""Test reports on small synthetic datasets against hand-computed expected rows."""

from datetime import UTC, datetime

from listweave.plans.attributes.queries import (
    contradicted_matches,
    unknown_country_spellings,
)
from listweave.plans.editions.queries import one_sided_delistings
from listweave.plans.screening.queries import screening_differences
from listweave.plans.stages.queries import entity_candidates
from tests.builders import address, entity, make_person, collect_tuples, write_tables


def _build_change(change_id, kind, record):
    published_at = datetime(2024, 1, change_id, tzinfo=UTC)
    return {
        "change_id": change_id,
        "change_kind": kind,
        "published_at": published_at,
        **record,
    }


def _build_removals(*ids):
    return [
        _build_change(n, "remove", {"id": removed_id})
        for n, removed_id in enumerate(ids, start=1)
    ]


def test_party_is_delisted_only_when_all_its_ids_are_removed(spark, tmp_path):
    names = [
        "Brel Shipping",
        "Ashcraft Metals",
        "Eld Optics",
        "Norvane Oil",
        "Quillon Bank",
    ]
    tables = write_tables(
        tmp_path,
        uk_list=[entity(str(n), name) for n, name in enumerate(names, start=1)],
        ofac_list=[
            entity(10 * n + offset, name)
            for n, name in enumerate(names, 1)
            for offset in (0, 1)
        ],
        uk_changes=_build_removals("3", "4"),
        ofac_changes=[
            *_build_removals(10, 20, 21, 30, 40, 41, 50, 51),
            _build_change(9, "add", entity(51, "Quillon Bank")),
        ],
    )
    result_df = one_sided_delistings(spark, tables)
    assert collect_tuples(
        result_df, "uk_id", "ofac_id", "removed_from", "change_id"
    ) == [
        (2, 20, "ofac", 2),
        (2, 21, "ofac", 3),
        (3, 31, "uk", 1),
    ]


def test_entity_candidates_are_filtered_by_name_and_country_without_scoring(
    spark, tmp_path, capsys
):
    uk_record = entity("1", "Brel Shipping", address("Norland", "1 Quay", "N1"))
    ofac_records = [
        entity(
            2, "BREL SHIPING", address("Norlund", "Dock"), address("Sudmark", "3 Pier")
        ),
        entity(3, "Brel Shipping"),
        entity(4, "Brel Shipping", address("Sudmark")),
        entity(5, "Brel Holdings", address("Norland")),
    ]
    result_df = entity_candidates(
        spark, write_tables(tmp_path, uk_list=[uk_record] * 2, ofac_list=ofac_records)
    )
    assert collect_tuples(result_df) == [
        (
            1,
            2,
            "brel shipping",
            "brel shiping",
            "norland",
            "norlund",
            "1 quay",
            "dock",
            "n1",
            None,
        ),
        (
            1,
            3,
            "brel shipping",
            "brel shipping",
            "norland",
            None,
            "1 quay",
            None,
            "n1",
            None,
        ),
    ]
    result_df.explain()
    assert "levenshtein(uk_address_value" not in capsys.readouterr().out


def test_match_is_contradicted_when_an_attribute_conflicts_and_none_agree(
    spark, tmp_path
):
    quay_address = address(None, "1 Quay, Port Eld")
    dock_address = address(None, "2 Dock, Tarn")
    id_numbers = [{"comment": "register", "value": "AB-123456"}]
    uk_records = [
        entity("1", "Brel Shipping", quay_address),
        entity("2", "Ashcraft Metals", quay_address, id_numbers=id_numbers),
        entity("3", "Eld Optics", quay_address),
        make_person("4", "Orvan Teskil", "05/03/1971", place_of_birth="Tarn"),
    ]
    ofac_records = [
        entity(11, "Brel Shipping", dock_address),
        entity(12, "Ashcraft Metals", dock_address, id_numbers=id_numbers),
        entity(13, "Eld Optics"),
        make_person(14, "Orvan Teskil", "1971", place_of_birth="Port Eld"),
    ]
    result_df = contradicted_matches(
        spark, write_tables(tmp_path, uk_list=uk_records, ofac_list=ofac_records)
    )
    expected = [(1, 11, ["address"]), (4, 14, ["place"])]
    assert collect_tuples(result_df, "uk_id", "ofac_id", "conflicts") == expected


def test_unknown_country_spellings_report_party_count_and_closest_match(
    spark, tmp_path
):
    tables = write_tables(
        tmp_path,
        country_names=[
            {"spelling": "norland", "country_code": "NO"},
            {"spelling": "norlander", "country_code": "NR"},
        ],
        uk_list=[
            entity(
                "1", "a", address("Norlande"), address("NORLANDE"), address("Norland")
            )
        ],
        ofac_list=[
            entity(1, "b", address(" Norlande")),
            make_person(2, "c", nationality=["Sudmark"]),
        ],
    )
    assert collect_tuples(unknown_country_spellings(spark, tables)) == [
        ("norlande", 2, "norland", "NO", 1),
        ("sudmark", 1, None, None, None),
    ]


def test_screening_differences_report_new_and_cleared_hits_but_not_respellings(
    spark, tmp_path
):
    names = ["Brel Shipping", "Ashcraft Metals", "Eld Optics", "Norvane Oil"]
    tables = write_tables(
        tmp_path,
        ofac_list=[entity(n, name) for n, name in enumerate(names[:3])],
        ofac_changes=[
            *_build_removals(0),
            _build_change(2, "amend", entity(1, "Ashcraft Metal")),
        ],
        uk_changes=[_build_change(1, "add", entity("7", "Norvan Oil"))],
        screening_requests=[
            {"request_id": n, "requester_id": 9, "name": name}
            for n, name in enumerate(names)
        ],
    )
    assert collect_tuples(screening_differences(spark, tables)) == [
        (0, 9, "ofac", 0, "cleared", 0),
        (3, 9, "uk", 7, "new", 1),
    ]
