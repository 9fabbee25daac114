"""Check results with no exact SQL equivalent against exact baselines or known values."""

from collections import Counter
from itertools import product

import pytest

from listweave.functions.scripts import latin_forms, script_of
from listweave.operators.frames import filter_by_list
from listweave.operators.trigram_join import trigram_pairs
from listweave.plans.names.queries import cross_script_name_pairs, similar_person_names
from listweave.plans.profiling.queries import approx_name_overlap
from listweave.plans.review.queries import review_sample
from listweave.plans.stages.queries import record_names
from tests.builders import aliases, entity, make_person, collect_tuples, write_tables
from tests.compare import edit_distance, expected_sql_rows


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_name_overlap_is_within_tolerance(spark, tables):
    estimates = {row.type: row for row in approx_name_overlap(spark, tables).collect()}
    for exact in expected_sql_rows(tables, "name_overlap"):
        estimate = estimates.pop(exact["type"])
        for column in ("uk_names", "ofac_names", "all_names"):
            assert estimate[column] == pytest.approx(exact[column], rel=0.03, abs=2)
        tolerance = max(2, 0.05 * exact["all_names"])
        assert estimate.shared_names == pytest.approx(
            exact["shared_names"], abs=tolerance
        )
    assert not estimates


def test_trigram_pairs_have_exact_similarity_and_high_recall(spark, tables):
    actual = {
        row[:2]: row.similarity for row in similar_person_names(spark, tables).collect()
    }
    expected_rows = expected_sql_rows(tables, "trigram_similar_names")
    expected = {
        (row["uk_name"], row["ofac_name"]): row["similarity"] for row in expected_rows
    }
    fuzzy_pairs = {(uk, ofac) for uk, ofac in expected if uk != ofac}
    missed_pairs = expected.keys() - actual.keys()

    assert fuzzy_pairs
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert missed_pairs <= fuzzy_pairs and len(missed_pairs) <= 0.05 * len(fuzzy_pairs)


def test_unrelated_names_do_not_affect_trigram_pairs(spark, sample_tables):
    names_df = record_names(spark, sample_tables).select("list_name", "name")
    unrelated_df = spark.range(50_000).selectExpr("'uk'", "md5(string(id))")
    baseline = collect_tuples(trigram_pairs(names_df, 0.7, miss_rate=0.5))
    assert (
        collect_tuples(trigram_pairs(names_df.union(unrelated_df), 0.7, miss_rate=0.5))
        == baseline
    )


def test_review_sample_is_stratified_weighted_and_reproducible(spark, tables):
    matches = {tuple(row.values()) for row in expected_sql_rows(tables, "best_matches")}
    stratum_sizes = Counter(
        (record_type, distance) for record_type, _, _, distance in matches
    )
    sample, same_seed_sample, other_seed_sample = (
        collect_tuples(review_sample(spark, tables, 5, seed)) for seed in (0, 0, 1)
    )
    sample_counts = Counter((row[0], row[3]) for row in sample)

    assert sample == same_seed_sample != other_seed_sample
    assert len({row[:4] for row in sample} & matches) == len(sample)
    assert sample_counts == {
        stratum: min(size, 5) for stratum, size in stratum_sizes.items()
    }
    for record_type, _, _, distance, size, weight in sample:
        assert size == stratum_sizes[record_type, distance]
        assert weight == pytest.approx(size / sample_counts[record_type, distance])


def test_cross_script_pairs_match_brute_force_comparison(spark, awkward_tables):
    names_df = record_names(spark, awkward_tables).withColumns(
        {"forms": latin_forms("name"), "is_plain": script_of("name") == "plain"}
    )
    expected = []
    for uk, ofac in product(
        *(filter_by_list(names_df, list_name).collect() for list_name in ("uk", "ofac"))
    ):
        if uk.type == ofac.type and uk.is_plain != ofac.is_plain:
            valid_distances = [
                distance
                for forms in set(zip(uk.forms, ofac.forms, strict=True))
                if (distance := edit_distance(*forms))
                <= min(2, max(map(len, forms)) // 5)
            ]
            if valid_distances:
                expected.append(
                    (uk.type, uk.id, ofac.id, uk.name, ofac.name, min(valid_distances))
                )

    actual_df = cross_script_name_pairs(spark, awkward_tables).drop("script", "is_new")
    assert collect_tuples(actual_df) == sorted(expected) != []


def test_cyrillic_and_accented_names_match_their_transliterations(spark, tmp_path):
    # All names are synthetic.
    uk = [
        make_person("1", "Шарко Жилвецкий"),
        make_person("1", "Шарко Жилвецкий"),
        make_person("2", None, aliases=aliases(None, "Hedda Morvay")),
        make_person("3", "Orvan Teskil"),
        make_person("4", "Юн"),
        make_person(None, "Шарко Жилвецкий"),
    ]
    ofac = [
        make_person(11, " SHARKO ZHILVETSKIY"),
        make_person(12, "Sarko Zilvecki"),
        entity(13, "Sharko Zhilvetskiy"),
        make_person(14, "Hédda Mórvay"),
        make_person(15, "Orvan Teskil"),
        make_person(16, "Yan", aliases=aliases("")),
    ]
    pairs_df = cross_script_name_pairs(
        spark, write_tables(tmp_path, uk_list=uk, ofac_list=ofac)
    )
    assert collect_tuples(
        pairs_df, "uk_id", "ofac_id", "script", "latin_distance", "is_new"
    ) == [
        (1, 11, "cyrillic", 0, True),
        (1, 12, "cyrillic", 1, True),
        (2, 14, "accented", 0, False),
    ]
