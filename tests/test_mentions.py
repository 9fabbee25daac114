"""Test detection of organisation mentions in position fields. All names and roles are fictional."""

import random

from listweave.plans.attributes.queries import position_mentions
from tests.builders import (
    TINY_LIMITS,
    aliases,
    entity,
    make_person,
    session_with_limits,
    collect_tuples,
    write_tables,
)
from tests.compare import assert_matches_sql


def test_whole_word_phrase_match_links_person_to_all_named_entities(spark, tmp_path):
    uk = [
        entity(
            "1", "Brel", aliases=aliases("Brel-Shipping", "Brel Shipping", "--", None)
        ),
        entity("2", "Šárka 2"),
        make_person("3", None, position="Head of BREL,\tshipping (Eld)"),
        make_person("4", None, position="Shipping Brelling, Sarka 2"),
        make_person("5", None, position="clerk " * 100_000 + "of ŠÁRKA/2"),
        make_person("6", None, position="Šárka"),
        make_person("6", None, position="2"),
        make_person("x7", None, position="Brel"),
    ]
    ofac = [
        entity(1, "Shipping Eld", position="Brel"),
        make_person(2, "Brel", position=None),
    ]
    tables_dir = write_tables(tmp_path, uk_list=uk * 2, ofac_list=ofac)
    assert collect_tuples(position_mentions(spark, tables_dir)) == [
        ("uk", 3, "ofac", 1, "shipping eld"),
        ("uk", 3, "uk", 1, "brel shipping"),
        ("uk", 5, "uk", 2, "šárka 2"),
    ]


def test_finds_all_names_with_shared_prefixes(spark, tmp_path):
    rng = random.Random(5)

    def generate_text(max_words: int) -> str:
        words = rng.choices(
            ["eld", "Eld", "of", "жук", "𠮷"], k=rng.randint(0, max_words)
        )
        return rng.choice([" ", ", ", "_"]).join(words)

    records = [entity(n % 90, generate_text(7)) for n in range(120)]
    records += [
        make_person(n % 40, None, position=generate_text(25)) for n in range(60)
    ]
    tables_dir = write_tables(tmp_path, ofac_list=records)
    mentions = position_mentions(session_with_limits(spark, TINY_LIMITS), tables_dir)
    assert mentions.count() > 500
    assert_matches_sql(mentions, tables_dir, "position_mentions")
