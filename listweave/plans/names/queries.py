"""Fuzzy matching of reordered, transliterated and partially overlapping names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listweave.execution import repartition_scan
from listweave.functions.dates import years_covered
from listweave.functions.scripts import latin_forms, script_of
from listweave.functions.text import sorted_words, sound_codes
from listweave.operators.births import BirthDateRanges, parse_birth_dates
from listweave.operators.edit_join import EditIndex
from listweave.operators.frames import as_join_side, unpivot_pairs, prefix_columns
from listweave.operators.linkage import Linkage
from listweave.operators.name_links import NameLinks, count_name_frequencies, link_names
from listweave.operators.records import explode_names, usable_records
from listweave.operators.skew import tiled_join
from listweave.operators.trigram_join import BAND_WIDTH, trigram_pairs
from listweave.operators.word_join import word_cosine_pairs
from listweave.rules import DEFAULT_RULES
from listweave.schemas import ENTITY, INDIVIDUAL, LIST_NAMES, PAIR_KEY, PARTY_KEY, UK
from listweave.sources.tables import read_lists
from listweave.workspace import materialize


def reordered_name_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find id pairs with similar token-sorted names; ``is_new`` if they match only after sorting.

    The original names only determine ``is_new``, so they are linked only for the paired ids.
    """
    linkage = Linkage(read_lists(spark, tables_dir))
    sorted_names = linkage.names.withColumn("name", sorted_words("name")).where(
        "name <> ''"
    )
    pairs = link_names(sorted_names, linkage.rules.max_name_edits).fan_out(sorted_names)
    reordered_pairs = materialize(pairs.select(*PAIR_KEY, "name_distance"), "reordered")
    paired_ids = unpivot_pairs(reordered_pairs, "id", "type").distinct().hint("merge")
    names = materialize(
        linkage.names.join(paired_ids, PARTY_KEY, "semi"), "paired-names"
    )
    original_pairs = link_names(names, linkage.rules.max_name_edits).fan_out(names)
    return (
        reordered_pairs.selectExpr(*PAIR_KEY, "name_distance", "true AS is_new")
        .union(original_pairs.selectExpr(*PAIR_KEY, "NULL", "false"))
        .groupBy(PAIR_KEY)
        .agg(
            F.expr("min(name_distance) AS sorted_distance"),
            F.expr("bool_and(is_new) AS is_new"),
        )
        .where("sorted_distance IS NOT NULL")
    )


def sound_alike_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match individuals whose names have the same Soundex codes and whose birth dates agree.

    Soundex codes are not very selective, so birth year is also part of the blocking key.
    """
    individuals = usable_records(read_lists(spark, tables_dir), [INDIVIDUAL])
    birth_dates = BirthDateRanges(parse_birth_dates(individuals, DEFAULT_RULES.circa))
    years = birth_dates.ranges.select(
        "list_name", "id", F.explode(years_covered()).alias("year")
    )
    phonetic_names = materialize(
        explode_names(individuals, "list_name", "id")
        .distinct()
        .withColumn("sound", F.array_join(sound_codes("name"), " "))
        .where("contains(sound, ' ')")
        .join(years.distinct(), ["list_name", "id"]),
        "sounds",
    )
    keys = ["sound", "year"]
    candidates = (
        tiled_join(
            *(as_join_side(phonetic_names, side, *keys) for side in LIST_NAMES), keys
        )
        .groupBy("uk_id", "ofac_id")
        .agg(F.expr("min(levenshtein(uk_name, ofac_name)) AS name_distance"))
    )
    matches = birth_dates.agreeing(candidates, DEFAULT_RULES.birth_test)
    return matches.select(candidates.columns).distinct()


def weighted_word_name_pairs(
    spark: SparkSession, tables_dir: str, min_similarity: float = 0.8
) -> DataFrame:
    """Pair entity names by weighted token cosine similarity, which down-weights legal forms."""
    entities = usable_records(read_lists(spark, tables_dir), [ENTITY])
    return word_cosine_pairs(explode_names(entities, "list_name"), min_similarity)


def similar_person_names(
    spark: SparkSession,
    tables_dir: str,
    min_similarity: float = 0.7,
    band_width: int = BAND_WIDTH,
) -> DataFrame:
    """Pair individuals' names by trigram similarity; the approximate join may miss a few pairs."""
    individuals = usable_records(read_lists(spark, tables_dir), [INDIVIDUAL])
    return trigram_pairs(
        explode_names(individuals, "list_name"), min_similarity, band_width=band_width
    )


def cross_script_links(
    names: DataFrame, max_edits: int, characters_per_edit: int
) -> NameLinks:
    """Link each list's Cyrillic and accented names to the other list's plain Latin names.

    ``name_distance`` is the minimum edit distance between the plain Latin forms, comparing only
    forms from the same transliteration scheme.
    """
    variants = materialize(
        repartition_scan(count_name_frequencies(names))
        .select("*", script_of("name").alias("script"))
        .select("*", F.posexplode(latin_forms("name")).alias("custom", "form"))
        .withColumn("uk_is_plain", F.expr(f"(list_name = '{UK}') = (script = 'plain')"))
        .drop("list_name"),
        "latin-forms",
    )
    keys = ["type", "custom", "uk_is_plain"]
    plain = prefix_columns(
        variants.where("script = 'plain'").drop("script"), "plain", *keys
    )
    transliterated = prefix_columns(
        variants.where("script <> 'plain'"), "other", *keys, "script"
    )
    per_list_exprs = [
        f"if(uk_is_plain = {side == UK}, plain_{column}, other_{column}) AS {side}_{column}"
        for column in ("name", "bearers")
        for side in LIST_NAMES
    ]
    links = (
        EditIndex(plain, "plain_form", max_edits, keys)
        .lookup(transliterated, "other_form", "edits")
        .where(
            f"{characters_per_edit} * edits <= greatest(length(plain_form), length(other_form))"
        )
        .groupBy("type", "script", *map(F.expr, per_list_exprs))
        .agg(F.min("edits").alias("name_distance"))
    )
    return NameLinks.store(links)


def cross_script_name_pairs(
    spark: SparkSession,
    tables_dir: str,
    max_edits: int = 2,
    characters_per_edit: int = 5,
) -> DataFrame:
    """Pair names that are Cyrillic or accented in one list and plain Latin in the other.

    ``latin_distance`` is their edit distance after transliteration. ``is_new`` flags pairs
    whose original names exceed the edit distance threshold of standard matching.
    """
    names = explode_names(usable_records(read_lists(spark, tables_dir)), *PARTY_KEY)
    pairs = cross_script_links(names, max_edits, characters_per_edit).fan_out(names)
    return pairs.distinct().selectExpr(
        *PAIR_KEY,
        "uk_name",
        "ofac_name",
        "script",
        "name_distance AS latin_distance",
        f"levenshtein(uk_name, ofac_name, {DEFAULT_RULES.max_name_edits}) < 0 AS is_new",
    )
