"""Flatten and clean nested watchlist records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listweave.functions.dates import with_date_range
from listweave.functions.text import clean, clean_distinct_texts
from listweave.operators.frames import filter_by_type
from listweave.rules import DEFAULT_RULES, CircaPadding
from listweave.schemas import (
    ADDRESS_PARTS,
    ENTITY,
    INDIVIDUAL,
    MATCHED_TYPES,
    OFAC,
    PARTY_KEY,
)

_WRITTEN_NAMES = "array_append(coalesce(aliases.value, array()), name)"


def usable_records(lists: DataFrame, types: Sequence[str] = MATCHED_TYPES) -> DataFrame:
    """Return the records eligible for matching: those of the given ``types`` with a non-null id."""
    return filter_by_type(lists, *types).where("id IS NOT NULL")


def cleaned_record_names() -> Column:
    """Return a record's distinct cleaned names: its primary name and its alias values."""
    return clean_distinct_texts(F.expr(_WRITTEN_NAMES))


def cleaned_addresses() -> Column:
    """Return a record's distinct cleaned addresses, with fields named ``address_<part>``."""

    def clean_address(address: Column) -> Column:
        return F.struct(
            *(clean(address[part]).alias(f"address_{part}") for part in ADDRESS_PARTS)
        )

    return F.array_distinct(F.transform("addresses", clean_address))


def explode_names(records: DataFrame, *keep: str) -> DataFrame:
    """Explode records into the ``keep`` columns and a cleaned ``name``; may contain duplicates."""
    raw_names = records.selectExpr(
        *keep, f"explode(array_distinct({_WRITTEN_NAMES})) AS name"
    )
    return raw_names.where("name IS NOT NULL").withColumn("name", clean("name"))


def name_index(records: DataFrame) -> DataFrame:
    """Return the distinct names of each party, flagging primary names in ``is_primary``."""
    with_primary = records.withColumn("primary_name", clean("name"))
    return (
        explode_names(with_primary, *PARTY_KEY, "primary_name")
        .groupBy(*PARTY_KEY, "name")
        .agg(F.expr("bool_or(name <=> primary_name) AS is_primary"))
    )


def with_dob_range(df: DataFrame, padding: CircaPadding) -> DataFrame:
    """Add ``circa``, ``min_dob`` and ``max_dob`` from a cleaned ``dob`` in its list's format."""
    return with_date_range(df, F.col("list_name") == OFAC, padding)


def birth_ranges(
    records: DataFrame,
    padding: CircaPadding = DEFAULT_RULES.circa,
    keep: Sequence[str] = ("list_name", "id"),
) -> DataFrame:
    """Return one row per reported date of birth (numeric in the UK list, textual in OFAC's).

    The result has the ``keep`` columns, the cleaned ``dob``, ``circa``, ``min_dob`` and ``max_dob``.
    """
    individuals = filter_by_type(records, INDIVIDUAL)
    raw_dobs = individuals.selectExpr("*", "explode(reported_dates_of_birth) AS dob")
    cleaned_dobs = raw_dobs.select(
        *dict.fromkeys([*keep, "list_name"]), clean("dob").alias("dob")
    )
    return with_dob_range(cleaned_dobs, padding).select(
        *keep, "dob", "circa", "min_dob", "max_dob"
    )


def _flatten(
    records: DataFrame, entries_sql: str, entry_fields: dict[str, str]
) -> DataFrame:
    """Explode each combination of id number, alias and ``entries_sql`` item, and clean all text."""
    primary_alias_sql = "named_struct('type', 'name', 'value', name)"
    arrays = {
        "id_number": "id_numbers",
        "alias": f"array_distinct(array_append(coalesce(aliases, array()), {primary_alias_sql}))",
        "entry": entries_sql,
    }
    fields = {
        "name": "name",
        "alias_value": "alias.value",
        "alias_type": "alias.type",
        "id_number_value": "id_number.value",
        "id_number_comment": "id_number.comment",
        "position": "position",
        **entry_fields,
    }
    for element, array in arrays.items():
        records = records.selectExpr("*", f"explode_outer({array}) AS {element}")
    return records.select(
        "list_name", "id", *(clean(v).alias(k) for k, v in fields.items())
    )


def flatten_entities(lists: DataFrame) -> DataFrame:
    """Flatten each organisation record to a row per combination of id number, alias and address."""
    fields = {f"address_{part}": f"entry.{part}" for part in ADDRESS_PARTS}
    return _flatten(
        usable_records(lists, [ENTITY]), "array_distinct(addresses)", fields
    )


def flatten_individuals(lists: DataFrame) -> DataFrame:
    """Flatten each person record to a row per combination of id number, alias and nationality."""
    fields = {"place_of_birth": "place_of_birth", "nationality": "entry"}
    return _flatten(usable_records(lists, [INDIVIDUAL]), "nationality", fields)
