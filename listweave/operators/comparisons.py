"""What makes two records a candidate, and which of two candidates is the better one.

A record makes an *offer* for each of its names with each of its addresses (organisations) or
nationalities and birth dates (people). An offer's *head* is the part that decides whether it is a
candidate for another: the name and the country, or the name and the birth range. The rest, its
*detail*, only orders candidates. Columns start with the name of their list.
"""

from abc import ABC, abstractmethod
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listweave.functions.dates import years_covered
from listweave.functions.text import (
    clean,
    edit_distance_or_default,
    count_shared_items,
    within_edit_distance,
)
from listweave.operators.births import DOB_DISTANCE, BirthDateRanges, birth_test
from listweave.operators.frames import pair_column_names, filter_by_list
from listweave.operators.nearest import find_nearest_candidates
from listweave.operators.skew import tiled_join
from listweave.rules import MatchRules
from listweave.schemas import ADDRESS_PARTS, ENTITY, INDIVIDUAL, LIST_NAMES, OTHER_LIST


def _entries(array: str) -> Column:
    """How many rows ``explode_outer`` makes of an array."""
    return F.greatest(F.array_size(array), F.lit(1)).cast("bigint")


class Comparison(ABC):
    """The test and the scores for one record type."""

    record_type: ClassVar[str]
    record_fields: ClassVar[tuple[str, ...]]
    """The fields that a record's offers take from that record alone, besides its names."""
    source_fields: ClassVar[tuple[str, ...]]
    """The ``record_fields``, and those that are pooled over the records of an id."""
    carried_fields: ClassVar[tuple[str, ...]]
    """The ``record_fields``, and those that ``self_contained`` adds."""
    head_fields: ClassVar[tuple[str, ...]]
    detail_fields: ClassVar[tuple[str, ...]]
    text_columns: ClassVar[list[str]]
    score_columns: ClassVar[list[str]]
    derived_columns: ClassVar[list[str]] = []
    """What a list of all candidates shows after their scores."""
    closeness: ClassVar[str]
    """SQL for the ranking measures as one array, which is lower for a better candidate."""

    @classmethod
    def match_ddl(cls) -> str:
        """The schema of this type's match file."""
        texts = [f"{column} string" for column in cls.text_columns]
        scores = [f"{column} int" for column in (*cls.score_columns, "rank")]
        return ", ".join(["uk_id bigint", "ofac_id bigint", *texts, *scores])

    @abstractmethod
    def offers(self, records: DataFrame, side: str) -> DataFrame:
        """Turn one list's rows of an id, a name and the ``record_fields`` into offers."""

    @abstractmethod
    def passing_offers(self, record_pairs: DataFrame, every: bool) -> DataFrame:
        """Turn pairs of such rows into pairs of offers that pass: all, or at least the best."""

    def self_contained(self, records: DataFrame, side: str) -> DataFrame:
        """Those records of one list that make an offer, with their ``carried_fields``."""
        return filter_by_list(records, side)

    @abstractmethod
    def offer_count(self, side: str) -> Column:
        """At most how many offers the ``carried_fields`` of one side make under one name."""

    def carried_offers(self, record_pairs: DataFrame) -> DataFrame:
        """The passing offers of pairs with ``carried_fields``, found without a shuffle."""
        return self.passing_offers(record_pairs, every=False)

    def lacks_fields(self) -> Column | None:
        """Whether a pair has a record with too much to carry; None if there is no such record."""
        return None

    @abstractmethod
    def without_details(self, records: DataFrame, side: str) -> DataFrame:
        """Make null whatever in one list's ``record_fields`` only orders candidates."""

    @abstractmethod
    def head_test(self) -> Column:
        """Whether two heads with linked names make a candidate."""

    @abstractmethod
    def scores(self) -> dict[str, Column]:
        """The scores after ``name_distance``, in ranking order; the first uses heads only."""

    def head_blocks(self, side: str) -> Column:
        """An array of keys, exactly one of which is shared by any two heads that pass."""
        return F.array(F.lit(0))

    def contenders(
        self, asking: DataFrame, choices: DataFrame, chooser: str, count: int
    ) -> DataFrame:
        """Join two tables on the head of the list that is chosen from, keeping at least the best.

        Args:
            asking: A detail of the list ``chooser``, with a head of the other list.
            choices: The other list's heads, each with its distinct details and their lowest ids.
            count: How many different ids must be kept for each detail that asks.
        """
        return tiled_join(asking, choices, [f"{OTHER_LIST[chooser]}_head"])

    def scored(self, offer_pairs: DataFrame) -> DataFrame:
        """Add the scores and ``closeness``."""
        with_scores = offer_pairs.withColumns(self.scores())
        return with_scores.withColumn("closeness", F.expr(self.closeness))


class EntityComparison(Comparison):
    """Organisations: similar names in similar countries, ranked by how close the addresses are."""

    record_type = ENTITY
    record_fields = source_fields = carried_fields = ("addresses",)
    head_fields = ("name", "address_country")
    detail_fields = ("address_value", "address_postal_code")
    text_columns = pair_column_names(*head_fields, *detail_fields)
    score_columns = [
        "name_distance",
        *(f"address_{part}_distance" for part in ADDRESS_PARTS),
    ]
    closeness = f"array({', '.join(score_columns)})"
    _NEAR_EDITS = (2, 1)

    def __init__(self, rules: MatchRules) -> None:
        self._rules = rules

    def offers(self, records: DataFrame, side: str) -> DataFrame:
        addresses = f"{side}_addresses"
        kept = [name for name in records.columns if name != addresses]
        parts = (
            clean(f"address.{part}").alias(f"{side}_address_{part}")
            for part in ADDRESS_PARTS
        )
        entries = records.selectExpr(
            "*", f"explode_outer(array_distinct({addresses})) AS address"
        )
        return entries.select(*kept, *parts)

    def passing_offers(self, record_pairs: DataFrame, every: bool) -> DataFrame:
        for side in LIST_NAMES:
            record_pairs = self.offers(record_pairs, side)
        return record_pairs.where(self.head_test())

    def offer_count(self, side: str) -> Column:
        return _entries(f"{side}_addresses")

    def without_details(self, records: DataFrame, side: str) -> DataFrame:
        addresses = f"{side}_addresses"
        bare = "named_struct('country', c, 'postal_code', string(NULL), 'value', string(NULL))"
        countries = f"transform(array_distinct({addresses}.country), c -> {bare})"
        return records.withColumn(addresses, F.expr(countries))

    def head_test(self) -> Column:
        limit = self._rules.max_country_edits
        missing = self._rules.missing_distance
        return within_edit_distance(
            *pair_column_names("address_country"), limit, missing
        )

    def contenders(
        self, asking: DataFrame, choices: DataFrame, chooser: str, count: int
    ) -> DataFrame:
        def texts(side: str) -> str:
            fields = ", ".join(
                f"{side}_detail.{side}_{field}" for field in self.detail_fields
            )
            return f"array({fields}) AS texts"

        other = OTHER_LIST[chooser]
        asking = asking.selectExpr("*", f"{other}_head AS group", texts(chooser))
        nearest = find_nearest_candidates(
            asking.select("group", "texts").distinct(),
            choices.selectExpr(
                f"{other}_head AS group", f"{other}_id AS id", texts(other)
            ),
            self._rules.missing_distance,
            self._NEAR_EDITS,
            count,
        )
        chosen = (
            f"choice.texts[{n}] AS {other}_{f}"
            for n, f in enumerate(self.detail_fields)
        )
        return asking.join(nearest, ["group", "texts"]).selectExpr(
            "* EXCEPT (group, texts, choice)",
            f"struct({', '.join(chosen)}) AS {other}_detail",
            f"choice.id AS {other}_id",
        )

    def scores(self) -> dict[str, Column]:
        return {
            f"{field}_distance": edit_distance_or_default(
                *pair_column_names(field), self._rules.missing_distance
            )
            for field in ("address_country", *self.detail_fields)
        }


def explode_nationalities(people: DataFrame, *sides: str) -> DataFrame:
    """One row per element of each side's ``nationality``, cleaned like its ``place_of_birth``."""
    for side in sides:
        nationalities = f"{side}_nationality"
        people = people.withColumn(
            nationalities, F.explode_outer(F.array_distinct(nationalities))
        )
    columns = [
        f"{side}_{field}" for side in sides for field in PersonComparison.record_fields
    ]
    return people.withColumns({column: clean(column) for column in columns})


class PersonComparison(Comparison):
    """People: similar names and agreeing birth dates, ranked by birth place and nationality."""

    record_type = INDIVIDUAL
    record_fields = ("place_of_birth", "nationality")
    source_fields = (*record_fields, "reported_dates_of_birth")
    carried_fields = (*record_fields, "births")
    head_fields = ("name", "min_dob", "max_dob")
    detail_fields = ("dob", *record_fields)
    text_columns = pair_column_names("name", *detail_fields)
    score_columns = [
        "name_distance",
        "dob_distance",
        *(f"{f}_overlap" for f in record_fields),
    ]
    derived_columns = pair_column_names("min_dob")
    closeness = (
        "array(name_distance, dob_distance, -place_of_birth_overlap, -nationality_overlap,"
        " unix_date(uk_min_dob))"
    )

    def __init__(self, rules: MatchRules, births: BirthDateRanges) -> None:
        self._rules, self._births = rules, births

    def offers(self, records: DataFrame, side: str) -> DataFrame:
        origins = explode_nationalities(records, side).distinct()
        return origins.join(self._births.of_side(side), f"{side}_id")

    def passing_offers(self, record_pairs: DataFrame, every: bool) -> DataFrame:
        agreeing = self._births.agreeing(record_pairs, self._rules.birth_test, every)
        return explode_nationalities(agreeing, *LIST_NAMES)

    @cached_property
    def _pooled_births(self) -> DataFrame:
        return self._births.pooled()

    def self_contained(self, records: DataFrame, side: str) -> DataFrame:
        births = filter_by_list(self._pooled_births, side).drop("list_name")
        # The planner would size these arrays by their compressed file, and broadcast them.
        return filter_by_list(records, side).join(births.hint("merge"), "id")

    def offer_count(self, side: str) -> Column:
        return _entries(f"{side}_births") * _entries(f"{side}_nationality")

    def carried_offers(self, record_pairs: DataFrame) -> DataFrame:
        for side in LIST_NAMES:
            ranges = f"inline_outer({side}_births) AS ({side}_min_dob, {side}_max_dob)"
            record_pairs = record_pairs.selectExpr(f"* EXCEPT ({side}_births)", ranges)
        return explode_nationalities(record_pairs.where(self.head_test()), *LIST_NAMES)

    def lacks_fields(self) -> Column | None:
        if self._pooled_births.where("births IS NULL").isEmpty():
            return None
        return F.isnull("uk_births") | F.isnull("ofac_births")

    def without_details(self, records: DataFrame, side: str) -> DataFrame:
        fields = (records.schema[f"{side}_{name}"] for name in self.record_fields)
        return records.withColumns(
            {f.name: F.lit(None).cast(f.dataType) for f in fields}
        )

    def head_test(self) -> Column:
        return birth_test(self._rules.birth_test)

    def scores(self) -> dict[str, Column]:
        overlaps = {
            f"{f}_overlap": count_shared_items(*pair_column_names(f))
            for f in self.record_fields
        }
        return {"dob_distance": F.expr(DOB_DISTANCE), **overlaps}

    def head_blocks(self, side: str) -> Column:
        return years_covered(f"{side}_")


COMPARISONS = {kind.record_type: kind for kind in (EntityComparison, PersonComparison)}
