"""Birth date ranges for each person, aggregated across the records that share an id."""

from copy import copy
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listweave.functions.dates import ends_within, share_a_day, years_covered
from listweave.limits import FACT_SKEW_THRESHOLD
from listweave.operators.frames import as_join_side
from listweave.operators.ranking import top_per_key
from listweave.operators.records import birth_ranges
from listweave.operators.skew import SharedAttributeJoin
from listweave.rules import BirthTest, CircaPadding
from listweave.schemas import LIST_NAMES, OFAC
from listweave.workspace import materialize

DOB_DISTANCE = "abs(datediff(uk_min_dob, ofac_min_dob))"


def birth_test(test: BirthTest) -> Column:
    """Return a predicate for whether a row's UK and OFAC ranges match under ``test``."""
    compare = ends_within if test is BirthTest.ENDPOINT else share_a_day
    return compare("uk_", "ofac_")


def parse_birth_dates(records: DataFrame, padding: CircaPadding) -> DataFrame:
    """Materialize distinct rows of ``list_name``, ``id``, ``dob``, ``min_dob`` and ``max_dob``."""
    return materialize(
        birth_ranges(records, padding).drop("circa").distinct(), "births"
    )


class BirthDateRanges:
    """Both lists' ``ranges`` from ``parse_birth_dates``, prepared for comparing id pairs."""

    def __init__(self, ranges: DataFrame) -> None:
        self.ranges = ranges
        uk, ofac = map(self._yearly, LIST_NAMES)
        self._by_year = SharedAttributeJoin(
            uk, ofac, ["uk_id"], ["ofac_id"], on=["birth_year"]
        )

    def with_ofac(self, ranges: DataFrame) -> Self:
        """Return a copy with additional OFAC ``ranges``, without reprocessing the UK side."""
        extended = copy(self)
        extended.ranges = self.ranges.unionByName(ranges)
        extended._by_year = self._by_year.with_right(extended._yearly(OFAC))
        return extended

    def _yearly(self, side: str) -> DataFrame:
        return self.of_side(side).withColumn(
            "birth_year", F.explode(years_covered(f"{side}_"))
        )

    def of_side(self, list_name: str) -> DataFrame:
        """Return one list's ranges, with each column prefixed by the list name."""
        return as_join_side(self.ranges, list_name)

    def pooled(self) -> DataFrame:
        """Materialize a ``births`` array for each ``list_name`` and ``id`` that has a range.

        The array is null for skewed ids, which have too many ranges to replicate for every pair.
        """
        group_key = ["list_name", "id"]
        bounds = ["min_dob", "max_dob"]
        max_ranges = FACT_SKEW_THRESHOLD.of(self.ranges)
        capped_ranges = top_per_key(
            self.ranges.dropna(subset=bounds), group_key, bounds, max_ranges + 1
        )
        range_array = F.when(
            F.count("*") <= max_ranges, F.sort_array(F.collect_set(F.struct(*bounds)))
        )
        return materialize(
            capped_ranges.groupBy(group_key).agg(range_array.alias("births")),
            "pooled-births",
        )

    def agreeing(
        self, pairs: DataFrame, test: BirthTest, keep_all: bool = False
    ) -> DataFrame:
        """Join ``uk_id``/``ofac_id`` pairs to their UK and OFAC ranges that match under ``test``.

        Returns only the closest match unless ``keep_all`` is set. Ranges are joined on birth year;
        a UK range never spans multiple years, so the join produces no duplicates.
        """
        closest_first = [F.expr(DOB_DISTANCE), "uk_min_dob", "uk_dob", "ofac_dob"]
        matches = self._by_year.attach(
            pairs, birth_test(test), () if keep_all else closest_first
        )
        return matches.drop("birth_year")
