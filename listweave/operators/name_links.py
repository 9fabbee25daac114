"""Link similar names across two join sides, once per distinct name rather than per record."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel
from listweave.limits import PARTY_SKEW_THRESHOLD, LINK_COUNT_THRESHOLD
from listweave.operators.edit_join import EditIndex
from listweave.operators.frames import as_join_side
from listweave.operators.skew import tiled_join
from listweave.schemas import LIST_NAMES, OFAC, UK
from listweave.workspace import materialize, materialize_if_any


@dataclass(frozen=True)
class NameLinks:
    """Pairs of names, one from each join side, that are within the maximum edit distance.

    A link is *skewed* (``is_crowded``) if either of its names occurs in many rows. Joining the
    rows of a non-skewed link has a bounded cost; skewed links need separate handling.

    Attributes:
        table: The blocking key, both ``<side>_name`` columns, ``name_distance`` and ``is_crowded``.
        crowded: The skewed links, without that flag. Stored separately, they are known to be
            small, so their rows can be found without shuffling all other rows.
        crowded_types: The record types that may have a skewed link.
        sides: The column prefixes of the left and right sides.
        block: The blocking key columns, including ``type``, on which both names of a link agree.
        are_many: Whether the link count exceeds ``LINK_COUNT_THRESHOLD``.
    """

    table: DataFrame
    crowded: DataFrame
    crowded_types: frozenset[str]
    sides: tuple[str, str]
    block: tuple[str, ...]
    are_many: bool

    @classmethod
    def store(
        cls,
        links: DataFrame,
        sides: tuple[str, str] = LIST_NAMES,
        blocking_key: tuple[str, ...] = ("type",),
    ) -> Self:
        """Materialize links, flagging skew from the name frequencies in ``<side>_bearers``."""
        frequency_columns = [f"{side}_bearers" for side in sides]
        is_skewed = f"greatest({', '.join(frequency_columns)}) > {PARTY_SKEW_THRESHOLD.of(links)}"
        flagged = links.selectExpr("*", f"{is_skewed} AS is_crowded").drop(
            *frequency_columns
        )
        table = materialize(flagged, "name-links")
        skewed = table.where("is_crowded").drop("is_crowded")
        stored_skewed, link_count = run_in_parallel(
            links.sparkSession,
            lambda: materialize_if_any(skewed, "crowded-links"),
            table.count,
        )
        exceeds_threshold = link_count > LINK_COUNT_THRESHOLD.of(links)
        if stored_skewed is None:
            return cls(
                table, skewed, frozenset(), sides, blocking_key, exceeds_threshold
            )
        skewed_types = stored_skewed.agg(F.collect_set("type")).first()[0]
        return cls(
            table,
            stored_skewed,
            frozenset(skewed_types),
            sides,
            blocking_key,
            exceeds_threshold,
        )

    def where(self, condition: Column | str) -> Self:
        """Return the links that satisfy ``condition``."""
        table = self.table.where(condition)
        skewed = self.crowded.where(condition)
        return replace(self, table=table, crowded=skewed)

    def linked(self, df: DataFrame, side: str) -> DataFrame:
        """Filter one side's rows to those whose name has a link."""
        return df.join(self.table, self._key(side), "semi")

    def narrowed(self, df: DataFrame, side: str) -> DataFrame:
        """Prefilter a join input to its ``linked`` rows, unless that would require a shuffle."""
        return df if self.are_many else self.linked(df, side)

    def in_crowds(self, df: DataFrame, side: str) -> DataFrame:
        """Filter one side's rows to those whose name has a skewed link."""
        return df.join(self.crowded, self._key(side), "semi")

    def join_ordinary(
        self, left: DataFrame, right: DataFrame, on: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``join``, but for non-skewed links only."""
        left_key, right_key = map(self._key, self.sides)
        non_skewed = self.table.where("NOT is_crowded").drop("is_crowded")
        if self.are_many:
            # Force a sort-merge join: the planner estimates the size of exploded rows from their
            # compressed files and would broadcast entire lists.
            left = left.hint("merge")
            right = right.hint("merge")
        return non_skewed.join(left, left_key).join(right, [*right_key, *on])

    def join_crowded(
        self, left: DataFrame, right: DataFrame, on: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``join``, but for skewed links only, distributing their pairs across many tasks."""
        left_key, right_key = map(self._key, self.sides)
        left, right = self.in_crowds(left, self.sides[0]), self.in_crowds(
            right, self.sides[1]
        )
        skewed_sides = run_in_parallel(
            left.sparkSession,
            lambda: materialize(self.crowded.join(left.distinct(), left_key), "crowd"),
            lambda: materialize(right.distinct(), "crowd"),
        )
        return tiled_join(*skewed_sides, [*right_key, *on])

    def join(
        self, left: DataFrame, right: DataFrame, on: Sequence[str] = ()
    ) -> DataFrame:
        """Join both sides on linked names and on the additional join keys in ``on``.

        Duplicate input rows are not guaranteed to be either preserved or removed.
        """
        pairs = self.join_ordinary(left, right, on)
        if not self.crowded_types:
            return pairs
        return pairs.unionByName(self.join_crowded(left, right, on))

    def fan_out(self, df: DataFrame) -> DataFrame:
        """``join`` the UK and OFAC rows of a frame with ``list_name``, ``type`` and ``name``."""
        uk, ofac = (as_join_side(df, side, "type") for side in LIST_NAMES)
        return self.join(uk, self.narrowed(ofac, OFAC))

    def _key(self, side: str) -> list[str]:
        return [*self.block, f"{side}_name"]


def count_name_frequencies(
    names: DataFrame, scope: Sequence[str] = ("list_name", "type")
) -> DataFrame:
    """Count the rows per ``scope`` and ``name``, and materialize the result."""
    frequencies = names.groupBy(*scope, "name").agg(F.expr("count(*) AS bearers"))
    return materialize(frequencies, "names")


def index_uk_names(
    frequencies: DataFrame, max_edits: int, stored: bool = False
) -> EditIndex:
    """Index the UK names in a ``count_name_frequencies`` table."""
    return EditIndex(
        as_join_side(frequencies, UK, "type"), "uk_name", max_edits, ["type"], stored
    )


def link_to_index(uk_index: EditIndex, frequencies: DataFrame) -> NameLinks:
    """Link the OFAC names in a ``count_name_frequencies`` table to indexed UK names."""
    return NameLinks.store(
        uk_index.lookup(as_join_side(frequencies, OFAC, "type"), "ofac_name")
    )


def link_names(names: DataFrame, max_edits: int) -> NameLinks:
    """Link similar names across the lists, given rows of ``list_name``, ``type`` and ``name``."""
    frequencies = count_name_frequencies(names)
    return link_to_index(index_uk_names(frequencies, max_edits), frequencies)
