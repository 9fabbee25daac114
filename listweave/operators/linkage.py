"""Record linkage between two watchlists, with expensive steps shared across all results."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cached_property, partial
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel
from listweave.operators.births import BirthDateRanges, parse_birth_dates
from listweave.operators.comparisons import (
    EntityComparison,
    PersonComparison,
    explode_nationalities,
)
from listweave.operators.copies import DuplicateGroups, interchangeable_ids
from listweave.operators.frames import (
    unpivot_pairs,
    pair_column_names,
    filter_by_list,
    filter_by_type,
    union_all,
)
from listweave.operators.matchers import Matcher
from listweave.operators.name_links import NameLinks, link_names
from listweave.operators.records import explode_names, usable_records
from listweave.rules import DEFAULT_RULES, MatchRules
from listweave.schemas import (
    ENTITY,
    INDIVIDUAL,
    LIST_NAMES,
    MATCHED_TYPES,
    OFAC,
    PAIR_KEY,
    PARTY_KEY,
    UK,
)
from listweave.workspace import materialize


class Linkage:
    """Matches the organisations and people of the UK list with those of the OFAC list.

    Name links and birth dates are computed and materialized on first use; everything else is a
    lazy DataFrame derived from them.

    Args:
        lists: The rows of both lists, from ``combine_lists``.
        rules: The matching rules.
        types: The record types to match.
        links: Name links to reuse. They may cover more names than ``lists`` has.
        births: Birth dates to reuse. They may cover more ids than ``lists`` has.
    """

    def __init__(
        self,
        lists: DataFrame,
        rules: MatchRules = DEFAULT_RULES,
        types: Sequence[str] = MATCHED_TYPES,
        links: NameLinks | None = None,
        births: BirthDateRanges | None = None,
    ) -> None:
        self.lists = lists
        self.records = usable_records(lists, types)
        if rules.strict_aliases:
            self.records = self.records.withColumn(
                "name", F.expr("nvl2(aliases, name, NULL)")
            )
        self.rules = rules
        self.types = tuple(types)
        self._links = links
        self._births = births
        self._has_stored_pairs = False

    @cached_property
    def names(self) -> DataFrame:
        """Each record's ``list_name``, ``type`` and ``id`` per ``name``; may contain duplicates."""
        return explode_names(self.records, *PARTY_KEY)

    @property
    def links(self) -> NameLinks:
        """The name pairs that satisfy the rules."""
        if self._links is None:
            self._links = link_names(self.names, self.rules.max_name_edits)
        if self.rules.characters_per_edit is None:
            return self._links
        return self._links.where(
            f"{self.rules.characters_per_edit} * name_distance"
            " <= greatest(length(uk_name), length(ofac_name))"
        )

    @property
    def births(self) -> BirthDateRanges:
        """The parsed birth dates."""
        if self._births is None:
            self._births = BirthDateRanges(
                parse_birth_dates(self.records, self.rules.circa)
            )
        return self._births

    @cached_property
    def entities(self) -> Matcher:
        """The matcher for organisations."""
        return Matcher(self.records, self.links, EntityComparison(self.rules))

    @cached_property
    def individuals(self) -> Matcher:
        """The matcher for individuals."""
        self.prepare()
        return Matcher(
            self.records, self.links, PersonComparison(self.rules, self.births)
        )

    def prepare(self) -> Self:
        """Compute the name links and, when matching individuals, the birth dates in parallel."""
        steps = [lambda: self.links] if self._links is None else []
        if self._births is None and INDIVIDUAL in self.types:
            steps.append(lambda: self.births)
        self._in_parallel(*steps)
        return self

    def store_pairs(self) -> Self:
        """Materialize candidate pairs; useful when several results need their text columns."""
        self.prepare()
        self._in_parallel(
            *(self.matcher(record_type).store_pairs for record_type in self.types)
        )
        self._has_stored_pairs = True
        return self

    def store_scores(self) -> Self:
        """Materialize candidate pair scores; useful when several results depend on them."""
        self.prepare()
        self._in_parallel(
            *(self.matcher(record_type).store_scores for record_type in self.types)
        )
        return self

    def matcher(self, record_type: str) -> Matcher:
        """Return the matcher for a record type."""
        return self.entities if record_type == ENTITY else self.individuals

    def per_type(self, get_result: Callable[[Matcher], DataFrame]) -> DataFrame:
        """Union the output of ``get_result`` for each matcher, with a leading ``type`` column."""

        def get_labelled_result(record_type: str) -> DataFrame:
            return get_result(self.matcher(record_type)).selectExpr(
                f"'{record_type}' AS type", "*"
            )

        self.prepare()
        return union_all(
            self._in_parallel(
                *(
                    partial(get_labelled_result, record_type)
                    for record_type in self.types
                )
            )
        )

    def matches(self, chooser: str = OFAC) -> DataFrame:
        """Return the best match for each id in the list ``chooser``, breaking ties by lowest id.

        The result has the columns ``type``, ``ofac_id``, ``uk_id`` and ``name_distance``.
        """
        return self.per_type(
            lambda matcher: matcher.best_pairs(chooser).select(
                "ofac_id", "uk_id", "name_distance"
            )
        )

    def name_pairs(self) -> DataFrame:
        """Return every pair of ids with linked names, with one row per name pair."""
        pairs = self.links.fan_out(self.names)
        return pairs.select(
            *PAIR_KEY, "uk_name", "ofac_name", "name_distance"
        ).distinct()

    def individual_candidates(self) -> DataFrame:
        """Return pairs of individuals with linked names, with birth places and nationalities.

        No birth date filter is applied.
        """
        fields = PersonComparison.record_fields
        if self._has_stored_pairs and INDIVIDUAL in self.types:
            name_matches = self.individuals.named_alike()
        else:
            people = explode_names(
                filter_by_type(self.records, INDIVIDUAL), *PARTY_KEY, *fields
            )
            name_matches = self.links.fan_out(people)
        pairs = explode_nationalities(name_matches, *LIST_NAMES)
        return pairs.select(pair_column_names("id", "name", *fields)).distinct()

    def with_rules(self, **overrides: Any) -> "Linkage":
        """Return a linkage with rule overrides, reusing intermediate results that remain valid."""
        rules = replace(self.rules, **overrides)
        current_rules = self.rules
        can_reuse_links = rules.max_name_edits == current_rules.max_name_edits and (
            rules.strict_aliases or not current_rules.strict_aliases
        )
        self.prepare()
        return Linkage(
            self.lists,
            rules,
            self.types,
            self._links if can_reuse_links else None,
            self._births if rules.circa == current_rules.circa else None,
        )

    def with_strict_aliases(self) -> "Linkage":
        """Return a linkage where records with null aliases have no names, reusing stored scores."""
        strict = self.with_rules(strict_aliases=True)
        for record_type in self.types:
            self.matcher(record_type).share_strict_scores(strict.matcher(record_type))
        return strict

    def without_copies(
        self,
        find_duplicates: Callable[[DataFrame], DuplicateGroups] = interchangeable_ids,
    ) -> tuple["Linkage", DuplicateGroups]:
        """Return a linkage with one representative id per duplicate group, and the groups.

        A large group makes its name links skewed, so only records with such names are grouped.
        """
        if not self.prepare().links.crowded_types:
            return self, DuplicateGroups.none(self.records.sparkSession)
        duplicates = find_duplicates(self.crowded_records())
        deduplicated = self.restricted_to(duplicates.leads_only(self.lists))
        for record_type in self.types:
            self.matcher(record_type).share_scores(
                deduplicated.matcher(record_type), duplicates
            )
        return deduplicated, duplicates

    def restricted_to(self, lists: DataFrame) -> "Linkage":
        """Apply the same rules to a subset of the lists that omits only whole parties."""
        self.prepare()
        return Linkage(lists, self.rules, self.types, self._links, self._births)

    def for_ofac_ids(self, ids: DataFrame) -> "Linkage":
        """Link each given ``type`` and ``ofac_id`` to the full UK list, reusing stored scores."""
        requested_ids = materialize(
            ids.selectExpr("type", "ofac_id AS id"), "asking-ids"
        )
        ofac = filter_by_list(self.lists, OFAC).join(
            requested_ids, ["type", "id"], "semi"
        )
        lists = filter_by_list(self.lists, UK).unionByName(
            materialize(ofac, "asking-records")
        )
        restricted = self.restricted_to(lists)
        for record_type in self.types:
            self.matcher(record_type).share_scores_of(
                requested_ids, restricted.matcher(record_type)
            )
        return restricted

    def crowded_records(self) -> DataFrame:
        """Return all records for ids that have a name in a skewed link."""
        if not self.links.crowded_types:
            return self.records.limit(0)
        names = unpivot_pairs(self.links.crowded, "name", "type")
        skewed_ids = self.names.join(names, names.columns, "semi").select(
            "list_name", "id"
        )
        ids = materialize(skewed_ids.distinct(), "crowded-ids")
        return self.records.join(ids, ids.columns, "semi")

    def _in_parallel(self, *steps: Callable[[], Any]) -> list[Any]:
        return run_in_parallel(self.records.sparkSession, *steps)
