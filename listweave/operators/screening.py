"""Screen external names against listed records.

A request matches a record of its type (either type, if unspecified) when its name is within the
maximum edit distance of one of the record's names and a secondary check passes: a similar country
for an organisation, overlapping birth date ranges for a person. A request missing that field
passes the check.

Requests are deduplicated by *profile*: their type plus whichever of their cleaned name, country
and date of birth apply to that type. Each profile is screened once.
"""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel
from listweave.functions.dates import share_a_day, with_date_range, years_covered
from listweave.functions.text import clean, within_edit_distance
from listweave.operators.copies import DuplicateGroups, group_by_content
from listweave.operators.edit_join import EditIndex
from listweave.operators.frames import filter_by_type, prefix_columns
from listweave.operators.name_links import NameLinks, count_name_frequencies
from listweave.operators.records import explode_names, with_dob_range
from listweave.operators.skew import tiled_join
from listweave.rules import DEFAULT_RULES, MatchRules
from listweave.schemas import ENTITY, INDIVIDUAL, MATCHED_TYPES
from listweave.workspace import materialize

# Sentinel for the year join key, used when there is no birth date to compare.
_ANY_YEAR = -1

# The record columns that a request is compared against.
_TARGET_COLUMNS = ["type", "listed_name", "country", "min_dob", "max_dob"]


def with_profile(requests: DataFrame) -> DataFrame:
    """Replace a request's search fields with a ``profile`` struct of their cleaned values."""
    profile = F.struct(
        "type",
        clean("name").alias("name"),
        clean(F.expr(f"if(type = '{INDIVIDUAL}', NULL, country)")).alias("country"),
        clean(F.expr(f"if(type = '{ENTITY}', NULL, date_of_birth)")).alias("dob"),
    )
    return requests.withColumn("profile", profile).drop(
        "type", "name", "country", "date_of_birth"
    )


def _build_probes(requests: DataFrame) -> DataFrame:
    """Return one row per distinct profile and type it can match, skipping empty names."""
    profiles = requests.select("profile").where("profile.name <> ''").distinct()
    types_sql = f"if(profile.type IS NULL, array{MATCHED_TYPES}, array(profile.type))"
    probes = profiles.selectExpr(
        "*", f"explode({types_sql}) AS type", "profile.name AS asked_name"
    )
    return filter_by_type(probes, *MATCHED_TYPES)


def _with_request_dob_range(probes: DataFrame) -> DataFrame:
    dob_sql = f"if(type = '{INDIVIDUAL}', profile.dob, NULL) AS dob"
    return with_date_range(probes.selectExpr("*", dob_sql)).selectExpr(
        *probes.columns,
        "min_dob AS asked_min_dob",
        "max_dob AS asked_max_dob",
        f"coalesce(year(min_dob), {_ANY_YEAR}) AS year",
    )


class Screen:
    """Screens requests against listed records. Call ``store`` before screening many batches.

    Args:
        records: Usable records with ``list_name``.
        keys: The columns to group hits by. Records with equal keys count as one, so with no keys
            the result only indicates whether a request has any hit.
        rules: The edit distance limits and circa date padding.
    """

    def __init__(
        self, records: DataFrame, keys: Sequence[str], rules: MatchRules = DEFAULT_RULES
    ) -> None:
        self._records = records
        self._keys = list(keys)
        self._rules = rules
        self._index: EditIndex | None = None
        self._stored_targets: DataFrame | None = None

    def store(self) -> Self:
        """Materialize the name index and targets so that batches don't rescan the records."""
        self._index, self._stored_targets = run_in_parallel(
            self._records.sparkSession,
            lambda: self._index_names(stored=True),
            lambda: materialize(self._unfold(self._named()), "screening-targets"),
        )
        return self

    def hits(self, requests: DataFrame) -> DataFrame:
        """Return one row per ``profile`` and matching key, with the minimum ``name_distance``."""
        links, probes = self._link(requests)
        return self._test(links, probes, self._targets(links))

    def lead_hits(self, requests: DataFrame) -> tuple[DataFrame, DuplicateGroups]:
        """Return ``hits`` for one representative id per duplicate group, along with the groups.

        The ids in a group are equivalent for these requests. The screen's keys must be
        ``list_name`` and ``id``.
        """
        links, probes = self._link(requests)
        targets = self._targets(links)
        duplicate_groups = DuplicateGroups.none(requests.sparkSession)
        if links.crowded_types:
            targets = materialize(targets, "screening-targets")
            duplicate_groups = group_by_content(
                targets, (), F.array(F.to_json(F.struct(*_TARGET_COLUMNS)))
            )
        return (
            self._test(links, probes, duplicate_groups.leads_only(targets)),
            duplicate_groups,
        )

    def _index_names(self, stored: bool) -> EditIndex:
        name_counts = count_name_frequencies(
            explode_names(self._records, "type"), scope=["type"]
        )
        names = prefix_columns(name_counts, "listed", "type")
        return EditIndex(
            names, "listed_name", self._rules.max_name_edits, ["type"], stored
        )

    def _link(self, requests: DataFrame) -> tuple[NameLinks, DataFrame]:
        """Return the links from requested to listed names and a superset of the linked probes."""
        index, probes = run_in_parallel(
            requests.sparkSession,
            lambda: self._index or self._index_names(stored=False),
            lambda: materialize(_build_probes(requests), "screening-probes"),
        )
        name_counts = count_name_frequencies(
            probes.selectExpr("type", "asked_name AS name"), scope=["type"]
        )
        names = prefix_columns(name_counts, "asked", "type")
        links = NameLinks.store(
            index.lookup(names, "asked_name"), sides=("asked", "listed")
        )
        return links, _with_request_dob_range(links.narrowed(probes, "asked"))

    def _test(
        self, links: NameLinks, probes: DataFrame, targets: DataFrame
    ) -> DataFrame:
        """Apply the country or birth date check to the probes and targets with linked names.

        For skewed names, each distinct target is checked once and only the hits are joined back
        to the record keys.
        """
        limits = (self._rules.max_country_edits, self._rules.missing_distance)
        country_matches = within_edit_distance("profile.country", "country", *limits)
        dob_matches = (F.col("year") == _ANY_YEAR) | share_a_day("asked_", "")
        is_match = F.when(F.col("type") == ENTITY, country_matches).otherwise(
            dob_matches
        )
        hit_columns = ["profile", *self._keys, "name_distance"]
        hits = (
            links.join_ordinary(probes, targets, ["year"])
            .where(is_match)
            .select(hit_columns)
        )
        if links.crowded_types:
            skewed_targets = links.in_crowds(targets, "listed")
            skewed_targets = skewed_targets.withColumn(
                "target", F.struct(*_TARGET_COLUMNS)
            )

            def match_targets() -> DataFrame:
                pairs = links.join_crowded(
                    probes, skewed_targets.drop(*self._keys), ["year"]
                ).where(is_match)
                return materialize(
                    pairs.select("profile", "target", "name_distance"), "tested"
                )

            def map_targets_to_keys() -> DataFrame:
                return materialize(
                    skewed_targets.select("target", *self._keys).distinct(), "bearers"
                )

            join_inputs = run_in_parallel(
                probes.sparkSession, match_targets, map_targets_to_keys
            )
            hits = hits.union(tiled_join(*join_inputs, ["target"]).select(hit_columns))
        return hits.groupBy(hit_columns[:-1]).agg(
            F.min("name_distance").alias("name_distance")
        )

    def _targets(self, links: NameLinks) -> DataFrame:
        if self._stored_targets is None:
            return self._unfold(links.linked(self._named(), "listed"))
        return links.narrowed(self._stored_targets, "listed")

    def _named(self) -> DataFrame:
        """Return one row per record name, with its countries or birth dates as ``data``."""
        dates_sql = "array_append(coalesce(reported_dates_of_birth, array()), NULL)"
        records = self._records.selectExpr(
            "*",
            f"array_distinct(if(type = '{ENTITY}', addresses.country, {dates_sql})) AS data",
        )
        columns = dict.fromkeys([*self._keys, "list_name", "type", "data"])
        return explode_names(records, *columns).withColumnRenamed("name", "listed_name")

    def _unfold(self, names: DataFrame) -> DataFrame:
        """Explode each name by country, or by birth year plus a row with no birth date."""
        is_entity = F.col("type") == ENTITY
        cleaned_value = clean("datum")
        exploded = names.selectExpr("*", "explode_outer(data) AS datum").withColumns(
            {
                "country": F.when(is_entity, cleaned_value),
                "dob": F.when(~is_entity, cleaned_value),
            }
        )
        years = F.explode(F.coalesce(years_covered(), F.lit([_ANY_YEAR]))).alias("year")
        return with_dob_range(exploded, self._rules.circa).select(
            *self._keys, *_TARGET_COLUMNS, years
        )
