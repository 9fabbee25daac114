"""Versioned list and match tables that are updated incrementally across runs."""

from pyspark.sql import DataFrame, SparkSession

from listweave.execution import run_in_parallel
from listweave.operators.changes import (
    CHANGE_KEY,
    LISTING_DDL,
    LISTING_KEY,
    QUARANTINED_CHANGE_DDL,
    get_latest_per_listing,
    get_invalid_changes,
    get_valid_changes,
)
from listweave.operators.frames import as_join_side
from listweave.operators.linkage import Linkage
from listweave.operators.ranking import best_per_key
from listweave.plans.editions.name_store import NameStore
from listweave.rules import DEFAULT_RULES, MatchRules
from listweave.schemas import OFAC, RECORD_FIELDS, UK, UNMATCHED_FIELDS
from listweave.sources.versioned import KeyedTable
from listweave.workspace import materialize

_MATCH_DDL = "type string, ofac_id bigint, uk_id bigint, closeness array<int>"
_MATCH_KEY = ["type", "ofac_id"]


def _upsert_if_any(table: KeyedTable, df: DataFrame) -> None:
    upserts = materialize(df, "upserts")
    if not upserts.isEmpty():
        table.upsert(upserts, table.next_version())


class ListStore:
    """Stores both lists in one table under ``path`` and quarantines changes with an invalid id.

    The last applied change is tracked per id, even after deletion, so replayed and stale changes
    are ignored. A run with no new changes does not create a version.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.listings = KeyedTable(
            spark, f"{path}/listings", LISTING_DDL, LISTING_KEY, "id"
        )
        self.quarantine = KeyedTable(
            spark, f"{path}/quarantine", QUARANTINED_CHANGE_DDL, CHANGE_KEY
        )

    def initialize(self, lists: DataFrame) -> None:
        """Write the deduplicated initial snapshot, unless the store is already initialized."""
        snapshot = (
            lists.where("id IS NOT NULL")
            .select(*LISTING_KEY, *RECORD_FIELDS)
            .distinct()
        )
        metadata = [
            "bigint(NULL) AS change_id",
            "timestamp(NULL) AS published_at",
            "true AS listed",
        ]
        self.listings.upsert(snapshot.selectExpr("*", *metadata), version=0)

    def apply(self, changes: DataFrame) -> None:
        """Upsert the latest change for each id if it is newer than the stored one."""
        latest = materialize(
            get_latest_per_listing(get_valid_changes(changes)), "deciding-changes"
        )
        existing = (
            self.listings.lookup(latest)
            .where("change_id IS NOT NULL")
            .selectExpr(*LISTING_KEY, "struct(published_at, change_id) AS stored")
        )
        updates = latest.join(existing, LISTING_KEY, "left").where(
            "stored IS NULL OR struct(published_at, change_id) > stored"
        )
        rejected = get_invalid_changes(changes).join(
            self.quarantine.read(), CHANGE_KEY, "anti"
        )
        run_in_parallel(
            changes.sparkSession,
            lambda: _upsert_if_any(self.listings, updates),
            lambda: _upsert_if_any(self.quarantine, rejected.distinct()),
        )

    def current(self, before: int | None = None) -> DataFrame:
        """Return active records in the ``combine_lists`` format, optionally before a version."""
        active = self.listings.read(before).where("listed")
        return active.select(*LISTING_KEY, "change_id", *RECORD_FIELDS)


class MatchStore:
    """Stores the matches for a ``ListStore`` in a table that shares its version numbers."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lists: ListStore,
        rules: MatchRules = DEFAULT_RULES,
    ) -> None:
        self.table = KeyedTable(spark, path, _MATCH_DDL, _MATCH_KEY)
        self._lists, self._rules = lists, rules
        self._names = NameStore(spark, f"{path}/names", rules.max_name_edits)

    def current(self) -> DataFrame:
        """Return the stored matches."""
        return self._matches().selectExpr(
            *_MATCH_KEY, "uk_id", "closeness[0] AS name_distance"
        )

    def refresh(self, before: int | None = None) -> None:
        """Process pending list versions, optionally only those earlier than ``before``.

        The first run matches all records. Later runs recompute only the affected matches.
        """
        next_version = self.table.next_version()
        change_log = self._lists.listings.upserts
        pending = [
            version
            for version in change_log.versions(before)
            if version >= next_version
        ]
        if not pending:
            return
        version = pending[-1]
        records = self._lists.current(version + 1).drop(*UNMATCHED_FIELDS)
        if next_version == 0:
            updates, _ = run_in_parallel(
                records.sparkSession,
                lambda: self._best_pairs(records),
                lambda: self._names.add(records, version),
            )
        else:
            changes = change_log.read_versions(pending).drop("version")
            updates = self._rematch(records, changes, version)
        self.table.upsert(updates, version)

    def _matches(self) -> DataFrame:
        return self.table.read().where("uk_id IS NOT NULL")

    def _best_pairs(self, records: DataFrame) -> DataFrame:
        columns = ["ofac_id", "uk_id", "closeness"]
        return Linkage(records, self._rules).per_type(
            lambda m: m.best_pairs().select(columns)
        )

    def _rematch(
        self, records: DataFrame, changes: DataFrame, version: int
    ) -> DataFrame:
        """Recompute the match for each affected OFAC id; a removed match has a null ``uk_id``.

        An OFAC id is rematched if its record or its matched UK record changed. Other ids keep
        their match unless a changed UK record ranks higher. Matching is therefore limited to the
        affected ids and the ids with a similar name in the stored index.
        """
        existing = self._matches()
        changed_ids = changes.select(LISTING_KEY)
        stale_matches = existing.join(as_join_side(changed_ids, UK), "uk_id", "semi")
        affected_ids = changed_ids.union(
            stale_matches.selectExpr(f"'{OFAC}'", "ofac_id")
        )
        affected, _ = run_in_parallel(
            records.sparkSession,
            lambda: materialize(
                records.join(affected_ids, LISTING_KEY, "semi"), "changed-records"
            ),
            lambda: self._names.add(
                records if self._names.is_empty() else changes, version
            ),
        )
        candidate_ids = self._names.neighbours(affected).union(
            affected.select(LISTING_KEY)
        )
        candidate_ids = materialize(candidate_ids.distinct(), "involved-ids")
        candidates = materialize(
            records.join(candidate_ids, LISTING_KEY, "semi"), "involved-records"
        )
        recomputed = materialize(self._best_pairs(candidates), "fresh-matches")

        rematch_ids = as_join_side(affected_ids, OFAC)
        to_rerank = existing.join(rematch_ids, "ofac_id", "anti").join(
            recomputed, _MATCH_KEY, "semi"
        )
        best = best_per_key(
            recomputed.unionByName(to_rerank), _MATCH_KEY, ["closeness", "uk_id"]
        )
        invalidated_keys = existing.join(rematch_ids, "ofac_id", "semi").select(
            _MATCH_KEY
        )
        return best.join(invalidated_keys, _MATCH_KEY, "full")
