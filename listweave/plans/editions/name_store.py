"""A persistent, append-only index of all current and historical names in the lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel
from listweave.operators.changes import LISTING_KEY
from listweave.operators.edit_join import (
    KEY_SPLIT_DDL,
    INDEX_ENTRY_DDL,
    EditKeys,
    IndexEntries,
    close_pairs,
    needs_bulk_join,
)
from listweave.operators.records import explode_names, usable_records
from listweave.schemas import OFAC, PARTY_KEY, UK
from listweave.sources.versioned import AppendTable
from listweave.workspace import materialize

_BLOCK = ("list_name", "type")
_NAME = [*_BLOCK, "name"]
_NAME_DDL = "list_name string, type string, name string"


class NameStore:
    """Finds candidate match ids for a small batch of records without reindexing the lists.

    Entries are never deleted: a stale name only produces an unnecessary candidate.
    """

    def __init__(self, spark: SparkSession, path: str, max_edits: int) -> None:
        self._bearers = AppendTable(spark, f"{path}/bearers", f"{_NAME_DDL}, id bigint")
        self._entries = AppendTable(
            spark, f"{path}/entries", f"{_NAME_DDL}, {INDEX_ENTRY_DDL}"
        )
        self._detours = AppendTable(spark, f"{path}/detours", KEY_SPLIT_DDL)
        self._max_edits = max_edits

    def is_empty(self) -> bool:
        """Return True if no names have been added yet."""
        return not set(self._entries.versions()) & set(self._bearers.versions())

    def add(self, records: DataFrame, version: int) -> None:
        """Index the names of ``records``. The first batch determines which hot keys are split."""
        party_names = explode_names(usable_records(records), *PARTY_KEY)

        def add_entries() -> None:
            names = party_names.select(_NAME).distinct()
            if not self._entries.versions():
                names = materialize(names, "names")
                keys = (
                    self._keys()
                    if needs_bulk_join(names)
                    else self._keys().fitted_to(names, "name")
                )
                for level, key_splits in enumerate(keys.detours):
                    self._detours.append(key_splits, level)
            self._entries.append(
                self._keys().index_entries(names, "name").rows, version
            )

        spark = records.sparkSession
        run_in_parallel(
            spark, add_entries, lambda: self._bearers.append(party_names, version)
        )

    def neighbours(self, records: DataFrame) -> DataFrame:
        """Return ids from the other list with a current or past name similar to one in ``records``.

        The result may contain duplicates.
        """
        other_list = F.expr(f"if(list_name = '{UK}', '{OFAC}', '{UK}')")
        names = explode_names(usable_records(records), *_BLOCK).withColumn(
            "list_name", other_list
        )
        probes = self._keys().probe_entries(
            names.toDF(*_BLOCK, "asked").distinct(), "asked"
        )
        index = IndexEntries.from_table(self._entries.read(), "name")
        party_names = self._bearers.read()
        similar_names = close_pairs(
            probes,
            index,
            self._max_edits,
            "edits",
            in_bulk=needs_bulk_join(party_names),
        )
        return party_names.join(similar_names, _NAME, "semi").select(LISTING_KEY)

    def _keys(self) -> EditKeys:
        levels = (
            self._detours.read_versions([level]) for level in self._detours.versions()
        )
        return EditKeys(
            self._max_edits, _BLOCK, tuple(level.drop("version") for level in levels)
        )
