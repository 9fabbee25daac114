"""Persist every stage of both jobs as a named table that can be queried with SQL."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from listweave.execution import run_in_parallel
from listweave.operators.frames import filter_by_list, filter_by_type, union_all
from listweave.operators.linkage import Linkage
from listweave.operators.records import (
    birth_ranges,
    flatten_entities,
    flatten_individuals,
)
from listweave.schemas import LIST_NAMES, MATCHED_TYPES, OFAC, UK
from listweave.sources.tables import read_lists, read_table
from listweave.workspace import scratch_path, scratch_scope, write_table

Stages = dict[str, DataFrame]


def _record_stages(lists: Mapping[str, DataFrame], linkage: Linkage) -> Stages:
    def get_dob_ranges(list_name: str) -> DataFrame:
        return birth_ranges(
            filter_by_list(linkage.records, list_name), linkage.rules.circa, keep=["id"]
        )

    stages = {}
    for list_name, df in lists.items():
        stages[f"{list_name}_list"] = df
        for record_type in MATCHED_TYPES:
            stages[f"{list_name}_{record_type.lower()}"] = filter_by_type(
                df, record_type
            )
    return stages | {
        "explode_entities": flatten_entities(linkage.lists),
        "explode_individuals": flatten_individuals(linkage.lists),
        "uk_dob_ranges": get_dob_ranges(UK).drop("circa"),
        "ofac_dob_ranges": get_dob_ranges(OFAC),
    }


def _pair_stages(linkage: Linkage) -> Stages:
    linkage.store_pairs()
    return {
        "entity_scores": linkage.entities.scores(),
        "individual_candidates": linkage.individual_candidates(),
        "entity_match_job": linkage.entities.matches(),
        "individual_match_job": linkage.individuals.matches(),
    }


@dataclass(frozen=True)
class StageCatalog:
    """Writes and registers the stage tables of a run.

    Attributes:
        folder: Directory containing one Parquet table per stage.
        database: Database to register the tables in. If omitted, temporary views are created.
        prefix: Prefix for the registered table names.
    """

    folder: str
    database: str | None = None
    prefix: str = ""

    def keep(self, lists: Mapping[str, DataFrame], linkage: Linkage) -> Stages:
        """Overwrite the stage tables from the given lists and their linkage, and return them."""
        record_tables, pair_tables = run_in_parallel(
            linkage.lists.sparkSession,
            lambda: self._publish_all(_record_stages(lists, linkage)),
            lambda: self._publish_all(_pair_stages(linkage)),
        )
        return record_tables | pair_tables

    def listing(self, tables: Stages) -> DataFrame:
        """Return the ``table_name`` and ``row_count`` of each stage table."""
        return union_all(
            table.selectExpr(
                f"'{self.prefix}{name}' AS table_name", "count(*) AS row_count"
            )
            for name, table in tables.items()
        )

    def _publish_all(self, stages: Stages) -> Stages:
        spark = next(iter(stages.values())).sparkSession
        tables = run_in_parallel(
            spark, *(partial(self._publish, *stage) for stage in stages.items())
        )
        return dict(zip(stages, tables, strict=True))

    def _publish(self, stage: str, df: DataFrame) -> DataFrame:
        name = f"{self.prefix}{stage}"
        path = f"{self.folder}/{stage}"
        if self.database is None:
            table = write_table(df, path)
            table.createOrReplaceTempView(name)
            return table
        writer = df.write.mode("overwrite").option("path", path)
        writer.saveAsTable(f"{self.database}.{name}", "parquet")
        return df.sparkSession.table(f"{self.database}.{name}")


def stage_table_catalog(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write every stage as a named table, overwriting existing ones, and return their row counts.

    The tables are written under ``output``. They are registered in ``database`` if one is given,
    and otherwise as temporary views in this session.
    """
    catalog = StageCatalog(output or scratch_path(spark, "stages"), database)
    lists = {name: read_table(spark, tables_dir, f"{name}_list") for name in LIST_NAMES}
    with scratch_scope(spark):
        return catalog.listing(
            catalog.keep(lists, Linkage(read_lists(spark, tables_dir)))
        )
