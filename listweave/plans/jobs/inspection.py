"""Inspect the input and output files of a completed job without rerunning the matching."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel
from listweave.operators.comparisons import COMPARISONS
from listweave.operators.duplicates import lookup_source_records
from listweave.operators.field_values import compare_fields
from listweave.operators.file_schemas import observed_paths
from listweave.operators.frames import union_all
from listweave.operators.linkage import Linkage
from listweave.plans.jobs.match_job import (
    duplicates_path,
    match_file_path,
    write_matches,
)
from listweave.schemas import ENTITY, INDIVIDUAL, MATCHED_TYPES, OFAC, UK
from listweave.sources.list_files import read_list_file
from listweave.sources.lists import normalize_list
from listweave.sources.match_files import read_match_file
from listweave.sources.tables import read_lists
from listweave.workspace import materialize, scratch_path, scratch_scope


def look_up_matches(
    spark: SparkSession,
    match_file: str,
    ofac_path: str,
    uk_id: int | None = None,
    ofac_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Join saved matches for the given ids (default: all duplicates) to their raw OFAC records."""
    header = spark.read.text(match_file).first()
    record_type = INDIVIDUAL if header and "uk_dob" in header.value else ENTITY
    saved = read_match_file(spark, match_file, COMPARISONS[record_type].match_ddl())
    matches = saved.selectExpr(
        f"'{record_type}' AS type", "uk_id", "ofac_id", "name_distance"
    )
    if uk_id is None and ofac_ids is None:
        duplicates = spark.read.parquet(duplicates_path(match_file)).where(
            f"list_name = '{UK}'"
        )
        matches = matches.join(
            duplicates.selectExpr("partner AS ofac_id"), "ofac_id", "semi"
        )
    return lookup_source_records(
        matches, normalize_list(read_list_file(spark, ofac_path), OFAC), uk_id, ofac_ids
    )


def list_file_schemas(spark: SparkSession, uk_path: str, ofac_path: str) -> DataFrame:
    """Return the paths and JSON types observed in both list files, e.g. to find renamed fields."""
    lines = union_all(
        spark.read.text(path).selectExpr(f"'{name}' AS list_name", "value AS line_text")
        for name, path in ((UK, uk_path), (OFAC, ofac_path))
    )
    return observed_paths(lines)


@dataclass(frozen=True)
class MatchComparison:
    """Selected match file rows by type (``written``) and their field comparison (``values``)."""

    written: dict[str, DataFrame]
    values: DataFrame


def compare_written_matches(
    lists: DataFrame,
    matches_dir: str,
    uk_id: int | None = None,
    ofac_ids: Sequence[int] | None = None,
) -> MatchComparison:
    """Read both match files in ``matches_dir`` and compare the UK and OFAC records of each match.

    ``uk_id`` and ``ofac_ids`` optionally filter the matches.
    """
    spark = lists.sparkSession
    id_filter = F.lit(True) if uk_id is None else F.col("uk_id") == uk_id
    if ofac_ids is not None:
        id_filter &= F.col("ofac_id").isin(list(ofac_ids))

    def read(record_type: str) -> DataFrame:
        path = match_file_path(matches_dir, record_type)
        df = read_match_file(spark, path, COMPARISONS[record_type].match_ddl())
        return materialize(df.where(id_filter), "written-matches")

    dfs = run_in_parallel(
        spark, *(partial(read, record_type) for record_type in MATCHED_TYPES)
    )
    matches_by_type = dict(zip(MATCHED_TYPES, dfs, strict=True))
    matches = union_all(
        df.selectExpr(f"'{record_type}' AS type", "ofac_id", "uk_id", "name_distance")
        for record_type, df in matches_by_type.items()
    )
    return MatchComparison(matches_by_type, compare_fields(matches, lists))


def _write_match_files(lists: DataFrame) -> str:
    spark = lists.sparkSession
    folder = scratch_path(spark, "matched")

    def write(linkage: Linkage, record_type: str) -> None:
        write_matches(
            linkage.matcher(record_type).matches(), match_file_path(folder, record_type)
        )

    with scratch_scope(spark):
        prepared_linkage = Linkage(lists).prepare()
        run_in_parallel(
            spark, *(partial(write, prepared_linkage, name) for name in MATCHED_TYPES)
        )
    return folder


def written_match_lookup(
    spark: SparkSession,
    tables_dir: str,
    matches_dir: str | None = None,
    uk_id: int | None = None,
    ofac_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Compare saved matches field by field, showing which values are in both lists or only one.

    ``matches_dir`` contains the ``entity_matches`` and ``individual_matches`` of an earlier run.
    If it is omitted, the stored lists are matched first to produce those files.
    """
    lists = read_lists(spark, tables_dir)
    folder = matches_dir or _write_match_files(lists)
    return compare_written_matches(lists, folder, uk_id, ofac_ids).values
