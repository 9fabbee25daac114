"""Trace per-ID row counts across pipeline stages to find where rows fan out or are dropped."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel
from listweave.operators.frames import unpivot_pairs, filter_by_list, union_all
from listweave.operators.linkage import Linkage
from listweave.plans.jobs.delivery import load_lines, restore_delivery
from listweave.plans.jobs.match_job import (
    format_as_tsv,
    match_file_path,
    write_duplicates,
    write_matches,
)
from listweave.plans.stages.catalog import StageCatalog, Stages
from listweave.rules import DEFAULT_RULES, MatchRules
from listweave.schemas import ENTITY, INDIVIDUAL, LIST_NAMES, MATCHED_TYPES, PARTY_KEY
from listweave.sources.deliveries import Delivery, read_delivery
from listweave.workspace import scratch_path, scratch_scope, write_table

logger = logging.getLogger(__name__)

_EXPLODE_STAGES = {ENTITY: "explode_entities", INDIVIDUAL: "explode_individuals"}
_CANDIDATE_STAGES = {ENTITY: "entity_scores", INDIVIDUAL: "individual_candidates"}
_MATCH_STAGES = {ENTITY: "entity_match_job", INDIVIDUAL: "individual_match_job"}


@dataclass(frozen=True)
class TracedRun:
    """A run's stage table names and sizes (``tables``) and per-ID row counts (``trace``)."""

    tables: DataFrame
    trace: DataFrame


def trace_ids(stages: Stages) -> DataFrame:
    """Count rows per party in each kind of stage, reading only the ID columns."""

    def union_with_type(stage_by_type: dict[str, str]) -> DataFrame:
        return union_all(
            stages[name].withColumn("type", F.lit(record_type))
            for record_type, name in stage_by_type.items()
        )

    record_stages = (
        f"{name}_{record_type.lower()}"
        for name in LIST_NAMES
        for record_type in MATCHED_TYPES
    )
    dob_dfs = (
        stages[f"{n}_dob_ranges"].withColumn("list_name", F.lit(n)) for n in LIST_NAMES
    )
    stage_dfs = {
        "record_rows": union_all(stages[name] for name in record_stages),
        "exploded_rows": union_with_type(_EXPLODE_STAGES),
        "dob_rows": union_all(dob_dfs).withColumn("type", F.lit(INDIVIDUAL)),
        "candidate_rows": unpivot_pairs(
            union_with_type(_CANDIDATE_STAGES), "id", "type"
        ),
        "match_rows": unpivot_pairs(union_with_type(_MATCH_STAGES), "id", "type"),
    }
    tagged_dfs = (
        df.selectExpr(*PARTY_KEY, f"'{name}' AS stage")
        for name, df in stage_dfs.items()
    )
    count_exprs = (
        F.expr(f"count_if(stage = '{name}') AS {name}") for name in stage_dfs
    )
    return union_all(tagged_dfs).groupBy(PARTY_KEY).agg(*count_exprs)


def run_traced_delivery(
    spark: SparkSession,
    delivery: Delivery,
    output: str,
    rules: MatchRules = DEFAULT_RULES,
    database: str | None = None,
) -> TracedRun:
    """Load and match a delivery, save every stage as a table, and trace IDs across the stages.

    Overwrites ``stages``, ``trace`` and everything ``run_delivery`` writes under ``output``.
    Stages are registered as ``delivery_<stage>``, either in ``database`` or as temporary views.
    """
    catalog = StageCatalog(f"{output}/stages", database, prefix="delivery_")

    def write_job_files(matches: DataFrame, record_type: str) -> None:
        path = match_file_path(output, record_type)
        write_matches(matches, path)
        write_duplicates(matches, path)

    with scratch_scope(spark):
        loaded_df = load_lines(read_delivery(spark, delivery), output).records
        records = loaded_df.where(F.col("list_name").isin(*LIST_NAMES))
        records_by_list = {name: filter_by_list(records, name) for name in LIST_NAMES}
        stages = catalog.keep(records_by_list, Linkage(records, rules))
        tables = catalog.listing(stages)
        trace, *_ = run_in_parallel(
            spark,
            lambda: write_table(trace_ids(stages), f"{output}/trace"),
            lambda: logger.info(
                "kept in %s:\n%s", catalog.folder, format_as_tsv(tables.collect())
            ),
            *(
                partial(write_job_files, stages[name], record_type)
                for record_type, name in _MATCH_STAGES.items()
            ),
        )
    return TracedRun(tables, trace)


def delivery_stage_trace(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Match the archived delivery, save its stages, and return per-ID row counts by stage."""
    delivery = restore_delivery(spark, tables_dir)
    output_dir = output or scratch_path(spark, "traced")
    return run_traced_delivery(spark, delivery, output_dir, database=database).trace
