"""Count single-character edits between UK and OFAC name spellings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel
from listweave.operators.frames import as_join_side
from listweave.operators.linkage import Linkage
from listweave.operators.reviews import verdicts
from listweave.operators.skew import SharedAttributeJoin
from listweave.rules import MatchRules
from listweave.schemas import LIST_NAMES
from listweave.sources.tables import read_lists, read_table
from listweave.workspace import materialize


def with_single_edit(pairs: DataFrame) -> DataFrame:
    """Add ``uk_char`` and ``ofac_char`` for names one edit apart; a missing character is empty."""
    diff_mask = "zip_with(split(uk_name, ''), split(ofac_name, ''), (uk, ofac) -> NOT uk <=> ofac)"
    return pairs.selectExpr(
        "*", f"int(array_position({diff_mask}, true)) AS at"
    ).selectExpr(
        *pairs.columns,
        "if(length(uk_name) < length(ofac_name), '', substr(uk_name, at, 1)) AS uk_char",
        "if(length(ofac_name) < length(uk_name), '', substr(ofac_name, at, 1)) AS ofac_char",
    )


def spelling_edit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each single-character edit in confirmed and rejected pairs.

    The join starts from the reviewed pairs, so a common name never fans out to all of its ids.
    """
    linkage = Linkage(read_lists(spark, tables_dir), MatchRules(max_name_edits=1))
    names, links = run_in_parallel(
        spark,
        lambda: materialize(linkage.names.distinct(), "names"),
        lambda: linkage.links.table,
    )
    uk, ofac = (as_join_side(names, side, "type") for side in LIST_NAMES)
    variants = uk.join(links.where("name_distance = 1"), ["type", "uk_name"])
    name_join = SharedAttributeJoin(
        variants, ofac, ["uk_id"], ["ofac_id"], on=["type", "ofac_name"]
    )
    reviewed_pairs = name_join.attach(
        verdicts(read_table(spark, tables_dir, "match_reviews"))
    )
    return (
        with_single_edit(reviewed_pairs)
        .groupBy("uk_char", "ofac_char")
        .agg(
            F.expr("count_if(verdict) AS confirmed_count"),
            F.expr("count_if(NOT verdict) AS rejected_count"),
            F.expr("avg(double(verdict)) AS confirmed_share"),
        )
    )
