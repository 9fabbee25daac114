"""Entity resolution queries that determine which ids refer to the same or related parties."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel
from listweave.functions.text import clean_distinct_texts
from listweave.operators.assignment import assign_one_to_one
from listweave.operators.attributes import (
    ID_NUMBER,
    STREET_ADDRESS,
    extract_attribute_values,
)
from listweave.operators.components import with_component
from listweave.operators.frames import unpivot_pairs, filter_by_list
from listweave.operators.hops import hops_from_origins
from listweave.operators.linkage import Linkage
from listweave.operators.matchers import Matcher
from listweave.operators.records import cleaned_record_names
from listweave.operators.skew import join_summary
from listweave.schemas import ENTITY, LIST_NAMES, OFAC, PAIR_KEY, PARTY_KEY, UK
from listweave.sources.list_files import write_json_lines
from listweave.sources.tables import read_lists
from listweave.workspace import materialize, scratch_path


def mutual_best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the matches in which both ids are each other's best candidate."""
    linkage = Linkage(read_lists(spark, tables_dir)).store_scores()
    matches = linkage.matches()
    return matches.join(linkage.matches(chooser=UK), PAIR_KEY, "semi").select(
        matches.columns
    )


def one_to_one_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greedily assign at most one match per id, best pairs first.

    An id whose best candidate is already assigned falls back to its next best.
    """
    linkage, duplicates = Linkage(read_lists(spark, tables_dir)).without_copies()
    assignments = assign_one_to_one(linkage.per_type(Matcher.scored_pairs), duplicates)
    return assignments.selectExpr(
        "type", "ofac_id", "uk_id", "closeness[0] AS name_distance"
    )


def label_clusters(pairs: DataFrame) -> DataFrame:
    """Label each id in ``pairs`` with its cluster's lowest UK id and id count per list."""
    edges = with_component(pairs, "uk_id", "ofac_id", scope="type")
    nodes = materialize(
        unpivot_pairs(edges, "id", "type", "component").distinct(), "nodes"
    )
    clusters = nodes.groupBy("type", "component").agg(
        F.expr(f"min(if(list_name = '{UK}', id, NULL)) AS cluster_id"),
        *(
            F.expr(f"count_if(list_name = '{name}') AS {name}_count")
            for name in LIST_NAMES
        ),
    )
    return join_summary(nodes, clusters, ["type", "component"]).drop("component")


def match_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster ids into connected components of candidate pairs, labelled by their lowest UK id."""
    linkage = Linkage(read_lists(spark, tables_dir))
    return label_clusters(
        materialize(linkage.per_type(Matcher.spanning_pairs).distinct(), "pairs")
    )


def linked_entity_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OFAC organisations that shared addresses or id numbers tie to one that is on both lists."""
    linkage = Linkage(read_lists(spark, tables_dir), types=[ENTITY])
    entities = filter_by_list(linkage.records, OFAC)
    # Addresses contain a comma and id numbers do not, so their values cannot collide.
    attributes = extract_attribute_values(
        entities, address=STREET_ADDRESS, number=ID_NUMBER
    )
    edges = attributes.select("id", "value")

    def get_matched_ids() -> DataFrame:
        """Return the matched OFAC ids without scoring, since every id with a candidate matches."""
        pairs = linkage.entities.spanning_pairs()
        return materialize(pairs.selectExpr("ofac_id AS id").distinct(), "origins")

    graph = run_in_parallel(
        spark, lambda: materialize(edges.distinct(), "values"), get_matched_ids
    )
    return hops_from_origins(*graph).withColumnRenamed("id", "ofac_id")


def _entries(field: str, values: Column) -> Column:
    entries = F.transform(
        F.array_remove(values, ""),
        lambda value: F.struct(F.lit(field).alias("field"), value.alias("value")),
    )
    return F.coalesce(entries, F.array())


def merge_lists(linkage: Linkage) -> DataFrame:
    """Merge both lists' attributes into one record per party, keyed by its UK id if it has one."""
    attributes = {
        "names": cleaned_record_names(),
        "countries": clean_distinct_texts("addresses.country"),
        "id_numbers": clean_distinct_texts("id_numbers.value"),
        "dates_of_birth": clean_distinct_texts("reported_dates_of_birth"),
    }
    exprs = {"ofac_ids": f"if(list_name = '{OFAC}', id, NULL)"} | {
        field: f"if(field = '{field}', value, NULL)" for field in attributes
    }
    id_map = linkage.matches().selectExpr(
        f"'{OFAC}' AS list_name", "type", "ofac_id AS id", "uk_id"
    )
    entries = F.concat(*(_entries(*item) for item in attributes.items())).alias(
        "entries"
    )
    return (
        linkage.records.select(*PARTY_KEY, entries)
        .join(id_map, PARTY_KEY, "left")
        .selectExpr(
            *PARTY_KEY,
            f"if(uk_id IS NULL, list_name, '{UK}') AS lead_list",
            "coalesce(uk_id, id) AS lead_id",
            "inline_outer(entries)",
        )
        .groupBy("type", "lead_list", "lead_id")
        .agg(
            *(
                F.expr(f"sort_array(collect_set({v})) AS {name}")
                for name, v in exprs.items()
            )
        )
    )


def consolidated_list(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Merge both watchlists into one, written as JSON Lines, with a single record per party."""
    path = output or scratch_path(spark, "consolidated")
    merged = merge_lists(Linkage(read_lists(spark, tables_dir)))
    write_json_lines(merged, path)
    return spark.read.schema(merged.schema).json(path)
