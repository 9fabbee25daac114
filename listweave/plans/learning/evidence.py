"""Build numeric comparison features for pairs of ids with similar names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel
from listweave.functions.dates import years_covered
from listweave.operators import attributes
from listweave.operators.attributes import (
    SharedAttributes,
    unpivot_attributes,
    extract_attribute_values,
)
from listweave.operators.copies import DuplicateGroups, group_identical_ids
from listweave.operators.linkage import Linkage
from listweave.schemas import ENTITY, INDIVIDUAL, PAIR_KEY
from listweave.workspace import materialize

_NAME_FEATURES = {
    "is_entity": f"type = '{ENTITY}'",
    "one_edit": "name_distance = 1",
    "more_edits": "name_distance > 1",
    "short_names_only": "longest_name <= 7",
    "several_names": "linked_names > 1",
}
_RECORD_ATTRIBUTES = {
    "primary_name": attributes.PRIMARY_NAME,
    "id_number": attributes.ID_NUMBER,
    "address": attributes.STREET_ADDRESS,
    "postal_code": attributes.POSTAL_CODE,
    "country": attributes.COUNTRY,
    "birth_place": attributes.BIRTH_PLACE,
}
_DOB_ATTRIBUTES = {
    "birth_year": "year",
    "birth_day": "if(min_dob = max_dob, min_dob, NULL)",
}


def _materialize_attributes(linkage: Linkage) -> SharedAttributes:
    dob_ranges = linkage.births.ranges.withColumn("type", F.lit(INDIVIDUAL))
    dob_values = unpivot_attributes(
        dob_ranges.withColumn("year", F.explode(years_covered())), _DOB_ATTRIBUTES
    )
    values = extract_attribute_values(linkage.records, **_RECORD_ATTRIBUTES).union(
        dob_values
    )
    return SharedAttributes(values, [*_RECORD_ATTRIBUTES, *_DOB_ATTRIBUTES])


def link_representatives(linkage: Linkage) -> tuple[DataFrame, DuplicateGroups]:
    """Materialize the id pairs with linked names, using one representative per duplicate group.

    Returns the pairs with their name statistics, and the duplicate groups.
    """
    duplicate_groups, links = run_in_parallel(
        linkage.lists.sparkSession,
        lambda: group_identical_ids(linkage.records),
        lambda: linkage.links,
    )
    name_pairs = links.fan_out(duplicate_groups.leads_only(linkage.names)).distinct()
    name_stats = name_pairs.groupBy(PAIR_KEY).agg(
        F.expr("min(name_distance) AS name_distance"),
        F.expr("max(length(uk_name)) AS longest_name"),
        F.expr("count(*) AS linked_names"),
    )
    return materialize(name_stats, "pairs"), duplicate_groups


def build_pair_features(linkage: Linkage) -> tuple[DataFrame, DuplicateGroups]:
    """Return binary features for each ``link_representatives`` pair, and the duplicate groups.

    Each attribute has an ``_agrees`` and a ``_differs`` feature, and both are 0 if it is missing.
    """
    shared_attributes, (pairs, duplicate_groups) = run_in_parallel(
        linkage.lists.sparkSession,
        lambda: _materialize_attributes(linkage),
        lambda: link_representatives(linkage),
    )
    features = dict(_NAME_FEATURES)
    for name in shared_attributes.names:
        features |= {f"{name}_agrees": f"{name} > 0", f"{name}_differs": f"{name} = 0"}
    columns = [f"double({cond}) AS {name}" for name, cond in features.items()]
    return (
        materialize(
            shared_attributes.count(pairs).selectExpr(*PAIR_KEY, *columns), "evidence"
        ),
        duplicate_groups,
    )


def feature_names(features: DataFrame) -> list[str]:
    """Return the feature column names of a ``build_pair_features`` table."""
    return [name for name in features.columns if name not in PAIR_KEY]
