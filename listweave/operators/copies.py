"""Group ids that have duplicate content within a list."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listweave.execution import repartition_scan
from listweave.functions.text import clean, clean_distinct_texts
from listweave.operators.frames import filter_by_list
from listweave.operators.records import cleaned_addresses, cleaned_record_names
from listweave.operators.skew import join_summary, tiled_join
from listweave.schemas import ENTITY, LIST_NAMES, OFAC, RECORD_FIELDS, UK
from listweave.workspace import materialize


@dataclass(frozen=True)
class DuplicateGroups:
    """Groups of duplicate ids within a list; the lowest id in each group is canonical.

    Attributes:
        members: ``list_name``, the scope columns, ``id``, ``keep_id`` and ``group_size`` for every
            id that has a duplicate. Any other id is its own canonical id, in a group of one.
        scope: Additional key columns that identify a member, such as its type.
    """

    members: DataFrame
    scope: tuple[str, ...]

    @classmethod
    def none(cls, spark: SparkSession) -> Self:
        """Return an empty instance, so the optimizer eliminates every join with ``members``."""
        columns = ("'' AS list_name", "id", "id AS keep_id", "id AS group_size")
        return cls(spark.range(0).selectExpr(*columns).where("false"), scope=())

    @property
    def dropped(self) -> DataFrame:
        """The non-canonical members of each group."""
        return self.members.where("id <> keep_id")

    def leads_only(self, records: DataFrame) -> DataFrame:
        """Keep only the records of canonical ids."""
        return records.join(self.dropped, ["list_name", *self.scope, "id"], "anti")

    def between_leads(self, pairs: DataFrame) -> DataFrame:
        """Keep only the pairs in which both ids are canonical."""
        for side in LIST_NAMES:
            dropped = filter_by_list(self.dropped, side).selectExpr(
                *self.scope, f"id AS {side}_id"
            )
            pairs = pairs.join(dropped, dropped.columns, "anti").select(pairs.columns)
        return pairs

    def with_size(
        self, canonical_rows: DataFrame, side: str | None = None
    ) -> DataFrame:
        """Add ``group_size`` to single-id rows, or ``<side>_group_size`` to pairs."""
        size_col = "group_size" if side is None else f"{side}_group_size"
        sizes = self._by_lead(
            self.members.where("id = keep_id"), side, f"group_size AS {size_col}"
        )
        return canonical_rows.join(sizes, sizes.columns[:-1], "left").fillna(
            {size_col: 1}
        )

    def with_pair_count(self, canonical_pairs: DataFrame) -> DataFrame:
        """Add ``pair_count``, the number of id pairs that each canonical pair represents."""
        with_sizes = self.with_size(self.with_size(canonical_pairs, UK), OFAC)
        return with_sizes.selectExpr(
            *canonical_pairs.columns, "uk_group_size * ofac_group_size AS pair_count"
        )

    def expand(self, canonical_rows: DataFrame, side: str | None = None) -> DataFrame:
        """Expand each row to one row per group member of its ``id`` or ``<side>_id``."""
        members = self._by_lead(self.members, side, "id AS member")
        join_keys = members.columns[:-1]
        expanded = canonical_rows.join(members, join_keys, "left")
        return expanded.withColumn(
            join_keys[-1], F.coalesce("member", join_keys[-1])
        ).drop("member")

    def expand_pairs(self, canonical_pairs: DataFrame) -> DataFrame:
        """Expand both sides of each pair, spreading pairs of large groups across tasks."""
        uk_expanded = materialize(
            self.expand(canonical_pairs, UK).select(canonical_pairs.columns),
            "half-expanded",
        )
        ofac_duplicates = self._by_lead(self.dropped, OFAC, "id AS member")
        duplicate_pairs = tiled_join(
            uk_expanded, ofac_duplicates, ofac_duplicates.columns[:-1]
        )
        return uk_expanded.unionByName(
            duplicate_pairs.drop("ofac_id").withColumnRenamed("member", "ofac_id")
        )

    def lead_pairs(self, pairs: DataFrame) -> DataFrame:
        """Replace both ids of each pair with their canonical ids."""
        for side in LIST_NAMES:
            id_col = f"{side}_id"
            id_mapping = filter_by_list(self.dropped, side).selectExpr(
                *self.scope, f"id AS {id_col}", "keep_id"
            )
            joined = pairs.join(id_mapping, [*self.scope, id_col], "left")
            pairs = joined.withColumn(id_col, F.coalesce("keep_id", id_col)).select(
                pairs.columns
            )
        return pairs

    def _by_lead(
        self, members: DataFrame, side: str | None, value_expr: str
    ) -> DataFrame:
        """Select the join keys for each member's canonical id, followed by ``value_expr``."""
        if side is None:
            return members.selectExpr(
                "list_name", *self.scope, "keep_id AS id", value_expr
            )
        return filter_by_list(members, side).selectExpr(
            *self.scope, f"keep_id AS {side}_id", value_expr
        )


def group_by_content(
    records: DataFrame,
    scope: tuple[str, ...],
    content: Column,
    item_predicate: str = "true",
) -> DuplicateGroups:
    """Group ids that have the same set of ``content`` array items across their records.

    Sets are compared by an order-independent 128-bit fingerprint, so neither an id's content nor a
    group's ids need to be collected in one place. An id is included only if at least one ``item``
    in its set satisfies the SQL condition ``item_predicate``.
    """
    key = ["list_name", *scope, "id"]
    fingerprints = materialize(
        repartition_scan(records)
        .select(*key, F.explode(content).alias("item"))
        .selectExpr(
            *key,
            "xxhash64(1, item) high",
            "xxhash64(2, item) low",
            f"{item_predicate} needed",
        )
        .distinct()
        .groupBy(key)
        .agg(
            *map(
                F.expr,
                ("bit_xor(high) high", "bit_xor(low) low", "bool_or(needed) needed"),
            )
        )
        .where("needed"),
        "fingerprints",
    )
    content_key = ["list_name", *scope, "high", "low"]
    groups = (
        fingerprints.groupBy(content_key)
        .agg(F.expr("min(id) AS keep_id"), F.expr("count(*) AS group_size"))
        .where("group_size > 1")
    )
    members = join_summary(fingerprints, groups, content_key).select(
        *key, "keep_id", "group_size"
    )
    return DuplicateGroups(materialize(members, "copies"), scope)


def group_logical_duplicates(records: DataFrame) -> DuplicateGroups:
    """Group ids with the same type, names, addresses and birth dates; skip ids without a name."""

    def add_prefix(prefix: str, values: Column) -> Column:
        items = F.transform(values, lambda value: F.concat(F.lit(f"{prefix}:"), value))
        return F.coalesce(items, F.array())

    addresses = F.transform(cleaned_addresses(), lambda address: F.to_json(address))
    content = F.concat(
        add_prefix("name", cleaned_record_names()),
        add_prefix("address", F.array_remove(addresses, "{}")),
        add_prefix("born", clean_distinct_texts("reported_dates_of_birth")),
    )
    return group_by_content(records, ("type",), content, "startswith(item, 'name:')")


def group_identical_ids(records: DataFrame) -> DuplicateGroups:
    """Group ids whose records have identical raw values in every compared field."""
    compared_fields = [field for field in RECORD_FIELDS if field != "position"]
    return group_by_content(records, (), F.array(F.to_json(F.struct(*compared_fields))))


def interchangeable_ids(records: DataFrame) -> DuplicateGroups:
    """Group ids that are equivalent for matching because they produce the same record variants.

    Work that scales with the number of pairs then runs on only one id per group.
    """
    entity = F.struct("type", F.sort_array(cleaned_addresses()).alias("addresses"))
    person = F.struct(
        "type",
        clean("place_of_birth").alias("place"),
        F.sort_array(F.transform("nationality", clean)).alias("nationalities"),
        F.sort_array(clean_distinct_texts("reported_dates_of_birth")).alias("born"),
    )
    details = F.when(F.col("type") == ENTITY, F.to_json(entity)).otherwise(
        F.to_json(person)
    )
    signature = F.concat(F.to_json(F.sort_array(cleaned_record_names())), details)
    return group_by_content(records, (), F.array(signature))


def ids_with_equal_heads(records: DataFrame) -> DuplicateGroups:
    """Group ids with equal names and countries or birth dates, and hence the same candidates."""
    countries = F.array_distinct(F.transform("addresses.country", clean))
    birth_dates = clean_distinct_texts("reported_dates_of_birth")
    match_values = F.sort_array(
        F.when(F.col("type") == ENTITY, countries).otherwise(birth_dates)
    )
    match_keys = F.struct(
        "type",
        F.sort_array(cleaned_record_names()).alias("names"),
        match_values.alias("tested"),
    )
    return group_by_content(records, (), F.array(F.to_json(match_keys)))
