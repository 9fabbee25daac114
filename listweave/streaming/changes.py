"""Streaming jobs for the change feeds. Each expects a stream with the ``normalize_list`` schema."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel
from listweave.functions.times import (
    to_micros,
    micros_between,
    explode_nearby_buckets,
    time_bucket,
)
from listweave.operators.births import BirthDateRanges, parse_birth_dates
from listweave.operators.changes import (
    CHANGE_KEY,
    CHANGE_ORDER,
    LISTING_DDL,
    LISTING_KEY,
    QUARANTINED_CHANGE_DDL,
    get_invalid_changes,
    get_valid_changes,
)
from listweave.operators.frames import as_join_side, filter_by_list, union_all
from listweave.operators.linkage import Linkage
from listweave.operators.name_links import (
    count_name_frequencies,
    index_uk_names,
    link_to_index,
)
from listweave.operators.records import explode_names, usable_records
from listweave.rules import DEFAULT_RULES, MatchRules
from listweave.schemas import (
    LIST_NAMES,
    OFAC,
    PARTY_KEY,
    RECORD_FIELDS,
    UK,
    UNMATCHED_FIELDS,
)
from listweave.sources.lists import normalize_list
from listweave.sources.tables import read_lists, stream_changes, stream_table
from listweave.sources.versioned import (
    AppendTable,
    History,
    KeyedTable,
    filter_by_values,
)
from listweave.streaming.job import (
    AVAILABLE_NOW,
    TriggerConfig,
    StreamJob,
    merge_into_table,
    join_new_rows,
)
from listweave.workspace import materialize, scratch_path


class LatestListings(StreamJob):
    """Upserts each ID's latest full record into ``listings``; older changes never overwrite it."""

    unique_by = CHANGE_KEY

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = f"{LISTING_DDL}, change_count bigint"
        self.listings = KeyedTable(
            spark, f"{output}/listings", schema, LISTING_KEY, order_key="id"
        )
        self.quarantine = AppendTable(
            spark, f"{output}/quarantine", QUARANTINED_CHANGE_DDL
        )

    def process(self, batch: DataFrame, version: int) -> None:
        valid_changes = get_valid_changes(batch).withColumn("change_count", F.lit(1))
        run_in_parallel(
            self.spark,
            lambda: merge_into_table(
                self.listings, valid_changes, version, self._latest
            ),
            lambda: self.quarantine.append(get_invalid_changes(batch), version),
        )

    def result(self) -> DataFrame:
        columns = [*LISTING_KEY, "change_id", "published_at", "listed", "type", "name"]
        return self.listings.read().select(*columns, "change_count")

    @staticmethod
    def _latest(states: DataFrame) -> DataFrame:
        state = F.struct(*CHANGE_ORDER, "listed", *RECORD_FIELDS)
        return (
            states.groupBy(LISTING_KEY)
            .agg(
                F.max_by(state, F.struct(*CHANGE_ORDER)).alias("latest"),
                F.sum("change_count").alias("change_count"),
            )
            .select(*LISTING_KEY, "latest.*", "change_count")
        )


class ChangeMatcher(StreamJob):
    """Matches each new or amended OFAC record independently against the UK rows in ``lists``."""

    unique_by = CHANGE_KEY

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lists: DataFrame,
        rules: MatchRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, output)
        schema = "change_id bigint, ofac_id bigint, type string, uk_id bigint, name_distance int"
        self.outcomes = AppendTable(spark, f"{output}/outcomes", schema)
        self._rules = rules
        self._uk = usable_records(filter_by_list(lists, UK))
        uk_names = explode_names(self._uk, *PARTY_KEY)
        self._uk_names, self._uk_index, self._uk_births = run_in_parallel(
            spark,
            lambda: materialize(as_join_side(uk_names, UK, "type"), "bearers"),
            lambda: index_uk_names(
                count_name_frequencies(uk_names), rules.max_name_edits, stored=True
            ),
            lambda: BirthDateRanges(parse_birth_dates(self._uk, rules.circa)),
        )

    def process(self, batch: DataFrame, version: int) -> None:
        changes = usable_records(filter_by_list(batch, OFAC)).where(
            "change_kind <> 'remove'"
        )
        # Key by change_id so names and dates from different versions of a record are not combined.
        incoming_df = changes.withColumn("id", F.col("change_id"))
        links, dob_ranges = run_in_parallel(
            self.spark,
            lambda: link_to_index(
                self._uk_index,
                count_name_frequencies(explode_names(incoming_df, "list_name", "type")),
            ),
            lambda: self._uk_births.with_ofac(
                parse_birth_dates(incoming_df, self._rules.circa)
            ),
        )
        candidate_ids = links.linked(self._uk_names, UK).selectExpr("uk_id AS id")
        uk_candidates = materialize(
            self._uk.join(candidate_ids, "id", "semi").drop(*UNMATCHED_FIELDS), "nearby"
        )
        linkage = Linkage(
            union_all([uk_candidates, incoming_df]),
            self._rules,
            links=links,
            births=dob_ranges,
        )
        matches = linkage.matches().withColumnRenamed("ofac_id", "change_id")
        change_keys = changes.selectExpr("change_id", "id AS ofac_id", "type")
        self.outcomes.append(
            change_keys.join(matches, ["type", "change_id"], "left"), version
        )

    def result(self) -> DataFrame:
        return self.outcomes.read()


class CrossListingLag(StreamJob):
    """Joins UK and OFAC additions of the same name published within ``period`` of each other."""

    unique_by = CHANGE_KEY

    def __init__(
        self, spark: SparkSession, output: str, period: timedelta = timedelta(days=14)
    ) -> None:
        super().__init__(spark, output)
        self._period = period
        self._added_names = History(
            spark,
            f"{output}/added_names",
            "list_name string, change_id bigint, id bigint, type string, published_at timestamp,"
            " slot bigint, name string",
            order_key="slot",
        )
        self.pairs = AppendTable(
            spark,
            f"{output}/pairs",
            "uk_change_id bigint, ofac_change_id bigint, type string, uk_id bigint,"
            " ofac_id bigint, lag_seconds bigint",
        )

    def process(self, batch: DataFrame, version: int) -> None:
        additions = usable_records(batch).where("change_kind = 'add'")
        names = explode_names(
            additions, *CHANGE_KEY, "id", "type", "published_at"
        ).where("name <> ''")
        bucket = time_bucket("published_at", self._period)
        history = self._added_names.extend(names.withColumn("slot", bucket), version)

        join_keys = ["type", "name", "slot"]
        if version > 0:
            lookup_df = names.withColumn(
                "slot", explode_nearby_buckets("published_at", self._period, -1, 1)
            )
            candidates = filter_by_values(history, lookup_df, "slot").join(
                lookup_df, join_keys, "semi"
            )
            history = materialize(candidates, "namesakes")
        uk_df, ofac_df = (
            as_join_side(history, side, *join_keys, "version") for side in LIST_NAMES
        )
        uk_exploded = uk_df.withColumn(
            "slot", explode_nearby_buckets("uk_published_at", self._period, -1, 1)
        )
        pairs = join_new_rows(uk_exploded, ofac_df, join_keys, version)
        pairs_in_period = (
            pairs.withColumn(
                "lag", micros_between("ofac_published_at", "uk_published_at")
            )
            .where(F.abs("lag") <= to_micros(self._period))
            .withColumn("lag_seconds", F.expr("lag div 1000000"))
        )
        self.pairs.append(
            pairs_in_period.select(self.pairs.columns).distinct(), version
        )

    def result(self) -> DataFrame:
        return self.pairs.read()


def stream_apply_changes(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream both change feeds and return the latest state of each affected listing."""
    job = LatestListings(spark, output or scratch_path(spark, "latest-listings"))
    return job.run(
        stream_changes(spark, tables_dir, trigger.files_per_batch), trigger.every
    )


def stream_match_changes(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Match each new or amended OFAC record against the UK list as it arrives."""
    output_dir = output or scratch_path(spark, "change-matcher")
    job = ChangeMatcher(spark, output_dir, read_lists(spark, tables_dir))
    changes = stream_table(spark, tables_dir, "ofac_changes", trigger.files_per_batch)
    return job.run(normalize_list(changes, OFAC), trigger.every)


def stream_cross_listing_lag(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Find names added to both lists and compute the signed lag between their publication times."""
    job = CrossListingLag(spark, output or scratch_path(spark, "cross-listing-lag"))
    return job.run(
        stream_changes(spark, tables_dir, trigger.files_per_batch), trigger.every
    )
