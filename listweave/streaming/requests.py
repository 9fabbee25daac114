"""Streaming jobs that screen requests against watchlists that are static for the run."""

from datetime import timedelta
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel
from listweave.functions.times import (
    to_micros,
    micros_between,
    time_bucket,
    utc_date,
    utc_hour,
)
from listweave.operators.edit_join import EditIndex
from listweave.operators.frames import prefix_columns
from listweave.operators.records import usable_records
from listweave.operators.screening import Screen, with_profile
from listweave.operators.skew import join_summary, tiled_join
from listweave.rules import DEFAULT_RULES, MatchRules
from listweave.sources.tables import read_lists, stream_table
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


class ScreeningJob(StreamJob):
    """Base class for request stream jobs; indexes ``lists`` once for reuse across batches."""

    unique_by = ("request_id",)
    hit_keys: ClassVar[tuple[str, ...]] = ()

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lists: DataFrame,
        rules: MatchRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, output)
        self.screen = Screen(usable_records(lists), self.hit_keys, rules).store()


class ScreeningAlerts(ScreeningJob):
    """Keeps one alert per requester, listing and UTC day, so repeated hits don't flood analysts."""

    hit_keys = ("list_name", "id")

    @cached_property
    def alerts(self) -> KeyedTable:
        """The alerts table; ``first`` sorts by event time, so a late request can become the first."""
        return KeyedTable(
            self.spark,
            f"{self.output}/alerts",
            "requester_id bigint, list_name string, id bigint, alert_day date,"
            " request_count bigint, first struct<requested_at:timestamp,request_id:bigint>,"
            " name_distance int",
            ["requester_id", *self.hit_keys, "alert_day"],
            order_key="alert_day",
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        requests_df = with_profile(batch_df)
        hits_df = materialize(self.screen.hits(requests_df), "hits")
        # Most requests have no hits, so filter them out before aggregating.
        matched_df = materialize(
            requests_df.drop("received_at").join(hits_df, "profile", "semi"), "hitting"
        )
        aggregated_df = matched_df.groupBy(
            "profile", "requester_id", utc_date("requested_at").alias("alert_day")
        ).agg(
            F.expr("count(*) AS request_count"),
            F.expr("min(struct(requested_at, request_id)) AS first"),
        )
        daily_df = materialize(aggregated_df, "daily-requests")
        merge_into_table(
            self.alerts,
            tiled_join(daily_df, hits_df, ["profile"]),
            version,
            self._combine,
        )

    def result(self) -> DataFrame:
        metric_exprs = [
            "request_count",
            "first.request_id AS first_request_id",
            "name_distance",
        ]
        return self.alerts.read().selectExpr(*self.alerts.keys, *metric_exprs)

    def _combine(self, alerts_df: DataFrame) -> DataFrame:
        return alerts_df.groupBy(self.alerts.keys).agg(
            F.sum("request_count").alias("request_count"),
            F.min("first").alias("first"),
            F.min("name_distance").alias("name_distance"),
        )


class HourlyHitCounts(ScreeningJob):
    """Counts on-time requests, late requests and on-time requests with a hit, per UTC hour."""

    late_after: ClassVar[timedelta] = timedelta(hours=1)
    _COUNTED: ClassVar[dict[str, str]] = {
        "on_time_count": "NOT is_late",
        "late_count": "is_late",
        "hit_count": "NOT is_late AND name_distance IS NOT NULL",
        "exact_hit_count": "NOT is_late AND name_distance <=> 0",
    }

    @cached_property
    def hours(self) -> KeyedTable:
        """The table of hourly counts."""
        schema = ", ".join(
            ["hour_start timestamp", *(f"{name} bigint" for name in self._COUNTED)]
        )
        return KeyedTable(self.spark, f"{self.output}/hours", schema, ["hour_start"])

    def process(self, batch_df: DataFrame, version: int) -> None:
        delay = micros_between("requested_at", "received_at")
        requests_df = with_profile(batch_df).withColumn(
            "is_late", delay > to_micros(self.late_after)
        )
        hits_df = self.screen.hits(requests_df.where("NOT is_late"))
        counts_df = join_summary(requests_df, hits_df, "profile", "left").select(
            utc_hour("requested_at").alias("hour_start"),
            *(
                F.expr(f"bigint({predicate}) AS {name}")
                for name, predicate in self._COUNTED.items()
            ),
        )
        merge_into_table(self.hours, counts_df, version, self._combine)

    def result(self) -> DataFrame:
        return self.hours.read()

    def _combine(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("hour_start").agg(
            *(F.sum(c).alias(c) for c in self._COUNTED)
        )


class RespelledRetries(ScreeningJob):
    """Pairs requests that hit a list with slightly respelled retries from the same requester."""

    retry_within: ClassVar[timedelta] = timedelta(minutes=10)
    max_edits: ClassVar[int] = 2

    @cached_property
    def pairs(self) -> AppendTable:
        """The table of (first request, retry) pairs."""
        return AppendTable(
            self.spark,
            f"{self.output}/pairs",
            "first_request_id bigint, retry_request_id bigint, requester_id bigint,"
            " edit_count int, retry_hits boolean",
        )

    @cached_property
    def _screened(self) -> History:
        return History(
            self.spark,
            f"{self.output}/screened",
            "request_id bigint, requester_id bigint, requested_at timestamp, slot bigint,"
            " name string, hits boolean",
            order_key="slot",
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        requests_df = with_profile(batch_df).where("profile.name <> ''")
        bucketed_df = requests_df.withColumn(
            "slot", time_bucket("requested_at", self.retry_within)
        )
        screened_df = join_summary(
            bucketed_df, self.screen.hits(requests_df), "profile", "left"
        )
        history_df = self._screened.extend(
            screened_df.selectExpr(
                "*", "profile.name", "name_distance IS NOT NULL AS hits"
            ),
            version,
        )
        candidates_df = (
            self._neighbours(history_df, bucketed_df) if version > 0 else history_df
        )
        self.pairs.append(self._pair_up(candidates_df, version), version)

    def result(self) -> DataFrame:
        return self.pairs.read()

    def _neighbours(self, history_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return old and new requests within one time bucket of a new one by the same requester."""
        keys_df = new_df.selectExpr(
            "requester_id", "explode(sequence(slot - 1, slot + 1)) AS slot"
        )
        pruned_df = filter_by_values(history_df, keys_df, "slot")
        return materialize(
            pruned_df.join(keys_df, keys_df.columns, "semi"), "neighbours"
        )

    def _pair_up(self, requests_df: DataFrame, version: int) -> DataFrame:
        """Pair requests with their retries using an edit-distance join on distinct names.

        Names are indexed per requester and time bucket to avoid an all-pairs comparison.
        """
        block_keys = ["requester_id", "slot"]
        retries_df = prefix_columns(requests_df, "retry", *block_keys, "version")
        first_hits_df = prefix_columns(
            requests_df.where("hits"), "first", *block_keys, "version"
        ).withColumn("slot", F.expr("explode(array(slot, slot + 1))"))
        retries_df = materialize(
            retries_df.join(first_hits_df.select(block_keys), block_keys, "semi"),
            "near-hits",
        )

        def get_distinct_names(df: DataFrame, column: str) -> DataFrame:
            return materialize(df.select(*block_keys, column).distinct(), "names")

        index, hit_names_df = run_in_parallel(
            self.spark,
            lambda: EditIndex(
                get_distinct_names(retries_df, "retry_name"),
                "retry_name",
                self.max_edits,
                block_keys,
            ),
            lambda: get_distinct_names(first_hits_df, "first_name"),
        )
        respellings_df = index.lookup(hit_names_df, "first_name", "edit_count").where(
            "edit_count > 0"
        )
        matched_hits_df = materialize(
            first_hits_df.join(respellings_df, [*block_keys, "first_name"]), "respelled"
        )
        join_keys = [*block_keys, "retry_name"]
        matched_retries_df = materialize(
            retries_df.join(matched_hits_df, join_keys, "semi"), "retries"
        )
        retry_delay = micros_between("first_requested_at", "retry_requested_at")
        pairs_df = join_new_rows(
            matched_hits_df, matched_retries_df, join_keys, version
        )
        return pairs_df.where(retry_delay.between(1, to_micros(self.retry_within)))


def _run_request_stream(
    job_class: type[ScreeningJob],
    spark: SparkSession,
    tables_dir: str,
    output: str | None,
    pace: TriggerConfig,
) -> DataFrame:
    output_dir = output or scratch_path(spark, "screening")
    job = job_class(spark, output_dir, read_lists(spark, tables_dir))
    requests_df = stream_table(
        spark, tables_dir, "screening_requests", pace.files_per_batch
    )
    return job.run(requests_df, pace.every)


def stream_screening_alerts(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Screen requests as they arrive, keeping one alert per requester, listing and day."""
    return _run_request_stream(ScreeningAlerts, spark, tables_dir, output, pace)


def stream_hourly_hit_counts(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Compute hourly screening metrics: on-time requests, hits and late-arriving requests."""
    return _run_request_stream(HourlyHitCounts, spark, tables_dir, output, pace)


def stream_respelled_retries(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Detect requesters who resubmit a name with a different spelling within minutes of a hit."""
    return _run_request_stream(RespelledRetries, spark, tables_dir, output, pace)
