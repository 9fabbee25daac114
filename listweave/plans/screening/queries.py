"""Screening of stored requests against current, historical and newly updated lists."""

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
from listweave.operators.changes import (
    LISTING_KEY,
    get_latest_per_listing,
    get_valid_changes,
)
from listweave.operators.frames import filter_by_list, union_all
from listweave.operators.records import usable_records
from listweave.operators.screening import Screen, with_profile
from listweave.operators.skew import tiled_join
from listweave.operators.timeline import as_of_join
from listweave.schemas import OFAC, UNMATCHED_FIELDS
from listweave.sources.tables import read_changes, read_lists, read_table
from listweave.workspace import materialize, scratch_path, write_table


def _read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the requests and add their profiles, without deduplicating redeliveries."""
    return with_profile(
        read_table(spark, tables_dir, "screening_requests").drop("received_at")
    )


def _materialize_requests_with_hits(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """Materialize the distinct requests with a profile in ``hits``, before the per-hit fan-out."""
    return materialize(requests.join(hits, "profile", "semi").distinct(), "requests")


def best_hits(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return the closest ``id`` and the number of ids hit, for each request and list with a hit."""
    hits, id_groups = Screen(records, LISTING_KEY).lead_hits(requests)
    per_profile = (
        id_groups.with_size(hits)
        .groupBy("profile", "list_name")
        .agg(
            F.expr("min(struct(name_distance, id)) AS best"),
            F.expr("sum(group_size) AS hit_count"),
        )
    )
    output_cols = [
        "request_id",
        "list_name",
        "best.id",
        "best.name_distance",
        "hit_count",
    ]
    return requests.join(per_profile, "profile").select(output_cols).distinct()


def screen_requests(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Screen every request against both lists and write the best hit per list as a table."""
    records = usable_records(read_lists(spark, tables_dir))
    hits = best_hits(_read_requests(spark, tables_dir), records)
    return write_table(hits, output or scratch_path(spark, "hits"))


def hits_per_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate screening hits per listing, including the number of inexact hits.

    Requests are pre-aggregated by profile and requester before they are joined to the hits, and
    ids that are equivalent for screening are aggregated once per group.
    """
    requests = _read_requests(spark, tables_dir)
    screen = Screen(usable_records(read_lists(spark, tables_dir)), LISTING_KEY)
    hits, id_groups = screen.lead_hits(requests)
    hits = materialize(hits, "hits")
    request_stats = (
        requests.join(hits, "profile", "semi")
        .distinct()
        .groupBy("profile", "requester_id")
        .agg(
            F.expr("count(*) AS sent"),
            F.expr("min(requested_at) AS first"),
            F.expr("max(requested_at) AS last"),
        )
    )
    per_representative = (
        tiled_join(materialize(request_stats, "sent-requests"), hits, ["profile"])
        .groupBy(LISTING_KEY)
        .agg(
            F.expr("sum(sent) AS request_count"),
            F.expr("count(DISTINCT requester_id) AS requester_count"),
            F.expr("sum(if(name_distance > 0, sent, 0)) AS inexact_count"),
            F.expr("min(first) AS first_requested_at"),
            F.expr("max(last) AS last_requested_at"),
        )
    )
    return id_groups.expand(per_representative)


def screen_as_of_request_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each request's hits against the OFAC list as of the request time.

    All versions of all ids are screened at once. Hits on unchanged ids are always valid. For
    changed ids, a request is joined to the id rather than to each version, and an as-of join
    looks up only the version in effect.
    """
    requests = _read_requests(spark, tables_dir)
    changes = get_valid_changes(filter_by_list(read_changes(spark, tables_dir), OFAC))
    versions = union_all(
        [filter_by_list(read_lists(spark, tables_dir), OFAC), changes.where("listed")]
    )
    hits = materialize(
        Screen(usable_records(versions), ["id", "change_id"]).hits(requests), "hits"
    )

    static_hits, versioned_hits = (
        hits.join(changes, "id", how) for how in ("anti", "semi")
    )
    hit_requests = _materialize_requests_with_hits(requests, hits).withColumnRenamed(
        "requested_at", "time"
    )

    def get_as_of_hits() -> DataFrame:
        candidates = tiled_join(
            hit_requests, versioned_hits.select("profile", "id").distinct(), ["profile"]
        )
        events = changes.selectExpr("id", "published_at AS time", "change_id")
        # A struct key makes the join null-safe, since change_id is null in the initial snapshot.
        version_key = F.struct("id", "change_id").alias("version")
        return (
            as_of_join(candidates, events, ["id"], "time", "change_id")
            .select("request_id", "profile", version_key)
            .join(versioned_hits.select("*", version_key), ["profile", "version"])
        )

    results = run_in_parallel(
        spark,
        lambda: tiled_join(hit_requests, static_hits, ["profile"]),
        get_as_of_hits,
    )
    return union_all(results).selectExpr(
        "request_id", "id AS ofac_id", "change_id", "name_distance"
    )


def lookback_on_new_listings(
    spark: SparkSession, tables_dir: str, period: timedelta = timedelta(days=30)
) -> DataFrame:
    """For each new listing, find the requesters with matching requests in the preceding period."""
    requests = _read_requests(spark, tables_dir)
    additions = usable_records(read_changes(spark, tables_dir)).where(
        "change_kind = 'add'"
    )
    screen = Screen(additions, ["list_name", "change_id", "id", "published_at"])
    hits = materialize(screen.hits(requests), "hits")

    pairs = tiled_join(
        _materialize_requests_with_hits(requests, hits).withColumn(
            "slot", time_bucket("requested_at", period)
        ),
        hits.withColumn("slot", explode_nearby_buckets("published_at", period, -1, 0)),
        ["profile", "slot"],
    )
    return (
        pairs.where(
            micros_between("requested_at", "published_at").between(1, to_micros(period))
        )
        .groupBy("list_name", "change_id", "requester_id", "id")
        .agg(
            F.expr("count(*) AS request_count"),
            F.expr("max(requested_at) AS last_requested_at"),
            F.expr("min(name_distance) AS name_distance"),
        )
    )


def screening_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the hits of past requests that list changes add (``new``) or remove (``cleared``).

    Only changed ids are screened, using their records from before and after the changes.
    """
    requests = _read_requests(spark, tables_dir)
    changes = get_valid_changes(read_changes(spark, tables_dir))
    before = read_lists(spark, tables_dir).join(changes, LISTING_KEY, "semi")
    after = get_latest_per_listing(changes).where("listed")
    versions = usable_records(union_all([before, after])).drop(*UNMATCHED_FIELDS)
    changed_hits = (
        Screen(materialize(versions, "records"), [*LISTING_KEY, "change_id"])
        .hits(requests)
        .groupBy("profile", *LISTING_KEY)
        .agg(
            F.expr("count(*) AS editions"),
            F.expr("nvl2(max(change_id), 'new', 'cleared') AS difference"),
            F.expr("min(name_distance) AS name_distance"),
        )
        .where("editions = 1")
    )
    hits = materialize(changed_hits, "hits")
    per_request = tiled_join(
        _materialize_requests_with_hits(requests, hits), hits, ["profile"]
    )
    return per_request.select(
        "request_id", "requester_id", *LISTING_KEY, "difference", "name_distance"
    )
