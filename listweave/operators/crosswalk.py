"""Build the final OFAC-to-UK id crosswalk with analyst reviews applied."""

from operator import methodcaller

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel
from listweave.operators.frames import union_all
from listweave.operators.linkage import Linkage
from listweave.operators.ranking import best_per_key
from listweave.operators.reviews import typed_verdicts
from listweave.schemas import PAIR_KEY
from listweave.workspace import materialize

_OFAC_KEY = ["type", "ofac_id"]
_DEPTH_FACTOR = 8


def _next_best_matches(
    linkage: Linkage, unresolved: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Return the best non-rejected pair, if any, for each OFAC id in ``unresolved``.

    Common names have many candidates but few rejections, so only the top k candidates per id are
    fetched. The search is repeated with a larger k only for ids whose top k were all rejected.
    """
    results = [unresolved.select(PAIR_KEY).limit(0)]
    top_k = 1
    while not unresolved.isEmpty():
        top_k *= _DEPTH_FACTOR
        top_pairs = linkage.for_ofac_ids(unresolved).per_type(
            methodcaller("leading_pairs", top_k)
        )
        with_verdicts = top_pairs.join(rejected, PAIR_KEY, "left")
        # Keep the k-th candidate as a sentinel, so the id is retried if all k were rejected.
        eligible = with_verdicts.where(f"verdict IS NULL OR place = {top_k}")
        best = materialize(best_per_key(eligible, _OFAC_KEY, ["place"]), "next-best")
        results.append(best.where("verdict IS NULL").select(PAIR_KEY))
        unresolved = best.where("verdict IS NOT NULL")
    return union_all(results)


def build_reviewed_crosswalk(linkage: Linkage, reviews: DataFrame) -> DataFrame:
    """Return one row per ``type`` and ``ofac_id`` that has a match or a confirmed pair.

    ``job_uk_id`` is the automatic match, if any, and ``basis`` gives the source of ``uk_id``:

    - ``confirmed``: the most recently confirmed pair, even if it was never a candidate;
    - ``automatic``: the automatic match, which was not rejected;
    - ``fallback``: the best non-rejected candidate, because the automatic match was rejected;
    - ``withdrawn``: every candidate was rejected, so ``uk_id`` is null.
    """
    linkage.store_scores()
    matches, verdicts = run_in_parallel(
        reviews.sparkSession,
        lambda: materialize(linkage.matches().select(PAIR_KEY), "matches"),
        lambda: materialize(typed_verdicts(reviews, linkage.records), "verdicts"),
    )
    rejected = verdicts.where("NOT verdict").drop("deciding_review")
    confirmations = verdicts.where("verdict")
    unconfirmed = matches.join(confirmations, _OFAC_KEY, "anti")
    with_verdicts = materialize(
        unconfirmed.join(rejected, PAIR_KEY, "left"), "unconfirmed"
    )
    pairs_by_basis = {
        "confirmed": best_per_key(
            confirmations, _OFAC_KEY, [F.desc("deciding_review")]
        ),
        "automatic": with_verdicts.where("verdict IS NULL"),
        "fallback": _next_best_matches(
            linkage, with_verdicts.where("verdict IS NOT NULL"), rejected
        ),
    }
    labelled = (
        rows.selectExpr(*PAIR_KEY, f"'{basis}' AS basis")
        for basis, rows in pairs_by_basis.items()
    )
    return (
        union_all(labelled)
        .join(matches.withColumnRenamed("uk_id", "job_uk_id"), _OFAC_KEY, "full")
        .selectExpr(
            *_OFAC_KEY, "uk_id", "job_uk_id", "coalesce(basis, 'withdrawn') AS basis"
        )
    )
