"""Greedy one-to-one assignment: accept candidate pairs, best first, if both ids are unmatched.

Pairs are ordered by ``closeness``, then UK id, then OFAC id. Interchangeable ids form a *queue*,
keyed by its lowest id: they share all candidate pairs, and lower ids are always matched first.
The graph therefore has one edge per pair of queues, regardless of how many ids they contain.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listweave.execution import ships_with_tasks
from listweave.limits import ROWS_PER_TASK
from listweave.operators.components import (
    Record,
    solve_groups,
    solve_small_components,
    with_component,
)
from listweave.operators.copies import DuplicateGroups
from listweave.operators.frames import as_join_side, unpivot_pairs, union_all
from listweave.operators.ranking import top_per_key
from listweave.operators.skew import join_summary
from listweave.operators.timeline import number_rows
from listweave.schemas import LIST_NAMES, OFAC, OTHER_LIST, PARTY_KEY, UK
from listweave.workspace import materialize

_COMPONENT_KEY = ["type", "component"]
_PAIR_ORDER = ["closeness", "uk_id", "ofac_id"]
_QUEUE_KEY = ["list_name", "type", "queue"]
_EDGE_COLUMNS = ["type", "uk_queue", "ofac_queue", "closeness"]
_RESULT_DDL = "type string, ofac_id bigint, uk_id bigint, closeness array<int>"


@ships_with_tasks
def _assign_component(rows: list[Record]) -> Iterator[Record]:
    """Greedily match one component. Rows with a null ``id`` are edges; others are unmatched ids."""
    queues = defaultdict(list)
    for row in sorted(
        (r for r in rows if r["id"] is not None), key=itemgetter("id"), reverse=True
    ):
        queues[row["list_name"], row["queue"]].append(row["id"])
    edges = sorted(
        (row for row in rows if row["id"] is None), key=itemgetter("closeness")
    )
    for closeness, tied_edges in groupby(edges, key=itemgetter("closeness")):
        adjacency = defaultdict(list)
        for edge in tied_edges:
            adjacency[UK, edge["uk_queue"]].append(queues[OFAC, edge["ofac_queue"]])
        heap = sorted(
            (queues[uk_key][-1], uk_key) for uk_key in adjacency if queues[uk_key]
        )
        while heap:
            _, uk_key = heapq.heappop(heap)
            if ofac_queue := min(
                filter(None, adjacency[uk_key]), key=itemgetter(-1), default=None
            ):
                pair = {"uk_id": queues[uk_key].pop(), "ofac_id": ofac_queue.pop()}
                yield {"type": rows[0]["type"], "closeness": closeness, **pair}
                if queues[uk_key]:
                    heapq.heappush(heap, (queues[uk_key][-1], uk_key))


@ships_with_tasks
def _assign_component_prefix(rows: list[Record]) -> Iterator[Record]:
    """Match a prefix of a component's edges and ids until omitted rows could affect the result."""
    sort_key = itemgetter(*_PAIR_ORDER)
    cutoff = max(sort_key(row) for row in rows if row["id"] is None)
    boundary_ids = {
        (row["list_name"], row["id"]) for row in rows if row["is_last_sent"]
    }
    for pair in _assign_component(rows):
        if sort_key(pair) > cutoff:
            return
        yield pair
        if (UK, pair["uk_id"]) in boundary_ids or (
            OFAC,
            pair["ofac_id"],
        ) in boundary_ids:
            return


def _with_queue_heads(edges: DataFrame, waiting: DataFrame) -> DataFrame:
    """Return the edges between non-empty queues, with the lowest id of each queue."""
    heads = waiting.groupBy(_QUEUE_KEY).agg(F.min("id").alias("id"))
    for side in LIST_NAMES:
        edges = join_summary(
            edges, as_join_side(heads, side, "type"), ["type", f"{side}_queue"]
        )
    return edges


def _accept_dominant_pairs(edges: DataFrame, waiting: DataFrame) -> DataFrame:
    """Accept, in one pass, the pairs that outrank all other remaining pairs for both their ids.

    When two queues are each other's best match, their ids are paired in order, up to the id at
    which a competing queue with equal closeness would take precedence.
    """
    head_edges = _with_queue_heads(edges, waiting)
    ranked_ids = number_rows(waiting, _QUEUE_KEY, ["id"])
    accepted = edges
    for side, other in OTHER_LIST.items():
        queue_key = ["type", f"{side}_queue"]
        order = ["closeness", f"{other}_id"]
        next_best = F.lead(F.struct(*order)).over(
            Window.partitionBy(queue_key).orderBy(order)
        )
        best_edges = (
            top_per_key(head_edges, queue_key, order, 2)
            .withColumn("rival", next_best)
            .where("place = 1")
        )
        cutoff_sql = (
            f"if(rival.closeness = closeness, rival.{other}_id, NULL) AS {other}_stop"
        )
        accepted = accepted.join(
            best_edges.selectExpr(*_EDGE_COLUMNS, cutoff_sql), _EDGE_COLUMNS
        )
    for side, position_key in ((UK, []), (OFAC, ["position"])):
        accepted = accepted.join(
            as_join_side(ranked_ids, side, "type", "position"),
            ["type", f"{side}_queue", *position_key],
        ).where(f"{side}_stop IS NULL OR {side}_id < {side}_stop")
    return accepted.select("type", "ofac_id", "uk_id", "closeness")


def _accept_prefix_pairs(edges: DataFrame, waiting: DataFrame) -> DataFrame:
    """Accept the first pairs of each component, using a prefix of its rows that fits in one task.

    When many pairs tie on closeness, only one is dominant at a time; this processes them in bulk
    (Blelloch, Fineman and Shun, SPAA 2012).
    """
    max_rows = ROWS_PER_TASK.of(edges)
    ranked_edges = number_rows(
        _with_queue_heads(edges, waiting), _COMPONENT_KEY, _PAIR_ORDER
    )
    prefix_edges = materialize(
        ranked_edges.where(f"position <= {max_rows}").drop("position"), "opening"
    )
    queues = unpivot_pairs(prefix_edges, "queue", *_COMPONENT_KEY).distinct()
    depths = queues.groupBy(_COMPONENT_KEY).agg(
        F.expr(f"2 + {max_rows} div count(*) AS depth")
    )
    prefix_ids = (
        number_rows(waiting.join(queues, _QUEUE_KEY), _QUEUE_KEY, ["id"])
        .join(depths, _COMPONENT_KEY)
        .where("position <= depth")
        .selectExpr(*_QUEUE_KEY, "component", "id", "position = depth AS is_last_sent")
    )
    return solve_groups(
        union_all([prefix_edges, prefix_ids]),
        _COMPONENT_KEY,
        _assign_component_prefix,
        _RESULT_DDL,
    )


def assign_one_to_one(pairs: DataFrame, duplicates: DuplicateGroups) -> DataFrame:
    """Return the accepted pairs as ``type``, ``ofac_id``, ``uk_id`` and ``closeness``.

    Connected components are independent, so each one that fits in a task is solved locally. Larger
    ones have their dominant and prefix pairs removed iteratively until they split.

    Args:
        pairs: ``type``, ``uk_id``, ``ofac_id`` and ``closeness`` for the canonical ids of
            ``duplicates``.
        duplicates: The groups of interchangeable ids.
    """
    edges = materialize(
        pairs.select("type", "uk_id", "ofac_id", "closeness").toDF(*_EDGE_COLUMNS),
        "edges",
    )
    members = duplicates.members.selectExpr("list_name", "keep_id AS queue", "id")
    waiting = (
        unpivot_pairs(edges, "queue", "type")
        .distinct()
        .join(members, ["list_name", "queue"], "left")
        .withColumn("id", F.coalesce("id", "queue"))
    )
    accepted = []
    while True:
        edges = with_component(edges, "uk_queue", "ofac_queue", "type")
        edges = materialize(edges, "labelled")
        waiting = waiting.join(
            unpivot_pairs(edges, "queue", "type", "component").distinct(), _QUEUE_KEY
        )
        graph = union_all([edges, materialize(waiting, "waiting")])
        solved, oversized = solve_small_components(
            graph, _COMPONENT_KEY, _assign_component, _RESULT_DDL
        )
        accepted.append(solved)
        if oversized is None:
            return union_all(accepted)
        edges = oversized.where("id IS NULL").select(*_EDGE_COLUMNS, "component")
        waiting = oversized.where("id IS NOT NULL").select(*_QUEUE_KEY, "id")
        for step in (_accept_dominant_pairs, _accept_prefix_pairs):
            accepted.append(materialize(step(edges, waiting), "accepted"))
            matched_ids = unpivot_pairs(accepted[-1], "id", "type")
            waiting = materialize(
                waiting.join(matched_ids, PARTY_KEY, "anti"), "waiting"
            )
        edges = materialize(
            _with_queue_heads(edges, waiting).select(_EDGE_COLUMNS), "edges"
        )
