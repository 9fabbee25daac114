"""Check graph operators against sequential reference implementations on synthetic graphs.

Each operator runs once with components that fit in a single task and once with ones that don't.
"""

import random

import pytest
from pyspark.sql import functions as F

from listweave import limits
from listweave.operators.assignment import assign_one_to_one
from listweave.operators.components import label_connected_components, with_component
from listweave.operators.copies import DuplicateGroups
from listweave.operators.hops import hops_from_origins
from tests.builders import make_df, session_with_limits, collect_tuples

CHAIN = [(node, f"link {link}") for node in range(40) for link in (node, node + 1)]
STAR = [(node, "office") for node in range(100, 140)]
BRIDGES = [(39, "office"), (200, "pair"), (201, "pair"), (300, "alone")]
MEMBERSHIPS = CHAIN + STAR + BRIDGES


@pytest.fixture(params=[10_000, 60], ids=["in one task", "by joins"])
def session(request, spark):
    return session_with_limits(spark, {limits.ROWS_PER_TASK: request.param})


def _compute_hop_distances(origin: int) -> dict[int, int]:
    distances, frontier, hops = {}, {origin}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        values = {value for node, value in MEMBERSHIPS if node in frontier}
        frontier = {
            node for node, value in MEMBERSHIPS if value in values
        } - distances.keys()
        hops += 1
    return distances


def test_connected_components_span_chains_of_any_length(session):
    memberships_df = make_df(session, MEMBERSHIPS, "id bigint, value string")
    labels = dict(
        collect_tuples(with_component(memberships_df, "id", "value"), "id", "component")
    )
    for node, _ in MEMBERSHIPS:
        component_nodes = {other for other in labels if labels[other] == labels[node]}
        assert component_nodes == _compute_hop_distances(node).keys()


def test_contracts_long_shuffled_chain_and_hub_with_low_task_row_limit(spark):
    session = session_with_limits(spark, {limits.ROWS_PER_TASK: 2000})
    edge_exprs = (
        "if(id < 20000, 'chain', 'hub') scope",
        "id node",
        "if(id < 20000, id + 1, 0) other",
    )
    edges_df = session.range(40_000).selectExpr(*edge_exprs).orderBy(F.xxhash64("node"))
    sizes_df = label_connected_components(edges_df).groupBy("scope", "label").count()
    assert collect_tuples(sizes_df, "scope", "count") == [
        ("chain", 20_001),
        ("hub", 20_001),
    ]


def test_hops_use_nearest_origin_and_break_ties_by_lowest_id(session):
    origins = [4, 20, 120, 300, 999]
    actual_df = hops_from_origins(
        make_df(session, MEMBERSHIPS, "id bigint, value string"),
        make_df(session, [(origin,) for origin in origins], "id bigint"),
    )
    paths = [
        (n, hops, origin)
        for origin in origins
        for n, hops in _compute_hop_distances(origin).items()
    ]
    shortest_paths = {path[0]: path for path in sorted(paths, reverse=True)}
    assert collect_tuples(actual_df, "id", "hops", "origin_id") == sorted(
        shortest_paths.values()
    )


def test_assignment_equals_sequential_greedy_matching(session):
    rng = random.Random(5)
    groups = {}
    for list_name, sizes in (
        ("uk", [1] * 10 + [2, 3, 9]),
        ("ofac", [1] * 10 + [2, 12]),
    ):
        ids = rng.sample(range(100), sum(sizes))
        id_groups = [sorted(ids.pop() for _ in range(size)) for size in sizes]
        groups[list_name] = {group[0]: group for group in id_groups}
    edges = [
        ("Entity", uk, ofac, [rng.choice([0, 0, 0, 1])])
        for uk in groups["uk"]
        for ofac in groups["ofac"]
        if rng.random() < 0.8
    ]
    members = [
        (list_name, member_id, keep_id, len(group))
        for list_name, groups_by_keep_id in groups.items()
        for keep_id, group in groups_by_keep_id.items()
        for member_id in group
        if len(group) > 1
    ]

    expected = {}
    for _, uk, ofac in sorted(
        (closeness, uk, ofac)
        for _, uk_keep_id, ofac_keep_id, closeness in edges
        for uk in groups["uk"][uk_keep_id]
        for ofac in groups["ofac"][ofac_keep_id]
    ):
        if uk not in expected and ofac not in expected.values():
            expected[uk] = ofac

    member_ddl = "list_name string, id bigint, keep_id bigint, group_size bigint"
    actual_df = assign_one_to_one(
        make_df(
            session,
            edges,
            "type string, uk_id bigint, ofac_id bigint, closeness array<int>",
        ),
        DuplicateGroups(make_df(session, members, member_ddl), scope=()),
    )
    assert collect_tuples(actual_df, "uk_id", "ofac_id") == sorted(expected.items())
