"""Test the join operators against brute-force results on synthetic data with one skewed key."""

import random
from collections import Counter
from functools import cache

import pytest
from pyspark.sql import functions as F

from listweave import limits
from listweave.operators import bulk_edits, nearest
from listweave.operators.edit_join import EditIndex, EditKeys, close_pairs
from listweave.operators.nearest import EditDistances, find_nearest_candidates
from listweave.operators.skew import SharedAttributeJoin, tiled_join
from listweave.operators.timeline import as_of_join, number_rows
from listweave.workspace import materialize
from tests.builders import make_df, session_with_limits, collect_tuples
from tests.compare import edit_distance


def _texts(seed: int) -> list[str]:
    """Generate random variants of base strings of varied lengths, some with a common suffix."""
    rng = random.Random(seed)
    base_texts = [
        "",
        "ab",
        "brel",
        "orvan teskil",
        "жук trading ltd",
        "𠮷田 trading ltd",
        "ab" * 30,
    ]
    texts = set(base_texts)
    while len(texts) < 150:
        text = rng.choice(base_texts)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            char = rng.choice(["", *"ab é𠮷"])
            text = text[:pos] + char + text[pos + rng.randint(0, 1) :]
        texts.add(text)
    return sorted(texts)


@cache
def _compute_pairwise_distances() -> list[tuple[str, str, int]]:
    return [
        (probe, text, edit_distance(probe, text))
        for probe in _texts(1)
        for text in _texts(2)
    ]


def _lookup(spark, max_edits):
    probes, texts = (
        make_df(spark, [(text,) for text in [None, *_texts(seed)]], f"{column} string")
        for seed, column in ((1, "probe"), (2, "text"))
    )
    return EditIndex(texts, "text", max_edits).lookup(probes, "probe", "edits")


def _generate_skewed_rows(count: int, seed: int) -> list[tuple[int, int]]:
    """Generate (key, unique ID) rows, about half of which have key 0."""
    rng = random.Random(seed)
    return [(rng.choice([0, rng.randrange(40)]), row_id) for row_id in range(count)]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_join_matches_brute_force(spark, max_edits):
    expected = [pair for pair in _compute_pairwise_distances() if pair[2] <= max_edits]
    assert (
        collect_tuples(_lookup(spark, max_edits), "probe", "text", "edits") == expected
    )


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_edit_join_matches_brute_force_with_bucket_splits_and_shuffle(spark, max_edits):
    session = session_with_limits(
        spark, {limits.MAX_BUCKET_TEXTS: 8, limits.MAX_BROADCAST_BYTES: 0}
    )
    expected = [pair for pair in _compute_pairwise_distances() if pair[2] <= max_edits]
    assert (
        collect_tuples(_lookup(session, max_edits), "probe", "text", "edits")
        == expected
    )


@pytest.mark.parametrize("max_edits", [0, 2, 3])
def test_edit_join_matches_brute_force_with_arbitrary_split_offsets(spark, max_edits):
    probes, texts = (
        make_df(spark, [(text,) for text in _texts(seed)], f"{column} string")
        for seed, column in ((1, "probe"), (2, "text"))
    )
    keys = EditKeys(max_edits)
    for _ in range(2):
        index_keys = keys.index_entries(texts, "text").rows.select("_key").distinct()
        split_offsets = index_keys.where("_key % 4 <> 0").selectExpr(
            "_key", "int(pmod(_key, 17)) AS _start"
        )
        keys = EditKeys(
            max_edits, detours=(*keys.detours, materialize(split_offsets, "detours"))
        )
    sides = keys.probe_entries(probes, "probe"), keys.index_entries(texts, "text")
    expected = [pair for pair in _compute_pairwise_distances() if pair[2] <= max_edits]
    assert (
        collect_tuples(
            close_pairs(*sides, max_edits, "edits"), "probe", "text", "edits"
        )
        == expected
    )


@pytest.mark.parametrize("padding", [0, 40], ids=["short", "long"])
def test_edit_index_prunes_candidate_pairs_for_templated_names(spark, padding):
    def make_names(column, start, count):
        hash_expr = "substr(md5(string(id)), 1, 6)"
        name_expr = f"concat('{'general ' * padding}trading company ', {hash_expr}, '{' ltd' * padding}')"
        return materialize(
            spark.range(start, start + count).selectExpr(f"{name_expr} {column}"),
            column,
        )

    index = EditIndex(make_names("text", 0, 4000), "text", 2)
    probes = make_names("probe", 3500, 1000)
    candidates = index.keys.probe_entries(probes, "probe").rows.join(
        index.entries.rows, "_key"
    )
    assert candidates.count() < 4000 * 1000 / 20
    assert index.lookup(probes, "probe").where("name_distance = 0").count() == 500


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3, 4])
@pytest.mark.parametrize(
    ("few_pairs", "pairs_per_deletion"),
    [(10**6, 0), (0, 10**6), (0, 0)],
    ids=["pair by pair", "sketch table", "deletions"],
)
def test_each_bulk_strategy_matches_brute_force(
    spark, monkeypatch, max_edits, few_pairs, pairs_per_deletion
):
    monkeypatch.setattr(bulk_edits, "_FEW_PAIRS", few_pairs)
    monkeypatch.setattr(bulk_edits, "_PAIRS_PER_DELETION", pairs_per_deletion)
    monkeypatch.setattr(bulk_edits, "_NUMBERS_AT_ONCE", 100)
    session = session_with_limits(
        spark, {limits.BULK_TEXTS_THRESHOLD: 0, limits.BULK_BYTES_THRESHOLD: 1000}
    )
    expected = [pair for pair in _compute_pairwise_distances() if pair[2] <= max_edits]
    assert collect_tuples(_lookup(session, max_edits)) == expected


@pytest.mark.parametrize("stored", [False, True])
@pytest.mark.parametrize(
    ("asked_in", "filed_in"), [([1], [1, 2]), ([1, 2, 3], [1]), ([], [1])]
)
def test_bulk_lookup_respects_blocking_key_regardless_of_larger_side(
    spark, asked_in, filed_in, stored
):
    session = session_with_limits(spark, {limits.BULK_TEXTS_THRESHOLD: 0})
    probes, texts = (
        make_df(
            session,
            [(b, t) for b in blocks for t in _texts(seed)],
            f"block int, {column} string",
        )
        for blocks, seed, column in ((asked_in, 1, "probe"), (filed_in, 2, "text"))
    )
    actual = EditIndex(texts, "text", 2, ["block"], stored).lookup(probes, "probe")
    expected = [
        (probe, 1, text, edits)
        for probe, text, edits in _compute_pairwise_distances()
        if edits <= 2
    ]
    assert collect_tuples(actual) == (expected if asked_in else [])


def test_common_words_do_not_inflate_large_index_row_count(spark):
    def make_names(column, start, count):
        name_expr = f"concat('trading company ', substr(md5(string(id)), 1, 12), ' ltd') AS {column}"
        return spark.range(start, start + count).selectExpr(name_expr)

    index = EditIndex(make_names("text", 0, 80_000), "text", 2)
    probes = make_names("probe", 79_500, 2000)
    assert index.entries.rows.count() == 3 * 80_000
    assert index.keys.probe_entries(probes, "probe").rows.count() == 9 * 2000
    assert index.lookup(probes, "probe").count() == 500


def test_skewed_key_is_split_into_groups_of_bounded_size(spark):
    session = session_with_limits(spark, {limits.BULK_BYTES_THRESHOLD: 10_000})
    columns = ("probe", "text")
    sides = tuple(
        session.range(3000).selectExpr("0L _key", f"string(id) {c}") for c in columns
    )
    tiles = (
        bulk_edits.assign_join_groups(sides, columns, 216_000)
        .groupBy("_key", "_group")
        .count()
    )
    assert tiles.agg(F.max("count")).first()[0] < 6000 / 8
    assert (
        tiles.groupBy("_group").sum("count").agg(F.max("sum(count)")).first()[0]
        < 6000 / 2
    )


def test_bulk_edit_distances_match_reference_implementation():
    calculator = EditDistances([*_texts(2), None], missing=7)
    actual = [distance for probe in _texts(1) for distance in calculator.to(probe)[:-1]]
    assert actual == [distance for *_, distance in _compute_pairwise_distances()]
    assert calculator.to("a")[-1] == 7 and set(calculator.to(None)) == {7}


def _find_nearest_choices(spark, probes, candidates, missing):
    return find_nearest_candidates(
        make_df(spark, probes, "group int, texts array<string>").distinct(),
        make_df(spark, candidates, "group int, id bigint, texts array<string>"),
        missing,
        near_edits=(2, 1),
    )


@pytest.mark.parametrize("missing", [0, 1, 4])
def test_nearest_candidates_include_true_nearest_neighbor(spark, missing):
    rng = random.Random(missing)

    def sample_texts(seed, with_nulls):
        sampled = rng.choice(_texts(seed)), "".join(
            rng.choices("123", k=rng.randint(0, 4))
        )
        return [
            None if with_nulls and rng.random() < 0.15 else text for text in sampled
        ]

    def find_best_match(probe_texts, candidate_rows):
        def compute_distances(candidate_texts):
            pairs = zip(probe_texts, candidate_texts, strict=True)
            return [missing if None in pair else edit_distance(*pair) for pair in pairs]

        return min(
            (compute_distances(texts), candidate_id)
            for candidate_id, texts in candidate_rows
        )

    probes = [(n % 3, sample_texts(1, True)) for n in range(90)]
    candidates = [(n % 3, n, sample_texts(2, n % 3 == 0)) for n in range(150)]
    results = _find_nearest_choices(
        session_with_limits(spark, {limits.TILE_ROWS: 3}), probes, candidates, missing
    ).collect()
    for group, probe_texts in probes:
        returned = [
            row.choice
            for row in results
            if (row.group, row.texts) == (group, probe_texts)
        ]
        assert find_best_match(probe_texts, returned) == find_best_match(
            probe_texts, [row[1:] for row in candidates if row[0] == group]
        )


def test_exact_near_and_null_texts_skip_exhaustive_comparison(spark, monkeypatch):
    monkeypatch.delattr(nearest, "_compare_with_pool")
    candidates = [(0, n, [f"{n:03d}" * 4, f"{n:03d}" * 3]) for n in range(100)]
    probes = [
        ["007" * 4, "007" * 3],
        ["008" * 4 + "xy", None],
        [None, "009" * 3 + "x"],
        [None] * 2,
    ]
    actual = _find_nearest_choices(
        spark, [(0, texts) for texts in probes], candidates, missing=1
    )
    assert collect_tuples(actual, "choice.id") == [(0,), (7,), (8,), (9,)]


@pytest.mark.parametrize(
    ("room", "method"),
    [(10**6, "BroadcastHashJoin"), (5000, "ShuffledHashJoin"), (0, "SortMergeJoin")],
)
def test_edit_join_selects_equi_join_strategy_by_measured_size(
    spark, capsys, room, method
):
    _lookup(session_with_limits(spark, {limits.MAX_BROADCAST_BYTES: room}), 2).explain()
    plan = capsys.readouterr().out
    assert method in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_small_lookup_in_large_index_respects_blocking_key(spark):
    session = session_with_limits(spark, {limits.MAX_BROADCAST_BYTES: 5000})
    rows = [(block, text) for block in (1, 2) for text in _texts(2)]
    index = EditIndex(
        make_df(session, rows, "block int, text string"), "text", 2, ["block"]
    )
    actual = index.lookup(
        make_df(session, [(1, "brel")], "block int, probe string"), "probe"
    )
    expected = [(1, text) for text in _texts(2) if edit_distance("brel", text) <= 2]
    assert collect_tuples(actual, "block", "text") == expected


def test_tiled_join_returns_all_pairs_and_distributes_skewed_key(spark):
    session = session_with_limits(spark, {limits.TILE_ROWS: 10})
    left = _generate_skewed_rows(200, seed=1) + [
        (key, n) for key in (None, -1) for n in range(30)
    ]
    right = _generate_skewed_rows(300, seed=2) + [
        (key, n) for key in (None, -2) for n in range(30)
    ]
    pairs = tiled_join(
        make_df(session, left, "key int, a int"),
        make_df(session, right, "key int, b int"),
        ["key"],
    )
    actual = collect_tuples(
        pairs.withColumn("task", F.spark_partition_id()), "a", "b", "task"
    )

    expected = [
        (a, b)
        for key, a in left
        for right_key, b in right
        if key == right_key and key is not None
    ]
    assert [row[:2] for row in actual] == sorted(expected)
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(actual) / 4
    )


@pytest.mark.parametrize("busy_facts", [3, 1000])
def test_shared_attribute_join_result_is_independent_of_skew_threshold(
    spark, busy_facts
):
    session = session_with_limits(spark, {limits.FACT_SKEW_THRESHOLD: busy_facts})
    left = _generate_skewed_rows(100, seed=1)
    right = _generate_skewed_rows(100, seed=2)
    pairs = [(a, b) for a in range(20) for b in range(20)]
    sides = make_df(session, left, "a int, fact int"), make_df(
        session, right, "b int, fact int"
    )
    actual = SharedAttributeJoin(*sides, ["a"], ["b"], on=["fact"]).attach(
        make_df(session, pairs, "a int, b int"), "fact <> 7"
    )
    matches = [
        (a, b, value)
        for a, value in left
        for b, right_value in right
        if value == right_value != 7
    ]
    assert collect_tuples(actual, "a", "b", "fact") == sorted(
        row for row in matches if row[:2] in pairs
    )


@pytest.fixture
def unmerged(spark):
    """Return a session with AQE partition coalescing disabled, so a key spans several partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_rows_are_numbered_across_partitions(unmerged):
    rows = _generate_skewed_rows(300, seed=1)
    numbered = number_rows(
        make_df(unmerged, rows, "key int, time int"), ["key"], ["time"], ["time"]
    )
    expected = []
    for key, time in sorted(rows):
        times = [row_time for row_key, row_time in rows if row_key == key]
        next_time = min(
            (row_time for row_time in times if row_time > time), default=None
        )
        expected.append((key, time, times.index(time) + 1, next_time))
    assert collect_tuples(numbered) == expected


def test_as_of_join_selects_latest_event_across_partitions(unmerged):
    rows = [
        (key, row_id % 30, row_id) for key, row_id in _generate_skewed_rows(300, seed=1)
    ]
    events = [
        (key, 5 + row_id % 3 * 9, row_id)
        for key, row_id in _generate_skewed_rows(60, seed=2)
    ]
    joined = as_of_join(
        make_df(unmerged, rows, "key int, time int, number int"),
        make_df(unmerged, events, "key int, time int, value int"),
        ["key"],
        "time",
        "value",
    )

    def get_value_as_of(key, time):
        prior_events = [
            event for event in events if event[0] == key and event[1] <= time
        ]
        return max(prior_events)[2] if prior_events else None

    assert collect_tuples(joined) == [
        (*row, get_value_as_of(*row[:2])) for row in sorted(rows)
    ]
