"""Tests for incrementally updated tables and the scratch directory for intermediate tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from listweave.plans.editions.store import ListStore, MatchStore
from listweave.sources.tables import read_changes, read_lists
from listweave.sources.versioned import (
    AppendTable,
    History,
    KeyedTable,
    filter_by_values,
    filter_by_range,
)
from listweave.workspace import materialize, scratch_path, scratch_scope
from tests.builders import make_df, collect_tuples
from tests.compare import assert_matches_sql

SCHEMA = "key int, value int"


def test_uncommitted_version_is_ignored_and_committed_version_is_immutable(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append(make_df(spark, [(1, 1)], SCHEMA), version=0)
    (tmp_path / "version=0" / "_SUCCESS").unlink()
    assert collect_tuples(table.read()) == []

    for value in (2, 3):
        table.append(make_df(spark, [(1, value)], SCHEMA), version=0)
    assert collect_tuples(table.read()) == [(1, 2)]


def test_history_reads_compacted_bundles_and_rebuilds_uncommitted_bundle(
    spark, tmp_path
):
    history = History(spark, str(tmp_path / "seen"), SCHEMA, "key", parts_per_bundle=2)
    for version in range(7):
        history_df = history.extend(make_df(spark, [(version, 0)] * 2, SCHEMA), version)
        assert collect_tuples(history_df) == sorted(
            [(n, 0, n) for n in range(version + 1)] * 2
        )
    input_dirs = {"/".join(path.split("/")[-3:-1]) for path in history_df.inputFiles()}
    assert input_dirs == {"2/version=0", "1/version=2", "seen/version=6"}

    expected = collect_tuples(history_df)
    (tmp_path / "seen_bundles" / "2" / "version=0" / "_SUCCESS").unlink()
    assert (
        collect_tuples(history.extend(make_df(spark, [(9, 9)], SCHEMA), 6)) == expected
    )


@pytest.mark.parametrize("order_key", [None, "key"])
def test_upsert_replaces_all_rows_for_key_across_snapshots(spark, tmp_path, order_key):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], order_key, versions_per_snapshot=2
    )
    for rows in ([(1, 0), (1, 1), (2, 0), (2, 1)], [(1, 2), (3, 2)], [(3, 3), (4, 3)]):
        table.upsert(make_df(spark, rows, SCHEMA), table.next_version())
    assert collect_tuples(table.read()) == [(1, 2), (2, 0), (2, 1), (3, 3), (4, 3)]
    assert collect_tuples(
        table.lookup(make_df(spark, [(3,)], "key int"), before=2)
    ) == [(3, 2)]


def test_filter_by_range_pushes_down_bounds(spark, capsys):
    filtered_df = filter_by_range(
        materialize(spark.range(100), "numbers"), spark.range(5, 9, 3), "id"
    )
    filtered_df.explain("formatted")
    assert "GreaterThanOrEqual(id,5), LessThanOrEqual(id,8)" in capsys.readouterr().out
    assert collect_tuples(filtered_df) == [(5,), (6,), (7,), (8,)]
    assert filter_by_range(filtered_df, spark.range(0), "id").isEmpty()


def test_filter_by_values_pushes_down_in_list_for_few_values_and_range_for_many(
    spark, capsys
):
    numbers_df = materialize(spark.range(5000), "numbers")
    filter_by_values(numbers_df, spark.range(5, 5000, 4000, 1), "id").explain(
        "formatted"
    )
    assert "In(id, [4005,5])" in capsys.readouterr().out
    assert filter_by_values(numbers_df, spark.range(0, 2000, 2), "id").count() == 1999
    assert filter_by_values(numbers_df, spark.range(0), "id").isEmpty()


def test_incremental_runs_with_out_of_order_changes_equal_full_rematch(
    spark, awkward_tables, tmp_path
):
    changes_df = read_changes(spark, awkward_tables)

    def apply_batch(batch_df):
        list_store = ListStore(spark, str(tmp_path / "lists"))
        match_store = MatchStore(spark, str(tmp_path / "matches"), list_store)
        list_store.initialize(read_lists(spark, awkward_tables))
        match_store.refresh()
        list_store.apply(batch_df)
        match_store.refresh()
        return list_store, match_store

    apply_batch(changes_df.where("change_id >= 40"))
    apply_batch(changes_df.where("change_id < 50"))
    stored_files = set(tmp_path.rglob("part-*"))
    list_store, match_store = apply_batch(changes_df)

    assert set(tmp_path.rglob("part-*")) == stored_files
    assert_matches_sql(list_store.current(), awkward_tables, "apply_list_changes")
    assert_matches_sql(match_store.current(), awkward_tables, "incremental_rematch")
    assert (
        list_store.quarantine.read().count()
        == changes_df.where("id IS NULL").distinct().count()
        > 0
    )


def test_scratch_scope_removes_only_its_own_tables_from_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialize(spark.range(3), "lasting")
    with scratch_scope(spark):
        materialize(spark.range(3), "passing")
        assert list(checkpoint_dir.glob("*/*/passing-*"))
    assert not list(checkpoint_dir.glob("*/*/passing-*"))
    assert list(checkpoint_dir.glob("*/lasting-*"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "names")
