"""Joins that stay balanced when one key holds a large share of the rows.

Adaptive execution splits a partition whose input is large. It cannot see that a few megabytes
with one key on both sides will produce billions of rows, so such keys are counted and split here.
"""

from collections.abc import Sequence
from copy import copy
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listweave.execution import get_partition_count
from listweave.limits import FACT_SKEW_THRESHOLD, TILE_ROWS
from listweave.operators.ranking import Order, best_per_key
from listweave.workspace import materialize, materialize_if_any

_BANDS_PER_TASK = 4


def join_summary(
    rows: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate by the same key, such that a frequent key can be split.

    Adaptive execution splits a skewed join only if both sides have a shuffle of their own. An
    aggregate is already partitioned by its key and gets none, unless it is stored first.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return rows.join(materialize(summary, "summary"), keys, how)


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """The inner join of two frames of distinct rows, with frequent keys spread over many tasks.

    The rows of a frequent key are hashed into bands on each side, and each left band meets each
    right band in a tile of its own. A band has about ``TILE_ROWS`` rows, or more once there are
    enough bands to occupy every task. Both inputs are read twice, so they should be tables or
    cheap to compute.
    """
    on, tasks = list(on), get_partition_count(left)

    def bands(on_side: str) -> str:
        needed = f"ceil(count_if({on_side}) / {TILE_ROWS.of(left)})"
        return f"int(least({needed}, {_BANDS_PER_TASK * tasks}))"

    sides = left.selectExpr(*on, "true AS _left").union(right.selectExpr(*on, "false"))
    # Asking for emptiness before storing would shuffle the keys of both sides a second time.
    grid = materialize(
        sides.groupBy(*on)
        .agg(
            F.expr(f"{bands('_left')} AS _left_bands"),
            F.expr(f"{bands('NOT _left')} AS _right_bands"),
        )
        .where("greatest(_left_bands, _right_bands) > 1"),
        "frequent-keys",
    )
    if grid.isEmpty():
        return left.join(right, on)

    tile = [*on, "_left_band", "_right_band"]

    def in_tiles(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (
            rows.join(grid, on, "left")
            .fillna(1, ["_left_bands", "_right_bands"])
            .where(f"{other}_bands > 0")
            .select(
                *rows.columns,
                F.pmod(F.hash(*rows.columns), f"{own}_bands").alias(f"{own}_band"),
                F.expr(f"explode(sequence(0, {other}_bands - 1)) AS {other}_band"),
            )
            .repartition(tasks, *tile)
        )

    # The hint keeps a side from being broadcast on its size before replication.
    right_tiles = in_tiles(right, "_right", "_left").hint("merge")
    pairs = in_tiles(left, "_left", "_right").join(right_tiles, tile)
    return pairs.drop("_left_band", "_right_band")


class SharedAttributeJoin:
    """Finds, for pairs of ids, the facts of both ids that agree in the ``on`` columns.

    A pair is joined to all facts of one id and then to the agreeing facts of the other. Pairs
    whose left id is busy, having very many facts, start from the right id instead, and only once
    however many rows they have. So a busy id's facts are not repeated for each of its partners.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        left_key: Sequence[str],
        right_key: Sequence[str],
        on: Sequence[str],
    ) -> None:
        self._left, self._right = left, right
        self._left_key = list(left_key)
        self._right_key = list(right_key)
        self._on = list(on)
        counts = left.groupBy(*left_key).count()
        self._busy = materialize_if_any(
            counts.where(f"count > {FACT_SKEW_THRESHOLD.of(left)}"), "busy-ids"
        )

    def with_right(self, right: DataFrame) -> Self:
        """The same left facts, which are not counted again, with other right ones."""
        changed = copy(self)
        changed._right = right
        return changed

    def attach(
        self, pairs: DataFrame, condition: Column | str = "true", preferred: Order = ()
    ) -> DataFrame:
        """One row per row of ``pairs`` and agreeing combination of a left and a right fact.

        Args:
            condition: A further test of the two facts.
            preferred: If given, the caller needs only each pair's first combination in this
                order, and others may be left out.
        """
        left_key = self._left_key
        right_key = self._right_key
        light = (
            pairs if self._busy is None else pairs.join(self._busy, left_key, "anti")
        )
        found = light.join(self._left, left_key).join(self._right, right_key + self._on)
        if self._busy is None:
            return found.where(condition)

        pair_key = list(dict.fromkeys(left_key + right_key))
        heavy = pairs.join(self._busy, left_key, "semi")
        combinations = (
            heavy.select(pair_key)
            .distinct()
            .repartition(get_partition_count(pairs), *pair_key)
            .join(self._right, right_key)
            .join(self._left, left_key + self._on)
            .where(condition)
        )
        if preferred:
            combinations = best_per_key(combinations, pair_key, preferred)
        return found.where(condition).unionByName(heavy.join(combinations, pair_key))
