"""Apply Python functions to a column in size-limited batches using Arrow UDFs."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from listweave.llm.expressions import null_to_empty

Converter = Callable[[list[Any]], list[Any]]

_SLICE_BYTES = 1 << 20


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices costing at most ``budget``; an oversized item gets its own slice."""
    cumulative_costs = np.cumsum(costs, dtype=np.int64)
    start = 0
    while start < len(costs):
        cost_limit = cumulative_costs[start] - costs[start] + budget
        stop = max(
            int(np.searchsorted(cumulative_costs, cost_limit, side="right")), start + 1
        )
        yield slice(start, stop)
        start = stop


def map_value_batches(
    make_converter: Callable[[], Converter], values: Column, result_ddl: str
) -> Column:
    """Map a non-null string or binary column in batches of about 1 MiB.

    ``make_converter`` runs once per task and returns a function that maps values to results.
    """
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = make_converter()
        for batch in batches:
            for batch_slice in slice_by_cost(
                pc.binary_length(batch).to_numpy(), _SLICE_BYTES
            ):
                yield pa.array(convert(batch[batch_slice].to_pylist()), arrow_type)

    return F.arrow_udf(convert_batches, result_type)(values)


def map_text_batches(
    make_converter: Callable[[], Converter], text: Column | str, result_ddl: str
) -> Column:
    """Apply ``map_value_batches``, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return map_value_batches(
        make_converter, F.make_valid_utf8(null_to_empty(text)), result_ddl
    )


def map_each_text(
    func: Callable[[str], Any], text: Column | str, result_ddl: str
) -> Column:
    """Apply a per-text function that needs no initialization, using ``map_text_batches``."""
    return map_text_batches(
        lambda: lambda texts: list(map(func, texts)), text, result_ddl
    )
