"""Helpers for the few steps that run in Python, on Arrow batches."""

from collections.abc import Callable, Iterable
from itertools import pairwise
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType


def _iter_non_null_values(array: pa.Array) -> Iterable:
    """The non-null values, taken out one at a time so that the batch is never copied.

    Spark's strings may hold bytes that aren't UTF-8. Python gets U+FFFD for those.
    """
    if array.type in (pa.string(), pa.large_string()):
        return (
            text.decode(errors="replace")
            for text in _iter_non_null_values(array.cast(pa.large_binary()))
        )
    return (
        array[position].as_py()
        for position in pc.indices_nonzero(array.is_valid()).to_pylist()
    )


def apply_arrow_udf(
    function: Callable[[Any], Any], values: Column, returns: str | DataType
) -> Column:
    """Apply a Python function to the non-null ``values``. Nulls stay null and cost next to nothing.

    The call is marked nondeterministic only to stop the optimizer from copying it, and the
    parsing that feeds it, into every filter on its result.
    """
    data_type = DataType.fromDDL(returns) if isinstance(returns, str) else returns
    arrow_type = to_arrow_type(data_type)

    def apply(batch: pa.Array) -> pa.Array:
        results = pa.array(
            [function(value) for value in _iter_non_null_values(batch)], arrow_type
        )
        present = batch.is_valid().to_numpy(zero_copy_only=False)
        return results.take(pa.array(present.cumsum() - 1, mask=~present))

    apply.__name__ = function.__name__.lstrip("_")
    return F.arrow_udf(apply, data_type).asNondeterministic()(values)


def find_equal_runs(columns: Iterable[pa.Array]) -> list[slice]:
    """The longest stretches of rows in which none of the columns changes."""
    ends = {
        end
        for column in columns
        for end in pc.run_end_encode(column).run_ends.to_pylist()
    }
    return [slice(start, end) for start, end in pairwise([0, *sorted(ends)])]


def extend_schema(schema: StructType, columns: str) -> StructType:
    """A schema with further columns, which are given as DDL."""
    return StructType(schema.fields + StructType.fromDDL(columns).fields)
