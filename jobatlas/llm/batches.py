"""Apply a row-wise Python function to columns in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Maximum number of rows of an Arrow batch converted to Python objects at a time.
BATCH_SIZE = 256


def arrow_map(func: Callable, return_type: pa.DataType) -> Callable[..., Column]:
    """Create an Arrow UDF that receives its arguments in batches and applies ``func`` to each row."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], return_type)]
        for start in range(0, len(columns[0]), BATCH_SIZE):
            values = (column.slice(start, BATCH_SIZE).to_pylist() for column in columns)
            results.append(pa.array(list(map(func, *values)), return_type))
        return pa.concat_arrays(results)

    return F.arrow_udf(process_batch, from_arrow_type(return_type))
