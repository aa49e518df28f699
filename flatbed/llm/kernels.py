"""Apply vectorized kernels to a column in batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flatbed.functions.sql_text import column, make_unique_name
from flatbed.llm.ragged import batch_slices

#: Maps an input array to one array of the same length per result column.
Kernel = Callable[[pa.Array], Sequence]

#: Maximum text bytes or array elements per kernel call. An oversized value gets its own batch.
MAX_BATCH_SIZE = 3 << 20


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def with_results(
    df: DataFrame, source: Column, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` to ``source`` and add the result columns defined by ``schema``.

    Only ``source`` is serialized to the Python workers. Each task gets its own copy of the kernel,
    so kernels can safely keep a cache.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in batch_slices(_sizes(batch), MAX_BATCH_SIZE):
                results = zip(kernel(batch[batch_slice]), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so the optimizer won't inline it into each filter on its result.
    kernel_udf = F.arrow_udf(apply_kernel, result_type).asNondeterministic()
    temp_column = make_unique_name("_results", df.columns)
    result_columns = {name: F.col(temp_column)[name] for name in result_type.names}
    result_df = df.withColumn(temp_column, source).withColumn(
        temp_column, kernel_udf(temp_column)
    )
    return result_df.withColumns(result_columns).drop(temp_column)


def iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by non-null numeric ``keys`` into one batch per key.

    With many small groups, this is much cheaper than having Spark send each group separately.
    """

    def iter_key_slices() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in filter(len, batches):
            values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = 1 + np.flatnonzero((values[1:] != values[:-1]).any(axis=1))
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield values[start].tolist(), batch.slice(start, end - start)

    for _, parts in groupby(iter_key_slices(), key=itemgetter(0)):
        first, *rest = (part for _, part in parts)
        yield pa.concat_batches([first, *rest]) if rest else first


def _sizes(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()
