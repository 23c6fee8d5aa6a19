"""Arrow-batched Python steps: one call per batch, plain lists in and out."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_batches(frame: DataFrame, make: Callable[[], Callable], schema: str) -> DataFrame:
    """Map every Arrow batch of ``frame`` to the columns of ``schema``.

    ``make`` runs once per task and returns the function that takes one list per input
    column and returns one list (or array) per output column.
    """
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            columns = function(*(column.to_pylist() for column in batch.columns))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, type=field.type) for values, field in zip(columns, target, strict=True)],
                schema=target,
            )

    return frame.mapInArrow(run, schema)
