"""Python functions over whole partitions, with plain lists as columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_lists(df: DataFrame, run: Callable[[Iterator[list[list]]], Iterable[Sequence]], kind: str) -> DataFrame:
    """Apply ``run`` to each partition of ``df``.

    ``run`` takes an iterator of batches, each a list with one list per column, and yields batches
    of the same form (lists or NumPy arrays) for the columns that ``kind`` names.
    """
    schema = to_arrow_schema(StructType.fromDDL(kind))

    def apply(batches):
        for columns in run([column.to_pylist() for column in batch.columns] for batch in batches):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return df.mapInArrow(apply, kind)
