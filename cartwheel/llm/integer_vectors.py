"""Vectors as whole numbers: scaling them, and reading them as matrices inside tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def scaled(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, computed in double precision and rounded down to a whole number."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def scaled_length(vector: Column, scale: int) -> Column:
    """Squared length after scaling; not below any number if a component is null, infinite or not a number."""
    square = F.aggregate(vector, F.lit(0.0), lambda total, x: total + (x.cast("double") * scale) * (x.cast("double") * scale))
    return F.when(vector.isNotNull(), F.coalesce(square, F.lit(float("inf"))))


def numbers(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """A column of numbers."""
    return table.column(name).to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table.column(name).to_numpy()


def matrix(table: pa.Table | pa.RecordBatch, name: str, width: int) -> np.ndarray:
    """A column of lists, all ``width`` long, as one row each."""
    column = table.column(name)
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)
