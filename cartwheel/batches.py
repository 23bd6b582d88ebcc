"""Bounding what Python tasks hold at a time."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1_000, size: int = 8 << 20) -> Iterator[None]:
    """Run the enclosed jobs with fewer rows and bytes a batch: texts are long, and some are very long."""
    before = {name: spark.conf.get(name) for name in (ROWS, BYTES)}
    spark.conf.set(ROWS, str(rows))
    spark.conf.set(BYTES, str(size))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
