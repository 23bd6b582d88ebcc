"""Writing result tables.

Jobs that publish a table write Parquet into a fresh folder under the session's
shared output root and return the table read back, which also cuts the
lineage.  Spark's commit protocol makes a folder's data visible only when the
write job commits.

Tables that are replaced over time (merged orders, merged catalog) are kept as
versions.  A version's data is written first; then a one-row pointer naming it
and a fingerprint of the inputs that produced it is written to a pointer folder
of its own.  Readers follow the newest pointer, so they see a whole old version
or a whole new one, never a mix; a job whose inputs have the fingerprint of the
newest pointer writes nothing.
"""

import hashlib
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER_DDL = "seq bigint, path string, fingerprint string"


def output_root(spark: SparkSession) -> str:
    """The shared folder for written tables.

    The folder named by ``spark.checkpoint.dir`` (or set on the context); when
    none is set, the session's warehouse folder, where Spark keeps managed
    tables.
    """
    root = (
        spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.checkpoint.dir", None)
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/cartwheel"
    )
    return root.rstrip("/")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared output folder and read it back, cutting its lineage."""
    return publish(df, f"_work/{name}")


def new_table_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/tables/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new instance of table ``name`` and return it read back."""
    return write_table(df, new_table_path(df.sparkSession, name))


class StepTable:
    """The state of a job that works in steps, each written whole and read back.

    Writing cuts the lineage, so a lost executor costs one step's tasks at most.
    Once a step is committed the one before it is deleted, so the disk holds two
    steps however many there are; a DataFrame of an earlier step is then void.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = new_table_path(spark, f"_work/{name}")
        self._written = 0

    def write(self, df: DataFrame) -> DataFrame:
        step = write_table(df, f"{self._folder}/{self._written}")
        if self._written:
            self._delete(f"{self._folder}/{self._written - 1}")
        self._written += 1
        return step

    def _delete(self, path: str) -> None:
        context = self._spark.sparkContext
        target = context._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)


def input_files_digest(*dfs: DataFrame) -> str | None:
    """A digest of the files the given DataFrames read: path, size and time of change.

    Spark adds these to every row as metadata, without reading any column, and
    the digest is an aggregate over them.  ``None`` when an input is not read
    from files.
    """
    found = []
    for df in dfs:
        if not df.inputFiles():
            return None
        files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        found.append(df.sparkSession.range(1).select(fingerprint(files, *files.columns).alias("d")).first().d)
    return hashlib.sha256("\n".join(found).encode()).hexdigest()


def fingerprint(df: DataFrame, *cols: str) -> Column:
    """An order-independent digest of ``cols`` over all rows, as a scalar column.

    Row hashes are summed in a wide decimal (plus the row count), so the digest
    is a plain partial aggregation, with no row collected anywhere.
    """
    row_hash = F.xxhash64(*cols).cast("decimal(38,0)")
    digest = df.agg(F.concat_ws(":", F.count(F.lit(1)).cast("string"), F.coalesce(F.sum(row_hash), F.lit(0)).cast("string")))
    return digest.scalar()


def _pointers(spark: SparkSession, table_root: str) -> DataFrame:
    try:
        return spark.read.schema(POINTER_DDL).json(f"{table_root}/_pointers/*")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], POINTER_DDL)


def current_version(spark: SparkSession, table_root: str):
    """(path, fingerprint) of the newest committed version, or None."""
    newest = _pointers(spark, table_root).orderBy(F.col("seq").desc()).limit(1).collect()
    return (newest[0].path, newest[0].fingerprint) if newest else None


def publish_version(df: DataFrame, table_root: str, inputs_digest) -> DataFrame:
    """Publish ``df`` as the new version of a table unless its inputs are unchanged.

    ``inputs_digest`` is a string (for example from ``input_files_digest``) or
    a scalar column computed over the inputs (``fingerprint``).
    """
    spark = df.sparkSession
    if isinstance(inputs_digest, Column):
        inputs_digest = spark.range(1).select(inputs_digest.alias("d")).first().d
    digest = inputs_digest
    current = current_version(spark, table_root)
    if current is not None and current[1] == digest:
        return spark.read.parquet(current[0])
    seq = time.time_ns()
    path = f"{table_root}/v{seq}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    pointer = spark.createDataFrame([(seq, path, digest)], POINTER_DDL)
    pointer.coalesce(1).write.mode("errorifexists").json(f"{table_root}/_pointers/{seq}")
    return spark.read.parquet(path)


def table_root(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/tables/{name}"
