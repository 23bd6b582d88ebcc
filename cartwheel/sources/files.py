"""JSON and CSV files: readers with or without a declared schema, and writers.

JSON comes in two layouts that must be named by the caller, because reading one
as the other loses data silently: JSON Lines (one value per line; a top-level
array gives a row per element) and multi-line documents (one value per file).
A multi-line file cannot be split, so such data should be many files, or JSON
Lines.  With a declared schema no inference pass runs and maps stay maps;
inference costs an extra scan and turns a JSON object into a struct.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartwheel.sources.schemas import ORDER_SCHEMA

CORRUPT_COLUMN = "_corrupt_record"


def read_json(
    spark: SparkSession,
    path: str,
    *,
    multiline: bool,
    schema: StructType | None = None,
    mode: str = "PERMISSIVE",
    corrupt_column: str | None = None,
) -> DataFrame:
    """Read JSON files in the named layout.

    ``mode`` is PERMISSIVE (bad records kept, flagged in ``corrupt_column``
    when that column is in the schema), DROPMALFORMED or FAILFAST.
    """
    reader = spark.read.option("multiLine", multiline).option("mode", mode).option("recursiveFileLookup", True)
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """One JSON value per line, schema inferred unless given."""
    return read_json(spark, path, multiline=False, schema=schema)


def read_json_documents(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """One JSON document per file, schema inferred unless given."""
    return read_json(spark, path, multiline=True, schema=schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """CSV with a header line; column types inferred from values unless given.

    Every file in ``path`` must share one header: the reader maps columns by
    position after the first file's header.  A quote inside a quoted field is
    written twice.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("recursiveFileLookup", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_csv_variants(spark: SparkSession, paths: list[str]) -> DataFrame:
    """CSV folders with a header each, combined by column name.

    A column that is inferred with different types is read again as text, so
    its values stay as written: an id of digits keeps its leading zeros.
    """
    frames = [read_csv(spark, path) for path in paths]
    kinds: dict[str, set[str]] = {}
    for field in (field for frame in frames for field in frame.schema.fields):
        kinds.setdefault(field.name, set()).add(field.dataType.simpleString())
    schemas = [
        StructType([StructField(f.name, f.dataType if len(kinds[f.name]) == 1 else StringType()) for f in frame.schema.fields]) for frame in frames
    ]
    return combine_by_name([read_csv(spark, path, schema) for path, schema in zip(paths, schemas)])


def typed_orders_with_flag(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """Orders read with the declared schema, plus whether each record was corrupt."""
    schema = StructType(list(ORDER_SCHEMA.fields)).add(CORRUPT_COLUMN, "string")
    df = read_json(spark, path, multiline=multiline, schema=schema, corrupt_column=CORRUPT_COLUMN)
    return df.withColumn("corrupt", F.col(CORRUPT_COLUMN).isNotNull()).drop(CORRUPT_COLUMN)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as gzipped JSON Lines files."""
    df.write.mode("errorifexists").option("compression", "gzip").json(path)


def write_json_arrays(df: DataFrame, path: str, rows_per_file: int = 10_000) -> None:
    """Write rows as gzipped, pretty-printed JSON array files, one array per file.

    Rows are cut into buckets of at most ``rows_per_file`` consecutive rows of
    one input partition (the partition id and the row index within it are the
    upper and lower bits of ``monotonically_increasing_id``), so no bucket
    grows with the data or with a repeated value.  Each bucket becomes one
    text row and ``maxRecordsPerFile=1`` writes it to its own file.
    """
    row_id = F.monotonically_increasing_id()
    bucket = F.struct(F.shiftright(row_id, 33).alias("part"), F.floor((row_id % F.lit(1 << 33)) / rows_per_file).alias("chunk"))
    buckets = df.select(bucket.alias("_bucket"), F.struct(*df.columns).alias("_row"))
    texts = buckets.groupBy("_bucket").agg(F.to_json(F.collect_list("_row"), {"pretty": "true"}).alias("value"))
    texts.select("value").write.mode("errorifexists").options(maxRecordsPerFile=1, compression="gzip").text(path)


def json_roundtrip(orders: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write orders as JSON Lines and as pretty arrays under ``folder``; read both back.

    Returns (pretty read-back, JSON Lines read-back), each with the declared
    order schema and a ``corrupt`` flag.
    """
    spark = orders.sparkSession
    lines_path, arrays_path = f"{folder}/json_lines", f"{folder}/json_arrays"
    write_json_lines(orders, lines_path)
    write_json_arrays(orders, arrays_path)
    return typed_orders_with_flag(spark, arrays_path, multiline=True), typed_orders_with_flag(spark, lines_path, multiline=False)


def _json_records(texts: DataFrame) -> DataFrame:
    """One row per JSON record: a text holding an array gives a row per element."""
    stripped = F.trim(F.col("value"))
    elements = F.when(stripped.startswith("["), F.from_json("value", "array<string>")).otherwise(F.array(F.col("value")))
    return texts.where(~F.col("value").rlike(r"^\s*$")).select(F.explode_outer(elements).alias("record"), F.col("value").alias("_raw"))


#: An object that has more different keys than this over all records is a map, not a structure.
MAX_FIELDS = 64

_ENTRIES = "map<string, variant>"


def _spark_type(variant_schema: str) -> str:
    return variant_schema.replace("OBJECT<", "STRUCT<")


def _inferred_fields(objects: DataFrame) -> dict[str, str]:
    """Name and type of every field of the objects in ``_v``.

    The keys of inner objects are counted first, so that those of a map never
    enter a schema, however many there are.
    """
    fields = objects.select(F.explode(F.try_variant_get("_v", "$", _ENTRIES)).alias("name", "value"))
    is_object = F.schema_of_variant("value").startswith("OBJECT<")
    keys = F.explode(F.map_keys(F.try_variant_get("value", "$", _ENTRIES)))
    counted = fields.where(is_object).select("name", keys.alias("key")).groupBy("name").agg(F.approx_count_distinct("key").alias("keys"))
    mixed = fields.where(~is_object & ~F.is_variant_null("value")).select("name").distinct()
    maps = [row.name for row in counted.where(F.col("keys") > MAX_FIELDS).join(mixed, "name", "left_anti").collect()]
    in_map = F.col("name").isin(maps)
    plain = fields.where(~in_map).groupBy("name").agg(F.schema_of_variant_agg("value").alias("type")).collect()
    values = fields.where(in_map).select("name", F.explode(F.try_variant_get("value", "$", _ENTRIES)).alias("key", "inner"))
    mapped = values.groupBy("name").agg(F.schema_of_variant_agg("inner").alias("type")).collect() if maps else []
    types = {row.name: _spark_type(row.type) for row in plain} | {row.name: f"MAP<STRING, {_spark_type(row.type)}>" for row in mapped}
    return dict(sorted(types.items()))


def infer_json_records(records: DataFrame, record: str = "record", raw: str = "_raw") -> DataFrame:
    """Type JSON record texts with a schema inferred from all of them.

    Each record is parsed to a VARIANT and the type of a field is the merge of
    its types in all records. An inner object with more than ``MAX_FIELDS``
    different keys, such as a price list by product, becomes a map. Unlike the
    JSON reader's inference, names are case sensitive, so keys differing only
    in case stay separate fields. A record that is no object or does not parse
    (bad syntax, or a key repeated within one object) gives nulls and keeps its text (or, when
    there is no record text, the ``raw`` text it came from) in
    ``_corrupt_record``.
    """
    value = F.try_parse_json(record)
    parsed = records.withColumn("_v", F.when(F.schema_of_variant(value).startswith("OBJECT<"), value))
    fields = _inferred_fields(parsed.where("_v IS NOT NULL"))
    corrupt = F.when(F.col("_v").isNull(), F.coalesce(F.col(record), F.col(raw))).alias(CORRUPT_COLUMN)
    if not fields:
        return parsed.select(corrupt)
    quoted = {name: "`" + name.replace("`", "``") + "`" for name in fields}
    struct_type = "STRUCT<" + ", ".join(f"{quoted[name]}: {kind}" for name, kind in fields.items()) + ">"
    typed = parsed.select(F.try_variant_get("_v", "$", struct_type).alias("_typed"), corrupt)
    return typed.select("_typed.*", CORRUPT_COLUMN)


def read_json_inferred(spark: SparkSession, path: str, *, multiline: bool) -> DataFrame:
    """Read JSON files (lines, or one document per file) and infer their schema.

    See ``infer_json_records``; a text holding an array gives a record per
    element.
    """
    texts = spark.read.option("recursiveFileLookup", True).text(path, wholetext=multiline)
    return infer_json_records(_json_records(texts))


def combine_by_name(frames: list[DataFrame]) -> DataFrame:
    """Union frames by column name; a column inferred with different types becomes text.

    Separately inferred files can type one column differently (digits-only
    ids as integers in one file, text in another); widening such a column to
    text keeps every value as written instead of failing a cast.
    """
    types: dict[str, set[str]] = {}
    for frame in frames:
        for field in frame.schema.fields:
            types.setdefault(field.name, set()).add(field.dataType.simpleString())
    aligned = []
    for frame in frames:
        present = set(frame.columns)
        aligned.append(
            frame.select(
                *[
                    (F.col(name) if len(kinds) == 1 else F.col(name).cast("string")).alias(name)
                    if name in present
                    else F.lit(None).cast(next(iter(kinds)) if len(kinds) == 1 else "string").alias(name)
                    for name, kinds in types.items()
                ]
            )
        )
    result = aligned[0]
    for frame in aligned[1:]:
        result = result.unionByName(frame)
    return result
