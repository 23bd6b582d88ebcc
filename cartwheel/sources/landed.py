"""Parsing landed raw files held as rows (path, layout, written_at, body).

Order files come in three layouts: JSON Lines (one record per non-blank line,
LF or CRLF) and a JSON array either pretty-printed or on one line.  Records are
parsed with the declared order schema in permissive mode; Spark's JSON parser
marks a record corrupt when a value does not fit its declared type (a
fractional or quoted quantity, a price written as text, an integer beyond 32
bits) and keeps the other fields.  An array body that does not parse makes the
whole file unparseable.

Catalog update files are CSV with a header naming the columns in any order.
Lines are split into fields with a quote-aware pattern and mapped to columns by
header name.

All of this is per-file projection and generation: files are parsed in
parallel with no shuffle, and no file passes through the driver.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.operators.lines import first_entry_map
from cartwheel.sources.schemas import CATALOG_FIELDS, LAYOUT_JSON_LINES, ORDER_FIELDS, ORDER_SCHEMA

CORRUPT_FIELD = "_corrupt_record"


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def _non_blank(lines: Column) -> Column:
    return F.filter(F.transform(lines, _strip_cr), lambda x: ~x.rlike(r"^\s*$"))


def order_record_texts(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per record text of each landed order file.

    Columns: path, layout, written_at, file_ok (false when an array body does
    not parse), rec (0-based record index in the file, null for an unparseable
    file) and text (the raw record; the whole body for an unparseable file).
    With ``keep_empty``, a file without records has one row with neither.
    """
    records = F.when(F.col("layout") == LAYOUT_JSON_LINES, _non_blank(F.split("body", "\n"))).otherwise(
        F.when(is_one_json_value(F.col("body")), F.from_json("body", T.ArrayType(T.StringType()), _STRICT))
    )
    staged = files.select(
        "path",
        "layout",
        "written_at",
        records.alias("_records"),
        # The whole body travels only for a file that does not parse.
        F.when(records.isNull(), F.col("body")).alias("_unparsed"),
    )
    exploded = staged.select(
        "path",
        "layout",
        "written_at",
        F.col("_records").isNotNull().alias("file_ok"),
        F.posexplode_outer("_records").alias("rec", "text"),
        "_unparsed",
    )
    # posexplode_outer keeps one row for an empty or unparseable file.
    kept = exploded if keep_empty else exploded.where(F.col("rec").isNotNull() | ~F.col("file_ok"))
    return kept.select("path", "layout", "written_at", "file_ok", "rec", F.coalesce("text", "_unparsed").alias("text"))


_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_json_value(text: Column) -> Column:
    """Whether a text is exactly one JSON object or array, with nothing after it.

    Spark's parser stops after the first value.  As the only element of an
    array, text with something after it breaks the parse or adds an element,
    unless that something closes the array first.  Such text shows a closing
    bracket right after another; only then it is also tried as a member of an
    object, where that bracket is wrong.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    member = F.from_json(F.concat(F.lit('{"r":'), text, F.lit("}")), T.StructType([T.StructField("r", T.StringType())]), _STRICT)
    return F.coalesce(alone & (~text.rlike(r"[}\]]\s*\]") | member["r"].isNotNull()), F.lit(False))


_TEXT_FIELDS = ["OrderID", "CustomerID", "OrderDate"]

# Spark's parser turns any token into text for a string field, so text is read
# as a variant, which knows what it was.
_PARSE_TYPES = {name: T.VariantType() for name in _TEXT_FIELDS} | {"Products": T.ArrayType(T.VariantType())}
_PARSE_SCHEMA = T.StructType(
    [T.StructField(field.name, _PARSE_TYPES.get(field.name, field.dataType)) for field in ORDER_SCHEMA] + [T.StructField(CORRUPT_FIELD, T.StringType())]
)


def _is_text(value: Column) -> Column:
    """Whether a variant holds text or nothing."""
    return F.coalesce(F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(True))


def _text(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def parse_order_records(texts: DataFrame) -> DataFrame:
    """Parse record texts with the declared schema, flagging corrupt ones.

    Adds the six order fields, ``corrupt`` (the record failed to parse or a
    value is mistyped) and ``valid`` (a JSON object whose every value fits).  A
    mistyped field is null, and so are all fields of a text that isn't one JSON
    object.  A repeated ``PriceMap`` key keeps its first value.
    """
    record = F.from_json("text", _PARSE_SCHEMA, _STRICT | {"columnNameOfCorruptRecord": CORRUPT_FIELD})
    is_object = F.coalesce(F.col("file_ok") & F.col("text").rlike(r"^\s*\{") & is_one_json_value(F.col("text")), F.lit(False))
    # As a generated row the parsed record stays one column; else a later filter would parse it a second time.
    parsed = texts.select("*", F.explode(F.array(F.when(is_object, record))).alias("_parsed"))
    raw = {name: F.col(f"_parsed.{name}") for name in ORDER_FIELDS}
    fits = {name: _is_text(raw[name]) for name in _TEXT_FIELDS} | {"Products": F.coalesce(F.forall(raw["Products"], _is_text), F.lit(True))}
    parsed = parsed.select("*", *[fit.alias(f"_fits_{name}") for name, fit in fits.items()])
    values = raw | {name: _text(raw[name]) for name in _TEXT_FIELDS}
    values |= {"Products": F.transform(raw["Products"], _text), "PriceMap": first_entry_map(raw["PriceMap"])}
    values |= {name: F.when(F.col(f"_fits_{name}"), values[name]) for name in fits}
    all_fit = reduce(lambda a, b: a & b, [F.col(f"_fits_{name}") for name in fits])
    valid = F.col("_parsed").isNotNull() & F.col(f"_parsed.{CORRUPT_FIELD}").isNull() & all_fit
    return parsed.select(*texts.columns, *[values[name].alias(name) for name in ORDER_FIELDS], (~valid).alias("corrupt"), valid.alias("valid"))


def parsed_order_files(files: DataFrame) -> DataFrame:
    return parse_order_records(order_record_texts(files))


def valid_order_records(parsed: DataFrame) -> DataFrame:
    """Valid records: path, written_at, rec and the six order fields."""
    return parsed.where("valid").select("path", "written_at", "rec", *ORDER_FIELDS)


def order_quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid records and unparseable files, with path and raw text."""
    reason = F.when(~F.col("file_ok"), F.lit("unparseable_file")).otherwise(F.lit("invalid_record"))
    return parsed.where(~F.col("valid")).select(
        "path", "layout", "written_at", "rec", reason.alias("reason"), F.col("text").alias("raw")
    )


# CSV: a line is fields separated by commas; a field is either quoted, with ""
# standing for one quote inside, or a run of characters without comma or quote.
# The quoted form is written as an unrolled loop with possessive quantifiers so
# Java's regex engine scans long fields iteratively, without backtracking.
_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_CSV_LINE = rf"^(?:,(?:{_CSV_FIELD}))+$"
_CSV_NEXT_FIELD = rf",({_CSV_FIELD})"


def _csv_fields(line: Column) -> Column:
    """Fields of a CSV line as text, or null when its quotes do not close.

    Quoted fields lose their quotes and un-double inner quotes; an empty
    unquoted field is null.
    """
    prefixed = F.concat(F.lit(","), line)
    raw = F.regexp_extract_all(prefixed, F.lit(_CSV_NEXT_FIELD), 1)
    unquoted = F.transform(
        raw,
        lambda f: F.when(f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')))
        .when(f == "", F.lit(None).cast("string"))
        .otherwise(f),
    )
    return F.when(prefixed.rlike(_CSV_LINE), unquoted)


def catalog_file_lines(files: DataFrame) -> DataFrame:
    """Data lines of each catalog file with their fields and header positions.

    A leading byte-order mark is dropped, CRLF is accepted and blank lines are
    skipped.  The first remaining line is the header.
    """
    body = F.regexp_replace("body", "^﻿", "")
    lines = _non_blank(F.split(body, "\n"))
    staged = files.select("path", "written_at", lines.alias("_lines")).where(F.size("_lines") > 0)
    header = F.transform(_csv_fields(F.get(F.col("_lines"), 0)), lambda h: F.trim(h))
    positions = [(F.array_position(header, F.lit(name)) - 1).cast("int").alias(f"_at_{name}") for name in CATALOG_FIELDS]
    data = F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0)))
    exploded = staged.select("path", "written_at", *positions, F.posexplode(data).alias("line_no", "line"))
    return exploded.withColumn("line_no", F.col("line_no") + 1).withColumn("_fields", _csv_fields(F.col("line")))


def parse_catalog_files(files: DataFrame) -> DataFrame:
    """Lines with their fields mapped by header name, and a ``valid`` flag.

    Valid lines have closed quotes and exactly three fields.
    """
    lines = catalog_file_lines(files)
    valid = F.coalesce(F.size("_fields") == 3, F.lit(False))
    mapped = [
        F.when(valid & (F.col(f"_at_{name}") >= 0), F.get(F.col("_fields"), F.col(f"_at_{name}"))).alias(name)
        for name in CATALOG_FIELDS
    ]
    return lines.select("path", "written_at", "line_no", "line", *mapped, valid.alias("valid"))


def catalog_updates(parsed: DataFrame) -> DataFrame:
    return parsed.where("valid").select("path", "written_at", "line_no", *CATALOG_FIELDS)


def catalog_quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("valid")).select("path", "written_at", "line_no", F.col("line").alias("raw"))
