"""Landed order and catalog files: ingest reports, merges and point-in-time views."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import valid_day
from cartwheel.operators.lines import costed_rows, order_lines
from cartwheel.operators.merge import latest_by_key, upsert
from cartwheel.plans.quality import order_row_identity
from cartwheel.plans.sales import category_sales
from cartwheel.sources import landed
from cartwheel.sources.schemas import CATALOG_FIELDS, ORDER_FIELDS

LATE_DAYS = 3

# Winner order among landed records: latest file, then greater path, then last record.
RECORD_ORDER = ["written_at", "path", "rec"]
# Winner order among catalog update rows: latest file, then greater path, then last line.
CATALOG_ROW_ORDER = ["written_at", "path", "line_no"]


def order_files_ingest(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid records with path and written_at, quarantined records)."""
    parsed = landed.parsed_order_files(files)
    valid = landed.valid_order_records(parsed).select("path", "written_at", *ORDER_FIELDS)
    return valid, landed.order_quarantine(parsed)


def json_typed_scan(files: DataFrame) -> DataFrame:
    """Every record parsed with the declared schema, flagged when corrupt."""
    return landed.parsed_order_files(files).select("path", *ORDER_FIELDS, "corrupt")


def landed_duplicate_records(files: DataFrame) -> DataFrame:
    """Valid records occurring more than once, through redelivery or repeats."""
    valid = landed.valid_order_records(landed.parsed_order_files(files))
    grouped = valid.groupBy(order_row_identity(valid).alias("_id")).agg(
        F.count(F.lit(1)).alias("Copies"),
        F.count_distinct("path").alias("Files"),
        F.min("written_at").alias("FirstWritten"),
        F.max("written_at").alias("LastWritten"),
    )
    return grouped.where(F.col("Copies") >= 2).select(
        F.col("_id.OrderID").alias("OrderID"), "Copies", "Files", "FirstWritten", "LastWritten"
    )


def utc_date(ts):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def late_arrivals(files: DataFrame, days: int = LATE_DAYS) -> DataFrame:
    valid = landed.valid_order_records(landed.parsed_order_files(files))
    lag = F.datediff(utc_date(F.col("written_at")), valid_day(F.col("OrderDate")))
    return valid.select("path", "OrderID", "OrderDate", "written_at", lag.cast("int").alias("LagDays")).where(
        F.col("LagDays") >= days
    )


def landing_file_report(files: DataFrame) -> DataFrame:
    """Per file: records, valid and invalid counts, unparseable and redelivered flags."""
    parsed = landed.parsed_order_files(files)
    counts = parsed.groupBy("path").agg(
        F.bool_and(~F.col("file_ok")).alias("Unparseable"),
        F.count("rec").alias("_records"),
        F.sum(F.col("valid").cast("int")).alias("_valid"),
    )
    fingerprint = files.select("path", "layout", "written_at", F.sha2("body", 256).alias("_body"))
    first_seen = fingerprint.groupBy("_body").agg(F.min("written_at").alias("_first"))
    report = fingerprint.join(first_seen, "_body").join(counts, "path", "left")
    unparseable = F.coalesce(F.col("Unparseable"), F.lit(False))
    records = F.when(unparseable, F.lit(None)).otherwise(F.coalesce(F.col("_records"), F.lit(0)))
    valid = F.when(unparseable, F.lit(0)).otherwise(F.coalesce(F.col("_valid"), F.lit(0)))
    return report.select(
        "path",
        "layout",
        "written_at",
        records.cast("bigint").alias("Records"),
        valid.cast("bigint").alias("Valid"),
        (records - valid).cast("bigint").alias("Invalid"),
        unparseable.alias("Unparseable"),
        (F.col("written_at") > F.col("_first")).alias("Redelivered"),
    )


def winning_records(files: DataFrame) -> DataFrame:
    """Per non-null OrderID among valid records, the latest landed record."""
    valid = landed.valid_order_records(landed.parsed_order_files(files))
    return latest_by_key(valid, "OrderID", RECORD_ORDER, ORDER_FIELDS)


def order_upsert(orders: DataFrame, files: DataFrame) -> DataFrame:
    """Order history with every landed OrderID replaced by its latest record."""
    return upsert(orders, winning_records(files), "OrderID", ORDER_FIELDS)


def correction_impact(orders: DataFrame, files: DataFrame) -> DataFrame:
    """Order totals before and after the landed correction, per corrected OrderID."""
    old = costed_rows(orders.where(F.col("OrderID").isNotNull())).groupBy("OrderID").agg(F.sum("TotalCost").alias("OldTotal"))
    winners = costed_rows(winning_records(files), keep=("OrderID", "written_at"))
    new = winners.groupBy("OrderID").agg(F.sum("TotalCost").alias("NewTotal"), F.any_value("written_at").alias("LandedAt"))
    joined = old.join(new, "OrderID")
    return joined.select("OrderID", "OldTotal", "NewTotal", (F.col("NewTotal") - F.col("OldTotal")).alias("Delta"), "LandedAt")


def catalog_files_ingest(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed update rows with path and written_at, quarantined lines)."""
    parsed = landed.parse_catalog_files(files)
    rows = landed.catalog_updates(parsed).select("path", "written_at", *CATALOG_FIELDS)
    return rows, landed.catalog_quarantine(parsed)


def catalog_upsert(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Catalog with every updated ProductID replaced by its latest update row."""
    updates = landed.catalog_updates(landed.parse_catalog_files(files))
    winners = latest_by_key(updates, "ProductID", CATALOG_ROW_ORDER, CATALOG_FIELDS)
    return upsert(catalog, winners, "ProductID", CATALOG_FIELDS)


def category_sales_after_upsert(orders: DataFrame, order_files: DataFrame, catalog: DataFrame, catalog_files: DataFrame) -> DataFrame:
    return category_sales(order_upsert(orders, order_files), catalog_upsert(catalog, catalog_files))


def catalog_versions(files: DataFrame) -> DataFrame:
    """Validity ranges of catalog update rows, in order days.

    A row written at ``t`` applies to lines whose order day ends at or after
    ``t``: the first such day is the UTC date of ``t`` minus one microsecond.
    Per (product, first day) the latest row wins; it holds until the day
    before the next version's first day.  The window is per product, over its
    update rows only.
    """
    updates = landed.catalog_updates(landed.parse_catalog_files(files)).where(F.col("ProductID").isNotNull())
    dated = updates.withColumn("_from", utc_date(F.col("written_at") - F.expr("INTERVAL 1 MICROSECOND")))
    per_day = latest_by_key(
        dated.withColumn("_key", F.struct("ProductID", "_from")), "_key", CATALOG_ROW_ORDER, ["Category"]
    ).select(F.col("_key.ProductID").alias("ProductID"), F.col("_key._from").alias("valid_from"), "Category")
    next_from = F.lead("valid_from").over(Window.partitionBy("ProductID").orderBy("valid_from"))
    return per_day.withColumn("valid_to", F.date_sub(next_from, 1))


def category_sales_point_in_time(orders: DataFrame, catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Category sales with each line's category as of its order day.

    Lines take the category of the catalog update in effect at the end of
    their order day (an as-of lookup written as an equi-join on product with a
    range condition on the day: each line meets only its product's few
    versions); lines before any update fall back to the base catalog.
    """
    dated = orders.withColumn("_day", valid_day(F.col("OrderDate"))).where(F.col("_day").isNotNull())
    lines = order_lines(dated, keep=("_day",)).groupBy("_day", "Product").agg(F.sum("TotalCost").alias("TotalCost"))
    versions = catalog_versions(files).select(
        F.col("ProductID").alias("_v_id"), "valid_from", "valid_to", F.col("Category").alias("_v_category"), F.lit(True).alias("_versioned")
    )
    in_range = (
        (lines["Product"] == versions["_v_id"])
        & (lines["_day"] >= versions["valid_from"])
        & (versions["valid_to"].isNull() | (lines["_day"] <= versions["valid_to"]))
    )
    versioned = lines.join(versions, in_range, "left")
    base = catalog.select(F.col("ProductID").alias("_c_id"), F.col("Category").alias("_c_category"))
    fallback = versioned.join(base, (versioned["Product"] == base["_c_id"]) & versioned["_versioned"].isNull(), "left")
    category = F.when(F.col("_versioned"), F.col("_v_category")).otherwise(F.col("_c_category"))
    return fallback.groupBy(category.alias("Category")).agg(F.sum("TotalCost").alias("CategoryTotal"))
