"""Runnable jobs: each reads the tables in a folder and returns its result.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds one
``<table>.parquet`` per table.  Jobs whose purpose is to produce a table
publish it under the session's shared output root (``spark.checkpoint.dir``)
and return it read back.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.batches import small_batches
from cartwheel.operators.diff import table_diff
from cartwheel.operators.layout import file_ranges, write_clustered
from cartwheel.operators.lines import order_lines
from cartwheel.plans import activity, baskets, customers, erasure, forecast, history, landing, learning, maps, quality, reports, sales
from cartwheel.sinks import fingerprint, input_files_digest, new_table_path, publish, publish_version, table_root
from cartwheel.sources import files
from cartwheel.sources import landed as landed_records
from cartwheel.sources.flat import catalog_from_parts, nest_orders
from cartwheel.sources.schemas import ORDER_FIELDS
from cartwheel.sources.tables import load_catalog, load_catalog_files, load_order_files, load_orders, load_table

# Product probed by the membership flag.
FLAG_PRODUCT = "P000003"


def category_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per category over every costed, enriched order line."""
    return publish(sales.category_sales(load_orders(spark, base_dir), load_catalog(spark, base_dir)), "category_sales")


def category_sales_deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category sales counting a product once per order and zero as no cost."""
    result = sales.category_sales_deduped(load_orders(spark, base_dir), load_catalog(spark, base_dir))
    return publish(result, "category_sales_deduped")


def detailed_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Costed order lines with product name and category."""
    return publish(sales.detailed_orders(load_orders(spark, base_dir), load_catalog(spark, base_dir)), "detailed_orders")


def high_value_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose enriched total exceeds 1000."""
    return sales.high_value_orders(load_orders(spark, base_dir), load_catalog(spark, base_dir))


def detailed_orders_flagged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched lines annotated with the order total of high-value orders."""
    result = sales.detailed_orders_flagged(load_orders(spark, base_dir), load_catalog(spark, base_dir))
    return publish(result, "detailed_orders_flagged")


def high_value_category_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category sales over lines of high-value orders only."""
    return sales.high_value_category_sales(load_orders(spark, base_dir), load_catalog(spark, base_dir))


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total cost per order before any catalog join."""
    return sales.order_totals(load_orders(spark, base_dir))


def priced_lines_zipped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines by zipping products with quantities, priced from the order's map."""
    return sales.priced_lines_zipped(load_orders(spark, base_dir))


def line_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's cost under both cost rules."""
    return sales.line_costs(load_orders(spark, base_dir))


def order_lines_deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line per (order, product), the earliest position winning."""
    return sales.order_lines_deduped(load_orders(spark, base_dir))


def customer_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, lines and total cost per customer."""
    return reports.customer_sales(load_orders(spark, base_dir))


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten customers with the highest total cost."""
    return reports.top_customers(load_orders(spark, base_dir))


def product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, revenue and orders per product id."""
    return reports.product_sales(load_orders(spark, base_dir))


def top_products_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three highest-revenue products in each category."""
    return reports.top_products_by_category(load_orders(spark, base_dir), load_catalog(spark, base_dir))


def daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows, lines and revenue per valid order day."""
    return reports.daily_sales(load_orders(spark, base_dir))


def monthly_category_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per month and category with the category's share of the month."""
    return reports.monthly_category_sales(load_orders(spark, base_dir), load_catalog(spark, base_dir))


def category_month_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category-by-month revenue with category subtotals and a grand total."""
    return reports.category_month_rollup(load_orders(spark, base_dir), load_catalog(spark, base_dir))


def price_variation_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread of each product's unit price across order price maps."""
    return reports.price_variation_by_product(load_orders(spark, base_dir))


def customer_order_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: orders, first and last day, average order value."""
    return reports.customer_order_stats(load_orders(spark, base_dir))


def basket_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of order rows per basket size."""
    return reports.basket_size_histogram(load_orders(spark, base_dir))


def repeat_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers ordering on two or more different days."""
    return reports.repeat_customers(load_orders(spark, base_dir))


def customer_category_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend and lines per customer and category."""
    return reports.customer_category_spend(load_orders(spark, base_dir), load_catalog(spark, base_dir))


def distinct_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order table without exact repeats, with copy counts."""
    return publish(quality.distinct_orders(load_orders(spark, base_dir)), "distinct_orders")


def orders_containing_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order row flagged by whether it lists the probed product."""
    return maps.orders_containing_product(load_orders(spark, base_dir), FLAG_PRODUCT)


def order_price_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's price map as parallel key and price arrays."""
    return maps.order_price_lists(load_orders(spark, base_dir))


def price_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per price-map entry."""
    return maps.price_entries(load_orders(spark, base_dir))


def price_entries_deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    """One price entry per (order, product), lowest price first."""
    return maps.price_entries_deduped(load_orders(spark, base_dir))


def price_cross_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every key of a price map paired with every value of the same map."""
    return maps.price_cross_pairs(load_orders(spark, base_dir))


def spare_price_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price entries for products the same order does not list."""
    return maps.spare_price_entries(load_orders(spark, base_dir))


def unpriced_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines without a usable unit price, with the reason."""
    return quality.unpriced_lines(load_orders(spark, base_dir))


def array_length_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows whose product and quantity arrays do not pair up."""
    return quality.array_length_mismatches(load_orders(spark, base_dir))


def repeated_product_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows listing a product twice, with the revenue a dedupe drops."""
    return quality.repeated_product_orders(load_orders(spark, base_dir))


def cost_overflow_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose cost leaves the 32-bit range, with the wrapped value."""
    return quality.cost_overflow_lines(load_orders(spark, base_dir))


def unknown_product_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose product id is not in the catalog."""
    return quality.unknown_product_lines(load_orders(spark, base_dir), load_catalog(spark, base_dir))


def catalog_duplicate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog ids held by more than one row."""
    return quality.catalog_duplicate_ids(load_catalog(spark, base_dir))


def repeated_order_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids held by several rows: exact re-sends versus conflicting versions."""
    return quality.repeated_order_rows(load_orders(spark, base_dir))


def malformed_order_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows whose date is missing or not a real yyyy-MM-dd day."""
    return quality.malformed_order_dates(load_orders(spark, base_dir))


def category_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category spellings differing only in case, white space or Unicode form."""
    return quality.category_name_variants(load_catalog(spark, base_dir))


def order_anomaly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row count of each order-table defect."""
    return quality.order_anomaly_summary(load_orders(spark, base_dir), load_catalog(spark, base_dir))


# Nested orders assembled from the flat order, line-item and part tables.

SHARED_FLAG_PRODUCT = "3"
SHARED_HIGH_VALUE_CENTS = 10_000_000


def _shared(spark: SparkSession, base_dir: str):
    orders = load_table(spark, base_dir, "orders")
    lineitem = load_table(spark, base_dir, "lineitem")
    part = load_table(spark, base_dir, "part")
    return nest_orders(orders, lineitem, part), catalog_from_parts(part)


def nested_orders_from_shared(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nested orders (products, quantities, price map) built from flat tables."""
    return publish(_shared(spark, base_dir)[0], "nested_orders")


def category_sales_shared(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category sales in cents over nested orders built from flat tables."""
    nested, catalog = _shared(spark, base_dir)
    return sales.category_sales(nested, catalog)


def category_sales_deduped_shared(spark: SparkSession, base_dir: str) -> DataFrame:
    """De-duplicated category sales over nested orders built from flat tables."""
    nested, catalog = _shared(spark, base_dir)
    return sales.category_sales_deduped(nested, catalog)


def high_value_orders_shared(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders built from flat tables whose enriched total exceeds ten million cents."""
    nested, catalog = _shared(spark, base_dir)
    return sales.high_value_orders(nested, catalog, SHARED_HIGH_VALUE_CENTS)


def orders_containing_product_shared(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders built from flat tables flagged by whether they hold product 3."""
    nested, _ = _shared(spark, base_dir)
    return maps.orders_containing_product(nested, SHARED_FLAG_PRODUCT).select("OrderID", "ContainsProduct")


# Landed order and catalog files.


def order_files_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse landed order files by layout; publish valid records and quarantine."""
    valid, quarantine = landing.order_files_ingest(load_order_files(spark, base_dir))
    publish(quarantine, "order_quarantine")
    return publish(valid, "landed_orders")


def json_typed_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed record read with the declared schema, flagged when corrupt."""
    return landing.json_typed_scan(load_order_files(spark, base_dir))


def landed_duplicate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed records arriving more than once."""
    return landing.landed_duplicate_records(load_order_files(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed records arriving three or more days after their order day."""
    return landing.late_arrivals(load_order_files(spark, base_dir))


def landing_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: records, loaded, quarantined, unparseable, redelivered."""
    return landing.landing_file_report(load_order_files(spark, base_dir))


def correction_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order totals before and after landed corrections."""
    return landing.correction_impact(load_orders(spark, base_dir), load_order_files(spark, base_dir))


def order_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the order history merged with the latest landed record per OrderID.

    The merged table is versioned: a run over inputs already merged publishes
    nothing and returns the current version.
    """
    orders, files = load_orders(spark, base_dir), load_order_files(spark, base_dir)
    digest = input_files_digest(orders, files) or F.concat_ws(
        "|", fingerprint(orders.select(F.to_json(F.struct("*")).alias("r")), "r"), fingerprint(files, "path", "layout", "written_at", "body")
    )
    return publish_version(landing.order_upsert(orders, files), table_root(spark, "orders_merged"), digest)


def catalog_files_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse landed catalog CSV files by header; publish rows and quarantine."""
    rows, quarantine = landing.catalog_files_ingest(load_catalog_files(spark, base_dir))
    publish(quarantine, "catalog_quarantine")
    return publish(rows, "catalog_updates")


def catalog_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the catalog merged with the latest update row per ProductID.

    Versioned like the merged orders: re-running over the same inputs is a no-op.
    """
    catalog, files = load_catalog(spark, base_dir), load_catalog_files(spark, base_dir)
    digest = input_files_digest(catalog, files) or F.concat_ws(
        "|", fingerprint(catalog, "ProductID", "ProductName", "Category"), fingerprint(files, "path", "written_at", "body")
    )
    return publish_version(landing.catalog_upsert(catalog, files), table_root(spark, "catalog_merged"), digest)


def category_sales_after_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category sales over merged orders and merged catalog."""
    return landing.category_sales_after_upsert(
        load_orders(spark, base_dir),
        load_order_files(spark, base_dir),
        load_catalog(spark, base_dir),
        load_catalog_files(spark, base_dir),
    )


def category_sales_point_in_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category sales with each line's category as of its order day."""
    return landing.category_sales_point_in_time(
        load_orders(spark, base_dir), load_catalog(spark, base_dir), load_catalog_files(spark, base_dir)
    )


# Basket statistics.


def approx_distinct_customers_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct customers per category (HyperLogLog sketch)."""
    return baskets.approx_distinct_customers_by_category(load_orders(spark, base_dir), load_catalog(spark, base_dir))


def order_total_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals."""
    return baskets.order_total_quantiles(load_orders(spark, base_dir))


def popular_products_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products in at least 2% of baskets, with basket counts."""
    return baskets.popular_products(load_orders(spark, base_dir))


def frequent_itemsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product sets held together by at least 0.2% of baskets (FP-growth)."""
    return baskets.frequent_itemsets(load_orders(spark, base_dir))


def frequent_product_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product pairs held together by at least 0.2% of baskets."""
    return baskets.frequent_product_pairs(load_orders(spark, base_dir))


def association_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules 'baskets with X also hold y' with confidence, lift and support."""
    return baskets.association_rules(load_orders(spark, base_dir))


# JSON files.


def json_lines_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed JSON Lines and one-line array files, typed by a schema inferred from the data."""
    landed_files = load_order_files(spark, base_dir).where(F.col("layout").isin("json_lines", "json_one_line"))
    return _inferred_records(landed_files)


def json_multiline_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed pretty-printed JSON files, one document each, typed by an inferred schema."""
    landed_files = load_order_files(spark, base_dir).where(F.col("layout") == "json_pretty")
    return _inferred_records(landed_files)


def _inferred_records(landed_files: DataFrame) -> DataFrame:
    texts = landed_records.order_record_texts(landed_files)
    return files.infer_json_records(texts.select(F.col("text").alias("record"), F.col("text").alias("_raw")))


def orders_json_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the orders as JSON Lines and pretty arrays, read both back typed and compare them.

    Returns the rows read from the arrays; fails when the two differ.
    """
    folder = new_table_path(spark, "orders_json")
    pretty, lines = (back.select(*ORDER_FIELDS) for back in files.json_roundtrip(load_orders(spark, base_dir).select(*ORDER_FIELDS), folder))
    digests = [fingerprint(back.select(F.to_json(F.struct("*")).alias("row")), "row").alias(name) for name, back in (("pretty", pretty), ("lines", lines))]
    found = spark.range(1).select(*digests).first()
    if found.pretty != found.lines:
        raise ValueError(f"JSON Lines and JSON arrays under {folder} hold different orders")
    return pretty


# Learned fills and recommendations.


def category_from_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog with a category predicted from each product name; missing ones filled."""
    return learning.category_from_name(load_catalog(spark, base_dir))


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five unbought products per customer from implicit-feedback ALS."""
    return learning.product_recommendations(load_orders(spark, base_dir))


def product_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per product and month, forecast from the months before, over the last year of orders and the month after."""
    return forecast.product_demand_forecast(load_orders(spark, base_dir), date(2025, 1, 1), date(2026, 1, 1))


def shop_item_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The second shop's items with a category predicted from each name; missing ones filled."""
    return learning.category_from_name(learning.items_as_catalog(load_table(spark, base_dir, "shop_items")))


def member_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five unbought items for each member of the second shop."""
    return learning.product_recommendations(learning.member_orders_as_orders(load_table(spark, base_dir, "member_orders")))


# Quarantine views of the landed-file ingest.


def order_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed order records that did not load, with file, record index, reason and raw text."""
    return landing.order_files_ingest(load_order_files(spark, base_dir))[1]


def catalog_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed catalog lines that did not load, with file, line number and raw text."""
    return landing.catalog_files_ingest(load_catalog_files(spark, base_dir))[1]


# What landed files changed over time.


def catalog_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every version of every product with the time span in which it held."""
    return publish(history.catalog_history(load_catalog(spark, base_dir), load_catalog_files(spark, base_dir)), "catalog_history")


def sales_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of each order month's sales per landing month."""
    landed_values = publish(history.landed_order_values(load_order_files(spark, base_dir)), "landed_order_values")
    return history.sales_restatement(load_orders(spark, base_dir), landed_values)


def landed_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields and value types that occur in the landed order files, and since when."""
    return history.landed_schema_drift(load_order_files(spark, base_dir))


def customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly retention by month of first order."""
    return reports.customer_cohorts(load_orders(spark, base_dir))


# User activity.


def peak_concurrent_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour, how many user sessions were open, and how many of them at the same moment."""
    return activity.peak_concurrent_sessions(load_table(spark, base_dir, "events"))


# Customers.


def customer_value_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers ranked by revenue, in classes by the share of revenue down to them."""
    return customers.customer_value_classes(load_table(spark, base_dir, "orders"))


def rolling_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish one customer summary per day; daily, weekly and four-weekly active customers come from these alone."""
    return customers.rolling_active_customers(publish(customers.customer_sketches(load_orders(spark, base_dir)), "daily_customers"))


def spend_rewards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewards that customers earn, one each time their spend since the last passes 1000."""
    return customers.spend_rewards(load_orders(spark, base_dir))


# Tables.


def order_table_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders that differ between the order history and the same with landed orders merged in."""
    fields = {name: F.col(name) for name in ORDER_FIELDS if name != "OrderID"} | {"PriceMap": F.array_sort(F.map_entries("PriceMap"))}
    return table_diff(load_orders(spark, base_dir), order_upsert(spark, base_dir), "OrderID", fields)


def order_lines_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the order lines so that filters on customer, product or day skip files; returns what each file covers."""
    columns = ["CustomerID", "Product", "OrderDate"]
    lines = order_lines(load_orders(spark, base_dir), keep=("OrderID", "CustomerID", "OrderDate"))
    return file_ranges(write_clustered(lines, columns, new_table_path(spark, "order_lines")), columns)


# Erasure.

ERASED_CUSTOMER = "C000000002"


def customer_erasure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the landed order files and the order table without one customer; returns the files."""
    publish(erasure.orders_without(load_orders(spark, base_dir), ERASED_CUSTOMER), "orders_after_erasure")
    with small_batches(spark):
        return publish(erasure.erased_order_files(load_order_files(spark, base_dir), ERASED_CUSTOMER), "order_files_after_erasure")
