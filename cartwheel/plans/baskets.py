"""Basket statistics: sketches, popular products and frequent itemsets.

A basket is one order row with a non-null product list, reduced to its set of
distinct non-null product ids; empty baskets count in the number of baskets N.
Frequent itemsets are mined level by level (Apriori) with DataFrame joins and
aggregates; association rules are derived from them with equi-joins.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.enrich import with_catalog
from cartwheel.operators.lines import order_lines
from cartwheel.plans.sales import order_totals
from cartwheel.sinks import materialize

MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.1
POPULAR_SHARE = 0.02
QUANTILES = [0.5, 0.9, 0.99]
# Relative accuracy of the distinct-count sketch and rank accuracy of quantiles.
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def baskets(orders: DataFrame) -> DataFrame:
    """One row per order row with a product list: its distinct non-null products."""
    items = F.array_distinct(F.filter("Products", lambda p: p.isNotNull()))
    return orders.where(F.col("Products").isNotNull()).select(items.alias("items"))


def basket_count(orders: DataFrame):
    """N as a scalar subquery column, evaluated once per query."""
    return orders.where(F.col("Products").isNotNull()).select(F.count(F.lit(1))).scalar()


def approx_distinct_customers_by_category(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    lines = order_lines(orders, keep=("CustomerID",), cost=None).select("CustomerID", "Product")
    enriched = with_catalog(lines, catalog, columns=("Category",))
    return enriched.groupBy("Category").agg(
        F.approx_count_distinct("CustomerID", rsd=DISTINCT_RSD).cast("double").alias("Customers")
    )


def order_total_quantiles(orders: DataFrame) -> DataFrame:
    totals = order_totals(orders).where(F.col("OrderID").isNotNull() & F.col("OrderTotal").isNotNull())
    values = totals.agg(F.percentile_approx("OrderTotal", QUANTILES, QUANTILE_ACCURACY).alias("_v"))
    return values.select(
        F.posexplode("_v").alias("_i", "Value")
    ).select(F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("_i") + 1).alias("Quantile"), "Value")


def popular_products(orders: DataFrame, share: float = POPULAR_SHARE) -> DataFrame:
    """Products held by at least ``share`` of baskets, with their basket counts.

    Counts are exact: one aggregate over (basket, product) occurrences, which
    pre-aggregates map side, compared against N from a scalar subquery.
    """
    counts = baskets(orders).select(F.explode("items").alias("Product")).groupBy("Product").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(share) * basket_count(orders)).select(
        "Product", F.col("_n").cast("double").alias("Orders")
    )


def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a level of the search as a table in the shared output folder."""
    return materialize(df, "itemsets")


def _candidates(level: DataFrame, k: int) -> DataFrame:
    """Candidate k-itemsets, k at least 3, from frequent (k-1)-itemsets (sorted arrays).

    Two itemsets sharing their first k-2 items join into one candidate; a
    candidate survives only if all its (k-1)-subsets are frequent.  This works
    on the frequent-itemset table alone, whose size is bounded by the data's
    item occurrences over the minimum count, never on baskets.
    """
    a = level.select(F.col("Items").alias("a"))
    b = level.select(F.col("Items").alias("b"))
    joined = a.join(b, (F.slice("a", 1, k - 2) == F.slice("b", 1, k - 2)) & (F.col("a")[k - 2] < F.col("b")[k - 2]))
    cands = joined.select(F.concat("a", F.slice("b", k - 1, 1)).alias("Items"))
    subsets = cands.select("Items", F.posexplode("Items").alias("_drop", "_x")).select(
        "Items", F.filter("Items", lambda x, i: i != F.col("_drop")).alias("_sub")
    )
    known = level.select(F.col("Items").alias("_sub"))
    covered = subsets.join(known, "_sub", "left_semi").groupBy("Items").agg(F.count(F.lit(1)).alias("_n"))
    return covered.where(F.col("_n") == k).select("Items")


def _anchored(cands: DataFrame, item_freq: DataFrame) -> DataFrame:
    """Each candidate with its least frequent item as anchor and the other items.

    A basket meets a candidate only through the candidate's anchor, so choosing
    the rarest member keeps the (basket item, candidate) matches fewest.
    """
    members = cands.select("Items", F.explode("Items").alias("_item")).join(item_freq, "_item")
    anchor = members.groupBy("Items").agg(F.min_by("_item", F.struct("_freq", "_item")).alias("_anchor"))
    return anchor.select("Items", "_anchor", F.array_remove("Items", F.col("_anchor")).alias("_others"))


def frequent_itemsets(orders: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """All itemsets held by at least ``min_support`` of baskets (level-wise).

    Level 1 counts item occurrences.  Baskets are then reduced to their
    frequent items, and level 2 counts the pairs that baskets hold, each basket
    giving the pairs of its own frequent items.  Each later level joins every (basket, item) occurrence to
    the candidates anchored on that item (their least frequent member), an
    equi-join, and keeps a candidate when the basket holds each of its other
    k-1 items (plain ``array_contains`` tests, kept in generated code); counts
    per candidate are a partial aggregation.  Each level is checkpointed, which also decides
    whether another level is needed.
    """
    found = baskets(orders)
    n = found.count()
    threshold = min_support * n
    numbered = found.withColumn("_basket", F.monotonically_increasing_id())
    occurrences = numbered.select("_basket", F.explode("items").alias("_item"))
    singles = _checkpointed(
        occurrences.groupBy("_item").agg(F.count(F.lit(1)).alias("Freq")).where(F.col("Freq") >= threshold)
    )
    kept = occurrences.join(singles.select("_item"), "_item", "left_semi")
    reduced = _checkpointed(kept.groupBy("_basket").agg(F.collect_set("_item").alias("_items")))
    anchors = reduced.select("_items", F.explode("_items").alias("_anchor"))
    item_freq = singles.select("_item", F.col("Freq").alias("_freq"))
    level = singles.select(F.array("_item").alias("Items"), "Freq")
    levels = [level]
    k = 2
    while True:
        if k == 2:
            pairs = anchors.select("_anchor", F.explode("_items").alias("_other")).where("_anchor < _other")
            hits = pairs.select(F.array("_anchor", "_other").alias("Items"))
        else:
            cands = _anchored(_candidates(level, k), item_freq)
            held = [F.array_contains("_items", F.col("_others")[j]) for j in range(k - 1)]
            hits = anchors.join(cands, "_anchor").where(reduce(lambda a, b: a & b, held))
        level = _checkpointed(hits.groupBy("Items").agg(F.count(F.lit(1)).alias("Freq")).where(F.col("Freq") >= threshold))
        if level.isEmpty():
            break
        levels.append(level)
        k += 1
    result = levels[0]
    for extra in levels[1:]:
        result = result.unionByName(extra)
    return result.select("Items", F.col("Freq").cast("bigint").alias("Freq"))


def frequent_product_pairs(orders: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    pairs = frequent_itemsets(orders, min_support).where(F.size("Items") == 2)
    return pairs.select(
        F.col("Items")[0].alias("ProductA"),
        F.col("Items")[1].alias("ProductB"),
        F.col("Freq").alias("Orders"),
        (F.col("Freq") / basket_count(orders)).alias("Support"),
    )


def association_rules(orders: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules X -> y over frequent itemsets, with confidence, lift and support.

    Every frequent itemset S of two or more items gives one rule per member y,
    with X = S without y; freq(X) and freq({y}) are looked up by equi-joins on
    the itemset table, which Apriori guarantees holds every subset.
    """
    sets = frequent_itemsets(orders, min_support)
    n = basket_count(orders)
    rules = sets.where(F.size("Items") >= 2).select(
        F.col("Items").alias("_set"), F.col("Freq").alias("_freq"), F.explode("Items").alias("Consequent")
    ).withColumn("Antecedent", F.array_remove("_set", F.col("Consequent")))
    lhs = sets.select(F.col("Items").alias("Antecedent"), F.col("Freq").alias("_lhs"))
    rhs = sets.where(F.size("Items") == 1).select(F.col("Items")[0].alias("Consequent"), F.col("Freq").alias("_rhs"))
    joined = rules.join(lhs, "Antecedent").join(rhs, "Consequent")
    confidence = F.col("_freq") / F.col("_lhs")
    return (
        joined.select(
            "Antecedent",
            "Consequent",
            confidence.alias("Confidence"),
            (confidence / (F.col("_rhs") / n)).alias("Lift"),
            (F.col("_freq") / n).alias("Support"),
        )
        .where(F.col("Confidence") >= min_confidence)
    )


# Reference SQL (DuckDB over the flat tables) for the exact pair counts.

FREQUENT_PRODUCT_PAIRS_SQL = """
WITH b AS (
  SELECT row_number() OVER () AS bid, list_distinct(list_filter(Products, lambda x: x IS NOT NULL)) AS items
  FROM order_docs WHERE Products IS NOT NULL
),
n AS (SELECT COUNT(*) AS n FROM b),
o AS (SELECT bid, unnest(items) AS it FROM b)
SELECT a.it AS ProductA, c.it AS ProductB, COUNT(*) AS Orders, COUNT(*) / (SELECT n FROM n) AS Support
FROM o a JOIN o c ON a.bid = c.bid AND a.it < c.it
GROUP BY a.it, c.it HAVING COUNT(*) >= 0.002 * (SELECT n FROM n)"""
