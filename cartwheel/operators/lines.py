"""Flattening nested orders into lines and price entries.

Generators are inner (a null or empty collection yields no rows) except in
``costed_rows``, which keeps one row for an order row without lines.  Each is a
single ``Generate`` node in the plan, fused into the scan's whole-stage code
generation, so flattening needs no shuffle.
"""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.cost import line_cost

CostRule = Callable[[Column, Column], Column]

def unit_price(price_map: Column, product: Column) -> Column:
    """The map value whose key equals ``product`` exactly; null when absent.

    ``try_element_at`` never raises, also for a null key or a missing key under
    ANSI mode.  A map holding a repeated key answers with its first entry.
    """
    return F.try_element_at(price_map, product)


def order_lines(
    orders: DataFrame,
    keep: Sequence[str] = ("OrderID", "CustomerID", "OrderDate"),
    cost: CostRule | None = line_cost,
    cost_column: str = "TotalCost",
) -> DataFrame:
    """One row per 0-based position of ``Products``.

    ``Quantity`` is the element of ``Quantities`` at the same position (null if
    that array is null or too short), ``Price`` the exact-key ``PriceMap``
    value.  With a cost rule, ``TotalCost`` is added.  Repeated order rows each
    give their lines.
    """
    exploded = orders.select(
        *keep,
        "Quantities",
        "PriceMap",
        F.posexplode("Products").alias("pos", "Product"),
    )
    lines = exploded.select(
        *keep,
        "pos",
        "Product",
        F.get("Quantities", F.col("pos")).alias("Quantity"),
        unit_price(F.col("PriceMap"), F.col("Product")).alias("Price"),
    )
    if cost is not None:
        lines = lines.withColumn(cost_column, cost(F.col("Price"), F.col("Quantity")))
    return lines


def costed_rows(
    orders: DataFrame,
    keep: Sequence[str] = ("OrderID",),
    cost: CostRule = line_cost,
) -> DataFrame:
    """Order lines, with every order row that has no lines kept once.

    Like ``order_lines`` but built on ``posexplode_outer``: a row with a null or
    empty product list yields one row with null ``pos`` and cost, so row-level
    counts and per-order sums over all rows can be taken from one flattening.
    ``is_first_row`` marks exactly one output row per input row.  Lines of one
    order row are adjacent, so a partial aggregation keyed by order collapses
    them before any shuffle.
    """
    exploded = orders.select(*keep, "Quantities", "PriceMap", F.posexplode_outer("Products").alias("pos", "Product"))
    price = unit_price(F.col("PriceMap"), F.col("Product"))
    quantity = F.get("Quantities", F.col("pos"))
    return exploded.select(
        *keep, "pos", "Product", quantity.alias("Quantity"), price.alias("Price"), cost(price, quantity).alias("TotalCost")
    )


def is_first_row() -> Column:
    """True on exactly one row per order row of ``costed_rows``."""
    return F.coalesce(F.col("pos"), F.lit(0)) == 0


def zipped_lines(orders: DataFrame, keep: Sequence[str] = ("OrderID", "CustomerID", "OrderDate")) -> DataFrame:
    """Lines made by zipping ``Products`` with ``Quantities`` by position.

    The shorter array is padded with null up to the longer one.  A null array on
    either side gives no rows (``arrays_zip`` is null then).
    """
    zipped = orders.select(
        *keep,
        "PriceMap",
        F.inline(F.arrays_zip(F.col("Products").alias("Product"), F.col("Quantities").alias("Quantity"))),
    )
    return zipped.select(
        *keep,
        "Product",
        "Quantity",
        unit_price(F.col("PriceMap"), F.col("Product")).alias("Price"),
    )


def first_entry_map(price_map: Column) -> Column:
    """The map with a repeated key reduced to its first entry."""
    keys = F.map_keys(price_map)
    entries = F.map_entries(price_map)
    first = F.filter(entries, lambda e, i: F.array_position(keys, e["key"]) == i + 1)
    return F.when(price_map.isNull(), F.lit(None)).otherwise(F.map_from_entries(first))


PRICE_ENTRY_FORMS = ("explode", "sql", "keys", "entries")


def price_entries(
    orders: DataFrame, keep: Sequence[str] = ("OrderID", "CustomerID", "OrderDate"), form: str = "explode"
) -> DataFrame:
    """One row per entry of each non-empty ``PriceMap``: ``Product`` and ``Price``.

    The forms give the same rows, since keys are unique within a map:
    ``explode`` generates (key, value) pairs from the map; ``sql`` does the same
    from a SQL expression; ``keys`` explodes the key list and looks each value
    up; ``entries`` unpacks the (key, value) structs of ``map_entries``.
    """
    if form == "explode":
        return orders.select(*keep, F.explode("PriceMap").alias("Product", "Price"))
    if form == "sql":
        return orders.select(*keep, "PriceMap").selectExpr(*keep, "explode(PriceMap) AS (Product, Price)")
    if form == "keys":
        keyed = orders.select(*keep, "PriceMap", F.explode(F.map_keys("PriceMap")).alias("Product"))
        return keyed.select(*keep, "Product", unit_price(F.col("PriceMap"), F.col("Product")).alias("Price"))
    if form == "entries":
        entries = orders.select(*keep, F.explode(F.map_entries("PriceMap")).alias("_entry"))
        return entries.select(*keep, F.col("_entry.key").alias("Product"), F.col("_entry.value").alias("Price"))
    raise ValueError(f"unknown form {form!r}; expected one of {PRICE_ENTRY_FORMS}")


def price_cross_pairs(orders: DataFrame, keep: Sequence[str] = ("OrderID",)) -> DataFrame:
    """Every key of a row's map paired with every value of the same map.

    This is an explicit per-row cross product of n entries into n * n rows,
    bounded by the size of one map; it is not a pricing.  Each key is first given
    the list of values, so a task holds n rows of a map at a time, not n * n.
    """
    key_and_values = F.transform(F.map_keys("PriceMap"), lambda key: F.struct(key.alias("PriceMap_Key"), F.map_values("PriceMap").alias("_values")))
    keyed = orders.select(*keep, F.inline(key_and_values))
    return keyed.select(*keep, "PriceMap_Key", F.explode("_values").alias("PriceMap_Value"))


# Orderings of small integer columns packed into one decimal(38,0), so "keep the
# first row" is a plain ``min`` that hash aggregation (with partial aggregation)
# can run.  A nullable int packs into 33 bits: a null flag (nulls sort last)
# above the value shifted to be non-negative.
_RANK_TYPE = "decimal(38,0)"
_INT_BITS = 33


def _num(value: int) -> Column:
    return F.lit(Decimal(value)).cast(_RANK_TYPE)


def _quotient(x: Column, divisor: int) -> Column:
    """Exact integer quotient of a non-negative decimal."""
    return ((x - x % _num(divisor)) / _num(divisor)).cast("long")


def int_rank(c: Column) -> Column:
    """A nullable int as a non-negative decimal below 2^33, nulls after all values."""
    return c.isNull().cast("int").cast(_RANK_TYPE) * _num(2**32) + (F.coalesce(c, F.lit(0)).cast(_RANK_TYPE) + _num(2**31))


def int_unrank(code: Column) -> Column:
    return F.when(_quotient(code, 2**32) == 0, ((code % _num(2**32)) - _num(2**31)).cast("int"))


def line_rank(pos: Column, quantity: Column, price: Column) -> Column:
    """(pos, Quantity nulls last, Price nulls last) packed in order; pos is non-negative."""
    return pos.cast(_RANK_TYPE) * _num(2 ** (2 * _INT_BITS)) + int_rank(quantity) * _num(2**_INT_BITS) + int_rank(price)


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """Keep one line per (OrderID, Product): lowest pos, then Quantity, then Price.

    The three ordering values are packed into one decimal whose minimum is the
    survivor, and unpacked afterwards: a hash aggregation with partial
    aggregation, no sort of all lines, and no window over a possibly hot key.
    """
    best = lines.groupBy("OrderID", "Product").agg(
        F.min(line_rank(F.col("pos"), F.col("Quantity"), F.col("Price"))).alias("_rank")
    )
    rest = F.col("_rank") % _num(2 ** (2 * _INT_BITS))
    return best.select(
        "OrderID",
        "Product",
        _quotient(F.col("_rank"), 2 ** (2 * _INT_BITS)).cast("int").alias("pos"),
        int_unrank(_quotient(rest, 2**_INT_BITS).cast(_RANK_TYPE)).alias("Quantity"),
        int_unrank(rest % _num(2**_INT_BITS)).alias("Price"),
    )
