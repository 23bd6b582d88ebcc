"""Results of jobs without reference SQL, recomputed row by row from the given tables."""

import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from cartwheel import jobs
from cartwheel.plans import sales
from cartwheel.sources import files
from cartwheel.sources.tables import load_table


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def nested(spark, base):
    """(OrderID, CustomerID, products, quantities, prices, day) of every order of the flat tables."""
    prices = {r.p_partkey: int((Decimal(repr(r.p_retailprice)) * 100).quantize(Decimal(1), ROUND_HALF_UP)) for r in load_table(spark, base, "part").collect()}
    lines = defaultdict(list)
    for r in load_table(spark, base, "lineitem").collect():
        lines[r.l_orderkey].append((r.l_linenumber, r.l_partkey, r.l_quantity))
    found = []
    for r in load_table(spark, base, "orders").collect():
        own = sorted(lines[r.o_orderkey])
        products = [str(part) for _, part, _ in own]
        found.append((str(r.o_orderkey), str(r.o_custkey), products, [int(q) for *_, q in own], {str(part): prices[part] for _, part, _ in own if part in prices}, f"{r.o_orderdate:%Y-%m-%d}"))
    return found


def test_nested_orders(spark, base, nested):
    got = [tuple(r) for r in jobs.nested_orders_from_shared(spark, base).collect()]
    assert sorted(got, key=lambda r: r[0]) == sorted(nested, key=lambda r: r[0])


def test_deduped_sales_of_nested_orders(spark, base, nested):
    kinds = {str(r.p_partkey): r.p_type for r in load_table(spark, base, "part").collect()}
    want = {}
    for _, _, products, quantities, prices, _ in nested:
        seen = set()
        for product, quantity in zip(products, quantities):
            if product not in seen:
                seen.add(product)
                cost = prices.get(product, 0) * quantity
                want[kinds.get(product)] = want.get(kinds.get(product), 0) + cost
    assert dict(map(tuple, jobs.category_sales_deduped_shared(spark, base).collect())) == want


def test_nested_orders_with_a_product(spark, base, nested):
    got = dict(map(tuple, jobs.orders_containing_product_shared(spark, base).collect()))
    assert got == {order: jobs.SHARED_FLAG_PRODUCT in products for order, _, products, *_ in nested}


def test_price_lists(spark, base):
    got = Counter((r.OrderID, None if r.ProductKeys is None else tuple(sorted(zip(r.ProductKeys, r.ProductPrices))), r.KeyCount) for r in jobs.order_price_lists(spark, base).collect())
    want = Counter((r.OrderID, None if r.PriceMap is None else tuple(sorted(r.PriceMap.items())), None if r.PriceMap is None else len(r.PriceMap)) for r in jobs.load_orders(spark, base).collect())
    assert got == want


def test_sales_after_merging(spark, base):
    merged = sales.category_sales(jobs.order_upsert(spark, base), jobs.catalog_upsert(spark, base))
    categories = defaultdict(list)
    for r in jobs.catalog_upsert(spark, base).collect():
        categories[r.ProductID].append(r.Category)
    want = {}
    for r in jobs.order_upsert(spark, base).collect():
        for at, product in enumerate(r.Products or []):
            quantity = r.Quantities[at] if r.Quantities is not None and at < len(r.Quantities) else None
            price = (r.PriceMap or {}).get(product) if product is not None else None
            for category in categories.get(product, [None]) if product is not None else [None]:
                total = want.setdefault(category, None)
                if quantity is not None and price is not None:
                    want[category] = (total or 0) + price * quantity
    assert dict(map(tuple, merged.collect())) == want == dict(map(tuple, jobs.category_sales_after_upsert(spark, base).collect()))


def test_csv_with_two_headers(spark, tmp_path):
    # Made-up files.
    (tmp_path / "a").mkdir(), (tmp_path / "b").mkdir()
    (tmp_path / "a" / "1.csv").write_text('ProductID,ProductName,Category\nP1,"Lamp, ""big""",Home\nP2,,Toys\n')
    (tmp_path / "b" / "1.csv").write_text("Category,ProductID,ProductName\nToys,000003,Ball\n")
    got = files.read_csv_variants(spark, [str(tmp_path / "a"), str(tmp_path / "b")])
    assert sorted(tuple(r[name] for name in ("ProductID", "ProductName", "Category")) for r in got.collect()) == [("000003", "Ball", "Toys"), ("P1", 'Lamp, "big"', "Home"), ("P2", None, "Toys")]
