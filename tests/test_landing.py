"""Landed-file parsing against a brute-force reading of the same rules in Python."""

import datetime
import json
import os
from collections import Counter

import pytest

from pyspark.sql import functions as F

from cartwheel.plans import landing
from cartwheel.sources import landed
from cartwheel.sources.schemas import CATALOG_FILE_SCHEMA, ORDER_FILE_SCHEMA

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _int_ok(v):
    return v is None or (type(v) is int and INT_MIN <= v <= INT_MAX)


def _pairs(pairs):
    return ("obj", pairs)


def _record(text):
    """The six fields of a valid record, or None when it is invalid."""
    try:
        obj = json.loads(text, object_pairs_hook=_pairs)
    except ValueError:
        return None
    return _record_obj(obj)


def _record_obj(obj):
    if not (isinstance(obj, tuple) and obj[0] == "obj"):
        return None
    fields = {}
    for k, v in obj[1]:
        fields[k] = v
    out = {}
    for name in ("OrderID", "CustomerID", "OrderDate"):
        v = fields.get(name)
        if v is not None and not isinstance(v, str):
            return None
        out[name] = v
    prods = fields.get("Products")
    if prods is not None and not (isinstance(prods, list) and all(p is None or isinstance(p, str) for p in prods)):
        return None
    qty = fields.get("Quantities")
    if qty is not None and not (isinstance(qty, list) and all(_int_ok(q) for q in qty)):
        return None
    pm = fields.get("PriceMap")
    if pm is not None:
        if not (isinstance(pm, tuple) and pm[0] == "obj"):
            return None
        first = {}
        for k, v in pm[1]:
            if not _int_ok(v):
                return None
            first.setdefault(k, v)
        pm = tuple(sorted(first.items()))
    out["Products"] = None if prods is None else tuple(prods)
    out["Quantities"] = None if qty is None else tuple(qty)
    out["PriceMap"] = pm
    return out


def brute_valid_records(files):
    """(path, OrderID, CustomerID, Products, Quantities, PriceMap, OrderDate) of valid records."""
    found = []
    for path, layout, body in files:
        if layout == "json_lines":
            texts = [ln[:-1] if ln.endswith("\r") else ln for ln in body.split("\n")]
            texts = [t for t in texts if t.strip() != ""]
        else:
            try:
                arr = json.loads(body, object_pairs_hook=_pairs)
            except ValueError:
                continue
            if not isinstance(arr, list):
                continue
            texts = arr
        for t in texts:
            r = _record(t) if isinstance(t, str) and layout == "json_lines" else _record_obj(t)
            if r is not None:
                found.append(
                    (path, r["OrderID"], r["CustomerID"], r["Products"], r["Quantities"], r["PriceMap"], r["OrderDate"])
                )
    return Counter(found)


def spark_valid_records(df):
    out = []
    for r in df.collect():
        pm = None if r.PriceMap is None else tuple(sorted(r.PriceMap.items()))
        out.append(
            (
                r.path,
                r.OrderID,
                r.CustomerID,
                None if r.Products is None else tuple(r.Products),
                None if r.Quantities is None else tuple(r.Quantities),
                pm,
                r.OrderDate,
            )
        )
    return Counter(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_valid_records_match_brute_force(spark, data_root, scale):
    files = spark.read.parquet(os.path.join(data_root, scale, "order_files.parquet"))
    rows = [(r.path, r.layout, r.body) for r in files.select("path", "layout", "body").collect()]
    valid, quarantine = landing.order_files_ingest(files)
    assert spark_valid_records(valid) == brute_valid_records(rows)
    assert quarantine.count() > 0


T0 = datetime.datetime(2025, 3, 1, 12, 0, 0)

# Made-up landed files covering each kind of dirt the parser must handle.
MADE_UP_FILES = [
    (
        "a.jsonl",
        "json_lines",
        T0,
        '{"OrderID": "O1", "Products": ["P1", "P2"], "Quantities": [1, 2], "PriceMap": {"P1": 5, "P1": 7, "P2": 3}}\r\n'
        "\n"
        '{"OrderID": "O2", "Quantities": [2.0]}\n'
        '{"OrderID": "O3", "Quantities": ["2"], "Products": ["P9"]}\n'
        '{"OrderID": "O4", "PriceMap": {"P1": "5"}}\n'
        '{"OrderID": "O5", "Coupon": "X", "OrderDate": "2025-02-20"}\n'
        '{"OrderID": "O6", "Products": ["P1"',
    ),
    ("b.json", "json_pretty", T0, '[\n  {"OrderID": "O7"},\n  {"OrderID": "O8", "Quantities": [1.5]}\n]'),
    ("c.json", "json_pretty", T0 + datetime.timedelta(days=1), '[\n  {"OrderID": "O9"},\n  {"OrderID": '),
    ("d.json", "json_one_line", T0 + datetime.timedelta(days=2), '[{"OrderID": "O7"}, {"OrderID": "O8", "Quantities": [1.5]}]'),
    ("e.json", "json_one_line", T0 + datetime.timedelta(days=3), '[\n  {"OrderID": "O7"},\n  {"OrderID": "O8", "Quantities": [1.5]}\n]'),
]


def test_made_up_files(spark):
    files = spark.createDataFrame(MADE_UP_FILES, ORDER_FILE_SCHEMA)
    valid, quarantine = landing.order_files_ingest(files)
    got = {(r.path, r.OrderID): r for r in valid.collect()}
    assert sorted(got) == sorted([("a.jsonl", "O1"), ("a.jsonl", "O5"), ("b.json", "O7"), ("d.json", "O7"), ("e.json", "O7")])
    assert got[("a.jsonl", "O1")].PriceMap == {"P1": 5, "P2": 3}
    assert quarantine.where("reason = 'unparseable_file'").count() == 1
    assert quarantine.count() == 4 + 1 + 1 + 1 + 1

    report = {r.path: r for r in landing.landing_file_report(files).collect()}
    assert (report["a.jsonl"].Records, report["a.jsonl"].Valid, report["a.jsonl"].Invalid) == (6, 2, 4)
    assert report["c.json"].Unparseable and report["c.json"].Records is None and report["c.json"].Valid == 0
    assert not report["b.json"].Redelivered and report["e.json"].Redelivered and not report["d.json"].Redelivered

    typed = {(r.path, r.OrderID, r.corrupt) for r in landing.json_typed_scan(files).collect()}
    assert ("a.jsonl", "O3", True) in typed and ("b.json", "O8", True) in typed
    assert ("c.json", None, True) in typed and ("a.jsonl", None, True) in typed

    dups = {r.OrderID: r for r in landing.landed_duplicate_records(files).collect()}
    assert dups["O7"].Copies == 3 and dups["O7"].Files == 3

    late = {r.OrderID: r.LagDays for r in landing.late_arrivals(files).collect()}
    assert late == {"O5": 9}


def test_upsert_latest_landing_wins(spark):
    # Made-up history rows and landed files.
    history = spark.createDataFrame(
        [("O1", "C1", ["P1"], [1], {"P1": 10}, "2025-01-01"), ("O1", "C1", ["P1"], [1], {"P1": 10}, "2025-01-01"),
         ("O2", "C2", ["P2"], [2], {"P2": 20}, "2025-01-02"), (None, "C3", ["P3"], [3], {"P3": 30}, "2025-01-03")],
        "OrderID string, CustomerID string, Products array<string>, Quantities array<int>, PriceMap map<string,int>, OrderDate string",
    )
    files = spark.createDataFrame(
        [("x.jsonl", "json_lines", T0, '{"OrderID": "O1", "Products": ["P1"], "Quantities": [5], "PriceMap": {"P1": 10}}\n'
                                       '{"OrderID": "O1", "Products": ["P1"], "Quantities": [6], "PriceMap": {"P1": 10}}\n'),
         ("w.jsonl", "json_lines", T0, '{"OrderID": "O1", "Products": ["P1"], "Quantities": [9], "PriceMap": {"P1": 10}}\n'),
         ("v.jsonl", "json_lines", T0 - datetime.timedelta(hours=1), '{"OrderID": "O2", "Quantities": [7]}\n'
                                                                      '{"OrderID": null, "Quantities": [7]}\n')],
        ORDER_FILE_SCHEMA,
    )
    merged = landing.order_upsert(history, files)
    rows = sorted((r.OrderID or "", r.Quantities and tuple(r.Quantities)) for r in merged.collect())
    assert rows == [("", (3,)), ("O1", (6,)), ("O2", (7,))]
    again = landing.order_upsert(merged, files)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)
    impact = {r.OrderID: (r.OldTotal, r.NewTotal, r.Delta) for r in landing.correction_impact(history, files).collect()}
    assert impact == {"O1": (20, 60, 40), "O2": (40, None, None)}


# Made-up catalog update files: BOM, CRLF, reordered header, quotes, bad lines.
CATALOG_FILES = [
    ("c1.csv", T0, '﻿ProductID,ProductName,Category\r\nP1,"Desk, large",Office\r\n\r\nP2,"Say ""hi""",\r\nP3,Lamp,Home,extra\r\nP4,"open,Home\r\n'),
    ("c2.csv", T0 + datetime.timedelta(days=5), "Category,ProductID,ProductName\nToys,P1,Desk v2\nGarden,P1,Desk v3\n,000044,Legacy \n"),
]


def test_catalog_files(spark):
    files = spark.createDataFrame(CATALOG_FILES, CATALOG_FILE_SCHEMA)
    rows, quarantine = landing.catalog_files_ingest(files)
    got = sorted((r.path, r.ProductID, r.ProductName, r.Category) for r in rows.collect())
    assert got == [
        ("c1.csv", "P1", "Desk, large", "Office"),
        ("c1.csv", "P2", 'Say "hi"', None),
        ("c2.csv", "000044", "Legacy ", None),
        ("c2.csv", "P1", "Desk v2", "Toys"),
        ("c2.csv", "P1", "Desk v3", "Garden"),
    ]
    assert quarantine.count() == 2
    catalog = spark.createDataFrame([("P1", "Desk", "Office"), ("P1", "Desk", "office"), ("P5", "Pen", "Office")], "ProductID string, ProductName string, Category string")
    merged = sorted(tuple(r) for r in landing.catalog_upsert(catalog, files).collect())
    assert merged == [("000044", "Legacy ", None), ("P1", "Desk v3", "Garden"), ("P2", 'Say "hi"', None), ("P5", "Pen", "Office")]


def _brute_records(path, layout, body):
    """(records, valid records, unparseable) of one landed file by the stated rules."""
    if layout == "json_lines":
        texts = [ln[:-1] if ln.endswith("\r") else ln for ln in body.split("\n")]
        items = [t for t in texts if t.strip() != ""]
        return len(items), [r for r in (_record(t) for t in items) if r is not None], False
    try:
        arr = json.loads(body, object_pairs_hook=_pairs)
    except ValueError:
        return None, [], True
    if not isinstance(arr, list):
        return None, [], True
    return len(arr), [r for r in (_record_obj(x) for x in arr) if r is not None], False


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_file_report_duplicates_and_late_records(spark, data_root, scale):
    files = spark.read.parquet(os.path.join(data_root, scale, "order_files.parquet"))
    rows = files.collect()
    first_seen = {}
    for r in rows:
        first_seen[r.body] = min(first_seen.get(r.body, r.written_at), r.written_at)
    report = {r.path: r for r in landing.landing_file_report(files).collect()}
    copies, late = Counter(), Counter()
    for r in rows:
        n, valid, broken = _brute_records(r.path, r.layout, r.body)
        got = report[r.path]
        assert got.Unparseable == broken
        assert (got.Records, got.Valid) == (n, len(valid))
        assert got.Invalid == (None if n is None else n - len(valid))
        assert got.Redelivered == (r.written_at > first_seen[r.body])
        for rec in valid:
            copies[tuple(repr(rec[k]) for k in ("OrderID", "CustomerID", "Products", "Quantities", "PriceMap", "OrderDate"))] += 1
            day = rec["OrderDate"]
            try:
                ok = day is not None and len(day) == 10 and day[4] == "-" and day[7] == "-" and day[:4].isdigit()
                lag = (r.written_at.date() - datetime.date.fromisoformat(day)).days if ok else None
            except ValueError:
                lag = None
            if lag is not None and lag >= 3:
                late[(r.path, rec["OrderID"], lag)] += 1
    dup_counts = sorted(c for c in copies.values() if c >= 2)
    assert sorted(r.Copies for r in landing.landed_duplicate_records(files).collect()) == dup_counts
    assert Counter((r.path, r.OrderID, r.LagDays) for r in landing.late_arrivals(files).collect()) == late


# Made-up records with a number, boolean, object or list where text is declared.
NOT_TEXT_RECORDS = [
    '{"OrderID": 12}', '{"OrderID": "12"}', '{"CustomerID": true}', '{"OrderDate": {"d": 1}}',
    '{"OrderDate": ["2025-01-01"]}', '{"Products": ["a", 1]}', '{"Products": ["a", null, "b,1", "c\\\\"]}',
    '{"Products": [true]}', '{"Products": [{"x": 1}]}', '{"Products": [["a"]]}', '{"OrderID": null, "Products": null}',
    '{"Coupon": {"OrderID": 5}, "OrderID": "O1"}', '{"OrderID" : "O2", "Products" : [ "P1" , "P2" ]}',
]


def test_values_that_are_not_text_make_records_invalid(spark):
    body = "\n".join(NOT_TEXT_RECORDS) + "\n"
    files = spark.createDataFrame([("n.jsonl", "json_lines", T0, body)], ORDER_FILE_SCHEMA)
    valid, _ = landing.order_files_ingest(files)
    assert spark_valid_records(valid) == brute_valid_records([("n.jsonl", "json_lines", body)])
    assert valid.count() == 5


def test_typed_scan_nulls_only_the_mistyped_field(spark):
    body = '{"OrderID": 12, "CustomerID": "C1", "Products": ["P1", 2], "OrderDate": "2025-01-01"}\n'
    files = spark.createDataFrame([("m.jsonl", "json_lines", T0, body)], ORDER_FILE_SCHEMA)
    (row,) = landing.json_typed_scan(files).collect()
    assert row.corrupt and row.OrderID is None and row.Products is None
    assert (row.CustomerID, row.OrderDate) == ("C1", "2025-01-01")


def test_unparseable_file_is_quarantined_whole(spark):
    files = spark.createDataFrame(MADE_UP_FILES, ORDER_FILE_SCHEMA)
    _, quarantine = landing.order_files_ingest(files)
    (row,) = quarantine.where("reason = 'unparseable_file'").collect()
    assert row.path == "c.json" and row.raw == MADE_UP_FILES[2][3] and row.rec is None


def test_only_whole_standard_json_values_are_accepted(spark):
    # Made-up records, most of them deliberately malformed.
    bad = ['{"OrderID":"a"} xyz', '{"OrderID":"a"}{"OrderID":"b"}', "{'OrderID':'a'}", '{"Quantities":[NaN]}', '{"OrderID":"a"},"s":{}', '{"\\u004FrderID":7}']
    good = ['{"OrderID":"a"}', ' {"OrderID":"a","Products":["x, y]}"]} ']
    files = spark.createDataFrame([(f"f{i}", "json_lines", text) for i, text in enumerate(bad + good)], "path string, layout string, body string")
    parsed = landed.parsed_order_files(files.withColumn("written_at", F.current_timestamp()))
    assert {r.path for r in parsed.where("valid").collect()} == {f"f{i}" for i in range(len(bad), len(bad + good))}
    array = spark.createDataFrame([("a", "json_one_line", '[{"OrderID":"a"}] junk')], "path string, layout string, body string")
    assert landed.parsed_order_files(array.withColumn("written_at", F.current_timestamp())).where("valid").count() == 0


def test_number_words_are_text_and_the_last_repeat_of_a_field_counts(spark):
    # Made-up records.
    texts = {
        '{"OrderID":"NaN","CustomerID":"Infinity","OrderDate":"-INF"}': ("NaN", None, False),
        '{"OrderID":"a","Products":["x"],"Products":[5]}': ("a", None, True),
        '{"OrderID":"a","Products":[5],"Products":["x"]}': ("a", ["x"], False),
        '{"OrderID":"a"} xyz': (None, None, True),
        '{"OrderID":"a","x":[[1],{"b":[{}]}]}': ("a", None, False),
        '{"OrderID":"a"}] xyz': (None, None, True),
        '{"OrderID":"a"},{"b":1}': (None, None, True),
        '{"OrderID":"a","x":NaN}': (None, None, True),
    }
    files = spark.createDataFrame([(text, "json_lines", None, text) for text in texts], ORDER_FILE_SCHEMA)
    got = {r.path: (r.OrderID, r.Products, r.corrupt) for r in landing.json_typed_scan(files).collect()}
    assert got == texts
