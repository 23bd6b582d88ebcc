"""JSON round trip, and the readers' layout and corruption behaviour."""

import os
import tempfile

from pyspark.sql import functions as F

from cartwheel.sources import files
from cartwheel.sources.schemas import ORDER_FIELDS, ORDER_SCHEMA
from tests.oracle import rows


def _multiset(df):
    return rows(df.select(*ORDER_FIELDS).collect())


def test_roundtrip_keeps_every_row(spark, data_root):
    orders = spark.read.parquet(os.path.join(data_root, "odd", "order_docs.parquet")).select(*ORDER_FIELDS)
    # Made-up rows with trailing spaces, nulls, empty collections and non-ASCII text.
    edge = spark.createDataFrame(
        [("O1 ", "C1", ["P1", None], [1, None], {"P1": None, "P2": 5}, "2025-01-01"),
         (None, None, [], [], {}, None), ("Ö", "C2", None, None, None, " 2025/01/02 ")],
        ORDER_SCHEMA,
    )
    source = orders.unionByName(edge)
    folder = tempfile.mkdtemp(prefix="roundtrip-")
    pretty, lines = files.json_roundtrip(source, folder + "/out")
    want = _multiset(source)
    for back in (pretty, lines):
        collected = back.collect()
        assert not any(r.corrupt for r in collected)
        assert rows([r[:6] for r in collected]) == want


def test_json_files_are_smaller_than_their_text(spark, data_root):
    orders = spark.read.parquet(os.path.join(data_root, "sf0.01", "order_docs.parquet")).select(*ORDER_FIELDS)
    text = orders.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    folder = tempfile.mkdtemp(prefix="sizes-")
    files.json_roundtrip(orders, folder + "/out")
    for layout in ("json_lines", "json_arrays"):
        written = sum(os.path.getsize(os.path.join(folder, "out", layout, name)) for name in os.listdir(os.path.join(folder, "out", layout)))
        assert written < text / 2


def test_layout_must_match(spark):
    folder = tempfile.mkdtemp(prefix="layouts-")
    # A made-up pretty-printed file with one mistyped quantity.
    with open(os.path.join(folder, "pretty.json"), "w") as fh:
        fh.write('[\n  {\n    "OrderID": "O1",\n    "Quantities": [1]\n  },\n  {\n    "OrderID": "O2",\n    "Quantities": [1.5]\n  }\n]\n')
    typed = files.typed_orders_with_flag(spark, folder, multiline=True)
    got = sorted((r.OrderID, r.Quantities, r.corrupt) for r in typed.collect())
    # One mistyped value in a multi-line document marks every row of that file corrupt.
    assert got == [("O1", [1], True), ("O2", None, True)]
    wrong = files.typed_orders_with_flag(spark, folder, multiline=False)
    assert wrong.where(F.col("OrderID").isNotNull()).count() == 0
    inferred = files.read_json_documents(spark, folder)
    assert "OrderID" in inferred.columns


def test_csv_inference(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "boats.csv"), "w") as fh:
        fh.write("id,boat,harbour\n42,Petrel,Kiel\n0305,Skua,Oban\n")
    df = files.read_csv(spark, folder)
    assert dict(df.dtypes)["id"] == "int"
    assert sorted(r.id for r in df.collect()) == [42, 305]


def test_json_lines_read_as_one_document_keeps_only_the_first_record(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    with open(os.path.join(folder, "orders.jsonl"), "w") as fh:
        fh.write('{"OrderID": "O1"}\n{"OrderID": "O2"}\n{"OrderID": "O3"}\n')
    assert sorted(r.OrderID for r in files.read_json_lines(spark, folder, ORDER_SCHEMA).collect()) == ["O1", "O2", "O3"]
    assert [r.OrderID for r in files.read_json_documents(spark, folder, ORDER_SCHEMA).collect()] == ["O1"]


def test_inferred_read_keeps_case_variant_keys_and_sets_aside_repeated_ones(spark):
    # Made-up files: a repeated key, case-variant keys, a one-line array, a cut-off record.
    lines = tempfile.mkdtemp(prefix="infer-lines-")
    with open(os.path.join(lines, "a.jsonl"), "w") as fh:
        fh.write('{"OrderID":"a","PriceMap":{"P1":1,"P1":2}}\n{"OrderID":"b","PriceMap":{"P1":1,"p1":2}}\n\n')
        fh.write('[{"OrderID":"c"},{"OrderID":"d"}]\n{"OrderID": "e", "Products": ["x"\n')
    df = files.read_json_inferred(spark, lines, multiline=False)
    got = {r.OrderID: r for r in df.collect() if r.OrderID}
    assert sorted(got) == ["b", "c", "d"]
    assert (got["b"].PriceMap.P1, got["b"].PriceMap.p1) == (1, 2)
    assert df.where(F.col("_corrupt_record").isNotNull()).collect()[0] is not None
    assert len([r for r in df.collect() if r._corrupt_record is not None]) == 2

    pretty = tempfile.mkdtemp(prefix="infer-pretty-")
    with open(os.path.join(pretty, "p.json"), "w") as fh:
        fh.write('[\n {\n  "OrderID": "x",\n  "Quantities": [1, 2]\n },\n {"OrderID": "y"}\n]\n')
    with open(os.path.join(pretty, "q.json"), "w") as fh:
        fh.write('[\n {\n  "OrderID": "z",\n')
    rows_back = files.read_json_inferred(spark, pretty, multiline=True).collect()
    assert sorted(r.OrderID for r in rows_back if r.OrderID) == ["x", "y"]
    assert [r for r in rows_back if r.OrderID is None][0]._corrupt_record.startswith("[")


def test_combine_by_name_widens_conflicting_types_to_text(spark):
    ints = spark.createDataFrame([(44, "a")], "ProductID bigint, ProductName string")
    texts = spark.createDataFrame([("P800003", "Toys")], "ProductID string, Category string")
    rows_back = sorted(files.combine_by_name([ints, texts]).collect(), key=repr)
    assert [tuple(r) for r in rows_back] == [("44", "a", None), ("P800003", None, "Toys")]


def test_one_stray_value_leaves_the_other_records_typed(spark):
    # Made-up records: one is a bare number.
    records = spark.createDataFrame([('{"OrderID":"a"}',), ("42",), ('{"OrderID":"b"}',)], "record string").withColumn("_raw", F.col("record"))
    back = files.infer_json_records(records).collect()
    assert sorted((r.OrderID or "", r._corrupt_record or "") for r in back) == [("", "42"), ("a", ""), ("b", "")]


def test_csv_variants_keep_ids_as_written(spark):
    folders = []
    for name, text in (("a", "ProductID,ProductName\n000001,Dinghy\n"), ("b", "ProductName,ProductID\nSail,P800001\n")):
        folders.append(tempfile.mkdtemp(prefix=f"variant-{name}-"))
        with open(os.path.join(folders[-1], "x.csv"), "w") as fh:
            fh.write(text)
    assert sorted(r.ProductID for r in files.read_csv_variants(spark, folders).collect()) == ["000001", "P800001"]


def test_objects_with_many_keys_become_maps(spark):
    # Made-up records: prices by product, and an address with the same fields each time.
    texts = [f'{{"id":{i},"prices":{{"p{i}":{i},"q{i}":null}},"at":{{"city":"x","no":{i}}},"odd key":[{{"a":1}}]}}' for i in range(100)] + ['{"id":7,"prices":null}']
    back = files.infer_json_records(spark.createDataFrame([(t, t) for t in texts], "record string, _raw string"))
    types = dict(back.dtypes)
    assert types["prices"] == "map<string,bigint>" and types["at"] == "struct<city:string,no:bigint>" and types["odd key"] == "array<struct<a:bigint>>"
    got = {r.id: r.prices for r in back.where("at IS NOT NULL").collect()}
    assert got == {i: {f"p{i}": i, f"q{i}": None} for i in range(100)}
