"""Erasing a customer from landed files. The hand-written records are made up for the tests."""

import json
import os

import pandas as pd
import pytest

from cartwheel import jobs
from cartwheel.plans import erasure

ID = "C1"
MINE, ESCAPED, OTHER = '{"CustomerID":"C1","Quantities":["x"]}', '{"CustomerID":"\\u00431"}', '{"OrderID": "about C1", "CustomerID": "C10", "n": 1.50}'


def test_lines_go_with_their_ends():
    body = f"{OTHER}\r\n{MINE}\r\n\r\n{ESCAPED}\n{OTHER}\n{{\"CustomerID\":\"C1\",\n\"other\"\n{MINE}"
    assert erasure.erase_lines(body, ID) == (f"{OTHER}\r\n\r\n{OTHER}\n\"other\"\n", 4)
    for untouched in ("", "\n", OTHER, f"{OTHER}\n"):
        assert erasure.erase_lines(untouched, ID) == (untouched, 0)


def test_elements_go_and_the_rest_stays_as_written():
    assert erasure.erase_elements(f" [ {OTHER} ,\n {MINE}, {OTHER}, {ESCAPED} ]\n", ID) == (f" [ {OTHER} , {OTHER}]\n", 2)
    assert erasure.erase_elements(f"[{MINE}]", ID) == ("[]", 1)
    assert erasure.erase_elements(f"[{MINE}, {{", ID) == ("", 1)
    for untouched in ("", "[]", " [ ] ", f"[{OTHER}, [1], null]", "[{", '{"CustomerID":"C10"}'.replace("C10", "C2")):
        assert erasure.erase_elements(untouched, ID) == (untouched, 0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nothing_of_the_customer_is_left(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    before = {r.path: r for r in spark.read.parquet(os.path.join(base, "order_files.parquet")).collect()}
    erased = jobs.customer_erasure(spark, base)
    after = {r.path: r for r in erased.collect()}
    assert set(after) == set(before) and sum(r.Erased for r in after.values()) > 0
    for path, row in after.items():
        assert (row.layout, row.written_at) == (before[path].layout, before[path].written_at)
        assert row.Erased > 0 or row.body == before[path].body
        assert f'"{jobs.ERASED_CUSTOMER}"' not in row.body
        if row.layout != "json_lines" and row.Erased and row.body:
            old = json.loads(before[path].body)
            assert json.loads(row.body) == [o for o in old if o.get("CustomerID") != jobs.ERASED_CUSTOMER]
    again = erasure.erased_order_files(erased, jobs.ERASED_CUSTOMER).collect()
    assert {r.path: (r.body, r.Erased) for r in again} == {path: (r.body, 0) for path, r in after.items()}


def test_python_gets_few_texts_at_a_time(spark, tmp_path, monkeypatch):
    spark.range(5_000).selectExpr("string(id) AS path", "'text' AS body").coalesce(1).write.parquet(f"{tmp_path}/order_files.parquet")
    spark.createDataFrame([("O1", "C2")], "OrderID string, CustomerID string").write.parquet(f"{tmp_path}/order_docs.parquet")

    def batch_sizes(files, customer):
        return files.mapInPandas(lambda batches: (pd.DataFrame({"texts": [len(batch)]}) for batch in batches), "texts long")

    monkeypatch.setattr(erasure, "erased_order_files", batch_sizes)
    sizes = [row.texts for row in jobs.customer_erasure(spark, str(tmp_path)).collect()]
    assert sum(sizes) == 5_000 and max(sizes) <= 1_000
