"""Extra columns that are named like the operators' own. All rows are made up for the tests."""

from pyspark.sql import functions as F

import corpus_pipeline
from cartwheel.llm import jobs
from cartwheel.sinks import new_table_path

TEXTS = [f"document {i} tells of {i * 7} things that happened on day {i} in town {i * 3}" for i in range(20)]


def test_packing_and_mixing_with_clashing_columns(spark):
    rows = [(i, text, "abc"[i % 3], i, "x") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, component_id int, mix string")
    folder = new_table_path(spark, "clashing")
    docs.write.parquet(f"{folder}/documents.parquet")
    packed = jobs.packed_sequences(spark, folder)
    assert packed.agg(F.sum("n_words")).first()[0] == sum(len(text.split()) for text in TEXTS)
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} <= set(rows)
