"""Entry points: each job applies one operator to a table of a folder.

Every job takes ``(spark, base_dir)``, reads its whole table and returns one
row per input row unless it says otherwise.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import (
    best_fit_packing,
    centroid_clusters,
    compression_bands,
    context_mixing,
    hash_mix,
    line_quality,
    prefix_join,
    pstable_neighbours,
    url_models,
    web_archives,
    wrapper_extraction,
)
from cartwheel.sources.tables import load_table

#: Sites and sections with a known verdict; the longest fitting rule counts.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold for held-out checks, from the CRC-32 of its id written as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def filtered_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_models.judged_urls(load_table(spark, base_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return wrapper_extraction.extracted_pages(load_table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from every document."""
    mixed = hash_mix.mixed_documents(load_table(spark, base_dir, "documents").select("doc_id", "text", "source"), SOURCE_WEIGHTS, MIX_SHARE)
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")


def compression_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word and repetition counts of every document, and whether the quality rules keep it."""
    docs = load_table(spark, base_dir, "documents")
    return docs.select("doc_id", compression_bands.text_verdict(F.col("text")).alias("v")).select("doc_id", "v.*")


def near_duplicate_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return prefix_join.near_duplicate_texts(load_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training sequence of every piece of every document; near duplicates never share one."""
    # Ids may repeat or be null; rows that agree in id and text are in one group anyway.
    docs = load_table(spark, base_dir, "documents").select("doc_id", "source", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    groups = prefix_join.near_duplicate_texts(docs, "row_key").groupBy("row_key").agg(F.min("component_id").alias("component_id"))
    return best_fit_packing.packed_documents(docs.join(groups, "row_key"), F.col("component_id"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return pstable_neighbours.near_duplicate_vectors(load_table(spark, base_dir, "embeddings"))


def training_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality labels that a classifier may learn from; every fifth document is held out."""
    return load_table(spark, base_dir, "labels").where(fold(F.col("doc_id"), 5) != 0).select("doc_id", "quality")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = load_table(spark, base_dir, "documents")
    model = line_quality.train_line_model(docs, training_labels(spark, base_dir))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), line_quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= line_quality.MIN_SCORE).cast("int"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language-model score of every document; every seventh document is held out."""
    return context_mixing.scored_documents(load_table(spark, base_dir, "documents"), fold(F.col("doc_id"), 7) == 2)


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's cluster by k-means; the first centroids are drawn by a hash of the id."""
    draw = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    return centroid_clusters.clustered(load_table(spark, base_dir, "embeddings"), draw, k=8, rounds=10, scale=1024, width=64)


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page to web archives and list the records read back."""
    return web_archives.archived_pages(load_table(spark, base_dir, "pages"))
