"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the
one before it kept.  ``run`` writes every stage's result as Parquet in the
session's shared folder and reads it back, so a lost executor costs at most one
stage's tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import best_fit_packing, compression_bands, hash_mix, jobs, line_quality, prefix_join
from cartwheel.sinks import materialize
from cartwheel.sources.tables import load_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the line classifier finds bad."""
    return line_quality.good_documents(docs, jobs.training_labels(spark, sf_dir))


def keep_compressible(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are repetitive, incompressible or too short."""
    return compression_bands.accepted_documents(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return prefix_join.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for: never, once or twice."""
    # Longer than any column's name, so none clashes with it.
    plan = "mix".ljust(max(map(len, docs.columns)) + 1, "_")
    mixed = hash_mix.mixed_documents(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE, mix_col=plan)
    copies = F.array_repeat(F.lit(1), F.col(f"{plan}.copies").cast("int"))
    return mixed.select(*[F.col(f"`{name}`") for name in docs.columns], F.explode(copies).alias(plan)).drop(plan)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return best_fit_packing.packed_documents(docs)


STAGES = [
    ("quality_classifier", keep_good),
    ("quality_rules", keep_compressible),
    ("near_duplicates", keep_distinct),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
