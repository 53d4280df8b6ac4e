"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the raw table directory. All
stages except the last preserve the document columns. Handling of null, empty and duplicate rows
is documented on the operator that each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import read_corpus_table, materialize
from shoplens.llm.credentials import REDACTED, redact
from shoplens.llm.decontamination import decontaminate
from shoplens.llm.jaccard import drop_near_duplicates
from shoplens.llm.parity import SimilarityConfig
from shoplens.llm.quality_rules import filter_by_quality
from shoplens.llm.queries import build_packing_manifest


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty or fail the quality rules for their language and source."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact live credentials and recompute ``n_chars`` for the redacted texts."""
    redacted_df = redact(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    redacted_length = F.when(F.col("text").contains(REDACTED), F.length("text"))
    return redacted_df.withColumn("n_chars", F.coalesce(redacted_length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a position in a training sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
