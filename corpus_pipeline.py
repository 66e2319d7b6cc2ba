"""Pipeline from raw documents to training sequences: quality filtering, exact and near deduplication, mixing, packing.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` holds the corpus tables. Every stage except the last preserves the schema of ``docs``, whatever its columns.
Null text is treated as empty throughout, and empty input yields no sequences; see the operators for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from railcast.llm.exact_dedup import drop_exact_duplicates
from railcast.llm.mixing import mix_sources
from railcast.llm.near_dedup import drop_near_duplicates
from railcast.llm.quality import drop_low_quality
from railcast.llm.queries import (
    MIN_QUALITY,
    MIXTURE,
    build_packing_layout,
    train_quality_model,
    read_table,
)
from railcast.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir), MIN_QUALITY)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their id."""
    return mix_sources(docs, MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including repeats, into training sequences. Return one row per document chunk."""
    return build_packing_layout(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
