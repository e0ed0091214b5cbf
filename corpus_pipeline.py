"""From raw documents to packed training sequences, stage by stage.

Each stage works on all documents that the one before kept, and its result is
written before the next one starts, so a lost executor costs at most the work
of one stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelens.llm.byte_language import in_a_language
from sitelens.llm.harmonic_packing import packed
from sitelens.llm.quality_outliers import without_low_quality
from sitelens.llm.secret_forest import without_secrets
from sitelens.llm.set_sketch import without_near_duplicates
from sitelens.llm.storage import load, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the base limits or are outliers of their group."""
    return without_low_quality(docs)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in none of the corpus's languages."""
    return in_a_language(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in the texts."""
    return without_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenises the documents and packs them into sequences of 2048 tokens."""
    return packed(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("language identification", language_id),
    ("near duplicates", near_dedup),
    ("secret scans", secret_scans),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages over all of ``documents``; returns the packed pieces."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
