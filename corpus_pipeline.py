"""From raw documents to packed training sequences, stage by stage.

Each stage works on what the one before kept.  Between stages the documents are
written as Parquet, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.config import new_run_folder
from lendlake.llm import byte_cnn, exact_dedup, jaccard_join, packing, ppm_language
from lendlake.llm.tables import read, stored
from lendlake.llm.words import vocabulary


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that a network trained on the labels finds poor."""
    return byte_cnn.good_documents(docs, byte_cnn.fit(docs, read(spark, folder, "labels")))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents without letters or in none of the corpus's languages."""
    return ppm_language.recognised_documents(docs, ppm_language.fit(docs, F.lit(True)))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of all documents with the same text."""
    return exact_dedup.first_copies(docs, new_run_folder(spark, "without-copies"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return jaccard_join.one_of_each(docs, new_run_folder(spark, "without-near-copies"))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every token of the remaining documents in a sequence."""
    return packing.packed(docs, new_run_folder(spark, "training-sequences"), vocabulary("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", good_quality),
    ("language ID", known_language),
    ("exact dedup", without_copies),
    ("near duplicates", without_near_copies),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the last result."""
    docs, root = read(spark, folder, "documents"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, folder), f"{root}/stage-{number}")
    return docs
