"""From raw documents to packed training sequences.

Each stage takes all documents that the one before kept and writes what it keeps
as Parquet in the folder that the executors share, so a lost executor or a
failed stage costs no earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import contamination, lines, packing, quality, similar
from tessera.llm.storage import DOCUMENTS, saved, table
from tessera.llm.tokens import read_model
from tessera.session import ship_package


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or lie far outside their group."""
    ship_package(spark)
    return quality.keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out lines that repeat earlier ones; documents stay, even if nothing is left of them."""
    return lines.clean_documents(docs)


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    ship_package(spark)
    return similar.one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return contamination.without_items(docs, table(spark, sf_dir, "benchmark"))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    ship_package(spark)
    return packing.pack_documents(docs, read_model(packing.TOKENIZER))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", jaccard_join),
    ("benchmark decontamination", decontamination),
    ("best-fit packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents table through all stages."""
    docs = table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
