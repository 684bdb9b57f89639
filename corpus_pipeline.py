"""From raw documents to packed training sequences: rejects poor text, removes copies, mixes sources and packs.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the corpus tables, and works on all rows that the
stage before has kept. All but the last return documents with their columns. NULL texts count as empty ones, repeated
rows as copies, and an empty table passes through as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import exact_dedup, mixing, near_dedup, packing, quality, queries
from ledgerline.llm.common import staged


def reject_poor_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    return quality.keep_good(docs, queries.quality_model(docs, queries.read_table(spark, folder, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents in an order in which every stretch holds the sources in their target shares."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token pieces with their places in training sequences, which follow the order of the mix.

    Spark writes a sorted table to numbered files and reads them in any order, so the rows are sorted by their place in
    the files again.
    """
    return packing.pack_documents(docs.orderBy("_metadata.file_path", "_metadata.row_index"), queries.ranks_file())


STAGES = [
    ("quality", reject_poor_text),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``, each written as Parquet before the next reads it."""
    docs = queries.read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus_{name}")
    return docs
