"""The corpus operators applied to the tables of a folder: ``documents``, ``labels`` and ``pages``.

Every function takes ``(spark, folder)``, reads whole tables and returns the operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (exact_dedup, fill_in_middle, filter_audit, fingerprints, html_text, licenses, line_dedup,
                            mixing, near_dedup, packing, quality, warc)
from ledgerline.session import run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the copy that stays, equal apart from white space."""
    return exact_dedup.exact_groups(read_table(spark, folder, "documents")).drop("key", "key2")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document its group of near copies."""
    return near_dedup.near_groups(read_table(spark, folder, "documents")).drop("key", "key2")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For each document its slot in a mix of all sources by the square root of their volumes."""
    return mixing.mix_schedule(read_table(spark, folder, "documents")).select(
        "doc.doc_id", "source", "block", "slot", "release_slot", "deadline_slot")


def ranks_file() -> str:
    """The byte-level BPE ranks in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of at most 1024 ids."""
    return packing.pack_documents(read_table(spark, folder, "documents"), ranks_file())


def document_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, with their likeness."""
    return fingerprints.version_fingerprints(read_table(spark, folder, "documents"))


def _held_out() -> Column:
    """One document in four, by its id, is never learned from, so that scores can be tested on it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.AttentionModel | None:
    """The quality model, fitted to the labels of documents that are not held out."""
    return quality.train_quality(docs, labels.where(~_held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, and whether it is good enough to keep."""
    docs = read_table(spark, folder, "documents")
    scores = quality.score_quality(docs, quality_model(docs, read_table(spark, folder, "labels")))
    return scores.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page."""
    return html_text.extract_main_text(read_table(spark, folder, "pages"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files and list the records as read back."""
    archive = run_folder(spark, "web_archive")
    manifest = warc.write_archives(read_table(spark, folder, "pages"), archive)
    return warc.read_archives(spark, archive, manifest, payloads=False).drop("payload")


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """License statements found in each document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each page without those that are boilerplate on its host."""
    pages = read_table(spark, folder, "pages").select(
        "page_id", line_dedup.site_of(F.col("url")).alias("site"), line_dedup.page_lines(F.col("html")).alias("text"))
    return line_dedup.drop_boilerplate_lines(pages)


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents rearranged for filling in a middle, as digests of the output and of the text rebuilt from it."""
    cut = fill_in_middle.fill_in_middle(read_table(spark, folder, "documents"))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored, 256).alias("restored_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes in every order of them, by language."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
