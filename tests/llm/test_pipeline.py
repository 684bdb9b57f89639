"""The stages from raw documents to packed sequences, each on what the one before has kept."""

from __future__ import annotations

import corpus_pipeline
from ledgerline.llm import exact_dedup, mixing, near_dedup, queries
from ledgerline.session import run_folder


def test_every_stage_works_on_what_the_last_one_kept(spark, sf001):
    docs = queries.read_table(spark, sf001, "documents")
    columns, kept = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{run_folder(spark, name)}/docs"
        stage(spark, docs, sf001).write.parquet(path)
        docs, last = spark.read.parquet(path), docs
        assert docs.columns == columns and docs.exceptAll(last).isEmpty()
        kept.append(docs.count())
    assert kept[0] > kept[1] > kept[2] > kept[3] == kept[4]
    assert exact_dedup.exact_groups(docs).where("not kept").isEmpty() and near_dedup.near_groups(docs).where("not kept").isEmpty()

    packed = corpus_pipeline.pack_sequences(spark, docs, sf001)
    first = {row.doc_id: row.sequence for row in packed.groupBy("doc_id").agg({"sequence_id": "min"}).toDF("doc_id", "sequence").collect()}
    assert len(first) == kept[-1]
    order = [first[row.doc_id] for row in mixing.mixed(docs).select("doc_id").collect()]
    half = len(order) // 2
    assert sum(order[:half]) / half < 0.7 * sum(order[half:]) / (len(order) - half)


def test_odd_rows_pass_through(spark, tmp_path):
    """Made up: rows with NULLs, an empty text, repeats and no labels at all."""
    rows = [(1, None, "en", None, 0), (2, "", None, "a", 0), (3, "a b", "en", "a", 3), (3, "a b", "en", "a", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for name, part in [("some", docs), ("none", docs.limit(0))]:
        part.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/some").collect()
    assert sorted((row.doc_id, row.doc_tokens) for row in packed) == [(1, 1), (3, 3)]
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
