"""Exact de-duplication by a tree merge of sorted digest runs.

Every input partition is a run of (digest, best row) entries. In each round runs exchange entries along a binomial
tree of fan-in ``FAN_IN``: the runs whose numbers agree but for their last four bits meet, and equal digests are
merged to the entry with the best row. Spark sorts each run by digest before and after the exchange, so a group of
copies leaves a task as one entry however many rows it has, and after the last round one run of distinct digests is
left. No text is moved: entries hold a SHA-256, a length and identifiers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import matching_rows, row_keys, staged

FAN_IN = 16


def _bare(text: Column) -> Column:
    """The text without ASCII white space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def exact_groups(docs: DataFrame) -> DataFrame:
    """Group rows of ``docs`` (``doc_id``, ``text``) whose texts are equal apart from white space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the row that stays: most characters, then smallest
    ``doc_id``, NULL last), ``group_size``, ``kept``, ``text_sha256`` of the text without white space, and the
    row's ``key`` and ``key2``. Rows that
    are repeated whole count as copies, and exactly one row of a group is kept. Other columns are ignored; an empty
    table gives an empty result.
    """
    bare = _bare(F.col("text"))
    rows = staged(
        docs.select(
            "doc_id",
            F.unhex(F.sha2(bare, 256)).alias("digest"),
            F.octet_length(bare).alias("size"),
            F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
            *row_keys(docs),
            F.spark_partition_id().alias("run"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digest_runs",
    )
    best = F.struct((-F.col("n_chars")).alias("shortness"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    runs = rows.select("run", "digest", "size", best.alias("best"), F.lit(1).cast("long").alias("copies"))
    left = (rows.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        left = -(-left // FAN_IN)
        # The length is merged on as well: it verifies that equal digests stand for equal texts.
        runs = runs.groupBy(F.floor(F.col("run") / FAN_IN).alias("run"), "digest", "size").agg(
            F.min("best").alias("best"), F.sum("copies").alias("copies"))
        if left == 1:
            break
    copied = runs.where("copies > 1").select("digest", "size", "best", "copies")
    return rows.join(copied, ["digest", "size"], "left").select(
        "doc_id",
        F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "key", "key2",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_groups` keeps, with all their columns."""
    return matching_rows(docs, exact_groups(docs).where("kept")).select("doc.*")
