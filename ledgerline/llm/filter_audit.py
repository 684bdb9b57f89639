"""How filters interact: what each one removes in every order in which they could be applied.

A document's outcome depends only on the set of filters it fails, its mask. Every mask is mapped to one wide integer
with a field for each step of each order (and one for the document itself), 1 where a document of that mask is removed.
Adding the integers of a part of the corpus counts all steps at once. Fields are 64 bits wide, more than any table has
rows, so none ever runs over into the next. All other figures follow from these counts: a filter that comes first
removes all that fail it, one that comes last only what no other removes.
"""

from __future__ import annotations

from functools import cache, reduce
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import staged

FILTERS = "ABCDE"
STEPS = [(order, step) for order in permutations(FILTERS) for step in range(len(FILTERS))]
FIELD_BITS = 64
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at a text alone, as conditions to fail them."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        "C": capitals * 100 > F.length(text) * 10,
        "D": text.rlike("[#$%&*|]"),
    }


def failed_filters(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``, ``lang``): ``doc_id``, ``part`` and ``mask``, the filters it fails.

    Bit n of the mask stands for the n-th filter. The last one is failed by texts that a smaller ``doc_id`` has too;
    rows without an id never fail it.
    """
    text = F.coalesce("text", F.lit(""))
    bits = [failed.cast("int") * (1 << FILTERS.index(name)) for name, failed in text_failures(text).items()]
    facts = staged(docs.select(F.col("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
                               reduce(Column.__add__, bits).alias("mask"),
                               F.unhex(F.sha2(text, 256)).alias("digest")), "filter_outcomes")
    shared = facts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copied = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    return facts.join(shared, "digest", "left").select(
        "doc_id", "part", (F.col("mask") + copied.cast("int") * (1 << FILTERS.index("E"))).alias("mask"))


@cache
def packed_outcomes() -> list[int]:
    """For each mask the wide integer of its outcomes: field n is step n, the field after the last is the document."""
    packed = []
    for mask in range(1 << len(FILTERS)):
        failed = {name for n, name in enumerate(FILTERS) if mask >> n & 1}
        total = 1 << FIELD_BITS * len(STEPS)
        for n, (order, step) in enumerate(STEPS):
            if order[step] in failed and not failed.intersection(order[:step]):
                total |= 1 << FIELD_BITS * n
        packed.append(total)
    return packed


def unpacked(total: int) -> list[int]:
    """The counts in the fields of a sum of packed outcomes."""
    data = total.to_bytes((len(STEPS) + 1) * FIELD_BITS // 8, "little")
    return [int.from_bytes(data[at:at + FIELD_BITS // 8], "little") for at in range(0, len(data), FIELD_BITS // 8)]


def _report(key: tuple[str], counts: pd.DataFrame) -> pd.DataFrame:
    everything = good = toxic = 0
    for row in counts.itertuples():
        amount = int(row.documents) * packed_outcomes()[row.mask]
        everything += amount
        good += amount * bool(row.good)
        toxic += amount * bool(row.toxic)
    (*removed, documents), good_lost, toxic_lost = unpacked(everything), unpacked(good), unpacked(toxic)
    failing, alone, shares = {}, {}, dict.fromkeys(FILTERS, 0)
    for (order, step), count in zip(STEPS, removed):
        shares[order[step]] += count
        if step == 0:
            failing[order[step]] = count
        if step == len(FILTERS) - 1:
            alone[order[step]] = count
    out, left = [], documents
    for n, (order, step) in enumerate(STEPS):
        name = order[step]
        left = (documents if step == 0 else left) - removed[n]
        out.append((key[0], "".join(order), step + 1, left, removed[n], failing[name] - removed[n], alone[name],
                    good_lost[n], toxic_lost[n], shares[name]))
    return pd.DataFrame(out, columns=["part", "filter_order", "step", *COUNTS])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count what each of five filters removes from ``docs`` in all 120 orders, for every language.

    The filters are failed by texts with (A) fewer than 100 words, (B) fewer than 80% distinct words, (C) more than 10%
    capital letters, (D) any of ``#$%&*|``, and (E) a copy with a smaller ``doc_id``. ``labels`` (``doc_id``,
    ``quality``, ``toxic``) marks good and toxic documents; a document with several labels counts if any marks it.

    Returns for each ``part`` (language; NULL is empty), ``filter_order`` and ``step`` (1 to 5): ``kept`` after the step,
    ``removed`` in it, ``redundant`` (fail its filter, removed earlier), ``unique_fails`` (fail no other filter),
    ``good_lost`` and ``toxic_lost`` (removed here), and ``shapley``, the filter's removals over all orders. Every part
    has all 600 rows, zeros included. NULL texts are empty, repeated rows count each, and an empty table has no parts.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = [F.coalesce(mark, F.lit(False)).alias(mark) for mark in ("good", "toxic")]
    counts = (failed_filters(docs).join(marks.where("good or toxic"), "doc_id", "left").select("part", "mask", *known)
              .groupBy("part", "mask", "good", "toxic").agg(F.count("*").alias("documents")))
    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS)
    return counts.groupBy("part").applyInPandas(_report, schema)
