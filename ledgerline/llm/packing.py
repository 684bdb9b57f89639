"""Packing token sequences by cutting-stock column generation.

A document's tokens fill whole sequences first; the rest is an item that shares a sequence with others. The histogram
of item lengths is all the optimiser sees: a linear program chooses how often to use each pattern (a multiset of
lengths that fit together), and a knapsack over its dual prices finds the next pattern that would improve it, until
none does. Rounded down, the patterns take the items in the order of their rank within a length; the few items that
rounding leaves, a number that does not grow with the corpus, are filled in by subset sums.

Sequences keep the order of the documents: every stretch of the documents gets its share of each pattern, and sequences
are numbered by their first piece.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerline.llm.common import staged

SEQUENCE = 1024
GRAIN = 8  # lengths are rounded up to multiples of it for the histogram
END_OF_TEXT = 0
GAP = 1e-3
STRETCHES = 100
SMOOTHING = 0.7  # share of the steadied prices in the next ones; it saves most of the steps
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECES = pa.schema([(name, pa.int64()) for name in (
    "doc_id", "start", "length", "ids_crc32", "doc_tokens", "size", "task", "nth", "place")])


# In a text this string is one token, as the tokenizer file that belongs to the ranks has it.
SPECIAL = "<|endoftext|>"


@functools.cache
def load_encoder(ranks_file: str) -> tiktoken.Encoding:
    """A byte-level BPE encoder from a file of base64 tokens and ranks, with the next free id for ``SPECIAL``."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=_SPLIT, mergeable_ranks=ranks,
                             special_tokens={SPECIAL: len(ranks)})


def best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes 1 to ``len(prices)`` within ``capacity`` (an unbounded knapsack)."""
    value, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        options = prices[:room] + value[room - 1::-1][:len(prices[:room])]
        best = int(np.argmax(options))
        value[room], choice[room] = value[room - 1], 0
        if options[best] > value[room]:
            value[room], choice[room] = options[best], best + 1
    pattern, room = np.zeros(len(prices)), capacity
    while room > 0:
        if choice[room]:
            pattern[choice[room] - 1] += 1
        room -= choice[room] or 1
    return value[capacity], pattern


def optimal_patterns(demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often to use them (fractions) to cut ``demand[i]`` items of size i + 1 from fewest sequences.

    A simplex method over generated columns; it stops within ``GAP`` of the optimum.
    """
    sizes = np.flatnonzero(demand)
    if not len(sizes):
        return []
    fit = capacity // (sizes + 1)
    basis, use = np.diag(fit).astype(float), demand[sizes] / fit
    inverse, steady = np.diag(1.0 / fit), None
    for step in range(20 * len(sizes) + 100):
        prices = np.zeros(len(demand))
        prices[sizes] = inverse.sum(axis=0)
        steady = prices if steady is None else SMOOTHING * steady + (1 - SMOOTHING) * prices
        pattern = best_pattern(steady, capacity)[1]
        if pattern @ prices <= 1 + GAP:  # the steadied prices mislead, so the true ones decide
            steady = prices
            value, pattern = best_pattern(prices, capacity)
            if value <= 1 + GAP:
                break
        column = pattern[sizes]
        change = (inverse * column).sum(axis=1)
        able = change > 1e-9
        ratios = np.where(able, use / np.where(able, change, 1), np.inf)
        out = int(np.argmin(ratios))
        use = np.maximum(use - ratios[out] * change, 0)
        use[out] = ratios[out]
        basis[:, out] = column
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        if step % 100 == 99:
            # One Newton step removes the rounding errors of the updates.
            inverse = 2 * inverse - np.einsum("ij,jk->ik", np.einsum("ij,jk->ik", inverse, basis), inverse)
    patterns = np.zeros((len(sizes), len(demand)))
    patterns[:, sizes] = basis.T
    return list(zip(patterns, use, strict=True))


def filled_pattern(left: Counter[int], capacity: int) -> Counter[int]:
    """Take the largest item of ``left`` and the items that fill the rest of a sequence best."""
    largest = max(size for size, count in left.items() if count)
    chosen, room = Counter([largest]), capacity - largest
    reached, steps = 1, []
    for size in sorted(left, reverse=True):
        for _ in range(min(left[size] - (size == largest), room // size)):
            new = (reached << size) & ~reached & ((2 << room) - 1)
            steps.append((size, new))
            reached |= new
        if reached >> room & 1:
            break
    total = (reached & ((2 << room) - 1)).bit_length() - 1
    for size, new in reversed(steps):
        if new >> total & 1:
            chosen[size] += 1
            total -= size
    return chosen


def plan_sequences(demand: np.ndarray, capacity: int) -> list[tuple[Counter[int], int]]:
    """Whole patterns (size to number) and how often to use each, so that every item of ``demand`` has one place."""
    left = Counter({size + 1: int(count) for size, count in enumerate(demand) if count})
    plan = []
    for pattern, use in optimal_patterns(demand, capacity):
        items = Counter({size + 1: int(n) for size, n in enumerate(pattern) if n})
        times = min([int(use + 1e-6), *(left[size] // n for size, n in items.items())])
        if times:
            plan.append((items, times))
            left.subtract({size: n * times for size, n in items.items()})
    while left := +left:
        items = filled_pattern(left, capacity)
        plan.append((items, 1))
        left.subtract(items)
    return plan


def token_pieces(docs: DataFrame, ranks_file: str, sequence: int = SEQUENCE) -> DataFrame:
    """Encode each text of ``docs`` and cut it into full sequences and a rest.

    Returns per piece ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``size`` (the length in
    grains; for full sequences one more than any rest) and ``task``, ``nth``: its number among those of a size,
    and ``place``, which grows in the order of ``docs``.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = load_encoder(ranks_file), TaskContext.get().partitionId(), Counter()
        rows: list[tuple] = []

        def batch_of() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * len(_PIECES)
            made = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=_PIECES)
            rows.clear()
            return made

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.array([*encoder.encode(text.as_py() or "", allowed_special="all"), END_OF_TEXT], "<u4")
                for start in range(0, len(ids), sequence):
                    piece = ids[start:start + sequence]
                    size = -(-len(piece) // GRAIN) if len(piece) < sequence else sequence // GRAIN + 1
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), size, task,
                                 seen[size], (task << 40) + seen.total()))
                    seen[size] += 1
            yield batch_of()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, from_arrow_schema(_PIECES))


def pattern_places(plan: list[tuple[Counter[int], int]]) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of a size go to which sequences: (size, low, high, number in each sequence, first sequence).

    Each of ``STRETCHES`` stretches takes its share of every pattern, so items of all sizes advance together. There are
    as many rows as stretches and sizes in patterns allow, whatever the corpus holds.
    """
    taken, first, places = Counter(), 0, []
    for stretch in range(STRETCHES):
        for number, (items, times) in enumerate(plan):
            shift = number * 61 % STRETCHES  # patterns that are used once spread over the stretches
            uses = ((stretch + 1) * times + shift) // STRETCHES - (stretch * times + shift) // STRETCHES
            for size, n in items.items() if uses else ():
                places.append((size, taken[size], taken[size] + n * uses, n, first))
                taken[size] += n * uses
            first += uses
    return places


def in_order(sequences: DataFrame) -> DataFrame:
    """Number the rows of ``sequences`` (``sequence``, ``place``) from 0 by ``place``, as ``sequence_id``."""
    rows = staged(sequences.orderBy("place").select(
        "sequence", F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("at")), "sequence_order")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return rows.join(F.broadcast(starts), "part").select("sequence", (F.col("start") + F.col("at")).alias("sequence_id"))


def pack_documents(docs: DataFrame, ranks_file: str, sequence: int = SEQUENCE) -> DataFrame:
    """Pack all texts of ``docs`` (``doc_id``, ``text``) into sequences of at most ``sequence`` tokens.

    Each document is its tokens and an end-of-text id. Returns per piece ``doc_id``, ``start``, ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` (gapless
    from 0). Sequences follow the order of the rows of ``docs``. NULL and empty texts are one end-of-text id; repeated rows are packed as often as they occur; an empty
    table gives no sequences; other columns are ignored.
    """
    pieces = staged(token_pieces(docs, ranks_file, sequence), "token_pieces")
    counts = pieces.groupBy("size", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranked = pieces.join(
        counts.select("size", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), ["size", "task"]
    ).withColumn("rank", F.col("before") + F.col("nth"))

    capacity = sequence // GRAIN
    demand, full = np.zeros(capacity, np.int64), 0
    for size, count in counts.groupBy("size").agg(F.sum("n")).collect():  # a row per size
        if size <= capacity:
            demand[size - 1] = count
        else:
            full = count
    places = pattern_places(plan_sequences(demand, capacity) + ([(Counter([capacity + 1]), full)] if full else []))
    shares = docs.sparkSession.createDataFrame(places, "size long, low long, high long, each long, first long")
    share = F.broadcast(shares.withColumnRenamed("size", "of_size"))
    inside = (F.col("size") == F.col("of_size")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    placed = ranked.join(share, inside).withColumn(
        "sequence", F.col("first") + F.floor((F.col("rank") - F.col("low")) / F.col("each")))
    order = Window.partitionBy("sequence").orderBy("size", "rank").rowsBetween(Window.unboundedPreceding, -1)
    numbers = in_order(placed.groupBy("sequence").agg(F.min("place").alias("place")))
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0))).join(numbers, "sequence").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
