"""Helpers shared by the corpus operators: written intermediate tables and vectorised word scanning."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import run_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    The table cuts the lineage: later passes neither recompute it nor depend on an executor that may be lost, and
    non-deterministic columns (row numbers, partition ids) keep their values.
    """
    path = f"{run_folder(df.sparkSession, name)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_keys(docs: DataFrame) -> list[Column]:
    """``key`` and ``key2``: two 64-bit hashes of a row's ``doc_id`` and ``text`` that find the row again."""
    doc_id, text = docs["doc_id"], docs["text"]
    return [F.xxhash64(doc_id, text).alias("key"), F.xxhash64(text, doc_id).alias("key2")]


def matching_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a key among ``keys``, as ``doc``, ``key`` and ``key2``; repeated rows come once."""
    once = Window.partitionBy("key", "key2").orderBy("key")
    return (docs.select(F.struct("*").alias("doc"), *row_keys(docs)).join(keys.select("key", "key2"), ["key", "key2"])
            .withColumn("nth", F.row_number().over(once)).where("nth = 1").drop("nth"))


# Borders of id ranges come from about this many ids; a range is one of at most a twentieth as many.
SAMPLE_IDS = 200_000


def in_id_ranges(rows: DataFrame, ids: str, tie: Column, size: int, output: str) -> DataFrame:
    """Number ranges of ids of about ``size`` rows each from 0 up, and add each row's as column ``output``.

    The borders are ids themselves, of which a hash chooses a bounded sample. So gaps and outlying ids don't matter, and
    the same table always has the same ranges. Rows with a NULL id come before all others, dealt by falling ``tie``, a
    64-bit hash.
    """
    count, known = rows.agg(F.count("*"), F.count(ids)).first()
    step = known // SAMPLE_IDS + 1
    sample = sorted(r[0] for r in rows.where(F.pmod(F.xxhash64(ids), F.lit(step)) == 0).select(ids).where(
        F.col(ids).isNotNull()).collect())
    ranges = min(known // size + 1, SAMPLE_IDS // 20)
    borders = sorted({float(sample[len(sample) * n // ranges]) for n in range(1, ranges)}) if sample else []
    nulls = (count - known) // size + 1 if count > known else 0
    share = tie.cast("double") / F.lit(2.0 ** 64) + 0.5
    late = F.lit(nulls - 1) - F.least(F.floor(share * nulls), F.lit(nulls - 1))
    if borders:
        found = Bucketizer(splits=[-math.inf, *borders, math.inf], inputCol="_id", outputCol="_range", handleInvalid="keep")
        rows = found.transform(rows.withColumn("_id", F.col(ids).cast("double")))
    else:
        rows = rows.withColumns({"_id": F.lit(0), "_range": F.lit(0)})
    return rows.withColumn(output, F.when(F.col(ids).isNull(), late).otherwise(
        F.col("_range") + nulls).cast("int")).drop("_id", "_range")


# --- words of UTF-8 text, over whole Arrow columns -------------------------------------------------------------

# Bytes of words after lower-casing A-Z: digits, letters and every byte of a character above U+007F; others are 0.
WORD_BYTES = np.zeros(256, np.uint8)
WORD_BYTES[48:58] = np.arange(48, 58)
WORD_BYTES[97:123] = WORD_BYTES[65:91] = np.arange(97, 123)
WORD_BYTES[128:] = np.arange(128, 256)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNDO = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}
# Texts are worked on in blocks of this many bytes; each takes about 45 bytes of memory for one of text.
BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on every other (splitmix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    """Powers of ``base``; tables for blocks of the usual size are kept, longer ones are not."""
    known = _powers.get(int(base))
    if known is None or len(known) < size:
        known = np.full(max(size, BLOCK_BYTES + 2), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if size <= BLOCK_BYTES + 2:
            _powers[int(base)] = known
    return known[:size]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each row; NULL counts as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind, len(texts) + 1, texts.offset * np.dtype(kind).itemsize).astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8))[at[0]:at[-1]], at - at[0]


def row_blocks(texts: pa.Array, size: int = BLOCK_BYTES, rows: int = 1 << 30) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into slices of about ``size`` bytes (a longer text stands alone) to bound memory."""
    if not len(texts):
        return
    _, at = text_buffer(texts)
    start = 0
    while start < len(texts):
        end = min(start + rows, max(start + 1, int(np.searchsorted(at, at[start] + size, "right")) - 1))
        yield start, texts.slice(start, end - start)
        start = end


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word of a string column in order: its row, its first byte, and a 64-bit hash of its lower-case form."""
    data, at = text_buffer(texts)
    low = WORD_BYTES[data]
    inside = np.zeros(len(data) + 1, bool)
    np.not_equal(low, 0, out=inside[:-1])
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[at] = False  # a word never runs on into the next row
    first = np.flatnonzero(inside & ~before)
    breaks = ~inside
    breaks[at] = True
    stops = np.flatnonzero(breaks)
    last = stops[np.searchsorted(stops, first, "right")]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[low] * _power_table(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[last] - sums[first]) * _power_table(_UNDO, len(data) + 1)[first] + _BASE)
    return np.searchsorted(at, first, "right") - 1, first, hashes
