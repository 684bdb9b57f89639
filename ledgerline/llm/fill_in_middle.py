"""Fill-in-the-middle training texts, cut by a pipeline of Arrow functions.

Texts are split into units, runs of Latin letters or single other characters, as lists of one flat column. Every unit
gets its ordinal within its text; two cuts give it a role, prefix, middle or suffix; the units of each role are filtered
out, set into lists again and joined. A whole batch is worked on at a time, and a text longer than a batch's share of
memory goes through the same functions piece by piece.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import BLOCK_BYTES, row_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Over the bytes of UTF-8: a run of letters, or the first byte of another character with those that continue it.
UNIT = r"[A-Za-z]+|[^A-Za-z][\x80-\xBF]*"
_UNIT_STARTS = re.compile(rb"[^A-Za-z\x80-\xBF]")
# A byte that UTF-8 never uses parts the units.
_BREAK = b"\xff"


def cut_units(texts: pa.Array, first: pa.Array, second: pa.Array) -> list[pa.Array]:
    """Each text (as bytes) in three: its units before ordinal ``first``, those before ``second``, and the rest."""
    lists = pc.split_pattern(pc.replace_substring_regex(texts, f"({UNIT})", b"\\1" + _BREAK), _BREAK)
    units, owner, size = pc.list_flatten(lists), pc.list_parent_indices(lists), pc.list_value_length(lists)
    ordinal = pc.subtract(pa.array(np.arange(len(units))), pc.take(lists.offsets, owner))
    inner = [pc.min_element_wise(pc.max_element_wise(cut, 0), size) for cut in (first, second)]
    borders = [pc.multiply(size, 0), *inner, size]
    parts = []
    for start, end in zip(borders, borders[1:]):
        chosen = pc.and_(pc.greater_equal(ordinal, pc.take(start, owner)), pc.less(ordinal, pc.take(end, owner)))
        ends = pc.cumulative_sum(pc.cast(pc.subtract(end, start), pa.int32()))
        offsets = pa.concat_arrays([pa.array([0], pa.int32()), ends])
        parts.append(pc.binary_join(pa.ListArray.from_arrays(offsets, pc.filter(units, chosen)), b""))
    return parts


def _pieces(text: bytes) -> Iterator[bytes]:
    """A long text in pieces that end between two units."""
    start = 0
    while start < len(text):
        found = _UNIT_STARTS.search(text, start + BLOCK_BYTES)
        end = found.start() if found else len(text)
        yield text[start:end]
        start = end


def _remainder(number: pa.Array, divisor: pa.Array) -> pa.Array:
    return pc.subtract(number, pc.multiply(pc.divide(number, divisor), divisor))


def _cuts(batch: pa.RecordBatch, count: pa.Array) -> tuple[pa.Array, pa.Array]:
    places = pc.add(count, 1)
    one, other = _remainder(batch["h1"], places), _remainder(batch["h2"], places)
    return pc.min_element_wise(one, other), pc.max_element_wise(one, other)


def _transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in row_blocks(batch["text"]):
            rows, data = batch.slice(start, len(texts)), pc.cast(texts, pa.binary())
            if len(texts) == 1 and len(data[0].as_py()) > BLOCK_BYTES:
                pieces = [pa.array([piece], pa.binary()) for piece in _pieces(data[0].as_py())]
                sizes = [pc.cast(pc.count_substring_regex(piece, UNIT), pa.int64()) for piece in pieces]
                before = np.cumsum([0, *[size[0].as_py() for size in sizes]])
                count = pa.array(before[-1:])
                cuts = _cuts(rows, count)
                done = [cut_units(piece, *[pc.subtract(cut, at) for cut in cuts]) for piece, at in zip(pieces, before)]
                parts = [pa.array([b"".join(part[0].as_py() for part in role)], pa.binary()) for role in zip(*done)]
            else:
                count = pc.cast(pc.count_substring_regex(data, UNIT), pa.int64())
                parts = cut_units(data, *_cuts(rows, count))
            prefix, middle, suffix = (pc.cast(part, pa.string()) for part in parts)
            plain, suffix_first = pc.equal(rows["form"], "plain"), pc.equal(rows["form"], "spm")
            middle_last = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
            prefix_later = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
            output = pc.if_else(plain, texts, pc.if_else(suffix_first, prefix_later, middle_last))
            chars = [pc.if_else(plain, None, pc.cast(pc.utf8_length(part), pa.int64())) for part in (prefix, middle)]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], count, rows["form"], *chars, output],
                                             ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """Rearrange the texts of ``docs`` (``doc_id``, ``text``) so that a model learns to fill in a middle.

    Returns one row per input row: ``doc_id``; ``n``, the number of units; ``form``: ``plain`` (the text as it is, for
    ``plain_percent`` of the documents, and for texts that are empty or hold a marker), ``spm`` (suffix, prefix, middle)
    or ``psm`` (prefix, suffix, middle); ``prefix_chars`` and ``middle_chars`` (NULL if plain); and ``output``.
    Cuts and form follow from ``seed`` and ``doc_id`` alone, so a rerun gives the same texts; rows that share an id, or
    have none, share their draws. NULL texts count as empty; other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * n + 1, 8), 16, 10).cast("long") for n in range(4)]
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | text.rlike("<[PSM]>") | (draw[2] % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), draw[0].alias("h1"),
                       draw[1].alias("h2"), form.alias("form")).mapInArrow(
        _transform, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged, from its output and form."""
    def between(left: str, right: str) -> Column:
        return F.substring_index(F.substr(output, F.locate(left, output) + len(left)), right, 1)

    middle = F.substr(output, F.locate(MIDDLE, output) + len(MIDDLE))
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .otherwise(F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))))
