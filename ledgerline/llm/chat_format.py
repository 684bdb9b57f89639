"""Conversations as training text, checked by reading them back.

The template writes a turn as ``<|im_start|>role``, a line break, the text and ``<|im_end|>`` with a line break. Its
grammar is regular, so one pass of splits parses it. Every turn is rendered, parsed again and compared with its source;
where they differ, the text holds something that reads as template, and is escaped: each ``<|``, ``<\\|``, ``<\\\\|``...
in it gets one more backslash. Escaped text holds no ``<|`` at all, and reading takes one backslash off again, so one
escape always makes source and reading identical. At the end the whole conversation must read back as its turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """The text with one more backslash in everything that could be read as the opening of a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", "<$1\\\\|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def read_turns(formatted: Column) -> Column:
    """Parse formatted text into its turns, an array of (``role``, ``text``)."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda piece, n: n > 0)
    return F.transform(pieces, lambda piece: F.struct(
        F.try_url_decode(F.substring_index(piece, "\n", 1)).alias("role"),
        unescape(F.substring_index(F.substr(piece, F.locate("\n", piece) + 1), END, 1)).alias("text")))


def _header(role: Column) -> Column:
    # URL encoding leaves ordinary role names as they are and keeps any other on one line without control strings.
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))


_FOOTER = END + "\n"


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Render ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``), one row per conversation.

    Returns ``conv_id``; ``n_turns``; ``segments``, an array of (``text``, ``loss``) whose texts, joined, are the
    formatted conversation and whose ``loss`` marks what a model should learn, the assistant's words; and
    ``n_escaped``, the number of turns that had to be escaped.

    Turns are ordered by ``turn`` (NULL last), then role and text; repeated rows are turns of their own. NULL roles and
    texts count as empty. Rows without ``conv_id`` belong to no known conversation, so each is one by itself. Other
    columns are ignored; an empty table gives an empty result. A conversation becomes one training text, so it must fit
    into a row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select(
        "conv_id", F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("lone"), "turn",
        role.alias("role"), text.alias("text"))
    alone = read_turns(F.concat(_header(F.col("role")), "text", F.lit(_FOOTER)))
    same = alone.eqNullSafe(F.array(F.struct("role", "text")))
    written = turns.withColumn("written", F.when(same, F.col("text")).otherwise(escape(F.col("text"))))
    whole = written.groupBy("conv_id", "lone").agg(F.array_sort(F.collect_list(F.struct(
        F.col("turn").isNull().alias("no_turn"), "turn", "role", "text", "written"))).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda turn: F.array(
        F.struct(_header(turn.role).alias("text"), F.lit(False).alias("loss")),
        F.struct(turn.written.alias("text"), (turn.role == LEARNED_ROLE).alias("loss")),
        F.struct(F.lit(_FOOTER).alias("text"), F.lit(False).alias("loss")))))
    source = F.transform("turns", lambda turn: F.struct(turn.role.alias("role"), turn.text.alias("text")))
    faithful = read_turns(formatted_text(F.col("segments"))).eqNullSafe(source)
    return whole.withColumn("segments", segments).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.when(faithful, F.col("segments")).otherwise(
            F.raise_error(F.lit("a formatted conversation does not read back as its turns"))).alias("segments"),
        F.size(F.filter("turns", lambda turn: turn.written != turn.text)).alias("n_escaped"))


def formatted_text(segments: Column) -> Column:
    """The formatted conversation."""
    return F.array_join(F.transform(segments, lambda segment: segment.text), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda segment: segment.loss),
                                    lambda segment: unescape(segment.text)), "")


def reading_digests(formatted: DataFrame) -> DataFrame:
    """What a reader gets back from :func:`format_conversations`, as lengths and digests.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break, text, line break per turn), ``loss_chars``
    and ``loss_sha256`` of the text under the loss mask, ``formatted_chars`` and ``n_escaped``.
    """
    read = formatted.select("conv_id", "n_escaped", formatted_text(F.col("segments")).alias("formatted"),
                            learned_text(F.col("segments")).alias("learned"))
    turns = read.withColumn("turns", read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "n_escaped")
