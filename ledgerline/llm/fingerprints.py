"""Fingerprints of document versions: invertible Bloom lookup sketches of paragraph digests.

A paragraph (a line, cut into runs of words where it is long) is a 32-bit digest. A sketch adds every digest, with a check
of it, to one cell of each of three tables by exclusive or. Two sketches subtract cell by cell, equal paragraphs cancel,
and peeling cells that hold a single digest recovers the paragraphs that differ, if there are not too many for its size.

A fingerprint is one small sketch of all paragraphs, followed by their digests. Most versions of a text differ in little,
which the sketches tell alone. Where they differ in too much to be peeled, the digests themselves are compared. So a
likeness is always exact over whole texts, and any two fingerprints can be compared. Built from SQL functions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import in_id_ranges

RUN_WORDS = 12
PART = 8
TABLES = 3
WIDTH = 16
GROWTH = (2, 4, 8)
RANGE_ROWS = 2_000

_MASK = 0xFFFFFFFF


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def paragraph_digests(text: Column) -> Column:
    """Sorted distinct 32-bit digests of the paragraphs of a text, in runs of at most ``RUN_WORDS`` words."""
    runs = F.regexp_extract_all(text, F.lit(rf"(?:[^\s]+[^\S\n]*){{1,{RUN_WORDS}}}"), 0)
    return F.array_sort(F.array_distinct(F.transform(
        runs, lambda run: F.xxhash64(F.rtrim(run)).bitwiseAND(F.lit(_MASK)))))


def part_count(*digests: Column) -> Column:
    """Number of parts in which the longest of some arrays has about ``PART`` digests each."""
    return F.greatest(F.lit(1), F.ceil(F.greatest(F.lit(0), *map(F.size, digests)) / PART)).cast("long")


def in_parts(digests: Column, parts: Column) -> Column:
    """Deal digests to ``parts`` equal ranges of their values: an array of arrays.

    They are dealt to groups of parts first, so that long texts don't look through all digests for every part.
    """
    zero = F.lit(0).cast("long")
    group = F.ceil(F.sqrt(parts)).cast("long")

    def part_of(key: Column) -> Column:
        return F.shiftright(key * parts, 32)

    def members(start: Column) -> Column:
        end = F.least(start + group, parts)
        held = F.filter(digests, lambda key: (part_of(key) >= start) & (part_of(key) < end))
        return _let(held, lambda keys: F.transform(
            F.sequence(start, end - 1), lambda part: F.filter(keys, lambda key: part_of(key) == part)))

    return F.flatten(F.transform(F.sequence(zero, parts - 1, group), members))


def _packed(key: Column) -> Column:
    """A digest as it is added to a cell: the digest and a 32-bit check of it."""
    return F.shiftleft(key, 32).bitwiseXOR(F.xxhash64(key).bitwiseAND(F.lit(_MASK)))


def _cells(key: Column, width: int) -> list[Column]:
    """The digest's cell in each of the tables, which lie one after the other."""
    return [(F.pmod(F.shiftrightunsigned(key * F.lit(factor), 13), F.lit(width)) + F.lit(table * width)).alias(
        f"in{table}") for table, factor in enumerate((0x1E3779B1, 0x45EBCA77, 0x62B2AE3D))]


def _placed(keys: Column, width: int) -> Column:
    return F.transform(keys, lambda key: F.struct(_packed(key).alias("packed"), *_cells(key, width)))


def _added(items: Column, start: Column, at: Column) -> Column:
    """``start`` with those of the packed digests ``items`` added that lie in cell ``at``."""
    return F.aggregate(items, start, lambda total, item: F.when(
        (item["in0"] == at) | (item["in1"] == at) | (item["in2"] == at), total.bitwiseXOR(item["packed"])).otherwise(total))


def sketch(digests: Column, width: int = WIDTH) -> Column:
    """The sketch of an array of distinct digests: ``TABLES`` * ``width`` cells."""
    cells = F.sequence(F.lit(0).cast("long"), F.lit(TABLES * width - 1).cast("long"))
    return _let(_placed(digests, width), lambda items: F.transform(
        cells, lambda at: _added(items, F.lit(0).cast("long"), at)))


def recovered_digests(one: Column, other: Column, width: int = WIDTH) -> Column:
    """Subtract two sketches and peel the rest: the digests in one of them only.

    NULL where peeling gets stuck and more room is needed. Each pass takes the pure cells of one table: a digest has
    one cell there, so it is never removed twice.
    """
    none = F.expr("cast(array() as array<bigint>)")
    start = F.struct(F.zip_with(one, other, lambda a, b: a.bitwiseXOR(b)).alias("cells"), none.alias("found"))

    def key_of(cell: Column) -> Column:
        return F.shiftrightunsigned(cell, 32)

    def step(state: Column, at: Column) -> Column:
        pure = F.filter(F.slice(state["cells"], F.pmod(at, F.lit(TABLES)) * width + 1, F.lit(width)),
                        lambda cell: (cell != 0) & (cell == _packed(key_of(cell))))
        return _let(F.transform(pure, key_of), lambda keys: F.when(F.size(keys) == 0, state).otherwise(_let(
            _placed(keys, width), lambda items: F.struct(
                F.transform(state["cells"], lambda cell, i: _added(items, cell, i)).alias("cells"),
                F.concat(state["found"], keys).alias("found")))))

    return F.aggregate(F.sequence(F.lit(0), F.lit(6 * TABLES - 1)), start, step, lambda state: F.when(
        ~F.exists(state["cells"], lambda cell: cell != 0), state["found"]))


def fingerprint(digests: Column) -> Column:
    """The fingerprint of a text from its sorted digests: their number and sketch, then all of them."""
    return F.when(F.size(digests) == 0, F.expr("cast(array() as array<array<bigint>>)")).otherwise(
        F.array(F.concat(F.array(F.size(digests).cast("long")), sketch(digests)), digests))


def written(levels: Column) -> Column:
    """A fingerprint as text: hexadecimal numbers, comma-separated."""
    return F.array_join(F.transform(F.flatten(levels), lambda number: F.hex(number)), ",")


def read(text: Column) -> Column:
    """A fingerprint from its text."""
    size = 1 + TABLES * WIDTH
    numbers = F.transform(F.split(text, ","), lambda number: F.conv(number, 16, -10).cast("long"))
    return F.when(text == "", F.expr("cast(array() as array<array<bigint>>)")).otherwise(_let(numbers, lambda all_of: (
        F.array(F.slice(all_of, 1, size), F.slice(all_of, F.lit(size + 1), F.size(all_of))))))


def fingerprint_likeness(one: Column, other: Column) -> Column:
    """Share of equal paragraphs (0 to 1) among all of two texts, exactly, from their fingerprints.

    The sketches are peeled first; only if they differ in too much for that, all digests are compared. Two texts without
    words are alike.
    """
    blank = F.array_repeat(F.lit(0).cast("long"), TABLES * WIDTH)
    none = F.expr("cast(array() as array<bigint>)")
    sketches = [F.coalesce(F.slice(F.get(side, F.lit(0)), 2, TABLES * WIDTH), blank) for side in (one, other)]
    keys = [F.coalesce(F.get(side, F.lit(1)), none) for side in (one, other)]
    total = F.size(keys[0]) + F.size(keys[1])
    apart = _let(F.size(recovered_digests(*sketches)), lambda found: F.when(found >= 0, found).otherwise(
        total - 2 * F.size(F.array_intersect(*keys))))
    return F.when(one == other, F.lit(1.0)).otherwise(_let(apart, lambda count: (total - count) / (total + count)))


def changed_paragraphs(one: Column, other: Column) -> Column:
    """The digests only in ``one`` and only in ``other``, as an array of structs ``left``, ``right``, one per part.

    Takes the digests of two texts. Those of a part are sketched, and the sketches grow by ``GROWTH`` until the part's
    whole difference is recovered.
    """
    def changes(left: Column, right: Column) -> Column:
        apart = F.coalesce(
            *[recovered_digests(sketch(left, WIDTH * growth), sketch(right, WIDTH * growth), WIDTH * growth)
              for growth in (1, *GROWTH)],
            # Only if no sketch of any size can be peeled.
            F.concat(F.array_except(left, right), F.array_except(right, left)))
        return _let(apart, lambda keys: F.struct(
            F.array_intersect(left, keys).alias("left"), F.array_intersect(right, keys).alias("right")))

    return _let(part_count(one, other), lambda parts: F.zip_with(in_parts(one, parts), in_parts(other, parts), changes))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal paragraphs (0 to 1) among all of two texts, exactly, from their digests ``one`` and ``other``."""
    def count(changes: Column, side: str) -> Column:
        return F.aggregate(changes, F.lit(0), lambda total, change: total + F.size(change[side]))

    return F.when(one == other, F.lit(1.0)).otherwise(_let(changed_paragraphs(one, other), lambda changes: (
        F.size(one) - count(changes, "left")) / (F.size(one) + count(changes, "right"))))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Give each row of ``docs`` the text of the next row by descending ``doc_id``; the first follows the last.

    Rows are dealt to ranges of ids and each range is sorted on its own. The row after a range's last is fetched by its
    id and text, so no task sees more than a range. NULL ids come last and equal ids are ordered by a hash of the text.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    ranged = in_id_ranges(rows, "doc_id", F.col("tie"), RANGE_ROWS, "part")
    # The complement falls as the id rises, and never overflows.
    place = F.struct(F.col("doc_id").isNull().alias("late"), F.bitwise_not("doc_id").alias("down"), "tie")
    heads = ranged.groupBy("part").agg(F.min(place).alias("head"))
    # One row per range, and there are few: the head of the following range, and for the last range that of the first.
    down = Window.orderBy(F.desc("part"))
    heads = heads.select("part", F.coalesce(F.lead("head").over(down), F.first("head").over(down)).alias("head"))
    guests = rows.join(
        heads.select(F.col("part").alias("guest_of"), F.bitwise_not("head.down").alias("id"), F.col("head.tie").alias("tie_of")),
        F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("tie") == F.col("tie_of"))).groupBy("guest_of").agg(
        F.first(F.struct("doc_id", "text", "tie")).alias("row"))
    both = ranged.withColumn("guest", F.lit(False)).unionByName(
        guests.select("row.*", F.col("guest_of").alias("part"), F.lit(True).alias("guest")))
    order = Window.partitionBy("part").orderBy("guest", F.desc_nulls_last("doc_id"), "tie")
    return both.withColumn("next_text", F.lead("text").over(order)).where("not guest")


def version_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (``doc_id``, ``text``) and an edited version of it.

    The edited version replaces the last half of the characters by as many from the start of the next document (by
    descending id). Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``: the likeness to the edited version and to the next document. NULL texts count
    as empty; two texts without words are alike. Repeated rows follow each other; other columns are ignored.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring("next_text", F.lit(1), half))
    rows = with_next_text(docs).withColumn("edited", edited).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.array("text", "edited", "next_text").alias("texts"))
    made = rows.withColumn("made", F.transform("texts", lambda text: _let(paragraph_digests(text), fingerprint)))
    own, changed, after = (F.get("made", F.lit(n)) for n in range(3))
    return made.select(
        "doc_id", "n_chars", "edited_sha256", written(own).alias("fingerprint"), written(changed).alias("edited_fingerprint"),
        fingerprint_likeness(own, changed).alias("near_edited"), fingerprint_likeness(own, after).alias("near_next"))
