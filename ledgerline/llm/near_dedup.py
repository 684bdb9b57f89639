"""Near-duplicate groups by BagMinHash signatures of word shingles.

A text is a multiset of five-word shingles. BagMinHash gives every shingle a hierarchy of Poisson processes, one per
doubling of its count, whose points are spread over the components of the signature; a component keeps its earliest
point. Two texts agree in a component with the probability of their weighted Jaccard similarity (shared counts over
joint counts). Points later than a text needs are never drawn, so long texts cost little more than reading them.

Bands of components bring candidates together. Within a band's bucket members are compared with one leader, not with
each other; comparisons go on only where a bucket still spans several groups, until each of its pairs is decided.
There, shingles that no other open text holds bound the similarity a text can reach, which settles most pairs unread;
texts with the fewest of them lead, as they are the likeliest to link others. Every link is checked on the shingles
of both whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import matching_rows, mix, row_blocks, row_keys, staged, words

SHINGLE = 5
SIMILARITY = 0.8
# 48 bands of 8 components miss a pair of similarity 0.8 with a probability of 1 in 6,700, and one of 0.85 with 1 in
# 5,000,000; of pairs of similarity 0.45, such as texts that share a long passage, 1 in 12 is compared.
BANDS, BAND_SIZE = 48, 8
COMPONENTS = 384
# Pairs whose signatures agree in fewer components than this many standard deviations below the mean are not similar.
CERTAIN = 4.3
# In buckets that one leader doesn't settle, so many lead next, and then so many times more in each turn.
LEADERS, LEADER_GROWTH = 8, 256
BLOCK_ROWS = 500
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = mix(np.arange(1, max(SHINGLE, BAND_SIZE) + 3, dtype=np.uint64)) | np.uint64(1)


def shingle_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The shingles of each text as (row, hash, count), and a 64-bit digest of each text's sequence of words.

    Texts of fewer words than a shingle have one shingle of all their words; texts without words have none.
    """
    row, _, hashes = words(texts)
    n_words = np.bincount(row, minlength=len(texts))
    first = np.cumsum(n_words) - n_words
    digests = np.zeros(len(texts), np.uint64)
    some = n_words > 0
    if some.any():
        place = (np.arange(len(row)) - first[row]).astype(np.uint64)
        digests[some] = mix(np.add.reduceat(mix(hashes + place * _FACTORS[-1]), first[some]))
    whole = np.flatnonzero(row[SHINGLE - 1:] == row[:len(row) - SHINGLE + 1]) if len(row) >= SHINGLE else first[:0]
    joined = np.zeros(len(whole), np.uint64)
    for n in range(SHINGLE):
        joined += hashes[whole + n] * _FACTORS[n]
    short = np.flatnonzero(some & (n_words < SHINGLE))
    owner = np.concatenate([row[whole], short])
    joined = mix(np.concatenate([joined, digests[short]]))
    _, at, counts = np.unique(joined ^ mix(owner.astype(np.uint64) + _STEP), return_index=True, return_counts=True)
    return owner[at], joined[at], counts, digests


def _fraction(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * 2.0 ** -53


def signatures(row: np.ndarray, shingles: np.ndarray, counts: np.ndarray, rows: int) -> np.ndarray:
    """BagMinHash signatures: for each row the earliest point of each component (infinite for rows without shingles)."""
    found = np.full(rows * COMPONENTS, np.inf)
    weight = np.bincount(row, counts, minlength=rows)
    until = COMPONENTS * (np.log(COMPONENTS) + 6) / np.maximum(weight, 1)
    open_rows = weight > 0
    while open_rows.any():
        use = open_rows[row]
        # Level 0 covers counts up to 1, level k those from 2 ** (k - 1) to 2 ** k, at a rate of its width.
        levels = np.ceil(np.log2(counts[use])).astype(int) + 1
        level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
        owner, count, key = (np.repeat(x[use], levels) for x in (row, counts, shingles))
        state = mix(key + level.astype(np.uint64) * _FACTORS[0])
        floor = np.where(level, 2.0 ** (level - 1), 0.0)
        time = np.zeros(len(owner))
        while len(owner):
            state = mix(state + _STEP)
            time = time - np.log1p(-_fraction(state)) / np.maximum(floor, 1)
            live = np.flatnonzero(time <= until[owner])
            owner, count, state, time, floor = (x[live] for x in (owner, count, state, time, floor))
            spot = mix(state ^ _FACTORS[1])
            # A point lies somewhere in its level and only counts for texts that hold the shingle so often.
            inside = (floor == 0) | (floor * (1 + _fraction(mix(spot))) <= count)
            part = (spot % np.uint64(COMPONENTS)).astype(np.int64)
            np.minimum.at(found, (owner * COMPONENTS + part)[inside], time[inside])
        open_rows &= np.isinf(found.reshape(rows, -1)).any(axis=1)
        until *= 4
    return found.reshape(rows, COMPONENTS)


def weighted_similarity(one: pa.Array, other: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of two columns of texts, row by row."""
    (row_a, sh_a, n_a, _), (row_b, sh_b, n_b, _) = shingle_counts(one), shingle_counts(other)
    keys = [sh ^ mix(row.astype(np.uint64) + _STEP) for sh, row in ((sh_a, row_a), (sh_b, row_b))]
    _, at_a, at_b = np.intersect1d(*keys, assume_unique=True, return_indices=True)
    shared = np.bincount(row_a[at_a], np.minimum(n_a[at_a], n_b[at_b]), minlength=len(one))
    joint = np.bincount(row_a, n_a, minlength=len(one)) + np.bincount(row_b, n_b, minlength=len(one)) - shared
    return shared / np.maximum(joint, 1)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in row_blocks(batch["text"], rows=BLOCK_ROWS):
            row, shingles, counts, digests = shingle_counts(texts)
            parts = mix(signatures(row, shingles, counts, len(texts)).view(np.uint64))
            grouped = parts[:, :BANDS * BAND_SIZE].reshape(-1, BANDS, BAND_SIZE)
            bands = mix((grouped * _FACTORS[:BAND_SIZE]).sum(axis=2) + np.arange(BANDS, dtype=np.uint64))
            # Four bits of each component, 16 to a number, are enough to estimate the similarity of a pair.
            outline = ((parts & np.uint64(15)).reshape(len(texts), -1, 16) << np.arange(0, 64, 4, dtype=np.uint64)).sum(axis=2)
            bare = np.bincount(row, minlength=len(texts)) == 0
            lists = pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(np.where(bare, 0, BANDS))]).astype(np.int32),
                pa.array(bands[~bare].ravel().view(np.int64)))
            own = batch.slice(start, len(texts))
            yield pa.RecordBatch.from_arrays(
                [own["key"], own["key2"], own["doc_id"], own["written"], pa.array(digests.view(np.int64)), lists,
                 pa.ListArray.from_arrays(np.arange(0, outline.size + 1, COMPONENTS // 16, dtype=np.int32),
                                          pa.array(outline.ravel().view(np.int64))),
                 pa.array(np.bincount(row, counts, minlength=len(texts)).astype(np.int64))],
                ["key", "key2", "doc_id", "written", "digest", "bands", "outline", "weight"])


def _may_be_similar(one: Column, other: Column, similarity: float) -> Column:
    """Whether two outlines agree in as many components as texts of ``similarity`` do at least."""
    agree = similarity + (1 - similarity) / 16
    least = COMPONENTS * agree - CERTAIN * (COMPONENTS * agree * (1 - agree)) ** 0.5
    differ = F.lit(0)
    for n in range(COMPONENTS // 16):
        bits = one[n].bitwiseXOR(other[n])
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        # The lowest bit of four is now set where any of them differs.
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2)).bitwiseAND(F.lit(0x1111111111111111))
        differ = differ + F.bit_count(bits)
    return differ <= COMPONENTS - least


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``leader``, ``node``) whose whole texts are at least so similar."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, one in row_blocks(batch["text"], rows=BLOCK_ROWS):
                near = weighted_similarity(one, batch["leader_text"].slice(start, len(one))) >= similarity
                yield batch.select(["leader", "node"]).slice(start, len(one)).filter(pa.array(near))

    both = pairs.join(texts, "node").join(texts.select(
        F.col("node").alias("leader"), F.col("text").alias("leader_text")), "leader")
    return both.select("leader", "node", "text", "leader_text").mapInArrow(check, "leader long, node long")


def connected(edges: DataFrame) -> DataFrame:
    """The connected components of ``edges`` (``leader``, ``node``): ``node`` and ``root``, its smallest node.

    Roots have no row. Links are moved to each node's smallest neighbour, in turn for larger and for smaller
    neighbours, until every node hangs on its root; this takes few rounds and never gathers a component.
    """
    links = edges.select(F.greatest("leader", "node").alias("high"), F.least("leader", "node").alias("low"))
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("smallest"))
        large = both.join(smallest, "high").where("low > high").select(
            F.col("low").alias("high"), F.col("smallest").alias("low")).where("high != low").distinct()
        smallest = large.groupBy("high").agg(F.min("low").alias("smallest"))
        small = large.join(smallest, "high").select(F.inline(F.array(
            F.struct("high", F.col("smallest").alias("low")), F.struct(F.col("low").alias("high"), F.col("smallest").alias("low")))))
        links = staged(small.where("high != low").distinct(), "near_links")
        ends = links.select(F.inline(F.array(
            F.struct(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
            F.struct(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))))
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty():
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in row_blocks(batch["text"], rows=BLOCK_ROWS):
            row, shingles, counts, _ = shingle_counts(texts)
            yield pa.RecordBatch.from_arrays(
                [batch["node"].slice(start, len(texts)).take(pa.array(row)), pa.array(shingles.view(np.int64)),
                 pa.array(counts)], ["node", "shingle", "times"])


def _within_reach(nodes: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The ``nodes`` that may be similar to another one of them, with ``reach``: how many shingles others hold too."""
    held = texts.join(nodes.select("node"), "node").mapInArrow(_shingle_rows, "node long, shingle long, times long")
    private = held.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("node").alias("node"), F.min("times").alias("times")
    ).where("holders = 1").groupBy("node").agg(F.sum("times").alias("private"))
    return nodes.join(private, "node", "left").withColumn(
        "reach", F.col("weight") - F.coalesce("private", F.lit(0))).drop("private").where(
        F.col("reach") / F.col("weight") >= similarity)


def _open_buckets(members: DataFrame, roots: DataFrame, decided: int = 0) -> DataFrame:
    """Members, with their ``root``, of buckets that span several groups and hold more than ``decided`` leaders."""
    rooted = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    spans = rooted.groupBy("bucket").agg(
        F.min("root").alias("a"), F.max("root").alias("b"), F.count("*").alias("size")
    ).where((F.col("a") != F.col("b")) & (F.col("size") > decided + 1))
    return rooted.join(spans.select("bucket"), "bucket")


def _linked(members: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Roots of all nodes that links within buckets connect. ``members``: ``bucket``, ``node`` and its ``leader``."""
    pairs = members.where("node != leader").select("leader", "node").distinct()
    roots = connected(staged(_verified(pairs, texts, similarity), "near_edges"))
    unsettled = staged(_open_buckets(members.select("bucket", "node"), roots).drop("root"), "near_open_buckets")
    if unsettled.isEmpty():
        return roots
    facts = _within_reach(nodes.join(unsettled.select("node").distinct(), "node"), texts, similarity)
    central = Window.partitionBy("bucket").orderBy(F.desc(F.col("reach") / F.col("weight")), "node")
    ranked = staged(unsettled.join(facts, "node").withColumn("nth", F.row_number().over(central)), "near_ranked")
    low, high = 0, LEADERS
    while True:
        left = staged(_open_buckets(ranked, roots, low), "near_open_buckets")
        if left.isEmpty():
            return roots
        leaders = left.where(F.col("nth").between(low + 1, high)).select(
            F.col("bucket").alias("at"), F.struct("*").alias("to"))
        most = F.least("reach", "to.reach")
        pairs = left.join(
            leaders, (F.col("bucket") == F.col("at")) & (F.col("nth") > F.col("to.nth"))
            & (F.col("root") != F.col("to.root")) & (most / (F.col("weight") + F.col("to.weight") - most) >= similarity)
            & _may_be_similar(F.col("outline"), F.col("to.outline"), similarity)
            # Of the buckets that two texts share, one decides on them.
            & (F.array_min(F.array_intersect("bands", "to.bands")) == F.col("bucket")))
        found = staged(_verified(pairs.select(F.col("to.node").alias("leader"), "node"), texts, similarity), "near_edges")
        if not found.isEmpty():
            roots = connected(found.unionByName(roots.withColumnRenamed("root", "leader")))
        low, high = high, high * LEADER_GROWTH


def near_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) that links of at least ``similarity`` connect.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest ``doc_id`` of its group), ``class_size``,
    ``kept`` (true for one row of a group, that of ``class_id``) and the keys ``key`` and ``key2`` of the row. Letter
    case, punctuation and white space don't matter; texts with the same words are one node however many there are.
    NULL and empty texts are alike, and texts without any word only if they are equal. Rows without ``doc_id`` come
    last in a group; repeated rows are copies; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(docs.select(
        *row_keys(docs), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
        F.xxhash64(text).alias("written")).mapInArrow(
        _sign, "key long, key2 long, doc_id long, written long, digest long, bands array<long>, "
        "outline array<long>, weight long"
    ).withColumn("row", F.monotonically_increasing_id()), "near_signatures")
    # Without words only the text as written tells texts apart.
    same = ["digest", F.when(F.size("bands") == 0, F.col("written")).otherwise(F.lit(0)).alias("other")]
    best = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    nodes = staged(rows.select("*", *same[1:]).groupBy("digest", "other").agg(
        F.min(F.struct("key", "key2", "bands", "outline", "weight")).alias("first"), F.min(best).alias("best"), F.count("*").alias("copies")
    ).select("digest", "other", F.col("first.key").alias("node"), F.col("first.key2").alias("key2"), "first.bands",
             "first.outline", "first.weight", "best", "copies"), "near_nodes")
    entries = nodes.select("node", "key2", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size"), F.min("node").alias("leader")).where("size > 1")
    members = staged(entries.join(shared.drop("size"), "bucket"), "near_buckets")
    wanted = members.select(F.col("node").alias("key"), "key2").distinct()
    texts = staged(matching_rows(docs, wanted).select(F.col("key").alias("node"), "doc.text"), "near_texts")
    roots = _linked(
        members.drop("key2"), nodes.select("node", "bands", "outline", "weight"), texts, similarity)
    classes = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    whole = classes.groupBy("root").agg(F.min("best").alias("head"), F.sum("copies").alias("class_size"))
    classes = classes.select("digest", "other", "root").join(whole, "root")
    return rows.select("*", *same[1:]).join(classes, ["digest", "other"]).select(
        "doc_id", F.col("head.doc_id").alias("class_id"), "class_size", (F.col("head.row") == F.col("row")).alias("kept"),
        "key", "key2")


def drop_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of each group of :func:`near_groups`, with all columns of ``docs``."""
    kept = near_groups(docs, similarity).where("kept").select("key", "key2")
    return matching_rows(docs, kept).select("doc.*")
