"""Mixing sources to target weights by proportionate-fair scheduling.

Each source's documents are cut into blocks. Block ``k`` of a source with weight ``w`` may start at slot
``floor(k / w)`` and is due by slot ``ceil((k + 1) / w)``; slots take the released block that is due first. After any
number of slots every source is less than one block away from its share. Weights are whole shares, so the order of
sources repeats after as many slots as there are shares: one period is scheduled from the shares alone, and every
document finds its slot by arithmetic, without ranking or moving its source's rows.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A few documents: small sources are interleaved as finely as large ones.
BLOCK_CHARS = 20_000
TOTAL_SHARES = 1_000
MAX_SHARES = 100_000


def schedule_period(shares: dict[str, int]) -> list[tuple[str, int, int, int, int]]:
    """One period of the schedule: (source, block, slot, release, deadline) for each of ``sum(shares)`` slots.

    Of the released blocks the one with the earliest deadline runs; ties go to the source named first.
    """
    total = sum(shares.values())
    if not 0 < total <= MAX_SHARES or min(shares.values()) < 1:
        raise ValueError(f"shares must be positive whole numbers of at most {MAX_SHARES} in all")
    waiting = [(0, source, 0) for source in sorted(shares)]
    ready: list[tuple[int, str, int, int]] = []
    period = []
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            release, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * total // shares[source]), source, block, release))
        deadline, source, block, release = heapq.heappop(ready)
        period.append((source, block, slot, release, deadline))
        if block + 1 < shares[source]:
            heapq.heappush(waiting, ((block + 1) * total // shares[source], source, block + 1))
    return period


def tempered_shares(volumes: dict[str, int], exponent: float = 0.5, total: int = TOTAL_SHARES) -> dict[str, int]:
    """Whole shares in proportion to ``volume ** exponent``: below 1 it lifts small sources above their size."""
    weights = {source: max(volume, 1) ** exponent for source, volume in volumes.items()}
    whole = sum(weights.values())
    return {source: max(1, round(total * weight / whole)) for source, weight in weights.items()}


def mix_schedule(docs: DataFrame, shares: dict[str, int] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add each document's place in the mix to ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc`` (the whole row), ``source`` (NULL as an empty name), ``block``, ``slot``, ``release_slot``,
    ``deadline_slot`` and ``place`` (a fixed pseudo-random order within the slot). A source's documents fall into
    blocks of ``block_chars`` expected characters by a hash of their id and text, so every row is kept and is in one
    block; repeated rows share one. When a source has run out, its slots stay empty and the others keep their
    proportions. Sources missing in ``shares`` get one share each; by default shares follow the square root of the
    volumes. The number of sources is bounded by ``MAX_SHARES``.
    """
    source = F.coalesce("source", F.lit(""))
    volumes = {row[0]: row[1] for row in docs.groupBy(source).agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1)).limit(MAX_SHARES + 1).collect()}
    if len(volumes) > MAX_SHARES:
        raise ValueError(f"more than {MAX_SHARES} sources")
    wanted = {name: shares.get(name, 1) for name in volumes} if shares else tempered_shares(volumes)
    spark = docs.sparkSession
    period = spark.createDataFrame(
        schedule_period(wanted) if wanted else [],
        "source string, nth long, first_slot long, first_release long, first_deadline long")
    sizes = spark.createDataFrame(
        [(name, -(-volume // block_chars), wanted[name]) for name, volume in volumes.items()],
        "source string, blocks long, share long")
    turn = F.floor(F.col("block") / F.col("share")) * sum(wanted.values())
    place = F.xxhash64("doc.doc_id", "doc.text")
    return (
        docs.select(F.struct("*").alias("doc"), source.alias("source"))
        .withColumn("place", place)
        # Both tables have a row per source or share at most, which MAX_SHARES bounds.
        .join(F.broadcast(sizes), "source")
        .withColumn("block", F.pmod(F.shiftright("place", 20), "blocks"))
        .withColumn("nth", F.pmod("block", "share"))
        .join(F.broadcast(period), ["source", "nth"])
        .select("doc", "source", "block", (turn + F.col("first_slot")).alias("slot"),
                (turn + F.col("first_release")).alias("release_slot"),
                (turn + F.col("first_deadline")).alias("deadline_slot"), "place")
    )


def mixed(docs: DataFrame, shares: dict[str, int] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """All rows of ``docs`` sorted into the order of the mix, with their own columns."""
    return mix_schedule(docs, shares, block_chars).orderBy("slot", "place").select("doc.*")
