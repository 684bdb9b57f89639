"""Removal of a site's boilerplate lines by their site-relative frequency.

A line is boilerplate on a site when the share of the site's pages that contain it exceeds a ratio, and it
is on more than one. The same line stays on sites where it is rare, so wording that many sites share is not lost with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import staged

MAX_RATIO = 0.1
# A line on one page only repeats nothing, however few pages the site has.
MIN_REPEATS = 2

_HIDDEN = r"(?is)<(script|style|template|noscript)\b.*?</\1\s*>|<!--.*?-->"
_INLINE = r"(?i)</?(a|abbr|b|cite|code|em|font|i|mark|q|s|small|span|strong|sub|sup|u)(\s[^>]*)?>"


def page_lines(html: Column) -> Column:
    """The visible text of a page with a line per block: scripts, styles and comments go, other tags break lines."""
    shown = F.regexp_replace(F.regexp_replace(html, _HIDDEN, "\n"), _INLINE, "")
    return F.regexp_replace(shown, r"<[^>]*>", "\n")


def site_of(url: Column) -> Column:
    """Host of a URL in lower case without port; NULL where there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def _trimmed_lines(text: Column) -> Column:
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.regexp_replace(line, r"^\s+|\s+$", "")),
                    lambda line: line != "")


def drop_boilerplate_lines(pages: DataFrame, max_ratio: float = MAX_RATIO,
                           min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Drop lines that more than ``max_ratio`` of their site's pages, and at least ``min_repeats``, contain.

    ``pages`` has ``page_id``, ``site`` and ``text``. Returns one row per input row: ``page_id``, ``site``, ``text``
    (the trimmed, non-empty lines that stay, in order), ``n_lines`` and ``n_dropped``. Every page of a site counts,
    and a page counts once for a line however often it repeats it. Sites of every size are cleaned; pages without
    a site keep all lines; a NULL text gives an empty one. Repeated rows count as pages of their own.
    """
    rows = pages.select("page_id", "site", _trimmed_lines(F.coalesce("text", F.lit(""))).alias("lines"))
    sizes = pages.where("site is not null").groupBy("site").agg(F.count("*").alias("pages"))
    seen = rows.where("site is not null").select(
        "site", F.explode(F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))).alias("line"))
    # At most (lines of an average page / max_ratio) lines of a site can exceed the ratio, so its list stays short.
    # Written out, the lists have a known size: the planner sends them to every task or joins by site.
    boilerplate = staged(
        seen.groupBy("site", "line").agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_repeats).join(sizes, "site")
        .where(F.col("n") > F.col("pages") * max_ratio)
        .groupBy("site").agg(F.collect_list("line").alias("drop")),
        "boilerplate_lines")
    kept = F.when(F.col("drop").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("drop", F.xxhash64(line))))
    return rows.join(boilerplate, "site", "left").withColumn("kept", kept).select(
        "page_id", "site", F.array_join("kept", "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"))
