"""Main text of web pages by equivalence-class template deduction.

The elements of a page and its blocks of text are tokens. Tokens that occur equally often on every page of a host share
an occurrence vector and form an equivalence class. A block of text in the class of an element around it comes with that
element on every page, so it is part of the host's template, inside articles too. Blocks that differ from page to page
fill the template's slots. Names of tags and classes only tell which slots are the article.

An element token is its place in the page (its path of tags, ids and classes). Occurrence vectors are never gathered:
their sums of page hashes, made within each task first, identify them, however many pages a host has.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerline.llm.common import staged
from ledgerline.llm.line_dedup import site_of

# Two pages with equal text may as well be two versions of one article.
MIN_PAGES = 3
BROADCAST_BYTES = 16 << 20

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.DOTALL)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true)|display\s*:\s*none""", re.IGNORECASE)

_HEADING = re.compile(r"/\+?h[1-6](?:\.[^/]*)?$")

# Elements whose content is not markup and is never shown.
RAW = frozenset("script style textarea title noscript template iframe noframes noembed xmp".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements within a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
BOILERPLATE_TAGS = RAW | frozenset(
    "nav header footer aside form button select input menu dialog head svg math object audio video canvas".split())
MAIN_TAGS = frozenset(["article", "main"])
# Words in ids, classes and roles that mark regions beside the article.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice notices notification popup promo promoted promotion related replies respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe subscription toolbar widget".split())
# Such names describe the page around them and don't mark a region.
_ABOUT = re.compile(r"^(?:has|with|no|is|without)-")
# Open elements that a start tag ends, as their end tags may be left out.
ENDED_BY = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("td", "th", "tr"), "td": ("td", "th"),
    "th": ("td", "th"), "option": ("option",),
} | dict.fromkeys(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr main menu nav ol p pre section table ul".split(), ("p",))


def _mark(tag: str, names: list[str], attributes: str, path: str) -> str:
    """``-`` for an element that begins a boilerplate region, ``+`` for one that begins the article, else nothing."""
    if tag in ("html", "body"):
        return ""
    named = any(word in BOILERPLATE_WORDS for name in names if not _ABOUT.match(name)
                for word in re.split(r"[^a-z]+", name))
    own_title = tag == "header" and "/+" in path  # an article's header holds its title
    if (tag in BOILERPLATE_TAGS or named) and not own_title or _HIDDEN.search(attributes):
        return "-"
    return "+" if tag in MAIN_TAGS or "main" in names else ""


def page_tokens(html: str) -> tuple[dict[str, int], list[tuple[str, str]]]:
    """The markup tokens of a page with their number, and its blocks of text with the token each stands in.

    A token is the path of an element; ``/-`` in it begins a boilerplate region and ``/+`` the article. Character
    references are decoded, white space within a block is one space, and empty blocks are left out.
    """
    tokens: dict[str, int] = defaultdict(int)
    blocks: list[tuple[str, str]] = []
    stack, text, muted = [("", "")], [], 0

    def flush() -> None:
        joined = " ".join(entities.unescape("".join(text)).split())
        if joined:
            blocks.append((stack[-1][1], joined))
        text.clear()

    at = 0
    while found := _TOKEN.search(html, at):
        if not muted:
            text.append(html[at:found.start()])
        at, tag, attributes = found.end(), (found[2] or "").lower(), found[3] or ""
        inline = tag in INLINE
        if not tag or inline and tag != "br" and not attributes and not muted:
            continue
        if found[1]:
            if inline and stack[-1][0] != tag or all(tag != name for name, _ in stack):
                continue
            if not inline:
                muted = 0
                flush()
            while stack.pop()[0] != tag:
                pass
            muted = max(0, muted - inline)
            continue
        if tag == "br":
            text.append(" ")
            continue
        names = sorted(" ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower().split())
        if inline:
            if tag not in VOID and (muted or _mark(tag, names, attributes, stack[-1][1]) == "-"):
                stack.append((tag, stack[-1][1]))
                muted += 1
            continue
        muted = 0
        flush()
        for ended in ENDED_BY.get(tag, ()):
            if stack[-1][0] == ended or stack[-1][0] in INLINE:
                stack.pop()
        above = stack[-1][1]
        path = f"{above}/{_mark(tag, names, attributes, above)}{'.'.join([tag, *names])}"
        tokens[path] += 1
        if tag not in VOID:
            stack.append((tag, path))
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
    if not muted:
        text.append(html[at:])
    flush()
    return tokens, blocks


def block_key(path: str, text: str) -> int:
    """A 64-bit number for a block of text and its place."""
    digest = hashlib.blake2b(f"{path}\n{text}".encode(errors="replace"), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


def main_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """Text of the slots that hold the article, a line per block, without the blocks whose keys are in ``template``.

    A heading belongs to the block after it: one that all pages share, such as "Summary", stays where that block does.
    """
    tokens, blocks = page_tokens(html)
    article = any("/+" in path for path in tokens)
    kept: list[str] = []
    before_text = False
    for path, text in reversed(blocks):
        if "/-" in path or article and "/+" not in path:
            continue
        shared = bool(template) and block_key(path, text) in template
        before_text = not shared or before_text and _HEADING.search(path) is not None
        if before_text:
            kept.append(text)
    return "\n".join(reversed(kept))


# ``block`` is NULL for elements.
_COUNTS = pa.schema([("site", pa.string()), ("path", pa.string()), ("block", pa.int64()), ("vector", pa.int64()),
                     ("pages", pa.int64())])
_VECTOR_BITS = 40


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and token of a task's pages: the sum that identifies its occurrence vector, and the number of pages."""
    sums: dict[tuple[str, str, int | None], list[int]] = {}

    def emptied() -> pa.RecordBatch:
        rows = [(*key, vector % (1 << _VECTOR_BITS), pages) for key, (vector, pages) in sums.items()]
        sums.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(
                zip(*rows, strict=True) if rows else [[]] * len(_COUNTS), _COUNTS.types, strict=True)], schema=_COUNTS)

    for batch in batches:
        for site, number, html in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            tokens, blocks = page_tokens(html)
            # Text in regions that are left out anyway needs no token.
            texts = Counter((path, block_key(path, text)) for path, text in blocks if "/-" not in path)
            elements = (((path, None), count) for path, count in tokens.items() if "/-" not in path)
            for key, count in chain(elements, texts.items()):
                held = sums.setdefault((site, *key), [0, 0])
                held[0] += number * count
                held[1] += 1
            if len(sums) > 100_000:
                yield emptied()
    yield emptied()


def deduce_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Deduce the template of every host of ``pages`` (``site``, ``url``, ``html``).

    Tokens with one occurrence vector form a class; it is valid on at least ``min_pages`` pages. Returns per host
    ``site`` and ``template``: the keys of the blocks of text that are in the class of an element around them. Articles
    that hold the same text on all their pages, such as one article under several addresses, have no slots that would
    tell a template from content, and keep their text.
    """
    number = F.xxhash64("url", "html").bitwiseAND(F.lit((1 << 31) - 1))
    counts = pages.where("site is not null").select("site", number.alias("number"), "html").mapInArrow(
        _token_counts, from_arrow_schema(_COUNTS)).groupBy("site", "path", "block").agg(
        F.pmod(F.sum("vector"), F.lit(1 << _VECTOR_BITS)).alias("vector"), F.sum("pages").alias("pages"))
    valid, element = F.col("pages") >= min_pages, F.col("block").isNull()
    article = F.regexp_extract("path", r"^.*?/\+[^/]*", 0)
    classes = counts.groupBy("site", article.alias("article"), "vector", "pages").agg(
        F.collect_list(F.when(valid & element, F.col("path"))).alias("elements"),
        F.collect_list(F.when(valid & ~element, F.struct("path", "block"))).alias("blocks"),
        F.count("block").alias("texts"))
    nested = F.filter("blocks", lambda block: F.exists(
        "elements", lambda path: F.startswith(F.concat(block["path"], F.lit("/")), F.concat(path, F.lit("/")))))
    joined = F.flatten(F.collect_list("template")).alias("template")
    return classes.select(
        "site", "article", "texts", F.transform(nested, lambda block: block["block"]).alias("template")).groupBy(
        "site", "article").agg(joined, F.sum("texts").alias("texts")).where(
        (F.size("template") > 0) & (F.size("template") < F.col("texts"))).groupBy("site").agg(joined)


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Extract the main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` (blocks in page order, a line each; empty if none) and ``n_chars``. NULL
    html gives an empty text; pages without a host are read by their own markup alone; repeated rows count as pages
    of their own; other columns are ignored.
    """
    rows = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html"), site_of(F.col("url")).alias("site"))
    templates = staged(deduce_templates(rows, min_pages), "page_templates")
    size = templates.agg(F.sum(F.size("template") * 8 + 100)).first()[0] or 0
    known = F.broadcast(templates) if size <= BROADCAST_BYTES else templates

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, frozenset(template or ())) for html, template in zip(
                batch["html"].to_pylist(), batch["template"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return rows.join(known, "site", "left").select(
        F.col("page_id").cast("long"), "url", "html", "template").mapInArrow(
        read, "page_id long, url string, text string, n_chars long")
