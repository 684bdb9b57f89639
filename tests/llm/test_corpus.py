"""Corpus operators against brute force, round trips and held-out labels, with odd rows. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import (exact_dedup, fingerprints, html_text, licenses, line_dedup, mixing, near_dedup, packing,
                            quality, queries, warc)
from ledgerline.llm.common import in_id_ranges
from ledgerline.session import run_folder

SCHEMA = "doc_id long, text string, source string, kept string, node string, key string"
PROSE = " ".join(f"word{n * 7919 % 1009}" for n in range(120))
TEXTS = [
    (1, PROSE), (2, PROSE.replace(" ", "\n")), (3, PROSE.upper()), (4, PROSE.replace("word5 ", "other ")),
    (5, " ".join(reversed(PROSE.split()))), (6, None), (7, ""), (8, " \t\n"), (9, "!!!"), (10, "???"),
    (11, "und " * 3000), (12, "und " * 2990), (13, "a b"), (14, "a  B"), (None, "no id"), (None, "no id"), (15, "same"),
    (15, "same"), (16, "é ü\x85 " * 40), (17, "All Rights Reserved. CC-BY, cc by all rights reserved"),
    (18, "a <|endoftext|> b<|endoftext|>"),
]


@pytest.fixture(scope="module")
def odd(spark):
    """Rows with NULLs, empty and long texts, copies, repeats and columns named like results."""
    rows = [(i, text, None if n % 5 == 0 else f"s{n % 3}", "x", "y", "z") for n, (i, text) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


def _rows(df):
    return [row.asDict() for row in df.collect()]


def test_exact_groups_match_brute_force(odd, documents):
    for docs in (odd, documents):
        groups = defaultdict(list)
        for row in docs.select("doc_id", "text").collect():
            text = row.text or ""
            groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), row.doc_id is None, row.doc_id or 0))
        want = Counter()
        for bare, members in groups.items():
            keep = min(members)
            for _, no_id, doc_id in members:
                want[None if no_id else doc_id, None if keep[1] else keep[2], len(members),
                     hashlib.sha256(bare.encode()).hexdigest()] += 1
        got = exact_dedup.exact_groups(docs)
        assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in _rows(got)) == want
        kept = exact_dedup.drop_exact_copies(docs)
        assert kept.columns == docs.columns and kept.count() == len(groups)


def test_near_groups_match_brute_force(odd, documents):
    for docs in (odd, documents.where("length(text) < 6000")):
        rows = docs.select("doc_id", "text").where("doc_id is not null").distinct().collect()
        grams = {}
        for row in rows:
            found = licenses.text_words(row.text or "")
            grams[row.doc_id] = Counter(tuple(found[n:n + 5]) for n in range(max(1, len(found) - 4))) if found else (
                Counter({row.text or "": 1}))
        index = defaultdict(set)
        for doc_id, counts in grams.items():
            for gram in counts:
                index[gram].add(doc_id)
        root = {doc_id: doc_id for doc_id in grams}

        def top(doc_id, root=root):
            while root[doc_id] != doc_id:
                doc_id = root[doc_id]
            return doc_id

        for doc_id, counts in grams.items():
            for other in {o for gram in counts for o in index[gram] if o > doc_id}:
                if (counts & grams[other]).total() >= 0.8 * (counts | grams[other]).total():
                    low, high = sorted((top(doc_id), top(other)))
                    root[high] = low
        got = {r["doc_id"]: r["class_id"] for r in _rows(near_dedup.near_groups(docs)) if r["doc_id"] is not None}
        assert got == {doc_id: top(doc_id) for doc_id in grams}


def test_large_group_of_near_copies_stays_together(spark):
    words = PROSE.split()
    rows = [(n, " ".join([*words[:40], f"new{n}", *words[40:]])) for n in range(300)]
    got = near_dedup.near_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r["class_id"], r["class_size"]) for r in _rows(got)} == {(0, 300)}
    assert got.where("kept").count() == 1


def test_signatures_estimate_weighted_similarity():
    a, b = Counter({n: 1 + n % 7 for n in range(400)}), Counter({n: 1 + n % 5 for n in range(100, 500)})
    signed = [near_dedup.signatures(np.zeros(len(c), int), near_dedup.mix(np.array(list(c), np.uint64)),
                                    np.array(list(c.values())), 1)[0] for c in (a, b)]
    assert abs((signed[0] == signed[1]).mean() - (a & b).total() / (a | b).total()) < 0.1


def test_mix_stays_within_a_block_of_its_shares(odd):
    shares = {"a": 51, "b": 30, "c": 18, "d": 1}
    done = Counter()
    for slot, (source, block, at, release, deadline) in enumerate(mixing.schedule_period(shares), 1):
        assert at == slot - 1 and release <= at < deadline and block == done[source]
        done[source] += 1
        assert all(abs(done[name] - slot * share / 100) < 1 for name, share in shares.items())
    assert Counter(map(str, mixing.mixed(odd).collect())) == Counter(map(str, odd.collect()))


def test_small_sources_are_interleaved(documents):
    order = [row.source for row in mixing.mixed(documents).select("source").collect()]
    changes = sum(one != other for one, other in zip(order, order[1:]))
    assert changes > 5 * len(set(order))


def test_packing_round_trip(odd, documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for docs in (odd.where("doc_id is not null").dropDuplicates(["doc_id"]), documents):
        pieces, places = defaultdict(list), defaultdict(list)
        for row in _rows(packing.pack_documents(docs, queries.ranks_file())):
            pieces[row["doc_id"]].append(row)
            places[row["sequence_id"]].append((row["offset"], row["length"]))
        for row in docs.select("doc_id", "text").collect():
            ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
            at = 0
            for piece in sorted(pieces.pop(row.doc_id), key=lambda p: p["start"]):
                cut = np.array(ids[at:at + piece["length"]], "<u4")
                assert (piece["start"], piece["doc_tokens"], piece["ids_crc32"]) == (at, len(ids), zlib.crc32(cut.tobytes()))
                at += piece["length"]
            assert at == len(ids)
        assert not pieces
        for spans in places.values():
            ends = np.cumsum([0, *(length for _, length in sorted(spans))])
            assert [offset for offset, _ in sorted(spans)] == ends[:-1].tolist() and ends[-1] <= packing.SEQUENCE
    assert sum(length for spans in places.values() for _, length in spans) > 0.98 * packing.SEQUENCE * len(places)


def test_sequences_follow_the_order_of_documents(spark):
    rows = [(n, PROSE * (1 + n * 7 % 5 if n % 2 else 1) + " tail" * (n * 13 % 90)) for n in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7).orderBy("doc_id")
    got = _rows(packing.pack_documents(docs, queries.ranks_file()))
    ids = [r["sequence_id"] for r in got]
    assert set(ids) == set(range(max(ids) + 1)) and len({r["doc_id"] for r in got}) == 1000
    assert np.corrcoef(ids, [r["doc_id"] for r in got])[0, 1] > 0.95


def test_fingerprints_of_versions(odd, documents):
    for docs in (odd.where("doc_id is not null").dropDuplicates(["doc_id"]), documents):
        texts = {row.doc_id: row.text or "" for row in docs.collect()}
        order = sorted(texts, reverse=True)
        got = {r["doc_id"]: r for r in _rows(fingerprints.version_fingerprints(docs))}
        for doc_id, after in zip(order, [*order[1:], order[0]], strict=True):
            text, half = texts[doc_id], len(texts[doc_id]) // 2
            edited = text[:len(text) - half] + texts[after][:half]
            assert got[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
            assert 0 <= got[doc_id]["near_edited"] <= 1 and 0 <= got[doc_id]["near_next"] <= 1
    assert np.mean([r["near_edited"] for r in got.values()]) > 0.2 > np.mean([r["near_next"] for r in got.values()])


def test_every_changed_paragraph_of_a_long_text_is_recovered(spark):
    lines = [f"paragraph {n}" for n in range(1500)]
    rows = [("\n".join(lines), "\n".join([*lines[:at], f"edit {at}", *lines[at + 1:]])) for at in range(0, 1500, 300)]
    rows += [("\n".join(lines), "\n".join(lines[:700] + [f"new {n}" for n in range(900)])), ("", "a"), ("", "")]
    digests = [fingerprints.paragraph_digests(F.col(name)).alias(name) for name in ("one", "other")]
    for row in spark.createDataFrame(rows, "one string, other string").select(*digests).select(
            "one", "other", fingerprints.changed_paragraphs(F.col("one"), F.col("other")).alias("changes"),
            fingerprints.likeness(F.col("one"), F.col("other")).alias("near")).collect():
        one, other = set(row.one), set(row.other)
        assert sorted(key for part in row.changes for key in part.left) == sorted(one - other)
        assert sorted(key for part in row.changes for key in part.right) == sorted(other - one)
        assert row.near == (len(one & other) / len(one | other) if one | other else 1)


def test_likeness_comes_from_the_returned_fingerprints(spark, documents):
    """Exact against brute force, however many paragraphs differ; read back from the text alone."""
    lines = [f"paragraph {n}" for n in range(3000)]
    texts = {9: "", 8: "\n".join(lines), 7: "\n".join([*lines[:50], "edit", *lines[50:]]), 6: "\n".join(lines[1000:]),
             5: "\n".join(lines[1000:2000]), 4: "one line", 3: "one line", 2: "other", 1: ""}
    made = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for docs in (made, documents):
        digests = {r.doc_id: set(r.keys) for r in docs.select(
            "doc_id", fingerprints.paragraph_digests(F.col("text")).alias("keys")).collect()}
        got = fingerprints.version_fingerprints(docs).withColumn("again", fingerprints.fingerprint_likeness(
            fingerprints.read(F.col("fingerprint")), fingerprints.read(F.col("edited_fingerprint")))).collect()
        assert all(r.again == r.near_edited for r in got)
        order = sorted(digests, reverse=True)
        after = dict(zip(order, [*order[1:], order[0]]))
        for r in got:
            one, other = digests[r.doc_id], digests[after[r.doc_id]]
            want = len(one & other) / len(one | other) if one | other else 1
            assert abs(r.near_next - want) < 1e-9


def test_id_ranges_are_even_whatever_the_ids(spark):
    ids = [*range(1000), 10**15, -10**15, *[None] * 300]
    rows = spark.createDataFrame([(n,) for n in ids], "id long").withColumn("tie", F.xxhash64(F.monotonically_increasing_id()))
    got = in_id_ranges(rows, "id", F.col("tie"), 100, "part").collect()
    sizes = Counter(r.part for r in got)
    assert max(sizes.values()) < 200 and set(sizes) == set(range(len(sizes))) and len(sizes) >= 12
    known = sorted((r.id, r.part) for r in got if r.id is not None)
    assert [part for _, part in known] == sorted(part for _, part in known)
    assert max(r.part for r in got if r.id is None) < known[0][1]


def test_archives_round_trip(spark):
    long, short = "<p>é</p>" * 20, "x" * 99
    rows = [(3, "http://a/ b\n", long), (2, None, long), (1, "u", short), (4, "u", short), (5, "u", None), (None, "n", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    folder = run_folder(spark, "archives")
    manifest = warc.write_archives(pages, folder, file_bytes=300, shard_rows=2)
    got = {r["page_id"]: r for r in _rows(warc.read_archives(spark, folder, manifest))}
    assert manifest.count() > 2 and set(got) == {row[0] for row in rows}
    for page_id, _, html in rows:
        assert got[page_id]["payload_digest"] == hashlib.sha256((html or "").encode()).hexdigest()
        assert got[page_id]["payload_bytes"] == len((html or "").encode())
        repeat = page_id in (3, None)
        assert (got[page_id]["record_type"], got[page_id]["refers_to"]) == (("revisit", 2) if repeat else ("response", None))
        assert got[page_id]["payload"] == (None if repeat else html or "")
    again = run_folder(spark, "archives")
    assert sorted(map(str, warc.write_archives(pages, again, 300, 2).collect())) == sorted(map(str, manifest.collect()))


def test_license_places_and_templates(odd, documents):
    for docs in (odd, documents):
        texts = {row.doc_id: row.text or "" for row in docs.collect()}
        for row in _rows(licenses.scan_licenses(docs)):
            found = licenses.text_words(texts[row["doc_id"]])
            places = [(n, label) for phrase, label in licenses.PHRASES.items() for n in range(len(found))
                      if found[n:n + len(phrase.split())] == phrase.split()]
            assert (row["n_words"], row["n_base"]) == (len(found), len(places))
            assert row["first_word"] == min((n for n, _ in places), default=None)
            assert row["last_word"] == max((n for n, _ in places), default=None)
            assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
            assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(","))
    made = licenses.Automaton.compile("you may<<optional>> not<</optional>> use <<var:2>> here")
    for text, end in [("you may use it here", 5), ("you may not use this file here now", 7), ("you may use a b c here", None)]:
        assert made.match(text.split(), 0) == end


def test_boilerplate_lines_are_relative_to_their_site(spark):
    rows = [(n, "a" if n < 30 else "b", f"menu\nown {n}\nmenu" if n < 50 else "menu") for n in range(50)]
    rows += [(50, None, "menu"), (51, "a", None), (52, "c", "menu")]
    got = {r["page_id"]: r for r in _rows(line_dedup.drop_boilerplate_lines(
        spark.createDataFrame(rows, "page_id long, site string, text string")))}
    assert got[3]["text"] == "own 3" and got[3]["n_dropped"] == 2 and got[40]["text"] == "own 40"
    assert got[50]["text"] == got[52]["text"] == "menu" and got[51]["text"] == ""


def test_boilerplate_lines_of_small_sites(spark):
    rows = [(n, f"site{size}", f"menu\nown {n}") for size in (2, 3, 19) for n in range(size * 100, size * 101)]
    got = _rows(line_dedup.drop_boilerplate_lines(spark.createDataFrame(rows, "page_id long, site string, text string")))
    assert len(got) == 24
    assert all(r["text"] == f"own {r['page_id']}" for r in got)


def test_main_text_leaves_out_boilerplate(spark):
    body = ('<nav>menu</nav><div class="cookie-notice">ok</div><article><h1>T&amp;t</h1><p>a <b>b</b>\n c<br>d'
            '<div class="comments"><p>no</div></article><footer>f</footer>')
    rows = [(1, "http://h/1", body), (2, "http://h/2", None), (3, None, "plain <script>x</script>text")]
    rows += [(n, f"http://site/{n}", f"<div id=x>Welcome</div><div id=y>story {n}</div>") for n in range(10, 20)]
    got = {r["page_id"]: r["text"] for r in _rows(html_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")))}
    assert got[1] == "T&t\na b c d" and got[2] == "" and got[12] == "story 12"


def test_template_text_inside_articles_is_left_out(spark):
    rows = [(n, f"http://site/{n}", f"<body><article><h1>Title {n}</h1><div class=x>Read our <b>offer</b></div>"
             f"<p>story {n}</p>{'<p>Shared by some</p>' * (n % 2)}<p>Written by hand</p></article>") for n in range(12)]
    rows += [(n, f"http://same/{n}", f"<article id=a{n // 29}><p>Text {n // 29}</p></article>") for n in range(20, 30)]
    got = {r["page_id"]: r["text"] for r in _rows(html_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")))}
    assert got[2] == "Title 2\nstory 2" and got[3] == "Title 3\nstory 3\nShared by some" and got[20] == "Text 0"


def test_shared_headings_stay_with_their_text(spark):
    rows = [(n, f"http://site/{n}", f"<article><h1>Title {n}</h1><h2 class=a>Summary</h2><p>story {n}</p><h3>Notice</h3>"
             f"<p>Written by hand</p></article>") for n in range(8)]
    got = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in _rows(got)} == {n: f"Title {n}\nSummary\nstory {n}" for n in range(8)}


def test_whole_licenses_match_only_with_their_own_conditions(spark):
    """Licence texts with optional parts filled in or left out, and made-up changes to their conditions."""
    mit, bsd, isc = (licenses.TEMPLATES[name][-1] for name in ("mit", "bsd", "isc"))

    def filled(template, optional):
        text = template if optional else re.sub(r"<<optional>>.*?<</optional>>", " ", template, flags=re.DOTALL)
        text = re.sub(r"<</?optional>>", " ", text).replace("<<var:12>>", "THE COPYRIGHT HOLDERS")
        return f"Copyright 2024 A. {' '.join(text.replace('<<var:1>>', '*' if optional else '1.').split())}. Thanks."

    texts = [(n, filled(template, optional)) for n, (template, optional) in enumerate(
        (template, optional) for template in (mit, bsd, isc) for optional in (True, False))]
    texts += [(10 + n, text.replace("THE SOFTWARE IS", "It must not be sold. THE SOFTWARE IS").replace(
        "THIS SOFTWARE IS", "It must not be sold. THIS SOFTWARE IS")) for n, text in texts]
    got = {r["doc_id"]: r["labels"] for r in _rows(licenses.scan_licenses(
        spark.createDataFrame(texts, "doc_id long, text string")))}
    assert got == dict(enumerate(["mit", "mit", "bsd", "bsd", "isc", "isc"])) | {n: "" for n in range(10, 16)}


def test_quality_of_held_out_documents(spark, odd, sf001):
    labels = {row.doc_id: row.quality for row in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    scores = [row for row in queries.document_quality(spark, sf001).collect() if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in scores]) > 0.95
    assert quality.score_quality(odd, None).where("score = 1").count() == odd.count()


def test_empty_tables_give_empty_results(odd):
    none = odd.where("false")
    pages = none.selectExpr("doc_id page_id", "text url", "text html", "text site", "text")
    for made in (exact_dedup.exact_groups(none), exact_dedup.drop_exact_copies(none), near_dedup.near_groups(none),
                 mixing.mixed(none), packing.pack_documents(none, queries.ranks_file()),
                 fingerprints.version_fingerprints(none), licenses.scan_licenses(none),
                 line_dedup.drop_boilerplate_lines(pages), html_text.extract_main_text(pages),
                 warc.write_archives(pages, run_folder(none.sparkSession, "archives")), quality.keep_good(none, None)):
        assert made.count() == 0
