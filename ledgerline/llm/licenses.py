"""License scans by matching template markup.

A template is a license text in which ``<<optional>>...<</optional>>`` regions may be left out and ``<<var:N>>``
stands for up to N arbitrary words; all other wording is mandatory. Each template is compiled into an automaton over
words (case, punctuation and white space do not matter) and a text is accepted where the automaton reaches its end.
Short statements ("all rights reserved") are templates without regions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.common import row_blocks, text_buffer, words

# Phrases that name a licence wherever their words stand consecutively, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Statements, notices and whole texts of common public licences in template markup, with their labels.
TEMPLATES = {
    "mit": [
        "released under the MIT License",
        "licensed under the<<optional>> terms of the<</optional>> MIT license",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice<<optional>> (including the next
        paragraph)<</optional>> shall be included in all copies or substantial portions of the Software. THE SOFTWARE
        IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
        WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
        <<var:12>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
        SOFTWARE""",
    ],
    "isc": [
        """Permission to use, copy, modify, and<<optional>>/or<</optional>> distribute this software for any purpose
        with or without fee is hereby granted, provided that the above copyright notice and this permission notice
        appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND <<var:12>> DISCLAIMS ALL WARRANTIES WITH REGARD TO
        THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var:12>> BE
        LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
        LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
        OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE""",
    ],
    "apache-2.0": [
        """licensed under the Apache License, Version 2.0<<optional>> (the "License"); you may not use
        <<var:4>> except in compliance with the License<</optional>>""",
    ],
    "gpl-3.0": [
        """<<optional>>this work is <</optional>>licensed under the GNU General Public License, version 3""",
        """under the terms of the GNU General Public License as published by the Free Software Foundation,
        either version 3 of the License, or (at your option) any later version""",
    ],
    "gpl-2.0": [
        """under the terms of the GNU General Public License as published by the Free Software Foundation;
        either version 2 of the License, or (at your option) any later version""",
    ],
    "bsd": [
        # With two or three conditions, each with a number, a letter or neither in front.
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: <<var:1>> Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. <<var:1>> Redistributions in binary
        form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution. <<optional>><<var:1>> Neither the name of
        <<var:12>> nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission. <</optional>>THIS SOFTWARE IS PROVIDED BY <<var:12>> "AS
        IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<var:12>> BE LIABLE FOR
        ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
        PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
        CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
        OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
        DAMAGE""",
    ],
    "cc-by-nc-4.0": [
        "licensed under<<optional>> a<</optional>> CC BY-NC 4.0<<optional>> license<</optional>>",
        """licensed under a Creative Commons Attribution-NonCommercial 4.0 International License""",
    ],
    "cc-by-4.0": [
        "licensed under<<optional>> a<</optional>> CC BY 4.0<<optional>> license<</optional>>",
        """licensed under a Creative Commons Attribution 4.0 International License""",
    ],
}

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_MARK = re.compile(r"<<(/?optional|var:\d+)>>")
SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double")


def text_words(text: str) -> list[str]:
    """Words of a text with A-Z in lower case."""
    return _WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))


@dataclass
class Automaton:
    """Word automaton of one template: ``moves[state]`` maps a word (None: any word) to states; ``skips`` are free."""

    moves: list[dict[str | None, set[int]]] = field(default_factory=lambda: [{}])
    skips: list[set[int]] = field(default_factory=lambda: [set()])

    def _state(self) -> int:
        self.moves.append({})
        self.skips.append(set())
        return len(self.moves) - 1

    @classmethod
    def compile(cls, template: str) -> Automaton:
        """Build the automaton; the last state accepts. Raises ValueError on unbalanced markup."""
        made, here, opened = cls(), 0, []
        for part in re.split(r"(<<[^>]*>>)", template):
            if not (mark := _MARK.fullmatch(part)):
                for word in text_words(part):
                    there = made._state()
                    made.moves[here].setdefault(word, set()).add(there)
                    here = there
            elif mark[1] == "optional":
                opened.append(here)
            elif mark[1] == "/optional":
                if not opened:
                    raise ValueError("an optional region is closed but not opened")
                if (start := opened.pop()) != here:
                    made.skips[start].add(here)
            else:
                start, ends = here, []
                for _ in range(int(mark[1][4:])):
                    ends.append(here)
                    there = made._state()
                    made.moves[here].setdefault(None, set()).add(there)
                    here = there
                for end in ends:
                    made.skips[end].add(here)
        if opened:
            raise ValueError("an optional region is not closed")
        return made

    def closure(self, states: Iterable[int]) -> set[int]:
        """The states and all that free moves reach from them."""
        found, rest = set(), list(states)
        while rest:
            state = rest.pop()
            if state not in found:
                found.add(state)
                rest.extend(self.skips[state])
        return found

    def first_words(self) -> set[str | None]:
        return {word for state in self.closure([0]) for word in self.moves[state]}

    def match(self, text: list[str], start: int) -> int | None:
        """End (exclusive) of the longest stretch from ``start`` that the automaton accepts."""
        states, end, accept = self.closure([0]), None, len(self.moves) - 1
        for at in range(start, len(text) + 1):
            if accept in states:
                end = at
            if at == len(text) or not states:
                break
            states = self.closure({
                there for state in states for word in (text[at], None) for there in self.moves[state].get(word, ())})
        return end


def _word_hash(word: str) -> np.uint64:
    return words(pa.array([word]))[2][0]


class LicenseScanner:
    """Finds phrases and templates in columns of texts. ``phrases`` and ``templates`` as ``PHRASES``, ``TEMPLATES``."""

    def __init__(self, phrases: dict[str, str] = PHRASES, templates: dict[str, list[str]] = TEMPLATES):
        self.phrases = [([_word_hash(w) for w in text_words(phrase)], label) for phrase, label in phrases.items()]
        self.templates = [(Automaton.compile(text), label) for label, texts in templates.items() for text in texts]
        self.starts: dict[int, list[tuple[Automaton, str]]] = {}
        for made, label in self.templates:
            for word in made.first_words():
                if word is None:
                    raise ValueError("a template must begin with mandatory or optional wording")
                self.starts.setdefault(int(_word_hash(word)), []).append((made, label))
        # Automata start only at words that one of them begins with.
        self.anchors = np.array(sorted(self.starts), np.uint64)

    def scan(self, texts: pa.Array) -> dict[str, list]:
        """One value per text and column of ``SCHEMA`` but ``doc_id``; memory is bounded by the longest text."""
        data, at = text_buffer(texts)
        row, first, hashes = words(texts)
        n_words = np.bincount(row, minlength=len(texts))
        row_start = np.concatenate([[0], np.cumsum(n_words)])
        places: list[tuple[np.ndarray, str]] = []
        for phrase, label in self.phrases:
            hit = np.flatnonzero(hashes[: len(hashes) - len(phrase) + 1] == phrase[0]) if len(hashes) else first[:0]
            for n, word in enumerate(phrase[1:], 1):
                hit = hit[(hashes[hit + n] == word) & (row[hit + n] == row[hit])]
            places.append((hit, label))
        base = np.concatenate([hit for hit, _ in places])
        n_base = np.bincount(row[base], minlength=len(texts))
        first_word, last_word = np.full(len(texts), np.iinfo(np.int64).max), np.full(len(texts), -1)
        np.minimum.at(first_word, row[base], base - row_start[row[base]])
        np.maximum.at(last_word, row[base], base - row_start[row[base]])
        base_labels: list[set[str]] = [set() for _ in range(len(texts))]
        for hit, label in places:
            for r in np.unique(row[hit]):
                base_labels[r].add(label)
        more, covered = self._templates(data, at, row, first, hashes, row_start, len(texts))
        labels = [a | b for a, b in zip(base_labels, more, strict=True)]
        found = n_base > 0
        return {
            "n_words": n_words, "n_base": n_base,
            "first_word": [int(v) if f else None for v, f in zip(first_word, found, strict=True)],
            "last_word": [int(v) if f else None for v, f in zip(last_word, found, strict=True)],
            "base_labels": [",".join(sorted(x)) for x in base_labels],
            "labels": [",".join(sorted(x)) for x in labels],
            # Sure where a whole template matches; a bare phrase counts half.
            "score": [1.0 if b else 0.5 if a else 0.0 for a, b in zip(base_labels, covered, strict=True)],
        }

    def _templates(self, data, at, row, first, hashes, row_start, n) -> tuple[list[set[str]], list[bool]]:
        labels: list[set[str]] = [set() for _ in range(n)]
        near = np.searchsorted(self.anchors, hashes)
        starts = np.flatnonzero(self.anchors[np.minimum(near, len(self.anchors) - 1)] == hashes)
        known: dict[int, list[str]] = {}
        for start in starts:
            r = int(row[start])
            waiting = [(made, label) for made, label in self.starts[int(hashes[start])] if label not in labels[r]]
            if not waiting:
                continue
            if r not in known:
                known = {r: text_words(data[at[r]:at[r + 1]].tobytes().decode())}
            for made, label in waiting:
                if made.match(known[r], int(start - row_start[r])) is not None:
                    labels[r].add(label)
        return labels, [bool(x) for x in labels]


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """Find license statements in the whole text of every row of ``docs`` (``doc_id``, ``text``).

    Returns per row ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and ``last_word`` (their
    smallest and largest start, NULL without any), ``base_labels`` (of phrases), ``labels`` (of templates too; both
    distinct, sorted and comma-joined) and ``score`` (1 for a whole template, 0.5 for phrases only, else 0). A NULL
    text counts as empty and gives empty labels; repeated rows give repeated results; other columns are ignored.
    """
    scanner = LicenseScanner(phrases, templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in row_blocks(batch["text"]):
                found = scanner.scan(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(start, len(texts)),
                     *(pa.array(found[name], kind) for name, kind in [
                         ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                         ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                         ("score", pa.float64())])],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(scan, SCHEMA)
