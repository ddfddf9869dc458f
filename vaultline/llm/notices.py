"""Licence notices in texts, wordings with a few edits included.

A notice may differ from its catalogue wording by ``k`` edits.  Cut into ``k + 1`` pieces, at least one
piece then stands in the text unchanged.  One pass finds all pieces of all notices (Aho-Corasick), and
the text around each is matched with the whole notice by the ``regex`` library, edits allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .terms import IN_TERM, term_blocks
from .words import Words, range_hashes, text_blocks

#: Phrases that name a licence wherever their words stand in a row, with the licence's label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Wordings of common notices, in lower case and without punctuation, with the licence's label.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license version": "gpl",
    "redistribute it and or modify it under the terms of the gnu": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
    "licensed under cc by": "cc-by",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "released into the public domain": "public-domain",
    "all rights reserved no part of this publication may be reproduced": "all-rights-reserved",
}

#: Characters of a notice for each edit that is allowed in it.
CHARACTERS_PER_EDIT = 12

_SPAN = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int64())])


def _phrase_places(words: Words, phrases: dict[str, str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, number in that text and label of every word at which a phrase starts, in order."""
    found, names = [], []
    for phrase, label in phrases.items():
        spelled = phrase.encode().split()
        data = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        end = np.cumsum([len(w) for w in spelled])
        hashes = range_hashes(data)(end - [len(w) for w in spelled], end)
        count = max(0, len(words.hash) - len(spelled) + 1)
        here = words.text[:count] == words.text[len(spelled) - 1 :][:count]
        for k, word in enumerate(hashes):
            here &= words.hash[k : k + count] == word
        found.append(np.flatnonzero(here))
        names += [label] * len(found[-1])
    place = np.concatenate(found)
    order = np.argsort(place, kind="stable")
    text = words.text[place[order]]
    before = np.cumsum(words.per_text()) - words.per_text()
    return text, place[order] - before[text], np.array(names, dtype=object)[order]


class _Finder:
    """All notices of a catalogue, found in texts whose terms are separated by single blanks."""

    def __init__(self, notices: dict[str, str], per_edit: int):
        self.patterns, pieces = [], {}
        for notice, label in notices.items():
            edits = len(notice) // per_edit
            cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(notice[a:b], []).append((len(self.patterns), a))
            best = regex.compile(f"(?b)\\b(?:{regex.escape(notice, literal_spaces=True)}){{e<={edits}}}\\b")
            self.patterns.append((best, len(notice), edits, label))
        self.pieces = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.pieces.add_word(piece, (len(piece), uses))
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """Start, end, edits and pattern of every notice; texts end with a line feed, which no notice crosses."""
        found, seen = [], {}
        for last, (length, uses) in self.pieces.iter(text):
            for number, offset in uses:
                pattern, size, edits, _ = self.patterns[number]
                start = last + 1 - length - offset
                if start < seen.get(number, 0):
                    continue  # inside a match of this notice
                low, high = max(0, start - edits), start + size + edits
                low = max(low, text.rfind("\n", low, last) + 1)
                stop = text.find("\n", last, high)
                match = pattern.search(text, low, stop if stop >= 0 else high)
                if match:
                    found.append((match.start(), match.end(), sum(match.fuzzy_counts), number))
                    seen[number] = match.end()
        kept = []
        for notice in sorted(found):  # of overlapping notices the one with more matching characters stays
            if kept and notice[0] < kept[-1][1]:
                kept[-1] = max(kept[-1], notice, key=lambda n: n[1] - n[0] - n[2])
            else:
                kept.append(notice)
        return kept


def _spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[str, np.ndarray]:
    """The texts with one blank after each term and a line feed after each text, and where each byte comes from."""
    data = np.insert(data, offsets[1:], 10)  # a line feed at each text's end
    ends = offsets[1:] + np.arange(len(offsets) - 1)
    inside = IN_TERM[data]
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    keep[ends] = True
    plain = np.where(inside, data, np.uint8(32))
    plain[ends] = 10
    source = np.flatnonzero(keep)
    return plain[source].tobytes().decode("latin-1"), source


def _notices(finder: _Finder, data: np.ndarray, offsets: np.ndarray) -> list[list[dict]]:
    """Per text the notices in it, with spans in characters of the text."""
    per_text = [[] for _ in offsets[1:]]
    plain, source = _spaced(data, offsets)
    found = finder.find(plain)
    if found:
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        starts = offsets[:-1] + np.arange(len(offsets) - 1)  # with the line feeds put in before
        for start, end, edits, number in found:
            first, last = int(source[start]), int(source[end - 1]) + 1
            text = int(np.searchsorted(starts, first, side="right")) - 1
            begin = characters[offsets[text]]
            per_text[text].append({
                "label": finder.patterns[number][3], "start": int(characters[first - text] - begin),
                "end": int(characters[last - text] - begin), "edits": edits})
    return per_text


def scanned(documents: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
            per_edit: int = CHARACTERS_PER_EDIT) -> DataFrame:
    """Licence phrases and notices of every text: ``doc_id``, ``n_words``, ``phrases`` and ``notices``.

    Words are runs of letters and digits, compared in lower case (A to Z).  ``phrases`` lists label and
    first word (from 0) of each place where a phrase's words stand in a row, in text order.  ``notices``
    lists label, ``start``, ``end`` (characters, end exclusive) and ``edits`` of each wording that differs
    from the catalogue by at most one edit per ``per_edit`` characters; of overlapping ones the closest
    and longest stays.  Punctuation and white space don't count, and a character beyond ASCII counts as many edits as it has bytes in UTF-8.

    Null and empty texts have no words and empty lists.  Repeated rows and null ids are scanned like
    others, an empty table gives none, and other columns are left out.
    """
    phrases, notices = phrases or PHRASES, notices or NOTICES

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _Finder(notices, per_edit)
        for batch in batches:
            texts = batch.column("text")
            for (at, words), (_, data, offsets) in zip(term_blocks(texts), text_blocks(texts)):
                text, word, label = _phrase_places(words, phrases)
                starts = np.searchsorted(text, np.arange(words.texts + 1)).astype(np.int32)
                places = pa.StructArray.from_arrays([pa.array(label, pa.string()), pa.array(word, pa.int64())], ["label", "word"])
                found = _notices(finder, data, offsets)
                ends = np.cumsum([0] + [len(f) for f in found]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, words.texts), pa.array(words.per_text(), pa.int64()),
                     pa.ListArray.from_arrays(starts, places),
                     pa.ListArray.from_arrays(ends, pa.array(list(chain.from_iterable(found)), _SPAN))],
                    ["doc_id", "n_words", "phrases", "notices"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_words long, phrases array<struct<label:string,word:long>>, "
              "notices array<struct<label:string,start:long,end:long,edits:long>>")
