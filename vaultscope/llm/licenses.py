"""License texts and notices inside documents, by matching statistics over a suffix automaton of license templates."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that count at every place where their words stand in a row, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Notices that licenses ask to be put in files, and short statements of a license, with their labels.
TEMPLATES = [
    ("mit", "released under the MIT license"),
    ("mit", "licensed under the MIT license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction"),
    ("apache-2.0", "licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2"),
    ("gpl-or-later", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("cc-by-4.0", "licensed under CC BY 4.0"),
    ("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]
#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest parts words.
TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TO_WORDS).split()


class Automaton:
    """Generalised suffix automaton: each state is a set of word sequences that end at the same template places."""

    def __init__(self, templates: list[tuple[str, str]], phrases: dict[str, str]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.labels = [label for label, _ in templates]
        self.sizes = [len(words_of(text)) for _, text in templates]
        self.places: list[set[tuple[int, int]]] = [set()]  # (template, words before the end)
        for n, (_, text) in enumerate(templates):
            self._add(words_of(text), n)
        ends = {self._add(words_of(text)): (label, len(words_of(text))) for text, label in phrases.items()}
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            self.places[self.link[state]] |= self.places[state]
        self.phrases: list[list[tuple[str, int]]] = []  # those that end where the state does
        for state in range(len(self.link)):
            own = []
            while state > 0:
                if state in ends:
                    own.append(ends[state])
                state = self.link[state]
            self.phrases.append(own)

    def _state(self, length: int, like: int | None = None) -> int:
        self.next.append({} if like is None else dict(self.next[like]))
        self.link.append(0 if like is None else self.link[like])
        self.length.append(length)
        self.places.append(set())
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state behind ``state`` and ``word`` for exactly the sequences of ``state``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, like=target)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, words: list[bytes], template: int | None = None) -> int:
        last = 0
        for at, word in enumerate(words, 1):
            if word in self.next[last]:
                last = self._split(last, word)
            else:
                new, state = self._state(self.length[last] + 1), last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                self.link[new] = self._split(state, word) if state >= 0 else 0
                last = new
            if template is not None:
                self.places[last].add((template, at))
        return last

    def scan(self, words: list[bytes]) -> tuple[list[tuple[str, int]], list[tuple[int, int, int]]]:
        """Phrases as (label, first word) and maximal matches as (state, words, end), from one pass over the text."""
        follow, link, lengths, phrases = self.next, self.link, self.length, self.phrases
        first = follow[0]
        found, matches = [], []
        state = length = 0
        for at, word in enumerate(words):
            if not state and word not in first:
                continue
            if word not in follow[state]:
                if length >= 3:
                    matches.append((state, length, at))
                while state > 0 and word not in follow[state]:
                    state = link[state]
                    length = lengths[state]
                if word not in follow[state]:
                    continue
            state = follow[state][word]
            length += 1
            for label, size in phrases[state]:
                if size <= length:
                    found.append((label, at + 1 - size))
        if length >= 3:
            matches.append((state, length, len(words)))
        return found, matches

    def spans(self, matches: list[tuple[int, int, int]], gap: int = 12) -> list[tuple[int, float, int, int]]:
        """(template, covered share, first word, end) of chained matches.

        Matches chain if they follow each other in text and template, with at most ``gap``
        words of text between them.
        """
        open_: dict[int, list[int]] = {}  # template: covered words, first word, end in the text, end in the template
        out = []

        def close(template: int) -> None:
            covered, first, end, _ = open_.pop(template)
            out.append((template, covered / self.sizes[template], first, end))

        for state, length, end in matches:
            places: dict[int, list[int]] = defaultdict(list)
            for template, at in self.places[state]:
                places[template].append(at)
            for template, ends in places.items():
                chain = open_.get(template)
                later = [e for e in ends if chain and e > chain[3] and end - length - chain[2] <= gap]
                if later:
                    at = min(later)
                    new = min(length, at - chain[3], end - chain[2])  # words that the chain has not covered yet
                    open_[template] = [chain[0] + new, chain[1], end, at]
                else:
                    if chain:
                        close(template)
                    open_[template] = [length, end - length, end, min(ends)]
        for template in list(open_):
            close(template)
        return out


@cache
def _automaton() -> Automaton:
    return Automaton(TEMPLATES, PHRASES)


def license_spans(text: str | None, least: float = 0.8) -> list[tuple[str, float, int, int]]:
    """(label, covered share, first word, end) of each template of which the text holds ``least`` or more."""
    automaton = _automaton()
    spans = automaton.spans(automaton.scan(words_of(text))[1])
    return sorted((automaton.labels[t], share, a, b) for t, share, a, b in spans if share >= least)


def scan_licenses(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Licenses in every document's whole text.

    Columns: doc_id, n_words, n_base (places of the base phrases), first_word and last_word
    (their smallest and largest start; null without any), base_labels, labels (with those of
    templates of which ``least`` or more is covered), score (the largest covered share; a
    phrase counts as 1) and spans (label, share, first_word, end).  A null text counts as
    empty.  Repeated rows are scanned each; an empty table gives no rows.
    """
    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, spans array<struct<label: string, share: double, first_word: long, end: long>>"
    )
    span = pa.struct([("label", pa.string()), ("share", pa.float64()), ("first_word", pa.int64()), ("end", pa.int64())])
    types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64(), pa.list_(span)]
    names = [c.split()[0] for c in schema.split(", ")[:8]] + ["spans"]

    def row(doc_id: int | None, text: str | None) -> tuple:
        automaton, words = _automaton(), words_of(text)
        found, matches = automaton.scan(words)
        spans = automaton.spans(matches)
        kept = sorted((automaton.labels[t], s, a, b) for t, s, a, b in spans if s >= least)
        starts, base = [at for _, at in found], {label for label, _ in found}
        score = 1.0 if found else max((s for _, s, _, _ in spans), default=0.0)
        return (
            doc_id, len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | {label for label, *_ in kept})), min(1.0, score),
            [dict(zip(("label", "share", "first_word", "end"), k)) for k in kept],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row(d, t.as_py()) for d, t in zip(batch.column("doc_id").to_pylist(), batch.column("text"))]
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
