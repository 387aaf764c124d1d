"""Licence notices in documents, found with a generalised suffix automaton.

The automaton holds every run of words of the licence templates below.  Reading
a document word by word gives its matching statistics: how long the longest run
is that ends at each word and occurs in a template.  Two results follow:

* A known phrase such as "mit license" is a template too.  It stands wherever a
  match is at least as long as the phrase and ends with it.
* Long matches are chained: per template, matches that follow each other in the
  document and in the template cover spans of it.  A document gets the label of
  each template of which a chain covers at least half, and these ``spans``.

``score`` is the largest share of a template that a chain covers, and at least
``NAMED`` if a phrase only names the licence.  Null and empty texts have no
words, labels or places, and score 0.  Repeated rows and licences that stand in a
text several times are all reported; a text of any length is read once, whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from breachlens.llm.batches import map_batches, number_words, pieces, raw_texts, words_of

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Characteristic passages of public licences and of the notices that name them.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("mit", "Released under the MIT License"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
               "in compliance with the License. You may obtain a copy of the License at"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation, either version 3 of the License, "
            "or (at your option) any later version"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]

#: Shortest match, in words, that a chain uses.
LONG = 4
COVERED = 0.5
NAMED = 0.5


class LicenseAutomaton:
    """Suffix automaton over the words of all templates and phrases."""

    def __init__(self, templates: list[tuple[str, str]], phrases: dict[str, str]):
        self.phrases = [(label, words_of(phrase.encode())) for phrase, label in phrases.items()]
        self.templates = [(label, words_of(text.encode())) for label, text in templates]
        self.arcs: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[list[tuple[int, int]]] = [[]]  # where a state's runs end: template and word
        for number, (_, words) in enumerate(self.templates + self.phrases):
            state = 0
            for at, word in enumerate(words):
                state = self._extend(state, word)
                if number < len(self.templates):
                    self.places[state].append((number, at))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.places[self.link[state]] += self.places[state]
        self.ending = self._phrases_by_state()
        self.vocabulary = {word for own in self.arcs for word in own}

    def _new(self, length: int, arcs: dict[bytes, int], link: int) -> int:
        self.arcs.append(arcs)
        self.length.append(length)
        self.link.append(link)
        self.places.append([])
        return len(self.link) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """Add one word after the state ``last`` and return the state of the new run."""
        known = self.arcs[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None if known is not None else self._new(self.length[last] + 1, {}, 0)
        at = last
        while new is not None and at >= 0 and word not in self.arcs[at]:
            self.arcs[at][word] = new
            at = self.link[at]
        if at < 0:
            return new
        target = self.arcs[at][word]
        if self.length[target] != self.length[at] + 1:
            copy = self._new(self.length[at] + 1, dict(self.arcs[target]), self.link[target])
            self.link[target] = copy
            while at >= 0 and self.arcs[at].get(word) == target:
                self.arcs[at][word] = copy
                at = self.link[at]
            target = copy
        if new is None:
            return target
        self.link[new] = target
        return new

    def _phrases_by_state(self) -> list[tuple[int, ...]]:
        """The phrases with which each state's longest run ends."""
        ending: list[tuple[int, ...]] = [()] * len(self.link)
        exact: dict[int, tuple[int, ...]] = {}
        for number, (_, words) in enumerate(self.phrases):
            state = 0
            for word in words:
                state = self.arcs[state][word]
            exact[state] = (*exact.get(state, ()), number)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            ending[state] = ending[self.link[state]] + exact.get(state, ())
        return ending

    def scan(self, words: list[bytes], starts: list[int]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Phrases (number, first word) and long matches (state, length, last
        word) of a text.  ``starts`` are the words from which to read on until a
        word that no template has."""
        arcs, link, length = self.arcs, self.link, self.length
        found, matches = [], []
        for start in starts:
            state = matched = 0
            for at in range(start, len(words) + 1):
                word = words[at] if at < len(words) else None
                following = arcs[state].get(word)
                if following is None:
                    if matched >= LONG:
                        matches.append((state, matched, at - 1))
                    while state and word not in arcs[state]:
                        state = link[state]
                        matched = length[state]
                    following = arcs[state].get(word)
                    if following is None:
                        if word not in self.vocabulary:
                            break
                        continue
                state, matched = following, matched + 1
                for number in self.ending[state]:
                    size = len(self.phrases[number][1])
                    if matched >= size:
                        found.append((number, at - size + 1))
        return found, matches

    def chains(self, matches: list[tuple[int, int, int]]) -> list[dict]:
        """Chains of matches with their label, first and last word in the text, and
        the words and share of a template that they cover.  A chain goes forward in
        the text and in the template and skips at most a template's length of text."""
        by_template: dict[int, list[tuple[int, int, int]]] = {}
        for state, matched, last in matches:
            for number, end in self.places[state]:
                by_template.setdefault(number, []).append((last, end, matched))
        found = []
        for number, runs in by_template.items():
            label, words = self.templates[number]
            open_: list[tuple[int, int, int, int]] = []  # last word in text, in template, words covered, first word
            for last, end, matched in sorted(runs):
                open_ = [chain for chain in open_ if last - chain[0] <= len(words) + matched]
                covered, first = max([(min(matched, end - before) + sum_, begin) for text, before, sum_, begin in open_
                                      if before < end and text < last], default=(0, 0))
                covered, first = max((covered, first), (matched, last - matched + 1))
                open_.append((last, end, covered, first))
                found.append({"label": label, "first_word": first, "last_word": last, "words": covered,
                              "share": covered / len(words)})
        return found


def covered_spans(chains: list[dict]) -> list[dict]:
    """Stretches of text that hold enough of a template.  Of chains of one label
    that overlap, the one that covers most words stays."""
    spans: dict[str, list[dict]] = {}
    for chain in sorted(chains, key=lambda own: (own["last_word"], own["first_word"])):
        if chain["share"] < COVERED:
            continue
        own = spans.setdefault(chain["label"], [])
        if not own or own[-1]["last_word"] < chain["first_word"]:
            own.append(chain)
        elif own[-1]["words"] < chain["words"]:
            own[-1] = chain
    return sorted((span for own in spans.values() for span in own), key=lambda own: (own["first_word"], own["label"]))


def scan_licenses(docs: DataFrame, key: str = "doc_id", templates: list[tuple[str, str]] | None = None,
                  phrases: dict[str, str] | None = None) -> DataFrame:
    """Licence labels, places, spans and score of every document."""
    automaton = LicenseAutomaton(templates or TEMPLATES, phrases or PHRASES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield pa.RecordBatch.from_pylist([
                {key: number, **found} for number, found in
                zip(piece.column(key).to_pylist(), scan_texts(automaton, raw_texts(piece.column("text"))))],
                schema=pa.schema([piece.schema.field(key), *COLUMNS]))

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(key, "text"), run, f"`{key}` {kind}, n_words long, n_base long, first_word long, "
                       "last_word long, base_labels string, labels string, score double, spans array<struct<label:string, "
                       "first_word:long, last_word:long, words:long, share:double>>")


COLUMNS = [pa.field(name, pa.int64()) for name in ("n_words", "n_base", "first_word", "last_word")] + [
    pa.field("base_labels", pa.string()), pa.field("labels", pa.string()), pa.field("score", pa.float64()),
    pa.field("spans", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                                          ("words", pa.int64()), ("share", pa.float64())])))]


def scan_texts(automaton: LicenseAutomaton, texts: list[bytes]) -> Iterator[dict]:
    """Scan texts together.  Reading starts only where two template words stand
    side by side after a foreign word, since shorter runs match nothing."""
    split = [words_of(text) for text in texts]
    numbers, distinct = number_words([word for words in split for word in (*words, b"")])
    known = np.array([word in automaton.vocabulary for word in distinct], bool)[numbers]
    begins = known.copy()
    begins[1:] &= ~known[:-1]
    begins[:-1] &= known[1:]
    ends = np.cumsum([len(words) + 1 for words in split])
    starts = np.split(np.flatnonzero(begins), np.searchsorted(np.flatnonzero(begins), ends[:-1]))
    for words, own, end in zip(split, starts, ends):
        found, matches = automaton.scan(words, (own - (end - len(words) - 1)).tolist())
        chains = automaton.chains(matches)
        spans = covered_spans(chains)
        base = {automaton.phrases[number][0] for number, _ in found}
        at = [start for _, start in found]
        yield {"n_words": len(words), "n_base": len(found), "first_word": min(at, default=None),
               "last_word": max(at, default=None), "base_labels": ",".join(sorted(base)),
               "labels": ",".join(sorted(base | {span["label"] for span in spans})),
               "score": max([NAMED * bool(base), *(chain["share"] for chain in chains)]), "spans": spans}


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence labels and places of every document."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("spans")
