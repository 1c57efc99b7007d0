"""Licence notices in documents, found through matches with known licence texts.

All known texts go into one generalised suffix automaton over words.  A document
streams through it once; at each word the automaton gives the longest run of
words ending there that occurs in a known text.  Long runs that follow each
other both in the document and in one licence text are chained into a span, and
the share of the licence text that a span covers decides whether it counts.
Short phrases that name a licence count wherever their words stand in a row.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surplus_spark.llm.text import id_and_text

# Phrases that name a licence.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Notices that licences ask to be put into works, with their labels.
NOTICES = (
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software."""),
    ("apache-2", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer."""),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation"""),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("mpl-2", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
)

# Letters, digits and everything beyond ASCII make words; other bytes separate them.
SEPARATE = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

RESULT = ("n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, "
          "labels array<string>, score double, spans array<struct<label:string,first:long,last:long,coverage:double>>")


def split_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").lower().translate(SEPARATE).split()


class SuffixAutomaton:
    """Every run of words of several texts as a path from state 0.

    ``ends[state]`` lists the (text, position) pairs at which the runs of a
    state end, and ``phrases[state]`` the (words, text) of the whole short texts
    that end there.
    """

    def __init__(self, texts: list[list[bytes]], phrases: int) -> None:
        self.arcs: list[dict[bytes, int]] = [{}]
        self.fail, self.length = [0], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        for words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.phrases: list[list[tuple[int, int]]] = [[] for _ in self.arcs]
        for t, words in enumerate(texts):
            state = 0
            for position, word in enumerate(words):
                state = self.arcs[state][word]
                shorter = state
                while shorter:
                    self.ends[shorter].append((t, position))
                    if t < phrases and position == len(words) - 1 and self.length[shorter] >= len(words):
                        self.phrases[shorter].append((len(words), t))
                    shorter = self.fail[shorter]
        self._inherit_phrases()

    def _inherit_phrases(self) -> None:
        """Longer runs that end with a phrase hold it too."""
        own = [list(p) for p in self.phrases]
        for state in range(1, len(self.arcs)):
            shorter = self.fail[state]
            while shorter:
                self.phrases[state] += [p for p in own[shorter] if p not in self.phrases[state]]
                shorter = self.fail[shorter]

    def _state(self, length: int, fail: int, arcs: dict[bytes, int]) -> int:
        self.arcs.append(dict(arcs))
        self.length.append(length)
        self.fail.append(fail)
        self.ends.append([])
        return len(self.arcs) - 1

    def _split(self, source: int, word: bytes) -> int:
        """The state for runs of exactly one word more than ``source``, taken out of a longer state if needed."""
        target = self.arcs[source][word]
        if self.length[target] == self.length[source] + 1:
            return target
        part = self._state(self.length[source] + 1, self.fail[target], self.arcs[target])
        self.fail[target] = part
        while self.arcs[source].get(word) == target:
            self.arcs[source][word] = part
            if source == 0:
                break
            source = self.fail[source]
        return part

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.arcs[last]:
            return self._split(last, word)
        new, source = self._state(self.length[last] + 1, 0, {}), last
        while word not in self.arcs[source]:
            self.arcs[source][word] = new
            if source == 0:
                return new
            source = self.fail[source]
        self.fail[new] = self._split(source, word)
        return new


class LicenseScanner:
    """Matches one document after the other against phrases and notices."""

    def __init__(self, phrases: dict[str, str], notices: Sequence[tuple[str, str]],
                 least_run: int, most_gap: int, least_coverage: float) -> None:
        self.labels = [*phrases.values(), *(label for label, _ in notices)]
        self.texts = [split_words(t) for t in (*phrases, *(notice for _, notice in notices))]
        self.n_phrases = len(phrases)
        self.automaton = SuffixAutomaton(self.texts, len(phrases))
        self.least_run, self.most_gap, self.least_coverage = least_run, most_gap, least_coverage

    def scan(self, text: str) -> tuple:
        arcs, fail, lengths, phrases = self.automaton.arcs, self.automaton.fail, self.automaton.length, self.automaton.phrases
        found = split_words(text)
        places: list[tuple[int, int]] = []
        runs: list[tuple[int, int, int]] = []
        state = length = 0
        for i, word in enumerate(found):
            following = arcs[state].get(word)
            if following is None:
                if length >= self.least_run:
                    runs.append((i - length, i, state))
                while state and following is None:
                    state = fail[state]
                    following = arcs[state].get(word)
                length = lengths[state]
                if following is None:
                    length = 0
                    continue
            state = following
            length += 1
            if phrases[state]:
                places += [(i - size + 1, t) for size, t in phrases[state] if length >= size]
        if length >= self.least_run:
            runs.append((len(found) - length, len(found), state))
        spans = best_spans([s for s in self.chain(runs) if s["coverage"] >= self.least_coverage])
        named = {self.labels[t] for _, t in places}
        starts = [start for start, _ in places]
        score = 1.0 if places else max((s["coverage"] for s in spans), default=0.0)
        return (len(found), len(places), min(starts, default=None), max(starts, default=None), sorted(named),
                sorted(named | {s["label"] for s in spans}), score, spans)

    def chain(self, runs: list[tuple[int, int, int]]) -> list[dict]:
        """Spans of runs in the order of one notice, each with the share of the notice's words that it covers."""
        open_: dict[int, list[int]] = {}
        closed: list[dict] = []

        def close(t: int) -> None:
            first, last, _, covered = open_.pop(t)
            closed.append({"label": self.labels[t], "first": first, "last": last - 1, "coverage": covered / len(self.texts[t])})

        for start, end, state in runs:
            for t, position in self.automaton.ends[state]:
                if t < self.n_phrases:
                    continue
                begins = position + 1 - (end - start)
                if t in open_ and (start - open_[t][1] > self.most_gap or begins + 1 < open_[t][2]):
                    close(t)
                if t not in open_:
                    open_[t] = [start, end, position + 1, end - start]
                else:
                    new = min(position + 1 - open_[t][2], end - start)
                    open_[t] = [open_[t][0], end, position + 1, open_[t][3] + max(new, 0)]
        for t in list(open_):
            close(t)
        return closed


def best_spans(spans: list[dict]) -> list[dict]:
    """Spans that no overlapping span covers its notice better than; similar notices share most of their words."""
    return [s for s in spans if not any(
        o["coverage"] > s["coverage"] and o["first"] <= s["last"] and s["first"] <= o["last"] for o in spans)]


def license_matches(
    text: Column, phrases: dict[str, str] | None = None, notices: Sequence[tuple[str, str]] | None = None,
    least_run: int = 4, most_gap: int = 12, least_coverage: float = 0.5,
) -> Column:
    """A struct for each text: number of words, phrases found with their first and last place, labels, score and spans.

    Runs of fewer than ``least_run`` words don't count towards a notice, and runs
    more than ``most_gap`` words apart belong to different spans.  A span counts
    if it covers ``least_coverage`` of its notice.  ``score`` is the largest
    coverage, 1 for a phrase.  Null texts count as empty: no places, no labels.
    """
    scanner = LicenseScanner(PHRASES if phrases is None else phrases, NOTICES if notices is None else notices,
                             least_run, most_gap, least_coverage)
    names = ["n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "labels", "score", "spans"]

    @F.pandas_udf(RESULT)
    def run(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scanner.scan(t) for t in texts], columns=names)
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return run(F.coalesce(text, F.lit("")))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and all fields of :func:`license_matches`, one row per row of ``docs``."""
    found = id_and_text(docs, id_col, text_col).select("doc_id", license_matches(F.col("text")).alias("found"))
    return found.select("doc_id", "found.*")
