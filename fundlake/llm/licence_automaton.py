"""Licence texts found with a generalised suffix automaton of their words.

The automaton holds every run of words of every licence template. A text streams through it word by word,
which gives the longest run that ends at each word and also stands in some template (its matching statistics).
Long runs of one template that follow each other closely are chained into a span, and the share of the
template that the span covers tells how certain the finding is. Notices of related licences differ in a few words:
a span must hold those of its template, and where spans of different licences overlap, the one that covers most words stays.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from fundlake.llm.texts import documents, each, map_texts

#: Short phrases that count wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Identifiers that source files name on a line of their own, and the licences meant. Endings such as "-only" don't matter.
SPDX = {"MIT": "mit", "Apache-2.0": "apache-2.0", "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd", "ISC": "isc", "Unlicense": "unlicense",
        "GPL-2.0": "gpl-2.0", "GPL-3.0": "gpl-3.0", "LGPL-2.1": "lgpl-2.1", "LGPL-3.0": "lgpl-3.0", "AGPL-3.0": "agpl-3.0",
        "MPL-2.0": "mpl-2.0", "EPL-1.0": "epl-1.0", "EPL-2.0": "epl-2.0", "CC0-1.0": "cc0-1.0", "CC-BY-4.0": "cc-by",
        "CC-BY-SA-4.0": "cc-by-sa", "CC-BY-NC-4.0": "cc-by-nc", "CC-BY-ND-4.0": "cc-by-nd", "CC-BY-NC-SA-4.0": "cc-by-nc-sa",
        "CC-BY-NC-ND-4.0": "cc-by-nc-nd"}

#: The Creative Commons licences by the names that their notices give them.
COMMONS = {"Attribution": "cc-by", "Attribution-ShareAlike": "cc-by-sa", "Attribution-NonCommercial": "cc-by-nc",
           "Attribution-NoDerivatives": "cc-by-nd", "Attribution-NoDerivs": "cc-by-nd",
           "Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa", "Attribution-NonCommercial-NoDerivatives": "cc-by-nc-nd",
           "Attribution-NonCommercial-NoDerivs": "cc-by-nc-nd"}
VERSIONS = ("2.0 Generic", "2.5 Generic", "3.0 Unported", "4.0 International")

#: Notices by which public licences are applied to a work.
TEMPLATES = (
    ("apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
        an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License."""),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("mit", "under the MIT License"),
    ("bsd", "under the BSD License"),
    ("isc", "under the ISC License"),
    ("apache-2.0", "under the Apache 2.0 License"),
    ("mpl-2.0", "under the Mozilla Public License 2.0"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("gpl-3.0", "Licensed under the GNU General Public License, version 3."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution."""),
    ("gpl-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
        details."""),
    ("mpl-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("gpl-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License
        as published by the Free Software Foundation; either version 2 of the License, or (at your option) any
        later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
        details."""),
    ("lgpl-2.1", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License
        as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any
        later version. This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for more
        details."""),
    ("lgpl-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License
        as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for more
        details."""),
    ("agpl-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License
        as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Affero General Public License for more
        details."""),
    ("gpl-2.0", "Licensed under the GNU General Public License, version 2."),
    ("lgpl-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("lgpl-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("agpl-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("gpl-2.0", "Licensed under the GNU General Public License v2.0."),
    ("gpl-3.0", "Licensed under the GNU General Public License v3.0."),
    ("lgpl-2.1", "Licensed under the GNU Lesser General Public License v2.1."),
    ("lgpl-3.0", "Licensed under the GNU Lesser General Public License v3.0."),
    ("agpl-3.0", "Licensed under the GNU Affero General Public License v3.0."),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies."""),
    ("unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
        compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial
        or non-commercial, and by any means."""),
    ("epl-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which
        is available at https://www.eclipse.org/legal/epl-2.0/"""),
    ("epl-1.0", """All rights reserved. This program and the accompanying materials are made available under the terms of the Eclipse
        Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"""),
    ("cc0-1.0", """To the extent possible under law, the author has waived all copyright and related or neighboring rights to this
        work."""),
    ("cc0-1.0", "Licensed under CC0 1.0 Universal."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0."),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0."),
    *((label, f"This work is licensed under a Creative Commons {name} {version} License.")
      for name, label in COMMONS.items() for version in VERSIONS),
    *((label, f"Creative Commons {name} {version.split()[0]}") for name, label in COMMONS.items() for version in VERSIONS),
    *((label, f"SPDX-License-Identifier: {name}") for name, label in SPDX.items()),
)

#: Phrases that tell related licences and their versions apart. A span must hold each that its template has.
TELLING = ("gnu general", "gnu lesser", "gnu affero", "version 2 of the", "version 2 1 of the", "version 3 of the",
           "public license version 2", "public license version 2 1", "public license version 3", "public license v2",
           "public license v3", "eclipse public license 2",
           "eclipse public license v1", *(f"attribution {v}" for v in (2, 3, 4)), "attribution sharealike", "attribution noderivatives",
           "attribution noderivs", *(f"attribution noncommercial {v}" for v in (2, 3, 4)), "attribution noncommercial sharealike",
           "attribution noncommercial noderivatives", "attribution noncommercial noderivs", "by sa", "by nc", "by nd", "by nc sa",
           "by nc nd", "apache 2 0", "public license 2", "public license v 2", *(f"identifier {x}" for x in (
               "gpl 2", "gpl 3", "lgpl 2", "lgpl 3", "agpl 3", "mpl 2", "epl 1", "epl 2", "cc0 1")))

#: A run of fewer words is no evidence, unless it is a whole template.
MIN_RUN = 5
#: Words that may stand between two runs of one span, such as a changed name.
MAX_GAP = 8
#: Share of a template that its span must cover.
MIN_COVER = 0.6

#: Letters, digits and all bytes beyond ASCII stay, in lower case; everything else parts words.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """A text's words in lower case."""
    return text.translate(PLAIN).split()


class SuffixAutomaton:
    """All runs of words of some sequences, as the smallest automaton that accepts them.

    ``length`` is the longest run of each state, ``link`` the state of its longest shorter ending, and ``ends`` holds
    for each sequence in which such a run stands the position where it first ends.
    """

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        self.ends: list[dict[int, int]] = [{}]
        for sequence in sequences:
            last = 0
            for word in sequence:
                last = self.extended(last, word)
        for number, sequence in enumerate(sequences):
            state = 0
            for at, word in enumerate(sequence):
                state = self.next[state][word]
                above = state
                while above > 0 and number not in self.ends[above]:
                    self.ends[above][number] = at
                    above = self.link[above]

    def added(self, length: int, copied: int | None = None) -> int:
        """A new state, with the transitions and the link of ``copied``."""
        self.next.append({} if copied is None else dict(self.next[copied]))
        self.length.append(length)
        self.link.append(0 if copied is None else self.link[copied])
        self.ends.append({})
        return len(self.length) - 1

    def split(self, state: int, word: int, target: int) -> int:
        """The state for runs one word longer than those of ``state``, parted from ``target`` if that holds longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        part = self.added(self.length[state] + 1, target)
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def extended(self, last: int, word: int) -> int:
        """The state of the sequence read so far, one word longer."""
        if word in self.next[last]:
            return self.split(last, word, self.next[last][word])
        new, state = self.added(self.length[last] + 1), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self.split(state, word, self.next[state][word])
        return new


class LicenceScanner:
    """Finds phrases and templates in the words of a text."""

    def __init__(self, phrases: Mapping[str, str] = PHRASES, templates: Sequence[tuple[str, str]] = TEMPLATES, min_run: int = MIN_RUN,
                 max_gap: int = MAX_GAP, min_cover: float = MIN_COVER):
        self.min_run, self.max_gap, self.min_cover = min_run, max_gap, min_cover
        self.labels = [*phrases.values(), *(label for label, _ in templates)]
        self.n_phrases = len(phrases)
        number: dict[bytes, int] = defaultdict(lambda: len(number))
        self.sequences = [[number[w] for w in words_of(t.encode())] for t in (*phrases, *(text for _, text in templates))]
        self.number = dict(number)
        joined = [self.joined(words_of(t.encode())) for t in (*phrases, *(text for _, text in templates))]
        self.telling = [[p for p in (f" {x} ".encode() for x in TELLING) if p in text] for text in joined]
        self.automaton = a = SuffixAutomaton(self.sequences)
        #: For each state the phrases that its runs end with.
        self.phrases: list[list[int]] = [[] for _ in a.length]
        for phrase, sequence in enumerate(self.sequences[: self.n_phrases]):
            state = 0
            for word in sequence:
                state = a.next[state][word]
            self.phrases[state].append(phrase)
        for state in sorted(range(1, len(a.length)), key=a.length.__getitem__):
            self.phrases[state] += self.phrases[a.link[state]]
        self.least = min([min_run, *map(len, self.sequences[self.n_phrases :])])

    @staticmethod
    def joined(words: list[bytes]) -> bytes:
        """Words with a blank around each, in which phrases can be searched."""
        return b" " + b" ".join(words) + b" "

    def runs(self, words: list[bytes]):
        """The long runs that can't grow, as (end, length, state), and every place of a phrase, as (start, phrase)."""
        a, get, least = self.automaton, self.number.get, self.least
        step, length_of, link, phrases_at = a.next, a.length, a.link, self.phrases
        state = length = 0
        runs, places = [], []
        for at, word in enumerate(map(get, words)):
            if word is None:
                if length >= least:
                    runs.append((at, length, state))
                state = length = 0
                continue
            if word not in step[state]:
                if length >= least:
                    runs.append((at, length, state))
                while state and word not in step[state]:
                    state = link[state]
                    length = length_of[state]
                if word not in step[state]:
                    continue
            state = step[state][word]
            length += 1
            for phrase in phrases_at[state]:
                if len(self.sequences[phrase]) <= length:
                    places.append((at + 1 - len(self.sequences[phrase]), phrase))
        if length >= least:
            runs.append((len(words), length, state))
        return runs, places

    def spans(self, runs: list[tuple[int, int, int]], words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """Chains of long runs that cover enough of a template, and its telling phrases: (label, start, end, share covered)."""
        chains: dict[int, list[list[int]]] = defaultdict(list)
        for end, length, state in runs:
            for number, at in self.automaton.ends[state].items():
                size = len(self.sequences[number])
                if number < self.n_phrases or length < min(self.min_run, size):
                    continue
                known, start = chains[number], end - length
                # A run goes on with the last chain if it follows in the text and in the template.
                if known and start - known[-1][1] <= self.max_gap and at >= known[-1][3]:
                    covered = known[-1][2] + min(length, end - known[-1][1], at - known[-1][3])
                    known[-1][1:] = [end, covered, at]
                else:
                    known.append([start, end, length, at])
        enough = [(covered, min(1.0, covered / len(self.sequences[number])), start, end, self.labels[number])
                  for number, found in chains.items() for start, end, covered, _ in found
                  if covered >= self.min_cover * len(self.sequences[number])
                  and (not self.telling[number] or all(p in self.joined(words[start:end]) for p in self.telling[number]))]
        kept, owner = [], {}  # the label that each word belongs to
        for _, share, start, end, label in sorted(enough, reverse=True):
            if all(owner.get(at, label) == label for at in range(start, end)):
                kept.append((label, start, end, share))
                owner.update(dict.fromkeys(range(start, end), label))
        return kept

    def scan(self, text: bytes) -> tuple:
        """The values of :func:`licence_spans` for one text."""
        words = words_of(text)
        runs, places = self.runs(words)
        spans = self.spans(runs, words)
        starts = [start for start, _ in places]
        base = {self.labels[phrase] for _, phrase in places}
        score = max([share for *_, share in spans] + [0.5 * bool(base)])
        return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                ",".join(sorted(base | {label for label, *_ in spans})), score,
                [f"{label}:{start}:{end}:{share:.3f}" for label, start, end, share in sorted(spans)])


def licence_spans(docs: DataFrame, setup: Callable[[], LicenceScanner] = LicenceScanner) -> DataFrame:
    """The licences that each whole text names or quotes.

    Returns ``doc_id``; ``n_words``; ``n_base``, the number of places where a phrase stands, with ``first_word`` and
    ``last_word``, their least and greatest start; ``base_labels``; ``labels``, with those of templates; ``score`` (share of the
    best covered template, or 0.5 for a phrase alone); and ``spans`` (label, first word, end and share covered). Label
    lists are sorted and joined by commas. A null or empty text has no words, places or labels. Every row of ``docs``
    gives a row; other columns are not read.
    """
    fields = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long", "base_labels": "string",
              "labels": "string", "score": "double", "spans": "array<string>"}
    return map_texts(documents(docs), fields, lambda: each(setup().scan))
