"""License texts and statements found by templates with optional and replaceable regions.

A template is the wording of a license. ``<<beginOptional>>`` and ``<<endOptional>>``
enclose words that may be missing, and ``<<var 12>>`` stands for up to 12 words of any
kind, such as the holder's name. All templates together become one automaton over
words: a template is accepted where its mandatory words stand exactly, in order and
with nothing else between them. States are sets of places in the templates and are
worked out when a text first reaches them. Case, punctuation and line breaks do not
count, because texts are compared by their words.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Short names that stand for a license wherever they occur.
PHRASES = (("mit", "MIT License"), ("apache", "Apache License"), ("gpl", "General Public License"))

_NOTICE = "<<beginOptional>> Copyright <<beginOptional>> (c) <<endOptional>> <<var 20>> <<beginOptional>> All rights reserved. <<endOptional>> <<endOptional>>"

_MIT = f"""
<<beginOptional>> <<beginOptional>> The <<endOptional>> MIT License <<beginOptional>> (MIT) <<endOptional>> <<endOptional>> {_NOTICE}
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice <<beginOptional>> (including the next paragraph) <<endOptional>>
shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<var 12>> BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = f"""
<<beginOptional>> <<beginOptional>> The <<endOptional>> ISC License <<endOptional>> {_NOTICE}
Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND <<var 12>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var 12>> BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""


def _bsd(third_clause: str) -> str:
    return f"""
{_NOTICE} Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: <<var 1>> Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. <<var 1>> Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY <<var 12>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL <<var 12>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE.
"""


_BSD_THIRD = """
<<var 1>> Neither the name of <<var 12>> nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_APACHE = """
Licensed under the Apache License, Version 2.0 <<beginOptional>> (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
<<beginOptional>> http://www.apache.org/licenses/LICENSE-2.0 <<endOptional>>
<<beginOptional>> https://www.apache.org/licenses/LICENSE-2.0 <<endOptional>>
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License. <<endOptional>>
"""


def _gpl_notice(version: int) -> str:
    return f"""
This program is free software<<beginOptional>>; <<endOptional>> you can redistribute it and/or modify it under the terms of
the GNU General Public License as published by the Free Software Foundation; either version {version} of the License, or
(at your option) any later version.
"""


# SPDX identifiers with the texts and statements that declare their license.
TEMPLATES = (
    ("MIT", _MIT),
    ("MIT", "licensed under the <<beginOptional>> terms of the <<endOptional>> MIT License"),
    ("MIT", "released under the <<beginOptional>> terms of the <<endOptional>> MIT License"),
    ("ISC", _ISC),
    ("BSD-2-Clause", _bsd("")),
    ("BSD-3-Clause", _bsd(_BSD_THIRD)),
    ("Apache-2.0", _APACHE),
    *((f"GPL-{n}.0-or-later", _gpl_notice(n)) for n in (2, 3)),
    *((f"GPL-{n}.0-only", f"licensed under the GNU General Public License, version {n}") for n in (2, 3)),
    *(
        (f"CC-{terms}-{version}", f"licensed under <<var 1>> {name} {terms} {version} <<beginOptional>> International <<endOptional>>")
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in ("3.0", "4.0")
        for name in ("CC", "Creative Commons")
    ),
)

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_WORDS = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))
_MARKUP = re.compile(r"<<(beginOptional|endOptional|var (\d+))>>")


def words_of(text: str) -> list[bytes]:
    """The words of a text: runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.encode().translate(_WORDS).split()


class TokenAutomaton:
    """A deterministic automaton over words that follows all templates at once.

    ``moves[state]`` maps a word to the next state, where 0 means that no template
    goes on, and ``ends[state]`` holds the numbers of the templates that end there.
    State 1 is the start. Words that no template names are all treated as ``None``.
    """

    def __init__(self, templates: tuple[tuple[str, str], ...]) -> None:
        self._after: list[list[tuple[bytes | None, int]]] = [[]]
        self._skips: list[list[int]] = [[]]
        self._last: dict[int, int] = {}
        for number, (_, markup) in enumerate(templates):
            self._last[self._lay_out(markup)] = number
        self.known = {word for moves in self._after for word, _ in moves} - {None}
        self._sets: list[frozenset[int]] = []
        self._numbers: dict[frozenset[int], int] = {}
        self.moves: list[dict[bytes | None, int]] = []
        self.ends: list[tuple[int, ...]] = []
        for places in (frozenset(), self._closed({0})):
            self._state(places)
        self.begins = {word for word in self.known if self.step(1, word)}

    def _place(self) -> int:
        self._after.append([])
        self._skips.append([])
        return len(self._after) - 1

    def _lay_out(self, markup: str) -> int:
        """Add the places of a template behind the common start; returns the last one."""
        at = self._place()
        self._skips[0].append(at)
        opened, done = [], 0
        for mark in [*_MARKUP.finditer(markup), None]:
            for word in words_of(markup[done : mark.start() if mark else len(markup)]):
                at, before = self._place(), at
                self._after[before].append((word, at))
            if mark is None:
                break
            done = mark.end()
            if mark[1] == "beginOptional":
                opened.append(at)
            elif mark[1] == "endOptional":
                end = self._place()
                self._skips[at].append(end)
                self._skips[opened.pop()].append(end)
                at = end
            else:
                end = self._place()
                for _ in range(int(mark[2])):
                    self._skips[at].append(end)
                    at, before = self._place(), at
                    self._after[before].append((None, at))
                self._skips[at].append(end)
                at = end
        return at

    def _closed(self, places: set[int]) -> frozenset[int]:
        seen, todo = set(places), list(places)
        while todo:
            for place in self._skips[todo.pop()]:
                if place not in seen:
                    seen.add(place)
                    todo.append(place)
        return frozenset(seen)

    def _state(self, places: frozenset[int]) -> int:
        if places not in self._numbers:
            self._numbers[places] = len(self._sets)
            self._sets.append(places)
            self.moves.append({})
            self.ends.append(tuple(sorted(self._last[p] for p in places if p in self._last)))
        return self._numbers[places]

    def step(self, state: int, word: bytes | None) -> int:
        """The state after a known word, or after any other one if ``word`` is None."""
        following = self.moves[state].get(word)
        if following is None:
            reached = {to for p in self._sets[state] for wanted, to in self._after[p] if wanted is None or wanted == word}
            following = self.moves[state][word] = self._state(self._closed(reached))
        return following

    def accepted(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """(begin, template, end) of the longest match of every template at every word it begins at."""
        found = []
        known, step, begins = self.known, self.step, self.begins
        for begin, first in enumerate(words):
            if first not in begins:
                continue
            state, longest = 1, {}
            for at in range(begin, len(words)):
                word = words[at]
                state = step(state, word if word in known else None)
                if not state:
                    break
                for number in self.ends[state]:
                    longest[number] = at + 1
            found += [(begin, number, longest[number]) for number in sorted(longest)]
        return found


@lru_cache(maxsize=4)
def _compiled(templates: tuple[tuple[str, str], ...]) -> TokenAutomaton:
    return TokenAutomaton(templates)


def find_licenses(text: Column | str, templates: tuple[tuple[str, str], ...] = PHRASES + TEMPLATES) -> Column:
    """A text's number of words, the share of them within licenses, and every place of a license.

    ``found`` lists ``label``, ``begin`` and ``end`` in words, the end exclusive. A
    template has to begin with a word or an optional region, not with ``<<var>>``.
    A null text has no words.
    """
    span = pa.struct([("label", pa.string()), ("begin", pa.int64()), ("end", pa.int64())])
    result = pa.struct([("n_words", pa.int64()), ("covered", pa.float64()), ("found", pa.list_(span))])

    @F.arrow_udf("n_words long, covered double, found array<struct<label:string,begin:long,end:long>>")
    def find(texts: pa.Array) -> pa.Array:
        automaton, rows = _compiled(templates), []
        for value in texts:
            words = words_of(value.as_py() or "")
            covered, done, found = 0, 0, []
            for begin, number, end in automaton.accepted(words):
                found.append({"label": templates[number][0], "begin": begin, "end": end})
                covered += max(end - max(begin, done), 0)
                done = max(done, end)
            rows.append({"n_words": len(words), "covered": covered / max(len(words), 1), "found": found})
        return pa.array(rows, result)

    return find(F.col(text) if isinstance(text, str) else text)


def licenses_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the short names
    alone; ``labels`` also holds the identifiers of accepted templates, and ``score`` is
    the share of the text's words that belong to any of them.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", find_licenses("text").alias("licenses"))
    docs = docs.select("doc_id", "licenses.*")
    short = F.filter("found", lambda s: s["label"].isin(*(label for label, _ in PHRASES)))
    docs = docs.withColumn("base", short)

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return docs.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base.begin")).alias("first_word"),
        F.array_max(F.col("base.begin")).alias("last_word"),
        labels(F.col("base")).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.col("covered").alias("score"),
    )
