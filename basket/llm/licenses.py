"""Find license wording with templates whose regions may be optional or replaceable.

A template is plain wording with two kinds of markup: ``[[ ... ]]`` holds words
that may be left out, ``{{n}}`` stands for up to n words of any kind, such as a
holder's name. Punctuation and case don't matter. Every template is compiled to
an automaton over words; it accepts a place in a text only if all mandatory
words stand there, in order and unchanged. There are templates for short
phrases, for notices that name a license, and for whole license texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Short phrases that mark a licensed text, by label.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}
#: License notices, by SPDX-like label.
NOTICES = {
    "apache-2.0": "licensed under the apache license [[version]] 2 0",
    "agpl": "gnu affero general public license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by-nc": "cc by nc [[sa]] [[nd]]",
    "cc-by-sa": "cc by sa",
    "cc-notice": "[[this]] [[work]] [[is]] licensed under [[a]] [[the]] [[creative commons]] cc by [[nc]] [[sa]] [[nd]]",
    "gpl-notice": "licensed under the gnu [[lesser]] general public license [[version]] [[2]] [[3]]",
    "lgpl": "gnu lesser general public license",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": "[[released]] [[licensed]] under the mit license",
    "mpl": "mozilla public license",
}
_DISCLAIMED = """
IN NO EVENT SHALL {{12}} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS;
OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE
"""
_BSD_TERMS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: [[1]] Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. [[2]] Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution.
"""
_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY {{12}} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
"""
#: Whole license texts as published, from the first to the last word that all copies share.
TEXTS = {
    "apache-2.0-header": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at [[http]] [[https]] www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS
IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
""",
    "bsd-2-clause-text": _BSD_TERMS + _BSD_WARRANTY + _DISCLAIMED,
    "bsd-3-clause-text": _BSD_TERMS
    + """
[[3]] Neither the name of {{12}} nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission.
"""
    + _BSD_WARRANTY
    + _DISCLAIMED,
    "gpl-header": """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version {{1}} of the License, or (at your option) any
later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for
more details.
""",
    "isc-text": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND {{8}} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {{8}} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
""",
    "mit-text": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
notice and this permission notice [[(including the next paragraph)]] shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL {{12}} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "zlib-text": """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the
following restrictions: [[1]] The origin of this software must not be misrepresented; you must not claim that you
wrote the original software. If you use this software in a product, an acknowledgment in the product documentation
would be appreciated but is not required. [[2]] Altered source versions must be plainly marked as such, and must not
be misrepresented as being the original software. [[3]] This notice may not be removed or altered from any source
distribution.
""",
}

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_MARKUP = re.compile(r"\[\[|\]\]|\{\{\d+\}\}|[0-9A-Za-z\x80-\U0010ffff]+")
_MATCHES = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64())]))


class Template:
    """An automaton over words; state 0 is the start."""

    def __init__(self, markup: str):
        self.arcs: list[dict[bytes, set[int]]] = [{}]
        self.any_word: list[set[int]] = [set()]
        self.free: list[set[int]] = [set()]
        state, opened = 0, []
        for token in _MARKUP.findall(markup):
            if token == "[[":
                opened.append(state)
            elif token == "]]":
                self.free[opened.pop()].add(state)
            elif token.startswith("{{"):
                first = state
                passed = []
                for _ in range(int(token[2:-2])):
                    following = self._state()
                    self.any_word[state].add(following)
                    passed.append(state)
                    state = following
                for earlier in passed or [first]:
                    self.free[earlier].add(state)
            else:
                following = self._state()
                self.arcs[state].setdefault(token.lower().encode(), set()).add(following)
                state = following
        if opened:
            raise ValueError(f"optional region is not closed: {markup}")
        if any(state in arcs for arcs in self.any_word):
            raise ValueError(f"a template ends with a word of its own: {markup}")
        self.last = state
        reached = self._closed({0})
        if self.last in reached or any(self.any_word[s] for s in reached):
            raise ValueError(f"a template begins with a mandatory word: {markup}")
        self.first_words = {word for s in reached for word in self.arcs[s]}

    def _state(self) -> int:
        self.arcs.append({})
        self.any_word.append(set())
        self.free.append(set())
        return len(self.arcs) - 1

    def _closed(self, states: set[int]) -> set[int]:
        pending = list(states)
        while pending:
            for following in self.free[pending.pop()] - states:
                states.add(following)
                pending.append(following)
        return states

    def end(self, words: list[bytes], first: int) -> int | None:
        """End of the longest match that begins at word `first`, or None."""
        states, found = self._closed({0}), None
        for place in range(first, len(words)):
            states = self._closed(
                {t for s in states for t in (*self.arcs[s].get(words[place], ()), *self.any_word[s])}
            )
            if self.last in states:
                found = place + 1
            if not states:
                break
        return found


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] | None = None) -> DataFrame:
    """Places of license wording in every text: doc_id, n_words, matches, score.

    Words are maximal runs of letters and digits (A to Z count as a to z, every
    character beyond ASCII as a letter). `matches` has the label and the word
    range [first, end) of each place where a template matches, longest match
    per place; `score` is the share of the text's words inside such ranges.
    Every row gives one row: a null or empty text has no words and score 0,
    repeated rows are judged alike, other columns are ignored.
    """
    compiled = {label: Template(markup) for label, markup in (templates or {**PHRASES, **NOTICES, **TEXTS}).items()}
    by_word: dict[bytes, list[str]] = {}
    for label, template in compiled.items():
        for word in template.first_words:
            by_word.setdefault(word, []).append(label)

    def matches(words: list[bytes]) -> list[tuple[str, int, int]]:
        found = []
        for first in [i for i, word in enumerate(words) if word in by_word]:
            for label in by_word[words[first]]:
                end = compiled[label].end(words, first)
                if end is not None:
                    found.append((label, first, end))
        return found

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places, scores = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                words = _WORD.findall((text.as_py() or b"").lower())
                found = matches(words)
                covered = {i for _, first, end in found for i in range(first, end)}
                counts.append(len(words))
                places.append([{"label": label, "first": first, "end": end} for label, first, end in found])
                scores.append(len(covered) / len(words) if words else 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(places, _MATCHES), pa.array(scores, pa.float64())],
                names=["doc_id", "n_words", "matches", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, n_words long, matches array<struct<label:string,first:long,end:long>>, score double"
    )
