"""Finds licence statements by phrases and by templates with optional and replaceable wording.

A template is compiled into an automaton over words. Words in ``[ ]`` may be missing, ``( )`` holds
wordings of which one must stand there, and ``<n>`` stands for up to n words of any kind, such as a
holder's name. All other words are mandatory and must match exactly. The automaton starts wherever a template's opening words stand.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

from pyspark.sql import DataFrame

from courierflow.llm.tables import map_columns

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

MIT = """
permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software
to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense
and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions
the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies or substantial portions
of the software the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of
merchantability fitness for a particular purpose and noninfringement in no event shall <20> be liable for any claim damages or other liability
whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software
"""
BSD = """
redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
[1|a] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
[2|b] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
in the documentation and or other materials provided with the distribution {}
this software is provided by <20> as is and any express or implied warranties including but not limited to the implied warranties of
merchantability and fitness for a particular purpose are disclaimed in no event shall <20> be liable for any direct indirect incidental special
exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data or profits or
business interruption however caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise
arising in any way out of the use of this software even if advised of the possibility of such damage
"""
BSD_ADVERTISING = """[3|c] all advertising materials mentioning features or use of this software must display the following acknowledgement
this product includes software developed by <20>"""
BSD_NAMES = """[3|4|c|d] neither the name of <20> nor the names of its contributors may be used to endorse or promote products derived from this
software without specific prior written permission"""

NUMBERED = "(version {0}|v{0}|v {0}|{0})"
GNU = [("gpl-2.0", "", "2"), ("gpl-3.0", "", "3"), ("lgpl-2.0", "library", "2"), ("lgpl-2.1", "lesser", "2 1"), ("lgpl-3.0", "lesser", "3"),
       ("agpl-3.0", "affero", "3")]
COMMONS = {"nc": "(noncommercial|non commercial)", "sa": "(sharealike|share alike)", "nd": "(noderivatives|noderivs|no derivatives|no derivs)"}


def references() -> Iterator[tuple[str, str]]:
    """Label and wording of what follows "licensed under" and the like."""
    the = "[a|the|the terms of the]"
    yield "apache-2.0", f"{the} apache [software] license {NUMBERED.format('2 0')}"
    yield "mit", f"{the} mit license"
    yield "bsd", f"{the} [new|modified|simplified] [2 clause|3 clause|4 clause] bsd [2 clause|3 clause|4 clause] license"
    for label, kind, number in GNU:
        yield label, f"{the} gnu {kind} general public license [as published by the free software foundation] [either] {NUMBERED.format(number)}"
    for kinds in ((), ("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd")):
        for number in ("1 0", "2 0", "2 5", "3 0", "4 0"):
            label = "-".join(["cc-by", *kinds, number.replace(" ", ".")])
            yield label, f"{the} [creative commons] (cc by|by) {' '.join(kinds)} {number}"
            yield label, f"{the} [cc|creative commons] attribution {' '.join(COMMONS[k] for k in kinds)} [license] {NUMBERED.format(number)}"


#: Label and wording of licence texts and notices, in lower case without punctuation. Of a notice, the sentence that
#: grants the licence is prescribed: files often leave out the disclaimer after it, which doesn't change what is granted.
TEMPLATES = [
    ("mit", MIT),
    *(("bsd", BSD.format(more)) for more in ("", BSD_NAMES, f"{BSD_ADVERTISING} {BSD_NAMES}")),
    *((label, f"{verb} under {wording}") for verb in ("licensed", "released", "distributed", "available") for label, wording in references()),
    *((label, f"redistribute it and or modify it under the terms of {wording}") for label, kind, number in GNU for wording in (
        f"the gnu {kind} general public license [as published by the free software foundation] [either] {NUMBERED.format(number)}",
        f"version {number} of the gnu {kind} general public license")),
    ("copyright", "copyright <60> all rights reserved"),
]

# Lower-case letters, digits and all bytes of other scripts belong to words.
_TO_SPACE = bytes(b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(_TO_SPACE).split()


class Template:
    """A word automaton; state i is the place before its i-th part."""

    def __init__(self, wording: str):
        # Parts: (wordings to choose from, may be missing) or the largest number of replaceable words.
        self.parts: list[tuple[list[list[bytes]], bool] | int] = []
        for optional, choice, any_, word in re.findall(r"\[([^\]]*)\]|\(([^)]*)\)|<(\d+)>|(\w+)", wording):
            self.parts.append(int(any_) if any_ else ([w.encode().split() for w in (optional or choice or word).split("|")], bool(optional)))
        opening = []
        for part in self.parts:
            if isinstance(part, int) or part[1] or len(part[0]) > 1:
                break
            opening += part[0][0]
        self.opening = b" " + b" ".join(opening) + b" "

    def match(self, words: list[bytes], start: int) -> tuple[int, int] | None:
        """End of the longest match from ``start`` and its number of prescribed words."""
        best, states, seen = None, [(0, start, 0)], set()
        while states:
            part, at, exact = states.pop()
            if (part, at) in seen:
                continue
            seen.add((part, at))
            if part == len(self.parts):
                best = max(best or (at, exact), (at, exact))
            elif isinstance(now := self.parts[part], int):
                states += [(part + 1, at + n, exact) for n in range(min(now, len(words) - at) + 1)]
            else:
                wordings, optional = now
                if optional:
                    states.append((part + 1, at, exact))
                states += [(part + 1, at + len(w), exact + len(w)) for w in wordings if words[at:at + len(w)] == w]
        return best


@cache
def compiled() -> dict[bytes, list[tuple[str, Template]]]:
    """Labels and templates by opening words."""
    out = defaultdict(list)
    for label, wording in TEMPLATES:
        template = Template(wording)
        out[template.opening].append((label, template))
    return out


def places(joined: bytes, phrase: bytes) -> list[int]:
    """Word numbers at which ``phrase`` stands; both begin and end with a space, and words are joined by one."""
    out, number, last = [], 0, 0
    at = joined.find(phrase)
    while at >= 0:
        number += joined.count(b" ", last, at)
        out.append(number)
        last = at
        at = joined.find(phrase, at + 1)
    return out


def scan(text: str | None) -> tuple[int, list[int], set[str], set[str], float]:
    """Words, places and labels of phrases, labels of templates, and score of a text."""
    words = words_of(text)
    joined = b" " + b" ".join(words) + b" "
    found, base, more, score = [], set(), set(), 0.0
    for phrase, label in PHRASES.items():
        if at := places(joined, b" %b " % phrase.encode()):
            found += at
            base.add(label)
            score = 0.5
    for opening, templates in compiled().items():
        for start in places(joined, opening):
            for label, template in templates:
                if end := template.match(words, start):
                    more.add(label)
                    score = max(score, end[1] / (end[0] - start))
    return len(words), found, base, more, score


def license_labels(docs: DataFrame) -> DataFrame:
    """Licence statements of every whole text, one row per row of ``docs``.

    ``n_base`` counts the places of phrases, ``first_word`` and ``last_word`` are the smallest and
    largest of them (null without one). ``base_labels`` are those of phrases, ``labels`` also those of
    templates; both are sorted and joined by commas. ``score`` is the share of prescribed words in
    the best template match, 0.5 if there are only phrases, 0 without any. Null and empty texts
    have no words and no labels.
    """

    def run(ids: list, texts: list) -> list:
        rows = []
        for id_, (n, found, base, more, score) in zip(ids, map(scan, texts)):
            rows.append((id_, n, len(found), min(found, default=None), max(found, default=None),
                         ",".join(sorted(base)), ",".join(sorted(base | more)), score))
        return [list(column) for column in zip(*rows)]

    return map_columns(docs.select("doc_id", "text"), "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                       "base_labels string, labels string, score double", run)
