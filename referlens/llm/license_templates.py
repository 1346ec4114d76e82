"""Finding licence texts and notices with marked-up templates.

A template is the wording of a licence with two kinds of markup:

* ``<<optional>> ... <<end>>`` may be missing as a whole;
* ``<<any N>>`` stands for up to N words of any kind (names, years).

All other words are mandatory and must stand in the text in this order. Each
template is compiled into an automaton over words whose set of active states
is one integer, and is started wherever its first word occurs.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from referlens.llm.texts import PLAIN_BYTES, text_bytes

#: Phrases that name a licence without its wording, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""

#: (label, template): short notices first, then licence texts.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("mit-notice", "Released under the <<optional>>terms of the<<end>> MIT License"),
    ("mit-notice", "Licensed under the <<optional>>terms of the<<end>> MIT License"),
    ("gpl-2.0", "Licensed under the <<optional>>terms of the<<end>> GNU General Public License, version 2"),
    ("gpl-3.0", "Licensed under the <<optional>>terms of the<<end>> GNU General Public License, version 3"),
    ("gpl-2.0", """This <<any 3>> is free software; you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation; either version 2 of the License,
        or (at your option) any later version."""),
    ("gpl-3.0", """This <<any 3>> is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License,
        or (at your option) any later version."""),
    ("cc-by-4.0", "Licensed under <<optional>>a<<end>> <<optional>>Creative Commons<<end>> CC BY 4.0"),
    ("cc-by-sa-4.0", "Licensed under <<optional>>a<<end>> <<optional>>Creative Commons<<end>> CC BY-SA 4.0"),
    ("cc-by-nc-4.0", "Licensed under <<optional>>a<<end>> <<optional>>Creative Commons<<end>> CC BY-NC 4.0"),
    ("rights-reserved", "All rights reserved"),
    ("mit-text", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice
        <<optional>>(including the next paragraph)<<end>> shall be included in all copies or substantial portions
        of the Software. """ + _WARRANTY),
    ("isc", """Permission to use, copy, modify, and<<optional>>/or<<end>> distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this permission notice
        appear in all copies."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: <<any 1>> Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. <<any 1>> Redistributions in binary
        form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution."""),
)

_MARKUP = re.compile(r"<<(optional|end|any \d+)>>")
RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, n_templates long")


def license_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(PLAIN_BYTES).split()


@dataclass
class Automaton:
    """State i (bit i) means: the first i parts of the template are behind us."""

    label: str
    first: bytes = b""
    accepts: dict[bytes, int] = field(default_factory=dict)
    any_word: int = 0
    skips: list[tuple[int, int]] = field(default_factory=list)  # (from, to): parts that may be left out
    end: int = 0

    @classmethod
    def compile(cls, label: str, template: str) -> Automaton:
        made, n, opened = cls(label), 0, []
        for i, piece in enumerate(_MARKUP.split(template)):
            if i % 2 == 0:
                for word in license_words(piece.encode()):
                    made.accepts[word] = made.accepts.get(word, 0) | 1 << n
                    made.first = made.first or word
                    n += 1
            elif piece == "optional":
                opened.append(n)
            elif piece == "end":
                made.skips.append((opened.pop(), n))
            else:
                for _ in range(int(piece.split()[1])):
                    made.any_word |= 1 << n
                    made.skips.append((n, n + 1))
                    n += 1
        made.skips.sort()
        made.end = 1 << n
        if opened or not made.accepts.get(made.first, 0) & 1 or any(a == 0 for a, _ in made.skips):
            raise ValueError(f"{label}: a template starts with a mandatory word and closes its optional parts")
        return made

    def matches_at(self, words: list[bytes], start: int) -> bool:
        """Whether the whole template stands in ``words`` from ``start`` on."""
        states = 1
        for i in range(start, len(words)):
            states = (states & (self.accepts.get(words[i], 0) | self.any_word)) << 1
            if not states:
                return False
            for a, b in self.skips:
                if states >> a & 1:
                    states |= 1 << b
            if states & self.end:
                return True
        return False


def scan(text: bytes, automata: dict[bytes, list[Automaton]], phrases: dict[bytes, str]) -> tuple:
    """The values of ``RESULT`` for one text."""
    words = license_words(text)
    joined = b" " + b" ".join(words) + b" "
    places, named = [], set()
    for phrase, label in phrases.items():
        at = joined.find(phrase)
        if at >= 0:
            named.add(label)
        word = counted = 0
        while at >= 0:
            word += joined.count(b" ", counted, at)
            counted = at
            places.append(word)
            at = joined.find(phrase, at + 1)
    found, accepted = set(), 0
    for first in automata.keys() & set(words):
        for i, word in enumerate(words):
            if word == first:
                hits = [a.label for a in automata[first] if a.label not in found and a.matches_at(words, i)]
                found.update(hits)
                accepted += len(hits)
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(named)), ",".join(sorted(named | found)),
            1.0 if found else 0.5 if named else 0.0, accepted)


def license_scan(text: str | Column, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> Column:
    """A struct of ``RESULT`` for a text column."""
    kinds = {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}
    fields = [(name, kinds[kind]) for name, kind in (x.split() for x in RESULT.split(", "))]

    def scan_all(texts: pa.Array) -> pa.Array:
        automata: dict[bytes, list[Automaton]] = {}
        for made in (Automaton.compile(*t) for t in templates):
            automata.setdefault(made.first, []).append(made)
        phrases = {b" %s " % p.encode(): label for p, label in PHRASES.items()}
        rows = [scan(t, automata, phrases) for t in text_bytes(texts)]
        columns = list(zip(*rows, strict=True)) or [[] for _ in fields]
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, fields, strict=True)],
                                          names=[name for name, _ in fields])

    return F.arrow_udf(scan_all, RESULT)(text)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the licences its text names or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where
    the plain phrases stand; ``labels`` adds the templates that match.
    ``score`` is 1 if a template matches, 0.5 if only a phrase names a licence,
    else 0. A null text counts as empty: no words, no labels. Repeated rows are
    scanned alike; other columns are ignored.
    """
    return docs.select(F.col(id_col).alias("id"), license_scan(F.col(text_col)).alias("m")).select(
        F.col("id").alias(id_col), "m.*")
