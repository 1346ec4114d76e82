import time

import pytest

from referlens.llm import license_templates
from referlens.llm.license_templates import Automaton, find_licenses, license_words


def accepts(template, text):
    made, words = Automaton.compile("x", template), license_words(text.encode())
    return any(made.matches_at(words, i) for i, w in enumerate(words) if w == made.first)


def test_optional_and_replaceable_parts():
    template = "Copyright <<any 3>> the <<optional>>great and <<optional>>very<<end>> good<<end>> authors"
    for text in ("copyright the authors", "(c) Copyright 2020 A. B. the authors!", "copyright x the great and good authors",
                 "Copyright the great and very good authors", "copyright copyright the authors"):
        assert accepts(template, text), text
    for text in ("copyright a b c d the authors", "copyright the great authors", "copyright the", "", "the authors",
                 "copyright the good authors"):
        assert not accepts(template, text), text


def test_templates_start_with_a_mandatory_word():
    for template in ("<<any 2>> word", "<<optional>>a<<end>> b", "", "a <<optional>> b"):
        with pytest.raises(ValueError):
            Automaton.compile("x", template)


def test_documents(documents):
    rows = ["x MIT-License, then the mit license", "Licensed under the Apache License, Version 2.0.",
            "Licensed under the Apache License, Version 3.0.", None, "All rights reserved", "summit license"]
    found = [tuple(r)[1:8] for r in find_licenses(documents(rows)).orderBy("doc_id").collect()]
    assert found == [
        (7, 2, 1, 5, "mit", "mit", 0.5),
        (8, 1, 3, 3, "apache", "apache,apache-2.0", 1.0),
        (8, 1, 3, 3, "apache", "apache", 0.5),
        (0, 0, None, None, "", "", 0.0),
        (3, 0, None, None, "", "rights-reserved", 1.0),
        (2, 0, None, None, "", "", 0.0),
    ]
    assert find_licenses(documents([])).count() == 0


def test_long_texts_take_linear_time():
    phrases = {b" mit license ": "mit"}
    began = time.process_time()
    found = license_templates.scan(b"MIT license. " * 200_000, {}, phrases)
    assert found[:4] == (400_000, 200_000, 0, 399_998)
    assert time.process_time() - began < 5
