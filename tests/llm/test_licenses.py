"""Licence scans against plain searches."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from tessera.llm import licenses
from tessera.llm.license_texts import TEMPLATES
from tessera.llm.words import words


def test_automaton_finds_the_longest_shared_runs():
    dice = random.Random(1)
    sequences = [[dice.randrange(4) for _ in range(dice.randint(3, 25))] for _ in range(6)]
    automaton = licenses.Automaton(sequences)
    for _ in range(50):
        text = [dice.randrange(5) for _ in range(30)]
        for at, (state, length) in enumerate(automaton.stream(text)):
            shared = {}
            for number, sequence in enumerate(sequences):
                for place in range(len(sequence)):
                    run = 0
                    while run <= min(at, place) and sequence[place - run] == text[at - run]:
                        run += 1
                    shared[number, place] = run
            assert length == max(shared.values())
            if length >= licenses.MIN_RUN:
                assert {(t, p): min(length, n) for t, p, n in automaton.places[state]} == {k: n for k, n in shared.items() if n >= licenses.MIN_RUN}


def _hashes(text: str) -> np.ndarray:
    return words(pa.array([text]), fold_case=True, punctuation=False).hashes


def test_templates_are_found_in_place_and_with_changes():
    wanted, dice = licenses.Templates(TEMPLATES), random.Random(3)
    for label, texts in TEMPLATES.items():
        for text in texts:
            size = len(_hashes(text))
            spans, share = wanted.spans(_hashes(f"made up {text.upper()} words"))
            assert [(s.label, s.first, s.last) for s in spans] == [(label, 2, size + 1)] and share == 1.0
            if size > 100:
                changed = re.findall(r"\w+", text)
                for k in range(10, size, 25):
                    changed[k] = dice.choice(["new", "new words here", ""])
                assert [s.label for s in wanted.spans(_hashes(" ".join(changed)))[0]] == [label]
    assert wanted.spans(_hashes("the software is provided to any person and the rights to use it are open"))[0] == []
    assert len(wanted.spans(_hashes("under the MIT license, " * 50))[0]) == 50


def test_places_of_phrases(spark):
    texts = [None, "", "CC-BY cc by", "General\npublic  LICENSE. all rights", "reserved", "all rights reserved " * 3, "under CC BY-NC 4.0", "été cc  by"]
    texts += [" ".join(random.Random(i).choices(["cc", "by", "all", "rights", "reserved"], k=40_000 if i == 7 else 60)) for i in range(20)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, phrases string")
    found = {r.doc_id: r.f for r in frame.select("doc_id", licenses.find_licenses(frame)("text").alias("f")).collect()}
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        wanted = [(label, k) for phrase, label in licenses.PHRASES.items() for k in range(len(own)) if own[k : k + len(phrase.split())] == phrase.split()]
        assert (found[i].n_words, sorted(map(tuple, found[i].phrases))) == (len(own), sorted(wanted))
    assert [s.label for s in found[6].spans] == ["cc-by-nc-4.0"]
    assert frame.where("false").select(licenses.find_licenses(frame)("text")).count() == 0
