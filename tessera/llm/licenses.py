"""Licences named or quoted in texts.

Fixed phrases are counted wherever their words stand together.  Whole notices
and licence texts are found even when changed: all templates go into one suffix
automaton over words, each text is streamed through it, which tells at every
word the longest run that some template has too, and long runs that follow each
other in the same order as in a template are chained.  A template counts as
found when a chain covers enough of its words.

Words are runs of letters and digits (all characters outside ASCII count as
such), with A-Z as a-z.  Null and empty texts have no words and no licences.
Repeated rows are each scanned.  An empty table gives an empty result.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.license_texts import TEMPLATES
from tessera.llm.storage import DOCUMENTS, table
from tessera.llm.words import runs, slices, words
from tessera.session import ship_package

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Shared runs of fewer words say nothing.
MIN_RUN = 3
#: Words that may lie between two runs of a chain.
GAP = 60
#: The share of a template's words that a chain must cover.
SHARE = 0.8


class Span(NamedTuple):
    """Words ``first`` to ``last`` of a text hold ``covered`` words of a template in order, a ``share`` of all its words."""

    first: int
    last: int
    covered: int
    share: float
    label: str


class Automaton:
    """A suffix automaton of several word sequences, with the places of each state's words."""

    def __init__(self, sequences: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[list[tuple[int, int]]] = [[]]
        for number, sequence in enumerate(sequences):
            last = 0
            for place, word in enumerate(sequence):
                last = self._extend(last, word)
                ends.extend([] for _ in range(len(self.next) - len(ends)))
                ends[last].append((number, place))
        #: By state: (template, place of the last word, length) of each longest run that ends here.
        self.places: list[list[tuple[int, int, int]]] = [[] for _ in self.next]
        for state in range(1, len(self.next)):
            at = state
            while at > 0 and self.length[at] >= MIN_RUN:
                self.places[at] += [(*end, self.length[at]) for end in ends[state]]
                at = self.link[at]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            known = {own[:2] for own in self.places[state]}
            self.places[state] += [own for own in self.places[self.link[state]] if own[:2] not in known]

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, word: int) -> int:
        """The state for exactly the words of ``at`` and then ``word``, made from a longer one if need be."""
        target = self.next[at][word]
        if self.length[target] == self.length[at] + 1:
            return target
        own = self._state(self.length[at] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = own
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = own
            at = self.link[at]
        return own

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def stream(self, text: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each word the state reached and the length of the longest run that ends there."""
        state = length = 0
        for word in text:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class Templates:
    """Licence texts to look for."""

    def __init__(self, texts: dict[str, list[str]]) -> None:
        self.labels = [label for label, own in texts.items() for _ in own]
        found = words(pa.array([t for own in texts.values() for t in own]), fold_case=True, punctuation=False)
        self.sequences = [part.tolist() for part in np.split(found.hashes, found.bounds[1:-1])]
        self.automaton = Automaton(self.sequences)
        self.starts = np.unique(np.concatenate([runs(np.array(s, dtype=np.uint64), MIN_RUN) for s in self.sequences]))

    def hits(self, text: np.ndarray) -> np.ndarray:
        """The words from which on a few words in a row stand in some template too."""
        return np.flatnonzero(np.isin(runs(text, MIN_RUN), self.starts))

    def shared_runs(self, text: np.ndarray, hits: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
        """By template the maximal runs that a text shares with it: first and last word, and the last word's place there.

        Only stretches made of hits are streamed.
        """
        found = defaultdict(list)
        for part in np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1) if len(hits) else ():
            first, open_ = int(part[0]), {}
            for at, (state, length) in enumerate(self.automaton.stream(text[first : part[-1] + MIN_RUN].tolist()), first):
                going = {}
                for template, place, longest in self.automaton.places[state] if length >= MIN_RUN else ():
                    before = open_.pop((template, place - 1), None)
                    going[template, place] = at - min(length, longest) + 1 if before is None else before
                for (template, place), start in open_.items():
                    found[template].append((start, at - 1, place))
                open_ = going
            for (template, place), start in open_.items():
                found[template].append((start, int(part[-1]) + MIN_RUN - 1, place))
        return found

    def spans(self, text: np.ndarray, hits: np.ndarray | None = None) -> tuple[list[Span], float]:
        """Where a text holds templates, and the largest share of a template that it covers."""
        found, best = [], 0.0
        for template, own in self.shared_runs(text, self.hits(text) if hits is None else hits).items():
            size = len(self.sequences[template])
            apart: list[Span] = []
            for first, last, covered in sorted(chains(sorted(own))):
                span = Span(first, last, covered, covered / size, self.labels[template])
                best = max(best, span.share)
                if span.share < SHARE:
                    continue
                if apart and first <= apart[-1].last:
                    apart[-1] = max(apart[-1], span, key=lambda s: s.covered)
                else:
                    apart.append(span)
            found += apart
        return _outermost(found), best


def chains(own: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Chains of shared runs that follow each other in text and template (first and last word, words covered).

    Each run extends the best chain that ends before it, at most ``GAP`` words
    away; a chain is given where no other extends it.
    """
    best: list[tuple[int, int]] = []  # by run: words covered, first word of the chain
    extended = [False] * len(own)
    oldest = 0
    for at, (start, end, place) in enumerate(own):
        while own[oldest][1] < start - GAP - 1 and oldest < at:
            oldest += 1
        covered, first, source = end - start + 1, start, None
        for before in range(oldest, at):
            _, other_end, other_place = own[before]
            new = min(end - max(start - 1, other_end), place - max(place - (end - start + 1), other_place))
            if other_end >= start - GAP - 1 and new > 0 and other_place < place and best[before][0] + new > covered:
                covered, first, source = best[before][0] + new, best[before][1], before
        if source is not None:
            extended[source] = True
        best.append((covered, first))
    for (covered, first), (_, end, _), more in zip(best, own, extended, strict=True):
        if not more:
            yield first, end, covered


def _outermost(found: list[Span]) -> list[Span]:
    """Without spans inside one that covers more words, or as many of a shorter template."""
    kept, outer = [], None
    for span in sorted(found, key=lambda s: (s.first, -s.last, -s.covered, -s.share, s.label)):
        if outer is None or span.last > outer.last or span[2:4] >= outer[2:4]:
            kept.append(span)
        if outer is None or span.last > outer.last:
            outer = span
    return kept


def phrase_places(hashes: np.ndarray, bounds: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """The first words of all places where a phrase stands within one text."""
    n = max(len(hashes) - len(phrase) + 1, 0)
    here = np.ones(n, dtype=bool)
    for k, word in enumerate(phrase):
        here &= hashes[k : n + k] == word
    at = np.flatnonzero(here)
    return at[at + len(phrase) <= bounds[np.searchsorted(bounds, at, side="right")]]


_FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("phrases", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64())]))),
    ("spans", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("share", pa.float64())]))),
    ("best_share", pa.float64()),
])
_FOUND_SQL = (
    "struct<n_words: bigint, phrases: array<struct<label: string, first: bigint>>, "
    "spans: array<struct<label: string, first: bigint, last: bigint, share: double>>, best_share: double>"
)


def find_licenses(documents: DataFrame, templates: dict[str, list[str]] = TEMPLATES, phrases: dict[str, str] = PHRASES):
    """A column function for texts: their number of words, all places of phrases, and template spans.

    Places are numbers of words from 0.  ``best_share`` is the largest share of
    a template that a text covers, whether or not that is enough for a span.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf(_FOUND_SQL)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        wanted = Templates(templates)
        known = words(pa.array(list(phrases)), fold_case=True, punctuation=False)
        for texts in batches:
            rows = []
            for part in slices(pa.record_batch([texts], ["text"]), "text"):
                own = words(part.column(0), fold_case=True, punctuation=False)
                places: dict[int, list[dict]] = defaultdict(list)
                for i, label in enumerate(phrases.values()):
                    for at in phrase_places(own.hashes, own.bounds, known.hashes[known.bounds[i] : known.bounds[i + 1]]).tolist():
                        row = int(np.searchsorted(own.bounds, at, side="right")) - 1
                        places[row].append({"label": label, "first": at - int(own.bounds[row])})
                hits = wanted.hits(own.hashes)
                for row, (begin, end) in enumerate(itertools.pairwise(own.bounds.tolist())):
                    text, mine = own.hashes[begin:end], hits[slice(*np.searchsorted(hits, (begin, end - MIN_RUN + 1)))]
                    spans, best = wanted.spans(text, mine - begin) if len(mine) else ([], 0.0)
                    spans = [{"label": s.label, "first": s.first, "last": s.last, "share": s.share} for s in spans]
                    rows.append({"n_words": len(text), "phrases": places[row], "spans": spans, "best_share": best})
            yield pa.array(rows, type=_FOUND)

    return found


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences in every document: places of phrases, labels, and how much of a licence it holds."""
    documents = table(spark, folder, DOCUMENTS)
    found = documents.select("doc_id", find_licenses(documents)("text").alias("f")).select("doc_id", "f.*")
    labels = lambda *lists: F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(f"{x}.label") for x in lists]))), ",")
    places = F.col("phrases.first")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels("phrases").alias("base_labels"), labels("phrases", "spans").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.col("best_share")).alias("score"),
    )
