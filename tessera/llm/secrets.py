"""Secrets in texts: fixed patterns, and a tagger that learns what surrounds them.

The patterns find assignments to a secret's usual names, cloud access keys and
long hexadecimal strings.  A linear-chain conditional random field then tags
each run of letters and digits as the begin of a secret, its inside or neither,
from its shape, what stands around it and how common digits are in its document.
It is fitted on what the patterns find in at most ``SAMPLE`` documents, and adds
secrets that have no fixed form.

A null or empty text has no secrets.  A corpus whose sample has none gets no
tagged ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import DOCUMENTS, saved, table
from tessera.llm.words import slices, text_bytes, words

#: Documents that the tagger is fitted on, those with the smallest hashes of their ids.
SAMPLE = 4000
WINDOW = 6

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "tagged")

BEGIN, INSIDE, NEITHER = range(3)
DIGIT, UPPER, LOWER, OTHER = 1, 2, 4, 8
_CLASS = np.array([DIGIT if 48 <= b < 58 else UPPER if 65 <= b < 91 else LOWER if 97 <= b < 123 else OTHER if b > 127 else 0 for b in range(256)], dtype=np.uint8)
#: A run's shape: four kinds of characters it may have, and how many lengths and changes of kind it reaches.
_LENGTHS = np.array([5, 8, 11, 15, 23, 35])
_TURNS = np.array([1, 3, 6])
_FLAGS = 4 + len(_LENGTHS) + len(_TURNS)
_SHAPES = 16 * (len(_LENGTHS) + 1) * (len(_TURNS) + 1)
#: How many values each other feature has; each flag has two.  There is a weight row for each value.
_AROUND = (2, 5, 3, 3, 4)
_VALUES = (2,) * _FLAGS + _AROUND
_FIRST = np.concatenate(([0], np.cumsum(_VALUES)[:-1]))


def _flags(shape: np.ndarray) -> np.ndarray:
    """The weight rows of shapes."""
    kinds, length, turns = shape % 16, shape // 16 % (len(_LENGTHS) + 1), shape // 16 // (len(_LENGTHS) + 1)
    flags = [kinds >> k & 1 for k in range(4)] + [length > k for k in range(len(_LENGTHS))] + [turns > k for k in range(len(_TURNS))]
    return np.stack([f.astype(np.int64) for f in flags], axis=-1) + _FIRST[:_FLAGS]


def patterns(text: str) -> list[tuple[int, int, int]]:
    """What the fixed patterns find: (start, kind, end) in characters, in order."""
    found = []
    if any(name in text.lower() for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


class Runs:
    """The runs of letters and digits of several texts, and their features."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.offsets = text_bytes(texts)
        found = words(texts, fold_case=True, punctuation=False)
        self.bounds, self.starts, self.hashes = found.bounds, found.starts, found.hashes
        classes = _CLASS[self.data]
        if not len(self.starts):
            self.ends = self.starts
            return
        stops = np.flatnonzero((classes > 0) & np.append(classes[1:] == 0, True))
        text_ends = np.repeat(self.offsets[1:], np.diff(self.bounds))
        self.ends = np.minimum(stops[np.searchsorted(stops, self.starts)] + 1, text_ends)
        self.kinds = np.bitwise_or.reduceat(classes, self.starts)
        changes = np.concatenate(([0], np.cumsum(classes[1:] != classes[:-1], dtype=np.int32)))
        turns = np.searchsorted(_TURNS, changes[self.ends - 1] - changes[self.starts], side="right")
        length = np.searchsorted(_LENGTHS, self.ends - self.starts, side="right")
        self.shapes = (turns * (len(_LENGTHS) + 1) + length) * 16 + self.kinds
        self.names = np.isin(self.hashes, _NAME_HASHES)
        digits = np.concatenate(([0], np.cumsum(self.kinds & DIGIT)))
        per_text = np.diff(self.bounds)
        share = np.diff(digits[self.bounds]) / np.maximum(per_text, 1)
        self.text_kind = np.repeat(np.searchsorted([0.002, 0.02, 0.2], share), per_text)

    def around(self, at: np.ndarray) -> np.ndarray:
        """The weight rows of what is around the runs at these positions."""
        before, after = np.maximum(at - 1, 0), np.minimum(at + 1, len(self.starts) - 1)
        gap_before = np.where(at > 0, self.starts[at] - self.ends[before], 99)
        gap_after = np.where(at < after, self.starts[after] - self.ends[at], 99)
        sign = self.data[np.maximum(self.starts[at] - 1, 0)]
        signs = np.select([sign == ord("="), sign == ord(":"), (sign == ord('"')) | (sign == ord("'")), sign == 32], [1, 2, 3, 4], 0)
        beside = lambda gap, kinds: np.where(gap > 1, 0, np.where(kinds & DIGIT, 2, 1))
        values = ((gap_before <= 4) & self.names[before], signs, beside(gap_before, self.kinds[before]), beside(gap_after, self.kinds[after]), self.text_kind[at])
        return np.stack([v.astype(np.int64) for v in values], axis=1) + _FIRST[_FLAGS:]

    def features(self, at: np.ndarray) -> np.ndarray:
        return np.concatenate((_flags(self.shapes[at]), self.around(at)), axis=1)


_NAME_HASHES = words(pa.array(["password passwd secret token apikey key"]), fold_case=True).hashes


def _examples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Windows of runs around the known secrets and around other runs with digits, with their tags."""
    runs, features, tags = Runs(texts), [], []
    for row, text in enumerate(texts.to_pylist()):
        begin, end = int(runs.bounds[row]), int(runs.bounds[row + 1])
        if end - begin < 2 * WINDOW + 1:
            continue
        own = np.full(end - begin, NEITHER)
        for start, kind, stop in patterns(text):
            if kind == 0:
                start = ASSIGN.match(text, start).start(2)
            a, b = (int(runs.offsets[row]) + len(text[:x].encode()) for x in (start, stop))
            inside = slice(int(np.searchsorted(runs.starts[begin:end], a)), int(np.searchsorted(runs.starts[begin:end], b)))
            own[inside] = INSIDE
            own[inside.start : inside.start + 1] = BEGIN
        shaped = np.flatnonzero((own != NEITHER) | (runs.kinds[begin:end] & DIGIT > 0))[:20]
        for centre in {*shaped.tolist(), (end - begin) // 2}:
            first = min(max(0, centre - WINDOW), end - begin - 2 * WINDOW - 1)
            window = np.arange(first, first + 2 * WINDOW + 1)
            features.append(runs.features(begin + window))
            tags.append(own[window])
    return np.array(features, dtype=np.int64).reshape(-1, 2 * WINDOW + 1, len(_VALUES)), np.array(tags, dtype=np.int64).reshape(-1, 2 * WINDOW + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def fit(features: np.ndarray, tags: np.ndarray, rounds: int = 80, rate: float = 0.3, ridge: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights of features and of tag pairs by gradient ascent on the likelihood of the windows' tags."""
    weights, pairs = np.zeros((sum(_VALUES), 3)), np.zeros((3, 3))
    squares = [np.full_like(weights, 1e-6), np.full_like(pairs, 1e-6)]
    count, length = tags.shape
    truth = np.eye(3)[tags]
    for done in range(rounds if count else 0):
        scores = weights[features].sum(axis=2)
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, length):
            ahead[:, t] += _log_sum(ahead[:, t - 1, :, None] + pairs, 1)
            s = length - 1 - t
            behind[:, s] = _log_sum(pairs + (scores[:, s + 1] + behind[:, s + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        single = np.exp(ahead + behind - total[:, None, None])
        double = np.exp(ahead[:, :-1, :, None] + pairs + (scores + behind)[:, 1:, None, :] - total[:, None, None, None])
        off = (truth - single) / count
        slopes = [np.zeros_like(weights), np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:]) / count - double.sum(axis=(0, 1)) / count]
        for tag in range(3):
            slopes[0][:, tag] = np.bincount(features.ravel(), weights=np.repeat(off[:, :, tag].ravel(), features.shape[2]), minlength=len(weights))
        for value, slope, square in zip((weights, pairs), slopes, squares, strict=True):
            slope -= ridge * value
            square += 0.1 * (slope**2 - square)
            value += rate * (1 - done / rounds) * slope / np.sqrt(square + 1e-12)
    return weights, pairs


class Tagger:
    """Finds the best tags of whole texts (Viterbi), looking closely only where a secret is possible."""

    def __init__(self, weights: np.ndarray, pairs: np.ndarray) -> None:
        self.weights, self.pairs = weights, pairs
        #: Tagging a run as neither can cost at most this much in tag pairs.
        self.slack = 2 * (pairs.max() - pairs.min())
        self.by_shape = weights[_flags(np.arange(_SHAPES))].sum(axis=1)
        gains = np.split(weights[_FIRST[_FLAGS] :, :2].max(axis=1) - weights[_FIRST[_FLAGS] :, 2], np.cumsum(_AROUND)[:-1])
        #: By shape, whether anything around a run can make it a secret.
        self.possible = self.by_shape[:, :2].max(axis=1) - self.by_shape[:, 2] + sum(g.max() for g in gains) + self.slack >= 0

    def secrets(self, runs: Runs) -> Iterator[tuple[int, int]]:
        """The first and last run of each secret."""
        if not len(runs.starts) or not self.weights.any():
            return
        at = np.flatnonzero(self.possible[runs.shapes])
        scores = self.by_shape[runs.shapes[at]] + self.weights[runs.around(at)].sum(axis=1) if len(at) else np.zeros((0, 3))
        open_ = scores[:, :2].max(axis=1) + self.slack >= scores[:, 2]
        at, scores = at[open_], scores[open_]
        text = np.searchsorted(runs.bounds, at, side="right")
        breaks = np.flatnonzero((np.diff(at) > 1) | (np.diff(text) > 0)) + 1
        for part, own in zip(np.split(at, breaks), np.split(scores, breaks), strict=True):
            if len(part):
                yield from self._best(int(part[0]), own)

    def _best(self, first: int, scores: np.ndarray) -> Iterator[tuple[int, int]]:
        """Viterbi over neighbouring runs, between runs that are no secrets."""
        best, back = scores[0] + self.pairs[NEITHER], []
        for own in scores[1:]:
            ways = best[:, None] + self.pairs
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + own
        tags = [int((best + self.pairs[:, NEITHER]).argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        begin = None
        for place, tag in enumerate([*reversed(tags), NEITHER]):
            if begin is not None and tag != INSIDE:
                yield first + begin, first + place - 1
                begin = None
            if tag == BEGIN or tag == INSIDE and begin is None:
                begin = place


def train(documents: DataFrame) -> Tagger:
    """Fit the tagger on the sample; only feature windows reach the driver."""
    ids = saved(documents.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE), "sample")
    texts = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                features, tags = _examples(part.column("text"))
                yield pa.record_batch([pa.array([features.astype(np.uint8).tobytes()]), pa.array([tags.astype(np.uint8).tobytes()])], ["features", "tags"])

    rows = sorted(tuple(r) for r in texts.mapInArrow(windows, "features binary, tags binary").collect())
    features, tags = (np.frombuffer(b"".join(r[i] for r in rows), dtype=np.uint8).astype(np.int64).reshape(-1, 2 * WINDOW + 1, *more) for i, more in ((0, (len(_VALUES),)), (1, ())))
    if not (tags != NEITHER).any():
        features, tags = features[:0], tags[:0]
    return Tagger(*fit(features, tags))


def find_secrets(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Per document (columns doc_id, text) its secrets as a list of (start, kind, end), kinds numbered as in ``KINDS``."""
    shared = documents.sparkSession.sparkContext.broadcast(tagger)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                runs = Runs(part.column("text"))
                tagged: dict[int, list[tuple[int, int]]] = {}
                for first, last in shared.value.secrets(runs):
                    row = int(np.searchsorted(runs.bounds, first, side="right")) - 1
                    tagged.setdefault(row, []).append((int(runs.starts[first]), int(runs.ends[last])))
                found = []
                for row, text in enumerate(part.column("text").to_pylist()):
                    own = patterns(text or "")
                    for a, b in tagged.get(row, ()):
                        at = int(runs.offsets[row])
                        start = len(runs.data[at:a].tobytes().decode())
                        end = start + len(runs.data[a:b].tobytes().decode())
                        if not any(s < end and start < e for s, kind, e in own if kind < 3):
                            own.append((start, 3, end))
                    found.append([{"start": s, "kind": k, "end": e} for s, k, e in sorted(own)])
                yield pa.record_batch([part.column("doc_id"), pa.array(found, type=_SPANS)], ["doc_id", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(spans, f"doc_id {kind}, spans array<struct<start: int, kind: int, end: int>>")


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    documents = table(spark, folder, DOCUMENTS)
    found = find_secrets(documents, train(documents))
    names = F.array(*[F.lit(k) for k in KINDS])
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(text(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"),
    )


