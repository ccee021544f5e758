"""Vector codes and hard negatives against plain computations on small tables with odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tessera.llm import hard_negatives, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, score long, anchor long"


def _vectors(n: int, width: int = 32, seed: int = 5) -> list[tuple]:
    """Made-up vectors with copies, repeated rows, missing labels and missing or endless components."""
    dice = random.Random(seed)
    rows = []
    for i in range(n):
        vector = [dice.gauss(0, 0.3) for _ in range(width)] if i % 9 or not rows else rows[0][1]
        label = None if i % 17 == 0 else i % 3
        if i % 23 == 5:
            vector = [None, *vector[1:]]
        if i % 29 == 3:
            vector = [*vector[1:], dice.choice([math.inf, -math.inf, math.nan])]
        rows.append((i, None if i % 31 == 4 else vector, label, "c", 1, 2))
    return rows


def _whole(rows: list[tuple]) -> list[tuple]:
    """The rows with complete vectors, as whole numbers, by id."""
    whole = lambda v: [math.floor(256 * float(np.float32(x))) for x in v]
    return sorted((r[0], r[2], whole(r[1])) for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1]))


@pytest.mark.parametrize("n", [12, 400])
def test_codes_equal_a_full_search(spark, monkeypatch, n):
    monkeypatch.setattr(vector_codes, "MAX_CELLS", 50)
    rows = _vectors(n)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    kept = _whole(rows)
    points = np.array([r[2] for r in kept]).reshape(len(kept), 8, 4).swapaxes(0, 1)
    books = points[:, :16].copy()
    distances = lambda: ((points[:, :, None] - books[:, None]) ** 2).sum(axis=3)
    for _ in range(2):
        nearest = distances().argmin(axis=2)
        for part, entry in np.ndindex(*books.shape[:2]):
            own = points[part][nearest[part] == entry]
            if len(own):
                books[part, entry] = own.sum(axis=0) // len(own)
    found = vector_codes.train_codebooks(frame, parts=8, entries=16)
    assert found.tolist() == books.tolist()
    coded = {r.vec_id: (r.label, r.code, r.error) for r in vector_codes.encode(frame, found).collect()}
    nearest, least = distances().argmin(axis=2), distances().min(axis=2).sum(axis=0)
    assert coded == {r[0]: (r[1], bytes(nearest[:, i].tolist()).hex(), least[i]) for i, r in enumerate(kept)}


def test_codes_of_nothing(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_codes.encode(empty, vector_codes.train_codebooks(empty)).count() == 0


def _negatives(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    kept = [r for r in _whole(rows) if r[1] is not None]
    found = set()
    for anchor, label, vector in kept:
        if anchor in anchors:
            scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, own) for i, own, v in kept if i != anchor)
            for positive, i, _ in [s for s in scored if s[2] == label][:5]:
                window = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
                found |= {(anchor, i, rank, s[1], -positive, -s[0]) for rank, s in enumerate(window, 1)}
    return found


def test_hard_negatives_equal_a_full_ranking(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CHUNK", 20)
    monkeypatch.setattr(hard_negatives, "BLOCK", (7, 50))
    rows = _vectors(700, width=4)
    frame = spark.createDataFrame([*rows, *rows[:50]], SCHEMA).repartition(5)
    found = [tuple(r) for r in hard_negatives.mine(frame, frame.where("vec_id % 12 = 0")).collect()]
    assert len(found) == len(set(found)) > 500
    assert set(found) == _negatives(rows, set(range(0, 700, 12)))
    assert hard_negatives.mine(frame, frame.where("false")).count() == 0
    assert hard_negatives.mine(frame.where("vec_id = 12"), frame.where("vec_id = 12")).count() == 0


def test_products_stay_exact():
    dice = np.random.default_rng(3)
    for size in (100, 10**5, 10**8):
        a, b = dice.integers(-size, size, (2, 5, 8))
        assert hard_negatives.exact_products(a, b).tolist() == [[int(sum(int(x) * int(y) for x, y in zip(v, w, strict=True))) for w in b] for v in a]
