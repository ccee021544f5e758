"""Hard negatives: rows of other labels that score just below an anchor's positives.

A row's score is its exact inner product with the anchor.  An anchor's positives
are the best rows of its own label; each opens a window of scores, given as
percentages of its own, in which the best rows of other labels are its negatives.

Anchors are taken in chunks of bounded size.  For each chunk all rows are scored
where they lie, and every task passes on only what can still be among the best of
a window.  Those pairs are dealt out by anchor and sorted by keys of anchor,
descending score and id, so that one pass over them opens each window when its
positive comes by and fills it as the scores fall.  No anchor's pairs are held.

Rows with a null label take no part, nor do rows whose vector is null, empty or
holds null or non-finite components.  Ids are unique; a row that repeats an id
with the same score counts once, and none is a partner of its own id.  Ties go
to the smaller id.  A positive with a negative score has no negatives.  Empty
tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import saved
from tessera.llm.vectors import complete, whole_numbers
from tessera.session import ship_package

POSITIVES = 5
NEGATIVES = 10
#: The window of a negative's score, in per cent of the positive's.
WINDOW = (30, 90)
#: About how many anchors are compared with all rows at a time.
CHUNK = 16_384
#: One row in so many is scored first, to tell which others can matter.
SCOUTS = 16
#: Anchors and rows per block of scores.
BLOCK = (256, 4096)

_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
_PAIRS = "anchor long, window int, id long, score long"


class Anchors(NamedTuple):
    """A chunk of anchors, and for each the score windows to fill (least and greatest score)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Best:
    """The best partners so far in each window: highest scores, then smallest ids."""

    def __init__(self, low: np.ndarray, size: int) -> None:
        self.size, self.floor = size, low.copy()
        self.window, self.score, self.id = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def add(self, window: np.ndarray, score: np.ndarray, id_: np.ndarray) -> None:
        window, score, id_ = (np.concatenate(both) for both in ((self.window, window), (self.score, score), (self.id, id_)))
        order = np.lexsort((id_, -score, window))
        window, score, id_ = window[order], score[order], id_[order]
        fresh = np.ones(len(window), dtype=bool)
        fresh[1:] = (window[1:] != window[:-1]) | (score[1:] != score[:-1]) | (id_[1:] != id_[:-1])
        window, score, id_ = window[fresh], score[fresh], id_[fresh]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        kept = rank < self.size
        self.window, self.score, self.id = window[kept], score[kept], id_[kept]
        last = rank == self.size - 1
        self.floor[window[last]] = score[last]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole vectors, in the fastest type that keeps them exact."""
    most = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1]
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def _partners(rows: DataFrame, anchors: Anchors, size: int, same_label: bool) -> DataFrame:
    """For each window of each anchor the best rows of each task, of the anchor's label or of others."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, width = shared.value, shared.value.low.shape[1]
        blocks = range(0, len(asked.ids), BLOCK[0])
        best = [Best(asked.low[at : at + BLOCK[0]].ravel(), size) for at in blocks]
        seen = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
            vectors, at = whole_numbers(batch.column("embedding")), 0
            while at < len(ids):
                part = slice(at, at + min(BLOCK[1], max(BLOCK[0], 3 * seen)))  # small at first, while every row is among the best
                for own, begin in zip(best, blocks, strict=True):
                    mine = slice(begin, begin + BLOCK[0])
                    scores = exact_products(asked.vectors[mine], vectors[part])
                    floor = own.floor.reshape(-1, width)
                    least, most = (x.astype(scores.dtype)[:, None] for x in (floor.min(axis=1), asked.high[mine].max(axis=1)))
                    row, col = np.nonzero((scores >= least) & (scores <= most))
                    fit = ((asked.labels[mine][row] == labels[part][col]) == same_label) & (asked.ids[mine][row] != ids[part][col])
                    row, col = row[fit], col[fit]
                    score = scores[row, col].astype(np.int64)
                    pair, window = np.nonzero((score[:, None] >= floor[row]) & (score[:, None] <= asked.high[mine][row]))
                    if len(pair):
                        own.add(row[pair] * width + window, score[pair], ids[part][col[pair]])
                seen += len(ids[part])
                at = part.stop
        for own, begin in zip(best, blocks, strict=True):
            columns = [asked.ids[begin + own.window // width], own.window % width, own.id, own.score]
            yield pa.record_batch([pa.array(c, type=t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()), strict=True)], ["anchor", "window", "id", "score"])

    return rows.mapInArrow(search, _PAIRS)


def _best(pairs: DataFrame, size: int) -> DataFrame:
    """The best of all tasks; each task sends only its own best."""
    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return pairs.distinct().withColumn("place", place).where(F.col("place") <= size)


def _windows(positives: pa.Table, anchors: Anchors, size: int, window: tuple[int, int]) -> Anchors:
    """The same anchors with a window below each of their positives."""
    low, high = np.full((len(anchors.ids), size), _MOST), np.full((len(anchors.ids), size), _LEAST)
    at, score = (np.searchsorted(anchors.ids, positives["anchor"]), positives["place"].to_numpy() - 1), positives["score"].to_numpy()
    low[at], high[at] = -(-window[0] * score // 100), window[1] * score // 100
    return anchors._replace(low=low, high=high)


def _raised(scouted: pa.Table, anchors: Anchors) -> Anchors:
    """The same windows without the scores below those that fill them already."""
    low = anchors.low.copy()
    low[np.searchsorted(anchors.ids, scouted["anchor"]), scouted["window"].to_numpy()] = scouted["score"].to_numpy()
    return anchors._replace(low=low)


def _fill(negatives: int, window: tuple[int, int]):
    """One pass over pairs sorted by key: positives open windows, negatives fill them."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        anchor, before, open_ = None, None, []
        for batch in batches:
            found = []
            for key in zip(*(field.to_pylist() for field in batch.column("key").flatten()), strict=True):
                if key == before:
                    continue
                before = key
                if key[0] != anchor:
                    anchor, open_ = key[0], []
                score, id_ = -key[1], key[3]
                if not key[2]:
                    open_.append([id_, score, 0])
                    continue
                for own in open_:
                    if own[2] < negatives and window[0] * own[1] <= 100 * score <= window[1] * own[1]:
                        own[2] += 1
                        found.append((anchor, own[0], own[2], id_, own[1], score))
            columns = zip(*found, strict=True) if found else [[]] * len(names)
            yield pa.record_batch([pa.array(c, type=t) for c, t in zip(columns, kinds, strict=True)], names)

    return fill


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW) -> DataFrame:
    """The hard negatives of ``anchors`` among ``vectors`` (both with vec_id, whole-number label and embedding).

    Returns a row per anchor, positive and negative: anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = lambda frame: complete(frame).where("label IS NOT NULL AND vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    rows = usable(vectors)
    asked = saved(usable(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"), "anchors")
    chunks = -(-asked.count() // CHUNK)
    scout = F.pmod(F.xxhash64("vec_id"), F.lit(SCOUTS)) == 0
    key = lambda kind: F.struct("anchor", (-F.col("score")).alias("falling"), F.lit(kind).alias("kind"), "id").alias("key")
    results = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for chunk in range(chunks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)) == chunk).orderBy("vec_id").toArrow()
        if not own.num_rows:
            continue
        every = np.full((own.num_rows, 1), _LEAST), np.full((own.num_rows, 1), _MOST)
        group = Anchors(own["vec_id"].to_numpy(), own["label"].to_numpy(), whole_numbers(own["embedding"].combine_chunks()), *every)
        above = saved(_best(_partners(rows, group, positives, True), positives), "positives")
        group = _windows(above.toArrow(), group, positives, window)
        scouted = saved(_best(_partners(rows.where(scout), group, negatives, False), negatives), "scouted")
        group = _raised(scouted.where(F.col("place") == negatives).toArrow(), group)
        below = _partners(rows.where(~scout), group, negatives, False)
        pairs = above.select(key(0)).union(scouted.select(key(1))).union(below.select(key(1)))
        ordered = pairs.repartition("key.anchor").sortWithinPartitions("key")
        results = results.union(saved(ordered.mapInArrow(_fill(negatives, window), results.schema), "hard-negatives"))
    return results
