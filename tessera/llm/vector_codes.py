"""Short codes for vectors: the nearest entry of a codebook for each part of a vector.

Vectors are cut into equal consecutive parts, and each part position has a
codebook of its own.  Finding the nearest entry is made cheap by a coarse grid:
a part's grid cell names the few entries that can be nearest to any point of the
cell.  Those are worked out once per cell and remembered; only they are measured
exactly, so codes equal those of a full search.

Rows whose vector is null, empty or holds null or non-finite components are left
out.  Ties go to the entry with the lower index.  Repeated rows each count.  An
empty table, or one without a complete vector, gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import saved, table
from tessera.llm.vectors import complete, whole_numbers
from tessera.session import ship_package

EMBEDDINGS = "embeddings"
PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Sides of grid cells are two to this power.
CELL_BITS = 5
#: Cells remembered per part position and task; beyond that they are worked out anew.
MAX_CELLS = 1 << 16


class Codebook:
    """The entries of one part position, with what is known of each grid cell."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        self.cells: dict[bytes, np.ndarray] = {}

    def _learn(self, cells: np.ndarray) -> None:
        """Remember which entries can be nearest somewhere in these cells.

        An entry is out if even its least distance to the cell exceeds the
        greatest distance of another.
        """
        low = (cells << CELL_BITS)[:, None]
        high = low + (1 << CELL_BITS) - 1
        nearest = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        farthest = np.maximum(np.abs(self.entries - low), np.abs(self.entries - high))
        bound = (farthest**2).sum(axis=2).min(axis=1, keepdims=True)
        possible = (nearest**2).sum(axis=2) <= bound
        if len(self.cells) + len(cells) > MAX_CELLS:
            self.cells.clear()
        for cell, own in zip(cells, possible, strict=True):
            self.cells[cell.tobytes()] = np.flatnonzero(own)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each point its nearest entry and the squared distance to it."""
        cells = points >> CELL_BITS
        whole = np.ascontiguousarray(cells).view(np.dtype((np.void, cells.itemsize * cells.shape[1]))).ravel()
        keys, first, cell_of = np.unique(whole, return_index=True, return_inverse=True)
        names = [key.tobytes() for key in keys]
        candidates = [self.cells.get(name) for name in names]
        fresh = [i for i, own in enumerate(candidates) if own is None]
        for at in range(0, len(fresh), 1024):
            some = fresh[at : at + 1024]
            self._learn(cells[first[some]])
            for i in some:
                candidates[i] = self.cells[names[i]]
        counts = np.array([len(own) for own in candidates])
        starts = np.cumsum(counts) - counts
        per_point = counts[cell_of]
        begin = np.cumsum(per_point) - per_point
        point = np.repeat(np.arange(len(points)), per_point)
        entry = np.concatenate(candidates)[np.arange(len(point)) + (starts[cell_of] - begin)[point]]
        distance = ((points[point] - self.entries[entry]) ** 2).sum(axis=1)
        least = np.minimum.reduceat(distance, begin)
        hits = np.flatnonzero(distance == least[point])
        return entry[hits[np.searchsorted(point[hits], np.arange(len(points)))]], least


def _parts(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    if vectors.shape[1] % parts:
        raise ValueError(f"vectors of {vectors.shape[1]} components cannot be cut into {parts} equal parts")
    return np.split(vectors, parts, axis=1)


def _refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the floored mean of the parts nearest to it.

    Tasks send one row of sums per entry; unused entries stay.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(book) for book in shared.value]
        total, count = np.zeros_like(shared.value), np.zeros(shared.value.shape[:2], dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                for at, part in enumerate(_parts(whole_numbers(batch.column(0)), len(codebooks))):
                    entry, _ = codebooks[at].nearest(part)
                    np.add.at(total[at], entry, part)
                    count[at] += np.bincount(entry, minlength=len(count[at]))
        at, entry = np.nonzero(count)
        columns = [at, entry, count[at, entry], *total[at, entry].T]
        yield pa.record_batch([pa.array(c, type=pa.int64()) for c in columns], ["part", "entry", "n", *names])

    names = [f"s{i}" for i in range(books.shape[2])]
    found = vectors.select("embedding").mapInArrow(sums, ", ".join(f"{c} long" for c in ["part", "entry", "n", *names]))
    refined = books.copy()
    for part, entry, n, *total in found.groupBy("part", "entry").agg(*[F.sum(c) for c in ["n", *names]]).collect():
        refined[part, entry] = np.array(total) // n
    return refined


def train_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for the vectors in column ``embedding``: an array of parts, entries and components.

    They start as the parts of the vectors with the smallest ``vec_id`` and are
    refined in rounds over all vectors.  With fewer vectors than entries there
    are as many entries as vectors.
    """
    ship_package(vectors.sparkSession)
    kept = complete(vectors)
    first = kept.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).toArrow()
    if not first.num_rows:
        return np.zeros((parts, 0, 0), dtype=np.int64)
    books = np.stack(_parts(whole_numbers(first["embedding"].combine_chunks()), parts))
    for _ in range(rounds):
        books = _refined(kept, books)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """The code of each complete vector, two hexadecimal digits per part, and its squared error (vec_id, label, code, error)."""
    ship_package(vectors.sparkSession)
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(book) for book in shared.value]
        for batch in batches:
            if batch.num_rows:
                parts = _parts(whole_numbers(batch.column("embedding")), len(codebooks))
                found = [book.nearest(part) for book, part in zip(codebooks, parts, strict=True)]
                text = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8).tobytes().hex()
                width = 2 * len(codebooks)
                code = pa.array([text[i : i + width] for i in range(0, len(text), width)], type=pa.string())
                error = pa.array(sum(distance for _, distance in found), type=pa.int64())
                yield pa.record_batch([batch.column("vec_id"), batch.column("label"), code, error], ["vec_id", "label", "code", "error"])

    kinds = {name: vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    return complete(vectors).select("vec_id", "label", "embedding").mapInArrow(codes, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with the error of each row and of each label, and a digest of the codebooks."""
    vectors = table(spark, folder, EMBEDDINGS)
    books = train_codebooks(vectors)
    coded = saved(encode(vectors, books), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("group"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
