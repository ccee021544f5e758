"""Near-duplicate documents: a join on the Jaccard similarity of word runs.

A document is the set of its runs of five words.  Two documents are linked when
their sets share at least 80 % of their union.  Then their sets differ in at most
a ninth of the two sizes' sum.

Each set is hashed into parity sketches.  The hash range is cut into one segment
more than the largest difference allowed in the document's size band, and each
segment keeps the exclusive-or of the hashes that fall into it: every element of
the difference changes one segment, so linked documents agree in one at least.
Agreeing segments are found by an equi-join; a bit sketch, whose Hamming distance
is never above the difference, sorts out most of the rest; the sets decide.

Groups are never expanded into all their pairs.  Equal sets are joined up first,
candidate groups are cut into blocks, and each block yields only the links that
connect its members.  For sets of over about 200 runs only the first
``SEGMENTS`` segments are compared, of which a pair just at the threshold shares
none with a probability below one in a billion.

Null and empty texts are linked with nothing.  Rows with the same ``doc_id``
count as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.storage import DOCUMENTS, saved, table
from tessera.llm.words import mix, shingle_sets, slices, words

SEGMENTS = 48
SKETCH_BITS = 1024
#: Set sizes up to which a sketch covers the whole set; beyond, a fixed share of it.
WHOLE_SKETCH = 576
BLOCK_ROWS = 512
BLOCK_BYTES = 8 << 20

_U = np.uint64


def _allowed(a: np.ndarray, b: np.ndarray, thin: int) -> np.ndarray:
    """The largest Hamming distance that sketches of linked sets of these sizes can have."""
    most = (a + b) // 9
    if thin == 0:
        return most
    part = most / 2**thin
    return part + 6.5 * np.sqrt(part) + 4


def _thin(top: int) -> int:
    """How often the share of the set that a sketch covers is halved, for sets of up to ``top`` elements."""
    return max(0, int(np.ceil(np.log2(top / WHOLE_SKETCH)))) if top else 0


def sketch(elements: np.ndarray, thin: int) -> np.ndarray:
    """One parity bit for each place that an element can fall on."""
    own = mix(elements + _U(7))
    if thin:
        own = own[own & _U(2**thin - 1) == 0]
    bits = np.bincount((own >> _U(40)).astype(np.int64) & (SKETCH_BITS - 1), minlength=SKETCH_BITS)
    return np.packbits(bits.astype(np.uint8) & 1)


def segment_keys(elements: np.ndarray, top: int) -> np.ndarray:
    """Keys of the segments of a sorted set for the band of sizes up to ``top``.

    If the elements fill so few segments that the difference might touch all of
    them, other cuts of the same set are added.
    """
    count, keys = 2 * top // 9 + 1, []
    for level in range(8):
        own = elements if level == 0 else np.sort(mix(elements + _U(level)))
        segment = ((own >> _U(32)) * _U(count)) >> _U(32)
        first = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
        parity = np.bitwise_xor.reduceat(mix(own + _U(3)), first)
        number = segment[first]
        key = mix(parity + mix(number + _U((level << 32) + (top << 36))))
        keys.append(key[number < SEGMENTS])
        if len(first) > len(elements) // 4:
            break
    return np.concatenate(keys)


def bands(size: int) -> list[int]:
    """The size bands (by their upper ends) in which a set can have a partner as large or larger, or is the larger."""
    top = 4
    while top < size:
        top *= 2
    return [top, 2 * top] if 5 * size >= 4 * (top + 1) else [top]


_SETS = "doc_id long, n long, a long, b long, bands array<struct<top: long, keys: array<long>, sketch: binary>>"


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    signed = lambda x: x.astype(np.int64, copy=False) if x.dtype == np.int64 else x.view(np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            sizes, a, b, ends, tops, keys, sketches = [], [], [], [0], [], [], []
            for own in shingle_sets(words(part.column("text"), fold_case=True)):
                sizes.append(len(own))
                a.append(np.bitwise_xor.reduce(own))
                b.append(np.add.reduce(mix(own)))
                for top in bands(len(own)) if len(own) else ():
                    tops.append(top)
                    keys.append(segment_keys(own, top))
                    sketches.append(sketch(own, _thin(top)).tobytes())
                ends.append(len(tops))
            flat = np.concatenate(keys) if keys else np.zeros(0, dtype=np.uint64)
            key_lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)]), type=pa.int32()), pa.array(signed(flat)))
            inner = pa.StructArray.from_arrays([pa.array(tops, type=pa.int64()), key_lists, pa.array(sketches, type=pa.binary())], ["top", "keys", "sketch"])
            columns = [part.column("doc_id").cast(pa.int64()), pa.array(sizes, type=pa.int64()), *[pa.array(signed(np.array(x, dtype=np.uint64))) for x in (a, b)], pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), inner)]
            yield pa.record_batch(columns, ["doc_id", "n", "a", "b", "bands"])


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Whole runs of rows with the same key from sorted batches, several runs at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        change = np.flatnonzero(keys[1:] != keys[:-1])
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if len(change):
            cut = int(change[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def connect(group: np.ndarray, side: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, thin: np.ndarray, linked: Callable[[int, int], bool] | None = None) -> list[tuple[int, int]]:
    """Pairs of rows that connect each group (rows sorted by it) as its near pairs do, but no more pairs than needed.

    ``side`` tells the two blocks of a group apart; if a group has both, only
    pairs across count.  ``linked`` has the last word on a pair.
    """
    rows = np.arange(len(group))
    root, found = rows.copy(), []
    starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    across = np.repeat(np.maximum.reduceat(side, starts) != np.minimum.reduceat(side, starts), np.diff(np.append(starts, len(group))))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    left = rows[:-1]
    for lag in range(1, len(group)):
        left = left[left + lag < len(group)]
        left = left[group[left] == group[left + lag]]
        if not len(left):
            break
        right = left + lag
        open_ = (root[left] != root[right]) & (~across[left] | (side[left] != side[right]))
        i, j = left[open_], right[open_]
        small, large = np.minimum(sizes[i], sizes[j]), np.maximum(sizes[i], sizes[j])
        fits = 5 * small >= 4 * large
        i, j = i[fits], j[fits]
        apart = np.bitwise_count(sketches[i] ^ sketches[j]).sum(axis=1)
        limit = np.where(thin[i] == 0, _allowed(sizes[i], sizes[j], 0), 0).astype(float)
        for t in np.unique(thin[i]).tolist():
            if t:
                own = thin[i] == t
                limit[own] = _allowed(sizes[i][own], sizes[j][own], t)
        near = apart <= limit
        for x, y in zip(i[near].tolist(), j[near].tolist(), strict=True):
            p, q = top(x), top(y)
            if p != q and (linked is None or linked(x, y)):
                root[max(p, q)] = min(p, q)
                found.append((x, y))
        while (root[root] != root).any():
            root = root[root]
    return found


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _groups(batches, "block"):
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), dtype=np.uint64).reshape(rows.num_rows, -1)
        tops = rows["top"].to_numpy()
        thin = np.zeros(len(tops), dtype=np.int64)
        for t in np.unique(tops).tolist():
            thin[tops == t] = _thin(t)
        pairs = np.array(connect(rows["block"].to_numpy(), rows["side"].to_numpy(), rows["n"].to_numpy(), sketches, thin), dtype=np.int64).reshape(-1, 2)
        ids = rows["doc_id"].to_numpy()
        yield pa.record_batch([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["u", "v"])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _groups(batches, "block"):
        sets = [s for batch in rows.combine_chunks().to_batches() for part in slices(batch, "text") for s in shingle_sets(words(part.column("text"), fold_case=True))]
        sizes = np.array([len(s) for s in sets])
        thin = _thin(int(sizes.max()))
        sketches = np.stack([sketch(s, thin) for s in sets]).view(np.uint64)

        def linked(i: int, j: int, sets: list[np.ndarray] = sets) -> bool:
            both = np.sort(np.concatenate((sets[i], sets[j])))
            shared = int((both[1:] == both[:-1]).sum())
            return 100 * shared >= 80 * (len(both) - shared)

        pairs = connect(rows["block"].to_numpy(), rows["side"].to_numpy(), sizes, sketches, np.full(len(sets), thin), linked)
        pairs = np.array(pairs, dtype=np.int64).reshape(-1, 2)
        ids = rows["doc_id"].to_numpy()
        yield pa.record_batch([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["u", "v"])


def _in_blocks(rows: DataFrame, group: str, blocks: str) -> DataFrame:
    """Deal each group's rows to blocks, and each pair of blocks to a group of its own (block, side)."""
    own = F.pmod(F.xxhash64("doc_id"), F.col(blocks))
    others = F.transform(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1), lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    dealt = rows.withColumn("side", own).withColumn("pair", F.explode(others))
    return dealt.withColumn("block", F.xxhash64(group, "pair.low", "pair.high")).drop("pair", group, blocks)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Each document (columns doc_id, text) with the size of its set and its component (doc_id, n_shingles, component_id)."""
    text = documents.select("doc_id", "text")
    sets = saved(text.mapInArrow(_describe, _SETS), "word-run-sets")
    distinct = sets.where("n > 0 and doc_id is not null").groupBy("n", "a", "b").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
    distinct = saved(distinct, "distinct-sets")

    banded = distinct.select("doc_id", "n", F.explode("bands").alias("own"))
    keyed = banded.select("doc_id", "own.top", F.explode("own.keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).alias("blocks")
    sketched = banded.select("doc_id", "n", "own.top", "own.sketch")
    candidates = keyed.join(shared.select("key", blocks), "key").join(sketched, ["doc_id", "top"])
    near = _in_blocks(candidates, "key", "blocks").repartition("block").sortWithinPartitions("block", "doc_id").mapInArrow(_near, "u long, v long")
    clusters = saved(components(near), "clusters")

    members = clusters.withColumnRenamed("node", "doc_id").join(text, "doc_id")
    sizes = members.groupBy("component").agg(F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES).alias("blocks"))
    checked = _in_blocks(members.join(sizes, "component"), "component", "blocks").repartition("block").sortWithinPartitions("block", "doc_id").mapInArrow(_verified, "u long, v long")
    linked = components(checked)

    classes = distinct.select("n", "a", "b", F.col("doc_id").alias("node")).join(linked, "node", "left").select("n", "a", "b", F.coalesce("component", "node").alias("component"))
    return (
        sets.select("doc_id", "n", "a", "b").join(classes, ["n", "a", "b"], "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
    )


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without those that are near-duplicates of one with a smaller ``doc_id``."""
    copies = near_duplicates(documents).where("doc_id <> component_id").select("doc_id")
    return documents.join(saved(copies, "near-copies"), "doc_id", "left_anti").select(documents.columns)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(table(spark, folder, DOCUMENTS))
