"""Packing documents into training sequences with minimum bin slack.

A document is its token ids and an end id.  Documents longer than a sequence
are cut into full sequences, with what is left over as the first piece.  Then
sequences are filled one after the other: the longest piece left goes in, and a
subset-sum search over the lengths that are left finds the fullest way to fill
the rest.  A combination is used as often as the pieces last, so planning works
on the counts of at most ``SEQUENCE`` lengths, whatever the size of the corpus;
pieces find their places by their rank among those of the same length.

A null text is an empty document, which still has its end id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.ranks import ranked_within
from tessera.llm.storage import DOCUMENTS, saved, table
from tessera.llm.tokens import encoder, read_model, token_ids

SEQUENCE = 2048
END = 0
TOKENIZER = "byte_bpe_50k.json"

_PIECE = "doc_id {}, piece int, start long, length long, ids_crc32 long"


def cut(documents: DataFrame, model: bytes, size: int = SEQUENCE) -> DataFrame:
    """The pieces of all documents (columns doc_id, text), with a checksum of their ids."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            rows, facts = [], []
            for row, ids in enumerate(token_ids(own, batch.column("text"))):
                ids = np.append(ids, END).astype("<u4")
                begin, number = 0, 0
                while begin < len(ids):
                    end = begin + ((len(ids) - begin - 1) % size + 1)
                    rows.append(row)
                    facts.append((number, begin, end - begin, zlib.crc32(ids[begin:end])))
                    begin, number = end, number + 1
            columns = np.array(facts, dtype=np.int64).reshape(-1, 4).T
            yield pa.record_batch([batch.column("doc_id").take(pa.array(rows, type=pa.int64())), pa.array(columns[0].astype(np.int32)), *[pa.array(c) for c in columns[1:]]], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(pieces, _PIECE.format(documents.schema["doc_id"].dataType.simpleString()))


def fullest(left: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that they fill ``room`` as far as they can.

    ``left`` has the pieces left by length, longest first.  Bit n of ``sums``
    says that n can be reached; doubling steps cover repeated lengths.
    """
    sums, steps, fits = 1, [], (1 << (room + 1)) - 1
    for length, count in left.items():
        count, take = min(count, room // length), 1
        while count > 0:
            take = min(take, count)
            steps.append((length, take, sums))
            sums |= (sums << (length * take)) & fits
            count, take = count - take, take * 2
        if sums >> room:
            break
    at, chosen = sums.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            at -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def plan(counts: dict[int, int], size: int = SEQUENCE) -> np.ndarray:
    """Rows (length, first rank, pieces in a sequence, first offset, first sequence), by length and rank."""
    left = {n: counts[n] for n in sorted(counts, reverse=True)}
    used, rows, sequence = dict.fromkeys(left, 0), [], 0
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        chosen = fullest({n: c for n, c in left.items() if c and n <= size - longest}, size - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[n] // k for n, k in chosen.items()), 0
        for n, k in chosen.items():
            rows.append((n, used[n], k, offset, sequence))
            offset += n * k
            used[n] += k * times
            left[n] -= k * times
            if not left[n]:
                del left[n]
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (a stored table with a column length)."""
    columns = pieces.columns
    ranked, sizes = ranked_within(pieces, "length", pieces.count())
    places = pieces.sparkSession.sparkContext.broadcast(plan({row["length"]: row["size"] for row in sizes.collect()}, size))

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, each, offset, sequence = places.value.T
        starts = length << 48 | first
        for batch in batches:
            own, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = np.searchsorted(starts, own << 48 | rank, side="right") - 1
            nth = rank - first[row]
            found = [pa.array(sequence[row] + nth // each[row]), pa.array(offset[row] + nth % each[row] * own)]
            yield pa.record_batch([*[batch.column(c) for c in columns], *found], [*columns, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(put, f"{fields}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """Each piece of each document and its place in a sequence."""
    return pack(saved(cut(documents, model), "pieces"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole documents table, packed."""
    return pack_documents(table(spark, folder, DOCUMENTS), read_model(TOKENIZER))
