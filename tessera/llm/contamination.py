"""Documents that hold a benchmark item, even with some words changed.

An item of m words matches a stretch of a document if at most 20 % of m words
must be changed, inserted or left out.  The item is cut into one piece more than
that; whatever the changes, one piece stays whole.  Exact hits of pieces are
found by hash; around each hit the edit distance in words is computed with
Myers' bit-parallel recurrence.  ASCII punctuation
and the case of A-Z are ignored.  In scripts written without spaces each character
is a word.  Of several matches of an item in a document, the best one is reported.

Items of fewer than ``MIN_WORDS`` words match without any change only.  Those of fewer
than ``MIN_EXACT``, such as names, numbers and nulls, stand in many clean documents
and are not searched.  Null and empty documents match nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import DOCUMENTS, saved, table
from tessera.llm.words import Words, runs, slices, words

ERROR_PERCENT = 20
MIN_WORDS, MIN_EXACT = 8, 4
#: Scripts written without spaces between words.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
#: Items are searched in blocks of so much text at most, which is what each worker holds.
BLOCK_BYTES = 16 << 20

_HITS = "doc_id {}, item_id long, errors int, end_word long, item_words int"


def item_words(texts: pa.Array) -> Words:
    """The words by which items and documents are compared."""
    return words(pc.replace_substring_regex(texts, _UNSPACED, r" \1 "), fold_case=True, punctuation=False)


class Items:
    """Benchmark items and the exact pieces that give them away."""

    def __init__(self, ids: list, texts: list[str | None]) -> None:
        found = item_words(pa.array(texts, type=pa.string()))
        self.ids, self.words, self.budget, self.masks = [], [], [], []
        pieces: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for item, begin, end in zip(ids, found.bounds[:-1], found.bounds[1:], strict=True):
            if end - begin < MIN_EXACT:
                continue
            own = found.hashes[begin:end]
            budget = len(own) * ERROR_PERCENT // 100 if len(own) >= MIN_WORDS else 0
            size = min(len(own) // (budget + 1), 64)
            hashes = runs(own, size)
            for k in range(budget + 1):
                at = k * len(own) // (budget + 1)
                pieces[size][int(hashes[at])].append((len(self.ids), at))
            masks: dict[int, int] = defaultdict(int)
            for place, word in enumerate(own.tolist()):
                masks[word] |= 1 << place
            self.ids.append(item)
            self.words.append(len(own))
            self.budget.append(budget)
            self.masks.append(dict(masks))
        self.pieces = {size: dict(own) for size, own in pieces.items()}
        self.filters = {}
        for size, own in self.pieces.items():
            self.filters[size] = np.zeros(1 << 20, dtype=bool)
            self.filters[size][np.array(list(own), dtype=np.uint64) >> np.uint64(44)] = True

    def distance(self, item: int, text: list[int]) -> tuple[int, int]:
        """The least edit distance between the item and any stretch of the text, and where that ends."""
        masks, size = self.masks[item], self.words[item]
        full, last = (1 << size) - 1, 1 << (size - 1)
        plus, minus, score = full, 0, size
        best = (size, 0)
        for end, word in enumerate(text, 1):
            same = masks.get(word, 0)
            down = same | minus
            across = (((same & plus) + plus) ^ plus) | same
            up = minus | ~(across | plus) & full
            less = plus & across
            score += bool(up & last) - bool(less & last)
            up, less = up << 1 & full, less << 1 & full
            plus, minus = less | ~(down | up) & full, up & down
            best = min(best, (score, end))
        return best

    def search(self, text: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Each item found in a document's word hashes: (item, errors, end)."""
        places = defaultdict(set)
        for size, known in self.pieces.items():
            hashes = runs(text, size)
            for at in np.flatnonzero(self.filters[size][hashes >> np.uint64(44)]).tolist():
                for item, offset in known.get(int(hashes[at]), ()):
                    places[item].add(at - offset)
        for item, starts in places.items():
            budget, size, done, best = self.budget[item], self.words[item], -1, (self.words[item] + 1, 0)
            for start in sorted(starts):
                if start <= done or best[0] == 0:
                    continue
                begin, end = max(0, start - budget), start + size + 2 * budget
                errors, at = self.distance(item, text[begin:end].tolist())
                best, done = min(best, (errors, begin + at)), start + budget
            if best[0] <= budget:
                yield item, *best


def find_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (doc_id, item_id, errors, end_word, item_words) for every document and benchmark item in it."""
    schema = _HITS.format(documents.schema["doc_id"].dataType.simpleString())
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    found = None
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").distinct().collect()
        own = _search(documents, Items([r[0] for r in rows], [r[1] for r in rows]), schema)
        found = own if found is None else found.union(own)
    return found


def _search(documents: DataFrame, items: Items, schema: str) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                found = item_words(part.column("text"))
                rows = [(row, *hit) for row in range(part.num_rows) for hit in own.search(found.hashes[found.bounds[row] : found.bounds[row + 1]])]
                row, item, errors, end = zip(*rows, strict=True) if rows else ((), (), (), ())
                yield pa.record_batch(
                    [part.column("doc_id").take(pa.array(row, type=pa.int64())), pa.array([own.ids[i] for i in item], type=pa.int64()), pa.array(errors, type=pa.int32()), pa.array(end, type=pa.int64()), pa.array([own.words[i] for i in item], type=pa.int32())],
                    ["doc_id", "item_id", "errors", "end_word", "item_words"],
                )

    return documents.select("doc_id", "text").mapInArrow(hits, schema)


def without_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found."""
    found = saved(find_items(documents, benchmark).select("doc_id").distinct(), "contaminated")
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_items(table(spark, folder, DOCUMENTS), table(spark, folder, "benchmark"))
