"""Log probabilities of documents under a hierarchical Pitman-Yor word model.

Every word has a restaurant in which the words that follow it are seated; the
tables of all these restaurants are customers of one parent restaurant, and the
parent's draw evenly from all words.  Seating is resampled by Gibbs sweeps: each
sweep seats the customers of every pair of words anew in tasks, given the tables
that the sweep before left in the pair's restaurant and in the parent.  The
predictive probabilities of the sweeps after ``BURN_IN`` are averaged.

Pairs are counted over all documents, so the model grows with the corpus; no part
of it is left out or kept in one place.  Each distinct pair is scored once, and
the scores are joined to the documents: up to ``SENT`` of the most frequent pairs go to
every worker, all others are joined by hash.

Every document ends with an end token, so null and empty texts have one.  Repeated
rows count as often as they occur, and each gives a row.  An empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import DOCUMENTS, saved, table
from tessera.llm.words import slices, words

SENT = 1 << 20
SWEEPS, BURN_IN = 5, 2
DISCOUNT, STRENGTH = 0.75, 1.0
FOLDS, HELD_OUT = 10, 0
PRIOR = 0.1
_END, _START = np.uint64(0x5DEECE66D), np.uint64(0x2545F4914F6CDD1D)
#: Tokens that a task counts before it sends their pairs on.
_HELD = 4_000_000


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each followed by an end token, and the bounds of each text's."""
    found = words(texts, fold_case=True)
    return np.insert(found.hashes, found.bounds[1:], _END), found.bounds + np.arange(len(found.bounds))


def pairs(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token a hash of it and the word before, and that word; texts begin with a start token."""
    before = np.concatenate(([_START], hashes[:-1]))
    before[bounds[:-1]] = _START
    return (before << np.uint64(1) | before >> np.uint64(63)) ^ hashes, before


def _pair() -> Column:
    """The same hash from the columns before and word."""
    return F.shiftleft("before", 1).bitwiseOR(F.shiftrightunsigned("before", 63)).bitwiseXOR(F.col("word"))


def pair_counts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Every pair of words in a row (before, word), its count in training texts and in all."""

    def send(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        pair, before, word, trains = (np.concatenate(x) for x in zip(*held, strict=True))
        _, first, own = np.unique(pair, return_index=True, return_inverse=True)
        counts = np.bincount(own, weights=trains).astype(np.int64), np.bincount(own)
        return pa.record_batch([pa.array(x) for x in (*(h[first].view(np.int64) for h in (before, word)), *counts)], ["before", "word", "count", "uses"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, bounds = tokens(part.column("text"))
                trains = np.repeat(part.column("trains").to_numpy(zero_copy_only=False), np.diff(bounds))
                held.append((*pairs(hashes, bounds), hashes, trains))
                if sum(len(own[0]) for own in held) > _HELD:
                    yield send(held)
                    held = []
        if held:
            yield send(held)

    found = documents.select("text", (~held_out).alias("trains")).mapInArrow(count, "before long, word long, count long, uses long")
    return found.groupBy("before", "word").agg(F.sum("count").alias("count"), F.sum("uses").alias("uses"))


def seat(customers: np.ndarray, fresh: np.ndarray, dice: np.random.Generator) -> np.ndarray:
    """Sampled numbers of tables of groups that want the same dish; ``fresh`` weighs a new table.

    Customers come one by one at first, then in blocks of an eighth of those
    seated, which see the same odds.
    """
    tables = np.minimum(customers, 1)
    open_ = np.flatnonzero(customers > 1)
    seated = np.ones(len(open_), dtype=np.int64)
    while len(open_):
        block = np.minimum(np.maximum(seated // 8, 1), customers[open_] - seated)
        odds = fresh[open_] / (fresh[open_] + seated - DISCOUNT * tables[open_])
        tables[open_] += dice.binomial(block, odds)
        seated += block
        on = seated < customers[open_]
        open_, seated = open_[on], seated[on]
    return tables


def _seated(customers: Column, fresh: Column, sweep: int) -> Column:
    @F.pandas_udf("long")
    def sample(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        dice = np.random.default_rng([sweep, TaskContext.get().partitionId()])
        for own, weight in batches:
            yield pd.Series(seat(own.to_numpy(np.int64), weight.to_numpy(np.float64), dice))

    return sample(customers, fresh)


def _restaurants(counted: DataFrame) -> DataFrame:
    """For each word how often it occurs and how many follow it in training, and in how many pairs seen once."""
    once = F.sum((F.col("count") == 1).cast("long"))
    as_word = counted.groupBy("word").agg(F.sum("count").alias("count"), once.alias("once"))
    as_context = counted.groupBy(F.col("before").alias("word")).agg(F.sum("count").alias("followers"), once.alias("once_after"))
    return as_word.join(as_context, "word", "full").na.fill(0)


def pair_scores(counted: DataFrame) -> tuple[DataFrame, int]:
    """Log probabilities of each pair's word after the one before it, and the number of training tokens.

    Pairs seen once have one table whatever the sweep, so only the others are seated anew.
    """
    words_ = saved(_restaurants(counted), "words")
    total, distinct = words_.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    even = 1.0 / (distinct + 1)
    seated = counted.where("count > 1").withColumns({"tables": F.ceil(F.pow("count", F.lit(DISCOUNT))), "sum": F.lit(0).cast("long")})
    kept: list[tuple[str, Column]] = []
    for sweep in range(SWEEPS):
        taken = seated.groupBy("word").agg(F.sum("tables").alias("served")), seated.groupBy(F.col("before").alias("word")).agg(F.sum("tables").alias("own"))
        filled = words_.join(taken[0], "word", "left").join(taken[1], "word", "left").na.fill(0, ["served", "own"])
        served, own, above = f"served{sweep}", f"own{sweep}", f"above{sweep}"
        filled = filled.withColumns({served: F.col("served") + F.col("once"), own: F.col("own") + F.col("once_after")}).drop("served", "own")
        words_ = saved(filled.withColumn(above, _seated(F.col(served), F.lit((STRENGTH + DISCOUNT * distinct) * even), sweep)), "restaurants")
        customers, tables = words_.agg(F.coalesce(F.sum(served), F.lit(0)), F.coalesce(F.sum(above), F.lit(0))).first()
        parent = (F.col(served) - DISCOUNT * F.col(above) + (STRENGTH + DISCOUNT * tables) * even) / (STRENGTH + customers)
        counts = sweep >= BURN_IN
        if counts:
            kept.append((own, parent))
        seated = seated.withColumn("sum", F.col("sum") + F.col("tables") * int(counts))
        if sweep < SWEEPS - 1:
            both = seated.join(words_.select("word", parent.alias("parent")), "word").join(words_.select(F.col("word").alias("before"), F.col(own).alias("own")), "before")
            again = _seated(F.col("count"), (STRENGTH + DISCOUNT * F.col("own")) * F.col("parent"), SWEEPS + sweep)
            seated = saved(both.select("before", "word", "count", "uses", again.alias("tables"), "sum"), "seated-pairs")

    every = counted.where("count < 2").withColumn("sum", F.col("count") * len(kept)).unionByName(seated.drop("tables"))
    by_word = words_.select("word", F.col("count").alias("times"), *[parent.alias(f"parent{i}") for i, (_, parent) in enumerate(kept)])
    by_context = words_.select(F.col("word").alias("before"), "followers", *[F.col(own).alias(f"tables{i}") for i, (own, _) in enumerate(kept)])
    shared = sum((STRENGTH + DISCOUNT * F.col(f"tables{i}")) * F.col(f"parent{i}") for i in range(len(kept)))
    score_ = F.log10((F.col("count") * len(kept) - DISCOUNT * F.col("sum") + shared) / len(kept) / (STRENGTH + F.col("followers")))
    base = F.log10((F.col("times") + PRIOR) / (total + PRIOR * (distinct + 1)))
    scored = every.join(by_word, "word").join(by_context, "before")
    return saved(scored.select(_pair().alias("pair"), "uses", (F.col("times") > 0).cast("long").alias("known"), base.alias("base"), score_.alias("score")), "pair-scores"), total


class Frequent:
    """The most frequent pairs and what is known of each."""

    def __init__(self, found: pa.Table) -> None:
        hashes = found["pair"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], ~np.uint64(0))
        self.values = [np.append(found[name].to_numpy()[order], 0) for name in ("known", "base", "score")]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each pair, or -1, where all values are 0."""
        order = np.argsort(hashes)
        at = np.empty(len(hashes), dtype=np.int64)
        at[order] = np.searchsorted(self.hashes, hashes[order])
        return np.where((self.hashes[at] == hashes) & (at < len(self.hashes) - 1), at, -1)


def _most_used(scores: DataFrame) -> pa.Table:
    """At most ``SENT`` pairs, all those above some frequency; a count by steps of frequency finds it without sorting."""
    step = F.floor(F.log2("uses") * 8)
    lowest = room = None
    for own, pairs_ in sorted(scores.groupBy(step.alias("step")).count().collect(), reverse=True):
        room = (SENT if room is None else room) - pairs_
        if room < 0:
            break
        lowest = own
    found = scores.where(step >= lowest) if lowest is not None else scores.where("false")
    return found.select("pair", "known", "base", "score").toArrow()


def score(documents: DataFrame) -> DataFrame:
    """Score every document by a model of those that aren't held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT
    scores, total = pair_scores(saved(pair_counts(documents, held_out), "pair-counts"))
    frequent = documents.sparkSession.sparkContext.broadcast(Frequent(_most_used(scores)))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for what the frequent pairs say of each document, and one for each other pair in it."""
        part, done = TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            for rows in slices(batch, "text"):
                hashes, bounds = tokens(rows.column("text"))
                pair, _ = pairs(hashes, bounds)
                at = frequent.value.find(pair)
                owner = np.repeat(np.arange(rows.num_rows), np.diff(bounds))
                other = np.flatnonzero(at < 0)
                ids = part + done + np.arange(rows.num_rows)
                done += rows.num_rows
                # Rows of documents have keys of their own, so that they spread; they meet no pair.
                keys = np.concatenate((np.add.reduceat(pair, bounds[:-1]) if len(pair) else pair, pair[other])).view(np.int64)
                fill = lambda x, n=len(other): pa.array(np.concatenate((x, np.zeros(n, dtype=x.dtype))))
                sums = [fill(np.add.reduceat(own[at], bounds[:-1])) for own in frequent.value.values]
                yield pa.record_batch(
                    [pa.array(np.concatenate((ids, ids[owner[other]]))), pa.array(keys), pa.array(np.arange(len(keys)) >= rows.num_rows),
                     pa.concat_arrays([rows.column("doc_id"), pa.nulls(len(other), rows.column("doc_id").type)]), fill(np.diff(bounds)), *sums],
                    ["row", "pair", "single", "doc_id", "n", "own_known", "own_base", "own_score"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    seen = documents.select("doc_id", "text").mapInArrow(look, f"row long, pair long, single boolean, doc_id {kind}, n long, own_known long, own_base double, own_score double")
    value = lambda name: F.sum(F.when(F.col("single"), F.col(name)).otherwise(F.col(f"own_{name}")))
    scored = seen.join(scores.drop("uses"), "pair", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n").alias("n_tokens"), value("known").alias("n_known"), value("base").alias("base_score"), value("score").alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document."""
    return score(table(spark, folder, DOCUMENTS))
