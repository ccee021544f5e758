"""Quality rules whose thresholds follow the corpus.

Each document is measured; per language and source the measures are summed up
in mergeable quantile sketches; a document is rejected when a measure lies far
outside the middle half of its own group.  Groups too small to judge by take
the thresholds of their language, and those those of the whole corpus.

Null and empty texts have no words and fail the base rules.  Null languages and
sources form groups of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.llm.storage import DOCUMENTS, saved, table
from tessera.llm.words import SHINGLE, mix, runs, slices, text_bytes, words

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Documents a group needs for thresholds of its own.
MIN_GROUP = 200
#: How many interquartile ranges a measure may lie beyond the quartiles.
REACH = 3.0
#: For each measure: the least distance from the median that counts as far, and whether low values are suspect too.
MEASURES = {
    "word_length": (2.0, True),
    "symbols_per_word": (0.2, False),
    "duplicate_lines": (0.03, False),
}

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_BLANK = " \t\n\v\f\r"


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a run of five found at least twice in it."""
    lengths = np.diff(bounds)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    every = runs(hashes)
    inside = np.flatnonzero(owner[: len(every)] == owner[SHINGLE - 1 :][: len(every)])
    key = mix(every[inside] + owner[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key) + 1, dtype=bool)
    twice[1:-1] |= same
    twice[:-2] |= same
    at = inside[order[twice[:-1]]]
    steps = np.zeros(len(hashes) + 1, dtype=np.int64)
    steps[at] += 1
    np.add.at(steps, at + SHINGLE, -1)
    return _per_text(np.cumsum(steps[:-1]) > 0, bounds)


def _duplicate_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(_BLANK)]
    return len(lines) - len(set(lines))


def count_features(texts: pa.Array) -> pa.StructArray:
    """The counts of each text, as a struct of longs."""
    data, offsets = text_bytes(texts)
    found = words(texts)
    separators = np.isin(data, np.frombuffer(_BLANK.encode(), dtype=np.uint8))
    counts = (
        np.diff(found.bounds),
        _per_text(~separators & ((data & 0xC0) != 0x80), offsets),
        _per_text(_SYMBOLS[data], offsets),
        np.fromiter(map(_duplicate_lines, texts.to_pylist()), dtype=np.int64, count=len(texts)),
        _repeated_words(found.hashes, found.bounds),
    )
    return pa.StructArray.from_arrays([pa.array(x, type=pa.int64()) for x in counts], list(_COUNTS))


@F.arrow_udf(StructType([StructField(name, LongType()) for name in _COUNTS]))
def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """``count_features`` as a column function, a few megabytes of text at a time."""
    for texts in batches:
        batch = pa.record_batch([texts], ["text"])
        parts = [count_features(part.column(0)) for part in slices(batch, "text")]
        yield pa.concat_arrays(parts) if parts else count_features(texts)


def base_failed(f: Column) -> Column:
    """The fixed rules: too few words, or too many of them in repeated runs."""
    return (f["n_words"] < MIN_WORDS) | (100 * f["n_repeat_words"] > MAX_REPEATED_PERCENT * f["n_words"])


def _measures(f: Column) -> dict[str, Column]:
    per_word = lambda name: f[name] / F.when(f["n_words"] > 0, f["n_words"])
    return {
        "word_length": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "duplicate_lines": per_word("n_dup_lines"),
    }


def thresholds(measured: DataFrame) -> DataFrame:
    """Per language and source (columns lang, source, f): the range that each measure may take.

    Sketches are built map-side and merged, so a group of any size costs one
    small row per task.
    """
    names = list(MEASURES)
    sketches = (
        measured.select("lang", "source", *[value.alias(name) for name, value in _measures(F.col("f")).items()])
        .groupBy("lang", "source")
        .agg(*[F.kll_sketch_agg_double(name).alias(name) for name in names], F.count(names[0]).alias("n"))
    )
    sketches = saved(sketches, "quality-sketches")
    merged = [F.kll_merge_agg_double(name).alias(name) for name in names]
    by_language = sketches.where("n > 0").groupBy("lang").agg(*merged, F.sum("n").alias("n"))
    overall = sketches.where("n > 0").agg(*merged)
    own, lang, whole = sketches.alias("own"), by_language.alias("by_lang"), overall.alias("whole")
    joined = own.join(lang, own["lang"].eqNullSafe(lang["lang"]), "left").join(F.broadcast(whole), how="left")
    columns = []
    for name, (least, both) in MEASURES.items():
        sketch = F.when(F.col("own.n") >= MIN_GROUP, F.col(f"own.{name}")).when(F.col("by_lang.n") >= MIN_GROUP, F.col(f"by_lang.{name}")).otherwise(F.col(f"whole.{name}"))
        low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
        top = F.greatest(high + REACH * (high - low), middle + least)
        bottom = F.least(low - REACH * (high - low), middle - least) if both else F.lit(float("-inf"))
        columns.append(F.struct(bottom.alias("low"), top.alias("high")).alias(name))
    return joined.select(F.col("own.lang").alias("lang"), F.col("own.source").alias("source"), F.struct(*columns).alias("allowed"))


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with their counts in column f."""
    allowed = saved(thresholds(measured), "quality-thresholds").withColumnsRenamed({"lang": "group_lang", "source": "group_source"})
    inside = F.lit(True)
    for name, value in _measures(F.col("f")).items():
        inside &= F.coalesce(value.between(F.col(f"allowed.{name}.low"), F.col(f"allowed.{name}.high")), F.lit(True))
    failed = base_failed(F.col("f"))
    return (
        measured.join(allowed, F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source")), "left")
        .withColumns({"base_failed": failed, "kept": ~failed & inside})
        .drop("group_lang", "group_source", "allowed")
    )


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    packed = documents.select("lang", "source", features("text").alias("f"), F.struct(*[documents[c] for c in documents.columns]).alias("row"))
    return judge(packed).where("kept").select("row.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and verdict."""
    measured = table(spark, folder, DOCUMENTS).select("doc_id", "lang", "source", features("text").alias("f"))
    return judge(measured).select("doc_id", "f.*", "base_failed", "kept")
