"""Sharding along a Hilbert curve.

Language, source and size of each document are cut into 16 steps each.  A
Hilbert curve through those cells keeps neighbours in all three dimensions near
each other, so a run of the curve spans a small range of every dimension, and a
reader that filters on any of them can skip most shards by their statistics.
Runs are cut so that the shards' row counts differ by one at most.

Null values come first in their dimension.  Equal rows are placed one after the
other in any order.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.ranks import ranked_within
from tessera.llm.storage import DOCUMENTS, saved, table

BITS = 4
SHARDS = 24


def _text_order(column: str) -> Column:
    """A number that orders strings by their first seven bytes."""
    return F.conv(F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 7)), 14, "0"), 16, 10).cast("double")


def curve_index(axes: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a cell, given its steps along each axis.

    The axes are first turned and mirrored level by level into the orientation
    that the curve has in each sub-cube, then Gray-coded and interleaved.
    """
    names = [f"x{i}" for i in range(len(axes))]
    pack = lambda values: F.struct(*[v.cast("int").alias(n) for n, v in zip(names, values, strict=True)])

    def turn_axis(n: str, level: Column) -> Callable[[Column], Column]:
        def turned(cell: Column) -> Column:
            low, first, this = level - 1, cell[names[0]], cell[n]
            swap = first.bitwiseXOR(this).bitwiseAND(low)
            high = this.bitwiseAND(level) != 0
            changed = {n: F.when(high, this).otherwise(this.bitwiseXOR(swap))}
            changed[names[0]] = F.when(high, first.bitwiseXOR(low)).otherwise(first.bitwiseXOR(swap))
            return pack([changed.get(m, cell[m]) for m in names])

        return turned

    def turn(cell: Column, level: Column) -> Column:
        for n in names:  # a one-element transform names the cell, so that its expression is not repeated
            cell = F.transform(F.array(cell), turn_axis(n, level))[0]
        return cell

    levels = F.array(*[F.lit(1 << k) for k in range(bits - 1, 0, -1)])
    cell = F.aggregate(levels, pack(axes), turn)

    def interleave(cell: Column) -> Column:
        gray = [reduce(lambda a, b: a.bitwiseXOR(b), [cell[m] for m in names[: i + 1]]) for i in range(len(names))]
        flips = F.aggregate(levels, F.lit(0), lambda t, level: F.when(gray[-1].bitwiseAND(level) != 0, t.bitwiseXOR(level - 1)).otherwise(t))
        turned = F.transform(F.array(*gray), lambda g: g.bitwiseXOR(flips))
        return F.transform(F.array(turned), bits_in_turn)[0]

    def bits_in_turn(turned: Column) -> Column:
        places = [(k, i) for k in range(bits) for i in reversed(range(len(names)))]
        single = [F.shiftleft(F.shiftright(turned[i], k).bitwiseAND(F.lit(1)).cast("long"), at) for at, (k, i) in enumerate(places)]
        return reduce(lambda a, b: a + b, single)

    return F.transform(F.array(cell), interleave)[0]


def place(rows: DataFrame, axes: list[str], shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` (its place in the shard, from 0) to rows with numeric axis columns.

    Only cell counts meet in one task: one row for each of at most 16 steps per
    axis.  Ranks within a cell are taken in parts, so a cell of any size works.
    """
    steps = [k / 2**BITS for k in range(1, 2**BITS)]
    facts = rows.agg(F.count(F.lit(1)).alias("n"), *[F.percentile_approx(a, steps, 10_000).alias(a) for a in axes]).first()
    total = facts["n"]
    step = lambda a: reduce(lambda x, y: x + y, [F.coalesce((F.col(a) >= cut).cast("int"), F.lit(0)) for cut in sorted(set(facts[a] or []))], F.lit(0))
    ranked, sizes = ranked_within(rows.withColumn("cell", F.struct(*[step(a).alias(a) for a in axes])), "cell", total)
    curve = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sizes.withColumn("at", curve_index([F.col("cell")[a] for a in axes]))
        .select("cell", F.coalesce(F.sum("size").over(curve), F.lit(0)).alias("start"))
    )
    place_of = F.col("start") + F.col("rank")
    shard = F.floor(place_of * shards / F.lit(max(total, 1)))
    return (
        ranked.join(F.broadcast(starts), "cell")  # at most 16 steps to the power of the axes
        .select(*rows.columns, shard.cast("int").alias("shard"), (place_of - F.ceil(shard * F.lit(total) / shards)).cast("long").alias("slot"))
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    text = F.coalesce("text", F.lit(""))
    facts = table(spark, folder, DOCUMENTS).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        _text_order("lang").alias("by_lang"),
        _text_order("source").alias("by_source"),
    )
    placed = place(saved(facts, "document-facts"), ["by_lang", "by_source", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
