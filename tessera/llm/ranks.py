"""Numbering the rows of groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import saved

#: About how many rows of the whole table one part of each group stands for.
PART_ROWS = 20_000
MAX_PARTS = 1024


def ranked_within(rows: DataFrame, key: str, total: int) -> tuple[DataFrame, DataFrame]:
    """Add ``rank``, from 0 without gaps within each value of ``key``; also return the size of each group.

    Every group is dealt into parts by a hash of its rows; parts are numbered
    apart and shifted by the sizes of the parts before them.  ``rows`` is read
    twice and must give the same rows each time.
    """
    parts = min(MAX_PARTS, 1 + total // PART_ROWS)
    dealt = rows.select(F.col(key).alias("group"), F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).alias("part"), F.struct(*rows.columns).alias("row"))
    counts = saved(dealt.groupBy("group", "part").count(), "group-sizes")
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("group", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("group", "part").orderBy("row"))
    ranked = dealt.join(starts, ["group", "part"]).select("row.*", (F.col("start") + number - 1).cast("long").alias("rank"))
    return ranked, counts.groupBy(F.col("group").alias(key)).agg(F.sum("count").alias("size"))
