"""Column expressions on tiles.

A tile is ``struct<cols:int, rows:int, cell_type:string, nodata:double,
cells:array<...>>``: ``cols*rows`` cells in row-major order, row 0 at the north
edge.  ``nodata`` is the sentinel stored in files; inside expressions NoData is
SQL NULL, so every function here first turns sentinels (and NaN) into NULL and
leaves a NULL tile NULL.  Everything is built from Spark built-ins, so it runs
in the JVM with no Python round trip.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scene classification codes treated as unusable: no data, saturated, cloud
# medium probability, cloud high probability, cirrus.
CLOUD_CODES = (0, 1, 8, 9, 10)

# Value range of each supported cell type, used when converting between types.
CELL_TYPE_RANGES = {
    "bool": (0, 1),
    "uint8": (0, 255),
    "int8": (-128, 127),
    "uint16": (0, 65535),
    "int16": (-32768, 32767),
    "uint32": (0, 4294967295),
    "int32": (-2147483648, 2147483647),
    "float32": None,
    "float64": None,
}

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cell_count(tile: Column | str) -> Column:
    t = _col(tile)
    return t["cols"] * t["rows"]


def is_nodata(value: Column, nodata: Column) -> Column:
    """True where ``value`` is NULL, NaN or equal to the tile's sentinel."""
    return value.isNull() | F.isnan(value) | F.coalesce(value == nodata, F.lit(False))


def valid_or_null(value: Column, nodata: Column) -> Column:
    return F.when(is_nodata(value, nodata), F.lit(None)).otherwise(value)


def cell_values(tile: Column | str) -> Column:
    """The tile's cells with NoData as NULL; NULL for a NULL tile."""
    t = _col(tile)
    return F.transform(t["cells"], lambda x: valid_or_null(x, t["nodata"]))


def cell_at(tile: Column | str, pos: Column) -> Column:
    """Value of the cell at 0-based row-major ``pos``, NoData as NULL."""
    t = _col(tile)
    return valid_or_null(F.get(t["cells"], pos), t["nodata"])


def make_tile(cols: Column, rows: Column, cell_type: Column | str, nodata: Column | float | None,
              cells: Column) -> Column:
    ct = F.lit(cell_type) if isinstance(cell_type, str) else cell_type
    nd = nodata if isinstance(nodata, Column) else F.lit(nodata).cast("double")
    return F.struct(
        cols.cast("int").alias("cols"),
        rows.cast("int").alias("rows"),
        ct.alias("cell_type"),
        nd.cast("double").alias("nodata"),
        cells.alias("cells"),
    )


def tile_dimensions(tile: Column | str) -> Column:
    t = _col(tile)
    return F.struct(t["cols"].alias("cols"), t["rows"].alias("rows"))


def tile_is_in(tile: Column | str, values: Iterable[int | float]) -> Column:
    """1.0 where a cell's value is in ``values``, else 0.0; NoData stays NULL."""
    vals = [F.lit(v) for v in values]
    return F.transform(
        cell_values(tile),
        lambda x: F.when(x.isNull(), F.lit(None)).otherwise(x.isin(*vals).cast("double")),
    )


def with_nodata(cells: Column, value: float | int) -> Column:
    """Cells equal to ``value`` become NoData (NULL)."""
    return F.transform(cells, lambda x: F.when(x == F.lit(value), F.lit(None)).otherwise(x))


def convert_cells(cells: Column, cell_type: str) -> Column:
    """Convert cells to ``cell_type``.

    Fractions are truncated toward zero; values outside the type's range become
    NoData.  No value is reserved as NoData by the conversion itself.
    """
    if cell_type not in CELL_TYPE_RANGES:
        raise ValueError(f"unsupported cell type {cell_type!r}")
    bounds = CELL_TYPE_RANGES[cell_type]
    if bounds is None:
        return F.transform(cells, lambda x: x.cast("double"))
    lo, hi = bounds

    def conv(x: Column) -> Column:
        d = x.cast("double")
        t = F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))
        return F.when(x.isNull() | F.isnan(d), F.lit(None)).when((t < lo) | (t > hi), F.lit(None)).otherwise(t.cast("long"))

    return F.transform(cells, conv)


def tile_sum(tile: Column | str) -> Column:
    """Sum of valid cells; 0 when none is valid, NULL for a NULL tile."""
    return F.aggregate(cell_values(tile), F.lit(0).cast("long"),
                       lambda acc, x: acc + F.coalesce(x.cast("long"), F.lit(0).cast("long")))


def tile_max(tile: Column | str) -> Column:
    """Largest valid cell; NULL when no cell is valid."""
    return F.array_max(cell_values(tile))


def tile_min(tile: Column | str) -> Column:
    return F.array_min(cell_values(tile))


def valid_count(values: Column) -> Column:
    """Number of non-NULL entries of an array (cells already NoData-as-NULL)."""
    return F.size(F.filter(values, lambda x: x.isNotNull()))


def clamp_cells(values: Column, lo: float | int, hi: float | int) -> Column:
    """Limit valid cells to [lo, hi]; NoData stays NoData and never becomes a bound."""
    return F.transform(
        values,
        lambda x: F.when(x.isNull(), F.lit(None)).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi))),
    )


def cloud_flag(scl_value: Column, codes: Sequence[int] = CLOUD_CODES) -> Column:
    """True where a classification value is one of the masked codes."""
    return scl_value.isin(*[F.lit(c) for c in codes])


def mask_cells(values: Column, scl_cells: Column, codes: Sequence[int] = CLOUD_CODES) -> Column:
    """Set cells whose classification is in ``codes`` to NoData."""
    return F.transform(
        values,
        lambda x, i: F.when(F.coalesce(cloud_flag(F.get(scl_cells, i), codes), F.lit(False)), F.lit(None)).otherwise(x),
    )
