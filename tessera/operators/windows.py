"""Tile windows and their cells.

``scene_tiles`` holds one row per tile window of a scene with one tile column
per band.  Deliveries repeat some windows as identical copies, so every job
starts from :func:`distinct_windows`, which prunes to the needed columns first
and then collapses copies with one shuffle keyed on the window.

:func:`explode_cells` turns windows into one row per pixel (built-in
``inline`` over a generated index array, so it stays in the JVM), and
:func:`assemble_tiles` is its inverse after filtering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import tiles as tf

WINDOW_KEY = ["scene_id", "tile_col", "tile_row"]
BANDS = ["b02", "b03", "b04", "b08"]
ALL_BANDS = ["scl", *BANDS]
#: What tells the ground under a window; revisits of a place repeat it.
GROUND = ["crs", "extent", "cols", "rows"]
GROUND_SHARE = [*GROUND, "share"]
#: Visits of one ground are shared by up to so many tasks.
SHARES = 32


def distinct_windows(tiles: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (scene_id, tile_col, tile_row).

    Rows that share the key are identical copies, so any one stands for all.
    Selecting ``columns`` before deduplicating keeps unneeded bands out of the
    shuffle and out of the Parquet scan.
    """
    if columns is not None:
        wanted = list(dict.fromkeys([*WINDOW_KEY, *columns]))
        tiles = tiles.select(*wanted)
    return tiles.dropDuplicates(WINDOW_KEY)


def window_meta(tiles: DataFrame) -> DataFrame:
    """Distinct windows with only their georeferencing and size.

    Reads ``crs``, ``extent`` and the classification tile's ``cols``/``rows``
    (Parquet nested-field pruning leaves the cell arrays unread), so placing
    windows costs a shuffle of a few numbers per window.
    """
    return tiles.select(*WINDOW_KEY, "crs", "extent", F.col("scl.cols").alias("cols"),
                        F.col("scl.rows").alias("rows")).dropDuplicates(WINDOW_KEY)


def _share() -> Column:
    return F.pmod(F.xxhash64("scene_id"), F.lit(SHARES)).cast("int")


def grounds(meta: DataFrame) -> DataFrame:
    """One row per ground with a name for it (``ground``: the key of its first window) and the shares of its visits."""
    return meta.groupBy(*GROUND).agg(F.min(F.struct(*WINDOW_KEY)).alias("ground"), F.collect_set(_share()).alias("shares"))


def by_ground(meta: DataFrame, placed: DataFrame) -> DataFrame:
    """``placed`` (with ``ground``) once for each share of the ground's visits, to be joined with :func:`ground_windows`."""
    return placed.join(grounds(meta), "ground").withColumn("share", F.explode("shares")).drop("ground", "shares")


def ground_windows(tiles: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Distinct windows with the columns of ``GROUND_SHARE``, lying by those.

    ``tiles`` may also be the windows' metadata.  Copies of a window lie on the
    same ground, so one shuffle serves both for finding them and for the join.
    """
    size = [] if "cols" in tiles.columns else [F.col("scl.cols").alias("cols"), F.col("scl.rows").alias("rows")]
    rows = tiles.select(*WINDOW_KEY, "crs", "extent", *(size or ["cols", "rows"]), _share().alias("share"), *columns)
    return rows.repartition(*GROUND_SHARE).dropDuplicates([*GROUND_SHARE, *WINDOW_KEY])


def explode_cells(
    windows: DataFrame,
    bands: Sequence[str],
    keep: Sequence[str] = WINDOW_KEY,
    shape_from: str | None = None,
) -> DataFrame:
    """One row per cell position of each window, with one value column per band.

    ``column_index = pos mod cols`` and ``row_index = pos div cols``, using the
    dimensions of ``shape_from`` (default: the first band), which also fixes
    the number of rows per window.  Values equal to a tile's NoData, NaN, or in
    a NULL tile are NULL.  The band arrays are zipped and ``posexplode``-d, so
    the whole step compiles to generated code.
    """
    shape = shape_from or bands[0]
    n = F.col(f"{shape}.cols") * F.col(f"{shape}.rows")
    zipped = F.arrays_zip(*[
        F.coalesce(F.col(f"{b}.cells"), F.array_repeat(F.lit(None).cast(_cell_type(windows, b)), n)).alias(b)
        for b in bands
    ])
    z = windows.select(
        *keep,
        F.col(f"{shape}.cols").alias("_cols"), n.alias("_n"),
        *[F.col(f"{b}.nodata").alias(f"_nd_{b}") for b in bands],
        F.posexplode(zipped).alias("_pos", "_v"),
    ).filter(F.col("_pos") < F.col("_n"))
    return z.select(
        *keep,
        (F.col("_pos") % F.col("_cols")).cast("int").alias("column_index"),
        F.floor(F.col("_pos") / F.col("_cols")).cast("int").alias("row_index"),
        *[tf.valid_or_null(F.col("_v")[b], F.col(f"_nd_{b}")).alias(b) for b in bands],
    )


def cells_by_place(windows: DataFrame, place: Sequence[str], carry: Sequence[str], bands: Sequence[str]) -> DataFrame:
    """One row per cell, with all visits of a place in one partition.

    Rows of cells are what moves, not single cells and not whole windows: a
    window with very many visits is shared by as many tasks as it has rows, and
    grouping by ``place``, ``row_index`` and ``column_index`` afterwards needs no
    further shuffle.  Values are as in :func:`explode_cells`.
    """
    cols = F.col(f"{bands[0]}.cols")
    rows = windows.select("*", F.explode(F.sequence(F.lit(0), F.col(f"{bands[0]}.rows") - 1)).alias("row_index"))
    cut = lambda b: F.coalesce(F.slice(f"{b}.cells", F.col("row_index") * cols + 1, cols), F.array_repeat(F.lit(None).cast(_cell_type(windows, b)), cols))
    strips = rows.select(*place, *carry, "row_index", *[cut(b).alias(b) for b in bands], *[F.col(f"{b}.nodata").alias(f"_nd_{b}") for b in bands])
    cells = strips.repartition(*place, "row_index").select(
        *place, *carry, "row_index", *[f"_nd_{b}" for b in bands], F.posexplode(F.arrays_zip(*bands)).alias("column_index", "_v"))
    return cells.select(*place, *carry, "column_index", "row_index", *[tf.valid_or_null(F.col("_v")[b], F.col(f"_nd_{b}")).alias(b) for b in bands])


def _cell_type(df: DataFrame, band: str) -> str:
    return df.schema[band].dataType["cells"].dataType.elementType.simpleString()


def assemble_tiles(
    cells: DataFrame,
    keys: Sequence[str],
    bands: Sequence[str],
    cols: str = "cols",
    rows: str = "rows",
) -> DataFrame:
    """Rebuild row-major band arrays from per-cell rows, several bands at once.

    Groups on ``keys`` plus the true window size, so edge windows keep their
    size and windows of different scenes never merge.  Positions with no row
    are NULL.  The gaps are filled in one linear pass over the sorted cells
    (repeat NULLs for each gap), avoiding a per-position lookup.
    """
    pos = (F.col("row_index") * F.col(cols) + F.col("column_index")).cast("int")
    packed = F.struct(pos.alias("pos"), *[F.col(b).alias(b) for b in bands])
    grouped = cells.groupBy(*keys, cols, rows).agg(F.array_sort(F.collect_list(packed)).alias("_cells"))
    n = F.col(cols) * F.col(rows)
    null_struct_arr = "array<struct<pos:int," + ",".join(f"{b}:{_dtype(cells, b)}" for b in bands) + ">>"

    def pad(e: Column, k: Column) -> Column:
        prev = F.when(k == 0, F.lit(-1)).otherwise(F.col("_cells")[k - 1]["pos"])
        gap = (e["pos"] - prev - 1).cast("int")
        return F.concat(F.array_repeat(F.lit(None), gap).cast(null_struct_arr), F.array(e))

    last = F.try_element_at(F.col("_cells"), F.lit(-1))["pos"]
    tail = (n - last - 1).cast("int")
    full = F.concat(
        F.flatten(F.transform(F.col("_cells"), pad)),
        F.array_repeat(F.lit(None), tail).cast(null_struct_arr),
    )
    out = grouped.withColumn("_full", full)
    return out.select(
        *keys,
        F.col(cols),
        F.col(rows),
        *[F.transform(F.col("_full"), _field(b)).alias(b) for b in bands],
    )


def _field(name: str):
    return lambda s: s[name]


def _dtype(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()
