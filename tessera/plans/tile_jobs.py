"""Per-window tile jobs: georeferencing, band selection, cell functions, masks.

Each job reads the ``scene_tiles`` table of a folder, collapses repeated
windows, and applies column expressions from :mod:`tessera.functions.tiles`
to whole tile arrays, so the work is one narrow pass after the deduplicating
shuffle.  Jobs that need per-pixel rows explode cells with
:func:`tessera.operators.windows.explode_cells`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import crs as crs_fn
from tessera.functions import tiles as tf
from tessera.operators import windows as win
from tessera.operators.windows import BANDS, WINDOW_KEY
from tessera.session import tune
from tessera.sources import tables

CLAMP_RANGE = (200, 4000)


def _windows(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    tune(spark)
    return win.distinct_windows(tables.scene_tiles(spark, data_dir), columns)


def tile_georef(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window's CRS as ``EPSG:n`` and its extent."""
    w = _windows(spark, data_dir, ["crs", "extent"])
    return w.select(*WINDOW_KEY, crs_fn.normalise_crs(F.col("crs")).alias("crs"), "extent.*")


def band_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible bands under new names; every input row is kept."""
    tune(spark)
    t = tables.scene_tiles(spark, data_dir)
    return t.select(*WINDOW_KEY, F.col("b04").alias("red"), F.col("b03").alias("green"), F.col("b02").alias("blue"))


def tile_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _windows(spark, data_dir, ["b04"])
    return w.select(*WINDOW_KEY, F.col("b04.cols").alias("cols"), F.col("b04.rows").alias("rows"))


def distinct_crs(spark: SparkSession, data_dir: str, require_single: bool = False) -> DataFrame:
    """Normalised CRSs in use with their window counts.

    With ``require_single`` the job fails when the tiles use more than one CRS,
    as a single-CRS workflow must not silently pick one.
    """
    w = _windows(spark, data_dir, ["crs"])
    out = w.groupBy(crs_fn.normalise_crs(F.col("crs")).alias("crs")).agg(F.count(F.lit(1)).alias("windows"))
    if require_single:
        found = [r["crs"] for r in out.select("crs").limit(2).collect()]
        if len(found) > 1:
            raise ValueError(f"expected one CRS, found several, e.g. {found}")
    return out


def extent_to_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _windows(spark, data_dir, ["extent"])
    e = F.col("extent")

    def pt(x, y):
        return F.struct(x.alias("x"), y.alias("y"))

    ring = F.array(pt(e["xmin"], e["ymin"]), pt(e["xmax"], e["ymin"]), pt(e["xmax"], e["ymax"]),
                   pt(e["xmin"], e["ymax"]), pt(e["xmin"], e["ymin"]))
    return w.select(*WINDOW_KEY, ring.alias("ring"))


def tile_is_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 cloud mask tile from the classification band."""
    w = _windows(spark, data_dir, ["scl"]).withColumn("mask", tf.tile_is_in("scl", tf.CLOUD_CODES))
    return w.select(*WINDOW_KEY, "mask",
                    F.size(F.filter("mask", lambda x: x == 1.0)).cast("int").alias("flagged"))


def tile_with_nodata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud mask as a NoData mask: flagged cells NULL, good cells 0."""
    w = _windows(spark, data_dir, ["scl"])
    mask01 = F.transform(tf.tile_is_in("scl", tf.CLOUD_CODES), lambda x: x.cast("int"))
    w = w.withColumn("mask", tf.with_nodata(mask01, 1))
    return w.select(*WINDOW_KEY, "mask", F.size(F.filter("mask", lambda x: x == 0)).cast("int").alias("good"))


def _per_window(spark: SparkSession, data_dir: str, bands: list[str], *aggs, non_null: str | None = None) -> DataFrame:
    """Per-window reductions over exploded cells.

    The cells come from a window table already hash-partitioned on the window
    key by the deduplication, so the grouping adds no shuffle, and explode plus
    hash aggregation run as generated code.
    """
    w = _windows(spark, data_dir, bands)
    if non_null is not None:
        w = w.filter(F.col(non_null).isNotNull())
    return win.explode_cells(w, bands).groupBy(*WINDOW_KEY).agg(*aggs)


def tile_convert_type(spark: SparkSession, data_dir: str, cell_type: str = "uint8") -> DataFrame:
    """Red band converted to ``cell_type``; values that do not fit become NoData."""
    lo, hi = tf.CELL_TYPE_RANGES[cell_type] or (None, None)
    d = F.col("b04").cast("double")
    t = F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))
    fits = F.col("b04").isNotNull() & (t >= lo) & (t <= hi) if lo is not None else F.col("b04").isNotNull()
    kept = F.when(fits, t.cast("long"))
    return _per_window(
        spark, data_dir, ["b04"],
        F.count(kept).cast("int").alias("kept"),
        (F.count(F.lit(1)) - F.count(kept)).cast("int").alias("nulls"),
        F.coalesce(F.sum(kept), F.lit(0).cast("long")).alias("total"),
    ).select(*WINDOW_KEY, F.lit(cell_type).alias("cell_type"), "kept", "nulls", "total")


def tile_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of each window's valid red cells (0 when none is valid)."""
    return _per_window(spark, data_dir, ["b04"],
                       F.coalesce(F.sum(F.col("b04").cast("long")), F.lit(0).cast("long")).alias("red_sum"))


def tile_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest valid red cell of each window (NULL when none is valid)."""
    return _per_window(spark, data_dir, ["b04"], F.max("b04").cast("int").alias("red_max"))


def tile_clamp(spark: SparkSession, data_dir: str, lo: int = CLAMP_RANGE[0], hi: int = CLAMP_RANGE[1]) -> DataFrame:
    """Near-infrared cells limited to [lo, hi]; NoData stays NoData."""
    v = F.col("b08")
    # greatest/least skip NULLs, so NoData must be kept out explicitly.
    c = F.when(v.isNotNull(), F.least(F.greatest(v, F.lit(lo)), F.lit(hi)))
    return _per_window(
        spark, data_dir, ["b08"],
        F.count(v).cast("int").alias("valid"),
        F.count(F.when(v != c, 1)).cast("int").alias("clamped"),
        F.coalesce(F.sum(c.cast("long")), F.lit(0).cast("long")).alias("total"),
        non_null="b08",
    )


def empty_chip_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows whose red band has at least one valid cell above zero."""
    w = _per_window(spark, data_dir, ["b04"], F.max(F.when(F.col("b04") > 0, F.col("b04"))).alias("red_max"),
                    non_null="b04")
    return w.filter(F.col("red_max").isNotNull()).select(*WINDOW_KEY, F.col("red_max").cast("int").alias("red_max"))


def cloud_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Red band with cloud, cirrus, saturated and no-data cells set to NoData."""
    w = _windows(spark, data_dir, ["scl", "b04"])
    w = w.withColumn("b04m", tf.mask_cells(tf.cell_values("b04"), F.col("scl.cells")))
    return w.select(*WINDOW_KEY, F.col("b04m").alias("b04"), tf.valid_count(F.col("b04m")).cast("int").alias("valid"))


def explode_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pixel across all bands, NoData as NULL."""
    w = _windows(spark, data_dir, win.ALL_BANDS)
    return win.explode_cells(w, win.ALL_BANDS, shape_from="scl")


def nodata_filter(spark: SparkSession, data_dir: str,
                  listed: tuple[str, ...] = ("b02", "b03", "b04", "b08", "mask", "label")) -> DataFrame:
    """Pixels with a valid value in every listed band that exists; absent ones are ignored."""
    t = tables.scene_tiles(spark, data_dir)
    present = [c for c in listed if c in t.columns]
    w = _windows(spark, data_dir, list(dict.fromkeys(["scl", "b04", *present])))
    cells = win.explode_cells(w, list(dict.fromkeys(["b04", *present])), shape_from="scl")
    return cells.dropna(subset=present).select(*WINDOW_KEY, "column_index", "row_index", "b04")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixel band values packed as ``[b02, b03, b04, b08]``; incomplete pixels skipped."""
    w = _windows(spark, data_dir, ["scl", *BANDS])
    cells = win.explode_cells(w, BANDS, shape_from="scl").dropna(subset=BANDS)
    return cells.select(*WINDOW_KEY, "column_index", "row_index",
                        F.array(*[F.col(b).cast("double") for b in BANDS]).alias("features"))


def assemble_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Red and near-infrared tiles rebuilt from the cloud-free pixels."""
    w = _windows(spark, data_dir, ["scl", "b04", "b08"])
    w = w.withColumns({"cols": F.col("scl.cols"), "rows": F.col("scl.rows")})
    cells = win.explode_cells(w, ["scl", "b04", "b08"], keep=[*WINDOW_KEY, "cols", "rows"], shape_from="scl")
    clear = cells.filter(~F.coalesce(tf.cloud_flag(F.col("scl")), F.lit(False)))
    return win.assemble_tiles(clear, WINDOW_KEY, ["b04", "b08"])


def cloud_free_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scene: share of clear pixels among pixels with data, beside the catalog estimate."""
    cells = win.explode_cells(_windows(spark, data_dir, ["scl"]), ["scl"], keep=["scene_id"])
    per_scene = cells.groupBy("scene_id").agg(
        F.count(F.when(F.col("scl") != 0, 1)).alias("data_cells"),
        F.count(F.when(~F.col("scl").isin(*tf.CLOUD_CODES), 1)).alias("clear_cells"))
    catalog = tables.scene_index(spark, data_dir).select("scene_id", F.col("cloud_cover").alias("catalog_cloud"))
    out = per_scene.join(catalog, "scene_id", "left")
    return out.select("scene_id", "data_cells", "clear_cells",
                      F.try_divide(F.col("clear_cells").cast("double"), F.col("data_cells")).alias("clear_fraction"),
                      "catalog_cloud")


def band_stack(windows: DataFrame, bands: list[str], keep: list[str]) -> DataFrame:
    """One row per (window, band) with that band's valid cell values."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"), tf.cell_values(b).alias("values")) for b in bands
    ]))
    return windows.select(*keep, stacked.alias("_b")).select(*keep, "_b.band", "_b.values")


def scene_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scene and band: count, minimum, maximum and mean of valid cells.

    Cells are exploded and aggregated with partial aggregation, so only a few
    numbers per task, scene and band are shuffled.
    """
    w = _windows(spark, data_dir, BANDS)
    cells = win.explode_cells(w, BANDS, keep=["scene_id"])
    stacked = cells.select("scene_id", F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"), F.col(b).alias("v")) for b in BANDS])).alias("_b")) \
        .select("scene_id", "_b.band", "_b.v").filter(F.col("v").isNotNull())
    agg = stacked.groupBy("scene_id", "band").agg(
        F.count(F.lit(1)).alias("count"), F.min("v").alias("min"), F.max("v").alias("max"),
        F.sum(F.col("v").cast("long")).alias("_sum"))
    return agg.select("scene_id", "band", "count", F.col("min").cast("int").alias("min"),
                      F.col("max").cast("int").alias("max"),
                      (F.col("_sum").cast("double") / F.col("count")).alias("mean"))


def _band_values(spark: SparkSession, data_dir: str, bands: list[str]) -> DataFrame:
    w = _windows(spark, data_dir, bands)
    s = band_stack(w, bands, [])
    return s.select("band", F.explode("values").alias("v")).filter(F.col("v").isNotNull())


def band_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Per band, counts of valid cells in ``bins`` equal-width bins from min to max.

    Two passes: a global min/max per band (one row per band), then bin counts
    with map-side partial aggregation.  The per-band range table has one row per
    band, so joining it to the cells is a bounded broadcast.
    """
    values = _band_values(spark, data_dir, BANDS)
    ranges = values.groupBy("band").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    return histogram(values, ranges, bins)


def histogram(values: DataFrame, ranges: DataFrame, bins: int, key: str = "band") -> DataFrame:
    """Equal-width histogram of ``v`` per ``key`` given the ``lo``/``hi`` ranges of a small, fixed set of keys (bands)."""
    return binned(values.join(F.broadcast(ranges), key).withColumn("times", F.lit(1)), bins, key)


def binned(values: DataFrame, bins: int, key: str) -> DataFrame:
    """Equal-width histogram per ``key`` of values ``v`` that occur ``times`` times, between ``lo`` and ``hi``.

    Bin k covers [lo + (k-1)w, lo + kw) with w = (hi - lo) / bins; the maximum
    falls in the last bin, and a constant key puts everything in bin 1.
    """
    lo, hi = F.col("lo"), F.col("hi")
    width = (hi - lo).cast("double") / bins
    k = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor(F.try_divide(F.col("v") - lo, width)) + 1, F.lit(bins))).cast("int")
    counted = values.select(key, k.alias("bin"), "lo", "hi", "times").groupBy(key, "bin", "lo", "hi").agg(
        F.sum("times").alias("count"))
    return counted.select(
        key, "bin",
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        (lo + F.col("bin") * width).alias("upper"),
        "count",
    )


def band_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """3rd and 97th percentiles of each band's valid cells (rank error about 1/accuracy)."""
    values = _band_values(spark, data_dir, BANDS)
    q = values.groupBy("band").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("v", [0.03, 0.97], accuracy).alias("q"),
    )
    return q.select("band", "count", F.col("q")[0].cast("int").alias("q03"), F.col("q")[1].cast("int").alias("q97"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what some of the jobs above return, for tests of those jobs.
# ---------------------------------------------------------------------------

_DISTINCT_WINDOWS = "SELECT DISTINCT ON (scene_id, tile_col, tile_row) * FROM scene_tiles"

TILE_SUM_SQL = f"""
WITH w AS ({_DISTINCT_WINDOWS}),
c AS (SELECT scene_id, tile_col, tile_row, b04.nodata AS nd, UNNEST(b04.cells) AS v FROM w)
SELECT scene_id, tile_col, tile_row,
       CAST(COALESCE(SUM(v) FILTER (WHERE v IS NOT NULL AND (nd IS NULL OR v <> nd)), 0) AS BIGINT) AS red_sum
FROM c GROUP BY scene_id, tile_col, tile_row
"""

TILE_MAX_SQL = f"""
WITH w AS ({_DISTINCT_WINDOWS}),
c AS (SELECT scene_id, tile_col, tile_row, b04.nodata AS nd, UNNEST(b04.cells) AS v FROM w)
SELECT scene_id, tile_col, tile_row,
       CAST(MAX(v) FILTER (WHERE v IS NOT NULL AND (nd IS NULL OR v <> nd)) AS INTEGER) AS red_max
FROM c GROUP BY scene_id, tile_col, tile_row
"""

EMPTY_CHIP_FILTER_SQL = f"""
WITH w AS ({_DISTINCT_WINDOWS}),
c AS (SELECT scene_id, tile_col, tile_row, b04.nodata AS nd, UNNEST(b04.cells) AS v FROM w WHERE b04 IS NOT NULL)
SELECT scene_id, tile_col, tile_row,
       CAST(MAX(v) FILTER (WHERE v IS NOT NULL AND (nd IS NULL OR v <> nd) AND v > 0) AS INTEGER) AS red_max
FROM c GROUP BY scene_id, tile_col, tile_row
HAVING MAX(v) FILTER (WHERE v IS NOT NULL AND (nd IS NULL OR v <> nd) AND v > 0) IS NOT NULL
"""

TILE_DIMENSIONS_SQL = f"""
SELECT scene_id, tile_col, tile_row, b04.cols AS cols, b04.rows AS rows FROM ({_DISTINCT_WINDOWS})
"""

TILE_CLAMP_SQL = f"""
WITH w AS ({_DISTINCT_WINDOWS} WHERE b08 IS NOT NULL),
c AS (SELECT scene_id, tile_col, tile_row, b08.nodata AS nd, UNNEST(b08.cells) AS v FROM w),
k AS (SELECT scene_id, tile_col, tile_row, v, LEAST(GREATEST(v, 200), 4000) AS cv
      FROM c WHERE v IS NOT NULL AND (nd IS NULL OR v <> nd))
SELECT w.scene_id, w.tile_col, w.tile_row,
       CAST(COUNT(k.v) AS INTEGER) AS valid,
       CAST(COUNT(*) FILTER (WHERE k.v <> k.cv) AS INTEGER) AS clamped,
       CAST(COALESCE(SUM(k.cv), 0) AS BIGINT) AS total
FROM w LEFT JOIN k USING (scene_id, tile_col, tile_row)
GROUP BY w.scene_id, w.tile_col, w.tile_row
"""

TILE_CONVERT_TYPE_SQL = f"""
WITH w AS ({_DISTINCT_WINDOWS}),
c AS (SELECT scene_id, tile_col, tile_row, b04.nodata AS nd, UNNEST(b04.cells) AS v FROM w),
k AS (SELECT *, CASE WHEN v IS NULL OR (nd IS NOT NULL AND v = nd) OR v < 0 OR v > 255 THEN NULL ELSE v END AS cv FROM c)
SELECT scene_id, tile_col, tile_row, 'uint8' AS cell_type,
       CAST(COUNT(cv) AS INTEGER) AS kept, CAST(COUNT(*) - COUNT(cv) AS INTEGER) AS nulls,
       CAST(COALESCE(SUM(cv), 0) AS BIGINT) AS total
FROM k GROUP BY scene_id, tile_col, tile_row
"""

CLOUD_FREE_FRACTION_SQL = f"""
WITH w AS ({_DISTINCT_WINDOWS}),
c AS (SELECT scene_id, UNNEST(scl.cells) AS s FROM w),
a AS (SELECT scene_id, COUNT(*) FILTER (WHERE s <> 0) AS data_cells,
             COUNT(*) FILTER (WHERE s NOT IN (0, 1, 8, 9, 10)) AS clear_cells
      FROM c GROUP BY scene_id)
SELECT a.scene_id, a.data_cells, a.clear_cells,
       CASE WHEN a.data_cells = 0 THEN NULL ELSE a.clear_cells / a.data_cells END AS clear_fraction,
       i.cloud_cover AS catalog_cloud
FROM a LEFT JOIN scene_index i USING (scene_id)
"""

SCENE_BAND_STATS_SQL = f"""
WITH w AS ({_DISTINCT_WINDOWS}),
c AS (
  SELECT scene_id, 'b02' AS band, b02.nodata AS nd, UNNEST(b02.cells) AS v FROM w WHERE b02 IS NOT NULL
  UNION ALL SELECT scene_id, 'b03', b03.nodata, UNNEST(b03.cells) FROM w WHERE b03 IS NOT NULL
  UNION ALL SELECT scene_id, 'b04', b04.nodata, UNNEST(b04.cells) FROM w WHERE b04 IS NOT NULL
  UNION ALL SELECT scene_id, 'b08', b08.nodata, UNNEST(b08.cells) FROM w WHERE b08 IS NOT NULL)
SELECT scene_id, band, COUNT(*) AS count, CAST(MIN(v) AS INTEGER) AS min, CAST(MAX(v) AS INTEGER) AS max,
       AVG(v) AS mean
FROM c WHERE v IS NOT NULL AND (nd IS NULL OR v <> nd)
GROUP BY scene_id, band
"""

EXPLODE_TILES_SQL = f"""
WITH w AS ({_DISTINCT_WINDOWS}),
p AS (SELECT w.*, UNNEST(range(scl.cols * scl.rows)) AS pos FROM w)
SELECT scene_id, tile_col, tile_row,
       CAST(pos % scl.cols AS INTEGER) AS column_index, CAST(pos // scl.cols AS INTEGER) AS row_index,
       CASE WHEN scl.nodata IS NOT NULL AND scl.cells[pos + 1] = scl.nodata THEN NULL ELSE scl.cells[pos + 1] END AS scl,
       CASE WHEN b02.cells[pos + 1] = b02.nodata THEN NULL ELSE b02.cells[pos + 1] END AS b02,
       CASE WHEN b03.cells[pos + 1] = b03.nodata THEN NULL ELSE b03.cells[pos + 1] END AS b03,
       CASE WHEN b04.cells[pos + 1] = b04.nodata THEN NULL ELSE b04.cells[pos + 1] END AS b04,
       CASE WHEN b08.cells[pos + 1] = b08.nodata THEN NULL ELSE b08.cells[pos + 1] END AS b08
FROM p
"""

NODATA_FILTER_SQL = f"""
SELECT scene_id, tile_col, tile_row, column_index, row_index, b04 FROM ({EXPLODE_TILES_SQL})
WHERE b02 IS NOT NULL AND b03 IS NOT NULL AND b04 IS NOT NULL AND b08 IS NOT NULL
"""

DISTINCT_CRS_SQL = f"""
SELECT 'EPSG:' || CAST(32600 + CAST(regexp_extract(lower(crs), '\\+zone=(\\d+)', 1) AS INTEGER) AS VARCHAR) AS crs,
       COUNT(*) AS windows
FROM ({_DISTINCT_WINDOWS}) GROUP BY 1
"""

BAND_HISTOGRAM_SQL = f"""
WITH w AS ({_DISTINCT_WINDOWS}),
c AS (
  SELECT 'b02' AS band, b02.nodata AS nd, UNNEST(b02.cells) AS v FROM w WHERE b02 IS NOT NULL
  UNION ALL SELECT 'b03', b03.nodata, UNNEST(b03.cells) FROM w WHERE b03 IS NOT NULL
  UNION ALL SELECT 'b04', b04.nodata, UNNEST(b04.cells) FROM w WHERE b04 IS NOT NULL
  UNION ALL SELECT 'b08', b08.nodata, UNNEST(b08.cells) FROM w WHERE b08 IS NOT NULL),
v AS (SELECT band, v FROM c WHERE v IS NOT NULL AND (nd IS NULL OR v <> nd)),
r AS (SELECT band, MIN(v) AS lo, MAX(v) AS hi FROM v GROUP BY band),
b AS (SELECT v.band, r.lo, r.hi,
             CASE WHEN r.hi = r.lo THEN 1 ELSE LEAST(CAST(FLOOR((v.v - r.lo) / ((r.hi - r.lo) / 50.0)) AS INTEGER) + 1, 50) END AS bin
      FROM v JOIN r USING (band))
SELECT band, CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * (hi - lo) / 50.0 AS lower, lo + bin * (hi - lo) / 50.0 AS upper,
       COUNT(*) AS count
FROM b GROUP BY band, bin, lo, hi
"""
