"""GeoTIFF export and import jobs.

* :func:`geotiff_write` -- every scene's bands at full resolution, one file per
  scene, written on executors.
* :func:`raster_metadata` -- the header of every file: grid, CRS, cell type,
  NoData and band names, read without touching cells.
* :func:`raster_scan` -- single-band files back into georeferenced tiles.
* :func:`catalog_scan` -- a band catalog (one file per band per scene) into one
  row per window with one tile column per band.
* :func:`area_catalog_scan` -- the same for the windows that touch an area only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import crs as crs_fn
from tessera.operators.spatial import as_features, tile_polygon_join
from tessera.operators.windows import BANDS, WINDOW_KEY, distinct_windows, explode_cells
from tessera.session import new_work_dir, tune
from tessera.sources import raster_io as rio
from tessera.sources import tables

WINDOW_SIZE = 32
# Block side of files written from single cells.
FILE_BLOCK = 256
# Rows of windows of one scene that are read by the same task.
TASK_ROWS = 32


def scene_grids(scenes: DataFrame) -> DataFrame:
    """Per scene: size, north-west origin, pixel size and EPSG code of its grid."""
    epsg = F.regexp_extract(crs_fn.normalise_crs(F.col("crs")), r"^EPSG:(\d+)$", 1).cast("int")
    return scenes.select(
        "scene_id", "width", "height", "origin_x", "origin_y",
        F.col("cell_size").alias("pixel_width"), (-F.col("cell_size")).alias("pixel_height"),
        epsg.alias("epsg"),
    )


def write_scenes(windows: DataFrame, grids: DataFrame, out_dir: str, bands: list[str],
                 cell_type: str = "uint16", nodata: float | None = 0.0,
                 block: int = WINDOW_SIZE) -> DataFrame:
    """Write one multi-band GeoTIFF per scene from its tile windows."""
    placed = rio.window_offsets(windows, grids)
    blocks = rio.encode_window_blocks(placed, bands, block, cell_type, nodata)
    return rio.write_scene_files(blocks, grids, out_dir, bands, block, cell_type, nodata)


def geotiff_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each scene's b02, b03, b04, b08 as one uint16 GeoTIFF (NoData 0) with band tags."""
    tune(spark)
    out_dir = out_dir or new_work_dir(spark, "scenes")
    windows = distinct_windows(tables.scene_tiles(spark, data_dir), ["extent", *BANDS])
    grids = scene_grids(tables.scene_index(spark, data_dir))
    return write_scenes(windows, grids, out_dir, BANDS)


def raster_metadata(files: DataFrame, path_col: str = "path") -> DataFrame:
    """One row per file and band with the header facts; other ``files`` columns are kept."""
    files = files.withColumnRenamed(path_col, "path")
    heads = rio.read_headers(files.select("path").distinct())
    joined = files.join(heads, "path")
    exploded = joined.select("*", F.posexplode("band_tags").alias("_b", "_tags"))
    return exploded.select(
        *[c for c in files.columns],
        (F.col("_b") + 1).cast("int").alias("band"),
        F.col("_tags")["band_name"].alias("band_name"),
        "width", "height",
        F.concat(F.lit("EPSG:"), F.col("epsg").cast("string")).alias("crs"),
        "origin_x", "origin_y", "pixel_width", "pixel_height", "cell_type", "nodata",
    )


def raster_scan(files: DataFrame, band: str = "b04", tile: int = WINDOW_SIZE,
                path_col: str = "path", keep: list[str] | None = None) -> DataFrame:
    """Read single-band GeoTIFF files as tiles of ``tile`` x ``tile`` pixels.

    ``files`` lists the paths (and any columns to carry, such as ``scene_id``).
    Windows start at the north-west corner; edge windows are smaller.
    """
    keep = keep or [c for c in files.columns if c != path_col]
    files = files.withColumnRenamed(path_col, "path")
    heads = rio.read_headers(files.select("path").distinct())
    grid = rio.window_grid(heads, tile).join(files, "path")
    grid = grid.withColumn("crs", F.concat(F.lit("EPSG:"), F.col("epsg").cast("string")))
    n = max(1, grid.sparkSession.sparkContext.defaultParallelism)
    grid = grid.repartition(n, "path").sortWithinPartitions("path", "tile_row", "tile_col")
    return rio.read_windows(grid, {band: "path"}, [*keep, "tile_col", "tile_row", "crs", "extent"])


def read_cells(files: DataFrame, bands: list[str], tile: int = FILE_BLOCK) -> DataFrame:
    """Every cell of multi-band files: ``scene_id``, ``out_col``, ``out_row`` and the bands' values, NoData as NULL.

    ``files`` has ``scene_id`` and ``path``; ``bands`` names the bands in file order.
    """
    grid = rio.window_grid(rio.read_headers(files.select("path").distinct()), tile).join(files, "path")
    grid = grid.repartition(max(1, grid.sparkSession.sparkContext.defaultParallelism), "path", "tile_row").sortWithinPartitions("path", "tile_row", "tile_col")
    windows = rio.read_windows(grid, dict.fromkeys(bands, "path"), ["scene_id", "col_off", "row_off"],
                               {b: i for i, b in enumerate(bands)}, integer_cells=False)
    cells = explode_cells(windows, bands, keep=["scene_id", "col_off", "row_off"])
    return cells.select("scene_id", (F.col("col_off") + F.col("column_index")).alias("out_col"),
                        (F.col("row_off") + F.col("row_index")).alias("out_row"), *bands)


def catalog_scan(catalog: DataFrame, bands: list[str], tile: int = WINDOW_SIZE,
                 key: str = "scene_id") -> DataFrame:
    """Read a band catalog (one path column per band) into one row per window.

    All bands of a catalog row must share size, CRS and grid; otherwise the job
    fails naming the offending rows.  A band without a file gives NULL tiles.
    """
    return _read_catalog_windows(catalog_windows(catalog, bands, tile, key), bands, key)


def area_catalog_scan(catalog: DataFrame, area: DataFrame, bands: list[str], tile: int = WINDOW_SIZE) -> DataFrame:
    """Read only the windows of a band catalog that touch an area.

    ``area`` holds longitude/latitude geometries parsed by
    :func:`tessera.operators.sites.parsed_sites`; a window counts when its
    extent shares a point with any of them.  Windows are chosen from the files'
    headers alone, so cells outside the area are never read or decoded.  Filter
    the catalog first to choose scenes: headers of others are not read either.
    """
    windows = catalog_windows(catalog, bands, tile, "scene_id")
    touching = windows_touching(windows, area)
    return _read_catalog_windows(windows.join(touching, WINDOW_KEY, "left_semi"), bands, "scene_id")


def windows_touching(windows: DataFrame, area: DataFrame) -> DataFrame:
    """Keys of the windows whose extent shares a point with a geometry of ``area``."""
    return tile_polygon_join(windows, as_features(area)).select(*WINDOW_KEY).distinct()


def catalog_windows(catalog: DataFrame, bands: list[str], tile: int, key: str) -> DataFrame:
    """One row per window of every catalog row, from the headers of its files."""
    paths = catalog.select(key, F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"), F.col(b).alias("path")) for b in bands])).alias("_p")
    ).select(key, "_p.band", "_p.path").filter(F.col("path").isNotNull())
    heads = rio.read_headers(paths.select("path").distinct())
    per_band = paths.join(heads, "path")
    grid_cols = ["width", "height", "epsg", "origin_x", "origin_y", "pixel_width", "pixel_height"]
    grids = per_band.groupBy(key).agg(
        F.count_distinct(F.struct(*grid_cols)).alias("_grids"), F.first(F.struct(*grid_cols)).alias("_g"))
    bad = grids.filter(F.col("_grids") > 1).select(key).limit(5).collect()
    if bad:
        raise ValueError(f"catalog rows with bands on different grids: {[r[0] for r in bad]}")
    scene_grid = grids.select(key, "_g.*")
    win = rio.window_grid(scene_grid, tile).join(catalog, key)
    return win.withColumn("crs", F.concat(F.lit("EPSG:"), F.col("epsg").cast("string")))


def _read_catalog_windows(windows: DataFrame, bands: list[str], key: str) -> DataFrame:
    """Decode catalog windows; the rows of large scenes are spread over several tasks."""
    n = max(1, windows.sparkSession.sparkContext.defaultParallelism)
    stripe = F.floor(F.col("tile_row") / TASK_ROWS)
    windows = windows.repartition(n, key, stripe).sortWithinPartitions(key, "tile_row", "tile_col")
    renamed = windows.select("*", *[F.col(b).alias(f"_path_{b}") for b in bands]).drop(*bands)
    return rio.read_windows(renamed, {b: f"_path_{b}" for b in bands}, [key, "tile_col", "tile_row", "crs", "extent"])
