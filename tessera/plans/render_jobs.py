"""Thumbnails: true-colour and class-map PNGs per tile window.

The stretch limits (3rd and 97th percentiles of each visible band over all
windows) are a six-number aggregate; colour mapping and PNG encoding run per
window on executors over Arrow batches.  NoData cells are transparent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import tiles as tf
from tessera.operators.windows import WINDOW_KEY, assemble_tiles
from tessera.plans import ml_jobs, tile_jobs
from tessera.sources import png, tables

RGB = {"red": "b04", "green": "b03", "blue": "b02"}
PNG_SCHEMA = T.StructType([
    T.StructField("scene_id", T.LongType()), T.StructField("tile_col", T.IntegerType()),
    T.StructField("tile_row", T.IntegerType()), T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()), T.StructField("png", T.BinaryType()),
])


def _png_batches(channels: list[str], colour) -> callable:
    """Arrow batch function: windows with value arrays -> PNG rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = {k: [] for k in ("scene_id", "tile_col", "tile_row", "width", "height", "png")}
            cols = b.column("cols").to_pylist()
            rows = b.column("rows").to_pylist()
            for i in range(b.num_rows):
                w, h = cols[i], rows[i]
                arrays = []
                for c in channels:
                    v = b.column(c)[i]
                    vals = v.values.to_numpy(zero_copy_only=False).astype("float64") if v.is_valid else np.full(w * h, np.nan)
                    arrays.append(vals.reshape(h, w))
                rgba = colour(arrays)
                out["scene_id"].append(b.column("scene_id")[i].as_py())
                out["tile_col"].append(b.column("tile_col")[i].as_py())
                out["tile_row"].append(b.column("tile_row")[i].as_py())
                out["width"].append(w)
                out["height"].append(h)
                out["png"].append(png.encode_rgba(rgba))
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("scene_id", pa.int64()), ("tile_col", pa.int32()), ("tile_row", pa.int32()),
                ("width", pa.int32()), ("height", pa.int32()), ("png", pa.binary())]))
    return run


def render_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """True-colour PNG per window, each band stretched linearly between its 3rd and 97th percentiles."""
    q = tile_jobs.band_quantiles(spark, data_dir).collect()
    limits = {r["band"]: (float(r["q03"]), float(r["q97"])) for r in q}
    w = tile_jobs._windows(spark, data_dir, list(RGB.values()))
    w = w.select(*WINDOW_KEY, F.col("b04.cols").alias("cols"), F.col("b04.rows").alias("rows"),
                 *[tf.cell_values(src).alias(name) for name, src in RGB.items()])
    bounds = [limits.get(src, (0.0, 1.0)) for src in RGB.values()]

    def colour(arrays):
        h, wd = arrays[0].shape
        rgba = np.zeros((h, wd, 4), dtype=np.uint8)
        valid = np.ones((h, wd), dtype=bool)
        for k, (arr, (lo, hi)) in enumerate(zip(arrays, bounds)):
            span = hi - lo if hi > lo else 1.0
            rgba[:, :, k] = np.clip(np.nan_to_num((arr - lo) / span * 255.0), 0, 255).astype(np.uint8)
            valid &= ~np.isnan(arr)
        rgba[:, :, 3] = np.where(valid, 255, 0)
        return rgba

    return w.mapInArrow(_png_batches(list(RGB), colour), PNG_SCHEMA)


def _hex_to_rgb(colour: str) -> tuple[int, int, int]:
    c = colour.strip().lstrip("#")
    return int(c[0:2], 16), int(c[2:4], 16), int(c[4:6], 16)


def render_color_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    """PNG per window of the land-cover class of each cell, in the colours of the class table.

    Every window gets its image.  Cells without a class, and classes without a
    colour, are transparent.  The class table is a fixed, small lookup, so it is
    read once on the driver.
    """
    palette = {int(r["class_id"]): (*_hex_to_rgb(r["color"]), 255)
               for r in tables.land_classes(spark, data_dir).select("class_id", "color").collect()}
    w = tile_jobs._windows(spark, data_dir, ["scl"]).select(
        *WINDOW_KEY, F.col("scl.cols").alias("cols"), F.col("scl.rows").alias("rows"))
    cells = ml_jobs.score_pixels(spark, data_dir).join(w, WINDOW_KEY)
    classes = assemble_tiles(cells, WINDOW_KEY, ["prediction"]).select(*WINDOW_KEY, "prediction")

    def colour(arrays):
        rgba = np.zeros(arrays[0].shape + (4,), dtype=np.uint8)
        for class_id, own in palette.items():
            rgba[arrays[0] == class_id] = own
        return rgba

    return w.join(classes, WINDOW_KEY, "left").mapInArrow(_png_batches(["prediction"], colour), PNG_SCHEMA)
