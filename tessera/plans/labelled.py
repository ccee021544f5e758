"""Labelled pixels: the training set of the supervised land-cover job.

Every job here reads a folder of tables (``scene_tiles``, ``label_features``)
and follows the same plan:

1. distinct grounds, the extents that tile windows cover, and usable label features;
2. candidate (ground, feature) pairs from the grid join on longitude/latitude
   boxes, with the feature projected into the ground's UTM zone;
3. per pair, the cells whose centre lies inside the feature, generated by a
   scanline over the feature's edges;
4. the windows of all visits joined to the cells of their ground; cells whose
   scene classification is cloud, cirrus, saturated or no data are dropped.

Geometry is thus worked out once per ground, however often it was visited.
A pixel under two features yields two rows, as two training examples; jobs that
only need sums take one row per class instead, with the number of features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import tiles as tf
from tessera.operators import spatial
from tessera.operators.labels import usable_features
from tessera.operators.windows import BANDS, GROUND_SHARE, WINDOW_KEY, by_ground, ground_windows, window_meta
from tessera.session import tune
from tessera.sources import tables

LABELLED_COLUMNS = [
    *WINDOW_KEY, "column_index", "row_index", "file_name", "feature_no", "class_id", *BANDS,
]


def _tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return tables.scene_tiles(spark, data_dir)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_features(tables.label_features(spark, data_dir))


def ground_feature_cells(meta: DataFrame, features: DataFrame) -> DataFrame:
    """(ground, feature) pairs with the array of cells inside the feature, where there are any.

    ``meta`` comes from :func:`tessera.operators.windows.window_meta`.  Pairs
    without cells go by an ``explode``: a filter would be moved into the join
    before it and work the cells out a second time.
    """
    inside = spatial.inside_cells("edges", "nparts", "f_bbox", "extent", "cols", "rows")
    some = F.explode(F.filter(F.array(inside), lambda cells: F.size(cells) > 0))
    return spatial.ground_feature_pairs(meta, features).select("ground", "file_name", "feature_no", "class_id", some.alias("cells"))


def ground_class_cells(meta: DataFrame, features: DataFrame) -> DataFrame:
    """(ground, class) pairs with the cells under features of the class and the number of those (``times``)."""
    cells = ground_feature_cells(meta, features).select("ground", "class_id", F.explode("cells").alias("cell"))
    counted = cells.groupBy("ground", "class_id", "cell").agg(F.count(F.lit(1)).alias("times"))
    return counted.groupBy("ground", "class_id").agg(
        F.collect_list(F.struct("cell.column_index", "cell.row_index", "times")).alias("cells"))


def _picked(tiles: DataFrame, placed: DataFrame, carry: list[str], bands: list[str]) -> DataFrame:
    """The clear cells of every window that ``placed`` lists for its ground, with their band values."""
    windows = ground_windows(tiles, ["scl", *bands]).join(by_ground(window_meta(tiles), placed), GROUND_SHARE)
    cells = windows.select(*WINDOW_KEY, "cols", *carry, "scl", *bands, F.explode("cells").alias("cell"))
    pos = F.col("cell.row_index") * F.col("cols") + F.col("cell.column_index")
    out = cells.select(*WINDOW_KEY, "cell.*", *carry, tf.cell_at("scl", pos).alias("_scl"), *[tf.cell_at(b, pos).alias(b) for b in bands])
    return out.filter(~F.coalesce(tf.cloud_flag(F.col("_scl")), F.lit(False))).drop("_scl")


def labelled_cells(tiles: DataFrame, features: DataFrame, bands: list[str] = BANDS) -> DataFrame:
    """One row per (clear window cell, feature) with the cell centre inside the feature."""
    placed = ground_feature_cells(window_meta(tiles), features)
    return _picked(tiles, placed, ["file_name", "feature_no", "class_id"], bands)


def class_cells(tiles: DataFrame, features: DataFrame, bands: list[str] = BANDS) -> DataFrame:
    """One row per (clear window cell, class), standing for as many labelled pixels as ``times`` says.

    Its rows are at most as many as cells times classes, where labelled pixels
    grow with the number of visits times the number of features.
    """
    return _picked(tiles, ground_class_cells(window_meta(tiles), features), ["class_id"], bands)


def labelled_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cloud-free pixel under a usable label polygon, with its class and bands."""
    return labelled_cells(_tiles(spark, data_dir), _features(spark, data_dir)).select(*LABELLED_COLUMNS)


def summarise_classes(cells: DataFrame) -> DataFrame:
    """Sums over labelled pixels, given as :func:`class_cells`."""
    return cells.groupBy("class_id").agg(
        F.sum("times").alias("pixels"),
        F.coalesce(F.sum(F.when(F.col("b04").isNotNull(), F.col("times"))), F.lit(0).cast("long")).alias("b04_count"),
        F.coalesce(F.sum(F.col("b04").cast("long") * F.col("times")), F.lit(0).cast("long")).alias("b04_sum"),
    )


def class_pixel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per land-cover class: cloud-free labelled pixels, valid red cells, red total."""
    return summarise_classes(class_cells(_tiles(spark, data_dir), _features(spark, data_dir), bands=["b04"]))


def sort_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-class summary in ascending class order, numbered from 1.

    The summary has one row per class, so a global ordering window over it is a
    single small partition by construction.
    """
    summary = class_pixel_summary(spark, data_dir)
    ordered = summary.withColumn("position", F.row_number().over(Window.orderBy("class_id")).cast("int"))
    return ordered.select("position", "class_id", "pixels", "b04_count", "b04_sum").orderBy("position")


def tile_polygon_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window paired with every usable label polygon it touches."""
    meta = window_meta(_tiles(spark, data_dir))
    placed = spatial.touching(spatial.ground_feature_pairs(meta, _features(spark, data_dir)))
    return _visits(meta, placed.select("ground", "file_name", "feature_no", "class_id")).select(*WINDOW_KEY, "file_name", "feature_no", "class_id")


def rasterize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Burn each label polygon's class into the cells of every window it touches."""
    meta = window_meta(_tiles(spark, data_dir))
    p = spatial.touching(spatial.ground_feature_pairs(meta, _features(spark, data_dir))).withColumn(
        "cells", spatial.inside_cells("edges", "nparts", "f_bbox", "extent", "cols", "rows"))
    positions = F.array_sort(F.transform(F.col("cells"), lambda c: c["row_index"] * F.col("cols") + c["column_index"]))
    placed = p.withColumn("_positions", positions).select(
        "ground", "file_name", "feature_no",
        burn(F.col("_positions"), F.array_repeat("class_id", F.size("_positions")), F.col("cols") * F.col("rows")).alias("label"),
        F.size("cells").cast("int").alias("labelled"),
    )
    return _visits(meta, placed).select(*WINDOW_KEY, "file_name", "feature_no", "label", "labelled")


def _visits(meta: DataFrame, placed: DataFrame) -> DataFrame:
    """What holds for a ground, for every window on it."""
    return ground_windows(meta).join(by_ground(meta, placed), GROUND_SHARE)


def burn(sorted_positions: Column, values: Column, n: Column) -> Column:
    """Row-major array of ``n`` cells: ``values`` (an array) at the given sorted positions, else NULL.

    Built in one pass: NULL runs fill the gaps between consecutive positions,
    which should be a column, since an expression would be worked out again for
    every cell.
    """
    def step(p: Column, k: Column) -> Column:
        prev = F.when(k == 0, F.lit(-1)).otherwise(sorted_positions[k - 1])
        return F.concat(F.array_repeat(F.lit(None), (p - prev - 1).cast("int")).cast("array<bigint>"),
                        F.array(values[k].cast("bigint")))

    last = F.coalesce(F.try_element_at(sorted_positions, F.lit(-1)), F.lit(-1))
    return F.concat(
        F.flatten(F.transform(sorted_positions, step)),
        F.array_repeat(F.lit(None), (n - last - 1).cast("int")).cast("array<bigint>"),
    )


def labelled_tile_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """(window, feature) pairs whose rasterised label covers at least one cell."""
    meta = window_meta(_tiles(spark, data_dir))
    placed = ground_feature_cells(meta, _features(spark, data_dir)).select(
        "ground", "file_name", "feature_no", "class_id", F.size("cells").cast("int").alias("labelled_cells"))
    return _visits(meta, placed).select(*WINDOW_KEY, "file_name", "feature_no", "class_id", "labelled_cells")


def label_pixel_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells covered by features of two or more different classes (before masking)."""
    meta = window_meta(_tiles(spark, data_dir))
    cells = ground_feature_cells(meta, _features(spark, data_dir)).select("ground", "class_id", F.explode("cells").alias("cell"))
    placed = cells.groupBy("ground", "cell").agg(
        F.array_sort(F.collect_set("class_id")).alias("classes"),
        F.count(F.lit(1)).cast("int").alias("features"),
    ).filter(F.size("classes") >= 2)
    return _visits(meta, placed).select(*WINDOW_KEY, "cell.column_index", "cell.row_index", "classes", "features")
