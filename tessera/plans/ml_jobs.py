"""Land-cover classification and clustering jobs.

Supervised: the labelled pixels (cloud-free cells under usable label polygons,
all four bands valid) train a depth-5 gini decision tree on ``b02, b03, b04,
b08``; the tree then scores pixels, reports accuracy and a confusion matrix,
and the classified scenes are written as GeoTIFF.  Unsupervised: every pixel
with four valid bands is clustered by k-means (k = 5, seeded), clusters are
numbered by ascending centre, the cost is reported and cluster maps written.

The tree is trained on one row per cell and class, weighted by the number of
labels, which is the same as one row per label but stays in proportion to the
cells.  Training sets are persisted while a model fits (several passes over the
data) and released afterwards.  Models, reports and files go to a fresh folder
under the session's shared checkpoint folder.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import tiles as tf
from tessera.operators import ml
from tessera.operators import windows as win
from tessera.operators.labels import usable_features
from tessera.operators.windows import BANDS, WINDOW_KEY
from tessera.plans import labelled
from tessera.plans.io_jobs import scene_grids, write_scenes
from tessera.session import new_work_dir, tune
from tessera.sources import tables
from tessera.sources.raster_io import read_headers

CELL_KEY = [*WINDOW_KEY, "column_index", "row_index"]
CLASSES = [0, 1, 2, 3, 4]


class EmptyTrainingSet(ValueError):
    """No training pixel survived; the message names the step that emptied it."""


def _windows(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    tune(spark)
    return win.distinct_windows(tables.scene_tiles(spark, data_dir), columns)


def training_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (cloud-free cell, usable feature) with all four bands valid."""
    tune(spark)
    cells = labelled.labelled_cells(tables.scene_tiles(spark, data_dir),
                                    usable_features(tables.label_features(spark, data_dir)))
    return cells.dropna(subset=BANDS).withColumn("label", F.col("class_id").cast("double"))


def weighted_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training pixels as one row per cell and class; ``times`` tells how many each stands for."""
    tune(spark)
    cells = labelled.class_cells(tables.scene_tiles(spark, data_dir),
                                 usable_features(tables.label_features(spark, data_dir)))
    return cells.dropna(subset=BANDS).withColumn("label", F.col("class_id").cast("double"))


def _diagnose_empty(spark: SparkSession, data_dir: str) -> str:
    """Name the first step that leaves no rows (run only after training came out empty)."""
    tiles = tables.scene_tiles(spark, data_dir)
    feats = usable_features(tables.label_features(spark, data_dir))
    steps = [
        ("reading tile windows", tiles),
        ("selecting usable label features", feats),
        ("joining windows to label polygons", labelled.ground_feature_cells(win.window_meta(tiles), feats)),
        ("dropping cloudy cells", labelled.labelled_cells(tiles, feats)),
    ]
    for name, df in steps:
        if df.isEmpty():
            return name
    return "dropping pixels with NoData bands"


def empty_training_set(spark: SparkSession, data_dir: str) -> EmptyTrainingSet:
    """The error for training data without rows, naming the step that emptied it."""
    return EmptyTrainingSet(f"training set is empty after {_diagnose_empty(spark, data_dir)}")


def fit_tree(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    """Fit the land-cover tree; returns the model and the persisted training pixels, weighted by ``times``.

    The pixels are stored first: a fit makes many queries, and with the label
    geometry in their plan each would take longer to plan than to run.  Their
    order is fixed, since the tree samples them for its thresholds.
    """
    stored = f"{new_work_dir(tune(spark), 'training')}/pixels"
    columns = ["class_id", "label", "times", *BANDS]
    pixels = weighted_pixels(spark, data_dir).select(*columns).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *BANDS)
    pixels.sortWithinPartitions(*columns).write.mode("overwrite").parquet(stored)
    train = spark.read.parquet(stored).persist(StorageLevel.MEMORY_AND_DISK)
    if train.isEmpty():
        train.unpersist()
        raise empty_training_set(spark, data_dir)
    model = ml.tree_pipeline(BANDS, "label", weight="times").fit(train)
    return model, train


def _predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("prediction", F.col("prediction").cast("bigint")) \
        .drop(ml.FEATURES, "rawPrediction", "probability")


def tree_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training pixels with the fitted tree's prediction."""
    model, train = fit_tree(spark, data_dir)
    train.unpersist()
    return _predict(model, training_pixels(spark, data_dir)).select(*labelled.LABELLED_COLUMNS[:8], "prediction")


def classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of training pixels the tree classifies correctly."""
    model, train = fit_tree(spark, data_dir)
    return accuracy(_predict(model, train)).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("pixels")))


def accuracy(scored: DataFrame) -> DataFrame:
    """How many pixels the weighted rows stand for, and how many of those are classified correctly."""
    right = F.when(F.col("prediction") == F.col("class_id"), F.col("times")).otherwise(0)
    return scored.agg(*[F.coalesce(F.sum(c), F.lit(0).cast("long")).alias(name) for name, c in (("pixels", F.col("times")), ("correct", right))])


def confusion(scored: DataFrame, classes: list[int] = CLASSES) -> DataFrame:
    """Pixels by predicted class (rows) and labelled class (``label_<n>`` columns)."""
    counts = scored.filter(F.col("class_id").isin(*classes)).groupBy("prediction").pivot("class_id", classes).agg(F.sum("times"))
    return counts.select("prediction", *[F.coalesce(F.col(str(c)), F.lit(0)).cast("bigint").alias(f"label_{c}")
                                         for c in classes])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    model, train = fit_tree(spark, data_dir)
    return confusion(_predict(model, train))


def scoring_cells(spark: SparkSession, data_dir: str, clear_only: bool = False) -> DataFrame:
    """Every pixel of every window with four valid bands (optionally cloud-free only)."""
    w = _windows(spark, data_dir, ["scl", *BANDS])
    cells = win.explode_cells(w, ["scl", *BANDS], shape_from="scl").dropna(subset=BANDS)
    if clear_only:
        cells = cells.filter(~F.coalesce(tf.cloud_flag(F.col("scl")), F.lit(False)))
    return cells


def score_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pixel with four valid bands, cloudy or not, with the tree's class."""
    model, _train = fit_tree(spark, data_dir)
    return _predict(model, scoring_cells(spark, data_dir)).select(*CELL_KEY, "prediction")


def predicted_class_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted land-cover area per scene and class over cloud-free pixels."""
    model, _train = fit_tree(spark, data_dir)
    scored = _predict(model, scoring_cells(spark, data_dir, clear_only=True))
    counts = scored.groupBy("scene_id", "prediction").agg(F.count(F.lit(1)).alias("pixels"))
    sizes = tables.scene_index(spark, data_dir).select("scene_id", "cell_size")
    return counts.join(sizes, "scene_id", "left").select(
        "scene_id", "prediction", "pixels",
        (F.col("pixels") * F.col("cell_size") * F.col("cell_size") / 10000.0).alias("hectares"))


def _write_report(spark: SparkSession, work: str, name: str, payload: dict) -> None:
    spark.createDataFrame([(json.dumps(payload),)], "report string").coalesce(1) \
        .write.mode("overwrite").text(f"{work}/{name}")


def write_class_maps(spark: SparkSession, data_dir: str, scored: DataFrame, value_col: str, out_dir: str,
                     extra_bands: dict[str, str], value_type: str = "float64") -> DataFrame:
    """Assemble per-pixel values into tiles and write one GeoTIFF per scene.

    ``extra_bands`` maps output band names to source band columns written
    beside the value band.  Cells are written as floats with NaN as NoData, so
    class 0 stays a class.
    """
    w = _windows(spark, data_dir, ["extent", "scl", *set(extra_bands.values())])
    w = w.withColumns({"cols": F.col("scl.cols"), "rows": F.col("scl.rows")})
    cells = scored.join(w.select(*WINDOW_KEY, "cols", "rows"), WINDOW_KEY)
    assembled = win.assemble_tiles(cells.select(*CELL_KEY, "cols", "rows", F.col(value_col).cast("double")
                                                .alias(value_col)), WINDOW_KEY, [value_col])
    tiles = w.join(assembled.select(*WINDOW_KEY, value_col), WINDOW_KEY, "left")
    out = tiles.select(
        *WINDOW_KEY, "extent",
        ml.tile_from_values(F.coalesce(F.col(value_col), F.array_repeat(F.lit(None).cast("double"),
                                                                       F.col("cols") * F.col("rows"))),
                            F.col("cols"), F.col("rows"), value_type).alias(value_col),
        *[ml.tile_from_values(tf.cell_values(src), F.col("cols"), F.col("rows"), value_type).alias(name)
          for name, src in extra_bands.items()],
    )
    grids = scene_grids(tables.scene_index(spark, data_dir))
    return write_scenes(out, grids, out_dir, [value_col, *extra_bands], value_type, float("nan"))


def supervised_landcover(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train, report accuracy and confusion, save the model, classify and write every scene."""
    work = out_dir or new_work_dir(spark, "supervised")
    model, train = fit_tree(spark, data_dir)
    scored_train = _predict(model, train)
    acc = accuracy(scored_train).first()
    confusion(scored_train).write.mode("overwrite").parquet(f"{work}/confusion_matrix")
    _write_report(spark, work, "accuracy", {"pixels": acc["pixels"], "correct": acc["correct"],
                                            "accuracy": acc["correct"] / acc["pixels"] if acc["pixels"] else None})
    model.write().overwrite().save(f"{work}/model")
    train.unpersist()
    predictions = _predict(model, scoring_cells(spark, data_dir)).select(*CELL_KEY, "prediction")
    write_class_maps(spark, data_dir, predictions, "prediction", f"{work}/scenes",
                     {"red": "b04", "grn": "b03", "blu": "b02"}).write.mode("overwrite").parquet(f"{work}/files")
    return predictions


def supervised_scene_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The files that the supervised job writes, as their headers describe them."""
    work = out_dir or new_work_dir(spark, "supervised")
    supervised_landcover(spark, data_dir, work)
    files = spark.read.parquet(f"{work}/files").select("scene_id", "path")
    return files.join(read_headers(files), "path").select(
        "scene_id", F.transform("band_tags", lambda t: t["band_name"]).alias("bands"), "width", "height",
        F.concat(F.lit("EPSG:"), F.col("epsg").cast("string")).alias("crs"))


def pixel_model_persist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit explode, NoData filter, assembly and tree as one model; save, reload, compare.

    Training rows are (window, class) pairs carrying the band tiles, a label
    tile (the class burned into the cells inside its features), a tile with the
    number of those features and a mask tile (NULL on cloudy cells), so the
    fitted model starts from tiles.
    """
    work = new_work_dir(spark, "pixel-model")
    tiles = tables.scene_tiles(tune(spark), data_dir)
    meta = win.window_meta(tiles)
    placed = win.by_ground(meta, labelled.ground_class_cells(meta, usable_features(tables.label_features(spark, data_dir))))
    cells = F.array_sort(F.transform("cells", lambda c: F.struct((c["row_index"] * F.col("cols") + c["column_index"]).alias("position"), c["times"].alias("times"))))
    n = F.col("cols") * F.col("rows")
    burned = placed.withColumn("_cells", cells).select(
        *win.GROUND_SHARE, labelled.burn(F.col("_cells.position"), F.array_repeat("class_id", F.size("cells")), n).alias("_label"),
        labelled.burn(F.col("_cells.position"), F.col("_cells.times"), n).alias("_times"))
    mask01 = F.transform(tf.tile_is_in("scl", tf.CLOUD_CODES), lambda x: x.cast("int"))
    tile = lambda cell_type, nodata, values: tf.make_tile(F.col("cols"), F.col("rows"), cell_type, nodata, values)
    train = win.ground_windows(tiles, ["scl", *BANDS]).join(burned, win.GROUND_SHARE).select(
        *WINDOW_KEY, *BANDS, tile("int64", None, F.col("_label")).alias("label_tile"),
        tile("int64", None, F.col("_times")).alias("times"), tile("uint8", 1.0, mask01).alias("mask"))
    # Once exploded, the label tile is a column of class numbers, which the tree takes as its label.
    stages = ml.tree_pipeline(BANDS, "label_tile", explode=[*BANDS, "label_tile", "times", "mask"],
                              nodata_cols=[*BANDS, "label_tile", "mask"], weight="times")
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    fitted = stages.fit(train)
    train.unpersist()
    fitted.write().overwrite().save(f"{work}/model")
    reloaded = PipelineModel.load(f"{work}/model")
    # The reloaded model scores tiles; the fitted one then scores the same pixels, so no join is needed.
    again = reloaded.transform(_windows(spark, data_dir, BANDS)).select(*CELL_KEY, *BANDS, F.col("prediction").alias("again"))
    return fitted.transform(again).agg(
        F.count(F.lit(1)).alias("scored"),
        F.count(F.when(~F.col("prediction").eqNullSafe(F.col("again")), 1)).alias("differing"),
    ).withColumn("stages", F.lit(len(fitted.stages)).cast("int"))


# ---------------------------------------------------------------------------
# Unsupervised
# ---------------------------------------------------------------------------

def fit_kmeans(spark: SparkSession, data_dir: str, k: int = 5) -> tuple[PipelineModel, DataFrame, list, dict]:
    points = scoring_cells(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    model = ml.fit_until_settled(points, BANDS, k)
    centres, mapping = ml.sorted_centres(model)
    return model, points, centres, mapping


def kmeans_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five cluster centres of the pixels' band values, numbered by ascending centre."""
    model, points, centres, mapping = fit_kmeans(spark, data_dir)
    assigned = model.transform(points).select(ml.renumber(F.col("prediction"), mapping).alias("cluster"))
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    rows = [(i, *c) for i, c in enumerate(centres)]
    cdf = spark.createDataFrame(rows, "cluster int, b02 double, b03 double, b04 double, b08 double")
    return cdf.join(sizes, "cluster", "left").select(
        "cluster", *BANDS, F.coalesce("size", F.lit(0).cast("bigint")).alias("size"))


def kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of squared distances from each pixel to its nearest fitted centre."""
    _model, points, centres, _mapping = fit_kmeans(spark, data_dir)
    d = ml.squared_distance_to_nearest([F.col(b) for b in BANDS], centres)
    lit_centres = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    return points.agg(F.count(F.lit(1)).alias("points"), F.sum(d).alias("cost")).withColumn("centres", lit_centres)


def unsupervised_landcover(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cluster every valid pixel, report the cost, write int8 cluster maps per scene."""
    work = out_dir or new_work_dir(spark, "unsupervised")
    model, points, centres, mapping = fit_kmeans(spark, data_dir)
    clustered = model.transform(points).select(*CELL_KEY, ml.renumber(F.col("prediction"), mapping).alias("cluster"))
    d = ml.squared_distance_to_nearest([F.col(b) for b in BANDS], centres)
    cost = points.agg(F.sum(d).alias("cost")).first()["cost"]
    _write_report(spark, work, "cost", {"cost": cost, "centres": centres})
    w = _windows(spark, data_dir, ["extent", "scl"]).withColumns({"cols": F.col("scl.cols"), "rows": F.col("scl.rows")})
    cells = clustered.join(w.select(*WINDOW_KEY, "cols", "rows"), WINDOW_KEY)
    tiles = win.assemble_tiles(cells.select(*CELL_KEY, "cols", "rows", "cluster"), WINDOW_KEY, ["cluster"])
    # Windows without a valid pixel are written as NoData, so every scene gets its file.
    tiles = w.select(*WINDOW_KEY, "extent", "cols", "rows").join(tiles.select(*WINDOW_KEY, "cluster"), WINDOW_KEY, "left")
    values = F.coalesce("cluster", F.array_repeat(F.lit(None).cast("int"), F.col("cols") * F.col("rows")))
    tiles = tiles.select(*WINDOW_KEY, "extent", tf.make_tile(F.col("cols"), F.col("rows"), "int8", -128.0, values).alias("cluster"))
    grids = scene_grids(tables.scene_index(spark, data_dir))
    write_scenes(tiles, grids, f"{work}/scenes", ["cluster"], "int8", -128.0) \
        .write.mode("overwrite").parquet(f"{work}/files")
    points.unpersist()
    return clustered
