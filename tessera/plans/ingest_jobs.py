"""Ingest jobs: validate deliveries, split good from bad, keep tables current.

* :func:`label_ingest` -- label features into a usable table and a quarantine.
* :func:`label_quality_report` -- per label file, usable features and reasons.
* :func:`tile_ingest` -- tile windows checked against the catalog; clean
  windows into a table partitioned by grid, the rest into a quarantine.
* :func:`scene_index_upsert` -- catalog rows merged into a scene table keyed
  by product, where a reprocessed product replaces its earlier version.

Outputs are written with overwrite semantics to folders the caller names (or
fresh folders under the shared checkpoint folder), so rerunning a job on the
same input leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import tiles as tf
from tessera.operators import labels as lab
from tessera.operators.windows import ALL_BANDS, BANDS, WINDOW_KEY, distinct_windows
from tessera.session import stable_work_dir, tune
from tessera.sources import tables


def label_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every label feature; write usable ones (parsed) and a quarantine."""
    tune(spark)
    work = out_dir or stable_work_dir(spark, "label-ingest", data_dir)
    parsed = lab.parse_features(tables.label_features(spark, data_dir))
    parsed.filter(F.col("usable")).select(
        "file_name", "feature_no", "class_id", "declared_crs", "epsg", "geom_type", "parts"
    ).write.mode("overwrite").parquet(f"{work}/labels")
    parsed.filter(~F.col("usable")).select(
        "file_name", "feature_no", "class_id", "declared_crs", "geometry", "reason"
    ).write.mode("overwrite").parquet(f"{work}/quarantine")
    return lab.label_ingest_report(tables.label_features(spark, data_dir))


def label_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return lab.label_quality_report(tables.label_features(spark, data_dir))


def _cells_ok(tile: str, n: F.Column) -> F.Column:
    t = F.col(tile)
    return t.isNull() | ((F.size(t["cells"]) == t["cols"] * t["rows"]) & (t["cols"] == F.col("scl.cols"))
                         & (t["rows"] == F.col("scl.rows")))


def tile_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify each distinct window and write clean and quarantined tables.

    Status, first that applies: ``unknown_scene`` (not in the catalog),
    ``bad_shape`` (a tile's cell count or size disagrees), ``missing_band`` (a
    NULL band tile), ``empty`` (no valid red cell), else ``ok``.
    """
    tune(spark)
    work = out_dir or stable_work_dir(spark, "tile-ingest", data_dir)
    w = distinct_windows(tables.scene_tiles(spark, data_dir))
    cat = tables.scene_index(spark, data_dir).select("scene_id", "collection", "acquired", F.lit(True).alias("_known"))
    w = w.join(cat, "scene_id", "left")
    n = F.col("scl.cols") * F.col("scl.rows")
    shape_ok = _cells_ok("scl", n)
    for b in BANDS:
        shape_ok = shape_ok & _cells_ok(b, n)
    missing = F.lit(False)
    for b in BANDS:
        missing = missing | F.col(b).isNull()
    empty = F.coalesce(tf.valid_count(tf.cell_values("b04")) == 0, F.lit(True))
    status = (
        F.when(F.col("_known").isNull(), F.lit("unknown_scene"))
        .when(~shape_ok, F.lit("bad_shape"))
        .when(missing, F.lit("missing_band"))
        .when(empty, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )

    def all_valid(i: F.Column) -> F.Column:
        ok = F.lit(True)
        for b in BANDS:
            ok = ok & tf.cell_at(b, i).isNotNull()
        return ok

    valid = F.size(F.filter(F.sequence(F.lit(0), n - 1), all_valid)).cast("long")
    classified = w.withColumns({"status": status, "cols": F.col("scl.cols"), "rows": F.col("scl.rows"),
                                "valid_cells": F.coalesce(valid, F.lit(0).cast("long"))})
    classified.write.mode("overwrite").parquet(f"{work}/classified")
    classified = spark.read.parquet(f"{work}/classified")
    keep = [*WINDOW_KEY, "grid_id", "crs", "extent", *ALL_BANDS, "collection", "acquired"]
    classified.filter(F.col("status") == "ok").select(*keep) \
        .write.mode("overwrite").partitionBy("grid_id").parquet(f"{work}/tiles")
    classified.filter(F.col("status") != "ok").select(*keep, "status") \
        .write.mode("overwrite").parquet(f"{work}/quarantine")
    return classified.select(*WINDOW_KEY, "grid_id", "collection", "acquired", "cols", "rows", "valid_cells", "status")


# ---------------------------------------------------------------------------
# Scene table keyed by product
# ---------------------------------------------------------------------------

SCENE_COLUMNS = ["scene_id", "collection", "grid_id", "acquired", "processed", "cloud_cover", "crs"]


def merge_scene_versions(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge catalog rows into the product-keyed scene table.

    The table keeps, per product, the winning row (latest ``processed``, ties
    by larger ``scene_id``) and the set of all version keys seen.  Only the old
    winner and the new rows can win, so old losers need not be kept in full.
    The result does not depend on batch order or split, and merging a batch
    twice changes nothing.
    """
    rows = batch.select("product_id", *SCENE_COLUMNS,
                        F.array(F.struct("processed", "scene_id")).alias("_versions"))
    if current is not None:
        rows = current.select("product_id", *SCENE_COLUMNS, "_versions").unionByName(rows)
    merged = rows.groupBy("product_id").agg(
        F.max(F.struct("processed", "scene_id", *[c for c in SCENE_COLUMNS if c not in ("processed", "scene_id")]))
        .alias("_w"),
        F.array_distinct(F.flatten(F.collect_list("_versions"))).alias("_versions"),
    )
    return merged.select("product_id", "_w.*", F.array_sort("_versions").alias("_versions"))


def scene_table_view(table: DataFrame) -> DataFrame:
    """The scene table with version counts and superseded scene ids."""
    others = F.filter(F.transform("_versions", lambda v: v["scene_id"]), lambda s: s != F.col("scene_id"))
    return table.select(
        "product_id", "scene_id", "collection", "grid_id", "acquired", "processed", "cloud_cover", "crs",
        F.size("_versions").cast("int").alias("versions"),
        F.array_sort(F.array_distinct(others)).alias("superseded"),
    )


class SceneTable:
    """A persistent product-keyed scene table stored as numbered Parquet versions.

    Each merge writes a new version folder and never rewrites the one it
    reads, so an interrupted merge leaves the previous version intact.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.version = max(self._versions_on_disk(), default=0)

    def _versions_on_disk(self) -> list[int]:
        """Version numbers of complete versions already written (those with a _SUCCESS marker)."""
        from tessera.sources.geotiff import _fs_and_path

        fs, root = _fs_and_path(self.path)
        found = []
        if fs is None:
            import os

            if not os.path.isdir(root):
                return []
            names = os.listdir(root)
            done = {n for n in names if os.path.exists(os.path.join(root, n, "_SUCCESS"))}
        else:
            from pyarrow import fs as pafs

            infos = fs.get_file_info(pafs.FileSelector(root, allow_not_found=True))
            names = [i.base_name for i in infos]
            done = {n for n in names if fs.get_file_info(f"{root}/{n}/_SUCCESS").type != pafs.FileType.NotFound}
        for n in names:
            if n.startswith("v") and n[1:].isdigit() and n in done:
                found.append(int(n[1:]))
        return found

    def current(self) -> DataFrame | None:
        if self.version == 0:
            return None
        return self.spark.read.parquet(f"{self.path}/v{self.version}")

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge ``batch``; a merge that changes nothing writes no new version."""
        current = self.current()
        merged = merge_scene_versions(current, batch)
        if current is not None:
            cols = current.columns
            if merged.select(*cols).exceptAll(current).isEmpty() and current.exceptAll(merged.select(*cols)).isEmpty():
                return current
        merged.write.mode("overwrite").parquet(f"{self.path}/v{self.version + 1}")
        self.version += 1
        return self.current()


def scene_index_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the delivered catalog into the scene table, then merge it again.

    The table lives in a folder fixed by the input (or ``table_dir``), so a
    rerun merges into the same table.  The second merge of the same rows
    (through a freshly opened table) changes nothing and writes nothing.
    """
    tune(spark)
    path = table_dir or stable_work_dir(spark, "scene-table", data_dir)
    delivered = tables.scene_index(spark, data_dir)
    SceneTable(spark, path).merge(delivered)
    state = SceneTable(spark, path).merge(delivered)
    return scene_table_view(state)


# Reference SQL (DuckDB dialect) for the scene table after upserting the catalog.
SCENE_INDEX_UPSERT_SQL = """
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY processed DESC, scene_id DESC) AS n,
         COUNT(*) OVER (PARTITION BY product_id) AS versions,
         LIST(scene_id) OVER (PARTITION BY product_id) AS ids
  FROM scene_index)
SELECT product_id, scene_id, collection, grid_id, acquired, processed, cloud_cover, crs,
       CAST(versions AS INTEGER) AS versions,
       list_sort(list_filter(ids, lambda x: x <> scene_id)) AS superseded
FROM ranked WHERE n = 1
"""
