"""Places with many visits and many labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.labels import usable_features
from tessera.operators.windows import window_meta
from tessera.plans import labelled, ml_jobs
from tessera.sources import tables


def _repeated(spark, source, target, times):
    """Made-up tables: every scene visited and every label drawn ``times`` times at the same place."""
    again = spark.range(times).withColumnRenamed("id", "again")
    tables.scene_tiles(spark, source).crossJoin(again).withColumn("scene_id", F.col("scene_id") * 10 + F.col("again")).drop("again") \
        .write.parquet(f"{target}/scene_tiles.parquet")
    tables.label_features(spark, source).crossJoin(again).withColumn("file_name", F.concat("file_name", F.col("again").cast("string"))).drop("again") \
        .write.parquet(f"{target}/label_features.parquet")
    return str(target)


def test_sums_and_training_rows_grow_with_visits_only(spark, sf001, tmp_path):
    many = _repeated(spark, sf001, tmp_path, 3)
    once = {r.class_id: tuple(r)[1:] for r in labelled.class_pixel_summary(spark, sf001).collect()}
    assert {r.class_id: tuple(r)[1:] for r in labelled.class_pixel_summary(spark, many).collect()} == {k: tuple(9 * x for x in v) for k, v in once.items()}
    rows, pixels = ml_jobs.weighted_pixels(spark, many), ml_jobs.training_pixels(spark, many).count()
    assert rows.agg(F.sum("times")).first()[0] == pixels == 9 * ml_jobs.training_pixels(spark, sf001).count()
    assert rows.count() == 3 * ml_jobs.weighted_pixels(spark, sf001).count()


def test_geometry_is_worked_out_once_per_ground(spark, sf001, tmp_path):
    many = _repeated(spark, sf001, tmp_path, 2)
    cells = lambda folder: labelled.ground_feature_cells(window_meta(tables.scene_tiles(spark, folder)), usable_features(tables.label_features(spark, sf001)))
    assert cells(many).count() == cells(sf001).count() > 0


def test_many_delivered_files_are_one_batch(spark, sf001, tmp_path):
    import os

    from tessera.streaming import tile_stream

    tables.scene_tiles(spark, sf001).repartition(6).write.parquet(f"{tmp_path}/scene_tiles.parquet")
    tables.scene_index(spark, sf001).write.parquet(f"{tmp_path}/scene_index.parquet")
    found = tile_stream.scene_ingest_stream(spark, str(tmp_path), f"{tmp_path}/work").collect()
    whole = tile_stream.scene_ingest_stream(spark, sf001, f"{tmp_path}/whole").collect()
    assert sorted(found) == sorted(whole) and len(found) == 3
    assert [name for name in os.listdir(f"{tmp_path}/work/checkpoint/commits") if name.isdigit()] == ["0"]


def test_few_bytes_are_still_shared_by_several_tasks(spark):
    rows = spark.range(10_000).groupBy((F.col("id") * 7).alias("id")).count().select(F.spark_partition_id().alias("task"))
    assert rows.distinct().count() > 1


def test_cells_are_worked_out_once_per_pair(spark, sf001):
    plan = labelled.labelled_tile_filter(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    holders = [line for line in plan.splitlines() if "lambda sr" in line]
    assert len(holders) == 1 and "Join" not in holders[0]


def test_positions_are_sorted_once_per_pair(spark, sf001):
    plan = labelled.rasterize(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_sort(transform(cells") == 1
