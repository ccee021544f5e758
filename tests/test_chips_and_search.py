"""Sites without a class, search times and files for every scene."""

from __future__ import annotations

import datetime as dt

import pytest
from tessera.plans import ml_jobs
from tessera.sources import tables


def test_every_scene_gets_a_cluster_map(spark, sf001, tmp_path):
    ml_jobs.unsupervised_landcover(spark, sf001, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/files").count() == tables.scene_tiles(spark, sf001).select("scene_id").distinct().count()
