"""What written files say about themselves."""

from __future__ import annotations

from tessera.plans import ml_jobs
from tessera.sources import tables


def test_every_classified_scene_has_its_file(spark, sf001):
    scenes = {s.scene_id: (s.width, s.height, s.crs) for s in tables.scene_index(spark, sf001).collect()}
    wanted = {r.scene_id for r in tables.scene_tiles(spark, sf001).select("scene_id").distinct().collect()} & scenes.keys()
    rows = ml_jobs.supervised_scene_files(spark, sf001).collect()
    assert len(rows) == len(wanted) and {r.scene_id: (r.width, r.height, r.crs) for r in rows} == {k: scenes[k] for k in wanted}
    assert all(r.bands == ["prediction", "red", "grn", "blu"] for r in rows)
