"""Class images and chip data sets, clause by clause."""

from __future__ import annotations

from tessera.plans import ml_jobs, render_jobs
from tessera.sources import png, tables


def test_images_show_the_class_of_every_cell(spark, sf01):
    colours = {r.class_id: (*bytes.fromhex(r.color[1:]), 255) for r in tables.land_classes(spark, sf01).collect()}
    images = {tuple(r)[:3]: png.decode_rgba(r.png) for r in render_jobs.render_color_ramp(spark, sf01).collect()}
    windows = {tuple(r)[:3]: r for r in tables.scene_tiles(spark, sf01).select("scene_id", "tile_col", "tile_row", "scl.cols", "scl.rows", "b08").collect()}
    assert images.keys() == windows.keys()
    assert all(images[k].shape == (w["rows"], w["cols"], 4) for k, w in windows.items())
    assert all(not images[k].any() for k, w in windows.items() if w["b08"] is None)
    seen = 0
    for r in ml_jobs.score_pixels(spark, sf01).collect():
        assert tuple(images[r.scene_id, r.tile_col, r.tile_row][r.row_index, r.column_index]) == colours[r.prediction]
        seen += 1
    assert seen == sum(int((i[:, :, 3] > 0).sum()) for i in images.values())
