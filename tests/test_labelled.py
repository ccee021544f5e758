"""The labelled-pixel join against a cell-by-cell Python computation."""

from __future__ import annotations

import brute
from tessera.plans import labelled


def test_class_summary_matches_brute_force(spark, sf001, sf01):
    for d in (sf001, sf01):
        got = {r["class_id"]: (r["pixels"], r["b04_count"], r["b04_sum"])
               for r in labelled.class_pixel_summary(spark, d).collect()}
        assert got == brute.class_pixel_summary(d)


def test_labelled_pixels_are_exactly_the_brute_force_set(spark, sf01):
    got = {(r["scene_id"], r["tile_col"], r["tile_row"], r["column_index"], r["row_index"], r["file_name"],
            r["feature_no"]) for r in labelled.labelled_pixels(spark, sf01).collect()}
    want = {(w["scene_id"], w["tile_col"], w["tile_row"], c, r, f["file_name"], f["feature_no"])
            for w, f, c, r, _pos in brute.labelled_cells(sf01)}
    assert got == want


def test_conflicts_and_rasterize_agree_with_cells(spark, sf01):
    cells = list(brute.labelled_cells(sf01, cloud_mask=False))
    per_pair: dict = {}
    for w, f, _c, _r, _pos in cells:
        key = (w["scene_id"], w["tile_col"], w["tile_row"], f["file_name"], f["feature_no"])
        per_pair[key] = per_pair.get(key, 0) + 1
    got = {(r["scene_id"], r["tile_col"], r["tile_row"], r["file_name"], r["feature_no"]): r["labelled_cells"]
           for r in labelled.labelled_tile_filter(spark, sf01).collect()}
    assert got == per_pair
    raster = labelled.rasterize(spark, sf01).collect()
    for r in raster:
        key = (r["scene_id"], r["tile_col"], r["tile_row"], r["file_name"], r["feature_no"])
        assert r["labelled"] == per_pair.get(key, 0) == sum(v is not None for v in r["label"])
