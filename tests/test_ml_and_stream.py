"""Model laws, the streaming ingest, resampling laws and plan shapes."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from tessera.plans import ml_jobs, tile_jobs
from tessera.streaming import tile_stream


def test_tree_is_accurate_and_uses_training_classes(spark, sf01):
    scored = ml_jobs.tree_train(spark, sf01).collect()
    assert scored
    classes = {r["class_id"] for r in scored}
    assert {r["prediction"] for r in scored} <= classes
    acc = sum(r["prediction"] == r["class_id"] for r in scored) / len(scored)
    assert acc >= 0.85
    row = ml_jobs.classification_accuracy(spark, sf01).first()
    assert row["pixels"] == len(scored) and row["accuracy"] == pytest.approx(acc)


def test_confusion_matrix_totals(spark, sf01):
    scored = ml_jobs.tree_train(spark, sf01).collect()
    cm = ml_jobs.confusion_matrix(spark, sf01).collect()
    for c in range(5):
        assert sum(r[f"label_{c}"] for r in cm) == sum(1 for s in scored if s["class_id"] == c)


def test_empty_training_set_names_the_step(spark, tmp_path, sf001):
    # Copy the tables with every label feature made unusable (no class).
    import shutil

    for name in ("scene_tiles", "scene_index", "sites", "land_classes", "igbp_classes"):
        shutil.copy(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    t = pq.read_table(f"{sf001}/label_features.parquet").to_pandas()
    t["class_id"] = None
    t.to_parquet(tmp_path / "label_features.parquet")
    with pytest.raises(ml_jobs.EmptyTrainingSet, match="usable label features"):
        ml_jobs.tree_train(spark, str(tmp_path))


def test_kmeans_laws(spark, sf01):
    model, points, centres, mapping = ml_jobs.fit_kmeans(spark, sf01)
    pts = np.array([[r[b] for b in ("b02", "b03", "b04", "b08")] for r in points.collect()], dtype=float)
    c = np.array(centres)
    d = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    nearest = d.argmin(axis=1)
    for k in range(len(c)):
        members = pts[nearest == k]
        assert len(members) > 0
        np.testing.assert_allclose(members.mean(axis=0), c[k], rtol=1e-4)
    cost = ml_jobs.kmeans_cost(spark, sf01).first()
    assert cost["points"] == len(pts)
    assert cost["cost"] == pytest.approx(d.min(axis=1).sum(), rel=1e-9)
    assert [list(x) for x in cost["centres"]] == sorted(cost["centres"])


def test_stream_matches_batch_and_survives_restart(spark, sf01, tmp_path):
    work = str(tmp_path / "stream")
    first = {r["scene_id"]: (r["windows"], r["clear_pixels"])
             for r in tile_stream.scene_ingest_stream(spark, sf01, work).collect()}
    again = {r["scene_id"]: (r["windows"], r["clear_pixels"])
             for r in tile_stream.scene_ingest_stream(spark, sf01, work).collect()}
    assert first == again
    want: dict = {}
    for w in brute.distinct_windows(sf01):
        clear = sum(1 for s, v in zip(w["scl"]["cells"], w["b04"]["cells"])
                    if s not in brute.CLOUD and v is not None and v != w["b04"]["nodata"])
        n, c = want.get(w["scene_id"], (0, 0))
        want[w["scene_id"]] = (n + 1, c + clear)
    assert first == want


def test_tile_scan_prunes_columns(spark, sf01):
    plan = tile_jobs.tile_sum(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "b04" in scan and "b02" not in scan and "scl" not in scan


def test_scene_table_merges_are_order_free_and_idempotent(spark, sf01, tmp_path):
    from tessera.plans import ingest_jobs
    from tessera.sources import tables

    rows = tables.scene_index(spark, sf01)
    early = rows.filter(F.col("processed") < "2020-06-01")
    late = rows.filter(F.col("processed") >= "2020-06-01")
    a = ingest_jobs.SceneTable(spark, str(tmp_path / "a"))
    a.merge(late)
    ingest_jobs.SceneTable(spark, str(tmp_path / "a")).merge(early)
    b = ingest_jobs.SceneTable(spark, str(tmp_path / "b"))
    b.merge(rows)
    b2 = ingest_jobs.SceneTable(spark, str(tmp_path / "b"))
    assert b2.version == 1
    b2.merge(rows)
    va = ingest_jobs.scene_table_view(ingest_jobs.SceneTable(spark, str(tmp_path / "a")).current())
    vb = ingest_jobs.scene_table_view(b2.current())
    assert sorted(map(tuple, va.collect())) == sorted(map(tuple, vb.collect()))
