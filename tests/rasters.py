"""Whole scenes as plain arrays, for computations to compare with."""

from __future__ import annotations

import numpy as np

from tessera.sources import tables

CLOUDY = [0, 1, 8, 9, 10]


def scene_arrays(spark, folder: str) -> dict[int, dict]:
    """Per scene its catalog row and each band as one array, NaN where there is no value."""
    scenes = {r.scene_id: r.asDict() | {"bands": {}} for r in tables.scene_index(spark, folder).collect()}
    for w in tables.scene_tiles(spark, folder).collect():
        scene = scenes.get(w.scene_id)
        for band in ("scl", "b02", "b03", "b04", "b08") if scene else ():
            whole = scene["bands"].setdefault(band, np.full((scene["height"], scene["width"]), np.nan))
            tile = w[band]
            if tile is not None:
                cells = np.array(tile.cells, dtype=float).reshape(tile.rows, tile.cols)
                if tile.nodata is not None:
                    cells[cells == tile.nodata] = np.nan
                whole[32 * w.tile_row : 32 * w.tile_row + tile.rows, 32 * w.tile_col : 32 * w.tile_col + tile.cols] = cells
    return {k: s for k, s in scenes.items() if s["bands"]}


def latest(scenes: dict[int, dict]) -> list[dict]:
    """Of each product the version processed last."""
    best = {}
    for s in sorted(scenes.values(), key=lambda s: (s["processed"], s["scene_id"])):
        best[s["product_id"]] = s
    return list(best.values())


def bilinear(cells: np.ndarray, u: float, v: float) -> float:
    """The value between four cell centres, from those that have one."""
    c, r = int(np.floor(u)), int(np.floor(v))
    total = weights = 0.0
    for row, wy in ((r, 1 - (v - r)), (r + 1, v - r)):
        for col, wx in ((c, 1 - (u - c)), (c + 1, u - c)):
            value = cells[min(max(row, 0), cells.shape[0] - 1), min(max(col, 0), cells.shape[1] - 1)]
            if wx * wy > 1e-9 and not np.isnan(value):
                total, weights = total + wx * wy * value, weights + wx * wy
    return total / weights if weights else float("nan")
