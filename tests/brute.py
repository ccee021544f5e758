"""Plain-Python computations, cell by cell, used to check the Spark jobs.

They read the same Parquet tables with pyarrow and compute results cell by cell
with no shared code beyond the projection formula, which is checked on its own
against published coordinates.
"""

from __future__ import annotations

import json
import math
import re

import pyarrow.parquet as pq

from tessera.functions.crs import lonlat_to_utm_py

CLOUD = {0, 1, 8, 9, 10}
LONLAT = {"urn:ogc:def:crs:ogc:1.3:crs84", "epsg:4326"}


def rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def distinct_windows(data_dir: str) -> list[dict]:
    seen = {}
    for r in rows(data_dir, "scene_tiles"):
        seen.setdefault((r["scene_id"], r["tile_col"], r["tile_row"]), r)
    return list(seen.values())


def zone_of(crs: str) -> int | None:
    m = re.search(r"\+zone=(\d+)", crs)
    return int(m.group(1)) if m else None


def parse_parts(text):
    if text is None:
        return None, None
    try:
        g = json.loads(text)
    except ValueError:
        return None, None
    t = g.get("type")
    c = g.get("coordinates")
    if t == "Polygon":
        return t, [c]
    if t == "MultiPolygon":
        return t, c
    if t == "Point":
        return t, [[[c]]]
    return t, None


def usable_features(data_dir: str) -> list[dict]:
    out = []
    for f in rows(data_dir, "label_features"):
        t, parts = parse_parts(f["geometry"])
        if f["class_id"] is None or t not in ("Polygon", "MultiPolygon") or parts is None:
            continue
        rings = [r for p in parts for r in p]
        if any(len(r) < 4 or r[0] != r[-1] for r in rings):
            continue
        lonlat = f["declared_crs"].strip().lower() in LONLAT
        if lonlat and any(abs(p[0]) > 180 or abs(p[1]) > 90 for r in rings for p in r):
            continue
        zone = None
        if not lonlat:
            m = re.match(r"epsg:326(\d\d)$", f["declared_crs"].strip().lower())
            if not m:
                continue
            zone = int(m.group(1))
        out.append({**f, "parts": parts, "lonlat": lonlat, "zone": zone})
    return out


def inside(x: float, y: float, parts) -> bool:
    for part in parts:
        odd = False
        for ring in part:
            n = len(ring)
            for k in range(n):
                x1, y1 = ring[k][0], ring[k][1]
                x2, y2 = ring[(k + 1) % n][0], ring[(k + 1) % n][1]
                if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                    odd = not odd
        if odd:
            return True
    return False


def labelled_cells(data_dir: str, cloud_mask: bool = True):
    """Yield (window, feature, column_index, row_index, pos) for labelled cells."""
    feats = usable_features(data_dir)
    for w in distinct_windows(data_dir):
        zone = zone_of(w["crs"])
        e = w["extent"]
        cols, nrows = w["scl"]["cols"], w["scl"]["rows"]
        cw, ch = (e["xmax"] - e["xmin"]) / cols, (e["ymax"] - e["ymin"]) / nrows
        for f in feats:
            if f["lonlat"]:
                parts = [[[lonlat_to_utm_py(p[0], p[1], zone) for p in r] for r in part] for part in f["parts"]]
            elif f["zone"] == zone:
                parts = f["parts"]
            else:
                continue
            xs = [p[0] for part in parts for r in part for p in r]
            ys = [p[1] for part in parts for r in part for p in r]
            if max(xs) < e["xmin"] or min(xs) > e["xmax"] or max(ys) < e["ymin"] or min(ys) > e["ymax"]:
                continue
            for r in range(nrows):
                yc = e["ymax"] - (r + 0.5) * ch
                for c in range(cols):
                    xc = e["xmin"] + (c + 0.5) * cw
                    if not inside(xc, yc, parts):
                        continue
                    pos = r * cols + c
                    if cloud_mask and w["scl"]["cells"][pos] in CLOUD:
                        continue
                    yield w, f, c, r, pos


def cell_value(tile, pos):
    if tile is None:
        return None
    v = tile["cells"][pos]
    if v is None or (tile["nodata"] is not None and v == tile["nodata"]) or (isinstance(v, float) and math.isnan(v)):
        return None
    return v


def class_pixel_summary(data_dir: str) -> dict:
    out: dict = {}
    for w, f, _c, _r, pos in labelled_cells(data_dir):
        s = out.setdefault(f["class_id"], [0, 0, 0])
        s[0] += 1
        v = cell_value(w["b04"], pos)
        if v is not None:
            s[1] += 1
            s[2] += v
    return {k: tuple(v) for k, v in out.items()}
