"""Spatial joins between tile windows, label polygons, sites and scene footprints.

Spark has no spatial index, and a theta join on "intersects" would compare
every pair.  Candidates are found instead with a partition-based spatial-merge
join (Patel and DeWitt, 1996): each bounding box is expanded into the cells of
a fixed longitude/latitude grid it touches, both sides are equi-joined on the
grid cell, and a pair is kept only in the cell that holds the lower-left corner
of the two boxes' overlap, so it appears once.  The exact geometric test runs on
the candidates only.  Windows carry their box in longitude/latitude, obtained by
inverse-projecting sampled points of their UTM extent, and label polygons are
projected into a window's zone once per (feature, zone).

Hot areas (many revisits of one grid) put many windows into the same grid
cells; the join then relies on adaptive execution's skew-join splitting, and
the grid cell size can be lowered so that hot areas spread over more keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import crs as crs_fn
from tessera.functions import geometry as geo
from tessera.operators.windows import GROUND, WINDOW_KEY, grounds

DEFAULT_CELL_DEG = 0.02
# Sampled points per rectangle edge when mapping a UTM rectangle to lon/lat,
# and the margin (degrees) added to cover the curvature between samples.
EDGE_SAMPLES = 2
LONLAT_PAD = 1e-4


def with_lonlat_bbox(df: DataFrame, rect: str, zone: str, south: str, out: str,
                     samples: int = EDGE_SAMPLES, pad: float = LONLAT_PAD) -> DataFrame:
    """Add ``out``: a conservative longitude/latitude box of the UTM rectangle ``rect``.

    Points are sampled along the rectangle's edges, inverse-projected from the
    rectangle's zone, and bounded with a small margin.
    """
    r = f"`{rect}`"
    pts = []
    for i in range(samples + 1):
        t = crs_fn.lit(i / samples)
        x = f"{r}.xmin + ({r}.xmax - {r}.xmin) * {t}"
        y = f"{r}.ymin + ({r}.ymax - {r}.ymin) * {t}"
        pts += [f"named_struct('x', {x}, 'y', {r}.ymin)", f"named_struct('x', {x}, 'y', {r}.ymax)",
                f"named_struct('x', {r}.xmin, 'y', {y})", f"named_struct('x', {r}.xmax, 'y', {y})"]
    df = df.withColumn("_ll_pts", crs_fn.unproject_points(f"array({', '.join(pts)})", f"`{zone}`", f"`{south}`"))
    p = crs_fn.lit(pad)
    box = (f"CASE WHEN `{zone}` IS NOT NULL THEN named_struct("
           f"'xmin', array_min(transform(_ll_pts, v -> v.x)) - {p}, 'ymin', array_min(transform(_ll_pts, v -> v.y)) - {p}, "
           f"'xmax', array_max(transform(_ll_pts, v -> v.x)) + {p}, 'ymax', array_max(transform(_ll_pts, v -> v.y)) + {p}) END")
    return df.withColumn(out, F.expr(box)).drop("_ll_pts")


def _grid_cells(box: str, cell: float) -> Column:
    c = crs_fn.lit(cell)
    return F.expr(
        f"flatten(transform(sequence(cast(floor({box}.xmin / {c}) AS long), cast(floor({box}.xmax / {c}) AS long)), "
        f"gx -> transform(sequence(cast(floor({box}.ymin / {c}) AS long), cast(floor({box}.ymax / {c}) AS long)), "
        f"gy -> named_struct('gx', gx, 'gy', gy))))"
    )


def bbox_candidates(left: DataFrame, right: DataFrame, left_box: str, right_box: str,
                    cell: float = DEFAULT_CELL_DEG) -> DataFrame:
    """All (left, right) row pairs whose closed boxes overlap, each pair once.

    Both inputs must have distinct column names.  Boxes are
    ``struct<xmin, ymin, xmax, ymax>`` in the same planar coordinates.
    """
    lx = left.withColumn("_lc", F.explode(_grid_cells(f"`{left_box}`", cell))).select(
        "*", F.col("_lc.gx").alias("_gx"), F.col("_lc.gy").alias("_gy")).drop("_lc")
    rx = right.withColumn("_rc", F.explode(_grid_cells(f"`{right_box}`", cell))).select(
        "*", F.col("_rc.gx").alias("_rgx"), F.col("_rc.gy").alias("_rgy")).drop("_rc")
    lb, rb = F.col(left_box), F.col(right_box)
    overlap = (
        (lb["xmin"] <= rb["xmax"]) & (rb["xmin"] <= lb["xmax"])
        & (lb["ymin"] <= rb["ymax"]) & (rb["ymin"] <= lb["ymax"])
    )
    ref_x = F.greatest(lb["xmin"], rb["xmin"])
    ref_y = F.greatest(lb["ymin"], rb["ymin"])
    owner = (F.floor(ref_x / cell) == F.col("_gx")) & (F.floor(ref_y / cell) == F.col("_gy"))
    joined = lx.join(rx, (F.col("_gx") == F.col("_rgx")) & (F.col("_gy") == F.col("_rgy")))
    return joined.filter(overlap & owner).drop("_gx", "_gy", "_rgx", "_rgy")


def placed_windows(windows: DataFrame) -> DataFrame:
    """Window keys with UTM zone, extent and longitude/latitude box (no tiles).

    Windows whose CRS is not a WGS84 UTM zone cannot be matched to labels and
    are left out.
    """
    epsg = crs_fn.normalise_crs(F.col("crs"))
    size = [c for c in ("cols", "rows") if c in windows.columns]
    w = windows.select(*WINDOW_KEY, "extent", *size, epsg.alias("epsg")).withColumns(
        {"zone": F.coalesce(crs_fn.utm_zone_of(F.col("epsg")), F.raise_error(F.concat(F.lit("not a WGS84 UTM system: "), F.coalesce("epsg", F.lit("unknown")))).cast("int")),
         "south": crs_fn.utm_south_of(F.col("epsg"))}
    )
    return with_lonlat_bbox(w, "extent", "zone", "south", "w_bbox_ll")


def as_features(shapes: DataFrame) -> DataFrame:
    """Distinct site geometries in the form of label features, named by their text, for :func:`window_feature_pairs`."""
    return shapes.select(
        F.col("geometry").alias("file_name"), F.lit(0).alias("feature_no"), F.lit(None).cast("bigint").alias("class_id"),
        F.lit(True).alias("declares_lonlat"), F.lit(None).cast("int").alias("f_zone"), F.lit(None).cast("boolean").alias("f_south"),
        F.col("s_parts").alias("parts"), F.col("s_bbox").alias("bbox_ll")).dropDuplicates(["file_name"])


def window_feature_pairs(windows: DataFrame, features: DataFrame, cell: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Candidate (window, feature) pairs with the feature's geometry in the window's CRS.

    ``windows`` comes from :func:`placed_windows`, ``features`` from
    :func:`tessera.operators.labels.usable_features`.  Output columns: window
    key, ``extent``, ``zone``, ``south``, feature key, ``class_id``, ``edges``
    (edge list in the window's UTM coordinates), ``nparts`` and ``f_bbox``.
    """
    feats = features.select("file_name", "feature_no", "class_id", "declares_lonlat", "f_zone", "f_south",
                            "bbox_ll")
    cand = bbox_candidates(windows, feats, "w_bbox_ll", "bbox_ll", cell)
    # Features declared in a UTM zone only meet windows of that zone.
    cand = cand.filter(
        F.col("declares_lonlat") | ((F.col("f_zone") == F.col("zone")) & (F.col("f_south") == F.col("south")))
    ).select(*WINDOW_KEY, "extent", *[c for c in ("cols", "rows") if c in windows.columns],
             "zone", "south", "file_name", "feature_no", "class_id")

    # Project each feature once per zone it meets, not once per window.
    targets = cand.select("file_name", "feature_no", "zone", "south").distinct()
    geoms = features.select("file_name", "feature_no", "declares_lonlat", "parts")
    ring = crs_fn.project_points_sql("pr", "zone", "south")
    projected = targets.join(geoms, ["file_name", "feature_no"]).select(
        "file_name", "feature_no", "zone", "south",
        F.expr(f"CASE WHEN declares_lonlat THEN transform(parts, pp -> transform(pp, pr -> {ring})) "
               f"ELSE parts END").alias("utm_parts"),
    ).select(
        "file_name", "feature_no", "zone", "south",
        geo.edges("utm_parts").alias("edges"),
        F.size(F.col("utm_parts")).alias("nparts"),
        geo.bbox("utm_parts").alias("f_bbox"),
    )
    return cand.join(projected, ["file_name", "feature_no", "zone", "south"])


def ground_feature_pairs(meta: DataFrame, features: DataFrame, cell: float = DEFAULT_CELL_DEG) -> DataFrame:
    """As :func:`window_feature_pairs`, but once per ground: its name ``ground`` stands in place of the window key."""
    first = grounds(meta).select("ground.*", *GROUND)
    pairs = window_feature_pairs(placed_windows(first), features, cell)
    return pairs.withColumn("ground", F.struct(*WINDOW_KEY)).drop(*WINDOW_KEY)


def touching(pairs: DataFrame) -> DataFrame:
    """The candidate pairs whose extent rectangle and geometry share a point."""
    e = F.col("extent")
    fb = F.col("f_bbox")
    box_meet = (fb["xmin"] <= e["xmax"]) & (e["xmin"] <= fb["xmax"]) & (fb["ymin"] <= e["ymax"]) & (e["ymin"] <= fb["ymax"])
    return pairs.filter(box_meet & geo.geometry_meets_rect(
        "edges", "nparts", "extent.xmin", "extent.ymin", "extent.xmax", "extent.ymax"))


def tile_polygon_join(windows: DataFrame, features: DataFrame, cell: float = DEFAULT_CELL_DEG) -> DataFrame:
    """(window, feature) pairs whose extent rectangle and geometry share a point."""
    return touching(window_feature_pairs(placed_windows(windows), features, cell))


def inside_cells(edges: str, nparts: str, f_bbox: str, extent: str, cols: str, rows: str) -> Column:
    """Cells of a window whose centre lies inside a geometry (even-odd, parts united).

    Scanline form: for each row of cell centres that the geometry's box spans,
    the crossings of that row with each part's edges are sorted and paired into
    inside intervals, which map directly to column ranges.  Work per row is
    linear in the edge count, and only covered cells are produced.  Returns
    ``array<struct<column_index:int, row_index:int>>``.
    """
    e, fb = extent, f_bbox
    cw = f"(({e}.xmax - {e}.xmin) / {cols})"
    ch = f"(({e}.ymax - {e}.ymin) / {rows})"
    r_lo = f"cast(greatest(floor(({e}.ymax - {fb}.ymax) / {ch} - 0.5D), 0) AS int)"
    r_hi = f"cast(least(ceil(({e}.ymax - {fb}.ymin) / {ch} - 0.5D), {rows} - 1) AS int)"
    yc = f"({e}.ymax - (sr + 0.5D) * {ch})"
    xs = (f"array_sort(transform(filter({edges}, se -> se.p = sp AND ((se.y1 > {yc}) != (se.y2 > {yc}))), "
          f"se -> se.x1 + try_divide(({yc} - se.y1) * (se.x2 - se.x1), se.y2 - se.y1)))")
    lo = f"cast(greatest(ceil((get(sx, 2 * sk) - {e}.xmin) / {cw} - 0.5D), 0) AS int)"
    hi = f"cast(least(ceil((get(sx, 2 * sk + 1) - {e}.xmin) / {cw} - 0.5D) - 1, {cols} - 1) AS int)"
    ranges = (f"CASE WHEN size(sx) >= 2 THEN flatten(transform(sequence(0, cast(size(sx) / 2 AS int) - 1), "
              f"sk -> CASE WHEN {lo} <= {hi} THEN sequence({lo}, {hi}) ELSE cast(array() AS array<int>) END)) "
              f"ELSE cast(array() AS array<int>) END")
    row_cells = (f"transform(array_distinct(flatten(transform(transform(sequence(0, greatest({nparts} - 1, 0)), "
                 f"sp -> {xs}), sx -> {ranges}))), sc -> named_struct('column_index', sc, 'row_index', sr))")
    return F.expr(
        f"CASE WHEN {r_lo} <= {r_hi} THEN flatten(transform(sequence({r_lo}, {r_hi}), sr -> {row_cells})) "
        f"ELSE cast(array() AS array<struct<column_index:int,row_index:int>>) END"
    )
