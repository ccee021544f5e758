"""Geometry as plain Spark structs and the predicates used by the spatial joins.

A geometry is held as ``parts: array<array<array<struct<x,y>>>>`` (part -> ring
-> vertex); the first ring of a part is its outer boundary, the rest are holes.
A point is a one-part, one-ring, one-vertex geometry, so the same edge-based
predicates serve points and polygons.  GeoJSON text is parsed with
``from_json``; coordinates are read as raw JSON first because their nesting
depth depends on the geometry type.

Predicates work on an *edge list*, ``array<struct<p:int, x1, y1, x2, y2>>``
where ``p`` is the part number: point-in-polygon is the even-odd rule per part
(so holes are excluded and parts are united), and intersection tests combine
edge crossings with containment of one vertex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POINT_T = "struct<x:double,y:double>"
PARTS_T = f"array<array<array<{POINT_T}>>>"
EDGE_T = "struct<p:int,x1:double,y1:double,x2:double,y2:double>"

_RAW = "struct<type:string,coordinates:string>"


def _positions_to_points(ring: Column) -> Column:
    return F.transform(ring, lambda v: F.struct(F.get(v, 0).cast("double").alias("x"), F.get(v, 1).cast("double").alias("y")))


def with_parsed_geojson(df: DataFrame, text_col: str, prefix: str = "g") -> DataFrame:
    """Parse GeoJSON geometry text into ``<prefix>_type`` and ``<prefix>_parts``.

    ``_type`` is the declared type when the text is valid JSON; ``_parts`` holds
    the nested vertex arrays for Point, Polygon and MultiPolygon, and is NULL
    when the coordinates do not match the type or a position has fewer than two
    numbers.  Parsing is staged over several projections so that each JSON
    value is decoded once.
    """
    raw = f"_{prefix}_raw"
    t, c, nested = f"{prefix}_type", f"_{prefix}_coords", f"_{prefix}_nested"
    df = df.withColumn(raw, F.from_json(F.col(text_col), _RAW))
    df = df.withColumns({t: F.col(f"{raw}.type"), c: F.col(f"{raw}.coordinates")}).drop(raw)
    gtype, coords = F.col(t), F.col(c)
    df = df.withColumn(
        nested,
        F.when(gtype == "Polygon", F.array(F.from_json(coords, "array<array<array<double>>>")))
        .when(gtype == "MultiPolygon", F.from_json(coords, "array<array<array<array<double>>>>"))
        .when(gtype == "Point", F.array(F.array(F.array(F.from_json(coords, "array<double>"))))),
    ).drop(c)
    ok = F.forall(
        F.flatten(F.flatten(F.col(nested))),
        lambda v: v.isNotNull() & (F.size(v) >= 2) & F.get(v, 0).isNotNull() & F.get(v, 1).isNotNull(),
    )
    parts = F.transform(F.col(nested), lambda part: F.transform(part, _positions_to_points))
    return df.withColumn(f"{prefix}_parts", F.when(ok, parts)).drop(nested)


def all_points_sql(parts: str) -> str:
    return f"flatten(flatten({parts}))"


def all_points(parts: str) -> Column:
    return F.expr(all_points_sql(parts))


def ring_count(parts: str) -> Column:
    return F.expr(f"aggregate({parts}, 0, (acc, pt) -> acc + size(pt))")


def vertex_count(parts: str) -> Column:
    return F.expr(f"size({all_points_sql(parts)})")


def rings_closed(parts: str) -> Column:
    """Every ring has at least four positions and ends where it starts."""
    return F.expr(
        f"forall(flatten({parts}), rc -> size(rc) >= 4 "
        f"AND get(rc, 0).x = get(rc, size(rc) - 1).x AND get(rc, 0).y = get(rc, size(rc) - 1).y)"
    )


def lonlat_in_range(parts: str) -> Column:
    return F.expr(f"forall({all_points_sql(parts)}, v -> abs(v.x) <= 180 AND abs(v.y) <= 90)")


def bbox_sql(parts: str) -> str:
    pts = all_points_sql(parts)
    return (f"named_struct('xmin', array_min(transform({pts}, v -> v.x)), "
            f"'ymin', array_min(transform({pts}, v -> v.y)), "
            f"'xmax', array_max(transform({pts}, v -> v.x)), "
            f"'ymax', array_max(transform({pts}, v -> v.y)))")


def bbox(parts: str) -> Column:
    """``struct<xmin, ymin, xmax, ymax>`` of all vertices."""
    return F.expr(bbox_sql(parts))


def edges_sql(parts: str) -> str:
    ring_edges = ("transform(sequence(0, size(er) - 1), ek -> named_struct("
                  "'p', epi, 'x1', er[ek].x, 'y1', er[ek].y, "
                  "'x2', er[(ek + 1) % size(er)].x, 'y2', er[(ek + 1) % size(er)].y))")
    return (f"flatten(flatten(transform({parts}, (epart, epi) -> "
            f"transform(filter(epart, er -> size(er) > 0), er -> {ring_edges}))))")


def edges(parts: str) -> Column:
    """Edge list of all rings, with the closing edge of each ring included."""
    return F.expr(edges_sql(parts))


def point_in_edges_sql(x: str, y: str, edge_list: str, nparts: str) -> str:
    """Even-odd containment per part, parts united (holes excluded)."""
    cross = (f"ee.p = pp AND ((ee.y1 > {y}) != (ee.y2 > {y})) "
             f"AND {x} < ee.x1 + try_divide(({y} - ee.y1) * (ee.x2 - ee.x1), ee.y2 - ee.y1)")
    return f"exists(sequence(0, greatest({nparts} - 1, 0)), pp -> size(filter({edge_list}, ee -> {cross})) % 2 = 1)"


def point_in_edges(x: str, y: str, edge_list: str, nparts: str) -> Column:
    return F.expr(point_in_edges_sql(x, y, edge_list, nparts))


def _orient(ax: str, ay: str, bx: str, by: str, cx: str, cy: str) -> str:
    return f"(({bx} - {ax}) * ({cy} - {ay}) - ({by} - {ay}) * ({cx} - {ax}))"


def segments_intersect_sql(a: str, b: str) -> str:
    """Closed segments share a point (touching and collinear overlap count)."""
    o1 = _orient(f"{a}.x1", f"{a}.y1", f"{a}.x2", f"{a}.y2", f"{b}.x1", f"{b}.y1")
    o2 = _orient(f"{a}.x1", f"{a}.y1", f"{a}.x2", f"{a}.y2", f"{b}.x2", f"{b}.y2")
    o3 = _orient(f"{b}.x1", f"{b}.y1", f"{b}.x2", f"{b}.y2", f"{a}.x1", f"{a}.y1")
    o4 = _orient(f"{b}.x1", f"{b}.y1", f"{b}.x2", f"{b}.y2", f"{a}.x2", f"{a}.y2")
    boxes = (f"least({a}.x1, {a}.x2) <= greatest({b}.x1, {b}.x2) AND least({b}.x1, {b}.x2) <= greatest({a}.x1, {a}.x2) "
             f"AND least({a}.y1, {a}.y2) <= greatest({b}.y1, {b}.y2) AND least({b}.y1, {b}.y2) <= greatest({a}.y1, {a}.y2)")
    return f"({boxes} AND signum({o1}) * signum({o2}) <= 0 AND signum({o3}) * signum({o4}) <= 0)"


def segment_meets_rect_sql(e: str, xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """A closed segment and a closed axis-aligned rectangle share a point.

    Separating-axis test: overlap on x, on y, and the rectangle's corners not
    all strictly on one side of the segment's line.
    """
    boxes = (f"least({e}.x1, {e}.x2) <= {xmax} AND greatest({e}.x1, {e}.x2) >= {xmin} "
             f"AND least({e}.y1, {e}.y2) <= {ymax} AND greatest({e}.y1, {e}.y2) >= {ymin}")
    sides = [f"signum({_orient(f'{e}.x1', f'{e}.y1', f'{e}.x2', f'{e}.y2', cx, cy)})"
             for cx, cy in ((xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax))]
    return f"({boxes} AND least({', '.join(sides)}) <= 0 AND greatest({', '.join(sides)}) >= 0)"


def geometry_meets_rect(edge_list: str, nparts: str, xmin: str, ymin: str, xmax: str, ymax: str) -> Column:
    """Geometry (by its edges) and a closed rectangle share at least one point."""
    return F.expr(
        f"exists({edge_list}, rme -> {segment_meets_rect_sql('rme', xmin, ymin, xmax, ymax)}) "
        f"OR {point_in_edges_sql(xmin, ymin, edge_list, nparts)}"
    )


def geometries_meet(edges_a: str, nparts_a: str, edges_b: str, nparts_b: str) -> Column:
    """Two geometries share at least one point.

    True when any pair of edges touches or crosses, or a vertex of one lies
    inside the other (which covers full containment).
    """
    cross = f"exists({edges_a}, ga -> exists({edges_b}, gb -> {segments_intersect_sql('ga', 'gb')}))"
    a_in_b = f"exists({edges_a}, ga -> {point_in_edges_sql('ga.x1', 'ga.y1', edges_b, nparts_b)})"
    b_in_a = f"exists({edges_b}, gb -> {point_in_edges_sql('gb.x1', 'gb.y1', edges_a, nparts_a)})"
    return F.expr(f"({cross}) OR ({a_in_b}) OR ({b_in_a})")


def centroid_sql(parts: str) -> str:
    """Area centroid (outer rings minus holes, parts weighted by area).

    Ring moments use coordinates relative to the ring's first vertex for
    precision.  A point, or a polygon of zero area, yields the mean of its
    vertices.  The running totals are computed once and read through a
    one-element ``transform``.
    """
    terms = ("transform(sequence(0, greatest(size(cr) - 2, 0)), ck -> named_struct("
             "'ax', get(cr, ck).x - get(cr, 0).x, 'ay', get(cr, ck).y - get(cr, 0).y, "
             "'bx', get(cr, ck + 1).x - get(cr, 0).x, 'by', get(cr, ck + 1).y - get(cr, 0).y))")
    sums = (f"aggregate({terms}, named_struct('a2', 0.0D, 'cx', 0.0D, 'cy', 0.0D), (cs, ct) -> named_struct("
            "'a2', cs.a2 + (ct.ax * ct.by - ct.bx * ct.ay), "
            "'cx', cs.cx + (ct.ax + ct.bx) * (ct.ax * ct.by - ct.bx * ct.ay), "
            "'cy', cs.cy + (ct.ay + ct.by) * (ct.ax * ct.by - ct.bx * ct.ay)))")
    moments = (f"transform(flatten(transform({parts}, cp -> transform(cp, (cr, ci) -> named_struct("
               f"'sign', CASE WHEN ci = 0 THEN 1.0D ELSE -1.0D END, 'x0', get(cr, 0).x, 'y0', get(cr, 0).y, "
               f"'s', {sums})))), cm -> named_struct("
               "'sign', cm.sign, 'area', abs(cm.s.a2) / 2, "
               "'mx', abs(cm.s.a2) / 2 * (try_divide(cm.s.cx, 3 * cm.s.a2) + cm.x0), "
               "'my', abs(cm.s.a2) / 2 * (try_divide(cm.s.cy, 3 * cm.s.a2) + cm.y0)))")
    total = (f"aggregate({moments}, named_struct('a', 0.0D, 'mx', 0.0D, 'my', 0.0D), (ca, cm) -> named_struct("
             "'a', ca.a + cm.sign * cm.area, "
             "'mx', ca.mx + cm.sign * coalesce(cm.mx, 0.0D), 'my', ca.my + cm.sign * coalesce(cm.my, 0.0D)))")
    pts = all_points_sql(parts)
    mean_x = f"try_divide(aggregate({pts}, 0.0D, (mxa, v) -> mxa + v.x), size({pts}))"
    mean_y = f"try_divide(aggregate({pts}, 0.0D, (mya, v) -> mya + v.y), size({pts}))"
    return (f"get(transform(array({total}), ct0 -> CASE WHEN ct0.a > 0 THEN "
            f"named_struct('x', try_divide(ct0.mx, ct0.a), 'y', try_divide(ct0.my, ct0.a)) "
            f"ELSE named_struct('x', {mean_x}, 'y', {mean_y}) END), 0)")


def centroid(parts: str) -> Column:
    """``struct<x, y>``: area centroid of a polygon geometry, or its vertex mean."""
    return F.expr(centroid_sql(parts))


def to_wkt(parts: str, gtype: str) -> Column:
    """Well-known text of a parsed Point, Polygon or MultiPolygon."""
    pt = "concat_ws(' ', cast(wv.x AS string), cast(wv.y AS string))"
    ring = f"concat('(', array_join(transform(wr, wv -> {pt}), ', '), ')')"
    poly = f"concat('(', array_join(transform(wp, wr -> {ring}), ', '), ')')"
    return F.expr(
        f"CASE WHEN {gtype} = 'Point' THEN concat('POINT (', "
        f"concat_ws(' ', cast(get(get(get({parts}, 0), 0), 0).x AS string), cast(get(get(get({parts}, 0), 0), 0).y AS string)), ')') "
        f"WHEN {gtype} = 'Polygon' THEN concat('POLYGON ', transform(array(get({parts}, 0)), wp -> {poly})[0]) "
        f"WHEN {gtype} = 'MultiPolygon' THEN concat('MULTIPOLYGON (', array_join(transform({parts}, wp -> {poly}), ', '), ')') END"
    )
